"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsense.config import ensure_checkpoint_dir, shared_dir, unique_name


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read again.

    Takes less room than ``saved`` where columns repeat values, and lets Spark
    read single columns and choose joins by the size of the files.
    """
    folder = f"{shared_dir(df.sparkSession)}/{unique_name('step')}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: Rows of a few numbers that are sent to every executor at most.
SMALL = 1_000_000


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df``, a saved table of few narrow columns, marked for broadcast if it has up to SMALL rows.

    Beyond that it is joined by shuffling both sides.
    """
    return F.broadcast(df) if df.count() <= SMALL else df


def sampled(df: DataFrame, most: int, total: int, key: str, seed: int = 0) -> DataFrame:
    """Up to ``most`` of the ``total`` rows of ``df``, chosen by a hash of ``key``.

    Tasks drop nearly all other rows first, so what they send on doesn't grow with ``df``.
    """
    mixed = F.xxhash64(key, F.lit(seed))
    if total > 2 * most:
        df = df.where(F.pmod(mixed, F.lit(1 << 32)) < int(1.1 * most / total * (1 << 32)))
    return df.orderBy(mixed, key).limit(most)


def _contract(edges: DataFrame, large: bool) -> DataFrame:
    """One star step: neighbours of each node move to its smallest neighbour.

    ``edges`` point from the larger to the smaller id. The large step moves a
    node's larger neighbours, the small step its smaller ones.
    """
    around = edges
    if large:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    moved = around.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        moved = moved.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has an edge.

    Takes columns ``a`` and ``b`` (ids, any direction, repeats allowed);
    returns ``id`` and ``component``. The edges shrink towards one star per
    component in a number of rounds that grows with the logarithm of its
    size; only their count and a checksum reach the driver.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        edges = saved(_contract(_contract(edges, large=True), large=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
