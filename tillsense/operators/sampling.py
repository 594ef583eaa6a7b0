"""Stratified samples with exact per-stratum counts.

Each row gets a uniform value from a seeded hash of its content, so the
sample does not depend on partitioning and a fixed seed repeats it. A
stratum of n rows keeps the k rows with the smallest values. To find them
without ranking a whole stratum in one task, the values are counted in a
fine histogram per stratum (bounded by ``BUCKETS`` rows per stratum); the
bucket holding the k-th value is the only one ranked row by row, and it
holds about n / ``BUCKETS`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 20
SAMPLE_FRACTION = 0.01


def uniform(seed: int, columns: Sequence[str]) -> F.Column:
    """A value in [0, 1) from a seeded 64-bit hash of ``columns``."""
    h = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in columns])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sample(
    df: DataFrame,
    stratum: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 42,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Exactly max(1, round(fraction * n)) distinct rows from each stratum of n rows.

    Adds ``stratum_rows`` (n). Null is a stratum of its own.
    """
    keyed = df.withColumn("_u", uniform(seed, df.columns)).withColumn("_b", F.floor(F.col("_u") * buckets))
    hist = keyed.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_c"))
    per_stratum = Window.partitionBy(stratum)
    running = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select(
        stratum,
        "_b",
        "_c",
        F.sum("_c").over(running).alias("_through"),
        F.sum("_c").over(per_stratum).alias("_n"),
    ).withColumn("_k", F.greatest(F.lit(1), F.round(F.col("_n") * fraction)).cast("long"))
    # The boundary bucket: the first whose running count reaches k.
    boundary = (
        cum.where((F.col("_through") >= F.col("_k")) & (F.col("_through") - F.col("_c") < F.col("_k")))
        .select(
            F.col(stratum).alias("_s"),
            F.col("_b").alias("_edge"),
            (F.col("_k") - (F.col("_through") - F.col("_c"))).alias("_take"),
            F.col("_n").alias("stratum_rows"),
        )
    )
    joined = keyed.join(boundary, keyed[stratum].eqNullSafe(boundary["_s"]))
    below = joined.where(F.col("_b") < F.col("_edge"))
    edge = joined.where(F.col("_b") == F.col("_edge"))
    rank = F.row_number().over(Window.partitionBy("_s").orderBy("_u", *[F.col(f"`{c}`") for c in df.columns]))
    edge_taken = edge.withColumn("_r", rank).where(F.col("_r") <= F.col("_take")).drop("_r")
    out = below.unionByName(edge_taken)
    return out.select(*[F.col(f"`{c}`") for c in df.columns], F.col("stratum_rows"))
