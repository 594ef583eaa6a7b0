"""Top-k lists and ranked shares.

Per-group top-k uses ``row_number`` under a ``rank <= k`` filter, which Spark
plans with a map-side group limit before the shuffle. A global top-k is an
ordered ``limit``, kept per partition before the merge. A full global ranking
(every store ranked, with running totals) never puts all rows in one task:
rows are bucketed on sampled boundaries of the sort key, each bucket is
ranked on its own, and the bucket offsets come from a small per-bucket count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsense.config import ensure_checkpoint_dir
from tillsense.functions.columns import count_below
from tillsense.functions.flags import canonical_region
from tillsense.functions.money import money_sum, money_total


def top_stores_by_region(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling stores of each trimmed region."""
    region = canonical_region(F.trim("Region"))
    per = (
        silver.where(region.isNotNull() & F.col("StoreID").isNotNull())
        .groupBy(region.alias("region"), F.col("StoreID"))
        .agg(money_total("SalesAmount").alias("sales"))
    )
    order = Window.partitionBy("region").orderBy(F.col("sales").desc_nulls_last(), F.col("StoreID").asc())
    return (
        per.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("region", F.col("rank").cast("int").alias("rank"), "StoreID", "sales")
    )


def top_anomaly_stores(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stores with the most system anomalies (nulls count as 0)."""
    per = (
        silver.where(F.col("StoreID").isNotNull())
        .groupBy("StoreID")
        .agg(
            F.sum(F.coalesce(F.col("AnomalyFlag"), F.lit(0))).cast("bigint").alias("anomalies"),
            F.sum("IsTempAnomaly").cast("bigint").alias("temp_anomalies"),
        )
    )
    order = [F.col("anomalies").desc(), F.col("StoreID").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "StoreID", "anomalies", "temp_anomalies"
    )


# Rows ranked in one window partition, and the most buckets sketched.
ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 4096


def ranked(
    df: DataFrame,
    key: str,
    tiebreak: Sequence[Column],
    running: Sequence[str] = (),
    buckets: int | None = None,
    rank_name: str = "rank",
) -> DataFrame:
    """Rank every row by ``key`` descending (nulls last), then ``tiebreak``.

    Adds ``rank`` (1 = largest) and, for each column in ``running``, a
    ``running_<col>`` cumulative sum in rank order (nulls as 0). Boundaries of
    ``key`` are sampled with an approximate quantile; equal keys always share
    a bucket, so ties resolve inside one bucket. Each bucket's rows are ranked
    in their own window partition and shifted by the sizes and sums of the
    buckets before it. By default there is one bucket per ``ROWS_PER_BUCKET``
    rows (at least 64, at most ``MAX_BUCKETS``), so a bucket's window stays
    the same size however many rows are ranked.
    """
    if buckets is None:
        buckets = min(MAX_BUCKETS, max(64, -(-df.count() // ROWS_PER_BUCKET)))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted({v for v in df.approxQuantile(key, probs, 0.001) if v is not None})
    value = F.col(key)
    # Bucket = number of cut points at or above the value: the largest keys
    # get bucket 0, equal keys share a bucket, and null keys come last.
    at_or_above = F.lit(len(cuts)) - count_below(value, cuts)
    bucket = F.when(value.isNull(), F.lit(len(cuts) + 1)).otherwise(at_or_above)
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"_s_{c}") for c in running]
    )
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_base_{c}") for c in running],
    )
    within = Window.partitionBy("_bucket").orderBy(F.col(key).desc_nulls_last(), *tiebreak)
    local = tagged.withColumn("_pos", F.row_number().over(within))
    for c in running:
        local = local.withColumn(
            f"_run_{c}", F.sum(F.coalesce(F.col(c), F.lit(0))).over(within.rowsBetween(Window.unboundedPreceding, 0))
        )
    out = local.join(F.broadcast(offsets), "_bucket").withColumn(rank_name, (F.col("_offset") + F.col("_pos")).cast("int"))
    for c in running:
        out = out.withColumn(f"running_{c}", F.col(f"_base_{c}") + F.col(f"_run_{c}"))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def store_sales_share(silver: DataFrame, buckets: int | None = None) -> DataFrame:
    """Each store's share of all sales, its rank and the cumulative share.

    Store totals are one aggregate, checkpointed; the grand total is a scalar
    subquery over it. The ranking is distributed (see ``ranked``); the bucket
    table that is broadcast has one row per bucket.
    """
    ensure_checkpoint_dir(silver.sparkSession)
    # One row per store, stored once: the boundary sketch, the grand total and
    # the ranking all read it instead of recomputing silver.
    totals = silver.groupBy("StoreID").agg(money_sum("SalesAmount").alias("total")).checkpoint()
    grand = totals.select(F.sum("total").cast("double")).scalar()
    shares = totals.select(
        "StoreID",
        F.col("total").cast("double").alias("TotalSales"),
        F.when(grand != 0, F.col("total").cast("double") / grand).alias("share"),
    )
    out = ranked(shares, "TotalSales", [F.col("StoreID").asc_nulls_last()], running=["share"], buckets=buckets)
    return out.select("StoreID", "TotalSales", "share", "rank", F.col("running_share").alias("cumulative_share"))
