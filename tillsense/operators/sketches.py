"""Approximate aggregates with stated error, for cheap monitoring at scale.

Each sketch is a Spark built-in with a mergeable buffer (HyperLogLog++,
Greenwald-Khanna), so it is computed map-side and merged after the shuffle;
a hot store or month never holds its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsense.functions.flags import plausible_reading
from tillsense.functions.times import month_start, parse_feed_time

# HyperLogLog++ relative standard deviation; 1% keeps estimates well within 5%.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy; the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_orders_by_month(bronze: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct OrderIDs per month of parsed order time."""
    month = month_start(parse_feed_time("OrderTime"))
    return (
        bronze.where(F.col("OrderID").isNotNull())
        .select(month.alias("Month"), "OrderID")
        .where(F.col("Month").isNotNull())
        .groupBy("Month")
        .agg(F.approx_count_distinct("OrderID", rsd).alias("distinct_orders"))
    )


def approx_percentiles(
    df: DataFrame,
    column: str,
    probabilities=(0.5, 0.9, 0.99),
    names=("p50", "p90", "p99"),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """One row of approximate percentiles of ``column`` (nulls ignored)."""
    p = F.percentile_approx(F.col(column), list(probabilities), accuracy)
    return df.agg(p.alias("_p")).select(*[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def approx_store_sales_percentiles(store_performance: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of store sales totals."""
    return approx_percentiles(store_performance, "TotalSales")


def approx_temperature_median_by_store(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median of each store's plausible readings, with their count."""
    return (
        silver.where(F.col("StoreID").isNotNull() & plausible_reading("Temperature"))
        .groupBy("StoreID")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.percentile_approx("Temperature", 0.5, accuracy).alias("median_temp"),
        )
    )


#: Log2 of the registers of a stored daily sketch: 64 KiB a day, and a standard error of 0.4 %.
DAILY_SKETCH_BITS = 16


def daily_order_sketches(drops: DataFrame, listing: DataFrame, bits: int = DAILY_SKETCH_BITS) -> DataFrame:
    """One HyperLogLog sketch of the OrderIDs delivered on each ``Day``, the UTC date of their file.

    Rows without an OrderID and files missing from the listing are left out.
    """
    days = listing.select(F.col("path").alias("source_file"), F.to_date("modification_time").alias("Day"))
    rows = drops.where(F.col("OrderID").isNotNull()).select("OrderID", "source_file").join(days, "source_file").where("Day IS NOT NULL")
    return rows.groupBy("Day").agg(F.hll_sketch_agg("OrderID", F.lit(bits)).alias("orders"))


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch a ``Day``; an order that several sketches of a day hold counts once."""
    return sketches.groupBy("Day").agg(F.hll_union_agg("orders").alias("orders"))


def distinct_orders_between(sketches: DataFrame) -> DataFrame:
    """Distinct orders delivered in every span of calendar months that begins and ends with a delivery.

    Told from the daily sketches alone; an order counts once per span, on
    however many days it came.
    """
    months = sketches.groupBy(F.trunc("Day", "month").alias("month")).agg(F.hll_union_agg("orders").alias("orders"))
    firsts = months.select(F.col("month").alias("first_month"))
    lasts = months.select(F.col("month").alias("last_month"))
    spans = firsts.join(lasts, F.col("first_month") <= F.col("last_month"))
    inside = spans.join(months, F.col("month").between(F.col("first_month"), F.col("last_month")))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("orders")).cast("bigint")
    return inside.groupBy("first_month", "last_month").agg(estimate.alias("distinct_orders"))
