"""Daily and monthly series per store or region.

These run on gold rows (one per store and day, or region and month), so a
window partition holds at most one row per calendar day of a store's span,
however many orders the store has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsense.functions.money import as_money


def _known_days(trend: DataFrame) -> DataFrame:
    return trend.where(F.col("StoreID").isNotNull() & F.col("Day").isNotNull())


def anomaly_streaks(trend: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of consecutive days with system anomalies, ``min_days`` or longer.

    Gaps and islands: within a run, Day minus its row number is constant.
    """
    flagged = _known_days(trend).where(F.col("SystemAnomalies") > 0)
    position = F.row_number().over(Window.partitionBy("StoreID").orderBy("Day"))
    islands = flagged.withColumn("island", F.date_sub(F.col("Day"), position))
    return (
        islands.groupBy("StoreID", "island")
        .agg(
            F.min("Day").alias("streak_start"),
            F.max("Day").alias("streak_end"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.sum("SystemAnomalies").cast("bigint").alias("anomalies"),
        )
        .where(F.col("days") >= min_days)
        .drop("island")
    )


def store_spans(trend: DataFrame) -> DataFrame:
    """Per store: first and last day with orders."""
    return _known_days(trend).groupBy("StoreID").agg(F.min("Day").alias("first_day"), F.max("Day").alias("last_day"))


def anomaly_trend_filled(trend: DataFrame) -> DataFrame:
    """The daily trend with a zero row for every day without orders.

    Each store's calendar runs from its first to its last day; days that
    had orders keep their values (nulls included) and ``filled`` false.
    """
    known = _known_days(trend)
    calendar = store_spans(known).select(
        "StoreID", F.explode(F.sequence("first_day", "last_day")).alias("Day")
    )
    joined = calendar.join(known.withColumn("_seen", F.lit(True)), ["StoreID", "Day"], "left")
    seen = F.coalesce(F.col("_seen"), F.lit(False))
    return joined.select(
        "StoreID",
        "Day",
        F.when(seen, F.col("SystemAnomalies")).otherwise(F.lit(0).cast("bigint")).alias("SystemAnomalies"),
        F.when(seen, F.col("TempAnomalies")).otherwise(F.lit(0).cast("bigint")).alias("TempAnomalies"),
        F.when(seen, F.col("Sales")).otherwise(F.lit(0.0)).alias("Sales"),
        (~seen).alias("filled"),
    )


def store_activity_gaps(trend: DataFrame) -> DataFrame:
    """Per store: span, active days, days without orders and the longest gap."""
    known = _known_days(trend).select("StoreID", "Day")
    prev = F.lag("Day").over(Window.partitionBy("StoreID").orderBy("Day"))
    gaps = known.withColumn("gap", F.coalesce(F.datediff(F.col("Day"), prev) - 1, F.lit(0)))
    return gaps.groupBy("StoreID").agg(
        F.min("Day").alias("first_day"),
        F.max("Day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("active_days"),
        (F.datediff(F.max("Day"), F.min("Day")) + 1 - F.count(F.lit(1))).cast("int").alias("missing_days"),
        F.max("gap").cast("int").alias("longest_gap"),
    )


def store_sales_rolling(trend: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day sales, system anomalies and active days per store.

    The frame is a calendar range (day numbers), so days without a row add
    nothing. Sales are re-summed exactly in DECIMAL.
    """
    known = _known_days(trend)
    day_no = F.datediff(F.col("Day"), F.lit("1970-01-01").cast("date"))
    frame = Window.partitionBy("StoreID").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return known.select(
        "StoreID",
        "Day",
        F.sum(as_money("Sales")).over(frame).cast("double").alias(f"sales_{days}d"),
        F.sum("SystemAnomalies").over(frame).cast("bigint").alias(f"anomalies_{days}d"),
        F.count(F.lit(1)).over(frame).cast("int").alias(f"days_{days}d"),
    )


def monthly_sales_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month sales growth per region; a missing month is not bridged."""
    months = monthly.where(F.col("Month").isNotNull())
    w = Window.partitionBy("Region").orderBy("Month")
    prev_month, prev_sales = F.lag("Month").over(w), F.lag("TotalSales").over(w)
    adjacent = F.to_date(prev_month) == F.add_months(F.to_date(F.col("Month")), -1)
    with_prev = months.withColumn("prev_sales", F.when(adjacent, prev_sales))
    growth = F.try_divide(F.col("TotalSales") - F.col("prev_sales"), F.col("prev_sales"))
    return with_prev.select(
        "Region",
        "Month",
        "TotalSales",
        "prev_sales",
        F.when(F.col("prev_sales") != 0, growth).alias("growth"),
    )
