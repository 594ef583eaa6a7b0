"""Further silver aggregates for sales, channel, sensor and anomaly monitoring.

All are single ``groupBy`` jobs (partial + final hash aggregation), or two
chained ones where a distinct count is needed; none holds a whole store or
region in one task. Windows appear only over already-aggregated rows whose
partitions are bounded by the calendar (days per store, months per region,
channels per month), never by the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsense.functions.flags import any_flag, plausible_reading, tier
from tillsense.functions.money import as_money, money_sum, money_total
from tillsense.functions.times import calendar_day, hour_of_day, month_start
from tillsense.operators.kpis import order_count

EPOCH_DAY = "2023-01-01"


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def hourly_sales_profile(silver: DataFrame) -> DataFrame:
    """Orders and sales per region and UTC hour of day."""
    return (
        silver.where(F.col("OrderTime").isNotNull())
        .groupBy(F.col("Region"), hour_of_day("OrderTime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"), money_total("SalesAmount").alias("TotalSales"))
    )


def channel_mix_monthly(silver: DataFrame) -> DataFrame:
    """Orders, sales and order share per sales channel and month.

    The share divides by the month's orders with a window over the
    aggregated rows, whose partitions hold one row per channel.
    """
    per = (
        silver.where(F.col("OrderTime").isNotNull())
        .groupBy(month_start("OrderTime").alias("Month"), F.col("Channel"))
        .agg(F.count(F.lit(1)).alias("orders"), money_total("SalesAmount").alias("TotalSales"))
    )
    month_orders = F.sum("orders").over(Window.partitionBy("Month"))
    return per.withColumn("share", F.col("orders") / month_orders)


def monthly_active_stores(silver: DataFrame) -> DataFrame:
    """Distinct stores and orders per region and month.

    Two chained aggregations: first per (Region, Month, StoreID), then per
    (Region, Month); the distinct count is a count of first-level rows.
    """
    per_store = (
        silver.where(F.col("OrderTime").isNotNull() & F.col("StoreID").isNotNull())
        .groupBy(F.col("Region"), month_start("OrderTime").alias("Month"), F.col("StoreID"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_store.groupBy("Region", "Month").agg(
        F.count(F.lit(1)).alias("active_stores"), F.sum("n").alias("orders")
    )


def monthly_sales_rollup(silver: DataFrame) -> DataFrame:
    """Monthly sales with region, month and grand subtotals.

    A cube over (Region, Month) yields exactly the four levels; ``level``
    tells a subtotal's null from a null region or month in the data.
    """
    levels = F.create_map(
        F.lit(0), F.lit("region_month"), F.lit(1), F.lit("region"), F.lit(2), F.lit("month"), F.lit(3), F.lit("total")
    )
    return (
        silver.cube(F.col("Region"), month_start("OrderTime").alias("Month"))
        .agg(
            F.grouping_id().alias("gid"),
            money_total("SalesAmount").alias("TotalSales"),
            F.sum("Quantity").cast("bigint").alias("UnitsSold"),
        )
        .select(levels[F.col("gid")].alias("level"), "Region", "Month", "TotalSales", "UnitsSold")
    )


def store_daily_temperature_stats(silver: DataFrame) -> DataFrame:
    """Per store and day: readings, min/max/mean reading, invalid and out-of-range counts."""
    temp = F.col("Temperature")
    number = temp.isNotNull() & ~F.isnan(temp)
    reading = F.when(number, temp)
    return (
        silver.where(F.col("StoreID").isNotNull() & F.col("OrderTime").isNotNull())
        .groupBy(F.col("StoreID"), calendar_day("OrderTime").alias("Day"))
        .agg(
            F.count(reading).alias("readings"),
            F.min(reading).alias("min_temp"),
            F.max(reading).alias("max_temp"),
            F.avg(reading).alias("avg_temp"),
            _count_if(~number).alias("invalid"),
            F.sum("IsTempAnomaly").cast("bigint").alias("out_of_range"),
        )
    )


def anomaly_type_breakdown(silver: DataFrame, distinct_orders: bool = False) -> DataFrame:
    """Orders, flagged orders and sales per region and reported anomaly type."""
    return silver.groupBy("Region", "AnomalyType").agg(
        order_count(distinct_orders).alias("orders"),
        _count_if(F.col("AnomalyFlag") == 1).alias("flagged_orders"),
        money_total("SalesAmount").alias("TotalSales"),
    )


def anomaly_rate_by_store_month(silver: DataFrame) -> DataFrame:
    """Monthly share of orders with a system anomaly per store."""
    return (
        silver.where(F.col("StoreID").isNotNull() & F.col("OrderTime").isNotNull())
        .groupBy(F.col("StoreID"), month_start("OrderTime").alias("Month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _count_if(F.col("AnomalyFlag") == 1).alias("flagged"),
            F.sum("IsTempAnomaly").cast("bigint").alias("temp_flagged"),
            F.count("AnomalyFlag").alias("known"),
        )
        .select(
            "StoreID",
            "Month",
            "orders",
            "flagged",
            "temp_flagged",
            F.try_divide(F.col("flagged").cast("double"), F.col("known").cast("double")).alias("anomaly_rate"),
        )
    )


def temp_anomaly_agreement(silver: DataFrame) -> DataFrame:
    """Per store, counts of the four system/temperature flag combinations."""
    flag, temp = F.col("AnomalyFlag"), F.col("IsTempAnomaly")
    known = flag.isin(0, 1)
    return silver.groupBy("StoreID").agg(
        _count_if((flag == 1) & (temp == 1)).alias("both"),
        _count_if((flag == 1) & (temp == 0)).alias("system_only"),
        _count_if((flag == 0) & (temp == 1)).alias("temp_only"),
        _count_if((flag == 0) & (temp == 0)).alias("neither"),
        _count_if(~F.coalesce(known, F.lit(False))).alias("unknown"),
    )


def refund_summary(silver: DataFrame) -> DataFrame:
    """Refunds per store and month: count, refunded amount, gross and ratio."""
    amount = F.col("SalesAmount")
    refunded = F.coalesce(money_sum(F.when(amount < 0, -amount)), F.lit(0).cast("decimal(28,2)"))
    gross = F.coalesce(money_sum(F.when(amount > 0, amount)), F.lit(0).cast("decimal(28,2)"))
    return (
        silver.where(F.col("StoreID").isNotNull() & F.col("OrderTime").isNotNull())
        .groupBy(F.col("StoreID"), month_start("OrderTime").alias("Month"))
        .agg(
            _count_if(amount < 0).alias("refunds"),
            refunded.cast("double").alias("refunded"),
            gross.cast("double").alias("gross"),
        )
        .where(F.col("refunds") > 0)
        .withColumn("refund_ratio", F.try_divide(F.col("refunded"), F.col("gross")))
    )


# Order-value histogram: buckets of this width below the open top bucket.
BUCKET_WIDTH = 10
TOP_BUCKET = 500


def sales_histogram(silver: DataFrame, width: int = BUCKET_WIDTH, top: int = TOP_BUCKET) -> DataFrame:
    """Orders and sales per fixed-width order-value bucket.

    Refunds (below 0), missing amounts and amounts of ``top`` or more get
    their own buckets. Bucket bounds are taken on the exact decimal amount.
    """
    amount = F.col("SalesAmount")
    lower = (F.floor(as_money(amount) / width) * width).cast("int")
    bucketed = silver.select(
        F.when(amount.isNull(), F.lit("null"))
        .when(amount < 0, F.lit("negative"))
        .when(amount >= top, F.lit(f"{top}+"))
        .otherwise(F.concat(lower.cast("string"), F.lit("-"), (lower + width).cast("string")))
        .alias("bucket"),
        F.when(amount.isNull() | (amount < 0) | (amount >= top), F.lit(None).cast("int")).otherwise(lower).alias("lower"),
        amount,
    )
    return bucketed.groupBy("bucket", "lower").agg(
        F.count(F.lit(1)).alias("orders"), money_total("SalesAmount").alias("TotalSales")
    )


def store_scorecard(silver: DataFrame) -> DataFrame:
    """One row per store: sales tier, anomaly counts, activity span, regions."""
    per_region = (
        silver.where(F.col("StoreID").isNotNull())
        .groupBy("StoreID", "Region")
        .agg(
            money_sum("SalesAmount").alias("total"),
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.coalesce(F.col("AnomalyFlag"), F.lit(0))).alias("system"),
            F.sum("IsTempAnomaly").alias("temp"),
            F.min("OrderTime").alias("first_order"),
            F.max("OrderTime").alias("last_order"),
        )
    )
    per_store = per_region.groupBy("StoreID").agg(
        F.sum("total").alias("total"),
        F.sum("orders").alias("orders"),
        F.sum("system").cast("bigint").alias("system_anomalies"),
        F.sum("temp").cast("bigint").alias("temp_anomalies"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        F.count("Region").alias("regions"),
    )
    return per_store.select(
        "StoreID",
        F.col("total").cast("double").alias("TotalSales"),
        tier("total").alias("Tier"),
        "orders",
        "system_anomalies",
        "temp_anomalies",
        (F.col("system_anomalies") / F.col("orders")).alias("anomaly_rate"),
        "first_order",
        "last_order",
        "regions",
    )


def tier_anomaly_impact(silver: DataFrame) -> DataFrame:
    """Sales and orders per store tier and anomaly status.

    Aggregates per (StoreID, AnomalyDetected) first; a store's tier then
    comes from a window over its at most three status rows, so no join of
    orders to stores and no task holding a whole store.
    """
    detected = any_flag("AnomalyFlag", "IsTempAnomaly").alias("AnomalyDetected")
    per = silver.groupBy(F.col("StoreID"), detected).agg(
        money_sum("SalesAmount").alias("sales"), F.count("OrderID").alias("orders")
    )
    store_total = F.sum("sales").over(Window.partitionBy("StoreID"))
    return (
        per.withColumn("Tier", tier(store_total))
        .groupBy("Tier", "AnomalyDetected")
        .agg(F.sum("sales").cast("double").alias("TotalSales"), F.sum("orders").alias("Orders"))
    )


def temperature_drift_by_store(silver: DataFrame, min_days: int = 30, threshold: float = 0.005) -> DataFrame:
    """Least-squares slope of each store's daily mean reading over time.

    x is the day number since 2023-01-01 and y the day's mean of plausible
    readings. The slope is covar_pop(x, y) / var_pop(x), aggregated map-side.
    """
    daily = (
        silver.where(F.col("StoreID").isNotNull() & F.col("OrderTime").isNotNull() & plausible_reading("Temperature"))
        .groupBy(F.col("StoreID"), calendar_day("OrderTime").alias("Day"))
        .agg(F.avg("Temperature").alias("y"))
        .withColumn("x", F.datediff(F.col("Day"), F.lit(EPOCH_DAY).cast("date")).cast("double"))
    )
    return (
        daily.groupBy("StoreID")
        .agg(F.count(F.lit(1)).cast("int").alias("days"), (F.covar_pop("x", "y") / F.var_pop("x")).alias("slope_per_day"))
        .where(F.col("days") >= min_days)
        .withColumn("drifting", F.col("slope_per_day") > threshold)
    )


def temperature_outliers_zscore(silver: DataFrame, limit: float = 3.0) -> DataFrame:
    """Plausible readings more than ``limit`` sample deviations from their store's mean.

    Per-store statistics are one small aggregate joined back on StoreID.
    Adaptive execution broadcasts it when its measured size allows and
    otherwise splits a hot store's partition across tasks (skew join).
    """
    valid = silver.where(F.col("StoreID").isNotNull() & plausible_reading("Temperature")).select(
        "OrderID", "StoreID", "OrderTime", "Temperature"
    )
    stats = valid.groupBy("StoreID").agg(
        F.count(F.lit(1)).alias("n"), F.avg("Temperature").alias("mean"), F.stddev_samp("Temperature").alias("sd")
    ).where((F.col("n") >= 2) & (F.col("sd") > 0))
    z = (F.col("Temperature") - F.col("mean")) / F.col("sd")
    return (
        valid.join(stats, "StoreID")
        .select("OrderID", "StoreID", "OrderTime", "Temperature", z.alias("z"))
        .where(F.abs(F.col("z")) > limit)
    )
