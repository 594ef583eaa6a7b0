"""Job entry points over a folder of raw tables.

Each job takes a ``SparkSession`` and the folder holding the raw Parquet
tables (``order_feed``, ``order_messages``, ``landing_files``) and returns a
DataFrame. ``order_feed`` is bronze as loaded from the landing CSV drops;
jobs on silver clean it first. Jobs whose purpose is to store a table write
it into a fresh set of layer namespaces in the shared folder and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsense.config import shared_dir, unique_name, use_small_splits, use_utc
from tillsense.config import ensure_checkpoint_dir
from tillsense.operators import analytics, audits, episodes, history, kpis, models, monitoring, ranking, readings, sampling, sensor_levels, sequences, series, sketches
from tillsense.operators.cleaning import clean_orders
from tillsense.operators.dedup import dedup_orders as keep_one_per_order
from tillsense.plans.refresh import (
    ANOMALY_IMPACT,
    ANOMALY_TREND,
    MONTHLY_SALES,
    SILVER_TABLE,
    STORE_PERFORMANCE,
    WEIGHTED_AVG,
    run_lakehouse,
)
from tillsense.plans import incremental
from tillsense.sources.landing import drop_inventory
from tillsense.sources.tables import preview


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    use_small_splits(spark)
    return read_raw(spark, tables_dir, "order_feed")


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_orders(bronze(spark, tables_dir))


def stored_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written once and read again, for jobs that read it several times.

    Each read of ``silver`` sends all orders through the shuffle of the dedup.
    """
    folder = _run_folder(spark, "silver")
    silver(spark, tables_dir).write.parquet(folder)
    return spark.read.parquet(folder)


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "landing_files")


def trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.anomaly_trend(silver(spark, tables_dir))


# -- the batch flow, table by table ---------------------------------------


def raw_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded from the landing folder, repeats and nulls included."""
    return bronze(spark, tables_dir).agg(F.count(F.lit(1)).alias("raw_rows"))


def dedup_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per OrderID, chosen repeatably, before cleaning."""
    return keep_one_per_order(bronze(spark, tables_dir))


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store silver; returns the stored table."""
    lake = run_lakehouse(spark)
    lake.ensure_layers()
    lake.write(silver(spark, tables_dir), "silver", SILVER_TABLE)
    return lake.read("silver", SILVER_TABLE)


def preview_orders(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` silver rows with the smallest OrderIDs (null last)."""
    return preview(silver(spark, tables_dir), n, ["OrderID"])


def _store_gold(spark: SparkSession, df: DataFrame, name: str, merge_schema: bool = False) -> DataFrame:
    lake = run_lakehouse(spark)
    lake.ensure_layers()
    lake.write(df, "gold", name, merge_schema=merge_schema)
    return lake.read("gold", name).select(*df.columns)


def monthly_sales_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First version of gold monthly_sales (no units), stored."""
    return _store_gold(spark, kpis.monthly_sales_basic(silver(spark, tables_dir)), MONTHLY_SALES)


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold monthly_sales with units, stored with schema merge."""
    return _store_gold(spark, kpis.monthly_sales(silver(spark, tables_dir)), MONTHLY_SALES, merge_schema=True)


def anomaly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold anomaly_trend, stored."""
    return _store_gold(spark, trend(spark, tables_dir), ANOMALY_TREND)


def anomaly_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold anomaly_impact, stored."""
    return _store_gold(spark, kpis.anomaly_impact(silver(spark, tables_dir)), ANOMALY_IMPACT)


def store_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold store_performance, stored."""
    return _store_gold(spark, kpis.store_performance(silver(spark, tables_dir)), STORE_PERFORMANCE)


def stores_with_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores with system anomalies, their sales and anomaly count."""
    return kpis.stores_with_anomalies(silver(spark, tables_dir))


def weighted_avg_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold weighted_avg_sales_vs_anomalies, stored."""
    return _store_gold(spark, kpis.weighted_avg_sales(silver(spark, tables_dir)), WEIGHTED_AVG)


def table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all silver rows, then overwrite with the temperature-flagged ones."""
    lake = run_lakehouse(spark, "overwrite")
    lake.ensure_layers()
    lake.write(silver(spark, tables_dir), "silver", "orders_copy")
    lake.write(lake.read("silver", "orders_copy").where(F.col("IsTempAnomaly") == 1), "silver", "orders_copy")
    return lake.read("silver", "orders_copy")


def schema_merge_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the first monthly_sales, then overwrite it adding UnitsSold."""
    rows = stored_silver(spark, tables_dir)
    lake = run_lakehouse(spark, "merge")
    lake.ensure_layers()
    lake.write(kpis.monthly_sales_basic(rows), "gold", MONTHLY_SALES)
    lake.write(kpis.monthly_sales(rows), "gold", MONTHLY_SALES, merge_schema=True)
    return lake.read("gold", MONTHLY_SALES)


def landing_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV drops of the landing listing with folder date and re-send flag."""
    return drop_inventory(listing(spark, tables_dir))


# -- reports on silver ----------------------------------------------------


def daily_sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and units per region and day."""
    return kpis.daily_sales_by_region(silver(spark, tables_dir))


def hourly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and sales per region and hour of day."""
    return analytics.hourly_sales_profile(silver(spark, tables_dir))


def channel_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, sales and share per channel and month."""
    return analytics.channel_mix_monthly(silver(spark, tables_dir))


def monthly_active_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active stores and orders per region and month."""
    return analytics.monthly_active_stores(silver(spark, tables_dir))


def monthly_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales with region, month and grand subtotals."""
    return analytics.monthly_sales_rollup(silver(spark, tables_dir))


def store_daily_temperature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reading statistics per store."""
    return analytics.store_daily_temperature_stats(silver(spark, tables_dir))


def anomaly_type_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, flagged orders and sales per region and anomaly type."""
    return analytics.anomaly_type_breakdown(silver(spark, tables_dir))


def anomaly_rate_by_store_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly system anomaly rate per store."""
    return analytics.anomaly_rate_by_store_month(silver(spark, tables_dir))


def temp_anomaly_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the flag combinations per store."""
    return analytics.temp_anomaly_agreement(silver(spark, tables_dir))


def refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds per store and month with ratio to gross."""
    return analytics.refund_summary(silver(spark, tables_dir))


def sales_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order values in fixed-width buckets."""
    return analytics.sales_histogram(silver(spark, tables_dir))


def store_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per store with tier, anomalies, span and regions."""
    return analytics.store_scorecard(silver(spark, tables_dir))


def tier_anomaly_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly impact split by store tier."""
    return analytics.tier_anomaly_impact(silver(spark, tables_dir))


def temperature_drift_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of daily mean readings."""
    return analytics.temperature_drift_by_store(silver(spark, tables_dir))


def temperature_outliers_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three deviations from the store mean."""
    return analytics.temperature_outliers_zscore(silver(spark, tables_dir))


def weighted_avg_sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted average within each region."""
    return kpis.weighted_avg_sales_by_region(silver(spark, tables_dir))


def store_region_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores naming several regions, main region and share."""
    return audits.store_region_conflicts(silver(spark, tables_dir))


def top_stores_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best-selling stores per region."""
    return ranking.top_stores_by_region(silver(spark, tables_dir))


def top_anomaly_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten stores with most system anomalies."""
    return ranking.top_anomaly_stores(silver(spark, tables_dir))


def store_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store share of sales, rank and cumulative share (distributed ranking)."""
    return ranking.store_sales_share(silver(spark, tables_dir))


def approx_temperature_median_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median reading per store."""
    return sketches.approx_temperature_median_by_store(silver(spark, tables_dir))


def approx_store_sales_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of store totals."""
    return sketches.approx_store_sales_percentiles(kpis.store_performance(silver(spark, tables_dir)))


def stratified_order_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One percent of silver orders per region, at least one each, repeatable."""
    return sampling.stratified_sample(silver(spark, tables_dir), "Region")


def stuck_sensor_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of five or more equal readings per store, scanned in store-hour chunks."""
    return sequences.stuck_sensor_runs(silver(spark, tables_dir))


# -- series over the daily and monthly gold rows ---------------------------


def anomaly_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more consecutive anomaly days per store."""
    return series.anomaly_streaks(trend(spark, tables_dir))


def anomaly_trend_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily trend with zero rows."""
    return series.anomaly_trend_filled(trend(spark, tables_dir))


def store_activity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active span, missing days and longest gap per store."""
    return series.store_activity_gaps(trend(spark, tables_dir))


def store_sales_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day sales and anomalies per store."""
    return series.store_sales_rolling(trend(spark, tables_dir), days=7)


def monthly_sales_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month growth per region."""
    return series.monthly_sales_growth(kpis.monthly_sales(silver(spark, tables_dir)))


# -- audits of the raw feed -------------------------------------------------


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each of sixteen feed checks."""
    return audits.raw_quality_report(bronze(spark, tables_dir))


def duplicate_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders delivered more than once with files and versions."""
    return audits.duplicate_order_report(bronze(spark, tables_dir))


def region_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw region spellings with canonical form."""
    return audits.region_variant_audit(bronze(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of each drop's orders behind its folder date."""
    return audits.late_arrival_report(bronze(spark, tables_dir), listing(spark, tables_dir))


def file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing against loaded rows per path."""
    return audits.file_reconciliation(bronze(spark, tables_dir), listing(spark, tables_dir))


def heavy_hitter_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores holding at least one percent of raw rows."""
    return audits.heavy_hitter_stores(bronze(spark, tables_dir))


def approx_distinct_orders_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog distinct orders per month."""
    return sketches.approx_distinct_orders_by_month(bronze(spark, tables_dir))


# -- incremental flows over the drops, in arrival order -----------------------


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/{unique_name(name)}"


def _drops_by_arrival(spark: SparkSession, tables_dir: str):
    feed, files = bronze(spark, tables_dir), listing(spark, tables_dir)
    for drops in incremental.drops_by_arrival(feed, files):
        yield drops, files


def silver_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the drops into silver in arrival order; the latest version of an order wins."""
    root = _run_folder(spark, "upsert")
    for drops, files in _drops_by_arrival(spark, tables_dir):
        incremental.merge_latest(drops, files, f"{root}/silver", f"{root}/rejects")
    return incremental.read_merged_silver(spark, f"{root}/silver")


def incremental_gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the drops in arrival order, refreshing only touched gold groups."""
    root = _run_folder(spark, "refresh")
    for drops, _ in _drops_by_arrival(spark, tables_dir):
        incremental.refresh_after_drops(drops, root)
    return incremental.read_gold(spark, root, "monthly_sales")


def anomaly_flag_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the anomaly-flag model on training orders, save it, score every order."""
    ensure_checkpoint_dir(spark)
    return models.anomaly_flag_classifier(stored_silver(spark, tables_dir), _run_folder(spark, "model"))


def store_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store segments by sales level, anomaly rates and temperature profile."""
    ensure_checkpoint_dir(spark)
    return models.store_segments(silver(spark, tables_dir))


def daily_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen-day daily sales forecast per store from the gap-free daily trend."""
    return models.daily_sales_forecast(series.anomaly_trend_filled(trend(spark, tables_dir)))


def sensor_changepoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a store's daily mean reading shifts level."""
    return monitoring.sensor_changepoints(silver(spark, tables_dir))


def order_outlier_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusualness score of every order against its store's usual orders."""
    return monitoring.order_outlier_scores(stored_silver(spark, tables_dir))


# -- orders over time, and the sensors around them ------------------------------


def order_room_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order beside its store's latest room sensor reading of the last day."""
    return readings.order_room_readings(stored_silver(spark, tables_dir), read_raw(spark, tables_dir, "sensor_log"))


def device_failure_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device failures joined into episodes, with the store's sales on the day before and after."""
    ensure_checkpoint_dir(spark)
    return episodes.device_failure_episodes(stored_silver(spark, tables_dir))


def order_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered version of each order and when it was current."""
    return history.order_version_history(bronze(spark, tables_dir), listing(spark, tables_dir))


def monthly_sales_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per region as they stood at each month end."""
    return history.monthly_sales_revisions(bronze(spark, tables_dir), listing(spark, tables_dir))


def room_reading_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room sensor readings without swaps, drifts and failures of the sensors."""
    use_utc(spark)
    return sensor_levels.room_reading_correction(read_raw(spark, tables_dir, "sensor_log"))


def distinct_orders_any_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a sketch of each delivery day, then tell the distinct orders of every span of months from them."""
    ensure_checkpoint_dir(spark)
    path = _run_folder(spark, "sketches")
    incremental.add_daily_sketches(bronze(spark, tables_dir), listing(spark, tables_dir), path)
    return sketches.distinct_orders_between(spark.read.parquet(path))
