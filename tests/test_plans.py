"""Plan shapes: pruned scans, the expected shuffles, and no Python in the hot path."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillsense.config import SPLIT_BYTES
from tillsense.operators import analytics, audits, kpis, ranking, sequences
from tillsense.operators.cleaning import clean_orders
from tillsense.plans import jobs
from tillsense.streaming.messages import bronze_rows, decode


@pytest.fixture(autouse=True)
def uncached(spark):
    # Plans are read as written; a frame cached by another test would show up
    # as an in-memory scan with its own plan inside.
    spark.catalog.clearCache()


@pytest.fixture(scope="module")
def stored_silver(spark):
    path = tempfile.mkdtemp(prefix="silver-", dir="/tmp") + "/silver"
    jobs.silver(spark, data_dir("sf0.001")).write.parquet(path)
    return spark.read.parquet(path)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schema(df) -> list[str]:
    found = re.findall(r"ReadSchema: struct<([^>]*)>", plan(df))
    return [f.split(":")[0] for f in found[0].split(",")] if found else []


def shuffles(df) -> int:
    return plan(df).count("Exchange hashpartitioning") + plan(df).count("Exchange rangepartitioning") + plan(df).count("Exchange SinglePartition")


@pytest.mark.parametrize(
    "build,columns",
    [
        (kpis.monthly_sales, {"Region", "OrderTime", "SalesAmount", "Quantity"}),
        (kpis.anomaly_trend, {"StoreID", "OrderTime", "AnomalyFlag", "IsTempAnomaly", "SalesAmount"}),
        (kpis.anomaly_impact, {"AnomalyFlag", "IsTempAnomaly", "SalesAmount", "OrderID"}),
        (kpis.store_performance, {"StoreID", "SalesAmount", "AnomalyFlag"}),
    ],
)
def test_gold_kpis_read_only_their_columns(stored_silver, build, columns):
    assert set(read_schema(build(stored_silver))) <= columns


@pytest.mark.parametrize("build", [kpis.monthly_sales, kpis.anomaly_trend, kpis.anomaly_impact, kpis.store_performance, kpis.weighted_avg_sales])
def test_gold_kpis_shuffle_once(stored_silver, build):
    assert shuffles(build(stored_silver)) <= 2
    assert "PartialAggregate" in plan(build(stored_silver)) or "partial_" in plan(build(stored_silver))


def test_silver_is_one_shuffle(spark):
    bronze = jobs.bronze(spark, data_dir("sf0.001"))
    assert shuffles(clean_orders(bronze)) == 1


@pytest.mark.parametrize(
    "build",
    [
        analytics.store_scorecard,
        analytics.tier_anomaly_impact,
        analytics.temperature_outliers_zscore,
        ranking.top_stores_by_region,
        sequences.stuck_sensor_runs,
    ],
)
def test_no_python_in_plans(stored_silver, build):
    text = plan(build(stored_silver))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_raw_audits_have_no_python(spark):
    bronze = jobs.bronze(spark, data_dir("sf0.001"))
    for df in (audits.raw_quality_report(bronze), audits.duplicate_order_report(bronze)):
        assert "EvalPython" not in plan(df)


def test_jobs_that_read_silver_often_dedup_once(spark, tmp_path):
    order = (1, "2024-03-01 10:00:00", "East", 7, 5.0, 1, 20.0, 0, None, None, None, "/a.csv")
    columns = "OrderID long, OrderTime string, Region string, StoreID long, SalesAmount double, Quantity int, Temperature double, AnomalyFlag int, AnomalyType string, Channel string, Notes string, source_file string"
    spark.createDataFrame([order], columns).write.parquet(f"{tmp_path}/order_feed.parquet")
    reading = spark.createDataFrame([(1, 7, 21.0)], "reading_id long, StoreID long, Temperature double")
    reading.withColumn("read_at", F.timestamp_seconds(F.lit(1709287000))).write.parquet(f"{tmp_path}/sensor_log.parquet")
    for job in (jobs.order_room_readings, jobs.order_outlier_scores, jobs.device_failure_episodes):
        plan = job(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
        assert "row_number" not in plan, job.__name__


def test_a_filter_on_well_formed_parses_each_body_once(spark):
    messages = spark.createDataFrame([(1, None, "{}")], "message_id long, enqueued_at timestamp, body string")
    plan = bronze_rows(decode(messages))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
    assert plan.count("parseJson") == 1


def test_orders_are_read_in_small_splits(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for asked, used in (("134217728b", str(SPLIT_BYTES)), ("1g", str(SPLIT_BYTES)), ("512k", "512k")):
            spark.conf.set(key, asked)
            jobs.bronze(spark, data_dir("sf0.001"))
            assert spark.conf.get(key) == used
    finally:
        spark.conf.set(key, before)
