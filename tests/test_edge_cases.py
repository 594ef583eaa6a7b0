"""Cleaning and KPI rules on small hand-built orders, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import multiset
from tillsense.operators import kpis
from tillsense.operators.cleaning import clean_orders

SCHEMA = (
    "OrderID bigint, OrderTime string, Region string, StoreID string, SalesAmount double, "
    "Quantity int, Temperature double, AnomalyFlag int, AnomalyType string"
)
NAN = float("nan")
ROWS = [
    (1, "2024-01-31 23:59:59", "north", "S1", 30000.00, 3, 0.0, 0, None),
    (1, "2024-01-31 23:59:59", "north", "S1", 30000.00, 3, 0.0, 0, None),
    (2, "2024-02-01 00:00:00", "North", "S1", 20000.00, 2, 35.0, 1, "DeviceFailure"),
    (3, "2024-02-01 08:00:00", "SOUTH", "S2", 50000.00, 5, -0.1, 1, "SensorDrift"),
    (4, "2024-02-01 09:00:00", "south", "S2", 0.01, 1, 35.1, 1, "DeviceFailure"),
    (4, "2024-02-02 09:00:00", "south", "S2", 999.00, 9, 20.0, 0, None),
    (5, "2024-02-29 12:00:00", "East", "S3", 20000.00, 4, None, 0, "None"),
    (6, "2024-02-29 13:00:00", None, "S4", 20000.01, 1, 40.0, None, None),
    (7, None, "west", "S5", None, None, NAN, 0, None),
    (None, "2024-03-01 10:00:00", "west", "S6", 10.00, 1, 20.0, 0, None),
    (None, "2024-03-01 11:00:00", "west", "S6", 20.00, 2, 20.0, 0, None),
]


@pytest.fixture(scope="module")
def silver(spark):
    return clean_orders(spark.createDataFrame(ROWS, SCHEMA)).cache()


def test_silver_keeps_one_row_per_order_and_earliest_time(silver):
    rows = {r.OrderID: r for r in silver.collect()}
    assert len(silver.collect()) == 8
    assert rows[4].SalesAmount == 0.01  # the earlier of two versions
    assert rows[None].SalesAmount == 10.00  # null ids collapse into one row
    assert {k for k, r in rows.items() if r.IsTempAnomaly == 1} == {3, 4, 6, 7}
    assert {k for k, r in rows.items() if r.AnomalyType == "None"} == {1, 5, 6, 7, None}
    assert rows[6].Region is None and rows[1].Region == "NORTH"


def test_time_parse_forms(spark):
    from tillsense.functions.times import parse_feed_time

    texts = ["2024-01-02", "2024-01-02 03:04:05", "2024-01-02T03:04:05.678", "02/01/2024 03:04", "not-a-time", "", "2024-02-30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_feed_time("t").alias("ts"))
    got = [r.ts for r in df.collect()]
    assert got[:3] == [dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5, 678000)]
    assert got[3:] == [None, None, None, None]


def test_strict_time_raises(spark):
    df = spark.createDataFrame([(1, "not-a-time", "x", "S", 1.0, 1, 1.0, 0, None)], SCHEMA)
    with pytest.raises(Exception):
        clean_orders(df, strict_time=True).collect()


def test_monthly_sales(silver):
    got = {(r.Region, r.Month): (r.TotalSales, r.UnitsSold) for r in kpis.monthly_sales(silver).collect()}
    jan, feb, mar = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    assert got == {
        ("NORTH", jan): (30000.00, 3),
        ("NORTH", feb): (20000.00, 2),
        ("SOUTH", feb): (50000.01, 6),
        ("EAST", feb): (20000.00, 4),
        (None, feb): (20000.01, 1),
        ("WEST", mar): (10.00, 1),
        ("WEST", None): (None, None),
    }


def test_anomaly_impact_has_three_rows(silver):
    got = {r.AnomalyDetected: (r.TotalSales, r.Orders) for r in kpis.anomaly_impact(silver).collect()}
    assert got == {True: (70000.01, 4), False: (50010.00, 2), None: (20000.01, 1)}


def test_store_tiers_are_strict(silver):
    got = {r.StoreID: (r.TotalSales, r.Tier) for r in kpis.store_performance(silver).collect()}
    assert got == {
        "S1": (50000.00, "Medium"),
        "S2": (50000.01, "High"),
        "S3": (20000.00, "Low"),
        "S4": (20000.01, "Medium"),
        "S5": (None, "Low"),
        "S6": (10.00, "Low"),
    }


def test_weighted_average(silver):
    (row,) = kpis.weighted_avg_sales(silver).collect()
    assert row.WeightedAvgSales == pytest.approx(150000.02 / 3)


def test_weighted_average_without_anomalies_is_one_null_row(silver):
    quiet = silver.withColumn("AnomalyFlag", F.lit(0))
    assert [r.WeightedAvgSales for r in kpis.weighted_avg_sales(quiet).collect()] == [None]


def test_null_store_total_still_weighs(spark):
    rows = [(1, "2024-01-01", "N", "A", None, 1, 1.0, 2, None), (2, "2024-01-01", "N", "B", 10.0, 1, 1.0, 2, None)]
    silver = clean_orders(spark.createDataFrame(rows, SCHEMA))
    (row,) = kpis.weighted_avg_sales(silver).collect()
    assert row.WeightedAvgSales == pytest.approx(20.0 / 4)


def test_extra_column_reaches_silver_not_gold(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("Till", F.lit("t1"))
    silver = clean_orders(df)
    assert "Till" in silver.columns
    assert "Till" not in kpis.monthly_sales(silver).columns


def test_boolean_flag_is_summed_as_int(spark):
    schema = SCHEMA.replace("AnomalyFlag int", "AnomalyFlag boolean")
    rows = [(1, "2024-01-01", "N", "A", 1.0, 1, 1.0, True, None), (2, "2024-01-01", "N", "A", 1.0, 1, 1.0, False, None)]
    silver = clean_orders(spark.createDataFrame(rows, schema))
    assert kpis.anomaly_trend(silver).first().SystemAnomalies == 1


def test_missing_column_is_named(spark):
    from tillsense.sources.schema import MissingColumns

    with pytest.raises(MissingColumns, match="Temperature"):
        clean_orders(spark.createDataFrame(ROWS, SCHEMA).drop("Temperature"))


def test_results_do_not_depend_on_partitioning(spark, silver):
    shuffled = clean_orders(spark.createDataFrame(ROWS[::-1], SCHEMA).repartition(7))
    assert multiset(shuffled.collect()) == multiset(silver.collect())
