"""Sampling, approximate aggregates and chunked sequences against brute force."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, multiset
from tillsense.functions.times import parse_feed_time
from tillsense.operators import kpis, sampling, sequences, sketches
from tillsense.operators.audits import heavy_hitter_stores
from tillsense.plans import jobs


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def silver(spark, tables):
    return jobs.silver(spark, tables).cache()


def test_stratified_sample_counts_are_exact(spark, silver):
    sample = sampling.stratified_sample(silver, "Region").collect()
    sizes = {r["Region"]: r["count"] for r in silver.groupBy("Region").count().collect()}
    got = Counter(r.Region for r in sample)
    for region, n in sizes.items():
        assert got[region] == max(1, math.floor(0.01 * n + 0.5))
    assert len({r.OrderID for r in sample}) == len(sample)
    assert {r.Region: r.stratum_rows for r in sample} == {k: sizes[k] for k in got}


def test_stratified_sample_rows_come_from_silver_and_repeat(spark, silver):
    a = sampling.stratified_sample(silver, "Region", seed=7)
    b = sampling.stratified_sample(silver.repartition(5), "Region", seed=7)
    assert multiset(a.collect()) == multiset(b.collect())
    assert a.drop("stratum_rows").exceptAll(silver).count() == 0


def test_stratified_sample_with_tiny_buckets(spark, silver):
    # Few buckets force many rows into the ranked boundary bucket.
    sample = sampling.stratified_sample(silver, "Region", buckets=2).collect()
    sizes = {r["Region"]: r["count"] for r in silver.groupBy("Region").count().collect()}
    got = Counter(r.Region for r in sample)
    assert all(got[k] == max(1, math.floor(0.01 * n + 0.5)) for k, n in sizes.items())


def rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    tol = math.ceil(0.01 * n)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_store_sales_percentiles_within_rank_error(spark, silver):
    totals = [r.TotalSales for r in kpis.store_performance(silver).collect() if r.TotalSales is not None]
    row = sketches.approx_store_sales_percentiles(kpis.store_performance(silver)).first()
    assert row.p50 <= row.p90 <= row.p99
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert rank_ok(totals, v, q)


def test_temperature_median_within_rank_error(spark, silver):
    readings: dict = {}
    for r in silver.where(F.col("StoreID").isNotNull()).select("StoreID", "Temperature").collect():
        t = r.Temperature
        if t is not None and not math.isnan(t) and -50 <= t <= 60:
            readings.setdefault(r.StoreID, []).append(t)
    got = {r.StoreID: r for r in sketches.approx_temperature_median_by_store(silver).collect()}
    assert set(got) == set(readings)
    for store, values in readings.items():
        assert got[store].readings == len(values)
        assert rank_ok(values, got[store].median_temp, 0.5)


def test_distinct_orders_within_five_percent(spark, tables):
    feed = jobs.bronze(spark, tables)
    exact = {
        r.Month: r.n
        for r in feed.where(F.col("OrderID").isNotNull())
        .select(F.date_trunc("month", parse_feed_time("OrderTime")).alias("Month"), "OrderID")
        .where(F.col("Month").isNotNull())
        .groupBy("Month")
        .agg(F.count_distinct("OrderID").alias("n"))
        .collect()
    }
    got = {r.Month: r.distinct_orders for r in sketches.approx_distinct_orders_by_month(feed).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_heavy_hitters_bounds(spark, tables):
    feed = jobs.bronze(spark, tables)
    n = feed.count()
    counts = {r.StoreID: r["count"] for r in feed.groupBy("StoreID").count().collect() if r.StoreID is not None}
    got = {r.StoreID: r.share for r in heavy_hitter_stores(feed).collect()}
    for store, c in counts.items():
        share = c / n
        if share >= 0.01:
            assert store in got and abs(got[store] - share) <= 0.001
        if share < 0.009:
            assert store not in got


@pytest.mark.parametrize("chunk", ["minute", "day", "month"])
def test_stuck_runs_do_not_depend_on_chunking(spark, silver, chunk):
    hourly = multiset(sequences.stuck_sensor_runs(silver).collect())
    assert multiset(sequences.stuck_sensor_runs(silver, chunk=chunk).collect()) == hourly


def test_stuck_runs_on_made_up_rows(spark):
    # Made-up readings: a run of six 20.0 split by chunk borders, a NaN that
    # breaks a run, and a short run that is too short to report.
    rows = [(1, f"2024-01-01 0{h}:{m:02d}:00", i, 20.0) for i, (h, m) in enumerate([(0, 58), (0, 59), (1, 0), (1, 1), (2, 0), (3, 0)])]
    rows += [(1, "2024-01-01 04:00:00", 10, float("nan")), (1, "2024-01-01 05:00:00", 11, 21.0)]
    rows += [(2, f"2024-01-02 00:0{i}:00", 20 + i, 5.0) for i in range(4)]
    df = spark.createDataFrame(rows, "StoreID long, t string, OrderID long, Temperature double").select(
        "StoreID", F.to_timestamp("t").alias("OrderTime"), "OrderID", "Temperature"
    )
    got = [(r.StoreID, r.readings, r.Temperature) for r in sequences.stuck_sensor_runs(df).collect()]
    assert got == [(1, 6, 20.0)]
