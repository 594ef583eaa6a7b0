"""Invariants across tables: totals agree, grains roll up, reruns change nothing."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillsense.operators import analytics, kpis
from tillsense.plans import jobs


@pytest.fixture(scope="module")
def silver(spark):
    return jobs.silver(spark, data_dir("sf0.001")).cache()


def cents(value) -> int:
    return int((Decimal(str(value)) * 100).to_integral_value())


def test_sales_totals_agree_across_gold(silver):
    exact = silver.agg(F.sum(F.col("SalesAmount").cast("decimal(18,2)"))).first()[0]
    want = int(exact * 100)
    for df, column in (
        (kpis.monthly_sales(silver), "TotalSales"),
        (kpis.anomaly_trend(silver), "Sales"),
        (kpis.anomaly_impact(silver), "TotalSales"),
        (kpis.store_performance(silver), "TotalSales"),
    ):
        assert sum(cents(r[column]) for r in df.collect() if r[column] is not None) == want


def test_days_roll_up_to_months(silver):
    monthly = {(r.Region, r.Month): cents(r.TotalSales) for r in kpis.monthly_sales(silver).collect() if r.TotalSales is not None and r.Month is not None}
    rolled: dict = {}
    for r in kpis.daily_sales_by_region(silver).collect():
        if r.Day is not None and r.TotalSales is not None:
            key = (r.Region, r.Day.replace(day=1))
            rolled[key] = rolled.get(key, 0) + cents(r.TotalSales)
    assert {(k[0], k[1]): v for k, v in rolled.items()} == {(k[0], k[1].date()): v for k, v in monthly.items()}


def test_tier_split_adds_up_to_impact(silver):
    impact = {r.AnomalyDetected: (cents(r.TotalSales), r.Orders) for r in kpis.anomaly_impact(silver).collect()}
    split: dict = {}
    for r in analytics.tier_anomaly_impact(silver).collect():
        s, o = split.get(r.AnomalyDetected, (0, 0))
        split[r.AnomalyDetected] = (s + (cents(r.TotalSales) if r.TotalSales is not None else 0), o + r.Orders)
    assert split == impact


HEADER = "OrderID,OrderTime,Region,StoreID,SalesAmount,Quantity,Temperature,AnomalyFlag,AnomalyType,Channel,Notes\n"
