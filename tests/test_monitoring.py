"""Change points, outlier scores, store segments and forecasts on planted signals."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from tillsense.operators import monitoring

SILVER = (
    "OrderID long, OrderTime timestamp, Region string, StoreID long, SalesAmount double, Quantity int, "
    "Temperature double, AnomalyFlag int, AnomalyType string, IsTempAnomaly int"
)


def orders(spark, rows):
    return spark.createDataFrame(rows, SILVER)


def test_level_shift_is_found_once(spark):
    # Made-up readings: 40 days around 20 degrees, then 40 days around 26.
    rng = random.Random(1)
    start = dt.datetime(2024, 1, 1, 12)
    rows = []
    for day in range(80):
        level = 20.0 if day < 40 else 26.0
        for k in range(5):
            t = level + rng.uniform(-0.5, 0.5)
            rows.append((day * 10 + k, start + dt.timedelta(days=day, minutes=k), "N", 7, 10.0, 1, t, 0, "None", 0))
    found = monitoring.sensor_changepoints(orders(spark, rows)).collect()
    assert len(found) == 1
    assert abs((found[0].Day - dt.date(2024, 2, 10)).days) <= 1
    assert found[0].shift == pytest.approx(6.0, abs=0.5)


def test_drift_onset_is_found(spark):
    # made-up readings that rise by a tenth of a degree a day from day 100 on
    rng, start = random.Random(5), dt.datetime(2024, 1, 1, 12)
    rows = [
        (d * 10 + k, start + dt.timedelta(days=d, minutes=k), "N", 7, 10.0, 1, 20.0 + 0.1 * max(d - 100, 0) + rng.uniform(-1, 1), 0, "None", 0)
        for d in range(200)
        for k in range(9)
    ]
    found = monitoring.sensor_changepoints(orders(spark, rows)).collect()
    assert [r.kind for r in found] == ["drift"]
    assert abs((found[0].Day - dt.date(2024, 4, 10)).days) <= 5 and found[0].slope == pytest.approx(0.1, abs=0.01)


def test_steady_sensor_has_no_change(spark):
    rng = random.Random(2)
    start = dt.datetime(2024, 1, 1, 12)
    rows = [
        (d * 10 + k, start + dt.timedelta(days=d, minutes=k), "N", 7, 10.0, 1, 20.0 + rng.uniform(-1, 1), 0, "None", 0)
        for d in range(60)
        for k in range(4)
    ]
    assert monitoring.sensor_changepoints(orders(spark, rows)).count() == 0


def test_planted_outlier_scores_highest(spark):
    # Made-up orders: ordinary ones plus one with a hundredfold amount.
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 1, 9)
    rows = [
        (i, start + dt.timedelta(hours=rng.randint(0, 8), days=i % 20), "N", 5, rng.uniform(10, 30), rng.randint(1, 3),
         rng.uniform(18, 22), 0, "None", 0)
        for i in range(200)
    ]
    rows.append((999, start, "N", 5, 2000.0, 2, 20.0, 0, "None", 0))
    rows.append((1000, None, "N", 5, None, None, None, None, "None", 0))
    scores = {r.OrderID: r for r in monitoring.order_outlier_scores(orders(spark, rows)).collect()}
    top = max(scores.values(), key=lambda r: r.score)
    assert top.OrderID == 999 and top.top_feature == "SalesAmount"
    assert scores[1000].score == 0.0
    assert len(scores) == len(rows)
