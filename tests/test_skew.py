"""Hot keys: one order id or store holding a third of all rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from tillsense.operators import sampling, sequences
from tillsense.operators.dedup import dedup_orders

RAW = (
    "OrderID long, OrderTime string, Region string, StoreID long, SalesAmount double, Quantity int, "
    "Temperature double, AnomalyFlag int, AnomalyType string, Channel string, Notes string, source_file string"
)


def hot_feed(spark, n=3000):
    # Made-up raw rows: OrderID 7 repeats on a third of them, times shuffled.
    rng = random.Random(5)
    rows = []
    for i in range(n):
        oid = 7 if i % 3 == 0 else 10_000 + i
        minute = rng.randint(0, 59)
        rows.append((oid, f"2024-05-01 10:{minute:02d}:00", "North", 1001, float(i), 1, 20.0, 0, None, None, None, f"/f{i % 4}.csv"))
    return spark.createDataFrame(rows, RAW).repartition(8)


def test_hot_order_id_keeps_the_earliest_row(spark):
    feed = hot_feed(spark)
    got = {r.OrderID: r for r in dedup_orders(feed).collect()}
    hot = [r for r in feed.collect() if r.OrderID == 7]
    want = min(hot, key=lambda r: (r.OrderTime, r.SalesAmount))
    assert got[7].OrderTime == want.OrderTime and got[7].SalesAmount == want.SalesAmount
    assert len(got) == feed.select("OrderID").distinct().count()


def test_hot_key_is_limited_before_the_shuffle(spark):
    text = dedup_orders(hot_feed(spark))._jdf.queryExecution().executedPlan().toString()
    below_exchange = text.split("Exchange hashpartitioning(OrderID", 1)[1]
    assert "WindowGroupLimit" in below_exchange


def brute_force_runs(rows, min_readings=5):
    runs = []
    by_store: dict = {}
    for r in rows:
        by_store.setdefault(r[0], []).append(r)
    for store, items in by_store.items():
        items.sort(key=lambda r: (r[1], r[2]))
        current = []
        for r in items + [(store, None, None, None)]:
            t = r[3]
            valid = t is not None and not (isinstance(t, float) and math.isnan(t))
            if current and valid and t == current[-1][3]:
                current.append(r)
                continue
            if len(current) >= min_readings:
                runs.append((store, current[0][1], current[-1][1], len(current), current[0][3]))
            current = [r] if valid else []
    return Counter(runs)


def test_stuck_runs_on_a_hot_store(spark):
    # Made-up readings: store 1 holds a third of the rows and its sensor
    # sticks in long stretches that cross many hour chunks.
    rng = random.Random(9)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(6000):
        store = 1 if i % 3 == 0 else rng.randint(2, 40)
        ts = start + dt.timedelta(minutes=7 * i)
        t = 21.5 if (store == 1 and (i // 90) % 2 == 0) else round(rng.uniform(15, 25), 1)
        if i % 97 == 0:
            t = float("nan")
        rows.append((store, ts, i, t))
    df = spark.createDataFrame(rows, "StoreID long, OrderTime timestamp, OrderID long, Temperature double")
    got = Counter(tuple(r) for r in sequences.stuck_sensor_runs(df).collect())
    assert got == brute_force_runs(rows)
    assert any(k[0] == 1 and k[3] > 20 for k in got)


def test_sample_of_a_dominant_stratum(spark):
    # Made-up silver-like rows: one region holds a third of them.
    rows = [(i, "NORTH" if i % 3 == 0 else f"R{i % 11}") for i in range(9000)]
    df = spark.createDataFrame(rows, "OrderID long, Region string")
    got = Counter(r.Region for r in sampling.stratified_sample(df, "Region").collect())
    sizes = Counter(r[1] for r in rows)
    assert got == Counter({k: max(1, math.floor(0.01 * n + 0.5)) for k, n in sizes.items()})
