"""As-of readings, failure episodes and order versions on small made-up rows, one store holding most of them."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tillsense.operators import episodes, history, readings

START = dt.datetime(2024, 3, 1)
ORDER = "OrderID long, OrderTime timestamp, StoreID long, SalesAmount double, Temperature double, IsTempAnomaly int, AnomalyFlag int, AnomalyType string"


def made_up_orders(spark, n=1500, seed=4):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        store = rng.choice([1, 1, 1, 1, 2, 3, None])
        time = START + dt.timedelta(minutes=rng.randrange(9000)) if rng.random() > 0.02 else None
        failed = rng.random() < 0.08
        rows.append((k, time, store, rng.choice([None, 10.25, -3.5, 99.99]), 20.0, 0, int(failed), "DeviceFailure" if failed else rng.choice([None, "None"])))
    return rows, spark.createDataFrame(rows, ORDER).repartition(6)


def test_latest_reading_of_each_order(spark):
    rng = random.Random(9)
    rows, orders = made_up_orders(spark)
    log = []
    for k in range(700):
        value = rng.choice([18.0, 21.5, None, float("nan"), -999.0, 60.0, 61.0])
        log.append((k, rng.choice([1, 1, 2, None]), START + dt.timedelta(minutes=10 * rng.randrange(1000)), value))
    found = readings.order_room_readings(orders, spark.createDataFrame(log, "reading_id long, StoreID long, read_at timestamp, Temperature double")).collect()
    expected = {}
    for order, time, store, *_ in rows:
        usable = [(at, i, t) for i, s, at, t in log if time and s == store and s and t is not None and -50 <= t <= 60 and time - dt.timedelta(hours=24) <= at <= time]
        expected[order] = max(usable, default=(None, None, None))
    assert len(found) == len(rows)
    assert {r.OrderID: (r.read_at, r.reading_id, r.room_temperature) for r in found} == expected


def test_no_task_of_the_reading_join_holds_a_whole_store(spark):
    _, orders = made_up_orders(spark, 10)
    log = spark.createDataFrame([(1, 1, START, 20.0)], "reading_id long, StoreID long, read_at timestamp, Temperature double").repartition(2)
    plan = readings.order_room_readings(orders, log)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    by_store = [k for k, line in enumerate(lines) if re.search(r"Exchange hashpartitioning\(StoreID#\d+L, \d+\)", line)]
    assert by_store and all("Aggregate" in "".join(lines[k + 1 : k + 4]) for k in by_store)


def test_episodes_and_sales_around_them(spark):
    rows, orders = made_up_orders(spark)
    expected = set()
    for store in (1, 2, 3):
        times = sorted(r[1] for r in rows if r[2] == store and r[1] and r[6])
        groups = []
        for t in times:
            if groups and t - groups[-1][-1] <= dt.timedelta(minutes=60):
                groups[-1].append(t)
            else:
                groups.append([t])
        day = dt.timedelta(hours=24)
        own = [(r[1], r[3] or 0) for r in rows if r[2] == store and r[1]]
        for g in groups:
            before = sum(x for t, x in own if g[0] - day <= t < g[0])
            after = sum(x for t, x in own if g[-1] < t <= g[-1] + day)
            expected.add((store, g[0], g[-1], len(g), round(before, 2), round(after, 2)))
    assert {tuple(r) for r in episodes.device_failure_episodes(orders).collect()} == expected
    assert episodes.device_failure_episodes(orders.limit(0)).count() == 0


def test_versions_follow_files_and_only_changes_count(spark):
    columns = "OrderID long, OrderTime string, Region string, StoreID long, SalesAmount double, Quantity int, Temperature double, AnomalyFlag int, AnomalyType string, source_file string"
    base = [7, "2024-03-01", "North", 1, 5.0, 1, float("nan"), None, None]

    def row(file, **changes):
        names = [c.split()[0] for c in columns.split(", ")]
        return tuple(changes.get(name, value) for name, value in zip(names, [*base, file], strict=True))

    drops = [row("unlisted"), row("b"), row("a", SalesAmount=6.0), row("a", SalesAmount=6.0), row("c", SalesAmount=6.0, Region="NORTH"), row("d"), row("d", OrderID=None)]
    listing = [("b", START), ("a", START + dt.timedelta(days=1)), ("c", START + dt.timedelta(days=40)), ("d", START + dt.timedelta(days=41))]
    drops, listing = spark.createDataFrame(drops, columns), spark.createDataFrame(listing, "path string, modification_time timestamp")
    found = history.order_version_history(drops, listing).orderBy("version").collect()
    assert [(r.version, r.source_file, r.valid_from, r.valid_to, r.is_current) for r in found] == [
        (1, "unlisted", None, START + dt.timedelta(days=1), False),
        (2, "a", START + dt.timedelta(days=1), START + dt.timedelta(days=41), False),
        (3, "d", START + dt.timedelta(days=41), None, True),
    ]
    ends = history.monthly_sales_revisions(drops, listing).orderBy("reported_at").select(F.date_format("reported_at", "MM"), "TotalSales", "UnitsSold")
    assert [tuple(r) for r in ends.collect()] == [("04", 6.0, 1), ("05", 5.0, 1)]
