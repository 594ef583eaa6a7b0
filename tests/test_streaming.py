"""Streaming jobs on made-up broker messages: quarantine, restarts, first arrival."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
import time

from tillsense.streaming import jobs as streaming
from tillsense.streaming.messages import decode
from tillsense.streaming.readings import start_order_room_readings, streamed_order_readings

SCHEMA = "message_id long, lane int, seq_no long, enqueued_at timestamp, body string"


def body(order_id, amount=10.0, when="2024-12-01T10:00:00.000Z", flag=0, region="north"):
    return json.dumps(
        {"OrderID": order_id, "OrderTime": when, "Region": region, "StoreID": 5, "SalesAmount": amount,
         "Quantity": 1, "Temperature": 20.0, "AnomalyFlag": flag, "AnomalyType": None}
    )


# Made-up messages for the test: good bodies, a producer retry, and
# malformed ones (cut-off JSON, empty text, a ping, an amount given as text).
FIRST = [
    (10, 0, 1, body(1)),
    (11, 0, 2, '{"OrderID": 2, "Order'),
    (12, 1, 1, ""),
    (13, 1, 2, "ping"),
    (14, 0, 3, '{"OrderID": 3, "SalesAmount": "18,48"}'),
    (16, 1, 3, body(4, amount=7.0)),
]
SECOND = [
    (15, 0, 4, body(4, amount=99.0)),  # smaller id than 16: it is the first arrival of order 4
    (17, 0, 5, body(1)),  # a retry of order 1
    (18, 1, 4, body(5, when="2024-12-02 08:00:00", region="South")),
]


def write_batch(spark, inbox, rows, index):
    base = dt.datetime(2024, 12, 1, 10)
    df = spark.createDataFrame(
        [(m, lane, seq, base + dt.timedelta(seconds=m), b) for m, lane, seq, b in rows], SCHEMA
    ).coalesce(1)
    staging = tempfile.mkdtemp(prefix="msgs-", dir="/tmp")
    df.write.mode("overwrite").parquet(staging + "/p")
    part = [f for f in os.listdir(staging + "/p") if f.endswith(".parquet")][0]
    target = os.path.join(inbox, f"messages-{index}.parquet")
    os.replace(os.path.join(staging, "p", part), target)
    stamp = time.time() + index
    os.utime(target, (stamp, stamp))


def run_twice(spark, start):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    inbox, out, checkpoint = root + "/inbox", root + "/out", root + "/checkpoint"
    os.makedirs(inbox)
    for i, rows in enumerate((FIRST, SECOND)):
        write_batch(spark, inbox, rows, i)
        messages = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(inbox)
        start(messages, out, checkpoint).awaitTermination()
    return root, inbox, out, checkpoint


def test_bronze_and_quarantine_hold_each_message_once(spark):
    def start(m, o, c):
        return streaming.start_bronze_ingest(m, o + "/bronze", o + "/quarantine", c, availableNow=True)

    root, inbox, out, checkpoint = run_twice(spark, start)
    bronze = streaming.read_stream_table(spark, out + "/bronze", streaming.BRONZE_STREAM_SCHEMA)
    quarantine = streaming.read_stream_table(spark, out + "/quarantine", streaming.QUARANTINE_SCHEMA)
    good = sorted(r.message_id for r in bronze.collect())
    bad = sorted(r.message_id for r in quarantine.collect())
    assert good == [10, 15, 16, 17, 18]
    assert bad == [11, 12, 13, 14]
    # A restart with nothing new changes nothing.
    messages = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(inbox)
    start(messages, out, checkpoint).awaitTermination()
    assert sorted(r.message_id for r in streaming.read_stream_table(spark, out + "/bronze", streaming.BRONZE_STREAM_SCHEMA).collect()) == good


def test_silver_merge_keeps_the_first_arrival(spark):
    _, _, out, _ = run_twice(spark, lambda m, o, c: streaming.start_silver_merge(m, o, c, availableNow=True))
    rows = {r.OrderID: r for r in streaming.read_stream_table(spark, out, streaming.SILVER_SCHEMA).collect()}
    assert sorted(rows) == [1, 4, 5]
    assert rows[4].message_id == 15 and rows[4].SalesAmount == 99.0
    assert rows[1].message_id == 10
    assert rows[5].Region == "SOUTH" and rows[5].OrderTime == dt.datetime(2024, 12, 2, 8)


def test_running_sales_count_each_order_by_its_first_arrival(spark):
    _, _, out, _ = run_twice(spark, lambda m, o, c: streaming.start_region_day_sales(m, o, c, availableNow=True))
    rows = {(r.Region, str(r.Day)): (r.orders, r.TotalSales, r.UnitsSold) for r in streaming.region_day_sales(spark, out).collect()}
    assert rows == {("NORTH", "2024-12-01"): (2, 109.0, 2), ("SOUTH", "2024-12-02"): (1, 10.0, 1)}


def test_hourly_anomalies_follow_the_first_arrival(spark):
    # Made-up messages: order 7 comes again in a later file with a smaller
    # message_id, another hour and no flag, so its first row counts no more.
    batches = [
        [(21, 0, 1, body(6, flag=1)), (22, 0, 2, body(7, flag=1, when="2024-12-01T12:00:00Z"))],
        [(20, 1, 1, body(7, amount=3.0)), (23, 0, 3, body(6, flag=0))],
    ]
    for every in (1, 1000):
        out = run_batches(spark, batches, lambda m, o, c: streaming.start_store_hourly_anomalies(m, o, c, fold_every=every, availableNow=True))
        rows = [tuple(r) for r in streaming.store_hourly_anomalies(spark, out).collect()]
        assert rows == [(5, dt.datetime(2024, 12, 1, 10), 2, 1, 0, 13.0)]


def more_messages():
    # Made-up flagged orders of one store-hour spread over several files, so
    # the alert count crosses the threshold in a later batch.
    rows = []
    for i in range(6):
        rows.append([(100 + i, 0, i, body(50 + i, flag=1, when="2024-12-03T09:1%d:00Z" % i))])
    return rows


def run_batches(spark, batches, start):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    inbox, out, checkpoint = root + "/inbox", root + "/out", root + "/checkpoint"
    os.makedirs(inbox)
    for i, rows in enumerate(batches):
        write_batch(spark, inbox, rows, i)
    messages = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(inbox)
    start(messages, out, checkpoint).awaitTermination()
    return out


def test_folded_deltas_give_the_same_reports(spark):
    batches = [FIRST, SECOND] + more_messages()
    reports = []
    for every in (1, 1000):
        out = run_batches(spark, batches, lambda m, o, c: streaming.start_anomaly_alerts(m, o, c, fold_every=every, availableNow=True))
        alerts = [tuple(r) for r in streaming.anomaly_alerts(spark, out).collect()]
        out = run_batches(spark, batches, lambda m, o, c: streaming.start_arrival_lag_report(m, o, c, fold_every=every, availableNow=True))
        lag = sorted(tuple(r) for r in streaming.arrival_lag_report(spark, out).collect())
        reports.append((alerts, lag))
    assert reports[0] == reports[1]
    alerts = reports[0][0]
    assert len(alerts) == 1 and alerts[0][2] == 6 and alerts[0][3] == 102


def test_first_arrivals_decide_whatever_order_messages_come_in(spark):
    # Made-up messages: one flagged order delivered three times with falling ids, two more flagged orders after it.
    when = "2024-12-01T10:00:00Z"
    batches = [[(30, 0, 1, body(7, flag=1, when=when))], [(29, 0, 2, body(7, flag=1, when=when))], [(28, 0, 3, body(7, flag=1, when=when))]]
    more = [[(31, 0, 4, body(8, flag=1, when=when))], [(27, 0, 5, body(9, flag=1, when=when))]]

    def alerts(batches):
        out = run_batches(spark, batches, lambda m, o, c: streaming.start_anomaly_alerts(m, o, c, availableNow=True))
        raised = streaming.read_stream_table(spark, out + "/alerts", streaming.STORE_HOUR).count()
        return raised, [(r.flagged, r.first_alert_message) for r in streaming.anomaly_alerts(spark, out).collect()]

    assert alerts(batches) == (0, [])
    assert alerts(batches + more) == (1, [(3, 31)])
    out = run_batches(spark, batches, lambda m, o, c: streaming.start_arrival_lag_report(m, o, c, availableNow=True))
    assert [(r.messages, r.retries) for r in streaming.arrival_lag_report(spark, out).collect()] == [(3, 2)]


@pytest.mark.parametrize("readings_first", [True, False])
def test_readings_and_orders_may_come_in_any_order(spark, readings_first):
    # made-up messages of store 5 and readings of its room; one reading comes after the order that it belongs to
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    log = [(1, 5, dt.datetime(2024, 11, 30, 20), 18.0), (2, 5, dt.datetime(2024, 12, 1, 9), 19.0), (3, 5, dt.datetime(2024, 12, 1, 9, 30), None), (4, 6, dt.datetime(2024, 12, 1, 9), 25.0)]
    schema = "reading_id long, StoreID long, read_at timestamp, Temperature double"
    os.makedirs(root + "/messages")
    orders = [[(1, 0, 1, body(1, when="2024-12-01T08:00:00Z"))], [(2, 0, 2, body(2, when="2024-12-01T10:00:00Z")), (3, 0, 3, body(3, when="2024-12-03T10:00:00Z"))]]

    def run(k):
        spark.createDataFrame(log[2 * k : 2 * k + 2] if readings_first else log[::-1][2 * k : 2 * k + 2], schema).coalesce(1).write.mode("append").parquet(root + "/log")
        write_batch(spark, root + "/messages", orders[k if readings_first else 1 - k], k)
        messages = spark.readStream.schema(SCHEMA).parquet(root + "/messages")
        arriving = spark.readStream.schema(schema).parquet(root + "/log")
        start_order_room_readings(messages, arriving, root + "/out", root + "/checkpoint", availableNow=True).awaitTermination()

    run(0)
    run(1)
    run_again = {r.OrderID: r.reading_id for r in streamed_order_readings(spark, root + "/out").collect()}
    assert run_again == {1: 1, 2: 2, 3: None}


def test_messages_are_told_by_their_declared_fields_only(spark):
    # Made-up bodies: one object each, then what isn't one.
    good = ['{"OrderID":1}', ' {}', '{"SalesAmount":1.25,"other":{"OrderID":"a"}}', '{"Quantity":null}']
    bad = ['[{"OrderID":1}]', '{"OrderID":1},{}', '{"OrderID":1.5}', '{"SalesAmount":true}', '{"Region":["a"]}', '"{}"', "null"]
    rows = [(k, 0, k, None, body) for k, body in enumerate(good + bad)]
    decoded = decode(spark.createDataFrame(rows, SCHEMA))
    assert [r.well_formed for r in decoded.orderBy("message_id").collect()] == [True] * len(good) + [False] * len(bad)
    # the schema of the whole object, which takes as long as parsing it, isn't built
    assert "$[0]," not in decoded._jdf.queryExecution().optimizedPlan().toString()
