"""Structured Streaming jobs over the order-message stream.

Every job takes a streaming DataFrame of broker messages, writes through a
checkpointed ``foreachBatch`` sink and returns the ``StreamingQuery``. A
restart from the same checkpoint resumes after the last committed batch;
a batch cut short is replayed and its idempotent write replaces itself.

Late messages count however late they are, except in ``start_silver_dedup``.
What earlier batches brought is kept in tables split into OrderID blocks, and
a batch reads only the blocks it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillsense.config import ensure_checkpoint_dir
from tillsense.functions.money import as_money
from tillsense.functions.times import calendar_day, parse_message_time
from tillsense.operators.dedup import keep_first
from tillsense.sources.schema import MESSAGE_FIELDS
from tillsense.streaming.messages import bronze_rows, clean_message_orders, decode, quarantine_rows
from tillsense.streaming.sinks import (
    FOLD_EVERY,
    append_batch,
    fold_deltas,
    in_partitions,
    path_exists,
    summed_deltas,
    upsert_partitions,
)

# OrderIDs per block of the merged silver table. Ids grow with order time, so
# a micro-batch touches few blocks and the merge rewrites only those. They leave
# gaps (one in about 1,400 is in use), and every block is a folder of its own.
ORDER_BLOCK = 1 << 26

BRONZE_STREAM_SCHEMA = StructType(
    [StructField("message_id", LongType()), StructField("enqueued_at", TimestampType())] + MESSAGE_FIELDS.fields
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("enqueued_at", TimestampType()),
        StructField("lane", IntegerType()),
        StructField("seq_no", LongType()),
        StructField("body", StringType()),
    ]
)

def _start(df: DataFrame, handler, checkpoint: str, **trigger) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_stream_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows written by a streaming job, without the sink's bookkeeping columns."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


# -- bronze ---------------------------------------------------------------


def start_bronze_ingest(messages: DataFrame, bronze_path: str, quarantine_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Decode messages into bronze rows; malformed ones go to the quarantine.

    Each micro-batch is decoded once (persisted for its two writes). Output
    and quarantine together hold every message exactly once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch).persist()
        try:
            append_batch(bronze_rows(decoded), bronze_path, batch_id)
            append_batch(quarantine_rows(decoded), quarantine_path, batch_id)
        finally:
            decoded.unpersist()

    return _start(messages, handle, checkpoint, **trigger)


# -- silver ---------------------------------------------------------------

SILVER_COLUMNS = [f.name for f in MESSAGE_FIELDS.fields] + ["IsTempAnomaly", "message_id", "enqueued_at"]


def first_arrivals(batch: DataFrame) -> DataFrame:
    """Cleaned well-formed orders of a batch, one per OrderID: the smallest message_id."""
    rows = clean_message_orders(bronze_rows(decode(batch))).where(F.col("OrderID").isNotNull())
    return keep_first(rows.select(*SILVER_COLUMNS), ["OrderID"], [F.col("message_id")])


def start_silver_merge(messages: DataFrame, silver_path: str, checkpoint: str, block: int = ORDER_BLOCK, **trigger) -> StreamingQuery:
    """Merge streamed orders into silver by OrderID; the first arrival wins.

    The merge keeps the row with the smaller message_id, so it gives the
    same table whatever order batches come in and however often one is
    replayed.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = first_arrivals(batch).withColumn("order_block", F.floor(F.col("OrderID") / block))
        upsert_partitions(first, silver_path, ["OrderID"], "order_block", keep="min:message_id")

    return _start(messages, handle, checkpoint, **trigger)


# -- running aggregates ---------------------------------------------------


def _changes(first: DataFrame, orders_path: str, batch_id: int) -> DataFrame:
    """What a batch changes among first arrivals: new rows with ``sign`` 1, rows they replace with -1.

    ``first`` holds the batch's own first arrivals. They are compared with
    what earlier batches stored, so a replayed batch gives the same changes.
    """
    spark = first.sparkSession
    if not path_exists(spark, orders_path):
        return first.withColumn("sign", F.lit(1))
    blocks = [r[0] for r in first.select("order_block").distinct().collect()]
    stored = spark.read.parquet(orders_path).where(in_partitions("order_block", blocks) & (F.col("batch_id") < batch_id))
    stored = stored.select(*first.columns).join(first.select("OrderID"), "OrderID", "left_semi")
    stored = keep_first(stored, ["OrderID"], [F.col("message_id")])
    known = stored.select("OrderID", F.col("message_id").alias("_known"))
    added = first.join(known, "OrderID", "left").where("_known IS NULL OR message_id < _known").drop("_known")
    replaced = stored.join(added.select("OrderID"), "OrderID", "left_semi")
    return added.withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1)))


def _net_sum(value: Column) -> Column:
    return F.sum(F.when(F.col("sign") < 0, -value).otherwise(value))


def _net_count(condition: Column) -> Column:
    return _net_sum(F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("bigint"))


def _start_running(messages: DataFrame, root: str, checkpoint: str, totals_of, keys, sums, block: int, fold_every: int, **trigger) -> StreamingQuery:
    """Keep totals of first arrivals up to date; each batch writes what it changes under its id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        first = first_arrivals(batch).withColumn("order_block", F.floor(F.col("OrderID") / block)).checkpoint()
        fold_deltas(spark, f"{root}/deltas", batch_id, keys, sums, every=fold_every)
        append_batch(totals_of(_changes(first, f"{root}/orders", batch_id)), f"{root}/deltas", batch_id)
        append_batch(first.hint("rebalance", F.col("order_block")), f"{root}/orders", batch_id, "order_block")

    return _start(messages, handle, checkpoint, **trigger)


REGION_DAY_KEYS = ["Region", "Day"]
REGION_DAY_SUMS = ["orders", "sales", "priced", "units", "counted"]


def _region_day_totals(changes: DataFrame) -> DataFrame:
    amount, quantity = as_money("SalesAmount"), F.col("Quantity").cast("bigint")
    return changes.groupBy("Region", calendar_day("OrderTime").alias("Day")).agg(
        _net_count(F.lit(True)).alias("orders"),
        _net_sum(amount).alias("sales"),
        _net_count(amount.isNotNull()).alias("priced"),
        _net_sum(quantity).alias("units"),
        _net_count(quantity.isNotNull()).alias("counted"),
    )


def start_region_day_sales(
    messages: DataFrame, root: str, checkpoint: str, block: int = ORDER_BLOCK, fold_every: int = FOLD_EVERY, **trigger
) -> StreamingQuery:
    """Running daily sales per region; each order counts once, by its first arrival, however late.

    Read the totals with ``region_day_sales``.
    """
    return _start_running(
        messages, root, checkpoint, _region_day_totals, REGION_DAY_KEYS, REGION_DAY_SUMS, block, fold_every, **trigger
    )


def region_day_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, sales and units per region and UTC day over all committed batches."""
    totals = summed_deltas(spark, f"{root}/deltas", REGION_DAY_KEYS, REGION_DAY_SUMS)
    if totals is None:
        return spark.createDataFrame([], REGION_DAY_SCHEMA)
    return totals.where("orders > 0").select(
        *REGION_DAY_KEYS,
        "orders",
        F.when(F.col("priced") > 0, F.col("sales")).cast("double").alias("TotalSales"),
        F.when(F.col("counted") > 0, F.col("units")).alias("UnitsSold"),
    )


STORE_HOURLY_KEYS = ["StoreID", "window_start"]
STORE_HOURLY_SUMS = ["orders", "system_anomalies", "temp_anomalies", "sales", "priced"]


def _store_hourly_totals(changes: DataFrame) -> DataFrame:
    amount, temp = as_money("SalesAmount"), F.col("Temperature")
    return (
        changes.where(F.col("StoreID").isNotNull() & F.col("OrderTime").isNotNull())
        .groupBy("StoreID", F.date_trunc("hour", "OrderTime").alias("window_start"))
        .agg(
            _net_count(F.lit(True)).alias("orders"),
            _net_count(F.col("AnomalyFlag") == 1).alias("system_anomalies"),
            _net_count((temp < 0) | (temp > 35)).alias("temp_anomalies"),
            _net_sum(amount).alias("sales"),
            _net_count(amount.isNotNull()).alias("priced"),
        )
    )


def start_store_hourly_anomalies(
    messages: DataFrame, root: str, checkpoint: str, block: int = ORDER_BLOCK, fold_every: int = FOLD_EVERY, **trigger
) -> StreamingQuery:
    """Hourly anomaly counts per store by first arrivals, updated as late messages come in.

    Read the totals with ``store_hourly_anomalies``.
    """
    return _start_running(
        messages, root, checkpoint, _store_hourly_totals, STORE_HOURLY_KEYS, STORE_HOURLY_SUMS, block, fold_every, **trigger
    )


def store_hourly_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Orders, anomalies and sales per store and UTC clock hour over all committed batches."""
    totals = summed_deltas(spark, f"{root}/deltas", STORE_HOURLY_KEYS, STORE_HOURLY_SUMS)
    if totals is None:
        return spark.createDataFrame([], STORE_HOURLY_SCHEMA)
    sales = F.when(F.col("priced") > 0, F.col("sales")).cast("double").alias("sales")
    return totals.where("orders > 0").select(*STORE_HOURLY_KEYS, "orders", "system_anomalies", "temp_anomalies", sales)


REGION_DAY_SCHEMA = StructType(
    [
        StructField("Region", StringType()),
        StructField("Day", DateType()),
        StructField("orders", LongType()),
        StructField("TotalSales", DoubleType()),
        StructField("UnitsSold", LongType()),
    ]
)
STORE_HOURLY_SCHEMA = StructType(
    [
        StructField("StoreID", LongType()),
        StructField("window_start", TimestampType()),
        StructField("orders", LongType()),
        StructField("system_anomalies", LongType()),
        StructField("temp_anomalies", LongType()),
        StructField("sales", DoubleType()),
    ]
)
SILVER_SCHEMA = StructType(
    [
        StructField("OrderID", LongType()),
        StructField("OrderTime", TimestampType()),
        StructField("Region", StringType()),
        StructField("StoreID", LongType()),
        StructField("SalesAmount", DoubleType()),
        StructField("Quantity", IntegerType()),
        StructField("Temperature", DoubleType()),
        StructField("AnomalyFlag", IntegerType()),
        StructField("AnomalyType", StringType()),
        StructField("IsTempAnomaly", IntegerType()),
        StructField("message_id", LongType()),
        StructField("enqueued_at", TimestampType()),
    ]
)


# -- watermarked silver -----------------------------------------------------


def start_silver_dedup(messages: DataFrame, path: str, checkpoint: str, lateness: str = "1 hour", **trigger) -> StreamingQuery:
    """Append cleaned orders to a streaming silver folder, one per OrderID within a watermark.

    Duplicates are dropped while the watermark (largest order time seen
    minus ``lateness``) keeps their key in state; rows behind the watermark
    are dropped, so state stays bounded. Rows without a parsed time or
    OrderID cannot be placed and are left out. The file sink's log makes the
    append exactly-once.
    """
    orders = (
        clean_message_orders(bronze_rows(decode(messages)))
        .where(F.col("OrderID").isNotNull() & F.col("OrderTime").isNotNull())
        .withWatermark("OrderTime", lateness)
        .dropDuplicatesWithinWatermark(["OrderID"])
    )
    writer = orders.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# -- stream health ----------------------------------------------------------

LATE_AFTER_SECONDS = 3600


def start_arrival_lag_report(
    messages: DataFrame, root: str, checkpoint: str, block: int = ORDER_BLOCK, fold_every: int = FOLD_EVERY, **trigger
) -> StreamingQuery:
    """Per lane and arrival day: messages, malformed, retries, late arrivals, largest lag.

    Each batch writes its counts under its batch id; the report sums them,
    starting from the newest base that folds earlier batches together (one
    every ``fold_every`` batches). A retry is a well-formed message whose
    OrderID came in a message with a smaller id: every message of an order
    counts as one but for its first arrival, whichever batch that comes in.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        decoded = decode(batch).persist()
        try:
            known = F.col("well_formed") & F.col("OrderID").isNotNull()
            lag_micros = F.unix_micros(F.col("enqueued_at")) - F.unix_micros(parse_message_time("OrderTime"))
            counts = decoded.select(
                "lane",
                F.to_date("enqueued_at").alias("Day"),
                F.lit(1).alias("messages"),
                F.when(F.col("well_formed"), 0).otherwise(1).alias("malformed"),
                F.when(known, 1).otherwise(0).alias("retries"),
                F.when(F.col("well_formed") & (lag_micros > LATE_AFTER_SECONDS * 1_000_000), 1).otherwise(0).alias("late"),
                F.when(F.col("well_formed"), F.floor(lag_micros / F.lit(1_000_000))).alias("max_lag_seconds"),
            )
            ids = decoded.where(known).select("OrderID", "message_id", "lane", F.to_date("enqueued_at").alias("Day"))
            first = keep_first(ids, ["OrderID"], [F.col("message_id")]).withColumn("order_block", F.floor(F.col("OrderID") / block)).checkpoint()
            arrived = _changes(first, f"{root}/arrivals", batch_id).select("lane", "Day", (-F.col("sign")).alias("retries"))
            changes = counts.unionByName(arrived, allowMissingColumns=True)
            delta = changes.groupBy(*LAG_KEYS).agg(
                *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in LAG_SUMS], F.max("max_lag_seconds").cast("bigint").alias("max_lag_seconds")
            )
            fold_deltas(spark, f"{root}/deltas", batch_id, LAG_KEYS, LAG_SUMS, LAG_MAXES, every=fold_every)
            append_batch(delta, f"{root}/deltas", batch_id)
            append_batch(first.hint("rebalance", F.col("order_block")), f"{root}/arrivals", batch_id, "order_block")
        finally:
            decoded.unpersist()

    return _start(messages, handle, checkpoint, **trigger)


LAG_DELTA_SCHEMA = StructType(
    [
        StructField("lane", IntegerType()),
        StructField("Day", DateType()),
        StructField("messages", LongType()),
        StructField("malformed", LongType()),
        StructField("retries", LongType()),
        StructField("late", LongType()),
        StructField("max_lag_seconds", LongType()),
    ]
)


LAG_KEYS = ["lane", "Day"]
LAG_SUMS = ["messages", "malformed", "retries", "late"]
LAG_MAXES = ["max_lag_seconds"]


def arrival_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """The stream-health report summed over all committed batches."""
    totals = summed_deltas(spark, f"{root}/deltas", LAG_KEYS, LAG_SUMS, LAG_MAXES)
    if totals is None:
        return spark.createDataFrame([], LAG_DELTA_SCHEMA)
    return totals.select(
        *LAG_KEYS, *[F.col(c).cast("bigint").alias(c) for c in LAG_SUMS], F.col("max_lag_seconds").cast("bigint")
    )


# -- alerts -----------------------------------------------------------------

ALERT_THRESHOLD = 3


def start_anomaly_alerts(
    messages: DataFrame,
    root: str,
    checkpoint: str,
    threshold: int = ALERT_THRESHOLD,
    block: int = ORDER_BLOCK,
    fold_every: int = FOLD_EVERY,
    **trigger,
) -> StreamingQuery:
    """Alert once per (store, clock hour) when its flagged orders reach ``threshold``.

    Orders count by first arrival; late ones count however late. A batch adds
    what it changes to the counts of earlier batches; a window that crosses the
    threshold in this batch, and never did before, goes to ``alerts``. Alerts
    and changes are written under the batch id, so a replayed batch rewrites
    the same rows. Read the report with ``anomaly_alerts``.
    """
    keys = ["StoreID", "window_start"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        first = first_arrivals(batch).withColumn("order_block", F.floor(F.col("OrderID") / block)).checkpoint()
        changes = _changes(first, f"{root}/orders", batch_id)
        counted = (F.col("AnomalyFlag") == 1) & F.col("StoreID").isNotNull() & F.col("OrderTime").isNotNull()
        flagged = changes.where(counted).select("StoreID", F.date_trunc("hour", "OrderTime").alias("window_start"), "message_id", "sign").checkpoint()
        counts = flagged.groupBy(*keys).agg(F.sum("sign").alias("n"))
        now = counts
        counts_path = f"{root}/counts"
        fold_deltas(spark, counts_path, batch_id, keys, ["n"], every=fold_every)
        before = summed_deltas(spark, counts_path, keys, ["n"], before=batch_id)
        if before is not None:
            now = counts.join(before.withColumnRenamed("n", "prior"), keys, "left").withColumn("n", F.col("n") + F.coalesce("prior", F.lit(0)))
        reached = now.where(F.col("n") >= threshold).select(*keys)
        if path_exists(spark, f"{root}/alerts"):
            raised = spark.read.parquet(f"{root}/alerts").where(F.col("batch_id") < batch_id)
            reached = reached.join(raised.select(*keys), keys, "left_anti")
        append_batch(reached, f"{root}/alerts", batch_id)
        append_batch(flagged, f"{root}/flagged", batch_id)
        append_batch(counts, counts_path, batch_id)
        append_batch(first.hint("rebalance", F.col("order_block")), f"{root}/orders", batch_id, "order_block")

    return _start(messages, handle, checkpoint, **trigger)


STORE_HOUR = StructType([StructField("StoreID", LongType()), StructField("window_start", TimestampType())])
FLAGGED_SCHEMA = StructType([*STORE_HOUR.fields, StructField("message_id", LongType()), StructField("sign", IntegerType())])


def anomaly_alerts(spark: SparkSession, root: str, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Windows that reached ``threshold``, their flagged orders, and the message that made them reach it in arrival order."""
    keys = ["StoreID", "window_start"]
    changes = read_stream_table(spark, f"{root}/flagged", FLAGGED_SCHEMA)
    counting = changes.groupBy(*keys, "message_id").agg(F.sum("sign").alias("n")).where("n > 0")
    window = Window.partitionBy(*keys)
    ranked = counting.select(
        *keys, F.count(F.lit(1)).over(window).alias("flagged"), F.row_number().over(window.orderBy("message_id")).alias("place"), F.col("message_id").alias("first_alert_message")
    )
    return ranked.where(F.col("place") == threshold).drop("place")
