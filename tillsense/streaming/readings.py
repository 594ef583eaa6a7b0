"""Streamed orders beside the latest room reading, kept right as either stream arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsense.config import ensure_checkpoint_dir
from tillsense.functions.flags import plausible_reading
from tillsense.operators.readings import order_room_readings
from tillsense.streaming.jobs import ORDER_BLOCK, first_arrivals
from tillsense.streaming.sinks import append_batch, in_partitions, path_exists, upsert_partitions

#: Days after its own on which a reading can still be an order's latest.
DAYS_AFTER = 1


def start_order_room_readings(
    messages: DataFrame, log: DataFrame, root: str, checkpoint: str, block: int = ORDER_BLOCK, **trigger
) -> StreamingQuery:
    """Keep a table of streamed orders with their store's latest room reading of the 24 hours before.

    One query reads both streams. A batch stores its orders (the first arrival
    of each counts) and readings, then looks up again the orders that it
    brought and those that its readings may concern, however late either came.
    Only these are rewritten. A replayed batch gives the same rows. Read the
    table with ``streamed_order_readings``.
    """
    orders_path, readings_path, result_path = f"{root}/orders", f"{root}/readings", f"{root}/result"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        batch = batch.persist()
        try:
            first = first_arrivals(batch.where("message IS NOT NULL").select("message.*")).withColumn("order_block", F.floor(F.col("OrderID") / block))
            first = first.checkpoint()
            usable = F.col("StoreID").isNotNull() & plausible_reading("Temperature")
            new = batch.where("reading IS NOT NULL").select("reading.*").where(usable).withColumn("read_on", F.to_date("read_at")).checkpoint()
        finally:
            batch.unpersist()
        upsert_partitions(first, orders_path, ["OrderID"], "order_block", keep="min:message_id")
        append_batch(new, readings_path, batch_id, "read_on")
        if not path_exists(spark, orders_path):
            return
        blocks = [r[0] for r in first.select("order_block").distinct().collect()]
        since, until = new.agg(F.min("read_on"), F.date_add(F.max("read_on"), DAYS_AFTER + 1)).first()
        stored = spark.read.parquet(orders_path)
        mine = stored.where(in_partitions("order_block", blocks)).join(first.select("OrderID"), "OrderID", "left_semi")
        if since is not None:
            days = new.select("StoreID", F.explode(F.array(*[F.date_add("read_on", k) for k in range(DAYS_AFTER + 1)])).alias("day")).distinct()
            near = stored.where((F.col("OrderTime") >= F.lit(since)) & (F.col("OrderTime") < F.lit(until))).withColumn("day", F.to_date("OrderTime"))
            mine = mine.unionByName(near.join(days, ["StoreID", "day"], "left_semi").select(*mine.columns)).dropDuplicates(["OrderID"])
        mine = mine.checkpoint()
        first_day, last_day = mine.agg(F.date_sub(F.min("OrderTime"), DAYS_AFTER), F.to_date(F.max("OrderTime"))).first()
        log = new.drop("read_on").limit(0)
        if first_day is not None and path_exists(spark, readings_path):
            log = spark.read.parquet(readings_path).where(F.col("read_on").between(F.lit(first_day), F.lit(last_day)))
        found = order_room_readings(mine, log).withColumn("order_block", F.floor(F.col("OrderID") / block))
        upsert_partitions(found, result_path, ["OrderID"], "order_block", keep="update")

    both = messages.select(F.struct("*").alias("message")).unionByName(log.select(F.struct("*").alias("reading")), allowMissingColumns=True)
    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(**trigger) if trigger else writer).start()


def streamed_order_readings(spark: SparkSession, root: str) -> DataFrame:
    """The orders of all committed batches with their latest readings."""
    return spark.read.parquet(f"{root}/result").drop("order_block")
