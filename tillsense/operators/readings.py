"""Orders beside the latest reading of their store's room sensor (an as-of join).

Orders and readings of a store are lined up by time, an hour at a time, so a
task holds at most one store-hour. What an hour inherits, the last reading
before it, comes from a table with one row per store and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsense.functions.flags import plausible_reading

MAX_AGE = "24 hours"
ORDER_COLUMNS = ["OrderID", "StoreID", "OrderTime", "Temperature", "IsTempAnomaly"]


def usable_readings(log: DataFrame) -> DataFrame:
    """``StoreID`` and ``reading`` (read_at, reading_id, room_temperature) of every plausible reading of a known store."""
    reading = F.struct("read_at", "reading_id", F.col("Temperature").alias("room_temperature"))
    return log.where(F.col("StoreID").isNotNull() & plausible_reading("Temperature")).select("StoreID", reading.alias("reading"))


def order_room_readings(orders: DataFrame, log: DataFrame, max_age: str = MAX_AGE, chunk: str = "hour") -> DataFrame:
    """Each order with its store's latest usable reading at or before its time, at most ``max_age`` old.

    Of readings at the same time the one with the largest id counts. Orders
    without such a reading, a store or a time get nulls; every order gives
    exactly one row.
    """
    orders = orders.select(*ORDER_COLUMNS)
    placed = F.col("StoreID").isNotNull() & F.col("OrderTime").isNotNull()
    readings = usable_readings(log)
    events = readings.select("StoreID", F.col("reading.read_at").alias("at"), "reading").unionByName(
        orders.where(placed).select("StoreID", F.col("OrderTime").alias("at"), F.struct(*ORDER_COLUMNS).alias("order")), allowMissingColumns=True
    )
    events = events.withColumn("chunk", F.date_trunc(chunk, "at"))
    # at equal times readings come first, the largest id last among them
    in_order = [F.col("at"), F.col("order").isNotNull(), F.col("reading.reading_id")]
    so_far = Window.partitionBy("StoreID", "chunk").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, 0)
    lined_up = events.withColumn("seen", F.last("reading", ignorenulls=True).over(so_far)).where("order IS NOT NULL")

    hours = readings.groupBy("StoreID", F.date_trunc(chunk, "reading.read_at").alias("chunk")).agg(F.max("reading").alias("latest"))
    hours = hours.unionByName(orders.where(placed).select("StoreID", F.date_trunc(chunk, "OrderTime").alias("chunk")).distinct(), allowMissingColumns=True)
    hours = hours.groupBy("StoreID", "chunk").agg(F.max("latest").alias("latest"))
    earlier = Window.partitionBy("StoreID").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    inherited = hours.select("StoreID", "chunk", F.last("latest", ignorenulls=True).over(earlier).alias("inherited"))

    found = lined_up.join(inherited, ["StoreID", "chunk"], "left").select("order", F.coalesce("seen", "inherited").alias("reading"))
    fresh = F.col("reading.read_at") >= F.col("order.OrderTime") - F.expr(f"INTERVAL {max_age}")
    found = found.select("order.*", F.when(fresh, F.col("reading")).alias("reading"))
    found = found.select(*ORDER_COLUMNS, "reading.reading_id", "reading.read_at", "reading.room_temperature")
    return found.unionByName(orders.where(~placed), allowMissingColumns=True)
