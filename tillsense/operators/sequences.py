"""Row-order sequences per store, computed without a whole store in one task.

A store's orders, in time order, are cut into chunks (one per clock hour by
default). Each chunk is ordered in its own window partition, so a task holds
at most one store-hour. What crosses a chunk border -- the previous reading,
and how many runs started before -- comes from a small per-chunk table whose
windows hold one row per chunk of a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_STUCK_READINGS = 5


def stuck_sensor_runs(silver: DataFrame, min_readings: int = MIN_STUCK_READINGS, chunk: str = "hour") -> DataFrame:
    """Stretches where a store's sensor repeats one value on ``min_readings`` orders in a row.

    Orders with a store and a time are taken per store in (OrderTime, OrderID)
    order, nulls last. A run is a maximal sequence of consecutive rows with the
    same reading; a null or NaN reading belongs to no run and ends it.
    """
    temp = F.col("Temperature")
    rows = silver.where(F.col("StoreID").isNotNull() & F.col("OrderTime").isNotNull()).select(
        "StoreID",
        "OrderTime",
        "OrderID",
        F.when(temp.isNotNull() & ~F.isnan(temp), temp).alias("t"),
        F.date_trunc(chunk, "OrderTime").alias("chunk"),
    )
    in_chunk = Window.partitionBy("StoreID", "chunk").orderBy(F.col("OrderTime"), F.col("OrderID").asc_nulls_last())
    local = rows.select(
        "*",
        F.lag("t").over(in_chunk).alias("prev_local"),
        F.row_number().over(in_chunk).alias("pos"),
        F.last("t").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("chunk_last"),
    )
    # Per chunk: its last reading, and the last reading of the chunk before it.
    chunks = local.where(F.col("pos") == 1).select("StoreID", "chunk", "chunk_last")
    by_chunk = Window.partitionBy("StoreID").orderBy("chunk")
    chunks = chunks.withColumn("prev_chunk_last", F.lag("chunk_last").over(by_chunk))
    prev = F.when(F.col("pos") == 1, F.col("prev_chunk_last")).otherwise(F.col("prev_local"))
    continues = F.col("t").isNotNull() & prev.isNotNull() & (F.col("t") == prev)
    marked = local.join(chunks.drop("chunk_last"), ["StoreID", "chunk"]).withColumn(
        "starts", F.when(continues, F.lit(0)).otherwise(F.lit(1))
    )
    # Run number = runs started in earlier chunks + runs started so far in this one.
    local_runs = F.sum("starts").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    numbered = marked.withColumn("local_run", local_runs)
    per_chunk_starts = numbered.groupBy("StoreID", "chunk").agg(F.sum("starts").alias("n"))
    offsets = per_chunk_starts.withColumn(
        "offset", F.coalesce(F.sum("n").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("n")
    runs = numbered.join(offsets, ["StoreID", "chunk"]).withColumn("run", F.col("offset") + F.col("local_run"))
    return (
        runs.where(F.col("t").isNotNull())
        .groupBy("StoreID", "run")
        .agg(
            F.min("OrderTime").alias("run_start"),
            F.max("OrderTime").alias("run_end"),
            F.count(F.lit(1)).alias("readings"),
            F.min("t").alias("Temperature"),
        )
        .where(F.col("readings") >= min_readings)
        .select("StoreID", "run_start", "run_end", "readings", "Temperature")
    )
