"""Episodes of device failures, and a store's sales around each of them.

Failures that fall into one stretch of ``max_gap`` always belong together, so
they are counted per store and stretch first; only these counts are put in
order. Sales around an episode are differences of running totals: the sum of
all earlier stretches of a store, plus the orders of one stretch up to a moment.
No task holds all orders of a store, and overlapping spans cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsense.functions.money import money_sum

MAX_GAP_MINUTES = 60
AROUND_HOURS = 24
FAILURE = "DeviceFailure"


def device_failures(silver: DataFrame) -> DataFrame:
    """Orders with a store and a time at which the store reported a failed device."""
    failed = (F.col("AnomalyFlag") == 1) & (F.col("AnomalyType") == FAILURE)
    return silver.where(failed & F.col("StoreID").isNotNull() & F.col("OrderTime").isNotNull())


def episodes(events: DataFrame, max_gap: int = MAX_GAP_MINUTES) -> DataFrame:
    """Events of a store at most ``max_gap`` minutes apart, joined into episodes: start, end and number."""
    micros = max(1, max_gap * 60_000_000)
    stretch = F.floor(F.unix_micros("OrderTime") / micros)
    parts = events.groupBy("StoreID", stretch.alias("stretch")).agg(
        F.min("OrderTime").alias("first"), F.max("OrderTime").alias("last"), F.count(F.lit(1)).alias("n")
    )
    in_time = Window.partitionBy("StoreID").orderBy("first")
    since = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    parts = parts.withColumn("begins", F.when(since <= max_gap * 60_000_000, 0).otherwise(1))
    parts = parts.withColumn("episode", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return parts.groupBy("StoreID", "episode").agg(
        F.min("first").alias("episode_start"), F.max("last").alias("episode_end"), F.sum("n").alias("failures")
    ).drop("episode")


def sales_until(silver: DataFrame, moments: DataFrame, chunk: str = "hour") -> DataFrame:
    """Exact sales of a store before each of its ``moments`` (StoreID, moment), as ``sales``; 0 if there are none."""
    moments = moments.distinct().withColumn("chunk", F.date_trunc(chunk, "moment"))
    orders = silver.where(F.col("StoreID").isNotNull() & F.col("OrderTime").isNotNull()).select(
        "StoreID", "OrderTime", "SalesAmount", F.date_trunc(chunk, "OrderTime").alias("chunk")
    )
    totals = orders.groupBy("StoreID", "chunk").agg(money_sum("SalesAmount").alias("total"))
    # moments may fall into hours without orders
    totals = totals.unionByName(moments.select("StoreID", "chunk").distinct(), allowMissingColumns=True)
    totals = totals.groupBy("StoreID", "chunk").agg(F.max("total").alias("total"))
    earlier = Window.partitionBy("StoreID").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("StoreID", "chunk", F.sum("total").over(earlier).alias("before"))
    within = orders.join(moments, ["StoreID", "chunk"]).where("OrderTime < moment")
    within = within.groupBy("StoreID", "moment").agg(money_sum("SalesAmount").alias("within"))
    found = moments.join(before, ["StoreID", "chunk"]).join(within, ["StoreID", "moment"], "left")
    return found.select("StoreID", "moment", (F.coalesce("before", F.lit(0)) + F.coalesce("within", F.lit(0))).alias("sales"))


def device_failure_episodes(silver: DataFrame, max_gap: int = MAX_GAP_MINUTES, around: int = AROUND_HOURS) -> DataFrame:
    """Each store's failure episodes with its sales in the ``around`` hours before and after them.

    The hours before include their first instant but not the episode's start;
    the hours after exclude the episode's end but include their last instant.
    Orders of any kind count, refunds as negative; spans may overlap.
    """
    found = episodes(device_failures(silver), max_gap).checkpoint()

    def later(time: str, hours: int, micros: int = 0) -> Column:
        return F.timestamp_micros(F.unix_micros(time) + hours * 3_600_000_000 + micros)

    # each span is [from, to); a microsecond moves an end that counts, or a start that doesn't
    edges = {
        "before_from": later("episode_start", -around),
        "before_to": F.col("episode_start"),
        "after_from": later("episode_end", 0, 1),
        "after_to": later("episode_end", around, 1),
    }
    spans = found.withColumns(edges)
    named = F.explode(F.create_map(*[x for name in edges for x in (F.lit(name), F.col(name))])).alias("edge", "moment")
    moments = spans.select("StoreID", "episode_start", named)
    sums = moments.join(sales_until(silver, moments.select("StoreID", "moment")), ["StoreID", "moment"])
    at = {name: F.max(F.when(F.col("edge") == name, F.col("sales"))) for name in edges}
    sums = sums.groupBy("StoreID", "episode_start").agg(
        (at["before_to"] - at["before_from"]).cast("double").alias("sales_before"), (at["after_to"] - at["after_from"]).cast("double").alias("sales_after")
    )
    return found.join(sums, ["StoreID", "episode_start"]).select("StoreID", "episode_start", "episode_end", "failures", "sales_before", "sales_after")
