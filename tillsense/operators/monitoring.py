"""Sensor and order monitoring: level shifts in readings, unusual orders.

Both work from per-store aggregates. Level shifts and drifts are found in a
store's daily means, one row per day of its span. Outlier scores use per-store medians and median absolute deviations
from mergeable quantile sketches, joined back to the orders; adaptive
execution broadcasts that per-store table when it is small and otherwise
splits a hot store across tasks.
"""

from __future__ import annotations

from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsense.functions.flags import plausible_reading
from tillsense.functions.times import calendar_day
from tillsense.operators.sensor_levels import segments

# What a further segment must save, in squares of a store's day-to-day noise.
CHANGE_PENALTY = 25.0
# Days whose median stands for the middle one, so that single odd days are no change.
SMOOTHED_DAYS = 7
# A jump of at least this many units of noise is a shift; a smaller one begins a drift.
MIN_SHIFT_SCORE = 2.0
# Median step between neighbouring days with normal noise of size 1, and the least noise assumed in degrees.
MEDIAN_STEP = 0.954
MIN_NOISE = 0.05


def daily_means(silver: DataFrame) -> DataFrame:
    """Per store and day: mean and count of plausible readings."""
    return (
        silver.where(F.col("StoreID").isNotNull() & F.col("OrderTime").isNotNull() & plausible_reading("Temperature"))
        .groupBy(F.col("StoreID"), calendar_day("OrderTime").alias("Day"))
        .agg(F.avg("Temperature").alias("mean"), F.count(F.lit(1)).alias("n"))
    )


def sensor_changepoints(silver: DataFrame, penalty: float = CHANGE_PENALTY) -> DataFrame:
    """Days on which a store's daily mean reading jumps to another level or begins to drift.

    The days of a store are cut into segments with a line each; each further
    segment must lower the squared error by ``penalty`` times the store's own
    day-to-day noise. Every segment but the first gives one row: the level
    before and after its first day, their difference (``shift``), that
    difference in units of noise (``score``), the new slope in degrees a day,
    and ``kind``: ``shift`` for a jump, else ``drift``. A task holds one row for
    each day of a store.
    """

    def changes(store: pd.DataFrame) -> pd.DataFrame:
        store = store.sort_values("Day", ignore_index=True)
        number = (pd.to_datetime(store["Day"]) - pd.Timestamp(store["Day"][0])).dt.days.to_numpy(float)
        means = store["mean"]
        noise = max(float(means.diff().abs().median()) / MEDIAN_STEP, MIN_NOISE) if len(means) > 1 else MIN_NOISE
        values = means.rolling(SMOOTHED_DAYS, center=True, min_periods=1).median().to_numpy()
        found = segments(number, values / noise, penalty)
        rows = []
        for (_, end, start_level, old), (first, _, level, slope) in pairwise(found):
            before, after = (start_level + old * number[end - 1]) * noise, (level + slope * number[first]) * noise
            score = abs(after - before) / noise
            kind = "shift" if score >= MIN_SHIFT_SCORE else "drift"
            rows.append((store["StoreID"][0], store["Day"][first], kind, before, after, after - before, score, slope * noise))
        return pd.DataFrame(rows, columns=["StoreID", "Day", "kind", "before_mean", "after_mean", "shift", "score", "slope"])

    schema = "StoreID long, Day date, kind string, before_mean double, after_mean double, shift double, score double, slope double"
    return daily_means(silver).groupBy("StoreID").applyInPandas(changes, schema)


# Features of an order compared with its store's usual orders, and the
# smallest spread each is scaled by (money, units, degrees, hours), so a
# store whose orders barely vary does not turn every small change into an
# outlier.
OUTLIER_FEATURES = ("SalesAmount", "Quantity", "Temperature", "hour")
MIN_SCALE = {"SalesAmount": 1.0, "Quantity": 1.0, "Temperature": 0.5, "hour": 2.0}
QUANTILE_ACCURACY = 1000
# Parts that a store's orders are spread over, and the number that stands for no store.
SPREAD = 16
NO_STORE = -(1 << 62)


def order_outlier_scores(silver: DataFrame) -> DataFrame:
    """Score each order for how far it sits from its store's usual orders.

    Per store and feature (amount, quantity, plausible reading, hour of day)
    the median and the median absolute deviation come from approximate
    quantile sketches. An order's score is the root mean square of its
    robust z-scores (|value - median| / (1.4826 MAD), the scale floored per
    feature); ``top_feature`` names the largest. Missing values add nothing.
    Orders without a store are compared with each other. A store's orders are
    spread over several tasks, so a large one holds none of them up.
    """
    spread = F.pmod(F.xxhash64("OrderID"), F.lit(SPREAD)).alias("_part")
    orders = silver.where(F.col("OrderID").isNotNull()).select(
        spread,
        F.coalesce("StoreID", F.lit(NO_STORE)).alias("_store"),
        "OrderID",
        "StoreID",
        F.col("SalesAmount").alias("SalesAmount"),
        F.col("Quantity").cast("double").alias("Quantity"),
        F.when(plausible_reading("Temperature"), F.col("Temperature")).alias("Temperature"),
        F.hour("OrderTime").cast("double").alias("hour"),
    )
    parts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint"))).alias("_part")
    medians = orders.groupBy("_store").agg(
        *[F.percentile_approx(f, 0.5, QUANTILE_ACCURACY).alias(f"{f}_med") for f in OUTLIER_FEATURES]
    )
    with_med = orders.join(medians.select("*", parts), ["_store", "_part"])
    mads = with_med.groupBy("_store").agg(
        *[
            F.percentile_approx(F.abs(F.col(f) - F.col(f"{f}_med")), 0.5, QUANTILE_ACCURACY).alias(f"{f}_mad")
            for f in OUTLIER_FEATURES
        ]
    )
    scored = with_med.join(mads.select("*", parts), ["_store", "_part"])
    zs = []
    for f in OUTLIER_FEATURES:
        scale = F.greatest(F.col(f"{f}_mad") * 1.4826, F.lit(MIN_SCALE[f]))
        z = F.abs(F.col(f) - F.col(f"{f}_med")) / scale
        zs.append(z.alias(f"z_{f}"))
    scored = scored.select("OrderID", "StoreID", *zs)
    squares = [F.coalesce(F.pow(F.col(f"z_{f}"), 2), F.lit(0.0)) for f in OUTLIER_FEATURES]
    present = [F.col(f"z_{f}").isNotNull().cast("int") for f in OUTLIER_FEATURES]
    total, count = squares[0], present[0]
    for sq, p in zip(squares[1:], present[1:]):
        total, count = total + sq, count + p
    largest = F.greatest(*[F.struct(F.coalesce(F.col(f"z_{f}"), F.lit(-1.0)).alias("z"), F.lit(f).alias("f")) for f in OUTLIER_FEATURES])
    return scored.select(
        "OrderID",
        "StoreID",
        F.when(count > 0, F.sqrt(total / count)).otherwise(F.lit(0.0)).alias("score"),
        largest["f"].alias("top_feature"),
    )
