"""What a room sensor shows beside the room: swaps, drifts and failures, and readings without them.

A thermostat keeps each room at one temperature, so a lasting change of a
store's readings comes from its sensor. The days of a store are cut into
segments with a straight line each: a jump is a swapped or failed sensor, a
slope a drifting one. Each further segment has to pay for itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsense.functions.flags import plausible_reading

#: What one more segment must save in squared degrees.
PENALTY = 10.0
#: Costs closer than this are equal.
TIE = 1e-7


def daily_levels(log: DataFrame) -> DataFrame:
    """``value`` of each store and day with a usable reading: the median from the day before to the day after.

    Readings are counted by temperature first, so a store with many sensors
    sends a few rows a day.
    """
    usable = log.where(F.col("StoreID").isNotNull() & plausible_reading("Temperature"))
    counts = usable.groupBy("StoreID", F.to_date("read_at").alias("read_on"), "Temperature").agg(F.count(F.lit(1)).alias("n"))
    near = counts.select("*", F.explode(F.array(*[F.date_add("read_on", k) for k in (-1, 0, 1)])).alias("Day"))
    own = F.max(F.col("Day") == F.col("read_on"))
    middle = F.percentile("Temperature", F.lit(0.5), F.col("n"))
    return near.groupBy("StoreID", "Day").agg(middle.alias("value"), own.alias("own")).where("own").drop("own")


def segments(days: np.ndarray, values: np.ndarray, penalty: float = PENALTY) -> list[tuple[int, int, float, float]]:
    """The cut with the least squared error plus ``penalty`` per segment: first place, end, intercept and slope.

    Days count from 0 and increase. Of equally good cuts the one with fewer
    segments counts, then the one whose first differing segment starts
    earlier. Takes time with the square of the number of days.
    """
    n = len(days)
    t, v = days - days.mean(), values - values.mean()
    sums = np.concatenate([np.zeros((5, 1)), np.cumsum([t, v, t * t, t * v, v * v], axis=1)], axis=1)

    def fit(first, last):
        """Squared error, mean day, mean value and slope of the places from ``first`` up to ``last``."""
        st, sv, stt, stv, svv = sums[:, last] - sums[:, first, None]
        size = last - first
        spread, along = stt - st * st / size, stv - st * sv / size
        slope = np.divide(along, spread, out=np.zeros(len(size)), where=spread > 1e-9)
        return np.maximum(svv - sv * sv / size - slope * along, 0), st / size, sv / size, slope

    best, number, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for first in range(n - 1, -1, -1):
        ends = np.arange(first + 1, n + 1)
        cost = fit(first, ends)[0] + penalty + best[ends]
        equal = np.flatnonzero(cost <= cost.min() + TIE)
        k = equal[number[ends[equal]].argmin()]
        best[first], number[first], following[first] = cost[k], number[ends[k]] + 1, ends[k]
    found, first = [], 0
    while first < n:
        end = int(following[first])
        _, day, value, slope = (x[0] for x in fit(first, np.array([end])))
        found.append((first, end, value + values.mean() - slope * (day + days.mean()), slope))
        first = end
    return found


def sensor_segments(levels: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Each store's days (StoreID, Day, value) with their ``segment_start``, the line's ``sensor_level`` and ``first_level``.

    A task holds one row for each day of a store.
    """

    def cut(store: pd.DataFrame) -> pd.DataFrame:
        store = store.sort_values("Day", ignore_index=True)
        days = pd.to_datetime(store["Day"])
        number = (days - days[0]).dt.days.to_numpy(float)
        starts, level = np.zeros(len(store), int), np.zeros(len(store))
        for first, end, intercept, slope in segments(number, store["value"].to_numpy(), penalty):
            starts[first:end], level[first:end] = first, intercept + slope * number[first:end]
        return store.drop(columns="value").assign(segment_start=store["Day"].to_numpy()[starts], sensor_level=level, first_level=level[0])

    return levels.select("StoreID", "Day", "value").groupBy("StoreID").applyInPandas(
        cut, "StoreID long, Day date, segment_start date, sensor_level double, first_level double"
    )


def room_reading_correction(log: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Every reading with its sensor's segment and level, and corrected to the level of the store's first day.

    Unusable readings (no store, no number, or implausible) stay, with nulls in
    the three added columns.
    """
    found = sensor_segments(daily_levels(log), penalty)
    usable = F.col("StoreID").isNotNull() & plausible_reading("Temperature")
    rows = log.select("reading_id", "StoreID", "read_at", "Temperature", F.when(usable, F.to_date("read_at")).alias("Day"))
    corrected = F.col("Temperature") - F.col("sensor_level") + F.col("first_level")
    return rows.join(found, ["StoreID", "Day"], "left").select(
        "reading_id", "StoreID", "read_at", "Temperature", "segment_start", "sensor_level", corrected.alias("corrected")
    )
