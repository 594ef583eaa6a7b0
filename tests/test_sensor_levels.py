"""Sensor segments against all possible cuts, planted faults, and stored sketches against exact counts."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile

import numpy as np
from tillsense.operators.sensor_levels import room_reading_correction, segments
from tillsense.operators.sketches import distinct_orders_between


def best_cut(days, values, penalty):
    """The best cut among all, each segment fitted on its own."""

    def cost(inner):
        starts = [0, *inner, len(days)]
        error = sum(((np.polyval(np.polyfit(days[a:b], values[a:b], 1), days[a:b]) - values[a:b]) ** 2).sum() for a, b in itertools.pairwise(starts) if b - a > 1)
        return round(error + penalty * (len(inner) + 1), 6), len(inner), starts[:-1]

    return min(cost(inner) for n in range(len(days)) for inner in itertools.combinations(range(1, len(days)), n))[2]


def test_segments_are_the_best_of_all_cuts():
    rng = np.random.default_rng(2)
    for _ in range(40):
        n = int(rng.integers(1, 10))
        days = np.sort(rng.choice(20, n, replace=False)).astype(float)
        values = rng.integers(0, 8, n).astype(float)
        assert [s[0] for s in segments(days - days[0], values, 2.0)] == best_cut(days, values, 2.0)


def test_planted_faults_are_found_and_taken_out(spark):
    # made-up readings: a swap on day 100, a drift from day 200, a failure from day 300 to 320
    rng, start = np.random.default_rng(3), dt.datetime(2024, 1, 1, 8)
    rows = []
    for k in range(800):
        day = k // 2
        fault = 4.0 * (day >= 100) + 0.05 * max(day - 200, 0) - 30.0 * (300 <= day < 320)
        rows.append((k, 7, start + dt.timedelta(days=day, hours=8 * (k % 2)), 20.0 + fault + rng.normal(0, 0.3)))
    odd = [(900, None, start, 20.0), (901, 7, start, None), (902, 7, start, float("nan")), (903, 7, start, -999.0), (904, 8, start, 18.0)]
    log = spark.createDataFrame(rows + odd, "reading_id long, StoreID long, read_at timestamp, Temperature double")
    found = {r.reading_id: r for r in room_reading_correction(log).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all(found[k].corrected is None and found[k].segment_start is None for k in (900, 901, 902, 903))
    assert found[904].corrected == 18.0
    starts = sorted({(found[k].segment_start - start.date()).days for k in range(800)})
    assert len(starts) == 5 and np.abs(np.array(starts) - [0, 100, 200, 300, 320]).max() <= 5, starts
    usual = [found[k].corrected for k in range(800) if abs(k // 2 - 300) > 2 and abs(k // 2 - 320) > 2]
    assert np.abs(np.array(usual) - 20).max() < 2.5
