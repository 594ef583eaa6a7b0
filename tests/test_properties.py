"""Property tests: dedup, time parsing and money sums against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import multiset
from tillsense.functions.money import money_total
from tillsense.functions.times import parse_feed_time
from tillsense.operators.dedup import keep_first

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

maybe_text = st.one_of(st.none(), st.sampled_from(["", "a", "B", "b ", "Ñ", "ß"]))
maybe_number = st.one_of(st.none(), st.sampled_from([0.0, -1.5, 2.25, float("nan"), 1e9]))
rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 4)), maybe_text, maybe_number, st.integers(0, 10**6)),
    min_size=1,
    max_size=40,
)


def order_key(v):
    # Spark's ascending order with nulls last: NaN above every number.
    if v is None:
        return (1, 0, "")
    if isinstance(v, float) and math.isnan(v):
        return (0, 1, 0.0)
    return (0, 0, v)


@SETTINGS
@given(rows)
def test_keep_first_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, "k long, t string, x double, u long").repartition(3)
    got = keep_first(df, ["k"], ["t", "x", "u"]).collect()
    best: dict = {}
    for r in data:
        key = (order_key(r[1]), order_key(r[2]), r[3])
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    assert multiset(got) == multiset([v[1] for v in best.values()])


date_part = st.tuples(st.integers(1990, 2030), st.integers(1, 12), st.integers(1, 31))
time_part = st.tuples(st.integers(0, 23), st.integers(0, 59), st.integers(0, 59))
fraction = st.one_of(st.just(""), st.integers(0, 999).map(lambda n: f".{n:03d}"), st.integers(0, 9).map(lambda n: f".{n}"))
valid_forms = st.one_of(
    date_part.map(lambda d: f"{d[0]:04d}-{d[1]:02d}-{d[2]:02d}"),
    st.tuples(date_part, st.sampled_from([" ", "T"]), time_part, fraction).map(
        lambda p: f"{p[0][0]:04d}-{p[0][1]:02d}-{p[0][2]:02d}{p[1]}{p[2][0]:02d}:{p[2][1]:02d}:{p[2][2]:02d}{p[3]}"
    ),
)
junk = st.sampled_from(["", "not-a-time", "02/01/2024 17:52", "2024-01", "2024-01-01 10:00", " 2024-01-01", "2024-01-01Z"])
FORM = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?)?$")


def python_parse(text):
    m = FORM.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        micro = int((frac or "0").ljust(6, "0")[:6])
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micro)
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.one_of(valid_forms, junk), min_size=1, max_size=30))
def test_time_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_feed_time("t").alias("ts"))
    for r in df.collect():
        assert r.ts == python_parse(r.t), r.t


amounts = st.lists(st.one_of(st.none(), st.integers(-10**7, 10**7).map(lambda c: c / 100)), min_size=1, max_size=60)


@SETTINGS
@given(amounts)
def test_money_sum_is_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a double").repartition(4)
    got = df.agg(money_total("a").alias("s")).first().s
    present = [Decimal(str(v)) for v in values if v is not None]
    want = float(sum(present)) if present else None
    assert got == want
    assert df.agg(F.count("a")).first()[0] == len(present)
