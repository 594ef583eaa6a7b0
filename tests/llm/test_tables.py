"""Operators on whole tables: shards and addresses."""

from __future__ import annotations

from itertools import product

from tillsense.llm.sharding import hilbert_index, shard_along_curve
from tillsense.llm.url_filter import judge_urls


def test_neighbours_on_the_curve_touch():
    cells = sorted(product(range(16), repeat=3), key=hilbert_index)
    assert [hilbert_index(c) for c in cells] == list(range(4096))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(cells, cells[1:]))


def test_shards_are_even_and_gapless(spark):
    rows = [(k, None if k % 7 == 0 else f"s{k % 5}", k * k % 101) for k in range(103)]
    out = shard_along_curve(spark.createDataFrame(rows, "id long, source string, size int"), ["source", "size"], "id", 10).collect()
    by = {s: sorted(r.slot for r in out if r.shard == s) for s in range(10)}
    assert len(out) == 103 and all(v == list(range(len(v))) for v in by.values())
    assert {len(v) for v in by.values()} == {10, 11}
    assert shard_along_curve(spark.createDataFrame([], "id long, source string"), ["source"], "id", 3).count() == 0


def test_rules_win_and_models_judge_the_rest(spark):
    rules = [("allow", "com/"), ("block", "bad.com/x/"), ("block", "net/")]
    urls = [f"https://news{k}.good.com/story/{k}" for k in range(60)] + [f"http://casino{k}.win.net/bet/{k}" for k in range(60)]
    odd = ["http://WWW.bad.com/x/1?q#f", "https://news.good.org/story/5", "http://casino.win.org/bet/5", None, "no scheme", "http://com", ""]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(pages, "page_id", rules).collect()}
    assert len(rows) == 127
    assert (rows[120].host, rows[120].path, rows[120].rule, rows[120].verdict) == ("www.bad.com", "/x/1", "bad.com/x/", "block")
    assert [rows[k].verdict for k in (0, 60, 121, 122)] == ["allow", "block", "allow", "block"]
    assert [(rows[k].host, rows[k].path, rows[k].rule) for k in (123, 124, 125, 126)] == [("", "", None), ("", "", None), ("com", "", None), ("", "", None)]
    assert all(r.verdict in ("allow", "block") for r in rows.values())
