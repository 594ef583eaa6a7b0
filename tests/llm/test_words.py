"""Periodic runs, spelling variants and quality scores against plain versions of the same rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillsense.llm import jobs, quality
from tillsense.llm.periodic_runs import find_runs, with_runs
from tillsense.llm.spelling import LETTERS, spelling_variants


def runs_one_by_one(words, least):
    """Every run, by walking along each period in turn."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(least, 2 * p):
                found.setdefault((i, j - i + p), p)
            i = max(j, i + 1)
    return sorted(((start, length, p) for (start, length), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = np.random.default_rng(5)
    for trial in range(1500):
        n = int(rng.integers(0, 140))
        words = rng.integers(1, rng.integers(2, 7), n)
        if n and trial % 2:
            start = int(rng.integers(0, n))
            words[start:] = words[start + np.arange(n - start) % rng.integers(1, n - start + 1)]
        least = int(rng.choice([2, 5, 12]))
        assert [tuple(r) for r in find_runs(words, least).tolist()] == runs_one_by_one(words.tolist(), least)


def test_runs_of_odd_texts(spark):
    again = " ".join(["one two three"] * 5)
    rows = [(1, None, "a"), (2, "", "b"), (3, again, "c"), (3, again, "c"), (4, "Ä\tä " * 6, None), (5, f"start {again} end", "d"), (6, "x " * 30_000, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, RUNS string")
    out = {r["doc_id"]: r for r in with_runs(docs).collect()}
    assert with_runs(docs).columns == ["doc_id", "text", "runs", "collapsed"]
    assert out[1]["runs"] == out[2]["runs"] == [] and out[1]["collapsed"] == out[2]["collapsed"] == ""
    assert [tuple(r) for r in out[3]["runs"]] == [(0, 15, 3)] and out[3]["collapsed"] == "one two three"
    assert [tuple(r) for r in out[4]["runs"]] == [(0, 12, 2)] and out[4]["collapsed"] == "Ä ä"
    assert [tuple(r) for r in out[5]["runs"]] == [(1, 15, 3)] and out[5]["collapsed"] == "start one two three end"
    assert [tuple(r) for r in out[6]["runs"]] == [(0, 30_000, 1)] and out[6]["collapsed"] == "x"
    assert with_runs(docs.limit(0)).count() == 0


def variants_one_by_one(texts):
    """Each common word, its near words found through all patterns with one letter left out."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for text in texts if text for w in LETTERS.findall(text.translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    replaced, shorter = defaultdict(set), defaultdict(set)
    for w in counts:
        for k in range(len(w)):
            replaced[w[:k], w[k + 1 :]].add(w)
            shorter[w[:k] + w[k + 1 :]].add(w)
    rows, form = {}, {}
    for w, n in counts.items():
        near = set().union(*(replaced[w[:k], w[k + 1 :]] for k in range(len(w))), shorter.get(w, ()))
        near |= {w[:k] + w[k + 1 :] for k in range(len(w))} & counts.keys()
        near -= {w}
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
        rows[w] = (n, len(near))
    out = set()
    for w, (n, near) in rows.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, n, near, form[w], counts.get(form[w]), root))
    return out


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tillsense.llm.spelling.CELL", 40)  # so that words fall into many cells
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcé"), rng.integers(4, 9))) for _ in range(900)]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(400)] + [None, "", "12 34", "Straße STRASSE straße Straße", "z" * 5000 + " " + "z" * 4999, "z" * 5000, "z" * 5000]
    docs = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, word long").repartition(5)
    out = spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root")
    assert {tuple(r) for r in out.collect()} == variants_one_by_one(texts)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    scored = jobs.document_quality(spark, folder).where("held_out").join(jobs.table(spark, folder, "labels"), "doc_id")
    right, n = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right >= 0.95


@pytest.mark.parametrize("marks, score", [([1, 1], 1.0), ([0, None], 0.0), ([], 0.0)])
def test_quality_without_both_kinds_of_labels(spark, marks, score):
    docs = spark.createDataFrame([(0, None), (1, ""), (2, "some words"), (2, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(marks)), "doc_id long, quality int")
    out = quality.with_quality(docs.withColumn("SCORE", F.lit("old")), quality.train(docs, labels))
    assert out.columns == ["doc_id", "text", "score", "predicted"]
    assert [r["score"] for r in out.collect()] == pytest.approx([score] * 4)
    assert quality.with_quality(docs.limit(0), quality.train(docs, labels)).count() == 0
