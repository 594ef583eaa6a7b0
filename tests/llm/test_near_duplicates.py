"""Near duplicates of texts and vectors, against brute force."""

from __future__ import annotations

import math
import random

from tillsense.llm.graphs import components
from tillsense.llm.ngram_join import near_duplicates
from tillsense.llm.vector_dedup import near_vectors


def groups(links, ids):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_chains_and_repeated_edges(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 99), (99, 100), (7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, 99: 99, 100: 99}


def test_prefixes_are_kept_once(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(rng.choices([f"w{k}" for k in range(999)], k=400)) for _ in range(3000)]
    before = spark.sparkContext.getCheckpointDir()
    monkeypatch.setattr("tillsense.llm.graphs.shared_dir", lambda _: str(tmp_path))
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    finally:
        spark.sparkContext.setCheckpointDir(before.rpartition("/")[0])
    assert sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file()) < 0.7 * sum(map(len, texts))


def test_texts_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([1, 3, 6, 40, 400]))
        for _ in range(rng.choice([1, 2, 70 if len(base) == 40 else 5])):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \t\n", texts[0].upper(), "é É", "É é"]

    def shingles(text):
        w = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        return {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()

    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = groups(links, range(len(sets)))
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(3)
    rows = near_duplicates(docs, width=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), want[i]) for i in want}


def test_links_through_common_shingles(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(2000)]
    base, texts = rng.choices(words, k=90), []
    for _ in range(150):
        copy = list(base)
        copy[rng.randrange(90)] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(base[:45] + rng.choices(words, k=45)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, width=4, percent=85).collect()}
    assert found == {i: 0 if i < 150 else i for i in range(210)}


def test_repeated_rows_all_come_back(spark):
    text = "one two three four five six"
    rows = [(3, text), (3, text), (8, text), (5, "other words"), (5, "other words"), (6, None), (6, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=4, percent=85).collect()
    assert sorted(tuple(r) for r in found) == [(3, 3, 3), (3, 3, 3), (5, 1, 5), (5, 1, 5), (6, 0, 6), (6, 0, 6), (8, 3, 3)]


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_match_brute_force(spark):
    rng = random.Random(4)
    vectors = []
    for _ in range(25):
        base = [rng.gauss(0, 1) for _ in range(16)]
        vectors += [[x + rng.gauss(0, 0.12) for x in base] for _ in range(8)]
    vectors += [vectors[0]] * 5 + [[2 * x for x in vectors[9]], None, [], [0.0] * 16, [math.nan] * 16, [None] + [1.0] * 15, [1.0, 2.0]]

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(x * x for x in b))

    good = range(len(vectors) - 6)
    links = [(i, j) for i in good for j in good if i != j and cosine(vectors[i], vectors[j]) >= 0.95]
    want = groups(links, range(len(vectors)))
    rows = near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"), "vec_id", "embedding").collect()
    assert {r.vec_id: r.n_links for r in rows} == {i: sum(a == i for a, _ in links) for i in want}
    assert {r.vec_id: r.component_id for r in rows} == want
