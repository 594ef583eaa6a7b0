"""The corpus pipeline on a few made-up documents, odd ones among them."""

from __future__ import annotations

import tempfile

import numpy as np

import corpus_pipeline
from tests.conftest import data_dir


def test_pipeline_on_odd_rows(spark):
    real = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = real.where("length(text) > 800").orderBy("doc_id").limit(12).collect()
    item = " ".join(np.random.default_rng(1).permutation(good[0].text.split()[:60]))
    rows = [tuple(r) for r in good]
    # made up for this test: a repeated row, an exact copy, a leak, personal data, and rows without text, id or letters
    rows += [rows[1], (901, *rows[2][1:]), (902, f"{rows[3][1][:300]} {item} {rows[3][1][300:600]}", *rows[3][2:]), (903, None, None, None, None)]
    rows += [(904, "", "en", None, 0), (905, "12 34", "en", None, 5)]
    spark.createDataFrame(rows, real.schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "start", "length").collect()
    kept = {r.doc_id for r in pieces}
    assert {r.doc_id for r in good[:1] + good[5:]} <= kept
    assert not kept & {902, 903, 904, 905}
    assert len(kept & {rows[2][0], 901}) == 1


def test_pipeline_without_documents(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
