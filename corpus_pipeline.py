"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents the stage before it kept, and the
folder of raw tables. Its result is written as Parquet and read again, so a
failed stage starts from files and not from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsense.config import shared_dir, unique_name
from tillsense.llm import jobs, language_id
from tillsense.llm.decontamination import with_benchmark_hits
from tillsense.llm.graphs import saved, sent_if_small
from tillsense.llm.ngram_join import near_duplicates
from tillsense.llm.packing import pack_texts
from tillsense.llm.pseudonyms import with_pseudonyms


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; null and letterless texts go."""
    return language_id.in_known_language(docs, docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    others = saved(near_duplicates(docs).where("doc_id <> component_id").select("doc_id"))
    return docs.join(sent_if_small(others), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, not even with a few edits."""
    found = with_benchmark_hits(docs, jobs.table(spark, tables_dir, "benchmark"))
    return found.where(F.size("hits") == 0).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data; ``n_chars`` follows the text."""
    out = with_pseudonyms(docs, jobs.pseudonym_key(spark)).select(*docs.columns)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids and their places in sequences of 2048."""
    return pack_texts(docs, jobs.tokenizer_path())


STAGES = [
    ("language ID", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; returns the packed pieces."""
    folder = f"{shared_dir(spark)}/{unique_name('corpus')}"
    docs = jobs.table(spark, tables_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
