"""Corpus jobs over a folder of raw Parquet tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsense.llm import language_id, quality
from tillsense.llm.decontamination import with_benchmark_hits
from tillsense.llm.html_text import with_main_text
from tillsense.llm.ngram_join import near_duplicates
from tillsense.llm.packing import pack_texts
from tillsense.llm.pseudonyms import with_pseudonyms
from tillsense.llm.repeats import without_repeats
from tillsense.llm.sharding import shard_along_curve
from tillsense.llm.url_filter import judge_urls
from tillsense.llm.vector_dedup import near_vectors

#: Session setting with the secret behind the pseudonyms.
KEY_SETTING = "spark.tillsense.pseudonymKey"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> bytes:
    """The session's secret; without one, a new secret that links values within one run only."""
    return (spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)).encode()


def tokenizer_path() -> str:
    """Vocabulary file of the packing jobs, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), width=4, percent=85)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how much there was by kind."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_pseudonyms(docs, pseudonym_key(spark))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_texts(table(spark, tables_dir, "documents"), tokenizer_path(), checksums=True)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item found in each document, exact or with a few edits."""
    found = with_benchmark_hits(table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("hits"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.train(docs.where("not held_out"))
    return language_id.identify(docs, model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more to each other, whatever their labels."""
    return near_vectors(table(spark, tables_dir, "embeddings"), "vec_id", "embedding")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24 shards of documents along a curve through language, source and length."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source", "n_chars"
    )
    sharded = shard_along_curve(docs, ["lang", "source", "n_chars"], key="doc_id", shards=24)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


#: Hosts and paths that are known to be wanted or unwanted.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the character models."""
    return judge_urls(table(spark, tables_dir, "pages"), "page_id", URL_RULES)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = with_main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte passages that occur elsewhere too."""
    docs = without_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    taken = F.aggregate("removed", F.lit(0).cast("long"), lambda s, x: s + x["end"] - x["start"])
    return docs.select(
        "doc_id", "n_bytes", taken.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a model of the labelled ones; a fifth of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = quality.train(docs, table(spark, tables_dir, "labels").where(~held_out))
    return quality.with_quality(docs, model).select("doc_id", "held_out", "score", "predicted")
