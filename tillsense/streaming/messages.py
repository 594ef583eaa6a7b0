"""Decoding broker messages into order rows.

Messages carry ``message_id``, ``lane``, ``seq_no``, ``enqueued_at`` and a
JSON ``body``; a Kafka source maps to them as offset-derived id, partition,
offset, timestamp and value. The functions here work on batch and streaming
DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillsense.functions.flags import MISSING_TYPE, out_of_range
from tillsense.functions.times import parse_message_time
from tillsense.sources.schema import MESSAGE_FIELDS

CORRUPT = "_corrupt"
BODY_SCHEMA = StructType(MESSAGE_FIELDS.fields + [StructField(CORRUPT, StringType())])
FIELD_NAMES = [f.name for f in MESSAGE_FIELDS.fields]


# Kinds of JSON value that each declared type accepts, as variants name them.
KINDS = {"bigint": ("BIGINT",), "int": ("BIGINT",), "double": ("BIGINT", "DOUBLE", "DECIMAL"), "string": ("STRING",)}


def _in_array(body: Column) -> Column:
    """The text read as the only element of a JSON array, null for broken JSON."""
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))


def _is_one_object(body: Column, whole: Column) -> Column:
    """True for a body that is exactly one object with fields of the declared kinds; ``whole`` is it from ``_in_array``.

    Anything after the object shows as a second element or as broken JSON. Only
    the declared fields are looked into, as every message goes through this test.
    """
    ok = whole.isNotNull() & body.rlike(r"^[ \t\r\n]*\{") & F.variant_get(whole, "$[1]", "variant").isNull()
    for field in MESSAGE_FIELDS.fields:
        found = F.schema_of_variant(F.variant_get(whole, f"$[0].{field.name}", "variant"))
        # cut to the longest name of a kind, as decimals carry their digits; null where the field is absent
        ok &= F.coalesce(F.substring(found, 1, 7).isin("VOID", *KINDS[field.dataType.simpleString()]), F.lit(True))
    return ok


# Partitions and offsets that fit together into one id.
PARTITION_BITS, OFFSET_BITS = 20, 43


def broker_messages(records: DataFrame) -> DataFrame:
    """Records of a partitioned broker source as the message columns of the stream jobs.

    Takes ``partition``, ``offset``, ``timestamp`` and ``value``, in batch or as
    a stream. The id is made of offset and partition: a record read again keeps
    it, and it increases within a partition. A number too large for it fails the
    job, as ids could repeat.
    """
    partition, offset = F.col("partition").cast("bigint"), F.col("offset").cast("bigint")
    fits = partition.between(0, (1 << PARTITION_BITS) - 1) & offset.between(0, (1 << OFFSET_BITS) - 1)
    return records.select(
        F.when(fits, offset * (1 << PARTITION_BITS) + partition)
        .otherwise(F.raise_error(F.lit("partition or offset out of range")).cast("bigint"))
        .alias("message_id"),
        F.col("partition").cast("int").alias("lane"),
        offset.alias("seq_no"),
        F.col("timestamp").alias("enqueued_at"),
        F.col("value").cast("string").alias("body"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse each body; adds the order fields and ``well_formed``.

    A body is well formed when it is one JSON object whose present fields
    have the declared kinds (integers, numbers, strings); absent or null
    fields give null and unknown fields are ignored. Anything else -- cut-off
    JSON, empty text, ``ping``, a number given as text -- is not.

    The parsed body goes through ``explode`` (of one element), as Spark would
    otherwise parse it again for every test of a filter on ``well_formed``.
    """
    parsed = F.from_json(
        F.col("body"), BODY_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    )
    once = F.explode(F.array(F.struct(parsed.alias("fields"), _in_array(F.col("body")).alias("whole"))))
    decoded = messages.select("*", once.alias("_m"))
    ok = _is_one_object(F.col("body"), F.col("_m.whole")) & F.col("_m.fields").isNotNull() & F.col(f"_m.fields.{CORRUPT}").isNull()
    return decoded.select(
        *[c for c in messages.columns],
        *[F.col(f"_m.fields.{n}").alias(n) for n in FIELD_NAMES],
        F.coalesce(ok, F.lit(False)).alias("well_formed"),
    )


def bronze_rows(decoded: DataFrame) -> DataFrame:
    """Well-formed messages as bronze rows, OrderTime still as text."""
    return decoded.where("well_formed").select("message_id", "enqueued_at", *FIELD_NAMES)


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Malformed messages with their raw body, for inspection."""
    return decoded.where(~F.col("well_formed")).select("message_id", "enqueued_at", "lane", "seq_no", "body")


def clean_message_orders(rows: DataFrame) -> DataFrame:
    """Clean streamed orders as batch silver is cleaned.

    Times parse as ISO 8601 (zone optional, UTC when absent); the region is
    upper-cased, not trimmed; a missing type becomes 'None'; IsTempAnomaly
    flags readings outside 0..35.
    """
    return rows.withColumns(
        {
            "OrderTime": parse_message_time("OrderTime"),
            "Region": F.upper("Region"),
            "AnomalyType": F.coalesce(F.col("AnomalyType"), F.lit(MISSING_TYPE)),
            "IsTempAnomaly": out_of_range("Temperature"),
        }
    )
