"""File layout of stored tables: compaction, range clustering and Z-order.

Each job rewrites a table through the staged sink (write a staging table,
swap it in), so the stored table stays readable if a rewrite fails. Rows and
schema never change; only their placement in files does.

Sizing comes from the file listing (path and length only, never contents).
Clustering boundaries are sampled with approximate quantiles; only those
cut points reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsense.functions.columns import count_below
from tillsense.sources.tables import write_table

GIB = 1 << 30
# Share of the target size that compaction fills; the rest is for differences in encoding.
FILL = 0.95
# Quantile buckets of each Z-order column, as a power of two; places within a bucket add further bits.
BUCKET_BITS = 8
# Bits of a whole Z-order key, shared by its columns.
KEY_BITS = 62
# Rows that range partitioning looks at for each file, to place the borders well.
SAMPLED_ROWS = 1000


def table_files(spark: SparkSession, name: str) -> DataFrame:
    """Data files of a table with their sizes: path, length."""
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
        .select("path", "length")
    )


def file_stats(spark: SparkSession, name: str) -> tuple[int, int]:
    """(number of data files, total bytes) of a table."""
    row = table_files(spark, name).agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes")).first()
    return int(row["n"]), int(row["bytes"] or 0)


def files_for(total_bytes: int, target_bytes: int) -> int:
    """How many files of at most ``target_bytes`` hold ``total_bytes``."""
    return max(1, math.ceil(total_bytes / max(1, target_bytes)))


def packed_files(sizes: Sequence[int], room: int) -> int:
    """Files that remain if a scan reads whole files together up to ``room`` bytes, the largest first."""
    count, left = 0, 0
    for size in sorted(sizes, reverse=True):
        if size > left:
            count, left = count + 1, room
        left -= size
    return count


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]):
    """Session settings for the length of one job."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _read_splits(spark: SparkSession, size: int):
    """Let each task of a scan read files of up to ``size`` bytes together."""
    return _settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(size),
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.files.minPartitionNum": "1",
        },
    )


def compact(spark: SparkSession, name: str, target_bytes: int = GIB) -> dict:
    """Rewrite ``name`` into few files of at most ``target_bytes``.

    Each task reads whole files up to that size and writes them as one, so
    rows keep their order, compress as before and aren't shuffled. A table whose
    files can't be packed into fewer ones is left alone. Returns row
    count and files before and after.
    """
    sizes = [r["length"] for r in table_files(spark, name).select("length").collect()]
    before = len(sizes)
    room = target_bytes if sum(sizes) <= target_bytes else int(target_bytes * FILL)
    table = spark.table(name)
    if packed_files(sizes, room) < before:
        with _read_splits(spark, room):
            rows = write_table(table, name, count_rows=True)
        after, _ = file_stats(spark, name)
    else:
        rows, after = table.count(), before
    return {"table_name": name, "row_count": rows, "files_before": before, "files_after": after}


def _numeric(c: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.datediff(c, F.lit("1970-01-01").cast("date")).cast("double")
    if dtype.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if dtype == "boolean":
        return c.cast("double")
    return c.cast("double")


def _bucket_cuts(df: DataFrame, columns: Sequence[str], bits: int) -> list[list[float]]:
    """Least value, quantile cut points and largest value of each column, in one pass over ``df``."""
    types = dict(df.dtypes)
    probe = df.select(*[_numeric(F.col(f"`{c}`"), types[c]).alias(f"_v{i}") for i, c in enumerate(columns)])
    probs = [i / (1 << bits) for i in range((1 << bits) + 1)]
    return probe.approxQuantile([f"_v{i}" for i in range(len(columns))], probs, 0.001)


def _place(value: Column, bucket: Column, cuts: list[float], bits: int) -> Column:
    """Where ``value`` stands among all, as a number of ``bits`` bits; nulls come first.

    The leading bits name its quantile ``bucket``, the others the place between
    its cut points, so that a bucket of any number of rows can still be split.
    """
    if not cuts:
        return F.lit(0).cast("long")
    low, high = (F.element_at(F.array(*map(F.lit, cuts)), (bucket + k).cast("int")) for k in (1, 2))
    part = F.when(high > low, F.least(F.greatest((value - low) / (high - low), F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))
    rest = bits - (len(cuts) - 1).bit_length() + 1
    return F.coalesce(F.shiftleft(bucket, rest) + F.floor(part * ((1 << rest) - 1)).cast("long"), F.lit(0).cast("long"))


def with_zorder_key(df: DataFrame, columns: Sequence[str], bits: int = KEY_BITS) -> DataFrame:
    """``df`` with ``_z``, the interleaved bits of each column's place among all values.

    Quantile buckets hold equal shares of rows, so the key spreads evenly.
    Stock Spark has no bit-interleave function, so the key is built from
    ``shiftleft``/``shiftright`` and bitwise ops. Buckets and places are columns
    of their own, as every bit of the key reads them.
    """
    types, k = dict(df.dtypes), len(columns)
    cuts = _bucket_cuts(df, columns, min(BUCKET_BITS, bits // k))
    values = [_numeric(F.col(f"`{c}`"), types[c]) for c in columns]
    keyed = df.withColumns({f"_b{j}": count_below(value, own[1:-1]).cast("long") for j, (value, own) in enumerate(zip(values, cuts, strict=True))})
    keyed = keyed.withColumns({f"_p{j}": _place(value, F.col(f"_b{j}"), own, bits // k) for j, (value, own) in enumerate(zip(values, cuts, strict=True))})
    key = F.lit(0).cast("long")
    for bit in range(bits // k):
        for j in range(k):
            piece = F.shiftleft(F.shiftright(F.col(f"_p{j}"), bit).bitwiseAND(F.lit(1)), bit * k + j)
            key = key.bitwiseOR(piece)
    return keyed.withColumn("_z", key).select(*df.columns, "_z")


def clustered(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """Rows placed for data skipping on ``columns``, in ``files`` range partitions.

    One column: range partitioning on it, so files' min-max ranges do not
    overlap (equal values share a file), nulls first. Several columns: range
    partitioning on their Z-order key, whose borders Spark samples; rows with
    equal keys may be split too, so no file outgrows the others however large
    the table is. A filter on any one of the columns then skips files.
    """
    if files <= 1:
        # One file: its row groups follow the sort; no boundaries to sample.
        return df.repartition(1).sortWithinPartitions(*[F.col(f"`{c}`").asc_nulls_first() for c in columns])
    if len(columns) == 1:
        c = F.col(f"`{columns[0]}`").asc_nulls_first()
        return df.repartitionByRange(files, c).sortWithinPartitions(c)
    keyed = with_zorder_key(df, columns).withColumn("_tie", F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    return keyed.repartitionByRange(files, "_z", "_tie").sortWithinPartitions("_z").drop("_z", "_tie")


def cluster(
    spark: SparkSession,
    name: str,
    columns: Sequence[str],
    target_bytes: int = GIB,
    files: int | None = None,
) -> dict:
    """Rewrite ``name`` clustered on ``columns``; returns the new file count.

    The file count is ``files`` when given, else what ``target_bytes`` calls
    for; a table that fits one file stays one file.
    """
    before, total = file_stats(spark, name)
    wanted = files if files is not None else files_for(total, target_bytes)
    table = spark.table(name)
    with _settings(spark, {"spark.sql.execution.rangeExchange.sampleSizePerPartition": str(SAMPLED_ROWS)}):
        rows = write_table(clustered(table, columns, wanted), name, count_rows=True)
    after, _ = file_stats(spark, name)
    return {
        "table_name": name,
        "cluster_columns": ",".join(columns),
        "row_count": rows,
        "files": after,
        "files_before": before,
        "files_after": after,
    }
