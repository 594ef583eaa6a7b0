"""Shards cut from a Hilbert curve through several metadata columns.

Each column is quantised by its own quantiles, the cells so formed are put in
the order of a Hilbert curve, and the rows along it are cut into runs of equal
length. Neighbours on the curve are neighbours in every column, so a filter on
any of them has to open few shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, product
from operator import xor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

#: Bits that each column is quantised to.
BITS = 4
#: Rows numbered together at most, on average.
RUN = 100_000


def sort_number(df: DataFrame, name: str) -> Column:
    """A number in the order of column ``name``; texts count by their first seven bytes."""
    column = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, NumericType):
        return column.cast("double")
    head = F.rpad(F.hex(F.substring(column.cast("string").cast("binary"), 1, 7)), 14, "0")
    return F.conv(head, 16, 10).cast("double")


def hilbert_index(cell: Sequence[int]) -> int:
    """Place on the curve of a cell with BITS-bit coordinates.

    The coordinates are turned and mirrored bit by bit and then Gray-coded;
    their interleaved bits are the place.
    """
    x = list(cell)
    for bit in range(BITS - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            if x[i] >> bit & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    x = list(accumulate(x, xor))
    turn = reduce(xor, ((1 << bit) - 1 for bit in range(1, BITS) if x[-1] >> bit & 1), 0)
    return reduce(lambda place, k: place << 1 | (x[k % len(x)] ^ turn) >> (BITS - 1 - k // len(x)) & 1, range(BITS * len(x)), 0)


def curve_place(cell: Column, columns: int) -> Column:
    """Place on the curve of a cell number, looked up in a list of all cells."""
    places = ",".join(str(hilbert_index(c)) for c in product(range(1 << BITS), repeat=columns))
    return F.get(F.split(F.lit(places), ",").cast("array<int>"), cell)


def shard_along_curve(df: DataFrame, by: Sequence[str], key: str, shards: int) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, the row's place in its shard.

    ``by`` names up to four metadata columns and ``key`` a column that tells rows
    apart. Shards differ by at most one row, and slots leave no gaps. Nulls
    come before all values; rows equal in every column may trade places.
    """
    numbers = [sort_number(df, c) for c in by]
    steps = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    facts = df.agg(F.count(F.lit(1)).alias("n"), *[F.percentile_approx(x, steps, 1000).alias(f"q{k}") for k, x in enumerate(numbers)]).first()
    total = facts["n"]
    cell = F.lit(0)
    for k, x in enumerate(numbers):
        above = sum(((x > q).cast("int") for q in sorted(set(facts[f"q{k}"] or []))), F.lit(0))
        cell = cell * (1 << BITS) + F.coalesce(above, F.lit(0))
    # a crowded cell is numbered in several runs, so that no task sorts all of it
    runs = total // RUN + 1
    placed = df.withColumns({"_cell": curve_place(cell, len(by)), "_run": F.pmod(F.xxhash64(F.col(key)), F.lit(runs))})
    load = placed.groupBy("_cell", "_run").agg(F.count(F.lit(1)).alias("_load"))
    cells = load.groupBy("_cell").agg(F.sum("_load").alias("_all"))
    cells = cells.withColumn("_before", F.sum("_all").over(Window.orderBy("_cell")) - F.col("_all"))
    load = load.withColumn("_earlier", F.sum("_load").over(Window.partitionBy("_cell").orderBy("_run")) - F.col("_load"))
    starts = load.join(cells, "_cell").select("_cell", "_run", (F.col("_before") + F.col("_earlier")).alias("_start"))
    number = F.row_number().over(Window.partitionBy("_cell", "_run").orderBy(key))
    ranked = placed.withColumn("_number", number).join(starts, ["_cell", "_run"]).withColumn("_rank", F.col("_start") + F.col("_number") - 1)
    shard = F.floor((F.lit(shards) * (F.col("_rank") + 1) - 1) / F.lit(max(total, 1))).cast("int")
    first = F.floor(F.col("shard").cast("long") * F.lit(total) / F.lit(shards))
    return ranked.withColumn("shard", shard).withColumn("slot", F.col("_rank") - first).select(*[f"`{c}`" for c in df.columns if c not in ("shard", "slot")], "shard", "slot")
