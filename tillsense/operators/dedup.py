"""Keep one row per key with a repeatable choice of survivor.

The survivor is the first row in a total order within its key, found with
``row_number() = 1`` over a window partitioned by the key. Spark plans this
with a group limit on each map task before the shuffle, so a hot key -- even
one holding a third of all rows -- sends at most one row per map task to its
reducer, and no task ever holds a whole key group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsense.functions.columns import as_col
from tillsense.functions.times import parse_feed_time

# Tie-break order after the parsed order time: the raw columns, in order.
SURVIVOR_TIEBREAK = (
    "Region",
    "StoreID",
    "SalesAmount",
    "Quantity",
    "Temperature",
    "AnomalyFlag",
    "AnomalyType",
    "Channel",
    "Notes",
    "source_file",
)


def _first_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    window = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order)
    return df.withColumn("_pos", F.row_number().over(window)).where(F.col("_pos") == 1).drop("_pos")


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """One row per distinct ``keys`` value: the one smallest in ``order_by``.

    Ordering is ascending with nulls last; NaN sorts above every number and
    text compares by code point. Null keys form one group. Columns come back
    unchanged and in their original order.
    """
    return _first_in_order(df, keys, [as_col(c).asc_nulls_last() for c in order_by])


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """One row per distinct ``keys`` value: the one largest in ``order_by``; nulls lose."""
    return _first_in_order(df, keys, [as_col(c).desc_nulls_last() for c in order_by])


def survivor_order(df: DataFrame, time_col: str = "OrderTime") -> list[Column]:
    """The order rule for orders: earliest parsed time, then the raw columns.

    Any further columns the input carries, and last the raw time text, break
    remaining ties, so the choice never depends on how rows were partitioned.
    """
    raw_text = dict(df.dtypes)[time_col] == "string"
    parsed = parse_feed_time(time_col) if raw_text else F.col(time_col)
    named = [c for c in SURVIVOR_TIEBREAK if c in df.columns]
    extra = [c for c in df.columns if c not in named and c not in (time_col, "OrderID")]
    last = [time_col] if raw_text else []
    return [parsed] + [F.col(f"`{c}`") for c in named + extra + last]


def dedup_orders(bronze: DataFrame) -> DataFrame:
    """Keep one raw row per OrderID, before any cleaning."""
    return keep_first(bronze, ["OrderID"], survivor_order(bronze))
