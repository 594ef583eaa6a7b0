"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def count_below(value: Column, cuts: list) -> Column:
    """How many of the sorted ``cuts`` lie strictly below ``value`` (0 .. len(cuts)).

    Built as a balanced tree of comparisons, so the expression depth grows
    with log2(len(cuts)) and many cut points stay cheap to plan and evaluate.
    A null value gives null.
    """

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value > F.lit(cuts[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

    return F.when(value.isNotNull(), search(0, len(cuts)))
