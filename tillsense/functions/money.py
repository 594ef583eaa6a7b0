"""Exact sums of money amounts.

Amounts arrive as DOUBLE with at most two decimals. Summing doubles makes the
last digits depend on how rows fall into partitions, so the sums here run in
DECIMAL and only the result is turned back into DOUBLE. The result is the same
on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillsense.functions.columns import as_col

MONEY_SCALE = 2
MONEY_PRECISION = 18


def as_money(amount: Column | str, scale: int = MONEY_SCALE) -> Column:
    """The amount as DECIMAL(18, scale); null for NaN or out-of-range values."""
    return as_col(amount).try_cast(DecimalType(MONEY_PRECISION, scale))


def money_sum(amount: Column | str, scale: int | None = MONEY_SCALE) -> Column:
    """Exact DECIMAL sum of ``amount``, null when every amount is null.

    With ``scale=None`` it is a plain floating-point sum.
    """
    if scale is None:
        return F.sum(as_col(amount))
    return F.sum(as_money(amount, scale))


def money_total(amount: Column | str, scale: int | None = MONEY_SCALE) -> Column:
    """``money_sum`` returned as DOUBLE."""
    return money_sum(amount, scale).cast("double")
