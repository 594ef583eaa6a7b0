"""Flags, tiers and canonical forms used by the cleaning and KPI steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsense.functions.columns import as_col

# Normal sensor range in degrees Celsius; both ends count as normal.
TEMP_LOW = 0.0
TEMP_HIGH = 35.0

# Store tiers on all-time sales: strictly above a bound earns its label.
TIER_THRESHOLDS: tuple[tuple[int, str], ...] = ((50000, "High"), (20000, "Medium"))
TIER_DEFAULT = "Low"

# The text put in place of a missing anomaly type.
MISSING_TYPE = "None"

# Plausible sensor readings for statistics; -999 is the sensor's sentinel.
PLAUSIBLE_LOW = -50.0
PLAUSIBLE_HIGH = 60.0


def out_of_range(value: Column | str, low: float = TEMP_LOW, high: float = TEMP_HIGH) -> Column:
    """1 when ``value`` lies outside [low, high], else 0.

    A null reading gives 0. NaN gives 1, because Spark orders NaN above every
    number, so it fails the upper bound.
    """
    value = as_col(value)
    return F.when(~value.between(low, high), F.lit(1)).otherwise(F.lit(0))


def any_flag(*flags: Column | str) -> Column:
    """True when the flags sum above 0; null as soon as one flag is null.

    This is deliberately a sum, not an OR: a missing system flag leaves the
    result unknown even when the temperature flag is set.
    """
    total = as_col(flags[0])
    for f in flags[1:]:
        total = total + as_col(f)
    return total > 0


def tier(
    total: Column | str,
    thresholds: Sequence[tuple[float, str]] = TIER_THRESHOLDS,
    default: str = TIER_DEFAULT,
) -> Column:
    """Label from descending strict thresholds; a null total gets ``default``."""
    total = as_col(total)
    expr = None
    for bound, label in thresholds:
        expr = F.when(total > bound, label) if expr is None else expr.when(total > bound, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def canonical_region(region: Column | str) -> Column:
    """Region trimmed of spaces and upper-cased; null when nothing is left."""
    cleaned = F.upper(F.trim(as_col(region)))
    return F.when(cleaned != "", cleaned)


def plausible_reading(temp: Column | str) -> Column:
    """True for a reading that is a number within the plausible range."""
    temp = as_col(temp)
    return temp.isNotNull() & ~F.isnan(temp) & temp.between(PLAUSIBLE_LOW, PLAUSIBLE_HIGH)
