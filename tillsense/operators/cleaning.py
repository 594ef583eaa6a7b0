"""Bronze to silver: one cleaned row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsense.functions.flags import MISSING_TYPE, TEMP_HIGH, TEMP_LOW, out_of_range
from tillsense.functions.times import parse_feed_time
from tillsense.operators.dedup import dedup_orders
from tillsense.sources.schema import require_columns


def normalise_orders(
    df: DataFrame,
    temp_low: float = TEMP_LOW,
    temp_high: float = TEMP_HIGH,
    strict_time: bool = False,
) -> DataFrame:
    """Parse times, upper-case regions, fill anomaly types, flag temperatures.

    Region is upper-cased but not trimmed, so padded spellings stay apart.
    A flag column read as boolean is turned into 0/1 so it can be summed.
    Columns are replaced in place or appended; unknown columns pass through.
    With ``strict_time`` an unparsable order time fails the job instead of
    becoming null.
    """
    require_columns(df)
    types = dict(df.dtypes)
    time = parse_feed_time("OrderTime") if types["OrderTime"] == "string" else F.col("OrderTime").cast("timestamp")
    if strict_time and types["OrderTime"] == "string":
        time = F.when(
            F.col("OrderTime").isNull() | time.isNotNull(), time
        ).otherwise(F.raise_error(F.concat(F.lit("unparsable OrderTime: "), F.col("OrderTime"))).cast("timestamp"))
    flag = F.col("AnomalyFlag")
    if types["AnomalyFlag"] == "boolean":
        flag = flag.cast("int")
    return df.withColumns(
        {
            "OrderTime": time,
            "Region": F.upper("Region"),
            "AnomalyType": F.coalesce(F.col("AnomalyType"), F.lit(MISSING_TYPE)),
            "AnomalyFlag": flag,
            "IsTempAnomaly": out_of_range("Temperature", temp_low, temp_high),
        }
    )


def clean_orders(bronze: DataFrame, **options) -> DataFrame:
    """Silver: dedup by OrderID (earliest parsed time wins), then normalise."""
    return normalise_orders(dedup_orders(bronze), **options)
