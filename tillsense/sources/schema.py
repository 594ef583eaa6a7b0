"""Declared schemas of the raw order data.

Declaring the schema spares a full pass over the input for type inference and
keeps types stable from one drop to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Columns of one CSV record of the order feed, in file order.
ORDER_FIELDS = StructType(
    [
        StructField("OrderID", LongType()),
        StructField("OrderTime", StringType()),
        StructField("Region", StringType()),
        StructField("StoreID", LongType()),
        StructField("SalesAmount", DoubleType()),
        StructField("Quantity", IntegerType()),
        StructField("Temperature", DoubleType()),
        StructField("AnomalyFlag", IntegerType()),
        StructField("AnomalyType", StringType()),
        StructField("Channel", StringType()),
        StructField("Notes", StringType()),
    ]
)

# Bronze rows: the record plus the path of the file it came from.
BRONZE_SCHEMA = StructType(ORDER_FIELDS.fields + [StructField("source_file", StringType())])

# Fields of an order message body; the broker adds message_id and enqueued_at.
MESSAGE_FIELDS = StructType(ORDER_FIELDS.fields[:9])

# Columns the cleaning and KPI steps read.
REQUIRED_COLUMNS = (
    "OrderID",
    "OrderTime",
    "Region",
    "StoreID",
    "SalesAmount",
    "Quantity",
    "Temperature",
    "AnomalyFlag",
    "AnomalyType",
)


class MissingColumns(ValueError):
    """The input lacks columns that a step needs."""


def require_columns(df: DataFrame, columns=REQUIRED_COLUMNS) -> None:
    """Fail early, naming every missing column."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise MissingColumns(f"missing columns: {', '.join(missing)}")
