"""Rows in Arrow batches that keep the columns an operator doesn't know."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def with_columns(df: DataFrame, added: str, make: Callable[[pa.RecordBatch], list[pa.Array]], rows: int = 1000) -> DataFrame:
    """``df`` with columns computed in Python from up to ``rows`` rows at a time.

    ``added`` lists the new columns with their types. A column of the same
    name, in any case, is replaced; all others pass through unchanged.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new.fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    places = [k for k, f in enumerate(df.schema.fields) if f.name.lower() not in names]
    schema = StructType(kept + new.fields)

    def add(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                yield pa.RecordBatch.from_arrays([part.column(k) for k in places] + make(part), names=schema.names)

    return df.mapInArrow(add, schema)
