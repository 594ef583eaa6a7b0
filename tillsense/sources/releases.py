"""Several tables published together by one switch.

A release is a set of tables in folders of their own. One small catalog table
names the folder of each published table; replacing its rows is a single
catalog statement, so readers get either all tables of the old release or all
of the new one. A release that was never published changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillsense.config import shared_dir, unique_name
from tillsense.sources.tables import Lakehouse

#: The catalog table, in the gold layer, that names the published folders.
PUBLISHED = "published_tables"


@dataclass
class Release:
    """A set of tables being written for ``lake``; nobody sees them before ``publish``."""

    lake: Lakehouse
    folder: str = ""
    tables: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        root = self.lake.location or shared_dir(self.lake.spark)
        self.folder = self.folder or f"{root.rstrip('/')}/{self.lake.prefix}releases/{unique_name('r')}"

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Store ``df`` as table ``name`` of this release; returns the stored rows."""
        path = f"{self.folder}/{layer}/{name}"
        df.write.parquet(path)
        self.tables[f"{layer}.{name}"] = path
        return self.lake.spark.read.parquet(path)

    def publish(self) -> None:
        """Make all tables of this release the published ones, in one step."""
        self.lake.ensure_layers()
        rows = self.lake.spark.createDataFrame(sorted(self.tables.items()), "table_name string, folder string")
        self.lake.write(rows.coalesce(1), "gold", PUBLISHED)


def published(lake: Lakehouse) -> dict[str, DataFrame]:
    """All tables of the release published last, by ``layer.name``; they belong together."""
    if not lake.exists("gold", PUBLISHED):
        return {}
    folders = {r["table_name"]: r["folder"] for r in lake.read("gold", PUBLISHED).collect()}
    return {name: lake.spark.read.parquet(folder) for name, folder in folders.items()}
