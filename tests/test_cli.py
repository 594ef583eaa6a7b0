"""The command line runs one report and writes it as Parquet."""

from __future__ import annotations

import tempfile

from tests.conftest import data_dir
from tillsense.__main__ import main


def test_report_command_writes_rows(spark):
    out = tempfile.mkdtemp(prefix="report-", dir="/tmp") + "/raw_row_count"
    main(["report", "raw_row_count", data_dir("sf0.001"), out])
    (row,) = spark.read.parquet(out).collect()
    assert row.raw_rows == spark.read.parquet(data_dir("sf0.001") + "/order_feed.parquet").count()
