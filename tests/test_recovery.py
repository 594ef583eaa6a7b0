"""Nothing is lost: old and odd drops, merges after errors, open readers, cut-short writes."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tillsense.streaming.messages import broker_messages, decode

FULL = "OrderID,OrderTime,Region,StoreID,SalesAmount,Quantity,Temperature,AnomalyFlag,AnomalyType,Channel,Notes"
OLD = FULL.replace("Channel,", "")


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def drop(folder, name, header, row, age_days=0):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(f"{header}\n{row}\n")
    stamp = 1_700_000_000 - age_days * 86_400
    os.utime(path, (stamp, stamp))


def test_loose_json_bodies_are_malformed(spark):
    good = '{"OrderID": 1, "Region": "North", "SalesAmount": 2, "extra": [1]}'
    bodies = [
        good,
        '{"OrderID": 1, "Region": 5}',
        '{"OrderID": 1, "Region": true}',
        '{"OrderID": 1, "Region": {"a": 1}}',
        "{'OrderID': 1}",
        good + " x",
        good + ", " + good,
        '{"OrderID": 1, "Temperature": "NaN"}',
        '{"OrderID": 1, "Temperature": NaN}',
        "[1]",
        "",
        "ping",
    ]
    records = spark.createDataFrame([(0, k, b) for k, b in enumerate(bodies)], "partition int, offset bigint, value string")
    decoded = decode(broker_messages(records.withColumn("timestamp", F.current_timestamp())))
    assert [r.lane for r in decoded.where("well_formed").collect()] == [0]
    assert [r.body for r in decoded.where("well_formed").collect()] == [good]


class Stopped(Exception):
    """Stands for a job that dies."""


def stop_at(monkeypatch, step):
    """Let the job die before its ``step``-th write of Parquet files, or right after the old files of that write are gone."""
    write, done = DataFrameWriter.parquet, [0]

    def parquet(self, path, *args, **options):
        done[0] += 1
        if done[0] == step:
            if os.path.isdir(path):
                os.rename(path, path + "_lost")
            raise Stopped
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
