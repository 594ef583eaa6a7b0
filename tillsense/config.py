"""Session settings that the jobs rely on."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Order times are UTC wall-clock text, and every calendar field the jobs
    derive (month, day, hour) is defined in UTC. Jobs call this once at start,
    as a spark-submit would with ``--conf spark.sql.session.timeZone=UTC``.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


# Most bytes of a file that one task reads. Orders take about twenty times as
# much memory as room in Parquet, and most jobs sort what a task has read.
SPLIT_BYTES = 16 << 20
_SPLIT = "spark.sql.files.maxPartitionBytes"
_UNITS = {"": 0, "b": 0, "k": 10, "m": 20, "g": 30, "t": 40}


def use_small_splits(spark: SparkSession) -> None:
    """Let each task of a scan read at most ``SPLIT_BYTES``; a session that asks for less keeps its own setting."""
    number, unit = re.fullmatch(r"(\d+)\s*([bkmgt]?)(?:i?b)?", spark.conf.get(_SPLIT).strip().lower()).groups()
    if int(number) << _UNITS[unit] > SPLIT_BYTES:
        spark.conf.set(_SPLIT, str(SPLIT_BYTES))


def shared_dir(spark: SparkSession) -> str:
    """A folder every executor can reach, for checkpoints and scratch tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``. Where
    the session has none, the warehouse folder serves instead, since managed
    tables already live there and every node can read it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_tillsense"


def unique_name(prefix: str) -> str:
    """A name no earlier run has used, for staging tables and run folders."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``checkpoint()`` write to the shared folder; returns that folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = shared_dir(spark) + "/rdd"
    sc.setCheckpointDir(folder)
    return folder
