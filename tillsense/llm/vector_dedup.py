"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to length one, so that their distance follows from their
cosine. Random projections, cut into steps of equal width, hash each vector
into one bucket per table, where near vectors meet with high probability.
Vectors in a bucket are compared exactly. A pair counts in the first table
that brings it together, so counts are right without listing any pairs.
Equal vectors are compared once.
"""

from __future__ import annotations

from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsense.llm.graphs import components, saved
from tillsense.llm.shingles import mix

#: Chance that a pair at the threshold meets in no table.
MISSED = 0.002
#: Vectors of one part of a crowded bucket; two parts meet in a task.
PART = 1000


def _meeting(distance: float, width: float) -> float:
    """Chance that a projection puts two vectors into the same step."""
    c = width / distance
    return erf(c / sqrt(2)) - 2 / (sqrt(2 * pi) * c) * (1 - exp(-c * c / 2))


def plan(rows: int, cosine: float) -> tuple[float, int, int]:
    """Step width, projections per bucket and number of tables for ``rows`` vectors.

    Unrelated vectors, at right angles, shall meet about 30 others per table.
    """
    near = sqrt(2 - 2 * cosine)
    width = 4 * near
    projections = max(1, ceil(log(max(rows, 60) / 30) / -log(_meeting(sqrt(2), width))))
    return width, projections, ceil(log(MISSED) / log(1 - _meeting(near, width) ** projections))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All components as doubles, and the offsets of each vector."""
    offsets = np.asarray(column.offsets)
    values = column.values.slice(offsets[0], offsets[-1] - offsets[0])
    return values.to_numpy(zero_copy_only=False).astype(np.float64), offsets - offsets[0]


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of one dimension as rows of length one."""
    values, offsets = _flat(column)
    rows = values.reshape(len(offsets) - 1, -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hashed(width: float, projections: int, tables: int):
    """Adds each vector's bucket in every table."""

    def add(batches):
        drawn: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        salt = np.random.default_rng(1).integers(1, 2**63, (tables, projections), np.uint64) | np.uint64(1)
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                vectors = part.column("vector")
                size = np.diff(np.asarray(vectors.offsets))
                buckets = np.zeros((len(size), tables), np.int64)
                for dimension in np.unique(size).tolist():
                    if dimension not in drawn:
                        rng = np.random.default_rng(dimension)
                        drawn[dimension] = rng.standard_normal((dimension, tables * projections)), rng.uniform(0, width, tables * projections)
                    lines, shifts = drawn[dimension]
                    here = np.flatnonzero(size == dimension)
                    steps = np.floor((_units(vectors.take(pa.array(here))) @ lines + shifts) / width).astype(np.int64)
                    keys = (steps.view(np.uint64).reshape(len(here), tables, projections) * salt).sum(axis=2)
                    buckets[here] = mix(keys + np.uint64(dimension)).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * tables, pa.int32()), pa.array(buckets.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "buckets"])

    return add


def _compared(cosine: float):
    """Link counts and forests of buckets, from rows sorted by block.

    A block holds one part of a bucket, compared within itself, or two parts,
    compared with each other only.
    """

    def links(rows: pa.Table):
        ids, copies, part = (rows[c].to_numpy() for c in ("id", "copies", "part"))
        table = rows["table"][0].as_py()
        units = _units(rows["vector"].combine_chunks())
        linked = units @ units.T >= cosine
        np.fill_diagonal(linked, False)
        if part[0] != part.min() or part.max() != part.min():
            linked &= part[:, None] != part[None, :]
        a, b = np.nonzero(linked)
        if len(a):
            buckets = rows["buckets"].combine_chunks()
            keys = buckets.values.slice(buckets.offsets[0].as_py()).to_numpy()[: len(ids) * len(buckets[0])].reshape(len(ids), -1)
            earlier = np.zeros(len(a), bool)
            for t in range(table):
                earlier |= keys[a, t] == keys[b, t]
            a, b = a[~earlier], b[~earlier]
        count = np.bincount(a, weights=copies[b], minlength=len(ids)).astype(np.int64)
        label, before = np.arange(len(ids)), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, a, label[b])
            label = label[label]
        some = np.flatnonzero(count)
        return ids[some], count[some], ids[label[some]]

    def compare(batches):
        held: list[pa.RecordBatch] = []

        def flush():
            rows = pa.Table.from_batches(held)
            held.clear()
            return links(rows) if rows.num_rows > 1 else None

        for batch in batches:
            block = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
            found = []
            for a, b in zip(cuts, cuts[1:], strict=False):
                if held and held[0].column("block")[0].as_py() != block[a]:
                    found.append(flush())
                held.append(batch.slice(a, b - a))
            yield _found(found)
        if held:
            yield _found([flush()])

    return compare


def _found(parts) -> pa.RecordBatch:
    parts = [x for x in parts if x is not None]
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.empty(0, np.int64)] * 3
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["id", "n", "root"])


def near_vectors(vectors: DataFrame, key: str, value: str, cosine: float = 0.95) -> DataFrame:
    """Links between vectors whose cosine is at least ``cosine``.

    Takes an id column and an array column. Returns per row ``key``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    id that links reach) and ``kept`` (whether that is its own). Vectors that
    are null, empty, zero, or hold a null or non-finite component link with
    nothing. Vectors of different length don't link.
    """
    wide = vectors.select(F.col(key).alias("id"), F.col(value).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = wide.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    # -0.0 and 0.0 are the same component
    sound = sound.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    distinct = saved(sound.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    width, projections, tables = plan(distinct.count(), cosine)

    schema = "vector array<double>, id long, copies long, buckets array<long>"
    hashed = distinct.mapInArrow(_hashed(width, projections, tables), schema)
    met = hashed.select("*", F.posexplode("buckets").alias("table", "bucket"))
    load = met.groupBy("table", "bucket").agg(F.count("*").alias("load")).where("load > 1")
    met = met.join(load, ["table", "bucket"]).withColumn("parts", F.ceil(F.col("load") / PART))
    met = met.withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    block = F.xxhash64("table", "bucket", F.least("part", "other"), F.greatest("part", "other"))
    blocks = met.select(block.alias("block"), "part", "table", "id", "copies", "vector", "buckets")
    links = saved(blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_compared(cosine), "id long, n long, root long"))

    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    copies = sound.join(distinct.withColumnRenamed("id", "first").where("copies > 1"), "vector").select("id", "first", F.col("copies"))
    found = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    own = copies.join(counts.withColumnRenamed("id", "first"), "first", "left").select("id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"))
    counts = own.unionByName(counts.join(own, "id", "left_anti"))
    out = wide.select("id").join(counts, "id", "left").join(found, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
