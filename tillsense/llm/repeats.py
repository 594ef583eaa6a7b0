"""Long repeated passages, removed wherever they stand.

A passage is repeated where ``length`` bytes in a row also start somewhere
else, in another document or the same. Instead of sorting all suffixes, each
text is cut into overlapping stretches around anchors: of all short strings
within ``length`` bytes, the one with the least hash. Equal passages have
equal anchors, so they meet under the hash of that string. Most stretches are
then unique or whole copies of each other, which their hashes tell; only
those that agree in part are compared window by window, by their hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsense.llm.columns import with_columns
from tillsense.llm.graphs import sent_if_small, stored
from tillsense.llm.shingles import chunks, mix, text_buffer

#: Bytes in an anchor.
ANCHOR = 64
#: Neighbouring windows that are looked up together at first.
TOGETHER = 16

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Hashes:
    """Hashes of any substrings of a buffer, from sums over its beginnings."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODE[data] * _powers(_ODD, max(len(data), 1))[: len(data)], out=self.sums[1:])
        self.back = _powers(_INVERSE, len(data) + 1)

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((self.sums[last] - self.sums[first]) * self.back[first])


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` neighbouring values."""
    rows = np.pad(values, (0, -len(values) % width), constant_values=values[-1]).reshape(-1, width)
    ahead = pick.accumulate(rows, axis=1).ravel()
    behind = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return pick(behind[:n], ahead[width - 1 : width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first window, place of that window before the anchor, number of windows, anchor and whole hash.

    A stretch holds the windows in which no other short string has a lesser
    hash than its anchor; these are neighbours.
    """
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    hashes, places = _Hashes(data), np.arange(len(data) - ANCHOR + 1)
    short = hashes(places, places + ANCHOR) | np.uint64(1)
    width = length - ANCHOR + 1
    least = _sliding(short, width, np.minimum)
    starts = np.arange(len(least))
    row = np.searchsorted(offsets, starts, "right") - 1
    least[starts + length > offsets[row + 1]] = 0  # windows that leave their text
    reach = _sliding(np.pad(least, width - 1), width, np.maximum)
    anchors = np.flatnonzero(reach == short[: len(reach)])
    runs = np.flatnonzero(np.append(True, least[1:] != least[:-1]))  # windows with one least hash
    first = np.maximum(anchors - width + 1, 0)
    run = np.searchsorted(runs, first, "right") - 1
    while len(ahead := np.flatnonzero(least[runs[run]] != short[anchors])):
        run[ahead] += 1
    first = np.maximum(first, runs[run])
    last = np.minimum(anchors, np.append(runs, len(least))[run + 1] - 1)
    row = np.searchsorted(offsets, anchors, "right") - 1
    whole = hashes(first, last + length)
    lead = anchors - first
    whole = mix(whole + (lead * 65536 + last - first).astype(np.uint64))
    return row, first - offsets[row], lead, last - first + 1, short[anchors].view(np.int64), whole.view(np.int64)


def _batches(length: int):
    def find(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for a, b in chunks(offsets):
                row, *found = stretches(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], length)
                ids = batch.column("doc_id").slice(a, b - a).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found)], names=["doc_id", "first", "lead", "n", "anchor", "whole"])

    return find


def _keys(length: int, size: int):
    """Hashes of the bytes that each ``size`` neighbouring windows have in common, and of those they cover.

    Windows are told by their distance, the bytes from their start to the
    anchor. Only windows at the same distance from equal anchors can be equal
    without being the same place, so anchor and distance go into the hashes.
    """

    def hashed(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for a, b in chunks(offsets):
                places = batch.column("places").slice(a, b - a)
                begin = np.repeat(offsets[a:b] - offsets[a], places.value_lengths().to_numpy())
                anchor, part, at, near, far = (places.flatten().field(k).to_numpy() for k in range(5))
                count = far // size - near // size + 1
                k = np.repeat(np.arange(len(count)), count)
                group = near[k] // size + np.arange(len(k)) - np.repeat(np.cumsum(count) - count, count)
                least, most = group * size, np.minimum(group * size + size - 1, length - ANCHOR)
                middle, hashes = (begin + at)[k], _Hashes(data[offsets[a] : offsets[b]])
                common = cover = mix(hashes(middle - least, middle - most + length) + mix(anchor[k].view(np.uint64) + group.astype(np.uint64)))
                if size > 1:
                    least, most = np.maximum(least, near[k]), np.minimum(most, far[k])
                    cover = mix(hashes(middle - most, middle - least + length) + mix(common + (least * 65536 + most).astype(np.uint64)))
                ends = np.append(0, np.cumsum(count))
                keys = [pa.LargeListArray.from_arrays(ends, pa.array(x.view(np.int64))).cast(pa.list_(pa.int64())) for x in (common, cover)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, (part, near, far)), *keys], names=["part", "near", "far", "common", "cover"])

    return hashed


def _shared_windows(texts: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """The nearest and farthest window that each kind of stretch shares with another kind.

    The kinds are refined in two steps. First, each TOGETHER neighbouring
    windows form a group. Groups that cover the same bytes share all their
    windows, and groups that have nothing in common with another share none.
    Only what is left is looked up window by window, once for all equal
    groups. Spark counts the hashes, so the copies of a common passage are
    spread over all tasks.
    """

    def hashed(parts: DataFrame, size: int) -> DataFrame:
        places = parts.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "part", "at", "near", "far")).alias("places"))
        return texts.join(places, "doc_id").select("text", "places").mapInArrow(_keys(length, size), "part long, near long, far long, common array<long>, cover array<long>")

    kinds = kinds.withColumnRenamed("whole", "part")
    groups = stored(hashed(kinds, TOGETHER)).select("part", "near", "far", F.posexplode(F.arrays_zip("common", "cover")).alias("k", "key"))
    least = F.expr(f"(near div {TOGETHER} + k) * {TOGETHER}")
    groups = groups.select("part", "key.*", F.greatest("near", least).alias("near"), F.least("far", least + TOGETHER - 1).alias("far"))
    equal = groups.groupBy("cover").agg(*(F.min(c).alias(c) for c in ("common", "part", "near", "far")), F.count("*").alias("seen"))
    equal = stored(equal)
    unsettled = stored(equal.groupBy("common").agg(F.count("*").alias("different")).where("different > 1").select("common"))
    places = equal.join(sent_if_small(unsettled), "common").select("part", "cover", "near", "far").join(kinds.drop("near", "far"), "part")
    single = stored(hashed(places.drop("part").withColumnRenamed("cover", "part"), 1).select("part", "near", "common"))
    single = single.select("part", "near", F.posexplode("common").alias("k", "key")).select("part", "key", (F.col("near") + F.col("k")).alias("near"))
    again = stored(single.groupBy("key").agg(F.count("*").alias("seen")).where("seen > 1").select("key"))
    found = single.join(sent_if_small(again), "key").groupBy("part").agg(F.min("near").alias("near"), F.max("near").alias("far"))
    found = found.unionByName(equal.where("seen > 1").select(F.col("cover").alias("part"), "near", "far")).withColumnRenamed("part", "cover")
    shared = groups.select("part", "cover").join(sent_if_small(stored(found)), "cover")
    return shared.groupBy(F.col("part").alias("whole")).agg(F.min("near").alias("near"), F.max("far").alias("far"))


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Byte ranges of each text that repeated passages cover.

    Returns ``doc_id``, ``start`` and ``end``; ranges may overlap. Texts
    shorter than ``length`` bytes have none.
    """
    texts = docs.select("doc_id", "text").where(F.octet_length("text") >= length)
    found = texts.mapInArrow(_batches(length), "doc_id long, first long, lead long, n long, anchor long, whole long")
    found = found.select("doc_id", "anchor", "whole", (F.col("first") + F.col("lead")).alias("at"), (F.col("lead") - F.col("n") + 1).alias("near"), F.col("lead").alias("far"))
    anchors = found.groupBy("anchor").agg(F.count("*").alias("seen"), (F.min("whole") != F.max("whole")).alias("mixed")).where("seen > 1")
    repeated = stored(found.join(sent_if_small(stored(anchors.drop("seen"))), "anchor"))

    kinds = repeated.where("mixed").groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "at", "near", "far")).alias("one"))
    kinds = stored(kinds.select("anchor", "whole", "copies", "one.*"))
    shared = _shared_windows(texts, kinds.drop("copies"), length).unionByName(kinds.where("copies > 1").select("whole", "near", "far"))
    # all windows of a stretch hold its anchor, so those between the nearest and the farthest shared one add no bytes
    shared = stored(shared.groupBy("whole").agg(F.min("near").alias("near"), F.max("far").alias("far")))

    partly = repeated.where("mixed").drop("near", "far").join(sent_if_small(shared), "whole")
    spans = partly.unionByName(repeated.where("not mixed"))
    return spans.select("doc_id", (F.col("at") - F.col("far")).alias("start"), (F.col("at") - F.col("near") + length).alias("end"))


def _joined(spans: DataFrame) -> DataFrame:
    """The ranges of each text with those that touch or overlap joined into one."""
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.when(F.col("start") <= before, 0).otherwise(1))
    spans = spans.withColumn("run", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` without the passages of ``length`` bytes or more that occur elsewhere too.

    Needs ``doc_id`` (unique) and ``text``; a null text counts as empty. Every
    copy of a passage goes, the first included. Adds ``kept``, the bytes left
    over, ``n_bytes`` of the text and ``removed``, the byte ranges taken out.
    """
    spans = stored(_joined(repeated_spans(docs, length)).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("removed")))

    def remove(part: pa.RecordBatch) -> list[pa.Array]:
        kept, size, removed = [], [], []
        for text, found in zip(part.column("text"), part.column("removed"), strict=True):
            data, at, left = (text.as_py() or "").encode(), 0, []
            ranges = sorted(found.as_py() or [], key=lambda x: x["start"])
            for x in ranges:
                left.append(data[at : x["start"]])
                at = x["end"]
            kept.append(b"".join(left) + data[at:])
            size.append(len(data))
            removed.append(ranges)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array(kept, pa.binary()), pa.array(size, pa.int64()), pa.array(removed, kind)]

    joined = docs.drop("removed").join(spans, "doc_id", "left")
    return with_columns(joined, "kept binary, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>", remove)
