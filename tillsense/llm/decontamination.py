"""Benchmark passages in documents, found despite a few edits.

A benchmark item may occur with a number of edits in proportion to its
length. Split into one piece more than that number, at least one piece must
occur unchanged. All pieces are searched in one pass over each text, and the
text around a hit is compared with the whole item by bit-parallel edit
distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsense.llm.columns import with_columns

#: Characters of benchmark items that are searched in one pass.
PASS_CHARS = 400_000

HITS = "array<struct<item_id: bigint, end: int, distance: int>>"


def plain(text: str) -> str:
    """Lower-case text with each run of white space as one space."""
    return " ".join(text.lower().split())


def pieces(item: str, edits: int) -> Iterator[tuple[int, str]]:
    """``edits`` + 1 pieces of nearly equal length, with their places."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if a < b:
            yield a, item[a:b]


def nearest(item: str, window: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``window``, and where that part ends.

    Each column of the distance table is a pair of bit sets for its steps up
    and down, updated by a few whole-number operations.
    """
    full = (1 << len(item)) - 1
    top = 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for k, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << k
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for k, c in enumerate(window):
        equal = places.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise = down | ~(diagonal | up) & full
        fall = up & diagonal
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        if distance < best:
            best, end = distance, k + 1
    return best, end


class _Search:
    """The items of one pass, ready to be looked up in texts."""

    def __init__(self, items: list[tuple[int, str]], percent: int):
        self.items = [(i, t, len(t) * percent // 100) for i, t in items]
        self.alone = {k: re.compile(rf"(?<!\w){re.escape(t)}(?!\w)") for k, (_, t, edits) in enumerate(self.items) if not edits}
        self.found = ahocorasick.Automaton()
        where: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item, edits) in enumerate(self.items):
            for place, piece in pieces(item, edits):
                where.setdefault(piece, []).append((k, place + len(piece)))
        for piece, uses in where.items():
            self.found.add_word(piece, uses)
        self.found.make_automaton()

    def hits(self, text: str) -> list[dict]:
        windows: dict[int, list[list[int]]] = {}
        for end, uses in self.found.iter(text):
            for k, place in uses:
                _, item, edits = self.items[k]
                first = end + 1 - place - edits
                last = first + len(item) + 2 * edits
                seen = windows.setdefault(k, [])
                if seen and first <= seen[-1][1] and last >= seen[-1][0]:
                    seen[-1][0], seen[-1][1] = min(seen[-1][0], first), max(seen[-1][1], last)
                else:
                    seen.append([first, last])
        out: dict[tuple[int, int], dict] = {}
        for k, seen in windows.items():
            name, item, edits = self.items[k]
            for first, last in seen:
                if not edits:
                    # too short for edits, so too short to count inside a longer word
                    alone = self.alone[k].search(text, max(first, 0))
                    if alone and alone.start() < last:
                        out[alone.end(), name] = {"item_id": name, "end": alone.end(), "distance": 0}
                    continue
                window = text[max(first, 0) : last]
                at = window.find(item)
                distance, end = (0, at + len(item)) if at >= 0 else nearest(item, window)
                if distance <= edits:
                    end += max(first, 0)
                    out[end, name] = {"item_id": name, "end": end, "distance": distance}
        return [out[x] for x in sorted(out)]


def _passes(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about PASS_CHARS characters."""
    some = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    total = some.agg(F.sum(F.length("text"))).first()[0] or 0
    n = total // PASS_CHARS + 1
    for k in range(n):
        block = some.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        yield [(i, t) for i, t in ((r.item_id, plain(r.text)) for r in block) if t]


def with_benchmark_hits(docs: DataFrame, items: DataFrame, percent: int = 5) -> DataFrame:
    """``docs`` with ``hits``: the benchmark items found in each whole text.

    ``items`` has ``item_id`` and ``text``. An item is found where some part
    of the text differs from it by at most ``percent`` edits per hundred
    characters; case and white space don't count. A hit names the item, the
    edits, and where it ends in the text as compared (see ``plain``); of
    overlapping places only the best counts. An item too short for an edit
    must stand between word borders. Null or empty texts and items
    have no hits.
    """
    out = docs.withColumn("hits", F.array().cast(HITS))
    for block in _passes(items):
        if block:
            out = _searched(out, block, percent)
    return out


def _searched(docs: DataFrame, block: list[tuple[int, str]], percent: int) -> DataFrame:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("end", pa.int32()), ("distance", pa.int32())]))
    ready: list[_Search] = []

    def search(part: pa.RecordBatch) -> list[pa.Array]:
        if not ready:
            ready.append(_Search(block, percent))
        texts, before = part.column("text"), part.column("hits").to_pylist()
        return [pa.array([old + ready[0].hits(plain(t.as_py() or "")) for t, old in zip(texts, before, strict=True)], kind)]

    return with_columns(docs, f"hits {HITS}", search)
