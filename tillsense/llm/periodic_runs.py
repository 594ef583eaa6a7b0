"""Runs of words that repeat with a fixed period, found exactly in each whole text.

Two places of a text are compared by their longest common extension: how many
words from there on agree. A few words are compared directly, until both
places lie on a difference cover, a sparse pattern that any two places reach
after the same small number of steps. Only the suffixes that start on the
cover are sorted; a sparse table over their common prefixes tells the rest at
once. A run of period p is at least 2p long, so it covers two neighbouring
points of the grid 0, p, 2p, ...; extending those pairs in both directions, for
every p, finds all runs with about n log n comparisons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsense.llm.columns import with_columns

#: Words in the shortest run.
LEAST = 12
#: Any two numbers reach COVER modulo CYCLE after the same number of steps, less than CYCLE.
CYCLE = 13
COVER = np.array([0, 1, 3, 9])
#: Pairs of places compared at once; bounds the memory of a long text.
PAIRS = 1 << 20

_SLOT = np.full(CYCLE, -1)
_SLOT[COVER] = np.arange(len(COVER))
#: Steps from two places to the cover. The first CYCLE words are always compared, as few pairs agree for so long.
_STEPS = np.array([[next(d for d in range(CYCLE, 2 * CYCLE) if _SLOT[(a + d) % CYCLE] >= 0 and _SLOT[(b + d) % CYCLE] >= 0) for b in range(CYCLE)] for a in range(CYCLE)])


class Extensions:
    """Longest common extensions of any two places in a sequence of positive numbers."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.words = np.pad(words.astype(np.uint32), (0, 3 * CYCLE))
        self.place: np.ndarray | None = None

    def _sort(self) -> None:
        """Order the suffixes on the cover and tabulate the common prefixes of neighbours.

        Names of blocks are doubled in length until they tell all suffixes
        apart; a block's successor lies on the cover too.
        """
        starts = (np.arange(self.size // CYCLE + 1)[:, None] * CYCLE + COVER).ravel()
        starts = starts[starts < self.size]
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, CYCLE)
        keys = np.ascontiguousarray(blocks[starts].astype(">u4")).view(f"S{4 * CYCLE}").ravel()
        m, jump, levels = len(starts), len(COVER), []
        names = np.unique(keys, return_inverse=True)[1] + 1
        while True:
            levels.append(np.append(names, 0))
            if names.max() == m:
                break
            after = levels[-1][np.minimum(np.arange(m) + jump, m)]
            names = np.unique(names * (m + 1) + after, return_inverse=True)[1] + 1
            jump *= 2
        order = np.argsort(names)
        one, two, common = order[:-1], order[1:], np.zeros(m - 1, np.int64)
        for names in levels[-2::-1]:
            jump //= 2
            same = names[np.minimum(one, m)] == names[np.minimum(two, m)]
            common += same * (jump // len(COVER) * CYCLE)
            one, two = one + same * jump, two + same * jump
        a, b = starts[order[:-1]] + common, starts[order[1:]] + common
        common += (blocks[a] != blocks[b]).argmax(axis=1)
        self.least = [common]
        while 2 << (len(self.least) - 1) <= len(common):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))
        self.place = np.empty(m, np.int64)
        self.place[order] = np.arange(m)

    def _on_cover(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if self.place is None:
            self._sort()
        one, two = (self.place[x // CYCLE * len(COVER) + _SLOT[x % CYCLE]] for x in (a, b))
        first, last = np.minimum(one, two), np.maximum(one, two)
        level = np.frexp((last - first).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][first[at]], self.least[k][last[at] - (1 << k)])
        return out

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b`` on agree, for each pair with a < b."""
        steps = _STEPS[a % CYCLE, b % CYCLE]
        same, live = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(2 * CYCLE):
            live = live[(self.words[a[live] + k] == self.words[b[live] + k]) & (steps[live] > k)]
            if not len(live):
                break
            same[live] += 1
        far = np.flatnonzero((same == steps) & (b + same < self.size))
        if len(far):
            same[far] += self._on_cover(a[far] + same[far], b[far] + same[far])
        return same


def find_runs(words: np.ndarray, least: int = LEAST) -> np.ndarray:
    """Start, length and smallest period of every run, by start, then period.

    ``words`` are positive numbers. A run is at least ``least`` words and two
    periods long, and can't be extended.
    """
    n = len(words)
    ahead, behind = Extensions(words), Extensions(words[::-1])
    found, first = [np.empty((0, 3), np.int64)], 1
    points = (n - 1) // np.arange(1, n // 2 + 1) if n >= least else np.empty(0, np.int64)
    upto = np.cumsum(points)
    while first <= len(points):
        before = upto[first - 1] - points[first - 1]
        last = max(first, int(np.searchsorted(upto, before + PAIRS, "right")))
        count = points[first - 1 : last]
        period = np.repeat(np.arange(first, last + 1), count)
        at = (np.arange(len(period)) - np.repeat(np.cumsum(count) - count, count)) * period
        same = np.flatnonzero(words[at] == words[at + period])
        at, period = at[same], period[same]
        right = ahead(at, at + period)
        left = behind(n - at - period, n - at)
        run = left + right >= np.maximum(period, least - period)
        found.append(np.stack([at - left, left + right + period, period], axis=1)[run])
        first = last + 1
    # one run is met at several points, and at multiples of its period; the smallest period names it
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def with_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    Words are separated by space, tab, line feed, vertical tab, form feed and
    carriage return. ``runs`` lists start (word number from 0), length and
    period of every run, by start, then period. ``collapsed`` is the text with
    one period of each run left, its words joined by one space. A null text
    counts as empty: no runs and an empty ``collapsed``. Reads whole texts, one
    at a time; repeated rows and other columns pass through.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(part: pa.RecordBatch) -> list[pa.Array]:
        runs, collapsed = [], []
        for text in part.column("text"):
            words, numbers = (text.as_py() or "").encode().split(), {}
            found = find_runs(np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.int64), least)
            if len(found):
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, found[:, 0] + found[:, 2], 1)
                np.add.at(edges, found[:, 0] + found[:, 1], -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found.tolist()])
            collapsed.append(b" ".join(words).decode())
        return [pa.array(runs, kind), pa.array(collapsed, pa.string())]

    return with_columns(docs, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", search)
