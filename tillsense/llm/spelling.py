"""Spelling variants: words one edit apart, each tied to its commonest neighbour.

One inserted, deleted or replaced letter changes how often each letter occurs
in a word by two at most. Words are therefore points in a space of letter
counts, kept in one k-d tree per length. A search visits only those boxes
that lie within one edit of the word, in the trees of its own length and of
the next shorter and longer one; what it finds there is then compared letter
by letter. The top of each tree deals the words to tasks; every task builds
the rest for its own cell.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsense.llm.graphs import sampled, saved

#: Runs of these letters are words.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters in the shortest word looked at, and its least number of occurrences.
SHORTEST, RAREST = 5, 3
#: Words of a cell, as far as the sample behind the cuts can tell.
CELL = 10_000
#: Words that the cuts between cells are taken from. They decide how even the cells are, never what is found.
SAMPLE = 50_000
#: Words in a box whose members are compared one by one.
LEAF = 32
#: Words compared with as many others at once.
BLOCK = 1024
#: Different words counted before a task passes them on.
HELD = 200_000
#: Letters share this many counters; sharing can only bring words closer together.
AXES = 32

_LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts, A-Z as a-z."""

    def count(batches):
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(LETTERS.findall((text.as_py() or "").translate(_LOWER)))
                if len(found) > HELD:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    def counted(found):
        words = [w for w in found if len(w) >= SHORTEST]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, a row each; all letters lie below 256."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), length)


def _points(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs; counts over 120 are cut, which brings no two words further apart."""
    at = np.arange(len(letters))[:, None] * AXES + letters % AXES
    return np.minimum(np.bincount(at.ravel(), minlength=len(letters) * AXES), 120).reshape(-1, AXES).astype(np.int8)


def _cut(points: np.ndarray) -> tuple[int, int] | None:
    """The axis along which points differ most, and the value that halves them; None if they are all alike."""
    axis = int(points.var(axis=0).argmax())
    values = np.sort(points[:, axis])
    if values[0] == values[-1]:
        return None
    middle = values[len(values) // 2]
    return axis, int(middle if middle < values[-1] else values[np.searchsorted(values, middle) - 1])


def _tree(points: np.ndarray, most: float) -> tuple | None:
    """Cuts that leave at most ``most`` points in a cell: (axis, value, lower side, upper side), or None for a cell."""
    cut = _cut(points) if len(points) > max(most, 1) else None
    if cut is None:
        return None
    low = points[:, cut[0]] <= cut[1]
    return *cut, _tree(points[low], most), _tree(points[~low], most)


def _cells(tree: tuple | None, points: np.ndarray, more: int, fewer: int) -> list[np.ndarray]:
    """For each cell in order, the points that reach it by adding up to ``more`` letters and taking away ``fewer``."""
    out, todo = [], [(tree, np.arange(len(points)), np.full(len(points), more), np.full(len(points), fewer))]
    while todo:
        node, at, more, fewer = todo.pop()
        if node is None:
            out.append(at)
            continue
        axis, value, low, high = node
        above = points[at, axis].astype(int) - value
        left, right = fewer - np.maximum(above, 0), more - np.maximum(1 - above, 0)
        for side, less, rest in ((high, right, fewer), (low, left, more)):
            kept = less >= 0
            todo.append((side, at[kept], *((less[kept], rest[kept]) if side is high else (rest[kept], less[kept]))))
    return out


def _allowed(step: int) -> tuple[int, int]:
    """Letters that one edit adds and takes away if it changes the length by ``step``."""
    return int(step >= 0), int(step <= 0)


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of ``short`` turn into which rows of ``long`` by one edit.

    Takes letters by place, a column for each word; ``long`` is as long or one letter longer.
    """
    short, long = short[:, :, None], long[:, None, :]
    shape = np.broadcast_shapes(short.shape[1:], long.shape[1:])
    if len(short) == len(long):
        wrong = np.zeros(shape, np.uint16)
        for a, b in zip(short, long, strict=True):
            wrong += a != b
        return wrong == 1
    # the letters agree in place up to the one inserted, and a place further on after it
    before, after = np.ones(shape, bool), np.zeros(shape, bool)
    for k, a in enumerate(short):
        after |= before
        after &= a == long[k + 1]
        before &= a == long[k]
    return before | after


def _search(queries: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs one edit apart; both sides hold the letters of words of one length."""
    longer = words.shape[1] - queries.shape[1]
    more, fewer = _allowed(longer)
    wanted, points = np.ascontiguousarray(_points(queries).T), _points(words)
    queries, words = np.ascontiguousarray(queries.T), np.ascontiguousarray(words.T)
    pairs, todo = [], [(np.arange(len(points)), np.arange(wanted.shape[1]))]
    while todo:
        inside, at = todo.pop()
        box = points[inside]
        near = wanted.take(at, axis=1)
        lacks = np.maximum(box.min(axis=0)[:, None] - near, 0).sum(axis=0, dtype=np.int16)
        exceeds = np.maximum(near - box.max(axis=0)[:, None], 0).sum(axis=0, dtype=np.int16)
        at = at[(lacks <= more) & (exceeds <= fewer)]
        if not len(at):
            continue
        cut = _cut(box) if len(inside) > LEAF else None
        if cut:
            low = box[:, cut[0]] <= cut[1]
            todo += [(inside[low], at), (inside[~low], at)]
            continue
        for first in range(0, len(at), BLOCK):
            some = at[first : first + BLOCK]
            for k in range(0, len(inside), BLOCK):
                part = inside[k : k + BLOCK]
                a, b = queries.take(some, axis=1), words.take(part, axis=1)
                one, two = np.nonzero(_one_edit(a, b) if longer >= 0 else _one_edit(b, a).T)
                pairs.append((some[one], part[two]))
    if not pairs:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*pairs, strict=True))


def _neighbours(counts: DataFrame) -> DataFrame:
    """Number of near words and the commonest of them, for each word that has any."""
    sizes = {r["size"]: r["count"] for r in counts.groupBy(F.length("word").alias("size")).count().collect()}
    sample: dict[int, list[str]] = {}
    for r in sampled(counts.select("word"), SAMPLE, sum(sizes.values()), "word").collect():
        sample.setdefault(len(r["word"]), []).append(r["word"])
    trees = {}
    for size, total in sizes.items():
        some = sample.get(size, [])
        trees[size] = _tree(_points(_letters(some, size)), CELL * len(some) / total)

    def deal(batches):
        for batch in batches:
            words = batch.column("word")
            length = np.array([len(w) for w in words.to_pylist()], np.int64)
            for size in np.unique(length):
                rows = np.flatnonzero(length == size)
                points = _points(_letters(words.take(pa.array(rows)).to_pylist(), size))
                for other in (size - 1, size, size + 1):
                    if other not in trees:
                        continue
                    home = _cells(trees[other], points, 0, 0) if other == size else None
                    for k, at in enumerate(_cells(trees[other], points, *_allowed(other - size))):
                        if len(at):
                            own = np.isin(at, home[k]) if home else np.zeros(len(at), bool)
                            part = batch.take(pa.array(rows[at]))
                            cell = np.full(len(at), int(other) << 32 | k)
                            yield pa.RecordBatch.from_arrays([pa.array(cell), *part.columns, pa.array(own)], names=["cell", "word", "n", "own"])

    def match(cell: pa.Table) -> pa.Table:
        rows = cell.select(["word", "n", "own"]).to_pandas()
        words = rows[rows.own].sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
        out = []
        if len(words):
            letters = _letters(words.word.tolist(), len(words.word[0]))
            for size, group in rows.groupby(rows.word.str.len()):
                one, two = _search(_letters(group.word.tolist(), size), letters)
                best = np.full(len(group), len(words))
                np.minimum.at(best, one, two)
                some = np.flatnonzero(best < len(words))
                found = words.take(best[some])
                n_near = np.bincount(one, minlength=len(group))[some]
                out.append(pd.DataFrame({"word": group.word.to_numpy()[some], "n_near": n_near, "form": found.word.to_numpy(), "form_n": found.n.to_numpy()}))
        schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])
        return pa.Table.from_pandas(pd.concat(out), schema, preserve_index=False) if out else schema.empty_table()

    dealt = counts.select("word", "n").mapInArrow(deal, "cell long, word string, n long, own boolean")
    found = dealt.groupBy("cell").applyInArrow(match, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("least"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def _with_roots(words: DataFrame) -> DataFrame:
    """``words`` with the last word that its forms lead to.

    Each step at least doubles the count, so chains are short; each pass
    doubles how far a word sees along its chain.
    """
    roots = saved(words.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next")).where("root <> next")
        moved = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return words.join(roots, "word")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of SHORTEST letters and RAREST occurrences or more in ``docs``, and the word it is a variant of.

    Reads ``text`` alone; nulls hold no words. Two words are near if they
    differ by one inserted, deleted or replaced letter. Returns ``word``, its
    count ``n``, the number of near words ``n_near``, and ``form``: the near
    word with the largest count (of equal ones the first in code-point order),
    if that count, ``form_n``, is at least twice the word's own; otherwise both
    are null. ``root`` is where following the forms ends.
    """
    counts = saved(word_counts(docs).where(F.col("n") >= RAREST))
    words = counts.join(_neighbours(counts), "word", "left")
    clear = -F.col("best.least") >= 2 * F.col("n")
    words = words.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(clear, F.col("best.form")).alias("form"),
        F.when(clear, -F.col("best.least")).alias("form_n"),
    )
    return _with_roots(saved(words))
