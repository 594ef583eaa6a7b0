"""Document quality learned from pairs of a better and a worse text.

In the Bradley-Terry model each text has a strength, and the chance that one
text is preferred to another grows with the difference of their strengths.
Here the strength is a weighted sum of how the text is written (letters,
capitals, symbols, repeats, word lengths), and the weights are fitted to pairs
of a text labelled good and one labelled bad. A text counts as good if its
strength lies above a quantile of the labelled texts' strengths: as large a
part of them falls below as was labelled bad.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsense.llm.columns import with_columns
from tillsense.llm.graphs import saved, sent_if_small
from tillsense.llm.shingles import IS_SPACE, chunks, text_buffer, word_hashes

#: Score of a text whose strength lies exactly on the quantile.
THRESHOLD = 0.3
#: Labelled texts that one cohort holds on average; pairs are formed within cohorts.
COHORT = 10_000
#: Texts of the other kind that each labelled text is compared with.
PARTNERS = 8
#: Bytes in a passage; the oddest passage of a text counts beside its average.
PASSAGE = 500
#: Bytes of usual writing added to each text; a short one tells little.
USUAL_BYTES = 50
#: Words within which a repeated pair of words counts as a repeat.
NEARBY = 16
#: Pull of the weights towards zero.
RIDGE = 1e-3

# Kinds of bytes: small letter (and all of non-ASCII text), capital, digit, punctuation, symbol, blank, line end.
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = 4
_KIND[65:91] = 1
_KIND[97:123] = 0
_KIND[48:58] = 2
_KIND[np.frombuffer(b".,;:!?'\"()-", np.uint8)] = 3
_KIND[IS_SPACE] = 5
_KIND[[10, 13]] = 6
_KINDS = 9  # two more: a mark right after another one, and the first byte of a word
_WIDTH = 3 * _KINDS + 2


def _writing(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers per text: shares of each kind of byte, on average and in the oddest passages, and repeats."""
    rows, size = len(offsets) - 1, np.diff(offsets)
    out = np.zeros((rows, 3 * _KINDS + 2))
    some = np.flatnonzero(size)
    if not len(some):
        return out
    kind = _KIND[data]
    passages = np.maximum(1, size[some] // PASSAGE)
    heads = np.cumsum(passages) - passages
    starts = np.repeat(offsets[:-1][some] - heads * PASSAGE, passages) + np.arange(passages.sum()) * PASSAGE
    counts = np.zeros((len(starts), _KINDS))
    mark, blank = (kind == 3) | (kind == 4), kind >= 5
    for k in range(7):
        counts[:, k] = np.add.reduceat(kind == k, starts, dtype=np.int64)
    doubled, begins = mark.copy(), ~blank
    doubled[1:] &= mark[:-1]
    begins[1:] &= blank[:-1]
    counts[:, 7] = np.add.reduceat(doubled, starts, dtype=np.int64)
    counts[:, 8] = np.add.reduceat(begins, starts, dtype=np.int64)
    shares = counts / np.diff(starts, append=len(data))[:, None]
    out[some, :_KINDS] = np.add.reduceat(counts, heads) / size[some, None]
    out[some, _KINDS : 2 * _KINDS] = np.maximum.reduceat(shares, heads)
    out[some, 2 * _KINDS : 3 * _KINDS] = np.minimum.reduceat(shares, heads)

    words, row = word_hashes(data, offsets)
    if len(words) > 1:
        same = np.append(words[1:] == words[:-1], False) & np.append(row[1:] == row[:-1], False)
        pairs = words[:-1] * np.uint64(3) + words[1:]
        again = np.zeros(len(words), bool)
        for k in range(1, min(NEARBY, len(pairs) - 1) + 1):
            again[k : len(pairs)] |= (pairs[k:] == pairs[:-k]) & (row[k : len(pairs)] == row[: len(pairs) - k])
        total = np.maximum(np.bincount(row, minlength=rows), 1)
        out[:, -2] = np.bincount(row, same, rows) / total
        out[:, -1] = np.bincount(row, again, rows) / total
    return out


def _described(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of every text of a column, and its size in bytes; nulls are empty."""
    data, offsets = text_buffer(column)
    parts = [_writing(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in chunks(offsets)]
    return np.concatenate([np.zeros((0, 3 * _KINDS + 2)), *parts]), np.diff(offsets)


@dataclass
class QualityModel:
    """Usual numbers of a good text and their spread, the weight of each, and the strength on the quantile."""

    usual: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def plain(self, numbers: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The numbers as distances from the usual ones, smaller for short texts."""
        return (numbers - self.usual) / self.spread * (size / (size + USUAL_BYTES))[:, None]

    def strength(self, numbers: np.ndarray, size: np.ndarray) -> np.ndarray:
        return self.plain(numbers, size) @ self.weights

    def score(self, numbers: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The chance that a text is preferred to one on the quantile, moved so that the latter scores THRESHOLD."""
        above = self.strength(numbers, size) - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(above, -500, 500)))


def _cohorts(docs: DataFrame, known: DataFrame, seed: int) -> DataFrame:
    """All labelled texts as rows of numbers, a cohort in each row: ``good`` and ``bad`` (how many), ``size``, ``numbers``.

    The bad texts come first; the order depends on nothing but the numbers.
    """

    def describe(batches):
        for batch in batches:
            numbers, size = _described(batch.column("text"))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(numbers.ravel()), numbers.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size), lists], names=["doc_id", "size", "numbers"])

    def pack(table: pa.Table) -> pa.Table:
        numbers = table["numbers"].combine_chunks().flatten().to_numpy().reshape(-1, _WIDTH)
        good = table["quality"].to_numpy()
        order = np.lexsort((*numbers.T, good))
        columns = [[int(good.sum())], [int((1 - good).sum())], [table["size"].to_numpy()[order].tobytes()], [numbers[order].tobytes()]]
        return pa.table(dict(zip(("good", "bad", "size", "numbers"), columns, strict=True)))

    texts = docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, size long, numbers array<double>")
    count = max(1, known.count() // COHORT)
    cohort = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(count)).alias("cohort")
    rows = texts.join(sent_if_small(known), "doc_id").select(cohort, "quality", "size", "numbers")
    return saved(rows.groupBy("cohort").applyInArrow(pack, "good long, bad long, size binary, numbers binary"))


def _unpacked(batches):
    """How many texts of each cohort are bad, their numbers and sizes."""
    for batch in batches:
        for row in batch.to_pylist():
            yield row["bad"], np.frombuffer(row["numbers"]).reshape(-1, _WIDTH), np.frombuffer(row["size"], np.int64)


def _total(cohorts: DataFrame, part) -> np.ndarray:
    """The sum of ``part(bad, numbers, size)``, an array, over all cohorts; each task sends one."""

    def add(batches):
        total = sum(part(*cohort) for cohort in _unpacked(batches))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["total"])

    return np.sum([r["total"] for r in cohorts.mapInArrow(add, "total array<double>").collect()], axis=0)


def _fit_pairs(cohorts: DataFrame, model: QualityModel, seed: int) -> np.ndarray:
    """Weights under which each difference (better less worse) is most likely positive, by Newton's method."""
    weights = np.zeros(_WIDTH)

    def slopes(bad, numbers, size):
        worse, better = np.arange(bad), np.arange(bad, len(size))
        if not len(worse) or not len(better):
            return np.zeros(1 + _WIDTH + _WIDTH**2)
        rng, plain = np.random.default_rng(seed), model.plain(numbers, size)
        above = np.concatenate([np.repeat(better, PARTNERS), rng.choice(better, PARTNERS * len(worse))])
        below = np.concatenate([rng.choice(worse, PARTNERS * len(better)), np.repeat(worse, PARTNERS)])
        differences = plain[above] - plain[below]
        lost = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))
        bend = (differences * (lost * (1 - lost))[:, None]).T @ differences
        return np.concatenate([[len(differences)], differences.T @ lost, bend.ravel()])

    for _ in range(50):
        total = _total(cohorts, slopes)
        slope = total[1 : 1 + _WIDTH] / max(total[0], 1) - RIDGE * weights
        bend = total[1 + _WIDTH :].reshape(_WIDTH, _WIDTH) / max(total[0], 1)
        step = np.linalg.solve(bend + RIDGE * np.eye(_WIDTH), slope)
        weights = weights + step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _ranked_strength(cohorts: DataFrame, model: QualityModel, rank: int) -> float:
    """The strength that ``rank`` others of all labelled texts come before, found 8 bits at a time."""
    found = 0
    for shift in range(56, -1, -8):

        def count(bad, numbers, size, shift=shift, found=found):
            bits = (model.strength(numbers, size) + 0.0).view(np.uint64)
            keys = np.where(bits >> np.uint64(63), ~bits, bits | np.uint64(1 << 63))  # in the order of the numbers
            if shift < 56:
                keys = keys[keys >> np.uint64(shift + 8) == np.uint64(found)]
            return np.bincount((keys >> np.uint64(shift) & np.uint64(0xFF)).astype(np.int64), minlength=256)

        upto = np.cumsum(_total(cohorts, count))
        digit = int(np.searchsorted(upto, rank, "right"))
        rank -= int(upto[digit - 1]) if digit else 0
        found = found << 8 | digit
    bits = found ^ (1 << 63) if found >> 63 else found ^ (2**64 - 1)
    return float(np.array(bits, np.uint64).view(np.float64))


def train(docs: DataFrame, labels: DataFrame, seed: int = 7) -> QualityModel:
    """Fit the model on documents that ``labels`` marks as good (1) or bad (0) in ``quality``.

    Both have a ``doc_id``. Other labels, null ones included, are passed over.
    Every labelled document counts, for the weights and for the quantile. They
    stay in Spark, dealt to cohorts by a hash of the doc_id; only sums reach
    the driver. Where one kind is missing there is nothing to prefer, and every
    text gets the same score: 1 if only good ones were seen, else 0.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    cohorts = _cohorts(docs, known, seed)
    seen = cohorts.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).first()
    if not seen["good"] or not seen["bad"]:
        return QualityModel(np.zeros(_WIDTH), np.ones(_WIDTH), np.zeros(_WIDTH), -np.inf if seen["good"] else np.inf)
    sums = _total(cohorts, lambda bad, numbers, size: np.concatenate([numbers.sum(axis=0), numbers[bad:].sum(axis=0)]))
    mean = sums[:_WIDTH] / (seen["good"] + seen["bad"])
    spread = np.sqrt(_total(cohorts, lambda bad, numbers, size: ((numbers - mean) ** 2).sum(axis=0)) / (seen["good"] + seen["bad"]))
    model = QualityModel(sums[_WIDTH:] / seen["good"], np.maximum(spread, 1e-3), np.zeros(_WIDTH), 0.0)
    model.weights = _fit_pairs(cohorts, model, seed)
    model.cut = sum(_ranked_strength(cohorts, model, seen["bad"] - k) for k in (0, 1)) / 2
    return model


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from THRESHOLD on, else 0).

    Reads ``text`` alone, the whole of it. A null text counts as empty; an
    empty text scores like the usual good one, as nothing speaks against it.
    """

    def judge(part: pa.RecordBatch) -> list[pa.Array]:
        score = model.score(*_described(part.column("text")))
        return [pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))]

    return with_columns(docs, "score double, predicted int", judge)
