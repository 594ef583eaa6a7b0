"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. For every bit, a binary classifier
over hashed three-byte grams tells the languages with a one from those with
a zero. A text's language is the one whose codeword loses least against the
classifiers' margins, each bit weighted by how well its two sides separate.
A text whose second-best codeword comes close is ambiguous, whatever its
length. A text in a language that no codeword stands for fits its best one
badly; how badly a text may fit is learned from the labelled ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsense.llm.columns import with_columns
from tillsense.llm.shingles import chunks, text_buffer

#: Hash buckets of grams.
GRAM_BITS = 14
#: Bytes in a gram.
GRAM = 3
#: What a text without a letter is called.
UNDETERMINED = "und"
#: Scores below this count as ambiguous.
CLEAR = 0.75
#: Grams of average weight that the score of a text rests on, so that it doesn't grow with length.
EVIDENCE = 2
#: Grams with the usual fit that are added to each text; a short one tells little.
USUAL_GRAMS = 30
#: Part of the fit of the worst labelled texts that a text needs.
TOLERANCE = 0.6
#: Bytes whose language is judged on their own for the fit, so that a text in several known languages fits too.
PASSAGE = 200

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_IS_LATIN = (_LOWER >= 97) & (_LOWER <= 122)


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the gram at each byte; bytes whose gram would leave the row get an extra bucket."""
    code = _LOWER[data]
    gram = np.zeros(len(code), np.uint32)
    for k in range(GRAM):
        gram[: len(code) - k] += code[k:] << np.uint32(8 * k)
    buckets = ((gram * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)).astype(np.int64)
    for k in range(1, GRAM):
        ends = offsets[1:] - k
        buckets[ends[ends >= 0]] = 1 << GRAM_BITS
    return buckets


def codewords(n: int) -> np.ndarray:
    """A row of bits for each of ``n`` languages.

    Up to six languages get every way to split them in two; more get columns
    of seeded random splits, sixteen for each doubling of their number.
    """
    if n <= 6:
        splits = [s for k in range(1, n) for s in combinations(range(1, n), k)]
        return np.array([[i in s for s in splits] for i in range(n)], dtype=bool).reshape(n, len(splits))
    rng, columns = np.random.default_rng(n), 16 * int(np.ceil(np.log2(n)))
    return np.stack([rng.permutation(n) % 2 == 0 for _ in range(columns)], axis=1)


@dataclass
class LanguageModel:
    """Languages, their codewords, each bit's gram weights and importance, and each language's usual margin a gram."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    importance: np.ndarray
    usual: np.ndarray


def train(labelled: DataFrame) -> LanguageModel:
    """Fit the bit classifiers on all rows with a ``text`` and a ``lang``.

    Gram counts are summed by Spark; the driver gets one number per language
    and hash bucket, whatever the size of the input.
    """

    def count(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            total = np.zeros((len(names), (1 << GRAM_BITS) + 1), np.int64)
            for a, b in chunks(offsets):
                buckets = _grams(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                row = np.repeat(codes[a:b].astype(np.int64), np.diff(offsets[a : b + 1]))
                total += np.bincount(row * total.shape[1] + buckets, minlength=total.size).reshape(total.shape)
            lang, bucket = np.nonzero(total[:, :-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()).take(pa.array(lang)), pa.array(bucket), pa.array(total[lang, bucket])], names=["lang", "bucket", "n"]
            )

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    table = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    counts = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    np.add.at(counts, ([languages.index(x) for x in table["lang"].to_pylist()], table["bucket"].to_numpy()), table["n"].to_numpy())
    share = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((codes.shape[1], (1 << GRAM_BITS) + 1), np.float32)
    importance = np.zeros(codes.shape[1])
    for k, ones in enumerate(codes.T):
        one, zero = share[ones].mean(axis=0), share[~ones].mean(axis=0)
        weights[k, :-1] = np.log(one / zero)
        importance[k] = ((one - zero) * weights[k, :-1]).sum()
    importance /= max(importance.sum(), 1e-9)
    usual = (share @ weights[:, :-1].T * np.where(codes, 1.0, -1.0)) @ importance
    return LanguageModel(languages, codes, weights, importance, usual)


def _scores(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language, its score and its fit for each row."""
    m, size = len(offsets) - 1, np.diff(offsets)
    if len(model.languages) < 2:
        return np.zeros(m, np.int64), np.ones(m), np.ones(m)
    margins = np.zeros((m, len(model.importance)))
    buckets = _grams(data, offsets)
    some = np.flatnonzero(size)
    passages = -(-size[some] // PASSAGE)
    heads = np.cumsum(passages) - passages
    starts = np.repeat(offsets[:-1][some] - heads * PASSAGE, passages) + np.arange(passages.sum()) * PASSAGE
    parts = np.zeros((len(starts), len(model.importance)))
    for k, weights in enumerate(model.weights):
        if len(some):
            # neighbouring grams share bytes, so each counts for a part
            parts[:, k] = np.add.reduceat(weights[buckets], starts) / GRAM
            margins[some, k] = np.add.reduceat(parts[:, k], heads)
    signs = np.where(model.codes, 1.0, -1.0)

    def loss(margins: np.ndarray) -> np.ndarray:
        return (np.logaddexp(0, -margins[:, None, :] * signs) * model.importance).sum(axis=2)

    best, grams = loss(margins).argmin(axis=1), np.maximum(size - GRAM + 1, 1)
    even = loss(margins / np.maximum(1, grams / GRAM / EVIDENCE)[:, None])
    odds = np.exp(np.take_along_axis(even, best[:, None], axis=1) - even)
    own = np.zeros(m)
    if len(some):
        own[some] = np.add.reduceat(((parts * model.importance) @ signs.T * GRAM / np.maximum(model.usual, 1e-9)).max(axis=1), heads)
    return best, 1 / odds.sum(axis=1), (own + USUAL_GRAMS) / (grams + USUAL_GRAMS)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``fit``.

    A ``fit`` of 1 is usual for texts in the languages learned. Reads ``text`` alone. A null
    text, or one without a letter, gets ``und`` and score and fit 0, as does
    every text if the model saw no language.
    """

    def predict(part: pa.RecordBatch) -> list[pa.Array]:
        column = part.column("text")
        data, offsets = text_buffer(column)
        best, lettered = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, bool)
        score, fit = np.zeros(part.num_rows), np.zeros(part.num_rows)
        for a, b in chunks(offsets):
            text, places = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            if model.languages:
                best[a:b], score[a:b], fit[a:b] = _scores(model, text, places)
            latin = np.flatnonzero(_IS_LATIN[text])
            lettered[a:b] = np.diff(np.searchsorted(latin, places)) > 0
        for k in np.flatnonzero(~lettered & (np.diff(offsets) > 0)):
            lettered[k] = any(map(str.isalpha, column[int(k)].as_py()))
        known = lettered & bool(model.languages)
        names = pa.array([*model.languages, UNDETERMINED]).take(pa.array(np.where(known, best, len(model.languages))))
        score = np.where(known, np.clip(score, 0, 1), 0.0)
        return [names, pa.array(score), pa.array(known & (score < CLEAR)), pa.array(np.where(known, fit, 0.0))]

    return with_columns(docs, "lang_pred string, score double, ambiguous boolean, fit double", predict)


def in_known_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``docs`` in a language that the ``labelled`` ones teach.

    A text stays if it fits its language at least TOLERANCE times as well as
    all but a hundredth of that language's labelled texts. If there is only one
    language, there is nothing to compare with and every text with a letter stays.
    """
    model = train(labelled)
    taught = identify(labelled.select("text", "lang"), model).where("lang_pred = lang")
    least = taught.groupBy("lang_pred").agg((F.percentile_approx("fit", 0.01) * TOLERANCE).alias("least_fit"))
    found = identify(docs, model).where(F.col("lang_pred") != UNDETERMINED).join(F.broadcast(least), "lang_pred", "left")
    return found.where(F.col("fit") >= F.coalesce("least_fit", F.lit(0.0))).select(*docs.columns)
