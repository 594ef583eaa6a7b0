"""Token sequences of fixed capacity, filled with documents by best fit.

Documents are cut into pieces of at most the capacity, and pieces are placed
in order of decreasing length, each into the open sequence with the least
room that still holds it. A segment tree over the amounts of room finds that
sequence in a logarithmic number of steps.

Every task packs its own rows. Sequences it leaves with much room are opened
again, and their pieces packed together in a second round, so the number of
tasks hardly matters for the number of sequences.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsense.llm.graphs import saved
from tillsense.llm.shingles import IS_SPACE, chunks, text_buffer

#: Tokens that one call of the packer places; bounds the memory of a task.
ROUND_TOKENS = 2_000_000
#: Sequences with more than this share of room are packed again.
LOOSE = 0.005


#: Distinct words whose ids a task remembers.
WORDS_KEPT = 500_000
#: Bytes of text encoded at once.
TEXT_BYTES = 2 << 20
#: Words encoded in one call.
WORDS_AT_ONCE = 500

_WORDLIKE, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_WORDLIKE[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_MARK[33:127] = ~_WORDLIKE[33:127]
_MARK[ord("'")] = False


@lru_cache(maxsize=1)
def _shared_tokenizer(settings: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, with the words it knows."""
    return WordTokenizer(settings)


def _rows_with(name: bytes, text: bytes, offsets: np.ndarray) -> Iterator[int]:
    """Rows of a buffer that hold ``name``."""
    at = text.find(name)
    while at >= 0:
        row = int(np.searchsorted(offsets, at, "right")) - 1
        inside = at + len(name) <= offsets[row + 1]
        if inside:
            yield row
        at = text.find(name, int(offsets[row + 1]) if inside else at + 1)


class WordTokenizer:
    """Token ids of texts for tokenizers that drop white space.

    Such a tokenizer never joins words across white space, nor an ASCII
    letter or digit with an ASCII mark other than the apostrophe. Texts are
    cut there, and each distinct part is encoded once.
    """

    def __init__(self, settings: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(settings)
        # names of special tokens are cut like other text here; texts that hold one are encoded whole
        self.tokenizer.encode_special_tokens = True
        self.special = [t["content"].encode() for t in json.loads(settings).get("added_tokens") or []]
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> None:
        """Encode words not seen before, many in one call."""
        ids, sizes = [self.ids], []
        for first in range(0, len(words), WORDS_AT_ONCE):
            some = words.slice(first, WORDS_AT_ONCE).to_pylist()
            encoded = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            heads = np.cumsum([0, *(len(w) + 1 for w in some)])
            owner = np.searchsorted(heads, [a for a, _ in encoded.offsets], "right") - 1
            sizes.append(np.bincount(owner, minlength=len(some)))
            ids.append(np.array(encoded.ids, np.int32))
        self.known = pa.concat_arrays([self.known, words])
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])

    def _codes(self, words: pa.Array) -> np.ndarray:
        """The place of each word among the known ones."""
        if len(self.known) > WORDS_KEPT:
            self.forget()
        codes = pc.index_in(words, self.known)
        if codes.null_count:
            self._learn(words.filter(codes.is_null()).unique())
            codes = pc.index_in(words, self.known)
        return codes.to_numpy()

    def __call__(self, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a buffer, each text's followed by ``end``, and their offsets."""
        ids, places = self._by_words(data, offsets, end)
        text = data.tobytes()
        rows = sorted({k for name in self.special for k in _rows_with(name, text, offsets)})
        if not rows:
            return ids, places
        parts = np.split(ids, places[1:-1])
        self.tokenizer.encode_special_tokens = False
        for k in rows:
            whole = self.tokenizer.encode(text[offsets[k] : offsets[k + 1]].decode(), add_special_tokens=False).ids
            parts[k] = np.array([*whole, end], np.int32)
        self.tokenizer.encode_special_tokens = True
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    def _by_words(self, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts without special tokens."""
        letter, mark = _WORDLIKE[data], _MARK[data]
        cuts = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
        data, offsets = np.insert(data, cuts, 32), offsets + np.searchsorted(cuts, offsets, "left")
        inside = ~IS_SPACE[data]
        begins = np.append(inside, False)
        begins[1:] &= ~inside
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        # a word reaches to the next one; white space at its end is trimmed off
        bounds = np.append(starts, len(data)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        codes = np.insert(self._codes(pc.ascii_trim_whitespace(words)), of_text := np.searchsorted(starts, offsets[1:]), -1)
        ids, first = np.append(self.ids, np.int32(end)), np.append(self.ends[:-1], len(self.ids))
        size = np.append(np.diff(self.ends), 1)[codes]
        total = np.concatenate([[0], np.cumsum(size)])
        out = ids[np.arange(total[-1]) + np.repeat(first[codes] - total[:-1], size)]
        return out, total[np.concatenate([[0], of_text + np.arange(1, len(offsets))])]


PIECES = "doc_id long, piece int, start long, length long, ids array<int>"


def _cutter(tokenizer_path: str, capacity: int, end: int):
    """Turns batches of texts into batches of token pieces."""
    with open(tokenizer_path, encoding="utf-8") as file:
        settings = file.read()

    def cut(batches):
        encode = _shared_tokenizer(settings)
        for batch in batches:
            pa.default_memory_pool().release_unused()
            data, places = text_buffer(batch.column("text"))
            for a, b in chunks(places, TEXT_BYTES):
                ids, offsets = encode(data[places[a] : places[b]], places[a : b + 1] - places[a], end)
                count = -(-np.diff(offsets) // capacity)
                row = np.repeat(np.arange(b - a), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * capacity
                length = np.minimum(capacity, np.diff(offsets)[row] - start)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a).take(pa.array(row)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()), pa.array(ids)),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return cut


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Documents as pieces of at most ``capacity`` token ids.

    Takes ``doc_id`` and ``text``; a null text counts as empty. Each
    document's ids are followed by ``end``, so every document has a piece.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids``. The tokenizer file is read on the driver.
    """
    return docs.select("doc_id", "text").mapInArrow(_cutter(tokenizer_path, capacity, end), PIECES)


class RoomTree:
    """Open sequences by their room, with the tightest fit found from a tree.

    A leaf stands for one amount of room; a node is set while any leaf below
    it has an open sequence.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.set = bytearray(2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        node = room + self.leaves
        while node and not self.set[node]:
            self.set[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Room and number of the tightest open sequence for ``size``, taken out."""
        node = size + self.leaves
        while not self.set[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.set[2 * node])
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            while node and not (node < self.leaves and (self.set[2 * node] or self.set[2 * node + 1])):
                self.set[node] = 0
                node >>= 1
        return room, sequence


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of every length, and the room left in each sequence."""
    tree, left = RoomTree(capacity), []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for k, size in zip(order.tolist(), lengths[order].tolist(), strict=True):
        room, number = tree.take(size) or (capacity, len(left))
        if number == len(left):
            left.append(capacity)
        sequence[k], offset[k] = number, capacity - room
        left[number] = room - size
        if room > size:
            tree.add(room - size, number)
    return sequence, offset, np.array(left, np.int64)


def _placer(capacity: int, first: int):
    """Places rows by best fit within each partition, ROUND_TOKENS at a time."""

    def pack(batches):
        base = first + (TaskContext.get().partitionId() << 36)
        held: list[pa.RecordBatch] = []
        tokens = 0

        def place():
            nonlocal held, tokens, base
            lengths = np.concatenate([x.column("length").to_numpy() for x in held])
            sequence, offset, left = best_fit(lengths, capacity)
            at = 0
            for x in held:
                here = slice(at, at := at + x.num_rows)
                new = [base + sequence[here], offset[here], left[sequence[here]]]
                yield pa.RecordBatch.from_arrays([*x.columns, *map(pa.array, new)], names=[*x.schema.names, "sequence_id", "offset", "room"])
            base += len(left)
            held, tokens = [], 0

        for batch in batches:
            ends = np.concatenate([[0], np.cumsum(batch.column("length").to_numpy())])
            for a, b in chunks(ends, ROUND_TOKENS):
                held.append(batch.slice(a, b - a))
                tokens += int(ends[b] - ends[a])
                if tokens >= ROUND_TOKENS:
                    yield from place()
        if held:
            yield from place()

    return pack


PLACE = "sequence_id long, offset long, room long"


def _finished(placed: DataFrame, capacity: int) -> DataFrame:
    """Rows of the first round, with loosely filled sequences packed again."""
    placed = saved(placed)
    columns = [c for c in placed.columns if c not in ("sequence_id", "offset", "room")]
    loose = placed.where(F.col("room") > LOOSE * capacity)
    tokens = loose.agg(F.sum("length")).first()[0] or 0
    again = loose.select(*columns).repartition(tokens // ROUND_TOKENS + 1).mapInArrow(_placer(capacity, 1 << 62), placed.schema)
    return placed.where(F.col("room") <= LOOSE * capacity).unionByName(again).drop("room")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place rows with a ``length`` of 1 to ``capacity`` into few sequences.

    Returns all columns, with ``sequence_id`` (any number) and ``offset``,
    the row's place there. Offsets leave no gaps.
    """
    pieces = pieces.drop("sequence_id", "offset", "room")
    schema = StructType(pieces.schema.fields + StructType.fromDDL(PLACE).fields)
    return _finished(pieces.mapInArrow(_placer(capacity, 0), schema), capacity)


def _checksums(batches):
    """Pieces with the CRC-32 of their little-endian ids instead of the ids."""
    for batch in batches:
        ids = batch.column("ids")
        values, offsets = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        sums = pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sums], names=[*batch.schema.names[:-1], "ids_crc32"])


def pack_texts(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end: int = 0, checksums: bool = False) -> DataFrame:
    """``pack(token_pieces(...))`` in one pass over the texts, with half the Python processes.

    ``checksums`` returns ``ids_crc32`` in place of ``ids``.
    """
    cut, place = _cutter(tokenizer_path, capacity, end), _placer(capacity, 0)
    schema = PIECES.replace("ids array<int>", "ids_crc32 long") if checksums else PIECES
    steps = (lambda batches: place(_checksums(cut(batches)))) if checksums else (lambda batches: place(cut(batches)))
    return _finished(docs.select("doc_id", "text").mapInArrow(steps, f"{schema}, {PLACE}"), capacity)
