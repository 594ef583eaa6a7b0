"""Near-duplicate documents by an exact similarity join on word shingles.

The join finds every pair of documents whose shingle sets have a Jaccard
similarity of at least a threshold, and returns the groups such links form.
It is a grouped prefix join:

1. Shingles get one global order, rare ones first. It comes from counts in a
   fixed number of hash buckets over all documents.
2. Two sets that are similar enough share shingles among the first few of
   each (the prefix), the more the longer it is. Documents with the same
   prefix and set size collapse into one group, so thousands of copies cost
   as much as one.
3. An inverted index over the groups' prefixes gives group pairs, which are
   filtered by size, by the number of prefix shingles they share, and by a
   bound on the overlap from small parity bitmaps. Common shingles give no
   pairs. They matter only to groups whose prefix has so many of them that a
   link could rest on these alone.
4. Groups connected by what is left are expanded to their distinct members,
   and these are compared exactly, shingle by shingle, in blocks.

No step writes out all pairs of a large group: a long index list passes on
one connection per group at most, and a block returns a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsense.llm.graphs import components, saved, sent_if_small, stored
from tillsense.llm.shingles import chunks, distinct_per_row, mix, shingle_hashes, text_buffer

#: Hash buckets of the shingle order; their counts take 1 MB.
ORDER_BITS = 18
#: Words of 64 bits in a document's parity bitmap.
BITMAP_WORDS = 16
#: Index lists up to this length are turned into pairs, longer ones into chains.
PAIR_LIST = 48
#: Documents, and shingles of them, that one part of a block may hold.
PART_DOCUMENTS, PART_SHINGLES = 600, 1_000_000


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - ORDER_BITS)).astype(np.int64)


def _shingled(batches, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row blocks with their distinct shingles and the row number of each."""
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for a, b in chunks(offsets):
            found = shingle_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], width)
            yield batch.slice(a, b - a), *distinct_per_row(*found)


def shingle_order(docs: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all documents fall into each hash bucket."""

    def count(batches):
        total = np.zeros(1 << ORDER_BITS, np.int64)
        for _, hashes, _ in _shingled(batches, width):
            total += np.bincount(_buckets(hashes), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table, order = counts.toArrow(), np.zeros(1 << ORDER_BITS, np.uint32)
    order[table["bucket"].to_numpy()] = np.minimum(table["n"].to_numpy(), 2**32 - 1)
    return order


def _least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    return -(-size * percent // 100)


def _shared_in_prefix(size: np.ndarray, percent: int) -> np.ndarray:
    """Prefix shingles that a set shares with any linked one of its size or more."""
    return np.minimum(size // 64 + 3, _least_overlap(size, percent))


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, two fingerprints of the set, prefix and parity bitmap."""
    order = shingle_order(docs, width)

    def sign(batches):
        for block, hashes, rows in _shingled(batches, width):
            m = block.num_rows
            size = np.bincount(rows, minlength=m)
            ends = np.concatenate([[0], np.cumsum(size)])
            some = size > 0
            prints = []
            for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
                total = np.zeros(m, np.uint64)
                if len(hashes):
                    total[some] = np.add.reduceat(mix(hashes ^ np.uint64(salt)), ends[:-1][some])
                prints.append(total.view(np.int64))
            bits = np.bincount(rows * (BITMAP_WORDS * 64) + (hashes % np.uint64(BITMAP_WORDS * 64)).astype(np.int64), minlength=m * BITMAP_WORDS * 64)
            bitmap = np.packbits((bits % 2).astype(np.uint8)).view(np.int64)
            ranked = np.lexsort((hashes, order[_buckets(hashes)], rows))
            place = np.arange(len(rows)) - ends[rows]
            length = np.where(some, size - _least_overlap(size, percent) + _shared_in_prefix(size, percent), 0)
            prefix = hashes[ranked][place < length[rows]].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(size),
                    *map(pa.array, prints),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()), pa.array(prefix)),
                    pa.ListArray.from_arrays(pa.array(np.arange(m + 1) * BITMAP_WORDS, pa.int32()), pa.array(bitmap)),
                ],
                names=["doc_id", "n", "print1", "print2", "prefix", "bitmap"],
            )

    schema = "doc_id long, n long, print1 long, print2 long, prefix array<long>, bitmap array<long>"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def _listed_pairs(percent: int):
    """What index rows (token, id, n) sorted by token, then n and id, say about pairs.

    A list of up to PAIR_LIST rows gives its pairs (a, b) of fitting size, with
    the number of prefix shingles that linked sets of these sizes share at
    least. A longer one gives back its rows, as ``long`` ones (id, token), with
    the least such number for any partner, and n.
    """

    def pairs(batches):
        token, ids, size = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        begun = None
        for batch in batches:
            new = [batch.column(k).to_numpy() for k in range(3)]
            token, ids, size = (np.concatenate(x) for x in zip((token, ids, size), new, strict=True))
            if not len(token):
                continue
            # the last list may go on in the next batch; once it is known to be long, it needn't wait
            cut = int(np.searchsorted(token == token[-1], True))
            long = len(token) - cut > PAIR_LIST or token[-1] == begun
            ready = len(token) if long else cut
            if ready:
                yield _pairs(token[:ready], ids[:ready], size[:ready], percent, begun)
            begun = token[-1] if long else None
            token, ids, size = token[ready:], ids[ready:], size[ready:]
        if len(token):
            yield _pairs(token, ids, size, percent, begun)

    return pairs


def _pairs(token, ids, size, percent, begun) -> pa.RecordBatch:
    """Pairs and long rows of whole lists; one of token ``begun`` is the rest of a long list."""
    starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
    length = np.diff(starts, append=len(token))
    long = np.repeat(length, length) > PAIR_LIST
    if begun is not None:
        long |= token == begun
    rest = np.flatnonzero(long)
    a, b, n = [ids[rest]], [token[rest]], [size[rest]]
    need = [_shared_in_prefix(_least_overlap(size[rest], percent), percent)]
    for gap in range(1, PAIR_LIST):
        same = (token[gap:] == token[:-gap]) & ~long[gap:]
        if not same.any():
            break
        at = np.flatnonzero(same)
        at = at[size[at] * 100 >= percent * size[at + gap]]
        a.append(np.minimum(ids[at], ids[at + gap]))
        b.append(np.maximum(ids[at], ids[at + gap]))
        n.append(np.zeros(len(at), np.int64))
        need.append(_shared_in_prefix(size[at], percent))
    columns = [np.concatenate(x) for x in (a, b, n, need)]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(columns[0])) < len(rest)), *map(pa.array, columns)], names=["long", "a", "b", "n", "need"])


def _chains(long: DataFrame, percent: int) -> DataFrame:
    """Ties between groups that might be linked through common shingles alone.

    Takes the rows (group, token, n, need, held) of long lists; ``held`` counts
    a group's rows. Two groups that share ``need`` of these tokens share one of
    the rarest ``held - need + 1`` of each, so only those count. In each of
    their lists, a group is tied to the one before it, if sizes allow any link
    across that gap.
    """
    long = long.where("held >= need")
    often = long.groupBy("token").agg(F.count("*").alias("often"))
    ranked = long.join(often, "token").withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy("often", "token")))
    listed = Window.partitionBy("token").orderBy("n", "group")
    tied = ranked.where("rank <= held - need + 1").select("n", F.col("group").alias("a"), F.lag("group").over(listed).alias("b"), F.lag("n").over(listed).alias("n_b"))
    return tied.where(F.col("n_b") * 100 >= F.col("n") * percent).select("a", "b")


def _candidate_clusters(groups: DataFrame, percent: int) -> DataFrame:
    """Groups that may hold linked documents of different sets, with a cluster id."""
    index = groups.select(F.explode("prefix").alias("token"), "group", "n")
    index = index.repartition("token").sortWithinPartitions("token", "n", "group")
    listed = index.mapInArrow(_listed_pairs(percent), "long boolean, a long, b long, n long, need long")
    listed = stored(listed.groupBy("long", "a", "b").agg(F.max("n").alias("n"), F.max("need").alias("need"), F.count("*").alias("shared")))
    long = listed.where("long").select(F.col("a").alias("group"), F.col("b").alias("token"), "n", "need")
    held = sent_if_small(saved(long.groupBy("group").agg(F.count("*").alias("held"))))

    pairs = listed.where("not long").select("a", "b", "need", "shared")
    for side in ("a", "b"):
        pairs = pairs.join(held.select(F.col("group").alias(side), F.col("held").alias(f"held_{side}")), side, "left")
    # besides those counted, two groups may share tokens of long lists
    unseen = F.least(F.coalesce("held_a", F.lit(0)), F.coalesce("held_b", F.lit(0)))
    pairs = sent_if_small(saved(pairs.where(F.col("shared") + unseen >= F.col("need")).select("a", "b")))
    seen = groups.select("group", "n", "bitmap", "mixed")
    for side in ("a", "b"):
        pairs = pairs.join(seen.select(*[F.col(c).alias(side if c == "group" else f"{c}_{side}") for c in seen.columns]), side)
    apart = F.aggregate(F.zip_with("bitmap_a", "bitmap_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    # sets this similar differ in at most this many shingles
    near = apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    edges = pairs.where(F.col("mixed_a") | F.col("mixed_b") | near).select("a", "b")
    found = components(edges.unionByName(_chains(long.join(held, "group"), percent)))
    found = found.select(F.col("id").alias("group"), F.col("component").alias("cluster"))
    alone = groups.where("mixed").select("group", F.col("group").alias("cluster")).join(found, "group", "left_anti")
    return found.unionByName(alone)


def _overlaps(hashes: np.ndarray, rows: np.ndarray, m: int) -> np.ndarray:
    """Shared shingles of each two of ``m`` sets."""
    _, code, count = np.unique(hashes, return_inverse=True, return_counts=True)
    rank = np.cumsum(count > 1) - 1
    shared = count[code] > 1
    code, rows = rank[code[shared]], rows[shared]
    total, step = np.zeros((m, m), np.float32), 4096
    order = np.argsort(code, kind="stable")
    code, rows = code[order], rows[order]
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, step):
        a, b = np.searchsorted(code, [first, first + step])
        held = np.zeros((m, step), np.float32)
        held[rows[a:b], code[a:b] - first] = 1
        held = held[:, : int(code[b - 1]) - first + 1]
        total += held @ held.T
    return total


def _forest(linked: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each row over a symmetric link matrix."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label[None, :], len(label)).min(axis=1)
        new = np.minimum(label, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _verified(width: int, percent: int):
    """Links between the documents of each block, as a forest.

    Takes rows (block, own, doc_id, text) sorted by block. Guests (``own``
    false) are compared with the block's own documents only; guests among
    themselves meet in a block of their own.
    """

    def links(ids, own, hashes, rows):
        m = len(ids)
        size = np.bincount(rows, minlength=m).astype(np.float64)
        common = _overlaps(hashes, rows, m).astype(np.float64)
        linked = common * 100 >= percent * (size[:, None] + size[None, :] - common)
        linked &= (own[:, None] | own[None, :]) & (size > 0)[:, None]
        label = _forest(linked)
        moved = label != np.arange(m)
        return ids[label[moved]], ids[moved]

    def verify(batches):
        block = np.empty(0, np.int64)
        held = []
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            keys = batch.column("block").to_numpy()
            own, ids = batch.column("own").to_numpy(zero_copy_only=False), batch.column("doc_id").to_numpy()
            a_out, b_out = [], []
            for a, b in chunks(offsets):
                hashes, rows = distinct_per_row(*shingle_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], width))
                cuts = np.flatnonzero(np.diff(keys[a:b])) + 1
                for x, y in zip([0, *cuts], [*cuts, b - a], strict=True):
                    if len(block) and keys[a + x] != block[0]:
                        if len(held) > 1 or len(held[0][0]) > 1:
                            for out, new in zip((a_out, b_out), links(*_joined(held)), strict=True):
                                out.append(new)
                        held = []
                    block = keys[a + x : a + x + 1]
                    p, q = np.searchsorted(rows, [x, y])
                    held.append((ids[a + x : a + y], own[a + x : a + y], hashes[p:q], rows[p:q] - x))
            yield _edges(a_out, b_out)
        if held:
            yield _edges(*[[x] for x in links(*_joined(held))])

    return verify


def _joined(held):
    before = np.cumsum([0, *[len(x[0]) for x in held]])
    return (*(np.concatenate([x[k] for x in held]) for k in range(3)), np.concatenate([x[3] + n for x, n in zip(held, before[:-1], strict=True)]))


def _edges(a, b) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else np.empty(0, np.int64)) for x in (a, b)], names=["a", "b"])


def _blocks(members: DataFrame, percent: int) -> DataFrame:
    """Deal the members of each cluster to blocks in which all possible partners meet.

    Linked sets lie in the same size class or in neighbouring ones, so a
    class also visits the one above it. Large classes are split by a hash,
    and every two parts meet in a block.
    """
    members = members.withColumn("class", F.floor(F.log("n") / log(100 / percent) + 1e-9))
    visits = members.withColumn("guest", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("class", F.col("class") + F.col("guest"))
    load = visits.groupBy("cluster", "class").agg(F.count("*").alias("load"), F.sum("n").alias("shingles"), F.min("guest").alias("rank"))
    parts = F.ceil(F.greatest(F.col("load") / PART_DOCUMENTS, F.col("shingles") / PART_SHINGLES))
    load = load.where("rank = 0 and load > 1").select("cluster", "class", parts.alias("parts"))
    visits = visits.join(load, ["cluster", "class"]).withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    visits = visits.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    where = F.xxhash64("cluster", "class", F.least("part", "other"), F.greatest("part", "other"))
    return visits.select("doc_id", where.alias("block"), (F.col("guest") == 0).alias("own"))


def _groups(signed: DataFrame) -> DataFrame:
    """One row for each set size and prefix: that of the smallest doc_id, as ``group``.

    ``mixed`` tells whether the group's documents have different sets. Prefixes
    and bitmaps are most of the data, so they stay where they are stored; only
    the rows of groups with several ones are looked up to leave out all but the first.
    """
    keys = ["n", "prefix_key"]
    several = signed.groupBy(*keys).agg(
        F.min(F.struct("doc_id", "row"))["row"].alias("first"),
        (F.min("print1") != F.max("print1")).alias("mixed"),
        F.count("*").alias("rows"),
    )
    several = saved(signed.join(several.where("rows > 1"), keys).select("row", (F.col("row") == F.col("first")).alias("leads"), "mixed"))
    few = sent_if_small(several)
    groups = signed.join(few, "row", "left").where(F.coalesce("leads", F.lit(True)))
    groups = groups.select(F.col("doc_id").alias("group"), *keys, F.coalesce("mixed", F.lit(False)).alias("mixed"), "prefix", "bitmap")
    return groups if few is not several else stored(groups)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent``.

    Takes ``doc_id`` and ``text``; other columns are
    ignored. Returns per row ``doc_id``, ``n_shingles`` (its number of
    distinct shingles of ``width`` words) and ``component_id``, the smallest
    doc_id that links reach. Documents without words link with nothing and
    are their own component. Rows that share a doc_id are all returned, and
    links of one reach the others; a row without doc_id is linked with nothing.
    """
    signed = signatures(docs, width, percent).withColumn("prefix_key", F.xxhash64("prefix"))
    signed = stored(signed.withColumn("row", F.monotonically_increasing_id()))
    some = signed.where("n > 0 and doc_id is not null")
    groups = _groups(some)
    clusters = saved(_candidate_clusters(groups, percent))

    sets = some.groupBy("n", "prefix_key", "print1", "print2").agg(F.min("doc_id").alias("first_id"))
    copies = some.join(sets, ["n", "prefix_key", "print1", "print2"]).where("doc_id <> first_id")
    copies = copies.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))

    placed = groups.join(clusters, "group").select("n", "prefix_key", "cluster")
    members = sets.join(placed, ["n", "prefix_key"]).select(F.col("first_id").alias("doc_id"), "n", "cluster")
    visits = sent_if_small(saved(_blocks(members, percent)))
    blocks = docs.select("doc_id", "text").join(visits, "doc_id")
    blocks = blocks.select("block", "own", "doc_id", "text").repartition("block").sortWithinPartitions("block")
    links = blocks.mapInArrow(_verified(width, percent), "a long, b long")

    found = components(copies.unionByName(links))
    return (
        signed.select("doc_id", F.col("n").alias("n_shingles"))
        .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), "doc_id").alias("component_id"))
    )
