"""Documents whose sets of word shingles overlap, by Jaccard similarity.

Three steps keep the work near the number of links:

1. Documents with the same set of shingles are one from here on.
2. A set is cut into parts by hash, more parts than a linked pair can have
   differing shingles, so a linked pair has at least one whole part in
   common. Documents with a common part form a group. Of texts with very many
   parts, those whose hash is small are used, about ``max_keys``; with 48, a pair
   just at the threshold still shares about 15 of them and is missed about once
   in a million. ``max_keys=None`` uses all parts, which misses none but groups many
   more documents by a phrase that they merely share.
3. Each group is searched with signature trees: a document is a bitmap of its
   shingles and a size; a node holds the OR of its children's bitmaps and
   their range of sizes. Two trees are walked together, and a pair of nodes is
   left as soon as the largest overlap that bitmaps and sizes allow is too
   small, or all documents below are known to be connected. Pairs that remain
   are compared exactly.

A group too large for one task is first compared with its smallest document;
only documents not linked with that one are then compared with the rest, block
by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelog.llm.linking import clusters, components, frequent_hubs, join_spread, possibly_among, shared_groups
from gatelog.llm.text_hashing import mix, shingles, word_hashes
from gatelog.llm.workers import map_arrow

MAX_KEYS = 48
#: Shingles that one task compares at a time.
BLOCK_SHINGLES = 400_000
BITS = 1024
FAN = 8
#: Node pairs looked at in one step of a walk.
STEP = 1 << 15


# --- candidate keys -------------------------------------------------------

def size_classes(n: int, percent: int) -> list[int]:
    """Upper ends of the size classes in which a set of ``n`` meets its partners.

    Its own class, and the next one if a partner can be that large.
    """
    low, high = 1, 2
    while high <= n:
        low, high = high, max(high + 1, high * 3 // 2)
    return [high, max(high + 1, high * 3 // 2)] if n * 100 // percent >= high else [high]


def part_keys(found: np.ndarray, percent: int, max_keys: int | None = MAX_KEYS) -> np.ndarray:
    """Hashes of the parts of a sorted set of shingles, about ``max_keys`` if there are more."""
    keys = []
    for upper in size_classes(len(found), percent):
        # Shingles in which two linked sets of this class can differ.
        differ = 2 * (upper - 1) * (100 - percent) // (100 + percent)
        if not differ:
            continue  # only equal sets are linked
        spare = 1 + differ // 8
        parts = differ + 1 + spare
        sampled = max_keys is not None and parts > max_keys
        for seed in range(8):
            values = found if not seed else np.sort(mix(found + np.uint64(seed)))
            part = ((values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            sums = np.add.reduceat(mix(values), starts)
            tag = np.uint64((upper << 8) + seed)
            hashes = mix(sums + mix(part[starts].astype(np.uint64) + (tag << np.uint64(24))))
            if sampled:
                sizes = np.diff(np.append(starts, len(values)))
                rate = np.uint64(2**32 * max_keys // parts)
                hashes = hashes[(sizes > 1) & ((hashes >> np.uint64(32)) < rate)]
            keys.append(hashes)
            # With few empty parts, a common part that isn't empty is certain.
            if sampled or parts - len(starts) <= spare:
                break
        else:
            empty = np.setdiff1d(np.arange(parts), part[starts]).astype(np.uint64)
            keys.append(mix(empty + (np.uint64(upper << 8 | 255) << np.uint64(24))))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def shingle_sets(docs: DataFrame, size: int, percent: int, max_keys: int | None = MAX_KEYS) -> DataFrame:
    """Per row: ``id``, ``n_shingles``, a 128-bit hash of the set (``f1``, ``f2``) and ``keys``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums, folds, keys = [], [], [], []
            for _, words, per_row in word_hashes(batch[1]):
                for row in np.split(words, np.cumsum(per_row)[:-1]):
                    found = shingles(row, size)
                    counts.append(len(found))
                    sums.append(mix(found).sum(dtype=np.uint64))
                    folds.append(np.bitwise_xor.reduce(found) if len(found) else 0)
                    keys.append(part_keys(found, percent, max_keys) if len(found) else found)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
            offsets = np.cumsum([0, *map(len, keys)])
            yield pa.record_batch([
                batch[0], pa.array(counts, pa.int64()),
                *[pa.array(np.array(x, np.uint64).view(np.int64)) for x in (sums, folds)],
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.view(np.int64)))],
                names=["id", "n_shingles", "f1", "f2", "keys"])

    return map_arrow(docs, work, "id long, n_shingles long, f1 long, f2 long, keys array<long>")


# --- signature trees ------------------------------------------------------

class Tree:
    """Bitmaps, size ranges and surplus of documents, level by level."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        bitmap = np.zeros((len(sets), BITS), bool)
        for row, s in zip(bitmap, sets):
            row[(s >> np.uint64(20)) % np.uint64(BITS)] = True
        sizes = np.array([len(s) for s in sets], np.int64)
        # Shingles that share a bit with another of the same document.
        surplus = sizes - bitmap.sum(axis=1)
        level = (np.packbits(bitmap, axis=1).view(np.uint64), sizes, sizes, surplus)
        self.levels = [level]
        while len(level[1]) > 1:
            at = np.arange(0, len(level[1]), FAN)
            level = tuple(f.reduceat(x, at) for f, x in zip(
                (np.bitwise_or, np.minimum, np.maximum, np.maximum), level))
            self.levels.append(level)

    def may_link(self, depth: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which pairs of nodes can hold a linked pair of documents."""
        bits, low, high, surplus = self.levels[depth]
        overlap = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64)
        overlap += np.minimum(surplus[a], surplus[b])
        overlap = np.minimum(overlap, np.minimum(high[a], high[b]))
        return ((overlap * (100 + percent) >= percent * (low[a] + low[b]))
                & (high[a] * 100 >= low[b] * percent) & (high[b] * 100 >= low[a] * percent))


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have at least this similarity."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def connect(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> np.ndarray:
    """Label documents so that equal labels mean connected by links.

    ``known`` marks documents that are connected already.
    """
    # Similar sets tend to have the same smallest hash, and so stand together.
    order = sorted(range(len(sets)), key=lambda i: tuple(sets[i][:2].tolist()))
    sets = [sets[i] for i in order]
    labels = np.arange(len(sets))
    if known is not None and known.any():
        at = np.flatnonzero(known[order])
        labels[at] = at[0]
    tree = Tree(sets)
    top = len(tree.levels) - 1
    walk = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while walk:
        depth, a, b = walk.pop()
        if len(a) > STEP:
            walk.append((depth, a[STEP:], b[STEP:]))
            a, b = a[:STEP], b[:STEP]
        at = np.arange(0, len(sets), FAN ** depth)
        low, high = np.minimum.reduceat(labels, at), np.maximum.reduceat(labels, at)
        open_ = np.minimum(low[a], low[b]) != np.maximum(high[a], high[b])
        a, b = a[open_], b[open_]
        fit = tree.may_link(depth, a, b, percent)
        a, b = a[fit], b[fit]
        if depth:
            width, step = len(tree.levels[depth - 1][1]), np.arange(FAN)
            a, b = np.broadcast_arrays((a[:, None] * FAN + step)[:, :, None],
                                       (b[:, None] * FAN + step)[:, None, :])
            a, b = a.ravel(), b.ravel()
            real = (a <= b) & (b < width) if depth > 1 else (a < b) & (b < width)
            if real.any():
                walk.append((depth - 1, a[real], b[real]))
            continue
        while len(a):
            # One pair for each two labels, then drop what that has connected.
            _, first = np.unique(labels[a] * len(sets) + labels[b], return_index=True)
            for i in first:
                x, y = labels[a[i]], labels[b[i]]
                if x != y and linked(sets[a[i]], sets[b[i]], percent):
                    labels[labels == max(x, y)] = min(x, y)
            left = np.ones(len(a), bool)
            left[first] = False
            left &= labels[a] != labels[b]
            a, b = a[left], b[left]
    out = np.empty(len(sets), np.int64)
    out[order] = labels
    return out


# --- the join -------------------------------------------------------------

def _sets_of(texts: pa.ChunkedArray | pa.Array, size: int) -> list[np.ndarray]:
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return [shingles(row, size) for _, words, per_row in word_hashes(texts)
            for row in np.split(words, np.cumsum(per_row)[:-1])]


def _settled_members(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Add ``settled`` to members of large groups: whether they are linked with the hub."""

    def against_hub(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, hubs = _sets_of(batch[3], size), _sets_of(batch[4], size)
            settled = [linked(a, b, percent) for a, b in zip(own, hubs)]
            yield pa.record_batch([*(batch[i] for i in range(3)), pa.array(settled, pa.bool_())],
                                  names=["hub", "id", "n_shingles", "settled"])

    hubs = members.where("hub = id").select("hub")
    hub_texts = (possibly_among(texts, hubs.select(F.col("hub").alias("id"))).join(hubs, F.col("id") == F.col("hub"))
                 .groupBy("hub").agg(F.first("text").alias("hub_text")))
    own = possibly_among(texts, members.select("id")).join(members, "id")
    both = join_spread(own, hub_texts, ["hub"], F.col("id")).select("hub", "id", "n_shingles", "text", "hub_text")
    return map_arrow(both, against_hub, "hub long, id long, n_shingles long, settled boolean").checkpoint()


def _blocks(judged: DataFrame) -> DataFrame:
    """Deal members of large groups into pairs of blocks: ``hub``, ``id``, ``i``, ``j``, ``settled``.

    Unsettled documents meet all others of their group, settled ones only
    unsettled ones.
    """
    def blocks(settled: bool) -> Column:
        own = F.when(F.col("settled") == settled, F.col("n_shingles"))
        return F.ceil(F.coalesce(F.sum(own), F.lit(0)) * 2 / BLOCK_SHINGLES).cast("int")

    counts = judged.groupBy("hub").agg(blocks(False).alias("open"), blocks(True).alias("done"))
    dealt = join_spread(judged, counts, ["hub"], F.col("id")).where("open > 0")
    own = F.pmod(F.xxhash64("id"), F.when(F.col("settled"), F.col("done")).otherwise(F.col("open"))).cast("int")
    place = F.when(F.col("settled"), F.col("open")).otherwise(0) + own
    last = F.when(F.col("settled"), F.col("open")).otherwise(F.col("open") + F.col("done")) - 1
    return (dealt.withColumn("_own", place).withColumn("_with", F.explode(F.sequence(F.lit(0), last)))
            .select("hub", "id", F.least("_own", "_with").alias("i"), F.greatest("_own", "_with").alias("j"),
                    "settled"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text", max_keys: int | None = MAX_KEYS) -> DataFrame:
    """Group documents that are linked by similar sets of word shingles.

    Words are runs of characters outside ``[\\x20\\x09-\\x0D]`` with A-Z as
    a-z. Two documents are linked if the Jaccard similarity of their distinct
    ``size``-word shingles is at least ``percent``. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links,
    one row per row of ``docs``. ``max_keys`` is how many parts of a long text are
    used to find its partners; None uses all and finds every link.

    A text with fewer words has its whole sequence as its one shingle. Null,
    empty and white texts have none and are linked with nothing. Rows that
    share an id count as one document, and a null id gets null as its
    component and links nothing. Other columns are not read, and an empty
    table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = shingle_sets(texts, size, percent, max_keys).checkpoint()
    same = ["f1", "f2", "n_shingles"]
    usable = found.where("n_shingles > 0 and id is not null")
    sets = (usable.groupBy(*same)
            .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("keys").alias("keys")))
    groups = shared_groups(sets.select(F.col("first").alias("id"), "keys"), frequent_hubs(usable))
    members = groups.join(sets.groupBy(F.col("first").alias("id")).agg(F.max("n_shingles").alias("n_shingles")),
                          "id").checkpoint()
    large = (members.groupBy("hub").agg(F.sum("n_shingles").alias("n")).where(F.col("n") > BLOCK_SHINGLES)
             .select("hub", F.lit(True).alias("large")).checkpoint())
    small, settled = members, None
    if not large.isEmpty():
        members = join_spread(members, large, ["hub"], F.col("id"), "left").checkpoint()
        small = members.where("large is null")
    tasks = small.select("hub", "id", F.lit(0).alias("i"), F.lit(0).alias("j"), F.lit(False).alias("settled"))
    if small is not members:
        judged = _settled_members(members.where("large").drop("large"), texts, size, percent)
        settled = judged.where("settled").select(F.col("id").alias("a"), F.col("hub").alias("b"))
        tasks = tasks.unionByName(_blocks(judged)).checkpoint()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for _, rows in clusters(batches, 3):
            ids = rows["id"].to_numpy()
            labels = connect(_sets_of(rows["text"], size), percent, rows["settled"].to_numpy())
            first = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(first, labels, ids)
            a.append(ids)
            b.append(first[labels])
        if a:
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.record_batch([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    dealt = (possibly_among(texts, members.select("id")).join(tasks, "id")
             .select("hub", "i", "j", "id", "settled", "text")
             .repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j"))
    links = map_arrow(dealt, search, "a long, b long")
    labels = components(links if settled is None else links.unionByName(settled))
    # Two sets can hold one id; then their groups are joined through it. Sets
    # without copies or links name themselves.
    named = (sets.select(*same, "copies", F.col("first").alias("id")).join(labels, "id", "left")
             .where("copies > 1 or component_id is not null")
             .select(*same, F.coalesce("component_id", "id").alias("component_id")))
    out = join_spread(found.drop("keys"), named, same, F.col("id"), "left")
    return out.select(F.col("id").alias("doc_id"), "n_shingles", F.when(
        F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without near-duplicates.

    Of each group that :func:`similar_documents` finds, the smallest id stays;
    of rows equal in id and text, one.
    """
    groups = similar_documents(docs, size, percent, id_col, text_col)
    surplus = groups.where("component_id <> doc_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(surplus, id_col, "left_anti").dropDuplicates([id_col, text_col]).select(
        *[F.col(f"`{c}`") for c in docs.columns])
