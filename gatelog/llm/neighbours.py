"""Approximate nearest neighbours by a forest of random-projection trees.

Every level of a tree splits the vectors at the median of one random direction. All
trees of a query are searched through one priority queue: it holds subtrees by
how far the query lies outside of them and hands out the nearest leaf
next, whichever tree it is in. Whatever is in the leaves is compared exactly.

The trees are fitted on a sample of at most ``SAMPLE_VALUES`` numbers; every
vector is indexed. How many leaves a query opens is measured on the sample:
as many as find nearly all true neighbours there. Vectors in clusters need
few leaves; vectors without any structure need many, as no index can tell
their neighbours apart. In the whole table neighbours are nearer than in the
sample, so recall is higher than measured.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelog.llm.text_hashing import mix
from gatelog.llm.workers import map_arrow

TREES = 3
#: Numbers (vectors times their length) in the sample that trees are fitted on: 16 MB.
SAMPLE_VALUES = 1 << 22
#: Vectors that a leaf should hold, and those of the sample that it must have.
LEAF_ROWS, LEAF_SAMPLES = 512, 16
#: Vectors of a leaf compared in one task; larger leaves are dealt into blocks.
BLOCK_ROWS = 4096
#: Share of true neighbours that must be found in the sample, and the queries tried there.
RECALL, TRIALS = 0.97, 128


@dataclass
class Forest:
    """Trees for vectors of one length. Node ``i`` has the children ``2i`` and ``2i + 1``, from 1.

    Without a sample there is one tree with a single leaf.
    """

    directions: np.ndarray  # tree, dimension, level: orthonormal in each tree
    medians: np.ndarray  # tree, node
    held: np.ndarray  # tree, leaf: vectors of the sample in it
    blocks: np.ndarray  # tree, leaf: blocks that its vectors are dealt into
    opened: int = 1  # leaves that a query opens

    @property
    def depth(self) -> int:
        return self.directions.shape[2]

    def leaves(self, unit: np.ndarray) -> np.ndarray:
        """Leaf of each unit vector in each tree."""
        found = np.ones((len(unit), len(self.medians)), np.int64)
        for tree, medians in enumerate(self.medians):
            along = unit @ self.directions[tree]
            for level in range(self.depth):
                node = found[:, tree]
                found[:, tree] = 2 * node + (along[:, level] > medians[node])
        return found - (1 << self.depth)

    def search(self, unit: np.ndarray) -> Iterator[tuple[int, int]]:
        """All (tree, leaf), nearest first, by one queue over the trees.

        A subtree is as far as the planes that part it from the vector,
        squared and summed.
        """
        along = np.einsum("d,tdl->tl", unit, self.directions).tolist()
        medians, first_leaf = self._medians(), 1 << self.depth
        queue = [(0.0, 0, tree, 1) for tree in range(len(medians))]
        while queue:
            far, level, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                beyond = along[tree][level] - medians[tree][node]
                near = 2 * node + (beyond > 0)
                level += 1
                heapq.heappush(queue, (far + beyond * beyond, level, tree, near ^ 1))
                node = near
            yield tree, node - first_leaf

    def _medians(self) -> list[list[float]]:
        if not hasattr(self, "_listed"):
            self._listed = self.medians.tolist()
        return self._listed

    def to_open(self, unit: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Leaves to compare a query with: ``opened``, and more while they hold too few vectors."""
        found, held = [], [0] * len(self.medians)
        for tree, leaf in self.search(unit):
            found.append((tree, leaf))
            held[tree] += self.held[tree, leaf]
            if len(found) >= self.opened and max(held) > k:
                break
        return found


def single_leaf(dims: int, rows: int = 0) -> Forest:
    held = np.array([[rows]])
    return Forest(np.zeros((1, dims, 0)), np.zeros((1, 2)), held, 1 + held // BLOCK_ROWS)


def fit(sample: np.ndarray, share: float, k: int) -> Forest:
    """A forest for unit vectors of which ``sample`` is a ``share``, tried out for ``k`` neighbours."""
    dims, rows = sample.shape[1], int(len(sample) / share)
    depth = int(np.log2(max(1.0, min(rows / LEAF_ROWS, len(sample) / LEAF_SAMPLES))))
    depth = min(depth, dims)
    if not depth:
        return single_leaf(dims, rows)
    rng = np.random.default_rng(dims)
    directions = np.stack([np.linalg.qr(rng.normal(size=(dims, depth)))[0] for _ in range(TREES)])
    medians = np.zeros((TREES, 1 << depth))
    for tree in range(TREES):
        along, node = sample @ directions[tree], np.ones(len(sample), np.int64)
        for level in range(depth):
            order = np.argsort(node, kind="stable")
            for rows_of in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
                medians[tree, node[rows_of[0]]] = np.median(along[rows_of, level])
            node = 2 * node + (along[:, level] > medians[tree, node])
    held = np.zeros((TREES, 1 << depth), np.int64)
    forest = Forest(directions, medians, held, held)
    leaves = forest.leaves(sample)
    for tree in range(TREES):
        held[tree] = np.bincount(leaves[:, tree], minlength=1 << depth)
    forest.blocks = 1 + (held / share / BLOCK_ROWS).astype(np.int64)
    # Leaves that must be opened until each true neighbour of a trial query is met.
    tried = rng.choice(len(sample), min(TRIALS, len(sample)), replace=False)
    near = sample[tried] @ sample.T
    near[np.arange(len(tried)), tried] = -2
    best = np.argpartition(-near, min(k, len(sample) - 1) - 1, axis=1)[:, :k]
    needed = []
    for query, neighbours in zip(tried, best):
        place = {at: i for i, at in enumerate(forest.search(sample[query]))}
        needed.extend(min(place[tree, leaves[row, tree]] for tree in range(TREES)) + 1 for row in neighbours)
    forest.opened = int(np.quantile(needed, RECALL, method="higher"))
    return forest


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in double precision, also of numbers whose squares overflow."""
    x = vectors.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, rows, matrix) for the vectors of each length."""
    lengths = np.diff(np.asarray(vectors.offsets))
    for dims in np.unique(lengths):
        rows = np.flatnonzero(lengths == dims)
        yield int(dims), rows, np.stack(vectors.take(pa.array(rows)).to_numpy(zero_copy_only=False))


def usable(vector: str) -> Column:
    """True for vectors that have a direction: no null, NaN or infinite number, not all zero."""
    infinite = F.lit(float("inf"))
    return F.coalesce(
        F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < infinite))
        & F.exists(vector, lambda v: v != 0), F.lit(False))


def _fit_all(vectors: DataFrame, k: int) -> dict[int, Forest]:
    """A forest for every length of vector that the sample holds."""
    sizes = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not sizes[0]:
        return {}
    share = min(1.0, SAMPLE_VALUES / sizes[1] / sizes[0])
    grain = 1 << 40
    # By hash, not at random: a task that runs again draws the same rows.
    drawn = vectors.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(grain)) < int(share * grain))
    table = drawn.select("vector").toArrow()["vector"].combine_chunks()
    if isinstance(table, pa.ChunkedArray):
        table = pa.concat_arrays(table.chunks)
    return {dims: fit(_unit(x), share, k) for dims, _, x in _by_length(table)} if len(table) else {}


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, smaller ids first among equal ones."""
    return np.lexsort((ids, -scores))[:k]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    cosine of the original vectors in double precision. Rows with the query's own id are
    no candidates; with fewer than ``k`` others, all are returned. Equal scores rank by
    id. At least nine in ten true neighbours are found, and all of them in a
    small table.

    Vectors that are null, empty or zero or hold null or non-finite numbers take no
    part, nor do rows without an id; vectors are compared with those of their own
    length. Copies of a vector are candidates of their own; a row repeated with its id
    counts once. Other columns are not read, and an empty table gives no rows.
    """
    def numbers(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                .where(F.col("id").isNotNull() & usable("vector")))

    rows, asked = numbers(vectors), numbers(queries)
    forests = vectors.sparkSession.sparkContext.broadcast(_fit_all(rows, k))
    group = ["dims", "tree", "leaf", "block"]

    def places(batches: Iterator[pa.RecordBatch], search: bool) -> Iterator[pa.RecordBatch]:
        """Each vector once for every leaf that holds it, or for all blocks of those that a query opens."""
        for batch in batches:
            for dims, at, x in _by_length(batch[1]) if len(batch) else ():
                forest, unit = forests.value.get(dims) or single_leaf(dims), _unit(x)
                if search:
                    opened = [forest.to_open(u, k) for u in unit]
                    source = np.repeat(at, [len(o) for o in opened])
                    trees, leaves = np.array([place for o in opened for place in o]).T
                    copies = forest.blocks[trees, leaves]
                    source, trees, leaves = (np.repeat(c, copies) for c in (source, trees, leaves))
                    block = np.arange(len(source)) - np.repeat(np.cumsum(copies) - copies, copies)
                else:
                    found = forest.leaves(unit)
                    source = np.repeat(at, found.shape[1])
                    trees, leaves = np.tile(np.arange(found.shape[1]), len(at)), found.ravel()
                    ids = mix(batch[0].to_numpy().astype(np.int64).view(np.uint64))
                    block = ids[source] % forest.blocks[trees, leaves].astype(np.uint64)
                numbers = [np.full(len(source), dims), trees, leaves, block]
                for i in range(0, len(source), 10_000):
                    part = slice(i, i + 10_000)
                    yield pa.record_batch(
                        [*[pa.array(n[part], pa.int32()) for n in numbers], pa.array([search] * len(source[part])),
                         *[column.take(pa.array(source[part])) for column in batch.columns]],
                        names=[*group, "asks", "id", "vector"])

    schema = (", ".join(f"{c} int" for c in group)
              + f", asks boolean, id long, vector {rows.schema['vector'].dataType.simpleString()}")
    members = map_arrow(rows, lambda batches: places(batches, False), schema)
    seekers = map_arrow(asked, lambda batches: places(batches, True), schema)
    # A block's vectors come before its queries.
    dealt = members.unionByName(seekers).repartition(*group).sortWithinPartitions(*group, "asks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold a block's vectors while its queries pass, and yield the best for each."""
        current, held, ids, x, unit = None, [], None, None, None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch[i].to_numpy(zero_copy_only=False).astype(np.int64) for i in range(5)], axis=1)
            cuts = [0, *(np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1), len(keys)]
            for start, stop in zip(cuts, cuts[1:]):
                *key, asks = keys[start].tolist()
                own, vectors = batch[5][start:stop].to_numpy(), np.stack(
                    batch[6][start:stop].to_numpy(zero_copy_only=False)).astype(np.float64)
                if key != current:
                    current, held, unit = key, [], None
                if not asks:
                    held.append((own, vectors))
                    continue
                if not held:
                    continue
                if unit is None:
                    ids, x = (np.concatenate(part) for part in zip(*held))
                    unit = _unit(x)
                near = _unit(vectors) @ unit.T
                near[own[:, None] == ids] = -2
                least = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                found = []
                for query, v, row, low in zip(own, vectors, near, least):
                    # Rounding differs with the shape of a product: score the best again, one by one.
                    some = np.flatnonzero((row >= low - 1e-9) & (row > -2))
                    scores = cosines(v, x[some])
                    best = _top(scores, ids[some], k)
                    found.append((np.full(len(best), query), ids[some][best], scores[best]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)],
                                      names=["query_id", "vec_id", "score"])

    best = (map_arrow(dealt, compare, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def cosines(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosine of one vector to each row, the same whatever the other rows are."""
    a, b = vector / np.abs(vector).max(), others / np.abs(others).max(axis=1, keepdims=True)
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum(axis=1)))
