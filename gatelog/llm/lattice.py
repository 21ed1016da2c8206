"""Near-duplicate embeddings, found by hashing to points of the E8 lattice.

Each of several tables projects a vector at random into blocks of
eight dimensions and takes the nearest E8 lattice point in each; E8 is the
densest packing there, so a cell holds as few unrelated vectors as can be.
The nearest point of the lattice's other half is probed as well, in one block
at a time. Vectors that share a cell in any table are compared by exact cosine
in double precision.

Cells shrink as the number of vectors grows, so that a vector always meets
only a few unrelated ones, and more tables make up for the links that smaller cells
would miss; see :func:`layout`.

A pair can meet in several groups. It counts only in the one with the
smallest name, so links are counted once without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelog.llm.linking import clusters, components, frequent_hubs, join_spread, shared_groups
from gatelog.llm.text_hashing import mix
from gatelog.llm.workers import map_arrow

#: Vectors that suit the largest cells, and how many times more suit the next smaller ones.
FEW, MORE = 600, 5
#: Share of the pairs just at the threshold that must meet in some table.
FOUND = 0.96
#: Vectors of a group compared in one task, and groups looked up at a time.
BLOCK_ROWS = 2048
#: Vectors projected at a time.
CHUNK = 512


@dataclass(frozen=True)
class Layout:
    """How vectors are hashed. ``scale`` is a projected unit vector's size next to the lattice."""

    blocks: int
    scale: float
    tables: int


def nearest_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest E8 point of each row, then that of the lattice's other half, both doubled.

    E8 is D8 (whole numbers with an even sum) and D8 moved by one half.
    """

    def even(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        off = y - point
        worst = np.abs(off).argmax(axis=-1)[..., None]
        step = np.where(np.take_along_axis(off, worst, -1) >= 0, 1.0, -1.0)
        odd = (point.sum(axis=-1, keepdims=True) % 2) != 0
        at = np.take_along_axis(point, worst, -1)
        np.put_along_axis(point, worst, np.where(odd, at + step, at), -1)
        return point

    whole, half = even(x), even(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(-1) <= ((x - half) ** 2).sum(-1))[..., None]
    return ((2 * np.where(first, whole, half)).astype(np.int64),
            (2 * np.where(first, half, whole)).astype(np.int64))


def layout(rows: int, cosine: float) -> Layout:
    """Cells for this many vectors, and as many tables as the threshold needs.

    Each step either adds a block or enlarges the projection. The number of tables
    is measured on made-up pairs just at the threshold.
    """
    step = max(0, int(np.ceil(np.log(max(rows, 1) / FEW) / np.log(MORE))))
    apart = np.sqrt(2 * max(1 - cosine, 1e-6))
    trial = Layout(2 + step // 2, (0.185 + 0.03 * (step % 2)) / apart, 16)
    rng = np.random.default_rng(step)
    a, b = rng.normal(size=(2, 4096, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b *= np.sqrt(max(1 - cosine * cosine, 0)) / np.linalg.norm(b, axis=1, keepdims=True)
    x, y = (cell_keys(v, trial).reshape(len(v), -1, trial.tables) for v in (a, cosine * a + b))
    met = min((x[:, :, None] == y[:, None]).any(axis=(1, 2)).mean(), 1 - 1e-9)
    return replace(trial, tables=int(np.ceil(np.log(1 - FOUND) / np.log(1 - met))))


def cell_keys(unit: np.ndarray, cells: Layout) -> np.ndarray:
    """Hash keys of the lattice cells of each unit vector: its own and the probed ones."""
    dims, tables, blocks = unit.shape[1], cells.tables, cells.blocks
    rng = np.random.default_rng(dims)
    project = rng.normal(size=(dims, tables * blocks * 8)) * cells.scale
    shift = rng.uniform(0, 2, tables * blocks * 8)
    weights = rng.integers(1, 1 << 62, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    salts = mix(np.arange(1, tables * blocks + 1, dtype=np.uint64) + np.uint64(dims << 16)).reshape(tables, blocks)
    keys = np.empty((len(unit), (blocks + 1) * tables), np.uint64)
    for i in range(0, len(unit), CHUNK):
        points = nearest_points((unit[i:i + CHUNK] @ project + shift).reshape(-1, tables, blocks, 8))
        own, other = (mix(mix((p.view(np.uint64) * weights).sum(-1, dtype=np.uint64)) ^ salts) for p in points)
        total = own.sum(-1, dtype=np.uint64)
        keys[i:i + CHUNK] = mix(np.concatenate(
            [total, *[total - own[..., b] + other[..., b] for b in range(blocks)]], axis=1))
    return keys


def hashed_vectors(vectors: DataFrame, cells: Layout) -> DataFrame:
    """``id``, ``vector`` (double, null if it can't be compared), hash ``f1``, ``f2`` and ``keys``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, list] = {}
            for row, v in enumerate(batch[1]):
                if v.is_valid and len(v) and not v.values.null_count:
                    values = np.asarray(v.values, np.float64)
                    if np.isfinite(values).all() and values.any():
                        found.setdefault(len(values), []).append((row, values))
            vectors, keys = [None] * len(batch), [None] * len(batch)
            sums = np.zeros((2, len(batch)), np.uint64)
            for dims, rows in found.items():
                at, x = [r for r, _ in rows], np.array([v for _, v in rows])
                x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of large numbers overflow
                unit = x / np.linalg.norm(x, axis=1, keepdims=True)
                bits = mix((unit + 0.0).view(np.uint64) + mix(np.arange(dims, dtype=np.uint64)))
                sums[0, at], sums[1, at] = bits.sum(1, dtype=np.uint64), np.bitwise_xor.reduce(mix(bits), 1)
                for r, u, k in zip(at, unit, cell_keys(unit, cells).view(np.int64)):
                    vectors[r], keys[r] = u, k
            yield pa.record_batch([batch[0], pa.array(vectors, pa.list_(pa.float64())),
                                   *[pa.array(s.view(np.int64)) for s in sums],
                                   pa.array(keys, pa.list_(pa.int64()))],
                                  names=["id", "vector", "f1", "f2", "keys"])

    return map_arrow(vectors, work, "id long, vector array<double>, f1 long, f2 long, keys array<long>")


def _group_links(rows: pa.Table, hub: int, cosine: float, crossing: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector counted in this group, and the smallest id it connects to."""
    ids, copies, blocks = (rows[c].to_numpy() for c in ("id", "copies", "block"))
    x = np.stack(rows["vector"].to_numpy())
    near = x @ x.T >= cosine
    np.fill_diagonal(near, False)
    if crossing:
        near &= blocks[:, None] != blocks
    # Pairs that also meet in a group with a smaller name count there.
    hubs = [h[h < hub] for h in rows["hubs"].to_numpy()]
    _, at, n = np.unique(np.concatenate(hubs), return_inverse=True, return_counts=True)
    row, again = np.repeat(np.arange(len(ids)), [len(h) for h in hubs]), n[at] > 1
    row, at = row[again], (np.cumsum(n > 1) - 1)[at[again]]
    for i in range(0, int((n > 1).sum()) if near.any() else 0, BLOCK_ROWS):
        some = (at >= i) & (at < i + BLOCK_ROWS)
        member = np.zeros((len(ids), BLOCK_ROWS), np.float32)
        member[row[some], at[some] - i] = 1
        near &= (member @ member.T) == 0
    a, b = np.nonzero(near)
    first = ids.copy()
    while True:
        before = first.copy()
        np.minimum.at(first, a, before[b])
        if (first == before).all():
            return near @ copies, first


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``, and group them.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other
    rows linked directly), ``component_id`` (smallest id reachable by links)
    and ``kept``, true for the smallest id of its component. Nearly all links
    are found: about 19 in 20 just at the threshold, and all but a few in a
    thousand of those twice as near. Thresholds well below 0.9 compare many more unrelated
    vectors.

    Vectors that are null, empty or zero or hold null or non-finite values are
    linked with nothing, and so are vectors of different lengths. Rows with
    equal directions are linked, also if they share an id. A row without an
    id links nothing and is kept. Other columns are not read, and an empty
    table gives no rows.
    """
    found = hashed_vectors(vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector")), layout(vectors.count(), cosine)).checkpoint()
    same = ["f1", "f2"]
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull()
    points = (found.where(usable).groupBy(*same).agg(
        F.min("id").alias("first"), F.count("*").alias("copies"),
        F.any_value("vector").alias("vector"), F.any_value("keys").alias("keys")).checkpoint())
    keyed = points.select(F.col("first").alias("id"), "keys")
    groups = shared_groups(keyed, frequent_hubs(keyed)).checkpoint()
    hubs = groups.groupBy("id").agg(F.collect_list("hub").alias("hubs"))
    held = points.select(F.col("first").alias("id"), "copies", "vector").join(hubs, "id")
    sizes = groups.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = held.withColumn("hub", F.explode("hubs"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tasks = (join_spread(members, sizes, ["hub"], F.col("id")).withColumn("block", block)
             .withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("hub", F.least("block", "_with").alias("i"), F.greatest("block", "_with").alias("j"),
                     "id", "copies", "block", "vector", "hubs"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (hub, i, j), rows in clusters(batches, 3):
            links, first = _group_links(rows, hub, cosine, i != j)
            some = links > 0
            yield pa.record_batch([pa.array(rows["id"].to_numpy()[some]), pa.array(links[some]),
                                   pa.array(first[some])], names=["a", "n", "b"])

    dealt = tasks.repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j")
    links = map_arrow(dealt, compare, "a long, n long, b long").checkpoint()
    counted = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    named = (points.select(*same, "first", "copies").join(counted, "first", "left")
             .join(components(links).withColumnRenamed("id", "first"), "first", "left")
             .where("copies > 1 or n is not null")
             .select(*same, (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                     F.coalesce("component_id", "first").alias("component_id")))
    # What can't be compared has no key; it and points that stand alone link nothing.
    keyed = found.select("id", *[F.when(usable, F.col(c)).alias(c) for c in same])
    component = F.coalesce("component_id", "id")
    return join_spread(keyed, named, same, F.col("id"), "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
