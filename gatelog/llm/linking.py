"""From shared hash keys to groups of candidates, and from links to components."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the rows of one key are dealt into before a join.
SALTS = 32
#: Cells in one bitmap of a Bloom filter, and in all of them.
BITMAP = 32768
MAX_CELLS = 1 << 30
#: Rows in which frequent keys are looked for, and how many of them a frequent key has.
#: So there are at most 32,768 frequent keys.
KEY_SAMPLE = 1 << 22
FREQUENT = 128


def join_spread(rows: DataFrame, groups: DataFrame, on: Sequence[str], spread_by: Column,
                how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``groups``, which has one row per key, when keys may be hot.

    The rows of a key are dealt into :data:`SALTS` parts by ``spread_by``, and
    each part meets its own copy of the group's row.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [*on, "_salt"], how).drop("_salt")


def filter_cells(rows: int) -> int:
    """Cells of a Bloom filter for this many rows: 16 to 32 each, at most ``MAX_CELLS``."""
    return min(MAX_CELLS, max(BITMAP, 1 << (16 * rows).bit_length()))


def cell_bitmaps(cells: DataFrame) -> DataFrame:
    """The filter whose set cells are in column ``cell``, as broadcast bitmaps of 4 KB.

    There are at most ``MAX_CELLS / BITMAP`` of them, 128 MB.
    """
    return F.broadcast(cells.groupBy(F.floor(F.col("cell") / BITMAP).alias("_block"))
                       .agg(F.bitmap_construct_agg(F.pmod("cell", F.lit(BITMAP))).alias("_bits")))


def with_cell_test(df: DataFrame, cell: Column, bitmaps: DataFrame, out: str) -> DataFrame:
    """Add boolean ``out``: whether the row's cell is set. Rows are not shuffled."""
    place = F.pmod(cell, F.lit(BITMAP))
    # The byte that holds the cell's bit, as a number.
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
    bit = F.getbit(byte.cast("int"), F.pmod(place, F.lit(8)).cast("int")) == 1
    return (df.withColumn("_block", F.floor(cell / BITMAP)).join(bitmaps, "_block", "left")
            .withColumn(out, F.coalesce(bit, F.lit(False))).drop("_block", "_bits"))


def possibly_among(df: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows of ``df`` whose id is in ``ids``, and a few others.

    Put before a join with ``ids``, it keeps most other rows out of the
    shuffle. ``ids`` should be checkpointed, as it is read twice.
    """
    cells = filter_cells(ids.count())
    cell = F.pmod(F.xxhash64(id_col), F.lit(cells))
    bitmaps = cell_bitmaps(ids.select(cell.alias("cell")).distinct())
    return with_cell_test(df, cell, bitmaps, "_among").where("_among").drop("_among")


def frequent_hubs(keyed: DataFrame) -> DataFrame:
    """``key`` and ``hub``, its smallest item, of keys that hold a notable share of all rows.

    ``keyed`` is read three times and not shuffled; only counts and smallest items per
    task are.
    """
    rows = keyed.select("id", F.explode("keys").alias("key"))
    n = keyed.agg(F.sum(F.size("keys"))).first()[0] or 0
    grain = 1 << 40
    share = min(grain, grain * KEY_SAMPLE // max(n, 1))
    keys = (rows.where(F.pmod(F.xxhash64("id", "key"), F.lit(grain)) < share)
            .groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= FREQUENT).select("key").checkpoint())
    return rows.join(F.broadcast(keys), "key").groupBy("key").agg(F.min("id").alias("hub")).checkpoint()


def shared_groups(keyed: DataFrame, frequent: DataFrame) -> DataFrame:
    """Groups of items that may be similar: distinct ``hub`` and ``id``.

    ``keyed`` has ``id`` and an array ``keys``. Items that share a key are all
    in the group named after the key's smallest item, so any two of them meet
    in some group. Items that share many keys mostly share one hub, which
    keeps the groups few. Items that share no key are in no group.

    ``frequent`` comes from :func:`frequent_hubs`. Rows of those keys know their hub
    already and are spread over all tasks.
    """
    rows = keyed.select("id", F.explode("keys").alias("key"))
    known = rows.join(F.broadcast(frequent), "key", "left")
    apart = F.when(F.col("hub").isNotNull(), F.col("id"))
    hub = F.coalesce("hub", F.min("id").over(Window.partitionBy("key", apart)))
    members = known.select(hub.alias("hub"), "id").where("hub < id").distinct().checkpoint()
    return members.unionByName(members.select("hub", F.col("hub").alias("id")).distinct())


def ranked(rows: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``rank`` in the group by ``order``, from 0, and ``n``, the rows of the group.

    Rows are sorted over all tasks, so that no group has to fit one of them.
    Columns in ``groups`` are never null; there may be none.
    """
    placed = (rows.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_at", 33).alias("_part")
    runs = placed.groupBy(*groups, part).agg(F.min("_at").alias("_start"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*groups, "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0))
                                          - F.col("_start")).alias("_shift"),
                       F.sum("_rows").over(whole).alias("n"))
    return (placed.withColumn("_part", part).join(runs, [*groups, "_part"])
            .withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"))


def clusters(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield (key, rows) for each run of equal values in the first ``n_keys`` columns."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = list(zip(*[batch[i].to_pylist() for i in range(n_keys)]))
        table, start = pa.Table.from_batches([batch]), 0
        for i, key in enumerate(keys):
            if key != last:
                if last is not None:
                    if i > start:
                        held.append(table.slice(start, i - start))
                    yield last, pa.concat_tables(held)
                last, held, start = key, [], i
        held.append(table.slice(start))
    if last is not None:
        yield last, pa.concat_tables(held)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, of every linked item.

    ``links`` has columns ``a`` and ``b``. Each round every item takes the
    smallest label of its neighbours and then its label's own label, so even
    long chains need few rounds. Labels are checkpointed each round.
    """
    both = (links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .where("a <> b").distinct().checkpoint())
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("id"), F.least("a", "b").alias("label")).checkpoint()
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, labels.id == near.a).select(
            "id", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        heads = closer.select(F.col("id").alias("label"), F.col("label").alias("head"))
        moved = closer.join(heads, "label", "left").select(
            "id", F.least("label", F.coalesce("head", "label")).alias("label"), "old").checkpoint()
        labels = moved.select("id", "label")
        if moved.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component_id")
