"""Mixing sources to target weights on a low-discrepancy schedule.

The mix is a sequence of slots of ``block_words`` words. Slot j belongs to the
source whose interval of the cumulative weights holds the fractional part of
j times the golden ratio, so every stretch of the mix is close to the target
weights. The documents of each source are shuffled by hash and laid end to
end, repeated as often as the target needs, and cut into blocks of equal
size; the k-th slot of a source takes its k-th block.

A source whose share is not a whole number of blocks, or whose intervals got
a few slots too few or too many, is evened out: surplus slots are left out
and missing ones are spread over the mix, so that each source ends exactly at
its target, rounded down to whole words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GOLDEN = 0.6180339887498949
WORD = "[^\\x20\\x09-\\x0D]+"
#: Parts of a source whose running totals are computed on their own.
PARTS = 4096
#: Slots whose ranks are computed on their own, and cells for finding intervals.
STRETCH = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """Source as a key that is never null and keeps its order, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Words to take of each source; ``sizes`` has ``_source`` and ``source_size``.

    Sources in order of their key get ``weights`` in turn and share the total
    of all sizes. None gets more than ``max_repeats`` times its size; what it
    can't use goes to the others by weight. In order of size per weight the
    capped sources come first, so one pass finds the share at which the rest
    settles.
    """
    rank = F.row_number().over(Window.orderBy("_source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          F.pmod(rank - 1, F.lit(len(weights))).cast("int") + 1)
    cap = F.col("source_size") * F.lit(float(max_repeats))
    ranked = sizes.withColumn("_w", weight).withColumn("_cap", cap)
    by_room = Window.orderBy(F.col("_cap") / F.col("_w"), "_source")
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("_w").over(rest))
    fits = F.col("_share") * F.col("_w") <= F.col("_cap")
    level = F.min_by(F.col("_share"), F.when(fits, F.struct(F.col("_cap") / F.col("_w"), "_source")))
    return (ranked.withColumn("_share", share).withColumn("_level", level.over(everything))
            .select("_source", "source_size",
                    F.least(F.col("_cap"), F.coalesce(F.col("_level") * F.col("_w"), F.col("_cap")))
                    .alias("target")))


def _schedule(sources: DataFrame, slots: int) -> DataFrame:
    """``_source``, ``_block`` and ``position`` in the mix of each slot.

    ``sources`` has ``_source`` and ``_slots``, which add up to ``slots``.
    """
    spark = sources.sparkSession
    cell = max(1, -(-slots // STRETCH))
    upto = F.sum("_slots").over(Window.orderBy("_source"))
    intervals = sources.where("_slots > 0").withColumn("_to", upto).withColumn(
        "_from", F.col("_to") - F.col("_slots"))
    intervals = intervals.withColumn("_cell", F.explode(F.sequence(
        F.floor(F.col("_from") / cell), F.floor((F.col("_to") - 1) / cell))))
    point = F.floor((F.col("id") * F.lit(GOLDEN)) % 1 * F.lit(slots))
    dealt = (spark.range(slots).withColumn("_point", point)
             .withColumn("_cell", F.floor(F.col("_point") / cell))
             .join(intervals, "_cell").where("_from <= _point and _point < _to")
             .withColumn("_stretch", F.floor(F.col("id") / STRETCH)))
    per_stretch = dealt.groupBy("_source", "_stretch").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_source").orderBy("_stretch").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_stretch.select("_source", "_stretch",
                                 F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_source", "_stretch").orderBy("id")) - 1
    ranked = (dealt.withColumn("_in", inside).join(offsets, ["_source", "_stretch"])
              .select("_source", "_slots", (F.col("_before") + F.col("_in")).alias("_block"),
                      F.col("id").cast("double").alias("position"))
              .where("_block < _slots").drop("_slots"))
    found = per_stretch.groupBy("_source").agg(F.sum("_n").alias("_n"))
    missing = (sources.join(found, "_source", "left")
               .withColumn("_n", F.coalesce("_n", F.lit(0))).where("_n < _slots")
               .withColumn("_block", F.explode(F.sequence(F.col("_n"), F.col("_slots") - 1)))
               .select("_source", "_block",
                       ((F.col("_block") + 0.5) * slots / F.col("_slots")).alias("position")))
    return ranked.unionByName(missing)


def sized_documents(docs: DataFrame, weights: tuple[float, ...], max_repeats: int,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    seed: int = 0) -> DataFrame:
    """Every row's size, its source's size and target, and its place in the source.

    ``row`` numbers the rows; the result is checkpointed, so that the numbers
    hold for all that is built on it.
    """
    sized = docs.select(
        F.col(id_col).alias("doc_id"), _source_key(F.col(source_col)).alias("_source"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(text_col).alias("_text"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("_order"),
        F.monotonically_increasing_id().alias("row")).withColumn(
            "_part", F.pmod(F.xxhash64("_order"), F.lit(PARTS)).cast("int")).checkpoint()
    parts = sized.groupBy("_source", "_part").agg(F.sum("size").alias("_n"))
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_source", "_part",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    totals = source_targets(parts.groupBy("_source").agg(F.sum("_n").alias("source_size")),
                            weights, max_repeats)
    inside = Window.partitionBy("_source", "_part").orderBy("_order", "doc_id", "row").rowsBetween(
        Window.unboundedPreceding, -1)
    return (sized.withColumn("_in", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(offsets.join(totals, "_source"), ["_source", "_part"])
            .withColumn("_start", F.col("_before") + F.col("_in"))
            .drop("_before", "_in", "_part", "_order").checkpoint())


def mix_blocks(sized: DataFrame, max_repeats: int, block_words: int = 1024) -> DataFrame:
    """The mix: which words of which document stand where.

    Takes the result of :func:`sized_documents`. Returns ``position`` (order
    in the mix), ``row``, ``doc_id``, ``from_word`` and ``n_words``; inside a
    position, rows follow each other by ``offset``. ``lap`` counts the copies
    of a document from 0.
    """
    sources = (sized.groupBy("_source").agg(F.first("target").alias("target"))
               .select("_source", F.ceil(F.floor("target") / block_words).alias("_slots")).checkpoint())
    slots = sources.agg(F.coalesce(F.sum("_slots"), F.lit(0))).first()[0]
    lap = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    begin = F.col("_lap") * F.col("source_size") + F.col("_start")
    runs = (sized.where("size > 0").withColumn("_lap", lap).withColumn("_from", begin)
            .withColumn("_to", F.least(F.col("_from") + F.col("size"), F.floor("target")))
            .where("_from < _to"))
    pieces = runs.withColumn("_block", F.explode(F.sequence(
        F.floor(F.col("_from") / block_words), F.floor((F.col("_to") - 1) / block_words))))
    low = F.greatest(F.col("_from"), F.col("_block") * block_words)
    high = F.least(F.col("_to"), (F.col("_block") + 1) * block_words)
    return (pieces.select("_source", "_block", "row", "doc_id", F.col("_lap").alias("lap"), (low - F.col("_from")).alias("from_word"),
                          (high - low).alias("n_words"),
                          (low - F.col("_block") * block_words).alias("offset"))
            .join(_schedule(sources, slots), ["_source", "_block"])
            .select("position", "offset", "row", "doc_id", "lap", "from_word", "n_words"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
                block_words: int = 1024, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` (words wanted of its source), ``taken`` and
    ``position``, the slot of the mix in which its first word stands, null if none
    does. Any stretch of slots is close to the target weights. A
    null text has no words and is never taken; null sources form one source,
    the last. Rows that repeat each other are separate documents. Other
    columns of ``docs`` are not read, and an empty table gives no rows.
    The same rows give the same mix, however they are stored.
    """
    sized = sized_documents(docs, weights, max_repeats, id_col, text_col, source_col, seed)
    taken = mix_blocks(sized, max_repeats, block_words).groupBy("row").agg(
        F.sum("n_words").alias("taken"),
        F.min_by("position", F.struct("lap", "from_word")).alias("position"))
    return sized.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        "position")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
                    block_words: int = 1024, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: whole documents, all columns, in its order.

    A row occurs as often as :func:`mix_sources` takes its words, rounded to
    whole documents; only the last document of each source is ever rounded.
    Each copy stands where its first word does, so every stretch of the result is
    close to the target weights, and so is every file it is written to.

    Texts without words, null ones included, are in no mix and are left out. Rows
    that share id and text count as one document. An empty table gives no rows.
    """
    sized = sized_documents(docs, weights, max_repeats, id_col, text_col, source_col, seed)
    place = F.struct("position", "offset")
    laps = mix_blocks(sized, max_repeats, block_words).groupBy("row", "lap").agg(
        F.sum("n_words").alias("_taken"), F.min_by(place, "from_word").alias("_place"))
    taken = laps.groupBy("row").agg(  # at most max_repeats places
        F.sum("_taken").alias("_taken"), F.array_sort(F.collect_list(F.struct("lap", "_place"))).alias("_places"))
    copies = (sized.join(taken, "row").withColumn("_copies", F.round(F.col("_taken") / F.col("size")).cast("int"))
              .where("_copies > 0").groupBy(F.col("doc_id").alias("_id"), F.col("_text"))
              .agg(F.max(F.struct("_copies", "_places")).alias("_most"))
              .select("_id", "_text", F.slice("_most._places._place", 1, F.col("_most._copies")).alias("_places")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       F.xxhash64(text_col).alias("_hash"))
    same = F.col("_row")[id_col].eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text"))
    return (rows.join(copies, same).select("_row", F.explode("_places").alias("_place"))
            .repartitionByRange("_place").sortWithinPartitions("_place").select("_row.*"))
