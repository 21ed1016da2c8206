"""Exact duplicates, found behind a two-pass Bloom filter.

Two texts are equal when they are identical after deleting every character of
``[\\x20\\x09-\\x0D]``. The first pass counts how often each cell of a Bloom
filter is hit, which shuffles two cell numbers per row; cells hit twice or more
make up the filter that the second pass reads. A row with a cell outside it has no
copy and passes straight through. Only the others are shuffled with their text's digest.

The filter has 16 to 32 cells a row and never more than 128 MB, so it can be
broadcast. For more rows than that suits, it lets more single rows into the
shuffle; results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelog.llm.linking import cell_bitmaps, filter_cells, join_spread, with_cell_test

WHITE_CHARACTERS = (" ", "\t", "\n", "\x0b", "\f", "\r")


def without_white_space(text: Column) -> Column:
    for c in WHITE_CHARACTERS:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_chars`` and ``text_sha256`` of every row; null counts as empty text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), F.char_length(text).alias("n_chars"),
                       F.sha2(without_white_space(text), 256).alias("text_sha256"))


def possibly_repeated(digests: DataFrame) -> DataFrame:
    """Add boolean ``repeated``: false only where no other row has the same digest."""
    cells = filter_cells(digests.count())
    first, second = (F.pmod(F.xxhash64(F.lit(seed), F.col("text_sha256")), F.lit(cells)) for seed in (1, 2))
    hits = (digests.select(F.explode(F.array(first, second)).alias("cell"))
            .groupBy("cell").agg(F.count("*").alias("n")).where("n > 1"))
    bitmaps = cell_bitmaps(hits)
    tested = with_cell_test(with_cell_test(digests, first, bitmaps, "_first"), second, bitmaps, "_second")
    return tested.withColumn("repeated", F.col("_first") & F.col("_second")).drop("_first", "_second")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say for every row of ``docs`` which row of its group of equal texts stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (lower hex, of the text without white space). The row with
    the most characters stays, then the smallest id; a null id loses to any
    other. Null texts count as empty and are equal to each other. Rows that
    repeat both id and text each count and all get the same answer. Other
    columns of ``docs`` are not read, and an empty table gives no rows.
    """
    digests = text_digests(docs, id_col, text_col).checkpoint()
    judged = possibly_repeated(digests)
    single = judged.where(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    maybe = judged.where("repeated")
    groups = (maybe.groupBy("text_sha256").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("z"),
                       F.col("doc_id").alias("keep_id"))).alias("best"))
        .select("text_sha256", "group_size", "best.keep_id"))
    shared = join_spread(maybe, groups, ["text_sha256"], F.col("doc_id")).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return single.unionByName(shared)
