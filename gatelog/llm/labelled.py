"""Labelled documents for fitting classifiers: which rows, and how many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for a fifth of all ids, which no classifier learns from; they measure it."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, float]:
    """Up to ``per_label`` texts of either label, and the share of label 1 among all.

    Rows are chosen by a hash of the id, among ids that are not held out. The
    chosen ids are few, so they are broadcast and texts are not shuffled.
    Returns columns ``label`` and ``text``.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).where(
        F.col("_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("_id")))
    share = known.agg(F.avg("label")).first()[0]
    picked = [known.where(F.col("label") == label).orderBy(F.xxhash64("_id"), "_id").limit(per_label)
              for label in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    return texts.join(chosen, "_id").select("label", "text"), share if share is not None else 0.5
