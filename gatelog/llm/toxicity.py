"""Toxicity by character n-grams: a linear classifier on naive Bayes features.

A text is the set of its character n-grams. Each n-gram is scaled by its naive
Bayes log-count ratio, that is by how much more often texts with the label
hold it, and a logistic regression weighs the scaled n-grams. N-grams that say
little about the label are left out. The classifier is fitted on a bounded
sample of labelled texts and applied to every whole text. N-grams are counted on the
executors, and only those that are kept reach the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelog.llm.labelled import held_out, labelled_sample
from gatelog.llm.text_hashing import ngram_ids
from gatelog.llm.workers import map_arrow, ship_package

SIZES = (3, 4, 5)
BITS = 18
#: N-grams that the classifier keeps.
FEATURES = 4096
#: Labelled texts to learn from, of either label.
PER_LABEL = 1500
STEPS = 200


@dataclass(frozen=True)
class NgramClassifier:
    """Weight of every hashed n-gram (zero for most), and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of label 1 for one text; null counts as empty."""
        ids = ngram_ids(text or "", SIZES, BITS)
        ids = np.unique(ids[self.weights[ids] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.weights[ids].sum() + self.bias, -500, 500))))


def log_count_ratios(held: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Naive Bayes log-count ratio of each n-gram, and how strongly it tells the labels apart.

    ``held`` says for either label how many texts hold each n-gram, ``texts`` how
    many there are.
    """
    n, counts = texts + 2, held + 1
    shares = [c / m for c, m in zip(counts, n)]
    spread = np.sqrt((counts[0] + counts[1]) / n.sum() * (1 / n).sum())
    strength = np.abs(shares[1] - shares[0]) / spread
    strength[counts[0] + counts[1] < 7] = 0
    return np.log(shares[1] / shares[0]), strength


def constant(share: float) -> NgramClassifier:
    """Gives every text the same score, for want of examples of both labels."""
    share = min(max(share, 1e-3), 1 - 1e-3)
    return NgramClassifier(np.zeros(1 << BITS), float(np.log(share / (1 - share))))


def fit(feature_sets: list[np.ndarray], labels: np.ndarray, share: float, kept: np.ndarray,
        ratio: np.ndarray) -> NgramClassifier:
    """Fit on the places in ``kept`` of each text's n-grams.

    ``ratio`` has the log-count ratio of every n-gram, ``share`` is label 1's share of all
    labelled rows.
    """
    rows = np.repeat(np.arange(len(labels), dtype=np.int32), [len(f) for f in feature_sets])
    at = np.concatenate(feature_sets)
    value = ratio[kept][at]
    # The sample has more of the rarer label than the corpus; weights undo that.
    mean = labels.mean()
    cost = np.where(labels == 1, share / mean, (1 - share) / (1 - mean)) / len(labels)
    w, first, second = (np.zeros(len(kept) + 1) for _ in range(3))
    for step in range(1, STEPS + 1):
        scores = np.bincount(rows, value * w[at], len(labels)) + w[-1]
        miss = cost * (1 / (1 + np.exp(-np.clip(scores, -500, 500))) - labels)
        slope = np.append(np.bincount(at, value * miss[rows], len(kept)), miss.sum())
        slope[:-1] += 1e-5 * w[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        w -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(1 << BITS)
    weights[kept] = w[:-1] * ratio[kept]
    return NgramClassifier(weights, float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", per_label: int = PER_LABEL,
          id_col: str = "doc_id", text_col: str = "text") -> NgramClassifier:
    """Learn from at most ``2 * per_label`` labelled texts that are not held out."""
    sample, share = labelled_sample(docs, labels, label_col, per_label, id_col, text_col)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(ngram_ids(t.as_py() or "", SIZES, BITS)).astype(np.int32).tobytes()
                    for t in batch[1]]
            yield pa.record_batch([batch[0], pa.array(map(zlib.crc32, sets), pa.int64()), pa.array(sets, pa.binary())],
                                  names=["label", "order", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for label, ids in zip(batch[0].to_pylist(), batch[1]):
                held[label, np.frombuffer(ids.as_buffer(), np.int32)] += 1
        label, ngram = np.nonzero(held)
        yield pa.record_batch([pa.array(c) for c in (label, ngram, held[label, ngram])], names=["label", "ngram", "n"])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [place[np.frombuffer(ids.as_buffer(), np.int32)] for ids in batch[2]]
            yield pa.record_batch([batch[0], batch[1], pa.array([p[p >= 0].tobytes() for p in places], pa.binary())],
                                  names=["label", "order", "at"])

    sets = map_arrow(sample, featurize, "label int, order long, ids binary").checkpoint()
    texts = np.zeros(2, np.int64)
    for label, n in sets.groupBy("label").count().collect():
        texts[label] = n
    if not texts.all():
        return constant(share)
    # At most 2**BITS n-grams for either label, whatever the texts' length.
    counts = (map_arrow(sets.select("label", "ids"), count, "label long, ngram long, n long")
              .groupBy("label", "ngram").agg(F.sum("n").alias("n")).toArrow())
    held = np.zeros((2, 1 << BITS), np.int64)
    held[counts["label"].to_numpy(), counts["ngram"].to_numpy()] = counts["n"].to_numpy()
    ratio, strength = log_count_ratios(held, texts)
    kept = np.sort(np.argsort(-strength, kind="stable")[:FEATURES])
    kept = kept[strength[kept] > 0]
    place = np.full(1 << BITS, -1, np.int16)
    place[kept] = np.arange(len(kept))
    rows = map_arrow(sets, pick, "label int, order long, at binary").toArrow()
    rows = rows.take(pc.sort_indices(rows, [("label", "ascending"), ("order", "ascending")]))
    return fit([np.frombuffer(at.as_buffer(), np.int16) for at in rows["at"]], rows["label"].to_numpy(), share,
               kept, ratio)


def score_column(docs: DataFrame, model: NgramClassifier, text_col: str = "text") -> Column:
    """Probability of label 1 of the texts of ``docs``, as a column."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return score(F.col(text_col))


def score_documents(docs: DataFrame, model: NgramClassifier, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``score`` is the probability of label 1, ``predicted`` says whether it is
    at least one half. Null texts count as empty and are scored too. A null
    id is not held out. Repeated rows get equal scores, other columns are not
    read, and an empty table gives no rows.
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), held_out(F.col(id_col)).alias("held_out"),
                         score_column(docs, model, text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: NgramClassifier, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below one half."""
    return docs.where(score_column(docs, model, text_col) < 0.5)
