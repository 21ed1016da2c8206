"""Text quality by vote of the nearest labelled documents.

Each text is a vector of hashed terms: character n-grams with their case, and
how far back each word was last used, which tells repetitive text. Latent
semantic analysis of a bounded sample of labelled texts reduces the vectors to
``RANK`` dimensions. The sample's latent vectors, at most ``2 * PER_LABEL``,
are broadcast; every document is compared with all of them by exact cosine in
blocks, and its ``NEIGHBOURS`` nearest vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelog.llm.labelled import held_out, labelled_sample
from gatelog.llm.text_hashing import ngram_ids, word_hashes
from gatelog.llm.workers import map_arrow

SIZES = (1, 2, 3)
BITS = 12
#: Classes of distance to a word's last use, in powers of two; the first one is "never".
DISTANCES = 16
TERMS = (1 << BITS) + DISTANCES
RANK = 64
PER_LABEL = 2000
NEIGHBOURS = 15
#: Documents compared with the sample at a time.
BLOCK = 128


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of all terms in each text."""
    for first, words, per_row in word_hashes(texts):
        for i, own in enumerate(np.split(words, np.cumsum(per_row)[:-1])):
            ids = ngram_ids(texts[first + i].as_py() or "", SIZES, BITS)
            order = np.argsort(own, kind="stable")
            back = np.zeros(len(own), np.int64)
            again = own[order[1:]] == own[order[:-1]]
            back[order[1:][again]] = (order[1:] - order[:-1])[again]
            level = np.minimum(np.ceil(np.log2(back + 1)).astype(np.int64), DISTANCES - 1)
            yield np.concatenate([np.bincount(ids, minlength=1 << BITS),
                                  np.bincount(level, minlength=DISTANCES)]).astype(np.float32)


@dataclass(frozen=True)
class NeighbourVote:
    """Term weights, the latent space and the labelled vectors in it."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    share: float

    def latent(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of the latent space for rows of term counts; zero for empty texts."""
        return unit_rows(weighted(counts, self.rarity) @ self.axes)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among each row's nearest neighbours, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(counts), self.share)
        cosine = self.latent(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        similarity = np.maximum(np.take_along_axis(cosine, near, 1), 0) ** 4 * self.votes[near]
        total = similarity.sum(axis=1)
        return np.where(total > 0, (similarity * self.labels[near]).sum(axis=1) / np.where(total > 0, total, 1),
                        self.share)


def unit_rows(x: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(x, axis=1, keepdims=True)
    return x / np.where(norm > 0, norm, 1)


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Shares of the n-grams and of the word distances, damped and weighted by rarity."""
    split = 1 << BITS
    parts = [p / np.maximum(p.sum(axis=1, keepdims=True), 1) for p in (counts[:, :split], counts[:, split:])]
    return np.sqrt(np.concatenate(parts, axis=1)) * rarity


def fit(counts: np.ndarray, labels: np.ndarray, share: float) -> NeighbourVote:
    """Latent semantic analysis of labelled term counts, by randomized SVD."""
    if not len(labels):
        return NeighbourVote(np.ones(TERMS), np.zeros((TERMS, 1)), np.zeros((0, 1)), labels, labels, share)
    seen = (counts > 0).sum(axis=0)
    rarity = (np.log((1 + len(labels)) / (1 + seen)) + 1).astype(np.float32)
    x = weighted(counts, rarity)
    probe = np.random.default_rng(0).normal(size=(TERMS, RANK + 16)).astype(np.float32)
    for _ in range(3):
        probe, _ = np.linalg.qr(x.T @ (x @ probe))
    _, _, turned = np.linalg.svd(x @ probe, full_matrices=False)
    axes = (probe @ turned[:RANK].T).astype(np.float32)
    # A vote counts for all rows of its label that the sample stands for.
    mean = labels.mean()
    votes = np.where(labels == 1, share / max(mean, 1e-9), (1 - share) / max(1 - mean, 1e-9))
    return NeighbourVote(rarity, axes, unit_rows(x @ axes), labels, votes.astype(np.float32), share)


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", per_label: int = PER_LABEL,
          id_col: str = "doc_id", text_col: str = "text") -> NeighbourVote:
    """Learn from at most ``2 * per_label`` labelled texts that are not held out."""
    sample, share = labelled_sample(docs, labels, label_col, per_label, id_col, text_col)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [c.tobytes() for c in term_counts(batch[1])]
            yield pa.record_batch([batch[0], pa.array(rows, pa.binary())], names=["label", "counts"])

    rows = map_arrow(sample, featurize, "label int, counts binary").toArrow().sort_by(
        [("label", "ascending"), ("counts", "ascending")])
    counts = np.array([np.frombuffer(c.as_buffer(), np.float32) for c in rows["counts"]]).reshape(-1, TERMS)
    return fit(counts, rows["label"].to_numpy().astype(np.float32), share)


def score_documents(docs: DataFrame, model: NeighbourVote, threshold: float = 0.5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``score`` is the weighted share of label 1 among the nearest labelled
    texts, ``predicted`` says whether it is at least ``threshold``. Null and
    empty texts have no neighbours and get label 1's share of all labelled
    rows. A null id is not held out. Repeated rows get equal scores, other
    columns are not read, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores, block = [np.zeros(0)], []
            for counts in term_counts(batch[2]):
                block.append(counts)
                if len(block) == BLOCK:
                    scores.append(model.scores(np.stack(block)))
                    block = []
            if block:
                scores.append(model.scores(np.stack(block)))
            yield pa.record_batch([batch[0], batch[1], pa.array(np.concatenate(scores), pa.float64())],
                                  names=["doc_id", "held_out", "score"])

    doc_id = F.col(id_col).cast("long")
    scored = map_arrow(docs.select(doc_id, held_out(doc_id), F.col(text_col)), work,
                       "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
