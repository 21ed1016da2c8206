"""Packing tokenized documents into sequences of fixed capacity.

Every document becomes token ids and an end mark; one that is longer than a
sequence is cut. Pieces are dealt by hash into groups of bounded size, and
each group is packed on its own by vector best fit: a sequence has capacities
for tokens, for documents and for attention cost (the sum of squared piece
lengths), and a piece, taken in order of falling length, goes to the open
sequence that fits it under all three and would be left with the smallest
weighted residual. Only a group's last sequences stay partly filled, so the
waste does not depend on how the table is stored.

Documents that come in an order, such as that of a mix of sources, are packed
in groups of neighbours instead, and sequences follow that order.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelog.llm.linking import ranked
from gatelog.llm.workers import map_arrow

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that are one token of the vocabulary, not split.
SPECIAL = {"<|endoftext|>": 50256}
END_ID = 2
#: Pieces packed together in one task.
GROUP = 16384

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long")
_encoders: dict[str, object] = {}


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how the three residuals weigh."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.01, 0.1)


def encoder(path: str):
    """The byte-pair encoder of a rank file, made once per worker."""
    if path not in _encoders:
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
        _encoders[path] = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT,
                                            mergeable_ranks=ranks, special_tokens=SPECIAL)
    return _encoders[path]


def piece_bounds(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first."""
    first = n % capacity or capacity
    return [(0, first), *((s, capacity) for s in range(first, n, capacity))]


def tokenized_pieces(docs: DataFrame, ranks_path: str, capacity: int, id_col: str = "doc_id",
                     text_col: str = "text", end_id: int = END_ID, carry: Sequence[str] = ()) -> DataFrame:
    """One row per piece of each document, with a checksum of its token ids and the columns in ``carry``.

    The rank file is sent to the executors, so its path need only exist where
    the job is started.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(SparkFiles.get(name))
        for batch in batches:
            rows, source = [], []
            for row, (doc_id, text) in enumerate(zip(batch[0].to_pylist(), batch[1])):
                ids = tokens.encode(text.as_py() or "", allowed_special="all")
                ids.append(end_id)
                ids = np.array(ids, "<u4")
                rows += [(doc_id, i, start, length, zlib.crc32(ids[start:start + length].tobytes()))
                         for i, (start, length) in enumerate(piece_bounds(len(ids), capacity))]
                source += [row] * (len(rows) - len(source))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch(
                [*[pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                 *[column.take(pa.array(source, pa.int64())) for column in batch.columns[2:]]],
                names=["doc_id", "piece", "start", "length", "ids_crc32", *carry])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col), *carry)
    kept = "".join(f", {f.name} {f.dataType.simpleString()}" for f in rows.schema[2:])
    return map_arrow(rows, cut, PIECES + kept)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; ``lengths`` must fall and fit a bin."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], np.float64)
    weights = np.array(capacity.weights)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    # Residual shares of the open bins; a closed bin's place is taken by the last one.
    left, number = np.empty((len(lengths) + 1, 3)), np.empty(len(lengths) + 1, np.int64)
    n_open = made = 0
    shortest = lengths[-1] if len(lengths) else 0
    for i, length in enumerate(lengths):
        need = np.array([length, 1, float(length) ** 2])
        rest = left[:n_open] - need
        norm = ((rest / limits) ** 2) @ weights
        norm[(rest < 0).any(axis=1)] = np.inf
        at = int(norm.argmin()) if n_open else -1
        if at < 0 or norm[at] == np.inf:
            at, number[n_open], left[n_open] = n_open, made, limits
            n_open, made = n_open + 1, made + 1
        bins[i], offsets[i] = number[at], capacity.tokens - left[at, 0]
        left[at] -= need
        if left[at, 0] < shortest or left[at, 1] < 1 or left[at, 2] < float(shortest) ** 2:
            n_open -= 1
            left[at], number[at] = left[n_open], number[n_open]
    return bins, offsets


def pack_documents(docs: DataFrame, ranks_path: str, capacity: Capacity = Capacity(),
                   id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID,
                   order: Sequence[str] = ()) -> DataFrame:
    """Place every document of ``docs`` in a sequence.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset`` in
    the sequence. The pieces of a sequence follow each other without gaps
    from 0. With ``order``, columns that say in which order the documents come,
    pieces packed together are neighbours and ``sequence_id`` ascends from
    group to group.

    A null or empty text is its end mark alone. Repeated rows are packed as
    often as they occur, a null id stays null, other columns are not read,
    and an empty table gives no rows.
    """
    if capacity.documents < 1 or capacity.attention < capacity.tokens ** 2:
        raise ValueError("a full piece must fit a sequence")
    pieces = tokenized_pieces(docs, ranks_path, capacity.tokens, id_col, text_col, end_id, order).checkpoint()
    groups = -(-pieces.count() // GROUP) or 1

    def pack(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["length", "doc_id", "piece", "ids_crc32"],
                              ascending=[False, True, True, True])
        bins, pdf["offset"] = best_fit(pdf["length"].to_numpy(), capacity)
        pdf["sequence_id"] = key[0] * GROUP + bins if order else bins * groups + key[0]
        return pdf[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    if order:
        placed = ranked(pieces, [], [*order, "piece"]).withColumn("_group", F.floor(F.col("rank") / GROUP))
    else:
        group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "_n"), F.lit(groups))
        placed = pieces.withColumn("_n", F.monotonically_increasing_id()).withColumn("_group", group)
    return (placed.select(*[c.split()[0] for c in PIECES.split(", ")], "_group")
            .groupBy("_group").applyInPandas(pack, PIECES + ", sequence_id long, offset long"))
