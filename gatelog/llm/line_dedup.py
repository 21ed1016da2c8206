"""Lines that many documents repeat, dropped everywhere but in one of them.

To find them, only hashes of lines are shuffled. They are range-partitioned
and sorted by line, then by document (largest first) and position, so a
frequent line spreads over several partitions, and one pass over the sorted
rows sees a line's first document before all others. What crosses partition
borders is summed up in at most two rows per partition. The answer is a
compressed keep bitmap per document. Only texts that may lose lines, by a Bloom
filter over the bitmaps' documents, are shuffled to meet theirs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelog.llm.linking import cell_bitmaps, filter_cells, with_cell_test
from gatelog.llm.workers import map_arrow

WHITE = " \t\n\x0b\x0c\r"
#: Stands for a null document id; smaller than all others.
NO_ID = -(1 << 63)
_RUNS = "h1 long, h2 long, doc long, version long, position int"


def _document(id_col: str, text_col: str) -> list[Column]:
    """Columns that tell rows apart: id and, for rows that share one, a hash of the text."""
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
            F.xxhash64(text_col).alias("version")]


def line_hashes(docs: DataFrame, min_chars: int, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """128-bit key, document and position of every line whose key has ``min_chars`` code points.

    The key is the line without white space at its ends, A-Z as a-z.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows, positions = [], [], []
            for row, text in enumerate(batch[2]):
                for position, line in enumerate((text.as_py() or "").split("\n")):
                    if len(line) >= min_chars and len(line := line.strip(WHITE)) >= min_chars:
                        keys.append(xxhash.xxh3_128_digest(line.encode("utf-8", "replace").lower()))
                        rows.append(row)
                        positions.append(position)
            key = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            rows = pa.array(rows, pa.int64())
            yield pa.record_batch([pa.array(key[:, 0]), pa.array(key[:, 1]), batch[0].take(rows),
                                   batch[1].take(rows), pa.array(positions, pa.int32())],
                                  names=["h1", "h2", "doc", "version", "position"])

    return map_arrow(docs.select(*_document(id_col, text_col), F.col(text_col)), split, _RUNS)


def _runs(h1: np.ndarray, h2: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each line's run, and its number of documents."""
    new_line = np.ones(len(h1), bool)
    new_line[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
    new_doc = new_line.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    starts = np.flatnonzero(new_line)
    return starts, np.add.reduceat(new_doc, starts, dtype=np.int64) if len(starts) else starts


def _border_lines(ordered: DataFrame) -> dict[tuple[int, int], tuple[int, int]]:
    """(number of documents, largest document) of the lines at partition borders."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per line run that may cross a border: the first and the last one.
        first = last = None
        for batch in batches:
            if not len(batch):
                continue
            h1, h2, doc = (batch[i].to_numpy() for i in range(3))
            starts, counts = _runs(h1, h2, doc)
            ends = np.append(starts[1:], len(h1)) - 1
            for i in sorted({0, len(starts) - 1}):
                s, e = starts[i], ends[i]
                run = [int(h1[s]), int(h2[s]), int(counts[i]), int(doc[s]), int(doc[e])]
                if last and last[:2] == run[:2]:
                    last[2] += run[2] - (last[4] == run[3])
                    last[4] = run[4]
                else:
                    last = run
                    first = first or run
        if first:
            part = TaskContext.get().partitionId()
            found = [first] if last is first else [first, last]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*[(part, *r) for r in found])],
                                  names=["part", "h1", "h2", "n", "top", "low"])

    seen: dict[tuple[int, int], list[int]] = {}
    rows = map_arrow(ordered, edges, "part long, h1 long, h2 long, n long, top long, low long").collect()
    for r in sorted(rows, key=lambda r: (r.part, r.h1, r.h2)):
        if (r.h1, r.h2) in seen:
            run = seen[r.h1, r.h2]
            run[0] += r.n - (run[2] == r.top)
            run[2] = r.low
        else:
            seen[r.h1, r.h2] = [r.n, r.top, r.low]
    return {k: (n, top) for k, (n, top, _) in seen.items()}


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc``, ``version`` and ``position`` of every line that its document loses."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["h1", "h2", F.col("doc").desc()]
    ordered = (line_hashes(docs, min_chars, id_col, text_col).repartitionByRange(parts, *key, "version", "position")
               .sortWithinPartitions(*key, "version", "position").checkpoint())
    border = _border_lines(ordered)

    def dropped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # rows of the line that the last batch ended in

        def judge(rows: pa.Table) -> pa.RecordBatch:
            h1, h2, doc = (rows[i].to_numpy() for i in range(3))
            starts, counts = _runs(h1, h2, doc)
            tops = doc[starts]
            for i in {0, len(starts) - 1} if len(starts) else ():
                at = int(h1[starts[i]]), int(h2[starts[i]])
                counts[i], tops[i] = border.get(at, (counts[i], tops[i]))
            lengths = np.diff(np.append(starts, len(h1)))
            gone = (np.repeat(counts, lengths) >= min_docs) & (doc != np.repeat(tops, lengths))
            return rows.select(["doc", "version", "position"]).filter(pa.array(gone))

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]).combine_chunks() if rest is not None else rows
            if not len(rows):
                continue
            starts, _ = _runs(*(rows[i].to_numpy() for i in range(3)))
            rest = rows.slice(int(starts[-1]))
            yield from judge(rows.slice(0, int(starts[-1]))).to_batches()
        if rest is not None:
            yield from judge(rest).to_batches()

    return map_arrow(ordered, dropped, "doc long, version long, position int")


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """A bitmap for every document that loses lines: ``doc``, ``version``, ``keep``.

    ``keep`` has one bit per line, set if the line stays, compressed; lines
    behind its end stay.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for positions in batch[2]:
                at = np.asarray(positions.values)
                keep = np.ones((int(at.max()) // 8 + 1) * 8, bool)
                keep[at] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
            yield pa.record_batch([batch[0], batch[1], pa.array(maps, pa.binary())],
                                  names=["doc", "version", "keep"])

    lost = (repeated_lines(docs, min_chars, min_docs, id_col, text_col)
            .groupBy("doc", "version").agg(F.collect_list("position").alias("positions")))
    return map_arrow(lost, pack, "doc long, version long, keep binary")


def kept_lines(text: str | None, keep: bytes | None) -> tuple[list[str], int]:
    """The lines of ``text`` that its bitmap keeps, and how many there were."""
    lines = (text or "").split("\n")
    if keep is None:
        return lines, len(lines)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    return [x for i, x in enumerate(lines) if i >= len(bits) or bits[i]], len(lines)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop lines that many documents repeat, except in the largest id that has them.

    A line of at least ``min_chars`` code points (white space at its ends
    aside, A-Z as a-z) that occurs in ``min_docs`` documents or more stays
    only in the document with the largest id. Returns the rows of ``docs``
    with all their columns, the text changed, and ``n_lines`` (before) and
    ``n_dropped`` in front of them.

    A null text stays null and counts as one empty line. Documents without an
    id count as one that is smaller than all others, rows that share an id as
    one document. An empty table gives no rows. Columns of ``docs`` named
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    maps = keep_bitmaps(docs, min_chars, min_docs, id_col, text_col).checkpoint()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    # Documents that surely lose nothing pass straight through; the others meet their bitmaps.
    cells = filter_cells(maps.count())
    cell = F.pmod(F.xxhash64("doc", "version"), F.lit(cells))
    marked = with_cell_test(docs.select(*_document(id_col, text_col), row), cell,
                            cell_bitmaps(maps.select(cell.alias("cell")).distinct()), "_loses")
    joined = (marked.where("_loses").join(maps, ["doc", "version"], "left").select("row", "keep")
              .unionByName(marked.where("not _loses").select("row", F.lit(None).cast("binary").alias("keep"))))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rewrite(text, keep):
        out = []
        for t, k in zip(text, keep):
            lines, n = kept_lines(t, k)
            out.append((t if k is None else "\n".join(lines), n, n - len(lines)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    done = joined.withColumn("new", rewrite(F.col("row")[text_col], F.col("keep")))
    return done.select("new.n_lines", "new.n_dropped", *[
        (F.col("new.text") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
