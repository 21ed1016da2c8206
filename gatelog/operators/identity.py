"""Consecutive identity numbers at scale.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id``
leaves gaps. Instead rows are range-partitioned on the ordering key and
sorted inside each partition; every row's position inside its partition
comes from ``monotonically_increasing_id`` (consecutive within a partition),
the frame is checkpointed so positions and range bounds can never be
recomputed differently, and each partition's offset is the row count of
the partitions before it. The offsets table has one row per partition, a
proven bound, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33


def number_rows(df: DataFrame, order: str, start: Column | int, out: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = ``start`` + rank of ``order`` (1 for the smallest).

    ``order`` must be unique and non-null. The result does not depend on
    how the input is split or stored. The frame is checkpointed to the
    session's checkpoint folder.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    start_col = F.lit(start) if isinstance(start, int) else start
    ranged = (df.repartitionByRange(n, F.col(order)).sortWithinPartitions(order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    staged = ranged.select("*", F.shiftright("_mid", _POS_BITS).alias("_pid"),
                           (F.col("_mid") - F.shiftleft(F.shiftright("_mid", _POS_BITS),
                                                        _POS_BITS) + 1).alias("_pos"))
    counts = staged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (staged.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (start_col + F.col("_off") + F.col("_pos")).cast("long"))
            .drop("_mid", "_pid", "_pos", "_off"))


def last_id(df: DataFrame, column: str) -> Column:
    """Largest stored id as a scalar subquery, 0 for an empty table."""
    return F.coalesce(df.agg(F.max(column)).scalar(), F.lit(0)).cast("long")
