"""Stream sources, event time, end-of-input markers and query runners.

Event time is the wall-clock ``attempted_at`` read as UTC (``_et``), so
watermarks never depend on the session time zone.

Append-mode windows are emitted only when the watermark passes them, so the
last windows of a finished input would wait forever. A job told that its
input is complete writes one marker row, far in the future, into its own
marker folder, which every windowed query also streams; the marker moves
the watermark past every open window and is then filtered out. The filter
refers to the event-time column, which keeps it above the watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatelog.functions.columns import EPOCH, micros
from gatelog.schema import LOGIN_LOGS
from gatelog.sources.tables import CODEC, stream_table

# Event time of the end-of-input marker in microseconds: after the year 9999,
# the last one that a row can be dated.
END_OF_INPUT_US = 320_000_000_000_000_000


def event_time(ts: str = "attempted_at") -> Column:
    """A zone-less timestamp as a UTC event-time timestamp."""
    return F.timestamp_micros(micros(ts))


def wall_clock(ts: Column) -> Column:
    """Back from event time to the zone-less wall-clock timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(EPOCH).cast("timestamp_ntz"))


def marker_path(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/end_of_input"


def log_stream(spark: SparkSession, source: str, checkpoint: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The login log as a stream, in file order, with ``_et``, ``_file`` and ``_row``.

    With ``checkpoint`` the job's end-of-input marker folder is streamed too.
    """
    cols = LOGIN_LOGS.fieldNames()
    logs = stream_table(spark, source, "login_logs", max_files_per_trigger).select(
        *cols, F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))
    if checkpoint is not None:
        marks = spark.readStream.schema(LOGIN_LOGS).parquet(marker_path(checkpoint)).select(
            *cols, F.lit(None).cast("string").alias("_file"), F.lit(None).cast("long").alias("_row"))
        logs = logs.unionByName(marks)
    return logs.withColumn("_et", event_time())


def without_marker(df: DataFrame) -> DataFrame:
    """Drop the end-of-input marker: the row from no log file, whatever dates real rows have.

    The condition also names the event time, which keeps it above the watermark.
    """
    return df.where(F.col("_file").isNotNull()
                    | (F.col("_et") != F.timestamp_micros(F.lit(END_OF_INPUT_US))))


def above_watermark(condition: Column) -> Column:
    """The condition, tested only once a row's event time has moved the watermark.

    Spark would otherwise leave out rows before they are seen.
    """
    return F.when(condition, F.col("_et")).isNotNull()


def prepare_marker_folder(spark: SparkSession, checkpoint: str) -> None:
    """Create the (empty) marker folder so the marker stream has a source."""
    spark.createDataFrame([], LOGIN_LOGS).write.mode("append").parquet(marker_path(checkpoint))


def mark_end_of_input(spark: SparkSession, checkpoint: str) -> None:
    """Write the marker row that closes every open window of the job."""
    end = wall_clock(F.timestamp_micros(F.lit(END_OF_INPUT_US)))
    row = spark.range(1).select(*[
        (end if f.name == "attempted_at" else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in LOGIN_LOGS])
    row.write.mode("append").parquet(marker_path(checkpoint))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_writer(path: str, partition_by: tuple[str, ...] = ()):
    """Parquet writer that replaces only the partitions of the rows it writes.

    Every micro-batch writes under its own ``batch_id`` partition, so a
    replayed batch overwrites exactly what its earlier attempt wrote. Rows
    of a day-partitioned output are first range-clustered on
    ``attempted_at``, so each task writes one stretch of time to few day
    folders. Rows of a lookup table come in ranges of ids, or gathered by block.
    """
    def write(df: DataFrame) -> None:
        if "day" in partition_by:
            df = (df.repartitionByRange(F.col("attempted_at"))
                  .sortWithinPartitions("attempted_at"))
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", CODEC).partitionBy(*partition_by, "batch_id").parquet(path))

    return write
