"""Typed scans and writers.

Readers always apply the declared schema (``gatelog.schema``); nothing is
inferred, so a renamed or retyped column fails loudly instead of silently
turning into nulls. Scans stay lazy, so Catalyst prunes columns and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatelog.schema import (
    ACCOUNT_CHANGES,
    ACCOUNTS,
    DELETE_REQUESTS,
    KNOWN_SECRETS,
    LOGIN_ATTEMPTS,
    LOGIN_LOGS,
    SCHEMAS,
    SIGNUPS,
    TOKEN_REDEMPTIONS,
)

# Column added to the log store: the calendar day of attempted_at.
DAY = "day"
# Consecutive ids per partition of the tables in which earlier rows are looked up.
ID_BLOCK = 10_000_000
# Stored tables hold many digests and addresses, which Spark's default codec hardly shortens.
CODEC = "zstd"
# Spark's error conditions for a path where no file lies.
NO_FILES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Scan ``path`` in format ``fmt`` with a declared schema."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.options(**options).load(path)


def read_accounts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of an account table or snapshot (all twenty columns)."""
    return read_table(spark, path, ACCOUNTS, fmt)


def read_login_logs(spark: SparkSession, path: str, fmt: str = "parquet",
                    first_day: dt.date | None = None,
                    last_day: dt.date | None = None) -> DataFrame:
    """Typed scan of a login log, every stored row kept, replays included.

    For a range of days, a log stored by day (see :func:`write_log_store`) opens
    only the files of those days. In a flat log, whose rows come in arrival order,
    the range is a filter on ``attempted_at`` that saves little reading.
    """
    if (first_day or last_day) and read_written(spark, path, f"{DAY}=*") is not None:
        return read_log_store(spark, path, first_day, last_day)
    df = read_table(spark, path, LOGIN_LOGS, fmt).select(*LOGIN_LOGS.fieldNames())
    if first_day is not None:
        df = df.where(F.col("attempted_at") >= F.lit(first_day).cast("timestamp_ntz"))
    if last_day is not None:
        df = df.where(F.col("attempted_at")
                      < F.lit(last_day + dt.timedelta(days=1)).cast("timestamp_ntz"))
    return df


def read_log_store(spark: SparkSession, path: str, first_day: dt.date | None = None,
                   last_day: dt.date | None = None) -> DataFrame:
    """Typed scan of a log store written by :func:`write_log_store`.

    The store is partitioned by ``day``. With both ends of a range given, only
    the folders of its days are listed; with one, the others are skipped before
    any of their files is opened. Returns the six log columns.
    """
    schema = T.StructType(LOGIN_LOGS.fields + [T.StructField(DAY, T.DateType(), True)])
    if first_day and last_day:
        found = read_days(spark, path, first_day, last_day)
        return (spark.createDataFrame([], LOGIN_LOGS) if found is None
                else found.select(*[F.col(f.name).cast(f.dataType) for f in LOGIN_LOGS]))
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    if first_day is not None:
        df = df.where(F.col(DAY) >= F.lit(first_day))
    if last_day is not None:
        df = df.where(F.col(DAY) <= F.lit(last_day))
    return df.select(*LOGIN_LOGS.fieldNames())


def read_written(spark: SparkSession, path: str, part: str = "") -> DataFrame | None:
    """What lies under ``path``, or in those of its partitions that match ``part``; None if nothing does.

    ``part`` is a pattern like ``batch=b1`` or ``id_block={3,4}``. What lies in other
    partitions is neither listed nor opened, however much it is.
    """
    try:
        return spark.read.option("basePath", path).parquet(f"{path.rstrip('/')}/{part}" if part else path)
    except AnalysisException as error:
        if error.getCondition() in NO_FILES:
            return None
        raise


def read_days(spark: SparkSession, path: str, first_day: dt.date, last_day: dt.date) -> DataFrame | None:
    """Rows of a table partitioned by ``day`` from ``first_day`` to ``last_day``; None if there are none.

    Folders of other days are not listed.
    """
    days = [str(first_day + dt.timedelta(days=n)) for n in range((last_day - first_day).days + 1)]
    return read_written(spark, path, f"{DAY}={{{','.join(days)}}}") if days else None


def id_block(column: str, size: int = ID_BLOCK) -> Column:
    """Number of the block of ``size`` consecutive ids, by which lookup tables are partitioned."""
    return F.floor(F.col(column) / F.lit(size)).alias("id_block")


def read_same_blocks(rows: DataFrame, column: str, path: str, size: int = ID_BLOCK) -> DataFrame | None:
    """Stored rows in the blocks of ids that ``rows`` touches; None if there are none.

    Ids are given in arrival order, so a batch touches few blocks. Their
    numbers, one per ``size`` ids of the batch at the most, are listed first.
    """
    touched = rows.where(F.col(column).isNotNull()).select(id_block(column, size)).distinct().collect()
    if not touched:
        return None
    return read_written(rows.sparkSession, path, f"id_block={{{','.join(str(r.id_block) for r in touched)}}}")


def read_signups(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw sign-up feed; every value but ``seq`` and ``received_at`` is text."""
    return read_table(spark, path, SIGNUPS, fmt)


def read_login_attempts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, LOGIN_ATTEMPTS, fmt)


def read_account_changes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, ACCOUNT_CHANGES, fmt)


def read_known_secrets(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, KNOWN_SECRETS, fmt)


def read_token_redemptions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, TOKEN_REDEMPTIONS, fmt)


def read_delete_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, DELETE_REQUESTS, fmt)


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` so rows can be ordered as stored.

    Only valid directly on a Parquet scan; the pair is the position of the
    row in its file, which is the arrival order of an appended log.
    """
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table in arrival order.

    ``path`` is either a folder of Parquet files or a single file, whatever its
    name ends in. Files are taken oldest first.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.rstrip("/").endswith(".parquet"):
        # Spark streams a single file only if a pattern names it; the pattern fits a folder too.
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.parquet(f"{folder}/{{{name}}}")
    return reader.parquet(path)


def day_of(ts: Column | str) -> Column:
    """Calendar day of a zone-less timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def batch_key(batch: DataFrame, without: tuple[str, ...] = ()) -> str:
    """Name for a batch by its rows and their order: the same one wherever it lies.

    ``batch`` must be a direct Parquet scan. Columns in ``without`` (secrets)
    do not enter the name; the others must still tell batches apart.
    """
    cols = [F.col(c) for c in batch.columns if c not in without]
    # Nulls leave a hash as it is, so their places are hashed too.
    h = F.xxhash64(*cols, *[c.isNull() for c in cols], F.col("_row"))
    total, rows = with_file_order(batch).agg(
        F.sum(h.cast("decimal(20,0)")), F.count("*")).first()
    return f"b{rows}_{int(total) % 2**64:016x}" if rows else "b0"


def write_log_store(df: DataFrame, path: str, mode: str = "append",
                    partition_by: tuple[str, ...] = (),
                    change: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write log rows to a store partitioned by day of ``attempted_at``.

    Rows are range-partitioned and sorted on ``attempted_at`` first: each
    task then covers one stretch of time and writes one or two day folders,
    a busy day is split over several tasks by the sampled range bounds, and
    every file's row groups carry tight time bounds for later pruning.
    Columns in ``partition_by`` split each day's folder further. ``change`` is applied
    once the rows are in place: what makes them longer is then never shuffled, and
    equal rows, which have equal times, meet without another shuffle.
    """
    out = df.repartitionByRange(F.col("attempted_at"))
    out = (change(out) if change else out).sortWithinPartitions("attempted_at").withColumn(DAY, day_of("attempted_at"))
    out.write.mode(mode).option("compression", CODEC).partitionBy(DAY, *partition_by).parquet(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write an account snapshot to a new path; refuses to replace one."""
    df.select(*ACCOUNTS.fieldNames()).write.mode("errorifexists").option("compression", CODEC).parquet(path)
