"""Streaming jobs over the login log and the raw attempt feed.

Every job takes its source, an output folder and a checkpoint folder. Jobs
with a ``run_`` name process everything available (``availableNow``) and
return once done; ``end_of_input=True`` also flushes windows still open
because the input is complete. Restarting a job on the same checkpoint
resumes where it stopped: sinks are Spark's exactly-once file sink, or
``foreachBatch`` writers that replace only their own batch's partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatelog.functions.columns import address_key, ntz
from gatelog.operators import loading as ld
from gatelog.operators.logins import failed, failure_bursts, succeeded
from gatelog.schema import LOGIN_LOGS
from gatelog.sources import tables as src
from gatelog.streaming.common import (
    above_watermark,
    batch_writer,
    log_stream,
    mark_end_of_input,
    prepare_marker_folder,
    run_to_end,
    wall_clock,
    without_marker,
)

LOG_COLUMNS = LOGIN_LOGS.fieldNames()
# Partition under which results are written once the whole input has arrived.
FINAL_BATCH = -1


def _trigger(writer):
    """Process everything available now, in as many micro-batches as the source allows."""
    return writer.trigger(availableNow=True)


def _windowed(spark: SparkSession, source: str, checkpoint: str,
              build: Callable[[DataFrame], DataFrame], sink: Callable, end_of_input: bool,
              max_files_per_trigger: int | None, delay: str) -> None:
    """Run a watermarked query into ``sink``, flushing at end of input."""
    prepare_marker_folder(spark, checkpoint)

    def once() -> None:
        s = log_stream(spark, source, checkpoint, max_files_per_trigger)
        s = without_marker(s.withWatermark("_et", delay))
        run_to_end(_trigger(sink(build(s).writeStream.outputMode("append").option(
            "checkpointLocation", f"{checkpoint}/query"))).start())

    if end_of_input and max_files_per_trigger is None:
        # Everything left and the marker arrive in one micro-batch, which is
        # judged under the old watermark; the next, empty batch closes all.
        mark_end_of_input(spark, checkpoint)
        once()
    else:
        once()
        if end_of_input:
            mark_end_of_input(spark, checkpoint)
            once()


def _window_files(spark: SparkSession, source: str, output: str, checkpoint: str,
                  build: Callable[[DataFrame], DataFrame], *how) -> DataFrame:
    """Write closed windows of distinct log rows to Parquet files and return all written so far."""
    _windowed(spark, source, checkpoint, lambda s: build(s.dropDuplicatesWithinWatermark(["log_id"])),
              lambda w: w.format("parquet").option("path", output), *how)
    return spark.read.parquet(output)


def run_login_trend(spark: SparkSession, source: str, output: str, checkpoint: str,
                    delay: str = "7 days", end_of_input: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily attempts and failures, each day written once when the watermark closes it."""
    def build(s: DataFrame) -> DataFrame:
        agg = s.groupBy(F.window("_et", "1 day")).agg(
            F.count("*").alias("attempts"), F.count_if(failed()).alias("failures"))
        return agg.select(wall_clock(F.col("window.start")).alias("window_start"),
                          wall_clock(F.col("window.end")).alias("window_end"),
                          "attempts", "failures")

    return _window_files(spark, source, output, checkpoint, build, end_of_input,
                         max_files_per_trigger, delay)


def run_ip_failure_alerts(spark: SparkSession, source: str, output: str, checkpoint: str,
                          threshold: int = 20, window: str = "10 minutes",
                          delay: str = "7 days", end_of_input: bool = False,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Address keys with ``threshold`` failures in a tumbling window, once per window."""
    def build(s: DataFrame) -> DataFrame:
        agg = (s.where(failed())
               .groupBy(address_key("ip_address").alias("ip_address"), F.window("_et", window))
               .agg(F.count("*").alias("failures")))
        return agg.where(F.col("failures") >= threshold).select(
            "ip_address", wall_clock(F.col("window.start")).alias("window_start"), "failures")

    return _window_files(spark, source, output, checkpoint, build, end_of_input,
                         max_files_per_trigger, delay)


def run_login_sessions(spark: SparkSession, source: str, output: str, checkpoint: str,
                       gap: str = "30 minutes", delay: str = "7 days",
                       end_of_input: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions per user, each written once the watermark passes its end plus the gap.

    Rows exactly ``gap`` apart stay in one session.
    """
    def build(s: DataFrame) -> DataFrame:
        return (s.where(F.col("user_id").isNotNull())
                .groupBy("user_id", F.session_window("_et", gap))
                .agg(F.min("attempted_at").alias("session_start"),
                     F.max("attempted_at").alias("session_end"),
                     F.count("*").alias("attempts"), F.count_if(succeeded()).alias("successes"),
                     F.count_if(failed()).alias("failures"))
                .drop("session_window"))

    # Merge a user's rows into sessions before the shuffle, so that a hot user
    # sends sessions, not rows, to one task.
    merge = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "true")
    try:
        return _window_files(spark, source, output, checkpoint, build, end_of_input,
                             max_files_per_trigger, delay)
    finally:
        spark.conf.set(merge, before)


BURSTS = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("attempted_at", T.TimestampNTZType()),
    T.StructField("window_failures", T.LongType())])


def _earlier_in_blocks(batch: DataFrame, batch_id: int, path: str, column: str,
                       size: int) -> DataFrame | None:
    """Rows that earlier batches wrote to ``path``, in the id blocks that this batch touches."""
    found = src.read_same_blocks(batch, column, path, size)
    return None if found is None else found.where(F.col("batch_id") < batch_id)


def run_failure_bursts(spark: SparkSession, source: str, output: str, checkpoint: str,
                       threshold: int = 5, within_minutes: int = 15, delay: str = "7 days",
                       end_of_input: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each failure completing ``threshold`` failures of its user within the window.

    Failures wait in the stream's state until the watermark has passed their
    stretch of time (an hour, or ``within_minutes`` if that is longer) and are
    then judged together by the batch operator. A stretch also
    holds the ``within_minutes`` before it, so it can be judged on its own.
    Spark drops it from the state as it hands it over. The state has one entry per
    failure and spreads by log_id, also for a user who is under attack.
    """
    stretch = max(60, within_minutes)

    def build(s: DataFrame) -> DataFrame:
        window = F.window("_et", f"{stretch + within_minutes} minutes", f"{stretch} minutes",
                          f"{-within_minutes % stretch} minutes")
        # Replays share a log_id and fall into one group.
        return (s.where(above_watermark(failed() & F.col("user_id").isNotNull())).groupBy("log_id", window)
                .agg(F.first(F.struct("user_id", "attempted_at", "is_success")).alias("_f")))

    def judge(closed: DataFrame, batch_id: int) -> None:
        # Judging reads the rows several times.
        closed = closed.select("log_id", "_f.*", wall_clock(F.col("window.end")).alias("_end")).checkpoint(eager=True)
        first_end = closed.agg(F.min("_end")).first()[0]
        if first_end is not None:
            # What lies before the first stretch is only there to be counted.
            start = ntz(first_end - dt.timedelta(minutes=stretch))
            found = failure_bursts(closed.drop("_end"), threshold, within_minutes)
            batch_writer(output)(found.where(F.col("attempted_at") >= start)
                                 .withColumn("batch_id", F.lit(batch_id)))

    _windowed(spark, source, checkpoint, build, lambda w: w.foreachBatch(judge), end_of_input,
              max_files_per_trigger, delay)
    found = src.read_written(spark, output)
    return spark.createDataFrame([], BURSTS) if found is None else found.select(*BURSTS.fieldNames())


def _new_first_copies(batch: DataFrame, batch_id: int, seen: str, block_size: int) -> DataFrame:
    """Rows of a micro-batch whose log_id no earlier batch wrote to ``seen``.

    Within the batch the first copy in file order wins. Adds ``id_block`` and
    ``batch_id``, by which ``seen`` is partitioned. Each task has one range of
    log_ids, so it writes to few blocks without another shuffle.
    """
    earlier = _earlier_in_blocks(batch, batch_id, seen, "log_id", block_size)
    if earlier is not None:
        batch = batch.join(earlier.select("log_id"), "log_id", "left_anti")
    copies = Window.partitionBy("log_id").orderBy("_file", "_row")
    return (batch.repartitionByRange("log_id").withColumn("_copy", F.rank().over(copies))
            .where(F.col("_copy") == 1).drop("_copy", "_file", "_row", "_et")
            .withColumns({"id_block": src.id_block("log_id", block_size), "batch_id": F.lit(batch_id)}))


SUMMARY = ("user_id long, attempts long, successes long, failures long, last_success_at timestamp_ntz, "
           "last_failure_at timestamp_ntz, last_seen_log_id long")


def run_user_login_summary(spark: SparkSession, source: str, output: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           block_size: int = src.ID_BLOCK) -> DataFrame:
    """Running per-user summary; every micro-batch publishes the new totals of the users it saw.

    One stream passes each log_id through once, however far apart its copies
    arrive, by looking it up in ``rows``. A second one reads ``rows`` as they are
    written and keeps one total per user in its state; no row is ever late.
    ``summary`` holds what it publishes, and :func:`current_user_login_summary`
    picks the latest totals.
    """
    out = output.rstrip("/")
    needed = ["log_id", "user_id", "attempted_at", "is_success"]
    write = batch_writer(f"{out}/rows", ("id_block",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(_new_first_copies(batch, batch_id, f"{out}/rows", block_size)
              .select(*needed, "id_block", "batch_id"))

    def publish(changed: DataFrame, batch_id: int) -> None:
        batch_writer(f"{out}/summary")(changed.withColumn("batch_id", F.lit(batch_id)))

    run_to_end(_trigger(log_stream(spark, source, None, max_files_per_trigger).writeStream.option(
        "checkpointLocation", f"{checkpoint}/rows").foreachBatch(handle)).start())
    if src.read_written(spark, f"{out}/rows") is not None:
        fresh = spark.readStream.schema(T.StructType([LOGIN_LOGS[c] for c in needed])).parquet(f"{out}/rows")
        totals = fresh.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
            F.count("*").alias("attempts"), F.count_if(succeeded()).alias("successes"),
            F.count_if(failed()).alias("failures"),
            F.max(F.when(succeeded(), F.col("attempted_at"))).alias("last_success_at"),
            F.max(F.when(failed(), F.col("attempted_at"))).alias("last_failure_at"),
            F.max("log_id").alias("last_seen_log_id"))
        run_to_end(_trigger(totals.writeStream.outputMode("update").option(
            "checkpointLocation", f"{checkpoint}/summary").foreachBatch(publish)).start())
    return current_user_login_summary(spark, output)


def current_user_login_summary(spark: SparkSession, output: str) -> DataFrame:
    """The last totals published for every user."""
    found = src.read_written(spark, f"{output.rstrip('/')}/summary")
    if found is None:
        return spark.createDataFrame([], SUMMARY)
    totals = F.struct(*[c for c in found.columns if c not in ("user_id", "batch_id")])
    return found.groupBy("user_id").agg(F.max_by(totals, "batch_id").alias("_last")).select("user_id", "_last.*")


def run_dedupe_login_logs(spark: SparkSession, source: str, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          block_size: int = src.ID_BLOCK) -> DataFrame:
    """Pass each log_id through once, the first copy in file order.

    Replays are found in earlier output, which is partitioned by blocks of
    log_ids, so no state grows with the stream; each batch writes under its
    own ``batch_id``.
    """
    store = f"{output.rstrip('/')}/store"
    write = batch_writer(store, ("id_block",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(_new_first_copies(batch, batch_id, store, block_size))

    s = log_stream(spark, source, None, max_files_per_trigger)
    q = _trigger(s.writeStream.option("checkpointLocation", f"{checkpoint}/query")
                 .foreachBatch(handle)).start()
    run_to_end(q)
    return spark.read.schema(LOGIN_LOGS).parquet(store).select(*LOG_COLUMNS)


ENRICHED = ("log_id long, user_id long, attempted_at timestamp_ntz, is_success boolean, ip_address string, "
            "logged_email string, account_email string, role string, country string")


def run_enrich_login_logs(spark: SparkSession, source: str, accounts_path: str, output: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          block_size: int = src.ID_BLOCK) -> DataFrame:
    """Log rows joined as they arrive to the static account table, each once.

    Replays are dropped as in :func:`run_dedupe_login_logs`, against this
    job's own output, so no state grows with the stream. The account side
    is read once per micro-batch; adaptive execution broadcasts it only
    when its measured size allows.
    """
    store = f"{output.rstrip('/')}/store"
    write = batch_writer(store, ("id_block",))
    accounts = src.read_accounts(spark, accounts_path).select(
        "user_id", F.col("email").alias("account_email"), "role", "country")
    cols = ["log_id", "user_id", "attempted_at", "is_success", "ip_address", "logged_email",
            "account_email", "role", "country"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Joined first: the shuffle by log_id then also puts the rows in place for writing.
        joined = batch.withColumnRenamed("email", "logged_email").join(accounts, "user_id", "left")
        write(_new_first_copies(joined, batch_id, store, block_size).select(*cols, "id_block", "batch_id"))

    s = log_stream(spark, source, None, max_files_per_trigger)
    q = _trigger(s.writeStream.option("checkpointLocation", f"{checkpoint}/query")
                 .foreachBatch(handle)).start()
    run_to_end(q)
    return spark.read.schema(ENRICHED).parquet(store).select(*cols)


def run_load_login_logs(spark: SparkSession, source: str, accounts_path: str, output: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        block_size: int = src.ID_BLOCK) -> DataFrame:
    """The declared-rule log load, one micro-batch at a time.

    Each batch is judged against the accounts and every row stored or
    quarantined by earlier batches; accepted rows go to ``store`` by day,
    rejected ones to ``quarantine``, verdicts to ``verdicts``, all under the
    batch's own ``batch_id`` partition so a replay rewrites the same rows.

    Earlier rows are looked up in the job's ``keys`` table, partitioned by
    blocks of consecutive log_ids. Ids are given in arrival order, so a
    batch touches few blocks and only those are read. A batch is judged once,
    into ``keys``; the other tables are written from there.
    """
    out = output.rstrip("/")
    paths = {k: f"{out}/{k}" for k in ("store", "quarantine", "verdicts", "keys")}
    accounts = src.read_accounts(spark, accounts_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = _earlier_in_blocks(batch, batch_id, paths["keys"], "log_id", block_size)
        fresh = (ld.judge_log_batch(batch, accounts, stored, ordered=True)
                 .select("*", src.id_block("log_id", block_size), F.lit(batch_id).alias("batch_id")))
        batch_writer(paths["keys"], ("id_block",))(fresh)
        judged = src.read_written(spark, paths["keys"], f"id_block=*/batch_id={batch_id}")
        if judged is None:  # no rows, or all were copies of earlier ones
            judged = fresh.limit(0)
        judged = judged.drop("id_block")
        batch_writer(paths["store"], ("day",))(
            judged.where(F.col("outcome") == "accepted")
            .select(*LOG_COLUMNS, src.day_of("attempted_at").alias("day"), "batch_id"))
        batch_writer(paths["quarantine"])(judged.where(F.col("outcome") == "rejected"))
        batch_writer(paths["verdicts"])(
            judged.where("first").select("log_id", "outcome", "rules", "batch_id"))

    s = log_stream(spark, source, None, max_files_per_trigger)
    q = _trigger(s.writeStream.option("checkpointLocation", f"{checkpoint}/query")
                 .foreachBatch(handle)).start()
    run_to_end(q)
    return spark.read.schema("log_id long, outcome string, rules array<string>").parquet(
        paths["verdicts"]).select("log_id", "outcome", "rules")


JUDGED = ("seq long, outcome string, user_id long, ip_address string, email string, "
          "attempted_at timestamp_ntz, is_success boolean")


def run_record_login_attempts(spark: SparkSession, source: str, accounts_path: str,
                              output: str, checkpoint: str, end_of_input: bool = False,
                              max_files_per_trigger: int | None = None,
                              block_size: int = src.ID_BLOCK) -> DataFrame:
    """Raw attempts judged as they arrive and numbered once all are there.

    Each micro-batch writes its verdicts to ``judged``, by blocks of
    consecutive seqs, and skips the seqs that an earlier batch judged. A
    log_id is the rank of its seq among all logged rows, and seqs may arrive
    in any order: ``end_of_input=True`` therefore numbers the logged rows and
    writes them to ``store``, by day. Until then ``log_id`` is null.
    """
    out = output.rstrip("/")
    paths = {k: f"{out}/{k}" for k in ("store", "set_aside", "judged")}
    accounts = src.read_accounts(spark, accounts_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = _earlier_in_blocks(batch, batch_id, paths["judged"], "seq", block_size)
        if seen is not None:
            batch = batch.join(seen.select("seq"), "seq", "left_anti")
        judged = ld.judge_attempts(batch, accounts).withColumn("batch_id", F.lit(batch_id))
        batch_writer(paths["judged"], ("id_block",))(
            judged.select("*", src.id_block("seq", block_size)).hint("rebalance", "id_block"))
        batch_writer(paths["set_aside"])(
            judged.where(F.col("outcome") != "logged")
            .select("seq", "outcome", "ip_address", "email", "attempted_at", "batch_id"))

    s = src.stream_table(spark, source, "login_attempts", max_files_per_trigger)
    q = _trigger(s.writeStream.option("checkpointLocation", f"{checkpoint}/query")
                 .foreachBatch(handle)).start()
    run_to_end(q)
    # The schema is given because a feed without attempts leaves no file to take it from.
    judged = spark.read.schema(JUDGED).parquet(paths["judged"]).drop("id_block", "batch_id")
    if not end_of_input:
        return judged.select(*ld.ATTEMPT_VERDICT[:2], F.lit(None).cast("long").alias("log_id"),
                             *ld.ATTEMPT_VERDICT[3:])
    numbered = ld.number_attempts(judged)
    batch_writer(paths["store"], ("day",))(
        numbered.where(F.col("outcome") == "logged")
        .select(*LOG_COLUMNS, src.day_of("attempted_at").alias("day"),
                F.lit(FINAL_BATCH).alias("batch_id")))
    return numbered
