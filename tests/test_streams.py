"""Streaming jobs equal their batch forms across micro-batch cuts and restarts.

The log is cut, in file order, into several files (a copy made for the
test); one file is streamed per micro-batch, and the stream is stopped and
restarted from its checkpoint half way through.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from gatelog.plans import jobs, reports
from gatelog.schema import LOGIN_LOGS
from gatelog.sources import tables as src
from gatelog.streaming import jobs as sj
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, spark_rows

PIECES = 4


def _cut(spark, table_file: str, folder: str, pieces: int = PIECES) -> list[str]:
    """Write the table as ``pieces`` ordered Parquet files; return their paths."""
    df = spark.read.parquet(table_file)
    cols = df.columns
    n = df.count()
    ordered = df.select("*", F.col("_metadata.row_index").alias("_r"))
    paths = []
    staging = folder + "_staging"
    for i in range(pieces):
        part = ordered.where((F.col("_r") * pieces / n >= i) & (F.col("_r") * pieces / n < i + 1))
        out = f"{staging}/{i}"
        part.orderBy("_r").select(*cols).coalesce(1).write.parquet(out)
        name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        paths.append((f"{out}/{name}", f"{folder}/part-{i:04d}.parquet"))
    return paths


def _release(paths, start: int, stop: int) -> None:
    for i in range(start, stop):
        src_file, dst = paths[i]
        os.makedirs(os.path.dirname(dst), exist_ok=True)
        shutil.copyfile(src_file, dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


def _stream_twice(spark, scratch, table: str, run, folder: str = "sf0.01") -> object:
    """Stream the first half, restart, stream the rest; return the last result."""
    inbox = f"{scratch}/inbox"
    paths = _cut(spark, src.table_path(data_dir(folder), table), inbox)
    _release(paths, 0, PIECES // 2)
    run(inbox, False)
    _release(paths, PIECES // 2, PIECES)
    return run(inbox, True)


FOLDER = "sf0.01"


def test_stream_login_trend(spark, scratch):
    def run(inbox, last):
        return sj.run_login_trend(spark, inbox, f"{scratch}/out", f"{scratch}/ck",
                                  end_of_input=last, max_files_per_trigger=1)

    got = _stream_twice(spark, scratch, "login_logs", run)
    batch = reports.login_trend(spark, data_dir(FOLDER)).select(
        F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz"),
        "attempts", "failures")
    assert_same(spark_rows(got), spark_rows(batch), got.columns)


def test_stream_failure_bursts(spark, scratch):
    def run(inbox, last):
        return sj.run_failure_bursts(spark, inbox, f"{scratch}/out", f"{scratch}/ck",
                                     end_of_input=last, max_files_per_trigger=1)

    got = _stream_twice(spark, scratch, "login_logs", run)
    batch = reports.failure_bursts(spark, data_dir(FOLDER))
    assert_same(spark_rows(got), spark_rows(batch), got.columns)


def test_stream_login_sessions(spark, scratch):
    def run(inbox, last):
        return sj.run_login_sessions(spark, inbox, f"{scratch}/out", f"{scratch}/ck",
                                     end_of_input=last, max_files_per_trigger=1)

    got = _stream_twice(spark, scratch, "login_logs", run)
    batch = reports.login_sessions(spark, data_dir(FOLDER))
    assert_same(spark_rows(got), spark_rows(batch.select(*got.columns)), got.columns)


def test_stream_ip_failure_alerts(spark, scratch):
    def run(inbox, last):
        return sj.run_ip_failure_alerts(spark, inbox, f"{scratch}/out", f"{scratch}/ck",
                                        end_of_input=last, max_files_per_trigger=1)

    got = _stream_twice(spark, scratch, "login_logs", run)
    expected = duck(data_dir(FOLDER), """
        SELECT lower(trim(ip_address)) AS ip, time_bucket(INTERVAL 10 MINUTE, attempted_at) AS w,
               count(*) AS failures
        FROM (SELECT DISTINCT * FROM login_logs) WHERE NOT is_success
        GROUP BY 1, 2 HAVING count(*) >= 20""")
    assert len(expected) > 0
    assert_same(spark_rows(got), expected, got.columns)


def test_stream_user_login_summary(spark, scratch):
    def run(inbox, last):
        return sj.run_user_login_summary(spark, inbox, f"{scratch}/out", f"{scratch}/ck",
                                         max_files_per_trigger=1)

    got = _stream_twice(spark, scratch, "login_logs", run)
    expected = duck(data_dir(FOLDER), """
        SELECT user_id, count(*), count(*) FILTER (WHERE is_success),
               count(*) FILTER (WHERE NOT is_success),
               max(attempted_at) FILTER (WHERE is_success), max(attempted_at) FILTER (WHERE NOT is_success),
               max(log_id)
        FROM (SELECT DISTINCT * FROM login_logs) WHERE user_id IS NOT NULL GROUP BY user_id""")
    assert_same(spark_rows(got), expected, got.columns)
    # Each run published whole totals, of the users it saw only.
    published = spark.read.parquet(f"{scratch}/out/summary").where("batch_id = 1")
    same = published.select(*got.columns).intersect(got)
    assert 0 < published.count() == same.count() < len(expected)


def test_stream_enrich_login_logs(spark, scratch):
    def run(inbox, last):
        return sj.run_enrich_login_logs(spark, inbox,
                                        src.table_path(data_dir(FOLDER), "accounts"),
                                        f"{scratch}/out", f"{scratch}/ck",
                                        max_files_per_trigger=1)

    got = _stream_twice(spark, scratch, "login_logs", run)
    batch = reports.login_logs_with_accounts(spark, data_dir(FOLDER)).select(*got.columns)
    assert_same(spark_rows(got), spark_rows(batch), got.columns)


def test_stream_dedupe_login_logs(spark, scratch):
    def run(inbox, last):
        return sj.run_dedupe_login_logs(spark, inbox, f"{scratch}/out", f"{scratch}/ck",
                                        max_files_per_trigger=1)

    got = _stream_twice(spark, scratch, "login_logs", run)
    batch = jobs.deduplicate_login_logs(spark, data_dir(FOLDER))
    assert_same(spark_rows(got), spark_rows(batch), got.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_load_login_logs(spark, scratch, folder):
    def run(inbox, last):
        return sj.run_load_login_logs(spark, inbox, src.table_path(data_dir(folder), "accounts"),
                                      f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)

    got = _stream_twice(spark, scratch, "login_logs", run, folder)
    batch = jobs.load_login_logs_job(spark, src.table_path(data_dir(folder), "login_logs"),
                                     src.table_path(data_dir(folder), "accounts"),
                                     f"{scratch}/batch", dt.datetime(2026, 7, 1))
    assert_same(spark_rows(got), spark_rows(batch), got.columns)
    aside, expected = (spark.read.parquet(f"{scratch}/{run}/quarantine")
                       .select(*LOGIN_LOGS.fieldNames(), "rules") for run in ("out", "batch"))
    assert_same(spark_rows(aside), spark_rows(expected), aside.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_record_login_attempts(spark, scratch, folder):
    def run(inbox, last):
        return sj.run_record_login_attempts(
            spark, inbox, src.table_path(data_dir(folder), "accounts"), f"{scratch}/out",
            f"{scratch}/ck", end_of_input=last, max_files_per_trigger=1)

    got = _stream_twice(spark, scratch, "login_attempts", run, folder)
    batch = jobs.record_login_attempts(spark, data_dir(folder))
    assert_same(spark_rows(got.select(*batch.columns)), spark_rows(batch), batch.columns)
    logged = batch.where("outcome = 'logged'").count()
    assert src.read_log_store(spark, f"{scratch}/out/store").count() == logged
    assert "secret" not in spark.read.parquet(f"{scratch}/out/set_aside").columns


def test_replays_are_sought_only_in_the_blocks_of_a_batch(spark, scratch):
    t = dt.datetime(2026, 3, 1)

    def release(ids):
        rows = [(n, 7, "192.0.2.1", "a@example.com", t, True) for n in ids]
        spark.createDataFrame(rows, LOGIN_LOGS).coalesce(1).write.mode("append").parquet(
            f"{scratch}/inbox")

    def run():
        return sj.run_dedupe_login_logs(spark, f"{scratch}/inbox", f"{scratch}/out",
                                        f"{scratch}/ck", block_size=10)

    release([1, 11, 21])
    run()
    # Spoil the middle block's file for this test: opening it would fail.
    block = f"{scratch}/out/store/id_block=1/batch_id=0"
    for name in os.listdir(block):
        with open(f"{block}/{name}", "wb") as f:
            f.write(b"not a Parquet file")
    release([21, 22])
    run()
    kept = spark.read.parquet(f"{scratch}/out/store").where("id_block = 2")
    assert sorted(r.log_id for r in kept.collect()) == [21, 22]


def test_stream_load_odd_rows_across_batches(spark, scratch):
    import datetime as dt

    from gatelog.schema import ACCOUNTS, LOGIN_LOGS

    t = dt.datetime(2026, 3, 1, 12)
    accounts = spark.createDataFrame([(1,) + (None,) * 19], ACCOUNTS)
    accounts.write.parquet(f"{scratch}/accounts")
    first = [(1, 1, "10.0.0.1", "a@x", t, True), (2, 9, "10.0.0.2", "b@x", t, False),
             (3, 1, "f" * 46, "c@x", t, None)]
    second = [(1, 1, "10.0.0.1", "a@x", t, True),            # exact replay: dropped
              (1, 1, "10.0.0.9", "a@x", t, False),           # same id, other values
              (4, 1, " 10.0.0.4 ", "A@X ", t, True)]
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, LOGIN_LOGS).coalesce(1).write.parquet(f"{scratch}/stage{i}")
        name = [f for f in os.listdir(f"{scratch}/stage{i}") if f.endswith(".parquet")][0]
        os.makedirs(f"{scratch}/inbox", exist_ok=True)
        dst = f"{scratch}/inbox/part-{i:04d}.parquet"
        shutil.copyfile(f"{scratch}/stage{i}/{name}", dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))
    got = sj.run_load_login_logs(spark, f"{scratch}/inbox", f"{scratch}/accounts",
                                 f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    verdicts = {r.log_id: (r.outcome, list(r.rules)) for r in got.collect()}
    assert verdicts == {1: ("accepted", []), 2: ("rejected", ["foreign_key"]),
                        3: ("rejected", ["length", "not_null"]), 4: ("accepted", [])}
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine")
    pk = [r for r in quarantine.collect() if "primary_key" in r.rules]
    assert [(r.log_id, r.ip_address) for r in pk] == [(1, "10.0.0.9")]
    assert spark.read.parquet(f"{scratch}/out/store").count() == 2


def test_row_of_the_last_year_is_counted(spark, scratch):
    rows = [(1, 7, "192.0.2.1", "a@example.com", dt.datetime(2026, 5, 1), True),
            (2, 7, "192.0.2.1", "a@example.com", dt.datetime(9999, 12, 31, 12), False)]
    spark.createDataFrame(rows, LOGIN_LOGS).coalesce(1).write.parquet(f"{scratch}/in")
    days = sj.run_login_trend(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck",
                              end_of_input=True)
    assert sorted(days.select("attempts", "failures").collect()) == [(1, 0), (1, 1)]


def test_judged_failures_leave_the_state(spark, scratch):
    # Made up: a burst in March, then a quiet success a month later.
    t = dt.datetime(2026, 3, 1, 23, 55)
    rows = [(n, 7, "192.0.2.1", "a@example.com", t + dt.timedelta(minutes=n), False) for n in range(12)]
    rows.append((99, 8, "192.0.2.1", "b@example.com", dt.datetime(2026, 4, 1), True))
    for i, part in enumerate((rows[:12], rows[12:], [])):
        spark.createDataFrame(part, LOGIN_LOGS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        got = sj.run_failure_bursts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
        held = spark.read.format("statestore").load(f"{scratch}/ck/query").count()
        assert (got.count(), held > 0) == ((0, True), (8, False), (8, False))[i]
    assert sorted(r.window_failures for r in got.collect()) == [5, 6, 7, 8, 9, 10, 11, 12]


def test_other_causes_than_missing_files_are_raised(spark, scratch):
    assert src.read_written(spark, f"{scratch}/nothing") is None
    os.makedirs(f"{scratch}/mixed/day=1/x=1")
    spark.range(1).write.mode("append").parquet(f"{scratch}/mixed/day=1/x=1")
    spark.range(1).write.mode("append").parquet(f"{scratch}/mixed/day=1")
    with pytest.raises(Exception, match="CONFLICTING"):
        src.read_written(spark, f"{scratch}/mixed")
