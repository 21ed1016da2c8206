"""Streams over tables that are stored as a folder of several files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from gatelog.plans import streams
from gatelog.schema import ACCOUNTS, LOGIN_ATTEMPTS, LOGIN_LOGS

T = dt.datetime(2026, 3, 1)


@pytest.fixture()
def folder(spark, scratch):
    """Made up: one account, and three log rows in two files, the first row in both."""
    rows = [(n, 7, "192.0.2.1", "a@example.com", T, True) for n in (1, 2, 3)]
    for part in (rows[:2], [rows[0], rows[2]]):
        spark.createDataFrame(part, LOGIN_LOGS).coalesce(1).write.mode("append").parquet(f"{scratch}/login_logs.parquet")
    account = {"user_id": 7, "email": "a@example.com", "role": "C"}
    spark.createDataFrame([tuple(account.get(c) for c in ACCOUNTS.fieldNames())], ACCOUNTS).write.parquet(
        f"{scratch}/accounts.parquet")
    return scratch


def test_dedupe_reads_all_files_of_a_table(spark, folder):
    assert sorted(r.log_id for r in streams.stream_dedupe_login_logs(spark, folder).collect()) == [1, 2, 3]


def test_windows_read_all_files_of_a_table(spark, folder):
    assert [r.attempts for r in streams.stream_login_trend(spark, folder).collect()] == [3]


def test_enrichment_reads_all_files_of_a_table(spark, folder):
    found = streams.stream_enrich_login_logs(spark, folder).collect()
    assert sorted((r.log_id, r.account_email) for r in found) == [(n, "a@example.com") for n in (1, 2, 3)]


def test_load_reads_all_files_of_a_table(spark, folder):
    found = streams.stream_load_login_logs(spark, folder).collect()
    assert sorted((r.log_id, r.outcome) for r in found) == [(n, "accepted") for n in (1, 2, 3)]


def test_attempts_are_read_from_all_files_of_a_table(spark, folder):
    for seq, email in ((1, "a@example.com"), (2, "b@example.com")):
        attempt = {"seq": seq, "email": email, "secret": "made up", "ip_address": "192.0.2.1", "attempted_at": T}
        spark.createDataFrame([tuple(attempt[c] for c in LOGIN_ATTEMPTS.fieldNames())], LOGIN_ATTEMPTS).coalesce(
            1).write.mode("append").parquet(f"{folder}/login_attempts.parquet")
    found = streams.stream_record_login_attempts(spark, folder).collect()
    assert sorted((r.seq, r.outcome, r.log_id) for r in found) == [(1, "logged", 1), (2, "unknown", None)]


@pytest.mark.parametrize("name", ["record_login_attempts", "load_login_logs", "enrich_login_logs", "dedupe_login_logs"])
def test_tables_without_rows_give_no_rows(spark, scratch, name):
    for table, schema in (("login_attempts", LOGIN_ATTEMPTS), ("login_logs", LOGIN_LOGS), ("accounts", ACCOUNTS)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{table}.parquet")
    assert getattr(streams, f"stream_{name}")(spark, scratch).collect() == []


def test_a_missing_feed_is_an_error(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        streams.stream_record_login_attempts(spark, folder)
