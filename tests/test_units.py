"""Edge cases of the column rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gatelog.functions.columns import add_valid_months, canonical_token, fold_email, is_guid
from gatelog.operators import constraints as con
from gatelog.operators import loading as ld
from gatelog.operators.identity import number_rows
from gatelog.operators.logins import login_trend
from gatelog.schema import ACCOUNT_SPEC, ACCOUNTS, LOGIN_LOGS, SIGNUPS


def test_month_arithmetic_keeps_time_and_clamps(spark):
    rows = [(dt.datetime(2024, 8, 31, 13, 45, 10),), (dt.datetime(2023, 8, 31, 13, 45, 10),),
            (dt.datetime(2023, 2, 28, 1, 0),), (None,)]
    df = spark.createDataFrame(rows, "c timestamp_ntz")
    got = [r[0] for r in df.select(add_valid_months("c")).collect()]
    assert got == [dt.datetime(2025, 2, 28, 13, 45, 10), dt.datetime(2024, 2, 29, 13, 45, 10),
                   dt.datetime(2023, 8, 28, 1, 0), None]


def test_token_forms(spark):
    # Made-up tokens for the test.
    rows = [("ABCDEF00-0000-4000-8000-000000000001",), (" {abcdef00-0000-4000-8000-000000000002}\t",),
            ("pending-1234",), ("{abcdef00-0000-4000-8000-00000000000}",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [(r[0], r[1]) for r in df.select(is_guid("t"), canonical_token("t")).collect()]
    assert got == [(True, "abcdef00-0000-4000-8000-000000000001"),
                   (True, "abcdef00-0000-4000-8000-000000000002"),
                   (False, None), (False, None), (None, None)]


def test_email_folding_keeps_leading_spaces(spark):
    df = spark.createDataFrame([("A@X.org  ",), ("  a@x.org",)], "e string")
    assert [r[0] for r in df.select(fold_email("e")).collect()] == ["a@x.org", "  a@x.org"]


def test_length_boundary_counts_code_points(spark):
    row = (1, "e@x", "h", "s", "Å" * 50, "", "C") + (None,) * 13
    row2 = (2, "f@x", "h", "s", "Å" * 51, "", "C") + (None,) * 13
    df = spark.createDataFrame([row, row2], ACCOUNTS)
    got = con.length_violations(df, ACCOUNT_SPEC).collect()
    assert [(r.user_id, r.column_name, r.value_length) for r in got] == [(2, "first_name", 51)]


def test_defaults_apply_only_to_missing_columns(spark):
    df = spark.createDataFrame([(1, None)], "user_id long, is_active boolean")
    out = ld.apply_defaults(df).first()
    assert out.is_active is None and out.role == "C" and out.is_locked_out is False


def test_identity_numbering_is_consecutive_under_any_split(spark):
    df = spark.range(0, 1000, 1, 13).select((F.col("id") * 7 % 1000).alias("seq"))
    got = number_rows(df, "seq", 100, "uid", partitions=5).orderBy("seq").collect()
    assert [r.uid for r in got] == list(range(101, 1101))
    assert [r.seq for r in got] == list(range(1000))


def test_empty_signup_batch_keeps_schema(spark):
    signups = spark.createDataFrame([], SIGNUPS)
    accounts = spark.createDataFrame([], ACCOUNTS)
    out = ld.judge_signups(signups, accounts)
    assert out.count() == 0 and {"seq", "outcome", "user_id", "rules"} <= set(out.columns)


def test_hourly_trend_grain(spark):
    rows = [(1, 1, "a", "e", dt.datetime(2026, 3, 1, 10, 5), False),
            (2, 1, "a", "e", dt.datetime(2026, 3, 1, 10, 55), True),
            (3, 1, "a", "e", dt.datetime(2026, 3, 1, 12, 0), False)]
    df = spark.createDataFrame(rows, LOGIN_LOGS)
    got = [tuple(r) for r in login_trend(df, "hour").orderBy("day").collect()]
    assert got == [(dt.datetime(2026, 3, 1, 10), 2, 1, 2, 1), (dt.datetime(2026, 3, 1, 12), 1, 1, 3, 2)]


def test_hash_secrets_drops_the_secret(spark):
    # Made-up secret and salt for the test.
    df = spark.createDataFrame([("pw", "salt")], "secret string, salt string")
    out = ld.hash_secrets(df)
    import hashlib
    assert out.columns == ["salt", "password_hash"]
    assert out.first().password_hash == hashlib.sha256(b"pwsalt").hexdigest()


def test_log_store_day_range_opens_only_its_days(spark, scratch):
    from gatelog.sources import tables as src

    rows = [(i, 1, "a", "e", dt.datetime(2026, 3, 1 + i, 12), True) for i in range(5)]
    src.write_log_store(spark.createDataFrame(rows, LOGIN_LOGS), f"{scratch}/store")
    df = src.read_log_store(spark, f"{scratch}/store", dt.date(2026, 3, 2), dt.date(2026, 3, 3))
    assert sorted(r.log_id for r in df.collect()) == [1, 2]
    assert {path.split("day=")[1][:10] for path in df.inputFiles()} == {"2026-03-02", "2026-03-03"}
    assert src.read_log_store(spark, f"{scratch}/store", dt.date(2027, 1, 1), dt.date(2027, 1, 2)).count() == 0
    ranged = src.read_login_logs(spark, f"{scratch}/store", first_day=dt.date(2026, 3, 5))
    assert [r.log_id for r in ranged.collect()] == [4] and ranged.columns == LOGIN_LOGS.fieldNames()
    assert src.read_login_logs(spark, f"{scratch}/store").count() == 5
    flat = spark.createDataFrame(rows, LOGIN_LOGS)
    flat.write.parquet(f"{scratch}/flat")
    got = src.read_login_logs(spark, f"{scratch}/flat", first_day=dt.date(2026, 3, 4))
    assert sorted(r.log_id for r in got.collect()) == [3, 4]
