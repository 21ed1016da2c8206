"""Write jobs: verdicts against reference SQL, and what each job writes."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from gatelog.functions.columns import canonical_token
from gatelog.operators import constraints as con
from gatelog.plans import jobs, reference_sql
from gatelog.schema import ACCOUNTS, LOGIN_ATTEMPTS, LOGIN_LOGS
from gatelog.sources import tables as src
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, spark_rows

NOW = dt.datetime(2026, 7, 1)

VERDICT_JOBS = [
    "conform_signup_types", "assign_account_ids", "load_signups", "load_login_logs",
    "record_login_attempts", "apply_account_changes", "redeem_verification_tokens",
    "delete_accounts", "lock_out_accounts", "purge_expired_tokens", "expire_old_login_logs",
    "deduplicate_login_logs", "audit_accounts", "audit_login_logs", "merge_duplicate_accounts",
    "export_constrained_tables",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", VERDICT_JOBS)
def test_job_verdicts_match_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    expected = duck(path, reference_sql(name))
    assert_same(spark_rows(df), expected, df.columns)


def test_load_signups_writes_snapshot_and_quarantine(spark, scratch):
    folder = data_dir("odd")
    out = f"{scratch}/out"
    verdicts = jobs.load_signups_job(spark, src.table_path(folder, "signups"),
                                     src.table_path(folder, "accounts"), out, NOW)
    accounts = src.read_accounts(spark, src.table_path(folder, "accounts"))
    snapshot = src.read_accounts(spark, f"{out}/accounts")
    accepted = verdicts.where("outcome = 'accepted'")
    rejected = verdicts.where("outcome = 'rejected'")
    distinct_seqs = src.read_signups(spark, src.table_path(folder, "signups")).select("seq").distinct()
    assert accepted.count() + rejected.count() == distinct_seqs.count()
    assert snapshot.count() == accounts.count() + accepted.count()
    assert spark.read.parquet(f"{out}/quarantine").count() == rejected.count()
    fresh = snapshot.join(accepted.select("user_id"), "user_id", "left_semi")
    row = fresh.agg(F.min("created_at"), F.max("updated_at"), F.count_if(F.col("is_active")),
                    F.count_if(canonical_token("verification_token")
                               != F.col("verification_token"))).first()
    assert row[0] == NOW and row[1] == NOW and row[2] == 0 and row[3] == 0
    ids = [r.user_id for r in accepted.orderBy("seq").collect()]
    top = accounts.agg(F.max("user_id")).first()[0]
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def _files(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names
            if f.endswith(".parquet")}


APPENDING = {"login_logs": (jobs.load_login_logs_job, "log_id", "quarantine"),
             "login_attempts": (jobs.record_login_attempts_job, "seq", "set_aside")}


@pytest.mark.parametrize("table", APPENDING)
def test_repeated_batch_changes_nothing(spark, scratch, table):
    job, key, _ = APPENDING[table]
    folder, out = data_dir("odd"), f"{scratch}/out"
    args = (spark, src.table_path(folder, table), src.table_path(folder, "accounts"), out, NOW)
    first = spark_rows(job(*args))
    files = _files(out)
    again = job(*args)
    assert_same(spark_rows(again), first, again.columns)
    assert again.select(key).distinct().count() == len(first)
    assert _files(out) == files


@pytest.mark.parametrize("table", APPENDING)
def test_interrupted_batch_is_completed(spark, scratch, table, monkeypatch):
    job, _, aside = APPENDING[table]
    folder = data_dir("odd")
    inputs = (spark, src.table_path(folder, table), src.table_path(folder, "accounts"))
    whole = job(*inputs, f"{scratch}/whole", NOW)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped between two writes")

    with monkeypatch.context() as m:
        m.setattr(jobs, "_append", stop)
        with pytest.raises(RuntimeError):
            job(*inputs, f"{scratch}/out", NOW)
    with monkeypatch.context() as m:
        m.setattr(jobs, "_mark_done", stop)
        with pytest.raises(RuntimeError):
            job(*inputs, f"{scratch}/out", NOW)
    done = job(*inputs, f"{scratch}/out", NOW)
    assert_same(spark_rows(done), spark_rows(whole), done.columns)
    for part in ("store", aside, "verdicts"):
        a, b = (spark.read.parquet(f"{scratch}/{run}/{part}") for run in ("out", "whole"))
        assert_same(spark_rows(a), spark_rows(b), a.columns)


def test_second_batch_is_judged_against_the_first(spark, scratch):
    rows = [(1, 7, "192.0.2.1", "a@example.com", NOW, True),
            (2, 7, "192.0.2.1", "a@example.com", NOW, False)]
    later = [rows[0], (2, 7, "192.0.2.9", "a@example.com", NOW, False),
             (3, 7, "192.0.2.1", "a@example.com", NOW, True)]
    spark.createDataFrame([(7,) + (None,) * 19], ACCOUNTS).write.parquet(f"{scratch}/accounts")
    for name, part in (("one", rows), ("two", later), ("none", [])):
        spark.createDataFrame(part, LOGIN_LOGS).coalesce(1).write.parquet(f"{scratch}/{name}")

    def load(name):
        got = jobs.load_login_logs_job(spark, f"{scratch}/{name}", f"{scratch}/accounts",
                                       f"{scratch}/out", NOW)
        return sorted((r.log_id, r.outcome) for r in got.collect())

    assert load("none") == []
    assert load("one") == [(1, "accepted"), (2, "accepted")]
    assert load("two") == [(3, "accepted")]
    assert src.read_log_store(spark, f"{scratch}/out/store").count() == 3
    assert [r.log_id for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == [2]


def test_record_login_attempts_writes_no_secret(spark, scratch):
    folder = data_dir("odd")
    out = f"{scratch}/out"
    jobs.record_login_attempts_job(spark, src.table_path(folder, "login_attempts"),
                                   src.table_path(folder, "accounts"), out, NOW)
    for part in ("store", "set_aside", "verdicts"):
        assert "secret" not in spark.read.parquet(f"{out}/{part}").columns


def test_issue_tokens_are_fresh_guids(spark, scratch):
    folder = data_dir("odd")
    out = f"{scratch}/out"
    issued = jobs.issue_verification_tokens_job(spark, src.table_path(folder, "accounts"), out,
                                                NOW)
    expected = duck(folder, """
        SELECT user_id FROM accounts WHERE NOT coalesce(is_verified, false) AND NOT (
          coalesce(regexp_full_match(regexp_replace(trim(verification_token), '^\\{(.*)\\}$', '\\1'),
            '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
          AND coalesce(verification_token_expiry > TIMESTAMP '2026-07-01 00:00:00', false))""")
    rows = issued.collect()
    assert sorted(r.user_id for r in rows) == sorted(r[0] for r in expected)
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(r.verification_token) for r in rows)
    assert len({r.verification_token for r in rows}) == len(rows)
    assert {r.verification_token_expiry for r in rows} == {NOW + dt.timedelta(hours=24)}
    snapshot = src.read_accounts(spark, f"{out}/accounts")
    got = {r.user_id: r.verification_token
           for r in snapshot.join(issued.select("user_id"), "user_id", "left_semi").collect()}
    assert got == {r.user_id: r.verification_token for r in rows}


def test_snapshot_never_overwrites_its_input(spark, scratch):
    folder = data_dir("odd")
    with pytest.raises(ValueError):
        jobs.purge_expired_tokens_job(spark, src.table_path(folder, "accounts"), folder, NOW)


def test_expire_old_logs_store_holds_only_kept_days(spark, scratch):
    folder = data_dir("sf0.01")
    out = f"{scratch}/out"
    report = jobs.expire_old_login_logs_job(spark, src.table_path(folder, "login_logs"), out, NOW)
    store = src.read_log_store(spark, f"{out}/store")
    kept = report.where("action = 'kept'").agg(F.sum("log_rows")).first()[0]
    assert store.count() == kept
    assert store.agg(F.min("attempted_at")).first()[0] >= dt.datetime(2026, 4, 2)


# Job, its input table, the outcome that changes an account (None: every verdict does),
# and what holds for a changed row (None: the row is gone).
SNAPSHOTS = {
    "apply": (jobs.apply_account_changes_job, ["account_changes", "accounts"], "applied",
              "email <=> v.email AND phone_number <=> v.phone_number"),
    "redeem": (jobs.redeem_verification_tokens_job, ["token_redemptions", "accounts"], "redeemed",
               "is_verified AND is_active AND verification_token IS NULL"),
    "lock": (jobs.lock_out_accounts_job, ["login_logs", "accounts"], None, "is_locked_out"),
    "purge": (jobs.purge_expired_tokens_job, ["accounts"], None,
              "verification_token IS NULL AND verification_token_expiry IS NULL"),
    "delete": (jobs.delete_accounts_job, ["delete_requests", "accounts", "login_logs"], "deleted",
               None),
}


def _paths(folder: str, *names: str) -> list[str]:
    return [src.table_path(folder, n) for n in names]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_accounts_have_unique_emails(spark, scratch, folder):
    accounts, logs = _paths(data_dir(folder), "accounts", "login_logs")
    merged = {r.user_id: r.survivor_id for r in jobs.merge_duplicate_accounts_job(
        spark, accounts, logs, f"{scratch}/out").collect()}
    after = src.read_accounts(spark, f"{scratch}/out/accounts")
    assert con.duplicate_emails(after).isEmpty()
    assert after.count() == src.read_accounts(spark, accounts).count() - len(merged)
    before = src.read_login_logs(spark, logs).collect()
    moved = [(r.log_id, merged.get(r.user_id, r.user_id), *r[2:]) for r in before]
    got = src.read_log_store(spark, f"{scratch}/out/store").collect()
    assert sorted(map(str, moved)) == sorted(str(tuple(r)) for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erased_people_leave_no_trace(spark, scratch, folder):
    requests, accounts, logs = _paths(data_dir(folder), "delete_requests", "accounts", "login_logs")
    found = jobs.erase_personal_data_job(spark, requests, accounts, logs, f"{scratch}/out", NOW)
    expected = duck(data_dir(folder), """
        SELECT user_id, count(DISTINCT log_id) FROM login_logs WHERE user_id IN (SELECT user_id FROM accounts)
          AND user_id IN (SELECT user_id FROM delete_requests) GROUP BY user_id""")
    assert sorted((r.user_id, r.log_rows) for r in found.collect()) == sorted(expected)
    email = {r.user_id: r.email for r in found.collect()}
    personal = {"phone_number", "address", "postal_code", "city", "country", "verification_token",
                "verification_token_expiry"}
    neutral = dict.fromkeys(("first_name", "last_name", "password_hash", "salt"), "erased")
    want = [{**r.asDict(), **(dict.fromkeys(personal) | neutral | {
        "email": email[r.user_id], "is_active": False, "updated_at": NOW} if r.user_id in email else {})}
        for r in src.read_accounts(spark, accounts).collect()]
    after = src.read_accounts(spark, f"{scratch}/out/accounts")
    assert sorted(map(str, want)) == sorted(str(r.asDict()) for r in after.collect())
    want = [(*r[:2], "0.0.0.0", email[r.user_id], *r[4:]) if r.user_id in email else tuple(r)
            for r in src.read_login_logs(spark, logs).collect()]
    store = src.read_log_store(spark, f"{scratch}/out/store").collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in store)
    # Erasing again, after new requests, uses new placeholders.
    again = jobs.erase_personal_data_job(spark, requests, f"{scratch}/out/accounts", logs,
                                         f"{scratch}/again", NOW).collect()
    assert not {r.email for r in again} & set(email.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exported_tables_keep_every_rule(spark, scratch, folder):
    tables = _paths(data_dir(folder), "accounts", "login_logs")
    refused = jobs.export_constrained_tables_job(spark, *tables, f"{scratch}/out").collect()
    accounts = src.read_accounts(spark, f"{scratch}/out/accounts")
    logs = src.read_log_store(spark, f"{scratch}/out/store")
    for report in (con.audit_accounts(accounts), con.audit_login_logs(logs, accounts)):
        assert report.where("violations > 0").isEmpty()
    assert accounts.where(canonical_token("verification_token") != F.col("verification_token")).isEmpty()
    distinct = (src.read_accounts(spark, tables[0]).distinct().count()
                + src.read_login_logs(spark, tables[1]).distinct().count())
    assert accounts.count() + logs.count() + len(refused) == distinct


@pytest.mark.parametrize("name", SNAPSHOTS)
def test_snapshot_changes_only_the_judged_accounts(spark, scratch, name):
    job, tables, outcome, holds = SNAPSHOTS[name]
    folder = data_dir("sf0.01")
    verdicts = job(spark, *[src.table_path(folder, t) for t in tables], f"{scratch}/out", NOW)
    changed = verdicts if outcome is None else verdicts.where(F.col("outcome") == outcome)
    ids = changed.select("user_id").distinct()
    before = src.read_accounts(spark, src.table_path(folder, "accounts"))
    after = src.read_accounts(spark, f"{scratch}/out/accounts")
    same = before.join(ids, "user_id", "left_anti").select(*before.columns)
    rest = after.join(ids, "user_id", "left_anti").select(*before.columns)
    assert same.exceptAll(rest).isEmpty() and rest.exceptAll(same).isEmpty()
    touched = after.alias("a").join(changed.alias("v"), F.col("a.user_id") == F.col("v.user_id"))
    assert ids.count() > 0
    assert touched.count() == (0 if holds is None else ids.count())
    if holds is not None:
        columns = [F.col(f"a.{c}").alias(c) for c in after.columns]
        assert touched.select(*columns, F.struct("v.*").alias("v")).where(
            f"NOT coalesce({holds}, false)").isEmpty()


def test_a_batch_opens_only_the_blocks_of_its_ids(spark, scratch):
    spark.createDataFrame([(7,) + (None,) * 19], ACCOUNTS).write.parquet(f"{scratch}/accounts")

    def load(name, ids):
        rows = [(n, 7, "192.0.2.1", "a@example.com", NOW, True) for n in ids]
        spark.createDataFrame(rows, LOGIN_LOGS).coalesce(1).write.parquet(f"{scratch}/{name}")
        got = jobs.load_login_logs_job(spark, f"{scratch}/{name}", f"{scratch}/accounts", f"{scratch}/out", NOW,
                                       block_size=10)
        return sorted(r.log_id for r in got.collect())

    assert load("one", [1, 11, 21]) == [1, 11, 21]
    # Spoil the store and the middle block for this test: opening them would fail.
    for path in _files(f"{scratch}/out/store") | _files(f"{scratch}/out/keys/id_block=1"):
        with open(path, "wb") as f:
            f.write(b"not a Parquet file")
    assert load("two", [21, 22]) == [22]


def test_attempts_continue_after_all_earlier_batches(spark, scratch, monkeypatch):
    """Also after one that was interrupted."""
    secret = "made up for this test"
    accounts = [(7, "a@example.com", "x") + (None,) * 17]
    spark.createDataFrame(accounts, ACCOUNTS).write.parquet(f"{scratch}/accounts")

    def record(name, seqs):
        path = f"{scratch}/{name}"
        if not os.path.exists(path):
            rows = [(n, "a@example.com", secret, "192.0.2.1", NOW) for n in seqs]
            spark.createDataFrame(rows, LOGIN_ATTEMPTS).coalesce(1).write.parquet(path)
        got = jobs.record_login_attempts_job(spark, path, f"{scratch}/accounts", f"{scratch}/out", NOW)
        return sorted((r.seq, r.log_id) for r in got.collect())

    def stop(*args, **kwargs):
        raise RuntimeError("stopped between two writes")

    assert record("one", [5, 3]) == [(3, 1), (5, 2)]
    with monkeypatch.context() as m:
        m.setattr(jobs, "_append", stop)
        with pytest.raises(RuntimeError):
            record("two", [8, 9])
    assert record("three", [1]) == [(1, 5)]
    assert record("two", [8, 9]) == [(8, 3), (9, 4)]
    assert src.read_log_store(spark, f"{scratch}/out/store").count() == 5
