"""The warehouse, personal data exports, masked copies and the nightly run."""

from __future__ import annotations

import datetime as dt
import ipaddress
import json
import os
from collections import defaultdict

import pytest

from gatelog.functions.ip import canonical_address
from gatelog.plans import jobs
from gatelog.schema import ACCOUNTS, LOGIN_LOGS
from gatelog.sources import tables as src
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_warehouse_rows(spark, folder):
    path = data_dir(folder)
    versions = {u: [(dt.datetime.min, e, p)] for u, e, p in duck(path, "SELECT user_id, email, phone_number FROM accounts")}
    for user, t, _, email, phone in duck(path, """SELECT DISTINCT user_id, changed_at, seq, email, phone_number
                                                  FROM account_changes ORDER BY user_id, changed_at, seq"""):
        if user in versions:
            _, old_email, old_phone = versions[user][-1]
            versions[user].append((t, email or old_email, phone or old_phone))
    expected = []
    for log, user, ip, t, ok in duck(path, """SELECT DISTINCT log_id, user_id, ip_address, attempted_at, is_success
                                              FROM login_logs"""):
        held = [(i, e, p) for i, (start, e, p) in enumerate(versions.get(user, [])) if start <= t]
        expected.append((log, t.date(), user, *(held[-1] if held else (None,) * 3), canonical_address(ip)[0], ok))
    found = jobs.login_warehouse(spark, path)
    assert_same(spark_rows(found), expected, found.columns)


def test_warehouse_keys_and_day_ranges(spark, scratch):
    tables = [src.table_path(data_dir("odd"), t) for t in ("login_logs", "accounts", "account_changes")]
    jobs.build_login_warehouse_job(spark, *tables, f"{scratch}/out")
    facts = spark.read.parquet(f"{scratch}/out/facts")
    for dimension, key in (("accounts", "account_key"), ("addresses", "address_key"), ("days", "day")):
        held = spark.read.parquet(f"{scratch}/out/{dimension}")
        assert held.count() == held.select(key).distinct().count()
        assert facts.join(held, key, "left_anti").count() == 0
        assert not {"password_hash", "salt", "verification_token"} & set(held.columns)
    first, last = dt.date(2026, 4, 1), dt.date(2026, 4, 2)
    some = jobs.warehouse_logins(spark, f"{scratch}/out", first, last)
    assert some.count() == facts.where("day between '2026-04-01' and '2026-04-02'").count() > 0
    opened = {p.split("day=")[1][:10] for p in some.inputFiles() if "/facts/" in p}
    assert opened == {"2026-04-01", "2026-04-02"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_personal_data_export(spark, scratch, folder):
    path = data_dir(folder)
    expected = duck(path, """
        WITH persons AS (SELECT DISTINCT user_id FROM delete_requests),
        owners AS (SELECT lower(trim(email, ' ')) AS key, min(user_id) AS user_id FROM accounts
                   WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
        SELECT user_id, 'accounts', user_id, created_at, email, phone_number, NULL FROM accounts
          WHERE user_id IN (FROM persons)
        UNION ALL SELECT user_id, 'login_logs', log_id, attempted_at, email, NULL, ip_address
          FROM (SELECT DISTINCT * FROM login_logs) WHERE user_id IN (FROM persons)
        UNION ALL SELECT user_id, 'account_changes', seq, changed_at, email, phone_number, NULL
          FROM (SELECT DISTINCT * FROM account_changes) WHERE user_id IN (FROM persons)
        UNION ALL SELECT o.user_id, 'login_attempts', seq, attempted_at, email, NULL, ip_address
          FROM (SELECT DISTINCT * FROM login_attempts) a JOIN owners o ON lower(trim(a.email, ' ')) = o.key
          WHERE o.user_id IN (FROM persons)
        UNION ALL SELECT o.user_id, 'signups', seq, received_at, email, phone_number, NULL
          FROM (SELECT DISTINCT * FROM signups) s JOIN owners o ON lower(trim(s.email, ' ')) = o.key
          WHERE o.user_id IN (FROM persons)""")
    tables = ("delete_requests", "accounts", "login_logs", "account_changes", "login_attempts", "signups")
    found = jobs.export_personal_data_job(spark, *[src.table_path(path, t) for t in tables], f"{scratch}/out")
    assert_same(spark_rows(found), expected, found.columns)
    persons = spark.read.text(f"{scratch}/out/persons")
    assert persons.count() == len(expected)
    held = defaultdict(set)
    for line in persons.limit(2000).collect():
        record = json.loads(line.value)
        held[record["table_name"]] |= record["record"].keys()
    assert not {"password_hash", "salt", "secret", "verification_token"} & set().union(*held.values())
    assert held["login_logs"] == set(LOGIN_LOGS.fieldNames())


def test_masked_copy(spark, scratch):
    path = data_dir("odd")
    tables = [src.table_path(path, t) for t in ("accounts", "login_logs")]
    runs = {}
    for name, key in (("one", "made up"), ("same", "made up"), ("other", "another")):
        found = jobs.mask_database_job(spark, *tables, f"{scratch}/{name}", key).collect()
        runs[name] = {(r.table_name, r.row_id): (r.user_id, r.email, r.ip_address) for r in found}
    original = {("accounts", i): (i, e, None) for i, e in duck(path, "SELECT user_id, email FROM accounts")}
    original |= {("login_logs", i): r for i, *r in duck(path, "SELECT log_id, user_id, email, ip_address FROM login_logs")}
    masked = runs["one"]
    assert masked == runs["same"] and masked.keys() == original.keys()
    emails, addresses = {}, {}
    for key, (user, email, ip) in original.items():
        assert masked[key][0] == user
        for value, mask, fold, seen in ((email, masked[key][1], lambda v: v.lower().rstrip(" "), emails),
                                        (ip, masked[key][2], lambda v: v.lower().strip(), addresses)):
            assert (mask is None) == (value is None)
            if value is not None:
                assert seen.setdefault(fold(value), mask) == mask
    for seen in (emails, addresses):
        assert len(set(seen.values())) == len(seen) and not seen.keys() & set(seen.values())
    assert all(ipaddress.ip_address(a) for a in addresses.values())
    assert not {m[1] for m in masked.values()} & {m[1] for m in runs["other"].values()} - {None}
    # Only what names nobody stays as it was, and the key is in no file.
    before, after = (spark.read.schema(ACCOUNTS).parquet(p) for p in (tables[0], f"{scratch}/one/accounts"))
    kept = ["user_id", "role", "city", "country", "is_verified", "is_active", "created_at", "valid_to"]
    assert_same(spark_rows(after.select(kept)), spark_rows(before.select(kept)))
    for c in set(ACCOUNTS.fieldNames()) - set(kept):
        assert before.where(f"{c} is null").count() == after.where(f"{c} is null").count()
    for c in ("first_name", "last_name", "phone_number", "address", "password_hash", "salt", "verification_token"):
        assert after.join(before, c, "left_semi").count() == 0
    for folder, _, names in os.walk(f"{scratch}/one"):
        for name in names:
            with open(f"{folder}/{name}", "rb") as f:
                assert b"made up" not in f.read()


def test_nightly_run_builds_each_step_on_the_one_before(spark, scratch):
    folder = data_dir("odd")
    t = lambda name: src.table_path(folder, name)
    now = dt.datetime(2026, 7, 1)
    jobs.load_login_logs_job(spark, t("login_logs"), t("accounts"), f"{scratch}/log", now)
    stored = src.read_login_logs(spark, f"{scratch}/log/store")
    last, rows = stored.agg({"log_id": "max"}).first()[0], stored.count()
    feeds = ("signups", "token_redemptions", "account_changes", "login_attempts", "delete_requests")
    report = jobs.nightly_update_job(spark, {f: t(f) for f in feeds}, t("accounts"), f"{scratch}/log",
                                     f"{scratch}/night", now)
    done = {(r.step, r.outcome): r["rows"] for r in report.collect()}
    accounts = src.read_accounts(spark, f"{scratch}/night/delete_accounts/accounts")
    before = src.read_accounts(spark, t("accounts")).count()
    assert accounts.count() == before + done["load_signups", "accepted"] - done["delete_accounts", "deleted"]
    # New attempts follow the stored log, and new users could log in the same night.
    added = src.read_login_logs(spark, f"{scratch}/log/store").where(f"log_id > {last}")
    assert added.count() == done["record_login_attempts", "logged"]
    assert src.read_login_logs(spark, f"{scratch}/log/store").count() == rows + added.count()
    locked = accounts.where("is_locked_out").count()
    assert locked >= done["lock_out_accounts", "locked"] - done["delete_accounts", "deleted"] > 0
