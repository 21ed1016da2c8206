"""Every read-only question against its reference SQL, on clean and odd data."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from gatelog.plans import reference_sql, reports
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, spark_rows

REPORTS = [
    "read_accounts", "read_login_logs", "login_logs_with_accounts", "account_status",
    "expiring_accounts", "user_directory", "pending_verifications", "account_breakdown",
    "email_domain_breakdown", "dormant_accounts", "account_email_history",
    "logs_with_email_at_time", "account_null_violations", "login_log_null_violations",
    "account_length_violations", "login_log_length_violations", "role_violations",
    "malformed_verification_tokens", "valid_to_mismatches", "orphan_login_logs",
    "accounts_without_logins", "duplicate_log_ids", "duplicate_emails",
    "duplicate_verification_tokens", "audit_accounts", "audit_login_logs",
    "user_login_summary", "ip_login_summary", "login_trend", "recent_attempts", "email_drift",
    "failure_bursts", "brute_force_successes", "daily_active_users", "rolling_active_users",
    "first_successful_login", "signup_cohort_retention", "hourly_login_pattern",
    "password_spray_ips", "credential_stuffing_targets", "new_ip_successes", "top_failing_ips",
    "unverified_successes", "blocked_account_successes", "login_outcome_cube",
    "failure_rate_by_country", "login_sessions", "login_intervals", "late_log_rows",
    "verification_funnel", "hourly_login_trend", "hash_migration_check",
    "account_takeover_suspects", "attack_incidents",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(reports, name)(spark, path)
    expected = duck(path, reference_sql(name))
    assert_same(spark_rows(df), expected, df.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lockout_policies_match_a_plain_replay(spark, folder):
    path = data_dir(folder)
    attempts = defaultdict(list)
    for user, t, _, ok in sorted(duck(path, """SELECT DISTINCT user_id, attempted_at, log_id, is_success
                                 FROM login_logs WHERE user_id IS NOT NULL AND is_success IS NOT NULL""")):
        attempts[user].append((t, ok))
    quarter, half = dt.timedelta(minutes=15), dt.timedelta(minutes=30)
    expected = []
    for threshold in (3, 5, 10):
        locks, users, refused = 0, set(), [0, 0]
        for user, rows in attempts.items():
            allowed, locked = [], None
            for t, ok in rows:
                if locked is not None and t - locked < half:
                    refused[ok] += 1
                elif not ok:
                    allowed = [a for a in allowed if a >= t - quarter] + [t]
                    if len(allowed) >= threshold:
                        locked, locks = t, locks + 1
                        users.add(user)
        expected.append((threshold, locks, len(users), *refused))
    assert sorted(spark_rows(reports.lockout_policy_comparison(spark, path))) == expected
    assert expected[0][1] > 0
