"""Read-only questions over a folder of account and login tables.

Each function takes a session and the folder holding ``accounts.parquet``,
``login_logs.parquet`` and the feed tables, reads what it needs with the
declared schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.operators import accounts as acc
from gatelog.operators import approx as ax
from gatelog.operators import attacks as at
from gatelog.operators import constraints as con
from gatelog.operators import graph as gr
from gatelog.operators import logins as lg
from gatelog.operators import models as ml
from gatelog.operators import networks as nw
from gatelog.session import scratch_path
from gatelog.sources import tables as src

# The clock of every question that needs one: the end of the log period.
AS_OF = dt.datetime(2026, 7, 1)


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_accounts(spark, src.table_path(folder, "accounts"))


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_login_logs(spark, src.table_path(folder, "login_logs"))


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_account_changes(spark, src.table_path(folder, "account_changes"))


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scan of the stored account table."""
    return _accounts(spark, folder)


def read_login_logs(spark: SparkSession, folder: str, first_day: dt.date | None = None,
                    last_day: dt.date | None = None) -> DataFrame:
    """Typed scan of the stored login log, or of a range of its days, replays included.

    Of a log stored by day, only the files of those days are read.
    """
    return src.read_login_logs(spark, src.table_path(folder, "login_logs"), first_day=first_day,
                               last_day=last_day)


def login_logs_with_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return lg.login_logs_with_accounts(_logs(spark, folder), _accounts(spark, folder))


def account_status(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return acc.account_status(_accounts(spark, folder), as_of)


def expiring_accounts(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF,
                      days: int = 30) -> DataFrame:
    return acc.expiring_accounts(_accounts(spark, folder), as_of, days)


def user_directory(spark: SparkSession, folder: str, role: str = "A") -> DataFrame:
    return acc.user_directory(_accounts(spark, folder), role)


def pending_verifications(spark: SparkSession, folder: str,
                          as_of: dt.datetime = AS_OF) -> DataFrame:
    return acc.pending_verifications(_accounts(spark, folder), as_of)


def account_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return acc.account_breakdown(_accounts(spark, folder))


def email_domain_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return acc.email_domain_breakdown(_accounts(spark, folder))


def dormant_accounts(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF,
                     days: int = 60) -> DataFrame:
    return lg.dormant_accounts(_accounts(spark, folder), _logs(spark, folder), as_of, days)


def account_email_history(spark: SparkSession, folder: str) -> DataFrame:
    return acc.email_versions(_accounts(spark, folder), _changes(spark, folder))


def logs_with_email_at_time(spark: SparkSession, folder: str) -> DataFrame:
    return acc.logs_with_email_at_time(_logs(spark, folder), _accounts(spark, folder),
                                       _changes(spark, folder))


def account_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return con.account_null_violations(_accounts(spark, folder))


def login_log_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return con.login_log_null_violations(_logs(spark, folder))


def account_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    return con.account_length_violations(_accounts(spark, folder))


def login_log_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    return con.login_log_length_violations(_logs(spark, folder))


def role_violations(spark: SparkSession, folder: str) -> DataFrame:
    return con.role_violations(_accounts(spark, folder))


def malformed_verification_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return con.malformed_verification_tokens(_accounts(spark, folder))


def valid_to_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return con.valid_to_mismatches(_accounts(spark, folder))


def orphan_login_logs(spark: SparkSession, folder: str) -> DataFrame:
    return con.orphan_login_logs(_logs(spark, folder), _accounts(spark, folder))


def accounts_without_logins(spark: SparkSession, folder: str) -> DataFrame:
    return con.accounts_without_logins(_accounts(spark, folder), _logs(spark, folder))


def duplicate_log_ids(spark: SparkSession, folder: str) -> DataFrame:
    return con.duplicate_log_ids(_logs(spark, folder))


def duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    return con.duplicate_emails(_accounts(spark, folder))


def duplicate_verification_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return con.duplicate_verification_tokens(_accounts(spark, folder))


def audit_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return con.audit_accounts(_accounts(spark, folder))


def audit_login_logs(spark: SparkSession, folder: str) -> DataFrame:
    return con.audit_login_logs(_logs(spark, folder), _accounts(spark, folder))


def user_login_summary(spark: SparkSession, folder: str) -> DataFrame:
    return lg.user_login_summary(_accounts(spark, folder), _logs(spark, folder))


def ip_login_summary(spark: SparkSession, folder: str) -> DataFrame:
    return lg.ip_login_summary(_logs(spark, folder))


def login_trend(spark: SparkSession, folder: str) -> DataFrame:
    return lg.login_trend(_logs(spark, folder))


def recent_attempts(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return lg.recent_attempts(_logs(spark, folder), k)


def email_drift(spark: SparkSession, folder: str) -> DataFrame:
    return lg.email_drift(_logs(spark, folder), _accounts(spark, folder))


def failure_bursts(spark: SparkSession, folder: str, threshold: int = 5,
                   within_minutes: int = 15) -> DataFrame:
    return lg.failure_bursts(_logs(spark, folder), threshold, within_minutes)


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return lg.daily_active_users(_logs(spark, folder))


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return lg.rolling_active_users(_logs(spark, folder))


def first_successful_login(spark: SparkSession, folder: str) -> DataFrame:
    return lg.first_successful_login(_accounts(spark, folder), _logs(spark, folder))


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return lg.signup_cohort_retention(_accounts(spark, folder), _logs(spark, folder))


def hourly_login_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return lg.hourly_login_pattern(_logs(spark, folder))


def password_spray_ips(spark: SparkSession, folder: str, users: int = 10,
                       within_minutes: int = 60) -> DataFrame:
    return lg.password_spray_ips(_logs(spark, folder), users, within_minutes)


def credential_stuffing_targets(spark: SparkSession, folder: str,
                                addresses: int = 10) -> DataFrame:
    return lg.credential_stuffing_targets(_logs(spark, folder), addresses)


def new_ip_successes(spark: SparkSession, folder: str) -> DataFrame:
    return lg.new_ip_successes(_logs(spark, folder))


def brute_force_successes(spark: SparkSession, folder: str, threshold: int = 5,
                          within_minutes: int = 15) -> DataFrame:
    return lg.brute_force_successes(_logs(spark, folder), threshold, within_minutes)


def unverified_successes(spark: SparkSession, folder: str) -> DataFrame:
    return lg.unverified_successes(_logs(spark, folder), _accounts(spark, folder))


def blocked_account_successes(spark: SparkSession, folder: str) -> DataFrame:
    return lg.blocked_account_successes(_logs(spark, folder), _accounts(spark, folder))


def top_failing_ips(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return lg.top_failing_ips(_logs(spark, folder), k)


def login_outcome_cube(spark: SparkSession, folder: str) -> DataFrame:
    return lg.login_outcome_cube(_logs(spark, folder), _accounts(spark, folder))


def failure_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return lg.failure_rate_by_country(_logs(spark, folder), _accounts(spark, folder))


def login_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    return lg.login_sessions(_logs(spark, folder), gap_minutes)


def login_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return lg.login_intervals(_logs(spark, folder))


def late_log_rows(spark: SparkSession, folder: str, slack_minutes: int = 5) -> DataFrame:
    return lg.late_log_rows(_logs(spark, folder), slack_minutes)


# Approximate, graph and learned views.

# Attempts before this instant train the failure model; those after are scored.
SCORING_FROM = dt.datetime(2026, 6, 1)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return ax.approx_daily_active_users(_logs(spark, folder))


def approx_top_ips(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return ax.approx_top_ips(_logs(spark, folder), share)


def approx_user_attempt_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ax.approx_user_attempt_quantiles(_logs(spark, folder))


def sample_login_logs(spark: SparkSession, folder: str, fraction: float = 0.01) -> DataFrame:
    return ax.sample_login_logs(_logs(spark, folder), fraction)


def canonical_ip_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return gr.canonical_ip_addresses(_logs(spark, folder))


def shared_ip_accounts(spark: SparkSession, folder: str, crowd: int = 50) -> DataFrame:
    return gr.shared_ip_accounts(_logs(spark, folder), crowd)


def ip_user_components(spark: SparkSession, folder: str, crowd: int = 50) -> DataFrame:
    return gr.ip_user_components(_logs(spark, folder), crowd)


def login_failure_model(spark: SparkSession, folder: str,
                        split: dt.datetime = SCORING_FROM) -> DataFrame:
    """Train on history, save the model, reload it and score attempts from ``split``."""
    path = scratch_path(spark, "failure_model")
    # Training and scoring read these rows many times: drop replays only once.
    rows = (lg.distinct_logs(_logs(spark, folder)).where(F.col("is_success").isNotNull())
            .checkpoint(eager=True))
    recent = ml.recency_features(rows, since=ml.training_start(split)).checkpoint(eager=True)
    ml.train_failure_model(rows, split, model_path=path, recent=recent, replays=False)
    return ml.score_failures(rows, split, path, recent=recent, replays=False)


def ip_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return ml.ip_behaviour_clusters(_logs(spark, folder))


def verification_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per creation month: accounts, verified, logged in, and both."""
    return acc.verification_funnel(_accounts(spark, folder), _logs(spark, folder))


def hourly_login_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts and failures per hour with running totals."""
    return lg.login_trend(_logs(spark, folder), grain="hour").withColumnRenamed("day", "hour")


def hash_migration_check(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose stored digest matches none of the secrets known for them."""
    secrets = src.read_known_secrets(spark, src.table_path(folder, "known_secrets"))
    return acc.digest_mismatches(_accounts(spark, folder), secrets)


def account_takeover_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Email changes within a day after a success from an address new to the user."""
    return at.account_takeover_suspects(_logs(spark, folder), _changes(spark, folder))


def attack_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Periods with far more failures than usual, their size, main target and source."""
    return at.attack_incidents(_logs(spark, folder))


def lockout_policy_comparison(spark: SparkSession, folder: str,
                              thresholds: tuple[int, ...] = (3, 5, 10)) -> DataFrame:
    """What each lockout threshold would have stopped, and which good logins refused."""
    return at.lockout_policy_comparison(_logs(spark, folder), thresholds)


def heavy_networks(spark: SparkSession, folder: str, percent: int = 1) -> DataFrame:
    """Address ranges to block first, with the good logins that it would cost."""
    return nw.heavy_networks(_logs(spark, folder), percent)


def overlapping_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Accounts in use from two addresses at the same time."""
    return nw.overlapping_sessions(_logs(spark, folder), gap_minutes)


def churn_forecast(spark: SparkSession, folder: str, month: dt.date = SCORING_FROM.date()) -> DataFrame:
    """Train on earlier months, save the model, reload it and score who won't come back in ``month``."""
    path = scratch_path(spark, "churn_model")
    logs = _logs(spark, folder).where(F.col("attempted_at") < F.lit(month).cast("timestamp_ntz"))
    rows = lg.distinct_logs(logs, "user_id", "attempted_at", "is_success").checkpoint(eager=True)
    ml.train_churn_model(rows, _accounts(spark, folder), month, path)
    return ml.score_churn(rows, _accounts(spark, folder), month, path)
