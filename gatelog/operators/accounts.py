"""Account lifecycle operators over the account table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelog.functions.columns import (
    canonical_token,
    count_true,
    is_true,
    ntz,
    strip_ws,
)
from gatelog.operators.loading import hash_secrets


def usable_at(t: Column) -> Column:
    """Account can sign in at ``t``: not locked, verified, active, not expired."""
    return (~is_true("is_locked_out") & is_true("is_verified") & is_true("is_active")
            & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def status_at(t: Column) -> Column:
    """First of locked, expired, unverified, inactive, else active."""
    return (F.when(is_true("is_locked_out"), "locked")
            .when(F.col("valid_to").isNotNull() & (F.col("valid_to") <= t), "expired")
            .when(~is_true("is_verified"), "unverified")
            .when(~is_true("is_active"), "inactive")
            .otherwise("active"))


def account_status(accounts: DataFrame, as_of: dt.datetime) -> DataFrame:
    return accounts.select("user_id", status_at(ntz(as_of)).alias("status"))


def expiring_accounts(accounts: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Accounts with valid_to in (as_of, as_of + days], with whole days left."""
    t = ntz(as_of)
    left = F.floor(F.timestamp_diff("MICROSECOND", t, F.col("valid_to")) / F.lit(86_400_000_000))
    return (accounts.where((F.col("valid_to") > t)
                           & (F.col("valid_to") <= t + F.expr(f"INTERVAL {days} DAYS")))
            .select("user_id", "email", "valid_to", left.cast("int").alias("days_left")))


def user_directory(accounts: DataFrame, role: str = "A") -> DataFrame:
    """Contact listing for one role, compared exactly; no secrets."""
    return accounts.where(F.col("role") == F.lit(role)).select(
        "user_id", "first_name", "last_name", "email", "phone_number", "address",
        "postal_code", "city", "country")


def pending_verifications(accounts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Unverified accounts labelled no_token, live or expired."""
    t = ntz(as_of)
    state = (F.when(canonical_token("verification_token").isNull(), "no_token")
             .when(F.col("verification_token_expiry") > t, "live")
             .otherwise("expired"))
    return (accounts.where(~is_true("is_verified"))
            .select("user_id", state.alias("state"), "verification_token_expiry"))


def account_breakdown(accounts: DataFrame) -> DataFrame:
    """Counts by (country, city) with country subtotals and a grand total.

    ``rollup`` builds all three levels in one aggregation; ``grouping_id``
    tells a subtotal's null from a stored null.
    """
    g = F.grouping_id("country", "city")
    return (accounts.rollup("country", "city")
            .agg(g.alias("_g"), F.count("*").alias("accounts"),
                 count_true(F.col("is_verified")).alias("verified"),
                 count_true(F.col("is_locked_out")).alias("locked"))
            .select(F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "country")
                    .otherwise("total").alias("level"),
                    "country", "city", "accounts", "verified", "locked"))


def email_domain_breakdown(accounts: DataFrame) -> DataFrame:
    """Accounts and verified accounts per email domain, with each domain's share."""
    domain = F.lower(strip_ws(F.substring_index("email", "@", -1)))
    per = (accounts.where(F.col("email").contains("@"))
           .select(domain.alias("domain"), "is_verified")
           .where(F.col("domain") != "")
           .groupBy("domain")
           .agg(F.count("*").alias("accounts"), count_true(F.col("is_verified")).alias("verified")))
    total = per.agg(F.sum("accounts")).scalar()
    return per.select("domain", "accounts", "verified",
                      (F.col("accounts") / total).alias("share"))


def email_versions(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Email history: version 0 is the stored email, then each change in order.

    Columns: user_id, version, email, seq, valid_from, valid_to. Versions
    of a user are few, so numbering them per user is cheap; the change feed
    is first reduced to distinct seqs of known users.
    """
    known = accounts.select("user_id")
    base = accounts.select("user_id", F.lit(0).alias("version"), "email",
                           F.lit(None).cast("long").alias("seq"),
                           F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    ch = (changes.where(F.col("email").isNotNull()).distinct()
          .join(known, "user_id", "left_semi"))
    w = Window.partitionBy("user_id").orderBy("changed_at", "seq")
    later = ch.select("user_id", F.row_number().over(w).alias("version"), "email", "seq",
                      F.col("changed_at").alias("valid_from"))
    allv = base.unionByName(later)
    nxt = Window.partitionBy("user_id").orderBy("version")
    return allv.select("user_id", F.col("version").cast("int"), "email", "seq", "valid_from",
                       F.lead("valid_from").over(nxt).alias("valid_to"))


def logs_with_email_at_time(logs: DataFrame, accounts: DataFrame,
                            changes: DataFrame) -> DataFrame:
    """As-of join: the email version in force at each attempt.

    Each version holds from valid_from (null: the beginning) up to the next
    version's valid_from, so every log row matches exactly one version
    through an equi-join on user_id plus an interval test; no per-log
    ranking is needed. Versions of a user valid from the same instant:
    the highest wins, as its interval is the only non-empty one.
    """
    from gatelog.operators.logins import distinct_logs

    versions = email_versions(accounts, changes)
    t = F.col("attempted_at")
    joined = (distinct_logs(logs, "user_id", "attempted_at", "email")
              .where(F.col("user_id").isNotNull())
              .select("log_id", "user_id", "attempted_at", F.col("email").alias("typed"))
              .join(versions.select("user_id", "version", F.col("email").alias("email_at_time"),
                                    "valid_from", "valid_to"), "user_id")
              .where((F.col("valid_from").isNull() | (F.col("valid_from") <= t))
                     & (F.col("valid_to").isNull() | (F.col("valid_to") > t))))
    matches = F.lower(strip_ws("typed")) == F.lower(strip_ws("email_at_time"))
    return joined.select("log_id", "user_id", "email_at_time", matches.alias("matches"))


def verification_funnel(accounts: DataFrame, logs: DataFrame) -> DataFrame:
    """Per creation month: accounts, verified, with a successful login, and both.

    Shows where new users drop out between sign-up, verification and first
    use. Successful users are reduced to distinct ids (partially
    aggregated) before they meet the account table.
    """
    from gatelog.operators.logins import succeeded
    from gatelog.sources.tables import day_of

    users = (logs.where(succeeded() & F.col("user_id").isNotNull()).select("user_id").distinct()
             .withColumn("_used", F.lit(True)))
    a = (accounts.where(F.col("created_at").isNotNull())
         .select("user_id", F.trunc(day_of("created_at"), "month").alias("cohort_month"),
                 is_true("is_verified").alias("_ver"))
         .join(users, "user_id", "left")
         .withColumn("_used", F.coalesce("_used", F.lit(False))))
    return (a.groupBy("cohort_month")
            .agg(F.count("*").alias("accounts"), F.count_if("_ver").alias("verified"),
                 F.count_if("_used").alias("logged_in"),
                 F.count_if(F.col("_ver") & F.col("_used")).alias("verified_logged_in"))
            .withColumn("logged_in_share", F.col("logged_in") / F.col("accounts")))


def digest_mismatches(accounts: DataFrame, secrets: DataFrame) -> DataFrame:
    """Accounts whose stored digest is not that of any secret known for them.

    To be read before digests are migrated: these accounts use another scheme
    or another secret. Secrets are hashed right after the join with their
    salts; only digests are aggregated, and none is returned.
    """
    known = (secrets.where(F.col("secret").isNotNull())
             .join(accounts.select("user_id", "password_hash", "salt"), "user_id")
             .withColumn("_tried", F.sha2("secret", 256)))
    matches = F.coalesce(F.col("_digest") == F.col("password_hash"), F.lit(False))
    return (hash_secrets(known, out="_digest").groupBy("user_id")
            .agg(F.count_distinct("_tried").alias("secrets_tried"),
                 F.max(F.char_length("password_hash")).alias("hash_length"),
                 F.max(matches).alias("_match"))
            .where(~F.col("_match")).drop("_match"))
