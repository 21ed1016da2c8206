"""Bulk changes to the account table and the log store.

Each operator returns the per-key verdicts of the change; the jobs in
``gatelog.plans.jobs`` turn them into a new snapshot. Operators that draw
random values or numbers checkpoint before returning, so the verdicts and
the snapshot built from them always agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelog.functions.columns import (
    canonical_token,
    code_points,
    fold_email,
    is_true,
    ntz,
)
from gatelog.functions.tokens import secure_token
from gatelog.operators.logins import failure_bursts
from gatelog.schema import ACCOUNT_SPEC, ACCOUNTS
from gatelog.sources.tables import day_of, with_file_order


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per user: last non-null email and phone by (changed_at, seq), last change time."""
    c = changes.distinct()

    def last_of(col: str) -> Column:
        return F.max(F.when(F.col(col).isNotNull(), F.struct("changed_at", "seq", col)))

    return (c.groupBy("user_id")
            .agg(last_of("email").alias("_e"), last_of("phone_number").alias("_p"),
                 F.max("changed_at").alias("last_changed_at"))
            .select("user_id", F.col("_e.email").alias("new_email"),
                    F.col("_p.phone_number").alias("new_phone"), "last_changed_at"))


def judge_account_changes(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Verdict per changed user: unknown_user, rejected or applied.

    The new email and phone are the latest non-null values, else the stored
    ones. Email collisions come from one aggregate over the folded stored
    emails of all accounts and all folded new emails, also those of unknown users: a key
    held by two different users (min and max user_id differ) collides.
    """
    latest = latest_changes(changes)
    acc = accounts.select("user_id", F.col("email").alias("_old_email"),
                          F.col("phone_number").alias("_old_phone"),
                          F.col("updated_at").alias("_old_updated"), F.lit(True).alias("_k"))
    j = (latest.join(acc, "user_id", "left")
         .withColumn("_email", F.coalesce("new_email", "_old_email"))
         .withColumn("_phone", F.coalesce("new_phone", "_old_phone")))
    keys = (accounts.select(fold_email("email").alias("_key"), "user_id")
            .unionByName(j.where(F.col("new_email").isNotNull())
                         .select(fold_email("new_email").alias("_key"), "user_id"))
            .where(F.col("_key").isNotNull())
            .groupBy("_key").agg((F.min("user_id") != F.max("user_id")).alias("_clash")))
    j = j.withColumn("_key", fold_email("_email")).join(keys, "_key", "left")
    too_long = (F.coalesce(code_points("_email") > ACCOUNT_SPEC.widths["email"], F.lit(False))
                | F.coalesce(code_points("_phone") > ACCOUNT_SPEC.widths["phone_number"],
                             F.lit(False)))
    outcome = (F.when(F.col("_k").isNull(), "unknown_user")
               .when(too_long | F.coalesce(F.col("_clash"), F.lit(False)), "rejected")
               .otherwise("applied"))
    applied = F.col("outcome") == "applied"
    return (j.withColumn("outcome", outcome)
            .select("user_id", "outcome",
                    F.when(applied, F.col("_email")).otherwise(F.col("_old_email")).alias("email"),
                    F.when(applied, F.col("_phone")).otherwise(F.col("_old_phone"))
                    .alias("phone_number"),
                    F.when(applied, F.col("last_changed_at")).otherwise(F.col("_old_updated"))
                    .alias("updated_at")))


def replace_rows(accounts: DataFrame, changed: DataFrame, columns: list[str]) -> DataFrame:
    """Snapshot with ``columns`` of the rows in ``changed`` replaced (by user_id)."""
    upd = changed.select("user_id", *[F.col(c).alias(f"_new_{c}") for c in columns],
                         F.lit(True).alias("_hit"))
    j = accounts.join(upd, "user_id", "left")
    return j.select(*[F.when(F.col("_hit").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c))
                      .alias(c) if c in columns else F.col(c) for c in ACCOUNTS.fieldNames()])


def redeem_tokens(redemptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Verdict per account holding a canonical token: ambiguous, redeemed, expired, pending.

    Redemptions are reduced to the earliest per canonical token: if any
    redemption of a token came in time, the earliest one did.
    """
    holders = accounts.select("user_id", canonical_token("verification_token").alias("_tok"),
                              "verification_token_expiry").where(F.col("_tok").isNotNull())
    shared = holders.groupBy("_tok").agg((F.min("user_id") != F.max("user_id")).alias("_amb"))
    first = (redemptions.select(canonical_token("token").alias("_tok"), "redeemed_at")
             .where(F.col("_tok").isNotNull())
             .groupBy("_tok").agg(F.min("redeemed_at").alias("_first")))
    j = holders.join(shared, "_tok").join(first, "_tok", "left")
    in_time = F.col("_first") < F.col("verification_token_expiry")
    outcome = (F.when(F.col("_amb"), "ambiguous")
               .when(F.coalesce(in_time, F.lit(False)), "redeemed")
               .when(F.col("_first").isNotNull(), "expired").otherwise("pending"))
    return j.select("user_id", outcome.alias("outcome"),
                    F.when(outcome == "redeemed", F.col("_first")).alias("redeemed_at"))


def issue_tokens(accounts: DataFrame, now: dt.datetime, ttl_hours: int = 24) -> DataFrame:
    """New token and expiry for each unverified account with no live token.

    Tokens come from :func:`secure_token`; the frame is checkpointed so the
    random values are drawn once.
    """
    t = ntz(now)
    live = (canonical_token("verification_token").isNotNull()
            & F.coalesce(F.col("verification_token_expiry") > t, F.lit(False)))
    due = accounts.where(~is_true("is_verified") & ~live)
    return due.select("user_id", secure_token("user_id").alias("verification_token"),
                      (t + F.expr(f"INTERVAL {ttl_hours} HOURS")).alias(
                          "verification_token_expiry")).checkpoint(eager=True)


def token_clashes(issued: DataFrame, accounts: DataFrame) -> DataFrame:
    """Issued tokens equal to another issued or stored token (expected empty)."""
    stored = accounts.select(canonical_token("verification_token").alias("verification_token"))
    both = issued.select("verification_token").unionByName(stored).where(
        F.col("verification_token").isNotNull())
    return both.groupBy("verification_token").count().where(F.col("count") > 1).join(
        issued, "verification_token", "left_semi")


def delete_verdicts(requests: DataFrame, accounts: DataFrame, logs: DataFrame) -> DataFrame:
    """not_found, blocked (still referenced by log rows) or deleted, per requested user."""
    req = requests.select("user_id").distinct()
    known = accounts.select("user_id").distinct().withColumn("_known", F.lit(True))
    referenced = (logs.where(F.col("user_id").isNotNull()).select("user_id").distinct()
                  .join(req, "user_id", "left_semi").withColumn("_ref", F.lit(True)))
    j = req.join(known, "user_id", "left").join(referenced, "user_id", "left")
    return j.select("user_id", F.when(F.col("_known").isNull(), "not_found")
                    .when(F.col("_ref").isNotNull(), "blocked").otherwise("deleted")
                    .alias("outcome"))


def lockout_targets(logs: DataFrame, accounts: DataFrame, threshold: int = 5,
                    within_minutes: int = 15) -> DataFrame:
    """Accounts not yet locked with a burst failure, and the first burst time."""
    bursts = (failure_bursts(logs, threshold, within_minutes)
              .groupBy("user_id").agg(F.min("attempted_at").alias("burst_at")))
    open_accounts = accounts.where(~is_true("is_locked_out")).select("user_id")
    return bursts.join(open_accounts, "user_id", "left_semi").select("user_id", "burst_at")


def purge_targets(accounts: DataFrame, now: dt.datetime) -> DataFrame:
    """Accounts whose token can no longer be used: verified, or expired."""
    t = ntz(now)
    reason = (F.when(F.col("is_verified") == F.lit(True), "verified")
              .when(F.col("verification_token_expiry").isNull()
                    | (F.col("verification_token_expiry") <= t), "expired"))
    return (accounts.where(F.col("verification_token").isNotNull())
            .select("user_id", reason.alias("reason")).where(F.col("reason").isNotNull()))


def retention_days(logs: DataFrame, now: dt.datetime, keep_days: int = 90) -> DataFrame:
    """Per day and action: distinct log_ids kept or removed.

    A row is removed when attempted_at is before ``now - keep_days``. With a
    cutoff at midnight every day has one action.
    """
    return (logs.select("log_id", "attempted_at").distinct()
            .groupBy(day_of("attempted_at").alias("day"),
                     retention_action(now, keep_days).alias("action"))
            .agg(F.count_distinct("log_id").alias("log_rows"))
            .select("day", "log_rows", "action"))


def retention_action(now: dt.datetime, keep_days: int = 90) -> Column:
    cutoff = ntz(now) - F.expr(f"INTERVAL {keep_days} DAYS")
    return F.when(F.col("attempted_at") < cutoff, "removed").otherwise("kept")


def first_copies(logs: DataFrame) -> DataFrame:
    """One row per log_id: the first row with it in file order.

    ``logs`` must be a direct Parquet scan. Rows are reduced per log_id with
    ``min`` over (file, position, row), a partial aggregate, so replays
    collapse before the shuffle.
    """
    cols = logs.columns
    ordered = with_file_order(logs)
    first = ordered.groupBy("log_id").agg(F.min(F.struct("_file", "_row", *cols)).alias("_f"))
    return first.select(*[F.col(f"_f.{c}").alias(c) for c in cols])


def log_rows_per_user(logs: DataFrame) -> DataFrame:
    """Distinct log_ids of each user that the log names."""
    return (logs.where(F.col("user_id").isNotNull()).select("user_id", "log_id").distinct()
            .groupBy("user_id").agg(F.count("*").alias("log_rows")))


def absorbed_accounts(accounts: DataFrame, logs: DataFrame) -> DataFrame:
    """Accounts whose folded email an account with a smaller user_id holds, its survivor."""
    keyed = accounts.select("user_id", fold_email("email").alias("_key")).where(F.col("_key").isNotNull())
    survivors = keyed.groupBy("_key").agg(F.min("user_id").alias("survivor_id"))
    return (keyed.join(survivors, "_key").where("user_id <> survivor_id")
            .join(log_rows_per_user(logs), "user_id", "left")
            .select("user_id", "survivor_id", F.coalesce("log_rows", F.lit(0)).alias("log_rows")))


def erasure_targets(requests: DataFrame, accounts: DataFrame, logs: DataFrame) -> DataFrame:
    """Requested accounts that log rows still refer to, each with a placeholder for its email.

    Placeholders end in a numbered domain under ``.invalid``, which no mail
    reaches. The number is above all that stored emails use, those of earlier
    erasures included, so no placeholder equals another address.
    """
    used = F.regexp_extract(fold_email("email"), r"@erased-(\d{1,18})\.invalid$", 1)
    last = accounts.agg(F.coalesce(F.max(F.when(used != "", used.cast("long"))), F.lit(0))).scalar()
    email = F.concat(F.lit("user-"), F.col("user_id").cast("string"), F.lit("@erased-"),
                     (last + 1).cast("string"), F.lit(".invalid"))
    return (requests.select("user_id").distinct().join(accounts.select("user_id"), "user_id", "left_semi")
            .join(log_rows_per_user(logs), "user_id").select("user_id", email.alias("email"), "log_rows"))


def replace_log_values(logs: DataFrame, changed: DataFrame, **values: Column) -> DataFrame:
    """Every row of ``logs``, with ``values`` in place where ``changed`` lists its user_id.

    ``values`` are columns of ``changed``, which has one row per user_id.
    """
    new = changed.select("user_id", F.struct(*[v.alias(c) for c, v in values.items()]).alias("_new"))
    return logs.join(new, "user_id", "left").select(*[
        F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
        if c in values else F.col(c) for c in logs.columns])
