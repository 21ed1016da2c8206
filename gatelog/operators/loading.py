"""Judging batches against the declared rules before they are stored.

Each judge returns one verdict row per input unit with ``outcome`` and the
sorted names of the rules it broke; the jobs in ``gatelog.plans.jobs`` split
the verdicts into stored rows and quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelog.functions.columns import (
    canonical_token,
    code_points,
    fold_email,
    fold_typed_email,
    is_guid,
    sha256_hex,
    strip_ws,
)
from gatelog.operators.identity import last_id, number_rows
from gatelog.schema import ACCOUNT_SPEC, LOGIN_LOG_SPEC, TableSpec
from gatelog.session import scratch_path
from gatelog.sources.tables import with_file_order

# Text forms accepted for a boolean in the raw feed (trimmed, any case).
TRUE_TEXT = ("1", "true")
FALSE_TEXT = ("0", "false")

SIGNUP_WIDTHS = ACCOUNT_SPEC.widths
SIGNUP_REQUIRED = ("email", "password_hash", "salt", "first_name", "last_name", "role")


def flag_text_ok(c: str) -> Column:
    v = F.lower(strip_ws(c))
    return F.col(c).isNull() | v.isin(*TRUE_TEXT, *FALSE_TEXT)


def flag_from_text(c: str) -> Column:
    v = F.lower(strip_ws(c))
    return F.when(v.isin(*TRUE_TEXT), F.lit(True)).when(v.isin(*FALSE_TEXT), F.lit(False))


def token_text_ok(c: str) -> Column:
    return F.col(c).isNull() | is_guid(c)


def rule_list(checks: list[tuple[str, Column]]) -> Column:
    """Sorted distinct names of the rules whose check is true."""
    hits = F.array(*[F.when(F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks])
    return F.array_sort(F.array_distinct(F.filter(hits, lambda x: x.isNotNull())))


def row_rule_checks(spec: TableSpec, required: tuple[str, ...],
                    widths: dict[str, int]) -> list[tuple[str, Column]]:
    nn = [F.col(c).isNull() for c in required]
    ln = [code_points(c) > n for c, n in widths.items()]
    checks = [("not_null", _any(nn)), ("length", _any(ln))]
    for c, allowed in spec.domains.items():
        checks.append(("domain", F.col(c).isNotNull() & ~F.col(c).isin(*allowed)))
    return checks


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def conform_signup_types(signups: DataFrame) -> DataFrame:
    """(seq, column_name, value) for feed values that will not convert."""
    s = signups.distinct()
    hits = F.array(
        F.when(~flag_text_ok("is_verified"),
               F.struct(F.lit("is_verified").alias("column_name"),
                        F.col("is_verified").alias("value"))),
        F.when(~token_text_ok("verification_token"),
               F.struct(F.lit("verification_token").alias("column_name"),
                        F.col("verification_token").alias("value"))))
    return (s.select("seq", F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("_h"))
            .select("seq", "_h.column_name", "_h.value"))


def judge_signups(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Verdict per distinct seq, with the row values and the new user_id.

    Row rules first (type, not_null, length, domain); rows passing them face
    uniqueness: the folded email must match no stored account and no
    accepted row with a smaller seq. Accepted rows are numbered after the
    largest stored id, by seq. Returns the feed columns plus ``rules``,
    ``outcome`` and ``user_id``; the frame is checkpointed.
    """
    s = signups.distinct()
    checks = [("type", ~(flag_text_ok("is_verified") & token_text_ok("verification_token")))]
    checks += row_rule_checks(ACCOUNT_SPEC, SIGNUP_REQUIRED, SIGNUP_WIDTHS)
    judged = s.withColumn("_row_rules", rule_list(checks)).withColumn("_key", fold_email("email"))
    clean = judged.where(F.size("_row_rules") == 0)
    taken = accounts.select(fold_email("email").alias("_key")).where(F.col("_key").isNotNull())
    fresh = clean.join(taken.distinct(), "_key", "left_anti")
    winners = fresh.groupBy("_key").agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("_win"))
    verdict = judged.join(winners, "seq", "left").withColumn(
        "rules", F.when((F.size("_row_rules") == 0) & F.col("_win").isNull(),
                        F.array(F.lit("unique"))).otherwise(F.col("_row_rules")))
    verdict = verdict.withColumn(
        "outcome", F.when(F.size("rules") == 0, "accepted").otherwise("rejected")
    ).drop("_row_rules", "_win", "_key")
    accepted = number_rows(verdict.where(F.col("outcome") == "accepted"), "seq",
                           last_id(accounts, "user_id"), "user_id")
    rejected = verdict.where(F.col("outcome") != "accepted").withColumn(
        "user_id", F.lit(None).cast("long"))
    return accepted.unionByName(rejected).checkpoint(eager=True)


def new_account_rows(accepted: DataFrame, now: Column) -> DataFrame:
    """Accepted sign-ups as account rows, stamped and derived."""
    from gatelog.functions.columns import add_valid_months

    rows = accepted.withColumn("is_verified", flag_from_text("is_verified")).drop(
        "is_active", "is_locked_out", "created_at", "updated_at")
    rows = stamp_defaults(apply_defaults(rows), now, ("created_at", "updated_at"))
    return rows.select(
        "user_id", "email", "password_hash", "salt", "first_name", "last_name", "role",
        "phone_number", "address", "postal_code", "city", "country", "is_verified",
        canonical_token("verification_token").alias("verification_token"),
        F.lit(None).cast("timestamp_ntz").alias("verification_token_expiry"),
        "is_active", "is_locked_out", "created_at", "updated_at",
        add_valid_months("created_at").alias("valid_to"))


def unknown_users(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """The user_ids of ``rows`` that no account has.

    They are written to the work folder first. Their size is then known, and as
    they are few as a rule, a join with them need not shuffle the other side.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "unknown_users")
    (rows.select("user_id").where(F.col("user_id").isNotNull()).distinct()
     .join(accounts.select("user_id"), "user_id", "left_anti").write.parquet(path))
    return spark.read.schema("user_id long").parquet(path)


def judge_log_batch(batch: DataFrame, accounts: DataFrame,
                    stored: DataFrame | None = None, ordered: bool = False) -> DataFrame:
    """Verdict per row of a log batch, for appending under the declared rules.

    ``batch`` must be a direct Parquet scan (file order is read from it),
    or carry ``_file`` and ``_row`` already when ``ordered`` is true.
    Exact repeats, within the batch or of stored rows, are dropped. For each
    log_id the first row in file order is judged on not_null, length and
    foreign_key; a later row with the same log_id but other contents, or a
    row whose log_id is already stored with other contents, breaks
    primary_key. Returns the six columns, ``rules``, ``outcome`` and
    ``first`` (true for the row that stands for its log_id); each task has one
    range of log_ids.
    """
    cols = LOGIN_LOG_SPEC.schema.fieldNames()
    unknown = unknown_users(batch, accounts).withColumn("_unknown", F.lit(True))
    rows = (batch if ordered else with_file_order(batch)).join(unknown, "user_id", "left")
    if stored is not None:
        # Nulls equal each other here, but log_id stays a plain join key.
        old = stored.select(*[F.col(c).alias(f"_old_{c}") for c in cols]).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in cols if c != "log_id"]
        rows = rows.join(old, [F.col("log_id") == F.col("_old_log_id"), *same], "left_anti")
        stored_ids = stored.select("log_id").distinct().withColumn("_stored", F.lit(True))
        rows = rows.join(stored_ids, "log_id", "left")
    else:
        rows = rows.withColumn("_stored", F.lit(None).cast("boolean"))
    # One shuffle brings the rows of a log_id together for both steps below.
    variants = (rows.repartitionByRange("log_id").groupBy(*cols, "_unknown", "_stored")
                .agg(F.min(F.struct("_file", "_row")).alias("_pos")))
    w = Window.partitionBy("log_id").orderBy("_pos")
    ranked = variants.withColumn("_first", (F.row_number().over(w) == 1)
                                 & F.col("_stored").isNull())
    checks = row_rule_checks(LOGIN_LOG_SPEC, LOGIN_LOG_SPEC.required, LOGIN_LOG_SPEC.widths)
    checks.append(("foreign_key", F.col("_unknown")))
    checks.append(("primary_key", ~F.col("_first")))
    judged = (ranked.withColumn("rules", rule_list(checks))
              .withColumn("outcome", F.when(F.size("rules") == 0, "accepted")
                          .otherwise("rejected"))
              .select(*cols, "rules", "outcome", F.col("_first").alias("first")))
    return judged


# Columns of a numbered attempt verdict.
ATTEMPT_VERDICT = ["seq", "outcome", "log_id", "user_id", "ip_address", "email", "attempted_at",
                   "is_success"]


def judge_attempts(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """One verdict per distinct seq on whether a raw attempt becomes a log row.

    The typed email is folded (and stripped of leading spaces) and matched
    to the account with the smallest user_id among those with that folded
    email. The account side is reduced to one row per folded email before
    the join. Outcomes: unknown (no match or null email), rejected (over
    width), logged; only logged rows have ``user_id`` and ``is_success``.
    The secret never leaves this function. The frame is checkpointed.
    """
    a = attempts.distinct().withColumn("_key", fold_typed_email("email"))
    owners = (accounts.where(F.col("email").isNotNull())
              .groupBy(fold_email("email").alias("_key"))
              .agg(F.min(F.struct("user_id", "password_hash", "salt", "is_locked_out",
                                  "is_verified", "is_active", "valid_to")).alias("_acc")))
    j = a.join(owners, "_key", "left")
    over = (code_points("ip_address") > LOGIN_LOG_SPEC.widths["ip_address"]) | (
        code_points("email") > LOGIN_LOG_SPEC.widths["email"])
    outcome = (F.when(F.col("_acc").isNull(), "unknown")
               .when(F.coalesce(over, F.lit(False)), "rejected").otherwise("logged"))
    t = F.col("attempted_at")
    ok_secret = F.col("secret").isNotNull() & (
        sha256_hex("secret", "_acc.salt") == F.col("_acc.password_hash"))
    state = (~F.coalesce(F.col("_acc.is_locked_out"), F.lit(False))
             & F.coalesce(F.col("_acc.is_verified"), F.lit(False))
             & F.coalesce(F.col("_acc.is_active"), F.lit(False))
             & (F.col("_acc.valid_to").isNull() | (F.col("_acc.valid_to") > t)))
    logged = outcome == "logged"
    return j.select("seq", outcome.alias("outcome"),
                    F.when(logged, F.col("_acc.user_id")).alias("user_id"),
                    "ip_address", "email", "attempted_at",
                    F.when(logged, F.coalesce(ok_secret & state, F.lit(False))).alias("is_success")
                    ).checkpoint(eager=True)


def number_attempts(verdicts: DataFrame, last_log_id: Column | int = 0) -> DataFrame:
    """Add ``log_id``: the rank of seq among the logged rows, after ``last_log_id``."""
    logged = number_rows(verdicts.where(F.col("outcome") == "logged"), "seq", last_log_id,
                         "log_id")
    other = verdicts.where(F.col("outcome") != "logged").withColumn(
        "log_id", F.lit(None).cast("long"))
    return logged.select(*ATTEMPT_VERDICT).unionByName(other.select(*ATTEMPT_VERDICT))


def assign_account_ids(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Number distinct seqs consecutively after the largest stored user_id."""
    seqs = signups.select("seq").distinct()
    return number_rows(seqs, "seq", last_id(accounts, "user_id"), "user_id").select(
        "seq", "user_id")


def apply_defaults(df: DataFrame, spec: TableSpec = ACCOUNT_SPEC) -> DataFrame:
    """Add the declared constant defaults for columns the batch does not have.

    A column that is present keeps its values, nulls included: a default
    applies only when the column is missing from the batch altogether.
    """
    missing = {c: F.lit(v) for c, v in spec.defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def stamp_defaults(df: DataFrame, now: Column, columns: tuple[str, ...]) -> DataFrame:
    """Add ``now`` for clock-defaulted columns the batch does not have."""
    missing = {c: now for c in columns if c not in df.columns}
    return df.withColumns(missing) if missing else df


def hash_secrets(df: DataFrame, secret: str = "secret", salt: str = "salt",
                 bits: int = 256, out: str = "password_hash") -> DataFrame:
    """Replace a plain secret column by its salted digest (secret then salt).

    Meant for checking or migrating stored digests in bulk; a single fast
    digest is not a safe way to store new passwords.
    """
    return df.withColumn(out, F.sha2(F.concat(F.col(secret), F.col(salt)), bits)).drop(secret)
