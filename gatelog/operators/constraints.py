"""Checks of the declared rules, which Parquet tables do not enforce.

Row rules (required, width, domain, type, computed column) are projections
evaluated in one pass; key rules (primary key, uniqueness, foreign key) are
aggregates and semi or anti joins. All are driven by a ``TableSpec``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelog.functions.columns import (
    add_valid_months,
    canonical_token,
    code_points,
    fold_email,
    is_guid,
)
from gatelog.schema import ACCOUNT_SPEC, LOGIN_LOG_SPEC, TableSpec


def _explode_hits(df: DataFrame, key: str, hits: list[Column], fields: str) -> DataFrame:
    arr = F.filter(F.array(*hits), lambda x: x.isNotNull())
    return df.select(key, F.explode(arr).alias("_h")).select(key, *[
        F.col(f"_h.{f}").alias(f) for f in fields.split(",")])


def null_violations(df: DataFrame, spec: TableSpec, columns: tuple[str, ...] | None = None
                    ) -> DataFrame:
    """(key, column_name) for every required column that is null."""
    cols = [c for c in (columns or spec.required)]
    hits = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"))) for c in cols]
    return _explode_hits(df, spec.key, hits, "column_name")


def length_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(key, column_name, value_length, max_length) for values over their width."""
    hits = [F.when(code_points(c) > n,
                   F.struct(F.lit(c).alias("column_name"),
                            code_points(c).cast("int").alias("value_length"),
                            F.lit(n).cast("int").alias("max_length")))
            for c, n in spec.widths.items()]
    return _explode_hits(df, spec.key, hits, "column_name,value_length,max_length")


def domain_violation(column: str, allowed: tuple[str, ...]) -> Column:
    """True when a non-null value is not exactly one of ``allowed``."""
    return F.col(column).isNotNull() & ~F.col(column).isin(*allowed)


def role_violations(accounts: DataFrame) -> DataFrame:
    return accounts.where(domain_violation("role", ACCOUNT_SPEC.domains["role"])).select(
        "user_id", "role")


def malformed_verification_tokens(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("verification_token").isNotNull()
                          & ~is_guid("verification_token")).select(
        "user_id", "verification_token")


def valid_to_mismatch(valid_to: str = "valid_to", created_at: str = "created_at") -> Column:
    """True when valid_to is not created_at plus six calendar months (null-safe)."""
    return ~F.col(valid_to).eqNullSafe(add_valid_months(created_at))


def valid_to_mismatches(accounts: DataFrame) -> DataFrame:
    return accounts.where(valid_to_mismatch()).select(
        "user_id", "created_at", "valid_to",
        add_valid_months("created_at").alias("expected_valid_to"))


def orphan_login_logs(logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Log rows whose non-null user_id has no account."""
    return (logs.where(F.col("user_id").isNotNull()).select("log_id", "user_id").distinct()
            .join(accounts.select("user_id"), "user_id", "left_anti")
            .select("log_id", "user_id"))


def accounts_without_logins(accounts: DataFrame, logs: DataFrame) -> DataFrame:
    """Accounts that no log row refers to."""
    return accounts.select("user_id", "created_at").join(
        logs.where(F.col("user_id").isNotNull()).select("user_id").distinct(), "user_id",
        "left_anti")


def duplicate_log_ids(logs: DataFrame) -> DataFrame:
    """log_ids stored more than once: copies and distinct row contents.

    Rows are grouped by whole content first (partial aggregation collapses
    replays before the shuffle), then by log_id.
    """
    cols = logs.columns
    return (logs.groupBy(*cols).agg(F.count("*").alias("_n"))
            .groupBy("log_id").agg(F.sum("_n").alias("copies"), F.count("*").alias("variants"))
            .where(F.col("copies") > 1)
            .select("log_id", F.col("copies").cast("long"), F.col("variants").cast("long")))


def _holders(df: DataFrame, key: Column, out: str) -> DataFrame:
    """Keys held by two or more rows, with the ascending holder ids.

    Counts are computed first (partially aggregated), so ids are only
    gathered for the keys that actually repeat.
    """
    keyed = df.select(key.alias(out), "user_id").where(F.col(out).isNotNull())
    repeated = (keyed.groupBy(out).agg(F.count("*").alias("holders"))
                .where(F.col("holders") >= 2))
    return (keyed.join(repeated.select(out), out, "left_semi")
            .groupBy(out).agg(F.count("*").alias("holders"),
                              F.array_sort(F.collect_list("user_id")).alias("user_ids")))


def duplicate_emails(accounts: DataFrame) -> DataFrame:
    return _holders(accounts, fold_email("email"), "email_key")


def duplicate_verification_tokens(accounts: DataFrame) -> DataFrame:
    return _holders(accounts, canonical_token("verification_token"), "token")


def _report(table: str, counts: DataFrame, pairs: list[tuple[str, str, str]]) -> DataFrame:
    """Unpivot a one-row frame of counts into (table, column, rule, violations)."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                 F.col(a).cast("long").alias("violations")) for c, r, a in pairs]))
    return counts.select(stacked.alias("_r")).select(
        F.lit(table).alias("table_name"), "_r.column_name", "_r.rule", "_r.violations")


def _surplus(df: DataFrame, key: Column) -> DataFrame:
    """Non-null rows minus distinct non-null values of ``key`` (one row)."""
    return (df.select(key.alias("_k")).where(F.col("_k").isNotNull())
            .groupBy("_k").agg(F.count("*").alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("_s")))


def _row_rule_counts(df: DataFrame, spec: TableSpec) -> tuple[list[Column], list[tuple]]:
    aggs, pairs = [], []
    for c in spec.required:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nn_{c}"))
        pairs.append((c, "not_null", f"nn_{c}"))
    for c, n in spec.widths.items():
        aggs.append(F.count_if(code_points(c) > n).alias(f"len_{c}"))
        pairs.append((c, "length", f"len_{c}"))
    for c, allowed in spec.domains.items():
        aggs.append(F.count_if(domain_violation(c, allowed)).alias(f"dom_{c}"))
        pairs.append((c, "domain", f"dom_{c}"))
    return aggs, pairs


def audit_accounts(accounts: DataFrame) -> DataFrame:
    """One violation count per (column, rule) of the account table, zeros included.

    Row rules are one aggregation pass; the key and uniqueness surpluses are
    two partially aggregated group-bys.
    """
    spec = ACCOUNT_SPEC
    aggs, pairs = _row_rule_counts(accounts, spec)
    aggs.append(F.count_if(F.col("verification_token").isNotNull()
                           & ~is_guid("verification_token")).alias("type_token"))
    pairs.append(("verification_token", "type", "type_token"))
    aggs.append(F.count_if(valid_to_mismatch()).alias("computed_valid_to"))
    pairs.append(("valid_to", "computed", "computed_valid_to"))
    rows = _report(spec.name, accounts.agg(*aggs), pairs)
    pk = _report(spec.name, _surplus(accounts, F.col("user_id")),
                 [("user_id", "primary_key", "_s")])
    uq = _report(spec.name, _surplus(accounts, fold_email("email")),
                 [("email", "unique", "_s")])
    return rows.unionByName(pk).unionByName(uq)


def audit_login_logs(logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """One violation count per (column, rule) of the log, foreign key included."""
    spec = LOGIN_LOG_SPEC
    aggs, pairs = _row_rule_counts(logs, spec)
    rows = _report(spec.name, logs.agg(*aggs), pairs)
    pk = _report(spec.name, _surplus(logs, F.col("log_id")), [("log_id", "primary_key", "_s")])
    fk_rows = (logs.where(F.col("user_id").isNotNull()).select("user_id")
               .join(accounts.select("user_id"), "user_id", "left_anti")
               .agg(F.count("*").alias("_s")))
    fk = _report(spec.name, fk_rows, [("user_id", "foreign_key", "_s")])
    return rows.unionByName(pk).unionByName(fk)


def login_log_null_violations(logs: DataFrame) -> DataFrame:
    return null_violations(logs, LOGIN_LOG_SPEC).distinct()


def login_log_length_violations(logs: DataFrame) -> DataFrame:
    return length_violations(logs, LOGIN_LOG_SPEC).distinct()


def account_null_violations(accounts: DataFrame) -> DataFrame:
    return null_violations(accounts, ACCOUNT_SPEC)


def account_length_violations(accounts: DataFrame) -> DataFrame:
    return length_violations(accounts, ACCOUNT_SPEC)


def _broken(rules: dict[str, list[Column]]) -> Column:
    """Sorted names of the rules of which any check is true."""
    hit = {name: reduce(or_, [F.coalesce(c, F.lit(False)) for c in checks]) for name, checks in rules.items()}
    return F.array_compact(F.array(*[F.when(hit[name], F.lit(name)) for name in sorted(hit)]))


def _row_rules(spec: TableSpec) -> dict[str, list[Column]]:
    return {"not_null": [F.col(c).isNull() for c in spec.required],
            "length": [code_points(c) > n for c, n in spec.widths.items()]}


def judge_stored_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with ``rules``, the sorted names of the declared rules that each breaks.

    Of accounts that are fine by themselves and share a folded email, all but
    the smallest user_id break ``unique``.
    """
    alone = _broken({**_row_rules(ACCOUNT_SPEC), "type": [~is_guid("verification_token")],
                     "domain": [domain_violation(c, v) for c, v in ACCOUNT_SPEC.domains.items()]})
    judged = accounts.withColumn("rules", alone).withColumn("_key", F.when(F.size("rules") == 0, fold_email("email")))
    first = (judged.where(F.col("_key").isNotNull()).groupBy("_key")
             .agg(F.min("user_id").alias("_first")))
    return (judged.join(first, "_key", "left")
            .withColumn("rules", F.when(F.col("user_id") != F.col("_first"), F.array(F.lit("unique")))
                        .otherwise(F.col("rules")))
            .select(*accounts.columns, "rules"))


def judge_stored_logs(logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct log rows with ``rules``; their users must be in ``accounts``."""
    known = accounts.select("user_id", F.lit(True).alias("_known"))
    unknown = F.col("user_id").isNotNull() & F.col("_known").isNull()
    return (logs.distinct().join(known, "user_id", "left")
            .withColumn("rules", _broken({**_row_rules(LOGIN_LOG_SPEC), "foreign_key": [unknown]}))
            .select(*logs.columns, "rules"))
