"""Login analytics over the login log.

Operators whose answer changes with repeated rows first drop replays
(``distinct_logs``): rows sharing a log_id are copies of one delivery, so a
``distinct`` over log_id and only the columns the question needs removes
them, shuffling on log_id-led keys that spread even the hottest user evenly.
Distinct counts, minima and maxima are unchanged by copies and skip that
step. Aggregates are written before joins so each shuffle carries one
pre-aggregated row per key and map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelog.functions.columns import (
    address_key,
    fold_email,
    hours_between,
    micros,
    ntz,
    seconds_between,
)
from gatelog.operators.windows import (
    DEFAULT_BUCKET_US,
    MINUTE_US,
    previous_time,
    running_sum,
    trailing_count,
    trailing_distinct,
)
from gatelog.sources.tables import day_of



def failed() -> Column:
    """Row is a failed attempt (a null outcome is neither)."""
    return F.col("is_success") == F.lit(False)


def succeeded() -> Column:
    """Row is a successful attempt."""
    return F.col("is_success") == F.lit(True)


def distinct_logs(logs: DataFrame, *columns: str) -> DataFrame:
    """Login log rows with replays removed, keeping log_id and ``columns``.

    Without ``columns`` all six columns are kept. Projecting first keeps
    the de-duplicating shuffle to the bytes the caller needs.
    """
    if not columns:
        return logs.distinct()
    return logs.select("log_id", *[c for c in columns if c != "log_id"]).distinct()


def user_login_summary(accounts: DataFrame, logs: DataFrame) -> DataFrame:
    """Per account: attempts, successes, failures, last success and last failure.

    Logs are aggregated per user before the join, so the join sees one row
    per user. Accounts without log rows get zeros and nulls.
    """
    per_user = (distinct_logs(logs, "user_id", "attempted_at", "is_success")
                .where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count("*").alias("attempts"),
                     F.count_if(succeeded()).alias("successes"),
                     F.count_if(failed()).alias("failures"),
                     F.max(F.when(succeeded(), F.col("attempted_at"))).alias("last_success_at"),
                     F.max(F.when(failed(), F.col("attempted_at"))).alias("last_failure_at")))
    return (accounts.select("user_id", "email").join(per_user, "user_id", "left")
            .select("user_id", "email",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("attempts", "successes", "failures")],
                    "last_success_at", "last_failure_at"))


def ip_login_summary(logs: DataFrame) -> DataFrame:
    """Per address key: attempts, failures, failure rate, users, first and last seen."""
    return (distinct_logs(logs, "ip_address", "is_success", "user_id", "attempted_at")
            .withColumn("ip_address", address_key("ip_address"))
            .groupBy("ip_address")
            .agg(F.count("*").alias("attempts"), F.count_if(failed()).alias("failures"),
                 F.count_distinct("user_id").alias("distinct_users"),
                 F.min("attempted_at").alias("first_seen"),
                 F.max("attempted_at").alias("last_seen"))
            .select("ip_address", "attempts", "failures",
                    (F.col("failures") / F.col("attempts")).alias("failure_rate"),
                    "distinct_users", "first_seen", "last_seen"))


def period_of(ts: str, grain: str) -> Column:
    """Start of the period holding a zone-less timestamp.

    ``day``, ``week`` (Monday) and ``month`` give a date; ``hour`` and
    ``minute`` give a zone-less timestamp.
    """
    d = day_of(ts)
    if grain == "day":
        return d
    if grain in ("week", "month"):
        return F.trunc(d, grain)
    unit = {"hour": 3_600_000_000, "minute": 60_000_000}[grain]
    start = F.floor(micros(ts) / F.lit(unit)) * F.lit(unit)
    return F.timestamp_add("MICROSECOND", start, ntz("1970-01-01 00:00:00"))


def daily_counts(logs: DataFrame, grain: str = "day") -> DataFrame:
    """Attempts and failures per period (one row per period with rows)."""
    return (distinct_logs(logs, "attempted_at", "is_success")
            .groupBy(period_of("attempted_at", grain).alias("day"))
            .agg(F.count("*").alias("attempts"), F.count_if(failed()).alias("failures")))


def login_trend(logs: DataFrame, grain: str = "day") -> DataFrame:
    """Attempts and failures per period (daily by default) with running totals.

    The running sums run over the per-period aggregate, one row per period,
    so the single ordered window is tiny whatever the log size.
    """
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily_counts(logs, grain).select(
        "day", "attempts", "failures",
        F.sum("attempts").over(w).alias("running_attempts"),
        F.sum("failures").over(w).alias("running_failures"))


def recent_attempts(logs: DataFrame, k: int = 3) -> DataFrame:
    """The last ``k`` attempts of every user, newest first.

    ``row_number() <= k`` is planned as a window group limit, which keeps
    only k rows per user in each task before the shuffle.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("attempted_at"), F.desc("log_id"))
    return (distinct_logs(logs, "user_id", "attempted_at", "is_success", "ip_address")
            .where(F.col("user_id").isNotNull())
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "log_id", "attempted_at",
                    "is_success", "ip_address"))


def email_drift(logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attempts whose typed email differs from the account's once folded."""
    acc = accounts.where(F.col("email").isNotNull()).select(
        "user_id", F.col("email").alias("account_email"))
    return (distinct_logs(logs, "user_id", "email").join(acc, "user_id")
            .where(fold_email("email") != fold_email("account_email"))
            .select("log_id", "user_id", F.col("email").alias("logged_email"), "account_email")
            .distinct())


def _failures(logs: DataFrame, *more: str) -> DataFrame:
    return (distinct_logs(logs, "user_id", "attempted_at", "is_success", *more)
            .where(failed() & F.col("user_id").isNotNull())
            .withColumn("_t", micros("attempted_at")))


def failure_bursts(logs: DataFrame, threshold: int = 5, within_minutes: int = 15,
                   bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Failures with at least ``threshold`` failures of the user in [t - within, t].

    Successes do not reset the count; equal times count together.
    """
    fails = _failures(logs).select("user_id", "_t", "log_id", "attempted_at")
    counted = trailing_count(fails, ["user_id"], within_minutes * MINUTE_US, F.lit(True),
                             F.lit(True), True, bucket_us)
    return (counted.where(F.col("window_count") >= threshold)
            .select("log_id", "user_id", "attempted_at",
                    F.col("window_count").alias("window_failures")))


def brute_force_successes(logs: DataFrame, threshold: int = 5, within_minutes: int = 15,
                          bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Successes preceded by ``threshold`` failures of the user in [t - within, t)."""
    rows = (distinct_logs(logs, "user_id", "attempted_at", "is_success")
            .where(F.col("user_id").isNotNull() & F.col("is_success").isNotNull())
            .select("user_id", micros("attempted_at").alias("_t"), "log_id", "attempted_at",
                    "is_success"))
    counted = trailing_count(rows, ["user_id"], within_minutes * MINUTE_US, failed(),
                             succeeded(), False, bucket_us)
    return (counted.where(F.col("window_count") >= threshold)
            .select("log_id", "user_id", "attempted_at",
                    F.col("window_count").alias("prior_failures")))


def daily_active_users(logs: DataFrame) -> DataFrame:
    """Per day: users with a success and users with any attempt."""
    return (logs.groupBy(day_of("attempted_at").alias("day"))
            .agg(F.count_distinct(F.when(succeeded(), F.col("user_id"))).alias("active_users"),
                 F.count_distinct("user_id").alias("attempting_users")))


def rolling_active_users(logs: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Users with a success in the trailing 7 and 28 days, for every day of the log.

    Each (user, success day) counts the user from that day up to the day
    before the user's next success day, capped at the span; such pieces
    never overlap, so summing +1/-1 day deltas counts distinct users
    exactly. A user has at most one row per calendar day here, so the
    per-user ``lead`` works on a bounded partition even for the busiest
    user; the deltas are then one row per day.
    """
    bounds = logs.agg(F.min(day_of("attempted_at")).alias("lo"),
                      F.max(day_of("attempted_at")).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    active = (logs.where(succeeded() & F.col("user_id").isNotNull())
              .select("user_id", F.unix_date(day_of("attempted_at")).alias("_t")).distinct())
    nxt = F.lead("_t").over(Window.partitionBy("user_id").orderBy("_t"))
    active = active.withColumn("_next", nxt)
    names = [f"active_{span}d" for span in spans]
    parts = [F.struct(F.col("_t").alias("_x"), *[F.lit(1).alias(n) for n in names])]
    for i, span in enumerate(spans):
        end = F.least(F.col("_t") + span, F.coalesce(F.col("_next"), F.col("_t") + span))
        parts.append(F.struct(end.alias("_x"), *[F.lit(-1 if j == i else 0).alias(n)
                                                 for j, n in enumerate(names)]))
    deltas = (active.select(F.explode(F.array(*parts)).alias("_e")).select("_e.*")
              .groupBy("_x").agg(*[F.sum(n).alias(n) for n in names]))
    w = Window.orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    level = deltas.select(F.date_from_unix_date("_x").alias("day"),
                          *[F.sum(n).over(w).alias(n) for n in names])
    w2 = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(level, "day", "left").select(
        "day", *[F.coalesce(F.last(n, ignorenulls=True).over(w2), F.lit(0)).cast("long").alias(n)
                 for n in names])


def hourly_login_pattern(logs: DataFrame) -> DataFrame:
    """Attempts and failures for all 168 (weekday, hour) cells, Monday = 1."""
    spark = logs.sparkSession
    counts = (distinct_logs(logs, "attempted_at", "is_success")
              .groupBy((F.weekday("attempted_at") + 1).alias("weekday"),
                       F.hour("attempted_at").alias("hour"))
              .agg(F.count("*").alias("attempts"), F.count_if(failed()).alias("failures")))
    grid = (spark.range(7 * 24).select((F.col("id") / 24 + 1).cast("int").alias("weekday"),
                                       (F.col("id") % 24).cast("int").alias("hour")))
    return (F.broadcast(grid).join(counts, ["weekday", "hour"], "left")
            .select("weekday", "hour",
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                    F.coalesce("failures", F.lit(0)).cast("long").alias("failures")))


def password_spray_ips(logs: DataFrame, users: int = 10, within_minutes: int = 60,
                       bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Addresses whose failures reach ``users`` distinct users within the window."""
    fails = _failures(logs, "ip_address").withColumn("ip_address", address_key("ip_address"))
    spread = trailing_distinct(fails.select("ip_address", "user_id", "_t"),
                               fails.select("ip_address", "_t", "attempted_at").distinct(),
                               ["ip_address"], "user_id", within_minutes * MINUTE_US)
    flagged = (spread.groupBy("ip_address")
               .agg(F.max("window_count").alias("max_spread"),
                    F.min(F.when(F.col("window_count") >= users, F.col("attempted_at")))
                    .alias("first_flagged_at"))
               .where(F.col("max_spread") >= users))
    totals = fails.groupBy("ip_address").agg(F.count("*").alias("failures"))
    return flagged.join(totals, "ip_address").select(
        "ip_address", "max_spread", "first_flagged_at", "failures")


def credential_stuffing_targets(logs: DataFrame, addresses: int = 10) -> DataFrame:
    """(user, day) pairs whose failures come from at least ``addresses`` addresses."""
    return (_failures(logs, "ip_address")
            .groupBy("user_id", day_of("attempted_at").alias("day"))
            .agg(F.count_distinct(address_key("ip_address")).alias("distinct_ips"),
                 F.count("*").alias("failures"))
            .where(F.col("distinct_ips") >= addresses))


def first_uses(logs: DataFrame) -> DataFrame:
    """First log row ``f`` of each (user, address key) by (attempted_at, log_id)."""
    return (logs.where(F.col("user_id").isNotNull())
            .groupBy("user_id", address_key("ip_address").alias("ip_address"))
            .agg(F.min(F.struct("attempted_at", "log_id", "is_success")).alias("f")))


def new_ip_successes(logs: DataFrame) -> DataFrame:
    """Successes from an address key the user had not used in any earlier row.

    Only the first row of each (user, address) pair by (attempted_at, log_id)
    can qualify, so this is one aggregate, with no window over the user.
    """
    return (first_uses(logs).where(F.col("f.is_success") == F.lit(True))
            .select(F.col("f.log_id").alias("log_id"), "user_id", "ip_address",
                    F.col("f.attempted_at").alias("attempted_at")))


def top_failing_ips(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` address keys with most failures, ties broken by key."""
    per_ip = (distinct_logs(logs, "ip_address", "is_success", "user_id").where(failed())
              .groupBy(address_key("ip_address").alias("ip_address"))
              .agg(F.count("*").alias("failures"), F.count_distinct("user_id").alias("users")))
    top = per_ip.orderBy(F.desc("failures"), F.asc("ip_address")).limit(k)
    w = Window.orderBy(F.desc("failures"), F.asc("ip_address"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ip_address",
                      "failures", "users")


def _per_user_outcomes(logs: DataFrame) -> DataFrame:
    outcome = (F.when(succeeded(), "success").when(failed(), "failure").otherwise("unknown"))
    return (distinct_logs(logs, "user_id", "is_success").where(F.col("user_id").isNotNull())
            .groupBy("user_id", outcome.alias("outcome")).agg(F.count("*").alias("n")))


def login_outcome_cube(logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attempts over all groupings of (country, role, outcome).

    Logs are first reduced to one row per (user, outcome), then joined to
    the account and cubed.
    """
    joined = _per_user_outcomes(logs).join(accounts.select("user_id", "country", "role"),
                                           "user_id")
    return (joined.cube("country", "role", "outcome")
            .agg(F.grouping_id("country", "role", "outcome").alias("grouping_level"),
                 F.sum("n").alias("attempts"))
            .select("country", "role", "outcome",
                    F.col("grouping_level").cast("int"), F.col("attempts").cast("long")))


def failure_rate_by_country(logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Failure rate per account country (null is its own country)."""
    per_user = (distinct_logs(logs, "user_id", "is_success").where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count("*").alias("a"), F.count_if(failed()).alias("f")))
    return (per_user.join(accounts.select("user_id", "country"), "user_id")
            .groupBy("country")
            .agg(F.sum("a").alias("attempts"), F.sum("f").alias("failures"),
                 F.count("*").alias("users"))
            .select("country", F.col("attempts").cast("long"), F.col("failures").cast("long"),
                    (F.col("failures") / F.col("attempts")).alias("failure_rate"),
                    F.col("users").cast("long")))


def numbered_sessions(rows: DataFrame, gap_minutes: int, bucket_us: int = DEFAULT_BUCKET_US,
                      keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Add ``_session``: a user's next number after more than ``gap`` of silence.

    ``rows`` carry ``_t`` (microseconds) and ``keys``, by default the user. Session starts come
    from a trailing count (no earlier row within the gap) and the number is a
    running count of starts, both skew-safe. Rows at the same instant share
    their start flag, and a running count includes ties, so they share a
    session.
    """
    # An instant starts a session when no row of the user lies in [t - gap, t).
    quiet = trailing_count(rows, keys, gap_minutes * MINUTE_US, F.lit(True), F.lit(True),
                           include_probe_instant=False, out="_before")
    starts = quiet.withColumn("_start", (F.col("_before") == 0).cast("long"))
    return running_sum(starts, keys, "_t", "_start", "_session", bucket_us)


def login_sessions(logs: DataFrame, gap_minutes: int = 30,
                   bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Sessions per user: a new one starts after more than ``gap`` of silence."""
    rows = (distinct_logs(logs, "user_id", "attempted_at", "is_success")
            .where(F.col("user_id").isNotNull())
            .withColumn("_t", micros("attempted_at")))
    return (numbered_sessions(rows, gap_minutes, bucket_us).groupBy("user_id", "_session")
            .agg(F.min("attempted_at").alias("session_start"),
                 F.max("attempted_at").alias("session_end"),
                 F.count("*").alias("attempts"), F.count_if(succeeded()).alias("successes"),
                 F.count_if(failed()).alias("failures"))
            .drop("_session"))


def login_intervals(logs: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Mean and longest gap in hours between successive successes per user."""
    wins = (distinct_logs(logs, "user_id", "attempted_at", "is_success")
            .where(succeeded() & F.col("user_id").isNotNull())
            .select("user_id", "attempted_at", "log_id").withColumn("_t", micros("attempted_at")))
    stats = (wins.groupBy("user_id")
             .agg(F.count("*").alias("successes"), F.min("attempted_at").alias("_lo"),
                  F.max("attempted_at").alias("_hi"))
             .where(F.col("successes") >= 2))
    # Rows at the same instant have a gap of 0 between them; previous_time
    # looks strictly back, so only the first row of an instant gets a gap.
    gaps = (previous_time(wins, ["user_id"], "_t", "_prev", bucket_us)
            .groupBy("user_id")
            .agg(F.max(F.col("_t") - F.col("_prev")).alias("_gap")))
    return (stats.join(gaps, "user_id")
            .select("user_id", "successes",
                    (hours_between("_lo", "_hi") / (F.col("successes") - 1)).alias("mean_gap_hours"),
                    (F.coalesce(F.col("_gap"), F.lit(0)) / F.lit(3_600_000_000.0))
                    .alias("max_gap_hours")))


def late_log_rows(logs: DataFrame, slack_minutes: int = 5, block: int = 1_000_000) -> DataFrame:
    """Rows whose attempt time is more than ``slack`` before the high-water mark.

    ``high_water`` is the largest attempted_at among rows with a smaller
    log_id. Rows are cut into blocks of consecutive log_ids: a running max
    inside each block plus the max of all earlier blocks, so no task sees
    more than one block.
    """
    rows = distinct_logs(logs, "attempted_at").where(F.col("log_id").isNotNull())
    staged = rows.withColumn("_blk", F.floor(F.col("log_id") / block))
    tops = staged.groupBy("_blk").agg(F.max("attempted_at").alias("_bmax"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select("_blk", F.max("_bmax").over(before).alias("_carry"))
    inside = Window.partitionBy("_blk").orderBy("log_id").rangeBetween(
        Window.unboundedPreceding, -1)
    local = staged.withColumn("_in", F.max("attempted_at").over(inside))
    hw = F.greatest(F.col("_in"), F.col("_carry"))
    return (local.join(carried, "_blk")
            .withColumn("high_water", hw)
            .where(F.col("attempted_at") < F.col("high_water") - F.expr(
                f"INTERVAL {slack_minutes} MINUTES"))
            .select("log_id", "attempted_at", "high_water",
                    seconds_between("attempted_at", "high_water").alias("lateness_seconds")))


def first_successful_login(accounts: DataFrame, logs: DataFrame) -> DataFrame:
    """Per account: first success and hours from creation to it."""
    first = (logs.where(succeeded() & F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.min("attempted_at").alias("first_success_at")))
    return (accounts.select("user_id", "created_at").join(first, "user_id", "left")
            .select("user_id", "created_at", "first_success_at",
                    hours_between("created_at", "first_success_at")
                    .alias("hours_to_first_success")))


def dormant_accounts(accounts: DataFrame, logs: DataFrame, as_of: dt.datetime,
                     days: int = 60) -> DataFrame:
    """Usable accounts with no success in [as_of - days, as_of)."""
    from gatelog.operators.accounts import usable_at

    t = ntz(as_of)
    wins = (logs.where(succeeded() & F.col("user_id").isNotNull() & (F.col("attempted_at") < t))
            .groupBy("user_id")
            .agg(F.max("attempted_at").alias("last_success_at")))
    usable = accounts.where(usable_at(t)).select("user_id")
    cutoff = t - F.expr(f"INTERVAL {days} DAYS")
    return (usable.join(wins, "user_id", "left")
            .where(F.col("last_success_at").isNull() | (F.col("last_success_at") < cutoff))
            .select("user_id", "last_success_at"))


def signup_cohort_retention(accounts: DataFrame, logs: DataFrame) -> DataFrame:
    """Per creation-month cohort and later log month: cohort size and active users.

    Activity months per cohort come from ``sequence`` up to the last log
    month and an equi-join on the months present, so no theta join is
    needed; success logs are reduced to distinct (user, month) first.
    """
    cohorts = (accounts.where(F.col("created_at").isNotNull())
               .select("user_id", F.trunc(day_of("created_at"), "month").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    months = logs.select(F.trunc(day_of("attempted_at"), "month").alias("activity_month")).distinct()
    last = months.agg(F.max("activity_month")).scalar()
    grid = (sizes.where(F.col("cohort_month") <= last)
            .withColumn("activity_month",
                        F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))))
            .join(months, "activity_month", "left_semi"))
    active = (logs.where(succeeded() & F.col("user_id").isNotNull())
              .select("user_id", F.trunc(day_of("attempted_at"), "month").alias("activity_month"))
              .distinct()
              .join(cohorts, "user_id")
              .groupBy("cohort_month", "activity_month").agg(F.count("*").alias("active_users")))
    return (grid.join(active, ["cohort_month", "activity_month"], "left")
            .select("cohort_month", "activity_month", "cohort_size",
                    F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
                    (F.coalesce("active_users", F.lit(0)) / F.col("cohort_size")).alias("share")))


def unverified_successes(logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Successes by accounts whose stored is_verified is not true."""
    unverified = accounts.where(~F.coalesce(F.col("is_verified"), F.lit(False))).select("user_id")
    return (distinct_logs(logs, "user_id", "attempted_at", "is_success").where(succeeded())
            .join(unverified, "user_id", "left_semi")
            .select("log_id", "user_id", "attempted_at").distinct())


def blocked_account_successes(logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Successes the account's state should have refused, with the first reason."""
    acc = accounts.select("user_id", "is_locked_out", "valid_to", "is_active", "created_at")
    t = F.col("attempted_at")
    reason: Column = (
        F.when(F.col("is_locked_out") == F.lit(True), "locked")
        .when(F.col("valid_to").isNotNull() & (F.col("valid_to") <= t), "expired")
        .when(~F.coalesce(F.col("is_active"), F.lit(False)), "inactive")
        .when(F.col("created_at").isNotNull() & (F.col("created_at") > t), "before_created"))
    return (distinct_logs(logs, "user_id", "attempted_at", "is_success").where(succeeded())
            .join(acc, "user_id")
            .select("log_id", "user_id", "attempted_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def login_logs_with_accounts(logs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each log row with its account's details; missing accounts give nulls."""
    acc = accounts.select("user_id", F.col("email").alias("account_email"), "first_name",
                          "last_name", "role", "country")
    return (distinct_logs(logs).join(acc, "user_id", "left")
            .select("log_id", "user_id", "attempted_at", "is_success", "ip_address",
                    F.col("email").alias("logged_email"), "account_email", "first_name",
                    "last_name", "role", "country"))
