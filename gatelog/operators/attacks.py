"""Attacks on the login service as a whole, on single accounts, and what lockouts would do.

The log is reduced before anything is ordered: to one row per (user, address)
for takeovers, to counts per hour for incidents, and to unbroken stretches of
attempts for the lockout replay.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelog.functions.columns import EPOCH, address_key, micros, ntz
from gatelog.operators.logins import distinct_logs, failed, first_uses, numbered_sessions
from gatelog.operators.windows import HOUR_US, MINUTE_US


def account_takeover_suspects(logs: DataFrame, changes: DataFrame, within_hours: int = 24) -> DataFrame:
    """Email changes that follow a successful login from an address new to the user.

    The login lies at most ``within_hours`` before the change; of several, the
    last one is given. A user's very first log row is no sign of a stranger.
    Logins and changes meet in (user, time bucket) partitions, where one
    window looks up the last login, so the work grows with the rows.
    """
    first = first_uses(logs)
    start = first.groupBy("user_id").agg(F.min("f").alias("_start"))
    strange = (first.where("f.is_success").join(start, "user_id")
               .where("f.log_id <> _start.log_id")
               .select("user_id", micros("f.attempted_at").alias("_t"),
                       F.struct("f.log_id", "ip_address", "f.attempted_at").alias("_login")))
    width = within_hours * HOUR_US
    home = F.floor(F.col("_t") / F.lit(width))
    logins = strange.withColumn("_b", F.explode(F.array(home, home + 1)))
    asked = (changes.where(F.col("email").isNotNull()).select("seq", "user_id", "changed_at").distinct()
             .withColumn("_t", micros("changed_at")).withColumn("_b", home))
    upto = (Window.partitionBy("user_id", "_b").orderBy("_t", F.col("seq").isNotNull(), "_login.log_id")
            .rowsBetween(Window.unboundedPreceding, 0))
    return (asked.unionByName(logins, allowMissingColumns=True)
            .withColumn("_last", F.last("_login", ignorenulls=True).over(upto))
            .where(F.col("seq").isNotNull() & (micros("_last.attempted_at") >= F.col("_t") - F.lit(width)))
            .select("seq", "user_id", "changed_at", "_last.*"))


def attack_incidents(logs: DataFrame, least: int = 20, factor: int = 2, days: int = 28,
                     least_days: int = 7) -> DataFrame:
    """Runs of hours in which failures far exceed what that hour of the day is used to.

    An hour is compared with the median of the same hour on the ``days`` days
    before, as far as the log reaches back, and needs ``least_days`` of them. It is
    hot with at least ``least`` failures and ``factor`` times that median (or
    1, if that is more).
    """
    hour = F.floor(micros("attempted_at") / F.lit(HOUR_US))
    fails = (distinct_logs(logs, "user_id", "ip_address", "attempted_at", "is_success").where(failed())
             .groupBy(hour.alias("hour"), "user_id", address_key("ip_address").alias("address"))
             .agg(F.count("*").alias("n")).checkpoint(eager=True))
    hourly = fails.groupBy("hour").agg(F.sum("n").alias("failures"))
    busy = hourly.where(F.col("failures") >= least)
    earlier = (busy.select("hour", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_day"))
               .select("hour", (F.col("hour") - 24 * F.col("_day")).alias("_earlier"))
               .where(F.col("_earlier") >= logs.agg(F.min(hour)).scalar()))
    usual = (earlier.join(hourly.select(F.col("hour").alias("_earlier"), "failures"), "_earlier", "left")
             .groupBy("hour").agg(F.median(F.coalesce("failures", F.lit(0))).alias("expected"),
                                  F.count("*").alias("_days"))
             .where(F.col("_days") >= least_days))
    # From here on at most one row per hour of the log: small enough for one
    # ordered pass and for a broadcast.
    run = F.col("hour") - F.row_number().over(Window.orderBy("hour"))
    hot = (busy.join(usual, "hour").where(F.col("failures") >= factor * F.greatest("expected", F.lit(1.0)))
           .withColumn("_run", run).checkpoint(eager=True))
    during = fails.join(F.broadcast(hot.select("hour", "_run")), "hour")

    def leading(column: str, count: str, top: str) -> DataFrame:
        """Distinct values of ``column`` in each incident, and the one with most failures."""
        per_value = (during.where(F.col(column).isNotNull()).groupBy("_run", column)
                     .agg(F.sum("n").alias("n")))
        return (per_value.groupBy("_run")
                .agg(F.count("*").alias(count), F.min(F.struct(-F.col("n"), column)).alias("_top"))
                .select("_run", count, F.col(f"_top.{column}").alias(top)))

    def clock(hours: str) -> Column:
        return F.timestamp_add("HOUR", F.col(hours).cast("int"), ntz(EPOCH))

    return (hot.groupBy("_run").agg(F.min("hour").alias("_from"), (F.max("hour") + 1).alias("_to"),
                                    F.sum("failures").alias("failures"),
                                    F.sum("expected").alias("expected_failures"))
            .join(leading("user_id", "users", "top_user_id"), "_run", "left")
            .join(leading("address", "addresses", "top_ip"), "_run", "left")
            .select(clock("_from").alias("started_at"), clock("_to").alias("ended_at"), "failures",
                    "expected_failures", F.coalesce("users", F.lit(0)).alias("users"),
                    F.coalesce("addresses", F.lit(0)).alias("addresses"), "top_user_id", "top_ip"))


class Lockout:
    """One lockout policy applied to the attempts of one user, in order."""

    def __init__(self, threshold: int, within_us: int, lock_us: int) -> None:
        self.within_us, self.lock_us = within_us, lock_us
        self.recent: deque[int] = deque(maxlen=threshold)
        self.locked_at: int | None = None
        self.locks = self.refused_failures = self.refused_successes = 0

    def judge(self, t: int, is_success: bool) -> None:
        if self.locked_at is not None and t - self.locked_at < self.lock_us:
            self.refused_successes += is_success
            self.refused_failures += not is_success
        elif not is_success:
            self.recent.append(t)
            if len(self.recent) == self.recent.maxlen and t - self.recent[0] <= self.within_us:
                self.locked_at = t
                self.locks += 1


def lockout_policy_comparison(logs: DataFrame, thresholds: Sequence[int] = (3, 5, 10),
                              within_minutes: int = 15, lock_minutes: int = 30) -> DataFrame:
    """Locks, locked users and refused attempts had each threshold been in force.

    A user is locked for ``lock_minutes`` by an allowed failure that is at least the
    ``threshold``-th within ``within_minutes``; refused attempts have no further effect.

    Whether an attempt is refused depends on all before it, but no lock and no
    count outlives a silence of ``lock_minutes`` (or ``within_minutes``, if that is
    longer). So the log is cut at such silences, also that of a busy user, and
    each stretch with enough failures is replayed on its own. A task reads its
    stretches in order and remembers only the last few failures.
    """
    within, lock = within_minutes * MINUTE_US, lock_minutes * MINUTE_US
    rows = (distinct_logs(logs, "user_id", "attempted_at", "is_success")
            .where(F.col("user_id").isNotNull() & F.col("is_success").isNotNull())
            .select("user_id", "log_id", "is_success", micros("attempted_at").alias("_t")))
    stretches = numbered_sessions(rows, max(within_minutes, lock_minutes)).checkpoint(eager=True)
    key = ["user_id", "_session"]
    attacked = (stretches.groupBy(*key).agg(F.count_if(failed()).alias("_n"))
                .where(F.col("_n") >= min(thresholds)).select(*key))
    dealt = (stretches.join(attacked, key, "left_semi").select(*key, "_t", "is_success", "log_id")
             .repartition(*key).sortWithinPartitions(*key, "_t", "log_id"))

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, policies, found = None, [], []

        def close() -> None:
            found.extend((current[0], p.recent.maxlen, p.locks, p.refused_failures, p.refused_successes)
                         for p in policies if p.locks)

        for batch in batches:
            for user, session, t, is_success in zip(*[batch[i].to_pylist() for i in range(4)]):
                if (user, session) != current:
                    close()
                    current, policies = (user, session), [Lockout(n, within, lock) for n in thresholds]
                for policy in policies:
                    policy.judge(t, is_success)
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)
                found.clear()
        close()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    sums = ["locks", "refused_failures", "refused_successes"]
    names = ["user_id", "threshold", *sums]
    per_user = (dealt.mapInArrow(replay, ", ".join(f"{n} long" for n in names))
                .groupBy("threshold", "user_id").agg(*[F.sum(c).alias(c) for c in sums]))
    totals = per_user.groupBy("threshold").agg(F.count("*").alias("locked_users"),
                                               *[F.sum(c).alias(c) for c in sums])
    policies = logs.sparkSession.createDataFrame([(n,) for n in thresholds], "threshold int")
    return policies.join(totals, "threshold", "left").select(
        "threshold", *[F.coalesce(c, F.lit(0)).alias(c)
                       for c in ("locks", "locked_users", "refused_failures", "refused_successes")])
