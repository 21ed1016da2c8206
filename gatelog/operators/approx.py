"""Approximate and sampled views of the login log, for very large logs.

These trade exactness for a single partially aggregated pass: no operator
here shuffles whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelog.functions.columns import address_key
from gatelog.operators.logins import failed, succeeded
from gatelog.sources.tables import day_of


def approx_daily_active_users(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct successful users per day.

    Replayed rows cannot change a distinct count, so no de-duplication pass
    is needed; a day without successes estimates exactly 0.
    """
    return (logs.groupBy(day_of("attempted_at").alias("day"))
            .agg(F.approx_count_distinct(F.when(succeeded(), F.col("user_id")), rsd)
                 .cast("double").alias("active_users_estimate")))


def approx_top_ips(logs: DataFrame, share: float = 0.01, slack: float = 0.75) -> DataFrame:
    """Address keys causing at least ``share`` of all failed logins.

    Replayed rows count once. Keys are listed from ``slack * share``.
    """
    fails = (logs.where(failed()).select(address_key("ip_address").alias("ip_address"), "log_id")
             .distinct())
    per_key = fails.groupBy("ip_address").agg(F.count("*").alias("n"))
    total = fails.agg(F.count("*")).scalar()
    return (per_key.where(F.col("n") >= total * F.lit(share * slack))
            .select("ip_address", F.col("n").cast("double").alias("failures_estimate")))


def approx_user_attempt_quantiles(logs: DataFrame,
                                  quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of attempts per user (rank error about 1/accuracy)."""
    per_user = (logs.where(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count_distinct("log_id").alias("a")))
    qs = per_user.agg(F.percentile_approx("a", list(quantiles), accuracy).alias("v"))
    return qs.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("v").alias("attempts")))
        .alias("z")).select(F.col("z.q").cast("double").alias("q"),
                            F.col("z.attempts").cast("double").alias("attempts"))


def sample_login_logs(logs: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each distinct log row with probability ``fraction``.

    The choice is a hash of log_id and seed, so every copy of a replayed row
    gets the same decision, the filter runs before any shuffle, and a
    recomputed task picks the same rows.
    """
    scale = 1_000_000
    pick = F.pmod(F.xxhash64(F.col("log_id"), F.lit(seed)), F.lit(scale)) < F.lit(
        int(fraction * scale))
    return logs.where(pick).dropDuplicates(["log_id"])
