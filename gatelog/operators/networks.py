"""Source addresses in canonical form: ranges behind many failures, accounts in use from two places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatelog.functions.columns import micros
from gatelog.functions.ip import address_bits, canonical_ip, network_text
from gatelog.operators.logins import distinct_logs, failed, succeeded
from gatelog.operators.windows import HOUR_US, MINUTE_US, running_sum

#: Bits by which ranges get longer in one pass over the addresses.
STEP = 8


def with_canonical_address(rows: DataFrame, out: str = "address") -> DataFrame:
    """Add the canonical text of ``ip_address``, null if it is invalid.

    The parser sees every distinct value once.
    """
    known = rows.select("ip_address").distinct().select("ip_address", canonical_ip("ip_address")["canonical"].alias(out))
    return rows.join(known, "ip_address", "left")


def heavy_networks(logs: DataFrame, percent: int = 1) -> DataFrame:
    """The narrowest address ranges behind at least ``percent`` of all failures.

    Failures in a heavy range do not count again for the ranges around it.
    ``own_failures`` are those left for the range itself, ``failures`` and
    ``successes`` all in it: the latter is what a block would cost.

    A heavy range holds the share in total, and so do all ranges around it.
    These are found from the top down, ``STEP`` bits at a time, and only
    addresses inside of them are looked at again. At most ``100 / percent``
    ranges of each length can hold the share, so their totals fit the driver,
    where the overlaps are settled.
    """
    spark = logs.sparkSession
    counts = [F.count_if(failed()).alias("failures"), F.count_if(succeeded()).alias("successes")]
    sums = [F.sum(c).alias(c) for c in ("failures", "successes")]
    addresses = (distinct_logs(logs, "ip_address", "is_success").groupBy("ip_address").agg(*counts)
                 .select(address_bits("ip_address").alias("bits"), "failures", "successes")
                 .where(F.col("bits").isNotNull()).groupBy("bits").agg(*sums).checkpoint(eager=True))
    total = addresses.agg(F.sum("failures")).first()[0] or 0
    large: dict[str, tuple[int, int]] = {}
    length, around = 0, [""]
    while around and total:
        inside = (addresses.where(F.length("bits") > length).withColumn("_around", F.substring("bits", 1, length))
                  .join(F.broadcast(spark.createDataFrame([(a,) for a in around], "_around string")), "_around"))
        each = F.explode(F.sequence(F.lit(length + 1), F.least(F.length("bits"), F.lit(length + STEP))))
        found = (inside.withColumn("_n", each).groupBy(F.substring("bits", F.lit(1), F.col("_n")).alias("start"))
                 .agg(*sums).where((F.col("failures") > 0) & (100 * F.col("failures") >= percent * total)).collect())
        large.update({r.start: (r.failures, r.successes) for r in found})
        length += STEP
        around = [r.start for r in found if len(r.start) == length]
    heavy, outermost = [], []
    for start in sorted(large, key=len, reverse=True):
        within = [h for h in outermost if h.startswith(start)]
        failures, successes = large[start]
        own = failures - sum(large[h][0] for h in within)
        if own > 0 and 100 * own >= percent * total:
            heavy.append((network_text(start), own, failures, successes))
            outermost = [h for h in outermost if h not in within] + [start]
    return spark.createDataFrame(heavy, "network string, own_failures long, failures long, successes long")


def address_sessions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``started`` and ``ended`` of every user's sessions from each valid address ``ip``.

    Successes in one stretch of ``gap_minutes`` are in one session, so a stretch is
    reduced to its first and last success before it is compared to the next: an
    address gives one row per stretch at most, however busy it is. Copies of a
    row change nothing.
    """
    gap = gap_minutes * MINUTE_US
    key = ["user_id", "ip"]
    t = micros("attempted_at")
    stretches = (logs.where(succeeded() & F.col("user_id").isNotNull())
                 .select("user_id", canonical_ip("ip_address")["canonical"].alias("ip"), "attempted_at")
                 .groupBy(*key, (t - F.pmod(t, F.lit(max(gap, 1)))).alias("_stretch"))
                 .agg(F.min("attempted_at").alias("started"), F.max("attempted_at").alias("ended")))
    in_order = Window.partitionBy(*key).orderBy("_stretch")
    silence = micros("started") - micros(F.lag("ended").over(in_order))
    return (stretches.withColumn("_new", F.when(silence <= gap, 0).otherwise(1))
            .withColumn("_session", F.sum("_new").over(in_order))
            .groupBy(*key, "_session").agg(F.min("started").alias("started"), F.max("ended").alias("ended"))
            .where(F.col("ip").isNotNull()).drop("_session"))


def _in_company(sessions: DataFrame) -> DataFrame:
    """Sessions in one of whose hours the user has another one; no others can overlap."""
    hour = lambda c: F.floor(micros(c) / F.lit(HOUR_US))
    together = Window.partitionBy("user_id", "_hour")
    return (sessions.withColumn("_hour", F.explode(F.sequence(hour("started"), hour("ended"))))
            .withColumn("_n", F.count("*").over(together)).where("_n > 1").drop("_hour", "_n").distinct())


def overlapping_sessions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Pairs of one user's sessions from different addresses that have an instant in common.

    A session is a run of successes from one address without a longer pause
    than ``gap_minutes``. A user's sessions are numbered by their start, and the
    number of starts up to a session's end tells which later ones overlap it. So each
    pair that is built is a result, however many sessions a user has.
    """
    key = ["user_id", "ip"]
    sessions = _in_company(address_sessions(logs, gap_minutes)).checkpoint(eager=True)
    ends = sessions.select("*", micros("ended").alias("_t"), F.lit(0).alias("_starts"))
    events = sessions.select("*", micros("started").alias("_t"), F.lit(1).alias("_starts")).unionByName(ends)
    counted = running_sum(events, ["user_id"], "_t", "_starts", "_n").checkpoint(eager=True)
    # Sessions that start at the same instant are numbered by address.
    together = Window.partitionBy("user_id", "_t")
    numbered = counted.where("_starts = 1").withColumn(
        "_number", F.col("_n") - F.count("*").over(together) + F.row_number().over(together.orderBy("ip")))
    first = (numbered.select(*key, "started", "ended", "_number")
             .join(counted.where("_starts = 0").select(*key, "started", F.col("_n").alias("_upto")), [*key, "started"])
             .where("_number < _upto")
             .select("user_id", F.col("ip").alias("ip_a"), F.col("started").alias("started_a"), "ended",
                     F.explode(F.sequence(F.col("_number") + 1, "_upto")).alias("_number")))
    second = numbered.select("user_id", "_number", F.col("ip").alias("ip_b"), F.col("started").alias("started_b"),
                             F.col("ended").alias("_ended"))
    return first.join(second, ["user_id", "_number"]).select(
        "user_id", "ip_a", "started_a", "ip_b", "started_b", F.col("started_b").alias("overlap_start"),
        F.least("ended", "_ended").alias("overlap_end"))
