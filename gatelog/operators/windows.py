"""Skew-safe ordered computations per key.

A window partitioned only by user or address puts a hot key (a service
account or an attacking address can hold a large share of all rows) into a
single task. These helpers split each key's rows into time buckets, do the
ordered work inside (key, bucket) partitions, and carry what crosses bucket
borders through a small table of per-bucket totals. The result is exact and
no partition holds more than one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000

# Default bucket width: one hour of event time per (key, bucket) partition.
DEFAULT_BUCKET_US = HOUR_US


def running_sum(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same key with ``order`` <= this row's.

    ``order`` is a long (microseconds); ties are summed together. Computed as
    a sum inside each (key, bucket) plus the totals of the key's earlier
    buckets.
    """
    keys = list(keys)
    b = F.floor(F.col(order) / F.lit(bucket_us)).alias("_b")
    staged = df.withColumn("_b", b)
    totals = staged.groupBy(*keys, "_b").agg(F.sum(value).alias("_bt"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_b",
                            F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*keys, "_b").orderBy(order).rangeBetween(
        Window.unboundedPreceding, 0)
    summed = staged.withColumn("_in", F.sum(value).over(inside))
    return (summed.join(offsets, [*keys, "_b"])
            .withColumn(out, F.col("_in") + F.col("_off"))
            .drop("_b", "_in", "_off"))


def previous_time(df: DataFrame, keys: Sequence[str], order: str, out: str,
                  bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Add ``out`` = the largest ``order`` of the same key strictly below this row's.

    Null for a key's earliest time. ``order`` is a long (microseconds).
    """
    keys = list(keys)
    staged = df.withColumn("_b", F.floor(F.col(order) / F.lit(bucket_us)))
    tops = staged.groupBy(*keys, "_b").agg(F.max(order).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(*keys, "_b", F.max("_bmax").over(before).alias("_carry"))
    inside = Window.partitionBy(*keys, "_b").orderBy(order).rangeBetween(
        Window.unboundedPreceding, -1)
    local = staged.withColumn("_in", F.max(order).over(inside))
    return (local.join(carried, [*keys, "_b"])
            .withColumn(out, F.coalesce(F.col("_in"), F.col("_carry")))
            .drop("_b", "_in", "_carry"))


def trailing_counts(rows: DataFrame, keys: Sequence[str], width_us: int,
                    events: dict[str, Column], is_probe: Column | None = None,
                    include_probe_instant: bool = True, bucket_us: int | None = None,
                    latest: str | None = None) -> DataFrame:
    """For each probe row, count event rows of the same key in a trailing window.

    ``rows`` carries ``keys`` and ``_t`` (microseconds). ``events`` names each
    count and the rows it counts; ``is_probe`` marks the rows that get results
    (all by default; a row may be both). The window is [t - width, t], or
    [t - width, t) without ``include_probe_instant``. ``latest`` names a column
    for the time of the last event of any kind in the window, null if none.
    Returns the probe rows with the new columns.

    An event covers the probe times for which it is in the window: it adds 1
    where its cover starts and takes 1 away behind its end, so a running sum
    counts the covers that hold a probe. The work grows with the rows,
    however many fall into one window. Rows are split into (key, time bucket)
    partitions; a cover that crosses a bucket border is copied whole into the
    next bucket.
    """
    pr = F.lit(True) if is_probe is None else is_probe
    keys = list(keys)
    flags = {f"_ev{i}": F.coalesce(c, F.lit(False)) for i, c in enumerate(events.values())}
    ev = F.array_contains(F.array(*[F.col(f) for f in flags]), True)
    bucket = max(bucket_us or DEFAULT_BUCKET_US, 2 * width_us)
    home = F.floor(F.col("_t") / F.lit(bucket))
    begin = F.col("_t") if include_probe_instant else F.col("_t") + 1
    end = F.col("_t") + F.lit(width_us + 1)

    def mark(time: Column, delta: int, probe: bool) -> Column:
        return F.struct(time.cast("long").alias("x"), F.lit(delta).alias("d"), F.lit(probe).alias("p"))

    cover = F.array(mark(begin, 1, False), mark(end, -1, False))
    none = F.filter(cover, lambda m: F.lit(False))
    crosses = ev & (end > (home + 1) * F.lit(bucket))
    marks = F.concat(F.when(pr & (F.col("b") == home), F.array(mark(F.col("_t"), 0, True))).otherwise(none),
                     F.when(ev, cover).otherwise(none))
    # Rows are shuffled before they are turned into marks, of which there are several times as many.
    staged = (rows.withColumns(flags).where(pr | ev)
              .withColumn("b", F.explode(F.when(crosses, F.array(home, home + 1)).otherwise(F.array(home))))
              .repartition(*keys, "b")
              .withColumn("_m", F.explode(marks)).select("*", "_m.*").drop("_m"))
    upto = Window.partitionBy(*keys, "b").orderBy("x").rangeBetween(Window.unboundedPreceding, 0)
    found = {name: F.sum(F.when(F.col(flag), F.col("d")).otherwise(0)).over(upto).cast("long")
             for name, flag in zip(events, flags)}
    if latest:
        last = F.max(F.when(F.col("d") == 1, F.col("_t"))).over(upto)
        found[latest] = F.when(last >= F.col("_t") - F.lit(width_us), last)
    return (staged.select("*", *[c.alias(name) for name, c in found.items()]).where("p")
            .drop("b", "x", "d", "p", *flags))


def trailing_count(rows: DataFrame, keys: Sequence[str], width_us: int, is_event: Column,
                   is_probe: Column, include_probe_instant: bool = True,
                   bucket_us: int | None = None, out: str = "window_count") -> DataFrame:
    """:func:`trailing_counts` of one kind of event, in ``out``."""
    return trailing_counts(rows, keys, width_us, {out: is_event}, is_probe,
                           include_probe_instant, bucket_us)


def trailing_distinct(events: DataFrame, probes: DataFrame, keys: Sequence[str],
                      member: str, width_us: int,
                      bucket_us: int | None = None) -> DataFrame:
    """Count distinct ``member`` values among events of the same key in [t - width, t].

    ``events`` carry ``keys``, ``member`` and ``_t``; ``probes`` carry ``keys``,
    ``_t`` and any payload. Returns the probes with ``window_count``.

    An event of member m at s covers probe times [s, s + width], cut short
    where m's next event starts, so covers of one member never overlap and
    a sum of their +1/-1 deltas counts members, not events. Both steps are
    single windows over (key, time bucket) partitions: the next event only
    matters within ``width``, so the first ``width`` of each bucket is
    copied back into the previous bucket as look-ahead; a cover crossing a
    bucket border is copied whole into the next bucket, so a running sum
    from each bucket's start counts the covers holding a probe.
    """
    keys = list(keys)
    bucket = max(bucket_us or DEFAULT_BUCKET_US, 2 * width_us)
    ev = events.select(*keys, member, "_t").distinct()
    home = F.floor(F.col("_t") / F.lit(bucket))
    head = F.col("_t") < home * F.lit(bucket) + F.lit(width_us + 1)
    ev = ev.withColumn("_home", home).withColumn(
        "_bk", F.explode(F.when(head, F.array(F.col("_home"), F.col("_home") - 1))
                         .otherwise(F.array(F.col("_home")))))
    nxt = F.lead("_t").over(Window.partitionBy(*keys, member, "_bk").orderBy("_t"))
    cut = F.when(nxt.isNull() | (nxt > F.col("_t") + width_us),
                 F.col("_t") + width_us + 1).otherwise(nxt)
    covers = ev.withColumn("_end", cut).where(F.col("_bk") == F.col("_home"))
    # A cover is at most width + 1 long, so it crosses at most one bucket
    # border; one that does is copied whole into the next bucket too.
    crosses = F.col("_end") > (F.col("_home") + 1) * F.lit(bucket)
    covers = covers.withColumn(
        "_bk", F.explode(F.when(crosses, F.array(F.col("_home"), F.col("_home") + 1))
                         .otherwise(F.array(F.col("_home")))))
    deltas = (covers.select(*keys, "_bk", F.explode(F.array(
        F.struct(F.col("_t").alias("_x"), F.lit(1).alias("_d")),
        F.struct(F.col("_end").alias("_x"), F.lit(-1).alias("_d")))).alias("_e"))
        .select(*keys, "_bk", "_e._x", "_e._d"))
    payload = [c for c in probes.columns if c not in keys and c != "_t"]
    marks = probes.select(*keys, F.floor(F.col("_t") / F.lit(bucket)).alias("_bk"),
                          F.col("_t").alias("_x"), F.lit(0).alias("_d"),
                          F.struct(*payload).alias("_p"))
    empty = F.lit(None).cast(marks.schema["_p"].dataType)
    both = deltas.withColumn("_p", empty).unionByName(marks)
    # Every cover active in a bucket has both its deltas there, so a running
    # sum from the bucket's start is the number of covers holding the probe.
    w = Window.partitionBy(*keys, "_bk").orderBy("_x").rangeBetween(Window.unboundedPreceding, 0)
    counted = both.withColumn("window_count", F.sum("_d").over(w))
    return (counted.where(F.col("_p").isNotNull())
            .select(*keys, F.col("_x").alias("_t"), "_p.*",
                    F.col("window_count").cast("long")))
