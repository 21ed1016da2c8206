"""The skew-safe window helpers against brute force on small built rows.

Times are drawn near bucket borders, with ties, several keys and a key that
holds most rows, and buckets are made tiny so many rows cross a border.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gatelog.operators.windows import (
    previous_time,
    running_sum,
    trailing_count,
    trailing_counts,
    trailing_distinct,
)

WIDTH = 10
BUCKET = 40


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        base = rnd.choice([0, 40, 80, 120, 160])
        t = base + rnd.randint(-12, 12) if rnd.random() < 0.7 else rnd.randint(0, 200)
        rows.append((i, key, t, rnd.choice(["u1", "u2", "u3", "u4"]), rnd.random() < 0.5))
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "id long, k string, _t long, m string, ev boolean")


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("inclusive", [True, False])
def test_trailing_count(spark, seed, inclusive):
    rows = _rows(seed)
    out = trailing_count(_df(spark, rows), ["k"], WIDTH, F.col("ev"), F.lit(True), inclusive,
                         bucket_us=BUCKET)
    got = {r.id: r.window_count for r in out.collect()}
    for i, k, t, _, _ in rows:
        hi = t if inclusive else t - 1
        want = sum(1 for _, k2, t2, _, e in rows if k2 == k and e and t - WIDTH <= t2 <= hi)
        assert got[i] == want


def test_trailing_counts_of_two_kinds_and_latest_event(spark):
    rows = _rows(8)
    out = trailing_counts(_df(spark, rows), ["k"], WIDTH,
                          {"evs": F.col("ev"), "ones": F.col("m") == "u1"},
                          include_probe_instant=False, bucket_us=BUCKET, latest="last")
    got = {r.id: (r.evs, r.ones, r["last"]) for r in out.collect()}
    for i, k, t, _, _ in rows:
        near = [r for r in rows if r[1] == k and t - WIDTH <= r[2] < t]
        times = [r[2] for r in near if r[4] or r[3] == "u1"]
        assert got[i] == (sum(r[4] for r in near), sum(r[3] == "u1" for r in near),
                          max(times, default=None))


@pytest.mark.parametrize("seed", [4, 5])
def test_trailing_distinct(spark, seed):
    rows = _rows(seed)
    df = _df(spark, rows)
    out = trailing_distinct(df.select("k", "m", "_t"), df.select("k", "_t", "id"), ["k"], "m",
                            WIDTH, bucket_us=BUCKET)
    got = {r.id: r.window_count for r in out.collect()}
    for i, k, t, _, _ in rows:
        want = len({m for _, k2, t2, m, _ in rows if k2 == k and t - WIDTH <= t2 <= t})
        assert got[i] == want


@pytest.mark.parametrize("seed", [6, 7])
def test_previous_time_and_running_sum(spark, seed):
    rows = _rows(seed)
    df = _df(spark, rows).withColumn("one", F.lit(1))
    prev = {r.id: r.p for r in previous_time(df, ["k"], "_t", "p", bucket_us=BUCKET).collect()}
    run = {r.id: r.s for r in running_sum(df, ["k"], "_t", "one", "s", bucket_us=BUCKET).collect()}
    for i, k, t, _, _ in rows:
        earlier = [t2 for _, k2, t2, _, _ in rows if k2 == k and t2 < t]
        assert prev[i] == (max(earlier) if earlier else None)
        assert run[i] == sum(1 for _, k2, t2, _, _ in rows if k2 == k and t2 <= t)


def test_rows_are_shuffled_before_they_are_multiplied(spark, capsys):
    rows = spark.createDataFrame([("a", 0)], "k string, _t long")
    trailing_counts(rows, ["k"], WIDTH, {"n": F.lit(True)}).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
