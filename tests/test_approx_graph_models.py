"""Approximate, graph and learned queries against brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from gatelog.functions.ip import canonical_address
from gatelog.plans import reference_sql, reports
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, spark_rows

WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_active_users_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r.day: r.active_users_estimate
           for r in reports.approx_daily_active_users(spark, path).collect()}
    exact = dict(duck(path, """SELECT CAST(attempted_at AS DATE),
        count(DISTINCT user_id) FILTER (WHERE is_success) FROM login_logs GROUP BY 1"""))
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert (got[day] == 0) if n == 0 else abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.001"])
def test_approx_top_ips_bounds(spark, folder):
    path = data_dir(folder)
    got = {r.ip_address: r.failures_estimate for r in reports.approx_top_ips(spark, path).collect()}
    exact = dict(duck(path, f"""SELECT lower(trim(ip_address, {WS})), count(*)
        FROM (SELECT DISTINCT * FROM login_logs) WHERE NOT is_success GROUP BY 1"""))
    total = sum(exact.values())
    for ip, n in exact.items():
        if n >= 0.01 * total:
            assert ip in got
        if n < 0.005 * total:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - exact[ip]) <= 0.05 * exact[ip]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_rank_bounds(spark, folder):
    path = data_dir(folder)
    counts = [r[0] for r in duck(path, """SELECT count(*) FROM (SELECT DISTINCT * FROM login_logs)
        WHERE user_id IS NOT NULL GROUP BY user_id""")]
    n = len(counts)
    rows = reports.approx_user_attempt_quantiles(spark, path).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        below = sum(1 for a in counts if a < r.attempts)
        at_most = sum(1 for a in counts if a <= r.attempts)
        assert below <= (r.q + 0.001) * n and at_most >= (r.q - 0.001) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_is_stored_rows_of_the_right_size(spark, folder):
    path = data_dir(folder)
    sample = reports.sample_login_logs(spark, path)
    logs = reports.read_login_logs(spark, path).distinct()
    n = logs.count()
    k = sample.count()
    assert sample.select("log_id").distinct().count() == k
    assert sample.subtract(logs).count() == 0
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    hot = logs.where("user_id = 42").count()
    k_hot = sample.where("user_id = 42").count()
    assert abs(k_hot - 0.01 * hot) <= 4 * math.sqrt(hot * 0.01 * 0.99) + 1


def test_canonical_address_cases():
    # Hand-written address forms, made up for the test.
    cases = {
        " 10.1.2.3 ": ("10.1.2.3", 4),
        "10.01.2.3": (None, None),
        "256.1.1.1": (None, None),
        "2001:DB8:0:0:1:0:0:1": ("2001:db8::1:0:0:1", 6),
        "2001:0db8:0000:0000:0000:0000:0000:0001": ("2001:db8::1", 6),
        "1:0:1:1:1:1:1:1": ("1:0:1:1:1:1:1:1", 6),
        "::ffff:192.0.2.7": ("192.0.2.7", 4),
        "::FFFF:c000:0207": ("192.0.2.7", 4),
        "fe80::1%eth0": (None, None),
        "not an address": (None, None),
        "": (None, None),
        "1::2::3": (None, None),
        "f" * 46: (None, None),
    }
    for raw, want in cases.items():
        assert canonical_address(raw) == want, raw
    assert canonical_address(None) == (None, None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_canonical_ip_addresses_cover_every_raw_value(spark, folder):
    path = data_dir(folder)
    df = reports.canonical_ip_addresses(spark, path)
    rows = df.collect()
    raws = {r[0] for r in duck(path, "SELECT DISTINCT ip_address FROM login_logs")}
    assert {r.raw for r in rows} == raws
    for r in rows:
        assert (r.canonical, r.version) == canonical_address(r.raw)


@pytest.mark.parametrize("folder", FOLDERS)
def test_shared_ip_accounts(spark, folder):
    path = data_dir(folder)
    df = reports.shared_ip_accounts(spark, path)
    assert_same(spark_rows(df), duck(path, reference_sql("shared_ip_accounts")), df.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ip_user_components_match_union_find(spark, folder):
    path = data_dir(folder)
    pairs = duck(path, f"""SELECT DISTINCT user_id, lower(trim(ip_address, {WS})) FROM login_logs
        WHERE is_success AND user_id IS NOT NULL""")
    by_ip = defaultdict(set)
    for u, ip in pairs:
        by_ip[ip].add(u)
    parent = {u: u for u, _ in pairs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for users in by_ip.values():
        if len(users) <= 50:
            first, *rest = sorted(users)
            for u in rest:
                a, b = find(first), find(u)
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for u in parent:
        comp[find(u)].append(u)
    expected = [(u, min(m), len(m)) for m in comp.values() for u in m]
    df = reports.ip_user_components(spark, path)
    assert_same(spark_rows(df), expected, df.columns)


def test_failure_model_scores_june_with_auc(spark):
    path = data_dir("sf0.01")
    scores = reports.login_failure_model(spark, path)
    logs = reports.read_login_logs(spark, path).distinct().where("is_success IS NOT NULL")
    june = logs.where(F.col("attempted_at") >= F.lit("2026-06-01").cast("timestamp_ntz"))
    assert scores.count() == june.select("log_id").distinct().count()
    assert scores.where("failure_probability < 0 OR failure_probability > 1").count() == 0
    labelled = scores.join(june.select("log_id", (~F.col("is_success")).cast("double")
                                       .alias("label")), "log_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="failure_probability",
                                        labelCol="label").evaluate(labelled)
    assert auc >= 0.70


def test_ip_clusters_separate_attackers(spark):
    path = data_dir("sf0.01")
    df = reports.ip_behaviour_clusters(spark, path)
    keys = duck(path, f"SELECT count(DISTINCT lower(trim(ip_address, {WS}))) FROM login_logs")[0][0]
    assert df.count() == keys == df.select("ip_address").distinct().count()
    rates = {r.profile: r.rate for r in
             df.groupBy("profile").agg(F.avg("failure_rate").alias("rate")).collect()}
    assert rates["attacker"] > rates["home"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_churn_forecast_tells_who_stays_away(spark, folder, scratch):
    path = data_dir(folder)
    active = """SELECT DISTINCT user_id FROM login_logs WHERE is_success AND user_id IS NOT NULL
                AND attempted_at >= '2026-{0}-01' AND attempted_at < '2026-{1}-01'"""
    back = {r[0] for r in duck(path, active.format("06", "07"))}
    scores = {r.user_id: r.churn_probability for r in reports.churn_forecast(spark, path).collect()}
    assert scores.keys() == {r[0] for r in duck(path, active.format("05", "06"))}
    rows = spark.createDataFrame([(p, float(u not in back)) for u, p in scores.items()], "p double, label double")
    assert BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(rows) >= 0.75
    # June's log rows and what has changed in the accounts since change no score.
    spark.read.parquet(f"{path}/login_logs.parquet").where("attempted_at < '2026-06-01'").coalesce(1).write.parquet(
        f"{scratch}/login_logs.parquet")
    accounts = spark.read.parquet(f"{path}/accounts.parquet")
    accounts.withColumns({"is_locked_out": F.lit(True), "valid_to": F.lit(None).cast("timestamp_ntz")}).write.parquet(
        f"{scratch}/accounts.parquet")
    again = {r.user_id: r.churn_probability for r in reports.churn_forecast(spark, scratch).collect()}
    assert again.keys() == scores.keys() and all(abs(again[u] - p) < 1e-6 for u, p in scores.items())
