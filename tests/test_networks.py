"""Heavy ranges and overlapping sessions against plain Python over all rows."""

from __future__ import annotations

import datetime as dt
import ipaddress
from collections import Counter, defaultdict

import pytest

from gatelog.functions.ip import canonical_address
from gatelog.operators import networks
from gatelog.plans import reports
from gatelog.schema import LOGIN_LOGS
from tests.conftest import data_dir
from tests.oracle import duck, spark_rows


def plain_heavy_networks(rows: list[tuple[str, bool | None]]) -> set[tuple]:
    """Every range of every length, longest first."""
    left, failures, successes = Counter(), Counter(), Counter()
    for raw, ok in rows:
        text, version = canonical_address(raw)
        if text is not None:
            address = ipaddress.ip_address(text)
            key = (version, int(address), address.max_prefixlen)
            failures[key] += ok is False
            successes[key] += ok is True
    left, total, found = Counter(failures), sum(failures.values()), set()
    for n in range(128, -1, -1):
        ranges = defaultdict(list)
        for key in failures:
            version, number, size = key
            if n <= size:
                ranges[version, number >> (size - n) << (size - n)].append(key)
        for (version, start), keys in ranges.items():
            own = sum(left[k] for k in keys)
            if own and 100 * own >= total:
                network = (ipaddress.IPv4Network if version == 4 else ipaddress.IPv6Network)((start, n))
                found.add((str(network), own, sum(failures[k] for k in keys), sum(successes[k] for k in keys)))
                left.update({k: -left[k] for k in keys})
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_networks(spark, folder):
    rows = [r[1:] for r in duck(data_dir(folder), "SELECT DISTINCT log_id, ip_address, is_success FROM login_logs")]
    found = spark_rows(reports.heavy_networks(spark, data_dir(folder)))
    assert len(found) == len(set(found)) and set(found) == plain_heavy_networks(rows) and found


def test_heavy_networks_without_failures(spark):
    assert networks.heavy_networks(spark.createDataFrame([], LOGIN_LOGS)).count() == 0
    row = (1, 7, "192.0.2.1", "a@example.com", dt.datetime(2026, 3, 1), True)
    assert networks.heavy_networks(spark.createDataFrame([row], LOGIN_LOGS)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overlapping_sessions(spark, folder):
    times = defaultdict(set)
    for user, raw, t in duck(data_dir(folder), """SELECT user_id, ip_address, attempted_at FROM login_logs
                                                  WHERE is_success AND user_id IS NOT NULL"""):
        if canonical_address(raw)[0]:
            times[user, canonical_address(raw)[0]].add(t)
    sessions = defaultdict(list)
    for (user, ip), instants in times.items():
        runs = []
        for t in sorted(instants):
            if runs and t - runs[-1][1] <= dt.timedelta(minutes=30):
                runs[-1][1] = t
            else:
                runs.append([t, t])
        sessions[user] += [(start, ip, end) for start, end in runs]
    expected = set()
    for user, own in sessions.items():
        own.sort()
        for i, (start_a, a, end_a) in enumerate(own):
            for start_b, b, end_b in own[i + 1:]:
                if start_b <= end_a:
                    expected.add((user, a, start_a, b, start_b, start_b, min(end_a, end_b)))
    found = spark_rows(reports.overlapping_sessions(spark, data_dir(folder)))
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_sessions_that_start_or_end_together(spark):
    t = dt.datetime(2026, 3, 1, 12)
    at = lambda n, ip, minute: (n, 7, ip, "a@example.com", t + dt.timedelta(minutes=minute), True)
    rows = [at(1, "192.0.2.9", 0), at(2, "192.0.2.10", 0), at(3, " 192.0.2.9 ", 30), at(4, "192.0.2.11", 30),
            at(5, "192.0.2.9", 61), at(6, "no address", 0)]
    found = networks.overlapping_sessions(spark.createDataFrame(rows, LOGIN_LOGS)).collect()
    assert sorted((r.ip_a, r.ip_b, r.overlap_start.minute, r.overlap_end.minute) for r in found) == [
        ("192.0.2.10", "192.0.2.9", 0, 0), ("192.0.2.9", "192.0.2.11", 30, 30)]


def test_a_busy_address_is_one_session(spark):
    t = dt.datetime(2026, 3, 1, 12)
    rows = [(n, 7, "192.0.2.9", "a@example.com", t + dt.timedelta(minutes=m), True)
            for n, m in enumerate([*range(100), 129, 160])]
    found = networks.address_sessions(spark.createDataFrame(rows + rows[:3], LOGIN_LOGS)).collect()
    assert sorted((r.started, r.ended) for r in found) == [
        (t, t + dt.timedelta(minutes=129)), (t + dt.timedelta(minutes=160),) * 2]
