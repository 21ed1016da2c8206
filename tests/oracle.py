"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("accounts", "login_logs", "signups", "login_attempts", "account_changes",
          "token_redemptions", "delete_requests", "known_secrets")


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(actual, expected, columns=None):
    a, e = normalise(actual), normalise(expected)
    if a == e:
        return
    sa, se = set(a), set(e)
    extra = [r for r in a if r not in se][:5]
    missing = [r for r in e if r not in sa][:5]
    raise AssertionError(
        f"{len(a)} rows vs {len(e)} expected; columns {columns}\n"
        f"unexpected: {extra}\nmissing: {missing}")
