"""Column expressions: keys, folding, token forms and time arithmetic.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatelog.schema import VALID_MONTHS

# Characters removed by "white space removed at both ends".
WHITESPACE = " \t\n\r\f\u000b"

# Canonical GUID text: 32 hex digits grouped 8-4-4-4-12.
GUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"

EPOCH = dt.datetime(1970, 1, 1)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.trim(col(c), F.lit(WHITESPACE))


def fold_email(c: Column | str) -> Column:
    """Email comparison key: lower case, trailing spaces removed.

    Leading spaces are kept and no Unicode normalization is applied, so two
    addresses fold together only if they differ in case or trailing spaces.
    """
    return F.rtrim(F.lower(col(c)))


def fold_typed_email(c: Column | str) -> Column:
    """Key of an email typed at login: folded, leading spaces removed too."""
    return F.ltrim(fold_email(c))


def address_key(c: Column | str) -> Column:
    """Source-address grouping key: white space trimmed, lower-cased."""
    return F.lower(strip_ws(c))


def unbraced_token(c: Column | str) -> Column:
    """Token text trimmed and with one enclosing pair of braces removed."""
    return F.regexp_replace(strip_ws(c), r"^\{(.*)\}$", "$1")


def is_guid(c: Column | str) -> Column:
    """True when the token, trimmed and unbraced, is 8-4-4-4-12 hex (any case).

    Null for a null token.
    """
    return unbraced_token(c).rlike(GUID_PATTERN)


def canonical_token(c: Column | str) -> Column:
    """Lower-case unbraced GUID text, or null when the token is no GUID."""
    t = unbraced_token(c)
    return F.when(t.rlike(GUID_PATTERN), F.lower(t))


def add_valid_months(c: Column | str, months: int = VALID_MONTHS) -> Column:
    """``created_at`` plus calendar months, time of day kept.

    A day past the end of the target month is clamped to its last day.
    """
    return F.timestamp_add("MONTH", F.lit(months), col(c))


def micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp.

    Works on the wall-clock value, so the session time zone never shifts it.
    """
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), col(c))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, fractional."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(1_000_000.0)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours, fractional."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(3_600_000_000.0)


def ntz(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def is_true(c: Column | str) -> Column:
    """Flag read with null as false."""
    return F.coalesce(col(c), F.lit(False))


def count_true(c: Column) -> Column:
    """Number of rows where ``c`` is true."""
    return F.count_if(F.coalesce(c, F.lit(False)))


def sha256_hex(secret: Column | str, salt: Column | str) -> Column:
    """Lower-case hex SHA-256 of ``secret`` followed by ``salt`` (UTF-8)."""
    return F.sha2(F.concat(col(secret), col(salt)), 256)


def code_points(c: Column | str) -> Column:
    """String length in Unicode code points."""
    return F.length(col(c))
