"""Declared schemas and rules of the account and login-log tables.

Every reader applies these schemas explicitly; nothing is inferred. The rule
specs drive the constraint checks, the audits and the loaders, so one change
here changes them all.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


ACCOUNTS = _struct(
    ("user_id", _L), ("email", _S), ("password_hash", _S), ("salt", _S),
    ("first_name", _S), ("last_name", _S), ("role", _S), ("phone_number", _S),
    ("address", _S), ("postal_code", _S), ("city", _S), ("country", _S),
    ("is_verified", _B), ("verification_token", _S), ("verification_token_expiry", _TS),
    ("is_active", _B), ("is_locked_out", _B), ("created_at", _TS), ("updated_at", _TS),
    ("valid_to", _TS),
)

LOGIN_LOGS = _struct(
    ("log_id", _L), ("user_id", _L), ("ip_address", _S), ("email", _S),
    ("attempted_at", _TS), ("is_success", _B),
)

# Raw sign-up feed: every value arrives as text, so bad values stay visible.
SIGNUPS = _struct(
    ("seq", _L), ("email", _S), ("password_hash", _S), ("salt", _S), ("first_name", _S),
    ("last_name", _S), ("role", _S), ("phone_number", _S), ("address", _S),
    ("postal_code", _S), ("city", _S), ("country", _S), ("is_verified", _S),
    ("verification_token", _S), ("received_at", _TS),
)

LOGIN_ATTEMPTS = _struct(
    ("seq", _L), ("email", _S), ("secret", _S), ("ip_address", _S), ("attempted_at", _TS),
)

ACCOUNT_CHANGES = _struct(
    ("seq", _L), ("user_id", _L), ("email", _S), ("phone_number", _S), ("changed_at", _TS),
)

TOKEN_REDEMPTIONS = _struct(("token", _S), ("redeemed_at", _TS))

DELETE_REQUESTS = _struct(("user_id", _L), ("requested_at", _TS), ("reason", _S))

KNOWN_SECRETS = _struct(("user_id", _L), ("secret", _S))

SCHEMAS = {
    "accounts": ACCOUNTS,
    "login_logs": LOGIN_LOGS,
    "signups": SIGNUPS,
    "login_attempts": LOGIN_ATTEMPTS,
    "account_changes": ACCOUNT_CHANGES,
    "token_redemptions": TOKEN_REDEMPTIONS,
    "delete_requests": DELETE_REQUESTS,
    "known_secrets": KNOWN_SECRETS,
}


@dataclass(frozen=True)
class TableSpec:
    """The declared rules of one table.

    ``required`` columns may not be null, ``widths`` bound string lengths in
    Unicode code points, ``domains`` list the allowed values of a column
    (compared exactly), ``key`` is the identity primary key, ``unique`` the
    columns unique after email folding, ``references`` the foreign keys as
    ``column -> (table, column)``, and ``defaults`` the constant defaults.
    """

    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]
    widths: dict[str, int]
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)


# Account table rules: required columns, widths in code points, role check
# and constant defaults, as declared in the account table's DDL.
ACCOUNT_SPEC = TableSpec(
    name="accounts",
    schema=ACCOUNTS,
    key="user_id",
    required=("user_id", "email", "password_hash", "salt", "first_name", "last_name", "role"),
    widths={
        "email": 255, "password_hash": 128, "salt": 50, "first_name": 50, "last_name": 50,
        "role": 1, "phone_number": 20, "address": 255, "postal_code": 10, "city": 50,
        "country": 60,
    },
    domains={"role": ("A", "C")},
    unique=("email",),
    defaults={"role": "C", "is_verified": False, "is_active": False, "is_locked_out": False},
)

# Login-log rules: every column required, two widths, one foreign key.
LOGIN_LOG_SPEC = TableSpec(
    name="login_logs",
    schema=LOGIN_LOGS,
    key="log_id",
    required=("log_id", "user_id", "ip_address", "email", "attempted_at", "is_success"),
    widths={"ip_address": 45, "email": 255},
    references={"user_id": ("accounts", "user_id")},
)

# Months between created_at and the computed valid_to column.
VALID_MONTHS = 6
