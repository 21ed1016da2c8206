"""A star schema of the login log: facts by day, with accounts, addresses and days around them.

Keys are made of the values they stand for, so facts get theirs without
looking it up, and a table that is built again has the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatelog.operators.logins import distinct_logs
from gatelog.operators.networks import with_canonical_address
from gatelog.sources.tables import day_of

#: Key of the member that stands for missing accounts and invalid addresses.
UNKNOWN = "unknown"
#: Account columns that a report may group by; none is a credential.
ACCOUNT_COLUMNS = ("role", "city", "country", "is_verified", "is_active", "is_locked_out", "created_at")


def account_versions(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of each account's email and phone with the time it was valid.

    Version 0 is the stored row, valid from the beginning. Changes follow by time
    and seq; a null in a change keeps the value before it.
    """
    stored = accounts.select("user_id", "email", "phone_number", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                             F.lit(None).cast("long").alias("seq"))
    changed = (changes.distinct().join(accounts.select("user_id"), "user_id", "left_semi")
               .select("user_id", "email", "phone_number", F.col("changed_at").alias("valid_from"), "seq"))
    order = Window.partitionBy("user_id").orderBy(F.col("seq").isNotNull(), "valid_from", "seq")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    return (stored.unionByName(changed).select(
        "user_id", (F.row_number().over(order) - 1).alias("version"),
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in ("email", "phone_number")],
        "valid_from", F.lead("valid_from").over(order).alias("valid_to"))
        .join(accounts.select("user_id", *ACCOUNT_COLUMNS), "user_id")
        .withColumn("account_key", F.concat_ws(":", "user_id", "version")))


def login_facts(logs: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per log_id with its outcome and a key into each dimension.

    A log row meets the one version of its account whose time holds it; of
    versions that start together only the last has a time of its own.
    """
    rows = with_canonical_address(distinct_logs(logs, "user_id", "ip_address", "attempted_at", "is_success"))
    t = F.col("attempted_at")
    held = versions.select("user_id", "account_key", "valid_from", "valid_to")
    # Rows without an account keep their place: they meet no version at all.
    met = rows.join(held, (rows.user_id == held.user_id)
                    & (held.valid_from.isNull() | (held.valid_from <= t))
                    & (held.valid_to.isNull() | (held.valid_to > t)), "left").drop(held.user_id)
    return met.select("log_id", "user_id", "attempted_at", "is_success",
                      F.coalesce("account_key", F.lit(UNKNOWN)).alias("account_key"),
                      F.coalesce("address", F.lit(UNKNOWN)).alias("address_key"), day_of(t).alias("day"))


def address_dimension(facts: DataFrame) -> DataFrame:
    """The addresses that the facts refer to, with their IP version."""
    address = F.col("address_key")
    return facts.select("address_key").distinct().select(
        "address_key", F.when(address != UNKNOWN, address).alias("address"),
        F.when(address != UNKNOWN, F.when(address.contains(":"), 6).otherwise(4)).alias("ip_version"))


def day_dimension(facts: DataFrame) -> DataFrame:
    """The days that the facts refer to, with what reports group them by."""
    return facts.select("day").distinct().select(
        "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"), F.month("day").alias("month"),
        F.weekofyear("day").alias("week"), (F.weekday("day") + 1).alias("weekday"))
