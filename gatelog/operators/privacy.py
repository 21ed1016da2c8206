"""What is held about a person, and copies of the tables in which nobody is named."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelog.functions.columns import address_key, fold_email, strip_ws

#: Passwords, digests and tokens, which are nobody's personal data to take along.
CREDENTIALS = ("password_hash", "salt", "verification_token", "verification_token_expiry", "secret")


def personal_records(requests: DataFrame, accounts: DataFrame, by_user: dict[str, tuple[DataFrame, str, str]],
                     by_email: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Every record held about the users in ``requests``, without credentials.

    ``by_user`` and ``by_email`` map a table's name to its rows, its id column and
    its time column. Rows of the first belong to the user they name. Rows of the
    second belong to the account with the same email, case and spaces at either
    end aside; if several accounts have it, to nobody.

    Returns ``user_id``, ``table_name``, ``record_id``, ``recorded_at``, ``email``,
    ``phone_number``, ``ip_address`` and ``record``, all columns of the row as JSON.
    """
    persons = requests.select(F.col("user_id").alias("_person")).distinct()
    email = F.lower(F.trim("email"))
    owners = (accounts.where(F.col("email").isNotNull()).groupBy(email.alias("_email"))
              .agg(F.count("*").alias("_n"), F.min("user_id").alias("_person")).where("_n = 1").drop("_n")
              .join(persons, "_person", "left_semi"))

    def records(name: str, rows: DataFrame, owner: DataFrame, key: Column, id_col: str, time_col: str) -> DataFrame:
        held = [c for c in rows.columns if c not in CREDENTIALS]
        named = [F.col(c) if c in held else F.lit(None).cast("string").alias(c)
                 for c in ("email", "phone_number", "ip_address")]
        # Copies are dropped among the few rows that belong to somebody.
        found = rows.withColumn(owner.columns[0], key).join(owner, owner.columns[0]).distinct()
        return found.select(F.col("_person").alias("user_id"), F.lit(name).alias("table_name"),
                            F.col(id_col).alias("record_id"), F.col(time_col).alias("recorded_at"), *named,
                            F.to_json(F.struct(*held), {"ignoreNullFields": "false"}).alias("record"))

    parts = [records(name, rows, persons, F.col("user_id"), i, t) for name, (rows, i, t) in by_user.items()]
    parts += [records(name, rows, owners.select("_email", "_person"), email, i, t)
              for name, (rows, i, t) in by_email.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class Masks:
    """Replacements that only the holder of a key can compute.

    Equal values get equal masks in every table and run with the same key. The key
    enters as a subquery, so that it stands in no plan or log.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        self.key = df.sparkSession.createDataFrame([(key,)], "k string").scalar()

    def digest(self, kind: str, value: Column) -> Column:
        """64 hex digits for the value, null if it is null; ``kind`` keeps equal texts of two kinds apart."""
        inner = F.sha2(F.concat(self.key, F.lit(f"\n{kind}\n"), value.cast("string")), 256)
        return F.sha2(F.concat(self.key, inner), 256)

    def email(self, column: str = "email") -> Column:
        """128 bits of the digest, which keep any number of emails apart, in a domain that no mail reaches."""
        return F.concat(F.substring(self.digest("email", fold_email(column)), 1, 32), F.lit("@masked.invalid"))

    def address(self, column: str = "ip_address") -> Column:
        """An address of the private IPv6 range."""
        return F.regexp_replace(F.concat(F.lit("fd"), F.substring(self.digest("address", address_key(column)), 1, 30)),
                                "(.{4})(?=.)", "$1:")

    def text(self, column: str, length: int) -> Column:
        return F.substring(self.digest(column, strip_ws(column)), 1, length)

    def guid(self, kind: str, value: Column) -> Column:
        return F.regexp_replace(F.substring(self.digest(kind, value), 1, 32),
                                "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def masked_accounts(accounts: DataFrame, key: str) -> DataFrame:
    """Accounts with masked emails, names, phones and addresses, and credentials unrelated to the old ones.

    Ids, role, flags, times, city and country stay. Nulls stay null.
    """
    masks = Masks(accounts, key)

    def unrelated(column: str, length: int) -> Column:
        return F.when(F.col(column).isNotNull(), F.substring(masks.digest(column, F.col("user_id")), 1, length))

    token = F.when(F.col("verification_token").isNotNull(), masks.guid("verification_token", F.col("user_id")))
    return accounts.withColumns({
        "email": masks.email(), "password_hash": unrelated("password_hash", 64), "salt": unrelated("salt", 32),
        "verification_token": token,
        **{c: masks.text(c, n) for c, n in (("first_name", 12), ("last_name", 12), ("phone_number", 12),
                                            ("address", 24), ("postal_code", 10))}})


def masked_logs(logs: DataFrame, key: str) -> DataFrame:
    """Distinct log rows with masked emails and addresses."""
    masks = Masks(logs, key)
    return logs.distinct().withColumns({"email": masks.email(), "ip_address": masks.address()})
