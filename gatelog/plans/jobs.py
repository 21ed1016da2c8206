"""Jobs that change tables: loads, bulk account changes, log maintenance.

Every job takes its input paths, an output folder and the clock ``now``, and
writes under the output folder:

* ``accounts/``    a new account snapshot (never written over its input)
* ``store/``       a login log store partitioned by ``day``
* ``quarantine/``  rows set aside, with the rules they broke
* ``verdicts/``    one row per input unit saying what happened to it
* ``report/``      a dated report, partitioned by ``report_date``
* ``batches/``     the batches that an appending job has finished
* ``keys/``        stored log rows by blocks of ids, to find repeated ones
* ``ids/``         the ids set aside for a batch of attempts

Each returns its verdicts (or report), read back from what it wrote. The
query functions at the end run a job over a folder of tables into a fresh
folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.columns import add_valid_months, canonical_token, ntz
from gatelog.operators import constraints as con
from gatelog.operators import loading as ld
from gatelog.operators import maintenance as mt
from gatelog.operators import privacy as pv
from gatelog.operators import warehouse as wh
from gatelog.schema import LOGIN_LOGS
from gatelog.session import scratch_path
from gatelog.sources import tables as src

AS_OF = dt.datetime(2026, 7, 1)


def _out(folder: str, part: str) -> str:
    return f"{folder.rstrip('/')}/{part}"


def _check_new(output: str, *inputs: str) -> None:
    for p in inputs:
        if p.rstrip("/") == output.rstrip("/") or p.startswith(output.rstrip("/") + "/"):
            raise ValueError(f"output {output} would overwrite input {p}")


def _write(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def _missing(rows: DataFrame, path: str, key: str, above: str = "") -> DataFrame:
    """The batch's ``rows`` that an interrupted run has not appended to ``path`` yet.

    ``above`` names the partitions between ``path`` and those of the batches.
    """
    found = src.read_written(rows.sparkSession, path, f"{above}batch={key}")
    if found is not None:
        rows = rows.exceptAll(found.select(*rows.columns))
    return rows.withColumn("batch", F.lit(key))


def _append(rows: DataFrame, path: str, key: str, **stamps: Column) -> None:
    (_missing(rows, path, key).withColumns(stamps)
     .write.mode("append").partitionBy("batch").parquet(path))


def _store_logs(rows: DataFrame, store: str, key: str) -> None:
    src.write_log_store(_missing(rows, store, key, f"{src.DAY}=*/"), store, partition_by=("batch",))


def _is_done(spark: SparkSession, output: str, key: str) -> bool:
    return src.read_written(spark, _out(output, "batches"), f"batch={key}") is not None


def _mark_done(stored: DataFrame, output: str, key: str, now: dt.datetime) -> None:
    """List the batch as finished, with the largest log_id that it stored."""
    (stored.agg(F.max("log_id").alias("last_log_id"))
     .select(F.lit(key).alias("batch"), "last_log_id", ntz(now).alias("finished_at"))
     .write.mode("append").partitionBy("batch").parquet(_out(output, "batches")))


def _set_ids_aside(logged: DataFrame, output: str, key: str) -> int:
    """The log_id after which the batch's rows are numbered.

    It follows the ids of all earlier batches, which are known without
    reading the store, and stays the same when the batch is run again.
    """
    spark, path = logged.sparkSession, _out(output, "ids")
    own = src.read_written(spark, path, f"batch={key}")
    if own is None:
        taken = [src.read_written(spark, p) for p in (path, _out(output, "batches"))]
        after = max([t.agg(F.max("last_log_id")).first()[0] or 0 for t in taken if t is not None], default=0)
        own = spark.createDataFrame([(after, after + logged.count(), key)],
                                    "after long, last_log_id long, batch string")
        own.write.mode("append").partitionBy("batch").parquet(path)
    return own.first().after


def _verdicts(spark: SparkSession, output: str, key: str, schema: str) -> DataFrame:
    found = src.read_written(spark, _out(output, "verdicts"), f"batch={key}")
    return spark.createDataFrame([], schema) if found is None else found.drop("batch")


def load_signups_job(spark: SparkSession, signups_path: str, accounts_path: str, output: str,
                     now: dt.datetime) -> DataFrame:
    """Load the sign-up feed into a new account snapshot under the declared rules."""
    _check_new(output, signups_path, accounts_path)
    accounts = src.read_accounts(spark, accounts_path)
    verdicts = ld.judge_signups(src.read_signups(spark, signups_path), accounts)
    fresh = ld.new_account_rows(verdicts.where(F.col("outcome") == "accepted"), ntz(now))
    src.write_snapshot(accounts.unionByName(fresh), _out(output, "accounts"))
    verdicts.where(F.col("outcome") == "rejected").drop("user_id").write.parquet(
        _out(output, "quarantine"))
    return _write(verdicts.select("seq", "outcome", "user_id", "rules"), _out(output, "verdicts"))


def load_login_logs_job(spark: SparkSession, batch_path: str, accounts_path: str, output: str,
                        now: dt.datetime, block_size: int = src.ID_BLOCK) -> DataFrame:
    """Append a log batch to ``output/store`` under the declared rules.

    Rows stored by earlier batches are looked up in ``output/keys``, of which
    only the blocks of ids that the batch touches are read, so the work does
    not grow with the store.

    A batch is known by its contents. Once it is listed in
    ``output/batches``, loading it again only returns its verdicts; after an
    interrupted run, the next one adds just what is missing.
    """
    _check_new(output, batch_path, accounts_path)
    batch = src.read_login_logs(spark, batch_path)
    key = src.batch_key(batch)
    if not _is_done(spark, output, key):
        keys = _out(output, "keys")
        stored = src.read_same_blocks(batch, "log_id", keys, block_size)
        if stored is not None:
            stored = stored.where(F.col("batch") != key)
        judged = ld.judge_log_batch(batch, src.read_accounts(spark, accounts_path),
                                    stored).checkpoint(eager=True)
        accepted = judged.where(F.col("outcome") == "accepted").select(*LOGIN_LOGS.fieldNames())
        _store_logs(accepted, _out(output, "store"), key)
        # Judged rows lie in ranges of log_ids, so each task writes to few blocks.
        (_missing(accepted, keys, key, "id_block=*/").withColumn("id_block", src.id_block("log_id", block_size))
         .write.mode("append").option("compression", src.CODEC).partitionBy("id_block", "batch").parquet(keys))
        _append(judged.where(F.col("outcome") == "rejected"), _out(output, "quarantine"), key,
                loaded_at=ntz(now))
        _append(judged.where("first").select("log_id", "outcome", "rules"),
                _out(output, "verdicts"), key)
        _mark_done(accepted, output, key, now)
    return _verdicts(spark, output, key, "log_id long, outcome string, rules array<string>")


def record_login_attempts_job(spark: SparkSession, attempts_path: str, accounts_path: str,
                              output: str, now: dt.datetime) -> DataFrame:
    """Turn raw attempts into log rows appended to ``output/store``.

    Unknown and rejected attempts go to ``output/set_aside``; secrets are
    never written. Repeated and interrupted runs are handled as in
    :func:`load_login_logs_job`. New rows are numbered after those of all
    earlier batches; a batch keeps its ids in ``output/ids`` until it is complete.
    """
    _check_new(output, attempts_path, accounts_path)
    attempts = src.read_login_attempts(spark, attempts_path)
    key = src.batch_key(attempts, without=("secret",))
    if not _is_done(spark, output, key):
        judged = ld.judge_attempts(attempts, src.read_accounts(spark, accounts_path))
        after = _set_ids_aside(judged.where(F.col("outcome") == "logged"), output, key)
        verdicts = ld.number_attempts(judged, after).checkpoint(eager=True)
        logged = verdicts.where(F.col("outcome") == "logged").select(*LOGIN_LOGS.fieldNames())
        _store_logs(logged, _out(output, "store"), key)
        _append(verdicts.where(F.col("outcome") != "logged")
                .drop("log_id", "user_id", "is_success"), _out(output, "set_aside"), key,
                recorded_at=ntz(now))
        _append(verdicts, _out(output, "verdicts"), key)
        _mark_done(logged, output, key, now)
    return _verdicts(spark, output, key,
                     "seq long, outcome string, log_id long, user_id long, ip_address string, "
                     "email string, attempted_at timestamp_ntz, is_success boolean")


def apply_account_changes_job(spark: SparkSession, changes_path: str, accounts_path: str,
                              output: str, now: dt.datetime) -> DataFrame:
    """Merge change requests into a new account snapshot."""
    _check_new(output, changes_path, accounts_path)
    accounts = src.read_accounts(spark, accounts_path)
    changes = src.read_account_changes(spark, changes_path)
    verdicts = mt.judge_account_changes(changes, accounts).checkpoint(eager=True)
    applied = verdicts.where(F.col("outcome") == "applied")
    src.write_snapshot(mt.replace_rows(accounts, applied, ["email", "phone_number", "updated_at"]),
                       _out(output, "accounts"))
    refused = verdicts.where(F.col("outcome") != "applied").select("user_id", "outcome")
    (changes.distinct().join(refused, "user_id").withColumn("judged_at", ntz(now))
     .write.parquet(_out(output, "quarantine")))
    return _write(verdicts, _out(output, "verdicts"))


def redeem_verification_tokens_job(spark: SparkSession, redemptions_path: str,
                                   accounts_path: str, output: str,
                                   now: dt.datetime) -> DataFrame:
    """Verify accounts whose token was redeemed in time; report every token holder."""
    _check_new(output, redemptions_path, accounts_path)
    accounts = src.read_accounts(spark, accounts_path)
    verdicts = mt.redeem_tokens(src.read_token_redemptions(spark, redemptions_path),
                                accounts).checkpoint(eager=True)
    done = verdicts.where(F.col("outcome") == "redeemed").select(
        "user_id", F.lit(True).alias("is_verified"), F.lit(True).alias("is_active"),
        F.lit(None).cast("string").alias("verification_token"),
        F.lit(None).cast("timestamp_ntz").alias("verification_token_expiry"),
        F.col("redeemed_at").alias("updated_at"))
    src.write_snapshot(mt.replace_rows(accounts, done, done.columns[1:]), _out(output, "accounts"))
    return _write(verdicts, _out(output, "verdicts"))


def issue_verification_tokens_job(spark: SparkSession, accounts_path: str, output: str,
                                  now: dt.datetime, ttl_hours: int = 24) -> DataFrame:
    """Give every unverified account without a live token a fresh one."""
    _check_new(output, accounts_path)
    accounts = src.read_accounts(spark, accounts_path)
    issued = mt.issue_tokens(accounts, now, ttl_hours)
    if not mt.token_clashes(issued, accounts).isEmpty():
        raise RuntimeError("a drawn token equals another token; rerun the job")
    upd = issued.withColumn("updated_at", ntz(now))
    src.write_snapshot(mt.replace_rows(accounts, upd, upd.columns[1:]), _out(output, "accounts"))
    return _write(issued, _out(output, "verdicts"))


def delete_accounts_job(spark: SparkSession, requests_path: str, accounts_path: str,
                        logs_path: str, output: str, now: dt.datetime) -> DataFrame:
    """Delete requested accounts that no log row refers to; log rows stay."""
    _check_new(output, requests_path, accounts_path, logs_path)
    accounts = src.read_accounts(spark, accounts_path)
    verdicts = mt.delete_verdicts(src.read_delete_requests(spark, requests_path), accounts,
                                  src.read_login_logs(spark, logs_path)).checkpoint(eager=True)
    gone = verdicts.where(F.col("outcome") == "deleted").select("user_id")
    src.write_snapshot(accounts.join(gone, "user_id", "left_anti"), _out(output, "accounts"))
    return _write(verdicts.withColumn("judged_at", ntz(now)), _out(output, "verdicts")).drop(
        "judged_at")


def lock_out_accounts_job(spark: SparkSession, logs_path: str, accounts_path: str, output: str,
                          now: dt.datetime, threshold: int = 5,
                          within_minutes: int = 15) -> DataFrame:
    """Lock accounts with a burst of failed logins that are not locked yet."""
    _check_new(output, logs_path, accounts_path)
    accounts = src.read_accounts(spark, accounts_path)
    targets = mt.lockout_targets(src.read_login_logs(spark, logs_path), accounts, threshold,
                                 within_minutes).checkpoint(eager=True)
    upd = targets.select("user_id", F.lit(True).alias("is_locked_out"),
                         ntz(now).alias("updated_at"))
    src.write_snapshot(mt.replace_rows(accounts, upd, ["is_locked_out", "updated_at"]),
                       _out(output, "accounts"))
    return _write(targets, _out(output, "verdicts"))


def purge_expired_tokens_job(spark: SparkSession, accounts_path: str, output: str,
                             now: dt.datetime) -> DataFrame:
    """Clear tokens held by verified accounts or past their expiry."""
    _check_new(output, accounts_path)
    accounts = src.read_accounts(spark, accounts_path)
    targets = mt.purge_targets(accounts, now).checkpoint(eager=True)
    upd = targets.select("user_id", F.lit(None).cast("string").alias("verification_token"),
                         F.lit(None).cast("timestamp_ntz").alias("verification_token_expiry"),
                         ntz(now).alias("updated_at"))
    src.write_snapshot(mt.replace_rows(accounts, upd, upd.columns[1:]), _out(output, "accounts"))
    return _write(targets, _out(output, "verdicts"))


def expire_old_login_logs_job(spark: SparkSession, logs_path: str, output: str,
                              now: dt.datetime, keep_days: int = 90) -> DataFrame:
    """Write the rows of the last ``keep_days`` as a new store; report per day."""
    _check_new(output, logs_path)
    logs = src.read_login_logs(spark, logs_path)
    kept = logs.distinct().where(mt.retention_action(now, keep_days) == "kept")
    src.write_log_store(kept, _out(output, "store"), "errorifexists")
    return _write(mt.retention_days(logs, now, keep_days), _out(output, "report"))


def deduplicate_login_logs_job(spark: SparkSession, logs_path: str, output: str,
                               now: dt.datetime | None = None) -> DataFrame:
    """Write one row per log_id, the first in file order, as a new store by day."""
    _check_new(output, logs_path)
    src.write_log_store(mt.first_copies(src.read_login_logs(spark, logs_path)),
                        _out(output, "store"), "errorifexists")
    return src.read_log_store(spark, _out(output, "store"))


def merge_duplicate_accounts_job(spark: SparkSession, accounts_path: str, logs_path: str,
                                 output: str) -> DataFrame:
    """Merge accounts that share an email into the oldest one and hand it their log rows."""
    _check_new(output, accounts_path, logs_path)
    accounts, logs = src.read_accounts(spark, accounts_path), src.read_login_logs(spark, logs_path)
    absorbed = mt.absorbed_accounts(accounts, logs).checkpoint(eager=True)
    src.write_snapshot(accounts.join(absorbed, "user_id", "left_anti"), _out(output, "accounts"))
    src.write_log_store(mt.replace_log_values(logs, absorbed, user_id=F.col("survivor_id")),
                        _out(output, "store"), "errorifexists")
    return _write(absorbed, _out(output, "verdicts"))


def erase_personal_data_job(spark: SparkSession, requests_path: str, accounts_path: str,
                            logs_path: str, output: str, now: dt.datetime) -> DataFrame:
    """Erase the person from requested accounts that can't be deleted, and from their log rows.

    Account and log rows stay, so ids, times and outcomes can still be counted.
    """
    _check_new(output, requests_path, accounts_path, logs_path)
    accounts, logs = src.read_accounts(spark, accounts_path), src.read_login_logs(spark, logs_path)
    targets = mt.erasure_targets(src.read_delete_requests(spark, requests_path), accounts,
                                 logs).checkpoint(eager=True)
    neutral = {c: F.lit("erased") for c in ("first_name", "last_name", "password_hash", "salt")}
    cleared = {c: F.lit(None).cast(accounts.schema[c].dataType)
               for c in ("phone_number", "address", "postal_code", "city", "country",
                         "verification_token", "verification_token_expiry")}
    erased = targets.select("user_id", "email").withColumns(
        {**neutral, **cleared, "is_active": F.lit(False), "updated_at": ntz(now)})
    src.write_snapshot(mt.replace_rows(accounts, erased, erased.columns[1:]), _out(output, "accounts"))
    src.write_log_store(mt.replace_log_values(logs, targets, email=F.col("email"), ip_address=F.lit("0.0.0.0")),
                        _out(output, "store"), "errorifexists")
    return _write(targets, _out(output, "verdicts"))


def export_constrained_tables_job(spark: SparkSession, accounts_path: str, logs_path: str,
                                  output: str) -> DataFrame:
    """Write the rows that a database with all declared rules accepts; quarantine the others."""
    _check_new(output, accounts_path, logs_path)
    accounts = con.judge_stored_accounts(src.read_accounts(spark, accounts_path)).checkpoint(eager=True)
    fine = F.size("rules") == 0
    accepted = accounts.where(fine)
    logs = con.judge_stored_logs(src.read_login_logs(spark, logs_path), accepted).checkpoint(eager=True)
    src.write_snapshot(accepted.withColumns({
        "verification_token": canonical_token("verification_token"),
        "valid_to": add_valid_months("created_at")}), _out(output, "accounts"))
    src.write_log_store(logs.where(fine).drop("rules"), _out(output, "store"), "errorifexists")
    refused = []
    for name, rows, key in (("accounts", accounts, "user_id"), ("login_logs", logs, "log_id")):
        found = _write(rows.where(~fine), _out(output, f"quarantine/{name}"))
        refused.append(found.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "rules"))
    return refused[0].unionByName(refused[1])


def build_login_warehouse_job(spark: SparkSession, logs_path: str, accounts_path: str, changes_path: str,
                              output: str) -> None:
    """Write ``facts`` by day and the dimensions ``accounts``, ``addresses`` and ``days``."""
    _check_new(output, logs_path, accounts_path, changes_path)
    unknown = spark.createDataFrame([(wh.UNKNOWN,)], "account_key string")
    versions = wh.account_versions(src.read_accounts(spark, accounts_path),
                                   src.read_account_changes(spark, changes_path))
    versions = _write(versions.unionByName(unknown, allowMissingColumns=True), _out(output, "accounts"))
    (wh.login_facts(src.read_login_logs(spark, logs_path), versions).repartitionByRange("attempted_at")
     .sortWithinPartitions("attempted_at").write.partitionBy(src.DAY).parquet(_out(output, "facts")))
    facts = spark.read.parquet(_out(output, "facts"))
    _write(wh.address_dimension(facts), _out(output, "addresses"))
    _write(wh.day_dimension(facts), _out(output, "days"))


def warehouse_logins(spark: SparkSession, warehouse: str, first_day: dt.date | None = None,
                     last_day: dt.date | None = None) -> DataFrame:
    """Facts with the account version, email, phone and address that they refer to.

    Given a range of days, only the facts of those days are opened.
    """
    path = _out(warehouse, "facts")
    facts = spark.read.parquet(path)
    if first_day and last_day:
        days = src.read_days(spark, path, first_day, last_day)
        facts = facts.limit(0) if days is None else days
    accounts, addresses = (spark.read.parquet(_out(warehouse, d)) for d in ("accounts", "addresses"))
    return (facts.join(accounts.select("account_key", F.col("version").alias("account_version"), "email",
                                       "phone_number"), "account_key")
            .join(addresses, "address_key")
            .select("log_id", "day", "user_id", F.col("account_version").cast("int"), "email", "phone_number",
                    F.col("address").alias("ip_address"), "is_success"))


def export_personal_data_job(spark: SparkSession, requests_path: str, accounts_path: str, logs_path: str,
                             changes_path: str, attempts_path: str, signups_path: str, output: str) -> DataFrame:
    """Write all that is held about everyone who asked for deletion, a folder of JSON lines for each.

    Returns one row per record. A person with very many records gets several files.
    """
    _check_new(output, requests_path, accounts_path, logs_path, changes_path, attempts_path, signups_path)
    accounts = src.read_accounts(spark, accounts_path)
    records = pv.personal_records(
        src.read_delete_requests(spark, requests_path), accounts,
        {"accounts": (accounts, "user_id", "created_at"),
         "login_logs": (src.read_login_logs(spark, logs_path), "log_id", "attempted_at"),
         "account_changes": (src.read_account_changes(spark, changes_path), "seq", "changed_at")},
        {"login_attempts": (src.read_login_attempts(spark, attempts_path), "seq", "attempted_at"),
         "signups": (src.read_signups(spark, signups_path), "seq", "received_at")})
    records = _write(records, _out(output, "records"))
    line = F.to_json(F.struct("table_name", "record_id", "recorded_at", F.parse_json("record").alias("record")))
    (records.select("user_id", line.alias("value")).hint("rebalance", "user_id")
     .write.partitionBy("user_id").text(_out(output, "persons")))
    return records.drop("record")


def mask_database_job(spark: SparkSession, accounts_path: str, logs_path: str, output: str, key: str) -> DataFrame:
    """Write a copy of accounts and log in which joins and counts hold but nobody is named.

    The same ``key`` gives the same masks; without it they can't be computed. It is not stored.
    """
    _check_new(output, accounts_path, logs_path)
    src.write_snapshot(pv.masked_accounts(src.read_accounts(spark, accounts_path), key), _out(output, "accounts"))
    src.write_log_store(src.read_login_logs(spark, logs_path), _out(output, "store"), "errorifexists",
                        change=lambda logs: pv.masked_logs(logs, key))
    accounts = src.read_accounts(spark, _out(output, "accounts")).withColumn("ip_address", F.lit(None).cast("string"))
    logs = src.read_log_store(spark, _out(output, "store"))
    parts = [df.select(F.lit(name).alias("table_name"), F.col(i).alias("row_id"), "user_id", "email", "ip_address")
             for name, df, i in (("accounts", accounts, "user_id"), ("login_logs", logs, "log_id"))]
    return parts[0].unionByName(parts[1])


def nightly_update_job(spark: SparkSession, feeds: dict[str, str], accounts_path: str, log: str, output: str,
                       now: dt.datetime) -> DataFrame:
    """Bring accounts and login log up to date; each step works on the accounts that the one before it wrote.

    ``feeds`` has the paths of the night's ``signups``, ``token_redemptions``,
    ``account_changes``, ``login_attempts`` and ``delete_requests``. ``log`` is the
    folder that holds the log's ``store``, to which the attempts are appended.
    Sign-ups come first, so that new users can redeem tokens and log in the same
    night, and deletions last, as they depend on the log. Returns rows per step and outcome;
    the new accounts are in ``accounts`` of the last step, ``delete_accounts``.
    """
    store = _out(log, "store")
    steps = {
        "load_signups": lambda acc, out: load_signups_job(spark, feeds["signups"], acc, out, now),
        "redeem_verification_tokens": lambda acc, out: redeem_verification_tokens_job(
            spark, feeds["token_redemptions"], acc, out, now),
        "apply_account_changes": lambda acc, out: apply_account_changes_job(
            spark, feeds["account_changes"], acc, out, now),
        "record_login_attempts": lambda acc, out: record_login_attempts_job(
            spark, feeds["login_attempts"], acc, log, now),
        "lock_out_accounts": lambda acc, out: lock_out_accounts_job(spark, store, acc, out, now)
        .withColumn("outcome", F.lit("locked")),
        "delete_accounts": lambda acc, out: delete_accounts_job(
            spark, feeds["delete_requests"], acc, store, out, now),
    }
    report = None
    for name, step in steps.items():
        part = (step(accounts_path, _out(output, name)).groupBy("outcome").agg(F.count("*").alias("rows"))
                .select(F.lit(name).alias("step"), "outcome", "rows"))
        report = part if report is None else report.unionByName(part)
        if name != "record_login_attempts":
            accounts_path = _out(output, f"{name}/accounts")
    return _write(report, _out(output, "report"))


def _dated_report(report: DataFrame, output: str, now: dt.datetime) -> DataFrame:
    path = _out(output, "report")
    (report.withColumn("report_date", F.lit(now.date()))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date").parquet(path))
    spark = report.sparkSession
    return (spark.read.parquet(path).where(F.col("report_date") == F.lit(now.date()))
            .drop("report_date"))


def audit_accounts_job(spark: SparkSession, accounts_path: str, output: str,
                       now: dt.datetime) -> DataFrame:
    """Write the account constraint report as the audit of ``now``'s date."""
    return _dated_report(con.audit_accounts(src.read_accounts(spark, accounts_path)), output, now)


def audit_login_logs_job(spark: SparkSession, logs_path: str, accounts_path: str, output: str,
                         now: dt.datetime) -> DataFrame:
    """Write the log constraint report (foreign key included) for ``now``'s date."""
    report = con.audit_login_logs(src.read_login_logs(spark, logs_path),
                                  src.read_accounts(spark, accounts_path))
    return _dated_report(report, output, now)


# Named queries over a folder of tables, each run into a fresh folder.

def _t(folder: str, name: str) -> str:
    return src.table_path(folder, name)


def load_signups(spark: SparkSession, folder: str) -> DataFrame:
    return load_signups_job(spark, _t(folder, "signups"), _t(folder, "accounts"),
                            scratch_path(spark, "load_signups"), AS_OF)


def load_login_logs(spark: SparkSession, folder: str) -> DataFrame:
    return load_login_logs_job(spark, _t(folder, "login_logs"), _t(folder, "accounts"),
                               scratch_path(spark, "load_login_logs"), AS_OF)


def record_login_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return record_login_attempts_job(spark, _t(folder, "login_attempts"), _t(folder, "accounts"),
                                     scratch_path(spark, "record_login_attempts"), AS_OF)


def apply_account_changes(spark: SparkSession, folder: str) -> DataFrame:
    return apply_account_changes_job(spark, _t(folder, "account_changes"),
                                     _t(folder, "accounts"),
                                     scratch_path(spark, "apply_account_changes"), AS_OF)


def redeem_verification_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return redeem_verification_tokens_job(spark, _t(folder, "token_redemptions"),
                                          _t(folder, "accounts"),
                                          scratch_path(spark, "redeem_tokens"), AS_OF)


def issue_verification_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return issue_verification_tokens_job(spark, _t(folder, "accounts"),
                                         scratch_path(spark, "issue_tokens"), AS_OF)


def delete_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return delete_accounts_job(spark, _t(folder, "delete_requests"), _t(folder, "accounts"),
                               _t(folder, "login_logs"), scratch_path(spark, "delete_accounts"),
                               AS_OF)


def lock_out_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return lock_out_accounts_job(spark, _t(folder, "login_logs"), _t(folder, "accounts"),
                                 scratch_path(spark, "lock_out_accounts"), AS_OF)


def purge_expired_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return purge_expired_tokens_job(spark, _t(folder, "accounts"),
                                    scratch_path(spark, "purge_tokens"), AS_OF)


def expire_old_login_logs(spark: SparkSession, folder: str) -> DataFrame:
    return expire_old_login_logs_job(spark, _t(folder, "login_logs"),
                                     scratch_path(spark, "expire_logs"), AS_OF)


def deduplicate_login_logs(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicate_login_logs_job(spark, _t(folder, "login_logs"),
                                      scratch_path(spark, "dedupe_logs"))


def merge_duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return merge_duplicate_accounts_job(spark, _t(folder, "accounts"), _t(folder, "login_logs"),
                                        scratch_path(spark, "merge_accounts"))


def erase_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    return erase_personal_data_job(spark, _t(folder, "delete_requests"), _t(folder, "accounts"),
                                   _t(folder, "login_logs"), scratch_path(spark, "erase"), AS_OF)


def export_constrained_tables(spark: SparkSession, folder: str) -> DataFrame:
    return export_constrained_tables_job(spark, _t(folder, "accounts"), _t(folder, "login_logs"),
                                         scratch_path(spark, "export"))


def login_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse and join its facts back to their dimensions."""
    path = scratch_path(spark, "warehouse")
    build_login_warehouse_job(spark, _t(folder, "login_logs"), _t(folder, "accounts"), _t(folder, "account_changes"),
                              path)
    return warehouse_logins(spark, path)


def personal_data_export(spark: SparkSession, folder: str) -> DataFrame:
    tables = ("delete_requests", "accounts", "login_logs", "account_changes", "login_attempts", "signups")
    return export_personal_data_job(spark, *[_t(folder, t) for t in tables], scratch_path(spark, "personal_data"))


def masked_database_copy(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """A masked copy under ``key``, or under a new one that nobody keeps."""
    return mask_database_job(spark, _t(folder, "accounts"), _t(folder, "login_logs"), scratch_path(spark, "masked"),
                             key or secrets.token_hex(32))


def nightly_account_update(spark: SparkSession, folder: str) -> DataFrame:
    """The first night: the stored log is loaded, then all feeds are worked in."""
    base = scratch_path(spark, "nightly")
    load_login_logs_job(spark, _t(folder, "login_logs"), _t(folder, "accounts"), f"{base}/log", AS_OF)
    feeds = ("signups", "token_redemptions", "account_changes", "login_attempts", "delete_requests")
    return nightly_update_job(spark, {f: _t(folder, f) for f in feeds}, _t(folder, "accounts"), f"{base}/log",
                              f"{base}/night", AS_OF)


def audit_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return audit_accounts_job(spark, _t(folder, "accounts"), scratch_path(spark, "audit"), AS_OF)


def audit_login_logs(spark: SparkSession, folder: str) -> DataFrame:
    return audit_login_logs_job(spark, _t(folder, "login_logs"), _t(folder, "accounts"),
                                scratch_path(spark, "audit"), AS_OF)


def conform_signup_types(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-up values that will not convert to their declared types (no writes)."""
    return ld.conform_signup_types(src.read_signups(spark, _t(folder, "signups")))


def assign_account_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive ids for the sign-up feed after the largest stored id (no writes)."""
    return ld.assign_account_ids(src.read_signups(spark, _t(folder, "signups")),
                                 src.read_accounts(spark, _t(folder, "accounts")))
