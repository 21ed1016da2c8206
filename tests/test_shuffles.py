"""Large jobs move each log row as seldom as they can."""

from __future__ import annotations

import datetime as dt

from gatelog.operators import loading as ld
from gatelog.operators import privacy as pv
from gatelog.schema import LOGIN_LOGS
from gatelog.sources import tables as src
from gatelog.streaming import jobs as sj

ROW = (1, 7, "192.0.2.1", "a@example.com", dt.datetime(2026, 3, 1), True)


def test_masks_are_written_with_one_shuffle(spark, scratch, capsys):
    logs = spark.createDataFrame([ROW, ROW], LOGIN_LOGS)

    def change(rows):
        masked = pv.masked_logs(rows, "made-up key")
        masked.explain()
        return masked

    src.write_log_store(logs, f"{scratch}/store", change=change)
    assert capsys.readouterr().out.count("Exchange") == 1
    assert src.read_log_store(spark, f"{scratch}/store").count() == 1


def test_a_log_batch_is_judged_with_one_shuffle_by_log_id(spark, scratch, capsys):
    spark.createDataFrame([ROW, ROW], LOGIN_LOGS).write.parquet(f"{scratch}/logs")
    judged = ld.judge_log_batch(src.read_login_logs(spark, f"{scratch}/logs"), spark.createDataFrame([(7,)], "user_id long"))
    judged.explain()
    plan = capsys.readouterr().out
    assert plan.count("rangepartitioning(log_id") == 1 and "hashpartitioning(log_id" not in plan
    assert "hashpartitioning(user_id" not in plan
    assert [(r.outcome, r.first) for r in judged.collect()] == [("accepted", True)]


def test_first_copies_are_found_and_put_in_place_with_one_shuffle(spark, scratch, capsys):
    batch = spark.createDataFrame([(*ROW, "b", 0), (*ROW[:2], "192.0.2.9", *ROW[3:], "a", 5), (2, *ROW[1:], "a", 6)],
                                  LOGIN_LOGS.simpleString()[7:-1].replace(":", " ") + ", _file string, _row long")
    found = sj._new_first_copies(batch, 0, f"{scratch}/seen", 10)
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("rangepartitioning(log_id") == 1
    assert sorted((r.log_id, r.ip_address) for r in found.collect()) == [(1, "192.0.2.9"), (2, "192.0.2.1")]


def test_copies_are_sought_only_among_records_of_the_persons(spark, capsys):
    logs = spark.createDataFrame([ROW, ROW, (2, 8, *ROW[2:])], LOGIN_LOGS)
    accounts = spark.createDataFrame([(7, "a@example.com")], "user_id long, email string")
    found = pv.personal_records(accounts.select("user_id"), accounts, {"login_logs": (logs, "log_id", "attempted_at")}, {})
    found.explain()
    plan = capsys.readouterr().out
    assert plan.index("Aggregate") < plan.index("Join")
    assert [(r.user_id, r.record_id) for r in found.collect()] == [(7, 1)]
