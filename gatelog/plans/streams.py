"""Streaming jobs run to completion over a folder of tables.

Each function streams the folder's log (or attempt feed) file by file into
a fresh output and checkpoint folder under the session's checkpoint folder,
marks the input complete, and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelog.session import scratch_path
from gatelog.sources.tables import table_path
from gatelog.streaming import jobs as sj


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_login_trend(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _paths(spark, "stream_login_trend")
    return sj.run_login_trend(spark, table_path(folder, "login_logs"), out, ck,
                              end_of_input=True)


def stream_failure_bursts(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _paths(spark, "stream_failure_bursts")
    return sj.run_failure_bursts(spark, table_path(folder, "login_logs"), out, ck,
                                 end_of_input=True)


def stream_ip_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _paths(spark, "stream_ip_failure_alerts")
    return sj.run_ip_failure_alerts(spark, table_path(folder, "login_logs"), out, ck,
                                    end_of_input=True)


def stream_login_sessions(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _paths(spark, "stream_login_sessions")
    return sj.run_login_sessions(spark, table_path(folder, "login_logs"), out, ck,
                                 end_of_input=True)


def stream_user_login_summary(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _paths(spark, "stream_user_login_summary")
    return sj.run_user_login_summary(spark, table_path(folder, "login_logs"), out, ck)


def stream_enrich_login_logs(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _paths(spark, "stream_enrich_login_logs")
    return sj.run_enrich_login_logs(spark, table_path(folder, "login_logs"),
                                    table_path(folder, "accounts"), out, ck)


def stream_dedupe_login_logs(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _paths(spark, "stream_dedupe_login_logs")
    return sj.run_dedupe_login_logs(spark, table_path(folder, "login_logs"), out, ck)


def stream_load_login_logs(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _paths(spark, "stream_load_login_logs")
    return sj.run_load_login_logs(spark, table_path(folder, "login_logs"),
                                  table_path(folder, "accounts"), out, ck)


def stream_record_login_attempts(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _paths(spark, "stream_record_login_attempts")
    return sj.run_record_login_attempts(spark, table_path(folder, "login_attempts"),
                                        table_path(folder, "accounts"), out, ck,
                                        end_of_input=True)
