"""Session settings and the shared work folder.

Jobs that cut lineage or write intermediate results use the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage. Nothing
here picks a machine-local folder: the caller's session decides.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans
# joins from runtime sizes (a join side is broadcast only when its measured
# size is under the threshold), splits skewed join partitions and coalesces
# small shuffle partitions; zone-less timestamps are read in UTC; the
# streaming state store keeps large key sets on disk.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "gatelog", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` and ``extra`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises if the session names none: a job that needs durable intermediate
    results must not fall back to a local folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return found.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path for intermediate output under :func:`work_dir`."""
    return f"{work_dir(spark)}/gatelog/{name}-{uuid.uuid4().hex}"
