"""Spark session settings and the shared storage folder.

Jobs that write tables, models or stream checkpoints put them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  That folder
must be visible to every executor (HDFS, S3, ABFS, a shared mount); it is
read from the session; only a local-mode session without the setting gets
a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Names are matched case-insensitively because
# monthly files spell some columns differently (mta_tax / MTA_tax,
# RatecodeID / RateCodeID).  Timestamps carry no zone, so the session zone
# is pinned to UTC to keep calendar parts as stored.
RECOMMENDED_CONF = {
    "spark.sql.caseSensitive": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "farebox", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    ``conf`` entries use underscores for dots, e.g.
    ``spark_sql_shuffle_partitions="400"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return configure(builder.getOrCreate())


_LOCAL_SHARED: dict[str, str] = {}


def _named_shared_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: a machine-local folder would lose
    data with the executor that wrote it.  Only a local-mode session (one
    machine, as in tests and single-node runs) with the setting unset gets a
    fresh folder of its own for the life of the application.
    """
    value = _named_shared_dir(spark)
    if value:
        return value.rstrip("/")
    sc = spark.sparkContext
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if sc.applicationId not in _LOCAL_SHARED:
        _LOCAL_SHARED[sc.applicationId] = tempfile.mkdtemp(prefix="farebox-shared-")
    return _LOCAL_SHARED[sc.applicationId]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "_checkpoints"))
