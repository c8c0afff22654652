"""Session settings the jobs rely on, and where they may write.

Every entry point calls :func:`prepare` so that results do not depend on how
the caller built the session: timestamps are read and written as UTC, ANSI
arithmetic stays on (bad input is handled with ``try_*`` functions), and
adaptive execution is enabled so joins against small aggregates become
broadcasts only after their real size is known.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job in this package assumes."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        return False
    return master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and intermediate tables.

    The folder is the one the cluster names in ``spark.checkpoint.dir``.  Only
    a local session without that setting gets a fresh temporary folder, which
    is then registered as its checkpoint directory.  A cluster session without
    the setting is an error: a machine-local folder would not survive the loss
    of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(HDFS, S3, ABFS ...) so jobs can checkpoint and stage tables")
    local = tempfile.mkdtemp(prefix="keelson-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run.

    Spark's writers create it on first use.
    """
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
