"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event dates, months and hours are computed in UTC whatever the zone, but
    time text without an offset is read in the session zone, and timestamps
    are shown in it; UTC keeps both aligned with the archive.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the running session (``SparkContext.getCheckpointDir`` or
    the ``spark.checkpoint.dir`` setting). Tables written by the jobs and
    lineage cuts live there, because a machine-local folder would not survive
    the loss of an executor on a cluster.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or object storage)"
        )
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/activitylake/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier such as ``archive_events_3f2a...``."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
