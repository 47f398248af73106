"""Spark session settings shared by every job.

All jobs bucket and render timestamps in UTC, so the session time zone must be UTC
(the hourly buckets, document ids and JSON timestamps depend on it).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
SCAN_SIZE = "spark.sql.files.maxPartitionBytes"


def build_session(master: str | None = None, app_name: str = "hourglass",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    AQE stays on so shuffle partitions are coalesced and skewed joins split at run time;
    ``shuffle_partitions`` is only the upper bound AQE starts from.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; hour buckets and rendered ids are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def read_small_parts(spark: SparkSession) -> None:
    """Let a scan task read 32 MB of files instead of Spark's default of 128 MB.

    Page views are stored at about 25 bytes a row, so 128 MB hold 5 million rows, and a task that counts them by
    page and visitor keeps nearly all in memory. A size that the session chose itself stays.
    """
    if spark.conf.get(SCAN_SIZE) == "134217728b":
        spark.conf.set(SCAN_SIZE, "32m")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a local-mode
    session without one gets a fresh temporary folder, because on a cluster a machine-local
    folder would not be visible to the executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        path = tempfile.mkdtemp(prefix="hourglass-")
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-before-used folder name under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex}")
