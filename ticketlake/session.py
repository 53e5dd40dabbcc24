"""Session settings and shared work folders.

Times in the ticket data carry no zone and mean UTC, so every job pins the
session time zone to UTC.  Jobs that write intermediate tables (snapshots,
stream checkpoints, landed files) put them under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``, never under a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_SHUFFLE_SETTINGS = {
    # Runtime re-planning: coalesce small shuffles, split skewed join
    # partitions and turn joins with a small measured side into broadcasts.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
DEFAULT_SCAN_SETTINGS = {
    # Finding the newest version of each incident sorts the rows of a scan task in
    # memory, where they take about ten times their compressed size.  Pieces of an
    # eighth of Spark's default keep that small however large the table grows; the
    # cost of opening a file shrinks alike, so a task still takes as many small files.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which every time rule here assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """UTC clock, adaptive execution and small scan tasks; leaves ANSI mode as the user set it."""
    use_utc(spark)
    for key, value in (DEFAULT_SHUFFLE_SETTINGS | DEFAULT_SCAN_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: intermediate tables must live on
    storage every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for intermediate tables"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/ticketlake/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the shared folder and return it."""
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path
