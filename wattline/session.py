"""Session settings and the shared work folder used by writing jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Bytes of files that one task reads.
READ_BYTES = "32m"
#: Bytes of shuffled rows that one task takes, and the least number of parts a shuffle is dealt into.
SHUFFLE_BYTES = "16m"
SHUFFLE_PARTS = 1000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    Days and hours are computed from epoch microseconds, so results do not
    depend on the session time zone; UTC is still set so that timestamps are
    displayed and written as UTC instants. Landed points take some five bytes a
    row in Parquet, so tasks read less than Spark's usual 128 MB at a time:
    sorting that many rows would take several gigabytes. Shuffled rows take some
    25 times their size when sorted, so they are dealt into many parts, which
    adaptive execution joins up to a size that a task can hold.
    """
    parts = max(SHUFFLE_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.files.maxPartitionBytes", READ_BYTES)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", parts)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_BYTES)
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    value = spark.conf.get(CHECKPOINT_KEY, None)
    return value or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs: the session's checkpoint folder.

    On a cluster the folder must be named by ``spark.checkpoint.dir``. Only a
    local-mode session without one gets a fresh temporary folder.
    """
    root = _checkpoint_dir(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job output"
            )
        root = tempfile.mkdtemp(prefix="wattline-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under :func:`work_root` for one job run."""
    return f"{work_root(spark)}/wattline-runs/{name}-{uuid.uuid4().hex[:12]}"
