"""Small file-system helpers that go through Hadoop's FileSystem, so any
storage Spark can write to (HDFS, object stores, local disk) works the same."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

#: A writer renews its claim this often, and is taken for dead if it hasn't for so long.
RENEWAL_SECONDS = 10
LIFELESS_SECONDS = 60
#: Claims renewed last before this time need no waiting.
FORGOTTEN_SECONDS = 3600


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output; a write that stopped part way leaves none."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def folders(spark: SparkSession, path: str) -> list[str]:
    """What lies directly below ``path``, in order of name; nothing if it doesn't exist."""
    fs, p = _fs_path(spark, path)
    return sorted(str(status.getPath().toString()) for status in fs.listStatus(p)) if fs.exists(p) else []


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str, values: list) -> DataFrame:
    """The rows of a partitioned table whose ``column`` is among ``values``; only their folders are listed and read."""
    wanted = {f"{column}={value}" for value in values}
    found = [folder for folder in folders(spark, path) if folder.rpartition("/")[2] in wanted]
    if found:
        return spark.read.schema(schema).option("basePath", path).parquet(*found)
    return spark.range(1).select(*[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]).limit(0)


def add_note(spark: SparkSession, path: str, **values: Column) -> None:
    """Add one row of constants to the small table at ``path``, or none if one is NULL.

    Spark makes the row itself; rows given as Python objects would first start a Python worker.
    """
    row = spark.range(0, 1, 1, 1).select(*[value.alias(name) for name, value in values.items()])
    row.dropna().write.mode("append").parquet(path)


def _claims(fs, folder) -> dict[str, int]:
    """Claims in a folder by name, with the time of their last renewal."""
    return {str(c.getPath().getName()): c.getModificationTime() for c in fs.listStatus(folder)} if fs.exists(folder) else {}


def _rival(fs, folder, own: str) -> str | None:
    """A claim that another job still renews; None once all others have ended or shown no sign of life."""
    first = _claims(fs, folder)
    now = first.pop(own)
    waiting = {name for name, renewed in first.items() if now - renewed < FORGOTTEN_SECONDS * 1000}
    end = time.monotonic() + LIFELESS_SECONDS
    while waiting and time.monotonic() < end:
        time.sleep(RENEWAL_SECONDS / 10)
        found = _claims(fs, folder)
        waiting &= found.keys()
        for name in waiting:
            if found[name] != first[name]:
                return name
    return None


@contextmanager
def exclusive_writer(spark: SparkSession, root: str) -> Iterator[None]:
    """Refuse a second writer of the tables under ``root`` while the block runs.

    A writer keeps a file in ``{root}/_writers`` and writes it again every few
    seconds. A job that finds another's file waits to see it renewed and then
    raises an error. A file that nobody renews belongs to a killed application
    and is ignored, so the next job just runs. Two jobs that start at the same
    moment may both be refused.
    """
    own = uuid.uuid4().hex
    folder = f"{root.rstrip('/')}/_writers"
    fs, claim = _fs_path(spark, f"{folder}/{own}")
    renew = lambda: fs.create(claim, True).close()
    renew()
    ended = threading.Event()

    def keep() -> None:
        while not ended.wait(RENEWAL_SECONDS):
            renew()

    keeper = threading.Thread(target=keep, daemon=True)
    keeper.start()
    try:
        rival = _rival(fs, claim.getParent(), own)
        if rival:
            raise RuntimeError(f"another job writes to {root}; it renews {folder}/{rival}")
        yield
    finally:
        ended.set()
        keeper.join()
        fs.delete(claim, False)
