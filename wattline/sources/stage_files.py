"""Day files between stages: parsed and enriched rows as CSV with a header.

Files are laid out as ``{root}/{stage}/type={dataset}/run_date={day}/`` with
one CSV per dataset and run date. Writing uses dynamic partition overwrite, so
a run replaces only the days it produced rows for; a day without rows keeps
its earlier file. Rows are written in file order (the ``order`` columns, which
are also written as columns), so a later stage can tell which duplicate came
first. A day far larger than the others is split by adaptive execution over
several tasks, and then over several files, instead of landing in one task.
Texts may hold line breaks, so each file is read by one task. An empty text
comes back as NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from wattline.sources import files

PARTITIONS = ["type", "run_date"]
#: Quotes are doubled, so a backslash stands for itself.
FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_day_files(rows: DataFrame, root: str, stage: str, order: list[str], compression: str = "none") -> None:
    """Write one CSV per (type, run_date), replacing only those days' files; ``compression`` may be "gzip"."""
    (
        rows.hint("rebalance", *PARTITIONS)
        .sortWithinPartitions(*PARTITIONS, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**FORMAT, compression=compression)
        .partitionBy(*PARTITIONS)
        .csv(f"{root.rstrip('/')}/{stage}")
    )


def read_day_files(
    spark: SparkSession,
    root: str,
    stage: str,
    schema: T.StructType,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Read stage files with a declared schema; run dates outside [first, last] are pruned."""
    fields = [f for f in schema.fields if f.name not in PARTITIONS]
    full = T.StructType(fields + [T.StructField("type", T.StringType()), T.StructField("run_date", T.DateType())])
    path = f"{root.rstrip('/')}/{stage}"
    if not files.exists(spark, path):
        # Nothing was ever written for this stage: no rows, and no error.
        return spark.createDataFrame([], schema)
    df = spark.read.schema(full).options(**FORMAT).option("multiLine", True).csv(path)
    if first is not None:
        df = df.where(F.col("run_date") >= F.lit(first))
    if last is not None:
        df = df.where(F.col("run_date") <= F.lit(last))
    return df.select(*schema.fieldNames())
