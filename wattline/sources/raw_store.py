"""The raw document store and readers of XML files.

Stored documents are kept in a Parquet table partitioned by dataset, run date
and area. A run overwrites only the partitions it writes (dynamic partition
overwrite), so a refetch replaces that document and nothing else, and a day
without a new document keeps the earlier one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from wattline.functions.text import country_from_path

STORE_PARTITIONS = ["dataset", "run_date", "country"]
DOCUMENT_COLUMNS = ["path", "dataset", "run_date", "country", "response_id", "body"]
# Stored layout: data columns, then the partition columns.
STORED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("country", T.StringType()),
    ]
)


def write_documents(documents: DataFrame, root: str) -> None:
    """Store documents, replacing only the (dataset, run date, area) partitions written."""
    (
        documents.select(*DOCUMENT_COLUMNS)
        .repartition(*STORE_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*STORE_PARTITIONS)
        .parquet(root)
    )


def read_documents(
    spark: SparkSession, root: str, dataset: str | None = None, run_dates: list[dt.date] | None = None
) -> DataFrame:
    """Stored documents, pruned to one dataset and some run dates when given."""
    df = spark.read.schema(STORED_SCHEMA).parquet(root)
    if dataset is not None:
        df = df.where(F.col("dataset") == dataset)
    if run_dates is not None:
        df = df.where(F.col("run_date").isin(run_dates))
    return df.select(*DOCUMENT_COLUMNS)


def read_xml_folder(spark: SparkSession, folder: str, dataset: str, run_date: dt.date) -> DataFrame:
    """Documents saved as ``*.xml`` files directly in ``folder`` (not in sub-folders).

    Each file is read whole as one row; the area comes from the file name.
    The result has the stored-document columns, with a NULL response_id.
    """
    files = (
        spark.read.option("wholetext", True)
        .option("pathGlobFilter", "*.xml")
        .option("recursiveFileLookup", False)
        .text(folder)
        .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("path"))
    )
    return files.select(
        "path",
        F.lit(dataset).alias("dataset"),
        F.lit(run_date).cast("date").alias("run_date"),
        country_from_path(F.col("path")).alias("country"),
        F.lit(None).cast("long").alias("response_id"),
        "body",
    )
