"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of an input table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` (a file or a folder of parts)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table kept as CSV with a header (such as a lookup file) with its declared schema."""
    return spark.read.schema(TABLES[name]).option("header", True).option("mode", "FAILFAST").csv(path)


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).parsed_points``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
