"""Keep a stored daily summary current after loads by rewriting only touched days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import views
from wattline.sources.fact_tables import FactTable

SUMMARY_PARTITION = "day"


def write_summary(summary: DataFrame, path: str) -> None:
    """Write summary rows, replacing only the day partitions present in ``summary``."""
    (
        summary.repartition(SUMMARY_PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SUMMARY_PARTITION)
        .parquet(path)
    )


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily summary in the published view's columns."""
    df = spark.read.parquet(path)
    return df.select("country", "day", "avg_price_eur", "total_solar_mw", "total_gen_mw", "solar_percentage")


def refresh_daily_summary(
    spark: SparkSession, path: str, generation: FactTable, prices: FactTable, days: list[dt.date]
) -> None:
    """Recompute the summary for ``days`` from those day partitions only and rewrite them.

    An area-day row depends only on rows of that UTC day, which is exactly
    the fact tables' partition, so reading the touched partitions is enough.
    A touched day that no longer has any summary row keeps its old partition;
    rows are only ever added or changed by loads, never removed, so this does
    not arise from appends.
    """
    if not days:
        return
    fresh = views.daily_energy_summary(generation.rows(days), prices.rows(days))
    write_summary(fresh, path)
