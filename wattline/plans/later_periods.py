"""Load the points of second and later Periods, which the daily job never reads.

A series that was delivered in several Periods becomes complete. Measures that
are stored, or that a first Period gives, are never replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattline.operators import documents, load
from wattline.plans.loading import TABLE_OF, append_new_keys, loadable_days
from wattline.sources.fact_tables import FactTable
from wattline.sources.files import exclusive_writer

#: Which of several points with one key comes first.
PERIOD_ORDER = ["run_date", "path", "series_idx", "period_idx", "point_idx"]
#: Periods and Points that were left out, with the reason, by run date.
SKIPPED = "skipped_periods"


def recover_later_periods(
    spark: SparkSession, stored_documents: DataFrame, grid_areas: DataFrame, production_types: DataFrame, warehouse: str, run_dir: str
) -> DataFrame:
    """Append the new keys of later Periods to both fact tables of `warehouse`; returns the appended points.

    Where a key comes from several points, the first in document order counts.
    Periods and Points that can't be loaded are listed in `skipped_periods` of
    the warehouse, anew for every run date among the documents. Running this
    again appends nothing.
    """
    documents.parse_documents(stored_documents).write.parquet(f"{run_dir}/parsed")
    parsed = spark.read.parquet(f"{run_dir}/parsed")
    documents.later_period_points(parsed).write.parquet(f"{run_dir}/points")
    points = spark.read.parquet(f"{run_dir}/points")
    first_points = documents.document_points(parsed)
    reason = F.coalesce("reason", load.rejection_reason(F.col("start_time"), F.col("position"), F.col("value")))
    appended = []
    with exclusive_writer(spark, warehouse):
        (
            points.withColumn("reason", reason)
            .where("reason is not null")
            .select("type", "country", *PERIOD_ORDER, "reason")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_date")
            .parquet(f"{warehouse}/{SKIPPED}")
        )
        for name, dataset in load.DATASETS.items():
            winners = load.first_row_winners(points.where("reason is null"), grid_areas, production_types, dataset, PERIOD_ORDER)
            known = load.first_row_winners(first_points, grid_areas, production_types, dataset, load.DOCUMENT_ORDER, labelled=False)
            staging = f"{run_dir}/staged-{name}"
            days = loadable_days(points.where(F.col("type") == name))
            append_new_keys(spark, FactTable(spark, warehouse, TABLE_OF[name]), load.new_rows(winners, known, dataset), dataset, days, staging)
            psr_type = F.col("psr_type") if "psr_type" in dataset.key else F.lit(None).cast("string")
            appended.append(
                spark.read.parquet(f"{staging}/new").select(
                    "type",
                    "country",
                    psr_type.alias("psr_type"),
                    "start_time",
                    "position",
                    "resolution",
                    F.col(dataset.measure).alias("value"),
                    "path",
                    "series_idx",
                    "period_idx",
                    "point_idx",
                )
            )
    return appended[0].unionByName(appended[1])
