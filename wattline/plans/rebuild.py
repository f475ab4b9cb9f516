"""Rebuild both fact tables from all stored documents and compare them with the stored ones.

Each step is written to an attempt folder of its own and counts once it is
complete, so a rebuild that stops is resumed by calling it again with the same
folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattline.functions.time import utc_day
from wattline.operators import documents, fetch, load
from wattline.operators.load import Dataset
from wattline.plans.loading import TABLE_OF, stored_columns
from wattline.sources.fact_tables import FactTable
from wattline.sources.files import exclusive_writer, folders, has_data


def _completed(spark: SparkSession, root: str, name: str, write: Callable[[str], object]) -> str:
    """The folder below `root` that holds a complete `name`; if there is none, `write` fills a new one."""
    for folder in folders(spark, root):
        if has_data(spark, f"{folder}/{name}"):
            return folder
    folder = f"{root}/attempt-{uuid.uuid4().hex[:12]}"
    write(folder)
    return folder


def _step(spark: SparkSession, root: str, name: str, rows: DataFrame) -> DataFrame:
    """`rows` as written once under `name`."""
    folder = _completed(spark, root, name, lambda new: rows.write.parquet(f"{new}/{name}"))
    return spark.read.parquet(f"{folder}/{name}")


def compare_tables(rebuilt: DataFrame, stored: DataFrame, dataset: Dataset) -> DataFrame:
    """Per area and UTC day: rows and sums of both tables, and how their keys and measures agree."""

    def side(rows: DataFrame, own: str, other: str) -> DataFrame:
        measure = F.col(dataset.measure)
        return rows.select(
            *dataset.key, measure.alias(own), F.lit(None).cast("decimal(18,6)").alias(other), F.lit(own == "new").alias("is_new")
        )

    by_key = (
        side(rebuilt, "new", "old")
        .unionByName(side(stored, "old", "new"))
        .groupBy(*dataset.key)
        .agg(
            F.count_if("is_new").alias("new_rows"),
            F.count_if(~F.col("is_new")).alias("old_rows"),
            F.sum("new").alias("new"),
            F.sum("old").alias("old"),
        )
    )
    both = (F.col("new_rows") > 0) & (F.col("old_rows") > 0)
    same = F.coalesce(F.col("new") == F.col("old"), F.lit(False))
    return by_key.groupBy("country", utc_day(F.col("start_time")).alias("day")).agg(
        F.sum("new_rows").alias("rebuilt_rows"),
        F.sum("old_rows").alias("stored_rows"),
        F.sum("new").cast("decimal(38,6)").alias("rebuilt_sum"),
        F.sum("old").cast("decimal(38,6)").alias("stored_sum"),
        F.count_if(both & same).alias("same_rows"),
        F.count_if(both & ~same).alias("changed_rows"),
        F.count_if(F.col("old_rows") == 0).alias("added_rows"),
        F.count_if(F.col("new_rows") == 0).alias("missing_rows"),
    )


def rebuild_fact_tables(
    spark: SparkSession,
    responses: DataFrame,
    grid_areas: DataFrame,
    production_types: DataFrame,
    stored: dict[str, DataFrame],
    root: str,
) -> DataFrame:
    """Rebuild both fact tables below `root` and report per type, area and day how they differ from `stored`.

    Every stored document counts, whatever its day's coverage gate. Documents
    that break the parsing rules are listed in `rejected_documents`, points
    that can't be stored in `rejected_points`. Stored tables are only read.
    """
    reports = []
    with exclusive_writer(spark, root):
        steps = f"{root}/steps"
        parsed = _step(spark, steps, "parsed_documents", documents.parse_documents(fetch.raw_document_store(responses)))
        _step(spark, steps, "rejected_documents", documents.rejected_documents(parsed))
        points = documents.document_points(parsed)
        reason = load.rejection_reason(F.col("start_time"), F.col("position"), F.col("value"))
        refused = points.select("type", "country", *load.DOCUMENT_ORDER, reason.alias("reason")).where("reason is not null")
        _step(spark, steps, "rejected_points", refused)
        for name, dataset in load.DATASETS.items():
            table = TABLE_OF[name]
            winners = load.first_row_winners(points, grid_areas, production_types, dataset, load.DOCUMENT_ORDER)
            rows = winners.select(
                "*",
                (F.monotonically_increasing_id() + 1).alias("id"),
                F.lit(name).alias("type"),
                F.current_timestamp().alias("ingested_at"),
            ).select(stored_columns(dataset))
            folder = _completed(spark, f"{root}/rebuilt", table, lambda new: FactTable(spark, new, table).create(rows))
            report = compare_tables(FactTable(spark, folder, table).rows(), stored[table], dataset)
            reports.append(report.select(F.lit(name).alias("type"), "*"))
    return reports[0].unionByName(reports[1])
