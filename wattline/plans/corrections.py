"""Load landed points so that later corrections replace stored measures.

The standard load keeps the first measure of a key. Here the last landed one
counts. Stored tables are never rewritten: each run writes a new version of
both tables, which holds the changed UTC days anew and continues the stored
table for all others. A run that stops leaves an unfinished version that
nothing refers to, and can be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattline.operators import load
from wattline.operators.load import Dataset
from wattline.plans.loading import TABLE_OF, stored_columns, touched_days
from wattline.sources.fact_tables import FactTable, quarantine
from wattline.sources.files import exclusive_writer

#: Changes of a version by key, with the measures and resolutions that were replaced.
HISTORY = "measure_history"


def _corrected(stored: DataFrame, changes: DataFrame, dataset: Dataset, max_id: int) -> DataFrame:
    """Stored rows with changed measures and resolutions, and the rows of new keys."""
    new_values = changes.where("stored_id is not null").select(
        F.col("stored_id").alias("id"), F.col(dataset.measure).alias("new_value"), F.col("resolution").alias("new_resolution"), F.lit(True).alias("changed")
    )
    kept = stored.join(new_values, "id", "left").withColumns(
        {
            dataset.measure: F.when(F.col("changed"), F.col("new_value")).otherwise(F.col(dataset.measure)),
            "resolution": F.when(F.col("changed"), F.col("new_resolution")).otherwise(F.col("resolution")),
        }
    )
    new = changes.where("stored_id is null").withColumns(
        {
            "id": F.lit(max_id + 1) + F.monotonically_increasing_id(),
            "type": F.lit(dataset.name),
            "ingested_at": F.current_timestamp(),
        }
    )
    columns = stored_columns(dataset)
    return kept.select(columns).unionByName(new.select(columns))


def apply_corrections(
    spark: SparkSession,
    stored: dict[str, str],
    points: DataFrame,
    grid_areas: DataFrame,
    production_types: DataFrame,
    warehouse: str,
) -> tuple[str, DataFrame]:
    """Write a version of both fact tables in which the last landed measure of each key counts.

    `stored` maps both table names to the locations of the tables to correct.
    Invalid lines go to the quarantine below `warehouse`. Returns the folder of
    the new version and its changes, one row per key updated or inserted; the
    changes are also kept in the version's `measure_history`. Applying the same
    points to the new version changes nothing.
    """
    version = f"{warehouse}/version-{uuid.uuid4().hex[:12]}"
    with exclusive_writer(spark, warehouse):
        quarantine(spark, warehouse, load.load_rejects(points))
        for name, dataset in load.DATASETS.items():
            table = TABLE_OF[name]
            # An empty table that continues the stored one reads its rows by day, whatever its layout.
            before = FactTable(spark, f"{version}/before", table)
            before.create(continued=stored[table])
            last = load.first_row_winners(points, grid_areas, production_types, dataset, pick=F.max)
            path = f"{version}/changes/{name}"
            load.corrections(last, before.rows(), dataset).write.parquet(path)
            changes = spark.read.parquet(path)
            days, max_id = touched_days(changes), before.max_id()
            corrected = FactTable(spark, version, table)
            rows = _corrected(before.rows(days), changes, dataset, max_id) if days else None
            corrected.create(rows, continued=stored[table], replaced_days=days)
            psr_type = F.col("psr_type") if "psr_type" in dataset.key else F.lit(None).cast("string")
            changes.select(
                F.lit(name).alias("type"),
                "country",
                psr_type.alias("psr_type"),
                "start_time",
                "position",
                F.when(F.col("stored_id").isNull(), "inserted").otherwise("updated").alias("action"),
                "old_value",
                F.col(dataset.measure).alias("new_value"),
                "old_resolution",
                F.col("resolution").alias("new_resolution"),
            ).write.mode("append").parquet(f"{version}/{HISTORY}")
    return version, spark.read.parquet(f"{version}/{HISTORY}")
