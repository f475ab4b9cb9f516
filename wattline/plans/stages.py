"""The parse and enrich stages for a range of run dates, with their day files."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from wattline.operators import documents, enrich
from wattline.schemas import DOCUMENT_POINTS
from wattline.session import new_run_dir
from wattline.sources import stage_files

log = logging.getLogger(__name__)

POINT_ORDER = ["path", "series_idx", "point_idx"]
LINE_ORDER = ["path", "line_no"]


def in_range(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose run_date lies in [first, last]."""
    return df.where((F.col("run_date") >= F.lit(first)) & (F.col("run_date") <= F.lit(last)))


def parse_stage(spark: SparkSession, stored_documents: DataFrame, first: dt.date, last: dt.date, out_root: str) -> DataFrame:
    """Parse every stored document of [first, last] and write the parsed day files.

    One CSV per dataset and run date, rows in document order (path, series,
    point). A day whose documents give no rows keeps any earlier file.
    Rejected documents are recorded under ``{out_root}/rejected_documents``.
    Returns the parsed rows as read back from the day files.
    """
    # Parsed once into a written table, which the rejects and the points both read.
    parsed_path = new_run_dir(spark, "parsed-documents")
    documents.parse_documents(in_range(stored_documents, first, last)).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    documents.rejected_documents(parsed).write.mode("append").parquet(f"{out_root}/rejected_documents")
    counts = Observation("parsed rows")
    points = documents.document_points(parsed).observe(
        counts,
        F.count_if(F.col("type") == "generation").alias("generation"),
        F.count_if(F.col("type") == "prices").alias("prices"),
    )
    stage_files.write_day_files(points, out_root, "parsed", POINT_ORDER)
    for dataset, rows in counts.get.items():
        log.info("parsed %s rows of %s", rows, dataset)
    return stage_files.read_day_files(spark, out_root, "parsed", DOCUMENT_POINTS, first, last)


def enrich_stage(
    spark: SparkSession,
    points: DataFrame,
    grid_areas: DataFrame,
    production_types: DataFrame,
    first: dt.date,
    last: dt.date,
    out_root: str,
) -> DataFrame:
    """Label landed points of [first, last] and write enriched day files per dataset, as CSV packed with gzip.

    Returns per run date and type the enriched rows and those with an area
    missing from the lookup.
    """
    batch = in_range(points, first, last)
    gen = enrich.enrich_generation(batch, grid_areas, production_types)
    pri = enrich.enrich_prices(batch, grid_areas)
    # Labels repeat on every row and make the files many times larger than the landed points.
    stage_files.write_day_files(gen, out_root, "enriched_generation", LINE_ORDER, "gzip")
    stage_files.write_day_files(pri, out_root, "enriched_prices", LINE_ORDER, "gzip")
    written = [
        stage_files.read_day_files(spark, out_root, stage, df.schema, first, last).select("run_date", "type", "bidding_zone")
        for stage, df in (("enriched_generation", gen), ("enriched_prices", pri))
    ]
    # Every area of the lookup has a zone, so a missing zone marks an unknown area.
    report = written[0].unionByName(written[1]).groupBy("run_date", "type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("bidding_zone").isNull()).alias("unknown_area_rows")
    )
    total = report.agg(F.sum("rows")).first()[0] or 0
    log.info("enriched %s rows", total)
    return report


def landed_range(points: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last run date of landed points."""
    return tuple(points.agg(F.min("run_date"), F.max("run_date")).first())

