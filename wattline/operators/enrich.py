"""Label landed points with area and production-type lookups.

Every input row gives exactly one output row: both lookups are unique on
their key and joined with left joins, so repeated lines stay repeated and
unknown codes receive default labels instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wattline.functions.labels import (
    UNKNOWN_AREA_NAME,
    UNKNOWN_GENERATION_TYPE,
    psr_type_or_missing,
)
from wattline.operators.lookup import bounded, left_lookup

def _areas(grid_areas: DataFrame) -> DataFrame:
    return grid_areas.select("country", "country_name", "bidding_zone")


def generation_rows(points: DataFrame, order=("line_no",)) -> DataFrame:
    """Landed generation rows before labelling: parsed zone dropped, empty codes as 'N/A'."""
    return points.where(F.col("type") == "generation").select(
        "run_date",
        "path",
        *order,
        "country",
        "type",
        psr_type_or_missing(F.col("psr_type")).alias("psr_type"),
        "start_time",
        "resolution",
        "position",
        F.col("value").alias("quantity_mw"),
    )


def price_rows(points: DataFrame, order=("line_no",)) -> DataFrame:
    """Landed price rows before labelling: parsed zone and production code dropped."""
    return points.where(F.col("type") == "prices").select(
        "run_date", "path", *order, "country", "type", "start_time", "resolution", "position", F.col("value").alias("price_eur")
    )


def label_generation(rows: DataFrame, grid_areas: DataFrame, production_types: DataFrame) -> DataFrame:
    """Add area name, lookup zone and production label; unknown codes get defaults."""
    rows = left_lookup(rows, _areas(grid_areas), "country")
    rows = left_lookup(rows, production_types.select("psr_type", "generation_type"), "psr_type")
    return rows.withColumns(
        {
            "country_name": F.coalesce("country_name", F.lit(UNKNOWN_AREA_NAME)),
            "generation_type": F.coalesce("generation_type", F.lit(UNKNOWN_GENERATION_TYPE)),
        }
    )


def label_prices(rows: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Add area name and lookup zone; an unknown area gets 'Unknown' and a NULL zone."""
    rows = left_lookup(rows, _areas(grid_areas), "country")
    return rows.withColumn("country_name", F.coalesce("country_name", F.lit(UNKNOWN_AREA_NAME)))


def enrich_generation(
    points: DataFrame, grid_areas: DataFrame, production_types: DataFrame, order=("line_no",)
) -> DataFrame:
    """Generation points with area name, lookup zone and production label.

    The parsed zone is dropped and replaced by the lookup's; an unknown area
    gets name 'Unknown' and a NULL zone. Empty or NULL codes become 'N/A';
    an unknown code gets label 'Unknown/Other'. The value is kept as
    ``quantity_mw``, NaN and infinities included. ``order`` names the columns
    that place a row within its file (a line number for landed CSV rows,
    series and point numbers for rows parsed from documents).
    """
    labelled = label_generation(generation_rows(points, order), grid_areas, production_types)
    return labelled.select(
        "run_date", "path", *order, "country", "country_name", "type", "bidding_zone", "psr_type",
        "generation_type", "start_time", "resolution", "position", "quantity_mw",
    )


def enrich_prices(points: DataFrame, grid_areas: DataFrame, order=("line_no",)) -> DataFrame:
    """Price points with area name and lookup zone; parsed zone and code are dropped."""
    labelled = label_prices(price_rows(points, order), grid_areas)
    return labelled.select(
        "run_date", "path", *order, "country", "country_name", "type", "bidding_zone", "start_time",
        "resolution", "position", "price_eur",
    )


def unknown_codes_report(points: DataFrame, grid_areas: DataFrame, production_types: DataFrame) -> DataFrame:
    """Landed rows whose area or production code has no lookup entry, per code."""
    areas = points.select("country", "run_date").join(bounded(grid_areas.select("country")), "country", "left_anti")
    area_codes = areas.select(F.lit("area").alias("kind"), F.col("country").alias("code"), "run_date")
    gen = points.where(F.col("type") == "generation").select(
        psr_type_or_missing(F.col("psr_type")).alias("psr_type"), "run_date"
    )
    unknown_types = gen.join(bounded(production_types.select("psr_type")), "psr_type", "left_anti")
    type_codes = unknown_types.select(F.lit("production").alias("kind"), F.col("psr_type").alias("code"), "run_date")
    return (
        area_codes.unionByName(type_codes)
        .groupBy("kind", "code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
    )


def zone_mismatches(points: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Parsed price zones that differ from the lookup zone enrichment puts in their place."""
    prices = points.where(F.col("type") == "prices").select("country", F.col("bidding_zone").alias("parsed_zone"))
    lookup = grid_areas.select("country", F.col("bidding_zone").alias("lookup_zone"))
    joined = left_lookup(prices, lookup, "country")
    return (
        joined.where(~F.col("parsed_zone").eqNullSafe(F.col("lookup_zone")))
        .groupBy("country", "parsed_zone", "lookup_zone")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
