"""Checks and traces over the stored fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wattline.functions.labels import UNKNOWN_AREA_NAME, UNKNOWN_GENERATION_TYPE
from wattline.schemas import GENERATION_KEY, PRICE_KEY


def _check(df: DataFrame, name: str, key, measure: str, with_types: bool) -> DataFrame:
    base = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(measure).isNull()).alias("null_measures"),
        F.count_if(F.col("country_name") == UNKNOWN_AREA_NAME).alias("unknown_areas"),
        (F.count_if(F.col("generation_type") == UNKNOWN_GENERATION_TYPE) if with_types else F.lit(0).cast("long")).alias(
            "unknown_types"
        ),
    )
    dup_keys = df.groupBy(*key).count().agg(F.count_if(F.col("count") > 1).alias("duplicate_keys"))
    dup_ids = df.groupBy("id").count().agg(F.count_if(F.col("count") > 1).alias("duplicate_ids"))
    parts = base.unionByName(dup_keys, allowMissingColumns=True).unionByName(dup_ids, allowMissingColumns=True)
    metrics = ["rows", "duplicate_keys", "duplicate_ids", "null_measures", "unknown_areas", "unknown_types"]
    return parts.agg(*[F.max(m).alias(m) for m in metrics]).select(F.lit(name).alias("table_name"), *metrics)


def stored_fact_checks(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """Per fact table: rows, duplicate keys and ids, NULL measures and default labels."""
    return _check(generation, "energy_generation", GENERATION_KEY, "quantity_mw", True).unionByName(
        _check(prices, "energy_prices", PRICE_KEY, "price_eur", False)
    )


def series_position_gaps(generation: DataFrame) -> DataFrame:
    """Stored generation series (area, code, start) with fewer rows than their largest position."""
    return (
        generation.groupBy("country", "psr_type", "start_time")
        .agg(F.count(F.lit(1)).alias("positions"), F.max("position").alias("max_position"))
        .where(F.col("positions") < F.col("max_position"))
        .withColumn("missing", (F.col("max_position") - F.col("positions")).cast("long"))
    )


def price_resolution_mix(prices: DataFrame) -> DataFrame:
    """Stored price periods (area, start) whose rows carry more than one resolution."""
    return (
        prices.groupBy("country", "start_time")
        .agg(
            F.sort_array(F.collect_set("resolution")).alias("resolutions"),
            F.count(F.lit(1)).alias("rows"),
            F.max("position").alias("max_position"),
        )
        .where(F.size("resolutions") >= 2)
    )
