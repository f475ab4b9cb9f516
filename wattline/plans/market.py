"""The hourly market table and summaries of prices, stored by UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattline.functions.time import utc_day
from wattline.operators import market, trading


def write_hourly_market(spark: SparkSession, generation: DataFrame, prices: DataFrame, path: str) -> DataFrame:
    """Write the hourly market table to the new folder `path`, partitioned by UTC day, and read it back."""
    table = market.hourly_market_table(generation, prices)
    (
        table.withColumn("day", utc_day(F.col("hour_start")))
        .hint("rebalance", "day")
        .write.mode("errorifexists")
        .partitionBy("day")
        .parquet(path)
    )
    return spark.read.schema(table.schema).parquet(path).select(table.columns)


def write_price_sketches(spark: SparkSession, prices: DataFrame, path: str) -> DataFrame:
    """Write the daily price sketches to the new folder `path`, sorted by day so that ranges skip files, and read them back."""
    sketches = trading.daily_price_sketches(market.hourly_prices(prices))
    sketches.repartitionByRange("day").sortWithinPartitions("day", "country").write.mode("errorifexists").parquet(path)
    return spark.read.schema(sketches.schema).parquet(path)
