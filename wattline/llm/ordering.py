"""Consecutive row numbers in a global order, without gathering rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wattline.llm.storage import stored

#: Spark's row ids hold the partition above these bits and the row's place in it below.
PLACE_BITS = 33


def numbered(rows: DataFrame, *order: str, name: str = "number") -> DataFrame:
    """Write the rows in ascending order to the shared folder and add their numbers from 0 on.

    Nulls come first. Rows are spread by ranges of all order columns and of a
    row id, so neither a frequent value nor repeated rows end up in one task.
    Order columns must be short, as Spark samples them on the driver.
    """
    ranged = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*order, "_tie")
    placed = stored(ranged.sortWithinPartitions(*order, "_tie").drop("_tie").withColumn("_row", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_row", PLACE_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition.
    before = "coalesce(sum(_rows) over (order by _part rows between unbounded preceding and 1 preceding), 0) as _before"
    bases = counts.selectExpr("_part", before)
    number = F.col("_before") + F.col("_row").bitwiseAND((1 << PLACE_BITS) - 1)
    return placed.withColumn("_part", part).join(F.broadcast(bases), "_part").select(*rows.columns, number.alias(name))
