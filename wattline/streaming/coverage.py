"""Maintain the fetch coverage gate while responses arrive.

``area_status`` keeps, per run date, dataset and area, whether any response so
far was a successful download. Each micro-batch is folded into the rows of its
run dates, whose gate is then recomputed into ``gate``. A response for
an old run date (a catch-up weeks later) updates that date's row. Counting
distinct areas from the stored status, not from responses, means a replayed
batch or a retry never counts an area twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from wattline.operators import fetch
from wattline.schemas import FETCH_RESPONSES
from wattline.streaming.common import batch_dir, file_stream, read_if_exists, replace_partitions

AREA_STATUS = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("saved", T.BooleanType()),
        T.StructField("run_date", T.DateType()),
    ]
)
GATE = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("requested", T.LongType()),
        T.StructField("saved", T.LongType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("run_ok", T.BooleanType()),
        T.StructField("run_date", T.DateType()),
    ]
)


def gate_from_status(status: DataFrame) -> DataFrame:
    """Coverage gate rows from the per-area download status."""
    per_dataset = status.groupBy("run_date", "dataset").agg(
        F.count(F.lit(1)).alias("requested"), F.count_if(F.col("saved")).alias("saved")
    )
    ok = F.col("saved") >= 1
    passing = F.count_if(ok & F.col("dataset").isin(fetch.DATASETS)).over(Window.partitionBy("run_date"))
    return per_dataset.select(
        "dataset", "requested", "saved", ok.alias("ok"), (passing == len(fetch.DATASETS)).alias("run_ok"), "run_date"
    )


def apply_area_updates(spark: SparkSession, updates: DataFrame, state: str, scratch: str) -> None:
    """Fold areas' download statuses into the state and refresh the gate of their run dates."""
    # Written as they come and read by the caller's session, whose adaptive execution fits shuffles to a small batch.
    updates.select(*AREA_STATUS.fieldNames()).write.mode("errorifexists").parquet(f"{scratch}/updates")
    updates = spark.read.schema(AREA_STATUS).parquet(f"{scratch}/updates")
    days = [r[0] for r in updates.select("run_date").distinct().collect()]
    if not days:
        return
    status = read_if_exists(spark, f"{state}/area_status", AREA_STATUS).where(F.col("run_date").isin(days))
    merged = status.unionByName(updates).groupBy("run_date", "dataset", "country").agg(F.max("saved").alias("saved"))
    replace_partitions(spark, merged, f"{state}/area_status", ["run_date"], f"{scratch}/status")
    fresh = spark.read.parquet(f"{scratch}/status").where(F.col("run_date").isin(days))
    replace_partitions(spark, gate_from_status(fresh), f"{state}/gate", ["run_date"], f"{scratch}/gate")


def read_gate(spark: SparkSession, state: str) -> DataFrame:
    """The maintained coverage gate."""
    return read_if_exists(spark, f"{state}/gate", GATE).select("run_date", "dataset", "requested", "saved", "ok", "run_ok")


def start_coverage_stream(
    spark: SparkSession, source: str, state: str, checkpoint: str, files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Start maintaining the coverage gate from responses landed under ``source``."""
    scratch = f"{checkpoint.rstrip('/')}/scratch"
    responses = file_stream(spark, source, FETCH_RESPONSES, "parquet", files_per_trigger)
    saved = fetch.is_success(F.col("status"), F.col("body"))
    per_response = responses.select("run_date", "dataset", "country", F.coalesce(saved, F.lit(False)).alias("saved"))

    def on_batch(batch: DataFrame, epoch: int) -> None:
        apply_area_updates(spark, batch, state, batch_dir(scratch, epoch))

    writer = (
        per_response.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/progress")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
