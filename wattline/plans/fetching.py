"""The fetch stage of one run date: plan, download, store documents, check the gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattline.operators import fetch
from wattline.plans.daily import GateFailed
from wattline.sources import files, raw_store


def fetch_stage(
    spark: SparkSession,
    plan: DataFrame,
    run_date: dt.date,
    transport: fetch.Transport,
    warehouse: str,
    run_dir: str,
    max_parallel_requests: int = 4,
    fail_on_gate: bool = False,
) -> DataFrame:
    """Send the requests that ``plan`` holds for ``run_date`` and store the documents.

    The responses are written once to ``{warehouse}/fetch_responses`` (Spark
    may rerun a task, and a request must not be sent twice for one record);
    successful documents go to the raw store, replacing only their own
    partitions. Returns the coverage gate of the day. With ``fail_on_gate``
    a failing gate raises after the documents of the passing dataset are stored.
    """
    responses = fetch.fetch_documents(plan.where(F.col("run_date") == F.lit(run_date)), transport, max_parallel_requests)
    first_id = 1
    log_path = f"{warehouse}/fetch_responses"
    if files.exists(spark, log_path):
        first_id = (spark.read.parquet(log_path).agg(F.max("response_id")).first()[0] or 0) + 1
    batch = f"{run_dir}/responses"
    responses.withColumn("attempt", F.lit(1)).write.mode("errorifexists").parquet(batch)
    recorded = spark.read.parquet(batch).withColumn("response_id", F.lit(first_id) + F.monotonically_increasing_id())
    recorded.write.mode("append").partitionBy("run_date").parquet(log_path)
    recorded = spark.read.parquet(log_path).where(F.col("run_date") == F.lit(run_date))
    raw_store.write_documents(fetch.raw_document_store(recorded), f"{warehouse}/raw_documents")
    gate = fetch.fetch_coverage_gate(recorded)
    if fail_on_gate and not all(r["run_ok"] for r in gate.select("run_ok").collect()):
        raise GateFailed(f"fetch coverage gate failed for {run_date}")
    return gate
