"""Requests to the market data service and the responses recorded for them.

A response counts as a successful download when its status is 200 and its
body is non-empty (white space counts as content). Every attempt is a row of
its own; retries and later refetches of the same request are separate rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from wattline.functions.text import country_from_path, document_path, redact_token

# Request parameters per dataset: document type and process type.
DATASET_PARAMETERS = [
    ("generation", "A75", "A16"),
    ("prices", "A44", None),
]
DATASETS = [name for name, _, _ in DATASET_PARAMETERS]
REQUEST_TIMEOUT_SECONDS = 30


def is_success(status: Column, body: Column) -> Column:
    """A successful download: status 200 and a body of at least one character."""
    return (status == 200) & body.isNotNull() & (F.length(body) > 0)


def _success() -> Column:
    return is_success(F.col("status"), F.col("body"))


def default_run_date() -> dt.date:
    """Yesterday in UTC: the day a scheduled run fetches when no date is given."""
    return (dt.datetime.now(dt.timezone.utc) - dt.timedelta(days=1)).date()


def request_plan(grid_areas: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """One request row per run date in [first, last], dataset and area.

    Generation asks for document A75 with process A16 for the area's zone;
    prices ask for A44 with the zone on both sides. The window is the run
    date's midnight to the next midnight as yyyyMMddHHmm. The access token is
    never part of the plan; the transport adds it when it sends a request.
    """
    first = first or default_run_date()
    last = last or first
    params = F.array(
        *[
            F.struct(
                F.lit(name).alias("dataset"),
                F.lit(doc).alias("document_type"),
                F.lit(proc).cast("string").alias("process_type"),
            )
            for name, doc, proc in DATASET_PARAMETERS
        ]
    )
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    rows = grid_areas.select(
        "country", "bidding_zone", F.explode(days).alias("run_date")
    ).select("*", F.explode(params).alias("p"))
    return rows.select(
        "run_date",
        F.col("p.dataset").alias("dataset"),
        "country",
        F.col("p.document_type").alias("document_type"),
        F.col("p.process_type").alias("process_type"),
        F.col("bidding_zone").alias("in_domain"),
        F.when(F.col("p.dataset") == "prices", F.col("bidding_zone")).alias("out_domain"),
        F.concat(F.date_format("run_date", "yyyyMMdd"), F.lit("0000")).alias("period_start"),
        F.concat(F.date_format(F.date_add("run_date", 1), "yyyyMMdd"), F.lit("0000")).alias("period_end"),
    )


RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

Transport = Callable[[dict], tuple]
#: Responses that a task holds before it hands them on.
RESPONSES_HELD = 16


def fetch_documents(plan: DataFrame, transport: Transport, max_parallel_requests: int = 4) -> DataFrame:
    """Send every planned request through ``transport`` and record what came back.

    ``transport(params) -> (status, body, error)`` performs one request with
    a 30 second timeout; it returns a NULL status on a timeout and must not
    raise. Requests are spread over ``max_parallel_requests`` tasks, which caps
    the request rate on the service. ``params`` holds every column of the plan,
    also those added to :func:`request_plan`. The result should be written once and
    read back, since Spark may run a task again.
    """

    def send(batches):
        parts = (pdf[at : at + RESPONSES_HELD] for pdf in batches for at in range(0, len(pdf), RESPONSES_HELD))
        for part in parts:
            out = []
            for rec in part.to_dict("records"):
                params = dict(rec)
                requested_at = pd.Timestamp.now(tz="UTC")
                try:
                    status, body, error = transport(params)
                except Exception as exc:  # a transport should not raise; record the failure as a row
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                out.append(
                    {
                        "run_date": rec["run_date"],
                        "dataset": rec["dataset"],
                        "country": rec["country"],
                        "requested_at": requested_at,
                        "status": status,
                        "error": error,
                        "body": body if status == 200 else None,
                    }
                )
            yield pd.DataFrame(out, columns=RESPONSE_SCHEMA.fieldNames())

    responses = plan.repartition(max_parallel_requests).mapInPandas(send, RESPONSE_SCHEMA)
    return responses.withColumn("error", redact_token(F.col("error"))).withColumn(
        "path", F.when(_success(), document_path(F.col("dataset"), F.col("run_date"), F.col("country")))
    )


def successful_fetches(responses: DataFrame) -> DataFrame:
    """Responses that count as a successful download, with the body length in characters."""
    return responses.where(_success()).select(
        "response_id", "run_date", "dataset", "country", "path", F.length("body").alias("body_chars")
    )


def fetch_coverage_gate(responses: DataFrame) -> DataFrame:
    """Requested and saved areas per run date and dataset, and whether the run passes.

    A dataset passes when at least one area was saved; the run passes when
    both datasets of the date pass. A dataset without any response fails.
    """
    per_dataset = responses.groupBy("run_date", "dataset").agg(
        F.count_distinct("country").alias("requested"),
        F.count_distinct(F.when(_success(), F.col("country"))).alias("saved"),
    )
    ok = F.col("saved") >= 1
    passing = F.count_if(ok & F.col("dataset").isin(DATASETS)).over(Window.partitionBy("run_date"))
    return per_dataset.select(
        "run_date", "dataset", "requested", "saved", ok.alias("ok"), (passing == len(DATASETS)).alias("run_ok")
    )


def raw_document_store(responses: DataFrame) -> DataFrame:
    """One stored document per path: the latest successful download of it.

    Latest means the largest requested_at, then the largest response_id. A
    failed later attempt never replaces a stored document. Responses are
    shuffled by path once; the work that follows on each document runs on all
    of spark.sql.shuffle.partitions partitions, however few files held them.
    """
    partitions = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = responses.where(_success() & F.col("path").isNotNull()).repartition(partitions, "path")
    latest = F.max_by(
        F.struct("dataset", "run_date", "country", "response_id", "body"), F.struct("requested_at", "response_id")
    )
    return (
        candidates.groupBy("path")
        .agg(latest.alias("d"))
        .select("path", "d.dataset", "d.run_date", "d.country", "d.response_id", "d.body")
    )


def failed_fetch_log(responses: DataFrame) -> DataFrame:
    """Attempts that are not successful downloads, with the access token redacted."""
    return responses.where(~F.coalesce(_success(), F.lit(False))).select(
        "response_id", "run_date", "dataset", "country", "attempt", "status", redact_token(F.col("error")).alias("error_text")
    )


def final_fetch_outcome(responses: DataFrame) -> DataFrame:
    """Per run date, dataset and area: attempts, last status and whether any attempt succeeded."""
    ok = _success()
    return responses.groupBy("run_date", "dataset", "country").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("requested_at", "response_id")).alias("last_status"),
        F.coalesce(F.bool_or(ok), F.lit(False)).alias("succeeded"),
        F.min(F.when(ok, F.col("requested_at"))).alias("first_success_at"),
    )


def document_path_country(documents: DataFrame) -> DataFrame:
    """Area taken from each stored document's file name, against the requested area."""
    derived = country_from_path(F.col("path"))
    return documents.select(
        "path",
        derived.alias("path_country"),
        F.col("country").alias("requested_country"),
        (derived != F.col("country")).alias("mismatch"),
    )


def document_versions(responses: DataFrame) -> DataFrame:
    """Per path: successful downloads, distinct bodies and the one that is kept.

    Bodies are compared by their SHA-256 digest, so only 32 bytes per body
    are shuffled.
    """
    candidates = responses.where(_success() & F.col("path").isNotNull())
    return (
        candidates.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("downloads"),
            F.count_distinct(F.sha2(F.col("body"), 256)).alias("distinct_bodies"),
            F.max_by("response_id", F.struct("requested_at", "response_id")).alias("kept_response_id"),
        )
        .withColumn("changed", F.col("distinct_bodies") > 1)
    )
