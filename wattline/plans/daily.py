"""The daily job and backfills over recorded responses.

A day runs fetch (store documents, check the coverage gate), parse, enrich
and load. A backfill stores, parses and enriches its days together, then loads
them one after another in date order, so the earliest day wins every key
conflict and a stopped backfill resumes at the first day not recorded as
loaded. Days whose gate fails are stored but not loaded, and a backfill loads
nothing from the first failing day on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattline.operators import documents, enrich, fetch, load, schedule
from wattline.plans.loading import TABLE_OF, append_new_keys, loadable_days
from wattline.plans.stages import POINT_ORDER
from wattline.schemas import DOCUMENT_POINTS
from wattline.sources import files, raw_store, stage_files
from wattline.sources.fact_tables import FactTable

STATUS_DONE = "done"
STATUS_LOADED = "loaded"
STATUS_GATE_FAILED = "gate_failed"
STATUS_HELD_BACK = "held_back"

BACKFILL_RUNS = "run_date date, status string, generation_inserted long, prices_inserted long"


class GateFailed(RuntimeError):
    """The fetch of a run date did not pass its coverage gate."""


@dataclass
class DayPlan:
    """Which days of a run are stored, which are loaded, and the status of each."""

    stored: list[dt.date]  # days whose documents are fetched and stored
    loaded: list[dt.date]  # days that pass the gate and are parsed, enriched, loaded
    status: dict[dt.date, str]


def gate_by_day(responses: DataFrame, days: list[dt.date]) -> dict[dt.date, bool]:
    """run_ok per day; a day without responses does not pass. One row per day is collected."""
    gate = fetch.fetch_coverage_gate(responses.where(F.col("run_date").isin(days)))
    ok = {r["run_date"]: r["run_ok"] for r in gate.select("run_date", "run_ok").distinct().collect()}
    return {d: bool(ok.get(d, False)) for d in days}


def plan_days(days: list[dt.date], done: set[dt.date], gate_ok: dict[dt.date, bool]) -> DayPlan:
    """Status of each day: done days are skipped, the rest run in order until a gate fails."""
    status, stored, loaded = {}, [], []
    blocked = False
    for d in sorted(days):
        if d in done:
            status[d] = STATUS_DONE
        elif blocked:
            status[d] = STATUS_HELD_BACK
        elif gate_ok.get(d, False):
            status[d] = STATUS_LOADED
            stored.append(d)
            loaded.append(d)
        else:
            status[d] = STATUS_GATE_FAILED
            stored.append(d)
            blocked = True
    return DayPlan(stored, loaded, status)


def run_days(
    spark: SparkSession,
    responses: DataFrame,
    grid_areas: DataFrame,
    production_types: DataFrame,
    plan: DayPlan,
    warehouse: str,
    run_dir: str,
    on_loaded: Callable[[dt.date, dict[str, int]], None] = lambda day, inserted: None,
) -> tuple[DataFrame, dict[dt.date, dict[str, int]]]:
    """Store, parse and enrich the days of ``plan``, then load them in date order.

    Returns per-document statistics of the stored days and the rows inserted
    per loaded day and dataset. ``on_loaded`` is called after each day's load.
    """
    store = f"{warehouse}/raw_documents"
    stage_root = f"{warehouse}/stages"
    inserted: dict[dt.date, dict[str, int]] = {}
    if plan.stored:
        day_responses = responses.where(F.col("run_date").isin(plan.stored))
        raw_store.write_documents(fetch.raw_document_store(day_responses), store)
        # Parse once; the parsed documents are a written table that both the
        # statistics and the load read.
        documents.parse_documents(raw_store.read_documents(spark, store, run_dates=plan.stored)).write.mode(
            "errorifexists"
        ).parquet(f"{run_dir}/parsed_documents")
        parsed_all = spark.read.parquet(f"{run_dir}/parsed_documents")
        doc_stats = documents.document_summary(parsed_all).select("dataset", "run_date", "rejected", "rows")
    else:
        doc_stats = spark.createDataFrame([], "dataset string, run_date date, rejected boolean, rows long")
    if plan.loaded:
        parsed = parsed_all.where(F.col("run_date").isin(plan.loaded))
        documents.rejected_documents(parsed).write.mode("append").parquet(f"{stage_root}/rejected_documents")
        stage_files.write_day_files(documents.document_points(parsed), stage_root, "parsed", POINT_ORDER)
        points = stage_files.read_day_files(spark, stage_root, "parsed", DOCUMENT_POINTS).where(
            F.col("run_date").isin(plan.loaded)
        )
        order = ("series_idx", "point_idx")
        enriched = {
            "generation": enrich.enrich_generation(points, grid_areas, production_types, order),
            "prices": enrich.enrich_prices(points, grid_areas, order),
        }
        for name in ("generation", "prices"):
            stage_files.write_day_files(enriched[name], stage_root, f"enriched_{name}", POINT_ORDER, "gzip")
        for day in plan.loaded:
            rows = points.where(F.col("run_date") == F.lit(day))
            inserted[day] = {}
            for name, dataset in load.DATASETS.items():
                winners = load.first_row_winners(rows, grid_areas, production_types, dataset, load.DOCUMENT_ORDER)
                table = FactTable(spark, warehouse, TABLE_OF[name])
                days = loadable_days(rows.where(F.col("type") == name))
                outcome = append_new_keys(spark, table, winners, dataset, days, f"{run_dir}/staged-{name}/{day}")
                inserted[day][name] = outcome.inserted
            on_loaded(day, inserted[day])
    return doc_stats, inserted


def daily_report(spark: SparkSession, doc_stats: DataFrame, inserted_rows: dict[str, int]) -> DataFrame:
    """One row per dataset: documents stored, documents rejected, points parsed, rows inserted."""
    datasets = spark.createDataFrame([(d,) for d in fetch.DATASETS], "dataset string")
    stats = doc_stats.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("rejected")).alias("rejected_documents"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("points"),
    )
    inserted = spark.createDataFrame(list(inserted_rows.items()), "dataset string, inserted long")
    zero = F.lit(0).cast("long")
    return (
        datasets.join(stats, "dataset", "left")
        .join(inserted, "dataset", "left")
        .select(
            "dataset",
            F.coalesce("documents", zero).alias("documents"),
            F.coalesce("rejected_documents", zero).alias("rejected_documents"),
            F.coalesce("points", zero).alias("points"),
            F.coalesce("inserted", zero).alias("inserted"),
        )
    )


def daily_run(
    spark: SparkSession,
    responses: DataFrame,
    grid_areas: DataFrame,
    production_types: DataFrame,
    run_date: dt.date,
    warehouse: str,
    run_dir: str,
    fail_on_gate: bool = False,
) -> DataFrame:
    """Run the daily job for ``run_date``; report documents, rejects, points and inserts per dataset.

    When the gate fails the documents stay stored and nothing is loaded; with
    ``fail_on_gate`` the run then raises :class:`GateFailed` after storing them.
    """
    ok = gate_by_day(responses, [run_date])
    plan = plan_days([run_date], set(), ok)
    with files.exclusive_writer(spark, warehouse):
        doc_stats, inserted = run_days(spark, responses, grid_areas, production_types, plan, warehouse, run_dir)
    if fail_on_gate and not ok[run_date]:
        raise GateFailed(f"fetch coverage gate failed for {run_date}")
    return daily_report(spark, doc_stats, inserted.get(run_date, {}))


def backfill_range(
    spark: SparkSession,
    responses: DataFrame,
    grid_areas: DataFrame,
    production_types: DataFrame,
    run_history: DataFrame,
    first: dt.date,
    last: dt.date,
    warehouse: str,
    run_dir: str,
) -> DataFrame:
    """Run every outstanding day of [first, last] in date order, stopping at the first failing gate.

    Days with a successful load in the scheduler record are 'done', and so are
    those that ``{warehouse}/backfill_runs`` records as loaded. Each day's
    outcome is added there, that of a loaded day as soon as it is loaded.
    """
    runs = f"{warehouse}/backfill_runs"

    def record(rows: list[tuple]) -> None:
        spark.createDataFrame(rows, BACKFILL_RUNS).coalesce(1).write.mode("append").parquet(runs)

    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    with files.exclusive_writer(spark, warehouse):
        finished = schedule.done_days(run_history)
        if files.exists(spark, runs):
            earlier = spark.read.schema(BACKFILL_RUNS).parquet(runs)
            finished = finished.unionByName(earlier.where(F.col("status") == STATUS_LOADED).select("run_date"))
        done = {r[0] for r in finished.where(F.col("run_date").between(first, last)).distinct().collect()}
        todo = [d for d in days if d not in done]
        plan = plan_days(days, done, gate_by_day(responses, todo) if todo else {})

        def outcome(day: dt.date, inserted: dict[str, int]) -> tuple:
            return day, plan.status[day], inserted.get("generation", 0), inserted.get("prices", 0)

        _, inserted = run_days(
            spark, responses, grid_areas, production_types, plan, warehouse, run_dir, lambda *loaded: record([outcome(*loaded)])
        )
        others = [outcome(day, {}) for day in days if day not in inserted]
        if others:
            record(others)
    return spark.createDataFrame([outcome(day, inserted.get(day, {})) for day in days], BACKFILL_RUNS)
