"""Named jobs over a data folder.

Each function takes a SparkSession and the folder holding the input tables
(``{data_dir}/{table}.parquet``) and returns a DataFrame. Jobs that write
(loads, stage files, stream sinks) do so under a fresh folder below the
session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattline.operators import documents, enrich, fetch, load, market, quality, refetch, schedule, series, trading, views
from wattline.plans import corrections, daily, later_periods, loading, rebuild, refresh, stages
from wattline.plans.market import write_hourly_market, write_price_sketches
from wattline.plans.warehouse import start_run as warehouse_run
from wattline.session import configure, new_run_dir
from wattline.sources import fact_tables
from wattline.sources.tables import Tables, table_path


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    configure(spark)
    return Tables(spark, data_dir)


# Published views and analytics over the stored fact tables.


def _published(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Publish one view over the stored tables under its name and read it back by that name."""
    t = _tables(spark, data_dir)
    views.publish_view(name, t.energy_generation, t.energy_prices)
    return spark.table(name)


def daily_energy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published daily summary: mean price, inflated solar and total generation, solar share."""
    return _published(spark, data_dir, "daily_energy_summary")


def daily_solar_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published revenue view: mean price, inflated solar total, estimated revenue, share."""
    return _published(spark, data_dir, "view_daily_solar_revenue")


def hourly_solar_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published hourly view: solar per period-start hour at the day's mean price, ranked."""
    return _published(spark, data_dir, "view_hourly_solar_profitability")


def solar_profitability_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second published hourly view; the same rows as the hourly profitability view."""
    return _published(spark, data_dir, "view_solar_profitability_analysis")


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean price per area and UTC day, with the row counts and exact sum behind it."""
    return views.daily_prices(_tables(spark, data_dir).energy_prices)


def hourly_solar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solar generation per area, UTC day and UTC hour of the period start, summed exactly."""
    return views.hourly_solar(_tables(spark, data_dir).energy_generation)


def solar_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank-1 solar hours of each area-day that has prices, with how many hours share rank 1."""
    t = _tables(spark, data_dir)
    return views.solar_peak_hours(t.energy_generation, t.energy_prices)


def daily_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the published daily views pair per area-day, and the factor their totals are inflated by."""
    t = _tables(spark, data_dir)
    return views.daily_join_fanout(t.energy_generation, t.energy_prices)


def generation_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily generation per area and production label with its share of the day, without inflation."""
    return views.generation_mix_daily(_tables(spark, data_dir).energy_generation)


def area_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-days present in either fact table, and whether the daily and hourly views can show them."""
    t = _tables(spark, data_dir)
    return views.area_day_coverage(t.energy_generation, t.energy_prices)


def solar_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which production types the views count as solar (case-insensitive label match)."""
    return views.solar_label_map(_tables(spark, data_dir).production_types)


def generation_point_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time each stored generation point covers, from period start, position and resolution."""
    return views.generation_point_times(_tables(spark, data_dir).energy_generation)


def price_point_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time each stored price covers, from period start, position and resolution."""
    return views.price_point_times(_tables(spark, data_dir).energy_prices)


def solar_capture_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solar revenue per MWh relative to the day's mean price, per area and day."""
    t = _tables(spark, data_dir)
    return views.solar_capture_rate(t.energy_generation, t.energy_prices)


def daily_energy_mwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration-weighted daily energy per area and label, each reading dated by its own time."""
    return views.daily_energy_mwh(_tables(spark, data_dir).energy_generation)


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, area and UTC day: first and last load time and rows loaded more than two days late."""
    t = _tables(spark, data_dir)
    return views.ingest_latency(t.energy_generation, t.energy_prices)


def hourly_market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy, solar energy and mean price per area and UTC hour, stored by day."""
    t = _tables(spark, data_dir)
    return write_hourly_market(spark, t.energy_generation, t.energy_prices, new_run_dir(spark, "hourly-market"))


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's prices on its latest day, as forecast from earlier days and as last known."""
    return market.price_forecast(hourly_market_table(spark, data_dir))


def price_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price reached in each percentage of an area's hours, from stored daily summaries alone."""
    sketches = write_price_sketches(spark, _tables(spark, data_dir).energy_prices, new_run_dir(spark, "price-sketches"))
    return trading.price_duration_curve(sketches)


def area_price_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of all pairs of areas' hourly prices, up to three hours apart."""
    return trading.area_price_links(market.hourly_prices(_tables(spark, data_dir).energy_prices))


def storage_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most profitable hours for a battery in each area to buy and sell, per UTC day."""
    return trading.storage_schedule(market.hourly_prices(_tables(spark, data_dir).energy_prices))


def filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored generation series with gaps of up to two hours interpolated and marked."""
    return series.filled_series(_tables(spark, data_dir).energy_generation)


def price_known_at_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each generation reading with its area's newest price known before the reading was loaded."""
    t = _tables(spark, data_dir)
    return series.price_known_at_load(t.energy_generation, t.energy_prices)


def negative_price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken spells of negative prices per area: length, lowest price and solar energy."""
    t = _tables(spark, data_dir)
    return series.negative_price_spells(t.energy_generation, t.energy_prices)


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored measures far from the median of their series within three hours."""
    t = _tables(spark, data_dir)
    return series.outlier_readings(t.energy_generation, t.energy_prices)


# Enrichment of landed points.


def enrich_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed generation line labelled with area name, lookup zone and production label."""
    t = _tables(spark, data_dir)
    return enrich.enrich_generation(t.parsed_points, t.grid_areas, t.production_types)


def enrich_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed price line labelled with area name and lookup zone."""
    t = _tables(spark, data_dir)
    return enrich.enrich_prices(t.parsed_points, t.grid_areas)


def unknown_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose area or production code has no lookup entry, per code."""
    t = _tables(spark, data_dir)
    return enrich.unknown_codes_report(t.parsed_points, t.grid_areas, t.production_types)


def zone_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones parsed from price documents that differ from the lookup zone enrichment uses instead."""
    t = _tables(spark, data_dir)
    return enrich.zone_mismatches(t.parsed_points, t.grid_areas)


# Validation and first-row-wins over all landed points.


def _winners(t: Tables, labelled: bool = True):
    # Each dataset is filtered from the landed points before its rows are
    # spread and validated, so neither carries the other's rows.
    points = t.parsed_points
    gen = load.first_row_winners(points, t.grid_areas, t.production_types, load.GENERATION, labelled=labelled)
    pri = load.first_row_winners(points, t.grid_areas, t.production_types, load.PRICES, labelled=labelled)
    return gen, pri


def first_row_wins_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed generation row per stored key: the first valid line in file order."""
    return _winners(_tables(spark, data_dir))[0]


def first_row_wins_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed price row per stored key: the first valid line in file order."""
    return _winners(_tables(spark, data_dir))[1]


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that cannot be loaded (bad start, no position, non-finite value), with the reason."""
    return load.load_rejects(_tables(spark, data_dir).parsed_points)


def batch_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys landed more than once among valid lines: copies, distinct values and the winning line."""
    return load.batch_key_conflicts(_tables(spark, data_dir).parsed_points)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-row winners whose key is already stored with a different measure; the stored value stays."""
    t = _tables(spark, data_dir)
    gen, pri = _winners(t, labelled=False)
    return load.ignored_corrections(gen, pri, t.energy_generation, t.energy_prices)


def late_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines arriving more than one day after their period's UTC day, per run date and dataset."""
    return load.late_landed_rows(_tables(spark, data_dir).parsed_points)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date and dataset: landed lines, repeats, rejects, first-row winners and new keys."""
    t = _tables(spark, data_dir)
    return load.stage_row_counts(t.parsed_points, t.energy_generation, t.energy_prices)


# Requests and recorded responses.


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for every run date the recorded responses cover."""
    t = _tables(spark, data_dir)
    first, last = t.fetch_responses.agg(F.min("run_date"), F.max("run_date")).first()
    return fetch.request_plan(t.grid_areas, first, last)


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of the recorded run dates that still have no usable document, with the reason."""
    responses = _tables(spark, data_dir).fetch_responses
    parsed = documents.parse_documents(fetch.raw_document_store(responses))
    return refetch.refetch_plan(request_plan(spark, data_dir), responses, parsed)


def successful_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that count as a successful download, with the body length."""
    return fetch.successful_fetches(_tables(spark, data_dir).fetch_responses)


def fetch_coverage_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested and saved areas per run date and dataset, and whether the run's fetch passes."""
    return fetch.fetch_coverage_gate(_tables(spark, data_dir).fetch_responses)


def raw_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored document per file path: the latest successful download of it."""
    return fetch.raw_document_store(_tables(spark, data_dir).fetch_responses)


def failed_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed download attempts with the access token removed from the error text."""
    return fetch.failed_fetch_log(_tables(spark, data_dir).fetch_responses)


def final_fetch_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date, dataset and area: attempts, last status and whether any attempt succeeded."""
    return fetch.final_fetch_outcome(_tables(spark, data_dir).fetch_responses)


def document_path_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored document's area taken from its file name, against the requested area."""
    return fetch.document_path_country(fetch.raw_document_store(_tables(spark, data_dir).fetch_responses))


def document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored path: successful downloads, distinct bodies and the response that is kept."""
    return fetch.document_versions(_tables(spark, data_dir).fetch_responses)


# Scheduler history.


def outstanding_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outstanding days between the first and last run date the tables know."""
    t = _tables(spark, data_dir)
    first, last = schedule.history_date_range(t.run_history, t.fetch_responses)
    return schedule.outstanding_days(t.run_history, first, last)


def task_attempts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date and task: attempts, final state and duration of the last attempt."""
    return schedule.task_attempts_daily(_tables(spark, data_dir).run_history)


# Stored fact table checks.


def stored_fact_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact table: rows, duplicate keys and ids, NULL measures and default labels."""
    t = _tables(spark, data_dir)
    return quality.stored_fact_checks(t.energy_generation, t.energy_prices)


def series_position_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored generation series with fewer rows than their largest position."""
    return quality.series_position_gaps(_tables(spark, data_dir).energy_generation)


def price_resolution_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored price periods whose rows carry more than one resolution."""
    return quality.price_resolution_mix(_tables(spark, data_dir).energy_prices)


# Stored documents flattened to points.


def _parsed(t: Tables, dataset: str | None = None) -> DataFrame:
    """Parsed stored documents; other datasets' bodies are left out before any are shuffled."""
    responses = t.fetch_responses if dataset is None else t.fetch_responses.where(F.col("dataset") == dataset)
    return documents.parse_documents(fetch.raw_document_store(responses))


def generation_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored generation documents flattened to one row per valued point of each series' first period."""
    return documents.document_points(_parsed(_tables(spark, data_dir), "generation"))


def price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored price documents flattened to one row per valued point of each series' first period."""
    return documents.document_points(_parsed(_tables(spark, data_dir), "prices"))


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents dropped whole because they break a parsing rule."""
    return documents.rejected_documents(_parsed(_tables(spark, data_dir)))


def document_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored document: series, series without period, points, rows given, and rejection."""
    return documents.document_summary(_parsed(_tables(spark, data_dir)))


# Jobs that write: fact tables, loads, stage files, the daily run.


def create_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create both day-partitioned fact tables, starting from the stored rows."""
    t = _tables(spark, data_dir)
    run_dir = new_run_dir(spark, "create-fact-tables")
    return fact_tables.create_fact_tables(
        spark, f"{run_dir}/warehouse", {"energy_generation": t.energy_generation, "energy_prices": t.energy_prices}
    )


def _load(spark: SparkSession, data_dir: str, name: str, datasets) -> dict:
    t = _tables(spark, data_dir)
    run_dir, warehouse = warehouse_run(spark, t, name)
    return loading.load_landed(spark, warehouse, run_dir, t.parsed_points, t.grid_areas, t.production_types, datasets)


def load_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed generation lines' new keys; returns the appended rows."""
    return _load(spark, data_dir, "load-generation", ("generation",))["generation"].appended


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed price lines' new keys; returns the appended rows."""
    return _load(spark, data_dir, "load-prices", ("prices",))["prices"].appended


def load_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every run date of the landed points: lines, rejects, offered and inserted per type."""
    t = _tables(spark, data_dir)
    first, last = stages.landed_range(t.parsed_points)
    batch = stages.in_range(t.parsed_points, first, last)
    run_dir, warehouse = warehouse_run(spark, t, "load-stage")
    outcomes = loading.load_landed(spark, warehouse, run_dir, batch, t.grid_areas, t.production_types)
    return loading.load_stage_report(outcomes)


def parse_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored documents of every recorded run date and write the parsed day files."""
    t = _tables(spark, data_dir)
    docs = fetch.raw_document_store(t.fetch_responses)
    first, last = t.fetch_responses.agg(F.min("run_date"), F.max("run_date")).first()
    return stages.parse_stage(spark, docs, first, last, new_run_dir(spark, "parse-stage"))


def enrich_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the landed points of every run date and write the enriched day files."""
    t = _tables(spark, data_dir)
    first, last = stages.landed_range(t.parsed_points)
    return stages.enrich_stage(
        spark, t.parsed_points, t.grid_areas, t.production_types, first, last, new_run_dir(spark, "enrich-stage")
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job for the earliest recorded run date."""
    t = _tables(spark, data_dir)
    day = t.fetch_responses.agg(F.min("run_date")).first()[0]
    run_dir, warehouse = warehouse_run(spark, t, "daily-run")
    return daily.daily_run(spark, t.fetch_responses, t.grid_areas, t.production_types, day, warehouse, run_dir)


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every recorded run date, skipping days the scheduler marks done."""
    t = _tables(spark, data_dir)
    first, last = t.fetch_responses.agg(F.min("run_date"), F.max("run_date")).first()
    run_dir, warehouse = warehouse_run(spark, t, "backfill")
    return daily.backfill_range(
        spark, t.fetch_responses, t.grid_areas, t.production_types, t.run_history, first, last, warehouse, run_dir
    )


def incremental_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily summary, load all landed points, then rewrite only the touched days."""
    t = _tables(spark, data_dir)
    run_dir, warehouse = warehouse_run(spark, t, "view-refresh")
    tables = fact_tables.fact_tables(spark, warehouse)
    gen, pri = tables["energy_generation"], tables["energy_prices"]
    summary_path = f"{warehouse}/daily_energy_summary"
    refresh.write_summary(views.daily_energy_summary(gen.rows(), pri.rows()), summary_path)
    outcomes = loading.load_landed(spark, warehouse, run_dir, t.parsed_points, t.grid_areas, t.production_types)
    days = sorted(set(loading.touched_days(outcomes["generation"].appended)) | set(loading.touched_days(outcomes["prices"].appended)))
    refresh.refresh_daily_summary(spark, summary_path, gen, pri, days)
    return refresh.read_summary(spark, summary_path)


def negative_prices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative day-ahead prices per area and UTC day: rows, lowest price and share."""
    return views.negative_prices_daily(_tables(spark, data_dir).energy_prices)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write corrected fact tables in which the last landed measure counts; returns the changes."""
    t = _tables(spark, data_dir)
    stored = {name: table_path(data_dir, name) for name in fact_tables.FACT_SCHEMAS}
    warehouse = new_run_dir(spark, "corrections")
    return corrections.apply_corrections(spark, stored, t.parsed_points, t.grid_areas, t.production_types, warehouse)[1]


def rebuild_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both fact tables from the stored documents; differences per type, area and day."""
    t = _tables(spark, data_dir)
    stored = {"energy_generation": t.energy_generation, "energy_prices": t.energy_prices}
    return rebuild.rebuild_fact_tables(
        spark, t.fetch_responses, t.grid_areas, t.production_types, stored, new_run_dir(spark, "rebuild")
    )


def recover_later_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the points of second and later Periods of all stored documents; returns those appended."""
    t = _tables(spark, data_dir)
    run_dir, warehouse = warehouse_run(spark, t, "later-periods")
    stored = fetch.raw_document_store(t.fetch_responses)
    return later_periods.recover_later_periods(spark, stored, t.grid_areas, t.production_types, warehouse, run_dir)
