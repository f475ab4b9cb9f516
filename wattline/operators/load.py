"""Validation, first-row-wins reduction and new-key selection for the fact loads.

A landed line is loadable when its period start parses as an instant, it has
a position and its measure is finite and below 10^12, as the fact tables hold it. Among loadable lines with equal keys the
first in file order (run date, then path, then line number) wins, whatever its
value or resolution. A winner whose key is already stored is dropped: the
first write wins and stored rows never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from wattline.functions.labels import psr_type_or_missing
from wattline.functions.numeric import fits_measure, is_finite, to_measure
from wattline.functions.time import parse_instant, utc_day
from wattline.operators import enrich
from wattline.schemas import GENERATION_KEY, PRICE_KEY

# Order of landed lines: run, file, line. Rows parsed straight from documents
# are ordered by run, document path, series and point instead.
FILE_ORDER = ["run_date", "path", "line_no"]
DOCUMENT_ORDER = ["run_date", "path", "series_idx", "point_idx"]

REASON_BAD_START = "bad_start_time"
REASON_NULL_POSITION = "null_position"
REASON_NON_FINITE = "non_finite_value"
REASON_OUT_OF_RANGE = "value_out_of_range"


class Dataset:
    """What differs between the generation and the price load."""

    def __init__(self, name, measure, key, labels):
        self.name = name
        self.measure = measure
        self.key = key
        self.labels = labels

    def winner_columns(self, order=FILE_ORDER):
        """Columns of a first-row-wins row, in order."""
        return self.key + self.labels + ["resolution", self.measure, *order]


GENERATION = Dataset(
    "generation", "quantity_mw", GENERATION_KEY, ["country_name", "bidding_zone", "generation_type"]
)
PRICES = Dataset("prices", "price_eur", PRICE_KEY, ["country_name", "bidding_zone"])
DATASETS = {"generation": GENERATION, "prices": PRICES}


def rejection_reason(start_time, position, value):
    """The first reason a landed line cannot be loaded, or NULL when it can."""
    return (
        F.when(parse_instant(start_time).isNull(), F.lit(REASON_BAD_START))
        .when(position.isNull(), F.lit(REASON_NULL_POSITION))
        .when(~is_finite(value), F.lit(REASON_NON_FINITE))
        .when(~fits_measure(value), F.lit(REASON_OUT_OF_RANGE))
    )


def load_rejects(points: DataFrame) -> DataFrame:
    """Landed lines that cannot be loaded, one row per (path, line_no), with the reason."""
    return rejects_of(checked_lines(points))


def checked_lines(points: DataFrame) -> DataFrame:
    """Landed lines with the reason they cannot be loaded and start_time as an instant.

    Parsing happens once here; rows of this frame can be reduced, counted and
    quarantined without parsing their text again.
    """
    reason = rejection_reason(F.col("start_time"), F.col("position"), F.col("value"))
    return points.withColumns({"reason": reason, "start_time": parse_instant(F.col("start_time"))})


def rejects_of(checked: DataFrame) -> DataFrame:
    """The quarantine rows of checked lines: one per invalid (path, line_no)."""
    return (
        checked.where(F.col("reason").isNotNull())
        .select("path", "line_no", "run_date", "type", "country", "reason")
        .dropDuplicates(["path", "line_no"])
    )


def line_counts(points: DataFrame) -> DataFrame:
    """The number of distinct landed lines (path, line_no) of each type.

    The lines of a file are marked as bits, 64 to a number, so that a task
    sends one row for 64 lines.
    """
    # Lines without a number count as one.
    bit = F.coalesce(F.expr("shiftleft(1L, pmod(line_no, 64))"), F.lit(1).cast("long"))
    return (
        points.groupBy("type", "path", F.shiftright("line_no", 6).alias("block"))
        .agg(F.bit_or(bit).alias("seen"))
        .groupBy("type")
        .agg(F.sum(F.bit_count("seen")).alias("count"))
    )


def valid_rows(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Loadable rows with start_time as an instant and the measure as decimal(18,6).

    ``start_time`` may be text (parsed here) or an instant already parsed by
    :func:`checked_lines`.
    """
    return _loadable(rows, dataset).withColumn(dataset.measure, to_measure(F.col(dataset.measure)))


def _loadable(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Loadable rows with start_time as an instant and the measure as it landed."""
    if isinstance(rows.schema["start_time"].dataType, T.TimestampType):
        start = F.col("start_time")
    else:
        start = parse_instant(F.col("start_time"))
    ok = start.isNotNull() & F.col("position").isNotNull() & fits_measure(F.col(dataset.measure))
    return rows.where(ok).withColumn("start_time", start)


def first_row_wins(rows: DataFrame, dataset: Dataset, order=FILE_ORDER, pick=F.min) -> DataFrame:
    """One row per key among loadable rows: the first in ``order`` (run_date, path, line_no).

    With ``pick=F.max`` the last row wins instead.

    Every column of ``rows`` outside the key is carried from the winning row.
    The minimum is aggregated map-side before the shuffle, so a key repeated
    many times (or a hot area) costs one row per task, not one per copy. The
    order's columns lead the compared row, so each is sent only once. Only the
    winners' measures are turned into decimals.
    """
    payload = [c for c in rows.columns if c not in dataset.key]
    winner = pick(F.struct(*order, *[c for c in payload if c not in order])).alias("w")
    return (
        _loadable(rows, dataset)
        .groupBy(*dataset.key)
        .agg(winner)
        .select(*dataset.key, *[F.col(f"w.{c}").alias(c) for c in payload])
        .withColumn(dataset.measure, to_measure(F.col(dataset.measure)))
    )


def first_row_winners(
    points: DataFrame,
    grid_areas: DataFrame,
    production_types: DataFrame,
    dataset: Dataset,
    order=FILE_ORDER,
    labelled: bool = True,
    pick=F.min,
) -> DataFrame:
    """First-row-wins rows of one dataset of landed points, labelled as enrichment does.

    Labels depend only on the key (area and production code), so rows are
    reduced first and only the winners are joined with the lookups; the sort
    behind the reduction carries no label text.
    """
    within_file = [c for c in order if c not in ("run_date", "path")]
    if dataset.name == "generation":
        rows = enrich.generation_rows(points, within_file)
    else:
        rows = enrich.price_rows(points, within_file)
    winners = first_row_wins(rows.drop("type"), dataset, order, pick)
    if not labelled:
        return winners
    if dataset.name == "generation":
        winners = enrich.label_generation(winners, grid_areas, production_types)
    else:
        winners = enrich.label_prices(winners, grid_areas)
    return winners.select(*dataset.winner_columns(order))


def stored_keys(stored: DataFrame, dataset: Dataset) -> DataFrame:
    """The key columns of a stored fact table."""
    return stored.select(*dataset.key)


def new_rows(winners: DataFrame, stored: DataFrame, dataset: Dataset) -> DataFrame:
    """Winners whose key is not stored yet (an anti-join on the key)."""
    return winners.join(stored_keys(stored, dataset), dataset.key, "left_anti")


def batch_key_conflicts(points: DataFrame) -> DataFrame:
    """Keys seen more than once among loadable rows: copies, distinct values and the winner."""

    def one(enriched: DataFrame, dataset: Dataset) -> DataFrame:
        rows = valid_rows(enriched, dataset)
        psr = F.col("psr_type") if "psr_type" in dataset.key else F.lit(None).cast("string")
        return rows.select(
            F.lit(dataset.name).alias("type"),
            "country",
            psr.alias("psr_type"),
            "start_time",
            "position",
            F.col(dataset.measure).alias("measure"),
            *FILE_ORDER,
        )

    rows = one(enrich.generation_rows(points), GENERATION).unionByName(one(enrich.price_rows(points), PRICES))
    key = ["type", "country", "psr_type", "start_time", "position"]
    # The smallest row in file order; a separate sort key would send every path twice.
    winner = F.min(F.struct(*FILE_ORDER, "measure"))
    return (
        rows.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("measure").alias("distinct_values"),
            winner.alias("w"),
        )
        .where(F.col("copies") >= 2)
        .select(
            *key,
            "copies",
            "distinct_values",
            F.col("w.measure").alias("kept_value"),
            F.col("w.path").alias("kept_path"),
            F.col("w.line_no").alias("kept_line_no"),
        )
    )


def ignored_corrections(
    gen_winners: DataFrame, price_winners: DataFrame, stored_gen: DataFrame, stored_prices: DataFrame
) -> DataFrame:
    """Winners whose key is stored with a different measure; the stored value stays."""

    def one(winners, stored, dataset: Dataset):
        s = stored.select(*dataset.key, F.col(dataset.measure).alias("stored_value"))
        j = winners.join(s, dataset.key, "inner").where(~F.col(dataset.measure).eqNullSafe(F.col("stored_value")))
        psr = F.col("psr_type") if "psr_type" in dataset.key else F.lit(None).cast("string")
        return j.select(
            F.lit(dataset.name).alias("type"),
            "country",
            psr.alias("psr_type"),
            "start_time",
            "position",
            "stored_value",
            F.col(dataset.measure).alias("offered_value"),
            "path",
            "line_no",
        )

    return one(gen_winners, stored_gen, GENERATION).unionByName(one(price_winners, stored_prices, PRICES))


def corrections(last_rows: DataFrame, stored: DataFrame, dataset: Dataset) -> DataFrame:
    """Last-row winners that change the stored table: new keys, and those stored with another measure or resolution.

    Adds stored_id, old_value and old_resolution, which are NULL for new keys.
    """
    before = stored.select(
        *dataset.key, F.col("id").alias("stored_id"), F.col(dataset.measure).alias("old_value"), F.col("resolution").alias("old_resolution")
    )
    same = F.col(dataset.measure).eqNullSafe(F.col("old_value")) & F.col("resolution").eqNullSafe(F.col("old_resolution"))
    return last_rows.join(before, dataset.key, "left").where(F.col("stored_id").isNull() | ~same)


def late_landed_rows(points: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Lines landed more than ``max_lag_days`` after the UTC day of their period start."""
    start = parse_instant(F.col("start_time"))
    lines = points.select(
        "path",
        "line_no",
        "run_date",
        "type",
        "country",
        F.when(F.col("type") == "generation", psr_type_or_missing(F.col("psr_type"))).alias("psr_type"),
        start.alias("start"),
        "position",
    )
    lagged = lines.where(F.col("start").isNotNull()).withColumn(
        "lag_days", F.datediff(F.col("run_date"), utc_day(F.col("start")))
    )
    # Few lines are late, so repeats are removed among those only.
    late = lagged.where(F.col("lag_days") > max_lag_days).dropDuplicates(["path", "line_no"])
    return late.groupBy("run_date", "type").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.count_distinct(F.struct("country", "psr_type", "start", "position")).alias("late_keys"),
    )


def stage_row_counts(points: DataFrame, stored_gen: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Per run date and dataset: lines, repeats, rejects, first-row winners and new keys."""
    checked = checked_lines(points)
    rejected = F.col("reason").isNotNull()
    per_line = checked.groupBy("run_date", "type", "path", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.bool_or(rejected).alias("rejected")
    )
    lines = per_line.groupBy("run_date", "type").agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if("rejected").alias("rejected"),
    )
    # Prices have no production code; an empty one stands in, so that both datasets share a key.
    code = F.when(F.col("type") == GENERATION.name, psr_type_or_missing(F.col("psr_type"))).otherwise("")
    key = ["type", "country", "psr_type", "start_time", "position"]
    landed = checked.where(~rejected & F.col("type").isin(list(DATASETS))).withColumn("psr_type", code).select(*key, "run_date")
    stored = stored_gen.select(F.lit(GENERATION.name).alias("type"), *GENERATION.key).unionByName(
        stored_prices.select(F.lit(PRICES.name).alias("type"), F.lit("").alias("psr_type"), *PRICES.key)
    )
    # The first row wins, so a key's winner is of its smallest run date.
    winners = (
        landed.unionByName(stored.dropna().select(*key, F.lit(None).cast("date").alias("run_date")))
        .groupBy(*key)
        .agg(F.min("run_date").alias("run_date"), F.bool_and(F.col("run_date").isNotNull()).alias("new"))
        .where(F.col("run_date").isNotNull())
        .groupBy("run_date", "type")
        .agg(F.count(F.lit(1)).alias("winners"), F.count_if("new").alias("new_keys"))
    )
    zero = F.lit(0).cast("long")
    return lines.join(winners, ["run_date", "type"], "left").select(
        "run_date",
        "type",
        "rows",
        "repeated_rows",
        "rejected",
        F.coalesce("winners", zero).alias("winners"),
        F.coalesce("new_keys", zero).alias("new_keys"),
    )
