"""Daily and hourly analytics over the two fact tables.

The published daily views pair every generation row with every price row of
the same area and UTC day and aggregate the pairs. Their totals are therefore
multiplied by the number of price rows of that day; the mean price and the
solar share are not. Instead of materialising the pairs, each table is first
reduced to one row per area-day and the closed forms are applied:

    avg_price_eur               = P / m
    total_solar_mw              = S * n
    total_gen_mw                = T * n
    estimated_solar_revenue_eur = S * n * P / m
    solar_percentage            = 100 * S / T

with S and T the solar and total generation sums, n the price rows, m the
non-null prices and P their sum. Both inputs are aggregated map-side before the
shuffle, and the join is one-to-one on (country, day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from wattline.functions.labels import SOLAR_PATTERN, is_solar
from wattline.functions.numeric import round_decimal, round_ratio, unscaled
from wattline.functions.time import MICROS_PER_HOUR, clock_hours, day_start_micros, resolution_minutes, shift_minutes, utc_day, utc_hour

DAY_KEY = ["country", "day"]


def _start_day(facts: DataFrame) -> Column:
    """UTC day of start_time: the stored ``day`` where a table is partitioned by it, so that queries for a day read that day only."""
    return (F.col("day") if "day" in facts.columns else utc_day(F.col("start_time"))).alias("day")


def daily_generation_totals(generation: DataFrame, solar_pattern: str = SOLAR_PATTERN) -> DataFrame:
    """Per area and UTC day: solar sum, total sum and row counts of generation."""
    solar = is_solar(F.col("generation_type"), solar_pattern)
    return (
        generation.select("country", _start_day(generation), "quantity_mw", solar.alias("solar"))
        .groupBy(*DAY_KEY)
        .agg(
            F.sum(F.when(F.col("solar"), F.col("quantity_mw"))).alias("solar_sum"),
            F.sum("quantity_mw").alias("total_sum"),
            F.count(F.lit(1)).alias("generation_rows"),
            F.count_if(F.col("solar")).alias("solar_rows"),
        )
    )


def daily_price_totals(prices: DataFrame) -> DataFrame:
    """Per area and UTC day: price rows n, non-null prices m and their sum P."""
    return (
        prices.select("country", _start_day(prices), "price_eur")
        .groupBy(*DAY_KEY)
        .agg(
            F.count(F.lit(1)).alias("price_rows"),
            F.count("price_eur").alias("priced_rows"),
            F.sum("price_eur").alias("price_sum"),
        )
    )


def _mean_price(scale_digits: int = 2):
    return round_ratio(unscaled(F.col("price_sum")), F.col("priced_rows") * F.lit(10**6), scale_digits)


def _solar_share():
    return F.when(
        F.col("total_sum") != 0,
        round_ratio(unscaled(F.col("solar_sum")) * F.lit(100), unscaled(F.col("total_sum")), 3),
    )


def _inflated(col: str):
    return round_decimal(F.col(col) * F.col("price_rows").cast("decimal(20,0)"), 2)


def daily_energy_summary(generation: DataFrame, prices: DataFrame, solar_pattern: str = SOLAR_PATTERN) -> DataFrame:
    """Published daily summary: mean price, solar and total generation, solar share.

    Only area-days present in both tables appear. The generation totals carry
    the price-row factor of the published view (see the module docstring).
    Values are rounded once, half away from zero: the share to 3 places and
    the rest to 2, delivered as double.
    """
    joined = daily_generation_totals(generation, solar_pattern).join(daily_price_totals(prices), DAY_KEY, "inner")
    return joined.select(
        "country",
        "day",
        _mean_price().cast("double").alias("avg_price_eur"),
        _inflated("solar_sum").cast("double").alias("total_solar_mw"),
        _inflated("total_sum").cast("double").alias("total_gen_mw"),
        _solar_share().cast("double").alias("solar_percentage"),
    )


def daily_solar_revenue(generation: DataFrame, prices: DataFrame, solar_pattern: str = SOLAR_PATTERN) -> DataFrame:
    """Published revenue view: mean price, solar total, estimated revenue and share.

    Revenue is S * n * P / m, i.e. the inflated solar total valued at the
    unrounded mean price, rounded once to 2 places.
    """
    joined = daily_generation_totals(generation, solar_pattern).join(daily_price_totals(prices), DAY_KEY, "inner")
    revenue = round_ratio(
        unscaled(F.col("solar_sum")) * F.col("price_rows").cast("decimal(20,0)") * unscaled(F.col("price_sum")),
        F.col("priced_rows") * F.lit(10**12),
        2,
    )
    return joined.select(
        "country",
        "day",
        _mean_price().cast("double").alias("avg_price_eur"),
        _inflated("solar_sum").cast("double").alias("total_solar_mw"),
        revenue.cast("double").alias("estimated_solar_revenue_eur"),
        _solar_share().cast("double").alias("solar_percentage"),
    )


def hourly_solar(generation: DataFrame, solar_pattern: str = SOLAR_PATTERN) -> DataFrame:
    """Solar generation per area, UTC day and UTC hour of the period start.

    Readings are summed without weighting by their duration; every point of a
    period counts in the hour its period starts.
    """
    return (
        generation.where(is_solar(F.col("generation_type"), solar_pattern))
        .select(
            "country",
            _start_day(generation),
            utc_hour(F.col("start_time")).alias("hour_of_day"),
            "quantity_mw",
        )
        .groupBy("country", "day", "hour_of_day")
        .agg(F.sum("quantity_mw").cast("decimal(38,6)").alias("solar_mw"), F.count(F.lit(1)).alias("rows"))
    )


def daily_prices(prices: DataFrame) -> DataFrame:
    """Unweighted mean price per area and UTC day, with the counts behind it."""
    mean = F.col("price_sum").cast("decimal(28,6)") / F.col("priced_rows").cast("decimal(10,0)")
    return daily_price_totals(prices).select(
        "country",
        "day",
        "price_rows",
        "priced_rows",
        F.col("price_sum").cast("decimal(38,6)").alias("price_sum"),
        F.when(F.col("priced_rows") > 0, mean).cast("double").alias("day_avg_price"),
    )


def _ranked_hours(generation: DataFrame, prices: DataFrame, solar_pattern: str) -> DataFrame:
    hours = hourly_solar(generation, solar_pattern)
    rank_window = Window.partitionBy(*DAY_KEY).orderBy(F.col("solar_mw").desc_nulls_first())
    return hours.join(daily_price_totals(prices), DAY_KEY, "inner").withColumn(
        "solar_peak_rank", F.rank().over(rank_window).cast("long")
    )


def hourly_solar_profitability(generation: DataFrame, prices: DataFrame, solar_pattern: str = SOLAR_PATTERN) -> DataFrame:
    """Solar per area and period-start hour, valued at the day's mean price, with its rank.

    Hours are ranked within their area-day by unrounded solar sum, NULL first
    and then descending; ties share a rank and leave a gap.
    """
    revenue = round_ratio(
        unscaled(F.col("solar_mw")) * unscaled(F.col("price_sum")), F.col("priced_rows") * F.lit(10**12), 2
    )
    return _ranked_hours(generation, prices, solar_pattern).select(
        "country",
        "day",
        "hour_of_day",
        _mean_price().cast("double").alias("ref_price_eur"),
        round_decimal(F.col("solar_mw"), 2).cast("double").alias("solar_mw"),
        revenue.cast("double").alias("estimated_revenue_eur"),
        "solar_peak_rank",
    )


def solar_profitability_analysis(generation: DataFrame, prices: DataFrame, solar_pattern: str = SOLAR_PATTERN) -> DataFrame:
    """The second published hourly view; the same rows as :func:`hourly_solar_profitability`."""
    return hourly_solar_profitability(generation, prices, solar_pattern)


def solar_peak_hours(generation: DataFrame, prices: DataFrame, solar_pattern: str = SOLAR_PATTERN) -> DataFrame:
    """The rank-1 hours of each area-day with prices, with how many hours share rank 1."""
    peaks = _ranked_hours(generation, prices, solar_pattern).where(F.col("solar_peak_rank") == 1)
    return peaks.select(
        "country",
        "day",
        "hour_of_day",
        "solar_mw",
        F.count(F.lit(1)).over(Window.partitionBy(*DAY_KEY)).alias("peak_hours"),
    )


def daily_join_fanout(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """How many rows the published daily views pair per area-day, and the inflation factor."""
    gen = generation.select("country", _start_day(generation)).groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("generation_rows")
    )
    pri = prices.select("country", _start_day(prices)).groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("price_rows")
    )
    return gen.join(pri, DAY_KEY, "inner").select(
        "country",
        "day",
        "generation_rows",
        "price_rows",
        (F.col("generation_rows") * F.col("price_rows")).alias("paired_rows"),
        F.col("price_rows").alias("inflation"),
    )


def generation_mix_daily(generation: DataFrame) -> DataFrame:
    """Daily generation per area and production label, with its share of the day total.

    No price join, so nothing is inflated. The share is rounded once to 3 places.
    """
    per_label = (
        generation.select("country", _start_day(generation), "generation_type", "quantity_mw")
        .groupBy("country", "day", "generation_type")
        .agg(F.sum("quantity_mw").cast("decimal(38,6)").alias("mw_sum"))
    )
    total = F.sum("mw_sum").over(Window.partitionBy(*DAY_KEY))
    share = F.when(
        F.col("day_total") != 0, round_ratio(unscaled(F.col("mw_sum")) * F.lit(100), unscaled(F.col("day_total")), 3)
    )
    return per_label.withColumn("day_total", total).select(
        "country", "day", "generation_type", "mw_sum", share.cast("double").alias("share_pct")
    )


def area_day_coverage(generation: DataFrame, prices: DataFrame, solar_pattern: str = SOLAR_PATTERN) -> DataFrame:
    """Which area-days have generation, prices or both, and so which views show them."""
    gen = daily_generation_totals(generation, solar_pattern).select(*DAY_KEY, "generation_rows", "solar_rows")
    pri = prices.select("country", _start_day(prices)).groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("price_rows")
    )
    both = gen.join(pri, DAY_KEY, "full_outer")
    g = F.coalesce(F.col("generation_rows"), F.lit(0))
    p = F.coalesce(F.col("price_rows"), F.lit(0))
    s = F.coalesce(F.col("solar_rows"), F.lit(0))
    return both.select(
        "country",
        "day",
        g.alias("generation_rows"),
        p.alias("price_rows"),
        s.alias("solar_rows"),
        ((g > 0) & (p > 0)).alias("in_daily_views"),
        ((p > 0) & (s > 0)).alias("in_hourly_views"),
    )


def solar_label_map(production_types: DataFrame, solar_pattern: str = SOLAR_PATTERN) -> DataFrame:
    """Which production types the views count as solar (label match, code ignored)."""
    return production_types.select(
        "psr_type", "generation_type", F.coalesce(is_solar(F.col("generation_type"), solar_pattern), F.lit(False)).alias("is_solar")
    )


def covered_time() -> list[Column]:
    """The time a stored row covers: start + (position - 1) * resolution, for one resolution."""
    minutes = resolution_minutes(F.col("resolution"))
    point_start = shift_minutes(F.col("start_time"), (F.col("position") - 1) * minutes)
    return [point_start.alias("point_start"), shift_minutes(point_start, minutes).alias("point_end"), minutes.alias("minutes")]


def generation_point_times(generation: DataFrame) -> DataFrame:
    """The time each stored generation point covers."""
    return generation.select("id", "country", "psr_type", *covered_time())


def price_point_times(prices: DataFrame) -> DataFrame:
    """The time each stored price covers, which equals that of generation points of the same interval."""
    return prices.select("id", "country", *covered_time(), "price_eur")


def solar_capture_rate(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """How much a MWh of solar earns compared with the day's mean price, per area and UTC day.

    Each solar reading is valued at the mean of its area's prices, weighted by
    the time their intervals share with its own. Readings without an
    overlapping price, rows of unknown resolution and NULL measures are left
    out. capture_rate is NULL when solar output or the mean price is 0.
    """
    solar = generation.where(is_solar(F.col("generation_type")) & F.col("quantity_mw").isNotNull())
    readings = solar.select("id", "country", "quantity_mw", *covered_time()).where("minutes is not null")
    priced = price_point_times(prices).where("minutes is not null and price_eur is not null")

    def by_hour(rows: DataFrame, *columns: str) -> DataFrame:
        """One row per clock hour that the interval touches; intervals last an hour at most."""
        first, last = F.unix_micros("point_start"), F.unix_micros("point_end")
        return rows.select("country", first.alias("first"), last.alias("last"), *columns, F.explode(clock_hours(first, last)).alias("hour"))

    left = by_hour(readings, "id", "point_start", "minutes", "quantity_mw").alias("r")
    right = by_hour(priced, "price_eur").alias("p")
    begin = F.greatest("r.first", "p.first")
    shared = (F.least("r.last", "p.last") - begin).cast("double")
    valued = (
        left.join(right, ["country", "hour"])
        # A pair can meet in two hours; it counts in that in which the overlap begins.
        .where((shared > 0) & (F.floor(begin / MICROS_PER_HOUR) == F.col("hour")))
        .groupBy("country", "id", "point_start", "r.minutes", "quantity_mw")
        .agg((F.sum(F.col("price_eur").cast("double") * shared) / F.sum(shared)).alias("price"))
    )
    energy = F.col("quantity_mw").cast("double") * F.col("minutes") / 60
    daily = valued.groupBy("country", utc_day(F.col("point_start")).alias("day")).agg(
        F.sum(energy).alias("solar_mwh"), F.sum(energy * F.col("price")).alias("solar_revenue_eur")
    )
    means = priced.groupBy("country", utc_day(F.col("point_start")).alias("day")).agg(
        (F.sum(F.col("price_eur").cast("double") * F.col("minutes")) / F.sum("minutes")).alias("mean_price_eur")
    )
    rate = F.try_divide(F.try_divide("solar_revenue_eur", "solar_mwh"), F.col("mean_price_eur"))
    return daily.join(means, ["country", "day"], "left").select("*", rate.alias("capture_rate"))


def daily_energy_mwh(generation: DataFrame) -> DataFrame:
    """Corrected daily energy per area and label: each reading weighted by its duration.

    Each row is dated by its own point time. The sum of quantity * minutes is
    exact; the division by 60 and the rounding to 6 places happen once.
    """
    minutes = resolution_minutes(F.col("resolution"))
    point_start = shift_minutes(F.col("start_time"), (F.col("position") - 1) * minutes)
    rows = generation.select(
        "country",
        utc_day(point_start).alias("day"),
        "generation_type",
        (F.col("quantity_mw") * minutes.cast("decimal(2,0)")).alias("mw_minutes"),
    ).where(F.col("mw_minutes").isNotNull())
    sums = rows.groupBy("country", "day", "generation_type").agg(
        F.sum("mw_minutes").alias("mw_minutes"), F.count(F.lit(1)).alias("readings")
    )
    energy = round_ratio(unscaled(F.col("mw_minutes")), F.lit(60 * 10**6), 6)
    return sums.select("country", "day", "generation_type", energy.cast("decimal(38,6)").alias("energy_mwh"), "readings")


def ingest_latency(generation: DataFrame, prices: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per table, area and UTC day: first and last load time and rows loaded late.

    A row is late when it was loaded after 00:00 UTC of day + ``late_after_days``.
    """

    def one(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("table_name"), "country", utc_day(F.col("start_time")).alias("day"), "ingested_at"
        )

    rows = one(generation, "energy_generation").unionByName(one(prices, "energy_prices"))
    late = F.unix_micros(F.col("ingested_at")) > day_start_micros(F.col("day"), late_after_days)
    return rows.groupBy("table_name", "country", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count_if(late).alias("late_rows"),
    )


def negative_prices_daily(prices: DataFrame) -> DataFrame:
    """Negative day-ahead prices per area and UTC day.

    price_rows counts rows, negative_rows those with a price below zero,
    min_price_eur is the lowest price, and negative_share_pct the negative
    rows as a percentage of priced rows, rounded once to 3 places (NULL when
    the day has no price).
    """
    per_day = (
        prices.select("country", _start_day(prices), "price_eur")
        .groupBy(*DAY_KEY)
        .agg(
            F.count(F.lit(1)).alias("price_rows"),
            F.count("price_eur").alias("priced_rows"),
            F.count_if(F.col("price_eur") < 0).alias("negative_rows"),
            F.min("price_eur").alias("min_price_eur"),
        )
    )
    share = round_ratio(F.col("negative_rows") * F.lit(100), F.col("priced_rows"), 3)
    return per_day.select(
        "country", "day", "price_rows", "negative_rows", "min_price_eur", share.cast("double").alias("negative_share_pct")
    )


# Names under which the published views are registered for SQL clients.
PUBLISHED_VIEWS = {
    "daily_energy_summary": daily_energy_summary,
    "view_daily_solar_revenue": daily_solar_revenue,
    "view_hourly_solar_profitability": hourly_solar_profitability,
    "view_solar_profitability_analysis": solar_profitability_analysis,
}


def publish_view(name: str, generation: DataFrame, prices: DataFrame, global_views: bool = False) -> DataFrame:
    """Register one published view under ``name``, replacing an earlier definition."""
    df = PUBLISHED_VIEWS[name](generation, prices)
    if global_views:
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createOrReplaceTempView(name)
    return df


def publish_views(generation: DataFrame, prices: DataFrame, global_views: bool = False) -> list[str]:
    """Register the four published views, replacing any earlier definition.

    The views stay lazy: each query against them plans from the current fact
    tables. Over tables with their ``day`` partition column, a query for some
    days reads those partitions only. With ``global_views`` they are visible to every session of the
    application under ``global_temp``.
    """
    for name in PUBLISHED_VIEWS:
        publish_view(name, generation, prices, global_views)
    return list(PUBLISHED_VIEWS)
