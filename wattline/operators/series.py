"""Series of stored readings and prices in time: gaps, what was known when, spells and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from wattline.functions.labels import is_solar
from wattline.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, clock_hours, utc_day
from wattline.operators.views import covered_time

#: Gaps of up to this many minutes are filled.
LONGEST_GAP_MINUTES = 120
#: Hours before and after a reading in which its neighbours lie.
NEIGHBOUR_HOURS = 3
#: Fewest neighbours, itself included, by which a reading is judged.
FEWEST_NEIGHBOURS = 5
#: An outlier lies further from the median than this many median distances.
OUTLIER_DISTANCES = 6
MILLION = 1_000_000
#: Holds multiples of measures in millionths.
WHOLE = "decimal(20,0)"


def filled_series(generation: DataFrame) -> DataFrame:
    """Stored generation series with their short gaps filled in a straight line.

    A series is one area, production code and resolution. Rows of unknown
    resolution and NULL measures count as missing; of several readings of one
    time the one with the smallest id counts. Missing times between two
    readings are filled if they last two hours at most, also across midnight.
    """
    key = ["country", "psr_type", "resolution", "point_start"]
    readings = (
        generation.select("id", *key[:3], "quantity_mw", *covered_time())
        .where("minutes is not null and quantity_mw is not null")
        .groupBy(*key, "minutes")
        .agg(F.min_by("quantity_mw", "id").cast("double").alias("quantity_mw"))
    )
    # A series has one reading for each time, so its length is bounded by the calendar.
    following = Window.partitionBy(*key[:3]).orderBy("point_start")
    pairs = readings.select(
        "*",
        F.unix_micros("point_start").alias("at"),
        (F.col("minutes").cast("long") * MICROS_PER_MINUTE).alias("step"),
        F.unix_micros(F.lead("point_start").over(following)).alias("next_at"),
        F.lead("quantity_mw").over(following).alias("next_mw"),
    )
    missing = F.floor((F.col("next_at") - F.col("at") - 1) / F.col("step"))
    short = F.coalesce(missing * F.col("minutes") <= LONGEST_GAP_MINUTES, F.lit(False))
    steps = F.explode(F.sequence(F.lit(0).cast("long"), F.when(short, missing).otherwise(0)))
    rows = pairs.select("*", steps.alias("steps"))
    share = F.col("steps") * F.col("step") / (F.col("next_at") - F.col("at"))
    return rows.select(
        *key[:3],
        F.timestamp_micros(F.col("at") + F.col("steps") * F.col("step")).alias("point_start"),
        F.when(F.col("steps") > 0, F.col("quantity_mw") + (F.col("next_mw") - F.col("quantity_mw")) * share).otherwise(F.col("quantity_mw")).alias("quantity_mw"),
        (F.col("steps") > 0).alias("filled"),
    )


def price_known_at_load(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """Each generation reading with its area's newest price known before the reading was loaded.

    Only load times decide. Readings and prices are first reduced to their
    different load times, which are matched day by day, so an area with many
    rows doesn't end up in one task; readings then look theirs up.
    """
    price = F.struct("ingested_at", "id", "start_time", "price_eur")
    loaded = prices.where("price_eur is not null").groupBy("country", "ingested_at").agg(F.max_by(price, "id").alias("price"))
    asked = generation.select("country", "ingested_at").distinct()
    times = asked.select("country", "ingested_at", F.lit(0).alias("is_price"), F.lit(None).cast(loaded.schema["price"].dataType).alias("price")).unionByName(
        loaded.select("country", "ingested_at", F.lit(1).alias("is_price"), "price")
    )
    times = times.withColumn("day", utc_day(F.col("ingested_at")))
    # A reading comes before prices of the same time, which aren't earlier.
    within = Window.partitionBy("country", "day").orderBy("ingested_at", "is_price").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("country").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy("country", "day").agg(F.max("price").alias("last")).select("country", "day", F.last("last", ignorenulls=True).over(before).alias("carried"))
    known = (
        times.select("*", F.last("price", ignorenulls=True).over(within).alias("today"))
        .where("is_price = 0")
        .join(days, ["country", "day"])
        .select("country", "ingested_at", F.coalesce("today", "carried").alias("known"))
    )
    return generation.select("id", "country", "ingested_at").join(known, ["country", "ingested_at"], "left").select(
        "id",
        "country",
        "ingested_at",
        F.col("known.id").alias("price_id"),
        F.col("known.start_time").alias("price_start_time"),
        F.col("known.price_eur").alias("price_eur"),
        F.col("known.ingested_at").alias("price_ingested_at"),
    )


def negative_price_spells(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """Unbroken stretches of negative prices per area, with their lowest price and the solar energy made in them.

    A moment counts if any price row that covers it is negative. Stretches that
    touch are one, whatever periods or resolutions they come from. solar_mwh is
    NULL when no solar reading shares time with the spell.
    """
    negative = (
        prices.select("country", "price_eur", *covered_time())
        .where("price_eur < 0 and minutes is not null")
        .groupBy("country", F.unix_micros("point_start").alias("first"), F.unix_micros("point_end").alias("last"))
        .agg(F.min("price_eur").alias("price_eur"))
    )
    # One row per negative interval of an area, so the calendar bounds them.
    in_time = Window.partitionBy("country").orderBy("first", "last")
    breaks = F.coalesce(F.col("first") > F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    spells = (
        negative.select("*", breaks.cast("int").alias("breaks"))
        .select("*", F.sum("breaks").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("spell"))
        .groupBy("country", "spell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("price_eur").alias("lowest_price_eur"))
    )

    def by_hour(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select("country", *columns, "first", "last", F.explode(clock_hours(F.col("first"), F.col("last"))).alias("hour"))

    solar = (
        generation.where(is_solar(F.col("generation_type")) & F.col("quantity_mw").isNotNull())
        .select("country", F.col("quantity_mw").cast("double").alias("mw"), *covered_time())
        .where("minutes is not null")
        .select("country", "mw", F.unix_micros("point_start").alias("first"), F.unix_micros("point_end").alias("last"))
    )
    hour = F.col("hour") * MICROS_PER_HOUR
    shared = F.least("s.last", "r.last", hour + MICROS_PER_HOUR) - F.greatest("s.first", "r.first", hour)
    energy = (
        by_hour(solar, "mw").alias("r")
        .join(by_hour(spells, "spell").alias("s"), ["country", "hour"])
        .select("country", "spell", "mw", shared.alias("shared"))
        .where("shared > 0")
        .groupBy("country", "spell")
        .agg(F.sum(F.col("mw") * F.col("shared") / MICROS_PER_HOUR).alias("solar_mwh"))
    )
    return spells.join(energy, ["country", "spell"], "left").select(
        "country",
        F.timestamp_micros("first").alias("spell_start"),
        F.timestamp_micros("last").alias("spell_end"),
        ((F.col("last") - F.col("first")) / MICROS_PER_MINUTE).cast("long").alias("minutes"),
        "lowest_price_eur",
        "solar_mwh",
    )


def _millionths(measure: str) -> Column:
    """A stored measure as a whole number of millionths; they have six decimals and stay below 10^12."""
    return (F.col(measure) * MILLION).cast("long")


def _measure(millionths: str) -> Column:
    return (F.col(millionths).cast(WHOLE) / MILLION).cast("double")


def _once(value: Column) -> Column:
    """A column that is worked out once a row; others are again wherever they are used, even for each element of an array."""
    return F.explode(F.array(value))


def _middle(values: Column) -> Column:
    """Twice the median of a sorted array, exactly."""
    size = F.size(values)
    return F.get(values, F.floor((size - 1) / 2).cast("int")) + F.get(values, F.floor(size / 2).cast("int"))


def outlier_readings(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """Stored measures that stand far out from those of the same series within three hours.

    A reading is returned if it has at least five neighbours, itself included,
    and lies more than six median distances from their median. Measures are
    compared exactly, as whole millionths. Readings of one time have the same
    neighbours, so medians are taken once for each time of a series and the work
    grows with the readings, however many share a time. Each series is judged
    day by day; times near midnight also serve as neighbours on the other day.
    """

    def measures(rows: DataFrame, name: str, measure: str, psr_type: Column) -> DataFrame:
        timed = rows.select(F.lit(name).alias("type"), "id", "country", psr_type.alias("psr_type"), F.col(measure).alias("value"), *covered_time())
        return timed.where("minutes is not null and value is not null").drop("minutes", "point_end")

    rows = measures(generation, "generation", "quantity_mw", F.col("psr_type")).unionByName(measures(prices, "prices", "price_eur", F.lit("")))
    series = ["type", "country", "psr_type"]
    times = rows.groupBy(*series, "point_start").agg(F.collect_list(F.struct("id", "value", _millionths("value").alias("amount"))).alias("readings"))
    at, reach = F.unix_micros("point_start"), NEIGHBOUR_HOURS * MICROS_PER_HOUR
    own, days = F.floor(at / MICROS_PER_DAY), F.sequence(F.floor((at - reach) / MICROS_PER_DAY), F.floor((at + reach) / MICROS_PER_DAY))
    placed = times.select("*", at.alias("at"), own.alias("own_day"), F.explode(days).alias("day"))
    # The other day needs a time's amounts alone.
    placed = placed.select(
        *series, "point_start", "at", "day", F.when(F.col("day") == F.col("own_day"), F.col("readings")).alias("readings"), F.col("readings.amount").alias("amounts")
    )
    near = Window.partitionBy(*series, "day").orderBy("at").rangeBetween(-reach, reach)
    judged = (
        placed.withColumn("amounts", F.collect_list("amounts").over(near))
        .where("readings is not null")
        .select("type", "country", "point_start", "readings", _once(F.sort_array(F.flatten("amounts"))).alias("near"))
        .where(F.size("near") >= FEWEST_NEIGHBOURS)
        .select("*", _once(_middle(F.col("near"))).alias("median2"))
        .select("*", _once(F.sort_array(F.transform("near", lambda v: F.abs(v * 2 - F.col("median2"))))).alias("distances"))
        .select("type", "country", "point_start", "median2", _middle(F.col("distances")).alias("median4"), F.explode("readings").alias("reading"))
    )
    # Distances are doubled and their median is doubled again, so that halves stay exact.
    far = F.abs(F.col("reading.amount") * 2 - F.col("median2")).cast(WHOLE) * 2 > F.col("median4").cast(WHOLE) * OUTLIER_DISTANCES
    return judged.where(far).select(
        "type",
        "reading.id",
        "country",
        "point_start",
        "reading.value",
        (_measure("median2") / 2).alias("median_value"),
        (_measure("median4") / 4).alias("median_distance"),
    )
