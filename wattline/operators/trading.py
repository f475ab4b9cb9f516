"""What hourly prices mean for trading: duration curves, links between areas, battery schedules.

`hours` holds country, hour_start and price_eur, one row per country and priced clock hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from wattline.functions.time import MICROS_PER_HOUR, utc_day

#: Size of the price sketches. Ranks read from one of this size are off by about 0.2 % of the
#: prices, however many were merged, well within the percentage point that the curve promises.
SKETCH_SIZE = 2000
#: Hours by which one area's prices may follow another's.
LAGS = (0, 1, 2, 3)
#: A battery's content in MWh, and the share of sold energy that is paid for.
CAPACITY_MWH = 2
SOLD_SHARE = 0.85


def daily_price_sketches(hours: DataFrame) -> DataFrame:
    """Per country and UTC day, the number of priced hours and a mergeable quantile sketch of their prices."""
    return (
        hours.where("price_eur is not null")
        .groupBy("country", utc_day(F.col("hour_start")).alias("day"))
        .agg(F.count("*").alias("hours"), F.kll_sketch_agg_double("price_eur", SKETCH_SIZE).alias("sketch"))
    )


def price_duration_curve(sketches: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The price reached or exceeded in 0, 1, ... 100 % of each country's hours from day `first` to `last`.

    Reads the daily sketches only. `hours` is exact, as are the highest price
    (0 %) and the lowest (100 %); the others may stand for a share up to one
    percentage point away. Without days, the whole table counts; countries
    without a price in the range are left out.
    """
    chosen = sketches
    if first is not None:
        chosen = chosen.where(F.col("day") >= F.lit(first))
    if last is not None:
        chosen = chosen.where(F.col("day") <= F.lit(last))
    merged = chosen.groupBy("country").agg(F.sum("hours").alias("hours"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    ranks = F.array(*[F.lit((100 - percent) / 100) for percent in range(101)])
    return merged.select("country", "hours", F.posexplode(F.kll_sketch_get_quantile_double("sketch", ranks)).alias("percent", "price_eur")).select(
        "country", "percent", "hours", "price_eur"
    )


def area_price_links(hours: DataFrame) -> DataFrame:
    """Correlation of each area's prices with every other area's 0 to 3 hours later.

    One row per ordered pair of countries and lag with an hour at which both
    have a price. The correlation is NULL for a single hour and where one side's
    prices are all equal. Each price is sent to the hours it is compared in; there
    the areas meet, one price each, and pairs are summed up before they are shuffled.
    """
    priced = hours.where("price_eur is not null").select(
        "country", "price_eur", F.floor(F.unix_micros("hour_start") / MICROS_PER_HOUR).alias("hour")
    )
    sent = priced.select("country", "price_eur", "hour", F.explode(F.array(*map(F.lit, LAGS))).alias("lag_hours"))
    price = F.struct("lag_hours", "country", "price_eur")
    met = sent.groupBy((F.col("hour") - F.col("lag_hours")).alias("hour")).agg(F.collect_list(price).alias("later"))
    firsts = met.select("later", F.explode(F.filter("later", lambda p: p["lag_hours"] == 0)).alias("own"))
    # Without a lag both orders of a pair are the same, so one is worked out and turned round.
    pairs = firsts.select("own", F.explode("later").alias("other")).where(
        "own.country < other.country or (own.country > other.country and other.lag_hours > 0)"
    )
    own, other = F.col("own.price_eur"), F.col("other.price_eur")
    varied = (F.min(own) < F.max(own)) & (F.min(other) < F.max(other))
    # Spark's own corr fails where all values are equal.
    correlation = F.try_divide(F.covar_pop(own, other), F.stddev_pop(own) * F.stddev_pop(other))
    links = pairs.groupBy(
        F.col("own.country").alias("country"), F.col("other.country").alias("other_country"), F.col("other.lag_hours").alias("lag_hours")
    ).agg(F.count("*").alias("hours"), F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))
    ordered = F.array(F.struct("country", "other_country"), F.struct(F.col("other_country").alias("country"), F.col("country").alias("other_country")))
    return links.select(
        F.explode(F.when(F.col("lag_hours") == 0, ordered).otherwise(F.slice(ordered, 1, 1))).alias("pair"), "lag_hours", "hours", "correlation"
    ).select("pair.*", "lag_hours", "hours", "correlation")


def _best_contents(prices: Column) -> Column:
    """The most profitable content of a battery after each hour, with the profit made, by dynamic programming.

    For every possible content, the best way to reach it is carried from hour to hour.
    """

    def plan(profit: Column, contents: Column) -> Column:
        return F.struct(profit.alias("profit"), contents.alias("contents"))

    def next_hour(plans: Column, price: Column) -> Column:
        reached = []
        for content in range(CAPACITY_MWH + 1):
            ways = [plans[content]]
            if content > 0:
                ways.append(plan(plans[content - 1]["profit"] - price, plans[content - 1]["contents"]))
            if content < CAPACITY_MWH:
                ways.append(plan(plans[content + 1]["profit"] + SOLD_SHARE * price, plans[content + 1]["contents"]))
            best = F.greatest(*ways)
            reached.append(plan(best["profit"], F.concat(best["contents"], F.array(F.lit(content)))))
        return F.array(*reached)

    nothing = F.array().cast("array<int>")
    start = [plan(F.lit(0.0 if content == 0 else float("-inf")), nothing) for content in range(CAPACITY_MWH + 1)]
    return F.aggregate(prices, F.array(*start), next_hour, F.array_max)


def storage_schedule(hours: DataFrame) -> DataFrame:
    """When a battery of 2 MWh should have bought and sold 1 MWh each UTC day to earn the most.

    It starts each day empty, is paid for 85 % of what it sells, and what is left
    at the day's end is worth nothing. Hours without a price are left out and
    leave the content as it is. day_profit_eur is the day's sum of cash_eur.
    """
    days = (
        hours.where("price_eur is not null")
        .groupBy("country", utc_day(F.col("hour_start")).alias("day"))
        # At most 24 hours.
        .agg(F.array_sort(F.collect_list(F.struct("hour_start", "price_eur"))).alias("hours"))
    )
    planned = days.select("country", "hours", _best_contents(F.col("hours.price_eur")).alias("best"))
    before = F.concat(F.array(F.lit(0)), F.col("best.contents"))
    rows = planned.select(
        "country", F.col("best.profit").alias("day_profit_eur"),
        F.explode(F.arrays_zip("hours", F.col("best.contents").alias("stored_mwh"), F.slice(before, 1, F.size("hours")).alias("before"))).alias("hour"),
    ).select("country", "hour.hours.*", "hour.stored_mwh", (F.col("hour.stored_mwh") - F.col("hour.before")).alias("change"), "day_profit_eur")
    bought, sold = F.col("change") > 0, F.col("change") < 0
    return rows.select(
        "country", "hour_start", "price_eur",
        F.when(bought, "buy").when(sold, "sell").otherwise("idle").alias("action"),
        "stored_mwh",
        F.when(bought, -F.col("price_eur")).when(sold, SOLD_SHARE * F.col("price_eur")).otherwise(0.0).alias("cash_eur"),
        "day_profit_eur",
    )
