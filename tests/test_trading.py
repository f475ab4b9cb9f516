"""Duration curves, price links and battery schedules against plain Python and SQL; hand-made prices are made up."""

import datetime as dt
import itertools
import random

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck_rows
from wattline import catalog
from wattline.operators import trading
from wattline.sql import statement

HOURS = "country string, hour_start timestamp, price_eur double"
MIDNIGHT = dt.datetime(2026, 2, 1)


def _hours(spark, prices):
    """Prices by country from midnight on, one an hour; None leaves the hour without a price."""
    rows = [(c, MIDNIGHT + dt.timedelta(hours=k), p) for c, own in prices.items() for k, p in enumerate(own)]
    return spark.createDataFrame(rows, HOURS)


def _check_curve(rows, prices):
    assert [r.percent for r in rows] == list(range(101))
    n = len(prices)
    assert {r.hours for r in rows} == {n}
    assert rows[0].price_eur == max(prices) and rows[100].price_eur == min(prices)
    assert all(a.price_eur >= b.price_eur for a, b in zip(rows, rows[1:]))
    for r in rows:
        assert sum(p > r.price_eur for p in prices) <= (r.percent + 1) / 100 * n
        assert sum(p >= r.price_eur for p in prices) >= (r.percent - 1) / 100 * n


def test_curves_of_any_range_keep_their_error_bound(spark):
    rng = random.Random(4)
    prices = {"A": [rng.gauss(50, 40) for _ in range(24 * 700)], "B": [5.0, None, -3.0], "C": [None]}
    sketches = trading.daily_price_sketches(_hours(spark, prices)).cache()
    for first, last in ((None, None), (3, 3), (10, 400), (650, None)):
        days = [None if d is None else MIDNIGHT.date() + dt.timedelta(days=d) for d in (first, last)]
        found = trading.price_duration_curve(sketches, *days).orderBy("country", "percent").collect()
        inside = prices["A"][24 * (first or 0) : None if last is None else 24 * (last + 1)]
        _check_curve([r for r in found if r.country == "A"], inside)
        assert {r.country for r in found} == ({"A", "B"} if first is None else {"A"})
        if first is None:
            _check_curve([r for r in found if r.country == "B"], [5.0, -3.0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_links_match_their_statement(spark, folder):
    found = catalog.area_price_links(spark, sf_dir(folder))
    rows = found.collect()
    assert rows
    assert_same_rows(found.columns, rows, *duck_rows(sf_dir(folder), statement("area_price_links")), rel=1e-6)


def test_links_follow_the_lag(spark):
    wave = [3.0, 9.0, 1.0, 7.0, 7.5, 2.0, 8.0, 4.0]
    prices = {"A": wave, "B": [None, None, *[2 * p + 10 for p in wave]], "C": [6.0] * 8, "D": [None] * 7 + [1.0]}
    links = {(r.country, r.other_country, r.lag_hours): (r.hours, r.correlation) for r in trading.area_price_links(_hours(spark, prices)).collect()}
    assert links["A", "B", 2] == (8, pytest.approx(1))
    assert links["A", "B", 0] == links["B", "A", 0] and links["A", "B", 0][0] == 6
    assert links["A", "C", 0] == (8, None) and links["A", "D", 3] == (1, None)
    assert ("D", "A", 1) not in links and ("D", "B", 1) in links


def _best_profit(prices):
    """The largest profit of all allowed schedules, each tried."""
    best = 0.0
    for moves in itertools.product((-1, 0, 1), repeat=len(prices)):
        if all(0 <= content <= 2 for content in itertools.accumulate(moves)):
            best = max(best, sum({1: -p, 0: 0.0, -1: 0.85 * p}[m] for m, p in zip(moves, prices)))
    return best


def test_schedules_earn_as_much_as_the_best_of_all(spark):
    rng = random.Random(6)
    prices = {f"{k:02}": [rng.choice([None, *(rng.uniform(-60, 120) for _ in range(5))]) for _ in range(rng.randint(1, 8))] for k in range(40)}
    prices |= {"falling": [9.0, 8.0, 7.0], "negative": [-5.0, -5.0, -5.0, -5.0, -5.0], "none": [None]}
    found = {}
    for r in trading.storage_schedule(_hours(spark, prices)).orderBy("country", "hour_start").collect():
        found.setdefault(r.country, []).append(r)
    for country, own in prices.items():
        own = [p for p in own if p is not None]
        rows = found.get(country, [])
        assert [r.price_eur for r in rows] == own
        content = 0
        for r in rows:
            content += {"buy": 1, "sell": -1, "idle": 0}[r.action]
            assert r.stored_mwh == content and 0 <= content <= 2
            assert r.cash_eur == {"buy": -r.price_eur, "sell": 0.85 * r.price_eur, "idle": 0}[r.action]
            assert r.day_profit_eur == pytest.approx(_best_profit(own)) == pytest.approx(sum(x.cash_eur for x in rows))


def test_batteries_start_each_day_empty(spark):
    rows = trading.storage_schedule(_hours(spark, {"A": [50.0] * 23 + [1.0, 90.0]})).orderBy("hour_start").collect()
    assert {r.day_profit_eur for r in rows} == {0.0} and rows[-1].stored_mwh == 0
