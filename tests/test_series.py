"""Series operators against their statements and hand-worked rows, all made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck_rows
from wattline import catalog
from wattline.operators import series
from wattline.schemas import ENERGY_GENERATION, ENERGY_PRICES
from wattline.sql import statement

NOON = dt.datetime(2026, 2, 1, 12)
LATE = dt.datetime(2026, 2, 1, 23)


def _generation(number, start, position, mw, resolution="PT60M", label="Solar", loaded=NOON):
    return (number, "A", "x", "generation", None, "G", label, start, resolution, position, None if mw is None else Decimal(mw), loaded)


def _price(number, start, position, eur, resolution="PT60M", loaded=NOON):
    return (number, "A", "x", "prices", None, start, resolution, position, None if eur is None else Decimal(eur), loaded)


def _tables(spark, generation=(), prices=()):
    return spark.createDataFrame(list(generation), ENERGY_GENERATION), spark.createDataFrame(list(prices), ENERGY_PRICES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["filled_series", "price_known_at_load", "negative_price_spells", "outlier_readings"])
def test_series_match_their_statements(spark, name, folder):
    found = getattr(catalog, name)(spark, sf_dir(folder))
    rows = found.collect()
    assert rows
    assert_same_rows(found.columns, rows, *duck_rows(sf_dir(folder), statement(name)))


def test_short_gaps_are_filled_across_midnight_and_long_ones_stay_open(spark):
    quarter = [_generation(1, NOON, 1, 10, "PT15M"), _generation(2, NOON, 4, 40, "PT15M"), _generation(3, NOON, 2, None, "PT15M"), _generation(4, NOON, 13, 0, "PT15M"), _generation(5, NOON, 23, 0, "PT15M")]
    hours = [_generation(6, LATE, 1, 3), _generation(7, LATE, 4, 6), _generation(9, LATE, 1, 99), _generation(8, LATE, 8, 1), _generation(10, LATE, 2, 5, "P1D")]
    found = series.filled_series(_tables(spark, quarter + hours)[0]).orderBy("resolution", "point_start").collect()
    eight = [40 - 40 * k / 9 for k in range(1, 9)]
    assert [r.quantity_mw for r in found] == pytest.approx([10, 20, 30, 40, *eight, 0, 0, 3, 4, 5, 6, 1])
    assert [r.filled for r in found] == [False, True, True, False] + [True] * 8 + [False, False, False, True, True, False, False]


def test_only_prices_loaded_before_a_reading_are_known(spark):
    day = dt.timedelta(days=1)
    prices = [_price(1, NOON, 1, 5, loaded=NOON), _price(3, NOON, 2, 7, loaded=NOON), _price(4, NOON, 3, None, loaded=NOON + day), _price(5, LATE, 4, 9, loaded=NOON + 3 * day)]
    times = {1: NOON - day, 2: NOON, 3: NOON + dt.timedelta(seconds=1), 4: NOON + 2 * day, 5: NOON + 3 * day, 6: NOON + 4 * day}
    readings = [_generation(k, NOON, k, 1, loaded=at) for k, at in times.items()]
    found = series.price_known_at_load(*_tables(spark, readings, prices)).collect()
    assert {r.id: (r.price_id, r.price_eur) for r in found} == {1: (None, None), 2: (None, None), 3: (3, 7), 4: (3, 7), 5: (3, 7), 6: (5, 9)}


def test_spells_cross_midnight_and_take_touching_resolutions(spark):
    prices = [_price(1, LATE, 1, -1), _price(2, LATE, 5, -9, "PT15M"), _price(3, LATE, 1, 4), _price(4, LATE, 3, -2), _price(5, LATE, 6, 0), _price(6, LATE, 6, -8, "P1D")]
    energy = [_generation(1, LATE, 1, 60), _generation(2, LATE, 2, 40), _generation(3, LATE, 2, 500, label="Wind"), _generation(4, LATE, 3, None)]
    found = series.negative_price_spells(*_tables(spark, energy, prices)).orderBy("spell_start").collect()
    hour = dt.timedelta(hours=1)
    assert [tuple(r)[1:] for r in found] == [
        (LATE, LATE + 1.25 * hour, 75, Decimal(-9), pytest.approx(70)),
        (LATE + 2 * hour, LATE + 3 * hour, 60, Decimal(-2), None),
    ]


def test_outliers_are_judged_by_their_neighbours(spark):
    flat = [_generation(k, LATE, k, 5 if k != 4 else 6) for k in range(1, 9)]
    few = [_price(k, NOON, k, 10**k) for k in range(1, 5)]
    found = series.outlier_readings(*_tables(spark, flat, few)).collect()
    assert [tuple(r) for r in found] == [("generation", 4, "A", LATE + dt.timedelta(hours=3), Decimal(6), 5.0, 0.0)]


def test_outliers_among_thousands_of_readings_of_one_time(spark):
    # Each reading has 3,000 neighbours, which must not be gone through again for every one of them.
    readings = [_generation(k, NOON, 1, 5 if k % 2 else 6) for k in range(1, 3000)] + [_generation(3000, NOON, 3, "9.5")]
    found = series.outlier_readings(*_tables(spark, readings)).collect()
    assert [tuple(r) for r in found] == [("generation", 3000, "A", NOON + dt.timedelta(hours=2), Decimal("9.5"), 5.5, 0.5)]


def test_empty_tables_give_no_rows(spark):
    tables = _tables(spark)
    assert series.filled_series(tables[0]).count() == 0
    for operator in (series.price_known_at_load, series.negative_price_spells, series.outlier_readings):
        assert operator(*tables).count() == 0
