"""The published daily views equal pairing every generation row with every price row of its area and day.

The pairs are formed one by one in plain Python over a small made-up table.
"""

import datetime as dt
import random
from decimal import Decimal
from statistics import fmean

import pytest

from wattline.operators import views
from wattline.schemas import ENERGY_GENERATION, ENERGY_PRICES

LABELS = ["Solar", "rooftop SOLAR ", "Wind", "Nuclear"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)

    def start():
        return dt.datetime(2026, 3, rng.randint(1, 3), rng.choice([0, 9, 12, 23]))

    generation = [
        (k, rng.choice("AB"), "x", "generation", None, "G", rng.choice(LABELS), start(), "PT60M", k, Decimal(rng.randint(1, 900)), start())
        for k in range(60)
    ]
    prices = [(k, rng.choice("AB"), "x", "prices", None, start(), "PT60M", k, Decimal(rng.randint(-40, 90)), start()) for k in range(30)]
    return generation, prices


def test_daily_views_equal_the_pairs(spark, rows):
    generation, prices = rows
    pairs = {}
    for g in generation:
        for p in prices:
            if (g[1], g[7].date()) == (p[1], p[5].date()):
                pairs.setdefault((g[1], g[7].date()), []).append((g[6], float(g[10]), float(p[8])))
    frames = spark.createDataFrame(generation, ENERGY_GENERATION), spark.createDataFrame(prices, ENERGY_PRICES)
    summary = {(r.country, r.day): r for r in views.daily_energy_summary(*frames).collect()}
    revenue = {(r.country, r.day): r for r in views.daily_solar_revenue(*frames).collect()}
    assert set(pairs) == set(summary) == set(revenue)
    for key, met in pairs.items():
        total, mean = sum(mw for _, mw, _ in met), fmean(price for _, _, price in met)
        solar = [mw for label, mw, _ in met if "solar" in label.lower()]
        assert float(summary[key].avg_price_eur) == pytest.approx(mean, abs=0.0051)
        assert float(summary[key].total_gen_mw) == pytest.approx(total, abs=0.0051)
        if solar:
            assert float(summary[key].total_solar_mw) == pytest.approx(sum(solar), abs=0.0051)
            assert float(summary[key].solar_percentage) == pytest.approx(100 * sum(solar) / total, abs=0.0051)
            assert float(revenue[key].estimated_solar_revenue_eur) == pytest.approx(sum(solar) * mean, abs=0.0051)
        else:
            assert summary[key].total_solar_mw is None
