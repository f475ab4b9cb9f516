"""Points of second and later Periods; documents are made up for the tests, or read by a plain parser."""

import datetime as dt
from decimal import Decimal

import pytest

from tests import plain_xml
from tests.conftest import sf_dir
from wattline import catalog
from wattline.plans.later_periods import recover_later_periods
from wattline.sources.tables import Tables

DAY = dt.date(2026, 2, 1)


def _period(start, *points, resolution="<resolution>PT60M</resolution>"):
    start = f"<timeInterval><start>{start}</start></timeInterval>" if start else ""
    rows = "".join(f"<Point>{'' if p is None else f'<position>{p}</position>'}{'' if v is None else f'<price.amount>{v}</price.amount>'}</Point>" for p, v in points)
    return f"<Period>{start}{resolution}{rows}</Period>"


def _document(spark, path, *series):
    body = "<Doc>" + "".join(f"<TimeSeries>{''.join(periods)}</TimeSeries>" for periods in series) + "</Doc>"
    return spark.createDataFrame([(path, "prices", DAY, "A", 1, body)], "path string, dataset string, run_date date, country string, response_id long, body string")


def _plain_points(body, dataset):
    """Every well-formed valued Point of later Periods: series, period, point, start, resolution, position and value."""
    value_tag = "quantity" if dataset == "generation" else "price.amount"
    found = []
    for series_idx, series in enumerate(plain_xml._findall(plain_xml.ET.fromstring(body), "TimeSeries"), 1):
        for period_idx, period in enumerate(plain_xml._findall(series, "Period"), 1):
            start, resolution = plain_xml._find(period, "start"), plain_xml._find(period, "resolution")
            if period_idx == 1 or start is None or resolution is None:
                continue
            for point_idx, point in enumerate(plain_xml._findall(period, "Point"), 1):
                position, value = plain_xml._child(point, "position"), plain_xml._child(point, value_tag)
                if position is None or value is None or not plain_xml.INT_TEXT.match(position.text or ""):
                    continue
                try:
                    found.append((series_idx, period_idx, point_idx, start.text, resolution.text, int(position.text), float(value.text or "")))
                except ValueError:
                    pass
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recovered_keys_are_new_and_stored(spark, folder):
    found = catalog.recover_later_periods(spark, sf_dir(folder))
    t = Tables(spark, sf_dir(folder))
    for name, key in (("generation", ["country", "psr_type", "start_time", "position"]), ("prices", ["country", "start_time", "position"])):
        new = found.where(f"type = '{name}'").select(key)
        assert new.count() == new.distinct().count()
        assert new.join(getattr(t, f"energy_{name}").select(key), key).isEmpty()
