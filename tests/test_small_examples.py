"""Hand-worked examples; every row, value and document is made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from wattline.operators import load, views
from wattline.plans import stages
from wattline.schemas import ENERGY_GENERATION, ENERGY_PRICES, GRID_AREAS, PRODUCTION_TYPES
from wattline.session import new_run_dir
from wattline.sources import stage_files

DAY = dt.date(2026, 2, 1)
LINES = "run_date date, path string, line_no int, country string, bidding_zone string, type string, psr_type string, start_time string, resolution string, position int, value double"


def _line(number, value, position=1, start="2026-02-01T00:00Z", run=DAY, kind="prices"):
    return (run, "a.csv", number, "A", "Z", kind, "N/A", start, "PT60M", position, value)


def _document(body):
    return ("raw/prices/2026/02/01/prices_A.xml", "prices", DAY, "A", 1, body)


def _body(position="1", value="5", extra=""):
    return (
        f"<Doc>{extra}<TimeSeries><Period><start>2026-02-01T00:00Z</start><resolution>PT60M</resolution>"
        f"<Point><position>{position}</position><price.amount>{value}</price.amount></Point></Period></TimeSeries></Doc>"
    )


def test_a_measure_too_large_to_store_is_rejected_and_does_not_win(spark):
    points = spark.createDataFrame([_line(1, 1e13), _line(2, 7.5), _line(3, -1e12, 2)], LINES)
    assert {(r.line_no, r.reason) for r in load.load_rejects(points).collect()} == {(1, "value_out_of_range"), (3, "value_out_of_range")}
    winners = load.first_row_winners(points, None, None, load.PRICES, labelled=False).collect()
    assert [(r.line_no, r.price_eur) for r in winners] == [(2, Decimal("7.5"))]


def test_day_files_keep_outer_spaces(spark):
    root = new_run_dir(spark, "spaces")
    rows = spark.createDataFrame([("prices", DAY, " rooftop solar ", 1)], "type string, run_date date, label string, line_no int")
    stage_files.write_day_files(rows, root, "enriched", ["line_no"])
    assert stage_files.read_day_files(spark, root, "enriched", rows.schema).first().label == " rooftop solar "


def test_enriched_files_are_smaller_than_their_rows(spark):
    root = new_run_dir(spark, "packed")
    points = spark.createDataFrame([_line(n, 1.0, kind=kind) for n in range(500) for kind in ("generation", "prices")], LINES)
    areas = spark.createDataFrame([("A", "Area A", "Z-A")], GRID_AREAS)
    report = stages.enrich_stage(spark, points, areas, spark.createDataFrame([], PRODUCTION_TYPES), DAY, DAY, root)
    assert sorted(tuple(r) for r in report.collect()) == [(DAY, "generation", 500, 0), (DAY, "prices", 500, 0)]
    for stage in ("enriched_generation", "enriched_prices"):
        text = spark.read.option("recursiveFileLookup", True).text(f"{root}/{stage}")
        assert text.count() == 501
        stored = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{root}/{stage}")
        assert stored.agg({"length": "sum"}).first()[0] * 4 < text.selectExpr("sum(length(value))").first()[0]


def test_late_lines_count_once(spark):
    points = spark.createDataFrame(
        [_line(1, 1.0, run=dt.date(2026, 2, 4)), _line(1, 1.0, run=dt.date(2026, 2, 4)), _line(2, 1.0, run=dt.date(2026, 2, 2))], LINES
    )
    assert [tuple(r) for r in _late(load.late_landed_rows(points))] == [(dt.date(2026, 2, 4), "prices", 1, 3, 1)]


def _late(frame):
    return frame.select("run_date", "type", "late_lines", "max_lag_days", "late_keys").collect()


def test_solar_is_valued_at_the_overlapping_prices(spark):
    noon = dt.datetime(2026, 2, 1, 12)

    def generation(number, label, resolution, position, mw):
        return (number, "A", "x", "generation", None, "G", label, noon, resolution, position, Decimal(mw), noon)

    def price(number, resolution, position, eur):
        return (number, "A", "x", "prices", None, noon, resolution, position, Decimal(eur), noon)

    solar = spark.createDataFrame(
        [generation(1, "Solar", "PT60M", 1, 10), generation(2, "solar", "PT15M", 5, 8), generation(3, "Wind", "PT60M", 1, 99), generation(4, "Solar", "P1D", 1, 9)],
        ENERGY_GENERATION,
    )
    prices = spark.createDataFrame([price(1, "PT30M", 1, 20), price(2, "PT30M", 2, 40), price(3, "PT60M", 2, 60)], ENERGY_PRICES)
    found = views.solar_capture_rate(solar, prices).collect()
    # 10 MWh at the mean of 20 and 40, 2 MWh at 60; the day's mean is (20 + 40 + 2 * 60) / 4.
    assert [tuple(r) for r in found] == [("A", DAY, 12.0, 420.0, 45.0, pytest.approx(35 / 45))]
    assert [r.point_start.hour for r in views.price_point_times(prices).orderBy("id").collect()] == [12, 12, 13]
