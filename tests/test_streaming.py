"""Streaming variants: restarts, repeated files, out-of-order and late arrivals."""

import datetime as dt
import os
import tempfile

import pytest
from wattline.operators import fetch
from wattline.schemas import FETCH_RESPONSES
from wattline.streaming import coverage


def _land(df, folder, name, stamp):
    """Write ``df`` as one landed file folder with a given modification time."""
    path = os.path.join(folder, name)
    df.coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def _values(df):
    cols = [c for c in df.columns if c not in ("id", "ingested_at")]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _response(rid, path, requested_at, status, body, run_date=dt.date(2026, 2, 1), dataset="prices", country="AA"):
    return (rid, run_date, dataset, country, 1, requested_at, status, None, path, body)


def _price_doc(values):
    pts = "".join(f"<Point><position>{i}</position><price.amount>{v}</price.amount></Point>" for i, v in enumerate(values, 1))
    return (f'<Doc xmlns="urn:test"><TimeSeries><out_Domain.mRID>Z</out_Domain.mRID><Period><start>2026-02-01T00:00Z</start>'
            f"<resolution>PT60M</resolution>{pts}</Period></TimeSeries></Doc>")


def test_coverage_stream_counts_late_responses_once(spark):
    day1, day2 = dt.date(2026, 2, 1), dt.date(2026, 2, 2)
    t = dt.datetime(2026, 2, 3, 3)
    first = [
        _response(1, "g1", t, 200, "<x/>", day1, "generation", "AA"),
        _response(2, "g2", t, None, None, day1, "prices", "AA"),
        _response(3, "g3", t, 200, "<x/>", day2, "generation", "AA"),
        _response(4, "g4", t, 200, "<x/>", day2, "prices", "BB"),
    ]
    late = [
        _response(5, "g5", t + dt.timedelta(days=20), 200, "<x/>", day1, "prices", "AA"),
        _response(6, "g6", t + dt.timedelta(days=20), 200, "", day1, "prices", "CC"),
        _response(7, "g7", t + dt.timedelta(days=20), 200, "<x/>", day2, "prices", "BB"),
    ]
    landing = tempfile.mkdtemp(prefix="responses-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    _land(spark.createDataFrame(first, FETCH_RESPONSES), landing, "a", 1_700_000_000)
    coverage.start_coverage_stream(spark, f"file:{landing}/*", f"file:{state}", f"file:{state}/ck").awaitTermination()
    mid = {(r.run_date, r.dataset): r.run_ok for r in coverage.read_gate(spark, f"file:{state}").collect()}
    assert mid[(day1, "prices")] is False and mid[(day2, "prices")] is True
    _land(spark.createDataFrame(late, FETCH_RESPONSES), landing, "b", 1_700_000_001)
    coverage.start_coverage_stream(spark, f"file:{landing}/*", f"file:{state}", f"file:{state}/ck").awaitTermination()
    got = sorted(tuple(r) for r in coverage.read_gate(spark, f"file:{state}").collect())
    want = sorted(tuple(r) for r in fetch.fetch_coverage_gate(spark.createDataFrame(first + late, FETCH_RESPONSES)).collect())
    assert got == want
    assert {(r[0], r[1]): (r[2], r[3]) for r in got}[(day1, "prices")] == (2, 1)
