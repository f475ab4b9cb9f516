"""The fetch stage of one run date against a stand-in for the market data service."""

import datetime as dt

import pytest

from tests.fake_transport import FakeTransport
from wattline.operators import fetch
from wattline.plans.daily import GateFailed
from wattline.plans.fetching import fetch_stage
from wattline.schemas import GRID_AREAS
from wattline.session import new_run_dir
from wattline.sources import raw_store

DAY = dt.date(2026, 2, 1)


def _fetch(spark, run_dir, *areas):
    # Areas made up for the test.
    plan = fetch.request_plan(spark.createDataFrame([(a, f"Area {a}", f"Z-{a}") for a in areas], GRID_AREAS), DAY)
    return fetch_stage(spark, plan, DAY, FakeTransport(), f"{run_dir}/warehouse", f"{run_dir}/{'-'.join(areas)}", fail_on_gate=True)


def test_gate_and_documents_of_a_day(spark):
    run_dir = new_run_dir(spark, "test-fetch")
    gate = {(r.dataset, r.requested, r.saved, r.run_ok) for r in _fetch(spark, run_dir, "AA", "BB", "EE").collect()}
    assert gate == {("generation", 3, 1, True), ("prices", 3, 1, True)}
    stored = raw_store.read_documents(spark, f"{run_dir}/warehouse/raw_documents", run_dates=[DAY])
    assert {(r.dataset, r.country) for r in stored.collect()} == {("generation", "AA"), ("prices", "AA")}


def test_a_day_without_a_document_fails(spark):
    run_dir = new_run_dir(spark, "test-fetch")
    with pytest.raises(GateFailed):
        _fetch(spark, run_dir, "BB", "CC", "DD")
    # A later attempt that succeeds lets the day pass.
    assert all(r.run_ok for r in _fetch(spark, run_dir, "AA").collect())
    log = spark.read.parquet(f"{run_dir}/warehouse/fetch_responses")
    assert log.count() == log.select("response_id").distinct().count() == 8
