"""Shapes of physical plans the jobs rely on at scale, and partitioning-independent results."""

import datetime as dt
import inspect
import re

import pytest

from tests.conftest import sf_dir
from wattline import catalog
from wattline.operators import views
from wattline.sources.tables import Tables

PYTHON_NODES = (
    "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "FlatMapGroupsInArrow", "PythonUDF"
)


def _text(df):
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return _text(df)


def test_lookups_are_broadcast(spark):
    plan = _plan(catalog.enrich_generation(spark, sf_dir("sf0.01")))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_view_scans_read_only_needed_columns(spark):
    df = catalog.daily_energy_summary(spark, sf_dir("sf0.01"))
    plan = _text(df)
    assert "ReadSchema: struct<country:string,generation_type:string,start_time:timestamp,quantity_mw:decimal(18,6)>" in plan
    assert "ReadSchema: struct<country:string,start_time:timestamp,price_eur:decimal(18,6)>" in plan


def test_solar_filter_reaches_the_scan(spark):
    plan = _text(catalog.hourly_solar(spark, sf_dir("sf0.01")))
    assert "Contains(lower(generation_type), solar)" in plan


WRITING_JOBS = {
    "apply_corrections", "backfill_range", "create_fact_tables", "daily_run", "enrich_stage_job", "hourly_market_table",
    "incremental_view_refresh", "load_generation", "load_prices", "load_stage_job", "parse_stage_job", "price_duration_curve", "price_forecast", "rebuild_fact_tables", "recover_later_periods",
}


def _read_only_jobs():
    own = [name for name, job in vars(catalog).items() if inspect.isfunction(job) and job.__module__ == catalog.__name__]
    return sorted(name for name in own if not name.startswith("_") and name not in WRITING_JOBS)


@pytest.mark.parametrize("name", _read_only_jobs())
def test_only_the_fetch_runs_python(spark, name):
    plan = _text(getattr(catalog, name)(spark, sf_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    gen, pri = t.energy_generation, t.energy_prices
    base = _rows(views.daily_solar_revenue(gen, pri))
    shuffled = _rows(views.daily_solar_revenue(gen.repartition(13, "id"), pri.repartition(3)))
    assert base == shuffled
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert _rows(views.hourly_solar_profitability(gen, pri)) == _rows(
            views.hourly_solar_profitability(gen.repartition(7), pri.repartition(5)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
