"""Jobs that write: loads, stage files, the daily run, backfills and the view refresh."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck_connection, duck_rows
from tests.plain_xml import parse
from wattline import catalog
from wattline.plans import daily
from wattline.sources.files import exclusive_writer
from wattline.sources.tables import Tables
from wattline.sql import statement

GEN_VALUES = ["country", "country_name", "type", "bidding_zone", "psr_type", "generation_type", "start_time",
              "resolution", "position", "quantity_mw"]
PRICE_VALUES = ["country", "country_name", "type", "bidding_zone", "start_time", "resolution", "position", "price_eur"]


def _expected_new(data_dir, name, stored, key, values):
    con = duck_connection(data_dir)
    winners = statement(f"first_row_wins_{name}")
    match = " AND ".join(f"s.{k} = w.{k}" for k in key)
    cols = ", ".join(f"w.{c}" if c != "type" else f"'{name}' AS type" for c in values)
    sql = f"SELECT {cols} FROM ({winners}) w WHERE NOT EXISTS (SELECT 1 FROM {stored} s WHERE {match})"
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_generation_appends_new_first_rows(spark, folder):
    data_dir = sf_dir(folder)
    appended = catalog.load_generation(spark, data_dir)
    cols, rows = _expected_new(data_dir, "generation", "energy_generation",
                               ["country", "psr_type", "start_time", "position"], GEN_VALUES)
    assert_same_rows(GEN_VALUES, appended.select(*GEN_VALUES).collect(), cols, rows)
    stored_max = Tables(spark, data_dir).energy_generation.agg(F.max("id")).first()[0]
    ids = appended.agg(F.count("id"), F.count_distinct("id"), F.min("id"), F.count("ingested_at")).first()
    assert ids[0] == ids[1] == ids[3] == len(rows)
    assert len(rows) == 0 or ids[2] > stored_max


@pytest.mark.parametrize("name", ["load_stage_job", "enrich_stage_job"])
def test_stage_job_reports_match_statement(spark, name):
    data_dir = sf_dir("sf0.01")
    df = getattr(catalog, name)(spark, data_dir)
    cols, rows = duck_rows(data_dir, statement(name))
    assert_same_rows(df.columns, df.collect(), cols, rows)


def test_parse_stage_job_equals_document_points(spark):
    data_dir = sf_dir("sf0.01")
    staged = catalog.parse_stage_job(spark, data_dir)
    direct = catalog.generation_points(spark, data_dir).unionByName(catalog.price_points(spark, data_dir))
    assert staged.exceptAll(direct).count() == 0 and direct.exceptAll(staged).count() == 0


def _brute_force_day(data_dir, day):
    """Rows the daily job must insert for ``day``: plain parse, first row wins, new keys only."""
    con = duck_connection(data_dir)
    docs = con.execute(
        """SELECT path, dataset, body FROM fetch_responses
           WHERE status = 200 AND length(body) > 0 AND path IS NOT NULL AND run_date = ?
           QUALIFY row_number() OVER (PARTITION BY path ORDER BY requested_at DESC, response_id DESC) = 1""",
        [day],
    ).fetchall()
    rows = []
    for path, dataset, body in docs:
        parsed, _ = parse(body, dataset)
        stem = path.rsplit("/", 1)[-1][:-4]
        for s_idx, p_idx, zone, psr, start, res, pos, val in parsed or []:
            rows.append((path, s_idx, p_idx, stem.split("_")[-1], dataset, psr if psr else "N/A", start, pos, val))
    con.execute("CREATE TABLE pts (path VARCHAR, s INT, p INT, country VARCHAR, type VARCHAR, psr_type VARCHAR, start_time VARCHAR, position INT, value DOUBLE)")
    con.executemany("INSERT INTO pts VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?)", rows)
    return dict(con.execute(f"""
        WITH v AS (
            SELECT *, CASE WHEN type = 'generation' THEN psr_type END AS code,
                   CASE WHEN regexp_full_match(start_time, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}(:\\d{{2}})?(Z|[+-]\\d{{2}}:\\d{{2}})')
                        THEN try_strptime(replace(start_time, 'Z', '+00:00'), ['%Y-%m-%dT%H:%M%z', '%Y-%m-%dT%H:%M:%S%z']) END AS ts
            FROM pts WHERE position IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
        ), w AS (
            SELECT * FROM v WHERE ts IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY type, country, code, ts, position ORDER BY path, s, p) = 1
        )
        SELECT type, COUNT(*) FILTER (WHERE NOT EXISTS (
                   SELECT 1 FROM energy_generation g WHERE w.type = 'generation' AND g.country = w.country
                       AND g.psr_type = w.code AND g.start_time = w.ts AND g.position = w.position)
                 AND NOT EXISTS (SELECT 1 FROM energy_prices q WHERE w.type = 'prices' AND q.country = w.country
                       AND q.start_time = w.ts AND q.position = w.position))
        FROM w GROUP BY 1""").fetchall())


def test_backfill_skips_done_days_and_holds_back_after_a_failed_gate():
    days = [dt.date(2026, 1, d) for d in range(1, 6)]
    plan = daily.plan_days(days, {days[0]}, {days[1]: True, days[2]: False, days[3]: True, days[4]: True})
    assert [plan.status[d] for d in days] == ["done", "loaded", "gate_failed", "held_back", "held_back"]
    assert plan.loaded == [days[1]] and plan.stored == [days[1], days[2]]
