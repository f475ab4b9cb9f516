"""Fetch responses, scheduler history and stored-table checks against DuckDB."""

import pytest

from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck_rows
from wattline import catalog
from wattline.sql import statement

QUERIES = [
    "request_plan",
    "successful_fetches",
    "fetch_coverage_gate",
    "raw_document_store",
    "failed_fetch_log",
    "final_fetch_outcome",
    "document_path_country",
    "document_versions",
    "outstanding_days",
    "task_attempts_daily",
    "stored_fact_checks",
    "series_position_gaps",
    "price_resolution_mix",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_statement(spark, name, folder):
    data_dir = sf_dir(folder)
    df = getattr(catalog, name)(spark, data_dir)
    cols, rows = duck_rows(data_dir, statement(name))
    assert_same_rows(df.columns, df.collect(), cols, rows)
