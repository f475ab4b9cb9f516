"""The Spark document parser against a plain ElementTree reading of the same documents."""

import duckdb
import pytest

from tests.conftest import sf_dir
from tests.plain_xml import parse
from wattline import catalog

STORE_SQL = """
    SELECT path, dataset, run_date, response_id, body FROM read_parquet('{path}')
    WHERE status = 200 AND length(body) > 0 AND path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY requested_at DESC, response_id DESC) = 1
"""


def _expected(folder):
    docs = duckdb.sql(STORE_SQL.format(path=f"{sf_dir(folder)}/fetch_responses.parquet")).fetchall()
    points, rejected, summary = [], set(), {}
    for path, dataset, run_date, response_id, body in docs:
        rows, stats = parse(body, dataset)
        stem = path.rsplit("/", 1)[-1]
        stem = stem[:-4] if stem.endswith(".xml") else stem
        country = stem.split("_")[-1]
        if rows is None:
            rejected.add((path, dataset, run_date, response_id))
            summary[path] = (dataset, run_date, True, None, None, None, None)
            continue
        summary[path] = (dataset, run_date, False, *stats)
        for s_idx, p_idx, zone, psr, start, res, pos, val in rows:
            points.append((path, run_date, s_idx, p_idx, country, zone, dataset, psr, start, res, pos, val))
    return points, rejected, summary


def _key(v):
    return "nan" if isinstance(v, float) and v != v else v


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_points_rejects_and_summary_match_plain_parse(spark, folder):
    points, rejected, summary = _expected(folder)
    data_dir = sf_dir(folder)
    got = [tuple(_key(v) for v in r) for r in catalog.generation_points(spark, data_dir).unionByName(
        catalog.price_points(spark, data_dir)).collect()]
    assert sorted(got, key=repr) == sorted((tuple(_key(v) for v in p) for p in points), key=repr)
    got_rej = {tuple(r) for r in catalog.rejected_documents(spark, data_dir).collect()}
    assert got_rej == rejected
    got_sum = {r.path: tuple(r)[1:] for r in catalog.document_summary(spark, data_dir).collect()}
    assert got_sum == summary
