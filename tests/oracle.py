"""Run a DuckDB statement over the same tables and compare its rows with Spark's."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = [
    "grid_areas",
    "production_types",
    "run_history",
    "fetch_responses",
    "parsed_points",
    "energy_generation",
    "energy_prices",
]


def duck_connection(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, repr(round(x, 6) if isinstance(x, float) else x)) for x in row)


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows_, rel=1e-9):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows_), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for ca, x, y in zip(spark_cols, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (ca, ra, rb)
            elif isinstance(x, decimal.Decimal) or isinstance(y, decimal.Decimal):
                assert x is not None and y is not None and decimal.Decimal(x) == decimal.Decimal(y) or x == y, (ca, ra, rb)
            else:
                assert x == y, (ca, ra, rb)
