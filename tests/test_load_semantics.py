"""First write wins, on small landed batches written for the test (all values made up)."""

import datetime as dt
import math
import re
from decimal import Decimal

from pyspark.sql import functions as F

from wattline.operators import load
from wattline.schemas import  PARSED_POINTS
from wattline.sources import files

D1, D2 = dt.date(2026, 2, 1), dt.date(2026, 2, 2)


def _line(run_date, path, line_no, psr, start, pos, value, area="AA", kind="generation", res="PT60M"):
    return (run_date, path, line_no, area, "Unknown", kind, psr, start, res, pos, value)


def test_lines_are_counted_once_whatever_their_numbers(spark):
    numbers = [None, None, -1, -64, -65, 0, 63, 63, 64, 2**31 - 1, -(2**31)]
    lines = [_line(D1, path, n, "G15", "", 1, 1.0, kind=kind) for kind, path in (("prices", "a"), ("prices", "b"), ("prices", None), (None, "a")) for n in numbers]
    counts = {r["type"]: r["count"] for r in load.line_counts(spark.createDataFrame(lines, PARSED_POINTS)).collect()}
    assert counts == {"prices": 27, None: 9}


def test_a_task_reads_no_more_rows_than_it_can_sort(spark):
    # Landed points take some five bytes a row: 32 MB hold over six million.
    assert int(spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()) <= 32 << 20


def test_shuffled_lines_are_dealt_into_parts_a_task_can_sort(spark):
    # 200 parts of a table of 600 million lines would take gigabytes each; small parts are joined up to 16 MB.
    winners = load.first_row_winners(spark.createDataFrame([], PARSED_POINTS), None, None, load.GENERATION, labelled=False)
    parts = re.findall(r"hashpartitioning\(.*, (\d+)\)", winners._jdf.queryExecution().executedPlan().toString())
    assert parts and min(map(int, parts)) >= 1000
    assert spark._jsparkSession.sessionState().conf().getConfString("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
