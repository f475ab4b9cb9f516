"""Scheduler-history reports on a small history written for the test."""

import datetime as dt

from wattline.operators import schedule
from wattline.schemas import RUN_HISTORY

D = [dt.date(2026, 3, d) for d in range(1, 6)]


def _ts(day, hour):
    return dt.datetime(2026, 3, day, hour)


ROWS = [
    (1, D[0], "load", 1, "success", _ts(2, 3), _ts(2, 4)),
    (2, D[1], "fetch", 1, "success", _ts(3, 3), _ts(3, 3)),
    (3, D[1], "load", 1, "up_for_retry", _ts(3, 4), _ts(3, 5)),
    (4, D[1], "load", 2, "failed", _ts(3, 6), _ts(3, 6)),
    (5, D[2], "fetch", 1, "running", _ts(4, 3), None),
    (6, D[2], "parse", 0, "upstream_failed", None, None),
    (7, D[2], "enrich", 0, "upstream_failed", None, None),
]


def test_outstanding_days(spark):
    history = spark.createDataFrame(ROWS, RUN_HISTORY)
    got = {r.run_date: tuple(r)[1:] for r in schedule.outstanding_days(history, D[0], D[4]).collect()}
    assert got == {
        D[1]: ("load", "failed", True, False),
        # Rows without a start count as latest; the larger run id wins among them.
        D[2]: ("enrich", "upstream_failed", False, True),
        D[3]: (None, None, False, True),
        D[4]: (None, None, False, True),
    }


def test_task_attempts_daily(spark):
    history = spark.createDataFrame(ROWS, RUN_HISTORY)
    got = {(r.run_date, r.task): (r.attempts, r.final_state, r.seconds, r.retried)
           for r in schedule.task_attempts_daily(history).collect()}
    assert got[(D[1], "load")] == (2, "failed", 0, True)
    assert got[(D[0], "load")] == (1, "success", 3600, False)
    assert got[(D[2], "fetch")] == (1, "running", None, False)
    assert got[(D[2], "parse")] == (0, "upstream_failed", None, False)
