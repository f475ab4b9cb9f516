"""Reports over the scheduler's record of daily job attempts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

LOAD_TASK = "load"
SUCCESS = "success"


def done_days(run_history: DataFrame) -> DataFrame:
    """Run dates whose load task succeeded at least once."""
    return run_history.where((F.col("task") == LOAD_TASK) & (F.col("state") == SUCCESS)).select("run_date").distinct()


def outstanding_days(run_history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Days of [first, last] whose load has not succeeded, and where a catch-up restarts.

    The last attempt of a date is the row with the latest started_at (a NULL
    start counts as latest), then the larger run_id. The earliest listed date
    is where a catch-up starts; every later listed date is blocked behind it.
    """
    spark = run_history.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_date"))
    pending = days.join(done_days(run_history), "run_date", "left_anti")
    last_try = run_history.groupBy("run_date").agg(
        F.max_by(
            F.struct("task", "state"),
            F.struct(F.col("started_at").isNull(), F.coalesce(F.unix_micros("started_at"), F.lit(0)), "run_id"),
        ).alias("t")
    )
    listed = pending.join(last_try, "run_date", "left")
    restart = pending.agg(F.min("run_date")).first()[0]
    return listed.select(
        "run_date",
        F.col("t.task").alias("last_task"),
        F.col("t.state").alias("last_state"),
        (F.col("run_date") == F.lit(restart)).alias("restart_here") if restart else F.lit(False).alias("restart_here"),
        (F.col("run_date") > F.lit(restart)).alias("blocked") if restart else F.lit(False).alias("blocked"),
    )


def task_attempts_daily(run_history: DataFrame) -> DataFrame:
    """Per run date and task: attempts, final state and duration of the last attempt."""
    last = F.max_by(F.struct("state", "started_at", "ended_at"), F.struct("try_number", "run_id"))
    grouped = run_history.groupBy("run_date", "task").agg(
        F.count_if(F.col("try_number") >= 1).alias("attempts"), last.alias("l")
    )
    micros = F.unix_micros("l.ended_at") - F.unix_micros("l.started_at")
    return grouped.select(
        "run_date",
        "task",
        "attempts",
        F.col("l.state").alias("final_state"),
        ((micros - F.pmod(micros, F.lit(1_000_000))) / 1_000_000).cast("long").alias("seconds"),
        (F.col("attempts") > 1).alias("retried"),
    )


def history_date_range(run_history: DataFrame, *others: DataFrame) -> tuple[dt.date, dt.date]:
    """Smallest and largest run date known to the scheduler record and other tables."""
    frames = [run_history.select("run_date")] + [o.select("run_date") for o in others]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    row = union.agg(F.min("run_date"), F.max("run_date")).first()
    return row[0], row[1]
