"""Jobs after a killed one, and day files with any text; all texts are made up for the tests."""

import datetime as dt
import os
import signal
import subprocess
import sys

import pytest
from wattline.session import new_run_dir
from wattline.sources import files, stage_files


def test_a_live_writer_is_noticed_by_its_renewals(spark, monkeypatch):
    monkeypatch.setattr(files, "RENEWAL_SECONDS", 0.5)
    root = new_run_dir(spark, "test-writers")
    with files.exclusive_writer(spark, root):
        with pytest.raises(RuntimeError, match="another job writes"), files.exclusive_writer(spark, root):
            pass
    with files.exclusive_writer(spark, root):
        assert len(files.folders(spark, f"{root}/_writers")) == 1
    assert files.folders(spark, f"{root}/_writers") == []


def test_day_files_keep_any_text(spark):
    texts = ["two\nlines", "\r\nends ", 'a "quoted" one', "back\\slash", "ends in \\", '\\"', '"', ",", None, " ", "Größe"]
    rows = spark.createDataFrame([("prices", dt.date(2026, 2, 1), k, t) for k, t in enumerate(texts)], "type string, run_date date, number int, own string")
    root = new_run_dir(spark, "test-day-files")
    stage_files.write_day_files(rows, root, "parsed", ["number"])
    found = stage_files.read_day_files(spark, root, "parsed", rows.schema).orderBy("number").collect()
    assert [r["own"] for r in found] == texts
