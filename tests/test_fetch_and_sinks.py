"""Request planning, downloads through a fake transport, redaction and the file sinks."""

import datetime as dt
import os
import tempfile

from tests.fake_transport import FAKE_TOKEN, FakeTransport
from wattline.operators import fetch
from wattline.schemas import DOCUMENT_POINTS
from wattline.sources import raw_store, stage_files
from wattline.sources.transport import HttpTransport

AREAS = [("AA", "Area A", "Z1"), ("BB", "Area B", "Z1"), ("CC", "Area C", "Z3"), ("DD", "Area D", "Z4"), ("EE", "Area E", "Z5")]


def _areas(spark):
    return spark.createDataFrame(AREAS, "country string, country_name string, bidding_zone string")


def test_request_plan_rows(spark):
    plan = fetch.request_plan(_areas(spark), dt.date(2026, 12, 30), dt.date(2026, 12, 31))
    rows = {(r.run_date, r.dataset, r.country): r for r in plan.collect()}
    assert len(rows) == 2 * 2 * len(AREAS)
    g = rows[(dt.date(2026, 12, 31), "generation", "BB")]
    assert (g.document_type, g.process_type, g.in_domain, g.out_domain) == ("A75", "A16", "Z1", None)
    assert (g.period_start, g.period_end) == ("202612310000", "202701010000")
    p = rows[(dt.date(2026, 12, 31), "prices", "AA")]
    assert (p.document_type, p.process_type, p.in_domain, p.out_domain) == ("A44", None, "Z1", "Z1")
    assert not any("token" in c.lower() for c in plan.columns)


def test_default_run_date_is_yesterday_utc():
    assert fetch.default_run_date() == (dt.datetime.now(dt.timezone.utc) - dt.timedelta(days=1)).date()


def test_fetch_documents_records_every_request(spark):
    plan = fetch.request_plan(_areas(spark), dt.date(2026, 2, 1), dt.date(2026, 2, 1))
    got = {(r.dataset, r.country): r for r in fetch.fetch_documents(plan, FakeTransport()).collect()}
    assert len(got) == 2 * len(AREAS)
    ok = got[("prices", "AA")]
    assert ok.status == 200 and ok.path == "raw/prices/2026/02/01/prices_AA.xml" and "prices 202602010000" in ok.body
    assert got[("prices", "BB")].status == 503 and got[("prices", "BB")].path is None
    assert got[("generation", "CC")].status is None and "ConnectionError" in got[("generation", "CC")].error
    assert got[("generation", "DD")].status is None
    assert got[("generation", "EE")].status == 200 and got[("generation", "EE")].path is None
    assert all(FAKE_TOKEN not in (r.error or "") for r in got.values())


def test_http_transport_url_carries_token_and_set_parameters():
    t = HttpTransport("https://service.example/api", FAKE_TOKEN)
    url = t.url({"document_type": "A44", "process_type": None, "in_domain": "Z1", "out_domain": "Z1",
                 "period_start": "202602010000", "period_end": "202602020000"})
    assert url.startswith("https://service.example/api?securityToken=" + FAKE_TOKEN)
    assert "processType" not in url and "documentType=A44" in url and "periodEnd=202602020000" in url


def _docs(spark, rows):
    return spark.createDataFrame(rows, "path string, dataset string, run_date date, country string, response_id long, body string")


def test_raw_store_replaces_only_written_partitions(spark):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/docs"
    d1, d2 = dt.date(2026, 2, 1), dt.date(2026, 2, 2)
    raw_store.write_documents(_docs(spark, [("p1", "prices", d1, "AA", 1, "<a/>"), ("p2", "prices", d2, "AA", 2, "<b/>")]), root)
    raw_store.write_documents(_docs(spark, [("p1", "prices", d1, "AA", 3, "<c/>")]), root)
    got = sorted((r.path, r.response_id, r.body) for r in raw_store.read_documents(spark, root).collect())
    assert got == [("p1", 3, "<c/>"), ("p2", 2, "<b/>")]
    assert [r.path for r in raw_store.read_documents(spark, root, "prices", [d2]).collect()] == ["p2"]


def test_xml_folder_reader_is_flat_and_xml_only(spark):
    folder = tempfile.mkdtemp(prefix="xml-", dir="/tmp")
    os.makedirs(os.path.join(folder, "sub"))
    for name, text in [("generation_AA.xml", "<a/>"), ("notes.txt", "x"), ("sub/generation_BB.xml", "<b/>"),
                       ("generation_DE_LU.xml", "<c/>")]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    rows = raw_store.read_xml_folder(spark, folder, "generation", dt.date(2026, 2, 1)).collect()
    assert sorted((r.country, r.body) for r in rows) == [("AA", "<a/>"), ("LU", "<c/>")]


def test_stage_files_replace_only_days_with_rows(spark):
    root = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    d1, d2 = dt.date(2026, 2, 1), dt.date(2026, 2, 2)

    def pts(day, values):
        return spark.createDataFrame(
            [(f"doc-{day}", day, 1, i, "AA", "Z", "prices", "N/A", "2026-02-01T00:00Z", "PT60M", i, v) for i, v in enumerate(values, 1)],
            DOCUMENT_POINTS,
        )

    stage_files.write_day_files(pts(d1, [1.0, 2.0]).unionByName(pts(d2, [3.0])), root, "parsed", ["path", "point_idx"])
    stage_files.write_day_files(pts(d1, [9.0]), root, "parsed", ["path", "point_idx"])
    back = stage_files.read_day_files(spark, root, "parsed", DOCUMENT_POINTS)
    assert sorted((r.run_date, r.value) for r in back.collect()) == [(d1, 9.0), (d2, 3.0)]
    day_dirs = os.listdir(os.path.join(root, "parsed", "type=prices"))
    for d in day_dirs:
        assert len([f for f in os.listdir(os.path.join(root, "parsed", "type=prices", d)) if f.endswith(".csv")]) == 1


def test_lookup_read_from_csv_with_declared_schema(spark, tmp_path):
    from wattline.sources.tables import read_csv_table

    # A small lookup file written for the test.
    path = tmp_path / "production_types.csv"
    path.write_text("psr_type,generation_type\nG15,Solar photovoltaic\nG16,rooftop solar \nG99,N/A\n")
    rows = read_csv_table(spark, str(path), "production_types").collect()
    assert [(r.psr_type, r.generation_type) for r in rows] == [
        ("G15", "Solar photovoltaic"), ("G16", "rooftop solar "), ("G99", "N/A")]
