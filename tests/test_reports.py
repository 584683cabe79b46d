"""Report archive parsing against the standard JSON parser, and the write-then-read round trip."""

import json
import os

import duckdb
import pytest

from compare import diff_rows
from tableprism.plans import order_files, report_archive
from tableprism.sources.reports import parse_reports, read_written_reports, rejected_reports

FIELDS = ("status", "file", "total_rows", "total_columns", "columns", "numeric_columns", "categorical_columns",
          "numeric_summary", "correlation", "categorical_summary")


def _expected(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_read_matches_json_parser(spark, sf001, odd, folder):
    d = sf001 if folder == "sf0.01" else odd
    files = duckdb.sql(f"SELECT key, body FROM '{d}/report_files.parquet'").fetchall()
    want, bad = [], set()
    for key, body in files:
        obj = _expected(body)
        if obj is None:
            bad.add(key)
            continue
        want.append((key, *[obj.get(f) for f in FIELDS]))
    got = report_archive.report_read(spark, d).collect()
    assert not diff_rows(got, want)
    assert {r.key for r in report_archive.report_rejects(spark, d).collect()} == bad


# Bodies made up for this test: name, text, total_rows as read (or why the body is set aside).
BODIES = [
    ("newlines around", '\n{"status": "ok", "total_rows": 3}\r\n', 3),
    ("unexpected type", '{"total_rows": "many", "status": "ok"}', None),
    ("braces in text", '{"status": "ok", "file": "}{", "total_rows": 1}', 1),
    ("two objects", '{"status": "ok"} {"status": "ok"}', "malformed"),
    ("two members", '{"status": "ok"}, "y": {"status": "ok"}', "malformed"),
    ("trailing text", '{"status": "ok"} xx }', "malformed"),
    ("single quotes", "{'status': 'ok'}", "malformed"),
    ("truncated", '{"status": "ok"', "malformed"),
    ("list", '[{"status": "ok"}]', "malformed"),
    ("repeated name", '{"status": "ok", "status": "ok"}', "malformed"),
    ("blank", " \n", "empty"),
    ("null", None, "empty"),
]


def test_report_bodies_are_one_whole_object(spark):
    files = spark.createDataFrame([(n, b) for n, b, _ in BODIES], "key string, body string")
    read = {r.key: (r.status, r.total_rows) for r in parse_reports(files).collect()}
    assert read == {n: ("ok", e) for n, _, e in BODIES if not isinstance(e, str)}
    assert {r.key: r.reason for r in rejected_reports(files).collect()} == {n: e for n, _, e in BODIES if isinstance(e, str)}


def test_written_reports_read_back_equal(spark, data_dir, scratch):
    root = f"{scratch}/bucket-roundtrip"
    tables = f"{data_dir}/sf0.001"
    reps = order_files.profile_order_files(spark, tables, root).collect()
    assert reps and all(r.result_key.startswith("reports/") for r in reps)
    order_files.profile_order_files(spark, tables, root).count()  # writing twice replaces each report
    written = []
    for dirpath, _, names in os.walk(f"{root}/reports"):
        written += [os.path.join(dirpath, n) for n in names]
    assert len(written) == len(reps)
    sample = open(written[0], encoding="utf-8").read()
    assert sample.startswith("{\n  ") and sample.rstrip().endswith("}")
    back = {r.result_key: r for r in read_written_reports(spark, root).collect()}
    for r in reps:
        b = back[r.result_key]
        for f in FIELDS:
            assert not diff_rows([(b[f],)], [(r[f],)]), (r.result_key, f)
