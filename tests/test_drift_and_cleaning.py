"""Changes between versions, causes of failed runs, column catalogs, outliers and spellings, on small rows made up here."""

import datetime as dt
import math
import statistics

from tableprism.operators import cleaning, report_views, runs, versions


def at(second):
    return dt.datetime(2025, 1, 1, 0, 0, second, tzinfo=dt.timezone.utc)


def uploads(spark, rows):
    full = [(i, key, at(second), 1, "remote", "text/csv") for i, key, second in rows]
    return spark.createDataFrame(full, "upload_id long, file_key string, uploaded_at timestamp, size_bytes long, compute_mode string, content_type string")


def test_profile_drift(spark):
    sent = uploads(spark, [(1, "a.csv", 1), (2, "a.csv", 2), (4, "a.csv", 3), (3, "a.csv", 3), (5, "b.csv", 1), (6, "b.csv", 2), (7, "c.txt", 1), (8, "c.txt", 2), (9, "d.csv", 1)])
    # upload 3 has no rows; the current upload 6 of b.csv has none either
    rows = [(1, 1, 9.0, "x"), (2, 1, 1.0, "x"), (2, 1, 1.0, "x"), (2, 2, 3.0, "y"), (4, 1, math.nan, "y"), (4, 2, 5.0, "y"), (5, 1, 1.0, "x"), (7, 1, 1.0, "x"), (8, 1, 1.0, "x"), (9, 1, 1.0, "x")]
    got = versions.profile_drift(sent, spark.createDataFrame(rows, "upload_id long, row_no long, n double, t string"), ["n"], ["t"]).collect()
    assert {(r.file_key, r.previous_upload_id, r.current_upload_id) for r in got} == {("a.csv", 2, 4)}
    assert {(r.measure, r.value): (r.previous, r.current, r.change) for r in got} == {
        ("mean", ""): (2.0, 5.0, 3.0), ("std", ""): (math.sqrt(2), None, None), ("25%", ""): (1.5, 5.0, 3.5), ("50%", ""): (2.0, 5.0, 3.0), ("75%", ""): (2.5, 5.0, 2.5),
        ("top_value", "x"): (1.0, None, None), ("top_value", "y"): (1.0, 2.0, 1.0)}


def test_schema_changes(spark):
    sent = uploads(spark, [(1, "a", 1), (2, "a", 2), (3, "a", 3), (4, "a", 4), (5, "b", 1)])
    columns = [(1, "id", "int64"), (1, "x", "object"), (3, "x", "object"), (3, "id", "float64"), (3, "X", "bool"), (4, "X", "bool"), (4, "id", "float64"), (4, "x", "object"), (5, "id", "bool"), (77, "id", "bool")]
    got = versions.schema_changes(sent, spark.createDataFrame(columns, "upload_id long, column_name string, dtype string")).collect()
    assert sorted(map(tuple, got)) == [(3, 1, "a", "X", "added", None, "bool"), (3, 1, "a", "id", "retyped", "int64", "float64")]


def test_failure_causes(spark):
    told = [(1, 1, "k1", "failed", "k1: row 50 of k1"), (2, 2, "k2", "failed", "k2: row 7 of k2"), (3, 3, "k1", "stored", None), (4, 3, "k1", "failed", "k1: row 1 of k1"),
            (5, 4, None, "failed", "no key"), (6, 5, None, "stored", None), (7, 6, "k2", "unfinished", None), (8, 7, "", "failed", "no key")]
    found = spark.createDataFrame([(n, at(s), *rest) for n, s, *rest in told], "begin_seq long, started_at timestamp, file_key string, outcome string, error string")
    got = {r.cause: (r.runs, r.files, r.first_at.second, r.last_at.second, r.recovered) for r in runs.failure_causes(found).collect()}
    assert got == {"KEY: row # of KEY": (3, 2, 1, 3, 1), "no key": (2, 1, 4, 7, 0), "unfinished": (1, 1, 6, 6, 0)}


def test_catalog_describes_all_values_together(spark):
    parts = [[1000000.0, 1000001.0, 1000005.0], [1000002.0], [999000.0, 1000000.0]]
    def summary(xs):
        return {"count": float(len(xs)), "mean": statistics.mean(xs), "std": statistics.stdev(xs) if len(xs) > 1 else None, "min": min(xs), "max": max(xs)}

    reports = [(f"r{i}", at(5 - i // 2), 10, ["n", "n"], ["t"], {"n": summary(p)}) for i, p in enumerate(parts)]
    reports += [("s", at(1), None, ["n", None], None, {"n": {"count": 3.0, "mean": 5.0, "std": None, "min": 1.0, "max": 9.0}}), ("t", at(9), 1, None, ["n"], None)]
    got = {(r.column_name, r.role): r for r in report_views.column_catalog(spark.createDataFrame(
        reports, "key string, modified timestamp, total_rows long, numeric_columns array<string>, categorical_columns array<string>, numeric_summary map<string,map<string,double>>")).collect()}
    every = sum(parts, [])
    n = got["n", "numeric"]
    assert (n.reports, n.total_rows, n.latest_key, n["count"], n.min, n.max) == (4, 30, "r1", 6, min(every), max(every))
    assert math.isclose(n.mean, statistics.mean(every)) and math.isclose(n.std, statistics.stdev(every))
    assert tuple(got["n", "categorical"])[2:] == (1, 1, "t", 0, None, None, None, None)
    assert tuple(got["t", "categorical"])[2:5] == (3, 30, "r1") and len(got) == 3


def test_outliers(spark):
    rows = [(i, "a", float(i % 4), None) for i in range(20)] + [(20, "a", 99.0, 1.0), (21, "a", math.inf, 1.0), (22, "a", math.nan, None), (23, "b", 99.0, math.inf), (24, "b", 99.0, math.inf)]
    got = cleaning.outlier_cells(spark.createDataFrame(rows, "i long, f string, x double, y double"), ["i"], "f", ["x", "y"]).collect()
    assert {(r.i, r.column_name, r.f, r.value) for r in got} == {(20, "x", "a", 99.0), (21, "x", "a", math.inf)}
    assert {(r.lower, r.upper) for r in got} == {(-2.0, 6.0)}


def test_spellings(spark):
    values = ["Straße", "STRASSE ", "STRASSE ", "\u2003strasse", "a  b", "A\tb", "é", "e\u0301", "", " \n", None, "alone", "alone"]
    got = cleaning.value_spellings(spark.createDataFrame([(v, "same") for v in values], "t string, u string"), ["t", "u"]).collect()
    assert {r.value: (r.n, r.preferred, r.total) for r in got} == {
        "Straße": (1, "STRASSE ", 4), "STRASSE ": (2, "STRASSE ", 4), "\u2003strasse": (1, "STRASSE ", 4),
        "a  b": (1, "A\tb", 2), "A\tb": (1, "A\tb", 2), "": (1, "", 2), " \n": (1, "", 2)}
