"""CSV reading, null tokens and type inference: edge fixtures and a plain-Python check over the tables."""

import duckdb
import pytest

import csv_reference as ref
from compare import diff_rows
from tableprism.operators import csv_profile as C
from tableprism.operators.csv_grid import grid_pages
from tableprism.plans import csv_uploads as Q
from tableprism.session import materialize
from tableprism.sources import csv_text as T

# Every body below is made up for the test.
BODIES = [
    (1, "quoting.csv", 'a,b\n"x, y","say ""hi"""\n"multi\nline",2\n'),
    (2, "crlf.csv", "a,b\r\n1,2\r\n\r\n3,4\r\n"),
    (3, "bom.csv", "﻿id,v\n1,2\n"),
    (4, "names.csv", "x,x,,A,a\n1,2,3,4,5\n"),
    (5, "ragged.csv", "a,b,c\n1\n1,2,3\n"),
    (6, "long.csv", "a,b\n1,2,3\n"),
    (7, "empty.csv", ""),
    (8, "header_only.csv", "p,q\n"),
    (9, "unbalanced.csv", 'a,b\n"open,1\n'),
    (10, "types.csv", "i,f,n,bt,bn,lk,dt,allnull\n1,1.5,1,true,True,1d,2024-03-01,NA\n"
                      "2,inf,,False,,0x1p3,2024-03-02,\n-3,-2e3,3,TRUE,false,yes,2024-03-03,null\n"),
    (11, "blank_lines.csv", "\n\nk\nv\n\n"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    return T.parse_bodies(spark.createDataFrame(BODIES, "upload_id bigint, file_key string, body string"))


def test_rejections(parsed):
    got = {r.upload_id: r.reason for r in T.quarantine(parsed).collect()}
    assert got == {6: T.LONG_RECORD, 7: T.EMPTY, 9: T.UNBALANCED_QUOTE}


def test_fields_and_names(parsed):
    rows = {(r.upload_id, r.record_no, r.column_pos): (r.column_name, r.value)
            for r in T.fields(T.records(parsed)).collect()}
    assert rows[(1, 1, 0)] == ("a", "x, y")
    assert rows[(1, 1, 1)] == ("b", 'say "hi"')
    assert rows[(1, 2, 0)] == ("a", "multi\nline")
    assert rows[(2, 2, 1)] == ("b", "4")
    assert rows[(3, 1, 0)] == ("id", "1")
    assert [rows[(4, 1, i)][0] for i in range(5)] == ["x", "x.1", "Unnamed: 2", "A", "a"]
    assert rows[(5, 1, 1)] == ("b", None) and rows[(5, 1, 0)] == ("a", "1")
    assert rows[(11, 1, 0)] == ("k", "v")


def test_shapes(parsed):
    got = {r.upload_id: (r.total_rows, r.total_columns) for r in T.shapes(parsed).collect()}
    assert got[2] == (2, 2) and got[8] == (0, 2) and got[5] == (2, 3) and got[11] == (1, 1)
    assert 6 not in got and 7 not in got


def test_types(parsed):
    cells = C.with_null_tokens(T.fields(T.records(parsed)))
    types = {(r.upload_id, r.column_name): (r.dtype, r.role)
             for r in C.infer_types(cells, T.columns(parsed)).collect()}
    assert types[(10, "i")] == ("int64", "numeric")
    assert types[(10, "f")] == ("float64", "numeric")
    assert types[(10, "n")] == ("float64", "numeric")  # integers with a null
    assert types[(10, "bt")] == ("bool", None)
    assert types[(10, "bn")] == ("object", "categorical")  # booleans with a null
    assert types[(10, "lk")] == ("object", "categorical")  # look-alikes stay text
    assert types[(10, "dt")] == ("object", "categorical")  # dates are never parsed
    assert types[(10, "allnull")] == ("float64", "numeric")
    assert types[(8, "p")] == ("object", "categorical")  # header only


def test_stats_and_top_values(parsed):
    cells = C.with_null_tokens(T.fields(T.records(parsed)))
    types = C.infer_types(cells, T.columns(parsed))
    stats = {(r.upload_id, r.column_name): r for r in C.numeric_stats(cells, types).collect()}
    f = stats[(10, "f")]
    assert f["count"] == 3 and f["mean"] is None and f["max"] is None and f["min"] == -2000.0
    assert stats[(10, "allnull")]["count"] == 0 and stats[(10, "allnull")]["mean"] is None
    assert stats[(10, "n")]["count"] == 2 and stats[(10, "n")]["mean"] == 2.0
    top = {(r.upload_id, r.column_name, r.rank): (r.value, r.n) for r in C.top_values(cells, types).collect()}
    assert top[(10, "bn", 1)] == ("False", 1) and top[(10, "bn", 2)] == ("True", 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_plain_python(spark, sf001, odd, folder):
    d = sf001 if folder == "sf0.01" else odd
    bodies = duckdb.sql(f"SELECT upload_id, file_key, body FROM '{d}/csv_bodies.parquet'").fetchall()
    want = ref.profile(bodies)
    for name, rows in want.items():
        df = getattr(Q, name)(spark, d)
        if name == "csv_rejected_bodies":
            df = df.select("upload_id")
        diffs = diff_rows(df.collect(), rows)
        assert not diffs, name + "\n" + "\n".join(diffs)


def test_profile_stored_csv_files(spark, scratch):
    import json
    import os

    root, bucket = f"{scratch}/csv-objects", f"{scratch}/csv-bucket"
    for _, key, body in BODIES:
        os.makedirs(f"{root}/raw-data", exist_ok=True)
        with open(f"{root}/raw-data/{key}", "w", encoding="utf-8", newline="") as out:
            out.write(body)
    reps = {r.file: r for r in Q.profile_csv_files(spark, root, bucket).collect()}
    assert "raw-data/empty.csv" not in reps and "raw-data/long.csv" not in reps
    t = reps["raw-data/types.csv"]
    assert t.result_key == "reports/types_results.json"
    assert t.numeric_columns == ["i", "f", "n", "allnull"] and "bt" not in t.categorical_columns
    saved = json.load(open(f"{bucket}/{t.result_key}", encoding="utf-8"))
    assert saved["total_rows"] == 3 and saved["numeric_summary"]["i"]["50%"] == 1.0


def test_quotes_inside_fields_are_text(spark):
    from tableprism.sources.csv_text import parse_bodies
    bodies = ['a,b\npipe,5" wide\nx,y', 'a,b\n5",1\n6",2', 'a\n"x"y', 'a,b\n"open,1\n2,3', 'a,b\n"p ""q"", r\ns",2']
    rows = parse_bodies(spark.createDataFrame([(i, "k", b) for i, b in enumerate(bodies)], "upload_id long, file_key string, body string")).collect()
    got = {r.upload_id: r.data if r.reason is None else r.reason for r in rows}
    assert got == {0: [["pipe", '5" wide'], ["x", "y"]], 1: [['5"', "1"], ['6"', "2"]], 2: [["xy"]], 3: "unbalanced quote", 4: [['p "q", r\ns', "2"]]}


def test_one_file_with_clashing_names_does_not_stop_the_others(spark):
    """Numbering the header a,a,a.1 gives a.1 twice; both made-up bodies must get their report."""
    bodies = spark.createDataFrame([(1, "clash.csv", "a,a,a.1\n1,2,x\n3,4,y\n"), (2, "plain.csv", "b,c\n1,z\n")], "upload_id bigint, file_key string, body string")
    got = {r.file: r for r in Q.body_reports(T.parse_bodies(bodies)).collect()}
    assert got["clash.csv"].columns == ["a", "a.1", "a.1.1"] and got["clash.csv"].numeric_summary["a.1"]["max"] == 4
    assert got["clash.csv"].categorical_summary == {"a.1.1": {"x": 1, "y": 1}} and got["plain.csv"].total_rows == 1


def test_grid_pages_match_plain_python(spark, sf001):
    want = []
    for r in spark.read.parquet(f"{sf001}/csv_bodies.parquet").collect():
        names, rows = ref.parse(r.body) or ((), ())
        rows = [[ref.nulled(v) for v in row] for row in rows]
        roles = [ref.role(ref.dtype([row[i] for row in rows], len(rows))) for i in range(len(names))]
        numeric, text = ([i for i, t in enumerate(roles) if t == role] for role in ("numeric", "categorical"))
        if numeric and text:
            shown = [(no, row) for no, row in enumerate(rows, 1) if row[numeric[0]] and float(row[numeric[0]]) >= 10 and "1" in (row[text[0]] or "")]
            shown.sort(key=lambda x: (x[1][numeric[-1]] is None, -float(x[1][numeric[-1]] or 0), x[0]))
            want += [(r.upload_id, at // 20, at + 1, no, row) for at, (no, row) in enumerate(shown)]
    assert want and not diff_rows(Q.csv_grid_pages(spark, sf001).collect(), want)


def test_grid_orders_large_whole_numbers(spark):
    """Both made-up numbers are the same double."""
    body = "id,name\n9007199254740992,x1\n9007199254740993,y1\n,z1\n5,w1\n"
    parsed = T.parse_bodies(spark.createDataFrame([(1, "f.csv", body), (2, "g.csv", body.replace("\n,z1", ""))], "upload_id bigint, file_key string, body string"))
    cells = C.with_null_tokens(T.fields(T.records(parsed)))
    rows = grid_pages(T.records(parsed), C.infer_types(cells, T.columns(parsed)), [("categorical", 0, "contains", "1")], ("numeric", 0), size=2).collect()
    assert [(r.position, r.page, r.record_no) for r in sorted(rows) if r.upload_id == 2] == [(1, 0, 2), (2, 0, 1), (3, 1, 3)]
    assert [r.record_no for r in sorted(rows, key=lambda r: r.position) if r.upload_id == 1][-2:] == [4, 3]


def test_correlations_are_computed_within_each_body(spark):
    body = "a,t,b,k\n1,x,2,0.7\n2,y,1,0.7\n3,z,5,0.7\n100,u,,\n,v,7,0.1\n"
    parsed = T.accepted(T.parse_bodies(spark.createDataFrame([(1, "f.csv", body)], "upload_id long, file_key string, body string")))
    types = C.infer_types(C.with_null_tokens(T.fields(T.records(parsed))), T.columns(parsed))
    types = materialize(types, "types")
    found = C.correlations(parsed, types)
    assert "posexplode(data" not in found._jdf.queryExecution().executedPlan().toString()
    r = {(x.column_a, x.column_b): x.corr for x in found.collect()}
    assert len(r) == 9 and r["a", "b"] == r["b", "a"] == pytest.approx(0.720577, abs=1e-6)
    assert r["a", "a"] == pytest.approx(1.0) and r["a", "k"] == 0.0
