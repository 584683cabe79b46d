"""Column dependencies, record keys, merged CSV profiles, stored report tiles and the report backlog, against plain Python.

Rows, files and log lines are made up here.
"""

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import csv_reference as ref
import pytest

from compare import diff_rows
from tableprism.operators import dependencies
from tableprism.operators.dependencies import column_dependencies, minimal_keys
from tableprism.plans import backlog, csv_uploads, report_archive

UPLOADS = "upload_id long, file_key string, uploaded_at timestamp, size_bytes long, compute_mode string, content_type string"
BODIES = "upload_id long, file_key string, body string"
ORDERS = "upload_id long, file_key string, row_no long, order_id long, product string, category string, quantity long, price double, city string, order_date string, note string"


def at(second):
    return dt.datetime(2025, 1, 1, 0, 0, second, tzinfo=dt.timezone.utc)


def store(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_dependencies(spark):
    rng = random.Random(4)
    long = "x" * 70
    rows = [(rng.choice("fg"), rng.choice(["a", "A", "", None, long, long + "y"]), rng.choice([0.0, -0.0, 1.5, math.nan, math.inf, None]), rng.choice([1, 2, None])) for _ in range(200)]
    rows += [("none", None, 1.0, 1), ("none", None, 2.0, 1)]
    want = []
    for f in ("f", "g", "none"):
        mine = [(t, None if x is None or math.isnan(x) else x, n) for g, t, x, n in rows if g == f]
        for i, j in [(i, j) for i in range(3) for j in range(3) if i != j]:
            both = [(r[i], r[j]) for r in mine if r[i] is not None and r[j] is not None]
            most = defaultdict(Counter)
            for a, b in both:
                most[a][b] += 1
            kept = sum(max(c.values()) for c in most.values())
            want.append((f, "txn"[i], "txn"[j], len(both), len(most), kept, kept / len(both) if both else None))
    got = column_dependencies(spark.createDataFrame(rows, "f string, t string, x double, n long"), "f", ["t", "x", "n"]).collect()
    assert not diff_rows(got, want)


def brute_force_keys(records):
    """All smallest sets of positions without a repeated combination."""
    found = []
    for size in range(1, len(records[0]) + 1):
        for s in combinations(range(len(records[0])), size):
            if not any(set(k) <= set(s) for k in found) and len({tuple(r[p] for p in s) for r in records}) == len(records):
                found.append(s)
    return found


def test_minimal_keys(spark):
    rng = random.Random(5)
    groups = {g: [[rng.choice(["a", "b", None, "c" * 80]) for _ in range(6)] for _ in range(rng.randint(2, 25))] for g in range(12)}
    groups[50] = [["a", None], ["a", None]]  # a repeated record
    groups[51] = [["0", "0", "0"], ["0", "0", "1"], ["0", "1", "0"], ["1", "0", "0"]]  # only all columns together
    rows = [(g, r) for g, rs in groups.items() for r in rs]
    got = minimal_keys(spark.createDataFrame(rows, "g long, r array<string>"), "g", "r").collect()
    want = [(g, k) for g, rs in groups.items() for k in brute_force_keys(rs)]
    assert sorted((r.g, tuple(r.positions)) for r in got) == sorted(want)
    assert {k for g, k in want if g == 51} == {(0, 1, 2)} and not any(g == 50 for g, _ in want)
    assert minimal_keys(spark.createDataFrame([], "g long, r array<string>"), "g", "r").count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_record_keys_of_csv_bodies(spark, tables, request):
    folder = request.getfixturevalue(tables)
    want = []
    for r in spark.read.parquet(f"{folder}/csv_bodies.parquet").collect():
        names, data = ref.parse(r.body) or ((), ())
        if len(data) > 1:
            want += [(r.upload_id, ",".join(map(str, k)), [names[p] for p in k], len(k)) for k in brute_force_keys([[ref.nulled(v) for v in row] for row in data])]
    assert want and not diff_rows(csv_uploads.csv_record_keys(spark, folder).collect(), want)


def merged(uploads, bodies):
    """Expected columns of each set of current files with one header."""
    newest = {}
    for u in uploads:
        newest[u[1]] = max(newest.get(u[1], (u[2], u[0])), (u[2], u[0]))
    current = {upload: key for key, (_, upload) in newest.items()}
    sets = defaultdict(list)
    for upload, _, body in bodies:
        parsed = ref.parse(body) if upload in current else None
        if parsed:
            sets[tuple(parsed[0])].append((current[upload], parsed[1]))
    for names, files in sets.items():
        rows = [[ref.nulled(v) for v in r] for _, data in files for r in data]
        for pos, name in enumerate(names):
            column = [r[pos] for r in rows]
            values = [v for v in column if v is not None]
            kind = ref.dtype(column, len(rows))
            stats, top = (None,) * 8, (None, None)
            if ref.role(kind) == "numeric":
                stats = ref.describe([float(v) for v in values])
            elif ref.role(kind) == "categorical" and values:
                if all(v in ref.BOOLS for v in values):
                    values = [v.capitalize() for v in values]
                top = min(Counter(values).items(), key=lambda kv: (-kv[1], kv[0]))
            yield (min(k for k, _ in files), pos, name, len(files), len(rows), len(column) - sum(v is not None for v in column), kind, ref.role(kind), *stats, *top)


@pytest.mark.parametrize("tables", ["small", "sf001", "odd"])
def test_merged_profiles(spark, tables, request, tmp_path):
    if tables == "small":
        folder = str(tmp_path)
        texts = [(1, "b.csv", "n,t,u\n1,x,true\n"), (2, "b.csv", "n,t,u\n1,x,true\n2,y\n"), (3, "a.csv", "n,t,u\n2.5,x,FALSE\n"), (4, "c.csv", "n,t,u\n"), (5, "d.csv", "t,n,u\n1,x,true\n"),
                 (6, "e.csv", 'n,t,u\n"1'), (7, "f.csv", "only\n"), (8, "g.csv", "")]
        store(spark, folder, uploads=([(i, k, at(i), 1, "remote", None) for i, k, _ in texts] + [(9, "h.csv", at(9), 1, None, None)], UPLOADS), csv_bodies=(texts, BODIES))
    else:
        folder = request.getfixturevalue(tables)
    uploads = spark.read.parquet(f"{folder}/uploads.parquet").select("upload_id", "file_key", "uploaded_at").collect()
    bodies = spark.read.parquet(f"{folder}/csv_bodies.parquet").select("upload_id", "file_key", "body").collect()
    want = list(merged([tuple(u) for u in uploads], [tuple(b) for b in bodies]))
    assert want and not diff_rows(csv_uploads.merged_csv_profiles(spark, folder).collect(), want)


def test_report_tiles_of_a_key_prefix(spark, tmp_path):
    whole = json.dumps({"total_rows": 3, "total_columns": 2, "numeric_columns": ["a"]})
    files = {"reports/orders.json": whole, "reports/or/reports/_x.json": whole, "reports/or/cut.json": whole[:-3], "reports/or/empty.json": "", "reports/or/two.json": whole * 2,
             "reports/other.json": whole, "reports/or/big.JSON": whole, "raw-data/reports/or.json": whole}
    for key, body in files.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_text(body)
    (tmp_path / "reports/or/bytes.json").write_bytes(b'{"file": "\xff"}')
    got = report_archive.stored_report_tiles(spark, str(tmp_path), "reports/or").collect()
    tiles, none = (True, 3, 2, 1, 0), (False,) + (None,) * 4
    assert {r.key: tuple(r)[1:] for r in got} == {
        "reports/orders.json": ("orders.json", len(whole), *tiles), "reports/or/reports/_x.json": ("or/_x.json", len(whole), *tiles),
        "reports/or/cut.json": ("or/cut.json", len(whole) - 3, *none), "reports/or/empty.json": ("or/empty.json", 0, *none),
        "reports/or/two.json": ("or/two.json", 2 * len(whole), *none), "reports/or/bytes.json": ("or/bytes.json", 13, *none)}
    assert report_archive.stored_report_tiles(spark, str(tmp_path), "reports/none").count() == 0


def test_backlog_saves_only_missing_reports(spark, tmp_path):
    run = "0a1b2c3d-0000-1111-2222-33334444555{}"
    sent = [(1, "raw-data/rows.csv", "remote"), (2, "raw-data/text.csv", "remote"), (3, "raw-data/bad.csv", None), (4, "raw-data/done.csv", "remote"), (5, "raw-data/here.csv", "local"),
            (6, "raw-data/no-content.csv", "remote"), (7, "raw-data/UPPER.CSV", "remote"), (8, "raw-data/again.csv", "remote"), (9, "raw-data/again.csv", "remote")]
    told = [f"BEGIN run {run.format(1)}", 'event in: {"key": "raw-data/text.csv"}', "processing failed: memory", f"FINISH run {run.format(1)}",
            f"BEGIN run {run.format(2)}", 'event in: {"key": "raw-data/done.csv"}', "profile stored at s3://b/reports/done_results.json"]
    order = (7, "p", "c", 1, 2.0, "x", "2025-01-01", None)
    texts = [(i, k, "n,t\n1,x\n" if i != 3 else "n\n1,2\n") for i, k, _ in sent if i != 6]
    store(spark, f"{tmp_path}/tables", uploads=([(i, k, at(i), 1, mode, None) for i, k, mode in sent], UPLOADS), csv_bodies=(texts, BODIES),
          order_records=([(1, "raw-data/rows.csv", 1, *order), (1, "raw-data/rows.csv", 1, *order), (1, "raw-data/rows.csv", 2, *order)], ORDERS),
          run_log=([(n, "s", at(20 + n), at(50), m) for n, m in enumerate(told)], "seq long, stream string, ts timestamp, ingested_at timestamp, message string"))
    kept = tmp_path / "bucket/reports/done_results.json"
    kept.parent.mkdir(parents=True)
    kept.write_text("earlier")
    got = {r.upload_id: tuple(r)[1:] for r in backlog.profile_backlog(spark, f"{tmp_path}/tables", f"{tmp_path}/bucket").collect()}
    numbers, words = ["order_id", "quantity", "price"], ["product", "category", "city", "order_date", "note"]
    assert got == {1: ("raw-data/rows.csv", 0, "stored", "reports/rows_results.json", 2, 8, numbers, words),
                   2: ("raw-data/text.csv", 1, "stored", "reports/text_results.json", 1, 2, ["n"], ["t"]),
                   3: ("raw-data/bad.csv", 0, "rejected", None, None, None, None, None),
                   9: ("raw-data/again.csv", 0, "stored", "reports/again_results.json", 1, 2, ["n"], ["t"])}
    assert {p.name for p in kept.parent.iterdir() if p.suffix == ".json"} == {f"{n}_results.json" for n in ("rows", "text", "again", "done")}
    assert kept.read_text() == "earlier" and json.loads((kept.parent / "text_results.json").read_text())["total_rows"] == 1


def test_dependencies_shuffle_rows_once_and_large_groups_agree(spark, monkeypatch):
    rows = spark.range(300).selectExpr("if(id < 200, 'big', 'small') as g", "id % 7 as a", "cast(id % 3 as string) as b",
                                       "if(id % 5 = 0, null, id) as c")
    whole = dependencies.column_dependencies(rows, "g", ["a", "b", "c"])
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    monkeypatch.setattr(dependencies, "WHOLE_GROUP", 150)
    divided = dependencies.column_dependencies(rows, "g", ["a", "b", "c"])
    assert len(whole.collect()) == 12 and sorted(map(tuple, whole.collect())) == sorted(map(tuple, divided.collect()))
