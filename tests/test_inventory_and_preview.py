"""The object lister on a folder built here, and stable global ranking."""

import os

from pyspark.sql import functions as F

from tableprism.operators.preview import preview_page, preview_sort
from tableprism.operators.ranking import global_row_number
from tableprism.sources.listing import list_objects


def test_lists_empty_hidden_and_nested_files(spark, scratch):
    root = f"{scratch}/listing"
    files = {"a/b/c.txt": b"abc", "_SUCCESS": b"", "a/.hidden": b"x", "reports/x_results.json/part-0.json": b"{}",
             "reports/empty.json": b"", "top.csv": "é,1\n".encode()}
    for key, data in files.items():
        os.makedirs(os.path.dirname(f"{root}/{key}"), exist_ok=True)
        with open(f"{root}/{key}", "wb") as out:
            out.write(data)
    got = {r.key: r.size for r in list_objects(spark, root).collect()}
    assert got == {k: len(v) for k, v in files.items()}
    assert list_objects(spark, "file:" + root).where(F.col("modified").isNull()).count() == 0


def test_global_ranks_do_not_depend_on_partitioning(spark):
    vals = [(i, float((i * 37) % 11) if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(vals, "row_no long, price double")
    want = sorted(vals, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    for parts in (1, 3, 8):
        got = preview_sort(df.repartition(parts), "price", False, ["row_no"]).orderBy("rank").collect()
        assert [(r.row_no, r.price) for r in got] == want
        page = preview_page(df.repartition(parts), "price", False, ["row_no"], 2, 20).orderBy("rank").collect()
        assert [r.row_no for r in page] == [r[0] for r in want[40:60]]
    ranked = global_row_number(df.repartition(5), [F.col("row_no").desc()]).collect()
    assert sorted((r.rank, r.row_no) for r in ranked) == [(i + 1, 199 - i) for i in range(200)]


def test_report_freshness_statuses(spark):
    import datetime as dt

    from tableprism.operators.inventory import report_freshness

    t = dt.datetime(2025, 3, 1, 12, 0, 0)
    # made up for the test: three uploads, a fresh report folder, a stale report, none for the third
    current = spark.createDataFrame([("raw-data/a.csv", 1, t), ("raw-data/d/b.csv", 2, t), ("raw-data/c.csv", 3, t),
                                     ("raw-data/x.txt", 4, t)], "file_key string, upload_id bigint, uploaded_at timestamp")
    listing = spark.createDataFrame(
        [("reports/a_results.json/part-0.json", 10, t + dt.timedelta(minutes=5)),
         ("reports/a_results.json/_SUCCESS", 0, t + dt.timedelta(minutes=6)),
         ("reports/d/b_results.json", 10, t - dt.timedelta(days=1)),
         ("reports/c_results.json.bak", 10, t + dt.timedelta(days=1))], "key string, size bigint, modified timestamp")
    got = {r.file_key: (r.result_key, r.status) for r in report_freshness(current, listing).collect()}
    assert got == {"raw-data/a.csv": ("reports/a_results.json", "fresh"),
                   "raw-data/d/b.csv": ("reports/d/b_results.json", "stale"),
                   "raw-data/c.csv": ("reports/c_results.json", "missing")}
