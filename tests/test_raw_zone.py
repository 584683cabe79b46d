"""The raw zone: upserts store only what is new; CSV landing keeps text unchanged."""

import glob
import os

from pyspark.sql import functions as F

from compare import diff_rows
from tableprism.operators import uploads as U
from tableprism.plans import order_files
from tableprism.sources import raw_zone
from tableprism.sources.tables import ORDER_COLUMNS, read_table


def _mtimes(path):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/rows/load=*/*.parquet")}


def test_upsert_stores_only_new_uploads(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    uploads, records = read_table(spark, tables, "uploads"), read_table(spark, tables, "order_records")
    cols = ("upload_id", "file_key", "row_no", *ORDER_COLUMNS)
    path = f"{scratch}/upsert/current_order_rows"
    with_rows = uploads.join(records.select("upload_id").distinct(), "upload_id", "left_semi")
    newest = with_rows.agg(F.max_by("upload_id", F.struct("uploaded_at", "upload_id"))).collect()[0][0]
    early = uploads.where(F.col("upload_id") != newest)
    raw_zone.upsert_table(spark, U.current_rows(early, records).select(*cols), U.current_uploads(early), path)
    before = _mtimes(path)
    added = raw_zone.upsert_table(spark, U.current_rows(uploads, records).select(*cols), U.current_uploads(uploads), path)
    assert [r.upload_id for r in added.collect()] == [newest]
    after = _mtimes(path)
    assert before and all(after.get(f) == t for f, t in before.items())
    new = spark.read.parquet(*(after.keys() - before.keys()))
    assert {r.upload_id for r in new.select("upload_id").distinct().collect()} == {newest}
    got = raw_zone.read_current(spark, path).select(*cols).collect()
    want = U.current_rows(uploads, records).select(*cols).collect()
    assert not diff_rows(got, want)
    raw_zone.upsert_table(spark, U.current_rows(uploads, records).select(*cols), U.current_uploads(uploads), path)
    assert _mtimes(path) == after


def test_upload_without_rows_removes_earlier_rows(spark, scratch):
    path = f"{scratch}/upsert/emptied"
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "upload_id long, file_key string, row_no long")

    def state(current):
        raw_zone.upsert_table(spark, rows.where(F.col("upload_id").isin([v for _, v in current])),
                              spark.createDataFrame(current, "file_key string, upload_id long"), path)
        return sorted(tuple(r) for r in raw_zone.read_current(spark, path).select("file_key", "upload_id").collect())

    assert state([("a", 1), ("b", 2)]) == [("a", 1), ("b", 2)]
    assert state([("a", 3), ("b", 2)]) == [("b", 2)]
    assert state([("a", 3), ("b", 4)]) == []
    assert state([("a", 1), ("b", 4)]) == [("a", 1)]


READ = "order_id bigint, product string, category string, quantity bigint, price double, city string, order_date string, note string"


def _landed(spark, folder):
    return spark.read.options(header="true", multiLine="true", escape='"').schema(READ).csv(folder)


def test_landed_csv_reads_back(spark, data_dir, scratch):
    tables, root = f"{data_dir}/sf0.001", f"{scratch}/land"
    written = {r.file_key: r.rows_written for r in order_files.raw_ingest(spark, tables, root).collect()}
    assert written and sum(written.values()) == order_files.current_rows(spark, tables).count()
    assert all(os.path.isdir(f"{root}/{key}") for key in written)
    # every file costs time where there are very many datasets
    assert all(name.startswith("part-") for key in written for name in os.listdir(f"{root}/{key}"))
    got = _landed(spark, [f"{root}/{key}" for key in written]).select(*ORDER_COLUMNS).collect()
    want = order_files.current_rows(spark, tables).select(
        *[F.when(F.col(c) != "", F.col(c)) if c in ("product", "category", "city", "order_date", "note")
          else F.col(c) for c in ORDER_COLUMNS]).collect()
    assert not diff_rows(got, want)


def test_landing_replaces_a_dataset_whole(spark, scratch):
    root = f"{scratch}/replace"

    def land(rows):
        raw_zone.write_csv_files(spark.createDataFrame(rows, "file_key string, row_no long, note string").repartition(3), root, ["note"])

    def notes(key):
        return [r.note for r in spark.read.csv(f"{root}/{key}", header=True).collect()]

    land([("raw-data/a b.csv", i, f"old {i}") for i in range(50)] + [("raw-data/x/é.csv", 1, "kept")])
    land([("raw-data/a b.csv", 1, "new")])
    assert notes("raw-data/a b.csv") == ["new"] and notes("raw-data/x/é.csv") == ["kept"]
    assert sorted(f.name for f in os.scandir(root) if not f.name.startswith("_replaced-")) == ["raw-data"]
