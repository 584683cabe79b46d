"""Ordered groups, log runs, upload histories, folders and listings, on small rows made up here."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tableprism.operators import inventory, ordered, runs, versions
from tableprism.sources.listing import list_objects

ID = "0a1b2c3d-0000-1111-2222-33334444555{}"


def at(second):
    return dt.datetime(2025, 1, 1, 0, 0, second, tzinfo=dt.timezone.utc)


def test_large_groups_are_ordered_across_tasks(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["big"] * 8 + ["small", None]), i, rng.choice([None, None, i])) for i in rng.sample(range(4000), 3000)]
    df = spark.createDataFrame(rows, "k string, at long, v long").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stretches = df.where("k = 'big'").repartitionByRange("k", "at").select(F.spark_partition_id()).distinct().count()
        numbered = {r.at: r.n for r in ordered.numbered(df, ["k"], [F.col("at")], "n").collect()}
        latest = {r.at: r.last for r in ordered.latest_before(df, ["k"], [F.col("at").desc()], "v", "last").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert stretches > 1 and len(numbered) == len(latest) == len(rows)
    for key in ("big", "small", None):
        mine = sorted(r for r in rows if r[0] == key) if key else sorted((r for r in rows if r[0] is None), key=lambda r: r[1])
        assert [numbered[i] for _, i, _ in mine] == list(range(1, len(mine) + 1))
        last = None
        for _, i, v in reversed(mine):
            assert latest[i] == last
            last = v if v is not None else last


def lines(spark, rows):
    return spark.createDataFrame([(seq, "s", at(t), m) for seq, t, m in rows], "seq long, stream string, ts timestamp, message string").repartition(3)


def test_runs_are_cut_at_their_markers(spark):
    a, b = ID.format(1), ID.format(2)
    log = [(1, 0, "frame loaded, shape=(9, 9)\n"), (2, 1, f"BEGIN run {a} build 1\n"), (4, 2, f"note: FINISH run {b} seen\n"),
           (3, 2, 'event in: {"bucket": "x", "key": "raw-data/\\u00df.csv"}\n'), (5, 3, "frame loaded, shape=(10, 3)\n"), (6, 3, "frame loaded, shape=(11, 3)\n"),
           (7, 4, "profile stored at s3://x/reports/ß_results.json\nmore"), (8, 5, f"FINISH run {a}\n"), (9, 6, "processing failed: after the end\n"),
           (10, 7, f"BEGIN run {a} build 1\n"), (11, 8, 'event in: {"key": "cut off'), (12, 9, "processing failed: \nstack"), (13, 9, f"BEGIN run {b}\n")]
    got = {r.begin_seq: r for r in runs.profiling_runs(lines(spark, log + log[4:8])).collect()}
    assert set(got) == {2, 10, 13}
    assert got[2][2:] == (a, got[2].started_at, "raw-data/ß.csv", 10, 3, "reports/ß_results.json", got[2].stored_at, None, "stored")
    assert (got[10].file_key, got[10].error, got[10].outcome) == (None, "", "failed")
    assert tuple(got[13])[4:] == (None,) * 6 + ("unfinished",)


def test_invocations_sum_their_attempts(spark):
    a, b = ID.format(1), ID.format(2)
    stats = f"STATS run {a}\telapsed=0.10ms\tcharged=1ms\tmem_limit=512MB\tmem_peak={{}}MB\t\n"
    log = [(1, 5, stats.format(9)), (2, 1, f"BEGIN run {a}"), (3, 0, f"BEGIN run {a}"), (4, 9, stats.format(7)), (5, 3, f"see BEGIN run {b}"), (6, 3, f"FINISH run {b}")]
    got = {r.request_id: tuple(r)[1:] for r in runs.invocations(lines(spark, log + log[:2])).collect()}
    assert got[a][0] == 2 and got[a][2:] == (None, 0.2, 2, 512, 9) and got[b][:2] == (0, None) and got[b][3:] == (None,) * 4 and set(got) == {a, b}


def test_runs_read_the_newest_upload_before_them(spark):
    uploads = spark.createDataFrame([(5, "f", at(10), "remote"), (4, "f", at(10), None), (6, "f", at(20), "local"), (7, "f", at(30), "remote"), (8, "g", at(1), None)],
                                    "upload_id long, file_key string, uploaded_at timestamp, compute_mode string")
    read = spark.createDataFrame([("f", at(9), None, "failed"), ("f", at(10), at(12), "stored"), ("f", at(19), at(11), "stored"), ("f", at(25), at(26), "stored"),
                                  ("f", at(31), None, "failed"), (None, at(9), None, "failed"), ("h", at(9), None, "failed")],
                                 "file_key string, started_at timestamp, stored_at timestamp, outcome string")
    got = {r.upload_id: (r.runs, r.failed_runs, r.wait_seconds, r.status) for r in versions.upload_turnaround(uploads, read).collect()}
    assert got == {5: (2, 0, 1.0, "reported"), 4: (0, 0, None, "replaced"), 7: (1, 1, None, "waiting"), 8: (0, 0, None, "waiting")}


def test_row_changes_between_versions(spark):
    nan = float("nan")
    uploads = spark.createDataFrame([(1, "f", at(1)), (2, "f", at(2)), (3, "f", at(3)), (4, "g", at(1))], "upload_id long, file_key string, uploaded_at timestamp")
    rows = [(1, 1, 10, "a", 1.0), (1, 2, 10, "b", nan), (1, 3, 11, None, 2.0), (1, 4, None, "n", 0.0), (1, 5, 12, "gone", 1.0),
            (3, 9, 10, "a", 1.0), (3, 10, 10, "c", nan), (3, 1, 11, None, 2.0), (3, 2, None, "n", 0.0), (3, 3, 10, "third", 5.0), (4, 1, 1, "x", 1.0)]
    records = spark.createDataFrame(rows + rows[5:7], "upload_id long, row_no long, order_id long, city string, price double")
    got = {(r.upload_id, r.previous_upload_id, r.change, r.row_no, r.order_id, tuple(r.changed_columns or ())) for r in
           versions.row_changes(uploads, records, "order_id", ["city", "price"]).collect()}
    # order 10 stands in rows 3, 9 and 10 now, and stood in rows 1 and 2 before
    assert got == {(3, 1, "changed", 3, 10, ("city", "price")), (3, 1, "changed", 9, 10, ("city", "price")), (3, 1, "added", 10, 10, ()),
                   (3, 1, "added", 2, None, ()), (3, 1, "removed", 4, None, ()), (3, 1, "removed", 5, 12, ())}


def test_folder_usage_counts_every_depth(spark):
    keys = ["a//b", "a/", "a/c", "top", "a/é/x/y", "a/c"]
    listing = spark.createDataFrame([(k, 10, at(i if k != "a/c" else 2)) for i, k in enumerate(keys)], "key string, size long, modified timestamp")
    got = {r.prefix: (r.depth, r.objects, r.total_bytes, r.direct_objects) for r in inventory.folder_usage(listing).collect()}
    assert got == {"": (0, 5, 50, 1), "a/": (1, 4, 40, 2), "a//": (2, 1, 10, 1), "a/é/": (2, 1, 10, 0), "a/é/x/": (3, 1, 10, 1)}


def test_listing_goes_down_all_levels(spark, scratch):
    root = f"{scratch}/listed"
    names = ["top", "a/_hidden", "a/b/c/.dot", "a/b/c/é x", "ab/y"]
    for name in names:
        os.makedirs(os.path.dirname(f"{root}/{name}") or root, exist_ok=True)
        with open(f"{root}/{name}", "w") as f:
            f.write(name)
    os.makedirs(f"{root}/none")

    def listed(prefix=""):
        return {r.key: r.size for r in list_objects(spark, root, prefix).collect()}

    assert listed() == {n: len(n.encode()) for n in names}
    assert set(listed("a")) == {"a/_hidden", "a/b/c/.dot", "a/b/c/é x", "ab/y"} and set(listed("a/b/c/é")) == {"a/b/c/é x"} and not listed("none/") and not listed("q/r")
