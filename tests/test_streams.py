"""Streaming jobs: restarted and late-arriving input gives the batch result."""

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from tableprism.plans import logs, order_files, streams
from tableprism.sources.tables import read_table
from tableprism.streaming import feed, log_tail, snapshots

SF = "sf0.001"


def _land(df, folder, name, part_col, cuts):
    """Write ``df`` as successive files of ``folder/name.parquet``, split at ``cuts`` of ``part_col``."""
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(part_col) >= lo)
        if hi is not None:
            cond = cond & (F.col(part_col) < hi)
        parts.append(df.where(cond).coalesce(1))
    return parts


def _append(part, folder, name):
    part.write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_feed_survives_restart_and_replay(spark, data_dir, scratch):
    src, root = f"{scratch}/feed-src", f"{scratch}/feed-run"
    activity = read_table(spark, f"{data_dir}/{SF}", "activity_feed")
    cuts = list(activity.selectExpr("percentile(seq, array(0.4, 0.8))").collect()[0][0])
    parts = _land(activity, src, "activity_feed", "seq", cuts)
    _append(parts[0], src, "activity_feed")
    _append(parts[1], src, "activity_feed")
    streams.latest_events_stream(spark, src, root).count()
    _append(parts[2], src, "activity_feed")
    got = streams.latest_events_stream(spark, src, root).collect()
    want = logs.latest_events(spark, f"{data_dir}/{SF}").collect()
    assert len(want) == 30 and not diff_rows(got, want)
    replay = f"{scratch}/feed-replay"
    feed.refresh(parts[0], 0, replay)
    feed.refresh(parts[2], 1, replay)
    once = feed.snapshot(spark, replay).collect()
    feed.refresh(parts[2], 1, replay)
    assert not diff_rows(feed.snapshot(spark, replay).collect(), once)


def test_a_lost_snapshot_stops_the_feed(spark, data_dir, scratch):
    activity = read_table(spark, f"{data_dir}/{SF}", "activity_feed")
    with pytest.raises(FileNotFoundError):
        feed.refresh(activity, 7, f"{scratch}/feed-lost")


def test_log_tail_survives_restart_with_late_and_repeated_events(spark, data_dir, scratch):
    src, root = f"{scratch}/logs-src", f"{scratch}/logs-run"
    events = read_table(spark, f"{data_dir}/{SF}", "log_events")
    cuts = [r for r in events.selectExpr("percentile(unix_micros(ingested_at), array(0.5))").collect()[0][0]]
    arrived = events.withColumn("_arr", F.unix_micros("ingested_at"))
    first, second = _land(arrived, src, "log_events", "_arr", cuts)
    _append(first.drop("_arr"), src, "log_events")
    streams.log_tail_stream(spark, src, root).count()
    _append(second.drop("_arr"), src, "log_events")
    _append(first.drop("_arr").limit(50), src, "log_events")  # a redelivered page
    got = streams.log_tail_stream(spark, src, root).collect()
    want = logs.log_tail(spark, f"{data_dir}/{SF}").collect()
    assert want and not diff_rows(got, want)


def test_leading_streams_are_not_gathered_by_one_task(spark, scratch, monkeypatch):
    plans, write = [], snapshots.write

    def watched(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args)

    monkeypatch.setattr(snapshots, "write", watched)
    batch = spark.createDataFrame([("a", 1, 10, "one", 20), ("a", 2, 20, "two", 20), ("b", 3, 5, "three", 5)], log_tail.TAIL_SCHEMA)
    log_tail.refresh(batch, 0, f"{scratch}/leaders")
    assert [r.message for r in log_tail.published_tail(spark, f"{scratch}/leaders").orderBy("position").collect()] == ["one", "two", "three"]
    assert len(plans) == 2 and "Coalesce 1" not in plans[0]


def test_incremental_profiles_with_rows_before_uploads(spark, data_dir, scratch):
    src, root = f"{scratch}/prof-src", f"{scratch}/prof-run"
    tables = f"{data_dir}/{SF}"
    uploads = read_table(spark, tables, "uploads")
    records = read_table(spark, tables, "order_records")
    cut = uploads.selectExpr("percentile(upload_id, 0.5)").collect()[0][0]
    _append(uploads.where(F.col("upload_id") < cut).coalesce(1), src, "uploads")
    _append(records.coalesce(1), src, "order_records")  # rows of later uploads arrive first
    streams.incremental_profile_uploads(spark, src, root).count()
    _append(uploads.where(F.col("upload_id") >= cut).coalesce(1), src, "uploads")
    got = streams.incremental_profile_uploads(spark, src, root).collect()
    want = order_files.profile_order_files(spark, tables).collect()
    assert want and not diff_rows(got, want)
