"""The activity feed kept current as the append-only table grows.

Each micro-batch keeps its own newest ``n`` entries (a per-task top-n, so a
large batch never gathers in one place), unions them with the previous
snapshot and keeps the newest ``n`` by ``seq``. State is the ``n``-row
snapshot; no watermark is needed because an entry either ranks among the
newest ``n`` or never will.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableprism.operators.logs import latest_events
from tableprism.operators.ranking import top_rows
from tableprism.streaming import snapshots

FEED_TRIGGER = {"processingTime": "3 seconds"}
SNAPSHOT = "feed"


def refresh(batch: DataFrame, batch_id: int, root: str, n: int = 30) -> None:
    """One micro-batch: merge the batch's newest entries into the snapshot."""
    spark = batch.sparkSession
    newest = top_rows(batch.select("seq", "ts", "msg"), [F.col("seq").desc()], n).select("seq", "ts", "msg")
    prev = snapshots.previous(spark, root, batch_id, SNAPSHOT)
    cand = newest if prev is None else newest.unionByName(prev.select("seq", "ts", "msg"))
    snapshots.write(latest_events(cand.dropDuplicates(["seq"]), n), root, batch_id, SNAPSHOT)


def start(activity: DataFrame, root: str, checkpoint: str, n: int = 30,
          trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the newest ``n`` entries of the ``activity`` stream under ``root``.

    ``trigger`` defaults to a 3-second refresh; pass ``{"availableNow": True}``
    to process what has arrived and stop.
    """
    return (activity.writeStream.foreachBatch(lambda df, bid: refresh(df, bid, root, n))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or FEED_TRIGGER)).start())


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current snapshot: ``rank, seq, ts, time, msg``."""
    snap = snapshots.latest(spark, root, SNAPSHOT)
    if snap is None:
        return spark.createDataFrame([], "rank int, seq bigint, ts timestamp, time string, msg string")
    return snap.select("rank", "seq", "ts", "time", "msg")
