"""The function-metrics log tail kept current as log events arrive.

Two stages, both restartable from the query checkpoint:

1. Per stream, a stateful step (``applyInPandasWithState``) keeps the
   stream's latest ``per_stream`` events by ``(ts, seq)``. Only streams that
   receive events in a batch are touched, and each emits its new tail. Late
   events and repeated deliveries merge into the same state: an event that
   has once fallen out of a tail can never re-enter it.
2. ``foreachBatch`` keeps the leading ``streams`` streams. A stream's latest
   time only grows, so the new leaders are the best of the old leaders and
   the streams touched now; their tails are the emitted ones, or the stored
   ones for untouched leaders. The leaders' rows (at most
   ``streams * per_stream``) are the whole snapshot, from which the cleaned
   tail is published after every trigger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tableprism.operators.logs import MESSAGE_WIDTH, clean_message
from tableprism.operators.ranking import top_rows
from tableprism.functions.timefmt import utc_hms
from tableprism.streaming import snapshots

TAIL_SCHEMA = "stream string, seq bigint, ts_us bigint, message string, last_us bigint"
STATE_SCHEMA = "seqs array<bigint>, ts_us array<bigint>, messages array<string>"
LEADERS, TAIL = "leaders", "tail"
TAIL_TRIGGER = {"processingTime": "3 seconds"}


def _keep_latest(per_stream: int):
    def run(key, frames, state):
        import pandas as pd

        def latest(*parts):
            events = pd.concat(parts, ignore_index=True).drop_duplicates("seq")
            return events.sort_values(["ts_us", "seq"], ascending=False).head(per_stream)

        # cut after every frame, so that a stream with very many events never lies in memory whole
        kept = reduce(latest, (f[["seq", "ts_us", "message"]] for f in frames))
        if state.exists:
            seqs, ts, msgs = state.get
            kept = latest(kept, pd.DataFrame({"seq": list(seqs), "ts_us": list(ts), "message": list(msgs)}))
        else:
            kept = latest(kept)
        state.update((kept["seq"].tolist(), kept["ts_us"].tolist(), kept["message"].tolist()))
        yield kept.assign(stream=key[0], last_us=int(kept["ts_us"].max()))[
            ["stream", "seq", "ts_us", "message", "last_us"]]
    return run


def stream_tails(events: DataFrame, group: str, per_stream: int = 15) -> DataFrame:
    """Streaming updates of each touched stream's tail (``TAIL_SCHEMA``) for log ``group``."""
    picked = events.where(F.col("log_group") == group).select(
        "stream", "seq", F.unix_micros("ts").alias("ts_us"), "message")
    return picked.groupBy("stream").applyInPandasWithState(
        _keep_latest(per_stream), TAIL_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def tail_view(leaders: DataFrame, limit: int = 25, width: int = MESSAGE_WIDTH) -> DataFrame:
    """The published tail from the leaders' rows: cleaned, blank lines dropped, by stream then time."""
    rows = leaders.select("stream_rank", "stream", "seq", F.timestamp_micros("ts_us").alias("ts"), "message")
    cleaned = rows.select("stream_rank", "stream", "seq", "ts", utc_hms(F.col("ts")).alias("time"),
                          clean_message(F.col("message"), width).alias("message")).where(F.length("message") > 0)
    ordered = top_rows(cleaned, [F.col("stream_rank").asc(), F.col("ts").asc(), F.col("seq").asc()], limit)
    return ordered.select("position", "stream_rank", "stream", "seq", "ts", "time", "message")


def refresh(batch: DataFrame, batch_id: int, root: str, streams: int = 3, limit: int = 25) -> None:
    """One micro-batch: update the leading streams and publish their tail."""
    spark = batch.sparkSession
    # the batch is read twice below; persisting it keeps the stateful step from running twice
    batch = batch.persist()
    prev = snapshots.previous(spark, root, batch_id, LEADERS)
    cand = batch
    if prev is not None:
        stale = prev.drop("stream_rank").join(batch.select("stream").distinct(), "stream", "left_anti")
        cand = batch.unionByName(stale)
    latest_per = cand.groupBy("stream").agg(F.max("last_us").alias("_last"))
    ranked = top_rows(latest_per, [F.col("_last").desc(), F.col("stream").asc()], streams, name="stream_rank")
    # At most ``streams * per_stream`` rows: one partition is enough for the two small writes. They are shuffled to it,
    # since coalescing would run the steps before for all partitions in one task, with the buffers of each.
    leaders = cand.join(F.broadcast(ranked.select("stream", "stream_rank")), "stream").repartition(1)
    snapshots.write(leaders, root, batch_id, LEADERS)
    batch.unpersist()
    snapshots.write(tail_view(snapshots.current(spark, root, batch_id, LEADERS), limit), root, batch_id, TAIL)


def start(events: DataFrame, group: str, root: str, checkpoint: str, streams: int = 3, per_stream: int = 15,
          limit: int = 25, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the log tail of ``group`` from the ``events`` stream under ``root``."""
    tails = stream_tails(events, group, per_stream)
    return (tails.writeStream.outputMode("update")
            .foreachBatch(lambda df, bid: refresh(df, bid, root, streams, limit))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or TAIL_TRIGGER)).start())


def published_tail(spark: SparkSession, root: str) -> DataFrame:
    """The tail published by the newest batch: ``position, stream_rank, stream, seq, ts, time, message``."""
    tail = snapshots.latest(spark, root, TAIL)
    if tail is None:
        return spark.createDataFrame([], "position int, stream_rank int, stream string, seq bigint, ts timestamp, "
                                         "time string, message string")
    return tail.select("position", "stream_rank", "stream", "seq", "ts", "time", "message")
