"""Function logs and the activity feed: cleaning, stream rankings and tails.

An event is identified by ``seq``; events delivered twice count once. Log
messages are shown stripped of leading and trailing Unicode white space, blank
ones dropped, cut to 300 characters, with the time of day in UTC.

Per-stream tails use rank filters, which Catalyst executes as a partial top-n
before the shuffle (``WindowGroupLimit``): the one long-lived stream holding
a large share of events sends at most n distinct events per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprism.functions.text import cut, strip_unicode
from tableprism.functions.timefmt import utc_hms
from tableprism.operators.ranking import top_rows

MESSAGE_WIDTH = 300


def distinct_events(logs: DataFrame, key: str = "seq") -> DataFrame:
    """Each event once (repeated deliveries share ``seq`` and content)."""
    return logs.dropDuplicates([key])


def clean_message(message: Column, width: int = MESSAGE_WIDTH) -> Column:
    """Stripped and cut message text; empty when the message is blank."""
    return cut(strip_unicode(message), width)


def log_clean(logs: DataFrame, width: int = MESSAGE_WIDTH) -> DataFrame:
    """``seq, log_group, stream, ts, time, message`` of non-blank events, cleaned."""
    events = distinct_events(logs).select(
        "seq", "log_group", "stream", "ts", utc_hms(F.col("ts")).alias("time"),
        clean_message(F.col("message"), width).alias("message"))
    return events.where(F.length("message") > 0)


def recent_streams(logs: DataFrame, group: str, k: int = 3) -> DataFrame:
    """The ``k`` streams of ``group`` with the latest events: ``rank, stream, last_ts``.

    Ties on ``last_ts`` go to the smaller stream name.
    """
    last = logs.where(F.col("log_group") == group).groupBy("stream").agg(F.max("ts").alias("last_ts"))
    ranked = top_rows(last, [F.col("last_ts").desc(), F.col("stream").asc()], k, name="rank")
    return ranked.select("rank", "stream", "last_ts")


def latest_per_stream(events: DataFrame, n: int) -> DataFrame:
    """Each stream's ``n`` events latest by ``ts`` (ties: greater ``seq``), with
    ``position`` 1..m in ascending ``(ts, seq)`` order.

    ``events`` may hold repeated deliveries. Copies share ``(ts, seq)``, so a
    dense rank keeps the ``n`` latest distinct events of each stream (Spark runs
    the filter as a partial limit in every task before the shuffle) and copies
    are dropped among the kept rows only, with no shuffle of all events.
    """
    newest = Window.partitionBy("stream").orderBy(F.col("ts").desc(), F.col("seq").desc())
    kept = events.withColumn("_r", F.dense_rank().over(newest)).where(F.col("_r") <= n)
    kept = kept.dropDuplicates(["stream", "seq"]).drop("_r")
    oldest_first = Window.partitionBy("stream").orderBy(F.col("ts").asc(), F.col("seq").asc())
    return kept.withColumn("position", F.row_number().over(oldest_first))


def stream_tail(logs: DataFrame, n: int = 15) -> DataFrame:
    """``stream, position, seq, ts, message`` of every stream's latest ``n`` events, raw text."""
    tail = latest_per_stream(logs.select("stream", "seq", "ts", "message"), n)
    return tail.select("stream", "position", "seq", "ts", "message")


def log_tail(logs: DataFrame, group: str, streams: int = 3, per_stream: int = 15, limit: int = 25,
             width: int = MESSAGE_WIDTH) -> DataFrame:
    """The metrics view: recent streams' latest events, cleaned, by stream then time.

    Blank messages are dropped *after* the per-stream cut, as the viewer
    fetches a fixed number of events and then hides blank lines. The stream
    list has at most ``streams`` rows (a top-k), so broadcasting it is safe at
    any scale; it is joined before anything else, so only the leading streams'
    events reach the shuffle.
    """
    top = recent_streams(logs, group, streams).select(F.col("rank").alias("stream_rank"), "stream")
    events = logs.where(F.col("log_group") == group).join(F.broadcast(top), "stream")
    tail = latest_per_stream(events.select("stream_rank", "stream", "seq", "ts", "message"), per_stream)
    cleaned = tail.select("stream_rank", "stream", "seq", "ts", utc_hms(F.col("ts")).alias("time"),
                          clean_message(F.col("message"), width).alias("message")).where(F.length("message") > 0)
    ordered = top_rows(cleaned, [F.col("stream_rank").asc(), F.col("ts").asc(), F.col("seq").asc()], limit)
    return ordered.select("position", "stream_rank", "stream", "seq", "ts", "time", "message")


def log_stream_catalog(logs: DataFrame) -> DataFrame:
    """One row per (log_group, stream): first/last time, events, stored bytes, last ingestion."""
    events = distinct_events(logs)
    return events.groupBy("log_group", "stream").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("events"),
        F.sum(F.octet_length("message")).cast("bigint").alias("stored_bytes"),
        F.max("ingested_at").alias("last_ingested_at"))


def latest_events(activity: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` most recently appended entries (greatest ``seq``), newest first.

    Output: ``rank, seq, ts, time, msg``. Append order is ``seq`` order, so an
    entry with a lagging clock keeps its place.
    """
    top = top_rows(activity.select("seq", "ts", "msg"), [F.col("seq").desc()], n, name="rank")
    return top.select("rank", "seq", "ts", utc_hms(F.col("ts")).alias("time"), "msg")
