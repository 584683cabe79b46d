"""Streaming jobs over the tables, run until everything that has arrived is processed.

Each function starts its job with an ``availableNow`` trigger on the table's
folder, waits for it, and returns the job's current result. Output and
progress live in fresh folders under the session's shared checkpoint folder
unless ``root`` is given; a later call with the same ``root`` resumes from
the checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableprism.plans.logs import PROFILER_GROUP
from tableprism.session import scratch_path
from tableprism.sources.tables import ACTIVITY_FEED, LOG_EVENTS, ORDER_RECORDS, UPLOADS, stream_table
from tableprism.streaming import feed, log_tail, profiles

UNTIL_DONE = {"availableNow": True}


def _root(spark: SparkSession, root: str | None, label: str) -> str:
    return (root or scratch_path(spark, label)).rstrip("/")


def latest_events_stream(spark: SparkSession, tables_dir: str, root: str | None = None, n: int = 30) -> DataFrame:
    """The activity feed's newest ``n`` entries, kept by a streaming job over ``activity_feed``."""
    base = _root(spark, root, "feed")
    q = feed.start(stream_table(spark, tables_dir, ACTIVITY_FEED), f"{base}/out", f"{base}/checkpoint", n,
                   trigger=UNTIL_DONE)
    q.awaitTermination()
    return feed.snapshot(spark, f"{base}/out")


def log_tail_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                    group: str = PROFILER_GROUP) -> DataFrame:
    """The function-metrics tail of ``group``, kept by a streaming job over ``log_events``."""
    base = _root(spark, root, "log-tail")
    q = log_tail.start(stream_table(spark, tables_dir, LOG_EVENTS), group, f"{base}/out", f"{base}/checkpoint",
                       trigger=UNTIL_DONE)
    q.awaitTermination()
    return log_tail.published_tail(spark, f"{base}/out")


def incremental_profile_uploads(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current order-file reports, kept by a streaming job over ``uploads`` and ``order_records``."""
    base = _root(spark, root, "profiles")
    q = profiles.start(stream_table(spark, tables_dir, UPLOADS), stream_table(spark, tables_dir, ORDER_RECORDS),
                       f"{base}/state", f"{base}/bucket", f"{base}/checkpoint", trigger=UNTIL_DONE)
    q.awaitTermination()
    return profiles.current_reports(spark, f"{base}/state")
