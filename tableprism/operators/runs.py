"""Profiling runs and function invocations, put together from the lines of the function log.

A line is one event, identified by ``seq``; repeated deliveries change nothing. Within a stream, lines follow
each other by ``ts``, then ``seq``, whatever the order in which they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprism.operators.ordered import latest_before
from tableprism.session import materialize

RUN_ID = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
BEGIN, FINISH, STATS = "BEGIN run ", "FINISH run ", "STATS run "
EVENT, LOADED, STORED, FAILED = "event in: ", "frame loaded, shape=(", "profile stored at s3://", "processing failed: "


def profiling_runs(lines: DataFrame) -> DataFrame:
    """One row per BEGIN line with an id: the file the run read, its shape, and its report or error.

    Output: ``begin_seq, stream, request_id, started_at, file_key, total_rows, total_columns, result_key,
    stored_at, error, outcome``. A run reaches to the next BEGIN or FINISH line of its stream; of each kind of
    line its first counts. What a run did not print, or not legibly, is null.
    """
    message = F.col("message")
    starts = F.nullif(F.regexp_extract("message", f"^{BEGIN}({RUN_ID})", 1), F.lit(""))
    edge = message.startswith(BEGIN) | message.startswith(FINISH)
    told = [message.startswith(s) for s in (EVENT, LOADED, STORED, FAILED)]
    useful = lines.where(edge | told[0] | told[1] | told[2] | told[3]).select("seq", "stream", "ts", "message")
    # a FINISH line closes the run before it: the lines that follow belong to no run
    marked = useful.withColumn("_edge", F.when(edge, F.struct(F.when(starts.isNotNull(), F.col("seq")).alias("begin"))))
    lined = latest_before(marked, ["stream"], [F.col("ts"), F.col("seq")], "_edge", "_run").select(
        F.when(edge, F.col("_edge.begin")).otherwise(F.col("_run.begin")).alias("begin_seq"), "seq", "stream", "ts", "message")

    def first(start: str):
        return F.min(F.when(message.startswith(start), F.struct("ts", "seq", "message")))

    runs = lined.where("begin_seq is not null").groupBy("begin_seq").agg(
        F.min("stream").alias("stream"), first(BEGIN).alias("b"), first(EVENT).alias("e"), first(LOADED).alias("l"),
        first(STORED).alias("s"), first(FAILED).alias("f"))

    def part(line: str, pattern: str, group: int = 1):
        return F.nullif(F.regexp_extract(f"{line}.message", pattern, group), F.lit(""))

    shape = r"^frame loaded, shape=\(([0-9]+), ([0-9]+)\)"
    error = F.regexp_extract("f.message", f"^{FAILED}([^\\n]*)", 1)
    outcome = F.when(error.isNotNull(), F.lit("failed")).when(F.col("s").isNotNull(), F.lit("stored")).otherwise(F.lit("unfinished"))
    return runs.select(
        "begin_seq", "stream", part("b", f"^{BEGIN}({RUN_ID})").alias("request_id"), F.col("b.ts").alias("started_at"),
        F.from_json(F.substring("e.message", len(EVENT) + 1, 1 << 30), "key string")["key"].alias("file_key"),
        part("l", shape, 1).try_cast("bigint").alias("total_rows"), part("l", shape, 2).try_cast("bigint").alias("total_columns"),
        part("s", f"^{STORED}[^/\\n]*/([^\\n]*)").alias("result_key"), F.col("s.ts").alias("stored_at"), error.alias("error"), outcome.alias("outcome"))


def failure_causes(runs: DataFrame) -> DataFrame:
    """Why runs did not store a report: one row per cause, with how many of them a later run of the same file made up for.

    ``runs`` are those of ``profiling_runs``. Errors that differ only in the file's key or in numbers are one cause. Output:
    ``cause, runs, files, first_at, last_at, recovered``. Only each file's last successful run is joined to its failed ones.
    """
    runs = materialize(runs, "runs")
    place = F.struct("started_at", "begin_seq")
    stored = runs.where("outcome = 'stored' and file_key is not null").groupBy("file_key").agg(F.max(place).alias("last_stored"))
    keyless = F.when(F.col("file_key") != "", F.replace("error", "file_key", F.lit("KEY"))).otherwise(F.col("error"))
    cause = F.when(F.col("outcome") == "failed", F.regexp_replace(keyless, "[0-9]+", "#")).otherwise(F.col("outcome"))
    return runs.where("outcome != 'stored'").join(stored, "file_key", "left").groupBy(cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("file_key").alias("files"), F.min("started_at").alias("first_at"),
        F.max("started_at").alias("last_at"), F.count_if(F.col("last_stored") > place).alias("recovered"))


def invocations(lines: DataFrame) -> DataFrame:
    """One row per run id: attempts, first start, last finish, and the time and memory its STATS lines report.

    Output: ``request_id, attempts, started_at, finished_at, elapsed_ms, charged_ms, mem_limit_mb, mem_peak_mb``.
    Times are summed over the attempts of an id, memory is the greatest value. Only lines that begin with a
    marker and an id count, not those that mention one.
    """
    found = lines.select("seq", "ts", "message", F.regexp_extract("message", f"^({BEGIN}|{FINISH}|{STATS})({RUN_ID})", 1).alias("marker"),
                         F.regexp_extract("message", f"^[A-Z]+ run ({RUN_ID})", 1).alias("request_id"))

    def stat(name: str, unit: str, kind: str):
        value = F.regexp_extract("message", rf"\t{name}=([0-9]+(?:\.[0-9]+)?){unit}", 1).try_cast(kind)
        return F.when(F.col("marker") == STATS, value).alias(name)

    # copies of an event share its seq; decimals add up the same in any order
    once = found.where("marker != ''").select("seq", "ts", "marker", "request_id", stat("elapsed", "ms", "decimal(20,6)"), stat("charged", "ms", "bigint"),
                                              stat("mem_limit", "MB", "bigint"), stat("mem_peak", "MB", "bigint")).dropDuplicates(["seq"])
    begins, ends = F.col("marker") == BEGIN, F.col("marker") == FINISH
    return once.groupBy("request_id").agg(
        F.count_if(begins).alias("attempts"), F.min(F.when(begins, F.col("ts"))).alias("started_at"), F.max(F.when(ends, F.col("ts"))).alias("finished_at"),
        F.sum("elapsed").cast("double").alias("elapsed_ms"), F.sum("charged").alias("charged_ms"),
        F.max("mem_limit").alias("mem_limit_mb"), F.max("mem_peak").alias("mem_peak_mb"))
