"""Jobs over the function logs and the dashboard activity feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableprism.operators import logs as L
from tableprism.operators import runs as R
from tableprism.operators import versions as V
from tableprism.sources.tables import ACTIVITY_FEED, LOG_EVENTS, RUN_LOG, UPLOADS, read_table

PROFILER_GROUP = "/fn/csv-profiler"


def log_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct, non-blank log event cleaned for display."""
    return L.log_clean(read_table(spark, tables_dir, LOG_EVENTS))


def recent_streams(spark: SparkSession, tables_dir: str, group: str = PROFILER_GROUP, k: int = 3) -> DataFrame:
    """The profiler's ``k`` streams with the latest events."""
    return L.recent_streams(read_table(spark, tables_dir, LOG_EVENTS), group, k)


def stream_tail(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """The latest ``n`` events of every stream, oldest first."""
    return L.stream_tail(read_table(spark, tables_dir, LOG_EVENTS), n)


def log_tail(spark: SparkSession, tables_dir: str, group: str = PROFILER_GROUP) -> DataFrame:
    """The function-metrics view: 25 cleaned lines from the 3 most recent streams."""
    return L.log_tail(read_table(spark, tables_dir, LOG_EVENTS), group)


def log_stream_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last event, event count and stored bytes of every stream."""
    return L.log_stream_catalog(read_table(spark, tables_dir, LOG_EVENTS))


def latest_events(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """The thirty most recently appended activity entries, newest first."""
    return L.latest_events(read_table(spark, tables_dir, ACTIVITY_FEED), n)


def profiling_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profiling run with the file it read and the report it stored or the error that stopped it."""
    return R.profiling_runs(read_table(spark, tables_dir, RUN_LOG))


def log_invocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, start, finish, reported time and memory of every function invocation."""
    return R.invocations(read_table(spark, tables_dir, RUN_LOG))


def run_failure_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Causes of failed and unfinished profiling runs: how often, on how many files, and how often made up for."""
    return R.failure_causes(profiling_runs(spark, tables_dir))


def upload_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every remotely profiled upload with the runs that read it and how long its report took."""
    return V.upload_turnaround(read_table(spark, tables_dir, UPLOADS), profiling_runs(spark, tables_dir))


# ---------------------------------------------------------------------------
# the same results in SQL (DuckDB dialect; session time zone UTC)
# ---------------------------------------------------------------------------

_EVENTS = "(SELECT DISTINCT ON (seq) * FROM log_events)"
_STRIP = r"regexp_replace(message, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')"

LOG_CLEAN_SQL = f"""
SELECT seq, log_group, stream, ts, strftime(ts, '%H:%M:%S') AS time, substr(m, 1, 300) AS message
FROM (SELECT *, {_STRIP} AS m FROM {_EVENTS}) WHERE length(m) > 0
"""

RECENT_STREAMS_SQL = f"""
SELECT row_number() OVER (ORDER BY last_ts DESC, stream)::INTEGER AS rank, stream, last_ts
FROM (SELECT stream, max(ts) AS last_ts FROM log_events WHERE log_group = '{PROFILER_GROUP}' GROUP BY stream)
ORDER BY last_ts DESC, stream LIMIT 3
"""

STREAM_TAIL_SQL = f"""
SELECT stream, row_number() OVER (PARTITION BY stream ORDER BY ts, seq)::INTEGER AS position, seq, ts, message
FROM (SELECT *, row_number() OVER (PARTITION BY stream ORDER BY ts DESC, seq DESC) AS r FROM {_EVENTS})
WHERE r <= 15
"""

LOG_TAIL_SQL = f"""
WITH top AS ({RECENT_STREAMS_SQL}),
ev AS (SELECT t.rank AS stream_rank, e.* FROM (SELECT * FROM {_EVENTS} WHERE log_group = '{PROFILER_GROUP}') e
       JOIN top t USING (stream)),
tail AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stream ORDER BY ts DESC, seq DESC) AS r FROM ev)
         WHERE r <= 15),
clean AS (SELECT stream_rank, stream, seq, ts, strftime(ts, '%H:%M:%S') AS time,
                 substr({_STRIP}, 1, 300) AS message FROM tail)
SELECT row_number() OVER (ORDER BY stream_rank, ts, seq)::INTEGER AS position, stream_rank, stream, seq, ts, time,
       message
FROM clean WHERE length(message) > 0 ORDER BY stream_rank, ts, seq LIMIT 25
"""

LOG_STREAM_CATALOG_SQL = f"""
SELECT log_group, stream, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS events,
       sum(octet_length(encode(message)))::BIGINT AS stored_bytes, max(ingested_at) AS last_ingested_at
FROM {_EVENTS} GROUP BY log_group, stream
"""

LATEST_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY seq DESC)::INTEGER AS rank, seq, ts, strftime(ts, '%H:%M:%S') AS time, msg
FROM activity_feed ORDER BY seq DESC LIMIT 30
"""

_RUN_LINES = "(SELECT DISTINCT ON (seq) * FROM run_log)"
_ID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"

PROFILING_RUNS_SQL = f"""
WITH l AS (SELECT *, starts_with(message, 'BEGIN run ') OR starts_with(message, 'FINISH run ') AS edge FROM {_RUN_LINES}),
m AS (SELECT *, max(CASE WHEN edge THEN pos END) OVER (PARTITION BY stream ORDER BY pos) AS edge_pos FROM (
        SELECT *, row_number() OVER (PARTITION BY stream ORDER BY ts, seq) AS pos FROM l)),
b AS (SELECT seq AS begin_seq, stream, pos, ts AS started_at, regexp_extract(message, '^BEGIN run ({_ID})', 1) AS request_id
      FROM m WHERE regexp_matches(message, '^BEGIN run {_ID}')),
r AS (SELECT b.*,
        min_by(m.message, m.pos) FILTER (WHERE starts_with(m.message, 'event in: ')) AS e,
        min_by(m.message, m.pos) FILTER (WHERE starts_with(m.message, 'frame loaded, shape=(')) AS f,
        min_by(m.message, m.pos) FILTER (WHERE starts_with(m.message, 'profile stored at s3://')) AS s,
        min_by(m.ts, m.pos) FILTER (WHERE starts_with(m.message, 'profile stored at s3://')) AS stored_at,
        min_by(m.message, m.pos) FILTER (WHERE starts_with(m.message, 'processing failed: ')) AS x
      FROM b JOIN m ON m.stream = b.stream AND m.edge_pos = b.pos GROUP BY ALL)
SELECT begin_seq, stream, request_id, started_at,
       CASE WHEN json_valid(e[11:]) THEN json_extract_string(e[11:], '$.key') END AS file_key,
       TRY_CAST(regexp_extract(f, 'shape=\\(([0-9]+), ([0-9]+)\\)', 1) AS BIGINT) AS total_rows,
       TRY_CAST(regexp_extract(f, 'shape=\\(([0-9]+), ([0-9]+)\\)', 2) AS BIGINT) AS total_columns,
       regexp_extract(s, '^profile stored at s3://[^/\n]*/([^\n]*)', 1) AS result_key, stored_at,
       regexp_extract(x, '^processing failed: ([^\n]*)', 1) AS error,
       CASE WHEN x IS NOT NULL THEN 'failed' WHEN s IS NOT NULL THEN 'stored' ELSE 'unfinished' END AS outcome
FROM r
"""

LOG_INVOCATIONS_SQL = f"""
WITH l AS (SELECT *, regexp_extract(message, '^(BEGIN|FINISH|STATS) run ({_ID})', 1) AS marker,
                  regexp_extract(message, '^(BEGIN|FINISH|STATS) run ({_ID})', 2) AS request_id FROM {_RUN_LINES})
SELECT request_id, count(*) FILTER (WHERE marker = 'BEGIN') AS attempts, min(ts) FILTER (WHERE marker = 'BEGIN') AS started_at,
       max(ts) FILTER (WHERE marker = 'FINISH') AS finished_at,
       sum(TRY_CAST(regexp_extract(message, 'elapsed=([0-9.]+)ms', 1) AS DOUBLE)) FILTER (WHERE marker = 'STATS') AS elapsed_ms,
       (sum(TRY_CAST(regexp_extract(message, 'charged=([0-9]+)ms', 1) AS BIGINT)) FILTER (WHERE marker = 'STATS'))::BIGINT AS charged_ms,
       max(TRY_CAST(regexp_extract(message, 'mem_limit=([0-9]+)MB', 1) AS BIGINT)) FILTER (WHERE marker = 'STATS') AS mem_limit_mb,
       max(TRY_CAST(regexp_extract(message, 'mem_peak=([0-9]+)MB', 1) AS BIGINT)) FILTER (WHERE marker = 'STATS') AS mem_peak_mb
FROM l WHERE marker != '' GROUP BY request_id
"""

UPLOAD_TURNAROUND_SQL = f"""
WITH runs AS ({PROFILING_RUNS_SQL}),
u AS (SELECT *, lead(uploaded_at) OVER (PARTITION BY file_key ORDER BY uploaded_at, upload_id) AS replaced_at FROM uploads),
pick AS (SELECT r.begin_seq, r.outcome, r.stored_at, arg_max(u.upload_id, (u.uploaded_at, u.upload_id)) AS upload_id
         FROM runs r JOIN u ON u.file_key = r.file_key AND u.uploaded_at <= r.started_at GROUP BY ALL),
a AS (SELECT upload_id, count(*) AS runs, count(*) FILTER (WHERE outcome = 'failed') AS failed_runs,
             min(stored_at) FILTER (WHERE outcome = 'stored') AS reported_at FROM pick GROUP BY upload_id)
SELECT u.upload_id, file_key, uploaded_at, coalesce(runs, 0) AS runs, coalesce(failed_runs, 0) AS failed_runs, reported_at,
       (epoch_us(reported_at) - epoch_us(uploaded_at)) / 1e6 AS wait_seconds, replaced_at,
       CASE WHEN reported_at IS NOT NULL THEN 'reported' WHEN replaced_at IS NOT NULL THEN 'replaced' ELSE 'waiting' END AS status
FROM u LEFT JOIN a USING (upload_id) WHERE compute_mode IS DISTINCT FROM 'local'
"""

RUN_FAILURE_CAUSES_SQL = f"""
WITH runs AS ({PROFILING_RUNS_SQL})
SELECT CASE outcome WHEN 'failed' THEN regexp_replace(CASE WHEN file_key != '' THEN replace(error, file_key, 'KEY') ELSE error END, '[0-9]+', '#', 'g')
                    ELSE outcome END AS cause,
       count(*) AS runs, count(DISTINCT file_key) AS files, min(started_at) AS first_at, max(started_at) AS last_at,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM runs s WHERE s.outcome = 'stored' AND s.file_key = r.file_key
                                      AND (s.started_at, s.begin_seq) > (r.started_at, r.begin_seq))) AS recovered
FROM runs r WHERE outcome != 'stored' GROUP BY 1
"""
