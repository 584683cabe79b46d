"""Profile reports as JSON: parse stored bodies, write one object per key.

Reading: a stored report is one JSON object. ``parse_reports`` types it with
``from_json`` (maps keep the stored member order) and sets aside bodies that
are empty, truncated or not one object, so one bad file never fails a run.
A member of an unexpected type reads as null and the report stays. A body that
repeats a member name within an object is ambiguous and counts as malformed.

Writing: each report is serialized by Spark (``to_json``) and written by the
task that holds it as one indented JSON object at ``<root>/<result_key>``.
The object is first written under a unique temporary name in the same folder
and then moved over the final name, so a retried or repeated write replaces
the earlier report whole and never leaves a partial one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = (
    "status string, file string, total_rows bigint, total_columns bigint, columns array<string>, "
    "numeric_columns array<string>, categorical_columns array<string>, "
    "numeric_summary map<string,map<string,double>>, correlation map<string,map<string,double>>, "
    "categorical_summary map<string,map<string,bigint>>"
)
REPORT_FIELDS = ("status", "file", "total_rows", "total_columns", "columns", "numeric_columns",
                 "categorical_columns", "numeric_summary", "correlation", "categorical_summary")


def _readable(body: Column) -> Column:
    """Whether a text is exactly one JSON object; never null.

    The parser ignores text after a complete value. Inside a list and inside an object such text
    breaks the one or the other, so a body that parses in both is one whole value.
    """
    listed, member = (F.try_parse_json(F.concat(F.lit(a), body, F.lit(b))) for a, b in (("[", "]"), ('{"x":', "}")))
    return F.coalesce(body.rlike(r"^[ \t\r\n]*\{") & listed.isNotNull() & member.isNotNull(), F.lit(False))


def parse_reports(files: DataFrame, key: str = "key", body: str = "body", keep: Sequence[str] = ()) -> DataFrame:
    """Typed report rows (``key``, the columns to ``keep``, then the report fields) for the readable bodies."""
    typed = files.where(_readable(F.col(body))).select(F.col(key).alias("key"), *keep, F.from_json(body, REPORT_SCHEMA).alias("_r"))
    return typed.select("key", *keep, *[F.col(f"_r.{f}").alias(f) for f in REPORT_FIELDS])


def rejected_reports(files: DataFrame, key: str = "key", body: str = "body") -> DataFrame:
    """The quarantined bodies: ``key, reason`` ('empty' or 'malformed')."""
    blank = ~F.coalesce(F.col(body).rlike(r"[^ \t\r\n]"), F.lit(False))
    return files.where(~_readable(F.col(body))).select(F.col(key).alias("key"), F.when(blank, "empty").otherwise("malformed").alias("reason"))


def report_json(reports: DataFrame) -> DataFrame:
    """``result_key, file, json``: each report as a compact JSON object.

    Null sections are left out; non-finite statistics are already null.
    """
    payload = F.to_json(F.struct(*[F.col(f) for f in REPORT_FIELDS]))
    return reports.select("result_key", "file", payload.alias("json"))


def _writer(root: str, indent: int):
    def write_partition(batches):
        import json
        import posixpath
        import uuid

        from tableprism.sources.storage import resolve

        fs, base = resolve(root)
        for pdf in batches:
            sizes = []
            for key, text in zip(pdf["result_key"], pdf["json"]):
                path = posixpath.join(base, key)
                parent = posixpath.dirname(path)
                fs.create_dir(parent, recursive=True)
                data = json.dumps(json.loads(text), indent=indent, ensure_ascii=False).encode("utf-8")
                tmp = posixpath.join(parent, f".{posixpath.basename(path)}.{uuid.uuid4().hex}.tmp")
                with fs.open_output_stream(tmp) as out:
                    out.write(data)
                fs.move(tmp, path)
                sizes.append(len(data))
            yield pdf.assign(bytes=sizes)[["result_key", "file", "bytes"]]
    return write_partition


def write_reports(reports: DataFrame, root: str, indent: int = 2) -> DataFrame:
    """Lazily write every report at ``<root>/<result_key>``; returns ``result_key, file, bytes``.

    Run an action on the result (or checkpoint it) to perform the writes.
    """
    return report_json(reports).mapInPandas(_writer(root.rstrip("/"), indent),
                                            "result_key string, file string, bytes bigint")


def read_written_reports(spark, root: str, result_keys: list[str] | None = None) -> DataFrame:
    """Read reports written by ``write_reports`` back into typed rows.

    ``result_key`` is the path relative to ``root``.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.json").load(root))
    base = root.rstrip("/")
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(base.split("://")[-1]) + "/", "")
    texts = files.select(rel.alias("key"), F.decode(F.col("content"), "UTF-8").alias("body"))
    return parse_reports(texts).withColumnRenamed("key", "result_key")


def _escape(s: str) -> str:
    import re
    return re.escape(s)
