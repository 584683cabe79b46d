"""CSV text held in a column: parse each body into records and fields with built-in expressions.

Uploaded files arrive as rows ``(upload_id, file_key, body)``, so each file's
header and width are its own. Every body is tokenized inside its row by
JVM-side regular expressions and higher-order functions (no Python), then
exploded into one row per field. Bodies are independent, so parsing is a
narrow transformation that scales with the number of bodies.

Reading rules (those of the profiler's reader):

* UTF-8, comma separator, double-quote quoting; a doubled quote inside quotes
  is one quote; quoted fields keep commas, CR and LF.
* Records end at LF or CRLF outside quotes; empty lines are skipped; a leading
  byte-order mark is dropped.
* The first record is the header. A blank name at 0-based position ``i``
  becomes ``Unnamed: i``; the k-th repeat of a name becomes ``name.k``.
* Short records are padded with nulls. A body that is empty, has a
  quoted field that never closes or has a record longer than its header is rejected whole
  and quarantined with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A quote opens a quoted part only at the start of a field; what follows the part belongs to the field.
# Possessive quantifiers keep matching linear and the regex stack shallow on long records.
_TEXT = r'(?:[^,\r\n]++|\r(?!\n))*+'
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}{_TEXT}|"(?:[^"]++|"")*+\z|(?!"){_TEXT})'
RECORD_PATTERN = rf'(?=[^\r\n]|\r(?!\n)){_FIELD}(?:,{_FIELD})*+'
FIELD_PATTERN = rf',({_FIELD})'
BOM = "﻿"

EMPTY = "empty"
UNBALANCED_QUOTE = "unbalanced quote"
LONG_RECORD = "record longer than header"


def _unquote(field: Column) -> Column:
    part = F.regexp_extract(field, f"^{_QUOTED}", 0)
    inner = F.replace(F.substring(part, F.lit(2), F.length(part) - 2), F.lit('""'), F.lit('"'))
    return F.when(part != "", F.concat(inner, F.substring(field, F.length(part) + 1, F.length(field)))).otherwise(field)


def _raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def split_fields(record: Column) -> Column:
    """The unquoted field texts of one record, as an array of strings."""
    return F.transform(_raw_fields(record), _unquote)


def header_names(fields: Column) -> Column:
    """Header names with blanks named by position and repeats numbered."""
    named = F.transform(fields, lambda x, i: F.when(x == "", F.concat(F.lit("Unnamed: "), i.cast("string")))
                        .otherwise(x))

    def numbered(x, i):
        seen = F.size(F.filter(F.slice(named, 1, i), lambda y: y == x))
        return F.when(seen > 0, F.concat(x, F.lit("."), seen.cast("string"))).otherwise(x)

    return F.transform(named, numbered)


def unique_names(names: Column) -> Column:
    """``names`` with a number behind each one that an earlier column has, counted on until it is free."""
    def free(taken: Column, name: Column) -> Column:
        numbers = F.sequence(F.lit(1), F.size(taken))
        options = F.transform(numbers, lambda i: F.concat(name, F.lit("."), i.cast("string")))
        return F.when(~F.array_contains(taken, name), name).otherwise(F.get(F.array_except(options, taken), 0))

    none = F.array().cast("array<string>")
    return F.when(F.size(F.array_distinct(names)) == F.size(names), names).otherwise(F.aggregate(names, none, lambda taken, x: F.array_append(taken, free(taken, x))))


def parse_bodies(bodies: DataFrame, id_col: str = "upload_id", key_col: str = "file_key",
                 body_col: str = "body") -> DataFrame:
    """One row per body: ``upload_id, file_key, names, data, reason``.

    ``names`` are the header names, ``data`` the data records as arrays of
    field texts (unpadded), and ``reason`` is null for an accepted body or
    says why it was rejected.
    """
    text = F.regexp_replace(F.col(body_col), "^" + BOM, "")
    found = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    tokens = F.transform(found, split_fields)
    # Only the last field of a body can be left open.
    last = F.element_at(_raw_fields(F.coalesce(F.try_element_at(found, F.lit(-1)), F.lit(""))), -1)
    open_quote = last.startswith('"') & (F.regexp_extract(last, f"^{_QUOTED}", 0) == "")
    # The tokens come out of a one-row generator: filters on columns derived
    # from them (such as accepted bodies) are then evaluated on the tokenized
    # arrays instead of being pushed below and re-tokenizing every body.
    stage = bodies.select(F.col(id_col).alias("upload_id"), F.col(key_col).alias("file_key"),
                          F.inline(F.array(F.struct(tokens.alias("_recs"), open_quote.alias("_odd")))))
    header = F.get(F.col("_recs"), 0)
    width = F.coalesce(F.size(header), F.lit(-1))
    data = F.slice(F.col("_recs"), 2, F.greatest(F.size("_recs") - 1, F.lit(0)))
    longest = F.coalesce(F.array_max(F.transform(data, lambda r: F.size(r))), F.lit(0))
    reason = (F.when(width < 1, F.lit(EMPTY))
              .when(F.col("_odd"), F.lit(UNBALANCED_QUOTE))
              .when(longest > width, F.lit(LONG_RECORD)))
    return stage.select("upload_id", "file_key", header_names(header).alias("names"), data.alias("data"),
                        reason.alias("reason"))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected bodies: ``upload_id, file_key, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("upload_id", "file_key", "reason")


def shapes(parsed: DataFrame) -> DataFrame:
    """``upload_id, file_key, total_rows, total_columns`` of every accepted body."""
    return accepted(parsed).select("upload_id", "file_key", F.size("data").cast("bigint").alias("total_rows"),
                                   F.size("names").cast("bigint").alias("total_columns"))


def columns(parsed: DataFrame) -> DataFrame:
    """``upload_id, file_key, total_rows, column_pos, column_name``: every header position,
    header-only bodies included."""
    return accepted(parsed).select(
        "upload_id", "file_key", F.size("data").cast("bigint").alias("total_rows"),
        F.posexplode("names").alias("column_pos", "column_name"))


def records(parsed: DataFrame) -> DataFrame:
    """``upload_id, file_key, names, record_no, fields``: one row per data record."""
    return accepted(parsed).select("upload_id", "file_key", "names",
                                   F.posexplode("data").alias("_i", "fields")).select(
        "upload_id", "file_key", "names", (F.col("_i") + 1).cast("bigint").alias("record_no"), "fields")


def fields(recs: DataFrame) -> DataFrame:
    """``upload_id, file_key, record_no, column_pos, column_name, value``: one row per header
    position of every record; positions past a short record's end are null."""
    cells = recs.select("upload_id", "file_key", "record_no", "fields",
                        F.posexplode("names").alias("column_pos", "column_name"))
    return cells.select("upload_id", "file_key", "record_no", "column_pos", "column_name",
                        F.get(F.col("fields"), F.col("column_pos")).alias("value"))
