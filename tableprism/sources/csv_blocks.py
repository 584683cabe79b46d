"""Read stored CSV files of any size: many tasks share one file, also where quoted fields hold line ends.

Whether a line end closes a record depends on all quotes before it. So each file is cut into ranges at line
ends, and a task finds for each range what holds if it starts outside quotes and what if inside: where its
first record begins, how many begin, and whether it ends inside quotes. Chained in file order, these small
rows give the state at the start of every range, and with it ranges of whole records, which are then read by
separate tasks. Records follow the rules of ``csv_text``; each has to fit into the memory of one task.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprism.session import materialize
from tableprism.sources.csv_text import header_names, split_fields
from tableprism.sources.listing import list_objects, spread
from tableprism.sources.storage import resolve

BLOCK_BYTES = 32 << 20
BATCH_BYTES = 4 << 20  # of record text that a task sends on at once
_TEXT = rb"(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTED = rb'(?:[^"]++|"")*+"' + _TEXT
_FIELD = rb'(?:"%b|(?!")%b)' % (_QUOTED, _TEXT)
_END = rb"(\r?\n|\Z)"
RECORD = re.compile(rb"%b(?:,%b)*+%b" % (_FIELD, _FIELD, _END))
REST_OF_RECORD = re.compile(rb"%b(?:,%b)*+%b" % (_QUOTED, _FIELD, _END))
BOM = b"\xef\xbb\xbf"


def scan(data: bytes, inside: bool) -> tuple[int | None, int, bool]:
    """Where the first record begins, how many begin, and whether ``data`` ends inside quotes.

    ``data`` ends with a line end or the file; ``inside`` tells whether it starts inside quotes.
    """
    at, count = 0, 0
    if inside:
        rest = REST_OF_RECORD.match(data)
        if not rest:
            return None, 0, True
        at = rest.end()
    first = at if at < len(data) else None
    while at < len(data):
        record = RECORD.match(data, at)
        if not record:
            return first, count + 1, True
        count += record.start(1) > at  # empty lines are no records
        at = record.end()
    return first, count, False


def _range_starts(root: str):
    """Move the start of each block behind its first line end, and that of a file behind its byte-order mark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root)
        for batch in batches:
            starts = []
            for key, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                with fs.open_input_file(posixpath.join(base, key)) as file:
                    found = (3 if file.read_at(3, 0) == BOM else 0) if start == 0 else None
                    while found is None and start < end:
                        chunk = file.read_at(min(1 << 16, end - start), start)
                        at = chunk.find(b"\n")
                        start, found = start + len(chunk), start + at + 1 if at >= 0 else None
                starts.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(starts, pa.int64())], names=["file_key", "start"])
    return run


def _scan_ranges(root: str):
    """``scan`` of each range for both states, with places in the file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root)
        for batch in batches:
            out = []
            for key, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                with fs.open_input_file(posixpath.join(base, key)) as file:
                    data = file.read_at(end - start, start)
                both = [scan(data, inside) for inside in (False, True)]
                out.append((key, start, *[x for first, n, ends in both for x in (None if first is None else start + first, n, int(ends))]))
            names = ["file_key", "start", "first0", "n0", "out0", "first1", "n1", "out1"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if i == 0 else pa.int64()) for i, c in enumerate(zip(*out))], names=names) if out else \
                pa.RecordBatch.from_pylist([], schema=pa.schema([(n, pa.string() if n == "file_key" else pa.int64()) for n in names]))
    return run


def _read_records(root: str, only_first: bool = False):
    """The text of each record of the given ranges, numbered from ``number``, with the other columns of its range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root)

        def rows(key: str, places: list | None, number: int, texts: list[bytes]) -> pa.RecordBatch:
            text = pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())
            return pa.RecordBatch.from_arrays([pa.array([key] * len(texts), pa.string()), pa.array(range(number, number + len(texts)), pa.int64()), text,
                                               pa.array([places] * len(texts), pa.list_(pa.int32()))], names=["file_key", "record_no", "record", "places"])

        for batch in batches:
            for key, start, end, number, places in zip(*(c.to_pylist() for c in batch.columns)):
                with fs.open_input_file(posixpath.join(base, key)) as file:
                    data = file.read_at(end - start, start)
                at, held, texts = 0, 0, []
                while at < len(data) and not (only_first and texts):
                    record = RECORD.match(data, at)
                    stop, after = (record.start(1), record.end()) if record else (len(data), len(data))
                    if stop > at:
                        texts.append(data[at:stop])
                        held += stop - at
                    at = after
                    if held > BATCH_BYTES:
                        yield rows(key, places, number, texts)
                        number, held, texts = number + len(texts), 0, []
                if texts:
                    yield rows(key, places, number, texts)
    return run


def whole_record_ranges(spark: SparkSession, root: str, suffix: str = ".csv", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file_key, start, end, number``: ranges of whole records, and the number of the first, for the files under ``root``.

    ``suffix`` is that of the lower-cased key.
    """
    files = list_objects(spark, root).where(F.lower("key").endswith(suffix) & (F.col("size") > 0)).select(F.col("key").alias("file_key"), "size")
    files = materialize(files, "csv-files")
    blocks = files.select("file_key", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_bytes))).alias("start")).select(
        "file_key", "start", F.least("size", F.col("start") + block_bytes).alias("end"))
    starts = spread(blocks).mapInArrow(_range_starts(root), "file_key string, start long").where("start is not null").join(files, "file_key").where("start < size")
    in_file = Window.partitionBy("file_key").orderBy("start")
    ranges = materialize(starts.select("file_key", "start", F.coalesce(F.lead("start").over(in_file), "size").alias("end")), "csv-ranges")
    scanned = materialize(spread(ranges).mapInArrow(
        _scan_ranges(root), "file_key string, start long, first0 long, n0 long, out0 long, first1 long, n1 long, out1 long"), "csv-states")
    # a range keeps the state it is given, turns it round, or ends in one state whatever came before
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    turns = scanned.withColumn("_turns", F.sum(F.when(F.col("out0") > F.col("out1"), 1).otherwise(0)).over(in_file.rowsBetween(Window.unboundedPreceding, 0)))
    fixed = F.last(F.when(F.col("out0") == F.col("out1"), F.struct("out0", "_turns")), ignorenulls=True).over(before)
    known = turns.withColumn("_fixed", fixed).withColumn("_sofar", F.coalesce(F.lag("_turns").over(in_file), F.lit(0)))
    inside = F.pmod(F.coalesce("_fixed.out0", F.lit(0)) + F.col("_sofar") - F.coalesce("_fixed._turns", F.lit(0)), F.lit(2)) == 1
    true = known.select("file_key", F.when(inside, F.col("first1")).otherwise(F.col("first0")).alias("start"),
                        F.when(inside, F.col("n1")).otherwise(F.col("n0")).alias("n")).where("start is not null").join(files, "file_key")
    return materialize(true.select("file_key", "start", F.coalesce(F.lead("start").over(in_file), "size").alias("end"),
                                   F.coalesce(F.sum("n").over(before), F.lit(0)).alias("number")), "csv-records")


def read_csv_columns(spark: SparkSession, root: str, columns: Sequence[str], suffix: str = ".csv", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file_key, record_no`` and the text of each of ``columns``, for every data record of every CSV file under ``root``.

    ``file_key`` is the path below ``root``. A column that a file or a short record lacks is null; fields
    beyond the header are left out. Empty files and files with a header only give no rows.
    """
    ranges = whole_record_ranges(spark, root, suffix, block_bytes)
    none = F.lit(None).cast("array<int>")
    first = ranges.where("number = 0").groupBy("file_key").agg(F.max_by(F.struct("start", "end"), "start").alias("r"))  # only empty lines come before
    heads = first.select("file_key", "r.start", "r.end", F.lit(0).cast("long").alias("number"), none.alias("places"))
    records = "file_key string, record_no long, record string, places array<int>"
    names = spread(heads).mapInArrow(_read_records(root, only_first=True), records).select("file_key", header_names(split_fields(F.col("record"))).alias("names"))
    places = F.array(*[(F.array_position("names", c) - 1).cast("int") for c in columns])
    placed = ranges.join(names.select("file_key", places.alias("places")), "file_key").select("file_key", "start", "end", "number", "places")
    found = spread(materialize(placed, "csv-places")).mapInArrow(_read_records(root), records).where("record_no > 0")

    def field(i: int) -> Column:
        return F.when(F.col("places")[i] >= 0, F.get(F.col("fields"), F.col("places")[i]))

    cells = found.select("file_key", "record_no", "places", F.explode(F.array(split_fields(F.col("record")))).alias("fields"))
    return cells.select("file_key", "record_no", *[field(i).alias(c) for i, c in enumerate(columns)])
