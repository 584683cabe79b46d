"""Remove byte passages that already occur in an earlier document, by filing windows under sampled strings.

Each window of ``depth`` bytes is filed under its least 16-byte string, which equal windows share. Equal
windows are then found by sorting 64-bit hashes of their bytes; no suffix is put in byte order, as every
suffix of the input would have to be moved for that. Neighbouring windows under one string form a run.

1. Runs are sorted by the hash of that string, then of all their bytes. A run whose bytes also lie in an earlier
   document is a repeat; one whose string no earlier document has is not.
2. The rest (near the ends of repeats) is sorted by hashes of whole windows. Equal windows are exactly the repeats.

Within a task's batch, equal runs are settled on the spot, so much-copied passages are few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprism.llm.shingles import _BASE, _BASE_INVERSE, _STEP, _powers, mix, text_slices
from tableprism.session import materialize

DIGIT = 16
PLACES = np.uint64((1 << 24) - 1)
RUN = (np.uint64, np.uint64, np.int64, np.int64, np.uint8)  # first digit, hash of the bytes, document, start, windows
SPAN = "doc long, low long, high long, digit long, windows int"
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length as bytes, like bytes of all rows together, which compresses well."""
    return b"".join(np.ascontiguousarray(c.view(np.uint8).reshape(len(c), -1).T).tobytes() for c in columns)


def unpack(data: bytes, kinds: tuple) -> list[np.ndarray]:
    widths = [np.dtype(k).itemsize for k in kinds]
    n, at, out = len(data) // sum(widths), 0, []
    for kind, width in zip(kinds, widths):
        out.append(np.ascontiguousarray(np.frombuffer(data, np.uint8, n * width, at).reshape(width, n).T).view(kind)[:, 0] if n else np.zeros(0, kind))
        at += n * width
    return out


class Hashes:
    """Hashes of any stretches of a byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        if len(data):
            np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=self.sums[1:])
        self.back = _powers(_BASE_INVERSE, len(data) + 1)

    def of(self, low: np.ndarray | slice, high: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[high] - self.sums[low]) * self.back[low])


def runs(data: np.ndarray, offsets: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """``(first digit, hash, row, start, windows)`` of all runs of the rows' windows."""
    if len(data) < depth:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    hashes = Hashes(data)
    digit = hashes.of(slice(0, len(data) - DIGIT + 1), slice(DIGIT, len(data) + 1))
    least = (digit & ~PLACES) | (np.arange(len(digit), dtype=np.uint64) & PLACES)  # the leftmost of equal ones
    width, span = depth - DIGIT + 1, 1
    while span < width:
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    starts = np.arange(len(least))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    inside = starts + depth <= offsets[row + 1]
    starts, row, place = starts[inside], row[inside], (least & PLACES)[inside]
    if not len(starts):
        return runs(data[:0], offsets, depth)
    first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])])
    windows = np.diff(np.r_[first, len(starts)])
    low, row = starts[first], row[first]
    at = low + ((place[first].astype(np.int64) - low) & int(PLACES))
    content = mix(hashes.of(low, low + windows + depth - 1) + windows.astype(np.uint64))
    return digit[at], content, row, low - offsets[row], windows


def earlier(digit: np.ndarray, content: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run the first document with its digit, and with its bytes."""
    def least(*keys: np.ndarray) -> np.ndarray:
        order = np.lexsort((doc, *keys))
        new = np.r_[True, np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)]
        out = np.empty(len(doc), doc.dtype)
        out[order] = doc[order][new][np.cumsum(new) - 1]
        return out
    return (least(digit), least(content, digit)) if len(doc) else (doc, doc)


def _file_runs(depth: int, buckets: int):
    """Packed runs by bucket of their first digit; bucket -1 holds what the batch itself settles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in text_slices(batch.column(1)):
                digit, content, owner, start, windows = runs(data, offsets, depth)
                doc = ids[row + owner]
                settled = earlier(digit, content, doc)[1] < doc
                bucket = np.where(settled, -1, (digit >> np.uint64(40)).astype(np.int64) % buckets)
                order = np.argsort(bucket, kind="stable")
                columns = [x[order] for x in (digit, content, doc, start, windows.astype(np.uint8))]
                cuts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0, True]) if len(order) else np.zeros(1, int)
                packed = [pack(*(x[a:b] for x in columns)) for a, b in zip(cuts[:-1], cuts[1:])]
                names = bucket[order][cuts[:-1]] if len(order) else np.zeros(0, np.int64)
                # Settled runs need no partner; any group may pass them on.
                names = np.where(names < 0, -1 - row % buckets, names)
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(packed, pa.binary())], names=["bucket", "runs"])
    return run


def _sort_runs(depth: int):
    """Spans of repeated runs (``windows`` 0), and the runs that whole windows must decide."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        digit, content, doc, start, windows = (np.concatenate(x) for x in zip(*(unpack(r, RUN) for r in rows.runs)))
        if rows.bucket.iloc[0] < 0:
            repeated, open_ = np.ones(len(doc), bool), np.zeros(len(doc), bool)
        else:
            by_digit, by_content = earlier(digit, content, doc)
            repeated = by_content < doc
            undecided = ~repeated & (by_digit < doc)
            open_ = ~repeated & np.isin(digit, np.unique(digit[undecided]))  # with the earlier documents' runs to compare with
        out = repeated | open_
        return pd.DataFrame({"doc": doc[out], "low": start[out], "high": (start + windows + depth - 1)[out], "digit": digit[out].view(np.int64),
                             "windows": np.where(repeated, 0, windows)[out]})
    return run


def _cut_windows(buckets: int):
    """The bytes of undecided runs, by bucket of their first digit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[int, list] = {}
            for doc, text, some in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                data = text.encode()
                low, high, digit = (some.values.field(k).to_numpy() for k in range(3))
                for a, b, k in zip(low.tolist(), high.tolist(), ((digit.view(np.uint64) >> np.uint64(40)) % np.uint64(buckets)).tolist()):
                    out.setdefault(k, []).append((doc, a, data[a:b]))
            rows = [(k, pack(np.array([x[0] for x in v]), np.array([x[1] for x in v]), np.array([len(x[2]) for x in v])), b"".join(x[2] for x in v)) for k, v in out.items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()),
                                              pa.array([r[2] for r in rows], pa.binary())], names=["bucket", "places", "data"])
    return run


def _sort_windows(depth: int):
    """Spans of the windows that an earlier document has too."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        doc, start, size = (np.concatenate(x) for x in zip(*(unpack(r, (np.int64,) * 3) for r in rows.places)))
        begin = np.r_[0, np.cumsum(size)[:-1]]
        count = size - depth + 1
        owner = np.repeat(np.arange(len(doc)), count)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        at = begin[owner] + step
        window = Hashes(np.frombuffer(b"".join(rows.data), np.uint8)).of(at, at + depth)
        repeated = earlier(window, window, doc[owner])[0] < doc[owner]
        owner, step = owner[repeated], step[repeated]
        new = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(step) != 1)]) if len(owner) else np.zeros(0, int)
        last = np.r_[new[1:], len(owner)] - 1 if len(owner) else new
        low = start[owner[new]] + step[new]
        return pd.DataFrame({"doc": doc[owner[new]], "low": low, "high": start[owner[new]] + step[last] + depth})
    return run


KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, spans in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            data, removed, n = (text or "").encode(), 0, 0
            if spans.is_valid and len(spans.values):
                edges = np.zeros(len(data) + 1, np.int64)
                low, high = (np.minimum(spans.values.field(k).to_numpy(), len(data)) for k in (0, 1))
                np.add.at(edges, low, 1)
                np.add.at(edges, high, -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed, n = int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                data = np.frombuffer(data, np.uint8)[~gone].tobytes()
            out.append((doc, len(data) + removed, removed, n, data))
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*out) if out else [[]] * 5, KEPT)], schema=KEPT)


def remove_repeated_passages(docs: DataFrame, depth: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` per row of ``docs``; ``kept`` holds the remaining bytes.

    A byte goes if a string of ``depth`` bytes (17 or more) around it also starts in a document with a
    smaller id. Texts are UTF-8; a null text is empty. Ids should be unique: rows of equal id lose the
    same places, and rows without an id keep all.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    there = texts.where("doc is not null and text is not null")
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = materialize(there.mapInArrow(_file_runs(depth, buckets), "bucket long, runs binary").groupBy("bucket").applyInPandas(_sort_runs(depth), SPAN), "runs")
    undecided = spans.where("windows > 0").groupBy("doc").agg(F.collect_list(F.struct("low", "high", "digit")).alias("runs"))
    windows = there.join(undecided, "doc").select("doc", "text", "runs").mapInArrow(_cut_windows(buckets), "bucket long, places binary, data binary")
    more = windows.groupBy("bucket").applyInPandas(_sort_windows(depth), "doc long, low long, high long")
    gone = spans.where("windows = 0").select("doc", "low", "high").unionByName(more).groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("gone"))
    return texts.join(gone, "doc", "left").select("doc", "text", "gone").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
