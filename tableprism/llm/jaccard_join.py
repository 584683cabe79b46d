"""Jaccard self-join of documents on word n-grams, by vertical partitioning.

The global order of n-grams is the order of their hashes. It is cut into fragments twice:

* Finely, to find candidates. Two sets of similarity ``t`` differ in a bounded number of n-grams, so
  with more fragments than that at least one fragment is equal in both. Documents that agree on a
  whole fragment fall into one cluster. An n-gram that thousands of documents share joins nobody
  unless all its neighbours in the order are shared too.
* Coarsely, to verify. Within a cluster, overlaps are counted fragment by fragment and summed per
  pair. Large clusters are dealt out as pairs of bounded blocks, and a task returns links that span
  what it found connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprism.llm.components import connected_components, spanning_links
from tableprism.llm.joins import likely_partners
from tableprism.llm.shingles import mix, shingle_sets
from tableprism.session import materialize

BLOCK_DOCS = 2048
BLOCK_SHINGLES = 3_000_000
COUNTED_AT_ONCE = 4_000_000


def size_classes(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """``(smallest size, most differing n-grams, fragments)`` of each class of set sizes.

    The bound holds for pairs whose smaller set is in the class. The fragments beyond the bound let
    each document do without its most common ones.
    """
    out, low = [], 1
    while low <= largest:
        high = max(low + 1, low * 3 // 2)
        differ = (high - 1) * (100 - percent) // percent
        out.append((low, differ, differ + 1 + (differ + 7) // 8))
        low = high
    return out


def fragment_signatures(grams: np.ndarray, percent: int, classes: list[tuple[int, int, int]]) -> list[tuple[int, int, np.ndarray]]:
    """``(class, dispensable, hashes)`` for every class that a partner's size may fall into.

    The hashes stand for the contents of the fragments. A partner agrees on more than ``dispensable`` of
    them, so that many can be left out if all documents leave out the most common ones.
    """
    n, found = len(grams), []
    if not n:
        return found
    lows = [c[0] for c in classes]
    first = np.searchsorted(lows, -(-n * percent // 100), "right") - 1
    for k in range(first, np.searchsorted(lows, n, "right")):
        _, differ, fragments = classes[k]
        at = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
        begins = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        content = mix(np.add.reduceat(mix(grams), begins) + np.uint64(k << 32) + at[begins].astype(np.uint64))
        if len(begins) <= differ:  # all fragments that agree may be empty ones: n-grams of the prefix, one of which partners share, tell instead
            content = np.r_[content, mix(grams[: n - -(-n * percent // 100) + 1] + np.uint64(k + 1))]
        found.append((k, max(0, len(begins) - differ - 1), content))
    return found


def set_hash(grams: np.ndarray) -> int | None:
    """Signed 64-bit hash of a whole set of n-grams; None for the empty set."""
    return int(mix(mix(grams).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0]) if len(grams) else None


def _describe(words: int):
    """Rows of (id, number of n-grams, hash of the set) from (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets = zip(*((len(g), set_hash(g)) for g in shingle_sets(batch.column(1), words))) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64())],
                                             names=["doc_id", "n_shingles", "set_hash"])
    return run


def _signatures(words: int, percent: int):
    """Rows of (hash of the set, class, dispensable, fragment signatures) from (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = size_classes(percent, 1 << 40)
        for batch in batches:
            rows = [(set_hash(g), *x) for g in shingle_sets(batch.column(1), words) for x in fragment_signatures(g, percent, classes)]
            sets, kinds, spare, marks = zip(*rows) if rows else ((), (), (), ())
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, marks)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *marks]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.int64()), pa.array(kinds, pa.int32()), pa.array(spare, pa.int32()), lists],
                                             names=["set_hash", "class", "spare", "signatures"])
    return run


def _grams(words: int):
    """Replace the text of (cluster, set_hash, text) by its sorted n-gram hashes as bytes.

    Rows whose text has another set, which happens where ids repeat, are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [g.tobytes() if set_hash(g) == own else None
                      for g, own in zip(shingle_sets(batch.column(2), words), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                                             names=["cluster", "set_hash", "grams"]).filter(pa.array([g is not None for g in packed]))
    return run


def partial_overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two blocks of sets, summed over fragments of the n-gram order."""
    total = np.zeros(len(left) * len(right), np.int32)
    grams, rows = [np.concatenate(x) for x in (left, right)], [np.repeat(np.arange(len(x)), [len(g) for g in x]) for x in (left, right)]
    order = np.argsort(grams[1], kind="stable")
    ordered, owner = grams[1][order], rows[1][order]
    first, last = np.searchsorted(ordered, grams[0], "left"), np.searchsorted(ordered, grams[0], "right")
    by_gram = np.argsort(first, kind="stable")
    first, count, own = first[by_gram], (last - first)[by_gram], rows[0][by_gram]
    ends, low = np.cumsum(count), 0
    while low < len(own):  # a fragment holds about COUNTED_AT_ONCE shared occurrences
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + COUNTED_AT_ONCE, "right")))
        n = count[low:high]
        at = np.repeat(first[low:high] - np.cumsum(n) + n, n) + np.arange(n.sum())
        total += np.bincount(np.repeat(own[low:high], n) * len(right) + owner[at], minlength=len(total)).astype(np.int32)
        low = high
    return total.reshape(len(left), len(right))


def _links_in_blocks(percent: int):
    """Links between the sets of two blocks of one cluster (or within one)."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        i, j = int(rows.i.iloc[0]), int(rows.j.iloc[0])
        sets = [np.frombuffer(g, np.uint64) for g in rows.grams]
        ids, block = rows.set_hash.to_numpy(), rows.block.to_numpy()
        a, b = np.flatnonzero(block == i), np.flatnonzero(block == j)
        if not len(a) or not len(b):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        left, right = [sets[x] for x in a], [sets[x] for x in b]
        both = partial_overlaps(left, right).astype(np.int64)
        sizes = np.array([len(g) for g in left])[:, None] + np.array([len(g) for g in right])[None, :]
        linked = 100 * both >= percent * (sizes - both)
        return pd.DataFrame(spanning_links(linked, ids[a], ids[b]), columns=["a", "b"], dtype="int64")
    return run


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row of ``docs``.

    Two documents are linked when their sets of distinct ``words``-word n-grams satisfy
    ``100 * intersection >= percent * union``; ``component_id`` is the smallest id reachable by
    links. Null or blank texts have no n-gram and link with nothing. Rows that repeat an id are kept
    and count as documents of their own. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = materialize(texts.mapInArrow(_describe(words), "doc_id long, n_shingles long, set_hash long"), "sets")
    signed = texts.mapInArrow(_signatures(words, percent), "set_hash long, class int, spare int, signatures array<long>")
    agreed = signed.select("set_hash", "class", "spare", F.explode("signatures").alias("s")).select(
        "*", F.expr("min(set_hash) over (partition by s)").alias("low"), F.expr("max(set_hash) over (partition by s)").alias("high"),
        F.expr("count(*) over (partition by s)").alias("common")).where("low != high").distinct()
    rare = agreed.withColumn("rank", F.expr("row_number() over (partition by set_hash, class order by common desc, s)")).where("rank > spare")
    shared = rare.select("set_hash", F.expr("min(set_hash) over (partition by s)").alias("hub")).where("set_hash != hub")
    clusters = materialize(connected_components(shared, "set_hash", "hub"), "clusters")
    members = clusters.union(clusters.select("component", "component").distinct()).toDF("set_hash", "cluster")
    chosen = described.where("set_hash is not null").groupBy("set_hash").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")).join(members, "set_hash")
    chosen = materialize(chosen, "members")
    blocks = chosen.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    grams = likely_partners(texts, chosen, "doc_id").join(chosen.select("doc_id", "set_hash", "cluster"), "doc_id").select("cluster", "set_hash", "text").mapInArrow(
        _grams(words), "cluster long, set_hash long, grams binary")
    dealt = grams.join(blocks, "cluster").withColumn("block", F.expr("cast(pmod(xxhash64(set_hash), blocks) as int)")).withColumn(
        "other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "set_hash", "grams").repartition("cluster", "i", "j")
    links = dealt.groupBy("cluster", "i", "j").applyInPandas(_links_in_blocks(percent), "a long, b long")
    joined = connected_components(links, "a", "b").toDF("set_hash", "root")
    rooted = described.where("set_hash is not null").groupBy("set_hash").agg(F.min("doc_id").alias("least")).join(
        joined, "set_hash", "left").withColumn("root", F.coalesce("root", "set_hash"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("set_hash", "component_id")
    return described.join(named, "set_hash", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
