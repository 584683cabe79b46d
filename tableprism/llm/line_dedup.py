"""Remove lines that repeat, exactly or nearly, across and within documents.

Lines are normalised to their lower-cased words. Their 64-bit SimHashes are joined on blocks: of
``BLOCKS`` blocks, two hashes that differ in at most ``DIFFER`` bits agree on all but ``DIFFER``, so
every choice of that many blocks is a join key. Many hashes that differ in a few bits more meet as well;
up to ``NEAR`` bits, the edit similarity of the normalised lines decides. Whether two lines meet depends
on nothing but the two. Most lines that share a block do so by chance, so hashes without a near one are
sorted out first, packed as plain numbers.

One changed word moves many bits of a short line's SimHash. So each line is also cut into ``GAPS`` parts of its
words, and hashed without each part that holds at most a fifth of its letters. Lines that agree in such a hash
differ in that part only, which keeps them similar enough whatever stands there: they are linked unseen.
One occurrence of each connected group stays, the first by document id and position.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprism.llm.components import connected_components
from tableprism.llm.joins import likely_partners
from tableprism.llm.shingles import gapped_hashes, mix, sequence_hashes, text_slices, word_hashes
from tableprism.session import materialize

BLOCKS = 6
DIFFER = 4
GAPS = 8
NEAR = 8
LEAST_SIMILARITY = 0.8
LEAST_WORDS, LEAST_LETTERS = 2, 8  # lines with less of both stay: they are equal by chance; many scripts write whole sentences as one word
REACH = 12  # words looked at to find where two lines go on alike
HASHES_AT_ONCE = 2_000_000
DEALT = 256  # parts that the blocks of one choice are dealt into
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LETTER_STARTS = LETTERS & (np.arange(256) & 0xC0 != 0x80)  # without the bytes that continue a character
LINES = pa.schema([("doc", pa.int64()), ("h", pa.int64()), ("line", pa.int32()), ("id", pa.int64()), ("simhash", pa.int64()), ("gapped", pa.list_(pa.int64()))])
LINES_TYPE = "doc long, h long, line int, id long, simhash long, gapped array<long>"


def distinct_words(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's words once, so that common words don't outvote the telling ones; the same form as the arguments."""
    line = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = mix(words ^ mix(line + np.uint64(1)))
    order = np.argsort(keys)
    keys = keys[order]
    kept = np.sort(order[np.r_[True, keys[1:] != keys[:-1]]]) if len(keys) else order
    return words[kept], np.searchsorted(kept, first)


def simhashes(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Bitwise majority over the word hashes of each line that has words."""
    out, rows = np.zeros(len(first) - 1, np.uint64), np.flatnonzero(first[1:] > first[:-1])
    if len(rows):
        half, n = np.uint64(32), np.diff(first)[rows].astype(np.uint64)
        for k in np.arange(32, dtype=np.uint64):  # bits k and k + 32 are counted in the two halves of one number
            both = np.add.reduceat((words >> k) & np.uint64(1 << 32 | 1), first[rows])
            low, high = both & np.uint64((1 << 32) - 1), both >> half
            out[rows] |= (2 * low > n).astype(np.uint64) << k | (2 * high > n).astype(np.uint64) << (k + half)
    return out


def gapped_keys(words: np.ndarray, first: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line without one part, for parts short enough, and which of the parts these are.

    ``letters`` counts the letters before each word, and those of all words at its end. Parts count with the spaces between their words.
    """
    size = np.diff(first)
    edges = first[:-1, None] + size[:, None] * np.arange(GAPS + 1) // GAPS
    held = np.diff(edges)
    part = np.diff(letters[edges]) + held - 1
    line = letters[first[1:]] - letters[first[:-1]] + size - 1
    short = (held > 0) & (part <= line[:, None] * (1 - LEAST_SIMILARITY) + 1e-9)
    return gapped_hashes(words, first, edges[:, :-1], edges[:, 1:]), short


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (doc, h, line number, hash of the normalised line, SimHash, hashes without one part) from (doc, h, text)."""
    for batch in batches:
        docs, hashes = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        for row, data, offsets in text_slices(batch.column(2)):
            starts = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
            starts = starts[starts < len(data)]
            owner = np.searchsorted(offsets, starts, "right") - 1
            words, first = word_hashes(data, np.r_[starts, len(data)], LETTERS)
            # A text's first line is number 0; rows without text have no line.
            number = np.arange(len(starts)) - np.searchsorted(starts, offsets[owner])
            whole, rough = sequence_hashes(words, first), simhashes(*distinct_words(words, first))
            before = np.r_[0, np.cumsum(LETTER_STARTS[data])]
            inside = LETTERS[data]
            begins = inside & np.r_[True, ~inside[:-1]] if len(data) else inside
            begins[starts] = inside[starts]
            keys, short = gapped_keys(words, first, before[np.r_[np.flatnonzero(begins), len(data)]])
            letters = np.diff(before[np.r_[starts, len(data)]])
            told = np.flatnonzero((np.diff(first) >= LEAST_WORDS) | (letters >= LEAST_LETTERS))
            ends = np.r_[0, np.cumsum(short[told].sum(1))].astype(np.int32)
            gapped = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[told][short[told]].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(docs[row + owner[told]]), pa.array(hashes[row + owner[told]]), pa.array(number[told].astype(np.int32)),
                                              pa.array(whole[told].view(np.int64)), pa.array(rough[told].view(np.int64)), gapped], schema=LINES)


def block_masks() -> list[int]:
    """The bits of each choice of blocks that serves as a join key."""
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    return [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen) for chosen in combinations(range(BLOCKS), BLOCKS - DIFFER)]


def block_keys(simhash: Column) -> Column:
    """Join keys of a SimHash, the same whatever other lines there are."""
    return F.array(*(F.xxhash64(simhash.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)), F.lit(k)) for k, mask in enumerate(block_masks())))


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (choice of blocks, part, packed SimHashes) from (SimHash); equal blocks go to one part."""
    def pack(hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k, mask in enumerate(block_masks()):
            part = (mix(hashes & np.uint64(mask)) % np.uint64(DEALT)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            parts, first = np.unique(part[order], return_index=True)
            packed = [x.tobytes() for x in np.split(hashes[order], first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(parts), k, np.int32)), pa.array(parts), pa.array(packed, pa.binary())], names=["choice", "part", "hashes"])

    held, n = [], 0
    for batch in batches:
        held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
        n += len(batch)
        if n >= HASHES_AT_ONCE:
            yield from pack(np.concatenate(held))
            held, n = [], 0
    if n:
        yield from pack(np.concatenate(held))


def near_hashes(hashes: np.ndarray, mask: int) -> np.ndarray:
    """Those of ``hashes`` that have another one within ``NEAR`` bits among those with the same bits under ``mask``."""
    hashes = hashes[np.lexsort((hashes, hashes & np.uint64(mask)))]
    key = hashes & np.uint64(mask)
    begins = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    size = np.diff(np.r_[begins, len(key)])
    begin, size = np.repeat(begins, size), np.repeat(size, size)
    near, step, todo = np.zeros(len(key), bool), 1, np.flatnonzero(size > 1)
    while len(todo):  # each hash that has found none yet is compared with the next one of its block, around the end
        other = begin[todo] + (todo - begin[todo] + step) % size[todo]
        found = np.bitwise_count(hashes[todo] ^ hashes[other]) <= NEAR
        near[todo[found]] = near[other[found]] = True
        step += 1
        todo = todo[~near[todo] & (size[todo] > step)]
    return np.unique(hashes[near])


def _near_in_part(rows: pa.Table) -> pa.Table:
    """SimHashes with a near one, from all rows of one part."""
    hashes = np.concatenate([np.frombuffer(x, np.uint64) for x in rows.column("hashes").to_pylist()])
    return pa.table({"simhash": near_hashes(hashes, block_masks()[rows.column("choice")[0].as_py()]).view(np.int64)})


def common_start(x: str, y: str) -> int:
    """Number of equal characters at the beginning of both, found by halving."""
    low, high = 0, min(len(x), len(y))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if x[low:middle] == y[low:middle] else (low, middle - 1)
    return low


def edits_at_most(x: str, y: str) -> int:
    """An upper bound of the edit distance, close where few words differ: the cost of one way through both texts, word by word."""
    a, b = x.split(" "), y.split(" ")
    i = j = cost = 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            i, j = i + 1, j + 1
            continue
        # Up to the nearest place where two words agree again, the longer side counts in full, with a space for each word.
        steps = ((s, n - s) for n in range(1, REACH) for s in range(n + 1))
        s, t = next(((s, t) for s, t in steps if a[i + s : i + s + 2] == b[j + t : j + t + 2] != []), (len(a) - i, len(b) - j))
        cost += max(sum(map(len, a[i : i + s])) + s, sum(map(len, b[j : j + t])) + t)
        i, j = i + s, j + t
    return cost + sum(map(len, a[i:] + b[j:])) + len(a) - i + len(b) - j


def _differing_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut off what both lines of a pair begin and end with, which leaves their edit distance unchanged.

    Nothing is left of pairs that are known to be near enough.
    """
    for batch in batches:
        left, right = [], []
        for x, y, most in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4))):
            start = common_start(x, y)
            x, y = x[start:], y[start:]
            end = common_start(x[::-1], y[::-1])
            x, y = x[: len(x) - end], y[: len(y) - end]
            near = edits_at_most(x, y) <= most
            left.append("" if near else x)
            right.append("" if near else y)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(left, pa.string()), pa.array(right, pa.string()), batch.column(4)],
                                         names=["a", "b", "x", "y", "most"])


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose normalised lines have the least edit similarity."""
    both = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
    most = F.floor(F.greatest(F.length("x"), F.length("y")) * (1 - LEAST_SIMILARITY) + 1e-9).cast("int")
    parts = both.select("a", "b", "x", "y", most.alias("most")).where(F.abs(F.length("x") - F.length("y")) <= F.col("most")).mapInArrow(
        _differing_parts, "a long, b long, x string, y string, most int")
    return parts.where(F.call_function("levenshtein", "x", "y", "most") >= 0).select("a", "b")


def _wanted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (id, line) from (text, line numbers, ids)."""
    for batch in batches:
        ids, lines = [], []
        for text, numbers, own in zip(*batch.columns):
            parts = text.as_py().split("\n")
            ids += own.as_py()
            lines += [parts[n] for n in numbers.as_py()]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.string())], names=["id", "line"])


def _one_part_apart(every: DataFrame) -> DataFrame:
    """Links ``(a, b)`` from each line to the first one that agrees with it but for one short part."""
    keys = every.select("id", F.explode("gapped").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b != last")
    return keys.join(hubs, "key").where("id != b").select(F.col("id").alias("a"), "b").distinct()


def similar_lines(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """``(node, component)`` of the distinct lines that are linked to a smaller one, by line hash."""
    every = materialize(lines.groupBy("id").agg(F.min("simhash").alias("simhash"), F.min(F.struct("doc", "h", "line")).alias("at"), F.first("gapped").alias("gapped")), "distinct")
    known = connected_components(_one_part_apart(every), "a", "b")
    every = every.drop("gapped")
    met = materialize(every.select("simhash").mapInArrow(_dealt, "choice int, part int, hashes binary").groupBy("choice", "part").applyInArrow(
        _near_in_part, "simhash long").distinct(), "near-hashes")
    near_lines = likely_partners(every, met, "simhash").join(met, "simhash", "left_semi")
    distinct = materialize(near_lines.join(known, F.col("id") == F.col("node"), "left").select(
        "id", "simhash", "at", F.coalesce("component", "id").alias("root")), "near-lines")
    keyed = distinct.select("id", "simhash", "root", F.explode(block_keys(F.col("simhash"))).alias("key"))
    # Blocks of lines that are linked already need no comparison.
    over = "over (partition by key)"
    shared = materialize(keyed.select("*", F.expr(f"min(id) {over}").alias("hub"), F.expr(f"min(root) {over}").alias("r"), F.expr(f"max(root) {over}").alias("t")).where(
        "r != t").drop("r", "t"), "blocks")
    needed = distinct.join(shared.select("id").distinct(), "id").groupBy("at.doc", "at.h").agg(F.collect_list(F.struct("at.line", "id")).alias("wanted"))
    texts = materialize(likely_partners(docs, needed, "doc").join(needed, ["doc", "h"]).select("text", "wanted.line", "wanted.id").mapInArrow(
        _wanted_lines, "id long, line string").select("id", F.trim(F.regexp_replace(F.lower("line"), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")).alias("text")).distinct(), "line-texts")
    near = F.bit_count(F.col("simhash").bitwiseXOR(F.col("s"))) <= NEAR
    hubs = shared.join(distinct.select(F.col("id").alias("hub"), F.col("simhash").alias("s"), F.col("root").alias("other")), "hub").where((F.col("root") != F.col("other")) & near)
    first = materialize(_verified(hubs.select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(), texts), "links")
    # What the hubs left apart is compared pair by pair; blocks that are one component by now drop out.
    roots = connected_components(known.toDF("a", "b").unionByName(first), "a", "b")
    rooted = shared.select("key", "id", "simhash").join(roots, F.col("id") == F.col("node"), "left").select(
        "key", "id", "simhash", F.coalesce("component", "id").alias("root"))
    split = rooted.groupBy("key").agg(F.min("root").alias("r"), F.max("root").alias("t")).where("r != t").select("key")
    left = rooted.join(split, "key")
    right = left.select("key", F.col("id").alias("b"), F.col("simhash").alias("s"), F.col("root").alias("other"))
    rest = left.join(right, "key").where((F.col("id") < F.col("b")) & (F.col("root") != F.col("other")) & near).select(F.col("id").alias("a"), "b").distinct()
    return connected_components(roots.toDF("a", "b").unionByName(_verified(rest, texts)), "a", "b")


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with repeated lines taken out of the text, plus ``n_lines`` and ``n_removed``.

    Lines end at a line feed. Lines of fewer than ``LEAST_WORDS`` words and ``LEAST_LETTERS`` letters stay, and so do null texts. Texts
    of any length are read whole. Rows with equal id and text are treated alike, as one document. Other columns pass through unchanged,
    but for any named as the two that are added, which these replace. No rows give no rows.
    """
    told = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).cast("long").alias("doc"),
                       F.xxhash64(text_col).alias("h"), F.col(text_col).alias("text"))
    texts = told.select("doc", "h", "text")
    lines = materialize(texts.mapInArrow(_lines, LINES_TYPE), "lines")
    groups = similar_lines(lines, texts)
    grouped = lines.join(groups, F.col("id") == F.col("node"), "left").select("doc", "h", "line", F.coalesce("component", "id").alias("line_group"))
    kept = grouped.groupBy("line_group").agg(F.min(F.struct("doc", "h", "line")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    gone = grouped.join(kept, "line_group").where(F.struct("doc", "h", "line") != F.col("first")).groupBy(
        F.col("doc").alias("in_doc"), F.col("h").alias("in_text")).agg(F.collect_set("line").alias("gone"))
    gone = materialize(gone, "repeats")
    all_lines = F.split("text", "\n", -1)
    left = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.filter(all_lines, lambda _, i: ~F.array_contains("gone", i)), "\n"))
    return told.join(gone, F.col("doc").eqNullSafe(F.col("in_doc")) & (F.col("h") == F.col("in_text")), "left").select(
        *((left if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(all_lines)).cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))
