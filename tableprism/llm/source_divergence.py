"""Audit how far the words of every source stray from its language and from the other sources.

``bytes.translate`` lowers A-Z and blanks every ASCII byte that is no letter in one pass over the UTF-8
text, and ``bytes.split`` cuts the terms. Each document is counted by a ``Counter`` of its own; tasks add
these up and send one row per source and term. All that follows works on terms that occur: a source
that lacks a term enters through the share of a term with count 0, never as a row.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprism.session import materialize

SCALE = 1_000_000_000
SLICE_BYTES = 1 << 20  # of a text cut into terms at once
HELD_TERMS = 400_000  # counters of a task before it sends them on
BLOCK = 256  # sources that meet in one join key of a term
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
GROUP = ["lang", "source"]


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in one UTF-8 text of any length."""
    blanked, found, at = text.translate(LETTERS), Counter(), 0
    while at < len(blanked):
        stop = blanked.find(b" ", at + SLICE_BYTES)
        stop = len(blanked) if stop < 0 else stop
        found.update(blanked[at:stop].split())
        at = stop
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``(lang, source, term, n, docs)``; the empty term stands for the source itself."""
    def rows(held: dict) -> pa.RecordBatch:
        out = [(lang, source, term, n, docs[term]) for (lang, source), (counts, docs) in held.items() for term, n in counts.items()]
        lang, source, term, n, docs = zip(*out)
        return pa.RecordBatch.from_arrays([pa.array(lang), pa.array(source), pa.array(term, pa.binary()).cast(pa.string()),
                                           pa.array(n, pa.int64()), pa.array(docs, pa.int64())], names=["lang", "source", "term", "n", "docs"])

    held, size = defaultdict(lambda: (Counter(), Counter())), 0
    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.large_binary())):
            found = term_counts(text.as_py())
            found[b""] = 1
            counts, docs = held[lang, source]
            size -= len(counts)
            counts.update(found)
            docs.update(found.keys())
            size += len(counts)
            if size > HELD_TERMS:
                yield rows(held)
                held.clear()
                size = 0
    if held:
        yield rows(held)


def _share(n: str, total: str) -> Column:
    """The smoothed share of a term in billionths, at least 1; null where no term is kept. Decimals keep it exact."""
    return F.expr(f"1 + ({SCALE} * (cast({n} as decimal(20,0)) + 2)) div nullif({total}, 0)")


def _gap(p: str, q: str) -> Column:
    """How far two shares are apart, weighed against their sum."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def divergence_report(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language in ``docs``.

    Part ``pair`` ranks the language's other sources (``item``) by their distance from the source, summed
    over the terms that at least ``min_docs`` documents of the language hold. Part ``term`` lists up to
    ``top`` terms that the source uses more than its language does. Equal values go by item. ``docs`` needs
    ``text``, ``lang`` and ``source``; null counts as empty, other columns are ignored, and every row is a
    document, repeated or not. A source without terms still has its ``pair`` rows. No rows give no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    counted = materialize(texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long").groupBy(*GROUP, "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    terms = counted.where("term != ''")
    common = terms.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.count(F.lit(1)).alias("sources")).where(
        F.col("docs") >= min_docs).drop("docs")
    used = materialize(terms.drop("docs").join(common, ["lang", "term"]), "common-terms")
    langs = common.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_n").alias("lang_total"))
    sizes = used.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("held"), F.sum("n").alias("total"))
    sources = counted.where("term = ''").select(*GROUP).join(langs, "lang", "left").join(sizes, GROUP, "left").fillna(0)
    sources = materialize(sources.select(*GROUP, "kept", "held", (F.col("total") + 2 * F.col("kept")).alias("total"),
                                         (F.col("lang_total") + 2 * F.col("kept")).alias("lang_total")).withColumn("none", _share("0", "total")), "sources")
    shares = used.join(sources.select(*GROUP, "total", "lang_total", "none"), GROUP).select(
        *GROUP, "term", "sources", "none", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
    more = shares.where("p > q").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), _gap("p", "q").alias("value"))
    others = _distances(sources, shares).select(*GROUP, F.lit("pair").alias("part"), "item", "value")
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    return others.withColumn("rank", place).unionByName(more.withColumn("rank", place).where(F.col("rank") <= top))


def _distances(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for each two sources of a language, in both orders.

    Starts as if the two shared no term: each term of one meets the share of an absent term in the other,
    grouped by equal shares. Terms that both hold then correct the sum.
    """
    a, b = sources.select("lang", "source", "kept", "held", "none"), sources.select(
        "lang", F.col("source").alias("item"), F.col("held").alias("held2"), F.col("none").alias("none2"))
    pairs = a.join(b, "lang").where("source != item")
    absent = pairs.select(*GROUP, "item", ((F.col("kept") - F.col("held") - F.col("held2")) * _gap("none", "none2")).alias("value"))
    levels = shares.groupBy(*GROUP, "p").agg(F.count(F.lit(1)).alias("n"))
    alone = levels.join(pairs.select(*GROUP, "item", "none2"), GROUP).groupBy(*GROUP, "item").agg(F.sum(F.col("n") * _gap("p", "none2")).alias("value"))
    blocks = F.ceil(F.col("sources") / BLOCK).cast("int")
    left = shares.select("lang", "term", "source", "p", "none", F.pmod(F.hash("source"), blocks).alias("block"))
    right = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("p2"), F.col("none").alias("none2"),
                          F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    fix = _gap("p", "p2") - _gap("p", "none2") - _gap("none", "p2") + _gap("none", "none2")
    shared = left.join(right, ["lang", "term", "block"]).where("source < item").groupBy(*GROUP, "item").agg(F.sum(fix).alias("value"))
    one_way = alone.unionByName(shared)
    other_way = one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return absent.unionByName(one_way).unionByName(other_way).groupBy(*GROUP, "item").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
