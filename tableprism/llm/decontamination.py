"""Find passages of benchmark items inside documents, by a prefix-filtered join on words.

An item is cut into windows of consecutive words. A document can only contain a window if it contains
the window's rarest word, so that word alone is joined. Position and length bound the place where the
whole window would have to lie, and the words there are compared one by one. Everything runs in
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprism.session import materialize

WINDOW_WORDS = 10
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ANCHORS_AT_ONCE = 20_000  # rows of at most about 1 KB that every executor holds while documents stream by


def words(text: str) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, with A-Z lower-cased; null has none."""
    t = F.coalesce(F.col(text), F.lit(""))
    lower = F.when(F.length(t) == F.octet_length(t), F.lower(t)).otherwise(F.translate(t, UPPER, LOWER))
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _anchors(items: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """For each item and rare word: the stretch of windows that this word stands for.

    ``at`` is the word's place in ``part``, the words of those windows; the windows start at 0, 1, ...
    of ``part`` and have ``n`` words each.
    """
    each = items.select("item_id", "w", F.posexplode("w").alias("at", "word")).join(counts, "word", "left").select(
        "item_id", "w", "at", "word", F.coalesce("documents", F.lit(0)).alias("documents"))
    ranked = each.groupBy("item_id", "w").agg(F.array_sort(F.collect_list(F.struct("at", "documents", "word"))).alias("ranks")).withColumn(
        "n", F.least(F.size("w"), F.lit(size)))
    windows = ranked.select("item_id", "w", "n", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("w") - F.col("n")), lambda s: F.struct(s.alias("start"), F.array_min(F.transform(
            F.slice("ranks", s + 1, F.col("n")), lambda r: F.struct(r["documents"], r["word"], r["at"]))).alias("rare")))).alias("x"))
    return windows.groupBy("item_id", "w", "n", F.col("x.rare.word").alias("word"), F.col("x.rare.at").alias("place")).agg(
        F.min("x.start").alias("low"), F.max("x.start").alias("high")).select(
        F.xxhash64("word", "item_id", "place").alias("k"), "item_id", "word", "n",
        (F.col("place") - F.col("low")).alias("at"), F.expr("slice(w, low + 1, high - low + n)").alias("part"))


def contaminated_spans(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, row: str = "row", text_col: str = "text",
                       item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(row, item_id, start, end)``: stretches of document words that windows of an item cover, ``end`` exclusive.

    A window has ``size`` words, or all words of a shorter item; items without words have none.
    Items are joined in blocks of about a fixed number of rows, so their table may have any size.
    """
    listed = items.select(F.col(item_col).cast("string").alias("item_id"), words(item_text).alias("w")).where("size(w) > 0").distinct()
    vocabulary = listed.select(F.explode("w").alias("word")).distinct()
    doc_words = docs.select(row, words(text_col).alias("w"))
    counts = doc_words.select(F.explode("w").alias("word")).join(vocabulary, "word").groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    anchors = materialize(_anchors(listed, counts, size), "anchors")
    blocks = anchors.count() // ANCHORS_AT_ONCE + 1
    found = None
    for k in range(blocks):
        block = F.broadcast(anchors.where(F.pmod("k", F.lit(blocks)) == k))
        # A word next to the rare one belongs to every window of two words or more on at least one side.
        near = doc_words.select(row, "w", F.posexplode("w").alias("pos", "word")).join(block, "word").where(
            "n = 1 or get(w, pos + 1) = get(part, at + 1) or (pos > 0 and at > 0 and get(w, pos - 1) = get(part, at - 1))").select(
            row, "item_id", "n", "part", F.greatest(F.lit(0), F.col("at") - F.col("pos")).alias("skip"), (F.col("pos") - F.col("at")).alias("first"),
            F.expr("slice(w, greatest(0, pos - at) + 1, size(part) - greatest(0, at - pos))").alias("own"))
        # Windows are exploded, not filtered with a lambda: lambdas end code generation, and each match would carry its whole document.
        hits = near.where("skip <= size(part) - n").select("*", F.explode(F.sequence(F.col("skip"), F.size("part") - F.col("n"))).alias("s")).where(
            "slice(own, s - skip + 1, n) = slice(part, s + 1, n)").select(
            row, "item_id", (F.col("first") + F.col("s")).alias("start"), (F.col("first") + F.col("s") + F.col("n")).alias("end"))
        found = hits if found is None else found.unionByName(hits)
    return found


def decontaminate(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` per row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window, ``items`` lists the ids (as sorted
    strings) of the items found. Null texts have no words; rows that repeat an id stay apart.
    """
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h")).alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sizes = rows.select("row", "doc_id", F.size(words("text")).cast("long").alias("n_words"))
    spans = materialize(contaminated_spans(rows, items, size, item_col=item_col, item_text=item_text), "hits")
    along = Window.partitionBy("row").orderBy("start", "end")
    covered = spans.select("row", "start", "end").distinct().withColumn(
        "past", F.coalesce(F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).groupBy("row").agg(
        F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "past"))).cast("long").alias("n_hit"))
    named = spans.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return sizes.join(covered.join(named, "row"), "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))
