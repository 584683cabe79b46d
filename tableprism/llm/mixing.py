"""Mix documents of several sources to target weights, with Pareto order sampling.

Every document has an expected number of copies. Its whole part is certain. The fraction is the
probability ``p`` of one more copy, drawn by Pareto order sampling: documents of a source are ranked
by ``(u / (1 - u)) / (p / (1 - p))`` for a random ``u`` of their own, and each in turn is taken if it
fits what is left of the source's target. One too long is passed over for good, as what is left only
shrinks. Sums over a fixed grid of rank values tell how far all documents fit, so only a short stretch
from there on is gone through one by one; this repeats until no document fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprism.session import materialize

GRID = 256  # cells per unit of the rank's logarithm, so that none holds more than about a thousandth of a source
AT_ONCE = 1000  # documents of a source gone through one by one before sums are taken again
LEAST_P = 1e-12  # stands for 0, so that documents with a whole number of expected copies come last
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; null counts as 0."""
    return F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE), "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources in code point order, null last, weigh ``weights`` in turn. Together the targets equal
    the sum of all sizes; a target stops at ``most`` times its source's size and the excess goes to
    the others by weight. One row per source: the final level ``level`` (words per unit of weight) is
    read off the sources ordered by the level at which they fill up.
    """
    listed = sizes.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights))) + 1).cast("int")).cast("double"))
    filling = Window.orderBy(F.col("source_size") / F.col("w"), F.asc_nulls_last("source"))
    ahead = filling.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(F.lit(1))
    levels = listed.withColumn("full_at", most * F.col("source_size") / F.col("w")).withColumn(
        "level", (F.sum("source_size").over(everyone) - most * F.coalesce(F.sum("source_size").over(ahead), F.lit(0)))
        / (F.sum("w").over(everyone) - F.coalesce(F.sum("w").over(ahead), F.lit(0.0))))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everyone)["level"]
    return levels.withColumn("level", level).select(
        "source", "source_size", F.least(most * F.col("source_size").cast("double"), F.col("level") * F.col("w")).alias("target"))


def _fitting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (row, source, size) that fit, one after the other, what is left of their source; (row, source, size, left) come in order."""
    current, left = object(), 0
    for batch in batches:
        fits = []
        for source, size, start in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
            if source != current:
                current, left = source, start
            fits.append(size <= left)
            left -= size * fits[-1]
        yield batch.select([0, 1, 2]).filter(pa.array(fits, pa.bool_()))


def _fill(spare: DataFrame, gaps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take documents in the order of ``odds`` while they fit the ``gap`` of their source, until none fits.

    ``spare`` has ``(row, source, size, odds, cell)``, ``gaps`` has ``(s, gap)``. Returns the ranges ``(s, after, cut, gap)``,
    where all documents of at most ``gap`` words in cells between ``after`` and ``cut`` are taken, and the ``(row, source, size)`` taken one by one.
    """
    upward, own = Window.partitionBy("s").orderBy("cell"), Window.partitionBy("s")
    gaps, ranges, singles = gaps.withColumn("after", F.lit(-(1 << 31)).cast("long")), None, None
    while True:
        cells = spare.join(gaps, F.expr("source <=> s")).where("size <= gap and cell > after").groupBy("s", "after", "gap", "cell").agg(
            F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
        sums = cells.withColumn("words", F.sum("words").over(upward)).withColumn("n", F.sum("n").over(upward)).withColumn("fits", F.expr("words <= gap")).withColumn(
            "before", F.coalesce(F.max(F.when(F.col("fits"), F.col("n"))).over(own), F.lit(0)))
        plan = materialize(sums.groupBy("s", "after", "gap").agg(
            F.coalesce(F.min(F.when(~F.col("fits"), F.col("cell"))), F.max("cell") + 1).alias("cut"),
            F.max(F.when(F.col("n") <= F.col("before") + AT_ONCE, F.col("cell"))).alias("last"),
            (F.col("gap") - F.coalesce(F.max(F.when(F.col("fits"), F.col("words"))), F.lit(0))).alias("left")).withColumn("last", F.greatest("cut", "last")), "cuts")
        ranges = plan if ranges is None else ranges.union(plan)
        if plan.isEmpty():
            return ranges, plan.select(F.lit(0).cast("long").alias("row"), F.col("s").alias("source"), F.col("gap").alias("size")) if singles is None else singles
        stretch = spare.join(plan, F.expr("source <=> s")).where("cell between cut and last and size <= left").repartition("source").sortWithinPartitions(
            "source", "odds", "row").select("row", "source", "size", "left")
        one_by_one = materialize(stretch.mapInArrow(_fitting, spare.select("row", "source", "size").schema), "fitting")
        singles = one_by_one if singles is None else singles.union(one_by_one)
        used = one_by_one.groupBy("source").agg(F.sum("size").alias("used"))
        gaps = plan.join(used, F.expr("source <=> s"), "left").select(
            "s", (F.col("left") - F.coalesce("used", F.lit(0))).alias("gap"), F.col("last").alias("after"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 17,
                preference: Column | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(doc_id, size, source_size, target, copies, taken)`` per row of ``docs``; ``taken = copies * size``.

    A source's taken words end up close to its target: no document without its one more copy fits what
    is left. No document is taken more than ``most`` times. ``preference`` (positive, default equal) scales a document's
    expected copies within its source. The draw depends on ids and ``seed`` only, so reruns agree.
    Empty and null texts have size 0 and are never taken; repeated ids are drawn together.
    """
    sized = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
        (F.lit(1.0) if preference is None else preference.cast("double")).alias("liked")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liked")).alias("liked_size"))
    targets = materialize(source_targets(totals.select("source", "source_size"), weights, most).join(
        totals.select(F.col("source").alias("s"), "liked_size"), F.expr("source <=> s")).drop("s"), "targets")
    expected = F.least(F.lit(float(most)), F.col("target") * F.col("liked") / F.col("liked_size"))
    u = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    p = F.greatest(F.col("expected") - F.col("certain"), F.lit(LEAST_P))
    drawn = sized.join(targets.withColumnRenamed("source", "s"), F.expr("source <=> s")).drop("s").withColumn(
        "expected", F.when(F.col("size") > 0, expected).otherwise(0.0)).withColumn("certain", F.floor("expected")).withColumn(
        "odds", (u / (1 - u)) * (1 - p) / p).withColumn("cell", F.floor(F.log("odds") * GRID)).drop("liked", "liked_size", "expected")
    # Targets that are whole but for rounding count as whole.
    gaps = drawn.groupBy(F.col("source").alias("s")).agg((F.floor(F.first("target") + 1e-3) - F.sum(F.col("certain") * F.col("size"))).alias("gap"))
    ranges, singles = _fill(drawn.where((F.col("size") > 0) & (F.col("certain") < most)).select("row", "source", "size", "odds", "cell"), materialize(gaps, "gaps"))
    ranges = ranges.groupBy("s").agg(F.collect_list(F.struct("after", "cut", "gap")).alias("ranges"))
    within = F.exists("ranges", lambda r: (F.col("cell") > r["after"]) & (F.col("cell") < r["cut"]) & (F.col("size") <= r["gap"]))
    more = (F.col("size") > 0) & (F.col("certain") < most) & (F.coalesce(within, F.lit(False)) | F.col("single").isNotNull())
    copies = F.col("certain") + more.cast("long")
    return drawn.join(ranges, F.expr("source <=> s"), "left").join(singles.select(F.col("row").alias("single")), F.col("row") == F.col("single"), "left").select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
