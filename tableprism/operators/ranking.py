"""Global row numbers and sort orders without a single-partition window.

``row_number()`` over a window with no ``partitionBy`` moves every row into one
task. ``global_row_number`` ranks a whole DataFrame with a range-partitioned
sort instead: rows are sorted inside each range partition and stamped with
their partition and place in it, stored once in the shared checkpoint folder
(so the stamps are fixed even if tasks are retried), counted per partition,
and each row's rank is its partition's offset plus its place. Only the per-partition counts, at most
one row per partition, are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprism.session import materialize

# monotonically_increasing_id() keeps the record number inside a partition in
# its lower 33 bits.
_RECORD_BITS = 33


def nan_last_desc(c: Column) -> list[Column]:
    """Sort keys for a floating column, descending: numbers (+inf first), then NaN, then null."""
    bucket = F.when(c.isNull(), F.lit(2)).when(F.isnan(c), F.lit(1)).otherwise(F.lit(0))
    return [bucket.asc(), c.desc()]


def nan_last_asc(c: Column) -> list[Column]:
    """Sort keys for a floating column, ascending: numbers (-inf first), then NaN, then null."""
    bucket = F.when(c.isNull(), F.lit(2)).when(F.isnan(c), F.lit(1)).otherwise(F.lit(0))
    return [bucket.asc(), c.asc()]


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` over the whole DataFrame.

    ``order`` must be a total order (end it with a unique column) for the
    numbering to be deterministic.
    """
    spark = df.sparkSession
    nparts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sorted_parts = df.repartitionByRange(nparts, *order).sortWithinPartitions(*order)
    stamped = sorted_parts.select("*", F.spark_partition_id().alias("_pid"),
                                  (F.monotonically_increasing_id()
                                   - F.shiftleft(F.spark_partition_id().cast("bigint"), _RECORD_BITS)).alias("_at"))
    placed = materialize(stamped, "ranks")
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    ranked = placed.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(name, F.col("_off") + F.col("_at") + 1).drop("_pid", "_at", "_off")


def top_rows(df: DataFrame, order: Sequence[Column], n: int, offset: int = 0, name: str = "position") -> DataFrame:
    """Rows ``offset+1 .. offset+n`` of ``df`` in ``order``, numbered in ``name``.

    The limit is pushed into the sort (a per-task top ``offset+n``), so no task
    holds more than ``offset+n`` rows; the final numbering runs over those rows
    only.
    """
    head = df.orderBy(*order).limit(offset + n)
    numbered = head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    return numbered.where(F.col(name) > offset)
