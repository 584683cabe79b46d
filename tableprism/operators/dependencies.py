"""Find which columns determine others, and which sets of columns identify a record.

Both compare combined values exactly. A long text is compared by its SHA-256 digest, so that it is not copied into
every combination it takes part in.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprism.session import materialize

LONG_TEXT = 64  # bytes, the length of a digest
WHOLE_GROUP = 20_000  # rows; a group up to this size is compared in one task


def _comparable(value: Column) -> Column:
    return F.when(F.octet_length(value) > LONG_TEXT, F.sha2(value, 256)).otherwise(value)


def _as_text(rows: DataFrame, column: str) -> Column:
    """A column's values as text, equal where the values are; NaN is missing, and both zeros are one value."""
    value = F.col(column)
    if rows.schema[column].dataType.typeName() in ("double", "float"):
        value = F.when(~F.isnan(value), value + F.lit(0.0))
    return _comparable(value.cast("string"))


def column_dependencies(rows: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """How far each column determines each other one, within every ``group``.

    Output: ``group, column_a, column_b, n_rows, distinct_a, kept, strength``. ``n_rows`` counts the rows where both have a
    value, ``kept`` the most of them that can stay if each value of ``column_a`` may go with one value of ``column_b``
    only, and ``strength`` is their ratio, null without such rows. Each unordered pair is counted once and read both ways.

    Every row takes part in each pair of columns, but only the rows themselves are shuffled: those of a group go to one
    task, which counts all its pairs. Larger groups are counted by many tasks, which exchange the counts of value pairs.
    """
    rows = materialize(rows.select(group, *columns), "dependency-rows")
    sizes = rows.groupBy(group).count()
    large = materialize(sizes.where(F.col("count") > WHOLE_GROUP).select(group), "large-groups")
    tasks = max(rows.count() // WHOLE_GROUP + 1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if large.isEmpty():
        return _dependencies(rows.repartition(tasks, group), group, columns)
    whole = rows.join(F.broadcast(large), group, "left_anti").repartition(tasks, group)
    return _dependencies(whole, group, columns).unionByName(
        _dependencies(rows.join(F.broadcast(large), group, "left_semi"), group, columns))


def _dependencies(rows: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """``column_dependencies`` of rows in any layout; nothing more is shuffled where each group lies in one partition."""
    text = {c: _as_text(rows, c) for c in columns}

    def pair(a: str, b: str) -> Column:
        both = text[a].isNotNull() & text[b].isNotNull()
        return F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.when(both, text[a]).alias("x"), F.when(both, text[b]).alias("y"))

    counts = rows.select(group, F.inline(F.array(*[pair(a, b) for a, b in combinations(columns, 2)]))).groupBy(
        group, "a", "b", "x", "y").agg(F.count("x").alias("n"))
    both_ways = counts.select(group, F.inline(F.array(
        F.struct(F.col("a").alias("column_a"), F.col("b").alias("column_b"), F.col("x").alias("value"), "n"),
        F.struct(F.col("b").alias("column_a"), F.col("a").alias("column_b"), F.col("y").alias("value"), "n"))))
    values = both_ways.groupBy(group, "column_a", "column_b", "value").agg(F.max("n").alias("most"), F.sum("n").alias("n"))
    return values.groupBy(group, "column_a", "column_b").agg(
        F.sum("n").alias("n_rows"), F.count("value").alias("distinct_a"), F.sum("most").alias("kept")).withColumn(
        "strength", F.try_divide(F.col("kept").cast("double"), F.col("n_rows")))


def minimal_keys(records: DataFrame, group: str, values: str) -> DataFrame:
    """Every smallest set of positions whose combined values never repeat within a ``group``: ``group, positions``.

    ``values`` is an array of texts, equally long in all records of a group; nulls are equal to each other. A group that
    holds a record twice has no key. Sets are tried by size: a set that repeats is extended by each later position,
    unless that set contains a key. So the work follows the number of sets without a key, which grows quickly only
    in wide groups whose keys need many columns.
    """
    records = materialize(records.select(group, F.transform(values, _comparable).alias("_values")), "records")
    repeated = records.groupBy(group, "_values").count().where("count > 1").select(group).distinct()
    records = materialize(records.join(repeated, group, "left_anti"), "distinct-records")
    width = records.groupBy(group).agg(F.max(F.size("_values")).alias("_width")).where("_width > 0")
    tried = width.select(group, "_width", F.expr("cast(array() as array<array<int>>)").alias("_keys"),
                         F.explode(F.expr("transform(sequence(0, _width - 1), p -> array(p))")).alias("positions"))
    found = []
    while True:
        combined = records.join(tried.select(group, "positions"), group).select(
            group, "positions", F.expr("transform(positions, p -> _values[p])").alias("_part"))
        unique = combined.groupBy(group, "positions", "_part").count().groupBy(group, "positions").agg((F.max("count") == 1).alias("_unique"))
        tested = materialize(tried.join(unique, [group, "positions"]), "column-sets")
        found.append(tested.where("_unique").select(group, "positions"))
        new = found[-1].groupBy(group).agg(F.collect_list("positions").alias("_new"))
        longer = tested.where("not _unique and array_max(positions) < _width - 1").join(new, group, "left").select(
            group, "_width", F.expr("concat(_keys, coalesce(_new, array()))").alias("_keys"),
            F.explode(F.expr("transform(sequence(array_max(positions) + 1, _width - 1), p -> array_append(positions, p))")).alias("positions"))
        tried = materialize(longer.where("not exists(_keys, k -> size(array_except(k, positions)) = 0)"), "column-sets")
        if tried.isEmpty():
            return reduce(DataFrame.unionByName, found)
