"""Summary statistics, exact quartiles, correlations and value frequencies.

Two shapes of input are supported:

* **wide**: a DataFrame whose numeric / string columns are profiled, optionally
  per group (for example per file). All per-column statistics are one
  ``groupBy().agg`` with many aggregate expressions, so the table is scanned
  once and only partial aggregates cross the shuffle.
* **long** ("cells"): rows of ``keys..., x`` where ``keys`` identify a group
  and a column. This is the form of parsed CSV text, whose columns differ per
  file.

Exact quartiles cannot be a plain aggregate at scale: Spark's ``percentile``
keeps every distinct value of a group in one task. ``exact_quantiles`` brackets
each quantile approximately first, and ranks only the values inside the
brackets. These are sorted globally with a range partitioning (which splits a
hot group across many tasks), whose per-partition counts become rank offsets
for picking the values around each requested rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprism.functions.numbers import (
    finite_or_null, interpolate, is_fractional, nan_to_null, null_if_not_finite, pearson,
    pearson_from_moments,
)
from tableprism.operators.schema import categorical_fields, numeric_fields
from tableprism.session import materialize

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("p25", "p50", "p75")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _numeric_value(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    c = _q(name).cast("double")
    return nan_to_null(c) if is_fractional(dt) else c


# ---------------------------------------------------------------------------
# wide inputs
# ---------------------------------------------------------------------------

def moment_aggs(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Aggregates of count, mean, sample deviation, min and max for each of ``names``."""
    aggs = []
    for i, n in enumerate(names):
        x = _numeric_value(df, n)
        aggs += [F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_m{i}"), F.stddev_samp(x).alias(f"_s{i}"),
                 F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    return aggs


def moment_rows(names: Sequence[str]) -> Column:
    """``position, column_name, count, mean, std, min, max`` rows from ``moment_aggs`` output."""
    return F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(n).alias("column_name"),
                 F.col(f"_n{i}").alias("count"), null_if_not_finite(F.col(f"_m{i}")).alias("mean"),
                 null_if_not_finite(F.col(f"_s{i}")).alias("std"), null_if_not_finite(F.col(f"_lo{i}")).alias("min"),
                 null_if_not_finite(F.col(f"_hi{i}")).alias("max"))
        for i, n in enumerate(names)
    ]))


def numeric_stats(df: DataFrame, group_by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min and max of each numeric column.

    NaN is missing; infinities are values. A statistic that comes out NaN or
    infinite is null; ``std`` is null below two values. Output is long:
    ``group_by..., position, column_name, count, mean, std, min, max`` with
    ``position`` the 0-based place among the profiled columns. All columns
    are aggregated in one pass.
    """
    names = list(columns) if columns is not None else [f.name for f in numeric_fields(df)]
    aggs = moment_aggs(df, names)
    grouped = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    return grouped.select(*group_by, moment_rows(names))


def numeric_cells(df: DataFrame, group_by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Unpivot numeric columns to ``group_by..., position, column_name, x`` (NaN as null)."""
    names = list(columns) if columns is not None else [f.name for f in numeric_fields(df)]
    entries = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(n).alias("column_name"), _numeric_value(df, n).alias("x"))
        for i, n in enumerate(names)
    ])
    return df.select(*group_by, F.inline(entries))


def numeric_quartiles(df: DataFrame, group_by: Sequence[str] = (), columns: Sequence[str] | None = None,
                      exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Quartiles of each numeric column: ``group_by..., position, column_name, p25, p50, p75``.

    ``exact=True`` interpolates linearly at position ``(n-1)p`` of the sorted
    values, distributed as described in the module docstring.
    ``exact=False`` uses ``percentile_approx`` (rank error about n/accuracy).
    """
    names = list(columns) if columns is not None else [f.name for f in numeric_fields(df)]
    keys = [*group_by, "position", "column_name"]
    if not exact:
        aggs = []
        for i, n in enumerate(names):
            aggs.append(F.percentile_approx(_numeric_value(df, n), list(QUARTILES), accuracy).alias(f"_a{i}"))
        grouped = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
        entries = F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(n).alias("column_name"),
                     *[null_if_not_finite(F.col(f"_a{i}")[j]).alias(QUARTILE_NAMES[j]) for j in range(3)])
            for i, n in enumerate(names)
        ])
        return grouped.select(*group_by, F.inline(entries))
    cells = numeric_cells(df, group_by, names)
    q = exact_quantiles(cells, keys)
    # every profiled column gets a row, with nulls when it has no values
    base = _column_frame(df, group_by, names)
    return base.join(q, keys, "left")


def _column_frame(df: DataFrame, group_by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per (group, profiled column)."""
    entries = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(n).alias("column_name"))
                        for i, n in enumerate(names)])
    groups = df.select(*group_by).distinct() if group_by else df.sparkSession.range(1).select()
    return groups.select(*group_by, F.inline(entries))


def numeric_describe(df: DataFrame, group_by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """``numeric_stats`` and exact ``numeric_quartiles`` side by side."""
    names = list(columns) if columns is not None else [f.name for f in numeric_fields(df)]
    keys = [*group_by, "position", "column_name"]
    stats = numeric_stats(df, group_by, names)
    q = exact_quantiles(numeric_cells(df, group_by, names), keys)
    return stats.join(q, keys, "left").select(
        *keys, "count", "mean", "std", "min", *QUARTILE_NAMES, "max")


# ---------------------------------------------------------------------------
# long inputs
# ---------------------------------------------------------------------------

def describe_cells(cells: DataFrame, keys: Sequence[str], value: str = "x") -> DataFrame:
    """Count, mean, sample std, min, max of ``value`` per ``keys`` (nulls skipped)."""
    x = F.col(value)
    return cells.groupBy(*keys).agg(
        F.count(x).alias("count"), null_if_not_finite(F.avg(x)).alias("mean"),
        null_if_not_finite(F.stddev_samp(x)).alias("std"), null_if_not_finite(F.min(x)).alias("min"),
        null_if_not_finite(F.max(x)).alias("max"))


BRACKET_ACCURACY = 10_000
SENT_TO_ALL = 100_000  # groups whose facts are sent to every task; more are joined by sorting


def _stored_facts(per_group: DataFrame, label: str) -> DataFrame:
    """``per_group`` (one row per group) stored and counted, so that its join with all rows is chosen by its true number.

    Left to estimates, which go by the width of the columns and the size of the compressed table, Spark may
    send all rows of the table through the driver instead.
    """
    stored = materialize(per_group, label)
    return stored.hint("broadcast" if stored.count() <= SENT_TO_ALL else "merge")


def exact_quantiles(cells: DataFrame, keys: Sequence[str], value: str = "x",
                    probs: Sequence[float] = QUARTILES, names: Sequence[str] = QUARTILE_NAMES) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per ``keys``.

    With the n non-null values of a group sorted and indexed from 0, the
    quantile p is ``v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)])``
    with ``h = (n-1)p``. Non-finite results are null. Groups without values
    produce no row. ``keys`` must be non-null and ``probs`` ascending.

    A first pass brackets each quantile with ``percentile_approx``. Only the
    distinct values inside the brackets are then ranked; those between two
    brackets are merely counted (see ``_near_targets``).
    """
    keys = list(keys)
    near = materialize(_near_targets(cells.where(F.col(value).isNotNull()), keys, value, probs), "near-quantiles")
    return _ranked_quantiles(near, keys, value, probs, names)


def _near_targets(cells: DataFrame, keys: list[str], value: str, probs: Sequence[float]) -> DataFrame:
    """``keys, value, _cnt, _gap``: distinct values near the quantiles, and two rows for each gap between them.

    A gap keeps its least value once and its greatest for all the others, since a target rank may be next
    to a bracket. ``_gap`` marks the latter row where it stands for values other than its own.
    """
    v, margin, k = F.col(value), 3.0 / BRACKET_ACCURACY, len(probs)
    ends = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    bounds = _stored_facts(cells.groupBy(*keys).agg(F.percentile_approx(v, ends, BRACKET_ACCURACY).alias("_b")), "brackets")
    inside, passed = F.lit(False), F.lit(0)
    for i in range(k):
        inside = inside | v.between(F.col("_b")[i], F.col("_b")[k + i])
        passed = passed + (v > F.col("_b")[k + i]).cast("int")
    counted = cells.join(bounds, keys).select(*keys, value, passed.alias("_passed"), F.when(inside, v).alias("_own")).groupBy(
        *keys, "_passed", "_own").agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias("_least"), F.max(value).alias("_most"))
    one = F.struct(F.col("_least").alias(value), F.when(F.col("_own").isNull(), 1).otherwise(F.col("_n")).cast("bigint").alias("_cnt"),
                   F.lit(False).alias("_gap"))
    others = F.struct(F.col("_most").alias(value), (F.col("_n") - 1).alias("_cnt"), (F.col("_least") != F.col("_most")).alias("_gap"))
    return counted.select(*keys, F.inline(F.when(F.col("_own").isNull() & (F.col("_n") > 1), F.array(one, others)).otherwise(F.array(one))))


def _ranked_quantiles(distinct: DataFrame, keys: list[str], value: str, probs: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """Exact quantiles from ``keys, value, _cnt, _gap`` rows, whatever the size of a group.

    Plan: (1) range-partition the distinct values by (keys, value), so a hot
    group spreads over many partitions, and store them with their partition
    id; (2) sum counts per (partition, group), a table no larger than
    partitions x groups, and turn them into rank offsets with a window over
    each group's partitions; (3) join the offsets back and run a cumulative
    count inside each (partition, group) slice; (4) keep the at most two rows
    per quantile whose rank span holds the target ranks.

    The join in (3) is by sorting: the values grow with the table, and left to estimates Spark sends them,
    not the offsets, through the driver to every task. The cumulative count needs the same shuffle anyway.
    """
    spark = distinct.sparkSession
    v = F.col(value)
    nparts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = distinct.repartitionByRange(nparts, *keys, value).withColumn("_pid", F.spark_partition_id())
    ranged = materialize(ranged, "quantiles")

    spans = ranged.groupBy("_pid", *keys).agg(F.sum("_cnt").alias("_pc"))
    by_group = Window.partitionBy(*keys)
    before = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = (spans.withColumn("_off", F.coalesce(F.sum("_pc").over(before), F.lit(0)))
             .withColumn("_n", F.sum("_pc").over(by_group)))
    targets = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(p))
        spans = spans.withColumn(f"_h{i}", h).withColumn(f"_lo{i}", F.floor(h)).withColumn(f"_hi{i}", F.ceil(h))
        targets += [f"_h{i}", f"_lo{i}", f"_hi{i}"]
    spans = spans.select("_pid", *keys, "_off", "_n", *targets)

    within = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(spans.hint("merge"), ["_pid", *keys]).withColumn("_end", F.col("_off") + F.sum("_cnt").over(within))
    ranked = ranked.withColumn("_start", F.col("_end") - F.col("_cnt"))

    def holds(rank_col: str) -> Column:
        return (F.col("_start") <= F.col(rank_col)) & (F.col(rank_col) < F.col("_end"))

    any_hit = None
    for i in range(len(probs)):
        for r in (f"_lo{i}", f"_hi{i}"):
            any_hit = holds(r) if any_hit is None else (any_hit | holds(r))
    def at(rank_col: str) -> Column:
        missed = F.col("_gap") & (F.col(rank_col) < F.col("_end") - 1)
        return F.when(holds(rank_col) & missed, F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")).when(holds(rank_col), v)

    aggs = [F.first("_n").alias("_n")]
    for i in range(len(probs)):
        aggs += [F.max(at(f"_lo{i}")).alias(f"_vlo{i}"),
                 F.max(at(f"_hi{i}")).alias(f"_vhi{i}"),
                 F.first(f"_h{i}").alias(f"_h{i}")]
    picked = ranked.where(any_hit).groupBy(*keys).agg(*aggs)
    outs = []
    for i, name in enumerate(names):
        frac = F.col(f"_h{i}") - F.floor(F.col(f"_h{i}"))
        outs.append(null_if_not_finite(interpolate(F.col(f"_vlo{i}"), F.col(f"_vhi{i}"), frac)).alias(name))
    return picked.select(*keys, *outs)


# ---------------------------------------------------------------------------
# correlations
# ---------------------------------------------------------------------------

def with_shifts(df: DataFrame, names: Sequence[str], group_by: Sequence[str] = ()) -> tuple[DataFrame, list[Column]]:
    """``df`` ready for ``pair_aggs``, and the least finite value of each column in the row's own group (0 without one).

    Pearson's r does not change when a column is shifted by a constant, and
    co-moments of values near 1e12 with a spread of a few hundred lose about
    five digits in double arithmetic; shifting by the minimum keeps them exact.
    Every group has shifts of its own, so its result does not depend on other groups.
    """
    least = F.array(*[F.coalesce(F.min(finite_or_null(_q(n).cast("double"))), F.lit(0.0)) for n in names]).alias("_least")
    if not group_by:
        return df, [F.lit(v) for v in df.agg(least).first()[0]]
    per_group = _stored_facts(df.groupBy(*[_q(k).alias(f"_key{i}") for i, k in enumerate(group_by)]).agg(least), "shifts")
    same = [_q(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(group_by)]
    return df.join(per_group, same).drop(*[f"_key{i}" for i in range(len(group_by))]), [F.col("_least")[i] for i in range(len(names))]


def pair_aggs(names: Sequence[str], shifts: Sequence[Column]) -> list[Column]:
    """One Pearson aggregate per unordered pair of ``names`` (diagonal included), over finite pairs.

    ``shifts`` (see ``with_shifts``) are subtracted first for accuracy; the result does not depend on them.
    """
    fin = [finite_or_null(_q(n).cast("double")) - sh for n, sh in zip(names, shifts)]
    return [pearson(fin[i], fin[j]).alias(f"_r{i}_{j}") for i in range(len(names)) for j in range(i, len(names))]


def pair_rows(names: Sequence[str]) -> Column:
    """``pos_a, pos_b, column_a, column_b, corr`` rows (every ordered pair) from ``pair_aggs`` output."""
    entries = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            lo, hi = min(i, j), max(i, j)
            entries.append(F.struct(F.lit(i).alias("pos_a"), F.lit(j).alias("pos_b"), F.lit(a).alias("column_a"),
                                    F.lit(b).alias("column_b"), F.col(f"_r{lo}_{hi}").alias("corr")))
    return F.inline(F.array(*entries))


def correlation_matrix(df: DataFrame, group_by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, diagonal included.

    Each pair uses the rows where both values are finite. Undefined results
    are 0 (fewer than two rows, zero variance, a constant column with itself)
    and the rest is clamped to [-1, 1]. One aggregate per unordered pair is
    computed in a single pass; the matrix is mirrored afterwards, so it is
    exactly symmetric. Output: ``group_by..., pos_a, pos_b, column_a, column_b, corr``.
    """
    names = list(columns) if columns is not None else [f.name for f in numeric_fields(df)]
    if not names:
        raise ValueError("correlation needs at least one numeric column")
    df, shifts = with_shifts(df, names, group_by)
    aggs = pair_aggs(names, shifts)
    grouped = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    return grouped.select(*group_by, pair_rows(names))


def correlation_pairs(pairs: DataFrame, keys: Sequence[str], a: str = "xa", b: str = "xb") -> DataFrame:
    """Pearson's r per ``keys`` from long rows of paired values (nulls skipped pairwise)."""
    xa, xb = finite_or_null(F.col(a)), finite_or_null(F.col(b))
    return pairs.groupBy(*keys).agg(
        pearson_from_moments(F.regr_sxy(xa, xb), F.regr_sxx(xa, xb), F.regr_syy(xa, xb)).alias("corr"))


# ---------------------------------------------------------------------------
# categorical columns
# ---------------------------------------------------------------------------

def categorical_cells(df: DataFrame, group_by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Unpivot categorical columns to ``group_by..., position, column_name, value`` (non-null only)."""
    names = list(columns) if columns is not None else [f.name for f in categorical_fields(df)]
    if not names:
        schema = ", ".join([f"`{g}` {df.schema[g].dataType.simpleString()}" for g in group_by]
                           + ["position int", "column_name string", "value string"])
        return df.sparkSession.createDataFrame([], schema)
    entries = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(n).alias("column_name"), _q(n).cast("string").alias("value"))
        for i, n in enumerate(names)
    ])
    return df.select(*group_by, F.inline(entries)).where(F.col("value").isNotNull())


def value_counts(df: DataFrame, group_by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Frequency of every distinct non-null value of each categorical column.

    Values are compared exactly (case, spaces, Unicode form). Output:
    ``group_by..., position, column_name, value, n``.
    """
    cells = categorical_cells(df, group_by, columns)
    return cells.groupBy(*group_by, "position", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, keys: Sequence[str], k: int = 5, value: str = "value", n: str = "n") -> DataFrame:
    """The ``k`` most frequent values per ``keys``: ``rank`` 1..k by count desc, value asc.

    Catalyst turns the rank filter into a partial top-k before the shuffle
    (``WindowGroupLimit``), so a group with millions of distinct values sends
    at most ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(n).desc(), F.col(value).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_values(df: DataFrame, group_by: Sequence[str] = (), columns: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """``top_k`` over ``value_counts``: ``group_by..., position, column_name, rank, value, n``."""
    ranked = top_k(value_counts(df, group_by, columns), [*group_by, "position", "column_name"], k)
    return ranked.select(*group_by, "position", "column_name", "rank", "value", "n")


# ---------------------------------------------------------------------------
# missing cells
# ---------------------------------------------------------------------------

def _missing(df: DataFrame, name: str) -> Column:
    c = _q(name)
    return (c.isNull() | F.isnan(c)) if is_fractional(df.schema[name].dataType) else c.isNull()


def column_null_counts(df: DataFrame, group_by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column: null, or NaN in a floating column.

    Output: ``group_by..., position (1-based), column_name, null_count, non_null_count``.
    """
    names = list(columns) if columns is not None else [c for c in df.columns if c not in group_by]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(_missing(df, n)).alias(f"_z{i}") for i, n in enumerate(names)]
    grouped = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"), F.col(f"_z{i}").alias("null_count"),
                 (F.col("_rows") - F.col(f"_z{i}")).alias("non_null_count"))
        for i, n in enumerate(names)
    ])
    return grouped.select(*group_by, F.inline(entries))


def quality_summary(df: DataFrame, group_by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """The preview's quality figures: rows, columns, missing cells and distinct column types."""
    names = list(columns) if columns is not None else [c for c in df.columns if c not in group_by]
    n_types = len({df.schema[n].dataType.simpleString() for n in names})
    missing = None
    for n in names:
        term = F.count_if(_missing(df, n))
        missing = term if missing is None else missing + term
    aggs = [F.count(F.lit(1)).alias("total_rows"),
            F.lit(len(names)).cast("bigint").alias("total_columns"),
            (missing if missing is not None else F.lit(0)).cast("bigint").alias("null_cells"),
            F.lit(n_types).cast("bigint").alias("distinct_types")]
    return df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
