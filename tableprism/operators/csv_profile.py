"""Profiles of parsed CSV text: null tokens, inferred types, statistics, top values, correlations.

Input is the long form produced by ``sources.csv_text``: one row per field,
``(upload_id, record_no, column_pos, column_name, value)``. Types are inferred
per body and column with one aggregation of pattern counts (partial
aggregation first, so a large body is counted by many tasks); every
statistic is then a grouped aggregation keyed by ``(upload_id, column_pos)``.

Type rules over a column's non-null values (after null tokens):

* none: ``object`` when the body has no data records, else ``float64``;
* all integers (optional sign, digits): ``int64`` without nulls, else ``float64``;
* all decimal numbers (optional point and exponent, or inf/infinity in any
  case): ``float64``;
* all among True/TRUE/true/False/FALSE/false: ``bool`` without nulls, else ``object``;
* anything else: ``object``.

Roles: ``int64`` and ``float64`` are numeric, ``object`` categorical, ``bool`` neither.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprism.functions.numbers import finite_or_null, pearson_from_moments
from tableprism.functions.text import FALSE_TOKENS, FLOAT_PATTERN, INT_PATTERN, TRUE_TOKENS, null_tokens_to_null
from tableprism.operators import stats as S

KEYS = ("upload_id", "column_pos", "column_name")
INT64, FLOAT64, BOOL, OBJECT = "int64", "float64", "bool", "object"


def with_null_tokens(cells: DataFrame) -> DataFrame:
    """The same cells with every null token turned into null."""
    return cells.withColumn("value", null_tokens_to_null(F.col("value")))


def _bool_token(v: Column) -> Column:
    return v.isin(*TRUE_TOKENS, *FALSE_TOKENS)


def infer_types(cells: DataFrame, cols: DataFrame) -> DataFrame:
    """``upload_id, file_key, column_pos, column_name, dtype, role, non_null`` for every header position.

    ``cells`` are null-token cells; ``cols`` lists every header position with
    its body's ``total_rows`` (header-only bodies included).
    """
    v = F.col("value")
    counts = cells.groupBy("upload_id", "column_pos").agg(
        F.count(v).alias("non_null"), F.count_if(v.rlike(INT_PATTERN)).alias("_ints"),
        F.count_if(v.rlike(FLOAT_PATTERN)).alias("_nums"), F.count_if(_bool_token(v)).alias("_bools"))
    t = cols.join(counts, ["upload_id", "column_pos"], "left")
    nn = F.coalesce(F.col("non_null"), F.lit(0))
    complete = nn == F.col("total_rows")
    dtype = (F.when(nn == 0, F.when(F.col("total_rows") == 0, F.lit(OBJECT)).otherwise(F.lit(FLOAT64)))
             .when(F.col("_ints") == nn, F.when(complete, F.lit(INT64)).otherwise(F.lit(FLOAT64)))
             .when(F.col("_nums") == nn, F.lit(FLOAT64))
             .when(F.col("_bools") == nn, F.when(complete, F.lit(BOOL)).otherwise(F.lit(OBJECT)))
             .otherwise(F.lit(OBJECT)))
    role = F.when(dtype.isin(INT64, FLOAT64), F.lit("numeric")).when(dtype == OBJECT, F.lit("categorical"))
    return t.select("upload_id", "file_key", "column_pos", "column_name", dtype.alias("dtype"), role.alias("role"),
                    nn.cast("bigint").alias("non_null"), (F.col("_bools") == nn).alias("_all_bool"))


def _typed_cells(cells: DataFrame, types: DataFrame, dtypes: tuple[str, ...]) -> DataFrame:
    """Cells of the columns whose dtype is in ``dtypes``, with ``dtype`` and ``_all_bool`` attached."""
    picked = types.where(F.col("dtype").isin(*dtypes)).select("upload_id", "column_pos", "dtype", "_all_bool")
    return cells.join(picked, ["upload_id", "column_pos"])


def numeric_value(v: Column) -> Column:
    """A field text of a numeric column as a double; inf/infinity in any case are infinities."""
    return v.try_cast("double")


def numeric_stats(cells: DataFrame, types: DataFrame) -> DataFrame:
    """Describe statistics of every int64 / float64 column:
    ``upload_id, column_pos, column_name, count, mean, std, min, p25, p50, p75, max``."""
    num = _typed_cells(cells, types, (INT64, FLOAT64)).select(*KEYS, numeric_value(F.col("value")).alias("x"))
    desc = S.describe_cells(num, KEYS)
    q = S.exact_quantiles(num, KEYS)
    return desc.join(q, list(KEYS), "left").select(*KEYS, "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def categorical_values(cells: DataFrame, types: DataFrame) -> DataFrame:
    """Non-null values of object columns; a column of only boolean spellings reads 'True'/'False'."""
    obj = _typed_cells(cells, types, (OBJECT,)).where(F.col("value").isNotNull())
    v = F.col("value")
    as_bool = F.when(v.isin(*TRUE_TOKENS), F.lit("True")).otherwise(F.lit("False"))
    return obj.select(*KEYS, F.when(F.col("_all_bool"), as_bool).otherwise(v).alias("value"))


def top_values(cells: DataFrame, types: DataFrame, k: int = 5) -> DataFrame:
    """``upload_id, column_pos, column_name, rank, value, n``: the k most frequent values per object column."""
    counts = categorical_values(cells, types).groupBy(*KEYS, "value").agg(F.count(F.lit(1)).alias("n"))
    return S.top_k(counts, list(KEYS), k).select(*KEYS, "rank", "value", "n")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _pair_correlation(xs: Column, ys: Column) -> Column:
    """Pearson's r of two equally long arrays over the places where both have a value, by running means."""
    def step(m: Column, p: Column) -> Column:
        def moved(n: Column) -> Column:
            dx, dy = p["x"] - m["mx"], p["y"] - m["my"]
            mx, my = m["mx"] + dx / n, m["my"] + dy / n
            return F.struct(n.alias("n"), mx.alias("mx"), my.alias("my"), (m["sxy"] + dx * (p["y"] - my)).alias("sxy"),
                            (m["sxx"] + dx * (p["x"] - mx)).alias("sxx"), (m["syy"] + dy * (p["y"] - my)).alias("syy"))
        return moved(m["n"] + 1.0)

    points = F.filter(F.zip_with(xs, ys, lambda x, y: F.struct(x.alias("x"), y.alias("y"))), lambda p: p["x"].isNotNull() & p["y"].isNotNull())
    start = F.struct(*[F.lit(0.0).alias(c) for c in ("n", "mx", "my", "sxy", "sxx", "syy")])
    return F.aggregate(points, start, step, lambda m: pearson_from_moments(m["sxy"], m["sxx"], m["syy"]))


def correlations(bodies: DataFrame, types: DataFrame) -> DataFrame:
    """Pearson matrix of the numeric columns of each body with two or more:
    ``upload_id, pos_a, pos_b, column_a, column_b, corr``.

    ``bodies`` are accepted bodies, one row each. A body's matrix is computed within its row, for every column whose
    values all read as numbers, and the types then pick from it. So no record is shuffled, sorted or copied per pair.
    """
    def numbers(position: Column) -> Column:
        """The column's finite values less the least of them (co-moments of large values are exact only near zero), or null for text."""
        def text(record: Column) -> Column:
            return null_tokens_to_null(F.get(record, position))

        is_text = F.exists("data", lambda r: text(r).isNotNull() & numeric_value(text(r)).isNull())
        values = F.transform("data", lambda r: finite_or_null(numeric_value(text(r))))
        return F.when(~is_text, _bound(values, lambda xs: _bound(F.array_min(xs), lambda least: F.transform(xs, lambda x: x - least))))

    def matrix(columns: Column) -> Column:
        """Row i holds column i with itself and every later one."""
        return F.transform(columns, lambda a, i: F.transform(
            F.slice(columns, i + 1, F.size(columns) - i), lambda b: F.when(a.isNotNull() & b.isNotNull(), _pair_correlation(a, b))))

    found = bodies.select("upload_id", _bound(F.transform("names", lambda _, i: numbers(i)), matrix).alias("_r"))
    num = types.where(F.col("role") == "numeric").groupBy("upload_id").agg(
        F.sort_array(F.collect_list(F.struct("column_pos", "column_name"))).alias("_cols")).where(F.size("_cols") >= 2)
    pairs = num.join(found, "upload_id").select("upload_id", "_cols", "_r", F.explode("_cols").alias("a")).select(
        "upload_id", "_r", "a", F.explode("_cols").alias("b"))
    a, b = F.col("a.column_pos"), F.col("b.column_pos")
    return pairs.select("upload_id", a.alias("pos_a"), b.alias("pos_b"), F.col("a.column_name").alias("column_a"),
                        F.col("b.column_name").alias("column_b"), F.col("_r")[F.least(a, b)][F.abs(a - b)].alias("corr"))


def quality(shape: DataFrame, cells: DataFrame, types: DataFrame) -> DataFrame:
    """``upload_id, file_key, total_rows, total_columns, null_cells, distinct_types`` per accepted body."""
    nulls = cells.groupBy("upload_id").agg(F.count_if(F.col("value").isNull()).alias("null_cells"))
    kinds = types.groupBy("upload_id").agg(F.count_distinct("dtype").alias("distinct_types"))
    out = shape.join(nulls, "upload_id", "left").join(kinds, "upload_id", "left")
    return out.select("upload_id", "file_key", "total_rows", "total_columns",
                      F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"),
                      F.col("distinct_types").cast("bigint").alias("distinct_types"))
