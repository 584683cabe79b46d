"""Statistics on small tables built here, with hand-worked expected values."""

import math

import pytest
from pyspark.sql import functions as F

from tableprism.operators import report as R
from tableprism.operators import schema as SC
from tableprism.operators import stats as S


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = S.numeric_quartiles(df).collect()[0]
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 4.75)


def test_quartiles_match_percentile_on_repeats(spark):
    vals = [(float(v),) for v in [5, 5, 5, 1, 9, 9, 2, 7, 7, 7, 7, 3]]
    df = spark.createDataFrame(vals, "x double").repartition(5)
    got = S.numeric_quartiles(df).collect()[0]
    want = df.agg(F.percentile("x", [0.25, 0.5, 0.75]).alias("q")).collect()[0].q
    assert [got.p25, got.p50, got.p75] == pytest.approx(want)


def _many_values(spark):
    """Five columns of distinct values, whose sketches are larger than the table is estimated to be."""
    return spark.range(0, 160_000, numPartitions=8).selectExpr(*[f"cast((id * {7 + 2 * i}) % 160001 as double) as c{i}" for i in range(5)])


@pytest.mark.parametrize("statistic", [
    S.numeric_describe,
    S.numeric_quartiles,
    lambda df: R.profile_report(df, "many"),
], ids=["describe", "quartiles", "report"])
def test_values_are_not_sent_to_every_task(spark, monkeypatch, statistic):
    joined, store = [], S.materialize

    def watched(df, label):
        if label == "near-quantiles":
            df.collect()
            joined.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, label)

    monkeypatch.setattr(S, "materialize", watched)
    statistic(_many_values(spark)).collect()
    assert joined and not any("BuildLeft" in plan for plan in joined)


@pytest.mark.parametrize("statistic", [
    S.numeric_quartiles,
    lambda df: R.profile_report(df, "many"),
], ids=["quartiles", "report"])
def test_values_near_the_quartiles_are_not_sent_to_every_task(spark, statistic):
    result = statistic(_many_values(spark))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_pid" in plan and "BroadcastHashJoin [_pid" not in plan


def test_report_does_not_send_its_rows_to_every_task(spark, monkeypatch):
    joined, store = [], R.materialize

    def watched(df, label):
        df.collect()
        joined.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, label)

    monkeypatch.setattr(R, "materialize", watched)
    narrow = spark.range(1000).selectExpr("cast(id as smallint) as a", "cast(id % 7 as smallint) as b")
    report = R.profile_report(narrow, "narrow").collect()[0]
    assert report.correlation["a"]["b"] == pytest.approx(narrow.selectExpr("corr(a, b)").first()[0])
    assert joined and not any("BuildLeft" in plan for plan in joined)


def test_correlations_of_more_groups_than_are_sent_to_all(spark, monkeypatch):
    df = spark.range(100).selectExpr("if(id % 3 = 0, null, id % 3) as g", "cast(id as double) as x", "cast(id * id as double) as y")
    few = {(r.g, r.column_a, r.column_b): r.corr for r in S.correlation_matrix(df, ["g"], ["x", "y"]).collect()}
    monkeypatch.setattr(S, "SENT_TO_ALL", 1)
    many = {(r.g, r.column_a, r.column_b): r.corr for r in S.correlation_matrix(df, ["g"], ["x", "y"]).collect()}
    assert len(few) == 12 and many == pytest.approx(few)


def test_quartiles_of_more_groups_than_are_sent_to_all(spark, monkeypatch):
    monkeypatch.setattr(S, "SENT_TO_ALL", 1)
    df = spark.range(1000).selectExpr("id % 3 as g", "cast(id as double) as x")
    got = {r.g: (r.p25, r.p50, r.p75) for r in S.numeric_quartiles(df, ["g"], ["x"]).collect()}
    want = {r.g: tuple(r.q) for r in df.groupBy("g").agg(F.percentile("x", [0.25, 0.5, 0.75]).alias("q")).collect()}
    assert got == want


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 5.0), (100.0, None), (None, 7.0)], "a double, b double")
    m = {(r.column_a, r.column_b): r.corr for r in S.correlation_matrix(df).collect()}
    assert m[("a", "b")] == pytest.approx(0.720577, abs=1e-6) and m[("b", "a")] == m[("a", "b")]
    assert S.quality_summary(df).collect()[0].null_cells == 2


def test_constant_and_single_row(spark):
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "c double, d double")
    m = {(r.column_a, r.column_b): r.corr for r in S.correlation_matrix(const).collect()}
    assert m[("c", "c")] == 0.0 and m[("c", "d")] == 0.0 and m[("d", "d")] == pytest.approx(1.0)
    one = spark.createDataFrame([(1.0, 1.0)], "c double, d double")
    assert all(r.corr == 0.0 for r in S.correlation_matrix(one).collect())
    assert S.numeric_stats(one).collect()[0]["std"] is None


def test_nan_is_missing_and_infinity_is_a_value(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    r = S.numeric_stats(df).collect()[0]
    assert r["count"] == 1 and r["mean"] == 1.0
    inf = spark.createDataFrame([(1.0,), (float("inf"),)], "x double")
    r = S.numeric_stats(inf).collect()[0]
    assert r["count"] == 2 and r["max"] is None and r["min"] == 1.0
    assert S.column_null_counts(df).collect()[0].null_count == 2


def test_top_values_ties_by_value(spark):
    df = spark.createDataFrame([(c,) for c in "gfedcba"], "v string")
    got = [(r.rank, r.value, r.n) for r in S.top_values(df).orderBy("rank").collect()]
    assert got == [(1, "a", 1), (2, "b", 1), (3, "c", 1), (4, "d", 1), (5, "e", 1)]


def test_roles_and_types(spark):
    df = spark.createDataFrame([(1, 2.0, "x", True)], "i bigint, d double, s string, b boolean")
    rows = [(r.position, r.column_name, r.dtype, r.role) for r in SC.column_types(df).collect()]
    assert rows == [(1, "i", "bigint", "numeric"), (2, "d", "double", "numeric"), (3, "s", "string", "categorical"),
                    (4, "b", "boolean", None)]


@pytest.mark.parametrize("n_numeric", [0, 1, 2, 3])
def test_report_sections_follow_numeric_thresholds(spark, n_numeric):
    cols = [f"n{i} double" for i in range(n_numeric)] + ["s string"]
    row = tuple([float(i) for i in range(n_numeric)] + ["a"])
    df = spark.createDataFrame([row, row], ", ".join(cols))
    rep = R.profile_report(df, "t").collect()[0]
    assert (rep.numeric_summary is not None) == (n_numeric >= 1)
    assert (rep.correlation is not None) == (n_numeric >= 2)
    assert rep.categorical_summary == {"s": {"a": 2}}
    if n_numeric:
        s = rep.numeric_summary["n0"]
        assert s["count"] == 2.0 and s["std"] == 0.0 and math.isclose(s["50%"], 0.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quartiles_meet_the_rank_bound(spark, sf001, odd, folder):
    import duckdb

    from tableprism.plans import order_table

    d = sf001 if folder == "sf0.01" else odd
    got = {r.column_name: r for r in order_table.numeric_quartiles_approx(spark, d).collect()}
    for col in ("upload_id", "row_no", "order_id", "quantity", "price"):
        vals = sorted(v for (v,) in duckdb.sql(f"SELECT CAST({col} AS DOUBLE) FROM '{d}/order_records.parquet'")
                      .fetchall() if v is not None and not math.isnan(v))
        n = len(vals)
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[col][name]
            if v is None:
                continue
            lo = sum(x < v for x in vals) + 1
            hi = sum(x <= v for x in vals)
            assert hi >= lo, (col, name, v)
            slack = 0.001 * n + 1
            assert lo - slack <= p * n <= hi + slack, (col, name, v, lo, hi, p * n)


def test_exact_quartiles_of_groups_of_every_size(spark):
    groups = {f"n{n}": [float((i * 7919) % 101) for i in range(n)] for n in [*range(1, 14), 102, 1003]}
    groups["ties"] = [1.0] * 500 + [2.0] * 500 + [float("-inf")] * 7
    groups["infinite"] = [float(i) if i % 3 else float("inf") for i in range(300)]
    cells = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g string, x double").repartition(6)
    large = spark.range(300_001).select(F.lit("large").alias("g"), F.pmod(F.xxhash64("id"), F.lit(10**12)).cast("double").alias("x"))
    groups["large"] = [r.x for r in large.collect()]
    cells = cells.unionByName(large)
    got = {r.g: r for r in S.exact_quantiles(cells, ["g"]).collect()}
    assert got.keys() == groups.keys()
    for g, vs in groups.items():
        ordered = sorted(vs)
        for p, name in zip(S.QUARTILES, S.QUARTILE_NAMES):
            h = (len(vs) - 1) * p
            lo, hi = ordered[math.floor(h)], ordered[math.ceil(h)]
            want = lo if lo == hi else lo + (h - math.floor(h)) * (hi - lo)
            assert got[g][name] == (pytest.approx(want, rel=1e-12) if math.isfinite(want) else None), (g, name)
    near = S._near_targets(large, ["g"], "x", S.QUARTILES)
    assert near.count() < 3_000 and near.agg(F.sum("_cnt")).first()[0] == 300_001


def test_correlation_of_a_file_does_not_depend_on_other_files(spark):
    big = [("big", 1.1e12 + i, float((i * 37) % 101)) for i in range(400)]
    small = [("small", float(i), float(i % 7)) for i in range(50)]
    xs, ys = ([r[k] - big[0][k] for r in big] for k in (1, 2))
    mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
    want = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / math.sqrt(sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
    for rows in (big, big + small):
        df = spark.createDataFrame(rows, "f string, x double, y double")
        got = S.correlation_matrix(df, ["f"], ["x", "y"]).where("f = 'big' and column_a = 'x' and column_b = 'y'").first().corr
        assert got == pytest.approx(want, abs=1e-12)
