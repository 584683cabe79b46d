"""Property tests on generated tables: statistics agree with numpy and do not depend on partitioning."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tableprism.operators import stats as S

values = st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False),
                   st.sampled_from([0.0, 1.0, float("nan")]))
tables = st.lists(st.tuples(values, values), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables, parts=st.integers(1, 5))
def test_statistics_match_numpy_under_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "a double, b double").repartition(parts)
    q = {r.column_name: r for r in S.numeric_quartiles(df).collect()}
    stats = {r.column_name: r for r in S.numeric_stats(df).collect()}
    for i, name in enumerate(("a", "b")):
        xs = np.array([r[i] for r in rows if r[i] is not None and not math.isnan(r[i])])
        assert stats[name]["count"] == len(xs)
        if len(xs):
            want = np.percentile(xs, [25, 50, 75], method="linear")
            got = [q[name].p25, q[name].p50, q[name].p75]
            assert got == pytest.approx(list(want), rel=1e-9, abs=1e-6)
            assert got[0] <= got[1] <= got[2]
            assert stats[name]["mean"] == pytest.approx(float(xs.mean()), rel=1e-9, abs=1e-6)
        else:
            assert q[name].p50 is None and stats[name]["mean"] is None
    m = {(r.column_a, r.column_b): r.corr for r in S.correlation_matrix(df).collect()}
    assert m[("a", "b")] == m[("b", "a")]
    assert all(-1.0 <= v <= 1.0 for v in m.values())
    both = np.array([(a, b) for a, b in rows if a is not None and b is not None
                     and not math.isnan(a) and not math.isnan(b)])
    if len(both) >= 2 and both[:, 0].std() > 0 and both[:, 1].std() > 0:
        assert m[("a", "b")] == pytest.approx(float(np.corrcoef(both[:, 0], both[:, 1])[0, 1]), abs=1e-6)
    elif len(both) < 2:
        assert m[("a", "b")] == 0.0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(words=st.lists(st.sampled_from(["a", "b", "B", " b", "é", "", "ab"]), min_size=1, max_size=60),
       parts=st.integers(1, 4))
def test_top_values_follow_counts_then_code_points(spark, words, parts):
    df = spark.createDataFrame([(w,) for w in words], "v string").repartition(parts)
    got = [(r.value, r.n) for r in S.top_values(df).orderBy("rank").collect()]
    counts = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert got == want
