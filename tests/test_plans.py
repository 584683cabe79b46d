"""Plan checks: statistics stay in the JVM and scan a table once however many columns it has."""

import pytest

from tableprism.plans import csv_uploads, order_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [order_table.numeric_stats, order_table.correlation_matrix, order_table.top_values,
                                order_table.quality_summary, order_table.column_null_counts])
def test_single_scan_no_python(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert not any(p in plan for p in PYTHON_NODES)
    assert plan.count("FileScan parquet") == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(order_table.numeric_stats(spark, sf001))
    assert "ReadSchema: struct<upload_id:bigint,row_no:bigint,order_id:bigint,quantity:bigint,price:double>" in plan


@pytest.mark.parametrize("fn", [csv_uploads.csv_scan, csv_uploads.csv_infer_types, csv_uploads.csv_correlations])
def test_csv_parsing_stays_in_the_jvm(spark, sf001, fn):
    assert not any(p in _plan(fn(spark, sf001)) for p in PYTHON_NODES)
