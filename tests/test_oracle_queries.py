"""Each table query against SQL that states its result, run in DuckDB over the same Parquet files."""

import pytest

from compare import check, duck
from tableprism.plans import bucket, logs, order_files, order_table, report_archive

CASES = {
    "table_shape": (order_table.table_shape, order_table.TABLE_SHAPE_SQL),
    "numeric_stats": (order_table.numeric_stats, order_table.NUMERIC_STATS_SQL),
    "numeric_quartiles": (order_table.numeric_quartiles, order_table.NUMERIC_QUARTILES_SQL),
    "correlation_matrix": (order_table.correlation_matrix, order_table.CORRELATION_MATRIX_SQL),
    "column_null_counts": (order_table.column_null_counts, order_table.COLUMN_NULL_COUNTS_SQL),
    "value_counts": (order_table.value_counts, order_table.VALUE_COUNTS_SQL),
    "top_values": (order_table.top_values, order_table.TOP_VALUES_SQL),
    "quality_summary": (order_table.quality_summary, order_table.QUALITY_SUMMARY_SQL),
    "profile_report": (order_table.profile_report, order_table.PROFILE_REPORT_SQL),
    "profile_order_files": (order_files.profile_order_files, order_files.PROFILE_ORDER_FILES_SQL),
    "ingest_current_uploads": (order_files.ingest_current_uploads, order_files.INGEST_STATE_SQL),
    "current_order_rows": (order_files.current_order_rows, order_files.CURRENT_ROWS_SQL),
    "report_key": (order_files.report_key, order_files.REPORT_KEY_SQL),
    "upload_activity_daily": (order_files.upload_activity_daily, order_files.UPLOAD_ACTIVITY_DAILY_SQL),
    "report_freshness": (order_files.report_freshness, order_files.REPORT_FRESHNESS_SQL),
    "report_key_collisions": (order_files.report_key_collisions, order_files.REPORT_KEY_COLLISIONS_SQL),
    "per_file_numeric_stats": (order_files.per_file_numeric_stats, order_files.PER_FILE_NUMERIC_STATS_SQL),
    "per_file_top_values": (order_files.per_file_top_values, order_files.PER_FILE_TOP_VALUES_SQL),
    "per_file_correlations": (order_files.per_file_correlations, order_files.PER_FILE_CORRELATIONS_SQL),
    "per_file_quality": (order_files.per_file_quality, order_files.PER_FILE_QUALITY_SQL),
    "preview_head": (order_files.preview_head, order_files.PREVIEW_HEAD_SQL),
    "preview_heads_all_files": (order_files.preview_heads_all_files, order_files.PREVIEW_HEADS_ALL_FILES_SQL),
    "preview_filter": (order_files.preview_filter, order_files.PREVIEW_FILTER_SQL),
    "preview_sort": (order_files.preview_sort, order_files.PREVIEW_SORT_SQL),
    "preview_page": (order_files.preview_page, order_files.PREVIEW_PAGE_SQL),
    "report_kpis": (report_archive.report_kpis, report_archive.REPORT_KPIS_SQL),
    "category_shares": (report_archive.category_shares, report_archive.CATEGORY_SHARES_SQL),
    "feature_means": (report_archive.feature_means, report_archive.FEATURE_MEANS_SQL),
    "feature_stds": (report_archive.feature_stds, report_archive.FEATURE_STDS_SQL),
    "correlation_grid": (report_archive.correlation_grid, report_archive.CORRELATION_GRID_SQL),
    "minmax_ranges": (report_archive.minmax_ranges, report_archive.MINMAX_RANGES_SQL),
    "report_list": (bucket.report_list, bucket.REPORT_LIST_SQL),
    "inventory_rows": (bucket.inventory_rows, bucket.INVENTORY_ROWS_SQL),
    "inventory_totals": (bucket.inventory_totals, bucket.INVENTORY_TOTALS_SQL),
    "inventory_zone_counts": (bucket.inventory_zone_counts, bucket.INVENTORY_ZONE_COUNTS_SQL),
    "bucket_scan_summary": (bucket.bucket_scan_summary, bucket.BUCKET_SCAN_SUMMARY_SQL),
    "log_clean": (logs.log_clean, logs.LOG_CLEAN_SQL),
    "recent_streams": (logs.recent_streams, logs.RECENT_STREAMS_SQL),
    "stream_tail": (logs.stream_tail, logs.STREAM_TAIL_SQL),
    "log_tail": (logs.log_tail, logs.LOG_TAIL_SQL),
    "log_stream_catalog": (logs.log_stream_catalog, logs.LOG_STREAM_CATALOG_SQL),
    "profiling_runs": (logs.profiling_runs, logs.PROFILING_RUNS_SQL),
    "log_invocations": (logs.log_invocations, logs.LOG_INVOCATIONS_SQL),
    "upload_turnaround": (logs.upload_turnaround, logs.UPLOAD_TURNAROUND_SQL),
    "upload_row_changes": (order_files.upload_row_changes, order_files.UPLOAD_ROW_CHANGES_SQL),
    "profile_drift": (order_files.profile_drift, order_files.PROFILE_DRIFT_SQL),
    "outlier_cells": (order_files.outlier_cells, order_files.OUTLIER_CELLS_SQL),
    "column_dependencies": (order_files.column_dependencies, order_files.COLUMN_DEPENDENCIES_SQL),
    "value_spellings": (order_files.value_spellings, order_files.VALUE_SPELLINGS_SQL),
    "run_failure_causes": (logs.run_failure_causes, logs.RUN_FAILURE_CAUSES_SQL),
    "column_catalog": (report_archive.column_catalog, report_archive.COLUMN_CATALOG_SQL),
    "folder_usage": (bucket.folder_usage, bucket.FOLDER_USAGE_SQL),
    "latest_events": (logs.latest_events, logs.LATEST_EVENTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf001, odd):
    d = sf001 if request.param == "sf0.01" else odd
    return d, duck(d)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables, name):
    d, con = tables
    fn, sql = CASES[name]
    diffs = check(fn(spark, d), con, sql)
    assert not diffs, "\n".join(diffs)
