"""Each query that has expected-result SQL agrees with it on the shared tables and on the odd copy."""

from __future__ import annotations

import pytest

from roadtrace.operators import cleaning, delivery, reports, trips
from roadtrace.plans import cleaning as cleaning_jobs
from roadtrace.plans import point_table, spool
from tests.frames import assert_same_rows, duckdb_frame, spark_frame

CASES = [
    (cleaning_jobs.clean_reports_job, cleaning.CLEAN_REPORTS_SQL),
    (cleaning_jobs.clean_reports_by_device_job, cleaning.CLEAN_REPORTS_BY_DEVICE_SQL),
    (cleaning_jobs.clean_reports_keep_zeros_job, cleaning.CLEAN_REPORTS_KEEP_ZEROS_SQL),
    (cleaning_jobs.report_drop_reasons_job, cleaning.REPORT_DROP_REASONS_SQL),
    (cleaning_jobs.upload_batches_job, cleaning.UPLOAD_BATCHES_SQL),
    (spool.reconcile_delivery_job, delivery.RECONCILE_DELIVERY_SQL),
    (spool.spool_backlog_job, delivery.SPOOL_BACKLOG_SQL),
    (spool.resent_spool_points_job, delivery.RESENT_SPOOL_POINTS_SQL),
    (spool.clear_spool_job, delivery.CLEAR_SPOOL_SQL),
    (point_table.publish_trip_line_changes, trips.TRIP_LINE_CHANGES_SQL),
    (point_table.map_tiles_job, trips.MAP_TILES_SQL),
    (point_table.publish_trip_lines, trips.TRIP_LINES_SQL),
    (point_table.trip_stats_job, trips.TRIP_STATS_SQL),
    (point_table.trip_wkt_job, trips.TRIP_WKT_SQL),
    (point_table.top_speed_by_day_job, trips.TOP_SPEED_BY_DAY_SQL),
    (point_table.valid_points_job, trips.VALID_POINTS_SQL),
    (point_table.valid_points_by_day_job, trips.VALID_POINTS_BY_DAY_SQL),
    (point_table.duplicate_delivery_by_trip_job, trips.DUPLICATE_DELIVERY_BY_TRIP_SQL),
    (point_table.dedupe_trip_points_job, trips.DEDUPE_TRIP_POINTS_SQL),
    (point_table.legacy_valid_points_report, reports.LEGACY_VALID_POINTS_SQL),
    (point_table.legacy_top_speed_report, reports.LEGACY_TOP_SPEED_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_query_matches_expected_sql(spark, data_dir, folder_name, job, sql):
    folder = f"{data_dir}/{folder_name}"
    expected = duckdb_frame(sql, folder)
    actual = spark_frame(job(spark, folder))
    assert_same_rows(actual, expected)
