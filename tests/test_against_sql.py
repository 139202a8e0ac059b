"""Every job with reference SQL gives the same rows as the SQL, on the exported
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duckdb_frame
from strider import jobs
from strider.plans import alerts_sql, loader_sql, rankings_sql

CASES = {
    "view_decode": (jobs.view_decode, rankings_sql.VIEW_DECODE_SQL),
    "activity_table_current": (jobs.activity_table_current, rankings_sql.ACTIVITY_TABLE_CURRENT_SQL),
    "user_table_current": (jobs.user_table_current, rankings_sql.USER_TABLE_CURRENT_SQL),
    "activity_log_compaction": (jobs.activity_log_compaction, rankings_sql.ACTIVITY_LOG_COMPACTION_SQL),
    "user_log_compaction": (jobs.user_log_compaction, rankings_sql.USER_LOG_COMPACTION_SQL),
    "enrich_views_as_of": (jobs.enrich_views_as_of, rankings_sql.ENRICH_VIEWS_AS_OF_SQL),
    "enrich_views_current": (jobs.enrich_views_current, rankings_sql.ENRICH_VIEWS_CURRENT_SQL),
    "join_miss_report": (jobs.join_miss_report, rankings_sql.JOIN_MISS_REPORT_SQL),
    "activity_rankings": (jobs.activity_rankings, rankings_sql.ACTIVITY_RANKINGS_SQL),
    "activity_rankings_current_tables": (
        jobs.activity_rankings_current_tables,
        rankings_sql.ACTIVITY_RANKINGS_CURRENT_TABLES_SQL,
    ),
    "user_rankings": (jobs.user_rankings, rankings_sql.USER_RANKINGS_SQL),
    "duplicate_duration_drops": (jobs.duplicate_duration_drops, rankings_sql.DUPLICATE_DURATION_DROPS_SQL),
    "rankings_all": (jobs.rankings_all, rankings_sql.RANKINGS_ALL_SQL),
    "rankings_get": (jobs.rankings_get, rankings_sql.rankings_get_sql(jobs.DEFAULT_ACTIVITY_KEY)),
    "rankings_range": (jobs.rankings_range, rankings_sql.rankings_range_sql(jobs.DEFAULT_KEY_LOW, jobs.DEFAULT_KEY_HIGH)),
    "rankings_count": (jobs.rankings_count, rankings_sql.RANKINGS_COUNT_SQL),
    "rankings_count_approx": (jobs.rankings_count_approx, rankings_sql.RANKINGS_COUNT_SQL),
    "fix_decode": (jobs.fix_decode, alerts_sql.FIX_DECODE_SQL),
    "fix_event_times": (jobs.fix_event_times, alerts_sql.FIX_EVENT_TIMES_SQL),
    "movement_alerts": (jobs.movement_alerts, alerts_sql.MOVEMENT_ALERTS_SQL),
    "alerts_reject_missing_coordinates": (
        jobs.alerts_reject_missing_coordinates,
        alerts_sql.ALERTS_REJECT_MISSING_COORDINATES_SQL,
    ),
    "window_displacement_all": (jobs.window_displacement_all, alerts_sql.WINDOW_DISPLACEMENT_ALL_SQL),
    "window_endpoints": (jobs.window_endpoints, alerts_sql.WINDOW_ENDPOINTS_SQL),
    "windows_all": (jobs.windows_all, alerts_sql.WINDOWS_ALL_SQL),
    "windows_time_range": (
        jobs.windows_time_range,
        alerts_sql.windows_time_range_sql(jobs.DEFAULT_FROM_MS, jobs.DEFAULT_TO_MS),
    ),
    "windows_key_range": (
        jobs.windows_key_range,
        alerts_sql.windows_key_range_sql(jobs.DEFAULT_FIX_KEY, jobs.DEFAULT_FROM_MS, jobs.DEFAULT_TO_MS),
    ),
    "open_windows": (jobs.open_windows, alerts_sql.OPEN_WINDOWS_SQL),
    "late_fix_audit": (jobs.late_fix_audit, alerts_sql.LATE_FIX_AUDIT_SQL),
    "partition_stream_time": (jobs.partition_stream_time, alerts_sql.PARTITION_STREAM_TIME_SQL),
    "hopping_window_alerts": (jobs.hopping_window_alerts, alerts_sql.HOPPING_WINDOW_ALERTS_SQL),
    "session_windows": (jobs.session_windows, alerts_sql.SESSION_WINDOWS_SQL),
    "session_window_alerts": (jobs.session_window_alerts, alerts_sql.SESSION_WINDOW_ALERTS_SQL),
    "sliding_window_alerts": (jobs.sliding_window_alerts, alerts_sql.SLIDING_WINDOW_ALERTS_SQL),
    "table_version_history": (jobs.table_version_history, rankings_sql.TABLE_VERSION_HISTORY_SQL),
    "activity_daily_stats": (jobs.activity_daily_stats, rankings_sql.ACTIVITY_DAILY_STATS_SQL),
    "audience_overlap": (jobs.audience_overlap, rankings_sql.audience_overlap_sql(0.1)),
    "grace_study": (jobs.grace_study, alerts_sql.grace_study_sql(jobs.DEFAULT_GRACES_S)),
    # A sum of many legs depends on their order in its last digits.
    "daily_travel": (
        lambda spark, tables: jobs.daily_travel(spark, tables).withColumns({c: F.round(c, 3) for c in ("path_m", "longest_leg_m")}),
        f"SELECT record_key, day, fixes, round(path_m, 3) AS path_m, round(longest_leg_m, 3) AS longest_leg_m FROM ({alerts_sql.DAILY_TRAVEL_SQL})",
    ),
    "strict_run_check": (jobs.strict_run_check, alerts_sql.STRICT_RUN_CHECK_SQL),
    "loader_file_ingest": (jobs.loader_file_ingest, loader_sql.LOADER_FILE_INGEST_SQL),
    "loader_rankings": (jobs.loader_rankings, loader_sql.LOADER_RANKINGS_SQL),
    "loader_movement_alerts": (jobs.loader_movement_alerts, loader_sql.LOADER_MOVEMENT_ALERTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql))
