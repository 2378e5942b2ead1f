"""Every query that SQL can state, compared with DuckDB over the same parquet tables."""

import os

import pytest

from hourglass.plans import activity, listings, quality, tokens
from oracle import assert_same

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                       "hourglass", "plans", "sql")

QUERIES = {
    "daily_user_hours": activity.daily_user_hours,
    "weekly_project_hours": activity.weekly_project_hours,
    "monthly_user_project_hours": activity.monthly_user_project_hours,
    "daily_clipped_hours": activity.daily_clipped_hours,
    "weekly_overtime": activity.weekly_overtime,
    "hourly_start_heatmap": activity.hourly_start_heatmap,
    "duration_histogram": activity.duration_histogram,
    "duration_quantiles": activity.duration_quantiles,
    "top_users_per_project": activity.top_users_per_project,
    "top_projects_per_month": activity.top_projects_per_month,
    "user_activity_span": activity.user_activity_span,
    "idle_projects": activity.idle_projects,
    "inactive_project_hours": activity.inactive_project_hours,
    "forgotten_timers": activity.forgotten_timers,
    "session_anomalies": activity.session_anomalies,
    "weekly_retention_cohorts": activity.weekly_retention_cohorts,
    "active_sessions": activity.active_sessions,
    "busy_intervals": activity.busy_intervals,
    "overlapping_sessions": activity.overlapping_sessions,
    "session_gaps": activity.session_gaps,
    "peak_concurrency": activity.peak_concurrency,
    "concurrent_sessions_hourly": activity.concurrent_sessions_hourly,
    "approx_heavy_hitter_projects": activity.approx_heavy_hitter_projects,
    "note_word_counts": activity.note_word_counts,
    "weekly_user_utilization": activity.weekly_user_utilization,
    "list_sessions": listings.list_sessions,
    "session_page_metadata": listings.session_page_metadata,
    "list_users": listings.list_users,
    "list_statuses": listings.list_statuses,
    "project_overview": listings.project_overview,
    "load_tables": quality.load_tables,
    "check_constraints": quality.check_constraints,
    "duplicate_project_names": quality.duplicate_project_names,
    "email_case_collisions": quality.email_case_collisions,
    "resolve_login_emails": quality.resolve_login_emails,
    "brute_force_emails": quality.brute_force_emails,
    "dedupe_request_logs": quality.dedupe_request_logs,
    "arrival_lateness": quality.arrival_lateness,
    "seed_statuses": quality.seed_statuses,
    "cascade_delete": quality.cascade_delete,
    "token_issue_volume": tokens.token_issue_volume,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sf):
    source = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        sql = fh.read()
    assert_same(QUERIES[name](spark, source), source, sql)
