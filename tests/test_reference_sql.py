"""Compare the Spark jobs with the plain SQL statement of each result, run by DuckDB."""

import os

import duckdb
import pytest

from clicktrail.plans import jobs, report_jobs
from clicktrail.plans import reference_sql as sql
from tests.helpers import assert_same_rows, normalized_rows, spark_rows

TABLES = ["users", "user_migrations", "sessions", "pageviews", "all_events", "view_signup_page",
          "start_signup", "complete_signup", "first_deposit"]

CASES = [
    (jobs.conform_sources, sql.CONFORMED_SOURCE_COUNTS_SQL),
    (jobs.sessionized_pageviews, sql.SESSIONIZED_PAGEVIEWS_SQL),
    (jobs.derived_sessions_job, sql.DERIVED_SESSIONS_SQL),
    (jobs.sessionized_events, sql.SESSIONIZED_EVENTS_SQL),
    (jobs.sessionized_events_look_forward, sql.SESSIONIZED_EVENTS_LOOK_FORWARD_SQL),
    (jobs.native_sessions_job, sql.NATIVE_SESSIONS_SQL),
    (jobs.native_pageviews_job, sql.NATIVE_PAGEVIEWS_SQL),
    (jobs.native_events_job, sql.NATIVE_EVENTS_SQL),
    (jobs.native_session_ends_job, sql.NATIVE_SESSION_ENDS_SQL),
    (jobs.build_events_fct, sql.EVENTS_FCT_SQL),
    (jobs.build_sessions_fct, sql.SESSIONS_FCT_SQL),
    (jobs.build_sessions_fct_look_forward, sql.SESSIONS_FCT_LOOK_FORWARD_SQL),
    (jobs.build_users_dim, sql.USERS_DIM_SQL),
    (jobs.build_all_tables, sql.TABLE_COUNTS_SQL),
    (jobs.build_all_tables_native, sql.NATIVE_TABLE_COUNTS_SQL),
    (jobs.build_native_events_fct, sql.NATIVE_EVENTS_FCT_SQL),
    (jobs.build_native_sessions_fct, sql.NATIVE_SESSIONS_FCT_SQL),
    (jobs.build_native_users_dim, sql.NATIVE_USERS_DIM_SQL),
    (jobs.funnel_event_sources_job, sql.FUNNEL_EVENT_SOURCES_SQL),
    (jobs.write_clustered, sql.EVENTS_FCT_SQL),
    (jobs.session_funnel_pivot, sql.SESSION_FUNNEL_PIVOT_SQL),
    (jobs.user_funnel_rollup, sql.USER_FUNNEL_ROLLUP_SQL),
    (jobs.funnel_positions_present_job, sql.FUNNEL_POSITIONS_PRESENT_SQL),
    (jobs.dedupe_all_events, sql.DISTINCT_EVENTS_SQL),
    (jobs.identified_users_job, sql.IDENTIFIED_USERS_SQL),
    (jobs.null_key_rows, sql.NULL_USER_EVENTS_SQL),
    (jobs.duplicate_keys, sql.REPEATED_EVENT_IDS_SQL),
    (jobs.check_source_freshness, sql.SOURCE_FRESHNESS_SQL),
    (jobs.check_declared_tests, sql.DECLARED_TESTS_SQL),
    (jobs.check_output_keys, sql.OUTPUT_KEY_TESTS_SQL),
    (jobs.sessions_without_pageviews_job, sql.SESSIONS_WITHOUT_PAGEVIEWS_SQL),
    (report_jobs.funnel_step_totals, sql.FUNNEL_STEP_TOTALS_SQL),
    (report_jobs.conversion_by_campaign, sql.CONVERSION_BY_CAMPAIGN_SQL),
    (report_jobs.conversion_by_landing_page, sql.CONVERSION_BY_LANDING_PAGE_SQL),
    (report_jobs.conversion_by_geo, sql.CONVERSION_BY_GEO_SQL),
    (report_jobs.daily_conversions, sql.DAILY_CONVERSIONS_SQL),
    (report_jobs.daily_sessions_by_source, sql.DAILY_SESSIONS_BY_SOURCE_SQL),
    (report_jobs.session_duration_by_source, sql.SESSION_DURATION_BY_SOURCE_SQL),
    (report_jobs.pageviews_per_session_histogram, sql.PAGEVIEWS_PER_SESSION_HISTOGRAM_SQL),
    (report_jobs.user_sessions_summary, sql.USER_SESSIONS_SUMMARY_SQL),
    (report_jobs.cross_platform_users, sql.CROSS_PLATFORM_USERS_SQL),
    (report_jobs.first_touch_sessions, sql.FIRST_TOUCH_SESSIONS_SQL),
    (report_jobs.time_to_first_conversion, sql.TIME_TO_FIRST_CONVERSION_SQL),
    (report_jobs.user_funnel_totals, sql.USER_FUNNEL_TOTALS_SQL),
    (report_jobs.unattributed_events, sql.UNATTRIBUTED_EVENTS_SQL),
    (report_jobs.derived_vs_native_sessions, sql.DERIVED_VS_NATIVE_SESSIONS_SQL),
    (report_jobs.timeout_sensitivity, sql.TIMEOUT_SENSITIVITY_SQL),
    (report_jobs.hourly_event_volume, sql.HOURLY_EVENT_VOLUME_SQL),
    (report_jobs.top_users_by_events, sql.TOP_USERS_BY_EVENTS_SQL),
    (report_jobs.clock_skew_events, sql.CLOCK_SKEW_EVENTS_SQL),
    (report_jobs.shared_identities_job, sql.SHARED_IDENTITIES_SQL),
    (report_jobs.resolve_migration_chains_job, sql.RESOLVED_MIGRATION_CHAINS_SQL),
    (report_jobs.migrated_events, sql.MIGRATED_EVENTS_SQL),
    (report_jobs.orphan_references, sql.ORPHAN_REFERENCES_SQL),
    (report_jobs.daily_funnel_counts, sql.DAILY_FUNNEL_COUNTS_SQL),
]
ORDERED = [
    (jobs.ordered_pageviews, sql.ORDERED_PAGEVIEWS_SQL),
    (jobs.ordered_sessions, sql.ORDERED_SESSIONS_SQL),
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, statement):
    expected = normalized_rows(duck(folder).execute(statement).df())
    assert_same_rows(spark_rows(job(spark, folder)), expected)


@pytest.mark.parametrize("job,statement", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_presentation_order(spark, folder, job, statement):
    expected = normalized_rows(duck(folder).execute(statement).df())
    assert_same_rows(spark_rows(job(spark, folder)), expected, ordered=True)
