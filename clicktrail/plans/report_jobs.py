"""Report jobs over a folder of raw tracker exports; each returns a DataFrame."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import Gaps
from clicktrail.functions.time import micros_between
from clicktrail.operators import reports
from clicktrail.operators.arrivals import classify_collection_window, late_arrivals
from clicktrail.operators.attribution import attribute_events
from clicktrail.operators.common import dedupe_by_key
from clicktrail.operators.identity import (
    identity_clusters,
    resolve_migration_chains,
    resolve_user_ids,
    shared_identities,
)
from clicktrail.operators.sessionize import session_starts, sessionize
from clicktrail.plans.build import build_tables, distinct_events
from clicktrail.plans.jobs import CFG, sessionized_of, sessions_of, open_sources
from clicktrail.plans.workspace import run_dir
from clicktrail.sources.store import TableStore


def tables_of(spark: SparkSession, source_dir: str):
    return build_tables(open_sources(spark, source_dir), CFG, materialize_sessions=True)


def funnel_step_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.funnel_step_totals(tables_of(spark, source_dir).sessions_fct, CFG.funnel)


def conversion_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.conversion_by(tables_of(spark, source_dir).sessions_fct,
                                 "session_utm_source", "session_utm_medium", "session_utm_campaign")


def conversion_by_landing_page(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.conversion_by(tables_of(spark, source_dir).sessions_fct, "session_landing_page",
                                 with_users=True)


def conversion_by_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.conversion_by(tables_of(spark, source_dir).sessions_fct, "session_country", "session_region")


def daily_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_conversions(tables_of(spark, source_dir).sessions_fct)


def daily_sessions_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_sessions_by_source(sessionized_of(open_sources(spark, source_dir)))


def session_duration_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.session_duration_by_source(sessionized_of(open_sources(spark, source_dir)))


def pageviews_per_session_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.pageviews_per_session_histogram(sessionized_of(open_sources(spark, source_dir)))


def user_sessions_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.user_sessions_summary(sessions_of(open_sources(spark, source_dir)))


def cross_platform_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cross_platform_users(sessions_of(open_sources(spark, source_dir)))


def first_touch_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables_of(spark, source_dir)
    return reports.first_touch_sessions(t.users_dim, t.sessions_fct)


def time_to_first_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    return reports.time_to_first_conversion(build_tables(src, CFG).events_fct, src.pageviews)


def user_funnel_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.user_funnel_totals(tables_of(spark, source_dir).users_dim, CFG.funnel)


def unattributed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    return reports.unattributed_events(attribute_events(
        distinct_events(src), sessions_of(src), until="look_forward", gaps=CFG.gaps, carry=("session_end_time",)))


def derived_vs_native_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    return reports.derived_vs_native_sessions(src.pageviews, sessions_of(src))


# Inactivity limits swept by the sensitivity report, in seconds.
WEB_LIMITS = (600, 1200, 1800, 3600)
APP_LIMITS = (120, 300, 600)


def timeout_sensitivity(spark: SparkSession, source_dir: str,
                        web_limits=WEB_LIMITS, app_limits=APP_LIMITS) -> DataFrame:
    """Sessions and attributed events for every pair of web and app inactivity limits."""
    src = open_sources(spark, source_dir)
    smallest = Gaps({"web": timedelta(seconds=min(web_limits))}, timedelta(seconds=min(app_limits)))
    sessions = session_starts(sessionize(src.pageviews, smallest)).select(
        "session_id", "user_id", F.col("pageview_source").alias("session_source"),
        F.col("pageview_time").alias("session_start_time"), "session_end_time",
        micros_between("previous_pageview_time", "pageview_time").alias("gap_micros"))
    return reports.sessions_by_limit(sessions.checkpoint(), distinct_events(src), web_limits, app_limits)


def daily_funnel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct funnel events and their distinct users per date and event name (batch)."""
    ev = open_sources(spark, source_dir).raw("all_events")
    rows = ev.where(F.col("time").isNotNull() & F.col("event_table_name").isin(CFG.funnel.names))
    return (rows.groupBy(F.to_date("time").alias("event_date"), F.col("event_table_name").alias("event_name"))
            .agg(F.countDistinct("event_id").alias("events"), F.countDistinct("user_id").alias("users")))


def hourly_event_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hourly_event_volume(dedupe_by_key(open_sources(spark, source_dir).raw("all_events"), "event_id"))


def top_users_by_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_users_by_events(dedupe_by_key(open_sources(spark, source_dir).raw("all_events"), "event_id"))


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_active_users_approx(open_sources(spark, source_dir).raw("all_events"))


def approx_event_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.event_users_approx(open_sources(spark, source_dir).raw("all_events"))


def approx_session_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.session_duration_quantiles(sessions_of(open_sources(spark, source_dir)))


def late_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrivals(open_sources(spark, source_dir).raw("all_events"))


# The expected collection window of the export.
COLLECTION_START = datetime(2026, 3, 2)
COLLECTION_END = datetime(2026, 3, 30)


def clock_skew_events(spark: SparkSession, source_dir: str,
                      start: datetime = COLLECTION_START, end: datetime = COLLECTION_END) -> DataFrame:
    """Store events outside the collection window apart from the clean ones; return the former."""
    ev = dedupe_by_key(open_sources(spark, source_dir).raw("all_events"), "event_id")
    tagged = classify_collection_window(ev, start, end).drop("session_id")
    store = TableStore(spark, run_dir(spark, "clock_skew_events"))
    store.write("checked_events", tagged.withColumn("quarantined", F.col("reason").isNotNull()),
                spread_by=["event_id"], sort_by=["quarantined", "time"], folders_by=["quarantined"])
    return store.read("checked_events").where("quarantined = 'true'").drop("quarantined")


def shared_identities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_identities(open_sources(spark, source_dir).raw("users"))


def resolve_migration_chains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return resolve_migration_chains(open_sources(spark, source_dir).raw("user_migrations"))


def migrated_events(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    ev = dedupe_by_key(src.raw("all_events"), "event_id").select("event_id", "user_id")
    return resolve_user_ids(ev, resolve_migration_chains(src.raw("user_migrations")))


def identity_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    return identity_clusters(src.raw("users"), src.raw("user_migrations"))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids used by pageviews and events with no row behind them in users or sessions."""
    src = open_sources(spark, source_dir)
    refs = (src.raw("pageviews").select("user_id", "session_id")
            .unionByName(src.raw("all_events").select("user_id", "session_id")))
    users = src.raw("users").select(F.col("user_id").alias("_id"))
    sessions = src.raw("sessions").select(F.col("session_id").alias("_id"))

    def missing(kind: str, col: str, known: DataFrame) -> DataFrame:
        used = (refs.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("missing_id"))
                .agg(F.count(F.lit(1)).alias("row_count")))
        return (used.join(known, used["missing_id"] == known["_id"], "left_anti")
                .select(F.lit(kind).alias("kind"), "missing_id", "row_count"))

    return missing("user", "user_id", users).unionByName(missing("session", "session_id", sessions))


# Sessions starting before this time train the conversion model; later ones are held out.
MODEL_TRAIN_BEFORE = datetime(2026, 3, 23)


def session_conversion_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion probability of every session from a model trained on earlier sessions."""
    from clicktrail.operators.model import conversion_model

    t = tables_of(spark, source_dir)
    return conversion_model(t.sessions_fct, t.events_fct, CFG.funnel, MODEL_TRAIN_BEFORE).drop("rawPrediction")


def rolling_weekly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct users per source over the seven days ending on each date."""
    return reports.trailing_active_users(open_sources(spark, source_dir).raw("all_events"), days=7)
