"""One job per building block, each over the raw tables, showing that block's own output.

These expose the pieces the composed jobs are made of — conforming scans, session flags and
windows, the joins and aggregates of the funnel tables — so each can be run and inspected on
real data by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.time import epoch_seconds
from clicktrail.operators.funnel import event_sources, funnel_event_sources, session_funnel, user_funnel, with_event_source
from clicktrail.operators.native import native_session_ends, native_sessions
from clicktrail.operators.sessionize import session_starts
from clicktrail.plans.build import build_tables, distinct_events
from clicktrail.plans.jobs import CFG, sessionized_of, sessions_of, open_sources
from clicktrail.plans.workspace import run_dir
from clicktrail.sources.store import TableStore


def scan_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_sources(spark, source_dir).users


def scan_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_sources(spark, source_dir).sessions


def scan_pageviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_sources(spark, source_dir).pageviews


def scan_all_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_sources(spark, source_dir).all_events


def scan_user_migrations(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_sources(spark, source_dir).user_migrations


def scan_event_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every per-event table, each labelled with its table's name."""
    tables = open_sources(spark, source_dir).event_tables(CFG.funnel)
    out = None
    for t in tables.values():
        out = t if out is None else out.unionByName(t)
    return out


def write_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the derived sessions whole, as on a first run, and read them back."""
    store = TableStore(spark, run_dir(spark, "write_table"))
    store.write("derived_sessions", sessions_of(open_sources(spark, source_dir)))
    return store.read("derived_sessions")


def _pv_columns(spark: SparkSession, source_dir: str, *cols: str) -> DataFrame:
    return sessionized_of(open_sources(spark, source_dir)).select(
        "pageview_id", "user_id", "pageview_source", "pageview_time", *cols)


def session_start_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pv_columns(spark, source_dir, "pageview_epoch_delta", "session_start_flag")


def session_start_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_starts(sessionized_of(open_sources(spark, source_dir))).select(
        "pageview_id", "user_id", "pageview_source", "pageview_time", "session_id")


def previous_pageview(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pv_columns(spark, source_dir, "previous_pageview_time")


def session_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pv_columns(spark, source_dir, "session_start_flag", "session_index")


def session_end_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pv_columns(spark, source_dir, "session_id", "session_end_time", "session_end_epoch")


def session_last_pageview(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pv_columns(spark, source_dir, "session_id", "session_last_pageview_id")


def pageview_epoch(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_sources(spark, source_dir).pageviews.select(
        "pageview_id", "pageview_time", epoch_seconds("pageview_time").alias("pageview_epoch"))


def pageview_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pv_columns(spark, source_dir, "pageview_epoch_delta")


def derived_session_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pv_columns(spark, source_dir, "session_index", "session_id")


def session_look_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions_of(open_sources(spark, source_dir)).select(
        "session_id", "session_source", "session_end_time", "session_look_forward")


def funnel_position(spark: SparkSession, source_dir: str) -> DataFrame:
    ev = open_sources(spark, source_dir).all_events
    return ev.select("event_id", "event_name", CFG.funnel.position(F.col("event_name")).alias("event_funnel_position"))


def conversion_event_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    ev = open_sources(spark, source_dir).all_events
    return ev.select("event_id", "event_name", CFG.funnel.is_conversion(F.col("event_name")).alias("is_conversion_event"))


def session_conversion_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    sf = build_tables(open_sources(spark, source_dir), CFG, materialize_sessions=True).sessions_fct
    return sf.select("session_id", "session_conversion_cnt", "session_conversion")


def native_session_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracker sessions joined to their pageview end times (sessions without pageviews drop)."""
    src = open_sources(spark, source_dir)
    ends = native_session_ends(src.pageviews.where(F.col("pageview_time").isNotNull()
                                                   & F.col("user_id").isNotNull())).drop("pageview_count")
    return src.sessions.join(ends, ["user_id", "session_id"], "inner").select(
        "session_id", "user_id", "session_source", "session_start_time", "session_end_time")


def native_session_index(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    return native_sessions(src.sessions, src.pageviews, CFG.gaps).select(
        "session_id", "user_id", "session_start_time", "session_index")


def event_source_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct events with their raw source and the source kept by the funnel lookup."""
    src = open_sources(spark, source_dir)
    ev = distinct_events(src).select("event_id", "event_name", "event_source",
                                     F.col("event_source").alias("raw_source"))
    lookup = funnel_event_sources(src.event_tables(CFG.funnel))
    return with_event_source(ev, lookup).select("event_id", "event_name", "raw_source", "event_source")


def distinct_event_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (name, source) pairs of the first funnel event's table."""
    return event_sources(open_sources(spark, source_dir).event_table(CFG.funnel.names[0]))


def session_conversion_count(spark: SparkSession, source_dir: str) -> DataFrame:
    ef = build_tables(open_sources(spark, source_dir), CFG).events_fct
    return session_funnel(ef, CFG.funnel).select("user_id", "session_id", "session_conversion_cnt")


def user_conversion_count(spark: SparkSession, source_dir: str) -> DataFrame:
    sf = build_tables(open_sources(spark, source_dir), CFG, materialize_sessions=True).sessions_fct
    return user_funnel(sf, CFG.funnel).select("user_id", "user_registration_cnt")


def events_fct(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_tables(open_sources(spark, source_dir), CFG).events_fct


def sessions_fct(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_tables(open_sources(spark, source_dir), CFG, materialize_sessions=True).sessions_fct


def users_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_tables(open_sources(spark, source_dir), CFG, materialize_sessions=True).users_dim
