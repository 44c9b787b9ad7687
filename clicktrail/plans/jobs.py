"""Ready-to-run jobs over a folder of raw tracker exports.

Every job takes a SparkSession and the folder holding the raw tables (one Parquet file or
folder per table, named after the table) and returns a DataFrame.  Jobs that store tables
write them under a new run folder in the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG, JobConfig, load_config
from clicktrail.operators import quality
from clicktrail.operators.attribution import attribute_events
from clicktrail.operators.common import dedupe_by_key
from clicktrail.operators.funnel import (
    funnel_event_sources,
    funnel_positions_present,
    identified_users,
    session_funnel,
    user_funnel,
)
from clicktrail.operators.native import (
    native_events,
    native_pageviews,
    native_session_ends,
    native_sessions,
    sessions_without_pageviews,
)
from clicktrail.operators.sessionize import (
    SESSIONIZED_PAGEVIEW_COLUMNS,
    in_session_order,
    in_visit_order,
    sessionize,
    sessions_from_pageviews,
)
from clicktrail.plans.build import build_all, build_tables, distinct_events, sessions_for, write_layout
from clicktrail.plans.workspace import run_dir
from clicktrail.sources.conform import Sources, conform, load_sources
from clicktrail.sources.store import TableStore

CFG = DEFAULT_CONFIG
NATIVE_CFG = JobConfig(funnel=CFG.funnel, gaps=CFG.gaps, mode="native")
SOURCE_TABLES = ("users", "user_migrations", "sessions", "pageviews", "all_events")


def open_sources(spark: SparkSession, source_dir: str) -> Sources:
    return load_sources(spark, source_dir)


def sessionized_of(src: Sources, cfg: JobConfig = CFG) -> DataFrame:
    return sessionize(src.pageviews, cfg.gaps)


def sessions_of(src: Sources, cfg: JobConfig = CFG) -> DataFrame:
    return sessions_from_pageviews(sessionized_of(src, cfg))


def attributed_of(src: Sources, until: str, cfg: JobConfig = CFG, sessions: DataFrame | None = None) -> DataFrame:
    ev = distinct_events(src).drop("session_id")
    s = sessions if sessions is not None else sessions_of(src, cfg)
    return attribute_events(ev, s, until=until, gaps=cfg.gaps).select(
        "event_id", "user_id", "session_id", "event_name", "event_time", "event_source")


# ---- sources -------------------------------------------------------------------------

def conform_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the five raw sources under conformed names; report rows and columns stored."""
    src = open_sources(spark, source_dir)
    store = TableStore(spark, run_dir(spark, "conform_sources"))
    for t in SOURCE_TABLES:
        store.write(t, conform(src.raw(t), t))
    parts = [store.read(t).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("source_table"), "row_count",
                     F.lit(len(store.read(t).columns)).cast("int").alias("column_count"))
             for t in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_all_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the event log with each event id once and return the stored rows."""
    store = TableStore(spark, run_dir(spark, "dedupe_all_events"))
    store.write("all_events_distinct", dedupe_by_key(open_sources(spark, source_dir).raw("all_events"), "event_id"),
                spread_by=["event_id"], sort_by=["time"])
    return store.read("all_events_distinct")


def identified_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return identified_users(open_sources(spark, source_dir).raw("users"), identity_col="identity")


# ---- sessions and events ---------------------------------------------------------------

def sessionized_pageviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessionized_of(open_sources(spark, source_dir)).select(*SESSIONIZED_PAGEVIEW_COLUMNS)


def derived_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions_of(open_sources(spark, source_dir))


def sessionized_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return attributed_of(open_sources(spark, source_dir), "end")


def sessionized_events_look_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    return attributed_of(open_sources(spark, source_dir), "look_forward")


def ordered_pageviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return in_visit_order(sessionized_of(open_sources(spark, source_dir))).select(
        "pageview_id", "user_id", "pageview_source", "pageview_time", "session_id")


def ordered_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return in_session_order(sessions_of(open_sources(spark, source_dir))).select(
        "session_id", "user_id", "session_index", "session_source", "session_start_time")


def native_pageviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return native_pageviews(open_sources(spark, source_dir).pageviews)


def native_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return native_events(open_sources(spark, source_dir).all_events)


def native_session_ends_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return native_session_ends(open_sources(spark, source_dir).pageviews)


def native_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    return native_sessions(src.sessions, src.pageviews, CFG.gaps)


def sessions_without_pageviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    return sessions_without_pageviews(src.raw("sessions"), src.raw("pageviews"))


# ---- the three tables --------------------------------------------------------------------

def _check_keys(df: DataFrame, table: str, column: str) -> None:
    bad = quality.key_tests(df, table, column).where(F.col("status") != "pass").collect()
    if bad:
        raise AssertionError(f"{table}.{column} failed key tests: {bad}")


def _build_one(spark: SparkSession, source_dir: str, table: str, key: str, cfg: JobConfig = CFG) -> DataFrame:
    cfg.funnel.validate()
    src = open_sources(spark, source_dir)
    sessions = None if table == "events_fct" else sessions_for(src, cfg).checkpoint()
    tables = build_tables(src, cfg, sessions)
    rows = {"events_fct": src.all_events, "sessions_fct": sessions, "users_dim": src.users}[table].count()
    store = TableStore(spark, run_dir(spark, f"build_{cfg.mode}_{table}"))
    write_layout(store, table, getattr(tables, table), rows)
    stored = store.read(table)
    _check_keys(stored, table, key)
    return stored


def build_events_fct(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_one(spark, source_dir, "events_fct", "event_id")


def build_sessions_fct(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_one(spark, source_dir, "sessions_fct", "session_id")


def build_users_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_one(spark, source_dir, "users_dim", "user_id")


def build_native_events_fct(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_one(spark, source_dir, "events_fct", "event_id", NATIVE_CFG)


def build_native_sessions_fct(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_one(spark, source_dir, "sessions_fct", "session_id", NATIVE_CFG)


def build_native_users_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_one(spark, source_dir, "users_dim", "user_id", NATIVE_CFG)


def build_sessions_fct_look_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    """The session table when events shortly after a session's last pageview belong to it too."""
    return _build_one(spark, source_dir, "sessions_fct", "session_id", replace(CFG, until="look_forward"))


def build_from_config(spark: SparkSession, source_dir: str, config_path: str) -> DataFrame:
    """Build the three tables as a configuration file says and return the session table.  An invalid
    file is refused before any data is read."""
    cfg = load_config(config_path)
    store = TableStore(spark, run_dir(spark, "build_from_config"))
    build_all(open_sources(spark, source_dir), store, cfg)
    return store.read("sessions_fct")


def build_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, run_dir(spark, "build_all_tables"))
    return build_all(open_sources(spark, source_dir), store, CFG)


def build_all_tables_native(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, run_dir(spark, "build_all_tables_native"))
    return build_all(open_sources(spark, source_dir), store, NATIVE_CFG)


def write_clustered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store events_fct spread by event_id and sorted by event_time in each file; read back."""
    store = TableStore(spark, run_dir(spark, "write_clustered"))
    tables = build_tables(open_sources(spark, source_dir), CFG)
    store.write("events_fct", tables.events_fct, spread_by=["event_id"], sort_by=["event_time"])
    return store.read("events_fct")


def funnel_event_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel_event_sources(open_sources(spark, source_dir).event_tables(CFG.funnel))


def session_funnel_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_funnel(build_tables(open_sources(spark, source_dir), CFG).events_fct, CFG.funnel)


def user_funnel_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_funnel(build_tables(open_sources(spark, source_dir), CFG, materialize_sessions=True).sessions_fct, CFG.funnel)


def funnel_positions_present_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel_positions_present(build_tables(open_sources(spark, source_dir), CFG).events_fct)


# ---- checks ------------------------------------------------------------------------------

def null_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_rows(open_sources(spark, source_dir).raw("all_events"), "user_id")


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicates(open_sources(spark, source_dir).raw("all_events"), "event_id")


# The declared tests on the raw sources: (table, column, tests).
DECLARED_TESTS = [
    ("user_migrations", "from_user_id", ("not_null",)),
    ("user_migrations", "to_user_id", ("not_null", "unique")),
    ("users", "user_id", ("not_null", "unique")),
    ("sessions", "session_id", ("not_null", "unique")),
    ("pageviews", "event_id", ("not_null", "unique")),
]

OUTPUT_KEYS = [("events_fct", "event_id"), ("sessions_fct", "session_id"), ("users_dim", "user_id")]

# Time column whose newest value dates each source.
FRESHNESS_COLUMNS = {"user_migrations": "time", "users": "last_modified", "sessions": "time",
                     "pageviews": "time", "all_events": "time"}


def check_declared_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    return quality.run_tests([(src.raw(t), t, c, tests) for t, c, tests in DECLARED_TESTS])


def check_output_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, run_dir(spark, "check_output_keys"))
    build_all(open_sources(spark, source_dir), store, CFG)
    return quality.run_tests([
        (store.read("events_fct"), "events_fct", "event_id", ("not_null", "unique")),
        (store.read("sessions_fct"), "sessions_fct", "session_id", ("not_null", "unique")),
        (store.read("users_dim"), "users_dim", "user_id", ("not_null", "unique")),
    ])


def all_checks(src: Sources, store: TableStore, as_of: datetime) -> DataFrame:
    """Key tests of the sources and of the tables stored so far, and freshness, one row for each check."""
    specs = [(src.raw(t), t, c, tests) for t, c, tests in DECLARED_TESTS]
    specs += [(store.read(t), t, c, ("not_null", "unique")) for t, c in OUTPUT_KEYS if store.exists(t)]
    tests = quality.run_tests(specs).select(F.col("test").alias("check_type"), "table_name", "column_name", "failures", "status")
    columns = F.create_map(*[F.lit(x) for pair in FRESHNESS_COLUMNS.items() for x in pair])
    fresh = source_freshness(src, as_of).select(
        F.lit("freshness").alias("check_type"), F.col("source_table").alias("table_name"),
        columns[F.col("source_table")].alias("column_name"), F.lit(None).cast("long").alias("failures"),
        F.coalesce("status", F.lit("warn")).alias("status"))
    return tests.unionByName(fresh)


def run_all_checks(spark: SparkSession, source_dir: str, as_of: datetime = datetime(2026, 3, 30, 12, 0, 0)) -> DataFrame:
    """Build the tables and report every check on them and on their sources."""
    src, store = open_sources(spark, source_dir), TableStore(spark, run_dir(spark, "run_all_checks"))
    build_all(src, store, CFG)
    return all_checks(src, store, as_of)


def check_source_freshness(spark: SparkSession, source_dir: str,
                           as_of: datetime = datetime(2026, 3, 30, 12, 0, 0)) -> DataFrame:
    return source_freshness(open_sources(spark, source_dir), as_of)


def source_freshness(src: Sources, as_of: datetime) -> DataFrame:
    """Newest time and age of every raw source."""
    parts = [quality.freshness(src.raw(t), t, c, as_of) for t, c in FRESHNESS_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
