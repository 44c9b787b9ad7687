"""Full builds of the three analytics tables: events_fct, sessions_fct and users_dim.

Dependencies::

    derived sessions <- pageviews            (native mode: tracker sessions + pageviews)
    events_fct       <- all_events, sessions, per-event tables
    sessions_fct     <- sessions, events_fct
    users_dim        <- users, sessions_fct

The lazy builders return DataFrames; ``build_all`` writes the tables, computing the sessions
once and feeding each table from the stored one before it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import JobConfig
from clicktrail.operators.attribution import attribute_events
from clicktrail.operators.common import dedupe_by_key
from clicktrail.operators.funnel import (
    events_fct,
    funnel_event_sources,
    sessions_fct,
    users_dim,
)
from clicktrail.operators.native import native_events, native_sessions
from clicktrail.operators.sessionize import derived_sessions
from clicktrail.plans.workspace import run_dir
from clicktrail.sources.conform import Sources, catalog_sources
from clicktrail.sources.store import TableStore

TABLE_NAMES = ("events_fct", "sessions_fct", "users_dim")

# How each stored table is laid out: spread by its key, sorted by time inside each file, and how many
# rows a file of a large table holds.  Rows of sessions are the widest.
LAYOUT = {
    "events_fct": (["event_id"], ["event_time"], 1_000_000),
    "sessions_fct": (["session_id"], ["session_start_time"], 200_000),
    "users_dim": (["user_id"], ["user_last_updated"], 1_000_000),
}


@dataclass
class Tables:
    events_fct: DataFrame
    sessions_fct: DataFrame
    users_dim: DataFrame


def sessions_for(sources: Sources, cfg: JobConfig) -> DataFrame:
    """Sessions of the configured mode, in the shared session schema."""
    if cfg.mode == "native":
        return native_sessions(sources.sessions, sources.pageviews, cfg.gaps)
    return derived_sessions(sources.pageviews, cfg.gaps)


def distinct_events(sources: Sources) -> DataFrame:
    """One row per event id of the event log."""
    return dedupe_by_key(sources.all_events, "event_id")


def session_events(sources: Sources, sessions: DataFrame, cfg: JobConfig) -> DataFrame:
    """Distinct events with the session id of the configured mode.

    ``event_source`` is still the raw tracker source here.
    """
    if cfg.mode == "native":
        return native_events(sources.all_events)
    return attribute_events(sources.all_events.drop("session_id"), sessions, until=cfg.until, gaps=cfg.gaps,
                            repeats_among=sources.all_events.count()).select(
        "event_id", "user_id", "session_id", "event_name", "event_time", "event_source")


def build_events(sources: Sources, sessions: DataFrame, cfg: JobConfig) -> DataFrame:
    lookup = funnel_event_sources(sources.event_tables(cfg.funnel))
    return events_fct(session_events(sources, sessions, cfg), lookup, cfg.funnel)


def build_tables(sources: Sources, cfg: JobConfig, sessions: DataFrame | None = None,
                 materialize_sessions: bool = False) -> Tables:
    """All three tables as lazy DataFrames.

    The sessions feed both the attribution of events and the session table; with
    ``materialize_sessions`` they are computed once and kept in a reliable checkpoint (in
    ``spark.checkpoint.dir``) instead of being sessionized twice by the plan.
    """
    s = sessions if sessions is not None else sessions_for(sources, cfg)
    if materialize_sessions and sessions is None:
        s = s.checkpoint()
    ef = build_events(sources, s, cfg)
    sf = sessions_fct(s, ef, cfg.funnel)
    ud = users_dim(sources.users, sf, cfg.funnel)
    return Tables(ef, sf, ud)


def write_layout(store: TableStore, name: str, df: DataFrame, rows: int = 0) -> str:
    """Store a table in its layout; ``rows``, at least their number, tells whether it is large."""
    spread, sort, per_file = LAYOUT[name]
    return store.write(name, df, spread_by=spread, sort_by=sort, files=-(-rows // per_file))


def write_layout_changes(store: TableStore, name: str, changed: DataFrame, replaced: DataFrame, rows: int = 0) -> str:
    spread, sort, per_file = LAYOUT[name]
    return store.write_changes(name, changed, replaced, spread, sort, -(-rows // per_file))


def compact_tables(store: TableStore, min_changes: int = 1) -> list[str]:
    """Rewrite the stored tables that have at least ``min_changes`` changes in fewer files.

    Rows stay the same; repeating it does nothing.  Returns the names of the rewritten tables.
    """
    due = [name for name in TABLE_NAMES if len(store.changes(name)) >= min_changes]
    return [name for name in due if store.compact(name, *LAYOUT[name])]


def build_all(sources: Sources, store: TableStore, cfg: JobConfig) -> DataFrame:
    """Write events_fct, sessions_fct and users_dim; return their stored row counts.

    The configuration is validated before any data is read.  Sessions are computed once and
    staged as a table; sessions_fct reads the stored events_fct and users_dim the stored
    sessions_fct, so no plan recomputes an earlier table.
    """
    cfg.funnel.validate()
    store.write("sessions_stage", sessions_for(sources, cfg))
    sessions = store.read("sessions_stage")
    write_layout(store, "events_fct", build_events(sources, sessions, cfg), sources.all_events.count())
    write_layout(store, "sessions_fct", sessions_fct(sessions, store.read("events_fct"), cfg.funnel), sessions.count())
    write_layout(store, "users_dim", users_dim(sources.users, store.read("sessions_fct"), cfg.funnel), sources.users.count())
    return table_counts(store)


def table_counts(store: TableStore, names=TABLE_NAMES) -> DataFrame:
    """``table_name, row_count`` of stored tables, counted on the executors."""
    parts = [store.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, parts)


def build_catalog_tables(spark: SparkSession, source_schema: str, target_schema: str, cfg: JobConfig) -> None:
    """Build the three tables from the tables of one catalog schema and store them in another.

    All sources and their columns are checked before anything is written, and the target's tables are
    replaced only once all three are complete.  ``target_schema`` must exist.
    """
    cfg.funnel.validate()
    sources = catalog_sources(spark, source_schema, cfg.funnel)
    store = TableStore(spark, run_dir(spark, "catalog-build"))
    build_all(sources, store, cfg)
    for name in TABLE_NAMES:
        store.read(name).write.mode("overwrite").format("parquet").saveAsTable(f"{target_schema}.{name}")
