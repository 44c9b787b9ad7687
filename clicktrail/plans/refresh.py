"""Incremental refresh: recompute only users with new activity and merge them in.

One run takes the high-water mark (the latest event time in the stored events_fct) before
writing anything.  Users with an event after ``mark - lookback`` are active; their whole
history is recomputed and replaces all of their stored rows in the three tables, so session
ids made stale by a late pageview disappear.  users_dim also refreshes users whose profile
changed after its latest stored change.

Only the rows of these users are written, as changes that count from their commit on.  After
``COMPACT_AFTER`` runs the changes are folded into the tables.  events_fct, which holds the mark,
is changed last: a run that stops part way leaves the old mark in place and is simply run again,
giving the same tables.  Assumes append-only sources; deleted rows or ids moved between users
need a full build.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import JobConfig
from clicktrail.operators.common import for_users
from clicktrail.operators.funnel import sessions_fct, users_dim
from clicktrail.functions.time import ntz
from clicktrail.plans.build import (
    build_events,
    compact_tables,
    sessions_for,
    table_counts,
    write_layout,
    write_layout_changes,
)
from clicktrail.sources.conform import Sources
from clicktrail.sources.store import TableStore

# Reading resolves all changes since the last version, so their number is kept small.
COMPACT_AFTER = 16


def high_water_mark(events_fct: DataFrame) -> DataFrame:
    """One row, ``mark``: the latest non-NULL event time stored (NULL when there is none)."""
    return events_fct.agg(F.max("event_time").alias("mark"))


def mark_value(events_fct: DataFrame) -> datetime | None:
    return high_water_mark(events_fct).first()["mark"]


def active_users(events: DataFrame, mark: datetime | None, lookback: timedelta = timedelta(0),
                 time_col: str = "event_time") -> DataFrame:
    """Distinct users (NULL as one value) with an event strictly after ``mark - lookback``;
    every user when there is no mark."""
    if mark is None:
        recent = events
    else:
        since = ntz(mark - lookback)
        recent = events.where(F.col(time_col) > since)
    return recent.select("user_id").distinct()


def active_user_history(events: DataFrame, active: DataFrame) -> DataFrame:
    """Every event row of the active users, before the mark too, repeats included."""
    return for_users(events, active)


def restrict_to_users(sources: Sources, users: DataFrame, cfg: JobConfig) -> Sources:
    """The sources seen through a set of users: their events, pageviews (and tracker sessions).

    The filter is applied to the raw inputs so that it sits below the windows and joins.
    """
    tables = {"all_events": for_users(sources.raw("all_events"), users),
              "pageviews": for_users(sources.raw("pageviews"), users)}
    if cfg.mode == "native":
        tables["sessions"] = for_users(sources.raw("sessions"), users)
    return sources.with_tables(**tables)


def replace_users(sources: Sources, store: TableStore, active: DataFrame, refreshed: DataFrame,
                  cfg: JobConfig) -> None:
    """Recompute the rows of ``active`` users from their whole history and replace them.

    ``refreshed`` (a superset of ``active``) are the users whose users_dim rows are rebuilt.
    Both are one-column frames of user ids, ideally already stored.  sessions_fct and
    users_dim are changed first and events_fct last.
    """
    scoped = restrict_to_users(sources, active, cfg)
    store.write("sessions_stage", sessions_for(scoped, cfg))
    sessions = store.read("sessions_stage")
    store.write("events_stage", build_events(scoped, sessions, cfg))
    new_events = store.read("events_stage")
    write_layout_changes(store, "sessions_fct", sessions_fct(sessions, new_events, cfg.funnel), active, sessions.count())
    all_sessions = store.read("sessions_fct")
    new_users = users_dim(for_users(sources.users, refreshed), for_users(all_sessions, refreshed), cfg.funnel)
    write_layout_changes(store, "users_dim", new_users, refreshed, refreshed.count())
    write_layout_changes(store, "events_fct", new_events, active, new_events.count())
    compact_tables(store, COMPACT_AFTER)


def initialize_tables(sources: Sources, store: TableStore, cfg: JobConfig) -> None:
    """Create empty events_fct and sessions_fct, and users_dim without totals, if absent."""
    if store.exists("events_fct"):
        return
    none = sources.all_events.limit(0).select("user_id")
    empty = restrict_to_users(sources, none, cfg)
    sessions = sessions_for(empty, cfg)
    events = build_events(empty, sessions, cfg)
    sf = sessions_fct(sessions, events, cfg.funnel)
    write_layout(store, "sessions_fct", sf)
    write_layout(store, "users_dim", users_dim(sources.users, store.read("sessions_fct"), cfg.funnel))
    write_layout(store, "events_fct", events)


def refresh_tables(sources: Sources, store: TableStore, cfg: JobConfig,
                   lookback: timedelta = timedelta(0)) -> DataFrame:
    """Refresh events_fct, sessions_fct and users_dim in ``store`` from one mark.

    Returns ``table_name, row_count`` after the run.
    """
    cfg.funnel.validate()
    # sources are append-only, so the newest event is never among replaced rows alone
    mark = mark_value(store.read_all("events_fct"))
    profile_mark = store.read("users_dim").agg(F.max("user_last_updated")).first()[0]

    recent = active_users(sources.all_events, mark, lookback)
    if cfg.mode == "native":
        # a new tracker session may lie on pageviews that were there before
        recent = recent.unionByName(active_users(sources.sessions, mark, lookback, "session_start_time")).distinct()
    store.write("active_users_stage", recent)
    active = store.read("active_users_stage")
    changed = sources.users.select("user_id")
    if profile_mark is not None:
        changed = sources.users.where(F.col("user_last_updated") > ntz(profile_mark)).select("user_id")
    store.write("refreshed_users_stage", active.unionByName(changed).distinct())
    replace_users(sources, store, active, store.read("refreshed_users_stage"), cfg)
    return table_counts(store)
