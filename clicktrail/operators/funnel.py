"""Funnel tables: events with their step, per-session step counts, per-user totals.

The funnel is a count per step: nothing requires step 2 to follow step 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import Funnel
from clicktrail.functions.sessions import converted
from clicktrail.operators.common import broadcast_if_bounded
from clicktrail.sources.schemas import SESSION_ATTR_COLUMNS

EVENTS_FCT_COLUMNS = [
    "event_id", "user_id", "session_id", "event_name", "event_time", "event_source",
    "event_funnel_position", "is_conversion_event",
]
SESSION_CORE_COLUMNS = [
    "session_id", "user_id", "session_index", "session_start_time", "session_end_time",
    "session_look_forward", "session_source",
]


def sessions_fct_columns(funnel: Funnel) -> list[str]:
    steps = [funnel.step_column(k) for k in range(funnel.n_steps + 1)]
    return [*SESSION_CORE_COLUMNS, *steps, "session_conversion_cnt", "session_conversion",
            *SESSION_ATTR_COLUMNS]


def users_dim_columns(funnel: Funnel) -> list[str]:
    return ["user_id", "user_first_session_time", "user_last_updated", "external_user_id",
            "user_email", "bets_id", "bets_approved", "signup_type",
            *[funnel.user_step_column(k) for k in range(1, funnel.n_steps + 1)],
            "user_registration_cnt"]


def event_sources(event_table: DataFrame) -> DataFrame:
    """Distinct (name, source) pairs of one per-event table."""
    return (event_table.select(F.col("event_name").alias("funnel_event_name"),
                               F.col("library").alias("event_source")).distinct())


def funnel_event_sources(event_tables: dict[str, DataFrame]) -> DataFrame:
    """Which sources emit each funnel event: distinct (name, source) pairs over all tables.

    The tables' two columns are unioned first, so one partially aggregated distinct (one
    shuffle of at most a few rows per task) covers every table.
    """
    parts = [t.select(F.col("event_name").alias("funnel_event_name"), F.col("library").alias("event_source"))
             for t in event_tables.values()]
    return reduce(DataFrame.unionByName, parts).distinct()


def with_event_source(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep an event's source only where its table records that exact source for its name.

    ``events`` carries the raw source as ``event_source``; non-funnel events, NULL sources and
    sources not seen in the event's table get NULL.  The lookup is broadcast after a size
    check; it has one row per funnel event and source.
    """
    lk = (lookup.where(F.col("event_source").isNotNull())
          .select(F.col("funnel_event_name").alias("_lname"), F.col("event_source").alias("_lsrc")))
    lk = broadcast_if_bounded(lk)
    cond = (events["event_name"] == lk["_lname"]) & (events["event_source"] == lk["_lsrc"])
    return (events.join(lk, cond, "left")
            .withColumn("event_source", F.col("_lsrc")).drop("_lname", "_lsrc"))


def events_fct(session_events: DataFrame, lookup: DataFrame, funnel: Funnel) -> DataFrame:
    """Event fact table from events that already carry their session id."""
    tagged = (with_event_source(session_events, lookup)
              .withColumn("event_funnel_position", funnel.position(F.col("event_name")))
              .withColumn("is_conversion_event", funnel.is_conversion(F.col("event_name"))))
    return tagged.select(*EVENTS_FCT_COLUMNS)


def funnel_positions_present(events: DataFrame) -> DataFrame:
    """Distinct step numbers among events, with how many events have each."""
    return events.groupBy("event_funnel_position").agg(F.count(F.lit(1)).alias("events"))


def session_funnel(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Events per step and conversion events for each user and session.

    Every step column from 0 to the last configured position exists, 0 when no event has it.
    Counting with conditional counts (rather than a pivot) needs one shuffle and gives 0, not
    NULL, for absent steps; the partial aggregate runs before the shuffle.
    """
    steps = [F.count_if(F.col("event_funnel_position") == F.lit(k)).alias(funnel.step_column(k))
             for k in range(funnel.n_steps + 1)]
    return (events.where(F.col("session_id").isNotNull())
            .groupBy("user_id", "session_id")
            .agg(*steps, F.count_if(F.col("is_conversion_event")).alias("session_conversion_cnt")))


def sessions_fct(sessions: DataFrame, events: DataFrame, funnel: Funnel) -> DataFrame:
    """Session fact table: sessions with their step counts, conversions and attributes.

    A session without events keeps NULL counts and has ``session_conversion`` 0.
    """
    counts = session_funnel(events, funnel)
    s = sessions.join(counts, ["user_id", "session_id"], "left")
    s = s.withColumn("session_conversion", converted(F.col("session_conversion_cnt")))
    return s.select(*sessions_fct_columns(funnel))


def user_funnel(sessions_fct_df: DataFrame, funnel: Funnel) -> DataFrame:
    """Per user: sums of steps 1..N over their sessions and the number of converting sessions."""
    sums = [F.sum(funnel.step_column(k)).cast("long").alias(funnel.user_step_column(k))
            for k in range(1, funnel.n_steps + 1)]
    return (sessions_fct_df.groupBy("user_id")
            .agg(*sums, F.sum("session_conversion").cast("long").alias("user_registration_cnt")))


def identified_users(users: DataFrame, identity_col: str = "external_user_id") -> DataFrame:
    """Users whose identity is neither NULL nor exactly the text 'null'."""
    return users.where(F.col(identity_col).isNotNull() & (F.col(identity_col) != F.lit("null")))


def users_dim(users: DataFrame, sessions_fct_df: DataFrame, funnel: Funnel) -> DataFrame:
    """User dimension: identified users with lifetime funnel totals (NULL without sessions)."""
    ident = identified_users(users)
    if "bets_approved" not in ident.columns:
        ident = ident.withColumn("bets_approved", F.lit(None).cast("boolean"))
    totals = user_funnel(sessions_fct_df, funnel)
    return ident.join(totals, "user_id", "left").select(*users_dim_columns(funnel))
