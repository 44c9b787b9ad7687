"""Native mode: keep the tracker's own sessions instead of deriving them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import Gaps
from clicktrail.functions.sessions import look_forward
from clicktrail.operators.common import dedupe_by_key, sequence_number
from clicktrail.sources.schemas import SESSION_ATTR_COLUMNS

NATIVE_SESSION_COLUMNS = [
    "session_id", "user_id", "session_index", "session_source", "session_start_time",
    "session_end_time", "session_look_forward", *SESSION_ATTR_COLUMNS,
]


def native_pageviews(pageviews: DataFrame) -> DataFrame:
    """Pageviews with the tracker's session id as text; no row is dropped."""
    return pageviews.select("pageview_id", "user_id", F.col("session_id").cast("string").alias("session_id"),
                            "pageview_time", "pageview_source")


def native_events(all_events: DataFrame) -> DataFrame:
    """One row per event id with the tracker's session id as text."""
    return (dedupe_by_key(all_events, "event_id")
            .select("event_id", "user_id", F.col("session_id").cast("string").alias("session_id"),
                    "event_name", "event_time", "event_source"))


def native_session_ends(pageviews: DataFrame) -> DataFrame:
    """Latest pageview time and pageview count per user and tracker session (NULLs group)."""
    return (pageviews.groupBy("user_id", "session_id")
            .agg(F.max("pageview_time").alias("session_end_time"),
                 F.count(F.lit(1)).alias("pageview_count")))


def native_sessions(sessions: DataFrame, pageviews: DataFrame, gaps: Gaps = Gaps()) -> DataFrame:
    """Tracker sessions that have pageviews, with end time, per-user number and look-forward.

    Sessions with no timed pageview of the same user and session are dropped (inner join);
    the index numbers a user's sessions by start time (NULL last), then session id.  The joined
    sessions are checkpointed, since numbering reads them twice; both sources are read once.
    """
    ends = native_session_ends(pageviews.where(F.col("pageview_time").isNotNull()
                                               & F.col("user_id").isNotNull()))
    s = sessions.join(ends.drop("pageview_count"), ["user_id", "session_id"], "inner")
    kept = [c for c in NATIVE_SESSION_COLUMNS if c in s.columns]
    s = sequence_number(s.select(*kept).checkpoint(), ["user_id"], "session_start_time", "session_id", out="session_index")
    return (s.withColumn("session_look_forward",
                         look_forward(F.col("session_end_time"), F.col("session_source"), gaps))
            .withColumn("session_id", F.col("session_id").cast("string"))
            .select(*NATIVE_SESSION_COLUMNS))


def sessions_without_pageviews(sessions_raw: DataFrame, pageviews_raw: DataFrame) -> DataFrame:
    """Raw tracker sessions that native mode drops because no timed pageview matches them."""
    pv = (pageviews_raw.where(F.col("time").isNotNull() & F.col("user_id").isNotNull())
          .select("user_id", "session_id"))
    return (sessions_raw.join(pv, ["user_id", "session_id"], "left_anti")
            .select("session_id", "user_id", "time", "library"))
