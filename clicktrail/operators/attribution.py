"""Attribute events to the derived session that contains them (a left interval join).

An event takes the session with the same user and the same source, both non-NULL, whose
``[start, bound]`` holds its time, both ends included; ``bound`` is the session end, or its
look-forward time.  Sessions of one user and source are disjoint under either bound, so at
most one session matches and the event count is preserved.

Scale.  Joining on ``(user, source)`` and filtering on time would compare every event of a
user with every session of that user, which for a crawler is quadratic.  Instead each
session is listed under every time bucket it overlaps, and events join on
``(user, source, bucket)`` with the time range as a residual condition.  With a bucket no
wider than the smallest inactivity limit, a bucket overlaps at most two sessions of a user
and source, so each event meets at most two candidates, and a heavy user's rows spread over
many buckets instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import Gaps
from clicktrail.functions.time import floor_div, micros
from clicktrail.operators.common import dealt

EVENTS_PER_TASK = 250_000


def session_bounds(sessions: DataFrame, until: str = "end", carry: tuple[str, ...] = ()) -> DataFrame:
    """The time interval of each session used for attribution."""
    if until not in ("end", "look_forward"):
        raise ValueError("until must be 'end' or 'look_forward'")
    bound = "session_end_time" if until == "end" else "session_look_forward"
    return sessions.select("session_id", "user_id", "session_source", *carry,
                           F.col("session_start_time").alias("_start"), F.col(bound).alias("_bound"))


def attribute_events(events: DataFrame, sessions: DataFrame, until: str = "end",
                     gaps: Gaps = Gaps(), bucket_seconds: int | None = None,
                     time_col: str = "event_time", source_col: str = "event_source",
                     out_col: str = "session_id", carry: tuple[str, ...] = (),
                     repeats_among: int | None = None) -> DataFrame:
    """Set ``out_col`` to the id of the session holding each event, or NULL.

    ``events`` needs ``user_id``, ``time_col`` and ``source_col``; ``sessions`` needs
    ``session_id, user_id, session_source, session_start_time`` and the bound column.
    ``carry`` names further session columns to add to the events (NULL without a session).
    With ``repeats_among``, the number of events, repeated rows are dropped first.  Copies have the
    same user, source and time, so in a large input one shuffle serves both this and the join.
    """
    bucket_us = (bucket_seconds * 1_000_000) if bucket_seconds else gaps.smallest_micros
    s = (session_bounds(sessions, until, carry)
         .where(F.col("user_id").isNotNull() & F.col("session_source").isNotNull()
                & F.col("_start").isNotNull() & F.col("_bound").isNotNull())
         .select(F.col("session_id").alias("_sid"), F.col("user_id").alias("_suser"),
                 F.col("session_source").alias("_ssrc"), *carry,
                 micros("_start").alias("_sus"), micros("_bound").alias("_bus"))
         .withColumn("_bucket", F.explode(F.sequence(floor_div(F.col("_sus"), bucket_us),
                                                     floor_div(F.col("_bus"), bucket_us)))))
    e = events.drop(out_col).withColumn("_ebucket", floor_div(micros(time_col), bucket_us))
    if repeats_among is not None:
        e = dealt(e, repeats_among, ["user_id", source_col, "_ebucket"], EVENTS_PER_TASK).distinct()
    e = e.withColumn("_eus", micros(time_col))
    cond = ((e["user_id"] == s["_suser"]) & (e[source_col] == s["_ssrc"])
            & (e["_ebucket"] == s["_bucket"])
            & (e["_eus"] >= s["_sus"]) & (e["_eus"] <= s["_bus"]))
    return (e.join(s, cond, "left").withColumnRenamed("_sid", out_col)
            .drop("_eus", "_ebucket", "_suser", "_ssrc", "_sus", "_bus", "_bucket"))
