"""Derived sessions: split each user's pageviews on each source by inactivity.

A pageview starts a session when it is the first of its user and source, or when more than
the source's inactivity limit has passed since the previous pageview (order: time, then
pageview id).  A gap exactly at the limit stays in the session.

Scale.  One window over ``(user, source)`` sorts all pageviews of a user in one task; that
is the cheapest plan for ordinary users, but a crawler holding a large share of the rows
would stall the job.  So groups are first counted (a map-side-combined aggregate): groups up
to a row threshold take the plain window, and heavy groups are split off.  For those the
time axis is cut into fixed chunks and every row-level window runs over
``(user, source, chunk)``.  A chunk summary (one row per user, source and chunk) is small; a
window over it carries the previous chunk's last pageview, the running session count and the
end of sessions that cross chunk boundaries.  Joining the summary back on
``(user, source, chunk)`` reuses the rows' partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import Gaps
from clicktrail.functions.sessions import derived_session_id, source_key
from clicktrail.functions.time import add_micros, floor_div, micros
from clicktrail.operators.common import dealt
from clicktrail.sources.schemas import SESSION_ATTR_COLUMNS

DEFAULT_CHUNK_SECONDS = 600
# A user and source with more pageviews than this is split into time chunks; smaller groups
# are sorted whole in one task, which is cheaper.
HEAVY_GROUP_ROWS = 200_000
# Sorted pageviews take about a kilobyte each, so larger inputs are dealt out to more tasks.
ROWS_PER_TASK = 100_000
# At most this many heavy groups are broadcast to split them off; there can be at most
# (rows / HEAVY_GROUP_ROWS) of them, so the bound holds until about 10^10 pageviews per run.
HEAVY_GROUP_LIMIT = 50_000


def _prepared(pageviews: DataFrame, limit: Column, chunk_us: int) -> DataFrame:
    return (pageviews
            .where(F.col("user_id").isNotNull() & F.col("pageview_time").isNotNull())
            .withColumnRenamed("session_id", "tracker_session_id")
            .withColumn("_src", source_key(F.col("pageview_source")))
            .withColumn("_us", micros("pageview_time"))
            .withColumn("_limit", limit.cast("long"))
            .withColumn("_chunk", floor_div(F.col("_us"), chunk_us)))


def _me() -> Column:
    return F.struct(F.col("_us").alias("us"), F.col("pageview_id").alias("id"),
                    F.col("pageview_time").alias("time"))


def _whole_groups(base: DataFrame) -> DataFrame:
    """Sessionize with one window per user and source (for groups of bounded size)."""
    w = Window.partitionBy("user_id", "_src").orderBy("_us", "pageview_id")
    flagged = (base.withColumn("_prev", F.lag("_us").over(w))
               .withColumn("session_start_flag",
                           F.when(F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") > F.col("_limit")), 1)
                           .otherwise(0).cast("int"))
               .withColumn("session_index",
                           F.sum("session_start_flag").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long")))
    ws = Window.partitionBy("user_id", "_src", "session_index")
    return flagged.withColumn("_end", F.max(_me()).over(ws))


def _chunked_groups(base: DataFrame) -> DataFrame:
    """Sessionize with windows over (user, source, chunk), stitched through a chunk summary."""
    group_keys = ["user_id", "_src", "_chunk"]
    w = Window.partitionBy(*group_keys).orderBy("_us", "pageview_id")
    to_here = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (base
            .withColumn("_lprev", F.lag("_us").over(w))
            # 1/0 for a gap inside the chunk; NULL for the chunk's first row (decided below)
            .withColumn("_lflag", (F.col("_us") - F.col("_lprev") > F.col("_limit")).cast("int"))
            .withColumn("_lcum", F.coalesce(F.sum("_lflag").over(to_here), F.lit(0)).cast("long"))
            .withColumn("_me", _me())
            # the last row between two gaps; behind the chunk's last gap, later chunks decide
            .withColumn("_seg_last", F.max("_me").over(Window.partitionBy(*group_keys, "_lcum"))))

    summary = (rows.groupBy(*group_keys).agg(
        F.min("_me").alias("_first"),
        F.max("_me").alias("_last"),
        F.sum(F.coalesce("_lflag", F.lit(0))).cast("long").alias("_nflags"),
        F.max(F.when(F.col("_lcum") == 0, F.col("_me"))).alias("_open_close"),
        F.max("_limit").alias("_glimit")))
    wc = Window.partitionBy("user_id", "_src").orderBy("_chunk")
    summary = (summary
               .withColumn("_prev_last", F.lag("_last").over(wc))
               .withColumn("_cflag", F.when(F.col("_prev_last").isNull(), 1)
                           .when(F.col("_first.us") - F.col("_prev_last.us") > F.col("_glimit"), 1)
                           .otherwise(0).cast("long"))
               .withColumn("_base", F.sum(F.col("_cflag") + F.col("_nflags"))
                           .over(wc.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                           - F.col("_nflags"))
               # where the session open at a chunk's start is closed, if it is closed here
               .withColumn("_stop", F.when(F.col("_cflag") == 1, F.col("_prev_last"))
                           .when(F.col("_nflags") > 0, F.col("_open_close")))
               .withColumn("_trail_end", F.coalesce(
                   F.first("_stop", ignorenulls=True).over(wc.rowsBetween(1, Window.unboundedFollowing)),
                   F.last("_last").over(wc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
               .select(*group_keys, "_prev_last", "_cflag", "_base", "_nflags", "_trail_end"))

    out = rows.join(summary, group_keys, "inner")
    return (out
            .withColumn("_prev", F.coalesce(F.col("_lprev"), F.col("_prev_last.us")))
            .withColumn("session_start_flag",
                        F.when(F.col("_lprev").isNull(), F.col("_cflag")).otherwise(F.col("_lflag")).cast("int"))
            .withColumn("session_index", (F.col("_base") + F.col("_lcum")).cast("long"))
            .withColumn("_end", F.when(F.col("_lcum") == F.col("_nflags"), F.col("_trail_end"))
                        .otherwise(F.col("_seg_last"))))


def _finish(df: DataFrame) -> DataFrame:
    out = (df
           .withColumn("pageview_epoch_delta", (F.col("_us") - F.col("_prev")).cast("double") / F.lit(1_000_000.0))
           .withColumn("previous_pageview_time", add_micros(F.col("pageview_time"), F.col("_prev") - F.col("_us")))
           .withColumn("session_id", derived_session_id(F.col("user_id"), F.col("pageview_source"),
                                                        F.col("session_index")))
           .withColumn("session_end_time", F.col("_end.time"))
           .withColumn("session_end_epoch", F.col("_end.us").cast("double") / F.lit(1_000_000.0))
           .withColumn("session_look_forward", add_micros(F.col("_end.time"), F.col("_limit")))
           .withColumn("session_last_pageview_id", F.col("_end.id")))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def sessionize(pageviews: DataFrame, gaps: Gaps = Gaps(),
               chunk_seconds: int = DEFAULT_CHUNK_SECONDS, heavy_rows: int = HEAVY_GROUP_ROWS) -> DataFrame:
    """Annotate conformed pageviews with their derived session.

    Pageviews without a user or a time are left out: they cannot be placed in a sequence.
    The tracker's own session id is kept as ``tracker_session_id``; all other input columns
    pass through.  Added columns: ``session_id, session_index, previous_pageview_time,
    pageview_epoch_delta, session_start_flag, session_end_time, session_end_epoch,
    session_look_forward, session_last_pageview_id``.

    A first, partially aggregated count finds user and source groups with more than
    ``heavy_rows`` pageviews; only those take the chunked path (``heavy_rows=0`` sends every
    group there).  The same count says how many tasks the windows need.
    """
    base = _prepared(pageviews, gaps.limit_micros(F.col("pageview_source")), chunk_seconds * 1_000_000)
    group = ["user_id", "_src"]
    if heavy_rows <= 0:
        return _finish(_chunked_groups(base))
    sizes = base.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    is_heavy = F.col("_n") > F.lit(heavy_rows)
    found = sizes.agg(F.sum("_n").alias("rows"), F.count_if(is_heavy).alias("heavy"),
                      F.sum(F.when(is_heavy, F.col("_n"))).alias("heavy_rows")).first()
    rows, in_heavy = found["rows"] or 0, found["heavy_rows"] or 0
    chunk = [*group, "_chunk"]
    if found["heavy"] == 0:
        return _finish(_whole_groups(dealt(base, rows, group, ROWS_PER_TASK)))
    if found["heavy"] > HEAVY_GROUP_LIMIT:
        return _finish(_chunked_groups(dealt(base, rows, chunk, ROWS_PER_TASK)))
    hot = F.broadcast(sizes.where(is_heavy).select(*group))
    light = dealt(base.join(hot, group, "left_anti"), rows - in_heavy, group, ROWS_PER_TASK)
    split = dealt(base.join(hot, group, "left_semi"), in_heavy, chunk, ROWS_PER_TASK)
    return _finish(_whole_groups(light)).unionByName(_finish(_chunked_groups(split)))


SESSIONIZED_PAGEVIEW_COLUMNS = [
    "pageview_id", "user_id", "tracker_session_id", "session_id", "session_index",
    "pageview_source", "pageview_time", "pageview_epoch_delta", "session_start_flag",
    "session_end_time", "session_end_epoch", "session_look_forward", "session_last_pageview_id",
]

DERIVED_SESSION_COLUMNS = [
    "session_id", "user_id", "session_index", "session_source", "session_start_time",
    "session_end_time", "session_look_forward", *SESSION_ATTR_COLUMNS,
]


def session_starts(sessionized: DataFrame) -> DataFrame:
    """The first pageview of each session."""
    return sessionized.where(F.col("session_start_flag") == 1)


def sessions_from_pageviews(sessionized: DataFrame) -> DataFrame:
    """One row per derived session, with the attributes of its first pageview."""
    return (session_starts(sessionized)
            .withColumn("session_source", F.col("pageview_source"))
            .withColumn("session_start_time", F.col("pageview_time"))
            .select(*DERIVED_SESSION_COLUMNS))


def derived_sessions(pageviews: DataFrame, gaps: Gaps = Gaps(),
                     chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Derived sessions straight from conformed pageviews."""
    return sessions_from_pageviews(sessionize(pageviews, gaps, chunk_seconds))


def in_visit_order(sessionized: DataFrame) -> DataFrame:
    """Present pageviews by user, source (NULL first), time and id."""
    return sessionized.orderBy(F.col("user_id").asc_nulls_first(), F.col("pageview_source").asc_nulls_first(),
                               F.col("pageview_time").asc_nulls_first(), F.col("pageview_id"))


def in_session_order(sessions: DataFrame) -> DataFrame:
    """Present sessions per user in sequence order."""
    return sessions.orderBy(F.col("user_id").asc_nulls_first(), F.col("session_index"), F.col("session_id"))
