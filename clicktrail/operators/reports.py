"""Analytics over the built tables: conversion, traffic, duration and volume reports.

Every report is a grouped aggregate; group values are compared exactly (case, spaces and
Unicode count) and NULL forms a group of its own.  Rates are ``converting / sessions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import Funnel
from clicktrail.functions.time import add_micros, floor_time, micros_between, seconds_between
from clicktrail.operators.attribution import attribute_events


def _conversion_aggs() -> list:
    sessions = F.count(F.lit(1))
    converting = F.count_if(F.col("session_conversion") == 1)
    return [sessions.alias("sessions"), converting.alias("converting_sessions"),
            (converting / sessions).cast("double").alias("conversion_rate")]


def conversion_by(sessions_fct: DataFrame, *group_cols: str, with_users: bool = False) -> DataFrame:
    """Sessions, converting sessions and conversion rate per group of session attributes."""
    aggs = _conversion_aggs()
    if with_users:
        aggs = [F.countDistinct("user_id").alias("users"), *aggs]
    return sessions_fct.groupBy(*group_cols).agg(*aggs)


def funnel_step_totals(sessions_fct: DataFrame, funnel: Funnel) -> DataFrame:
    """Per source and step: sessions reaching the step and the step's events (NULL as 0).

    Every source gets a row for every step, even with zero counts: the per-step columns
    are aggregated once per source and then unpivoted.
    """
    aggs = []
    for k in range(1, funnel.n_steps + 1):
        c = F.col(funnel.step_column(k))
        aggs += [F.count_if(c > 0).alias(f"_reach_{k}"), F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"_events_{k}")]
    per_source = sessions_fct.groupBy("session_source").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(k).alias("funnel_position"), F.col(f"_reach_{k}").alias("sessions_with_step"),
                 F.col(f"_events_{k}").alias("step_events"))
        for k in range(1, funnel.n_steps + 1)]))
    return per_source.select("session_source", rows.alias("_r")).select("session_source", "_r.*")


def daily_conversions(sessions_fct: DataFrame) -> DataFrame:
    return (sessions_fct.groupBy(F.to_date("session_start_time").alias("session_date"), "session_source")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("session_conversion") == 1).alias("converting_sessions"),
                 F.coalesce(F.sum("session_conversion_cnt"), F.lit(0)).cast("long").alias("conversion_events"))
            .withColumn("conversion_rate", (F.col("converting_sessions") / F.col("sessions")).cast("double")))


def session_totals(sessionized: DataFrame) -> DataFrame:
    """User, source (of the first pageview), start, end and pageviews of each derived session, in one
    partially aggregated pass over its pageviews."""
    return (sessionized.groupBy("session_id", "user_id", "session_end_time")
            .agg(F.max(F.when(F.col("session_start_flag") == 1, F.col("pageview_source"))).alias("session_source"),
                 F.min("pageview_time").alias("session_start_time"), F.count(F.lit(1)).alias("pageview_count")))


def daily_sessions_by_source(sessionized: DataFrame) -> DataFrame:
    """Sessions, users and pageviews per start date and source.

    Pageviews count toward their session's start date, even past midnight.
    """
    return (session_totals(sessionized).groupBy(F.to_date("session_start_time").alias("session_date"), "session_source")
            .agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_id").alias("users"),
                 F.sum("pageview_count").alias("pageviews")))


def session_duration_by_source(sessionized: DataFrame) -> DataFrame:
    us = micros_between("session_start_time", "session_end_time")
    return (session_totals(sessionized).groupBy("session_source")
            .agg(F.count(F.lit(1)).alias("sessions"), (F.sum(us) / F.count(us) / 1e6).alias("mean_seconds"),
                 (F.max(us) / 1e6).alias("max_seconds"),
                 F.count_if(F.col("pageview_count") == 1).alias("single_pageview_sessions")))


def pageviews_per_session_histogram(sessionized: DataFrame) -> DataFrame:
    return session_totals(sessionized).groupBy("session_source", "pageview_count").agg(F.count(F.lit(1)).alias("sessions"))


def user_sessions_summary(sessions: DataFrame) -> DataFrame:
    return (sessions.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.min("session_start_time").alias("first_session_start"),
                 F.max("session_start_time").alias("last_session_start"),
                 (F.sum(micros_between("session_start_time", "session_end_time")) / 1e6).alias("total_session_seconds")))


def cross_platform_users(sessions: DataFrame) -> DataFrame:
    """Users whose sessions carry two or more distinct non-NULL sources."""
    per = (sessions.groupBy("user_id")
           .agg(F.array_sort(F.collect_set("session_source")).alias("sources"),
                F.count(F.lit(1)).alias("sessions")))
    return (per.withColumn("source_count", F.size("sources").cast("int"))
            .where(F.col("source_count") >= 2)
            .select("user_id", "source_count", "sources", "sessions"))


def first_touch_sessions(users_dim: DataFrame, sessions_fct: DataFrame) -> DataFrame:
    """Each identified user's earliest session (ties: smaller session id as text)."""
    first = (sessions_fct.groupBy("user_id")
             .agg(F.min(F.struct("session_start_time", "session_id", "session_source", "session_referrer",
                                 "session_landing_page", "session_utm_source", "session_utm_campaign"))
                  .alias("_f")))
    ids = users_dim.select("user_id")
    return (first.join(ids, "user_id", "inner")
            .select("user_id", "_f.session_id", "_f.session_start_time", "_f.session_source",
                    "_f.session_referrer", "_f.session_landing_page", "_f.session_utm_source",
                    "_f.session_utm_campaign"))


def time_to_first_conversion(events_fct: DataFrame, pageviews: DataFrame) -> DataFrame:
    conv = (events_fct.where(F.col("is_conversion_event") & F.col("event_time").isNotNull()
                             & F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min("event_time").alias("first_conversion_time")))
    first_pv = (pageviews.where(F.col("pageview_time").isNotNull() & F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.min("pageview_time").alias("first_pageview_time")))
    return (conv.join(first_pv, "user_id", "left")
            .select("user_id", "first_pageview_time", "first_conversion_time",
                    seconds_between("first_pageview_time", "first_conversion_time").alias("seconds_to_convert")))


def unattributed_events(attributed: DataFrame) -> DataFrame:
    """Per event name and source: events, events with no session, and events only the
    look-forward bound attributes.

    ``attributed`` holds events attributed up to the look-forward bound, with their session's
    ``session_end_time``; sessions are disjoint, so an event past that end is in no other one.
    """
    inside = F.coalesce(F.col("event_time") <= F.col("session_end_time"), F.lit(False))
    return (attributed.groupBy("event_name", "event_source")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(~inside).alias("unattributed"),
                 F.count_if(~inside & F.col("session_id").isNotNull()).alias("attributed_by_look_forward")))


def sessions_by_limit(sessions: DataFrame, events: DataFrame, web_limits: tuple[int, ...],
                      app_limits: tuple[int, ...]) -> DataFrame:
    """Sessions and attributed events for every pair of web and app inactivity limits (seconds).

    ``sessions`` are derived with the smallest limits, and carry ``gap_micros``: the time since the
    session before, NULL for the first.  A longer limit joins a session to the one before when the
    gap is within it.  So each session counts under the limits below its gap, and an event under
    those from the gap that it falls into (0 inside a session).  One attribution finds that gap.
    """
    widest = F.when(F.col("session_source") == "web", max(web_limits) * 1_000_000).otherwise(max(app_limits) * 1_000_000)
    reached = sessions.select(
        "session_id", "user_id", "session_source", "session_end_time", "gap_micros",
        F.col("session_start_time").alias("first_time"),
        F.when(F.col("gap_micros") <= widest, add_micros("session_start_time", 1 - F.col("gap_micros")))
        .otherwise(F.col("session_start_time")).alias("session_start_time"))
    placed = attribute_events(events, reached, bucket_seconds=min(*web_limits, *app_limits),
                              carry=("gap_micros", "first_time")).where(F.col("session_id").isNotNull())
    needed = F.when(F.col("event_time") >= F.col("first_time"), F.lit(0)).otherwise(F.col("gap_micros"))
    rows = (sessions.select(F.lit(True).alias("is_session"), F.col("session_source").alias("source"), "gap_micros")
            .unionByName(placed.select(F.lit(False).alias("is_session"), F.col("event_source").alias("source"),
                                       needed.alias("gap_micros"))))
    web = F.coalesce(F.col("source") == "web", F.lit(False))
    aggs = []
    for name, kind, limits in (("web", web, web_limits), ("app", ~web, app_limits)):
        for limit in limits:
            within = F.coalesce(F.col("gap_micros") <= limit * 1_000_000, F.lit(False))
            aggs += [F.count_if(kind & F.col("is_session") & ~within).alias(f"{name}_sessions_{limit}"),
                     F.count_if(kind & ~F.col("is_session") & within).alias(f"{name}_events_{limit}")]
    pairs = [F.struct(F.lit(w).cast("int").alias("web_limit_seconds"), F.lit(a).cast("int").alias("app_limit_seconds"),
                      (F.col(f"web_sessions_{w}") + F.col(f"app_sessions_{a}")).alias("sessions"),
                      (F.col(f"web_events_{w}") + F.col(f"app_events_{a}")).alias("attributed_events"))
             for w in web_limits for a in app_limits]
    return rows.agg(*aggs).select(F.inline(F.array(*pairs)))


def derived_vs_native_sessions(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    timed = pageviews.where(F.col("user_id").isNotNull() & F.col("pageview_time").isNotNull())
    tracker = timed.groupBy("user_id").agg(F.countDistinct("session_id").alias("tracker_sessions"))
    derived = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("derived_sessions"))
    return (tracker.join(derived, "user_id", "left")
            .select("user_id", F.coalesce("derived_sessions", F.lit(0)).cast("long").alias("derived_sessions"),
                    "tracker_sessions",
                    (F.coalesce("derived_sessions", F.lit(0)) - F.col("tracker_sessions")).cast("long")
                    .alias("difference")))


def hourly_event_volume(distinct_raw_events: DataFrame) -> DataFrame:
    e = distinct_raw_events.where(F.col("time").isNotNull())
    return (e.groupBy(floor_time("time", 3600).alias("event_hour"), F.col("event_table_name").alias("event_name"))
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")))


def top_users_by_events(distinct_raw_events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most events and their share of all distinct events.

    Per-user counts come from a partially aggregated group-by; the top ``k`` is a bounded
    ``orderBy().limit()``, which Spark runs as a per-partition top-k merged at the end.
    """
    total = distinct_raw_events.agg(F.count(F.lit(1))).scalar()
    per = (distinct_raw_events.where(F.col("user_id").isNotNull())
           .groupBy("user_id").agg(F.count(F.lit(1)).alias("events")))
    top = per.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("events").desc(), F.col("user_id").asc())).cast("int"))
    return ranked.select("rank", "user_id", "events", (F.col("events") / total).cast("double").alias("share"))


def user_funnel_totals(users_dim: DataFrame, funnel: Funnel) -> DataFrame:
    aggs = [F.count_if(F.col(funnel.user_step_column(k)) > 0).alias(f"_r{k}") for k in range(1, funnel.n_steps + 1)]
    per = users_dim.agg(*aggs, F.count(F.lit(1)).alias("users_total"),
                        F.count_if(F.col("user_registration_cnt") > 0).alias("users_converted"))
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("funnel_position"), F.col(f"_r{k}").alias("users_reached"))
                               for k in range(1, funnel.n_steps + 1)]))
    return per.select(rows.alias("_r"), "users_total", "users_converted").select(
        "_r.funnel_position", "_r.users_reached", "users_total", "users_converted")


def daily_active_users_approx(raw_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct events and approximately distinct users per day and source (HyperLogLog++).

    Repeated rows of an event go first; an exact distinct count beside the sketch would build one
    sketch per event.
    """
    e = (raw_events.where(F.col("time").isNotNull())
         .select(F.to_date("time").alias("event_date"), "library", "event_id", "user_id").distinct())
    return (e.groupBy("event_date", "library")
            .agg(F.count("event_id").alias("events"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")))


def event_users_approx(raw_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (raw_events.groupBy(F.col("event_table_name").alias("event_name"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")))


def session_duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of session duration per source.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is partial-
    aggregated; its rank error is about ``n / accuracy``.
    """
    dur = seconds_between("session_start_time", "session_end_time")
    q = F.percentile_approx(dur, [0.5, 0.9, 0.99], accuracy)
    return (sessions.groupBy("session_source")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("session_source", "sessions", F.col("_q")[0].alias("p50_seconds"),
                    F.col("_q")[1].alias("p90_seconds"), F.col("_q")[2].alias("p99_seconds")))


def trailing_active_users(raw_events: DataFrame, days: int = 7, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per date and source over the trailing ``days`` days.

    One HyperLogLog sketch is built per date and source (a partially aggregated group-by);
    each sketch is then repeated for the ``days`` window-end dates it belongs to (a
    generator, not a join) and the sketches of each window are merged.  Nothing is re-read
    per window, and a window's cost does not depend on how many events a user has.
    """
    e = raw_events.where(F.col("time").isNotNull() & F.col("user_id").isNotNull())
    daily = (e.groupBy(F.to_date("time").alias("day"), "library")
             .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("_sketch")))
    fanned = daily.select("library", "_sketch",
                          F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("window_end"))
    merged = fanned.groupBy("window_end", "library").agg(F.hll_union_agg("_sketch").alias("_u"))
    last_day = daily.agg(F.max("day")).scalar()
    return (merged.where(F.col("window_end") <= last_day)
            .select("window_end", "library", F.lit(days).alias("window_days"),
                    F.hll_sketch_estimate("_u").cast("double").alias("approx_users")))
