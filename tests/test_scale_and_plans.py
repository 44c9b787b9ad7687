"""Heavy-user behaviour, a cross-check with Spark's session windows, and plan shape."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import attribution
from clicktrail.operators.attribution import attribute_events
from clicktrail.operators.sessionize import derived_sessions
from clicktrail.plans import jobs, report_jobs
from clicktrail.plans.build import distinct_events
from tests.helpers import sources_of
from tests.test_sessionize import check_against_window, conformed_pageviews, random_pageviews
from tests.test_tables import plain_range_join


def heavy_user_rows(n=3000):
    """One crawler-like user with bursts a second or two apart, spanning many chunks."""
    rnd = random.Random(1)
    t = dt.datetime(2026, 3, 3)
    rows = []
    for i in range(n):
        t += dt.timedelta(seconds=rnd.choice([1, 1, 2, 3, 1900 if i % 500 == 499 else 1]))
        rows.append({"event_id": 10_000 + i, "user_id": 42, "session_id": 1, "time": t, "library": "web"})
    return rows + random_pageviews(2, 200)


def test_heavy_user_sessions_match_plain_window(spark):
    check_against_window(spark, heavy_user_rows(), 60)
    check_against_window(spark, heavy_user_rows(), 60, heavy_rows=1000)


def test_heavy_user_attribution_matches_plain_join(spark):
    pv = heavy_user_rows()
    times = [r["time"] for r in pv if r["time"] is not None]
    rnd = random.Random(4)
    ev = [{"event_id": i, "user_id": 42, "time": rnd.choice(times) + dt.timedelta(seconds=rnd.choice([0, 5, 900])),
           "event_table_name": "x", "library": rnd.choice(["web", "ios"])} for i in range(2000)]
    src = sources_of(spark, pageviews=pv, all_events=ev)
    sessions = derived_sessions(src.pageviews, chunk_seconds=120)
    events = distinct_events(src).drop("session_id")
    for until in ("end", "look_forward"):
        got = {r.event_id: r.session_id for r in attribute_events(events, sessions, until=until).collect()}
        exp = {r.event_id: r.sid for r in plain_range_join(events, sessions, until).collect()}
        assert got == exp


def test_sessions_agree_with_spark_session_window(spark):
    pv = conformed_pageviews(spark, [r for r in random_pageviews(13, 500) if r["user_id"] is not None])
    ours = {(r.user_id, r.session_source, r.session_start_time, r.session_look_forward)
            for r in derived_sessions(pv).collect()}
    gap = F.when(F.col("pageview_source") == "web", F.lit("1800 seconds")).otherwise(F.lit("300 seconds"))
    timed = (pv.where(F.col("pageview_time").isNotNull())
             .withColumn("_ts", F.col("pageview_time").cast("timestamp")))
    windows = (timed.groupBy("user_id", "pageview_source", F.session_window("_ts", gap).alias("w")).count()
               .select("user_id", "pageview_source", F.col("w.start").cast("timestamp_ntz").alias("s"),
                       F.col("w.end").cast("timestamp_ntz").alias("e")))
    theirs = {(r.user_id, r.pageview_source, r.s, r.e) for r in windows.collect()}
    assert ours == theirs


JOBS = [jobs.sessionized_pageviews, jobs.sessionized_events, jobs.native_sessions_job,
        report_jobs.conversion_by_campaign, report_jobs.user_funnel_totals, report_jobs.migrated_events,
        report_jobs.timeout_sensitivity, jobs.session_funnel_pivot]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plans_stay_in_the_jvm_without_pair_joins(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_heavy_groups_are_split_by_time_chunk(spark, data_dir):
    from clicktrail.operators.sessionize import sessionize
    from clicktrail.sources.conform import load_sources

    pv = load_sources(spark, os.path.join(data_dir, "sf0.01")).pageviews
    plan = sessionize(pv, heavy_rows=500)._jdf.queryExecution().executedPlan().toString()
    lag_windows = [line for line in plan.splitlines() if "Window [lag(_us" in line]
    chunked = ["_chunk" in line.split("], [")[-2] for line in lag_windows]
    assert any(chunked) and not all(chunked)


def test_attribution_joins_on_time_bucket(spark, data_dir):
    plan = jobs.sessionized_events(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert "_bucket" in plan and "_ebucket" in plan


def test_many_events_are_dealt_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(attribution, "EVENTS_PER_TASK", 50)
    ev = [{"event_id": i, "user_id": i % 90, "time": dt.datetime(2026, 3, 3, 1 + i % 9), "event_table_name": "x", "library": "web"}
          for i in range(1000)]
    src = sources_of(spark, pageviews=random_pageviews(3, 300), all_events=ev + ev[:200])
    sessions = derived_sessions(src.pageviews).checkpoint()
    events = src.all_events.drop("session_id")
    found = attribute_events(events, sessions, repeats_among=1200)
    assert sorted(map(str, found.select("event_id", "session_id").collect())) == sorted(
        map(str, attribute_events(events.distinct(), sessions).select("event_id", "session_id").collect()))
    found.write.format("noop").mode("overwrite").save()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1 and "_ebucket" in plan
    dealt = events.count() // 50
    assert f", {dealt}), REPARTITION_BY_NUM" in plan
