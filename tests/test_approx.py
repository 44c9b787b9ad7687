import os

from pyspark.sql import functions as F

from clicktrail.functions.time import seconds_between
from clicktrail.plans import jobs, report_jobs


def test_approx_distinct_users_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    ev = spark.read.parquet(f"{folder}/all_events.parquet").where("time is not null")
    exact = {(r.d, r.library): r.n for r in ev.groupBy(F.to_date("time").alias("d"), "library")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {(r.event_date, r.library): r.approx_users for r in report_jobs.approx_daily_active_users(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert (got[k] == 0) if n == 0 else abs(got[k] - n) <= 0.05 * n
    all_ev = spark.read.parquet(f"{folder}/all_events.parquet")
    exact_names = {r.event_table_name: r.n for r in all_ev.groupBy("event_table_name")
                   .agg(F.countDistinct("user_id").alias("n")).collect()}
    for r in report_jobs.approx_event_users(spark, folder).collect():
        assert abs(r.approx_users - exact_names[r.event_name]) <= 0.05 * exact_names[r.event_name]


def test_duration_quantiles_have_bounded_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    sessions = jobs.derived_sessions_job(spark, folder)
    durations = {}
    for r in sessions.select("session_source", seconds_between("session_start_time", "session_end_time")
                             .alias("d")).collect():
        durations.setdefault(r.session_source, []).append(r.d)
    for r in report_jobs.approx_session_duration_quantiles(spark, folder).collect():
        values = sorted(durations[r.session_source])
        n = len(values)
        assert r.sessions == n
        for q, est in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_trailing_active_users_match_exact_windows(spark, data_dir):
    import datetime as dt

    folder = os.path.join(data_dir, "sf0.01")
    ev = spark.read.parquet(f"{folder}/all_events.parquet").where("time is not null and user_id is not null")
    per_day = {}
    for r in ev.select(F.to_date("time").alias("d"), "library", "user_id").distinct().collect():
        per_day.setdefault((r.d, r.library), set()).add(r.user_id)
    got = report_jobs.rolling_weekly_active_users(spark, folder).collect()
    assert got
    last = max(d for d, _ in per_day)
    for r in got:
        users = set()
        for i in range(7):
            users |= per_day.get((r.window_end - dt.timedelta(days=i), r.library), set())
        assert r.window_end <= last and r.window_days == 7
        assert abs(r.approx_users - len(users)) <= max(0.05 * len(users), 1)
