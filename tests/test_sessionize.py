import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktrail.config import Gaps
from clicktrail.functions.time import micros
from clicktrail.operators import sessionize as sessionize_module
from clicktrail.operators.sessionize import derived_sessions, sessionize
from clicktrail.sources.conform import conform
from tests import edge_fixture as E
from tests.helpers import at, raw_frame


def conformed_pageviews(spark, rows):
    return conform(raw_frame(spark, "pageviews", rows), "pageviews")


def window_sessionize(pv, gaps):
    """The plain formulation: one window per user and source."""
    src = F.coalesce("pageview_source", F.lit("unknown"))
    w = Window.partitionBy("user_id", src).orderBy("pageview_time", "pageview_id")
    base = pv.where("user_id is not null and pageview_time is not null").withColumn("_us", micros("pageview_time"))
    b = (base.withColumn("_prev", F.lag("_us").over(w))
         .withColumn("flag", F.when(F.col("_prev").isNull()
                                    | (F.col("_us") - F.col("_prev") > gaps.limit_micros(F.col("pageview_source"))), 1)
                     .otherwise(0))
         .withColumn("idx", F.sum("flag").over(w.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("delta", (F.col("_us") - F.col("_prev")) / 1e6))
    w2 = (Window.partitionBy("user_id", src, "idx").orderBy("pageview_time", "pageview_id")
          .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return b.select("pageview_id", "flag", "idx", "delta", F.last("pageview_time").over(w2).alias("end"),
                    F.last("pageview_id").over(w2).alias("last_id"))


def check_against_window(spark, rows, chunk_seconds, gaps=Gaps(), heavy_rows=0):
    """Compare with the plain window; ``heavy_rows=0`` sends every group down the chunked path."""
    pv = conformed_pageviews(spark, rows)
    got = {r.pageview_id: (r.session_start_flag, r.session_index, r.pageview_epoch_delta, r.session_end_time,
                           r.session_last_pageview_id)
           for r in sessionize(pv, gaps, chunk_seconds=chunk_seconds, heavy_rows=heavy_rows).collect()}
    exp = {r.pageview_id: (r.flag, r.idx, r.delta, r.end, r.last_id) for r in window_sessionize(pv, gaps).collect()}
    assert got == exp


def test_edge_sessions(spark):
    pv = conformed_pageviews(spark, E.PAGEVIEWS)
    rows = {r.pageview_id: r for r in sessionize(pv).collect()}
    assert {k: r.session_id for k, r in rows.items()} == E.PAGEVIEW_SESSION
    sessions = {r.session_id: r for r in derived_sessions(pv).collect()}
    assert set(sessions) == set(E.SESSIONS)
    for sid, (start, end, lf, last) in E.SESSIONS.items():
        s = sessions[sid]
        assert (s.session_start_time, s.session_end_time, s.session_look_forward) == (at(start), at(end), at(lf))
    assert rows[2].session_last_pageview_id == 2 and rows[1].session_last_pageview_id == 2
    assert rows[2].pageview_epoch_delta == 1800.0 and rows[2].session_start_flag == 0
    assert rows[3].session_start_flag == 1 and rows[1].pageview_epoch_delta is None
    assert sessions["3_unknown_1"].session_source is None
    assert sessions["1_web_1"].session_utm_source == "utm_1"


def test_chunk_boundaries_match_plain_window(spark):
    for chunk in (1, 7, 60, 600, 86_400):
        check_against_window(spark, E.PAGEVIEWS, chunk)


def test_whole_and_split_groups_match_plain_window(spark):
    rows = random_pageviews(17, 300)
    check_against_window(spark, rows, 60, heavy_rows=10**9)
    check_against_window(spark, rows, 60, heavy_rows=40)


def random_pageviews(seed, n, users=4):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        gap = rnd.choice([0, 1, 299, 300, 301, 1799, 1800, 1801, 5000, 40])
        t0 = t0 + dt.timedelta(seconds=gap, microseconds=rnd.choice([0, 0, 1, 999_999]))
        rows.append({"event_id": rnd.randrange(1, 10**12), "user_id": rnd.choice(list(range(users)) + [None]),
                     "session_id": 1, "time": rnd.choice([t0, t0, t0, None]),
                     "library": rnd.choice(["web", "ios", None, "android", "web"])})
    return rows


@settings(max_examples=12, deadline=None)
@given(seed=st.integers(0, 10**6), chunk=st.sampled_from([1, 30, 300, 600, 3600]))
def test_random_pageviews_match_plain_window(spark, seed, chunk):
    check_against_window(spark, random_pageviews(seed, 120), chunk)


def test_laws_on_random_rows(spark):
    pv = conformed_pageviews(spark, random_pageviews(7, 400))
    sessions = derived_sessions(pv, chunk_seconds=300).collect()
    by_group = {}
    for s in sessions:
        by_group.setdefault((s.user_id, s.session_source), []).append(s)
    for group in by_group.values():
        group.sort(key=lambda s: s.session_index)
        assert [s.session_index for s in group] == list(range(1, len(group) + 1))
        for a, b in zip(group, group[1:]):
            assert a.session_look_forward < b.session_start_time
    assert len({s.session_id for s in sessions}) == len(sessions)


def test_input_order_does_not_matter(spark):
    rows = random_pageviews(11, 200)
    a = sorted(map(tuple, derived_sessions(conformed_pageviews(spark, rows)).collect()), key=str)
    b = sorted(map(tuple, derived_sessions(conformed_pageviews(spark, list(reversed(rows)))).collect()), key=str)
    assert a == b


def test_previous_pageview_time(spark):
    pv = conformed_pageviews(spark, random_pageviews(21, 150))
    rows = sessionize(pv, chunk_seconds=60, heavy_rows=0).collect() + sessionize(pv).collect()
    for r in rows:
        if r.pageview_epoch_delta is None:
            assert r.previous_pageview_time is None
        else:
            gap = (r.pageview_time - r.previous_pageview_time).total_seconds()
            assert abs(gap - r.pageview_epoch_delta) < 1e-6


def test_large_inputs_are_dealt_out_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sessionize_module, "ROWS_PER_TASK", 10)
    rows = random_pageviews(23, 300)
    check_against_window(spark, rows, 60, heavy_rows=10**9)
    check_against_window(spark, rows, 60, heavy_rows=40)
    placed = sum(r["user_id"] is not None and r["time"] is not None for r in rows)
    assert sessionize(conformed_pageviews(spark, rows)).rdd.getNumPartitions() == -(-placed // 10)
