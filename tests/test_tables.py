import random

from pyspark.sql import functions as F

from clicktrail.config import JobConfig
from clicktrail.operators.attribution import attribute_events
from clicktrail.operators.sessionize import derived_sessions
from clicktrail.plans.build import build_all, build_tables, distinct_events
from clicktrail.sources.store import TableStore
from tests import edge_fixture as E
from tests.helpers import sources_of
from tests.test_sessionize import random_pageviews


def edge_sources(spark, pageviews=E.PAGEVIEWS):
    return sources_of(spark, pageviews=pageviews, all_events=E.EVENTS, users=E.USERS)


def test_attribution_edge_cases(spark):
    src = edge_sources(spark)
    sessions = derived_sessions(src.pageviews)
    ev = distinct_events(src).drop("session_id")
    for until, expected in (("end", E.EVENT_SESSION), ("look_forward", E.EVENT_SESSION_LOOK_FORWARD)):
        got = {r.event_id: r.session_id for r in attribute_events(ev, sessions, until=until).collect()}
        assert got == expected


def plain_range_join(events, sessions, until):
    bound = "session_end_time" if until == "end" else "session_look_forward"
    s = sessions.select(F.col("session_id").alias("sid"), F.col("user_id").alias("su"),
                        F.col("session_source").alias("ss"), "session_start_time", bound)
    cond = ((events.user_id == s.su) & (events.event_source == s.ss)
            & events.event_time.between(s.session_start_time, s[bound]))
    return events.join(s, cond, "left").select("event_id", "sid")


def test_bucketed_join_equals_plain_range_join(spark):
    rnd = random.Random(5)
    pv_rows = random_pageviews(3, 300)
    times = [r["time"] for r in pv_rows if r["time"]]
    ev_rows = [{"event_id": i, "user_id": rnd.choice([0, 1, 2, 3, None]),
                "time": rnd.choice(times + [None]) if i % 3 else rnd.choice(times),
                "event_table_name": "x", "library": rnd.choice(["web", "ios", None, "android"])}
               for i in range(400)]
    src = sources_of(spark, pageviews=pv_rows, all_events=ev_rows)
    sessions = derived_sessions(src.pageviews)
    ev = distinct_events(src).drop("session_id")
    for until in ("end", "look_forward"):
        for bucket in (1, 60, 300):
            got = {r.event_id: r.session_id
                   for r in attribute_events(ev, sessions, until=until, bucket_seconds=bucket).collect()}
            exp = {r.event_id: r.sid for r in plain_range_join(ev, sessions, until).collect()}
            assert got == exp and len(got) == 400


def test_three_tables_on_edge_fixture(spark):
    t = build_tables(edge_sources(spark), E.CONFIG)
    ev = {r.event_id: r for r in t.events_fct.collect()}
    assert {k: r.session_id for k, r in ev.items()} == E.EVENT_SESSION
    assert ev[105].event_source == "ios" and ev[102].event_source == "web"
    assert ev[106].event_source is None and ev[106].event_funnel_position == 0
    assert ev[103].is_conversion_event and not ev[101].is_conversion_event
    sessions = {r.session_id: r for r in t.sessions_fct.collect()}
    for sid, counts in E.SESSION_COUNTS.items():
        r = sessions[sid]
        assert (r.step_0, r.step_1, r.step_2, r.step_3, r.session_conversion_cnt, r.session_conversion) == counts
    users = {r.user_id: r for r in t.users_dim.collect()}
    assert set(users) == set(E.USER_TOTALS)
    for uid, totals in E.USER_TOTALS.items():
        r = users[uid]
        assert (r.user_step_1, r.user_step_2, r.user_step_3, r.user_registration_cnt) == totals


def test_native_mode_keeps_shared_schema(spark):
    src = edge_sources(spark)
    derived = build_tables(src, E.CONFIG)
    native = build_tables(src.with_tables(), JobConfig(funnel=E.FUNNEL, mode="native"))
    for a, b in ((derived.events_fct, native.events_fct), (derived.sessions_fct, native.sessions_fct),
                 (derived.users_dim, native.users_dim)):
        assert a.schema.simpleString() == b.schema.simpleString()


def test_build_all_writes_three_tables(spark, scratch):
    store = TableStore(spark, scratch)
    counts = {r.table_name: r.row_count for r in build_all(edge_sources(spark), store, E.CONFIG).collect()}
    assert counts == {"events_fct": 8, "sessions_fct": 7, "users_dim": 3}
    assert store.read("events_fct").count() == 8
