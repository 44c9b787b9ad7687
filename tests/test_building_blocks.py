"""Every building-block job over the hand-made clickstream, against rows worked out by hand."""

import datetime as dt
import tempfile

import pytest

from clicktrail.plans import operator_jobs as jobs
from clicktrail.sources.schemas import RAW_SCHEMAS
from tests import edge_fixture as E
from tests.helpers import at, raw_frame

NAMES = {"view": "view_signup_page", "cart": "start_signup", "signup": "complete_signup", "error": "error"}
EVENTS = [{**e, "event_table_name": NAMES[e["event_table_name"]]} for e in E.EVENTS]
NAME = {e["event_id"]: e["event_table_name"] for e in EVENTS}
SOURCE = {e["event_id"]: e["library"] for e in EVENTS}
TIME = {p["event_id"]: p["time"] for p in E.PAGEVIEWS}
TRACKER_SESSIONS = [{"session_id": i, "user_id": 1, "time": at(t), "library": "web"}
                    for i, t in ((902, "10:30:00"), (901, "10:00:00"), (950, "08:00:00"))]
MIGRATIONS = [{"from_user_id": 7, "to_user_id": 1}]

# pageview id -> (seconds since the previous pageview, session start flag, session number)
GAPS = {1: (None, 1, 1), 2: (1800.0, 0, 1), 3: (1801.0, 1, 2), 4: (None, 1, 1), 5: (300.0, 0, 1),
        6: (301.0, 1, 2), 7: (None, 1, 1), 8: (0.0, 0, 1), 9: (None, 1, 1), 10: (360.0, 1, 2)}
POSITION = {101: 1, 102: 2, 103: 3, 104: 3, 105: 2, 106: 0, 107: 1, 108: 1}
STARTS = {i for i, g in GAPS.items() if g[1]}


def of_session(i: int, field: int):
    return E.SESSIONS[E.PAGEVIEW_SESSION[i]][field]


CASES = [
    (jobs.session_start_flag, "pageview_id pageview_epoch_delta session_start_flag", {i: g[:2] for i, g in GAPS.items()}),
    (jobs.pageview_gap, "pageview_id pageview_epoch_delta", {i: g[:1] for i, g in GAPS.items()}),
    (jobs.session_index, "pageview_id session_start_flag session_index", {i: g[1:] for i, g in GAPS.items()}),
    (jobs.previous_pageview, "pageview_id previous_pageview_time",
     {i: (None if g[0] is None else TIME[i] - dt.timedelta(seconds=g[0]),) for i, g in GAPS.items()}),
    (jobs.derived_session_id, "pageview_id session_id", {i: (s,) for i, s in E.PAGEVIEW_SESSION.items()}),
    (jobs.session_end_time, "pageview_id session_end_time", {i: (at(of_session(i, 1)),) for i in GAPS}),
    (jobs.session_last_pageview, "pageview_id session_last_pageview_id", {i: (of_session(i, 3),) for i in GAPS}),
    (jobs.session_start_rows, "pageview_id session_id", {i: (E.PAGEVIEW_SESSION[i],) for i in STARTS}),
    (jobs.session_look_forward, "session_id session_end_time session_look_forward",
     {s: (at(v[1]), at(v[2])) for s, v in E.SESSIONS.items()}),
    (jobs.write_table, "session_id session_start_time", {s: (at(v[0]),) for s, v in E.SESSIONS.items()}),
    (jobs.pageview_epoch, "pageview_id pageview_epoch",
     {i: ((t - dt.datetime(1970, 1, 1)).total_seconds(),) for i, t in TIME.items()}),
    (jobs.funnel_position, "event_id event_funnel_position", {i: (p,) for i, p in POSITION.items()}),
    (jobs.conversion_event_flag, "event_id is_conversion_event", {i: (p == 3,) for i, p in POSITION.items()}),
    (jobs.session_conversion_flag, "session_id session_conversion_cnt session_conversion",
     {s: c[4:] for s, c in E.SESSION_COUNTS.items()}),
    (jobs.user_conversion_count, "user_id user_registration_cnt", {1: (1,), 2: (0,), 3: (0,)}),
    (jobs.events_fct, "event_id session_id event_funnel_position",
     {i: (s, POSITION[i]) for i, s in E.EVENT_SESSION.items()}),
    (jobs.sessions_fct, "session_id step_0 step_1 step_2 step_3 session_conversion_cnt session_conversion", E.SESSION_COUNTS),
    (jobs.users_dim, "user_id user_step_1 user_step_2 user_step_3 user_registration_cnt", E.USER_TOTALS),
    (jobs.scan_users, "user_id", {u["user_id"]: () for u in E.USERS}),
    (jobs.scan_sessions, "session_id session_start_time", {s["session_id"]: (s["time"],) for s in TRACKER_SESSIONS}),
    (jobs.scan_pageviews, "pageview_id pageview_time", {i: (t,) for i, t in TIME.items()}),
    (jobs.scan_all_events, "event_id event_name event_source", {i: (n, SOURCE[i]) for i, n in NAME.items()}),
    (jobs.scan_user_migrations, "legacy_cookie_id identity_user_id", {7: (1,)}),
    (jobs.scan_event_tables, "event_id event_name", {i: (n,) for i, n in NAME.items() if n != "error"}),
    (jobs.event_source_lookup, "event_id raw_source event_source",
     {i: (s, s if POSITION[i] else None) for i, s in SOURCE.items()}),
    (jobs.native_session_join, "session_id session_end_time", {901: (at("10:00:00"),), 902: (at("10:30:00"),)}),
    (jobs.native_session_index, "session_id session_index", {"901": (1,), "902": (2,)}),
]


@pytest.fixture(scope="module")
def export(spark):
    folder = tempfile.mkdtemp(prefix="clicktrail-blocks-")
    rows = {"pageviews": E.PAGEVIEWS, "all_events": EVENTS, "users": E.USERS, "sessions": TRACKER_SESSIONS,
            "user_migrations": MIGRATIONS}
    for t in RAW_SCHEMAS:
        raw_frame(spark, t, rows[t]).coalesce(1).write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("job,columns,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_rows_of_the_block(spark, export, job, columns, expected):
    got = [tuple(r) for r in job(spark, export).select(*columns.split()).collect()]
    assert len(got) == len(expected)
    assert {r[0]: r[1:] for r in got} == expected


def test_conversions_per_session(spark, export):
    rows = jobs.session_conversion_count(spark, export).where("session_id is not null").collect()
    assert {(r.user_id, r.session_id): r.session_conversion_cnt for r in rows} == {(1, "1_web_1"): 1, (1, "1_ios_1"): 0}


def test_sources_of_the_first_funnel_event(spark, export):
    rows = [tuple(r) for r in jobs.distinct_event_sources(spark, export).collect()]
    assert sorted(rows, key=str) == [("view_signup_page", "web"), ("view_signup_page", None)]
