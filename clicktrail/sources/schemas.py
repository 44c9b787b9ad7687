"""Declared schemas of the raw tracker tables and the renames that conform them.

Each raw table is read with an explicit schema (never inferred).  Conforming renames the
tracker's columns to the names used by the jobs; no row is dropped or changed.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
TS = T.TimestampNTZType()
B = T.BooleanType()

# Fourteen session attributes carried by sessions and pageviews, in table order.
SESSION_ATTRS = [
    "country", "region", "city", "ip", "referrer", "landing_page", "landing_page_query",
    "landing_page_hash", "browser", "utm_source", "utm_campaign", "utm_medium", "utm_term",
    "utm_content",
]
MOBILE_ATTRS = ["device", "carrier", "app_name", "app_version"]
PAGEVIEW_ONLY = ["view_controller", "screen_a11y_id", "screen_a11y_label"]


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


USERS = _struct([
    ("user_id", L), ("joindate", TS), ("last_modified", TS), ("identity", S), ("email", S),
    ("bets_id", S), ("signup_type", S), ("bets_approved", B),
])
USER_MIGRATIONS = _struct([("from_user_id", L), ("to_user_id", L), ("time", TS)])
SESSIONS = _struct(
    [("session_id", L), ("user_id", L), ("time", TS), ("library", S), ("platform", S), ("device_type", S)]
    + [(a, S) for a in SESSION_ATTRS] + [(a, S) for a in MOBILE_ATTRS]
)
PAGEVIEWS = _struct(
    [("event_id", L), ("user_id", L), ("session_id", L), ("time", TS), ("library", S),
     ("platform", S), ("device_type", S)]
    + [(a, S) for a in SESSION_ATTRS] + [(a, S) for a in MOBILE_ATTRS]
    + [(a, S) for a in PAGEVIEW_ONLY]
)
ALL_EVENTS = _struct([
    ("event_id", L), ("user_id", L), ("session_id", L), ("time", TS), ("event_table_name", S),
    ("library", S),
])
# A per-event table holds one funnel event's rows; only these columns are read from it.
EVENT_TABLE = _struct([("event_id", L), ("user_id", L), ("session_id", L), ("time", TS), ("library", S)])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "user_migrations": USER_MIGRATIONS,
    "sessions": SESSIONS,
    "pageviews": PAGEVIEWS,
    "all_events": ALL_EVENTS,
}

# Columns a source may lack; they are filled with NULL instead of failing the read.
OPTIONAL_COLUMNS: dict[str, set[str]] = {"users": {"bets_approved"}}


def _prefixed(cols: list[str], prefix: str) -> dict[str, str]:
    return {c: prefix + c for c in cols}


RENAMES: dict[str, dict[str, str]] = {
    "users": {
        "joindate": "user_first_session_time",
        "last_modified": "user_last_updated",
        "identity": "external_user_id",
        "email": "user_email",
    },
    "user_migrations": {
        "from_user_id": "legacy_cookie_id",
        "to_user_id": "identity_user_id",
        "time": "identified_at",
    },
    "sessions": {
        "time": "session_start_time",
        "library": "session_source",
        "platform": "user_platform",
        "device_type": "user_device_type",
        **_prefixed(SESSION_ATTRS + MOBILE_ATTRS, "session_"),
    },
    "pageviews": {
        "event_id": "pageview_id",
        "time": "pageview_time",
        "library": "pageview_source",
        **_prefixed(["platform", "device_type"] + SESSION_ATTRS + MOBILE_ATTRS, "session_"),
        **_prefixed(PAGEVIEW_ONLY, "pageview_"),
    },
    "all_events": {
        "time": "event_time",
        "event_table_name": "event_name",
        "library": "event_source",
    },
}

SESSION_ATTR_COLUMNS = [f"session_{a}" for a in SESSION_ATTRS]
