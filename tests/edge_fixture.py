"""A hand-made clickstream of three users covering the boundary cases of sessionizing,
attribution and the funnel; the expected rows were worked out by hand."""

from clicktrail.config import Funnel, JobConfig, Step
from tests.helpers import at

FUNNEL = Funnel(steps=(Step("view", 1), Step("cart", 2), Step("signup", 3, is_conversion=True)))
CONFIG = JobConfig(funnel=FUNNEL)


def pv(i, user, source, t, **attrs):
    return {"event_id": i, "user_id": user, "session_id": 900 + i, "time": at(t), "library": source,
            "utm_source": f"utm_{i}", **attrs}


PAGEVIEWS = [
    pv(1, 1, "web", "10:00:00"),   # first pageview starts a session
    pv(2, 1, "web", "10:30:00"),   # gap of exactly 1800 s stays in it
    pv(3, 1, "web", "11:00:01"),   # 1801 s starts a new one
    pv(4, 1, "ios", "10:10:00"),   # overlaps the web session on another source
    pv(5, 1, "ios", "10:15:00"),   # exactly 300 s
    pv(6, 1, "ios", "10:20:01"),   # 301 s
    pv(7, 2, "web", "09:00:00"),   # tie on time, broken by id
    pv(8, 2, "web", "09:00:00"),
    pv(9, 3, None, "12:00:00"),    # NULL source forms the 'unknown' group
    pv(10, 3, None, "12:06:00"),   # with the 5-minute limit
]


def ev(i, user, source, t, name):
    return {"event_id": i, "user_id": user, "session_id": None, "time": at(t), "event_table_name": name,
            "library": source}


EVENTS = [
    ev(101, 1, "web", "10:00:00", "view"),     # start is inclusive
    ev(102, 1, "web", "10:12:00", "cart"),
    ev(103, 1, "web", "10:30:00", "signup"),   # end is inclusive
    ev(104, 1, "web", "10:45:00", "signup"),   # only inside with look-forward
    ev(105, 1, "ios", "10:12:00", "cart"),     # one name on two sources
    ev(106, 1, "ios", "10:13:00", "error"),    # outside the funnel
    ev(107, 2, "web", "08:59:59", "view"),     # before any session
    ev(108, 3, None, "12:00:00", "view"),      # NULL source never matches
]

USERS = [
    {"user_id": 1, "identity": "a", "joindate": at("00:00:00"), "last_modified": at("00:00:00")},
    {"user_id": 2, "identity": "b", "joindate": at("00:00:00"), "last_modified": at("00:00:00")},
    {"user_id": 3, "identity": "null", "joindate": at("00:00:00"), "last_modified": at("00:00:00")},
    {"user_id": 4, "identity": None, "joindate": at("00:00:00"), "last_modified": at("00:00:00")},
    {"user_id": 5, "identity": "e", "joindate": at("00:00:00"), "last_modified": at("00:00:00")},
]

# session id -> (start, end, look-forward, last pageview id)
SESSIONS = {
    "1_web_1": ("10:00:00", "10:30:00", "11:00:00", 2),
    "1_web_2": ("11:00:01", "11:00:01", "11:30:01", 3),
    "1_ios_1": ("10:10:00", "10:15:00", "10:20:00", 5),
    "1_ios_2": ("10:20:01", "10:20:01", "10:25:01", 6),
    "2_web_1": ("09:00:00", "09:00:00", "09:30:00", 8),
    "3_unknown_1": ("12:00:00", "12:00:00", "12:05:00", 9),
    "3_unknown_2": ("12:06:00", "12:06:00", "12:11:00", 10),
}
PAGEVIEW_SESSION = {1: "1_web_1", 2: "1_web_1", 3: "1_web_2", 4: "1_ios_1", 5: "1_ios_1", 6: "1_ios_2",
                    7: "2_web_1", 8: "2_web_1", 9: "3_unknown_1", 10: "3_unknown_2"}
EVENT_SESSION = {101: "1_web_1", 102: "1_web_1", 103: "1_web_1", 104: None, 105: "1_ios_1", 106: "1_ios_1",
                 107: None, 108: None}
EVENT_SESSION_LOOK_FORWARD = {**EVENT_SESSION, 104: "1_web_1"}
# session id -> (step_0 .. step_3, conversions, converted)
SESSION_COUNTS = {
    "1_web_1": (0, 1, 1, 1, 1, 1),
    "1_web_2": (None, None, None, None, None, 0),
    "1_ios_1": (1, 0, 1, 0, 0, 0),
    "1_ios_2": (None, None, None, None, None, 0),
    "2_web_1": (None, None, None, None, None, 0),
    "3_unknown_1": (None, None, None, None, None, 0),
    "3_unknown_2": (None, None, None, None, None, 0),
}
# user id -> (user_step_1 .. user_step_3, user_registration_cnt)
USER_TOTALS = {1: (1, 2, 1, 1), 2: (None, None, None, 0), 5: (None, None, None, None)}
