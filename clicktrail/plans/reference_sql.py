"""Reference SQL (DuckDB dialect) stating the results of the jobs over the raw tables.

Each constant is a full statement over views named after the raw tables (``users``,
``pageviews``, ``all_events``, ``view_signup_page``, ...).  They are written the plain way —
one window per user and source, a range join on user and source — and serve as an
independent statement of what the distributed Spark plans must return.  The shared pieces
(sessionizing, attribution, the three tables) are common table expressions composed below.
"""

from __future__ import annotations

# Funnel of the jobs: event name, position, conversion flag.
_FUNNEL = [("view_signup_page", 1, False), ("start_signup", 2, False),
           ("complete_signup", 3, True), ("first_deposit", 4, True)]
_ATTRS = ["country", "region", "city", "ip", "referrer", "landing_page", "landing_page_query",
          "landing_page_hash", "browser", "utm_source", "utm_campaign", "utm_medium", "utm_term",
          "utm_content"]
_CUT = "TIMESTAMP '2026-03-23 00:00:00'"

_POSITION = "CASE " + " ".join(f"WHEN event_name = '{n}' THEN {p}" for n, p, _ in _FUNNEL) + " ELSE 0 END"
_CONVERSION = "event_name IN (" + ", ".join(f"'{n}'" for n, _, c in _FUNNEL if c) + ")"
_SESSION_ATTRS = ", ".join(f"session_{a}" for a in _ATTRS)
_PV_ATTRS = ", ".join(f"{a} AS session_{a}" for a in _ATTRS)


def tables_of(events: str = "all_events", pageviews: str = "pageviews", web: int = 1800, app: int = 300) -> str:
    """CTEs sp (sessionized pageviews), ds (derived sessions), att (attributed events, to the
    session end), att_lf (to look-forward), lookup, ef (events_fct), sf (sessions_fct) and
    ud (users_dim), over the given event and pageview relations."""
    lookup = " UNION ".join(f"SELECT DISTINCT '{n}' AS funnel_event_name, library AS event_source FROM {n}"
                            for n, _, _ in _FUNNEL)
    return f"""
pv0 AS (SELECT * FROM {pageviews} WHERE user_id IS NOT NULL AND time IS NOT NULL),
pv1 AS (SELECT *, coalesce(library, 'unknown') AS src,
               CAST(CASE WHEN library = 'web' THEN {web} ELSE {app} END AS BIGINT) * 1000000 AS lim,
               epoch_us(time) - lag(epoch_us(time)) OVER (PARTITION BY user_id, coalesce(library, 'unknown')
                                                          ORDER BY time, event_id) AS gap_us
        FROM pv0),
pv2 AS (SELECT *, CASE WHEN gap_us IS NULL OR gap_us > lim THEN 1 ELSE 0 END AS flag FROM pv1),
pv3 AS (SELECT *, sum(flag) OVER (PARTITION BY user_id, src ORDER BY time, event_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS idx FROM pv2),
pv4 AS (SELECT *, last_value(time) OVER w AS end_time, last_value(event_id) OVER w AS last_id
        FROM pv3 WINDOW w AS (PARTITION BY user_id, src, idx ORDER BY time, event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
sp AS (SELECT event_id AS pageview_id, user_id, session_id AS tracker_session_id,
              CAST(user_id AS VARCHAR) || '_' || src || '_' || CAST(idx AS VARCHAR) AS session_id,
              CAST(idx AS BIGINT) AS session_index, library AS pageview_source, time AS pageview_time,
              gap_us / 1e6 AS pageview_epoch_delta, CAST(flag AS INTEGER) AS session_start_flag,
              end_time AS session_end_time, epoch_us(end_time) / 1e6 AS session_end_epoch,
              end_time + to_microseconds(lim) AS session_look_forward, last_id AS session_last_pageview_id,
              {_PV_ATTRS}
       FROM pv4),
ds AS (SELECT session_id, user_id, session_index, pageview_source AS session_source,
              pageview_time AS session_start_time, session_end_time, session_look_forward, {_SESSION_ATTRS}
       FROM sp WHERE session_start_flag = 1),
ev AS (SELECT DISTINCT ON (event_id) * FROM {events}),
att AS (SELECT e.event_id, e.user_id, s.session_id, e.event_table_name AS event_name, e.time AS event_time,
               e.library AS event_source
        FROM ev e LEFT JOIN ds s ON e.user_id = s.user_id AND e.library = s.session_source
             AND e.time BETWEEN s.session_start_time AND s.session_end_time),
att_lf AS (SELECT e.event_id, e.user_id, s.session_id, e.event_table_name AS event_name, e.time AS event_time,
                  e.library AS event_source
           FROM ev e LEFT JOIN ds s ON e.user_id = s.user_id AND e.library = s.session_source
                AND e.time BETWEEN s.session_start_time AND s.session_look_forward),
lookup AS ({lookup}),
ef AS (SELECT a.event_id, a.user_id, a.session_id, a.event_name, a.event_time, l.event_source,
              CAST({_POSITION} AS INTEGER) AS event_funnel_position, {_CONVERSION} AS is_conversion_event
       FROM att a LEFT JOIN lookup l ON a.event_name = l.funnel_event_name AND a.event_source = l.event_source),
piv AS (SELECT user_id, session_id,
               {", ".join(f"CAST(count(*) FILTER (WHERE event_funnel_position = {k}) AS BIGINT) AS step_{k}"
                          for k in range(5))},
               CAST(count(*) FILTER (WHERE is_conversion_event) AS BIGINT) AS session_conversion_cnt
        FROM ef WHERE session_id IS NOT NULL GROUP BY user_id, session_id),
sf AS (SELECT s.session_id, s.user_id, s.session_index, s.session_start_time, s.session_end_time,
              s.session_look_forward, s.session_source, p.step_0, p.step_1, p.step_2, p.step_3, p.step_4,
              p.session_conversion_cnt,
              CAST(CASE WHEN p.session_conversion_cnt > 0 THEN 1 ELSE 0 END AS INTEGER) AS session_conversion,
              {", ".join(f"s.session_{a}" for a in _ATTRS)}
       FROM ds s LEFT JOIN piv p ON s.user_id = p.user_id AND s.session_id = p.session_id),
roll AS (SELECT user_id, {", ".join(f"CAST(sum(step_{k}) AS BIGINT) AS user_step_{k}" for k in range(1, 5))},
                CAST(sum(session_conversion) AS BIGINT) AS user_registration_cnt
         FROM sf GROUP BY user_id),
ud AS (SELECT u.user_id, u.joindate AS user_first_session_time, u.last_modified AS user_last_updated,
              u.identity AS external_user_id, u.email AS user_email, u.bets_id, u.bets_approved, u.signup_type,
              r.user_step_1, r.user_step_2, r.user_step_3, r.user_step_4, r.user_registration_cnt
       FROM users u LEFT JOIN roll r ON u.user_id = r.user_id
       WHERE u.identity IS NOT NULL AND u.identity <> 'null')"""


_FULL = tables_of()
_CUT_EVENTS = f"(SELECT * FROM all_events WHERE time IS NULL OR time < {_CUT})"
_CUT_PAGEVIEWS = f"(SELECT * FROM pageviews WHERE time IS NULL OR time < {_CUT})"
_MARK = f"(SELECT max(time) FROM all_events WHERE time < {_CUT})"


def _with(body: str, tables: str = _FULL) -> str:
    return f"WITH {tables}\n{body}"


SESSIONIZED_PAGEVIEWS_SQL = _with("""SELECT pageview_id, user_id, tracker_session_id, session_id, session_index,
  pageview_source, pageview_time, pageview_epoch_delta, session_start_flag, session_end_time, session_end_epoch,
  session_look_forward, session_last_pageview_id FROM sp""")
DERIVED_SESSIONS_SQL = _with("SELECT * FROM ds")
SESSIONIZED_EVENTS_SQL = _with("SELECT * FROM att")
SESSIONIZED_EVENTS_LOOK_FORWARD_SQL = _with("SELECT * FROM att_lf")
EVENTS_FCT_SQL = _with("SELECT * FROM ef")
SESSIONS_FCT_SQL = _with("SELECT * FROM sf")
SESSIONS_FCT_LOOK_FORWARD_SQL = SESSIONS_FCT_SQL.replace("FROM att a", "FROM att_lf a")
USERS_DIM_SQL = _with("SELECT * FROM ud")
TABLE_COUNTS_SQL = _with("""SELECT 'events_fct' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ef
UNION ALL SELECT 'sessions_fct', CAST(count(*) AS BIGINT) FROM sf
UNION ALL SELECT 'users_dim', CAST(count(*) AS BIGINT) FROM ud""")
OUTPUT_KEY_TESTS_SQL = _with("""SELECT table_name, column_name, test, CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'events_fct' AS table_name, 'event_id' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE event_id IS NULL) AS failures FROM ef
  UNION ALL SELECT 'events_fct', 'event_id', 'unique', (SELECT count(*) FROM (SELECT event_id FROM ef WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'sessions_fct', 'session_id', 'not_null', count(*) FILTER (WHERE session_id IS NULL) FROM sf
  UNION ALL SELECT 'sessions_fct', 'session_id', 'unique', (SELECT count(*) FROM (SELECT session_id FROM sf WHERE session_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'users_dim', 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM ud
  UNION ALL SELECT 'users_dim', 'user_id', 'unique', (SELECT count(*) FROM (SELECT user_id FROM ud WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)))""")
SESSION_FUNNEL_PIVOT_SQL = _with("SELECT * FROM piv")
SESSION_CONVERSION_COUNTS_SQL = _with("SELECT user_id, session_id, session_conversion_cnt FROM piv")
SESSION_CONVERSION_FLAGS_SQL = _with("SELECT session_id, session_conversion_cnt, session_conversion FROM sf")
USER_CONVERSION_COUNTS_SQL = _with("SELECT user_id, user_registration_cnt FROM roll")
USER_FUNNEL_ROLLUP_SQL = _with("SELECT * FROM roll")
FUNNEL_POSITIONS_PRESENT_SQL = _with(
    "SELECT event_funnel_position, CAST(count(*) AS BIGINT) AS events FROM ef GROUP BY 1")
FUNNEL_EVENT_SOURCES_SQL = _with("SELECT * FROM lookup")
ORDERED_PAGEVIEWS_SQL = _with("""SELECT pageview_id, user_id, pageview_source, pageview_time, session_id FROM sp
ORDER BY user_id, pageview_source NULLS FIRST, pageview_time, pageview_id""")
ORDERED_SESSIONS_SQL = _with("""SELECT session_id, user_id, session_index, session_source, session_start_time FROM ds
ORDER BY user_id, session_index, session_id""")

NATIVE_PAGEVIEWS_SQL = """SELECT event_id AS pageview_id, user_id, CAST(session_id AS VARCHAR) AS session_id,
  time AS pageview_time, library AS pageview_source FROM pageviews"""
NATIVE_EVENTS_SQL = """SELECT event_id, user_id, CAST(session_id AS VARCHAR) AS session_id,
  event_table_name AS event_name, time AS event_time, library AS event_source
FROM (SELECT DISTINCT ON (event_id) * FROM all_events)"""
NATIVE_SESSION_ENDS_SQL = """SELECT user_id, session_id, max(time) AS session_end_time,
  CAST(count(*) AS BIGINT) AS pageview_count FROM pageviews GROUP BY user_id, session_id"""
_NATIVE_ENDS = """ends AS (SELECT user_id, session_id, max(time) AS end_time FROM pageviews
  WHERE time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2)"""
_NATIVE_SESSIONS_SELECT = f"""SELECT CAST(s.session_id AS VARCHAR) AS session_id, s.user_id,
  CAST(row_number() OVER (PARTITION BY s.user_id ORDER BY s.time NULLS LAST, s.session_id) AS BIGINT) AS session_index,
  s.library AS session_source, s.time AS session_start_time, e.end_time AS session_end_time,
  e.end_time + to_microseconds(CASE WHEN s.library = 'web' THEN 1800 ELSE 300 END * 1000000) AS session_look_forward,
  {", ".join(f"s.{a} AS session_{a}" for a in _ATTRS)}
FROM sessions s JOIN ends e ON s.user_id = e.user_id AND s.session_id = e.session_id"""
NATIVE_SESSIONS_SQL = f"WITH {_NATIVE_ENDS}\n{_NATIVE_SESSIONS_SELECT}"
SESSIONS_WITHOUT_PAGEVIEWS_SQL = """SELECT s.session_id, s.user_id, s.time, s.library FROM sessions s
WHERE NOT EXISTS (SELECT 1 FROM pageviews p WHERE p.time IS NOT NULL AND p.user_id = s.user_id
                  AND p.session_id = s.session_id)"""

DISTINCT_EVENTS_SQL = "SELECT DISTINCT ON (event_id) * FROM all_events"
IDENTIFIED_USERS_SQL = "SELECT * FROM users WHERE identity IS NOT NULL AND identity <> 'null'"
NULL_USER_EVENTS_SQL = "SELECT * FROM all_events WHERE user_id IS NULL"
REPEATED_EVENT_IDS_SQL = """SELECT event_id, CAST(count(*) AS BIGINT) AS row_count FROM all_events
WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""
DECLARED_TESTS_SQL = """SELECT table_name, column_name, test, CAST(failures AS BIGINT) AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'user_migrations' AS table_name, 'from_user_id' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE from_user_id IS NULL) AS failures FROM user_migrations
  UNION ALL SELECT 'user_migrations', 'to_user_id', 'not_null', count(*) FILTER (WHERE to_user_id IS NULL) FROM user_migrations
  UNION ALL SELECT 'user_migrations', 'to_user_id', 'unique', (SELECT count(*) FROM (SELECT to_user_id FROM user_migrations WHERE to_user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'users', 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM users
  UNION ALL SELECT 'users', 'user_id', 'unique', (SELECT count(*) FROM (SELECT user_id FROM users WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'sessions', 'session_id', 'not_null', count(*) FILTER (WHERE session_id IS NULL) FROM sessions
  UNION ALL SELECT 'sessions', 'session_id', 'unique', (SELECT count(*) FROM (SELECT session_id FROM sessions WHERE session_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'pageviews', 'event_id', 'not_null', count(*) FILTER (WHERE event_id IS NULL) FROM pageviews
  UNION ALL SELECT 'pageviews', 'event_id', 'unique', (SELECT count(*) FROM (SELECT event_id FROM pageviews WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)))"""
SOURCE_FRESHNESS_SQL = """SELECT source_table, newest_time,
  (epoch_us(TIMESTAMP '2026-03-30 12:00:00') - epoch_us(newest_time)) / 1e6 AS age_seconds,
  CASE WHEN (epoch_us(TIMESTAMP '2026-03-30 12:00:00') - epoch_us(newest_time)) / 1e6 <= 86400 THEN 'pass' ELSE 'warn' END AS status
FROM (SELECT 'user_migrations' AS source_table, max(time) AS newest_time FROM user_migrations
      UNION ALL SELECT 'users', max(last_modified) FROM users
      UNION ALL SELECT 'sessions', max(time) FROM sessions
      UNION ALL SELECT 'pageviews', max(time) FROM pageviews
      UNION ALL SELECT 'all_events', max(time) FROM all_events)"""
CONFORMED_SOURCE_COUNTS_SQL = """SELECT 'users' AS source_table, CAST(count(*) AS BIGINT) AS row_count, 8 AS column_count FROM users
UNION ALL SELECT 'user_migrations', count(*), 3 FROM user_migrations
UNION ALL SELECT 'sessions', count(*), 24 FROM sessions
UNION ALL SELECT 'pageviews', count(*), 28 FROM pageviews
UNION ALL SELECT 'all_events', count(*), 6 FROM all_events"""

CONVERSION_BY_CAMPAIGN_SQL = _with("""SELECT session_utm_source, session_utm_medium, session_utm_campaign,
  CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE session_conversion = 1) AS BIGINT) AS converting_sessions,
  count(*) FILTER (WHERE session_conversion = 1) / count(*) AS conversion_rate FROM sf GROUP BY 1, 2, 3""")
CONVERSION_BY_LANDING_PAGE_SQL = _with("""SELECT session_landing_page, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
  CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE session_conversion = 1) AS BIGINT) AS converting_sessions,
  count(*) FILTER (WHERE session_conversion = 1) / count(*) AS conversion_rate FROM sf GROUP BY 1""")
CONVERSION_BY_GEO_SQL = _with("""SELECT session_country, session_region,
  CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE session_conversion = 1) AS BIGINT) AS converting_sessions,
  count(*) FILTER (WHERE session_conversion = 1) / count(*) AS conversion_rate FROM sf GROUP BY 1, 2""")
DAILY_CONVERSIONS_SQL = _with("""SELECT CAST(session_start_time AS DATE) AS session_date, session_source,
  CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE session_conversion = 1) AS BIGINT) AS converting_sessions,
  CAST(coalesce(sum(session_conversion_cnt), 0) AS BIGINT) AS conversion_events,
  count(*) FILTER (WHERE session_conversion = 1) / count(*) AS conversion_rate FROM sf GROUP BY 1, 2""")
FUNNEL_STEP_TOTALS_SQL = _with("""SELECT session_source, k AS funnel_position,
  CAST(count(*) FILTER (WHERE CASE k WHEN 1 THEN step_1 WHEN 2 THEN step_2 WHEN 3 THEN step_3 ELSE step_4 END > 0) AS BIGINT) AS sessions_with_step,
  CAST(coalesce(sum(CASE k WHEN 1 THEN step_1 WHEN 2 THEN step_2 WHEN 3 THEN step_3 ELSE step_4 END), 0) AS BIGINT) AS step_events
FROM sf, (SELECT unnest([1, 2, 3, 4]) AS k) GROUP BY 1, 2""")
DAILY_SESSIONS_BY_SOURCE_SQL = _with("""SELECT CAST(d.session_start_time AS DATE) AS session_date, d.session_source,
  CAST(count(*) AS BIGINT) AS sessions, CAST(count(DISTINCT d.user_id) AS BIGINT) AS users,
  CAST(sum(n) AS BIGINT) AS pageviews
FROM ds d JOIN (SELECT session_id, count(*) AS n FROM sp GROUP BY 1) c USING (session_id) GROUP BY 1, 2""")
SESSION_DURATION_BY_SOURCE_SQL = _with("""SELECT d.session_source, CAST(count(*) AS BIGINT) AS sessions,
  avg((epoch_us(session_end_time) - epoch_us(session_start_time)) / 1e6) AS mean_seconds,
  max((epoch_us(session_end_time) - epoch_us(session_start_time)) / 1e6) AS max_seconds,
  CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS single_pageview_sessions
FROM ds d JOIN (SELECT session_id, count(*) AS n FROM sp GROUP BY 1) c USING (session_id) GROUP BY 1""")
PAGEVIEWS_PER_SESSION_HISTOGRAM_SQL = _with("""SELECT session_source, n AS pageview_count, CAST(count(*) AS BIGINT) AS sessions
FROM (SELECT d.session_source, CAST(count(*) AS BIGINT) AS n FROM ds d JOIN sp USING (session_id)
      GROUP BY d.session_id, d.session_source) GROUP BY 1, 2""")
USER_SESSIONS_SUMMARY_SQL = _with("""SELECT user_id, CAST(count(*) AS BIGINT) AS sessions,
  min(session_start_time) AS first_session_start, max(session_start_time) AS last_session_start,
  sum((epoch_us(session_end_time) - epoch_us(session_start_time)) / 1e6) AS total_session_seconds
FROM ds GROUP BY 1""")
CROSS_PLATFORM_USERS_SQL = _with("""SELECT user_id, CAST(count(DISTINCT session_source) AS INTEGER) AS source_count,
  list_sort(list(DISTINCT session_source) FILTER (WHERE session_source IS NOT NULL)) AS sources,
  CAST(count(*) AS BIGINT) AS sessions FROM ds GROUP BY 1 HAVING count(DISTINCT session_source) >= 2""")
FIRST_TOUCH_SESSIONS_SQL = _with("""SELECT user_id, session_id, session_start_time, session_source, session_referrer,
  session_landing_page, session_utm_source, session_utm_campaign FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start_time, session_id) AS rn
  FROM sf WHERE user_id IN (SELECT user_id FROM ud)) WHERE rn = 1""")
TIME_TO_FIRST_CONVERSION_SQL = _with("""SELECT c.user_id, p.first_pageview_time, c.first_conversion_time,
  (epoch_us(c.first_conversion_time) - epoch_us(p.first_pageview_time)) / 1e6 AS seconds_to_convert
FROM (SELECT user_id, min(event_time) AS first_conversion_time FROM ef
      WHERE is_conversion_event AND event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1) c
LEFT JOIN (SELECT user_id, min(time) AS first_pageview_time FROM pageviews WHERE time IS NOT NULL GROUP BY 1) p
  ON c.user_id = p.user_id""")
USER_FUNNEL_TOTALS_SQL = _with("""SELECT k AS funnel_position,
  CAST(count(*) FILTER (WHERE CASE k WHEN 1 THEN user_step_1 WHEN 2 THEN user_step_2 WHEN 3 THEN user_step_3 ELSE user_step_4 END > 0) AS BIGINT) AS users_reached,
  CAST(count(*) AS BIGINT) AS users_total,
  CAST(count(*) FILTER (WHERE user_registration_cnt > 0) AS BIGINT) AS users_converted
FROM ud, (SELECT unnest([1, 2, 3, 4]) AS k) GROUP BY 1""")
UNATTRIBUTED_EVENTS_SQL = _with("""SELECT a.event_name, a.event_source, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE a.session_id IS NULL) AS BIGINT) AS unattributed,
  CAST(count(*) FILTER (WHERE a.session_id IS NULL AND l.session_id IS NOT NULL) AS BIGINT) AS attributed_by_look_forward
FROM att a JOIN att_lf l USING (event_id) GROUP BY 1, 2""")
DERIVED_VS_NATIVE_SESSIONS_SQL = _with("""SELECT t.user_id, CAST(coalesce(d.n, 0) AS BIGINT) AS derived_sessions,
  CAST(t.n AS BIGINT) AS tracker_sessions, CAST(coalesce(d.n, 0) - t.n AS BIGINT) AS difference
FROM (SELECT user_id, count(DISTINCT session_id) AS n FROM pageviews WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY 1) t
LEFT JOIN (SELECT user_id, count(*) AS n FROM ds GROUP BY 1) d USING (user_id)""")
HOURLY_EVENT_VOLUME_SQL = """SELECT date_trunc('hour', time) AS event_hour, event_table_name AS event_name,
  CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM (SELECT DISTINCT ON (event_id) * FROM all_events) WHERE time IS NOT NULL GROUP BY 1, 2"""
TOP_USERS_BY_EVENTS_SQL = """WITH ev AS (SELECT DISTINCT ON (event_id) * FROM all_events),
per AS (SELECT user_id, count(*) AS events FROM ev WHERE user_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id,
  CAST(events AS BIGINT) AS events, events / (SELECT count(*) FROM ev) AS share
FROM per ORDER BY events DESC, user_id LIMIT 10"""
CLOCK_SKEW_EVENTS_SQL = """SELECT event_id, user_id, time, event_table_name, library,
  CASE WHEN time IS NULL THEN 'missing' WHEN time < TIMESTAMP '2026-03-02 00:00:00' THEN 'early' ELSE 'late' END AS reason
FROM (SELECT DISTINCT ON (event_id) * FROM all_events)
WHERE time IS NULL OR time < TIMESTAMP '2026-03-02 00:00:00' OR time >= TIMESTAMP '2026-03-30 00:00:00'"""
SHARED_IDENTITIES_SQL = """SELECT identity_key, CAST(count(*) AS BIGINT) AS user_count, list_sort(list(user_id)) AS user_ids
FROM (SELECT lower(regexp_replace(identity, '^\\s+|\\s+$', '', 'g')) AS identity_key, user_id FROM users)
WHERE identity_key IS NOT NULL AND identity_key <> 'null' GROUP BY 1 HAVING count(*) >= 2"""
ORPHAN_REFERENCES_SQL = """WITH refs AS (SELECT user_id, session_id FROM pageviews UNION ALL SELECT user_id, session_id FROM all_events)
SELECT 'user' AS kind, user_id AS missing_id, CAST(count(*) AS BIGINT) AS row_count FROM refs
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'session', session_id, CAST(count(*) AS BIGINT) FROM refs
WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions WHERE session_id IS NOT NULL) GROUP BY 2"""
RESOLVED_MIGRATION_CHAINS_SQL = """WITH RECURSIVE e AS (SELECT DISTINCT from_user_id AS src, to_user_id AS dst FROM user_migrations),
walk(start, cur, hops, seen) AS (
  SELECT src, dst, 1, [src] FROM e
  UNION ALL
  SELECT w.start, e.dst, w.hops + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN e ON w.cur = e.src WHERE NOT list_contains(w.seen, w.cur)),
ends AS (SELECT start, cur, hops FROM walk WHERE cur NOT IN (SELECT src FROM e))
SELECT e.src AS from_user_id, ends.cur AS final_user_id, CAST(ends.hops AS INTEGER) AS hops
FROM (SELECT DISTINCT src FROM e) e LEFT JOIN ends ON ends.start = e.src"""
MIGRATED_EVENTS_SQL = f"""WITH chains AS ({RESOLVED_MIGRATION_CHAINS_SQL.replace("WITH RECURSIVE", "WITH RECURSIVE", 1)})
SELECT ev.event_id, ev.user_id,
  CASE WHEN c.from_user_id IS NOT NULL THEN c.final_user_id ELSE ev.user_id END AS resolved_user_id
FROM (SELECT DISTINCT ON (event_id) event_id, user_id FROM all_events) ev
LEFT JOIN chains c ON ev.user_id = c.from_user_id"""
DAILY_FUNNEL_COUNTS_SQL = """SELECT CAST(time AS DATE) AS event_date, event_table_name AS event_name,
  CAST(count(DISTINCT event_id) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM all_events WHERE time IS NOT NULL
  AND event_table_name IN ('view_signup_page', 'start_signup', 'complete_signup', 'first_deposit') GROUP BY 1, 2"""

TIMEOUT_SENSITIVITY_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (WITH {tables_of(web=w, app=a)}
SELECT CAST({w} AS INTEGER) AS web_limit_seconds, CAST({a} AS INTEGER) AS app_limit_seconds,
  (SELECT CAST(count(*) AS BIGINT) FROM ds) AS sessions,
  (SELECT CAST(count(*) AS BIGINT) FROM att WHERE session_id IS NOT NULL) AS attributed_events)"""
    for w in (600, 1200, 1800, 3600) for a in (120, 300, 600))

# Incremental states: tables built from rows before the cut, refreshed against everything.
_TRUNCATED = tables_of(events=_CUT_EVENTS, pageviews=_CUT_PAGEVIEWS)
HIGH_WATER_MARK_SQL = f"SELECT {_MARK} AS mark"
ACTIVE_USERS_SQL = f"SELECT DISTINCT user_id FROM all_events WHERE time > {_MARK}"
ACTIVE_USER_HISTORY_SQL = f"""SELECT * FROM all_events a WHERE EXISTS (
  SELECT 1 FROM ({ACTIVE_USERS_SQL}) u WHERE a.user_id IS NOT DISTINCT FROM u.user_id)"""
UPSERT_BY_KEY_SQL = f"""WITH batch AS (WITH {_FULL} SELECT * FROM ef WHERE event_time >= TIMESTAMP '2026-03-16 00:00:00'),
stored AS (WITH {_TRUNCATED} SELECT * FROM ef)
SELECT * FROM batch UNION ALL SELECT * FROM stored WHERE event_id NOT IN (SELECT event_id FROM batch)"""


def _native_tables() -> str:
    """CTEs ns (native sessions), nef, nsf and nud: the three tables in native mode."""
    lookup = " UNION ".join(f"SELECT DISTINCT '{n}' AS funnel_event_name, library AS event_source FROM {n}"
                            for n, _, _ in _FUNNEL)
    return f"""
{_NATIVE_ENDS},
ns AS ({_NATIVE_SESSIONS_SELECT}),
lookup AS ({lookup}),
nev AS (SELECT DISTINCT ON (event_id) * FROM all_events),
nef AS (SELECT e.event_id, e.user_id, CAST(e.session_id AS VARCHAR) AS session_id, e.event_table_name AS event_name,
               e.time AS event_time, l.event_source,
               CAST(CASE {" ".join(f"WHEN e.event_table_name = '{n}' THEN {p}" for n, p, _ in _FUNNEL)} ELSE 0 END AS INTEGER)
                 AS event_funnel_position,
               e.event_table_name IN ({", ".join(f"'{n}'" for n, _, c in _FUNNEL if c)}) AS is_conversion_event
        FROM nev e LEFT JOIN lookup l ON e.event_table_name = l.funnel_event_name AND e.library = l.event_source),
npiv AS (SELECT user_id, session_id,
                {", ".join(f"CAST(count(*) FILTER (WHERE event_funnel_position = {k}) AS BIGINT) AS step_{k}"
                           for k in range(5))},
                CAST(count(*) FILTER (WHERE is_conversion_event) AS BIGINT) AS session_conversion_cnt
         FROM nef WHERE session_id IS NOT NULL GROUP BY user_id, session_id),
nsf AS (SELECT s.session_id, s.user_id, s.session_index, s.session_start_time, s.session_end_time,
               s.session_look_forward, s.session_source, p.step_0, p.step_1, p.step_2, p.step_3, p.step_4,
               p.session_conversion_cnt,
               CAST(CASE WHEN p.session_conversion_cnt > 0 THEN 1 ELSE 0 END AS INTEGER) AS session_conversion,
               {", ".join(f"s.session_{a}" for a in _ATTRS)}
        FROM ns s LEFT JOIN npiv p ON s.user_id = p.user_id AND s.session_id = p.session_id),
nroll AS (SELECT user_id, {", ".join(f"CAST(sum(step_{k}) AS BIGINT) AS user_step_{k}" for k in range(1, 5))},
                 CAST(sum(session_conversion) AS BIGINT) AS user_registration_cnt FROM nsf GROUP BY user_id),
nud AS (SELECT u.user_id, u.joindate AS user_first_session_time, u.last_modified AS user_last_updated,
               u.identity AS external_user_id, u.email AS user_email, u.bets_id, u.bets_approved, u.signup_type,
               r.user_step_1, r.user_step_2, r.user_step_3, r.user_step_4, r.user_registration_cnt
        FROM users u LEFT JOIN nroll r ON u.user_id = r.user_id
        WHERE u.identity IS NOT NULL AND u.identity <> 'null')"""


_NATIVE = _native_tables()
NATIVE_EVENTS_FCT_SQL = _with("SELECT * FROM nef", _NATIVE)
NATIVE_SESSIONS_FCT_SQL = _with("SELECT * FROM nsf", _NATIVE)
NATIVE_USERS_DIM_SQL = _with("SELECT * FROM nud", _NATIVE)
NATIVE_TABLE_COUNTS_SQL = _with("""SELECT 'events_fct' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM nef
UNION ALL SELECT 'sessions_fct', CAST(count(*) AS BIGINT) FROM nsf
UNION ALL SELECT 'users_dim', CAST(count(*) AS BIGINT) FROM nud""", _NATIVE)
