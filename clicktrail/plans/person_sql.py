"""Reference SQL (DuckDB dialect) of the jobs that follow people across their ids.

Written the plain way: every chain of events and every pair of conversion and session is listed.
"""

from __future__ import annotations

from clicktrail.plans.reference_sql import RESOLVED_MIGRATION_CHAINS_SQL, tables_of


def _by_person(table: str) -> str:
    return f"""(SELECT t.* REPLACE (CASE WHEN c.from_user_id IS NOT NULL THEN c.final_user_id ELSE t.user_id END AS user_id)
FROM {table} t LEFT JOIN ({RESOLVED_MIGRATION_CHAINS_SQL}) c ON t.user_id = c.from_user_id)"""


_STEPS = ["view_signup_page", "start_signup", "complete_signup", "first_deposit"]


def _chain(k: int) -> str:
    """All chains of k steps."""
    joins = " ".join(f"JOIN e e{i} ON e{i}.user_id = e1.user_id AND e{i}.name = '{_STEPS[i - 1]}' AND e{i}.time >= e{i - 1}.time"
                     for i in range(2, k + 1))
    return f"""SELECT e1.user_id, {k} AS k, e1.time AS first, e{k}.time AS last FROM e e1 {joins}
WHERE e1.name = '{_STEPS[0]}' AND e{k}.time <= e1.time + INTERVAL 7 DAY"""


ORDERED_FUNNEL_SQL = f"""WITH e AS (SELECT DISTINCT user_id, event_table_name AS name, time FROM {_by_person("all_events")}
  WHERE user_id IS NOT NULL AND time IS NOT NULL),
chains AS ({" UNION ALL ".join(_chain(k) for k in range(1, 5))}),
longest AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY k DESC, first, last) AS r FROM chains)
SELECT user_id, CAST(k AS INTEGER) AS furthest_step, first AS entry_time, last AS reached_time,
  (epoch_us(last) - epoch_us(first)) / 1e6 AS seconds_taken FROM longest WHERE r = 1"""

CAMPAIGN_ATTRIBUTION_SQL = f"""WITH {tables_of()},
c AS (SELECT event_id, event_table_name AS event_name, user_id, time FROM {_by_person("ev")}
  WHERE event_table_name IN ('complete_signup', 'first_deposit')),
pairs AS (SELECT c.event_id, c.event_name, s.session_id IS NOT NULL AS has_touch, s.session_utm_source, s.session_utm_medium,
    s.session_utm_campaign, 1.0 / count(*) OVER (PARTITION BY c.event_id) AS share,
    row_number() OVER (PARTITION BY c.event_id ORDER BY s.session_start_time DESC, s.session_id) AS r
  FROM c LEFT JOIN {_by_person("ds")} s ON s.user_id = c.user_id AND s.session_start_time <= c.time)
SELECT event_name, has_touch, session_utm_source, session_utm_medium, session_utm_campaign,
  CAST(count(*) FILTER (WHERE r = 1) AS BIGINT) AS last_touch, CAST(sum(share) AS DOUBLE) AS linear_credit
FROM pairs GROUP BY ALL"""

WEEKLY_RETENTION_SQL = f"""WITH {tables_of()},
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', session_start_time) AS DATE) AS week FROM {_by_person("ds")} WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_after, CAST(count(*) AS BIGINT) AS users,
  CAST(cohort_users AS BIGINT) AS cohort_users, count(*) / cohort_users AS retention
FROM w JOIN f USING (user_id) JOIN n USING (cohort_week) GROUP BY cohort_week, week, cohort_users"""

SESSIONS_BY_PERSON_SQL = f"WITH {tables_of(events=_by_person('all_events'), pageviews=_by_person('pageviews'))}\nSELECT * FROM sf"

USER_TOTALS_WITH_MERGED_SESSIONS_SQL = f"""WITH {tables_of()},
total AS (SELECT user_id, {", ".join(f"CAST(sum(step_{k}) AS BIGINT) AS user_step_{k}" for k in range(1, 5))},
  CAST(sum(session_conversion) AS BIGINT) AS user_registration_cnt FROM {_by_person("sf")} GROUP BY 1)
SELECT u.user_id, user_step_1, user_step_2, user_step_3, user_step_4, t.user_registration_cnt
FROM users u LEFT JOIN total t ON u.user_id = t.user_id WHERE u.identity IS NOT NULL AND u.identity <> 'null'"""

EVENT_FLOW_SQL = f"""WITH {tables_of()},
e AS (SELECT *, lag(event_name) OVER w AS before, lag(event_time) OVER w AS before_time, lead(event_id) OVER w IS NULL AS ends
  FROM att WHERE session_id IS NOT NULL WINDOW w AS (PARTITION BY session_id, event_source ORDER BY event_time, event_id)),
steps AS (SELECT event_source, session_id, before AS from_event, event_name AS to_event, epoch_us(event_time) - epoch_us(before_time) AS us FROM e
  UNION ALL SELECT event_source, session_id, event_name, NULL, NULL FROM e WHERE ends)
SELECT event_source, from_event, to_event, CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
  count(*) / sum(count(*)) OVER (PARTITION BY event_source, from_event) AS share, avg(us) / 1e6 AS mean_seconds
FROM steps GROUP BY event_source, from_event, to_event"""

# Ids of one person: everything reachable by merges and shared identities.
_CLUSTERS = """named AS (SELECT user_id, lower(regexp_replace(identity, '^\\s+|\\s+$', '', 'g')) AS k FROM users),
link AS (SELECT from_user_id AS a, to_user_id AS b FROM user_migrations
  UNION SELECT x.user_id, y.user_id FROM named x JOIN named y ON x.k = y.k AND x.k <> 'null'
  UNION SELECT user_id, user_id FROM users),
both_ways AS (SELECT a, b FROM link WHERE a IS NOT NULL AND b IS NOT NULL UNION SELECT b, a FROM link WHERE a IS NOT NULL AND b IS NOT NULL),
reach AS (SELECT a, b FROM both_ways UNION SELECT r.a, l.b FROM reach r JOIN both_ways l ON r.b = l.a),
cluster AS (SELECT a AS user_id, least(a, min(b)) AS cluster_id FROM reach GROUP BY a)"""


def _last_filled(column: str) -> str:
    return f"""(SELECT {column} FROM known k WHERE k.cluster_id = p.cluster_id AND trim(CAST({column} AS VARCHAR)) <> ''
    ORDER BY last_modified DESC NULLS LAST, user_id LIMIT 1)"""


PERSONS_DIM_SQL = f"""WITH RECURSIVE {tables_of()}, {_CLUSTERS},
known AS (SELECT u.*, cluster_id FROM users u JOIN cluster USING (user_id) WHERE identity IS NOT NULL AND identity <> 'null'),
total AS (SELECT cluster_id, {", ".join(f"CAST(sum(step_{k}) AS BIGINT) AS user_step_{k}" for k in range(1, 5))},
  CAST(sum(session_conversion) AS BIGINT) AS user_registration_cnt FROM sf JOIN cluster USING (user_id) GROUP BY 1),
p AS (SELECT cluster_id, count(*) AS user_count, min(joindate) AS first_time, max(last_modified) AS updated FROM known GROUP BY 1)
SELECT p.cluster_id AS person_id, user_count, first_time AS user_first_session_time, updated AS user_last_updated,
  {_last_filled("identity")} AS external_user_id, {_last_filled("email")} AS user_email, {_last_filled("bets_id")} AS bets_id,
  {_last_filled("bets_approved")} AS bets_approved, {_last_filled("signup_type")} AS signup_type,
  user_step_1, user_step_2, user_step_3, user_step_4, total.user_registration_cnt
FROM p LEFT JOIN total ON total.cluster_id = p.cluster_id"""

# Every pageview is the start of a span and is compared with all later ones of its user.
_CRAWLERS = """(SELECT x.user_id FROM (SELECT DISTINCT user_id, time FROM pageviews) x JOIN pageviews y
  ON x.user_id = y.user_id AND y.time BETWEEN x.time AND x.time + INTERVAL 600 SECOND GROUP BY x.user_id, x.time HAVING count(*) >= 60)"""


def _kept(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE user_id IS NULL OR user_id NOT IN {_CRAWLERS})"


SESSIONS_WITHOUT_CRAWLERS_SQL = f"WITH {tables_of(events=_kept('all_events'), pageviews=_kept('pageviews'))}\nSELECT * FROM sf"

_GROUP = "session_week, session_source, session_country, session_region, session_city"


def _blanked(column: str, rows: str) -> str:
    return f"""(SELECT * EXCLUDE (people) REPLACE (CASE WHEN people >= 5 THEN {column} END AS {column})
FROM (SELECT *, count(DISTINCT person) OVER (PARTITION BY {_GROUP}) AS people FROM {rows}))"""


ANONYMOUS_SESSIONS_SQL = f"""WITH RECURSIVE {tables_of()}, {_CLUSTERS},
s AS (SELECT CAST(date_trunc('week', session_start_time) AS DATE) AS session_week, session_source, session_country, session_region,
  session_city, step_1, step_2, step_3, step_4, session_conversion, coalesce(cluster_id, sf.user_id) AS person
  FROM sf LEFT JOIN cluster ON sf.user_id = cluster.user_id)
SELECT * EXCLUDE (person, people) FROM (SELECT *, count(DISTINCT person) OVER (PARTITION BY {_GROUP}) AS people
  FROM {_blanked("session_country", _blanked("session_region", _blanked("session_city", "s")))}) WHERE people >= 5"""
