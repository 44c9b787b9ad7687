"""clicktrail: clickstream sessions, funnels and user tables on Spark.

Turns raw web and mobile tracker exports (users, identify merges, tracker sessions,
pageviews, the event log and one table per funnel event) into three analytics tables:

* ``events_fct``   every event with its session, funnel step and conversion flag;
* ``sessions_fct`` one row per session with step counts, conversions and landing attributes;
* ``users_dim``    identified users with lifetime funnel totals.

Sessions are either derived from pageviews by inactivity per user and source, or taken from
the tracker.  Tables can be rebuilt in full, refreshed for users with new activity, or kept
current from a stream, and come with key, freshness and identity checks.
"""

from clicktrail.config import DEFAULT_CONFIG, SIGNUP_FUNNEL, ConfigError, Funnel, Gaps, JobConfig, Step

__all__ = ["DEFAULT_CONFIG", "SIGNUP_FUNNEL", "ConfigError", "Funnel", "Gaps", "JobConfig", "Step"]
