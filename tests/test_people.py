"""Jobs that follow people across ids, against the plain SQL statement of each result."""

import os

import pytest

from clicktrail.plans import person_jobs, person_sql
from tests.helpers import assert_same_rows, normalized_rows, spark_rows
from tests.test_reference_sql import duck

CASES = [
    (person_jobs.ordered_signup_funnel, person_sql.ORDERED_FUNNEL_SQL),
    (person_jobs.campaign_attribution, person_sql.CAMPAIGN_ATTRIBUTION_SQL),
    (person_jobs.weekly_retention, person_sql.WEEKLY_RETENTION_SQL),
    (person_jobs.build_tables_by_person, person_sql.SESSIONS_BY_PERSON_SQL),
    (person_jobs.user_totals_with_merged_sessions, person_sql.USER_TOTALS_WITH_MERGED_SESSIONS_SQL),
    (person_jobs.build_persons_dim, person_sql.PERSONS_DIM_SQL),
    (person_jobs.build_tables_without_crawlers, person_sql.SESSIONS_WITHOUT_CRAWLERS_SQL),
    (person_jobs.publish_anonymous_sessions, person_sql.ANONYMOUS_SESSIONS_SQL),
    (person_jobs.flow_between_events, person_sql.EVENT_FLOW_SQL),
]


@pytest.mark.parametrize("export", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, export, job, statement):
    folder = os.path.join(data_dir, export)
    expected = normalized_rows(duck(folder).execute(statement).df())
    assert_same_rows(spark_rows(job(spark, folder)), expected)


def test_erased_people_are_gone_everywhere(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in person_jobs.USER_COLUMNS}
    users = [r for r in tables["users"].collect()]
    # everyone whose address has the ending of some user's, with all ids that merges or identities link
    ending = next(r.email for r in sorted(users, key=lambda r: r.user_id) if r.email)[-14:].strip().lower()
    links = [(r.from_user_id, r.to_user_id) for r in tables["user_migrations"].collect()]
    by_identity = {}
    for r in users:
        key = (r.identity or "null").strip().lower()
        if key != "null":
            links.append((by_identity.setdefault(key, r.user_id), r.user_id))
    erased = {r.user_id for r in users if (r.email or "").strip().lower().endswith(ending)}
    while more := {x for pair in links if erased & set(pair) for x in pair} - erased:
        erased |= more
    expected = {}
    for t, columns in person_jobs.USER_COLUMNS.items():
        rows = tables[t].select(*columns).collect()
        gone = sum(any(x in erased for x in r) for r in rows)
        expected[t] = (gone, len(rows) - gone)
    found = {r.table_name: (r.rows_removed, r.rows_kept) for r in person_jobs.erase_people(spark, folder, ending).collect()}
    assert found == expected and found["users"][0] > 0 and found["all_events"][0] > 0
