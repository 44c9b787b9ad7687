"""Published session changes against full builds over the rows that each run sees."""

import os
from datetime import datetime, timedelta

import pytest

from clicktrail.plans import session_changes
from clicktrail.plans.reference_sql import tables_of
from clicktrail.sources.store import TableStore
from tests.helpers import normalized_rows, spark_rows
from tests.test_reference_sql import duck

FIRST = datetime(2026, 3, 23)


def _sessions_seen(con, cutoff: datetime | None):
    """The session table over the rows loaded before the cutoff, built in full."""
    def seen(table):
        if cutoff is None:
            return table
        return (f"(SELECT * FROM {table} t WHERE NOT EXISTS (FROM loads l WHERE l.event_id = t.event_id)"
                f" OR EXISTS (FROM loads l WHERE l.event_id = t.event_id AND l.loaded_at < TIMESTAMP '{cutoff}'))")
    return con.execute(f"WITH {tables_of(events=seen('all_events'), pageviews=seen('pageviews'))} SELECT * FROM sf ORDER BY session_id").df()


@pytest.mark.parametrize("export", ["sf0.001", "odd"])
def test_changes_equal_differences_of_full_builds(spark, data_dir, scratch, export, monkeypatch):
    folder = os.path.join(data_dir, export)
    con = duck(folder)
    con.execute(f"CREATE VIEW loads AS SELECT * FROM read_parquet('{folder}/event_loads.parquet')")
    store = TableStore(spark, scratch, changes_key="session_id")

    # the first call stops after changes are committed and before they are applied
    write_changes, calls = store.write_changes, []

    def stop_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return write_changes(*args)

    monkeypatch.setattr(store, "write_changes", stop_once)
    with pytest.raises(RuntimeError, match="stopped"):
        session_changes.publish_session_changes(spark, folder, FIRST, 2, store)
    changes = session_changes.publish_session_changes(spark, folder, FIRST, 2, store)

    expected, before = [], None
    for run, cutoff in enumerate([FIRST, FIRST + timedelta(days=1), FIRST + timedelta(days=2), None]):
        df = _sessions_seen(con, cutoff)
        rows = dict(zip(df["session_id"], normalized_rows(df)))
        if before is not None:
            same = {k for k in rows.keys() & before.keys() if rows[k] == before[k]}
            expected += [("delete", run, k) for k in before.keys() - rows.keys()]
            expected += [("update" if k in before else "insert", run, k) for k in rows.keys() - same]
        before = rows
    found = [(r.change, r.run, r.session_id) for r in changes.collect()]
    assert sorted(found) == sorted(expected) and found
    assert sorted(map(str, spark_rows(store.read("sessions_fct")))) == sorted(map(str, normalized_rows(_sessions_seen(con, None))))
    session_changes.publish_session_changes(spark, folder, FIRST, 2, store)
    assert session_changes.published(store).count() == len(found)
