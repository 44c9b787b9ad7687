import os

from clicktrail.operators.sessionize import derived_sessions
from clicktrail.plans.build import build_tables
from clicktrail.sources.conform import conform
from clicktrail.sources.store import TableStore
from clicktrail.streaming.daily_counts import daily_funnel_counts, start_daily_funnel_counts
from clicktrail.streaming.dedupe import dedupe_to_table
from clicktrail.streaming.refresh import refresh_on_arrival, sessionize_on_arrival
from clicktrail.streaming.sources import read_landing
from tests import edge_fixture as E
from tests.helpers import raw_frame
from tests.test_tables import edge_sources


def land(spark, folder, table, rows, i):
    raw_frame(spark, table, rows).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def stream(spark, folder, table):
    return (spark.readStream.schema(read_landing(spark, folder, table).schema).format("parquet")
            .option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").load(folder))


def test_dedupe_survives_restart(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    first = E.EVENTS[:5] + E.EVENTS[:2]
    second = E.EVENTS[5:] + E.EVENTS[:3]  # repeats arrive in a later batch too
    land(spark, landing, "all_events", first, 0)
    dedupe_to_table(stream(spark, landing, "all_events"), out, ckpt).awaitTermination()
    land(spark, landing, "all_events", second, 1)
    dedupe_to_table(stream(spark, landing, "all_events"), out, ckpt).awaitTermination()
    dedupe_to_table(stream(spark, landing, "all_events"), out, ckpt).awaitTermination()
    ids = sorted(r.event_id for r in spark.read.parquet(out).collect())
    assert ids == sorted(e["event_id"] for e in E.EVENTS)


def test_sessionize_on_arrival_with_late_pageview(spark, scratch):
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    store = TableStore(spark, os.path.join(scratch, "tables"))
    late = E.pv(11, 1, "web", "10:45:00")
    land(spark, landing, "pageviews", E.PAGEVIEWS, 0)
    sessionize_on_arrival(stream(spark, landing, "pageviews"), store, E.CONFIG, ckpt).awaitTermination()
    assert "1_web_2" in {r.session_id for r in store.read("derived_sessions").collect()}
    land(spark, landing, "pageviews", [late], 1)
    sessionize_on_arrival(stream(spark, landing, "pageviews"), store, E.CONFIG, ckpt).awaitTermination()
    expected = derived_sessions(conform(raw_frame(spark, "pageviews", E.PAGEVIEWS + [late]), "pageviews"))
    assert sorted(map(tuple, store.read("derived_sessions").collect()), key=str) == \
        sorted(map(tuple, expected.collect()), key=str)


def test_refresh_on_arrival_equals_build(spark, scratch):
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    store = TableStore(spark, os.path.join(scratch, "tables"))
    sources = edge_sources(spark)
    land(spark, landing, "all_events", E.EVENTS[:4], 0)
    land(spark, landing, "all_events", E.EVENTS[4:] + E.EVENTS[:1], 1)
    refresh_on_arrival(stream(spark, landing, "all_events"), sources, store, E.CONFIG, ckpt).awaitTermination()
    expected = build_tables(sources, E.CONFIG)
    for name in ("events_fct", "sessions_fct", "users_dim"):
        assert sorted(map(tuple, store.read(name).collect()), key=str) == \
            sorted(map(tuple, getattr(expected, name).collect()), key=str)


def test_daily_funnel_counts_stream(spark, scratch):
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    store = TableStore(spark, os.path.join(scratch, "tables"))
    rows = E.EVENTS + E.EVENTS[:3] + [E.ev(120, None, "web", "10:01:00", "view")]
    land(spark, landing, "all_events", rows[:6], 0)
    land(spark, landing, "all_events", rows[6:], 1)
    for q in start_daily_funnel_counts(stream(spark, landing, "all_events"), E.FUNNEL, store, ckpt):
        q.awaitTermination()
    got = {(r.event_name): (r.events, r.users) for r in daily_funnel_counts(store).collect()}
    assert got == {"view": (4, 3), "cart": (2, 1), "signup": (2, 1)}
    assert all(r.event_date.isoformat() == "2024-01-01" for r in daily_funnel_counts(store).collect())
