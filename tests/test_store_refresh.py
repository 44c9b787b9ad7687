import datetime as dt

from clicktrail.plans.build import TABLE_NAMES, build_all, build_tables, compact_tables
from clicktrail.plans.refresh import refresh_tables
from clicktrail.sources.store import TableStore, upsert_by_key
from tests import edge_fixture as E
from tests.helpers import at, sources_of
from tests.test_tables import edge_sources


def test_versions_and_upsert(spark, scratch):
    store = TableStore(spark, scratch)
    assert not store.exists("t")
    store.write("t", spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"))
    merged = upsert_by_key(store.read("t"), spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string"), "k")
    store.write("t", merged)
    assert sorted(map(tuple, store.read("t").collect())) == [(1, "a"), (2, "B"), (3, "c")]
    assert len(store.versions("t")) == 2


def test_changes_replace_whole_users(spark, scratch):
    store = TableStore(spark, scratch)
    schema = "user_id long, x string"
    store.write("t", spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n"), (4, "d")], schema))
    users = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    store.write_changes("t", spark.createDataFrame([(1, "A"), (None, "N")], schema), users(1, None, 2, 1))
    assert sorted(map(tuple, store.read("t").collect()), key=str) == [(1, "A"), (4, "d"), (None, "N")]
    store.write_changes("t", spark.createDataFrame([(2, "C"), (5, "e")], schema), users(1, 2, 5))
    expected = [(2, "C"), (4, "d"), (5, "e"), (None, "N")]
    assert sorted(map(tuple, store.read("t").collect()), key=str) == expected
    assert len(store.versions("t")) == 1 and len(store.changes("t")) == 2
    assert store.compact("t") and not store.compact("t")
    assert sorted(map(tuple, store.read("t").collect()), key=str) == expected
    assert len(store.versions("t")) == 2 and store.changes("t") == []


def test_refresh_writes_only_active_users(spark, scratch):
    store = TableStore(spark, scratch)
    build_all(edge_sources(spark), store, E.CONFIG)
    versions = {n: store.versions(n) for n in TABLE_NAMES}
    events = E.EVENTS + [E.ev(109, 2, "web", "13:00:00", "view")]
    new = sources_of(spark, pageviews=E.PAGEVIEWS, all_events=events, users=E.USERS)
    refresh_tables(new, store, E.CONFIG).collect()
    assert stored(store) == frames(build_tables(new, E.CONFIG))
    for name in TABLE_NAMES:
        assert store.versions(name) == versions[name]
        written = spark.read.parquet(*store.changes(name))
        assert {r.user_id for r in written.collect()} == {2}
    assert sorted(compact_tables(store)) == sorted(TABLE_NAMES) and compact_tables(store) == []
    assert stored(store) == frames(build_tables(new, E.CONFIG))


def test_append_batch_is_idempotent(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame([(1,)], "k long")
    assert store.append_batch("r", df, 0) and not store.append_batch("r", df, 0)
    store.append_batch("r", df, 1)
    assert store.read_batches("r", "k long").count() == 2


def frames(t):
    return {n: sorted(map(tuple, getattr(t, n).collect()), key=str) for n in ("events_fct", "sessions_fct", "users_dim")}


def stored(store):
    return {n: sorted(map(tuple, store.read(n).collect()), key=str) for n in ("events_fct", "sessions_fct", "users_dim")}


def test_late_pageview_refresh_equals_rebuild(spark, scratch):
    store = TableStore(spark, scratch)
    build_all(edge_sources(spark), store, E.CONFIG)
    late = E.PAGEVIEWS + [E.pv(11, 1, "web", "10:45:00")]
    new = edge_sources(spark, pageviews=late)
    refresh_tables(new, store, E.CONFIG, lookback=dt.timedelta(hours=2)).collect()
    expected = build_tables(new, E.CONFIG)
    assert stored(store) == frames(expected)
    sessions = {r.session_id: r for r in store.read("sessions_fct").collect()}
    assert "1_web_2" not in sessions
    assert sessions["1_web_1"].session_end_time == at("11:00:01")
    assert (sessions["1_web_1"].step_3, sessions["1_web_1"].session_conversion_cnt) == (2, 2)
    user1 = [r for r in store.read("users_dim").collect() if r.user_id == 1][0]
    assert (user1.user_step_1, user1.user_step_2, user1.user_step_3, user1.user_registration_cnt) == (1, 2, 2, 1)
    before = stored(store)
    refresh_tables(new, store, E.CONFIG, lookback=dt.timedelta(hours=2)).collect()
    assert stored(store) == before


def test_new_events_and_profiles_refresh(spark, scratch):
    store = TableStore(spark, scratch)
    old_users = E.USERS
    build_all(edge_sources(spark), store, E.CONFIG)
    more_events = E.EVENTS + [E.ev(109, 2, "web", "13:00:00", "view")]
    users = [dict(u) for u in old_users]
    users[4]["email"], users[4]["last_modified"] = "new@example.invalid", at("12:30:00")
    new = sources_of(spark, pageviews=E.PAGEVIEWS + [E.pv(12, 2, "web", "12:59:00")], all_events=more_events,
                     users=users)
    refresh_tables(new, store, E.CONFIG).collect()
    assert stored(store) == frames(build_tables(new, E.CONFIG))


def test_restricted_sources_keep_whole_event_tables(spark):
    src = edge_sources(spark)
    narrowed = src.with_tables(all_events=src.raw("all_events").where("user_id = 2"))
    assert narrowed.all_events.count() == 1
    assert narrowed.event_table("view").count() == src.event_table("view").count() == 3


def test_native_refresh_equals_rebuild(spark, scratch):
    from clicktrail.config import JobConfig

    cfg = JobConfig(funnel=E.FUNNEL, mode="native")
    tracker = [{"session_id": 900 + p["event_id"], "user_id": p["user_id"], "time": p["time"],
                "library": p["library"], "country": f"c{p['event_id']}"} for p in E.PAGEVIEWS]
    tracker.append({"session_id": 999, "user_id": 1, "time": at("13:00:00"), "library": "web"})
    events = [dict(e, session_id=900 + (e["event_id"] - 100)) for e in E.EVENTS]
    store = TableStore(spark, scratch)
    build_all(sources_of(spark, pageviews=E.PAGEVIEWS, all_events=events, users=E.USERS, sessions=tracker),
              store, cfg)
    late_pv = E.pv(11, 1, "web", "12:30:00")
    late_pv["session_id"] = 999
    late_ev = E.ev(109, 1, "web", "12:31:00", "signup")
    late_ev["session_id"] = 999
    new = sources_of(spark, pageviews=E.PAGEVIEWS + [late_pv], all_events=events + [late_ev], users=E.USERS,
                     sessions=tracker)
    refresh_tables(new, store, cfg).collect()
    assert stored(store) == frames(build_tables(new, cfg))
    s999 = [r for r in store.read("sessions_fct").collect() if r.session_id == "999"][0]
    assert (s999.session_index, s999.step_3, s999.session_conversion) == (7, 1, 1)


def test_clustered_layout_sorted_within_files(spark, scratch):
    import random

    from pyspark.sql import functions as F

    rnd = random.Random(2)
    base = dt.datetime(2026, 3, 5)
    rows = [(rnd.randrange(50), None if i % 17 == 0 else base + dt.timedelta(seconds=rnd.randrange(10**6)))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "event_id long, event_time timestamp_ntz").repartition(7)
    store = TableStore(spark, scratch)
    store.write("t", df, spread_by=["event_id"], sort_by=["event_time"])
    back = store.read("t").withColumn("f", F.input_file_name())
    assert back.count() == 3000
    assert back.groupBy("event_id").agg(F.countDistinct("f").alias("n")).where("n > 1").count() == 0
    by_file = {}
    for r in back.select("f", "event_time").collect():
        by_file.setdefault(r.f, []).append(r.event_time)
    for times in by_file.values():
        key = [(t is not None, t or dt.datetime.min) for t in times]
        assert key == sorted(key)


def test_large_tables_are_spread_over_more_files(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.range(4000).withColumnRenamed("id", "user_id")
    few = store.write("t", rows, ["user_id"], files=1)
    many = store.write("t", rows, ["user_id"], files=40)
    changes = store.write_changes("t", rows, rows.limit(1), ["user_id"], None, 40)
    assert len(spark.read.parquet(few).inputFiles()) <= 8
    assert len(spark.read.parquet(many).inputFiles()) == len(spark.read.parquet(changes).inputFiles()) == 40


def test_changes_name_their_run_in_every_row(spark, scratch):
    store = TableStore(spark, scratch)
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    store.write("t", users)
    path = store.write_changes("t", users, users)
    assert [r[0] for r in spark.read.parquet(path).select("_run").distinct().collect()] == [path.rsplit("/c", 1)[1].rsplit("-", 1)[0]]
    assert sorted(r[0] for r in store.read_all("t").collect()) == [1, 1, 2, 2]
