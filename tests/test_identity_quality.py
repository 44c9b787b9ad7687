import datetime as dt
import random

from clicktrail.operators import quality
from clicktrail.operators.identity import identity_clusters, resolve_migration_chains, shared_identities
from tests.helpers import raw_frame


def migrations(spark, pairs):
    return raw_frame(spark, "user_migrations", [{"from_user_id": a, "to_user_id": b} for a, b in pairs])


def walk(edges, start):
    seen, cur, hops = {start}, edges[start], 1
    while cur in edges:
        if cur in seen:
            return None, None
        seen.add(cur)
        cur, hops = edges[cur], hops + 1
    return cur, hops


def test_chains_with_cycles_and_repeats(spark):
    pairs = [(1, 2), (2, 3), (3, 4), (1, 2), (10, 11), (11, 10), (12, 10), (20, 21)]
    got = {r.from_user_id: (r.final_user_id, r.hops) for r in resolve_migration_chains(migrations(spark, pairs)).collect()}
    assert got == {1: (4, 3), 2: (4, 2), 3: (4, 1), 10: (None, None), 11: (None, None), 12: (None, None), 20: (21, 1)}


def test_long_random_chains_match_walk(spark):
    rnd = random.Random(3)
    ids = list(range(1, 200))
    rnd.shuffle(ids)
    edges = {}
    for a, b in zip(ids, ids[1:]):
        if rnd.random() < 0.9:
            edges[a] = b
    edges[ids[-1]] = ids[5]  # one cycle at the end of a long run
    got = {r.from_user_id: (r.final_user_id, r.hops)
           for r in resolve_migration_chains(migrations(spark, list(edges.items()))).collect()}
    assert got == {a: walk(edges, a) for a in edges}


def test_identity_clusters_match_union_find(spark):
    rnd = random.Random(9)
    users = [{"user_id": i, "identity": rnd.choice(["RD1", " rd1", "RD2", None, "null", f"x{i}", "Rd3 "])}
             for i in range(1, 60)]
    pairs = [(1000 + i, rnd.randrange(1, 60)) for i in range(20)] + [(2000, 1000), (2001, 2002)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for u in users:
        find(u["user_id"])
    for a, b in pairs:
        union(a, b)
    by_key = {}
    for u in users:
        k = (u["identity"] or "").strip().lower()
        if u["identity"] is not None and k != "null":
            by_key.setdefault(k, []).append(u["user_id"])
    for group in by_key.values():
        for x in group[1:]:
            union(group[0], x)
    comp = {}
    for x in list(parent):
        comp.setdefault(find(x), []).append(x)
    expected = {x: (min(c), len(c)) for c in comp.values() for x in c}
    got = {r.user_id: (r.cluster_id, r.cluster_size)
           for r in identity_clusters(raw_frame(spark, "users", users), migrations(spark, pairs)).collect()}
    assert got == expected


def test_shared_identities(spark):
    users = raw_frame(spark, "users", [{"user_id": 3, "identity": " RD9"}, {"user_id": 1, "identity": "rd9\t"},
                                       {"user_id": 2, "identity": "null"}, {"user_id": 4, "identity": "NULL"},
                                       {"user_id": 5, "identity": None}, {"user_id": 6, "identity": "RD8"}])
    rows = [(r.identity_key, r.user_count, list(r.user_ids)) for r in shared_identities(users).collect()]
    assert rows == [("rd9", 2, [1, 3])]


def test_planted_nulls_and_repeats(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [{"event_id": 1, "user_id": None, "time": t, "event_table_name": "a"},
            {"event_id": 1, "user_id": None, "time": t, "event_table_name": "a"},
            {"event_id": 2, "user_id": 5, "time": t, "event_table_name": "a"},
            {"event_id": None, "user_id": 5, "time": t, "event_table_name": "a"},
            {"event_id": None, "user_id": 5, "time": t, "event_table_name": "a"}]
    df = raw_frame(spark, "all_events", rows)
    assert quality.null_rows(df, "user_id").count() == 2
    assert [(r.event_id, r.row_count) for r in quality.duplicates(df, "event_id").collect()] == [(1, 2)]
    res = {(r.test): (r.failures, r.status) for r in quality.key_tests(df, "all_events", "event_id").collect()}
    assert res == {"not_null": (2, "fail"), "unique": (1, "fail")}


def test_freshness(spark):
    as_of = dt.datetime(2026, 3, 30, 12)
    fresh = raw_frame(spark, "all_events", [{"event_id": 1, "time": dt.datetime(2026, 3, 29, 12)}])
    stale = raw_frame(spark, "all_events", [{"event_id": 1, "time": dt.datetime(2026, 3, 29, 11, 59, 59)}])
    empty = raw_frame(spark, "all_events", [{"event_id": 1, "time": None}])
    future = raw_frame(spark, "all_events", [{"event_id": 1, "time": dt.datetime(2026, 4, 1)}])
    out = [quality.freshness(df, "t", "time", as_of).first() for df in (fresh, stale, empty, future)]
    assert [(r.age_seconds, r.status) for r in out] == [(86400.0, "pass"), (86401.0, "warn"), (None, "warn"),
                                                         (-129600.0, "pass")]
