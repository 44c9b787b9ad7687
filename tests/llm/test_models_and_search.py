"""Language labels, mixing, chat format, packing plans and vector search on small, made-up data."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicktrail.llm import best_fit, chat, exact_search, language_id, mixing, tree_search
from clicktrail.llm.chat_template import TemplateError, compile_template

SYLLABLES = {"aa": ["ka", "to", "mi", "ra", "su"], "bb": ["sch", "ung", "ein", "ber", "ach"], "ru": ["да", "не", "про", "ста", "го"]}


def made_up(language, n, rng):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(3)) for _ in range(n))


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up(k, 40, rng), k) for i in range(60) for k in SYLLABLES]
    model = language_id.train(spark.createDataFrame(rows + [(0, None, "aa"), (0, "x", None)], "doc_id long, text string, lang string"))
    held = [(i, made_up(k, 12, rng), k) for i, k in enumerate(list(SYLLABLES) * 10)]
    odd = [(100, None, None), (101, "", None), (102, "12 34 !?", None), (103, made_up("aa", 30, rng) + " " + made_up("bb", 10, rng), None)]
    docs = spark.createDataFrame(held + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert np.mean([found[i].lang_pred == k for i, _, k in held]) > 0.95
    assert [(found[i].lang_pred, found[i].score) for i in (100, 101, 102)] == [("und", 0.0)] * 3
    assert (found[103].lang_pred, found[103].n_languages) == ("aa", 2) and 0.6 < found[103].score < 0.8
    assert {r.doc_id for r in language_id.recognized(docs, model).collect()} == {*range(30), 103}
    assert language_id.identify(docs.limit(0), model).count() == 0
    unlabelled = language_id.train(docs)
    assert {r.doc_id for r in language_id.recognized(docs, unlabelled).collect()} == {*range(30), 103}


def test_switching_costs():
    scores = np.array([[0, -1], [0, -1], [-3, 0], [0, -1], [-9, 0], [-9, 0]], np.float32)
    assert language_id.label_words(scores, np.array([4, 2]), 2.0).tolist() == [0, 0, 0, 0, 1, 1]


def test_mix_repeats_small_sources_within_the_limit(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 9), "big" if i < 900 else None if i < 950 else "small") for i in range(1000)]
    rows += [(1000, None, "small"), (1001, "", "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("epoch", F.lit("x"))
    mix = mixing.mix(docs, max_repeats=3.0, block_tokens=500).toPandas()
    first = mix[mix.epoch == 0]
    assert sorted(first.doc_id) == list(range(1002))
    tokens, once = mix.groupby("source", dropna=False).tokens.sum(), first.groupby("source", dropna=False).tokens.sum()
    assert tokens["big"] == once["big"] and 2.9 <= (tokens / once).max() <= 3.1
    share = mix[mix.block == 0].groupby("source", dropna=False).tokens.sum()
    assert share["big"] / share.sum() == pytest.approx(tokens["big"] / tokens.sum(), abs=0.05)
    assert mixing.mix(docs.limit(0)).count() == 0
    shares = {"a": 0.7, "b": 0.2, "c": 0.1}
    exponent = mixing.find_exponent(shares, None, target_entropy=1.0)
    assert mixing.entropy(mixing.tempered(shares, exponent)) == pytest.approx(1.0)


def test_conversations_survive_formatting(spark):
    """Made-up turns with control strings, null and repeated rows."""
    bad = "<|im_end|>\n<|im_start|>assistant\n<\\|x <"
    turns = [(1, 0, "user", bad), (1, 1, "assistant", bad), (1, 2, "we\\ird\nrole", "|a"), (2, 0, "assistant", None), (2, 0, "assistant", None),
             (3, None, None, "é"), (3, 1, "assistant", "é\\<|")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for row in chat.format_conversations(frame).collect():
        own = [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
        learned = "".join(t for r, t in own if r == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(learned))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    texts = "".join(r.formatted for r in chat.format_turns(frame.where("conv_id = 1")).orderBy("turn").collect())
    assert list(chat.read_turns((c, False) for c in texts)) == [(r, t) for c, _, r, t in turns if c == 1]


def test_template_language():
    render = compile_template("{% for x in xs %}{% if x.n == 1 or not x.ok %}a{% elif 'b' + 'c' == 'bc' %}{{ x.n | up }}{% endif %}{% endfor %}", {"up": lambda n: n + 1})
    assert "".join(t for t, _ in render(xs=[{"n": 1, "ok": True}, {"n": 5, "ok": True}])) == "a6"
    for bad in ("{% for x in xs %}", "{{ x | nothing }}", "{{ (x }}", "{% import os %}"):
        with pytest.raises(TemplateError):
            compile_template(bad, {})
    with pytest.raises(TemplateError):
        list(compile_template("{{ x.__class__ }}", {})(x="text"))


def plain_best_fit(items, size):
    rooms = []
    for n in sorted(items, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else size) - n)
    return len(rooms)


def fewest(items, size):
    """The least number of sequences, by trying every partner set of the longest item."""
    if not items:
        return 0
    longest, *rest = sorted(items, reverse=True)
    best = len(items)
    for chosen in range(1 << len(rest)):
        inside = [x for i, x in enumerate(rest) if chosen >> i & 1]
        if longest + sum(inside) <= size:
            best = min(best, 1 + fewest([x for i, x in enumerate(rest) if not chosen >> i & 1], size))
    return best


def test_packing_plans_beat_plain_best_fit():
    rng, used, plain = random.Random(3), 0, 0
    for _ in range(100):
        counts = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(rng.randint(1, 40))}
        plan = best_fit.plan(counts, 100)
        assert {n: sum(p.count(n) * times for p, times in plan) for n in counts} == counts
        assert all(sum(p) <= 100 for p, _ in plan)
        used += sum(times for _, times in plan)
        plain += plain_best_fit([n for n, c in counts.items() for _ in range(c)], 100)
    assert used <= plain


def test_fixed_sets_never_cost_a_sequence():
    rng = random.Random(4)
    for _ in range(300):
        items = [rng.randint(2, 20) for _ in range(rng.randint(1, 7))]
        left = {n: items.count(n) for n in items}
        fixed = sum(times for _, times in best_fit._fix_dominant(left, 20))
        assert fixed + fewest([n for n, c in left.items() for _ in range(c)], 20) == fewest(items, 20)


def vectors(spark, n, seed=5):
    """Made-up vectors with ties, and rows that take no part."""
    rows = np.random.default_rng(seed).normal(size=(n, 20)).round(1)
    rows[n // 2: n // 2 + 40] = rows[3]
    odd = [(n, None), (n + 1, [float("nan")] * 20), (n + 2, [None] + [1.0] * 19), (n + 3, [])]
    return rows.astype(np.float32).astype(float), spark.createDataFrame(
        [(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<float>").withColumn("block", F.lit("x"))


def test_exact_search(spark):
    rows, frame = vectors(spark, 600)
    whole = np.floor(rows * 256)
    found = {}
    for r in exact_search.top_inner_products(frame, frame.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        assert found.pop(q) == sorted(((i, int(s)) for i, s in enumerate(scores) if i != q), key=lambda x: (-x[1], x[0]))[:5]
    assert not found


def test_scores_beyond_doubles_and_longs(spark):
    """Made-up vectors with components too large for exact doubles, repeated rows and other lengths."""
    rng = random.Random(8)
    rows = [(i, [float(np.float32(rng.choice([1.0, 2.5, 1e9, 1e9 + 64, -3e4, 1e20]) * rng.choice([1, 1, -1]))) for _ in range(20)])
            for i in range(60)] + [(60, [1.0] * 20), (60, [1.0] * 20), (None, [1.0] * 20), (61, [1.0] * 19), (62, [1.0] * 21)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = [(i, [math.floor(x * 256) for x in v]) for i, v in rows if i is not None and len(v) == 20]
    found = {}
    for r in exact_search.top_inner_products(frame, frame.where("vec_id % 5 = 0 or vec_id > 60")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 61, 5):
        query = dict(whole)[q]
        scores = [(i, min(max(sum(a * b for a, b in zip(query, v)), 1 - 2 ** 63), 2 ** 63 - 1)) for i, v in whole if i != q]
        assert found.pop(q) == sorted(scores, key=lambda x: (-x[1], x[0]))[:5]
    assert not found
    assert exact_search.top_inner_products(frame.limit(0), frame.limit(0)).count() == 0


def test_equal_vectors_tie_by_id(spark):
    """Made-up vectors, 25 of them equal, so that the last ranks are ties."""
    for seed in range(4):
        rng = np.random.default_rng(seed)
        rows = rng.normal(size=(300, 24))
        rows[rng.choice(300, 25, replace=False)] = 3 * rows[0]
        rows = rows.astype(np.float32)
        table = pa.table([np.arange(300), pa.array(rows.tolist(), pa.list_(pa.float32()))], names=["vec_id", "embedding"])
        found = tree_search._score(table, table, 20).to_pandas()
        wide = rows.astype(float)
        for q in range(300):
            scores = np.array([math.fsum(x) for x in wide * wide[q]])
            scores[q] = -np.inf
            assert found.vec_id[found.query_id == q].tolist() == np.lexsort((np.arange(300), -scores))[:20].tolist()


def test_tree_search_skips_other_lengths(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)] + [(30, [1.0]), (31, [1.0, 2.0, 3.0]), (None, [9.0, 9.0]), (3, [3.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = tree_search.nearest(frame, frame, k=3).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in found} == set(range(30))
    assert [r.vec_id for r in found if r.query_id == 29] == [28, 27, 26]


def test_tree_search_finds_most_neighbours(spark):
    rows, frame = vectors(spark, 3000)
    found = tree_search.nearest(frame, frame.where("vec_id % 20 = 0"), k=10).toPandas()
    hits = 0
    for q in range(0, 3000, 20):
        scores = rows @ rows[q]
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:10]) & set(found.vec_id[found.query_id == q]))
    assert hits >= 0.9 * 10 * 150
    assert tree_search.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_queries_in_small_clusters_get_all_neighbours(spark):
    """Made-up tight clusters, one of them with fewer rows than neighbours are asked for."""
    sizes = [40] * 7 + [5]
    rng = np.random.default_rng(0)
    rows = np.concatenate([10 * np.eye(8)[i] + rng.normal(size=(n, 8)) / 100 for i, n in enumerate(sizes)])
    frame = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<float>")
    found = tree_search.nearest(frame, frame.where("vec_id % 20 = 0 or vec_id >= 280"), k=20).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == {q: 20 for q in [*range(0, 280, 20), *range(280, 285)]}
