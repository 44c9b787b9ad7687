"""Periodic runs and suffix trees against plain versions, on small, made-up sequences."""

import hashlib
import random
import re

import numpy as np

from clicktrail.llm.periodic_runs import find_runs, periodic_runs, run_digests
from clicktrail.llm.suffix_tree import CommonPrefixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words, least=12):
    """Every period and start tried in turn; the first period of a stretch is its smallest."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng, longest=80):
    letters, words, n = rng.choice([1, 2, 3, 4, 30]), [], rng.randint(0, longest)
    while len(words) < n:
        words += [rng.randint(0, letters) for _ in range(rng.randint(1, 12))] * rng.randint(1, 6)
    return words


def test_common_prefixes_and_suffix_order():
    rng = random.Random(1)
    for _ in range(100):
        s = [rng.randint(0, rng.choice([0, 1, 4])) for _ in range(rng.randint(0, 30))] + [9]
        prefixes = CommonPrefixes(np.array(s))
        order = sorted(range(len(s)), key=lambda i: s[i:])
        assert prefixes.rank[order].tolist() == list(range(len(s)))
        pairs = [(a, b) for a in range(len(s)) for b in range(len(s)) if a != b]
        expected = [next(k for k in range(len(s)) if s[a + k:a + k + 1] != s[b + k:b + k + 1]) for a, b in pairs]
        if pairs:
            assert prefixes.of(*np.array(pairs).T).tolist() == expected


def test_runs_equal_a_plain_search():
    rng = random.Random(2)
    for _ in range(300):
        parts = [made_up(rng) for _ in range(rng.randint(1, 4))]
        begins = np.cumsum([0] + [len(p) for p in parts])
        found = find_runs(np.array(sum(parts, []), np.int32), np.repeat(np.arange(len(parts)), [len(p) for p in parts]))
        assert list(zip(*(x.tolist() for x in found))) == [(s + b, n, q) for p, b in zip(parts, begins) for s, n, q in plain_runs(p)]


def test_texts_are_cut_to_their_first_period(spark):
    """With null, empty, blank and repeated rows, rows without an id, and columns of clashing names."""
    rng = random.Random(3)
    texts = [rng.choice([" ", "\n", "  \t"]).join(f"é{w}" for w in made_up(rng, 200)) for _ in range(60)]
    rows = list(enumerate(texts)) + [(70, None), (71, ""), (72, " \n "), (73, "x " * 4000), (0, texts[0]), (None, texts[1]), (74, " a b")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, runs string, n_words int")
    expected = []
    for i, t in rows:
        words = WORD.findall(t or "")
        runs = plain_runs(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        expected.append((i, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed_text) for r in periodic_runs(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    for i, _, runs, text in expected:
        r = digests[i]
        assert r.n_runs == len(runs) and r.collapsed_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (r.start, r.length, r.period) == best
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert periodic_runs(docs.limit(0)).count() == 0
