"""Phrase mining against a plain count of every phrase, on small, made-up texts with odd rows."""

import random
import re
from collections import Counter

import numpy as np

from clicktrail.llm.phrase_mining import _packed, _unpacked, collocations, frequent_phrases


def plain_counts(rows, longest):
    counts, words = {}, Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            own.update(tuple(w[i:i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    return counts, words


def plain_collocations(rows, min_count, longest, top):
    counts, words = plain_counts(rows, longest)
    found = []
    for lang, f in counts.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        inside = {q[i:i + k] for q in candidates for k in range(2, len(q)) for i in range(len(q) - k + 1) if f[q] >= f[q[i:i + k]]}
        ranked = []
        for p in set(candidates) - inside:
            n, a = words[lang], f[p]
            score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return found


def made_up_rows():
    rng = random.Random(9)
    vocabulary = ["The", "the", "of", "a", "É", "漢字", "x-y", "(so)", "new", "York"] + [f"w{i}" for i in range(30)]
    fixed = ["New York", "in the of a", "漢字 É x-y w1 w2 w3", "w5 w5 w5 w5"]
    signs = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "!? "]
    rows = [(rng.choice(["en", "fr", None]), "".join((rng.choice(fixed) if rng.random() < 0.2 else rng.choice(vocabulary)) + rng.choice(signs)
                                                     for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    return rows + [("en", None), ("fr", ""), ("de", " . "), ("es", None), *rows[:3] * 5]


def test_collocations_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(None, lang, text, "x", 1) for lang, text in rows], "doc_id long, lang string, text string, phrase string, n int")
    for min_count, top in ((3, 2000), (8, 5)):
        found = sorted(tuple(r) for r in collocations(docs.repartition(5), min_count, 5, top).collect())
        assert found == sorted(plain_collocations(rows, min_count, 5, top)) and found
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs, min_count=10**6).count() == 0


def test_frequent_phrases_of_each_length(spark):
    rows = made_up_rows()
    phrases, words = frequent_phrases(spark.createDataFrame(rows, "lang string, text string").repartition(3), 5, 3)
    counts, total = plain_counts(rows, 3)
    assert {r.lang: r.words for r in words.collect()} == {**{lang: 0 for lang in counts}, **total}
    for length, table in enumerate(phrases, 1):
        found = {(r.lang, r.phrase): r for r in table.collect()}
        assert {k: r.n for k, r in found.items()} == {(lang, " ".join(p)): a for lang, f in counts.items() for p, a in f.items()
                                                      if len(p) == length and a >= 5}
        for (lang, phrase), r in found.items():
            p = tuple(phrase.split(" "))
            assert r.heads == [counts[lang][p[:k]] for k in range(1, length)]
            assert r.tails == [counts[lang][p[-k:]] for k in range(1, length)]


def test_numbers_travel_compressed():
    ids = (np.int64(37) << 32) + np.random.default_rng(3).integers(0, 20_000, 1_000)
    assert _unpacked(_packed(ids, "<i8"), "<i8").tolist() == ids.tolist()
    assert len(_packed(ids, "<i8")) < 3 * len(ids)
    assert _unpacked(_packed(ids[:0], "<i8"), "<i8").tolist() == []
