"""Personal data against plain regular expressions and planted disguises.  All addresses, numbers and
texts are made up for the test."""

import hashlib
import random
import re

import pytest

from clicktrail.llm import personal_data
from clicktrail.llm.personal_data import KINDS, find_personal_data, identifiers, masked, personal_spans, without_personal_data


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(re.sub("[^0-9]", "", x)) <= 19 and luhn(re.sub("[^0-9]", "", x))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(re.sub("[^0-9]", "", x)) <= 15),
}


def plain_spans(text):
    return sorted((m.start(), KINDS.index(kind), m.end()) for kind, (pattern, valid) in PLAIN.items()
                  for m in re.finditer(pattern, text) if valid(m[0]))


def odd_texts(n=4000):
    rng = random.Random(6)
    parts = ["@", ".", "a", "b-", "_", "1", "0", "255", "256", " ", "-", "+", "(", ")", "é", "+1 (017) 555-7713", "4111111111111111",
             "x@y.z", "1.2.3.4", "\n", "4111 1111-1111 1111", "@.", "00"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(n)]


def test_plain_identifiers_equal_the_expressions():
    for text in odd_texts():
        assert personal_data.plain_identifiers(text) == plain_spans(text), text


DISGUISED = [
    ("email", "jane (at) example (dot) com"), ("email", "jane.doe at mail dot example dot org"), ("email", "jane[at]example.com"),
    ("email", "jаne@exаmple.com"), ("email", "jane＠example。com"), ("email", "jane​@example.com"),
    ("ip", "192 dot 168 dot one dot 254"), ("ip", "10[.]0[.]0[.]1"), ("ip", "１９２.168.0.1"),
    ("card", "4111 1111 1111 one one one one"), ("card", "4111–1111–1111–1111"),
    ("phone", "plus one five five five zero one two three four five six"), ("phone", "+1 555 null eins zwei drei vier fünf sechs"),
]


@pytest.mark.parametrize("kind,written", DISGUISED)
def test_disguises_map_back_to_their_characters(kind, written):
    for before, after in (("", ""), ("Naïve İ text, ", ". More"), ("­ x ", "\nx")):
        text = before + written + after
        found = [(KINDS[k], text[a:b], d) for a, k, b, d in identifiers(text)]
        assert found == [(kind, written, True)]
        assert masked(text) == f"{before}<{kind}>{after}"


def test_ordinary_prose_has_none():
    for text in ("Look at example.com today.", "One of two things at the dot product.", "We met at noon. Ten of us, one two three.",
                 "Приходите завтра.", "Version 1.2.3 at 10.30, page 300.1.1.1", "at dot com", "a point at un dos"):
        assert identifiers(text) == []


def test_long_texts_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "+1" + " " * 300_000, "a@b" * 100_000, "one " * 50_000, " at a" * 60_000):
        identifiers(text)


def test_tables_of_documents(spark, tmp_path):
    """With null, empty and repeated rows, rows without an id, and a column of a clashing name."""
    texts = odd_texts(200) + [None, "", "write to jane (at) example (dot) com", "x@y.z"]
    rows = [*enumerate(texts), (0, texts[0]), (None, "x@y.z")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, spans string")
    expected = sorted(((i, [(KINDS[k], a, b, d) for a, k, b, d in identifiers(t or "")]) for i, t in rows), key=str)
    assert sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in personal_spans(docs).collect()), key=str) == expected
    clean = without_personal_data(docs)
    assert clean.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=str) == sorted(((i, None if t is None else masked(t)) for i, t in rows), key=str)
    assert personal_spans(docs.limit(0)).count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in find_personal_data(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        spans = plain_spans(text or "")
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [found[i][f"n_{kind}"] for kind in KINDS] == [sum(KINDS[k] == kind for _, k, _ in spans) for kind in KINDS]
    assert found[202].spans == "email:9:36" and found[202].n_email == 0
