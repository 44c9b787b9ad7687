"""Text operators against plain Python versions on small, made-up texts with odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicktrail.llm import line_runs, packing, phrase_dedup, word_repeats
from clicktrail.llm.shared_keys import distinct, in_buckets, repeated

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, white space, empty and null rows."""
    rng = random.Random(7)
    words = ["ab", "Être", "of,", "the", "x", "lorem", "ipsum.", "漢字", "dolor", "sit", "amet"] + [f"w{i}" for i in range(300)]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    shared, long = text(80), text(400)
    near = long.split(" ")
    near[200] = "changed"
    rows = [text(200) + " " + shared, shared + "\n" + text(50), long, long, " ".join(near), long.replace(" ", "  "),
            None, "", " \n\t ", "one", "ONE", "a " * 500, "!" * 900, text(30) + " " + shared + "\n" + shared, "tail <", text(4)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, bucket string, part int")


def test_words_of_earlier_passages_go(docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    expected = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = (len(w), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text, r.kept_sha256) for r in word_repeats.remove_earlier_passages(docs).collect()}
    assert found == expected
    assert found[3][1] == len(words[3])


@pytest.mark.parametrize("depth", [4, 5])
def test_deep_nodes_of_split_trees_are_the_repeats(depth):
    words = np.random.default_rng(3).integers(0, 4, 600)
    suffixes = np.arange(len(words) - depth + 1)
    starts = {}
    for i in suffixes.tolist():
        starts.setdefault(tuple(words[i:i + depth]), set()).add(i)
    nodes, leaves_seen = set(), []
    for group in word_repeats.subtrees(words, suffixes, depth, limit=20):
        leaves, common = word_repeats.sorted_leaves(words, group, depth)
        leaves_seen += leaves.tolist()
        for i in range(1, len(leaves)):
            a, b = words[leaves[i - 1]:leaves[i - 1] + depth], words[leaves[i]:leaves[i] + depth]
            assert common[i] == np.append(a == b, False).argmin()
        nodes |= {frozenset(leaves[a:b].tolist()) for a, b in zip(*word_repeats.deep_nodes(common, depth))}
    assert sorted(leaves_seen) == suffixes.tolist()
    assert nodes == {frozenset(s) for s in starts.values() if len(s) > 1}


def test_repeated_bytes_go(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(b[k:k + 200] for b in data.values() for k in range(len(b) - 199))
    expected = {}
    for i, b in data.items():
        gone = {k + j for k in range(len(b) - 199) if count[b[k:k + 200]] > 1 for j in range(200)}
        kept = bytes(x for k, x in enumerate(b) if k not in gone)
        expected[i] = (len(b), len(gone), sum(k - 1 not in gone for k in gone), kept)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in phrase_dedup.remove_repeated_strings(docs).collect()}
    assert found == expected
    assert found[12][1] == 900


def test_packed_pieces_hold_the_tokens(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    length = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    rows = packing.packed_documents(docs, path, size=256).collect()
    assert {i: sum(r.length for r in rows if r.doc_id == i) for i in texts} == length
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    ends = {}
    for sequence, offset, n in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + n
    assert max(ends.values()) <= 256
    assert len(ends) <= -(-sum(length.values()) // 256) + 2


def test_token_ids_and_cuts_are_the_tokenizers_own(spark, texts):
    """Made-up words of letters that change length in lower case, marks and punctuation."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(5)
    odd = {100 + i: " ".join("".join(rng.choice("İIıßẞéE\u0301\u0307Σaz9.,;:!?-'") for _ in range(rng.randint(1, 5))) for _ in range(40))
           for i in range(200)}
    expected = set()
    for i, t in {**texts, **odd}.items():
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        expected |= {(i, k, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes())) for k, at in enumerate(range(0, len(ids), 64))}
    rows = spark.createDataFrame(list({**texts, **odd}.items()), "doc_id long, text string")
    found = packing.tokenized_pieces(rows, path, 64).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_later_line_runs_go(spark):
    """Made-up lines of twenty words."""
    line = {c: " ".join(f"{c}{i}" for i in range(20)) for c in "abcdefgh"}
    def text(names):
        return "\n".join(line[c] for c in names)
    rows = [(0, text("abcd")), (1, text("eabc")), (2, text("abf")), (3, None), (4, ""), (5, text("gghgghggh")), (6, text("abcd"))]
    found = {r.doc_id: r for r in line_runs.delete_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].text for i in range(7)] == [text("abcd"), text("e"), text("abf"), None, "", text("ggh"), ""]
    assert [found[i].n_removed_lines for i in range(7)] == [0, 3, 0, 0, 0, 6, 4]
    assert [found[i].n_lines for i in range(7)] == [4, 4, 3, 0, 1, 9, 4]


def test_whole_line_runs_go(spark):
    """Made-up lines of unequal length, against every repeated block of lines of 50 words or more."""
    rng = random.Random(11)
    lines = [" ".join(f"{c}{i}" for i in range(n)) for c, n in zip("abcdefghijkl", (60, 10, 1, 49, 30, 25, 5, 50, 120, 20, 3, 0))]
    passages = [[rng.choice(lines) for _ in range(rng.randint(2, 9))] for _ in range(6)]
    rows = [[lines[0], lines[1]], [lines[0], lines[1]], [lines[4], lines[1], lines[4]], [lines[1], lines[4], lines[1], lines[4]]]
    rows += [[x for _ in range(rng.randint(1, 3)) for x in rng.choice(passages) + [rng.choice(lines)]] for _ in range(40)]
    first, gone = {}, {i: set() for i in range(len(rows))}
    for i, row in enumerate(rows):
        for a in range(len(row)):
            for b in range(a + 1, len(row) + 1):
                if sum(max(1, len(WORD.findall(x))) for x in row[a:b]) >= 50:
                    j, at = first.setdefault(tuple(row[a:b]), (i, a))
                    if j < i or a >= at + b - a:
                        gone[i].update(range(a, b))
    docs = spark.createDataFrame([(i, "\n".join(row)) for i, row in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed_lines) for r in line_runs.delete_repeated_runs(docs).collect()}
    assert found == {i: ("\n".join(x for k, x in enumerate(row) if k not in gone[i]), len(gone[i])) for i, row in enumerate(rows)}
    assert found[1] == ("", 2)


def test_parts_of_keys_grow_with_the_texts(spark):
    """Every bucket sends an array to every part; many small parts would make more arrays than texts."""
    docs = spark.range(128).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 1 << 20).alias("text"))
    _, bits = in_buckets(docs)
    assert 4 << 20 <= (128 << 20) / 2**bits <= 16 << 20


def test_distinct_and_repeated_values():
    values = np.array([5, 3, 5, 9, 3, 5], np.uint64)
    assert distinct(values).tolist() == [3, 5, 9]
    assert repeated(values).tolist() == [3, 5]
    assert distinct(values[:0]).tolist() == repeated(values[:1]).tolist() == []


def test_strings_are_ranked_like_sorted_ones():
    rng = np.random.default_rng(5)
    data = np.tile(rng.integers(0, 3, 90).astype(np.uint8), 4)
    starts = rng.integers(0, len(data), 400)
    ends = np.minimum(starts + rng.integers(0, 120, 400), len(data))
    strings = [data[a:b].tobytes() for a, b in zip(starts, ends)]
    places = sorted(strings)
    assert phrase_dedup.suffix_ranks(data, starts, ends).tolist() == [places.index(s) for s in strings]
