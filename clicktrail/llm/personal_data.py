"""Find e-mail addresses, IP addresses, card and phone numbers in texts, disguised ones too.

A plain text is searched as it stands.  Then three transducers undo disguises one after another:
letters that look like others, "at" and "dot" in words or brackets, and digits in words.  Each
rewrites some places and copies the rest, and remembers which source characters every place came
from.  What is found only in the rewritten text is mapped back to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.text_arrays import small_batches
from clicktrail.sources.conform import table_path

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"

# --- plain identifiers ---

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# starts only where a row of digits starts, so a long one is read once
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGIT = re.compile("[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at + 1), at
        if domain:
            while start > end and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                yield start, end
        at = text.find("@", max(at + 1, end))


def _is_ip(found: str) -> bool:
    parts = [p.lstrip("0") for p in found.split(".")]
    return all(len(p) < 4 and int(p or "0") <= 255 for p in parts)


def _is_card(found: str) -> bool:
    digits = NO_DIGIT.sub("", found)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= len(NO_DIGIT.sub("", found)) <= 15


def plain_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of every identifier written plainly, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for kind, pattern, valid in ((1, IP, _is_ip), (2, CARD, _is_card), (3, PHONE, _is_phone)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(found)


# --- transducers ---

class Rewritten:
    """A text in which some places were replaced; the rest was copied."""

    def __init__(self, text: str, pieces: list[tuple[int, int, str]]):
        """``pieces`` are (start, end, replacement) in order, without overlaps."""
        out, done, length = [], 0, 0
        self.source, self.begins, self.ends = [(p[0], p[1]) for p in pieces], [], []
        for start, end, new in pieces:
            out += [text[done:start], new]
            length += start - done
            self.begins.append(length)
            length += len(new)
            self.ends.append(length)
            done = end
        self.text = "".join([*out, text[done:]])

    def back(self, start: int, end: int) -> tuple[int, int, bool]:
        """The source characters of a span, and whether a replaced place is among them."""
        first, last = bisect_right(self.begins, start) - 1, bisect_right(self.begins, end - 1) - 1
        split = first >= 0 and start < self.ends[first]
        if split:
            a = self.source[first][0]
        else:
            a = start + (self.source[first][1] - self.ends[first] if first >= 0 else 0)
        if last >= 0 and end - 1 < self.ends[last]:
            b = self.source[last][1]
        else:
            b = end + (self.source[last][1] - self.ends[last] if last >= 0 else 0)
        return a, b, split or last > first


# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕһԁԛԝАВЕКМНОРСТУХІЈЅ" "οναικρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "aeopcyxijshdqwABEKMHOPCTYXIJS" "ovaikpuABEZHIKMNOPTYX"))
# Characters without width, and signs that Unicode does not count as forms of the hyphen or the dot.
INVISIBLE = "­​‌‍⁠﻿"
DASHES = "‐‒–—―−"
STOPS = "。｡"


@cache
def _plain_character(c: str) -> str | None:
    """The ASCII character that this one stands for, nothing for invisible ones, None for others."""
    if c in INVISIBLE:
        return ""
    if c in DASHES:
        return "-"
    if c in STOPS:
        return "."
    if c in LOOKALIKES:
        return LOOKALIKES[c]
    digit = unicodedata.decimal(c, None)
    if digit is not None:
        return str(digit)
    # wide, mathematical and other variants of one character
    usual = unicodedata.normalize("NFKC", c)
    return usual if len(usual) == 1 and usual.isascii() else None


def _plain_letters(text: str) -> list[tuple[int, int, str]]:
    if text.isascii():
        return []
    odd = [c for c in set(text) if c > "\x7f" and _plain_character(c) is not None]
    if not odd:
        return []
    return [(m.start(), m.end(), _plain_character(m[0])) for m in re.finditer(f"[{re.escape(''.join(odd))}]", text)]


# Words for the at sign, the dot, the plus sign and the digits 0 to 9 in English, German, French and Spanish.
AT_WORDS = "at|arroba|arobase"
DOT_WORDS = "dot|punkt|point|punto"
# Last parts of host names, besides those of two letters.
ENDINGS = "com|org|net|edu|gov|mil|info|biz|name|example|test|invalid"
DIGIT_WORDS = {word: str(i % 10) for i, word in enumerate(
    "zero one two three four five six seven eight nine "
    "null eins zwei drei vier fünf sechs sieben acht neun "
    "zéro un deux trois quatre cinq six sept huit neuf "
    "cero uno dos tres cuatro cinco seis siete ocho nueve".split())}

_DOT = rf"(?:[ \t]*[\[({{<][ \t]*(?:\.|{DOT_WORDS})[ \t]*[\])}}>][ \t]*|[ \t]+(?:{DOT_WORDS})[ \t]+)"
SIGNS = re.compile(
    rf"(?<=[a-z0-9])(?:(?P<dot>{_DOT})(?=[a-z0-9])"
    rf"|[ \t]*[\[({{<][ \t]*(?:@|{AT_WORDS})[ \t]*[\])}}>][ \t]*(?=[a-z0-9])"
    # the word alone is common, so a host name with a disguised dot must follow
    rf"|[ \t]+(?:{AT_WORDS})[ \t]+(?=[a-z0-9-]++(?:\.[a-z0-9-]++)*+{_DOT}(?:[a-z0-9-]++(?:\.|{_DOT}))*"
    rf"(?:{ENDINGS}|[a-z][a-z])(?![a-z0-9-])))")
HAS_DOT_WORD = re.compile(DOT_WORDS)
HAS_BRACKET = re.compile(rf"[\[({{<][ \t]*(?:\.|@|{AT_WORDS}|{DOT_WORDS})[ \t]*[\])}}>]")
DIGIT = re.compile(rf"\b(?:{'|'.join(sorted(DIGIT_WORDS, key=len, reverse=True))})\b")
BEFORE_DIGIT = re.compile(r"(?:\b(?:plus|más)[ \t]+|\+[ \t]*|[0-9][ \t.-]{1,3})\Z")
AFTER_DIGIT = re.compile(rf"[ \t.-]{{1,3}}(?:[0-9]|{DIGIT.pattern})")


def _lower(text: str) -> str:
    """Lower case of the same length."""
    return text.replace("İ", "I").lower()


def _plain_signs(text: str) -> list[tuple[int, int, str]]:
    low = _lower(text)
    if not HAS_DOT_WORD.search(low) and not HAS_BRACKET.search(low):
        return []
    return [(m.start(), m.end(), "." if m["dot"] else "@") for m in SIGNS.finditer(low)]


def _plain_digits(text: str) -> list[tuple[int, int, str]]:
    """Digits in words that stand next to another digit or behind a plus sign."""
    low, pieces, end = _lower(text), [], -9
    for m in DIGIT.finditer(low):
        start = m.start()
        before = BEFORE_DIGIT.search(low, max(0, start - 8), start)
        follows = 0 < start - end <= 3 and not low[end:start].strip(" \t.-")
        if not (before or follows or AFTER_DIGIT.match(low, m.end())):
            continue
        if before and before[0][0] in "pm+":
            pieces.append((before.start(), start, "+"))
        pieces.append((start, m.end(), DIGIT_WORDS[m[0]]))
        end = m.end()
    return pieces


def disguised_identifiers(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Like ``plain_identifiers``, those that show only once disguises are undone.  They never
    overlap a plain one of their kind."""
    steps: list[Rewritten] = []
    for transducer in (_plain_letters, _plain_signs, _plain_digits):
        source = steps[-1].text if steps else text
        pieces = transducer(source)
        if pieces:
            steps.append(Rewritten(source, pieces))
    if not steps:
        return []
    last, found = steps[-1].text, []
    for start, kind, end in plain_identifiers(last):
        # part of a word in another script is no identifier
        if last[start - 1:start].isalnum() or last[end:end + 1].isalnum():
            continue
        disguised = False
        for step in reversed(steps):
            start, end, touched = step.back(start, end)
            disguised |= touched
        if disguised and not any(k == kind and a < end and start < b for a, k, b in plain):
            found.append((start, kind, end))
    return found


def identifiers(text: str) -> list[tuple[int, int, int, bool]]:
    """(start, kind's number, end, disguised) of all identifiers, in order; offsets count characters."""
    plain = plain_identifiers(text)
    return sorted([(*s, False) for s in plain] + [(*s, True) for s in disguised_identifiers(text, plain)])


# --- tables of documents ---

def personal_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id and ``spans`` (kind, start, end, disguised) in order of start and
    kind.  Offsets count characters and the end is exclusive.

    A null or empty text has no spans.  Rows are judged one by one, repeated ones and those without a
    doc_id too.  A long text is searched whole; that needs a few times its size in memory.
    """
    def find(batches):
        for batch in small_batches(batches):
            spans = [[{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for a, k, b, d in identifiers(text or "")]
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPAN_TYPE)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, spans {SPANS}")


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with every identifier in ``text`` replaced by its kind, as in ``<email>``.
    Where identifiers overlap, the first one names the whole place."""
    def mask(batches):
        for batch in small_batches(batches):
            at = batch.schema.get_field_index("text")
            texts = [None if text is None else masked(text) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)


def masked(text: str) -> str:
    pieces: list[tuple[int, int, str]] = []
    for start, kind, end, _ in identifiers(text):
        if pieces and start < pieces[-1][1]:
            pieces[-1] = (pieces[-1][0], max(end, pieces[-1][1]), pieces[-1][2])
        else:
            pieces.append((start, end, f"<{KINDS[kind]}>"))
    return Rewritten(text, pieces).text if pieces else text


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Per document: how many plain identifiers of each kind it has, a digest of their places, and the
    places of all identifiers, disguised ones too."""
    found = personal_spans(spark.read.parquet(table_path(source, "documents")))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
