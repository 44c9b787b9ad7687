"""Language identification by word, for texts that may switch language.

Training counts letter trigrams per language on a bounded sample of labelled documents.  A
text is read in three steps: the scripts of its letters leave only the languages written in
them, every word gets the log-probability of its trigrams under each of these, and a Viterbi
pass with a penalty for switching labels the words.  The language that holds most letters wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.text_arrays import small_batches, utf8
from clicktrail.llm.worker_memory import bound_batches, per_task
from clicktrail.sources.conform import table_path

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 1_500
SWITCH_PENALTY = 6.0
FEATURES = 1 << 16
PART_BYTES = 1 << 20

# first code point of each script range that matters here; 0 stands for all other letters
SCRIPT_STARTS = (0x0000, 0x0041, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0700, 0x0900, 0x0980, 0x0E00,
                 0x0E80, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0x3400, 0xA000, 0xAC00, 0xD7B0)
SCRIPT_NAMES = ("other", "latin", "greek", "cyrillic", "other", "hebrew", "arabic", "other", "devanagari",
                "other", "thai", "other", "hangul", "other", "latin", "greek", "other", "kana", "other", "han",
                "other", "hangul", "other")
SCRIPTS = sorted(set(SCRIPT_NAMES))


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray  # log-probability of each trigram bin, by language
    scripts: np.ndarray  # whether a language is written in a script


@cache
def _letters() -> np.ndarray:
    """The lower-case form of every letter's code point, 0 for anything else."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x20000):
        if (c := chr(i)).isalpha():
            table[i] = ord(c.lower()[0])
    table[0x20000:0x32000] = np.arange(0x20000, 0x32000)
    return table


def _parts(texts: pa.Array):
    """Letters and trigram bins of the texts in groups of about 4 MB: (first text, letters,
    trigram bins, where each text starts)."""
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    first = 0
    for part in small_batches([batch], limit=PART_BYTES):
        data, offsets = utf8(part.column(0))
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        before = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        starts = before[offsets]
        letters = _letters()[points]
        # a gap before, between and after the texts keeps words apart
        padded = np.zeros(len(letters) + len(starts) + 1, np.uint32)
        place = np.arange(len(letters)) + np.repeat(np.arange(1, len(starts)), np.diff(starts))
        padded[place] = letters
        starts = starts + np.arange(len(starts)) + 1
        h = padded[:-2] * np.uint32(0x9E3779B1) ^ padded[1:-1] * np.uint32(0x85EBCA77) ^ padded[2:] * np.uint32(0xC2B2AE3D)
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        bins = np.zeros(len(padded), np.int32)
        bins[1:-1] = h >> np.uint32(16)
        yield first, padded, bins, starts
        first += part.num_rows


def _script_of(letters: np.ndarray) -> np.ndarray:
    codes = np.array([SCRIPTS.index(n) for n in SCRIPT_NAMES])
    return codes[np.searchsorted(SCRIPT_STARTS, letters, "right") - 1]


def _count(batches):
    """Trigram and script counts by language (scripts follow the trigram bins)."""
    for batch in batches:
        languages = batch.column(1).to_pylist()
        for language in set(languages):
            texts = batch.column(0).filter(pa.array([x == language for x in languages]))
            counts = np.zeros(FEATURES + len(SCRIPTS), np.int64)
            for _, letters, bins, _ in _parts(texts):
                inside = letters > 0
                counts[:FEATURES] += np.bincount(bins[inside], minlength=FEATURES)
                counts[FEATURES:] += np.bincount(_script_of(letters[inside]), minlength=len(SCRIPTS))
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen),
                                              pa.array(counts[seen])], names=["lang", "bin", "n"])


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Learn from about ``per_language`` labelled documents of each language, chosen by a hash of
    their text; rows without a language are left out."""
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n)))) if sizes else None
    if share is not None:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    rows = labelled.mapInArrow(per_task(_count), "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    counted = rows.toPandas()
    languages = sorted(sizes)
    counts = np.zeros((FEATURES + len(SCRIPTS), len(languages)))
    counts[counted["bin"], [languages.index(x) for x in counted["lang"]]] = counted["n"]
    trigrams, scripts = counts[:FEATURES] + 0.5, counts[FEATURES:]
    return Model(languages, np.log(trigrams / trigrams.sum(0)).astype(np.float32),
                 scripts >= 0.01 * np.maximum(scripts.sum(0), 1))


def _word_scores(texts: pa.Array, model: Model):
    """For every word: its letters and its score under each language; and words per text."""
    scores, sizes, counts = [], [], []
    for _, letters, bins, starts in _parts(texts):
        inside = letters > 0
        first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        counts.append(np.diff(np.searchsorted(first, starts)))
        if not len(first):
            continue
        length = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1 - first
        at = np.flatnonzero(inside)
        begins = np.cumsum(length) - length
        score = np.add.reduceat(model.weights[bins[at]], begins)
        script = _script_of(letters[first])
        allowed = model.scripts[script]
        score[~allowed & allowed.any(1)[:, None]] -= 1e4
        scores.append(score)
        sizes.append(length)
    empty = np.zeros((0, len(model.languages)), np.float32)
    return np.concatenate([empty, *scores]), np.concatenate([np.zeros(0, np.int64), *sizes]), np.concatenate(counts)


def label_words(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The most probable language of every word, where each change of language costs ``penalty``.

    All texts advance together, one word at a time, longest text first."""
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    running = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), "left")
    came = np.zeros(scores.shape, np.int8 if scores.shape[1] < 128 else np.int32)
    labels = np.zeros(len(scores), np.int64)
    total = np.zeros((len(counts), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1])
    for t, n in enumerate(running):
        now, at = total[:n], first[:n] + t
        best = now.argmax(1)
        switched = now[np.arange(n), best] - penalty
        stays = now >= switched[:, None]
        came[at] = np.where(stays, own, best[:, None])
        now = np.maximum(now, switched[:, None])
        total[:n] = now - now.max(1)[:, None] + scores[at]
    last = total.argmax(1)
    for t in range(len(running) - 1, -1, -1):
        at = first[:running[t]] + t
        labels[at] = last[:running[t]]
        last[:running[t]] = came[at, labels[at]]
    return labels


def _labelled(texts: pa.Array, model: Model) -> np.ndarray:
    """Letters of each text by language."""
    scores, sizes, counts = _word_scores(texts, model)
    share = np.zeros((len(counts), len(model.languages)))
    np.add.at(share, (np.repeat(np.arange(len(counts)), counts), label_words(scores, counts)), sizes)
    return share


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: the language with most letters, its share of the letters (0 to 1) and how
    many languages hold words.  A null text and one without letters get ``und`` with score 0, and
    so does every text if nothing was learned."""
    def predict(batches):
        for batch in small_batches(batches):
            share = _labelled(batch.column(1), model)
            total, best = share.sum(1), share.argmax(1)
            names = [model.languages[b] if t else UNKNOWN for b, t in zip(best.tolist(), total.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(share.max(1) / np.maximum(total, 1)),
                 pa.array((share > 0).sum(1))], names=["doc_id", "lang_pred", "score", "n_languages"])

    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(0).cast("long").alias("n_languages"))
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(per_task(predict), "doc_id long, lang_pred string, score double, n_languages long")


def _with_letters(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter."""
    found = [np.zeros(0, bool)]
    for _, letters, _, starts in _parts(texts):
        found.append(np.diff(np.append(0, np.cumsum(letters > 0))[starts]) > 0)
    return np.concatenate(found)


def recognized(docs: DataFrame, model: Model) -> DataFrame:
    """The documents, whole rows, that can be in a language.  Only texts without letters are rejected
    (null texts too): any text with letters gets some label, and is kept if nothing was learned."""
    def keep(batches):
        for batch in small_batches(batches):
            texts = batch.column(batch.schema.get_field_index("text"))
            known = _labelled(texts, model).sum(1) > 0 if model.languages else _with_letters(texts)
            yield batch.filter(pa.array(known))

    bound_batches(docs.sparkSession)
    return docs.mapInArrow(per_task(keep), docs.schema)


def held_out() -> Column:
    """A quarter of the documents, by their id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    docs = spark.read.parquet(table_path(source, "documents"))
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "n_languages")
