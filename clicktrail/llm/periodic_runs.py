"""Find stretches of a text that repeat with a period, and cut each down to its first period.

A run is a longest stretch of consecutive words in which words one period apart are equal.  It
begins with copies of its root, the least rotation of the period (a Lyndon word).  Where a root
stands, the next smaller suffix begins one period later, if suffixes are compared either by the
order of words or by its reverse.  So every word gives two candidates for a period.  Common prefixes of
suffixes tell how far a candidate goes on to the right, those of the reversed text how far to the
left; both come from suffix trees.

Trees are grown only over stretches that can hold a run: in a run of 12 words or more, any six
consecutive words stand again inside the same run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.suffix_tree import CommonPrefixes
from clicktrail.llm.text_arrays import BASE, concatenated, mixed, small_batches, utf8, word_spans

MIN_WORDS = 12
GRAM = 6
BATCH_BYTES = 2 << 20

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _stretches(words: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of words that may lie in a run, and the number of the stretch that holds each.

    Keeps the words covered by six that stand twice in one part, and splits the parts where words
    went; then again, until nothing goes.  Chance matches of hashes only keep too much.
    """
    at = np.arange(len(words))
    while len(at) >= MIN_WORDS:
        n = len(at) - GRAM + 1
        keys = part[:n].astype(np.uint64)
        for i in range(GRAM):
            keys = keys * np.uint64(BASE) + words[at[i:n + i]].astype(np.uint64)
        keys = mixed(keys)
        whole = part[:n] == part[GRAM - 1:]
        order = np.argsort(keys)
        same = (keys[order[1:]] == keys[order[:-1]])
        twice = np.zeros(n, bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        change = np.zeros(len(at) + 1, np.int32)
        change[:n] += twice & whole
        change[GRAM:] -= twice & whole
        kept = np.cumsum(change[:-1]) > 0
        if kept.all():
            return at, part
        new = np.append(True, part[1:] != part[:-1])
        new[1:] |= ~kept[:-1]
        part = np.cumsum(new)[kept]
        at = at[kept]
    return at[:0], part[:0]


def _next_smaller(ranks: list[int]) -> list[int]:
    """For every place the next one with a smaller rank, or the end."""
    found, open_ = [len(ranks)] * len(ranks), []
    for i, rank in enumerate(ranks):
        while open_ and ranks[open_[-1]] > rank:
            found[open_.pop()] = i
        open_.append(i)
    return found


def find_runs(words: np.ndarray, part: np.ndarray, least: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least ``least`` (12 or more) words, in
    order of start and period.  No run crosses from one part to the next."""
    at, part = _stretches(words, part)
    if not len(at):
        return at, at, at
    # a symbol of its own before, between and after the stretches
    new = np.append(True, part[1:] != part[:-1])
    place = np.arange(len(at)) + np.cumsum(new)
    n = int(place[-1]) + 2
    _, symbols = np.unique(words[at], return_inverse=True)
    sequence = np.full(n, -1, np.int64)
    sequence[place] = symbols
    borders = np.flatnonzero(sequence < 0)
    sequence[borders] = symbols.max() + 1 + np.arange(len(borders))
    source = np.full(n, -1, np.int64)
    source[place] = at

    ahead = CommonPrefixes(sequence)
    ranks = ahead.rank[:n]
    ends = np.concatenate([_next_smaller(ranks.tolist()), _next_smaller((-ranks).tolist())])
    starts = np.tile(np.arange(n), 2)
    inside = (source[starts] >= 0) & (ends < n)
    starts, ends = starts[inside], ends[inside]
    right = ahead.of(starts, ends)
    del ahead
    left = CommonPrefixes(sequence[::-1].copy()).of(n - starts, n - ends)
    period, length = ends - starts, ends - starts + left + right
    runs = (length >= least) & (length >= 2 * period)
    start, length, period = (starts - left)[runs], length[runs], period[runs]
    # a run is met once for each of its roots, and again with multiples of its period
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return source[start[order]], length[order], period[order]


def _described(texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Per text: the number of words, the runs, and the text without repetitions."""
    data, offsets = utf8(texts)
    starts, ends, first = word_spans(data, offsets)
    sizes = ends - starts
    # each word with the byte after it, which becomes the space that joins it to the next
    bounds = np.append(0, np.cumsum(sizes + 1))
    flat = np.append(data, np.uint8(32))[concatenated(starts, sizes + 1)]
    flat[bounds[1:] - 1] = 32
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(flat)])
    words = coded.dictionary_encode().indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    start, length, period = find_runs(words, text)
    owner = text[start]
    fields = [pa.array(x.astype(np.int64)) for x in (start - first[owner], length, period)]
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)),
                                    pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    # the last word kept of each text has no space after it
    left = np.flatnonzero(kept)
    last = left[np.flatnonzero(np.append(text[left][1:] != text[left][:-1], True)[:len(left)])]
    shown = np.repeat(kept, sizes + 1)
    shown[bounds[last + 1] - 1] = False
    at = np.append(0, np.cumsum(shown))[bounds[first]].astype(np.int32)
    collapsed = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(at), pa.py_buffer(flat[shown])])
    return np.diff(first), runs, collapsed


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, ``runs`` (start word, length and smallest period of every
    run of at least twice its period and 12 words, in order) and ``collapsed_text``: the words joined
    by single spaces, without those that a run repeats after its first period.

    A null or empty text has no words and no runs.  Rows are judged one by one, repeated ones and
    those without a doc_id too.  A long text is treated whole and needs about 15 times its size in
    memory, and 50 times the size of those of its parts that repeat.
    """
    def describe(batches):
        for batch in small_batches(batches, limit=BATCH_BYTES):
            words, runs, collapsed = _described(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), runs, collapsed],
                                             names=["doc_id", "n_words", "runs", "collapsed_text"])

    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id long, n_words long, runs {RUNS}, collapsed_text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_runs, the longest run (the first of equally long ones; null without runs)
    with its exponent in thousandths, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return (found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start"), (-F.col("_longest.shorter")).alias("length"),
        F.col("_longest.period"), F.expr("-1000 * _longest.shorter div _longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256")))
