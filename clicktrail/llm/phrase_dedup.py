"""Remove strings that occur more than once, with suffix arrays from a prefix-free parse.

A rolling hash triggers cuts in the text.  The phrases between the cuts repeat wherever the text
does, so highly repetitive text has a small dictionary of phrases and a short parse (the sequence
of phrases).  Suffix arrays of these two give the order of all suffixes of the text: first by the
rest of the phrase that a suffix starts in, then by the parse that follows.  No phrase rest is a
prefix of another, because each ends with its only trigger.  Suffixes that share a window's
length of bytes are neighbours in that order.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clicktrail.llm.repeated_windows import Items, covered, find_repeats
from clicktrail.llm.text_arrays import RangeHashes, binary_arrays, concatenated, utf8
from clicktrail.sources.conform import table_path

WINDOW_BYTES = 200
ANCHOR_BYTES = 100
BUCKET_BYTES = 1 << 20  # every byte is an item here, so buckets are smaller
TRIGGER_BYTES = 8
TRIGGER_EVERY = 32


def byte_items(texts: pa.Array) -> Items:
    data, offsets = utf8(texts)
    return Items(data, np.arange(len(data) + 1), data, offsets)


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number that sorts like them."""
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    keys = np.zeros(len(data), np.uint64)
    for i in range(8):
        keys = (keys << np.uint64(8)) | padded[i:i + len(data)]
    return keys


def suffix_ranks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rank of each string data[start:end] among them; equal strings share a rank.  Strings are
    compared a few bytes at a time, and only those still tied go on.  The group of a tied string, its
    next bytes and their number make one integer, which sorts much faster than three columns."""
    keys = np.append(_eight_bytes(data), np.uint64(0))
    ranks = np.zeros(len(starts), np.int64)
    tied, group, depth = np.arange(len(starts)), np.zeros(len(starts), np.uint64), 0
    while len(tied):
        width = min(7, (61 - int(group[-1] + 1).bit_length()) // 8)
        at = starts[tied] + depth
        left = np.minimum(ends[tied] - at, width)
        # bytes behind the end do not count
        counted = np.array([(1 << 8 * width) - (1 << 8 * (width - n)) for n in range(width + 1)], np.uint64)
        key = (keys[at] >> np.uint64(64 - 8 * width)) & counted[left]
        key = (((group << np.uint64(8 * width)) | key) << np.uint64(3)) | left.astype(np.uint64)
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        # groups keep their places, so a string's rank grows by its new group's place in the old one
        new = np.append(True, key[1:] != key[:-1])
        old = np.append(True, group[1:] != group[:-1])
        first_new, first_old = np.flatnonzero(new), np.flatnonzero(old)
        which = np.cumsum(new) - 1
        ranks[tied] += (first_new - first_old[np.cumsum(old)[first_new] - 1])[which]
        on = ~(new & np.append(new[1:], True)) & ((key & np.uint64(7)) == width)
        tied, which, depth = tied[on], which[on], depth + width
        group = np.cumsum(np.diff(which, prepend=which[:1]) > 0).astype(np.uint64)
    return ranks


def parse_ranks(phrases: np.ndarray, text: np.ndarray, reach: int) -> np.ndarray:
    """Rank of the parse from every phrase to the end of its text, over at least ``reach`` phrases,
    by prefix doubling."""
    ranks, step = np.unique(phrases, return_inverse=True)[1], 1
    while step < reach and len(ranks):
        later = np.zeros(len(ranks), np.int64)
        same = text[step:] == text[:-step] if step < len(text) else np.zeros(0, bool)
        later[:len(same)][same] = ranks[step:][same] + 1
        ranks, step = np.unique(ranks * (len(ranks) + 1) + later, return_inverse=True)[1], step * 2
    return ranks


def corpus_order(data: np.ndarray, offsets: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """The order of these suffixes of the texts, exact over their first ``length`` bytes."""
    rolling = RangeHashes(data).windows(TRIGGER_BYTES)
    cut = np.zeros(len(data), bool)
    cut[:len(rolling)] = rolling % np.uint64(TRIGGER_EVERY) == 0
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    text = np.searchsorted(offsets, starts, "right") - 1
    after = np.append(starts[1:], len(data))
    ends = np.minimum(after + TRIGGER_BYTES, offsets[text + 1])
    # the dictionary: one phrase of each kind, and all its suffixes that start before the trigger
    _, one, kind = np.unique(RangeHashes(data).of(starts, ends), return_index=True, return_inverse=True)
    sizes = after[one] - starts[one]
    begins = np.cumsum(sizes) - sizes
    ranks = suffix_ranks(data, concatenated(starts[one], sizes), np.repeat(ends[one], sizes))
    parse = np.append(parse_ranks(ranks[begins][kind], text, length) + 1, 0)
    phrase = np.searchsorted(starts, suffixes, "right") - 1
    follows = phrase + 1
    follows[(follows == len(starts)) | (text[np.minimum(follows, len(starts) - 1)] != text[phrase])] = len(starts)
    rest = ranks[begins[kind[phrase]] + suffixes - starts[phrase]]
    return np.argsort(rest * (len(parse) + 1) + parse[follows])


def repeated_strings(table: pa.Table, length: int = WINDOW_BYTES) -> list[bytes | None]:
    """For every window of every segment 1 if the same string starts elsewhere, else 0; nothing for
    a segment without such windows."""
    data, offsets = binary_arrays(table["content"])
    windows = np.diff(offsets) - length + 1
    suffixes = concatenated(offsets[:-1], windows)
    copies = np.repeat(table["copies"].to_numpy(), windows)
    order = corpus_order(data, offsets, suffixes, length)
    strings = RangeHashes(data).of(suffixes[order], suffixes[order] + length)
    new = np.flatnonzero(np.append(True, strings[1:] != strings[:-1]))
    total = np.add.reduceat(copies[order], new)
    repeated = np.zeros(len(suffixes), np.uint8)
    repeated[order] = np.repeat(total > 1, np.diff(np.append(new, len(order))))
    begins = np.cumsum(windows) - windows
    some = np.maximum.reduceat(repeated, begins) > 0
    return [repeated[a:a + n].tobytes() if s else None for a, n, s in zip(begins.tolist(), windows.tolist(), some.tolist())]


def _without_repeats(table: pa.Table, items: Items, windows: np.ndarray, repeated: np.ndarray) -> pa.Table:
    gone = covered(len(items.data), windows[repeated > 0], WINDOW_BYTES)
    starts = gone.copy()
    starts[1:] &= ~gone[:-1]
    borders = items.first[:-1][np.diff(items.first) > 0]
    starts[borders] = gone[borders]
    removed, spans = (np.append(0, np.cumsum(x))[items.first] for x in (gone, starts))
    data, ends = items.data[~gone], items.first - removed
    digests = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends, ends[1:])]
    return pa.table([table["doc_id"], np.diff(items.first), np.diff(removed), np.diff(spans), pa.array(digests, pa.string()),
                     pa.array([data[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Per document its bytes, those removed, the runs they form, and the kept bytes with their digest.

    A byte goes if it lies in 200 bytes of one document that also start anywhere else, in the same
    document too, as the documents were before any removal.  A null or empty text has no bytes.
    What is kept may end inside a character.  Rows without a doc_id are left out and count as no copy.
    """
    return find_repeats(docs, byte_items, WINDOW_BYTES, ANCHOR_BYTES, repeated_strings, "uint8", _without_repeats,
                        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary", BUCKET_BYTES)


def remove_repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    return remove_repeated_strings(spark.read.parquet(table_path(source, "documents"))).drop("kept")
