"""Remove passages that an earlier document already has, with suffix trees split by prefixes.

The suffixes of a task's segments are split by their first words, and a prefix is made longer only
where too many suffixes share it, so every group fits in memory.  A group's tree is kept as its
sorted leaves and the words that neighbours share, down to the length that counts as a repeat.  Its
deep internal nodes are the repeated passages; each knows the smallest doc_id below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clicktrail.llm.repeated_windows import Items, covered, find_repeats
from clicktrail.llm.text_arrays import RangeHashes, binary_arrays, concatenated, utf8, word_spans
from clicktrail.sources.conform import table_path

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
SUFFIXES_AT_ONCE = 250_000


def word_items(texts: pa.Array) -> Items:
    """The words of the texts, each followed by one space."""
    data, offsets = utf8(texts)
    starts, ends, first = word_spans(data, offsets)
    sizes = ends - starts + 1
    bounds = np.append(0, np.cumsum(sizes))
    spaced = np.append(data, np.uint8(32))[concatenated(starts, sizes)]
    spaced[bounds[1:] - 1] = 32
    return Items(spaced, bounds, RangeHashes(data).of(starts, ends), first)


def subtrees(words: np.ndarray, suffixes: np.ndarray, depth: int, limit: int = SUFFIXES_AT_ONCE, known: int = 0) -> Iterator[np.ndarray]:
    """Split suffixes by variable-length prefixes into groups of at most ``limit``, unless they share
    their first ``depth`` words.  Prefixes with few suffixes stay together."""
    if len(suffixes) <= limit or known == depth:
        yield suffixes
        return
    next_word = words[suffixes + known]
    order = np.argsort(next_word, kind="stable")
    suffixes, next_word = suffixes[order], next_word[order]
    borders = np.append(np.flatnonzero(np.append(True, next_word[1:] != next_word[:-1])), len(suffixes))
    at = 0
    while at < len(borders) - 1:
        to = max(at + 1, int(np.searchsorted(borders, borders[at] + limit, "right")) - 1)
        group = suffixes[borders[at]:borders[to]]
        if to == at + 1:
            yield from subtrees(words, group, depth, limit, known + 1)
        else:
            yield group
        at = to


def sorted_leaves(words: np.ndarray, suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes ordered by their first ``depth`` words, and how many of these words each shares
    with the one before it.  This is the suffix tree cut off at ``depth``: the leaves in order, and
    between neighbours the depth of the node at which they part."""
    columns = [words[suffixes + i].astype(np.uint64) for i in range(depth)]
    pairs = [(a << np.uint64(32)) | b for a, b in zip(columns[::2], columns[1::2] + [np.zeros(len(suffixes), np.uint64)] * (depth % 2))]
    order = np.lexsort(pairs[::-1])
    common = np.zeros(len(order), np.int64)
    alike = np.ones(max(0, len(order) - 1), bool)
    for column in columns:
        ordered = column[order]
        alike &= ordered[1:] == ordered[:-1]
        common[1:] += alike
    return suffixes[order], common


def deep_nodes(common: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last leaf of every internal node at least ``depth`` words deep that has no
    such node above it.  Everything below one shares those words, so nodes further down add nothing."""
    inside = np.append(common >= depth, False)
    # a node's leaves are its first one, which parts from the leaf before it, and those that follow alike
    first = np.flatnonzero(~inside[:-1] & inside[1:])
    last = np.flatnonzero(inside[:-1] & ~inside[1:])
    return first, last + 1


def smallest_owners(table: pa.Table, length: int = WINDOW_WORDS) -> list[bytes | None]:
    """For every window of every segment the smallest doc_id that has it; nothing for a segment
    whose only document is first everywhere."""
    data, offsets = binary_arrays(table["content"])
    ends = np.flatnonzero(data == 32) + 1
    starts = np.append(0, ends[:-1]).astype(np.int64)
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)),
                                                                 pa.py_buffer(data)]).dictionary_encode()
    words = coded.indices.to_numpy()
    first = np.searchsorted(starts, offsets)
    windows = np.diff(first) - length + 1
    suffixes = concatenated(first[:-1], windows)
    doc_id = table["doc_id"].to_numpy()
    owner = np.zeros(len(words), np.int64)
    owner[suffixes] = np.repeat(doc_id, windows)
    least = np.zeros(len(words), np.int64)
    for group in subtrees(words, suffixes, length):
        leaves, common = sorted_leaves(words, group, length)
        least[leaves] = owner[leaves]
        first, end = deep_nodes(common, length)
        if len(first):
            # every second range is what lies between two nodes
            borders = np.column_stack([first, end]).ravel()
            smallest = np.minimum.reduceat(np.append(owner[leaves], 0), borders)[::2]
            least[leaves[concatenated(first, end - first)]] = np.repeat(smallest, end - first)
    least = least[suffixes]
    begins = np.cumsum(windows) - windows
    earlier = np.minimum.reduceat(least, begins) < doc_id
    tell = earlier | (table["copies"].to_numpy() > 1)
    return [least[a:a + n].tobytes() if t else None for a, n, t in zip(begins.tolist(), windows.tolist(), tell.tolist())]


def _without_repeats(table: pa.Table, items: Items, windows: np.ndarray, least: np.ndarray, length: int = WINDOW_WORDS) -> pa.Table:
    doc_id = table["doc_id"].to_numpy()
    text = np.searchsorted(items.first, windows, "right") - 1
    gone = covered(len(items.values), windows[least < doc_id[text]], length)
    removed = np.append(0, np.cumsum(gone))[items.first]
    kept = np.repeat(~gone, np.diff(items.bounds))
    data = items.data[kept]
    ends = np.append(0, np.cumsum(kept))[items.bounds[items.first]]
    texts = [data[a:max(a, b - 1)].tobytes() for a, b in zip(ends, ends[1:])]
    return pa.table([doc_id, np.diff(items.first), np.diff(removed), pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                     pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def remove_earlier_passages(docs: DataFrame) -> DataFrame:
    """Per document its words, those removed, and the text and digest of the kept words, joined by
    single spaces.

    A word goes if it lies in 13 consecutive words that also stand in a document with a smaller
    doc_id, as the documents were before any removal.  A null or empty text has no words.
    Rows without a doc_id come before or after no other: they are left out and count as no copy.
    """
    return find_repeats(docs, word_items, WINDOW_WORDS, ANCHOR_WORDS, smallest_owners, "int64", _without_repeats,
                        "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def remove_repeated_words(spark: SparkSession, source: str) -> DataFrame:
    return remove_earlier_passages(spark.read.parquet(table_path(source, "documents"))).drop("kept_text")
