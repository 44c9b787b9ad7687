"""Find windows (fixed-length runs of items) that occur more than once in a corpus.

The items are words or bytes.  Each window is known by an anchor, the short run of items inside
it with the least hash: equal windows have equal anchors.  Only windows whose anchor occurs more
than once can repeat.  Neighbouring windows with one anchor travel together as a segment, equal
segments of a bucket as one, to the task that holds all windows of that anchor.  There a resolver
sorts out which windows are equal, and its findings go back to the buckets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clicktrail.llm.shared_keys import BUCKET_BYTES, among, in_buckets, part_of, received, repeated, shared_keys, short_keys
from clicktrail.llm.text_arrays import RangeHashes, concatenated, mixed


@dataclass
class Items:
    """The items of a bucket's texts: their bytes one after another, the first byte of each (and
    the end), a hash of each, and the first item of each text (and the end)."""
    data: np.ndarray
    bounds: np.ndarray
    values: np.ndarray
    first: np.ndarray


@dataclass
class Segments:
    """Runs of windows with one anchor: first window, number of windows, anchor's key, a hash of
    the content, and the text they lie in."""
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    text: np.ndarray


def least_in_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """Position of the least key (the leftmost of equals) in every window of ``width`` keys."""
    n = len(keys) - width + 1
    # the position in the low bits breaks ties and comes out with the minimum
    packed = (keys & ~np.uint64((1 << 32) - 1)) | np.arange(len(keys), dtype=np.uint64)
    rows = -(-len(keys) // width)
    blocks = np.full(rows * width, ~np.uint64(0), np.uint64)
    blocks[:len(keys)] = packed
    blocks = blocks.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & np.uint64((1 << 32) - 1)).astype(np.int64)


def segments(items: Items, length: int, gram: int) -> Segments:
    count = np.diff(items.first)
    ranges = RangeHashes(items.values)
    if len(items.values) < length or count.max(initial=0) < length:
        none = np.zeros(0, np.int64)
        return Segments(none, none, none.astype(np.uint64), none.astype(np.uint64), none)
    keys = ranges.windows(gram)
    anchors = least_in_windows(keys, length - gram + 1)
    text = np.flatnonzero(count >= length)
    inside = np.zeros(len(anchors) + 1, np.int8)
    np.add.at(inside, items.first[text], 1)
    np.add.at(inside, np.minimum(items.first[text] + count[text] - length + 1, len(anchors)), -1)
    valid = np.cumsum(inside[:-1]) > 0
    new = valid.copy()
    new[1:] &= (anchors[1:] != anchors[:-1]) | ~valid[:-1]
    new[items.first[text]] = True
    start = np.flatnonzero(new)
    stop = np.minimum(np.append(start[1:], len(anchors)), 1 << 62)
    text = np.searchsorted(items.first, start, "right") - 1
    windows = np.minimum(stop, items.first[text + 1] - length + 1) - start
    # the least hashes all begin alike, so they are spread again
    return Segments(start, windows, mixed(keys[anchors[start]]), ranges.of(start, start + windows + length - 1), text)


# Segments carry their content, so their parts are smaller than those of keys: by this number of bits.
SMALLER = 3

Resolver = Callable[[pa.Table], list[bytes | None]]


def find_repeats(docs: DataFrame, items_of: Callable[[pa.Array], Items], length: int, gram: int, resolve: Resolver,
                 dtype: str, finish: Callable[[pa.Table, Items, np.ndarray, np.ndarray], pa.Table], schema: str,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Resolve all windows that may repeat and finish every bucket with what was found.

    ``resolve`` gets segments (doc_id: the smallest in the bucket, copies, content) and answers each
    with one value of ``dtype`` per window, or nothing.  ``finish`` gets a bucket's rows, its items,
    and the windows that have an answer with their values.
    """
    buckets, bits = in_buckets(docs, bucket_bytes)

    def anchors(table: pa.Table) -> np.ndarray:
        return segments(items_of(table["text"].combine_chunks()), length, gram).anchor

    def send(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table([pa.array([], t) for t in SENT.values()], names=list(SENT))
        items = items_of(table["text"].combine_chunks())
        found = segments(items, length, gram)
        short = short_keys(found.anchor, bits)
        some = np.flatnonzero(among(short, repeated(short)) | among(short, received(shared)))
        doc_id = table["doc_id"].to_numpy()[found.text[some]]
        order = np.lexsort((doc_id, found.content[some]))
        content = found.content[some][order]
        first = np.flatnonzero(np.append(True, content[1:] != content[:-1])) if len(content) else order
        copies = np.diff(np.append(first, len(content)))
        one = some[order[first]]
        a, b = items.bounds[found.start[one]], items.bounds[found.start[one] + found.windows[one] + length - 1]
        bytes_sent = items.data[concatenated(a, b - a)]
        ends = np.append(0, np.cumsum(b - a)).astype(np.int32)
        return pa.table([np.full(len(one), table["bucket"][0].as_py()), part_of(found.anchor[one], bits + SMALLER),
                         content[first].view(np.int64), doc_id[order[first]], copies,
                         pa.Array.from_buffers(pa.binary(), len(one), [None, pa.py_buffer(ends), pa.py_buffer(bytes_sent)])],
                        names=list(SENT))

    def answer(table: pa.Table) -> pa.Table:
        told = pa.array(resolve(table), pa.binary())
        rows = pa.table([table["bucket"], table["segment"], told], names=["bucket", "segment", "told"])
        return rows.filter(told.is_valid())

    def close(table: pa.Table, told: pa.Table) -> pa.Table:
        items = items_of(table["text"].combine_chunks())
        windows, values = np.zeros(0, np.int64), np.zeros(0, dtype)
        if told.num_rows and table.num_rows:
            found = segments(items, length, gram)
            content = told["segment"].to_numpy().view(np.uint64)
            order = np.argsort(content)
            answers = told["told"].combine_chunks()
            sizes = np.diff(np.frombuffer(answers.buffers()[1], np.int32)[answers.offset:answers.offset + len(answers) + 1])
            data = np.frombuffer(b"".join(answers.to_pylist()), dtype)
            sizes = sizes // np.dtype(dtype).itemsize
            begins = np.cumsum(sizes) - sizes
            some = np.flatnonzero(among(found.content, content[order]))
            which = order[np.searchsorted(content[order], found.content[some])]
            windows = concatenated(found.start[some], found.windows[some])
            values = data[concatenated(begins[which], found.windows[some])]
        return finish(table, items, windows, values)

    shared = shared_keys(buckets, anchors, bits)
    sent = buckets.groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(
        send, "bucket long, part long, segment long, doc_id long, copies long, content binary")
    told = sent.groupBy("part").applyInArrow(answer, "bucket long, segment long, told binary")
    return buckets.groupBy("bucket").cogroup(told.groupBy("bucket")).applyInArrow(close, schema)


SENT = {"bucket": pa.int64(), "part": pa.int64(), "segment": pa.int64(), "doc_id": pa.int64(), "copies": pa.int64(),
        "content": pa.binary()}


def covered(n: int, windows: np.ndarray, length: int) -> np.ndarray:
    """Which of n items lie in one of these windows."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, windows, 1)
    np.add.at(change, windows + length, -1)
    return np.cumsum(change[:-1]) > 0
