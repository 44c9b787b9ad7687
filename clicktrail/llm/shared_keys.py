"""Which keys of a bucket of documents also occur in other buckets.

Documents are dealt into buckets of a few megabytes.  A bucket sends each of its distinct keys
once, so a key that a third of all documents hold makes one entry per bucket, not one per
document.  Entries travel in packed arrays: the top bits of a 64-bit key choose the part, 32 more
are sent.  A chance match of the bits kept only makes a key look shared, never the reverse.

Every bucket sends an array to every part, so parts are as large as a task can hold at ease: with
smaller ones, the number of arrays would soon outgrow the texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.worker_memory import per_group

BUCKET_BYTES = 3 << 20
PART_BYTES = 1 << 24


def in_buckets(docs: DataFrame, size: int = BUCKET_BYTES) -> tuple[DataFrame, int]:
    """``bucket``, ``doc_id`` and ``text``; and how many bits name the part of a key.  Rows without
    a doc_id are left out, since nothing could be said of them."""
    docs = docs.where("doc_id is not null")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(total // size + 1))
    return docs.select(bucket.alias("bucket"), "doc_id", "text"), max(4, (total // PART_BYTES).bit_length())


def part_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def short_keys(keys: np.ndarray, bits: int) -> np.ndarray:
    """The bits of the keys that are compared."""
    return keys >> np.uint64(32 - bits)


def by_part(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal parts together, the parts, and their borders in that order."""
    order = np.argsort(parts, kind="stable")
    found, first = np.unique(parts[order], return_index=True)
    return order, found, np.append(first, len(parts))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order.  Sorting takes a small part of the time of ``np.unique``, which hashes."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def repeated(values: np.ndarray) -> np.ndarray:
    """The values that come more than once, in order."""
    values = np.sort(values)
    return distinct(values[1:][values[1:] == values[:-1]])


def shared_keys(buckets: DataFrame, keys_of: Callable[[pa.Table], np.ndarray], bits: int) -> DataFrame:
    """Rows (bucket, keys): the short keys of the bucket that another bucket has too."""
    def send(table: pa.Table) -> pa.Table:
        keys = distinct(short_keys(keys_of(table), bits))
        high, low = (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)
        borders = np.flatnonzero(np.concatenate([[True], high[1:] != high[:-1], [True]])) if len(keys) else np.zeros(1, int)
        parts = high[borders[:-1]]
        return pa.table([np.full(len(parts), table["bucket"][0].as_py()), parts,
                         pa.array([low[a:b].tobytes() for a, b in zip(borders, borders[1:])], pa.binary())],
                        names=["bucket", "part", "keys"])

    def compare(table: pa.Table) -> pa.Table:
        rows = [np.frombuffer(x, np.uint32) for x in table["keys"].to_pylist()]
        common = repeated(np.concatenate(rows))
        part = np.uint64(table["part"][0].as_py()) << np.uint64(32)
        found = [row[among(row, common)].astype(np.uint64) | part for row in rows]
        return pa.table([table["bucket"], pa.array([x.tobytes() for x in found], pa.binary())], names=["bucket", "keys"])

    sent = buckets.groupBy("bucket").applyInArrow(per_group(send), "bucket long, part long, keys binary")
    return sent.groupBy("part").applyInArrow(per_group(compare), "bucket long, keys binary")


def received(table: pa.Table) -> np.ndarray:
    """All short keys of the rows, in order."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist())]))


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is among the sorted known ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
