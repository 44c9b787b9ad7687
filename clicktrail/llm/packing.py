"""Pack documents into fixed-length token sequences with as little padding as possible."""

from __future__ import annotations

import os
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.llm import best_fit
from clicktrail.llm.text_arrays import small_batches
from clicktrail.llm.tokens import word_tokenizer
from clicktrail.llm.worker_memory import bound_batches, per_task
from clicktrail.plans.workspace import run_dir
from clicktrail.sources.conform import table_path

SEQUENCE_LENGTH = 4096
END_ID = 1
RANKED_TOGETHER = 5_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every document as token ids and an end id, cut where it is longer than ``size``.

    A null text counts as empty: its only id is the end id.  Columns: doc_id, piece (from 0),
    start (ids of the document before the piece), length, and the CRC-32 of the piece's ids as
    little-endian 32-bit numbers.
    """
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(per_task(partial(_cut, tokenizer=tokenizer, size=size)), PIECES)


def _cut(batches, tokenizer: str, size: int):
    encoder = word_tokenizer(tokenizer)
    for batch in small_batches(batches):
        ids, first = encoder.encode(batch.column(1))
        ids = ids.astype("<u4")
        rows = []
        for doc_id, start, stop in zip(batch.column(0).to_pylist(), first[:-1].tolist(), first[1:].tolist()):
            own = np.append(ids[start:stop], np.uint32(END_ID))
            for piece, at in enumerate(range(0, len(own), size)):
                part = own[at:at + size]
                rows.append((doc_id, piece, at, len(part), zlib.crc32(part.tobytes())))
        columns = list(zip(*rows))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
            names=["doc_id", "piece", "start", "length", "ids_crc32"])


def pack(pieces: DataFrame, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give every piece its sequence and its place there (``sequence_id``, ``offset``).

    The plan is made from the counts of the at most ``size`` distinct lengths.  Pieces of one
    length are interchangeable: they are numbered in groups of about 5,000 rows, and the number
    decides the slot.  ``pieces`` is read twice, so pass a stored table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = best_fit.slots(best_fit.plan(counts, size))
    groups = F.lit(max(1, sum(counts.values()) // RANKED_TOGETHER))
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), groups))
    before = (grouped.groupBy("length", "part").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count"))
              .drop("count"))
    ranked = (grouped.withColumn("rank", F.row_number().over(
                  Window.partitionBy("length", "part").orderBy("doc_id", "piece")).cast("long") - 1)
              .join(before, ["length", "part"])
              .withColumn("rank", F.col("rank") + F.col("before"))
              .select("doc_id", "piece", "start", "length", "ids_crc32", "rank"))
    return ranked.mapInArrow(partial(_place, slots=slots), PIECES + ", sequence_id long, offset long")


def _place(batches, slots: dict[str, np.ndarray]):
    span = 1 + int(slots["rank"].max(initial=0))
    keys = slots["length"] * span + slots["rank"]
    for batch in batches:
        length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
        slot = np.searchsorted(keys, length * span + np.minimum(rank, span - 1), "right") - 1
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:5], pa.array(slots["sequence"][slot] + rank - slots["rank"][slot]),
             pa.array(slots["offset"][slot])], names=[*batch.schema.names[:5], "sequence_id", "offset"])


def packed_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize, cut and pack documents.  The token pieces are stored once in the shared folder
    (a few numbers for each), so the texts are tokenized once.  An empty table gives no rows."""
    spark = docs.sparkSession
    path = run_dir(spark, "token-pieces")
    tokenized_pieces(docs, tokenizer or default_tokenizer(), size).write.parquet(path)
    return pack(spark.read.parquet(path), size)


def pack_documents(spark: SparkSession, source: str) -> DataFrame:
    return packed_documents(spark.read.parquet(table_path(source, "documents")))
