"""Mine phrases whose words stand together more often than their parts would by chance.

Phrases grow by one word a round.  The occurrences of frequent phrases are a stored relation, sorted
by piece and position and cut into blocks of whole pieces.  Joining it with itself on the next
position gives the candidates that are one word longer; a piece never leaves its block, so this merge
needs no shuffle.  Each block then sends its distinct candidates with their counts, once each, to
the task that adds them up.  The blocks get back which ones are frequent, and store the next, smaller
relation.  So a phrase that every document has makes one row a block, not one a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.llm.shared_keys import by_part, part_of
from clicktrail.llm.text_arrays import RangeHashes, mixed, small_batches, utf8, word_spans
from clicktrail.llm.worker_memory import per_group, per_task
from clicktrail.operators.common import broadcast_if_bounded
from clicktrail.plans.workspace import run_dir
from clicktrail.sources.conform import table_path

MIN_COUNT = 100
LONGEST = 5
TOP = 2_000
UNKNOWN = "und"
BLOCK_BYTES = 4 << 20
WORDS_PER_PART = 4_000_000

# Bytes as the words are compared: A to Z in lower case, and every end of a piece a line break.
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[ord("A"):ord("Z") + 1] += 32
_BYTES[[ord(c) for c in ".,;:!?"]] = 10


# --- the stored relation: codes of phrases by position, -1 where none begins and between pieces ---

def _squeezed(data: bytes) -> bytes:
    """Compressed bytes behind their length.  Shuffles compress more lightly."""
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def _restored(data: bytes) -> bytes:
    return pa.decompress(data[4:], int.from_bytes(data[:4], "little"), "zstd", asbytes=True) if data else b""


def _packed(numbers: np.ndarray, kind: str = "<i4") -> bytes:
    """Numbers with their first bytes together, then their second bytes and so on: most of the
    higher ones are equal and take no room once compressed."""
    return _squeezed(numbers.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes())


def _unpacked(data: bytes, kind: str = "<i4") -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_restored(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """The packed numbers of all rows, one row after another."""
    return np.concatenate([np.zeros(0, kind), *(_unpacked(x, kind) for x in column.to_pylist())])


def _binary(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())


def _block(texts: pa.Array) -> tuple[int, bytes, bytes, bytes]:
    """The number of words, their codes, the distinct words by hash, and how often each occurs."""
    data, offsets = utf8(texts)
    data = _BYTES[data]
    starts, ends, first = word_spans(data, offsets)
    if not len(starts):
        return 0, b"", b"", b""
    ended = np.cumsum((data >= 10) & (data <= 13), dtype=np.int32)[starts]
    apart = np.append(False, ended[1:] != ended[:-1])
    apart[first[(first > 0) & (first < len(starts))]] = True
    bounds = np.append(0, np.cumsum(ends - starts))
    shown = np.zeros(len(data) + 1, np.int8)
    shown[starts] += 1
    shown[ends] -= 1
    flat = data[np.cumsum(shown[:-1], dtype=np.int8) > 0]
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(flat)])
    coded = coded.dictionary_encode()
    words, which = coded.dictionary, coded.indices.to_numpy()
    order = np.argsort(_word_hashes(words), kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    codes = np.full(len(which) + int(apart.sum()), -1, np.int32)
    codes[np.arange(len(which)) + np.cumsum(apart)] = rank[which]
    return (len(which), _packed(codes), b" ".join(words.take(pa.array(order)).to_pylist()) + b" ",
            np.bincount(rank[which]).astype("<u4").tobytes())


def _word_hashes(words: pa.Array) -> np.ndarray:
    bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    return RangeHashes(np.frombuffer(words.buffers()[2], np.uint8)).of(bounds[:-1], bounds[1:])


def _split_words(data: bytes) -> pa.Array:
    """The words of bytes in which each is followed by a space."""
    flat = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(flat == 32)
    bounds = np.append(0, spaces - np.arange(len(spaces))).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(spaces), [None, pa.py_buffer(bounds), pa.py_buffer(flat[flat != 32])])


def _occurrences(batches) -> Iterator[pa.RecordBatch]:
    """One row for each language of each part of a task's texts."""
    number = TaskContext.get().partitionId() << 32
    for batch in small_batches(batches, limit=BLOCK_BYTES):
        langs, rows = batch.column(0).dictionary_encode(), []
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            own = np.flatnonzero(langs.indices.to_numpy() == i)
            rows.append((number, lang, *_block(batch.column(1).take(pa.array(own)))))
            number += 1
        block, lang, n, codes, words, counts = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(lang, pa.string()), pa.array(n), *map(_binary, (codes, words, counts))],
                                         names=["block", "lang", "n", "codes", "words", "counts"])


# --- candidates, sent by part of their hash ---

SENT = {"lang": pa.string(), "part": pa.int64(), "block": pa.int64(), "first": pa.int64(), "left": pa.binary(),
        "right": pa.binary(), "counts": pa.binary()}
SENT_DDL = "lang string, part long, block long, first long, left binary, right binary, counts binary"


def _rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """One row at a time, since each holds a whole block."""
    for i in range(batch.num_rows):
        yield tuple(batch.column(c)[i].as_py() for c in columns)


def _send_words(bits: int):
    def send(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lang, data, counts in _rows(batch, "block", "lang", "words", "counts"):
                if not data:
                    continue
                words, counts = _split_words(data), np.frombuffer(counts, "<u4")
                _, parts, borders = by_part(part_of(_word_hashes(words), bits))
                ends = np.append(0, np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1)
                rows = [(lang, p, block, a, _squeezed(data[ends[a]:ends[b]]), b"", _packed(counts[a:b], "<u4")) for p, a, b in zip(parts.tolist(), borders, borders[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), SENT.values())], names=list(SENT))
    return send


def _neighbours(codes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where two frequent phrases begin one after the other, and which distinct pair each place has; per
    pair, by hash: hash, left and right id, and count."""
    at = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
    pairs, which, counts = np.unique(codes[at].astype(np.int64) * len(ids) + codes[at + 1], return_inverse=True, return_counts=True)
    left, right = (ids[pairs // len(ids)], ids[pairs % len(ids)]) if len(ids) else (pairs, pairs)
    hashes = mixed(left.astype(np.uint64) ^ mixed(right.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(hashes, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return at, rank[which], hashes[order], left[order], right[order], counts[order]


def _send_pairs(bits: int):
    def send(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lang, codes, ids in _rows(batch, "block", "lang", "codes", "ids"):
                _, _, hashes, left, right, counts = _neighbours(_unpacked(codes), _unpacked(ids, "<i8"))
                if not len(hashes):
                    continue
                _, parts, borders = by_part(part_of(hashes, bits))
                rows = [(lang, p, block, a, _packed(left[a:b], "<i8"), _packed(right[a:b], "<i8"), _packed(counts[a:b], "<u4"))
                        for p, a, b in zip(parts.tolist(), borders, borders[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), SENT.values())], names=list(SENT))
    return send


# Answers to blocks (block, slots, ids) and frequent phrases (id, left, right, word, n) in one table.
COUNTED = {"lang": pa.string(), "block": pa.int64(), "slots": pa.binary(), "ids": pa.binary(), "id": pa.int64(), "left": pa.int64(),
           "right": pa.int64(), "word": pa.string(), "n": pa.int64()}
COUNTED_DDL = "lang string, block long, slots binary, ids binary, id long, left long, right long, word string, n long"


def _counted(words: bool, min_count: int):
    """Add up the candidates of a part and answer each block with its frequent ones."""
    def count(table: pa.Table) -> pa.Table:
        sent = [_unpacked(x, "<u4") for x in table["counts"].to_pylist()]
        sizes, counts = [len(x) for x in sent], np.concatenate(sent).astype(np.int64)
        if words:
            coded = _split_words(b"".join(map(_restored, table["left"].to_pylist()))).dictionary_encode()
            group, n_groups = coded.indices.to_numpy(), len(coded.dictionary)
        else:
            left, right = _joined(table["left"], "<i8"), _joined(table["right"], "<i8")
            order = np.lexsort((right, left))
            new = np.append(True, (left[order][1:] != left[order][:-1]) | (right[order][1:] != right[order][:-1]))
            group = np.empty(len(order), np.int64)
            group[order] = np.cumsum(new) - 1
            n_groups = int(new.sum())
        total = np.zeros(n_groups, np.int64)
        np.add.at(total, group, counts)
        frequent = np.flatnonzero(total >= min_count)
        ids = np.full(n_groups, -1, np.int64)
        ids[frequent] = (table["part"][0].as_py() << 32) + np.arange(len(frequent))
        told, ends = ids[group], np.append(0, np.cumsum(sizes))
        answers = []
        for block, first, a, b in zip(table["block"].to_pylist(), table["first"].to_pylist(), ends, ends[1:]):
            some = np.flatnonzero(told[a:b] >= 0)
            if len(some):
                answers.append((block, _packed(first + some), _packed(told[a:b][some], "<i8")))
        block, slots, found = zip(*answers) if answers else ((), (), ())
        m, k = len(answers), len(frequent)
        columns = {"block": pa.array([*block, *[None] * k], pa.int64()), "slots": _binary([*slots, *[None] * k]), "ids": _binary([*found, *[None] * k]),
                   "id": pa.concat_arrays([pa.nulls(m, pa.int64()), pa.array(ids[frequent])]),
                   "n": pa.concat_arrays([pa.nulls(m, pa.int64()), pa.array(total[frequent])])}
        if words:
            columns["word"] = pa.concat_arrays([pa.nulls(m, pa.string()), coded.dictionary.take(pa.array(frequent)).cast(pa.binary()).cast(pa.string())])
        else:
            one = np.zeros(n_groups, np.int64)
            one[group] = np.arange(len(group))
            for name, values in (("left", left), ("right", right)):
                columns[name] = pa.concat_arrays([pa.nulls(m, pa.int64()), pa.array(values[one[frequent]])])
        lang = pa.array([table["lang"][0].as_py()] * (m + k), pa.string())
        return pa.table([lang if c == "lang" else columns.get(c, pa.nulls(m + k, t)) for c, t in COUNTED.items()], names=list(COUNTED))
    return count


def _kept(words: bool):
    """The relation of the frequent ones among a block's candidates."""
    def keep(block: pa.Table, told: pa.Table) -> pa.Table:
        names = ["block", "lang", "codes", "ids"]
        if not block.num_rows or not told.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.string(), pa.binary(), pa.binary())], names=names)
        codes = _unpacked(block["codes"][0].as_py())
        if words:
            at = np.flatnonzero(codes >= 0)
            which = codes[at]
        else:
            at, which, *_ = _neighbours(codes, _unpacked(block["ids"][0].as_py(), "<i8"))
        slots, ids = _joined(told["slots"], "<i4"), _joined(told["ids"], "<i8")
        code = np.full(int(which.max()) + 1, -1, np.int32)
        code[slots] = np.arange(len(slots))
        left = np.full(len(codes), -1, np.int32)
        left[at] = code[which]
        return pa.table([block["block"], block["lang"], _binary([_packed(left)]), _binary([_packed(ids, "<i8")])], names=names)
    return keep


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> tuple[list[DataFrame], DataFrame]:
    """All phrases of 1 to ``longest`` words that occur at least ``min_count`` times in a language, one
    table for each length; and the number of words of each language (lang, words).

    Texts are lower-cased from A to Z and split at ``.,;:!?`` and line ends; phrases lie within such a
    piece, and all their occurrences count, overlapping ones too.  Columns: lang, id, phrase, n,
    ``heads`` and ``tails`` (how often its first and last 1, 2, ... words occur, up to one less than all).
    A null text counts as empty and a null lang as ``und``; repeated rows and those without a doc_id
    count like any others.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "phrases")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    relation = stored(texts.mapInArrow(per_task(_occurrences), "block long, lang string, n long, codes binary, words binary, counts binary"), "words")
    totals = relation.groupBy("lang").agg(F.sum("n").alias("words"))
    bits = 1 + (int(relation.agg(F.sum("n")).first()[0] or 0) // WORDS_PER_PART).bit_length()
    phrases: list[DataFrame] = []
    for length in range(1, longest + 1):
        words = length == 1
        sent = relation.mapInArrow(per_task((_send_words if words else _send_pairs)(bits)), SENT_DDL)
        counted = stored(sent.groupBy("lang", "part").applyInArrow(per_group(_counted(words, min_count)), COUNTED_DDL), f"counted-{length}")
        new = counted.where("block is null")
        if words:
            none = F.array().cast("array<bigint>")
            phrases.append(new.select("lang", "id", F.col("word").alias("phrase"), "n", none.alias("heads"), none.alias("tails")))
        else:
            phrases.append(stored(_with_parts(new, phrases[-1]), f"phrases-{length}"))
        if length < longest:
            relation = relation.select("block", "lang", "codes", *([] if words else ["ids"]))
            told = counted.where("block is not null").select("block", "slots", "ids")
            relation = stored(relation.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
                per_group(_kept(words)), "block long, lang string, codes binary, ids binary"), f"occurrences-{length}")
    return phrases, totals


def _with_parts(new: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases spelled out from the two phrases, one word shorter, that they consist of."""
    left, right = (shorter.select("lang", *(F.col(c).alias(f"{side}_{c}") for c in ("id", "phrase", "n", "heads", "tails")))
                   for side in ("l", "r"))
    joined = (new.select("lang", "id", "n", F.col("left").alias("l_id"), F.col("right").alias("r_id"))
              .join(left, ["lang", "l_id"]).join(right, ["lang", "r_id"]))
    return joined.select("lang", "id", F.concat_ws(" ", "l_phrase", F.substring_index("r_phrase", " ", -1)).alias("phrase"), "n",
                         F.concat("l_heads", F.array("l_n")).alias("heads"), F.concat("r_tails", F.array("r_n")).alias("tails"),
                         "l_id", "r_id")


def _whole(x: Column) -> Column:
    """A number of up to 38 digits, so that products of counts stay exact."""
    return x.cast("decimal(38,0)")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest:
    lang, rank (from 1), phrase, a, l, r, n, score.

    Cut into two parts, a phrase that occurs ``a`` times among ``n`` words scores a * n / (l * r) in whole
    thousandths, where the parts occur ``l`` and ``r`` times.  The cut with the lowest score counts, the
    first of equal ones.  A phrase inside a longer frequent one that occurs as often is left out.  Ties
    in score go to the more frequent phrase, then to the first by its bytes.
    """
    phrases, totals = frequent_phrases(docs, min_count, longest)
    kept = None
    for i, table in enumerate(phrases[1:], 1):
        if i + 1 < len(phrases):
            inside = [phrases[i + 1].select("lang", F.col(side).alias("id"), "n") for side in ("l_id", "r_id")]
            table = table.join(inside[0].unionByName(inside[1]).distinct(), ["lang", "id", "n"], "left_anti")
        table = table.select("lang", "phrase", F.col("n").alias("a"), "heads", "tails")
        kept = table if kept is None else kept.unionByName(table)
    kept = kept.join(broadcast_if_bounded(totals.withColumnRenamed("words", "n")), "lang")

    def cut(l: Column, i: Column) -> Column:
        r = F.get("tails", F.size("tails") - 1 - i)
        score = F.call_function("div", _whole(F.lit(1000)) * _whole(F.col("a")) * _whole(F.col("n")), _whole(l) * _whole(r))
        return F.struct(score.alias("score"), i.alias("words"), l.alias("l"), r.alias("r"))

    scored = kept.withColumn("cut", F.array_min(F.transform("heads", cut)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def mine_collocations(spark: SparkSession, source: str) -> DataFrame:
    return collocations(spark.read.parquet(table_path(source, "documents")))
