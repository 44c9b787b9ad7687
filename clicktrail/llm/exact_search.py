"""Exact search for the highest integer inner products, by branch and bound over columns.

Candidates lie in blocks, stored dimension by dimension.  A search adds up the inner product
over a few dimensions at a time.  What the other dimensions can still add is at most the product
of the remaining norms (Cauchy-Schwarz), so candidates whose best case is below the worst case
of k others are dropped, and the survivors are compacted before the next dimensions are read.

Sums below 2^53 are exact as doubles.  Where a block may exceed that, the bounds allow for rounding
and the last survivors are scored again in whole numbers of any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.vectors import best_rows, matrix, of_usual_length, top_of
from clicktrail.sources.conform import table_path

SCALE = 256
NEIGHBOURS = 5
QUERY_EVERY = 50
DIMENSIONS_AT_ONCE = 16
CANDIDATES_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 4_096
EXACT_DOUBLE = 2.0 ** 53
LONG = 2 ** 63


def _norms_left(columns: np.ndarray, steps: list[int]) -> np.ndarray:
    """The norm of each vector over the dimensions from every step on."""
    squares = np.add.reduceat(columns ** 2, steps, axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])


def search_block(queries: np.ndarray, query_ids: np.ndarray, columns: np.ndarray, ids: np.ndarray, k: int,
                 step: int = DIMENSIONS_AT_ONCE) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each query, the positions of its k best candidates and their scores.  ``columns`` holds
    one row per dimension; all numbers are whole."""
    steps = list(range(0, len(columns), step))
    left, query_left = _norms_left(columns, steps), _norms_left(queries.T, steps)
    exact = np.abs(columns).max(initial=0) * np.abs(queries).max(initial=0) * len(columns) < EXACT_DOUBLE
    rounding = np.zeros(len(queries)) if exact else 1e-13 * len(columns) * left[0].max(initial=0) * query_left[0]
    first = queries[:, :step] @ columns[:step]
    found, scores = [], []
    for q, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[q])
        total = first[q][alive]
        for s, start in enumerate(steps[1:], 1):
            if len(alive) > k:
                slack = left[s][alive] * (query_left[s][q] * (1 + 1e-9)) + rounding[q]
                keep = np.flatnonzero(total + slack >= _least_of_best(total - slack, k))
                alive, total = alive[keep], total[keep]
            total = total + query[start:start + step] @ columns[start:start + step][:, alive]
        if not exact:
            keep = np.flatnonzero(total + rounding[q] >= _least_of_best(total - rounding[q], k))
            alive, total = alive[keep], _whole_scores(query, columns[:, alive[keep]])
        best = top_of(total, ids[alive], k)
        found.append(alive[best])
        scores.append(total[best].astype(np.int64))
    return found, scores


def _least_of_best(scores: np.ndarray, k: int) -> float:
    """The k-th best score.  Those beyond a long count alike, so none of them is better."""
    return min(np.partition(scores, len(scores) - k)[len(scores) - k], float(LONG)) if len(scores) > k else -np.inf


def _whole_scores(query: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Inner products in whole numbers; one beyond a long becomes the greatest or least long."""
    whole = [int(x) for x in query]
    return np.array([min(max(sum(a * int(b) for a, b in zip(whole, v)), 1 - LONG), LONG - 1) for v in columns.T], np.int64)


def _search(candidates: pa.Table, queries: pa.Table, k: int, scale: int) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not candidates.num_rows or not queries.num_rows:
        return pa.table([pa.array([], pa.int64())] * 3, names=names)
    ids, query_ids = (t["vec_id"].to_numpy() for t in (candidates, queries))
    rows, asked = (np.floor(matrix(t["embedding"]) * scale) for t in (candidates, queries))
    found, scores = search_block(asked, query_ids, np.ascontiguousarray(rows.T), ids, k)
    sizes = [len(f) for f in found]
    return pa.table([np.repeat(query_ids, sizes), ids[np.concatenate(found)], np.concatenate(scores)], names=names)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, scale: int = SCALE) -> DataFrame:
    """For each query its k rows with the highest score, other than itself: query_id, rank (from
    1), vec_id, score.

    Components x count as floor(scale * x).  Ties go to the smaller vec_id; scores beyond a long
    count as its greatest or least value.  Vectors that are null, hold null or non-finite components
    or have an unusual length take no part, nor do rows without a vec_id.  Repeated rows count each by
    itself, except that a query never finds rows of its own vec_id.  Both tables (vec_id,
    embedding) are cut into blocks, and every pair of blocks is searched by itself.
    """
    def blocks(table: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
        n = max(1, -(-table.count() // rows))
        return table.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name)), n

    named = [table.where("vec_id is not null") for table in (vectors, queries)]
    valid, wanted = of_usual_length(*named)
    candidates, n = blocks(valid, CANDIDATES_PER_BLOCK, "block")
    asked, m = blocks(wanted.dropDuplicates(["vec_id"]), QUERIES_PER_BLOCK, "asked")
    candidates = candidates.withColumn("asked", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1))))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1))))
    found = (candidates.groupBy("block", "asked").cogroup(asked.groupBy("block", "asked"))
             .applyInArrow(lambda rows, wanted: _search(rows, wanted, k, scale), "query_id long, vec_id long, score long"))
    return best_rows(found, k)


def nearest_by_integer_score(spark: SparkSession, source: str) -> DataFrame:
    vectors = spark.read.parquet(table_path(source, "embeddings")).select("vec_id", "embedding")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
