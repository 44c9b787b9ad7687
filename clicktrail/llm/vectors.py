"""Vectors of an Arrow batch as a numpy matrix, and the best rows of each query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_finite_vector(column: str) -> Column:
    """Neither null nor empty, and without null or non-finite components."""
    x = F.col(column)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    return x.isNotNull() & (F.size(x) > 0) & ~F.coalesce(bad, F.lit(True))


def of_usual_length(vectors: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """The tables without unusable vectors and without those of another length than most of the
    first table's (the shorter of equally frequent lengths), since no inner product joins the two."""
    usable = [table.where(is_finite_vector("embedding")) for table in (vectors, *others)]
    length = usable[0].agg(F.mode(F.size("embedding"), True)).first()[0] or 0
    return [table.where(F.size("embedding") == length) for table in usable]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows as doubles; all must be as long as the first."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def best_rows(scored: DataFrame, k: int, *more: str) -> DataFrame:
    """The k best of the scored pairs (query_id, vec_id, score) of each query, with their rank; ties
    go to the smaller vec_id.  ``more`` names further columns to keep."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score", *more))


def top_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best scores, best first; ties go to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]
