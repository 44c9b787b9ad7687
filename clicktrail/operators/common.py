"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task; larger ones fall back to a shuffled join.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Above the limit the frame is returned
    unmarked and the planner shuffles both sides instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def dealt(df: DataFrame, rows: int, keys: list, rows_per_task: int) -> DataFrame:
    """Deal the rows of a large input out by ``keys`` to tasks of bounded size; a small one stays as it is.

    ``rows`` is their number, or an upper bound of it.
    """
    if rows <= 10 * rows_per_task:
        return df
    return df.repartition(-(-rows // rows_per_task), *keys)


def dedupe_by_key(df: DataFrame, key: str | list[str] = "event_id", exact_copies: bool = True) -> DataFrame:
    """Keep one row per key value; rows sharing a key are copies, so any one may be kept.

    With ``exact_copies`` (repeats are whole-row copies, as re-synced tracker rows are) this
    is a whole-row ``distinct``: a hash aggregate on the row with a map-side partial step, so
    even a row repeated in a large share of the input collapses before the shuffle.
    Otherwise ``dropDuplicates`` on the key keeps an arbitrary row per key (a sort-based
    aggregate when other columns are strings).
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.distinct() if exact_copies else df.dropDuplicates(keys)


# Largest user set broadcast when restricting a table to some users.
USER_SET_BROADCAST_LIMIT = 1_000_000


def _user_set(users: DataFrame) -> DataFrame:
    u = users.select(F.col(users.columns[0]).alias("_active_user"))
    return broadcast_if_bounded(u, USER_SET_BROADCAST_LIMIT)


def for_users(df: DataFrame, users: DataFrame, column: str = "user_id") -> DataFrame:
    """Rows of ``df`` whose user is in ``users`` (a one-column frame); NULL matches NULL.

    A user set of checked, bounded size is broadcast, so a heavy user's rows are filtered
    where they are read instead of meeting in one shuffle partition.
    """
    u = _user_set(users)
    return df.join(u, df[column].eqNullSafe(u["_active_user"]), "left_semi")


def without_users(df: DataFrame, users: DataFrame, column: str = "user_id") -> DataFrame:
    """Rows of ``df`` whose user is not in ``users``; NULL matches NULL."""
    u = _user_set(users)
    return df.join(u, df[column].eqNullSafe(u["_active_user"]), "left_anti")


def sequence_number(df: DataFrame, key: list[str], time_col: str, tiebreak: str,
                    out: str = "seq", chunk_seconds: int = 3_600) -> DataFrame:
    """Number rows from 1 within ``key`` by ``time_col`` (NULL last), then ``tiebreak``.

    Equivalent to ``row_number()`` over ``partitionBy(key)``, but the window runs over
    ``key`` plus a time chunk so that one heavy key does not sort in a single task; per-chunk
    row counts (one small row per key and chunk) give each chunk's starting offset.
    """
    from pyspark.sql import Window

    from clicktrail.functions.time import floor_div, micros

    chunk_us = chunk_seconds * 1_000_000
    keyed = df.withColumn("_chunk", F.coalesce(floor_div(micros(time_col), chunk_us),
                                               F.lit(2**62).cast("long")))
    parts = [*key, "_chunk"]
    w = Window.partitionBy(*parts).orderBy(F.col(time_col).asc_nulls_last(), F.col(tiebreak))
    local = keyed.withColumn("_local", F.row_number().over(w))
    counts = local.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"))
    wc = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(wc), F.lit(0))).drop("_n")
    joined = local.join(offsets, [local[c].eqNullSafe(offsets[c]) for c in parts], "inner")
    for c in parts:
        joined = joined.drop(offsets[c])
    return (joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_chunk", "_local", "_offset"))
