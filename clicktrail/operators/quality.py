"""Data-quality checks: NULL keys, repeated keys, declared tests and source freshness.

Checks report; they never stop a build.  Each test is one aggregate over the table.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import ntz, seconds_between


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, unchanged and with repeats."""
    return df.where(F.col(column).isNull())


def duplicates(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` carried by more than one row, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1))


def key_tests(df: DataFrame, table: str, column: str, tests=("not_null", "unique")) -> DataFrame:
    """``not_null`` and/or ``unique`` results for one column, one row per test.

    ``failures`` is the number of NULL rows, or of distinct values occurring more than once.
    """
    rows = []
    if "not_null" in tests:
        rows.append(df.agg(F.count_if(F.col(column).isNull()).alias("failures"))
                    .select(F.lit("not_null").alias("test"), "failures"))
    if "unique" in tests:
        rows.append(duplicates(df, column).agg(F.count(F.lit(1)).alias("failures"))
                    .select(F.lit("unique").alias("test"), "failures"))
    out = reduce(DataFrame.unionByName, rows)
    return out.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "test",
                      F.col("failures").cast("long").alias("failures"),
                      F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))


def run_tests(specs: list[tuple[DataFrame, str, str, tuple[str, ...]]]) -> DataFrame:
    """Union of ``key_tests`` for (frame, table, column, tests) specs."""
    return reduce(DataFrame.unionByName, [key_tests(df, t, c, tests) for df, t, c, tests in specs])


def freshness(df: DataFrame, table: str, time_col: str, as_of: datetime,
              warn_after: timedelta = timedelta(days=1)) -> DataFrame:
    """Newest time of a source, its age at ``as_of`` and 'pass' or 'warn'.

    A table without any time warns; times after ``as_of`` give negative ages and pass.
    """
    as_of_col = ntz(as_of)
    limit = warn_after.total_seconds()
    newest = df.agg(F.max(time_col).alias("newest_time"))
    age = seconds_between("newest_time", as_of_col)
    return newest.select(
        F.lit(table).alias("source_table"), "newest_time", age.alias("age_seconds"),
        F.when(age <= F.lit(limit), F.lit("pass")).otherwise(F.lit("warn")).alias("status"))
