"""Delivery order of raw rows: late arrivals and the collection window.

Arrival order is the order rows were delivered: by file (modification time, then path) and
by row position inside the file, read from Spark's hidden ``_metadata`` column.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.time import ntz, seconds_between

# Rows per block when carrying the running maximum across a file.
ARRIVAL_BLOCK_ROWS = 100_000


def with_arrival(df: DataFrame) -> DataFrame:
    """Add ``arrival_file``, ``arrival_file_time`` and ``arrival_row`` from the file metadata."""
    return df.select("*", F.col("_metadata.file_path").alias("arrival_file"),
                     F.col("_metadata.file_modification_time").alias("arrival_file_time"),
                     F.col("_metadata.row_index").alias("arrival_row"))


def late_arrivals(raw_events: DataFrame, block_rows: int = ARRIVAL_BLOCK_ROWS) -> DataFrame:
    """Rows delivered after a row with a later event time, and by how much they trail it.

    For each row, ``latest_time_before`` is the latest time among all rows delivered before
    it; a row is late when its own time is earlier, and ``seconds_late`` is the difference.

    The running maximum is carried in three levels so that no task sees the whole log: rows
    within a block of ``block_rows`` (a window per block), blocks within a file (a window per
    file over one summary row per block), and files across the log (one ordered window over
    one summary row per file).
    """
    a = with_arrival(raw_events)
    a = a.withColumn("_block", F.floor(F.col("arrival_row") / F.lit(block_rows)).cast("long"))
    file_key = ["arrival_file_time", "arrival_file"]
    block_key = file_key + ["_block"]
    w = (Window.partitionBy(*block_key).orderBy("arrival_row")
         .rowsBetween(Window.unboundedPreceding, -1))
    a = a.withColumn("_local_max", F.max("time").over(w))

    blocks = a.groupBy(*block_key).agg(F.max("time").alias("_block_max"))
    in_file = Window.partitionBy(*file_key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before_in_file", F.max("_block_max").over(in_file))

    files = blocks.groupBy(*file_key).agg(F.max("_block_max").alias("_file_max"))
    across = Window.orderBy(*file_key).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(*file_key, F.max("_file_max").over(across).alias("_before_file"))

    blocks = (blocks.join(files, file_key, "inner")
              .select(*block_key, F.greatest("_before_in_file", "_before_file").alias("_before_block")))
    j = a.join(blocks, block_key, "inner")
    latest = F.greatest(F.col("_local_max"), F.col("_before_block"))
    return (j.withColumn("latest_time_before", latest)
            .where(F.col("time") < F.col("latest_time_before"))
            .select("event_id", "user_id", "event_table_name", "library", "time", "arrival_file",
                    "arrival_row", "latest_time_before",
                    seconds_between("time", "latest_time_before").alias("seconds_late")))


def classify_collection_window(raw_events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Add ``reason``: 'missing' for no time, 'early' before ``start``, 'late' at or after
    ``end``, NULL inside the window."""
    t = F.col("time")
    lo = ntz(start)
    hi = ntz(end)
    return raw_events.withColumn(
        "reason", F.when(t.isNull(), F.lit("missing")).when(t < lo, F.lit("early")).when(t >= hi, F.lit("late")))
