"""Streams of raw tracker files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.sources.schemas import RAW_SCHEMAS


def read_landing(spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files of one raw table in arrival (modification time) order.

    The schema is declared, never inferred; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)
