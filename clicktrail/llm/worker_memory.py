"""Hand memory back to the system after Python work.

A Python worker outlives its tasks and keeps the memory that it once used, which then lacks in
other workers and in the JVM beside it.
"""

from __future__ import annotations

import ctypes
import inspect
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

ARROW_BATCH = "4m"


def bound_batches(spark: SparkSession) -> None:
    """Let this session send rows to Python workers in Arrow batches of about 4 MB (a larger row stands
    alone).  The default of 64 MB is held several times over: in the JVM, on the way and in the worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH)


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def _released(result: pa.Table) -> pa.Table:
    release_memory()
    return result


def per_group(function: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """The same function of one or two Arrow tables; unused memory is released after every group."""
    if len(inspect.signature(function).parameters) == 2:
        return lambda left, right: _released(function(left, right))
    return lambda table: _released(function(table))


def per_task(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """The same function of a task's batches; unused memory is released at the end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()
    return run
