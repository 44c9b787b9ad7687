"""Where jobs keep their stored tables.

Jobs write under the shared folder that the cluster names in ``spark.checkpoint.dir``, so
every executor can reach it and a lost executor loses nothing.  Each run takes a fresh
sub-folder; nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


class WorkspaceError(RuntimeError):
    pass


def shared_dir(spark: SparkSession) -> str:
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise WorkspaceError("set spark.checkpoint.dir to a folder that every executor can reach")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/clicktrail/{job}/run-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
