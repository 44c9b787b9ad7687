"""Stored tables on plain Parquet with atomic replacement.

A table is a folder of versions.  Every write goes to a new version folder, and a version
counts only once the write job has committed it (Spark's ``_SUCCESS`` marker).  Readers take
the newest committed version.  So a table is replaced only after its new rows are complete,
a reader never sees half a write, a job may read a table and write its next version in the
same plan, and a run that dies part way is simply run again.

Between versions, a run may store only what changed: the new rows of some users, and the list of
these users, whose older rows no longer count.  Such changes lie in folders of their own beside the
version, are committed the same way and are resolved when the table is read.  ``compact`` writes the
resolved rows as the next version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from clicktrail.operators.common import USER_SET_BROADCAST_LIMIT

_MARKER = "_SUCCESS"
# Columns of stored changes: true in rows that only name a user whose older rows are replaced, and the
# time-ordered name of the run that stored the row.
_REPLACES, _RUN = "_replaces", "_run"


class TableStore:
    """Tables under one folder; changes replace all rows that share a value of ``changes_key``."""

    def __init__(self, spark: SparkSession, root: str, changes_key: str = "user_id"):
        self.spark = spark
        self.changes_key = changes_key
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _candidates(self, name: str, kind: str = "v") -> list:
        d = self._Path(self.table_dir(name))
        if not self._fs.exists(d):
            return []
        dirs = [st.getPath() for st in self._fs.listStatus(d)
                if st.isDirectory() and st.getPath().getName().startswith(kind)]
        return sorted(dirs, key=lambda p: p.getName()[1:])

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        return [p.toString() for p in self._candidates(name) if self._fs.exists(self._Path(p, _MARKER))]

    def current_path(self, name: str) -> str | None:
        """The newest committed version: one listing, then markers checked newest first."""
        for p in reversed(self._candidates(name)):
            if self._fs.exists(self._Path(p, _MARKER)):
                return p.toString()
        return None

    def changes(self, name: str) -> list[str]:
        """Committed changes since the current version, oldest first."""
        current = self.current_path(name)
        since = current.rsplit("/", 1)[1][1:] if current else ""
        return [p.toString() for p in self._candidates(name, "c")
                if p.getName()[1:] > since and self._fs.exists(self._Path(p, _MARKER))]

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        stored = self.spark.read.parquet(path)
        changes = self.changes(name)
        return self._resolved(stored, changes) if changes else stored

    def read_all(self, name: str) -> DataFrame:
        """The rows of a table with those that later changes replaced, which is cheaper than ``read``."""
        stored = self.spark.read.parquet(self.current_path(name))
        changes = self.changes(name)
        if not changes:
            return stored
        later = self.spark.read.schema(StructType([*stored.schema, StructField(_REPLACES, BooleanType())])).parquet(*changes)
        return stored.unionByName(later.where(~F.col(_REPLACES)).drop(_REPLACES))

    def _resolved(self, stored: DataFrame, changes: list[str]) -> DataFrame:
        """The stored rows and those of all changes, without rows that a later change replaces.

        All changes are one scan; each row carries its run, so nothing is read off file names row by row
        (except in changes stored before rows had it).  The list of replaced users has one row for each; it is broadcast if
        their number, which the changes' names carry, allows it.  So a heavy user's rows are filtered
        where they are read.
        """
        key = self.changes_key
        marks = [StructField(_REPLACES, BooleanType()), StructField(_RUN, StringType())]
        later = (self.spark.read.schema(StructType([*stored.schema, *marks])).parquet(*changes)
                 .withColumn(_RUN, F.coalesce(_RUN, F.regexp_extract("_metadata.file_path", r"/c([0-9]+-[0-9a-f]+)-[0-9]+/[^/]*$", 1))))
        replaced = later.where(_REPLACES).groupBy(F.col(key).alias("_key")).agg(F.max(_RUN).alias("_last"))
        rows = stored.withColumn(_RUN, F.lit("")).unionByName(later.where(~F.col(_REPLACES)).drop(_REPLACES))
        if sum(int(path.rsplit("-", 1)[1]) for path in changes) <= USER_SET_BROADCAST_LIMIT:
            replaced = F.broadcast(replaced)
        found = rows.join(replaced, F.col(key).eqNullSafe(F.col("_key")), "left")
        return found.where(F.col("_last").isNull() | (F.col(_RUN) >= F.col("_last"))).select(*stored.columns)

    def _new_version(self, name: str, kind: str = "v") -> str:
        return f"{self.table_dir(name)}/{kind}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write(self, name: str, df: DataFrame, spread_by: list[str] | None = None,
              sort_by: list[str] | None = None, folders_by: list[str] | None = None, files: int = 0) -> str:
        """Write ``df`` as the next version of ``name`` and return its folder.

        ``spread_by`` hash-distributes rows so all rows of a key land in one file;
        ``sort_by`` orders rows inside each file (NULLs first), which keeps Parquet row-group
        statistics tight for data skipping on those columns; ``folders_by`` keeps rows apart in
        one folder per value.  A large table is spread over ``files`` files, so that no task has to sort
        too many rows; otherwise Spark chooses their number.
        """
        path = self._new_version(name)
        _laid_out(df, spread_by, sort_by, files).write.mode("errorifexists").partitionBy(*(folders_by or [])).parquet(path)
        return path

    def write_changes(self, name: str, rows: DataFrame, replaced: DataFrame, spread_by: list[str] | None = None,
                      sort_by: list[str] | None = None, files: int = 0) -> str:
        """Let ``rows`` take the place of all rows of the users in ``replaced`` (one column; NULL is one
        of them).  Only these rows and users are written, in one job, so both count at once."""
        users = replaced.select(F.col(replaced.columns[0]).alias(self.changes_key)).distinct()
        changed = (rows.withColumn(_REPLACES, F.lit(False))
                   .unionByName(users.withColumn(_REPLACES, F.lit(True)), allowMissingColumns=True))
        version = self._new_version(name, "c")
        path = f"{version}-{users.count()}"
        changed = _laid_out(changed, spread_by, sort_by, files).withColumn(_RUN, F.lit(version.rsplit("/c", 1)[1]))
        changed.write.mode("errorifexists").parquet(path)
        return path

    def compact(self, name: str, spread_by: list[str] | None = None, sort_by: list[str] | None = None,
                rows_per_file: int = 1_000_000) -> bool:
        """Write a table that has changes as its next version; returns whether it had any."""
        if not self.changes(name):
            return False
        rows = self.spark.read.parquet(self.current_path(name)).count()
        self.write(name, self.read(name), spread_by, sort_by, files=-(-rows // rows_per_file))
        return True

    def append_batch(self, name: str, df: DataFrame, batch_id: int) -> bool:
        """Add the rows of one stream micro-batch to an append-only table, exactly once.

        Each batch goes to its own folder; a batch already committed (a replay after a
        restart) is skipped.  Returns whether rows were written.
        """
        if self.batch_committed(name, batch_id):
            return False
        path = f"{self.table_dir(name)}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return True

    def _batch_dirs(self, name: str) -> dict[int, str]:
        d = self._Path(self.table_dir(name))
        out: dict[int, str] = {}
        if not self._fs.exists(d):
            return out
        for st in self._fs.listStatus(d):
            p = st.getPath()
            n = p.getName()
            if st.isDirectory() and n.startswith("b") and self._fs.exists(self._Path(p, _MARKER)):
                out.setdefault(int(n[1:13]), p.toString())
        return out

    def batch_committed(self, name: str, batch_id: int) -> bool:
        found = self._fs.globStatus(self._Path(f"{self.table_dir(name)}/b{batch_id:012d}-*/{_MARKER}"))
        return found is not None and len(found) > 0

    def read_batches(self, name: str, schema) -> DataFrame:
        """All committed batches of an append-only table (empty with ``schema`` if none)."""
        paths = sorted(self._batch_dirs(name).values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def row_count(self, name: str) -> int:
        return self.read(name).count()


# Up to this many files, Spark's own number of tasks serves.
_FEW_FILES = 10


def _laid_out(df: DataFrame, spread_by: list[str] | None, sort_by: list[str] | None, files: int) -> DataFrame:
    if spread_by:
        df = df.repartition(*([files] if files > _FEW_FILES else []), *[F.col(c) for c in spread_by])
    if sort_by:
        df = df.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in sort_by])
    return df


def upsert_by_key(existing: DataFrame, batch: DataFrame, key: list[str] | str) -> DataFrame:
    """Batch rows replace stored rows with the same key; new keys are added; others stay."""
    keys = [key] if isinstance(key, str) else list(key)
    kept = existing.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch.select(*existing.columns))
