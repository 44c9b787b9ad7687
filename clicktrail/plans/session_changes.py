"""Publish what changed in the session table, run by run, as events reach the warehouse.

A run recomputes the users with newly loaded rows and compares their sessions with the stored ones.
The changed sessions are committed once under the run's number and then applied to the stored table.
A run that stops in between is started again: changes that were committed are applied, not worked
out anew, so none is lost or published twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT_CONFIG, JobConfig
from clicktrail.functions.time import ntz
from clicktrail.operators.common import dealt, for_users
from clicktrail.plans.build import build_tables, sessions_for, write_layout, write_layout_changes
from clicktrail.plans.workspace import run_dir
from clicktrail.sources.conform import Sources, load_sources, table_path
from clicktrail.sources.schemas import SESSION_ATTRS
from clicktrail.sources.store import TableStore

TABLE, CHANGES, APPLIED = "sessions_fct", "session_changes", "applied_runs"
# The loaded tables, with the columns that sessions are made of.
LOADED_TABLES = {"pageviews": ["event_id", "user_id", "time", "library", *SESSION_ATTRS],
                 "all_events": ["event_id", "user_id", "time", "event_table_name", "library"]}
ROWS_PER_TASK = 250_000


def number_by_run(rows: DataFrame, loads: DataFrame, cutoffs: list[datetime]) -> DataFrame:
    """Add ``run``: the first run that sees a row.  Run k sees what was loaded before ``cutoffs[k]``, and one
    more run sees everything.  Rows without a record of loading are there from the start."""
    run = F.lit(len(cutoffs))
    for k in reversed(range(len(cutoffs))):
        run = F.when(F.col("loaded_at") < ntz(cutoffs[k]), k).otherwise(run)
    first = loads.groupBy(F.col("event_id").alias("_id")).agg(F.min(run).alias("_run"))
    return (dealt(rows, rows.count(), ["event_id"], ROWS_PER_TASK).join(first, F.col("event_id") == F.col("_id"), "left")
            .withColumn("run", F.coalesce("_run", F.lit(0))).drop("_id", "_run"))


def changed_sessions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sessions that were added, removed or altered in any column, with ``change``; a removed one as it was.

    A session id names its user.  Joining on both keeps new sessions where their events were counted."""
    old = before.select(F.col("user_id").alias("_old_user"), F.col("session_id").alias("_old_id"), F.struct(*before.columns).alias("_old"))
    new = after.select(F.col("user_id").alias("_new_user"), F.col("session_id").alias("_new_id"), F.struct(*before.columns).alias("_new"))
    same = (F.col("_old_user") == F.col("_new_user")) & (F.col("_old_id") == F.col("_new_id"))
    change = F.when(F.col("_old_id").isNull(), "insert").when(F.col("_new_id").isNull(), "delete").otherwise("update")
    return (old.join(new, same, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(change.alias("change"), F.coalesce("_new", "_old").alias("_row")).select("change", "_row.*"))


def publish_run(sources: Sources, store: TableStore, run: int, cfg: JobConfig) -> None:
    """Bring the stored session table up to ``run`` and publish the changes; a finished run does nothing.

    ``store`` holds the loaded tables numbered by run, and keeps changes by session."""
    if store.batch_committed(APPLIED, run):
        return
    loaded = {t: store.read(t) for t in LOADED_TABLES}
    if run == 0:
        seen = sources.with_tables(**{t: rows.where("run = 0").drop("run") for t, rows in loaded.items()})
        sessions = sessions_for(seen, cfg).checkpoint()
        write_layout(store, TABLE, build_tables(seen, cfg, sessions).sessions_fct, sessions.count())
    else:
        stored = store.read(TABLE)
        if not store.batch_committed(CHANGES, run):
            new = [rows.where(F.col("run") == run).select("user_id") for rows in loaded.values()]
            store.write("users_stage", new[0].unionByName(new[1]).where("user_id is not null").distinct())
            users = store.read("users_stage")
            seen = sources.with_tables(**{t: for_users(rows.where(F.col("run") <= run).drop("run"), users) for t, rows in loaded.items()})
            after = build_tables(seen, cfg, materialize_sessions=True).sessions_fct
            changes = changed_sessions(for_users(stored, users), after)
            store.append_batch(CHANGES, changes.select(F.lit(run).alias("run"), "*"), run)
        changes = published(store).where(F.col("run") == run)
        write_layout_changes(store, TABLE, changes.where("change <> 'delete'").select(*stored.columns), changes.select("session_id"),
                             changes.count())
    store.append_batch(APPLIED, store.spark.range(1).select(F.lit(run).alias("run")), run)


def published(store: TableStore) -> DataFrame:
    """All changes so far: ``run``, ``change`` and the columns of the session table."""
    columns = store.read(TABLE).select(F.lit(0).alias("run"), F.lit("").alias("change"), "*")
    return store.read_batches(CHANGES, columns.schema)


def publish_session_changes(spark: SparkSession, source_dir: str, first_cutoff: datetime = datetime(2026, 3, 23),
                            daily_runs: int = 7, store: TableStore | None = None) -> DataFrame:
    """A first build, daily runs and one that sees everything; returns the published changes.

    Given the ``store`` of an earlier call that stopped, it goes on from there."""
    sources = load_sources(spark, source_dir)
    store = store or TableStore(spark, run_dir(spark, "publish_session_changes"), changes_key="session_id")
    cutoffs = [first_cutoff + timedelta(days=k) for k in range(daily_runs + 1)]
    loads = spark.read.parquet(table_path(source_dir, "event_loads"))
    for t, columns in LOADED_TABLES.items():
        if not store.exists(t):
            store.write(t, number_by_run(sources.raw(t).select(*columns), loads, cutoffs), folders_by=["run"])
    for run in range(len(cutoffs) + 1):
        publish_run(sources, store, run, DEFAULT_CONFIG)
    return published(store)
