"""Keep the analytics tables current as raw files arrive.

Every micro-batch is first appended, exactly once per batch id, to a stored copy of the raw
rows received so far.  The users appearing in the batch (NULL as one value) then have their
rows recomputed from their whole stored history and replaced, as in an incremental refresh;
only those rows are written.
A user's rows depend only on that user's events and pageviews, so once the stream is drained
the tables equal a full build over everything received.  The checkpoint records consumed
files; after a stop the query resumes there, and a replayed batch is not appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.config import JobConfig
from clicktrail.operators.common import for_users
from clicktrail.operators.sessionize import derived_sessions
from clicktrail.plans.refresh import COMPACT_AFTER, initialize_tables, replace_users
from clicktrail.sources.conform import Sources, conform
from clicktrail.sources.schemas import ALL_EVENTS, PAGEVIEWS
from clicktrail.sources.store import TableStore


def _start(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _batch_users(store: TableStore, batch: DataFrame) -> DataFrame:
    store.write("batch_users_stage", batch.select("user_id").distinct())
    return store.read("batch_users_stage")


def refresh_on_arrival(events: DataFrame, sources: Sources, store: TableStore, cfg: JobConfig,
                       checkpoint: str) -> StreamingQuery:
    """Maintain events_fct, sessions_fct and users_dim from a stream of raw events.

    Pageviews, users and the per-event tables are read whole from ``sources``; the event log
    is what has arrived on the stream.
    """
    initialize_tables(sources, store, cfg)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append_batch("received_all_events", batch, batch_id)
        received = store.read_batches("received_all_events", ALL_EVENTS)
        users = _batch_users(store, batch)
        replace_users(sources.with_tables(all_events=received), store, users, users, cfg)

    return _start(events, handle, checkpoint)


def sessionize_on_arrival(pageviews: DataFrame, store: TableStore, cfg: JobConfig,
                          checkpoint: str) -> StreamingQuery:
    """Maintain the derived sessions table from a stream of raw pageviews.

    A late pageview can merge two sessions or split one; the user's sessions are rebuilt
    from all their pageviews, so no stale session id remains.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append_batch("received_pageviews", batch, batch_id)
        received = store.read_batches("received_pageviews", PAGEVIEWS)
        users = _batch_users(store, batch)
        fresh = derived_sessions(conform(for_users(received, users), "pageviews"), cfg.gaps)
        layout = {"spread_by": ["session_id"], "sort_by": ["session_start_time"]}
        if not store.exists("derived_sessions"):
            store.write("derived_sessions", fresh, **layout)
            return
        store.write_changes("derived_sessions", fresh, users, **layout)
        if len(store.changes("derived_sessions")) >= COMPACT_AFTER:
            store.compact("derived_sessions", **layout)

    return _start(pageviews, handle, checkpoint)


# Columns of the combined event and pageview stream; ``kind`` tells the two apart.
_COMBINED = ["kind", *[f.name for f in PAGEVIEWS.fields], "event_table_name"]


def combine_streams(events: DataFrame, pageviews: DataFrame) -> DataFrame:
    """One stream of both raw tables, so that one checkpoint covers both."""
    ev = events.withColumn("kind", F.lit("event"))
    pv = pageviews.withColumn("kind", F.lit("pageview"))
    return ev.unionByName(pv, allowMissingColumns=True).select(*_COMBINED)


def events_fct_on_arrival(events: DataFrame, pageviews: DataFrame, sources: Sources, store: TableStore,
                          cfg: JobConfig, checkpoint: str) -> StreamingQuery:
    """Maintain events_fct (and the session tables it needs) from streams of raw events and
    pageviews: repeats are dropped across batches and late pageviews update sessions."""
    initialize_tables(sources, store, cfg)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ev = batch.where(F.col("kind") == "event").select(*[f.name for f in ALL_EVENTS.fields])
        pv = batch.where(F.col("kind") == "pageview").select(*[f.name for f in PAGEVIEWS.fields])
        store.append_batch("received_all_events", ev, batch_id)
        store.append_batch("received_pageviews", pv, batch_id)
        received = sources.with_tables(all_events=store.read_batches("received_all_events", ALL_EVENTS),
                                       pageviews=store.read_batches("received_pageviews", PAGEVIEWS))
        users = _batch_users(store, batch)
        replace_users(received, store, users, users, cfg)

    return _start(combine_streams(events, pageviews), handle, checkpoint)
