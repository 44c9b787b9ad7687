"""Running daily counts of funnel events and of their distinct users.

Exact distinct counts are not a streaming aggregate, so each count is a deduplication
followed by a count: event ids for ``events``, (date, name, user) triples for ``users``.
Both run as checkpointed streaming queries in complete mode; each batch's totals (one row
per date and event name) are stored as a new table version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.config import Funnel
from clicktrail.sources.store import TableStore


def _funnel_rows(events: DataFrame, funnel: Funnel) -> DataFrame:
    return (events.where(F.col("time").isNotNull() & F.col("event_table_name").isin(funnel.names))
            .select("event_id", "user_id", F.to_date("time").alias("event_date"),
                    F.col("event_table_name").alias("event_name")))


def _store_each_batch(store: TableStore, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        store.write(name, batch.coalesce(1))
    return write


def start_daily_funnel_counts(events: DataFrame, funnel: Funnel, store: TableStore,
                              checkpoint_root: str) -> list[StreamingQuery]:
    """Start the two counting queries over a stream of raw events; they stop when drained."""
    rows = _funnel_rows(events, funnel)
    event_counts = (rows.dropDuplicates(["event_id"]).groupBy("event_date", "event_name")
                    .agg(F.count(F.lit(1)).alias("events")))
    user_counts = (rows.where(F.col("user_id").isNotNull())
                   .dropDuplicates(["event_date", "event_name", "user_id"])
                   .groupBy("event_date", "event_name").agg(F.count(F.lit(1)).alias("users")))
    out = []
    for name, df in (("daily_event_counts", event_counts), ("daily_user_counts", user_counts)):
        out.append(df.writeStream.outputMode("complete").foreachBatch(_store_each_batch(store, name))
                   .option("checkpointLocation", f"{checkpoint_root}/{name}")
                   .trigger(availableNow=True).start())
    return out


def daily_funnel_counts(store: TableStore) -> DataFrame:
    """The latest totals: ``event_date, event_name, events, users``."""
    ev = store.read("daily_event_counts")
    us = store.read("daily_user_counts") if store.exists("daily_user_counts") else None
    if us is None:
        return ev.withColumn("users", F.lit(0).cast("long"))
    return (ev.join(us, ["event_date", "event_name"], "left")
            .select("event_date", "event_name", F.col("events").cast("long").alias("events"),
                    F.coalesce("users", F.lit(0)).cast("long").alias("users")))
