"""Pass the event stream on with each event id exactly once.

Structured Streaming's deduplication keeps every id seen in the checkpointed state store,
so a repeat is dropped however late it comes; the Parquet file sink commits each batch in
its own log, so a restart from the checkpoint neither loses nor repeats an event.  Without a
watermark the state grows with the number of distinct ids; use the RocksDB state store
provider (``spark.sql.streaming.stateStore.providerClass``) to keep it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def deduplicated(events: DataFrame, key: str = "event_id") -> DataFrame:
    return events.dropDuplicates([key])


def dedupe_to_table(events: DataFrame, table_path: str, checkpoint: str,
                    key: str = "event_id") -> StreamingQuery:
    """Append each new event id once to the Parquet table at ``table_path``.

    Runs until the landed input is consumed (``availableNow``); start it again to go on.
    """
    return (deduplicated(events, key).writeStream.format("parquet")
            .option("path", table_path).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())
