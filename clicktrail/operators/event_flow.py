"""Which event follows which within a session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.time import floor_div, micros

CHUNK_SECONDS = 3_600


def event_flow(events: DataFrame) -> DataFrame:
    """Steps from event to event in each session, with how often they occur, in how many sessions, their
    share among all steps from the same event and the mean time between the two.

    A step into a session's first event has no ``from_event``, one out of its last no ``to_event``.
    Events of one session that name different sources are followed apart.  A long session is sorted
    hour by hour; only the last event of each hour is carried into the next.  ``events`` is read
    twice, so pass a stored table.
    """
    session = ["event_source", "session_id"]
    hour = [*session, "hour"]
    at = micros("event_time")
    event = F.struct(at.alias("at"), "event_id", "event_name")
    rows = (events.where("session_id is not null")
            .select(*session, floor_div(at, CHUNK_SECONDS * 1_000_000).alias("hour"), event.alias("event")))
    hours = rows.groupBy(*hour).agg(F.max("event").alias("last"))
    in_order = Window.partitionBy(*session).orderBy("hour")
    hours = (hours.withColumn("carried", F.lag("last").over(in_order))
             .withColumn("ends", F.lead("hour").over(in_order).isNull())
             .select(*[F.col(c).alias(f"_{c}") for c in hour], "last", "carried", "ends"))
    placed = rows.join(hours, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in hour])
    before = F.coalesce(F.lag("event").over(Window.partitionBy(*hour).orderBy("event")), "carried")
    steps = placed.withColumn("before", before).select(
        *session, F.col("before.event_name").alias("from_event"), F.col("event.event_name").alias("to_event"),
        (F.col("event.at") - F.col("before.at")).alias("micros"))
    exits = hours.where("ends").select(
        F.col("_event_source").alias("event_source"), F.col("_session_id").alias("session_id"),
        F.col("last.event_name").alias("from_event"), F.lit(None).cast("string").alias("to_event"),
        F.lit(None).cast("long").alias("micros"))
    step = ["event_source", "from_event", "to_event"]
    counts = (steps.unionByName(exits).groupBy(*step, "session_id").agg(F.count("*").alias("n"), F.sum("micros").alias("micros"))
              .groupBy(*step).agg(F.sum("n").alias("transitions"), F.count("*").alias("sessions"), F.sum("micros").alias("micros")))
    of_event = F.sum("transitions").over(Window.partitionBy("event_source", "from_event"))
    return counts.select(*step, "transitions", "sessions", (F.col("transitions") / of_event).alias("share"),
                         (F.col("micros") / F.col("transitions") / 1e6).alias("mean_seconds"))
