"""What people do over time: ordered funnels, credit for campaigns, and retention.

Each job sorts a person's events once and carries what it needs along in running windows.  Nothing
pairs the events of a person with each other, so a person with many events costs a longer sort (which
spills to disk) and no more.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.time import micros_between, seconds_between

CAMPAIGN = ["session_utm_source", "session_utm_medium", "session_utm_campaign"]


def ordered_funnel(events: DataFrame, steps: list[str], within: timedelta = timedelta(days=7)) -> DataFrame:
    """How far each person gets through ``steps`` when they must follow each other.

    ``events`` holds user_id, event_name and event_time.  A chain has one event for each of the first
    k steps, at times that never decrease, the last at most ``within`` after the first.  Per person with
    a first step: the length of the longest chain (``furthest_step``), the earliest time at which
    such a chain starts and the earliest at which it is then complete, and the seconds between.

    From the last event backwards, every event learns the earliest way on: the next step's first event
    at or after it, with that event's own way on.
    """
    step = reduce(lambda known, k: known.when(F.col("event_name") == steps[k], k + 1), range(1, len(steps)),
                  F.when(F.col("event_name") == steps[0], 1))
    rows = (events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & F.col("event_name").isin(steps))
            .select("user_id", "event_time", step.alias("step")).distinct())
    later = (Window.partitionBy("user_id").orderBy(F.desc("event_time"), F.desc("step"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    way = F.array().cast("array<timestamp_ntz>")
    for k in range(len(steps), 1, -1):
        own = F.when(F.col("step") == k, F.concat(F.array("event_time"), way))
        rows = rows.withColumn(f"_from_{k}", F.last(own, ignorenulls=True).over(later))
        way = F.coalesce(f"_from_{k}", F.array().cast("array<timestamp_ntz>"))
    limit = int(within.total_seconds() * 1_000_000)
    reached = F.filter(way, lambda t: micros_between("event_time", t) <= limit)
    best = (rows.where("step = 1").withColumn("_times", F.concat(F.array("event_time"), reached))
            .groupBy("user_id").agg(F.min(F.struct((-F.size("_times")).alias("shorter"), F.col("event_time").alias("entry"),
                                                   F.element_at("_times", -1).alias("reached"))).alias("_best")))
    return best.select("user_id", (-F.col("_best.shorter")).cast("int").alias("furthest_step"), F.col("_best.entry").alias("entry_time"),
                       F.col("_best.reached").alias("reached_time"), seconds_between("_best.entry", "_best.reached").alias("seconds_taken"))


def campaign_credit(conversions: DataFrame, sessions: DataFrame, names: list[str]) -> DataFrame:
    """Credit each conversion to the campaigns of all earlier sessions of its person.

    ``conversions`` holds user_id, event_name (one of ``names``) and event_time; ``sessions`` user_id,
    session_id, session_start_time and the campaign columns.  ``last_touch`` gives a conversion to the
    latest session that started by then (ties: the smaller session_id), ``linear_credit`` an equal
    share to every one.  Conversions without such a session credit a row with ``has_touch`` false.

    Forwards in time, a running count tells each conversion how many sessions share it.  Backwards, a
    running sum of the shares tells each session what it gets from all later conversions.
    """
    usable = F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    touches = sessions.where("user_id is not null").select(
        "user_id", F.col("session_start_time").alias("time"), F.lit(0).alias("kind"), "session_id",
        F.struct(*CAMPAIGN).alias("campaign"), F.lit(None).cast("string").alias("event_name"))
    asked = conversions.where(usable).select("user_id", F.col("event_time").alias("time"), F.lit(1).alias("kind"), "event_name")
    person = Window.partitionBy("user_id")
    forwards = person.orderBy("time", "kind", F.desc("session_id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backwards = person.orderBy(F.desc("time"), F.desc("kind"), "session_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (touches.unionByName(asked, allowMissingColumns=True)
            .withColumn("n", F.sum(1 - F.col("kind")).over(forwards))
            .withColumn("latest", F.last("campaign", ignorenulls=True).over(forwards)))

    def share(name: str) -> Column:
        return F.sum(F.when((F.col("event_name") == name) & (F.col("n") > 0), 1 / F.col("n"))).over(backwards)

    shares = F.array(*[F.struct(F.lit(name).alias("event_name"), share(name).alias("credit")) for name in names])
    linear = (rows.withColumn("shares", shares).where("kind = 0").select("campaign", F.inline("shares")).where("credit > 0")
              .select("event_name", F.lit(True).alias("has_touch"), "campaign.*", F.lit(0).cast("long").alias("last"), "credit"))
    last = (rows.where("kind = 1 and n > 0")
            .select("event_name", F.lit(True).alias("has_touch"), "latest.*", F.lit(1).cast("long").alias("last"), F.lit(0.0).alias("credit")))
    alone = rows.where("kind = 1 and n = 0").select("event_name").unionByName(conversions.where(~usable).select("event_name"))
    none = alone.select("event_name", F.lit(False).alias("has_touch"), *[F.lit(None).cast("string").alias(c) for c in CAMPAIGN],
                        F.lit(1).cast("long").alias("last"), F.lit(1.0).alias("credit"))
    return (linear.unionByName(last).unionByName(none).groupBy("event_name", "has_touch", *CAMPAIGN)
            .agg(F.sum("last").alias("last_touch"), F.sum("credit").alias("linear_credit")))


def weekly_retention(sessions: DataFrame) -> DataFrame:
    """Of the people first seen in a week (from Monday), how many have a session in each later week.

    ``sessions`` holds user_id and session_start_time; rows without a user_id are left out.
    """
    week = F.date_sub(F.next_day(F.col("session_start_time").cast("date"), "Mon"), 7)
    people = (sessions.where("user_id is not null").select("user_id", week.alias("week")).groupBy("user_id")
              .agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks")))
    seen = people.select("cohort_week", F.explode("weeks").alias("week"))
    counts = (seen.groupBy("cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
              .agg(F.count("*").alias("users")))
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return (counts.withColumn("cohort_users", size)
            .select("cohort_week", "weeks_after", "users", "cohort_users", (F.col("users") / F.col("cohort_users")).alias("retention")))
