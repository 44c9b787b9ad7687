"""One record per person, crawlers known by their pace, and session data that names nobody."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import Funnel
from clicktrail.functions.time import floor_div, micros
from clicktrail.operators.common import broadcast_if_bounded
from clicktrail.operators.funnel import identified_users, user_funnel

PROFILE = {"external_user_id": "identity", "user_email": "email", "bets_id": "bets_id",
           "bets_approved": "bets_approved", "signup_type": "signup_type"}


def persons_dim(users_raw: DataFrame, clusters: DataFrame, sessions_fct: DataFrame, funnel: Funnel) -> DataFrame:
    """Customer records: the identified user rows of each identity cluster merged into one.

    Every profile field has the value last filled in (blank text is not filled; a row without a
    change time counts as oldest; ties go to the smaller user id).  Funnel totals cover all ids of
    the cluster and are NULL for people without sessions.  Both sides are summed before they meet.
    """
    ids = clusters.select("user_id", F.col("cluster_id").alias("person_id"))
    newest = F.struct("last_modified", -F.col("user_id"))

    def last_filled(column: str):
        return F.max_by(F.col(column), F.when(F.trim(F.col(column).cast("string")) != "", newest))

    profiles = (identified_users(users_raw, "identity").join(ids, "user_id").groupBy("person_id")
                .agg(F.count("*").alias("user_count"), F.min("joindate").alias("user_first_session_time"),
                     F.max("last_modified").alias("user_last_updated"),
                     *[last_filled(column).alias(name) for name, column in PROFILE.items()]))
    totals = [*[funnel.user_step_column(k) for k in range(1, funnel.n_steps + 1)], "user_registration_cnt"]
    funnels = (user_funnel(sessions_fct, funnel).join(ids, "user_id").groupBy("person_id")
               .agg(*[F.sum(t).cast("long").alias(t) for t in totals]))
    return profiles.join(funnels, "person_id", "left")


def fast_users(pageviews: DataFrame, views: int = 60, seconds: int = 600) -> DataFrame:
    """Users with at least ``views`` pageviews within some span of ``seconds``.

    Each pageview is put into the block of time it falls in and the next one, so every such span lies
    whole in one block, and a busy crawler's history is sorted in blocks rather than in one task.
    """
    width = seconds * 1_000_000
    at = (pageviews.where("user_id is not null and pageview_time is not null")
          .select("user_id", micros("pageview_time").alias("at")))
    block = floor_div(F.col("at"), width)
    spread = at.select("user_id", "at", F.explode(F.array(block, block + 1)).alias("block"))
    before = F.lag("at", views - 1).over(Window.partitionBy("user_id", "block").orderBy("at"))
    return spread.withColumn("before", before).where(F.col("at") - F.col("before") <= width).select("user_id").distinct()


PLACE = ["session_country", "session_region", "session_city"]
GROUP = ["session_week", "session_source", *PLACE]


def anonymous_sessions(sessions: DataFrame, clusters: DataFrame, measures: list[str], people: int = 5) -> DataFrame:
    """Sessions by week, source and place, where every such group holds at least ``people`` people.

    In smaller groups the city is blanked, then the region, then the country, counting anew each time;
    rows still in a small group are left out.  An id outside all clusters is a person of its own.
    """
    ids = clusters.select("user_id", "cluster_id")
    rows = (sessions.join(ids, "user_id", "left")
            .select(F.date_trunc("week", "session_start_time").cast("date").alias("session_week"), *GROUP[1:], *measures,
                    F.coalesce("cluster_id", "user_id").alias("person")))
    for column in [*reversed(PLACE), None]:
        rows = rows.checkpoint()
        small = (rows.select(*GROUP, "person").distinct().groupBy(*GROUP).count().where(F.col("count") < people)
                 .select(*[F.col(c).alias(f"small_{c}") for c in GROUP], F.lit(True).alias("small")))
        same = [F.col(c).eqNullSafe(F.col(f"small_{c}")) for c in GROUP]
        found = rows.join(broadcast_if_bounded(small), same, "left")
        if column:
            found = found.withColumn(column, F.when(F.col("small").isNull(), F.col(column)))
        else:
            found = found.where("small is null")
        rows = found.select(*rows.columns)
    return rows.drop("person")
