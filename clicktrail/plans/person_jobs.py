"""Jobs that follow people across their ids, over a folder of raw tracker exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import journeys
from clicktrail.operators.common import for_users, without_users
from clicktrail.operators.event_flow import event_flow
from clicktrail.operators.funnel import users_dim
from clicktrail.operators.identity import identity_clusters, resolve_migration_chains, resolve_user_ids
from clicktrail.operators.people import anonymous_sessions, fast_users, persons_dim
from clicktrail.plans.build import build_all, build_tables, distinct_events
from clicktrail.plans.jobs import CFG, attributed_of, open_sources, sessions_of
from clicktrail.plans.workspace import run_dir
from clicktrail.sources.conform import Sources, load_sources, table_path
from clicktrail.sources.store import TableStore


def _by_person(df: DataFrame, chains: DataFrame) -> DataFrame:
    """The same rows under the id that each user_id finally belongs to (NULL in a circle of merges)."""
    return resolve_user_ids(df, chains).withColumn("user_id", F.col("resolved_user_id")).select(*df.columns)


def _chains(src: Sources) -> DataFrame:
    return resolve_migration_chains(src.raw("user_migrations"))


def ordered_signup_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each person gets through the signup funnel in order, within seven days."""
    src = open_sources(spark, source_dir)
    events = src.all_events.where(F.col("event_name").isin(CFG.funnel.names)).select("user_id", "event_name", "event_time")
    return journeys.ordered_funnel(_by_person(events, _chains(src)), CFG.funnel.names)


def campaign_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit for signups and deposits by campaign: last touch, and equal shares of all earlier sessions."""
    src, names = open_sources(spark, source_dir), CFG.funnel.conversion_names
    chains = _chains(src)
    conversions = distinct_events(src).where(F.col("event_name").isin(names)).select("user_id", "event_name", "event_time")
    sessions = sessions_of(src).select("user_id", "session_id", "session_start_time", *journeys.CAMPAIGN)
    return journeys.campaign_credit(_by_person(conversions, chains), _by_person(sessions, chains), names)


def weekly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly cohorts of people and how many of them come back."""
    src = open_sources(spark, source_dir)
    return journeys.weekly_retention(_by_person(sessions_of(src).select("user_id", "session_start_time"), _chains(src)))


def build_tables_by_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the three tables after identity merges and return the session table.

    A visit that begins anonymously and goes on after the login is one session."""
    src = open_sources(spark, source_dir)
    chains = _chains(src)
    tables = {t: _by_person(src.raw(t), chains) for t in ("pageviews", "all_events")}
    tables |= {f"event:{name}": _by_person(t.drop("event_name"), chains) for name, t in src.event_tables(CFG.funnel).items()}
    store = TableStore(spark, run_dir(spark, "build_tables_by_person"))
    build_all(src.with_tables(**tables), store, CFG)
    return store.read("sessions_fct")


def user_totals_with_merged_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime totals of identified users; sessions of legacy ids count for the user they merged into."""
    src = open_sources(spark, source_dir)
    sessions = _by_person(build_tables(src, CFG, materialize_sessions=True).sessions_fct, _chains(src))
    steps = [CFG.funnel.user_step_column(k) for k in range(1, CFG.funnel.n_steps + 1)]
    return users_dim(src.users, sessions, CFG.funnel).select("user_id", *steps, "user_registration_cnt")


def build_persons_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store one customer record per real person, with funnel totals over all their ids."""
    src, store = open_sources(spark, source_dir), TableStore(spark, run_dir(spark, "build_persons_dim"))
    clusters = identity_clusters(src.raw("users"), src.raw("user_migrations"))
    sessions = build_tables(src, CFG, materialize_sessions=True).sessions_fct
    store.write("persons_dim", persons_dim(src.raw("users"), clusters, sessions, CFG.funnel), spread_by=["person_id"])
    return store.read("persons_dim")


def build_tables_without_crawlers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set the rows of crawlers apart, build the three tables from the rest and return the session table."""
    src, store = open_sources(spark, source_dir), TableStore(spark, run_dir(spark, "build_tables_without_crawlers"))
    store.write("crawlers", fast_users(src.pageviews))
    crawlers = store.read("crawlers")
    tables = {t: src.raw(t) for t in ("pageviews", "all_events", "users")}
    tables |= {f"event:{name}": t.drop("event_name") for name, t in src.event_tables(CFG.funnel).items()}
    for name, rows in tables.items():
        store.write(f"crawler_{name.removeprefix('event:')}", for_users(rows, crawlers))
    build_all(src.with_tables(**{name: without_users(rows, crawlers) for name, rows in tables.items()}), store, CFG)
    return store.read("sessions_fct")


def publish_anonymous_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store sessions for outside analysts: by week and place, no group with fewer than five people."""
    src, store = open_sources(spark, source_dir), TableStore(spark, run_dir(spark, "publish_anonymous_sessions"))
    clusters = identity_clusters(src.raw("users"), src.raw("user_migrations"))
    measures = [*[CFG.funnel.step_column(k) for k in range(1, CFG.funnel.n_steps + 1)], "session_conversion"]
    sessions = build_tables(src, CFG, materialize_sessions=True).sessions_fct
    store.write("anonymous_sessions", anonymous_sessions(sessions, clusters, measures))
    return store.read("anonymous_sessions")


def flow_between_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """What visitors do next: how often each event follows another, and after which events sessions end."""
    return event_flow(attributed_of(open_sources(spark, source_dir), "end").checkpoint())


# Columns of each source that name a user.
USER_COLUMNS = {"users": ("user_id",), "user_migrations": ("from_user_id", "to_user_id"), "sessions": ("user_id",),
                "pageviews": ("user_id",), "all_events": ("user_id",), **{name: ("user_id",) for name in CFG.funnel.names}}


def erase_people(spark: SparkSession, source_dir: str, email_ending: str = "@corp.invalid") -> DataFrame:
    """Write all sources without the people whose e-mail address ends so, and build the tables from them.

    A person is every id linked by merges or a shared identity.  Per source: rows removed and kept.
    The given exports stay as they are; the new ones lie in a folder of this run.
    """
    src, folder = open_sources(spark, source_dir), run_dir(spark, "erase_people")
    store = TableStore(spark, f"{folder}/tables")
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    asked = src.raw("users").where(email.endswith(email_ending)).select("user_id")
    store.write("clusters", identity_clusters(src.raw("users"), src.raw("user_migrations")))
    clusters = store.read("clusters")
    hit = clusters.join(asked, "user_id", "left_semi").select("cluster_id").distinct()
    store.write("erased_people", clusters.join(hit, "cluster_id", "left_semi").select("user_id"))
    erased = store.read("erased_people")
    counts = []
    for table, columns in USER_COLUMNS.items():
        rows = spark.read.parquet(table_path(source_dir, table))
        path = table_path(f"{folder}/sources", table)
        reduce(lambda kept, column: without_users(kept, erased, column), columns, rows).write.parquet(path)
        for df, kept in ((rows, 0), (spark.read.parquet(path), 1)):
            counts.append(df.agg(F.count("*").alias("n")).select(F.lit(table).alias("table_name"), F.lit(kept).alias("kept"), "n"))
    build_all(load_sources(spark, f"{folder}/sources"), store, CFG)
    kept = F.sum(F.when(F.col("kept") == 1, F.col("n")).otherwise(0))
    return (reduce(DataFrame.unionByName, counts).groupBy("table_name")
            .agg((F.sum(F.when(F.col("kept") == 0, F.col("n")).otherwise(0)) - kept).alias("rows_removed"), kept.alias("rows_kept")))
