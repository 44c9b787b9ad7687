"""Identity: legacy-id merge chains, shared identities and identity clusters.

Both graph jobs iterate joins until nothing changes.  Each round is a distributed join and
aggregate; the loop on the driver only reads one count per round.  Lineage is cut every
round with a reliable checkpoint in ``spark.checkpoint.dir``, so a lost executor recomputes
at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.components import connected_components


def normalized_identity(identity):
    """Identity compared without surrounding white space and case; NULL for missing ones."""
    key = F.lower(F.regexp_replace(identity, r"^\s+|\s+$", ""))
    return F.when(key.isNull() | (key == F.lit("null")), F.lit(None)).otherwise(key)


def shared_identities(users_raw: DataFrame) -> DataFrame:
    """Identities (trimmed, lower-cased) held by two or more user rows, with their ids."""
    keyed = users_raw.select(normalized_identity(F.col("identity")).alias("identity_key"), "user_id")
    return (keyed.where(F.col("identity_key").isNotNull()).groupBy("identity_key")
            .agg(F.count(F.lit(1)).alias("user_count"),
                 F.array_sort(F.collect_list("user_id")).alias("user_ids"))
            .where(F.col("user_count") >= 2))


def resolve_migration_chains(migrations_raw: DataFrame) -> DataFrame:
    """Follow identify merges from each legacy id to the id it finally belongs to.

    Pointer doubling: every round, a walk that stands on a legacy id jumps by that id's own
    walk, so a chain of length L resolves in about log2(L) rounds.  A round that resolves no
    new walk leaves only walks caught in a cycle, which get NULL.
    """
    edges = (migrations_raw.select(F.col("from_user_id").alias("src"), F.col("to_user_id").alias("dst"))
             .where(F.col("src").isNotNull()).dropDuplicates(["src"]))
    srcs = edges.select(F.col("src").alias("_node"))
    state = (edges.join(srcs, edges["dst"] == srcs["_node"], "left")
             .select("src", F.col("dst").alias("cur"), F.lit(1).alias("hops"),
                     F.col("_node").isNull().alias("done"))).checkpoint()
    pending = state.where(~F.col("done")).count()
    while pending > 0:
        jump = state.select(F.col("src").alias("_via"), F.col("cur").alias("_next"),
                            F.col("hops").alias("_more"), F.col("done").alias("_next_done"))
        moved = (state.join(jump, (state["cur"] == jump["_via"]) & ~state["done"], "left")
                 .select("src",
                         F.when(F.col("_via").isNotNull(), F.col("_next")).otherwise(F.col("cur")).alias("cur"),
                         F.when(F.col("_via").isNotNull(), F.col("hops") + F.col("_more"))
                         .otherwise(F.col("hops")).alias("hops"),
                         (F.col("done") | F.coalesce(F.col("_next_done"), F.lit(False))).alias("done")))
        moved = moved.checkpoint()
        still = moved.where(~F.col("done")).count()
        state = moved
        if still == pending:
            break
        pending = still
    return state.select(F.col("src").alias("from_user_id"),
                        F.when(F.col("done"), F.col("cur")).alias("final_user_id"),
                        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"))


def resolve_user_ids(events: DataFrame, chains: DataFrame, column: str = "user_id") -> DataFrame:
    """Add ``resolved_user_id``: the final id of a legacy ``column`` value, else the value.

    The legacy-id table is broadcast when its size is checked to be bounded, so a heavy user
    in ``events`` does not meet its (single) chain row in one shuffle partition.
    """
    from clicktrail.operators.common import broadcast_if_bounded

    c = chains.select(F.col("from_user_id").alias("_legacy"), F.col("final_user_id").alias("_final"))
    j = events.join(broadcast_if_bounded(c, 1_000_000), events[column] == c["_legacy"], "left")
    return (j.withColumn("resolved_user_id",
                         F.when(F.col("_legacy").isNotNull(), F.col("_final")).otherwise(F.col(column)))
            .drop("_legacy", "_final"))


def identity_edges(users_raw: DataFrame, migrations_raw: DataFrame) -> DataFrame:
    """Undirected links between ids of one person, as (a, b) pairs.

    Users sharing an identity are linked to the smallest user id holding it (a star), so a
    widely shared identity adds one edge per user, never one per pair.
    """
    mig = migrations_raw.select(F.col("from_user_id").alias("a"), F.col("to_user_id").alias("b"))
    keyed = users_raw.select(normalized_identity(F.col("identity")).alias("k"), "user_id").where(F.col("k").isNotNull())
    hub = keyed.groupBy("k").agg(F.min("user_id").alias("hub"))
    star = keyed.join(hub, "k").select(F.col("user_id").alias("a"), F.col("hub").alias("b"))
    return mig.unionByName(star).where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))


def identity_clusters(users_raw: DataFrame, migrations_raw: DataFrame) -> DataFrame:
    """Connected components of ids; each id gets the smallest id of its component.

    Ids without a link form a cluster of their own.
    """
    nodes = (users_raw.select(F.col("user_id").alias("node"))
             .unionByName(migrations_raw.select(F.col("from_user_id").alias("node")))
             .unionByName(migrations_raw.select(F.col("to_user_id").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    labels = (nodes.join(connected_components(identity_edges(users_raw, migrations_raw)), "node", "left")
              .select("node", F.coalesce("component", "node").alias("label")).checkpoint())
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("user_id"), F.col("label").alias("cluster_id"),
                                              "cluster_size")
