"""Approximate nearest neighbours in a tree of k-means clusters, searched best bin first.

A sample of the vectors shapes the tree: k-means splits it into branches, and each branch again
until a leaf holds few.  Every vector then goes down to its leaf.  A query walks the tree with a
priority queue, always opening the branch whose centre is nearest.  How many leaves it visits is
calibrated: queries with known neighbours raise the number until they find enough of them.  A
query whose leaves hold too few rows goes on to further ones.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.vectors import best_rows, matrix, of_usual_length, top_of
from clicktrail.plans.workspace import run_dir
from clicktrail.sources.conform import table_path

NEIGHBOURS = 20
QUERY_EVERY = 20
SAMPLE = 20_000
CALIBRATION = 200
TARGET_RECALL = 0.97
BRANCHES = 8
LEAF_SAMPLE = 150
ROWS_PER_GROUP = 4_000


@dataclass
class Node:
    centre: np.ndarray
    leaf: int = -1
    children: list["Node"] = field(default_factory=list)
    centres: np.ndarray | None = None


def _cluster(rows: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """The cluster of every row after a few rounds of k-means."""
    centres = rows[rng.choice(len(rows), k, replace=False)]
    for _ in range(8):
        nearest = (rows @ centres.T - 0.5 * (centres ** 2).sum(1)).argmax(1)
        centres = np.array([rows[nearest == i].mean(0) if (nearest == i).any() else centres[i] for i in range(k)])
    return nearest


def grow(sample: np.ndarray, branches: int = BRANCHES, leaf: int = LEAF_SAMPLE, seed: int = 0) -> tuple[Node, int]:
    """The tree and its number of leaves."""
    rng, leaves = np.random.default_rng(seed), 0

    def split(rows: np.ndarray) -> Node:
        nonlocal leaves
        node = Node(rows.mean(0))
        parts = _cluster(rows, branches, rng) if len(rows) > max(leaf, branches) else np.zeros(len(rows))
        groups = [rows[parts == i] for i in np.unique(parts)]
        if len(groups) == 1:
            node.leaf, leaves = leaves, leaves + 1
        else:
            node.children = [split(g) for g in groups]
            node.centres = np.array([c.centre for c in node.children])
        return node

    return split(sample), leaves


def leaf_of(tree: Node, rows: np.ndarray) -> np.ndarray:
    """The leaf that every row belongs to."""
    found = np.zeros(len(rows), np.int64)
    todo = [(tree, np.arange(len(rows)))]
    while todo:
        node, at = todo.pop()
        if node.leaf >= 0:
            found[at] = node.leaf
        elif len(at):
            nearest = (rows[at] @ node.centres.T - 0.5 * (node.centres ** 2).sum(1)).argmax(1)
            todo += [(child, at[nearest == i]) for i, child in enumerate(node.children)]
    return found


def best_leaves(tree: Node, query: np.ndarray, n: int, held: np.ndarray | None = None, least: int = 0) -> list[int]:
    """The first n leaves that a best-bin-first walk reaches, and more until they hold ``least`` rows;
    ``held`` has the rows of every leaf."""
    queue, count, found, rows = [(0.0, 0, tree)], 1, [], 0
    while queue and (len(found) < n or rows < least):
        _, _, node = heapq.heappop(queue)
        if node.leaf >= 0:
            found.append(node.leaf)
            rows += int(held[node.leaf]) if held is not None else 0
            continue
        for child, score in zip(node.children, (node.centres @ query).tolist()):
            heapq.heappush(queue, (-score, count, child))
            count += 1
    return found


def _score(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k best rows of each query among these rows, with the place of each (``at``)."""
    ids, asked = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    vectors, wanted = matrix(rows["embedding"]), matrix(queries["embedding"])
    out: list[tuple[np.ndarray, ...]] = []
    if len(ids) and len(asked):
        _, alike = np.unique(vectors, axis=0, return_inverse=True)
        longest = np.sqrt((vectors ** 2).sum(1).max())
        # products are summed in an order that depends on the block; this is more than they can differ by
        slack = 1e-15 * vectors.shape[1] * longest * np.sqrt((wanted ** 2).sum(1))
    for start in range(0, len(asked) if len(ids) else 0, 512):
        for q, scores in zip(range(start, len(asked)), wanted[start:start + 512] @ vectors.T):
            others = np.flatnonzero(ids != asked[q])
            scores = scores[others]
            if len(scores) > k:
                others = others[scores >= np.partition(scores, len(scores) - k)[len(scores) - k] - 2 * slack[q]]
            _, one, which = np.unique(alike[others], return_index=True, return_inverse=True)
            exact = np.array([math.fsum(x) for x in vectors[others[one]] * wanted[q]])[which]
            best = top_of(exact, ids[others], k)
            out.append((np.full(len(best), asked[q]), ids[others[best]], exact[best], others[best]))
    empty = np.zeros(0, np.int64)
    columns = [np.concatenate(c) for c in zip(*out)] if out else [empty, empty, np.zeros(0), empty]
    return pa.table(columns, names=["query_id", "vec_id", "score", "at"])


SCORED = "query_id long, vec_id long, score double"


def _true_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """The exact neighbours of a few queries, with their leaves."""
    def search(batches):
        for batch in batches:
            found = _score(pa.Table.from_batches([batch]), queries, k)
            leaves = batch.column(2).take(found["at"].combine_chunks())
            yield from found.drop_columns("at").append_column("leaf", leaves).to_batches()

    found = vectors.select("vec_id", "embedding", "leaf").mapInArrow(search, SCORED + ", leaf long")
    return best_rows(found, k, "leaf")


def calibrate(tree: Node, leaves: int, indexed: DataFrame, queries: pa.Table, k: int, target: float) -> int:
    """The number of leaves to visit so that these queries find the target share of neighbours."""
    true = _true_neighbours(indexed, queries, k).toPandas()
    places = {q: {leaf: i for i, leaf in enumerate(best_leaves(tree, v, leaves))}
              for q, v in zip(queries["vec_id"].to_pylist(), matrix(queries["embedding"]))}
    visited = sorted(places[q][leaf] + 1 for q, leaf in zip(true["query_id"], true["leaf"]))
    return visited[min(len(visited) - 1, int(math.ceil(target * len(visited))) - 1)] if visited else 1


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, target: float = TARGET_RECALL,
            sample: int = SAMPLE) -> DataFrame:
    """For each query about its k rows with the largest inner product, other than itself:
    query_id, rank (from 1), vec_id, score.  Fewer than k only if there are no more rows.

    Scores are exact, ties go to the smaller vec_id.  Vectors that are null, zero, hold null or
    non-finite components or have an unusual length take no part, nor do rows without a vec_id.
    Repeated rows are all found, but asked for once, and a query never finds rows of its own vec_id.
    The tree is shaped by at most about ``sample`` vectors and calibrated on 200 of them; every row
    is indexed.
    """
    spark = vectors.sparkSession
    some = [table.select("vec_id", "embedding").where("vec_id is not null").where(F.exists("embedding", lambda x: x != 0))
            for table in (vectors, queries)]
    rows, asked = of_usual_length(*some)
    asked = asked.dropDuplicates(["vec_id"])
    total = rows.count()
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < F.lit(1_000_000.0 * sample / max(1, total))
    sampled = rows.where(drawn).toArrow().sort_by("vec_id")
    if not sampled.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree, leaves = grow(np.unique(matrix(sampled["embedding"]), axis=0))

    def index(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(leaf_of(tree, matrix(batch.column(1))))], names=["vec_id", "embedding", "leaf"])

    path = run_dir(spark, "vector-leaves")
    rows.mapInArrow(index, "vec_id long, embedding array<float>, leaf long").write.parquet(path)
    indexed = spark.read.parquet(path)
    step = max(1, sampled.num_rows // CALIBRATION)
    visits = calibrate(tree, leaves, indexed, sampled.take(np.arange(0, sampled.num_rows, step)[:CALIBRATION]), k, target)

    held = np.zeros(leaves, np.int64)
    for row in indexed.groupBy("leaf").count().collect():
        held[row["leaf"]] = row["count"]

    def route(batches):
        for batch in batches:
            # one row more than asked for, since a query is not its own neighbour
            found = [best_leaves(tree, v, visits, held, k + 1) for v in matrix(batch.column(1))]
            at = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(at)) for c in batch.columns), pa.array(np.concatenate(found).astype(np.int64))],
                names=["vec_id", "embedding", "leaf"])

    # a leaf with many rows is searched in several groups, each of which gets all its queries
    sizes = indexed.groupBy("leaf").count().select("leaf", F.ceil(F.col("count") / ROWS_PER_GROUP).alias("groups"))
    grouped = indexed.join(F.broadcast(sizes), "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), "groups"))
    routed = (asked.mapInArrow(route, "vec_id long, embedding array<float>, leaf long").join(F.broadcast(sizes), "leaf")
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))))
    found = (grouped.drop("groups").groupBy("leaf", "part").cogroup(routed.drop("groups").groupBy("leaf", "part"))
             .applyInArrow(lambda here, wanted: _score(here, wanted, k).drop_columns("at"), SCORED))
    return best_rows(found, k)


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    vectors = spark.read.parquet(table_path(source, "embeddings")).select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
