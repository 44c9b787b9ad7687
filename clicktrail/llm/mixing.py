"""Mix sources by temperature.

A source with the share p of all tokens gets the weight p^a / sum(p^a).  At a = 1 sources keep
their shares; smaller exponents lift small sources, which then repeat.  The exponent is found by
bisection: the smallest one whose mix still respects the limit on repetition, or the one whose
weights reach a target entropy.  No source is cut: the one repeated least is read once.

The mix is laid out in blocks.  Every source runs through permutations of its documents, one
per epoch, and each block takes the source's share of tokens from there.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.sources.conform import table_path

MAX_REPEATS = 4.0
BLOCK_TOKENS = 1_000_000
ORDERED_TOGETHER = 2_000


def tempered(shares: dict, exponent: float) -> dict:
    top = max(shares.values())
    powers = {k: (p / top) ** exponent for k, p in shares.items()}
    total = sum(powers.values())
    return {k: p / total for k, p in powers.items()}


def repeats(shares: dict, weights: dict) -> dict:
    """How often each source is read if the least repeated one is read once."""
    rates = {k: weights[k] / p for k, p in shares.items()}
    least = min(rates.values())
    return {k: r / least for k, r in rates.items()}


def entropy(weights: dict) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def _bisect(holds: Callable[[float], bool]) -> float:
    """The smallest exponent from 0 to 1 at which a condition holds that 1 meets."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def find_exponent(shares: dict, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None) -> float:
    """The exponent for a repetition limit, a target entropy, or the stricter of both.  An entropy
    below that of the shares themselves is met by the shares."""
    limits = [0.0]
    if max_repeats is not None:
        limits.append(_bisect(lambda a: max(repeats(shares, tempered(shares, a)).values()) <= max_repeats * (1 + 1e-12)))
    if target_entropy is not None:
        limits.append(_bisect(lambda a: entropy(tempered(shares, a)) <= target_entropy))
    return max(limits)


def token_count() -> Column:
    """Words of a text, the unit of all budgets; at least 1, so that every row has a place."""
    return F.greatest(F.lit(1), F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))).cast("long")


def mix(docs: DataFrame, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None,
        block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """The rows of the mix: doc_id, source, epoch (from 0), block, tokens.

    Every document appears in epoch 0, and again in each later epoch that its source reaches;
    the last epoch of a source may be partial.  Sort by block to read the mix.  Documents without
    a source form a source of their own; those without a doc_id take part like all others.  An empty table gives an empty mix.
    """
    return mix_documents(docs, max_repeats, target_entropy, block_tokens, seed).drop("order", "document")


def mix_documents(docs: DataFrame, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None,
                  block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """The rows of ``mix`` with two more columns: order, a number that shuffles the documents of an
    epoch, and document, the whole row of ``docs``.  So rows that share a doc_id keep their own places."""
    sized = docs.select("doc_id", "source", token_count().alias("tokens"), F.struct(*docs.columns).alias("document"))
    totals = {r["source"]: (r["tokens"], r["n"]) for r in
              sized.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")).collect()}
    all_tokens = sum(t for t, _ in totals.values()) or 1
    shares = {k: t / all_tokens for k, (t, _) in totals.items()}
    weights = tempered(shares, find_exponent(shares, max_repeats, target_entropy)) if shares else {}
    times = repeats(shares, weights) if shares else {}
    plan = docs.sparkSession.createDataFrame(
        [(k, i, float(times[k]), int(round(times[k] * t)), float(weights[k] * block_tokens), max(1, n // ORDERED_TOGETHER))
         for i, (k, (t, n)) in enumerate(totals.items())],
        "of string, number int, times double, budget long, per_block double, parts long")
    dealt = (sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("times") - 1e-9) - 1).cast("int"))))
             # documents without an id are told apart by their text
             .withColumn("order", F.xxhash64(F.coalesce("doc_id", F.xxhash64("document.text")), "epoch", F.lit(seed)))
             .withColumn("part", F.pmod("order", "parts")))
    # tokens before a document: those of earlier parts of the permutation, then those within its part
    key = ["number", "epoch", "part"]
    before = (dealt.groupBy(*key).agg(F.sum("tokens").alias("here"))
              .withColumn("before", F.sum("here").over(Window.partitionBy("number").orderBy("epoch", "part")) - F.col("here"))
              .select(*key, "before"))
    within = Window.partitionBy(*key).orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (dealt.withColumn("upto", F.sum("tokens").over(within) - F.col("tokens"))
              .join(before, key)
              .withColumn("at", F.col("before") + F.col("upto"))
              .where((F.col("epoch") == 0) | (F.col("at") < F.col("budget"))))
    return placed.select("doc_id", "source", "epoch", F.floor(F.col("at") / F.col("per_block")).alias("block"), "tokens",
                         "order", "document")


def mix_sources(spark: SparkSession, source: str) -> DataFrame:
    return mix(spark.read.parquet(table_path(source, "documents")))
