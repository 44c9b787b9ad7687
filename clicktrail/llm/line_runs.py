"""Delete later copies of repeated runs of lines.

Every line of a text starts a suffix of the text's line sequence.  Prefix doubling names the
suffixes' first 1, 2, 4, ... lines: the name of a longer block joins the names of its two
halves, so equal blocks of lines get equal names wherever they stand.  Two kinds of blocks are
compared: the shortest with ``min_words`` words that starts at a line, and the shortest that ends
at one.  The first of equal blocks stays and the others go.  In a repeated run, every line with
enough words from there to the run's end starts a block inside the run, and the block that ends
with the run holds the rest; so neighbouring matches join into maximal runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.sources.conform import table_path

MIN_WORDS = 50


def _power_of_two(k: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), k)


def _named_blocks(levels: int) -> Column:
    """Names and word counts of the first 1, 2, 4, ... lines of every suffix, one array for each
    length; null where the text ends before."""
    words = lambda x: F.greatest(F.size(F.regexp_extract_all(x, F.lit(r"([^\x20\x09-\x0D]+)"))), F.lit(1))
    # the condition always holds; it tells Spark that entries may be null, as in the longer blocks
    lines = F.transform(F.split("text", "\n"), lambda x: F.when(F.length(x) >= 0, F.struct(
        F.xxhash64(x).alias("a"), F.xxhash64(x, F.lit(1)).alias("b"), words(x).alias("words"))))

    def doubled(known: Column, k: Column) -> Column:
        half = F.get(known, k)

        def joined(x: Column, i: Column) -> Column:
            other = F.get(half, i + _power_of_two(k))
            return F.when(x.isNotNull() & other.isNotNull(), F.struct(
                F.xxhash64(x["a"], other["a"]).alias("a"), F.xxhash64(x["b"], other["b"]).alias("b"),
                (x["words"] + other["words"]).alias("words")))
        return F.concat(known, F.array(F.transform(half, joined)))

    if levels == 1:
        return F.array(lines)
    return F.aggregate(F.sequence(F.lit(0), F.lit(levels - 2)), F.array(lines), doubled)


def _shortest_blocks(docs: DataFrame, min_words: int) -> DataFrame:
    """The blocks of at least ``min_words`` words that are the shortest to start at their first line
    or to end at their last: doc_id, line (the first, from 0), n_lines, and the block's name.  A
    blank line counts as a word."""
    levels = max(1, min_words).bit_length()
    blocks = F.col("blocks")

    def lengthened(i: Column) -> Column:
        """From the greatest power of two down, take each step that leaves the block too short."""
        def step(s: Column, k: Column) -> Column:
            words = s["words"] + F.get(F.get(blocks, k), i + s["n"])["words"]
            return F.when(words < min_words, F.struct((s["n"] + _power_of_two(k)).alias("n"), words.alias("words"))).otherwise(s)
        return F.aggregate(F.sequence(F.lit(levels - 1), F.lit(0), F.lit(-1)),
                           F.struct(F.lit(0).alias("n"), F.lit(0).alias("words")), step)["n"] + 1

    def from_line(n: Column, i: Column) -> Column:
        """The shortest block from this line, and those up to where the next line's shortest block
        ends: at these ends no later line starts a block that is long enough."""
        following = F.coalesce(F.get("lengths", i + 1), n)
        return F.transform(F.sequence(n, F.greatest(n, following)), lambda m: named(i, m))

    def named(i: Column, n: Column) -> Column:
        level = F.length(F.bin(n)) - 1
        return F.struct(i.alias("line"), n.alias("n_lines"), F.get(F.get(blocks, level), i).alias("first"),
                        F.get(F.get(blocks, level), i + n - _power_of_two(level)).alias("last"))

    df = (docs.where("doc_id is not null and text is not null").select("doc_id", _named_blocks(levels).alias("blocks"))
          .select("doc_id", "blocks", F.transform(F.get(blocks, F.lit(0)), lambda _, i: lengthened(i)).alias("lengths"))
          .select("doc_id", F.flatten(F.transform("lengths", from_line)).alias("shortest"))
          .select("doc_id", F.explode_outer("shortest").alias("s")))
    # where the text ends too early, the last part of the block is missing
    return (df.where("s.last is not null")
            .select("doc_id", "s.line", "s.n_lines", F.xxhash64("s.first.a", "s.last.a", "s.n_lines").alias("name_a"),
                    F.xxhash64("s.first.b", "s.last.b", "s.n_lines").alias("name_b")))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Maximal runs of lines to delete: doc_id, first and last line (from 0)."""
    blocks = _shortest_blocks(docs, min_words)
    firsts = (blocks.groupBy("name_a", "name_b")
              .agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    later = (blocks.join(firsts, ["name_a", "name_b"])
             # a copy that overlaps the first one in the same text is part of it
             .where("doc_id > first.doc_id or doc_id = first.doc_id and line >= first.line + n_lines")
             .select("doc_id", "line", (F.col("line") + F.col("n_lines") - 1).alias("last")))
    in_text = Window.partitionBy("doc_id").orderBy("line", "last")
    reached = F.max("last").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("line") <= reached + 1, 0).otherwise(1)
    return (later.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_text))
            .groupBy("doc_id", "run").agg(F.min("line").alias("first_line"), F.max("last").alias("last_line")).drop("run"))


def delete_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``text`` freed of later copies, and the columns ``n_lines`` and
    ``n_removed_lines`` added (columns of these names are replaced).

    Copies are found in the order of doc_id, then line; lines are equal if all their characters
    are.  A null text stays null with no lines, an empty text is one empty line.  Repeated rows
    with one doc_id count as one document.  Rows without a doc_id have no place in that order: they
    stay as they are, and nothing counts as a copy of them.
    """
    runs = (repeated_runs(docs, min_words).groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias("_runs")))
    lines = F.split("text", "\n")
    df = (docs.join(runs, "doc_id", "left").withColumn("_lines", lines)
          .withColumn("_runs", F.coalesce("_runs", F.array().cast("array<struct<first_line:int,last_line:int>>"))))
    n = F.coalesce(F.size("_lines"), F.lit(0))
    n = F.when(F.col("text").isNull(), 0).otherwise(n)
    kept_from = F.concat(F.array(F.lit(0)), F.transform("_runs", lambda r: r["last_line"] + 1))
    kept_to = F.concat(F.transform("_runs", lambda r: r["first_line"]), F.array(F.size("_lines")))
    kept = F.flatten(F.transform(F.arrays_zip(kept_from.alias("a"), kept_to.alias("b")),
                                 lambda g: F.slice("_lines", g["a"] + 1, F.greatest(g["b"] - g["a"], F.lit(0)))))
    removed = F.aggregate("_runs", F.lit(0), lambda total, r: total + r["last_line"] - r["first_line"] + 1)
    return (df.withColumn("n_lines", n.cast("long")).withColumn("n_removed_lines", removed.cast("long"))
            .withColumn("text", F.when(removed > 0, F.array_join(kept, "\n")).otherwise(F.col("text")))
            .drop("_runs", "_lines"))


def remove_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    docs = spark.read.parquet(table_path(source, "documents")).select("doc_id", "text")
    return delete_repeated_runs(docs)
