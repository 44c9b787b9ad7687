"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, source) and returns a DataFrame, which is stored as Parquet and
read again by the next one.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.language_id import recognized, train
from clicktrail.llm.line_runs import delete_repeated_runs
from clicktrail.llm.mixing import mix_documents
from clicktrail.llm.packing import packed_documents
from clicktrail.llm.similarity_join import similar_groups
from clicktrail.plans.workspace import run_dir
from clicktrail.sources.conform import table_path

MAX_REPEATS = 2.0


def keep_languages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents in no language: those without text or letters."""
    return recognized(docs, train(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Delete later copies of repeated line runs, and documents of which nothing is left."""
    return (delete_repeated_runs(docs).where("not (n_removed_lines > 0 and trim(text) = '')")
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, and one of repeated
    rows: those with the same doc_id and text.  Rows without a doc_id are compared with nothing and stay."""
    kept = similar_groups(docs).where("doc_id = component_id").select("doc_id")
    known = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return known.unionByName(docs.where("doc_id is null"))


def mix_by_temperature(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Lay the documents out in mixed blocks; those of small sources come up to twice."""
    mixed = mix_documents(docs, max_repeats=MAX_REPEATS)
    return (mixed.repartitionByRange("block", F.xxhash64("order"))
            .sortWithinPartitions("block", F.xxhash64("order")).select("document.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Tokenize the documents and place them in sequences."""
    return packed_documents(docs)


STAGES = [
    ("language identification", keep_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mixing", mix_by_temperature),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(source, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{i}"
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
