"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the input tables.  All but the last return documents with the
same columns.  ``run`` writes each stage's result to the shared checkpoint
folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttone.llm import language, source_mix
from posttone.llm.genetic_packing import pack_documents
from posttone.llm.ngram_join import without_near_duplicates
from posttone.llm.queries import language_model
from posttone.llm.repeats import without_repeats
from posttone.llm.tables import use_small_batches
from posttone.llm.tokens import default_ranks
from posttone.session import run_id, work_dir
from posttone.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognized; the others go."""
    use_small_batches(spark)
    found = language.identify(docs, language_model(docs))
    return found.where("accepted").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    use_small_batches(spark)
    return without_near_duplicates(docs)


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have; empty ones go."""
    use_small_batches(spark)
    found = without_repeats(docs).where("n_removed < n_words or n_words = 0")
    changed = F.col("n_removed") > 0
    found = found.withColumn("text", F.when(changed, F.col("kept_text")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return found.select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the mixture of sources, some of them twice."""
    return source_mix.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document's token ids in sequences of 2048."""
    use_small_batches(spark)
    return pack_documents(docs, default_ranks())


STAGES = [
    ("language identification", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring deduplication", new_passages),
    ("source mixing", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus", run_id())
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
