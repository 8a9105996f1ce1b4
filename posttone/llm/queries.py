"""The operators applied to the standard tables.

Each job takes a session and the folder of the input tables and works on a
whole table: ``documents``, ``embeddings`` or ``pages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttone.llm import language, source_mix
from posttone.llm.byte_repeats import without_earlier_bytes
from posttone.llm.context_tree import score_texts
from posttone.llm.filter_audit import filter_interactions
from posttone.llm.genetic_packing import pack_documents
from posttone.llm.lattice_dedup import near_duplicate_vectors
from posttone.llm.learned_search import search
from posttone.llm.ngram_join import near_duplicates
from posttone.llm.page_text import extract
from posttone.llm.repeats import digests, without_repeats
from posttone.llm.token_rows import token_matrices
from posttone.llm.tokens import default_ranks
from posttone.sources.tables import read_table


def fold(column: str = "doc_id"):
    """One of five parts that a document belongs to, by its id."""
    return F.crc32(F.col(column).cast("string")) % 5


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = language_model(docs)
    found = language.identify(docs.select("doc_id", "text"), model)
    held_out = F.coalesce(fold() == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def language_model(docs: DataFrame) -> language.LanguageModel | None:
    """Trained on documents whose fold is not 0; None if none has a language."""
    texts, labels = language.training_texts(docs.where(fold() != 0).select("text", "lang"))
    return language.train(texts, labels) if texts else None


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of shingles and group of near copies."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes, and at which slots."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    found = source_mix.mixed(docs).withColumn("slots", F.col("passes.slot"))
    return found.select("doc_id", "size", "source_size", "target", "taken", "source", "slots")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return digests(without_repeats(docs))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document's token ids in sequences of 2048."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_ranks())


def token_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of all documents, packed into matrices."""
    return token_matrices(read_table(spark, data_dir, "documents"), default_ranks())


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links and group among vectors of its label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    return extract(read_table(spark, data_dir, "pages"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log probability, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_texts(docs, fold() != 1)
    held_out = F.coalesce(fold() == 1, F.lit(False)).alias("held_out")
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
    return scored.select("doc_id", held_out, *columns)


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove at each step of each of their orders, by language."""
    docs = read_table(spark, data_dir, "documents")
    return filter_interactions(docs, read_table(spark, data_dir, "labels"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur earlier."""
    found = without_earlier_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
