"""Each text operator applied to the whole table that it is meant for; all take (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorkit.llm import bpe, collocations, jaccard, lengths, main_text, neighbours, scoring, secrets, simhash, templates, toxicity, warc, whitening
from corridorkit.sources.tables import read_table


def tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract(read_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_log_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under models that saw six sevenths of them."""
    return scoring.document_scores(read_table(spark, folder, "documents"), toxicity.in_fold("doc_id", 7, 2))


def document_token_limits(spark: SparkSession, folder: str) -> DataFrame:
    """What each context limit leaves of the documents, in byte-level BPE tokens."""
    return lengths.token_limits(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in every document."""
    return secrets.secret_report(read_table(spark, folder, "documents"))


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return templates.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the encoded and decoded text of every document."""
    return bpe.token_digests(read_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the WARC archives written from every page."""
    return warc.archive_report(read_table(spark, folder, "pages"))


def document_similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped through shared word shingles."""
    return jaccard.similar_documents(read_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Uncorrelated components of every vector."""
    return whitening.components_of(whitening.whiten(whitening.on_grid(read_table(spark, folder, "embeddings"))))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed phrases of each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))
