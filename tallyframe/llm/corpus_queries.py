"""The corpus operators applied to whole tables of a folder, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (
    benchmark_leaks,
    centroids,
    fingerprints,
    merge_dropout,
    near_duplicates,
    phrases,
    repeated_passages,
    secret_scan,
    sharding,
    token_files,
    toxicity,
    warc,
    word_model,
)
from tallyframe.sources.tables import read_table, read_tables
from tallyframe.workspace import scratch_dir


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document once strings of 200 bytes that start elsewhere too are cut out."""
    return repeated_passages.removal_report(read_table(spark, tables_dir, "documents"), length=200)


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All web pages written as WARC files, equal payloads once, and read back record by record."""
    return warc.archive_round_trip(read_table(spark, tables_dir, "pages"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into eight shards of near-equal bytes."""
    return sharding.shard_by_bytes(read_table(spark, tables_dir, "documents"), shards=8)


def token_files_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as flat files of token ids, and read back through a memory map."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.token_file_round_trip(read_table(spark, tables_dir, "documents"), tokenizer, end_id=1)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    return toxicity.toxicity_scores(*read_tables(spark, tables_dir, "documents", "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 85% of their three-word shingles."""
    return near_duplicates.near_duplicate_components(read_table(spark, tables_dir, "documents"), width=3, percent=85)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a backoff model that has not seen a seventh of them."""
    return word_model.cross_scores(read_table(spark, tables_dir, "documents"), folds=7, fold=2)


def varied_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into pieces of a merge model with a tenth of the merges skipped."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return merge_dropout.segmented(read_table(spark, tables_dir, "documents"), model, seed=1, dropout=0.1)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how alike they are.

    Documents whose id is divisible by 20 also get ``n_near``: all documents within the search radius,
    themselves included.
    """
    rows = fingerprints.edit_likeness(read_table(spark, tables_dir, "documents"))
    stored = scratch_dir(spark, "fingerprints")
    rows.write.parquet(stored)
    rows = spark.read.parquet(stored)
    asked = F.col("doc_id") % 20 == 0
    near = fingerprints.near_fingerprints(rows.where(asked), rows)
    return rows.join(near, "fingerprint", "left").select(*rows.columns, F.when(asked, F.col("n_near")).alias("n_near"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its place and the number of edits."""
    return benchmark_leaks.find_leaks(*read_tables(spark, tables_dir, "documents", "benchmark"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most against chance."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"), least=100, top=2000)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secret_scan.secret_report(read_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in 16 clusters, after three moves of the centroids."""
    return centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"), clusters=16, rounds=3)
