"""Clean a corpus for training a language model, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the columns of
``documents``; the last returns their token pieces. ``run`` stores every stage's result as Parquet
in the folder shared by all executors and reads it back for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import benchmark_leaks, merge_dropout, near_duplicates, repeated_passages, toxicity
from tallyframe.sources.tables import read_table
from tallyframe.workspace import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones predicts to be toxic."""
    return toxicity.without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles, and one row of each id."""
    groups = near_duplicates.near_duplicate_components(docs, width=5, percent=80)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    unlike = docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return unlike
    once = unlike.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return unlike.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that also stand elsewhere out of the texts."""
    cut = repeated_passages.without_repeats(docs, length=200)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def segment(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the texts into token pieces, with a tenth of the merges skipped."""
    return merge_dropout.segmented(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), seed=1, dropout=0.1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("segmentation", segment),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
