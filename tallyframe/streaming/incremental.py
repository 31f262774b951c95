"""Incremental table maintenance over arriving files: typed ratings ingest and review cleaning.

Each micro-batch writes its output into its own ``batch_id`` partition with dynamic partition
overwrite, so replaying a batch after a stop rewrites the same rows instead of adding them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from tallyframe.plans import ratings as R
from tallyframe.plans import reviews as V
from tallyframe.sources.tables import RAW_SCHEMAS
from tallyframe.streaming.tables import (
    BATCH,
    compact,
    file_stream,
    path_exists,
    query_name,
    read_appended,
    read_since_snapshot,
    run_stream,
    write_batch,
)

# Batches between snapshots of the cleaned table's contributions.
COMPACT_EVERY = 20

TYPED_RATINGS_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("movie_id", StringType()),
        StructField("rating", DoubleType()),
        StructField("ts", LongType()),
    ]
)
CLEANED_SCHEMA = StructType(
    [StructField("id", StringType()), StructField("words", ArrayType(StringType()))]
    + [StructField(c, StringType()) for c in ("aspect", "category", "sentiment")]
)


def ingest_ratings_incremental(
    spark: SparkSession, source: str, work: str, files_per_batch: int = 1, interval: str | None = None
) -> DataFrame:
    """Type the rating files not seen before; append counted rows and quarantine the rest.

    Returns the typed table; ``read_quarantine`` returns the rejected raw rows. Both are parts of
    ``work/ratings``, so that each batch is read, parsed and written once.
    With ``interval`` the job keeps running in the background (see ``run_stream``).
    """
    stream = file_stream(spark, source, RAW_SCHEMAS["movie_ratings"], files_per_batch)
    ingested = f"{work}/ratings"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(typed_or_rejected(df), ingested, batch_id)

    run_stream(stream, on_batch, f"{work}/checkpoint", "append", query_name(work), interval)
    if not path_exists(spark, ingested):
        return spark.createDataFrame([], TYPED_RATINGS_SCHEMA)
    return read_appended(spark, ingested).where("counts").select(*TYPED_RATINGS_SCHEMA.names)


def typed_or_rejected(ratings: DataFrame) -> DataFrame:
    """Every row typed, with ``counts``; a row that does not count keeps its untouched values in ``raw``."""
    facts = ratings.select(*R.typed_rating_columns(), F.struct(*RAW_SCHEMAS["movie_ratings"].names).alias("raw"))
    counts = R.non_empty("user_id") & R.non_empty("movie_id") & F.col("rating").isNotNull()
    marked = facts.withColumn("counts", F.coalesce(counts, F.lit(False)))
    return marked.withColumn("raw", F.when(~F.col("counts"), F.col("raw")))


def read_quarantine(spark: SparkSession, work: str) -> DataFrame:
    """The raw rating rows the incremental ingest rejected so far."""
    return read_appended(spark, f"{work}/ratings").where("not counts").select("raw.*")


def reviews_clean_incremental(
    spark: SparkSession, source: str, stop_words: DataFrame, work: str, files_per_batch: int = 1,
    interval: str | None = None,
) -> DataFrame:
    """Clean review files as they arrive and merge them into the stored table by annotation key.

    Each batch stores its cleaned rows (one per key touched, with that batch's tokens). The
    stored table merges on read: a key gathers the tokens of every batch that touched it, in
    batch order, so a key stored earlier gains the new tokens. Every ``COMPACT_EVERY`` batches
    the merged table is stored as a snapshot that later reads start from.
    """
    stream = file_stream(spark, source, RAW_SCHEMAS["hotel_reviews"], files_per_batch)
    changes = f"{work}/cleaned"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(V.reviews_clean(df, stop_words), changes, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact(spark, changes, merged_cleaned, COMPACT_EVERY)

    run_stream(stream, on_batch, f"{work}/checkpoint", "append", query_name(work), interval)
    if not path_exists(spark, changes):
        return spark.createDataFrame([], CLEANED_SCHEMA)
    return merged_cleaned(read_since_snapshot(spark, changes))


def merged_cleaned(changes: DataFrame) -> DataFrame:
    """Fold batch contributions into one row per key, batches in order."""
    parts = F.array_sort(F.collect_list(F.struct(F.col(BATCH), F.col("words"))))
    merged = changes.groupBy(*V.KEY).agg(F.flatten(F.transform(parts, lambda p: p["words"])).alias("words"))
    return merged.select("id", "words", "aspect", "category", "sentiment")
