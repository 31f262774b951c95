"""Running aggregates over streams of files: per movie, per year, per month, per score, per category.

Each job keeps its aggregate in Spark's checkpointed state store (keyed by movie, year, month,
score or product, so the state is bounded by the number of keys, not by time). No watermark
is set: late rows must still count in their own group, and the keyed state never needs to be
dropped. Every micro-batch emits the new values of the keys it touched (update mode) into a
batch-partitioned change table; the current result is the latest row per key. Every
``COMPACT_EVERY`` batches the latest rows are stored as a snapshot, so reading the result
touches the snapshot and the few batches after it.

By default a job processes the files that have arrived and stops, which suits scheduled
runs. Given an ``interval`` it keeps running in the background on a processing-time trigger,
named ``tallyframe:<work folder>`` in ``spark.streams.active``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.functions.dates import epoch_utc_year, in_year
from tallyframe.functions.numbers import MONEY, mean_of
from tallyframe.operators.joins import fits_broadcast
from tallyframe.operators.ranking import number_small
from tallyframe.plans import commerce as C
from tallyframe.plans import ratings as R
from tallyframe.sources.tables import RAW_SCHEMAS
from tallyframe.streaming.tables import (
    compact,
    file_stream,
    latest_rows,
    path_exists,
    query_name,
    read_latest,
    run_stream,
    write_batch,
)

# Batches between snapshots of a result's change table; reads then touch at most this many
# batch partitions besides the newest snapshot.
COMPACT_EVERY = 20


def _keyed_result(
    spark: SparkSession,
    running: DataFrame,
    finish,
    keys: list[str],
    work: str,
    empty_schema: StructType,
    interval: str | None = None,
) -> DataFrame:
    """Run a keyed streaming aggregate over the available input; return the latest rows.

    With ``interval`` the query keeps running afterwards (see ``run_stream``); the returned
    DataFrame reads the result as committed so far, and ``current_result`` reads it again later.
    """
    result = f"{work}/result"

    def merged(changes: DataFrame) -> DataFrame:
        return latest_rows(changes, keys)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(finish(df), result, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact(spark, result, merged, COMPACT_EVERY)

    run_stream(running, on_batch, f"{work}/checkpoint", name=query_name(work), interval=interval)
    return current_result(spark, work, keys, empty_schema)


def current_result(spark: SparkSession, work: str, keys: list[str], empty_schema: StructType) -> DataFrame:
    """The latest committed rows of a running aggregate kept in ``work``."""
    result = f"{work}/result"
    if not path_exists(spark, result):
        return spark.createDataFrame([], empty_schema)
    return read_latest(spark, result, keys)


def stream_ratings_by_movie(
    spark: SparkSession, source: str, catalog: DataFrame, work: str, files_per_batch: int = 1,
    interval: str | None = None,
) -> DataFrame:
    """(movie_id, title, avg_rating, n_ratings) over all rating files that arrived in ``source``.

    Equals the batch ``ratings_by_movie`` over the same rows, whatever the batch split. The
    catalogue is static; titles are looked up for the movies each batch touched.
    """
    stream = file_stream(spark, source, RAW_SCHEMAS["movie_ratings"], files_per_batch)
    running = R.movie_stats(R.rating_facts(stream))
    titles = R.movie_catalog(catalog).select("movie_id", "title")

    def finish(df: DataFrame) -> DataFrame:
        return df.join(titles, "movie_id", "left").select(
            "movie_id",
            F.coalesce("title", F.lit(R.UNKNOWN)).alias("title"),
            mean_of("rating_sum", "n_ratings").alias("avg_rating"),
            "n_ratings",
        )

    schema = "movie_id string, title string, avg_rating double, n_ratings bigint"
    return _keyed_result(spark, running, finish, ["movie_id"], work, StructType.fromDDL(schema), interval)


def stream_ratings_by_year(
    spark: SparkSession, source: str, work: str, files_per_batch: int = 1, interval: str | None = None
) -> DataFrame:
    """(year, avg_rating, n_ratings) by UTC year over all rating files that arrived in ``source``."""
    stream = file_stream(spark, source, RAW_SCHEMAS["movie_ratings"], files_per_batch)
    running = R.counted_ratings(stream).groupBy(epoch_utc_year("ts").alias("year")).agg(
        F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n_ratings")
    )

    def finish(df: DataFrame) -> DataFrame:
        return df.select("year", mean_of("s", "n_ratings").alias("avg_rating"), "n_ratings")

    schema = StructType.fromDDL("year int, avg_rating double, n_ratings bigint")
    out = _keyed_result(spark, running, finish, ["year"], work, schema, interval)
    return out.orderBy(F.col("year").asc_nulls_last())


def stream_orders_by_month(
    spark: SparkSession, source: str, work: str, files_per_batch: int = 1, interval: str | None = None
) -> DataFrame:
    """(order_year, order_month, total_orders) over all order files; late orders count in their month."""
    stream = file_stream(spark, source, RAW_SCHEMAS["shop_orders"], files_per_batch)
    ts = F.col("order_purchase_timestamp")
    running = stream.groupBy(
        F.year(ts).cast("int").alias("order_year"), F.month(ts).cast("int").alias("order_month")
    ).agg(F.count("order_id").alias("total_orders"))
    schema = StructType.fromDDL("order_year int, order_month int, total_orders bigint")
    out = _keyed_result(spark, running, lambda df: df, ["order_year", "order_month"], work, schema, interval)
    return out.orderBy(F.col("order_year").asc_nulls_last(), F.col("order_month").desc_nulls_last())


def stream_review_distribution(
    spark: SparkSession, source: str, work: str, files_per_batch: int = 1, interval: str | None = None
) -> DataFrame:
    """(review_score, total_reviews) over all review files; invalid scores are skipped, never fatal."""
    stream = file_stream(spark, source, RAW_SCHEMAS["order_reviews"], files_per_batch)
    running = (
        stream.select(C.valid_score().alias("review_score"), "review_id")
        .where(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(F.count("review_id").alias("total_reviews"))
    )
    schema = StructType.fromDDL("review_score double, total_reviews bigint")
    out = _keyed_result(spark, running, lambda df: df, ["review_score"], work, schema, interval)
    return out.orderBy("review_score")


def stream_category_revenue(
    spark: SparkSession,
    source: str,
    orders: DataFrame,
    products: DataFrame,
    work: str,
    year: int = C.REVENUE_YEAR,
    files_per_batch: int = 1,
    interval: str | None = None,
) -> DataFrame:
    """(position, product_category_name, total_revenue) over all order-line files for one purchase year.

    Lines stream in; orders and products are static. Each batch keeps only lines of orders
    purchased in ``year`` (a stream-static semi join, broadcast after a size check) and adds
    their revenue to the state of their product. Categories are looked up when the result is
    read, for one row per product, so a popular product never meets the lookup line by line.
    """
    stream = file_stream(spark, source, RAW_SCHEMAS["order_lines"], files_per_batch)
    ts_type = orders.schema["order_purchase_timestamp"].dataType
    in_year_orders = orders.where(in_year("order_purchase_timestamp", year, ts_type)).select("order_id")
    if fits_broadcast(orders):
        in_year_orders = F.broadcast(in_year_orders)
    kept = stream.where(F.col("product_id").isNotNull()).join(in_year_orders, "order_id", "left_semi")
    running = kept.groupBy("product_id").agg(F.sum(C.line_revenue()).alias("revenue"))

    latest = _keyed_result(spark, running, lambda df: df, ["product_id"], work, running.schema, interval)
    by_category = latest.join(products.select("product_id", "product_category_name"), "product_id").groupBy("product_category_name")
    totals = by_category.agg(F.sum("revenue").cast(MONEY).alias("total_revenue"))
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_category_name").asc_nulls_last()]
    return number_small(totals, order).select("position", "product_category_name", "total_revenue")
