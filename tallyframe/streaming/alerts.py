"""Alerts that need two streams: badly reviewed orders, reported once both sides have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.commerce import valid_score
from tallyframe.sources.tables import RAW_SCHEMAS
from tallyframe.streaming.tables import file_stream, path_exists, query_name, read_appended, run_stream, write_batch

POOR_SCORE = 2


def stream_poor_reviews(
    spark: SparkSession, reviews_source: str, orders_source: str, work: str, files_per_batch: int = 1,
    interval: str | None = None,
) -> DataFrame:
    """One row per review of at most two points with its order, in whichever order the two arrive.

    A review equal in all columns to an earlier one is not reported again. There is no watermark,
    since a review counts however late it comes: the state keeps every order's four columns and
    every poor review. Large shops should keep it in the RocksDB state store.
    """
    reviews = file_stream(spark, reviews_source, RAW_SCHEMAS["order_reviews"], files_per_batch)
    poor = reviews.where(F.col("order_id").isNotNull() & (valid_score() <= POOR_SCORE)).dropDuplicates()
    orders = file_stream(spark, orders_source, RAW_SCHEMAS["shop_orders"], files_per_batch)
    matched = poor.select("order_id", "review_id", valid_score().alias("review_score"), "review_comment_message_en").join(
        orders.select("order_id", "customer_trx_id", "order_status", "order_purchase_timestamp"), "order_id"
    )
    result = f"{work}/result"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, result, batch_id)

    run_stream(matched, on_batch, f"{work}/checkpoint", output_mode="append", name=query_name(work), interval=interval)
    return read_appended(spark, result) if path_exists(spark, result) else spark.createDataFrame([], matched.schema)
