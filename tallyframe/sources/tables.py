"""The raw tables of the three families, stored as one Parquet dataset per table in a folder.

Reading is lazy: Catalyst prunes each scan to the columns a plan uses and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType, TimestampNTZType

RATINGS_TABLES = ("movie_ratings", "movie_catalog", "viewers", "occupations")
REVIEW_TABLES = ("hotel_reviews", "stop_words")
COMMERCE_TABLES = ("shop_customers", "shop_orders", "order_lines", "order_reviews", "products")
TABLE_NAMES = RATINGS_TABLES + REVIEW_TABLES + COMMERCE_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several raw tables from ``root``, in the order given."""
    return [read_table(spark, root, n) for n in names]


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_S, _I, _D, _TS = StringType(), IntegerType(), DateType(), TimestampNTZType()

# Declared schemas of the raw tables that arrive as streams of files or as text.
RAW_SCHEMAS = {
    "movie_ratings": _schema(("user_id", _S), ("movie_id", _S), ("rating", _S), ("ts", _S)),
    "hotel_reviews": _schema(("id", _S), ("review", _S), ("aspect", _S), ("category", _S), ("sentiment", _S)),
    "shop_orders": _schema(
        ("order_id", _S), ("customer_trx_id", _S), ("order_status", _S), ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS), ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "order_lines": _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", DoubleType()), ("freight_value", DoubleType()),
    ),
    "order_reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _S), ("review_comment_title_en", _S),
        ("review_comment_message_en", _S), ("review_creation_date", _S), ("review_answer_timestamp", _TS),
    ),
    "shop_customers": _schema(
        ("customer_trx_id", _S), ("subscriber_id", _S), ("subscribe_date", _D), ("first_order_date", _D),
        ("customer_postal_code", _S), ("customer_city", _S), ("customer_country", _S), ("customer_country_code", _S),
        ("age", _I), ("gender", _S),
    ),
    "products": _schema(
        ("product_id", _S), ("product_category_name", _S), ("product_weight_gr", _I), ("product_length_cm", _I),
        ("product_height_cm", _I), ("product_width_cm", _I),
    ),
}
