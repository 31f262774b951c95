"""Shop commerce analyses: order volumes, review scores and revenue.

Amounts are taken at their two-decimal value as exact decimals and summed exactly. A line's
revenue is price plus freight; a line with either amount missing is left out of sums but still
counted as a line. Timestamps are zone-less wall-clock values, so calendar parts need no time zone.

Facts are reduced before they meet a dimension: lines are summed per product before the product
lookup, orders are counted per customer before the customer lookup, and review and line sides of
the many-to-many review/line join are both pre-aggregated per order, so skewed sellers, customers
or orders cost map-side partial aggregation only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.dates import in_year
from tallyframe.functions.numbers import MONEY, decimal_number, mean_of, money, round_half_up
from tallyframe.operators.aggregates import one_row
from tallyframe.operators.joins import fits_broadcast
from tallyframe.operators.ranking import number_rows, number_small
from tallyframe.sources.tables import read_tables

REVENUE_YEAR = 2024
MIN_SCORE = 1.0
MAX_SCORE = 5.0
CREATED_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def line_revenue() -> F.Column:
    """price + freight_value at two decimals; NULL when either is missing."""
    return money("price") + money("freight_value")


def _sum_money(c: F.Column | str) -> F.Column:
    return F.sum(c).cast(MONEY)


# ---------------------------------------------------------------- counts


def commerce_entity_counts(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: distinct order ids, distinct subscriber ids, distinct seller ids (non-null, exact text)."""
    return one_row(
        orders.agg(F.count_distinct("order_id").alias("total_orders")),
        customers.agg(F.count_distinct("subscriber_id").alias("total_customers")),
        lines.agg(F.count_distinct("seller_id").alias("total_sellers")),
    )


def _orders_per_customer(orders: DataFrame, *keys: F.Column) -> DataFrame:
    return orders.groupBy("customer_trx_id", *keys).agg(F.count("order_id").alias("n"))


def commerce_orders_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(position, customer_country, total_orders): orders of known customers per country as stored."""
    per = _orders_per_customer(orders).join(customers.select("customer_trx_id", "customer_country"), "customer_trx_id")
    out = per.groupBy("customer_country").agg(F.sum("n").alias("total_orders"))
    return number_rows(out, [F.col("total_orders").desc(), F.col("customer_country").asc_nulls_last()])


def _year(c: str) -> F.Column:
    return F.year(c).cast("int")


def _month(c: str) -> F.Column:
    return F.month(c).cast("int")


def commerce_orders_by_country_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_country, order_year, order_month, total_orders) over orders of known customers."""
    ts = "order_purchase_timestamp"
    per = _orders_per_customer(orders, _year(ts).alias("order_year"), _month(ts).alias("order_month"))
    joined = per.join(customers.select("customer_trx_id", "customer_country"), "customer_trx_id")
    return joined.groupBy("customer_country", "order_year", "order_month").agg(F.sum("n").alias("total_orders"))


def commerce_orders_by_month(orders: DataFrame) -> DataFrame:
    """(order_year, order_month, total_orders); year ascending, month descending."""
    ts = "order_purchase_timestamp"
    out = orders.groupBy(_year(ts).alias("order_year"), _month(ts).alias("order_month")).agg(
        F.count("order_id").alias("total_orders")
    )
    return out.orderBy(F.col("order_year").asc_nulls_last(), F.col("order_month").desc_nulls_last())


def commerce_subscriber_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(subscriber_id, n_orders, first_purchase) over all transaction ids of each subscriber.

    Order ids are unique in the order table, so distinct orders of a subscriber are the sum of
    its transaction ids' order counts; orders are reduced per transaction id before the
    customer join, so a customer with very many orders brings one row into it.
    """
    per_trx = orders.groupBy("customer_trx_id").agg(
        F.count("order_id").alias("n"), F.min("order_purchase_timestamp").alias("t")
    )
    joined = per_trx.join(
        customers.where(F.col("subscriber_id").isNotNull()).select("customer_trx_id", "subscriber_id"),
        "customer_trx_id",
    )
    return joined.groupBy("subscriber_id").agg(F.sum("n").alias("n_orders"), F.min("t").alias("first_purchase"))


# ---------------------------------------------------------------- reviews


def valid_score(c: str = "review_score") -> F.Column:
    """The trimmed score read as a plain decimal number in [1, 5], else NULL."""
    v = decimal_number(c)
    return F.when(v.between(MIN_SCORE, MAX_SCORE), v)


def commerce_review_scores_clean(reviews: DataFrame) -> DataFrame:
    """(review_id, order_id, score, created) for each review row with a valid score, repeats kept."""
    raw = F.col("review_creation_date")

    def part(i: int) -> F.Column:
        return F.regexp_extract(raw, CREATED_PATTERN, i).cast("int")

    created = F.when(
        raw.rlike(CREATED_PATTERN),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )
    return reviews.select(
        "review_id", "order_id", valid_score().alias("score"), created.alias("created")
    ).where(F.col("score").isNotNull())


def commerce_review_mean(reviews: DataFrame) -> DataFrame:
    """One row: mean of all valid scores, rounded half-up to two decimals; NULL when none."""
    return reviews.agg(round_half_up(F.avg(valid_score()), 2).alias("avg_score"))


def commerce_review_distribution(reviews: DataFrame) -> DataFrame:
    """(review_score, total_reviews): rows with a non-null review id per valid score, ascending."""
    scored = reviews.select(valid_score().alias("review_score"), "review_id").where(F.col("review_score").isNotNull())
    return scored.groupBy("review_score").agg(F.count("review_id").alias("total_reviews")).orderBy("review_score")


def commerce_review_score_by_category(reviews: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """(product_category_name, avg_score, n_pairs) over (valid review, order line) pairs of an order.

    Both sides are reduced per order first; the pairs of one order then carry
    ``sum(score) * lines`` and ``reviews * lines``, so the pair product is never materialised.
    """
    rev = (
        reviews.select("order_id", valid_score().alias("score"))
        .where(F.col("score").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("score").alias("s"), F.count(F.lit(1)).alias("r"))
    )
    per_line = lines.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("k"))
    per_product = (
        rev.join(per_line, "order_id")
        .groupBy("product_id")
        .agg(F.sum(F.col("s") * F.col("k")).alias("s"), F.sum(F.col("r") * F.col("k")).alias("n"))
    )
    per = per_product.join(products.select("product_id", "product_category_name"), "product_id")
    out = per.groupBy("product_category_name").agg(F.sum("s").alias("s"), F.sum("n").alias("n_pairs"))
    return out.select("product_category_name", mean_of("s", "n_pairs").alias("avg_score"), "n_pairs")


# ---------------------------------------------------------------- revenue


def _category_totals(per_product: DataFrame, products: DataFrame, *keys: str) -> DataFrame:
    joined = per_product.join(products.select("product_id", "product_category_name"), "product_id")
    return joined.groupBy(*keys, "product_category_name").agg(
        F.sum("revenue").alias("revenue"), F.sum("n_lines").alias("n_lines")
    )


def commerce_category_revenue(
    orders: DataFrame, lines: DataFrame, products: DataFrame, year: int = REVENUE_YEAR
) -> DataFrame:
    """(position, product_category_name, total_revenue) for orders purchased in ``year``.

    The year is a half-open timestamp range pushed into the order scan; the orders only filter
    the lines (a semi join), lines are summed per product, then per category.
    """
    ts_type = orders.schema["order_purchase_timestamp"].dataType
    in_year_orders = orders.where(in_year("order_purchase_timestamp", year, ts_type)).select("order_id")
    if fits_broadcast(orders):
        kept = lines.join(F.broadcast(in_year_orders), "order_id", "left_semi")
        per_product = kept.groupBy("product_id").agg(
            F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("n_lines")
        )
    else:
        # A shuffle join on order id: reduce lines per (order, product) first, so an order
        # holding many repeated lines enters the join with one row per product.
        per_order_product = lines.groupBy("order_id", "product_id").agg(
            F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("n_lines")
        )
        per_product = (
            per_order_product.join(in_year_orders, "order_id", "left_semi")
            .groupBy("product_id")
            .agg(F.sum("revenue").alias("revenue"), F.sum("n_lines").alias("n_lines"))
        )
    out = _category_totals(per_product, products).select(
        "product_category_name", F.col("revenue").cast(MONEY).alias("total_revenue")
    )
    # Categories come from the fixed product list, so the numbered result is small.
    return number_small(
        out, [F.col("total_revenue").desc_nulls_last(), F.col("product_category_name").asc_nulls_last()]
    ).select("position", "product_category_name", "total_revenue")


def commerce_category_revenue_by_year(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """(order_year, product_category_name, total_revenue, n_lines) over all purchase years."""
    years = orders.select("order_id", _year("order_purchase_timestamp").alias("order_year"))
    per_order_product = lines.groupBy("order_id", "product_id").agg(
        F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("n_lines")
    )
    per_product = (
        per_order_product.join(years, "order_id")
        .groupBy("order_year", "product_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("n_lines").alias("n_lines"))
    )
    out = _category_totals(per_product, products, "order_year")
    return out.select("order_year", "product_category_name", F.col("revenue").cast(MONEY).alias("total_revenue"), "n_lines")


def commerce_revenue_by_month(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(order_year, order_month, n_orders, revenue) over orders with at least one line."""
    ts = "order_purchase_timestamp"
    per_order = lines.groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"))
    joined = orders.select("order_id", _year(ts).alias("order_year"), _month(ts).alias("order_month")).join(
        per_order, "order_id"
    )
    return joined.groupBy("order_year", "order_month").agg(
        F.count("order_id").alias("n_orders"), _sum_money("revenue").alias("revenue")
    )


def commerce_seller_revenue(lines: DataFrame) -> DataFrame:
    """(position, seller_id, revenue, n_lines, n_orders) per seller, largest revenue first."""
    per_pair = (
        lines.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("n_lines"))
    )
    per = per_pair.groupBy("seller_id").agg(
        _sum_money("revenue").alias("revenue"), F.sum("n_lines").alias("n_lines"), F.count("order_id").alias("n_orders")
    )
    return number_rows(per, [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()])


def commerce_order_totals(lines: DataFrame) -> DataFrame:
    """(order_id, n_lines, items_total, freight_total) per non-null order id."""
    return (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            _sum_money(money("price")).alias("items_total"),
            _sum_money(money("freight_value")).alias("freight_total"),
        )
    )


# ---------------------------------------------------------------- entry points over a table folder


def commerce_entity_counts_from_tables(spark, root):
    return commerce_entity_counts(*read_tables(spark, root, "shop_orders", "shop_customers", "order_lines"))


def commerce_orders_by_country_from_tables(spark, root):
    return commerce_orders_by_country(*read_tables(spark, root, "shop_orders", "shop_customers"))


def commerce_orders_by_country_month_from_tables(spark, root):
    return commerce_orders_by_country_month(*read_tables(spark, root, "shop_orders", "shop_customers"))


def commerce_orders_by_month_from_tables(spark, root):
    return commerce_orders_by_month(*read_tables(spark, root, "shop_orders"))


def commerce_subscriber_orders_from_tables(spark, root):
    return commerce_subscriber_orders(*read_tables(spark, root, "shop_orders", "shop_customers"))


def commerce_review_scores_clean_from_tables(spark, root):
    return commerce_review_scores_clean(*read_tables(spark, root, "order_reviews"))


def commerce_review_mean_from_tables(spark, root):
    return commerce_review_mean(*read_tables(spark, root, "order_reviews"))


def commerce_review_distribution_from_tables(spark, root):
    return commerce_review_distribution(*read_tables(spark, root, "order_reviews"))


def commerce_review_score_by_category_from_tables(spark, root):
    return commerce_review_score_by_category(*read_tables(spark, root, "order_reviews", "order_lines", "products"))


def commerce_category_revenue_from_tables(spark, root):
    return commerce_category_revenue(*read_tables(spark, root, "shop_orders", "order_lines", "products"))


def commerce_category_revenue_by_year_from_tables(spark, root):
    return commerce_category_revenue_by_year(*read_tables(spark, root, "shop_orders", "order_lines", "products"))


def commerce_revenue_by_month_from_tables(spark, root):
    return commerce_revenue_by_month(*read_tables(spark, root, "shop_orders", "order_lines"))


def commerce_seller_revenue_from_tables(spark, root):
    return commerce_seller_revenue(*read_tables(spark, root, "order_lines"))


def commerce_order_totals_from_tables(spark, root):
    return commerce_order_totals(*read_tables(spark, root, "order_lines"))
