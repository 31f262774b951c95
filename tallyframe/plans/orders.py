"""Order-level shop analyses: an order fact table, returning subscribers, late deliveries and table checks.

Ids match as exact text and a missing id matches nothing. Timestamps are wall-clock values without
a zone. Repeated rows are rows equal in all columns, NULL equal to NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import MICROS_PER_DAY, micros_between
from tallyframe.functions.numbers import MONEY
from tallyframe.functions.text import trim_outer
from tallyframe.operators.ranking import number_rows
from tallyframe.plans.commerce import line_revenue, valid_score
from tallyframe.sources.tables import read_tables
from tallyframe.workspace import scratch_dir

PURCHASED = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"


def _purchase_month() -> list[F.Column]:
    return [F.year(PURCHASED).alias("order_year"), F.month(PURCHASED).alias("order_month")]


def commerce_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(cohort_year, cohort_month, month_offset, active_subscribers, cohort_size, retention).

    A subscriber belongs to the month of their first order. Orders are reduced to distinct months
    per customer before the lookup, and a subscriber carries at most one entry per calendar month.
    """
    month = (F.year(PURCHASED) * 12 + F.month(PURCHASED) - 1).alias("month")
    months = orders.where(F.col(PURCHASED).isNotNull()).select("customer_trx_id", month).distinct()
    known = customers.where(F.col("subscriber_id").isNotNull()).select("customer_trx_id", "subscriber_id")
    active = (
        months.join(known, "customer_trx_id")
        .groupBy("subscriber_id")
        .agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
        .select("cohort", F.explode("months").alias("month"))
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_subscribers"))
    )
    # Every subscriber is active in their first month, so that row holds the size of the cohort.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_subscribers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        "month_offset",
        "active_subscribers",
        "cohort_size",
        (F.col("active_subscribers") / F.col("cohort_size")).alias("retention"),
    )


def commerce_delivery_delays(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(seller_id, order_year, order_month, delivered_orders, late_share, mean_delay_days).

    An order counts once for each seller among its lines. Delays run from the estimated to the
    actual delivery; early deliveries count as negative delays, orders without estimate are left
    out of both measures.
    """
    delivered = orders.where(F.col(DELIVERED).isNotNull()).select(
        "order_id", *_purchase_month(), micros_between(ESTIMATED, DELIVERED).alias("delay")
    )
    sellers = lines.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    return (
        delivered.join(sellers, "order_id")
        .groupBy("seller_id", "order_year", "order_month")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.avg((F.col("delay") > 0).cast("double")).alias("late_share"),
            (F.sum("delay") / F.count("delay") / MICROS_PER_DAY).alias("mean_delay_days"),
        )
    )


def commerce_order_facts(orders: DataFrame, customers: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with its customer, item count, amount, mean valid review score and delivery time.

    Repeated lines and reviews count once. Lines and reviews are reduced per order before they
    meet the orders; orders without customer, lines or reviews stay.
    """
    per_order = lines.distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(line_revenue()).cast(MONEY).alias("amount")
    )
    scores = reviews.distinct().groupBy("order_id").agg(F.avg(valid_score()).alias("review_score"))
    people = customers.select("customer_trx_id", "subscriber_id", F.upper(trim_outer("customer_country")).alias("customer_country"))
    return (
        orders.join(people, "customer_trx_id", "left")
        .join(per_order, "order_id", "left")
        .join(scores, "order_id", "left")
        .select(
            "order_id",
            *_purchase_month(),
            "subscriber_id",
            "customer_country",
            "order_status",
            F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
            "amount",
            "review_score",
            (micros_between(PURCHASED, DELIVERED) / MICROS_PER_DAY).alias("delivery_days"),
        )
    )


def store_order_facts(facts: DataFrame, out: str) -> DataFrame:
    """Write the facts divided by purchase year and month; return the stored table."""
    months = ["order_year", "order_month"]
    facts.hint("rebalance", *months).write.partitionBy(*months).parquet(out)
    return facts.sparkSession.read.schema(facts.schema).parquet(out).select(facts.columns)


def _fifth(rows: DataFrame, value: str, name: str) -> DataFrame:
    """``rows`` with a score from 1 to 5: how many fifths of all rows have a lower value. Equal values score alike."""
    numbered = number_rows(rows, [F.col(value).asc()], "row")
    lower = numbered.groupBy(value).agg((F.min("row") - 1).alias("lower"))
    total = numbered.count()
    return numbered.join(lower, value).select(*rows.columns, F.expr(f"cast(1 + 5 * lower div {max(total, 1)} as int)").alias(name))


def commerce_subscriber_scores(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """(subscriber_id, last_purchase, n_orders, amount, recency_score, frequency_score, amount_score) per subscriber.

    Scores run from 1 (longest ago, fewest, least) to 5 and compare each subscriber with all others. Repeated
    order lines count once. All orders of a subscriber count, over all their transaction ids.
    """
    amounts = lines.distinct().groupBy("order_id").agg(F.sum(line_revenue()).alias("amount"))
    known = customers.where(F.col("subscriber_id").isNotNull()).select("customer_trx_id", "subscriber_id")
    bought = orders.where(F.col(PURCHASED).isNotNull()).select("order_id", "customer_trx_id", PURCHASED).join(known, "customer_trx_id")
    rows = bought.join(amounts, "order_id", "left").groupBy("subscriber_id").agg(
        F.max(PURCHASED).alias("last_purchase"),
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount"),
    )
    for value, name in (("last_purchase", "recency_score"), ("n_orders", "frequency_score"), ("amount", "amount_score")):
        rows = _fifth(rows, value, name)
    return rows


# ---------------------------------------------------------------- table checks


def _unmatched(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    return df.join(other.select(key).distinct(), key, "left_anti").select(*df.columns, F.lit(1).cast("long").alias("n_failed"))


def _repeated(df: DataFrame) -> DataFrame:
    counted = df.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("n_failed"))
    return counted.where(F.col("n_failed") > 0)


def commerce_integrity_audit(
    orders: DataFrame, customers: DataFrame, lines: DataFrame, reviews: DataFrame, products: DataFrame, out: str
) -> DataFrame:
    """(check_name, n_checked, n_failed) for broken references, repeated rows and impossible dates.

    The failing rows of each check are written to ``out/<check_name>``; their ``n_failed`` says how
    many rows of the table each stands for, so many copies of one row are stored as one.
    """
    early = orders.where(F.col(DELIVERED) < F.col(PURCHASED)).withColumn("n_failed", F.lit(1).cast("long"))
    checks = {
        "orders_without_customer": (orders, _unmatched(orders, customers, "customer_trx_id")),
        "orders_without_lines": (orders, _unmatched(orders, lines, "order_id")),
        "delivered_before_purchase": (orders, early),
        "lines_without_order": (lines, _unmatched(lines, orders, "order_id")),
        "lines_without_product": (lines, _unmatched(lines, products, "product_id")),
        "repeated_lines": (lines, _repeated(lines)),
        "reviews_without_order": (reviews, _unmatched(reviews, orders, "order_id")),
        "repeated_reviews": (reviews, _repeated(reviews)),
    }
    counts = []
    for name, (table, failed) in checks.items():
        failed.write.parquet(f"{out}/{name}")
        stored = orders.sparkSession.read.schema(failed.schema).parquet(f"{out}/{name}")
        counts.append(table.agg(F.count(F.lit(1)).alias("n_checked"), F.lit(0).cast("long").alias("n_failed")).withColumn("check_name", F.lit(name)))
        counts.append(stored.agg(F.lit(0).cast("long").alias("n_checked"), F.coalesce(F.sum("n_failed"), F.lit(0)).alias("n_failed")).withColumn("check_name", F.lit(name)))
    both = reduce(DataFrame.unionByName, counts)
    return both.groupBy("check_name").agg(F.sum("n_checked").alias("n_checked"), F.sum("n_failed").alias("n_failed"))


# ---------------------------------------------------------------- entry points over a table folder


def commerce_cohort_retention_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return commerce_cohort_retention(*read_tables(spark, root, "shop_orders", "shop_customers"))


def commerce_delivery_delays_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return commerce_delivery_delays(*read_tables(spark, root, "shop_orders", "order_lines"))


def commerce_order_facts_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    facts = commerce_order_facts(*read_tables(spark, root, "shop_orders", "shop_customers", "order_lines", "order_reviews"))
    return store_order_facts(facts, out or scratch_dir(spark, "order-facts"))


def commerce_subscriber_scores_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return commerce_subscriber_scores(*read_tables(spark, root, "shop_orders", "shop_customers", "order_lines"))


def commerce_integrity_audit_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tables = read_tables(spark, root, "shop_orders", "shop_customers", "order_lines", "order_reviews", "products")
    return commerce_integrity_audit(*tables, out or scratch_dir(spark, "shop-audit"))
