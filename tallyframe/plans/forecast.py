"""Monthly revenue of each product category, three months ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.numbers import MONEY
from tallyframe.plans.commerce import line_revenue
from tallyframe.sources.tables import read_tables
from tallyframe.workspace import scratch_dir

AHEAD = 3
# Months whose mean may serve as forecast; past errors decide between them.
WINDOWS = (1, 2, 3, 6, 12)


def _month_sales(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """(product_category_name, month, revenue), with months counted from year 0."""
    per_order = lines.groupBy("order_id", "product_id").agg(F.sum(line_revenue()).alias("revenue"))
    per_product = per_order.join(orders, "order_id").groupBy("month", "product_id").agg(F.sum("revenue").alias("revenue"))
    return per_product.where("revenue is not null").join(products.select("product_id", "product_category_name"), "product_id")


def commerce_revenue_forecast(orders: DataFrame, lines: DataFrame, products: DataFrame, work: str) -> DataFrame:
    """(product_category_name, order_year, order_month, revenue, forecast) for the last three months and the next three.

    A forecast is a category's mean revenue over the last months before the three it is made for. How
    many months is the same for all categories: the number that would have served best for the three
    months before, so no forecast uses what it is to foretell. Sums per category are stored in ``work``.
    """
    bought = F.col("order_purchase_timestamp")
    dated = orders.select("order_id", (F.year(bought) * 12 + F.month(bought) - 1).alias("month")).where("month is not null")
    latest = dated.agg(F.max("month")).first()[0] or 0

    def revenue(first: int, last: int) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("month").between(first, last), F.col("revenue"))), F.lit(0)).cast(MONEY)

    # Three forecasts, made before month ``latest + 1 - back``: the oldest only serves to judge the windows.
    made = (2 * AHEAD, AHEAD, 0)
    means = [
        (revenue(latest + 1 - back - k, latest - back).cast("double") / k).alias(f"mean_{back}_{k}") for back in made for k in WINDOWS
    ]
    actual = [revenue(latest - ago, latest - ago).alias(f"actual_{ago}") for ago in range(2 * AHEAD)]
    _month_sales(dated, lines, products).groupBy("product_category_name").agg(*means, *actual).write.parquet(work)
    totals = lines.sparkSession.read.parquet(work)

    def error(back: int, k: int) -> F.Column:
        misses = [F.abs(F.col(f"actual_{ago}").cast("double") - F.col(f"mean_{back}_{k}")) for ago in range(back - AHEAD, back)]
        return F.coalesce(F.sum(sum(misses[1:], misses[0])), F.lit(0.0)).alias(f"{back}_{k}")

    errors = totals.agg(*(error(back, k) for back in made[:-1] for k in WINDOWS)).first()
    best = {back - AHEAD: min(WINDOWS, key=lambda k: errors[f"{back}_{k}"]) for back in made[:-1]}
    rows = []
    for month in range(latest + 1 - AHEAD, latest + 1 + AHEAD):
        back = AHEAD if month <= latest else 0
        known = F.col(f"actual_{latest - month}") if month <= latest else F.lit(None).cast(MONEY)
        rows.append(F.struct(
            F.lit(month // 12).alias("order_year"), F.lit(month % 12 + 1).alias("order_month"),
            known.alias("revenue"), F.col(f"mean_{back}_{best[back]}").alias("forecast"),
        ))
    return totals.select("product_category_name", F.inline(F.array(*rows)))


def commerce_revenue_forecast_from_tables(spark: SparkSession, root: str) -> DataFrame:
    tables = read_tables(spark, root, "shop_orders", "order_lines", "products")
    return commerce_revenue_forecast(*tables, f"{scratch_dir(spark, 'forecast')}/sums")
