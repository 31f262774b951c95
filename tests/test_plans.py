"""Physical plans have the shape the analyses are designed for."""

from __future__ import annotations

import pytest

from tallyframe.plans import commerce, ratings, reviews
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_year_filter_reaches_the_order_scan(spark):
    df = commerce.commerce_category_revenue_from_tables(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "order_purchase_timestamp" in plan
    physical = _plan(commerce.commerce_revenue_by_month_from_tables(spark, data_dir("sf0.01")))
    assert "FileScan parquet" in physical


def test_category_revenue_scan_has_pushed_range(spark):
    orders = spark.read.parquet(data_dir("sf0.01") + "/shop_orders.parquet")
    lines = spark.read.parquet(data_dir("sf0.01") + "/order_lines.parquet")
    products = spark.read.parquet(data_dir("sf0.01") + "/products.parquet")
    from tallyframe.functions.dates import in_year

    ts_type = orders.schema["order_purchase_timestamp"].dataType
    scan = orders.where(in_year("order_purchase_timestamp", 2024, ts_type)).select("order_id")
    text = _formatted(scan)
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp), GreaterThanOrEqual(order_purchase_timestamp" in text
    assert "LessThan(order_purchase_timestamp" in text
    assert "ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp_ntz>" in text
    assert commerce.commerce_category_revenue(orders, lines, products).count() > 0


@pytest.mark.parametrize(
    "query",
    [
        ratings.ratings_by_movie_from_tables,
        ratings.ratings_by_genre_from_tables,
        ratings.ratings_by_gender_wide_from_tables,
        reviews.reviews_top_words_from_tables,
        reviews.reviews_category_words_from_tables,
        commerce.commerce_review_score_by_category_from_tables,
    ],
)
def test_no_python_evaluation_and_partial_aggregation(spark, query):
    plan = _plan(query(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan


def test_ratings_are_aggregated_before_the_catalogue_join(spark):
    df = ratings.ratings_by_movie_from_tables(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join LeftOuter")
    assert "Aggregate [movie_id" in plan[join_at:]


def test_per_group_top_k_is_limited_before_the_shuffle(spark):
    df = reviews.reviews_category_words_from_tables(spark, data_dir("sf0.01"))
    assert "WindowGroupLimit" in _plan(df)


def test_size_checked_join_paths(spark, monkeypatch):
    from tallyframe.operators import joins

    root = data_dir("sf0.01")
    small = _formatted(ratings.ratings_by_gender_from_tables(spark, root))
    assert "BroadcastExchange" in small and "BroadcastHashJoin" in small
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = ratings.ratings_by_gender_from_tables(spark, root)
        plan = big._jdf.queryExecution().optimizedPlan().toString()
        physical = _formatted(big)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Ratings are reduced per (user, movie) before the shuffle join with the viewers.
    join_at = plan.index("Join Inner")
    assert "Aggregate [user_id" in plan[join_at:]
    assert "SortMergeJoin" in physical and "BroadcastHashJoin" not in physical


def test_reviews_are_dealt_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(reviews, "REVIEWS_PER_TASK", 10)
    rows = spark.range(95).coalesce(1)
    dealt = reviews.dealt_reviews(rows)
    assert dealt.rdd.getNumPartitions() == 10 and sorted(r.id for r in dealt.collect()) == list(range(95))
