"""Totals that must agree across analyses, and the stored-text review pipeline end to end."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyframe.plans import commerce, ratings, reviews
from tests.conftest import data_dir


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_rating_totals_agree(spark):
    root = data_dir("sf0.01")
    n = ratings.counted_ratings(spark.read.parquet(root + "/movie_ratings.parquet")).count()
    assert _total(ratings.ratings_by_occupation_from_tables(spark, root), "n_ratings") == n
    assert _total(ratings.ratings_by_year_from_tables(spark, root), "n_ratings") == n
    assert _total(ratings.ratings_by_movie_from_tables(spark, root), "n_ratings") == n
    assert _total(ratings.ratings_by_genre_from_tables(spark, root), "n_ratings") >= n
    orphans = ratings.ratings_orphans_from_tables(spark, root).first()
    assert orphans.rejected_rows + n == spark.read.parquet(root + "/movie_ratings.parquet").count()


def test_review_totals_agree(spark):
    root = data_dir("sf0.01")
    by_cat = _total(reviews.reviews_by_category_from_tables(spark, root), "total")
    by_aspect = _total(reviews.reviews_by_aspect_from_tables(spark, root), "total")
    assert by_cat == by_aspect > 0


def test_order_totals_agree(spark):
    root = data_dir("sf0.01")
    orders = spark.read.parquet(root + "/shop_orders.parquet").count()
    assert _total(commerce.commerce_orders_by_month_from_tables(spark, root), "total_orders") == orders
    by_country = _total(commerce.commerce_orders_by_country_from_tables(spark, root), "total_orders")
    by_country_month = _total(commerce.commerce_orders_by_country_month_from_tables(spark, root), "total_orders")
    assert by_country == by_country_month <= orders
