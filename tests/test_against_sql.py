"""Each analysis equals its DuckDB restatement over the same raw tables (as a multiset of rows)."""

from __future__ import annotations

import pytest

from tallyframe.plans import (
    commerce,
    commerce_sql,
    ratings,
    ratings_sql,
    reviews,
    reviews_sql,
)
from tests.conftest import data_dir
from tests.helpers import bag, duckdb_rows



@pytest.mark.parametrize(
    "query, statement",
    [
        (ratings.ratings_by_gender_from_tables, ratings_sql.RATINGS_BY_GENDER_SQL),
        (ratings.ratings_by_gender_wide_from_tables, ratings_sql.RATINGS_BY_GENDER_WIDE_SQL),
        (ratings.ratings_by_age_from_tables, ratings_sql.RATINGS_BY_AGE_SQL),
        (ratings.ratings_by_age_wide_from_tables, ratings_sql.RATINGS_BY_AGE_WIDE_SQL),
    ],
)
def test_viewer_joins_without_broadcast(spark, monkeypatch, query, statement):
    from tallyframe.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    root = data_dir("odd")
    assert bag(query(spark, root).collect()) == bag(duckdb_rows(root, statement))


def test_category_revenue_without_broadcast(spark, monkeypatch):
    from tallyframe.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    for tables in ("sf0.01", "odd"):
        root = data_dir(tables)
        got = bag(commerce.commerce_category_revenue_from_tables(spark, root).collect())
        assert got == bag(duckdb_rows(root, commerce_sql.COMMERCE_CATEGORY_REVENUE_SQL))
        cleaned = bag(reviews.reviews_clean_from_tables(spark, root).collect())
        assert cleaned == bag(duckdb_rows(root, reviews_sql.REVIEWS_CLEAN_SQL))


@pytest.mark.parametrize(
    "query, statement",
    [
        (ratings.ratings_by_year_from_tables, ratings_sql.RATINGS_BY_YEAR_SQL),
        (ratings.ratings_by_genre_year_from_tables, ratings_sql.RATINGS_BY_GENRE_YEAR_SQL),
        (commerce.commerce_orders_by_month_from_tables, commerce_sql.COMMERCE_ORDERS_BY_MONTH_SQL),
        (commerce.commerce_category_revenue_from_tables, commerce_sql.COMMERCE_CATEGORY_REVENUE_SQL),
        (commerce.commerce_review_scores_clean_from_tables, commerce_sql.COMMERCE_REVIEW_SCORES_CLEAN_SQL),
        (commerce.commerce_subscriber_orders_from_tables, commerce_sql.COMMERCE_SUBSCRIBER_ORDERS_SQL),
    ],
)
def test_results_do_not_depend_on_the_session_time_zone(spark, query, statement):
    root = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        got = bag(query(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == bag(duckdb_rows(root, statement))


@pytest.mark.parametrize(
    "query, statement",
    [
        (ratings.ratings_by_movie_from_tables, ratings_sql.RATINGS_BY_MOVIE_SQL),
        (ratings.ratings_orphans_from_tables, ratings_sql.RATINGS_ORPHANS_SQL),
        (ratings.ratings_by_age_wide_from_tables, ratings_sql.RATINGS_BY_AGE_WIDE_SQL),
        (commerce.commerce_review_mean_from_tables, commerce_sql.COMMERCE_REVIEW_MEAN_SQL),
        (commerce.commerce_review_scores_clean_from_tables, commerce_sql.COMMERCE_REVIEW_SCORES_CLEAN_SQL),
        (commerce.commerce_seller_revenue_from_tables, commerce_sql.COMMERCE_SELLER_REVENUE_SQL),
        (reviews.reviews_clean_from_tables, reviews_sql.REVIEWS_CLEAN_SQL),
    ],
)
def test_results_do_not_depend_on_ansi_mode(spark, query, statement):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        got = bag(query(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == bag(duckdb_rows(root, statement))


def test_likes_of_heavy_viewers_are_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ratings, "LIKES_PER_BLOCK", 7)
    root = data_dir("sf0.01")
    assert bag(ratings.movies_also_liked_from_tables(spark, root).collect()) == bag(duckdb_rows(root, ratings_sql.MOVIES_ALSO_LIKED_SQL))


def test_typed_ratings_that_do_not_count_are_rejected(spark):
    rows = [("1", "2", 3.5), ("1", "2", float("nan")), (" ", "2", 3.0), (None, "2", 3.0), ("1", "", 4.0), ("1", "2", None)]
    typed = spark.createDataFrame([(*r, None) for r in rows], "user_id string, movie_id string, rating double, ts timestamp")
    assert (ratings.counted_ratings(typed).count(), ratings.rejected_ratings(typed).count()) == (1, 5)
