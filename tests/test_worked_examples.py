"""Small tables with results worked out by hand from what each analysis promises."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallyframe.plans import commerce, orders, ratings, reports, reviews
from tallyframe.sources.tables import RAW_SCHEMAS


@pytest.fixture(scope="module")
def movies(spark):
    """Ratings by viewers at the edges of the age bands; movie 9 is not catalogued."""
    rated = [
        ("1", "10", "4", "0"), ("2", "10", "2", "0"), ("3", "10", "5", "31536000"), ("4", "10", "3", "x"),
        (" 1 ", "10", "5", "86400"), ("5", "9", "1", "0"), ("1", "11", "bad", "0"), ("7", "11", "4", "0"),
    ]
    viewers = [("1", "M", "18", "0", ""), ("2", "F", "35", "0", ""), ("3", "M", "50", "0", ""), ("4", "F", "51", "0", ""), ("5", "M", "x", "0", "")]
    catalog = [(1, "10,Harbour, The (1990),Drama|Comedy"), (2, "11,Quiet,Drama")]
    return {
        "ratings": spark.createDataFrame(rated, RAW_SCHEMAS["movie_ratings"]),
        "viewers": spark.createDataFrame(viewers, "user_id string, gender string, age string, occupation_id string, zip string"),
        "catalog": spark.createDataFrame(catalog, "line_no long, line string"),
    }


def test_wide_reports(movies):
    tables = movies["ratings"], movies["viewers"], movies["catalog"]
    # Bands are closed on the right: 18 is in 0-18, 35 in 18-35, 50 in 35-50. Viewer 7 is unknown.
    age = {r.movie_id: r.line for r in reports.ratings_age_wide_report(*tables).collect()}
    assert age == {
        "10": "Harbour, The (1990):\t[0-18: 4.50, 18-35: 2.00, 35-50: 5.00, 50+: 3.00]",
        "11": "Quiet:\t[0-18: NA, 18-35: NA, 35-50: NA, 50+: NA]",
    }
    gender = {r.movie_id: r.line for r in reports.ratings_gender_wide_report(*tables).collect()}
    assert gender == {"10": "Harbour, The (1990):\tMale: 4.67, Female: 2.50", "11": "Quiet:\tMale: 0.00, Female: 0.00"}


def test_genre_years(movies):
    got = {(r.genre, r.year): (r.avg_rating, r.n_ratings) for r in ratings.ratings_by_genre_year(movies["ratings"], movies["catalog"]).collect()}
    assert got == {
        ("Drama", 1970): (3.75, 4), ("Comedy", 1970): (11 / 3, 3), ("Drama", 1971): (5.0, 1), ("Comedy", 1971): (5.0, 1),
        ("Drama", None): (3.0, 1), ("Comedy", None): (3.0, 1), ("Unknown", 1970): (1.0, 1),
    }


def test_years_far_from_now(spark):
    # A time in milliseconds, one second before 1970, and the first second of year 10000.
    rows = [("1", "1", "4", str(t)) for t in (1_700_000_000_000, -1, 253_402_300_800)]
    got = {r.year for r in ratings.ratings_by_year(spark.createDataFrame(rows, RAW_SCHEMAS["movie_ratings"])).collect()}
    assert got == {55840, 1969, 10000}


def test_numeric_ratings_are_checked_like_text(spark):
    rows = [(" 1 ", "5", 4.0, 0), ("2", "5 ", float("nan"), 0), ("3", "5", float("inf"), 0), ("", "5", 1.0, 0)]
    facts = spark.createDataFrame(rows, "user_id string, movie_id string, rating double, ts long")
    assert [tuple(r) for r in ratings.counted_ratings(facts).collect()] == [("1", "5", 4.0, 0)]


def test_movies_liked_together_and_genre_places(spark):
    both = [(str(u), m, "4", "0") for u in range(5) for m in ("a", "b")]
    rows = both + [("9", "a", "5", "0"), ("0", "a", "4.5", "0"), ("8", "c", "4", "0"), ("0", "c", "3.5", "0")]
    table = spark.createDataFrame(rows, RAW_SCHEMAS["movie_ratings"])
    catalog = spark.createDataFrame([(1, "a,First,X|Y|X"), (2, "c,Third,X")], "line_no long, line string")
    liked = sorted(tuple(r) for r in ratings.movies_also_liked(table, catalog).collect())
    assert liked == [("a", 1, "b", "Unknown", 5, 5 / 6), ("b", 1, "a", "First", 5, 5 / 6)]
    placed = sorted((r.genre, r.position, r.movie_id, r.n_ratings) for r in ratings.ratings_genre_leaderboard(table, catalog).collect())
    assert placed == [("Unknown", 1, "b", 5), ("X", 1, "a", 7), ("Y", 1, "a", 7)]


def test_aspect_words_and_sentiments(spark):
    rows = [("1", "good good room", "A", "C", "positive"), ("2", "bad room", "A", None, "negative"), ("3", "room", None, "C", "positive")]
    tokens = reviews.cleaned_tokens(spark.createDataFrame(rows, RAW_SCHEMAS["hotel_reviews"]), spark.createDataFrame([("bad",)], "stopword string"))
    words = sorted(tuple(r) for r in reviews.reviews_aspect_words(tokens).collect())
    assert words == [("A", "negative", 1, "room", 1), ("A", "positive", 1, "good", 2), ("A", "positive", 2, "room", 1)]
    assert sorted(tuple(r) for r in reviews.reviews_aspect_sentiment(tokens).collect()) == [("A", "negative", 1), ("A", "positive", 1)]


@pytest.fixture(scope="module")
def shop(spark):
    """Two subscribers, one with two customer ids; a repeated line; an order without customer."""

    def order(key, customer, bought, delivered=None, estimated=None):
        return key, customer, "delivered", bought, None, None, delivered, estimated

    jan, feb = dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 2, 1, 1)
    placed = [order("o1", "t1", jan, feb, jan), order("o2", "t2", feb, feb, dt.datetime(2024, 2, 2, 1)), order("o3", "t3", feb), order("o4", "?", jan)]
    lines = [("o1", 1, "p1", "s", None, 1.1, 0.2), ("o1", 1, "p1", "s", None, 1.1, 0.2), ("o2", 1, "p2", "s", None, 5.0, None)]
    scores = [("r1", "o1", "4", None, None, None, None), ("r2", "o1", " 5", None, None, None, None), ("r3", "zz", "6", None, None, None, None)]
    people = [("t1", "A", " fr "), ("t2", "A", None), ("t3", "B", "IT")]
    return {
        "orders": spark.createDataFrame(placed, RAW_SCHEMAS["shop_orders"]),
        "lines": spark.createDataFrame(lines, RAW_SCHEMAS["order_lines"]),
        "reviews": spark.createDataFrame(scores, RAW_SCHEMAS["order_reviews"]),
        "customers": spark.createDataFrame(people, "customer_trx_id string, subscriber_id string, customer_country string"),
        "products": spark.createDataFrame([("p1", "toys")], "product_id string, product_category_name string"),
    }


def test_order_facts_and_totals(shop):
    facts = {r.order_id: tuple(r)[1:] for r in orders.commerce_order_facts(shop["orders"], shop["customers"], shop["lines"], shop["reviews"]).collect()}
    assert facts["o1"] == (2024, 1, "A", "FR", "delivered", 1, Decimal("1.30"), 4.5, 2 / 24)
    assert facts["o2"] == (2024, 2, "A", None, "delivered", 1, None, None, 0.0)
    assert facts["o4"] == (2024, 1, None, None, "delivered", 0, None, None, None)
    totals = {r.order_id: tuple(r)[1:] for r in commerce.commerce_order_totals(shop["lines"]).collect()}
    assert totals == {"o1": (2, Decimal("2.20"), Decimal("0.40")), "o2": (1, Decimal("5.00"), None)}
    months = {r.order_month: (r.n_orders, r.revenue) for r in commerce.commerce_revenue_by_month(shop["orders"], shop["lines"]).collect()}
    assert months == {1: (1, Decimal("2.60")), 2: (1, None)}
    years = [tuple(r) for r in commerce.commerce_category_revenue_by_year(shop["orders"], shop["lines"], shop["products"]).collect()]
    assert years == [(2024, "toys", Decimal("2.60"), 2)]


def test_returning_subscribers_and_delays(shop):
    kept = sorted(tuple(r) for r in orders.commerce_cohort_retention(shop["orders"], shop["customers"]).collect())
    assert kept == [(2024, 1, 0, 1, 1, 1.0), (2024, 1, 1, 1, 1, 1.0), (2024, 2, 0, 1, 1, 1.0)]
    first = {r.subscriber_id: (r.n_orders, r.first_purchase.month) for r in commerce.commerce_subscriber_orders(shop["orders"], shop["customers"]).collect()}
    assert first == {"A": (2, 1), "B": (1, 2)}
    late = sorted(tuple(r) for r in orders.commerce_delivery_delays(shop["orders"], shop["lines"]).collect())
    assert late == [("s", 2024, 1, 1, 1.0, 2 / 24), ("s", 2024, 2, 1, 0.0, -1.0)]


def test_audit_of_broken_tables_and_of_empty_ones(shop, tmp_folder):
    tables = [shop[n] for n in ("orders", "customers", "lines", "reviews", "products")]
    got = {r.check_name: (r.n_checked, r.n_failed) for r in orders.commerce_integrity_audit(*tables, f"{tmp_folder}/full").collect()}
    assert got == {
        "orders_without_customer": (4, 1), "orders_without_lines": (4, 2), "delivered_before_purchase": (4, 0),
        "lines_without_order": (3, 0), "lines_without_product": (3, 1), "repeated_lines": (3, 1),
        "reviews_without_order": (3, 1), "repeated_reviews": (3, 0),
    }
    empty = orders.commerce_integrity_audit(*[t.limit(0) for t in tables], f"{tmp_folder}/empty").collect()
    assert len(empty) == 8 and {(r.n_checked, r.n_failed) for r in empty} == {(0, 0)}
