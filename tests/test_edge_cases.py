"""Small hand-built tables for the rules the analyses must get right.

All rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tallyframe.plans import commerce as C
from tallyframe.plans import ratings as R
from tallyframe.plans import reports as P
from tallyframe.plans import reviews as V

RATING_COLS = "user_id string, movie_id string, rating string, ts string"
CATALOG_COLS = "line_no bigint, line string"
VIEWER_COLS = "user_id string, gender string, age string, occupation_id string, zip string"
REVIEW_COLS = "id string, review string, aspect string, category string, sentiment string"


def ratings_df(spark, rows):
    return spark.createDataFrame(rows, RATING_COLS)


def catalog_df(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], CATALOG_COLS)


def test_title_keeps_inner_commas_and_latest_line_wins(spark):
    cat = catalog_df(spark, ["7,Harbour, The (1990),Drama", "8,Old,X", "8,New, Again,Y| Y |", "short,line", "blank"])
    rows = {r.movie_id: r for r in R.movie_catalog(cat).collect()}
    assert rows["7"].title == "Harbour, The (1990)" and rows["7"].genres == ["Drama"]
    assert rows["8"].title == "New, Again" and rows["8"].genres == ["Y", "Y"] and rows["8"].line_no == 3
    assert set(rows) == {"7", "8"}


def test_age_bands_of_both_schemes(spark):
    viewers = spark.createDataFrame(
        [(str(i), "M", a, "1", "0") for i, a in enumerate(["17", "18", "35", "50", "51", "x", " 20 "])], VIEWER_COLS
    )
    rows = {r.user_id: (r.age, r.band_closed_right, r.band_closed_left) for r in R.typed_viewers(viewers).collect()}
    assert [rows[str(i)] for i in range(7)] == [
        (17, "0-18", "<18"),
        (18, "0-18", "18-34"),
        (35, "18-35", "35-49"),
        (50, "35-50", "50+"),
        (51, "50+", "50+"),
        (None, None, "Unknown"),
        (20, "18-35", "18-34"),
    ]


def test_no_qualifying_movie_gives_empty_leaderboard_best_and_report(spark):
    ratings = ratings_df(spark, [(str(u), m, "4", "0") for m in ("1", "2") for u in range(4)])
    cat = catalog_df(spark, ["1,A,X", "2,B,Y"])
    assert R.ratings_leaderboard(ratings, cat).count() == 0
    assert R.ratings_best_movie(ratings, cat).count() == 0
    assert P.ratings_report(ratings, cat).count() == 0


def test_report_rounds_half_up_and_appends_winner_block(spark):
    ratings = ratings_df(spark, [("1", "9", r, "0") for r in ("3", "3", "3", "3.5")] + [("2", "9", "3", "0")])
    lines = [r.line for r in P.ratings_report(ratings, catalog_df(spark, ["5,Other,X"])).orderBy("line_no").collect()]
    assert lines[0] == "9, Không rõ tên, 3.10, 5"
    assert lines[1:] == [
        "",
        "-" * 50,
        "KET QUA: PHIM CO DIEM TRUNG BINH CAO NHAT",
        "ID phim: 9",
        "Ten phim: Không rõ tên",
        "Diem trung binh: 3.10 / 5.0",
        "So luot danh gia: 5 luot",
        "-" * 50,
    ]
    ratings4 = ratings_df(spark, [("1", "9", r, "0") for r in ("3", "3", "3", "3.5")])
    kv = P.export_ratings_key_value(ratings4, catalog_df(spark, ["9,Nine,X"])).first().line
    assert kv == "Nine\tAverage Rating: 3.13 (Total Ratings: 4)"


def test_uncatalogued_and_unrated_movies(spark):
    ratings = ratings_df(spark, [("1", "404", "4", "0")])
    viewers = spark.createDataFrame([("1", "M", "30", "1", "0")], VIEWER_COLS)
    cat = catalog_df(spark, ["1,Lonely,Drama"])
    assert [(r.movie_id, r.title) for r in R.ratings_by_movie(ratings, cat).collect()] == [("404", "Unknown")]
    wide = [(r.movie_id, r.male_avg, r.female_avg) for r in R.ratings_by_gender_wide(ratings, viewers, cat).collect()]
    assert wide == [("1", 0.0, 0.0)]
    orphans = R.ratings_orphans(ratings, cat, viewers).first().asDict()
    assert orphans == {
        "orphan_movie_ratings": 1, "orphan_movies": 1, "unknown_user_ratings": 0, "unrated_movies": 1, "rejected_rows": 0,
    }


def test_genre_mean_is_over_ratings_not_movie_means(spark):
    ratings = ratings_df(spark, [("1", "1", "5", "0"), ("2", "1", "5", "0"), ("3", "1", "5", "0"), ("1", "2", "1", "0")])
    cat = catalog_df(spark, ["1,A,Drama", "2,B,Drama|Drama"])
    rows = {r.genre: (r.avg_rating, r.n_ratings) for r in R.ratings_by_genre(ratings, cat).collect()}
    assert rows == {"Drama": (17 / 5, 5)}


def test_occupation_resolution(spark):
    ratings = ratings_df(spark, [("1", "1", "4", "0"), ("2", "1", "2", "0"), ("3", "1", "3", "0"), ("4", "1", "5", "0")])
    viewers = spark.createDataFrame(
        [("1", "M", "30", "99", "0"), ("2", "F", "30", " 1 ", "0"), ("3", "F", "30", None, "0")], VIEWER_COLS
    )
    occ = spark.createDataFrame([("1", "teacher")], "occupation_id string, occupation string")
    rows = {r.occupation: r.n_ratings for r in R.ratings_by_occupation(ratings, viewers, occ).collect()}
    assert rows == {"99": 1, "teacher": 1, "Unknown": 2}


def test_rating_year_in_utc_and_unreadable_time(spark):
    ratings = ratings_df(spark, [("1", "1", "4", "1577836799"), ("1", "1", "2", " 1577836800 "), ("1", "1", "3", "x")])
    rows = {r.year: r.n_ratings for r in R.ratings_by_year(ratings).collect()}
    assert rows == {2019: 1, 2020: 1, None: 1}


def test_review_cleaning_rules(spark):
    # Made-up review text and labels.
    reviews = spark.createDataFrame(
        [
            ("1", "Phòng SẠCH, và sạch!", "ROOM", "HOTEL", "positive"),
            ("2", "và và", "ROOM", "HOTEL", "positive"),
            ("id", "review", "aspect", "category", "sentiment"),
            ("3", "a b", "ROOM", "HOTEL", "negative"),
            ("3", "c\ta", "ROOM", "HOTEL", "negative"),
            (None, "x", "ROOM", "HOTEL", "negative"),
        ],
        REVIEW_COLS,
    )
    stop = spark.createDataFrame([("và",), ("VÀ",)], "stopword string")
    rows = {r.id: r.words for r in V.reviews_clean(reviews, stop).collect()}
    assert rows == {"1": ["phòng", "sạch", "sạch"], "3": ["a", "c\ta", "b"]}


def test_sentiment_and_category_words(spark):
    # Made-up review text and labels.
    rows = [("1", "quiet quiet", "A", "ROOM", "positive"), ("2", "quiet", "A", "ROOM", "negative"),
            ("3", "quiet", "A", "ROOM", "neutral")]
    tokens = V.cleaned_tokens(spark.createDataFrame(rows, REVIEW_COLS), spark.createDataFrame([("x",)], "stopword string"))
    sw = {(r.sentiment, r.word): r.freq for r in V.reviews_sentiment_words(tokens).collect()}
    assert sw == {("positive", "quiet"): 2, ("negative", "quiet"): 1}
    assert [(r.word, r.freq) for r in V.reviews_category_words(tokens).collect()] == [("quiet", 4)]


def test_top_words_ties_break_alphabetically(spark):
    # Made-up review text.
    reviews = spark.createDataFrame([("1", "f e d c b a", "A", "C", "positive")], REVIEW_COLS)
    tokens = V.cleaned_tokens(reviews, spark.createDataFrame([("zz",)], "stopword string"))
    top = [(r.position, r.word) for r in V.reviews_top_words(tokens).orderBy("position").collect()]
    assert top == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]


def test_review_scores_validity_and_mean(spark):
    scores = ["1", "5", "4.5", "5.5", "0", "abc", None, " 3.0 ", "6", "n/a"]
    reviews = spark.createDataFrame([(f"r{i}", "o", s) for i, s in enumerate(scores)], "review_id string, order_id string, review_score string")
    assert C.commerce_review_mean(reviews).first().avg_score == 3.38
    dist = [(r.review_score, r.total_reviews) for r in C.commerce_review_distribution(reviews).collect()]
    assert dist == [(1.0, 1), (3.0, 1), (4.5, 1), (5.0, 1)]


def test_category_revenue_year_range_and_null_amounts(spark):
    ts = dt.datetime
    orders = spark.createDataFrame(
        [("o1", "c", ts(2024, 6, 1)), ("o2", "c", ts(2025, 1, 1, 0, 0, 0)), ("o3", "c", ts(2024, 12, 31, 23, 59, 59))],
        "order_id string, customer_trx_id string, order_purchase_timestamp timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [("o1", "p", 10.0, 2.5), ("o3", "p", 5.0, None), ("o2", "p", 100.0, 1.0), ("o3", "q", None, None)],
        "order_id string, product_id string, price double, freight_value double",
    )
    products = spark.createDataFrame([("p", "toys"), ("q", "#N/A")], "product_id string, product_category_name string")
    rows = {r.product_category_name: (r.position, r.total_revenue) for r in C.commerce_category_revenue(orders, lines, products).collect()}
    assert {k: (p, float(v) if v is not None else None) for k, (p, v) in rows.items()} == {"toys": (1, 12.5), "#N/A": (2, None)}


def test_review_score_by_category_counts_pairs(spark):
    reviews = spark.createDataFrame([("r1", "o1", "4"), ("r2", "o1", "2"), ("r3", "o2", "x")],
                                    "review_id string, order_id string, review_score string")
    lines = spark.createDataFrame([("o1", "p"), ("o1", "p"), ("o1", "q"), ("o2", "p")], "order_id string, product_id string")
    products = spark.createDataFrame([("p", "toys"), ("q", None)], "product_id string, product_category_name string")
    rows = {r.product_category_name: (r.avg_score, r.n_pairs) for r in C.commerce_review_score_by_category(reviews, lines, products).collect()}
    assert rows == {"toys": (3.0, 4), None: (3.0, 2)}


def test_numbering_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 97).alias("k"), F.col("id").alias("v"))
    from tallyframe.operators.ranking import number_rows

    rows = number_rows(df, [F.col("k").desc(), F.col("v").asc()]).collect()
    assert [r.position for r in rows] == list(range(1, 5001))
    expected = sorted(((r.k, r.v) for r in rows), key=lambda t: (-t[0], t[1]))
    assert [(r.k, r.v) for r in rows] == expected


def test_index_rows_is_dense_and_distinct(spark):
    from tallyframe.operators.ranking import index_rows

    df = spark.range(0, 3000, numPartitions=5).select((F.col("id") * 7).cast("string").alias("v")).distinct()
    rows = index_rows(df, "i").collect()
    assert sorted(r.i for r in rows) == list(range(3000))
    assert len({r.v for r in rows}) == 3000
