"""Approximate counts meet their error bounds; learned models clear their quality bars."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import approx, commerce, learning, ratings, reviews
from tests.conftest import data_dir


def test_entity_counts_within_two_percent(spark):
    root = data_dir("sf0.1")
    got = approx.approx_entity_counts_from_tables(spark, root).first()
    want = commerce.commerce_entity_counts_from_tables(spark, root).first()
    for name in ("total_orders", "total_customers", "total_sellers"):
        assert abs(got[name] - want[name]) <= 0.02 * want[name]


def test_distinct_raters_exact_when_small_close_when_large(spark):
    root = data_dir("sf0.1")
    got = {r.movie_id: r.n_raters for r in approx.approx_distinct_raters_by_movie_from_tables(spark, root).collect()}
    counted = ratings.counted_ratings(spark.read.parquet(root + "/movie_ratings.parquet"))
    want = {r.movie_id: r.n for r in counted.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(got) == set(want)
    for movie, n in want.items():
        assert got[movie] == n if n < 100 else abs(got[movie] - n) <= 0.05 * n


def test_approximate_top_words_equal_exact_ranking(spark):
    root = data_dir("sf0.1")
    got = [(r.word, r.freq) for r in approx.approx_top_words_from_tables(spark, root).collect()]
    want = [(r.word, r.freq) for r in reviews.reviews_top_words_from_tables(spark, root).orderBy("position").collect()]
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_sentiment_classifier_beats_seventy_percent(spark, tmp_folder, tables):
    out = learning.review_sentiment_classifier_from_tables(spark, data_dir(tables), tmp_folder)
    rows = out.collect()
    assert rows and all(r.id is not None and int(r.id) % 5 == 0 for r in rows)
    accuracy = sum(r.predicted == r.sentiment for r in rows) / len(rows)
    assert accuracy >= 0.7
    if tables == "sf0.01":
        assert accuracy > max(Counter(r.sentiment for r in rows).values()) / len(rows)
    assert spark.read.text(tmp_folder + "/metrics").count() == 1


def test_matrix_factorization_predicts_every_held_out_pair(spark, tmp_folder):
    out = learning.rating_matrix_factorization_from_tables(spark, data_dir("sf0.01"), tmp_folder)
    stats = out.agg(F.count(F.lit(1)).alias("n"), F.count("predicted").alias("p"),
                    F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("rating"), 2))).alias("rmse")).first()
    assert stats.n > 0 and stats.p == stats.n and stats.rmse < 1.5
    metrics = json.loads(spark.read.text(tmp_folder + "/metrics").first()[0])
    assert metrics["rated_movies_rmse"] < metrics["movie_mean_rmse"]


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_review_scores_follow_the_text(spark, tmp_folder, tables):
    rows = learning.review_score_from_text_from_tables(spark, data_dir(tables), tmp_folder).collect()
    assert rows and all(r.comment_id % 5 == 0 and 1 <= r.predicted <= 5 for r in rows)
    comments = learning.comment_rows(spark.read.parquet(f"{data_dir(tables)}/order_comments.parquet"))
    assert len(rows) == comments.where("held_out").count()
    mean = comments.where("not held_out").agg(F.avg("review_score")).first()[0]
    error = sum((r.predicted - r.review_score) ** 2 for r in rows) / sum((mean - r.review_score) ** 2 for r in rows)
    assert error**0.5 <= 0.85


TOKENS = "id string, aspect string, category string, sentiment string, pos int, word string"


def test_top_words_with_more_words_than_the_sketch_tracks(spark):
    tokens = reviews.cleaned_tokens(*(spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet") for t in ("hotel_reviews", "stop_words")))
    assert tokens.select("word").distinct().count() > 2048
    got = [(r.word, r.freq) for r in approx.approx_top_words(tokens, tracked=2048).collect()]
    assert got == [(r.word, r.freq) for r in reviews.reviews_top_words(tokens).orderBy("position").collect()]


def test_top_words_of_a_tie_wider_than_the_candidates(spark):
    words = ["first"] * 3 + [f"w{i:03d}" for i in range(100)]
    tokens = spark.createDataFrame([("1", "A", "C", "positive", i, w) for i, w in enumerate(words)], TOKENS)
    got = {r.word: r.freq for r in approx.approx_top_words(tokens).collect()}
    assert len(got) == 5 and got.pop("first") == 3 and set(got.values()) == {1}


def test_top_words_of_no_tokens(spark):
    assert approx.approx_top_words(spark.createDataFrame([], TOKENS)).count() == 0
