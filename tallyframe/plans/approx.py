"""Approximate counts for very large inputs, built on mergeable sketches.

Sketches are aggregated partially in every task and merged, so no value is shuffled by itself:
HyperLogLog sketches for distinct counts, a frequent-items sketch for the commonest tokens.
Where the approximation would be loose (a movie with few raters, the counts of the commonest
tokens) an exact pass over the few rows or values concerned finishes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.aggregates import one_row
from tallyframe.operators.joins import fits_broadcast
from tallyframe.plans import ratings as R
from tallyframe.plans import reviews as V
from tallyframe.sources.tables import read_tables
from tallyframe.workspace import checkpoint_root, stored

# log2 of the HLL register count: 2^16 registers give a relative standard error near 0.4%.
ENTITY_LG_K = 16
# 2^14 registers per movie give about 0.8%; counts below EXACT_BELOW are recounted exactly.
RATER_LG_K = 14
EXACT_BELOW = 120
# Candidate tokens nominated by the frequent-items sketch, and the items it tracks per task.
TOP_CANDIDATES = 64
TRACKED_ITEMS = 65536


def _hll(col: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_entity_counts(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: estimated distinct order ids, subscriber ids and seller ids (NULL not counted)."""
    return one_row(
        orders.agg(_hll("order_id", ENTITY_LG_K).alias("total_orders")),
        customers.agg(_hll("subscriber_id", ENTITY_LG_K).alias("total_customers")),
        lines.agg(_hll("seller_id", ENTITY_LG_K).alias("total_sellers")),
    )


def approx_distinct_raters_by_movie(ratings: DataFrame, exact_below: int = EXACT_BELOW) -> DataFrame:
    """(movie_id, n_raters): distinct raters per movie, estimated for popular movies, exact for the rest.

    One HLL sketch per movie is built with map-side partial aggregation, so a movie holding a
    large share of all ratings costs one sketch per task. Movies whose estimate is below
    ``exact_below`` are recounted exactly over their own (few) ratings; their list is broadcast
    after a size check, so the ratings of popular movies are dropped where they are read and
    never shuffled for the recount.
    """
    pairs = R.counted_ratings(ratings).select("movie_id", "user_id")
    checkpoint_root(ratings.sparkSession)
    # One row per movie, fixed once computed: both the small-movie list and the result use it.
    estimated = pairs.groupBy("movie_id").agg(_hll("user_id", RATER_LG_K).alias("estimate")).checkpoint(eager=True)
    small = estimated.where(F.col("estimate") < exact_below).select("movie_id")
    if fits_broadcast(small):
        small = F.broadcast(small)
    exact = (
        pairs.join(small, "movie_id", "left_semi")
        .groupBy("movie_id", "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return estimated.join(exact, "movie_id", "left").select(
        "movie_id", F.coalesce("exact", "estimate").cast("long").alias("n_raters")
    )


def approx_top_words(
    tokens: DataFrame, k: int = V.TOP_K, candidates: int = TOP_CANDIDATES, tracked: int = TRACKED_ITEMS
) -> DataFrame:
    """(word, freq): ``k`` of the commonest tokens of rows with a category and an aspect, with exact counts.

    A frequent-items sketch (bounded memory per task, merged across tasks) nominates
    ``candidates`` tokens, and only those are counted. The sketch misplaces a token by at most
    about 3.5 in ``tracked`` of all tokens, so a token clearly above the ``k``-th place is always
    nominated; among tokens that close to a tie, any may be returned.
    """
    # Stored, so that the reviews are cleaned once for both passes.
    labelled = stored(tokens.where(F.col("category").isNotNull() & F.col("aspect").isNotNull()).select("word"), "tokens")
    sketch = labelled.agg(F.expr(f"approx_top_k(word, {candidates}, {tracked})").alias("top"))
    nominated = sketch.select(F.explode("top.item").alias("word"))
    # At most ``candidates`` rows, so the tokens are filtered where they are.
    counted = labelled.join(F.broadcast(nominated), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("freq"))
    return counted.orderBy(F.col("freq").desc(), F.col("word").asc()).limit(k)


def approx_entity_counts_from_tables(spark, root):
    return approx_entity_counts(*read_tables(spark, root, "shop_orders", "shop_customers", "order_lines"))


def approx_distinct_raters_by_movie_from_tables(spark, root):
    return approx_distinct_raters_by_movie(*read_tables(spark, root, "movie_ratings"))


def approx_top_words_from_tables(spark, root):
    return approx_top_words(V.cleaned_tokens(*read_tables(spark, root, "hotel_reviews", "stop_words")))
