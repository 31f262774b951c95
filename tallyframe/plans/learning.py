"""Learned models over the three families, trained and applied with Spark ML.

* Review sentiment from cleaned tokens: hashed term frequencies, IDF, logistic regression.
* Order score from the English comment text: hashed words and pairs of words, linear regression.
* Rating matrix factorization: alternating least squares on what movie and viewer means leave open.

Each job fits on its training rows only, saves the fitted model to a folder, writes its held-out
metric beside it, and returns predictions. Hashing keeps the feature space fixed without a
vocabulary pass; ALS ids are made dense with a distributed index, not collected to the driver.
"""

from __future__ import annotations

import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.numbers import integer_number
from tallyframe.plans import commerce as C
from tallyframe.plans import ratings as R
from tallyframe.plans import reviews as V
from tallyframe.sources.tables import read_tables
from tallyframe.operators.ranking import index_rows
from tallyframe.workspace import scratch_dir, stored

log = logging.getLogger(__name__)

HASH_FEATURES = 1 << 18
SCORE_FEATURES = 1 << 14
HOLDOUT_EVERY = 5
# Strengths of regularisation that are tried on training rows.
REGULARISATION = [0.01, 0.1, 1.0]
FACTOR_REGULARISATION = [0.1, 0.3, 1.0]


def _save(spark: SparkSession, model: PipelineModel, folder: str, metrics: dict) -> None:
    """Save the model and its metrics under ``folder``; existing files there are never replaced."""
    model.write().save(f"{folder}/model")
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1).write.mode("errorifexists").text(
        f"{folder}/metrics"
    )
    log.info("model saved to %s: %s", folder, metrics)


def _accuracy(pred: DataFrame, label: str, predicted: str) -> DataFrame:
    return pred.agg(F.avg((F.col(label) == F.col(predicted)).cast("double")).alias("accuracy"))


# ---------------------------------------------------------------- review sentiment


def sentiment_rows(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Cleaned rows labelled exactly positive or negative, with the held-out flag.

    Rows whose id reads as an integer divisible by five are held out; all others train.
    """
    cleaned = V.reviews_clean(reviews, stop_words).where(F.col("sentiment").isin(V.POSITIVE, V.NEGATIVE))
    held = F.coalesce(integer_number("id") % HOLDOUT_EVERY == 0, F.lit(False))
    return cleaned.withColumn("held_out", held).withColumn(
        "label", (F.col("sentiment") == V.POSITIVE).cast("double")
    )


def fitted_sentiment_model(train: DataFrame) -> PipelineModel:
    """Hashed, IDF-weighted words and a logistic regression; folds of the training rows choose its regularisation."""
    features = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="tf", numFeatures=HASH_FEATURES),
            IDF(inputCol="tf", outputCol="features"),
        ]
    ).fit(train)
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30)
    search = CrossValidator(
        estimator=regression,
        estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, REGULARISATION).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"),
        numFolds=4,
        parallelism=4,
        seed=7,
    )
    best = search.fit(stored(features.transform(train).select("features", "label"), "sentiment-features")).bestModel
    return PipelineModel(stages=[*features.stages, best])


def review_sentiment_classifier(
    spark: SparkSession, reviews: DataFrame, stop_words: DataFrame, folder: str
) -> DataFrame:
    """(id, aspect, category, sentiment, predicted) for every held-out cleaned row.

    The model sees only training rows; it is saved to ``folder/model`` and the held-out
    accuracy to ``folder/metrics``.
    """
    rows = stored(sentiment_rows(reviews, stop_words), "sentiment-rows")
    model = fitted_sentiment_model(rows.where(~F.col("held_out")))
    scored = model.transform(rows.where(F.col("held_out")))
    out = scored.select(
        "id", "aspect", "category", "sentiment",
        F.when(F.col("prediction") == 1.0, V.POSITIVE).otherwise(V.NEGATIVE).alias("predicted"),
    )
    accuracy = _accuracy(out, "sentiment", "predicted").first()["accuracy"]
    _save(spark, model, folder, {"held_out_accuracy": accuracy})
    return out


# ---------------------------------------------------------------- review score from text


def comment_rows(comments: DataFrame) -> DataFrame:
    """Comments with a text and a valid score; every fifth by its id is held out."""
    rows = comments.select("comment_id", "order_id", C.valid_score().alias("review_score"), F.col("review_comment_message_en").alias("text"))
    return rows.where("review_score is not null and text is not null").withColumn("held_out", F.col("comment_id") % HOLDOUT_EVERY == 0)


def fitted_score_model(train: DataFrame) -> PipelineModel:
    """A linear model of the score by words and pairs of neighbouring words, so that ``not broken`` counts as such."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}']+", toLowercase=True),
            NGram(inputCol="words", outputCol="pairs", n=2),
            SQLTransformer(statement="SELECT *, array_distinct(concat(words, pairs)) AS terms FROM __THIS__"),
            HashingTF(inputCol="terms", outputCol="features", numFeatures=SCORE_FEATURES, binary=True),
            LinearRegression(featuresCol="features", labelCol="review_score", regParam=0.1, elasticNetParam=0.0, standardization=False),
        ]
    ).fit(train)


def review_score_from_text(spark: SparkSession, comments: DataFrame, folder: str) -> DataFrame:
    """(comment_id, order_id, review_score, predicted) for every held-out comment with a text and a valid score.

    Predictions stay within the scores' range and depend on the text alone. The model goes to ``folder/model``; its
    held-out error and that of always predicting the training mean go to ``folder/metrics``.
    """
    rows = stored(comment_rows(comments), "comments")
    train = rows.where("not held_out")
    mean = train.agg(F.avg("review_score")).first()[0]
    if mean is None:
        raise ValueError("no comment with a text and a valid score to learn from")
    model = fitted_score_model(train)
    predicted = F.least(F.greatest(F.col("prediction"), F.lit(C.MIN_SCORE)), F.lit(C.MAX_SCORE))
    out = stored(model.transform(rows.where("held_out")).select("comment_id", "order_id", "review_score", predicted.alias("predicted")), "predictions")
    errors = {"rmse": F.col("predicted"), "mean_predictor_rmse": F.lit(mean)}
    metrics = out.agg(*(F.sqrt(F.avg(F.pow(guess - F.col("review_score"), 2))).alias(name) for name, guess in errors.items())).first().asDict()
    _save(spark, model, folder, {"held_out_" + k: v for k, v in metrics.items()})
    return out


# ---------------------------------------------------------------- rating matrix factorization


def dense_ids(values: DataFrame, col: str, index: str) -> DataFrame:
    """(col, index): a dense 0-based integer for each distinct value, assigned in parallel.

    ``index_rows`` checkpoints its tags, so every later use of the mapping sees the same ids
    even when a lost partition of ``distinct()`` is recomputed in another order.
    """
    mapping = index_rows(values.select(col).distinct(), index, start=0)
    return mapping.select(col, F.col(index).cast("int").alias(index))


def rating_pairs(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating, held_out): mean counted rating per pair; a stable hash holds out pairs."""
    pairs = R.counted_ratings(ratings).groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating"))
    held = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(HOLDOUT_EVERY)) == 0
    return pairs.withColumn("held_out", held)


def _leaning(rows: DataFrame, key: str, value: F.Column, name: str) -> DataFrame:
    """Mean of ``value`` per key, drawn towards zero as far as chance explains its distance.

    Rows of one key scatter by chance; if the means of keys scatter no more than that, all leanings
    are zero. Otherwise the ratio of both variances says how many rows a key needs to be believed.
    """
    groups = rows.groupBy(key).agg(F.sum(value).alias("s"), F.sum(value * value).alias("q"), F.count(F.lit(1)).alias("n"))
    square = F.col("s") * F.col("s") / F.col("n")
    t = groups.agg(
        F.count(F.lit(1)).alias("keys"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("nn"),
        F.sum("s").alias("s"), F.sum(F.col("q") - square).alias("within"), F.sum(square).alias("between"),
    ).first()
    prior = float("inf")
    if t["keys"] > 1 and t["n"] > t["keys"]:
        within = t["within"] / (t["n"] - t["keys"])
        between = (t["between"] - t["s"] ** 2 / t["n"]) / (t["keys"] - 1)
        spread = (between - within) * (t["keys"] - 1) / (t["n"] - t["nn"] / t["n"])
        prior = within / spread if spread > 0 else prior
    return groups.select(key, (F.col("s") / (F.col("n") + F.lit(prior))).alias(name))


def with_expected(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``expected``: the mean of ``train`` plus how its movie and its viewer lean from it."""
    mean = F.lit(train.agg(F.avg("rating")).first()[0])
    movies = _leaning(train, "movie_id", F.col("rating") - mean, "by_movie")
    placed = train.join(movies, "movie_id")
    users = _leaning(placed, "user_id", F.col("rating") - mean - F.col("by_movie"), "by_user")
    known = rows.join(movies, "movie_id", "left").join(users, "user_id", "left")
    expected = mean + F.coalesce("by_movie", F.lit(0.0)) + F.coalesce("by_user", F.lit(0.0))
    return known.select(*rows.columns, expected.alias("expected"))


def _rmse(rows: DataFrame, predicted: F.Column) -> float | None:
    return rows.agg(F.sqrt(F.avg(F.pow(predicted - F.col("rating"), 2)))).first()[0]


def _with_factors(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``predicted``: expectation plus what the factors add, nothing for an unseen viewer or movie."""
    added = F.when(F.isnan("prediction"), 0.0).otherwise(F.col("prediction"))
    return model.transform(rows).withColumn("predicted", F.col("expected") + added)


def rating_matrix_factorization(
    spark: SparkSession, ratings: DataFrame, folder: str, rank: int = 10, max_iter: int = 10
) -> DataFrame:
    """(user_id, movie_id, rating, predicted) for every held-out viewer-movie pair.

    The factors describe what remains of a rating after the means of its movie and viewer. Their
    regularisation is the one that predicts a fifth of the training pairs best when fitted on the
    others. Held-out errors of the model and of each movie's plain training mean go to
    ``folder/metrics``.
    """
    pairs = stored(rating_pairs(ratings), "rating-pairs")
    users = dense_ids(pairs, "user_id", "u")
    movies = dense_ids(pairs, "movie_id", "m")
    rows = pairs.join(users, "user_id").join(movies, "movie_id")
    train = rows.where(~F.col("held_out"))
    both = stored(with_expected(train, rows).withColumn("rest", F.col("rating") - F.col("expected")), "rating-rests")
    train, held = both.where(~F.col("held_out")), both.where(F.col("held_out"))
    aside = F.pmod(F.xxhash64("movie_id", "user_id"), F.lit(HOLDOUT_EVERY)) == 0

    def fit(on: DataFrame, reg: float) -> PipelineModel:
        als = ALS(
            userCol="u", itemCol="m", ratingCol="rest", rank=rank, maxIter=max_iter, regParam=reg,
            coldStartStrategy="nan", checkpointInterval=5, seed=7,
        )
        return Pipeline(stages=[als]).fit(on)

    errors = {r: _rmse(_with_factors(fit(train.where(~aside), r), train.where(aside)), F.col("predicted")) for r in FACTOR_REGULARISATION}
    reg = min(errors, key=lambda r: float("inf") if errors[r] is None else errors[r])
    model = fit(train, reg)
    out = _with_factors(model, held).select("user_id", "movie_id", "rating", "predicted")
    plain = train.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
    metrics = {
        "regularisation": reg,
        "held_out_rmse": _rmse(out, F.col("predicted")),
        # On pairs whose movie was rated in training, where a plain mean exists.
        "rated_movies_rmse": _rmse(out.join(plain, "movie_id", "left_semi"), F.col("predicted")),
        "movie_mean_rmse": _rmse(held.join(plain, "movie_id"), F.col("mean")),
    }
    _save(spark, model, folder, metrics)
    return out


# ---------------------------------------------------------------- entry points over a table folder


def review_sentiment_classifier_from_tables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    reviews, stop = read_tables(spark, root, "hotel_reviews", "stop_words")
    return review_sentiment_classifier(spark, reviews, stop, folder or scratch_dir(spark, "sentiment-model"))


def review_score_from_text_from_tables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    (comments,) = read_tables(spark, root, "order_comments")
    return review_score_from_text(spark, comments, folder or scratch_dir(spark, "review-score-model"))


def rating_matrix_factorization_from_tables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    (ratings,) = read_tables(spark, root, "movie_ratings")
    return rating_matrix_factorization(spark, ratings, folder or scratch_dir(spark, "rating-factors"))
