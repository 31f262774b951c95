"""Hotel-review text: cleaning, tokenizing, stop-word removal and word and aspect rankings.

A review row is kept when its id and text are present and the id is not a repeated header
(exactly ``id``). Punctuation, CR and LF become spaces, outer characters up to U+0020 are
trimmed, the text is lower-cased and split on the space only. A token equal to a stop word
(exact text) is removed. The cleaned table has one row per annotation key
(id, aspect, category, sentiment): rows sharing a key merge, keys with no token left vanish.

The rankings count a *token table* (key, pos, word) rather than the regrouped arrays. Token
counts are the same either way, and counting tokens directly is one shuffle of pre-aggregated
(group, word) counts instead of a regroup followed by an explode. ``tokens_of_cleaned`` turns a
stored cleaned table back into the same token table, so every ranking also runs on stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import normalized_review, space_tokens
from tallyframe.operators.joins import remove_matching
from tallyframe.operators.ranking import top_k, top_k_per_group
from tallyframe.sources.tables import read_tables
from tallyframe.workspace import stored

KEY = ["id", "aspect", "category", "sentiment"]
HEADER_ID = "id"
TOP_K = 5
# Reviews whose words one task counts row by row; it keeps a counter for every different word of each.
REVIEWS_PER_TASK = 50_000
POSITIVE = "positive"
NEGATIVE = "negative"


def valid_review_rows(reviews: DataFrame) -> DataFrame:
    """Rows with an id and a text whose id is not a repeated header."""
    return reviews.where(F.col("id").isNotNull() & F.col("review").isNotNull() & (F.col("id") != HEADER_ID))


def review_tokens(reviews: DataFrame) -> DataFrame:
    """(id, aspect, category, sentiment, pos, word): every token of every valid row, before stop words.

    ``pos`` is the 0-based index among the row's non-empty tokens; repeated rows repeat tokens.
    """
    rows = valid_review_rows(reviews).select(*KEY, space_tokens(normalized_review("review")).alias("_tokens"))
    return rows.select(*KEY, F.posexplode("_tokens").alias("pos", "word"))


def reviews_phrases(reviews: DataFrame, min_both: int = 5, min_strength: float = 3.84) -> DataFrame:
    """(first_word, second_word, n_both, expected, strength): neighbouring tokens that belong together.

    A review counts once however many labels it has. ``expected`` is how often both would meet by chance,
    ``strength`` the log-likelihood ratio of the pair against that; 3.84 is passed by chance once in twenty times.
    """
    texts = valid_review_rows(reviews).select("id", "review").distinct().select(space_tokens(normalized_review("review")).alias("t"))
    neighbours = F.expr("transform(sequence(1, size(t) - 1), i -> struct(t[i - 1] AS first_word, t[i] AS second_word))")
    pairs = texts.where(F.size("t") > 1).select(F.explode(neighbours).alias("p")).groupBy("p.first_word", "p.second_word")
    pairs = stored(pairs.agg(F.count(F.lit(1)).alias("n_both")), "pairs")
    total = pairs.agg(F.sum("n_both")).first()[0] or 0
    begins, ends = (pairs.groupBy(word).agg(F.sum("n_both").alias(name)) for word, name in (("first_word", "begins"), ("second_word", "ends")))
    counted = pairs.where(F.col("n_both") >= min_both).join(begins, "first_word").join(ends, "second_word")
    n, both, first, second = F.lit(float(total)), F.col("n_both"), F.col("begins"), F.col("ends")
    cells = [(both, first, second), (first - both, first, n - second), (second - both, n - first, second), (n - first - second + both, n - first, n - second)]
    terms = [F.when(seen > 0, seen * F.log(seen * n / (row * column))).otherwise(0.0) for seen, row, column in cells]
    return counted.select("first_word", "second_word", "n_both", (first * second / n).alias("expected"), (2 * sum(terms, F.lit(0.0))).alias("strength")).where(
        (F.col("n_both") > F.col("expected")) & (F.col("strength") >= min_strength)
    )


def cleaned_tokens(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The token table of the cleaned reviews: tokens that equal no stop word (exact text)."""
    return remove_matching(review_tokens(reviews), stop_words, "word", "stopword")


def regroup_tokens(tokens: DataFrame) -> DataFrame:
    """(id, words, aspect, category, sentiment): one row per key, words ordered by (pos, word)."""
    grouped = tokens.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("_t"))
    return grouped.select("id", F.transform("_t", lambda t: t["word"]).alias("words"), "aspect", "category", "sentiment")


def reviews_clean(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The cleaned review table: one row per annotation key with its surviving tokens in order."""
    return regroup_tokens(cleaned_tokens(reviews, stop_words))


def tokens_of_cleaned(cleaned: DataFrame) -> DataFrame:
    """The token table of a stored cleaned table (words as an array)."""
    return cleaned.select(*KEY, F.posexplode("words").alias("pos", "word"))


def _cleaned_keys(tokens: DataFrame) -> DataFrame:
    """Distinct annotation keys that kept at least one token: the cleaned rows."""
    return tokens.select(*KEY).distinct()


def reviews_top_words(tokens: DataFrame, k: int = TOP_K) -> DataFrame:
    """(position, word, freq): the ``k`` commonest tokens of rows with a category and an aspect."""
    counted = (
        tokens.where(F.col("category").isNotNull() & F.col("aspect").isNotNull())
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    return top_k(counted, [F.col("freq").desc(), F.col("word").asc()], k).select("position", "word", "freq")


def _rows_with_labels(tokens: DataFrame) -> DataFrame:
    return _cleaned_keys(tokens).where(F.col("category").isNotNull() & F.col("aspect").isNotNull())


def reviews_by_category(tokens: DataFrame) -> DataFrame:
    """(category, total): cleaned rows per category, rows lacking category or aspect left out."""
    return _rows_with_labels(tokens).groupBy("category").agg(F.count(F.lit(1)).alias("total"))


def reviews_by_aspect(tokens: DataFrame) -> DataFrame:
    """(aspect, total): cleaned rows per aspect, rows lacking category or aspect left out."""
    return _rows_with_labels(tokens).groupBy("aspect").agg(F.count(F.lit(1)).alias("total"))


def reviews_aspect_sentiment(tokens: DataFrame) -> DataFrame:
    """(aspect, sentiment, total): cleaned rows per pair, rows without aspect left out."""
    keys = _cleaned_keys(tokens).where(F.col("aspect").isNotNull())
    return keys.groupBy("aspect", "sentiment").agg(F.count(F.lit(1)).alias("total"))


def reviews_top_aspect(tokens: DataFrame) -> DataFrame:
    """(sentiment, aspect, total): per sentiment (negative, positive) the aspect with most rows."""
    per = reviews_aspect_sentiment(tokens).where(F.col("sentiment").isin(NEGATIVE, POSITIVE))
    top = top_k_per_group(per, ["sentiment"], [F.col("total").desc(), F.col("aspect").asc()], 1)
    return top.select("sentiment", "aspect", "total")


def reviews_category_words(tokens: DataFrame, k: int = TOP_K) -> DataFrame:
    """(category, position, word, freq): the ``k`` commonest tokens per category, all sentiments."""
    counted = tokens.where(F.col("category").isNotNull()).groupBy("category", "word").agg(F.count(F.lit(1)).alias("freq"))
    top = top_k_per_group(counted, ["category"], [F.col("freq").desc(), F.col("word").asc()], k)
    return top.select("category", "position", "word", "freq")


def reviews_sentiment_words(tokens: DataFrame, k: int = TOP_K) -> DataFrame:
    """(sentiment, category, position, word, freq): top ``k`` tokens per category, positive and negative apart."""
    counted = (
        tokens.where(F.col("category").isNotNull() & F.col("sentiment").isin(POSITIVE, NEGATIVE))
        .groupBy("sentiment", "category", "word")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    top = top_k_per_group(counted, ["sentiment", "category"], [F.col("freq").desc(), F.col("word").asc()], k)
    return top.select("sentiment", "category", "position", "word", "freq")


def reviews_aspect_words(tokens: DataFrame, k: int = TOP_K) -> DataFrame:
    """(aspect, sentiment, position, word, freq): the ``k`` commonest tokens per aspect and sentiment."""
    keys = ["aspect", "sentiment"]
    labelled = tokens.where(F.col("aspect").isNotNull() & F.col("sentiment").isNotNull())
    counted = labelled.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("freq"))
    top = top_k_per_group(counted, keys, [F.col("freq").desc(), F.col("word").asc()], k)
    return top.select(*keys, "position", "word", "freq")


def dealt_reviews(reviews: DataFrame) -> DataFrame:
    """The same rows in parts of about ``REVIEWS_PER_TASK``, however large the files are."""
    parts = -(-reviews.count() // REVIEWS_PER_TASK)
    return reviews.repartition(parts) if parts > 1 else reviews


def reviews_word_sentiment_counts(tokens: DataFrame) -> DataFrame:
    """(word, sentiment, freq, n_rows): occurrences of every token per sentiment and rows holding it."""
    per_row = tokens.groupBy("word", *KEY).agg(F.count(F.lit(1)).alias("c"))
    return per_row.groupBy("word", "sentiment").agg(F.sum("c").alias("freq"), F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------- entry points over a table folder


def _tokens(spark, root):
    return cleaned_tokens(*read_tables(spark, root, "hotel_reviews", "stop_words"))


def review_tokens_from_tables(spark, root):
    return review_tokens(*read_tables(spark, root, "hotel_reviews"))


def reviews_clean_from_tables(spark, root):
    return reviews_clean(*read_tables(spark, root, "hotel_reviews", "stop_words"))


def reviews_top_words_from_tables(spark, root):
    return reviews_top_words(_tokens(spark, root))


def reviews_by_category_from_tables(spark, root):
    return reviews_by_category(_tokens(spark, root))


def reviews_by_aspect_from_tables(spark, root):
    return reviews_by_aspect(_tokens(spark, root))


def reviews_aspect_sentiment_from_tables(spark, root):
    return reviews_aspect_sentiment(_tokens(spark, root))


def reviews_top_aspect_from_tables(spark, root):
    return reviews_top_aspect(_tokens(spark, root))


def reviews_category_words_from_tables(spark, root):
    return reviews_category_words(_tokens(spark, root))


def reviews_sentiment_words_from_tables(spark, root):
    return reviews_sentiment_words(_tokens(spark, root))


def reviews_aspect_words_from_tables(spark, root):
    return reviews_aspect_words(_tokens(spark, root))


def reviews_word_sentiment_counts_from_tables(spark, root):
    reviews, stop_words = read_tables(spark, root, "hotel_reviews", "stop_words")
    return reviews_word_sentiment_counts(cleaned_tokens(dealt_reviews(reviews), stop_words))


def reviews_phrases_from_tables(spark, root):
    return reviews_phrases(*read_tables(spark, root, "hotel_reviews"))
