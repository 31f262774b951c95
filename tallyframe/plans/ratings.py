"""Movie-rating analyses: per movie, genre, demographic group, occupation and year.

Raw fields arrive as untrimmed text. A rating *counts* when its user id, movie id and rating,
trimmed of characters up to U+0020, are non-empty and the rating reads as a finite number;
repeated rows count again. The catalogue holds raw ``id,title,genres`` lines whose titles may
contain commas, so the id is the text before the first comma, the genres the text after the
last, and the title everything between; the latest line of an id wins.

Plans aggregate ratings to one row per movie (or per user) *before* any lookup or genre fan-out,
so a movie holding a large share of all ratings is reduced by map-side partial aggregation and
every join after it is between tables the size of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.bands import age_band_closed_left, age_band_closed_right
from tallyframe.functions.dates import epoch_day, epoch_utc_year, year_of_epoch_day
from tallyframe.functions.numbers import finite_number, integer_number, mean_of
from tallyframe.functions.text import count_char, first_field, last_field, middle_field, non_empty, split_trimmed, trim_outer
from tallyframe.operators.aggregates import one_row, pivot_means
from tallyframe.operators.joins import fits_broadcast, latest_per_key, lookup_with_default
from tallyframe.operators.pairs import count_pairs
from tallyframe.operators.ranking import index_rows, number_rows, number_small, top_k_per_group
from tallyframe.sources.tables import read_tables
from tallyframe.workspace import checkpoint_root, stored

UNKNOWN = "Unknown"
MIN_RATINGS = 5
# The lowest rating that counts as liking a movie, and the similar movies listed for each.
LIKED = 4
# Movies are dealt to blocks, so that of one viewer's likes, and of all, about so many fall into a block.
LIKES_PER_BLOCK = 10_000
LIKES_PER_TASK = 3_000_000
MIN_BLOCKS = 8
SIMILAR_MOVIES = 5
GENRE_SEPARATOR = r"\|"
# Wide-report columns: the value of the grouping column and the output column it fills.
GENDER_WIDE_COLUMNS = (("M", "male_avg"), ("F", "female_avg"))
AGE_WIDE_COLUMNS = (("0-18", "age_0_18"), ("18-35", "age_18_35"), ("35-50", "age_35_50"), ("50+", "age_50_plus"))


# ---------------------------------------------------------------- parsing


def typed_rating_columns() -> list[F.Column]:
    """Typed (user_id, movie_id, rating, ts) expressions over the raw text fields of a rating row."""
    return [
        trim_outer("user_id").alias("user_id"),
        trim_outer("movie_id").alias("movie_id"),
        finite_number("rating").alias("rating"),
        integer_number("ts").alias("ts"),
    ]


def typed_ratings(ratings: DataFrame) -> DataFrame:
    """Every input row with trimmed ids, the rating as a finite number or NULL, and ts as seconds."""
    return ratings.select(*typed_rating_columns())


def is_typed(ratings: DataFrame) -> bool:
    """Whether the rating is a number already, as in stored facts, instead of raw text."""
    return dict(ratings.dtypes).get("rating") == "double"


def rating_facts(ratings: DataFrame) -> DataFrame:
    """Every input row, typed, with ``rating`` NULL unless the row counts.

    Aggregates over these facts use NULL-skipping ``sum``/``count`` and drop groups whose count
    is zero afterwards. This parses each row once in one projection; filtering first would let
    the optimizer copy the parsing expressions into the filter and evaluate them twice.

    Every analysis here accepts either raw rating rows or these facts, so a pipeline can type a
    large ratings table once, store it, and run many reports over the stored facts.
    """
    if is_typed(ratings):
        number = F.when(F.abs("rating") < float("inf"), F.col("rating"))
        counts = non_empty(trim_outer("user_id")) & non_empty(trim_outer("movie_id"))
        return ratings.select(
            trim_outer("user_id").alias("user_id"), trim_outer("movie_id").alias("movie_id"),
            F.when(counts, number).alias("rating"), "ts",
        )
    typed = typed_ratings(ratings)
    counts = non_empty(typed["user_id"]) & non_empty(typed["movie_id"])
    return typed.select("user_id", "movie_id", F.when(counts, F.col("rating")).alias("rating"), "ts")


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating, ts) for the rows that count, repeats kept."""
    return rating_facts(ratings).where(F.col("rating").isNotNull())


def rejected_ratings(ratings: DataFrame) -> DataFrame:
    """The raw input rows that do not count, values untouched."""
    number = F.abs("rating") < float("inf") if is_typed(ratings) else finite_number("rating").isNotNull()
    cond = non_empty(trim_outer("user_id")) & non_empty(trim_outer("movie_id")) & number
    return ratings.where(~F.coalesce(cond, F.lit(False)))


def _counted_groups(facts: DataFrame, *keys) -> DataFrame:
    """(keys..., rating_sum, n_ratings) over counted ratings; groups without one are dropped."""
    per = facts.groupBy(*keys).agg(F.sum("rating").alias("rating_sum"), F.count("rating").alias("n_ratings"))
    return per.where(F.col("n_ratings") > 0)


def _catalog_line_ok(line: F.Column) -> F.Column:
    return line.isNotNull() & (count_char(line, ",") >= 2)


def parsed_catalog_lines(catalog: DataFrame) -> DataFrame:
    """Every catalogue line with at least two commas, split into id, title and raw genres."""
    line = F.col("line")
    return catalog.where(_catalog_line_ok(line)).select(
        trim_outer(first_field(line, ",")).alias("movie_id"),
        middle_field(line, ",").alias("title"),
        last_field(line, ",").alias("genres_text"),
        F.col("line_no"),
    )


def catalog_rejects(catalog: DataFrame) -> DataFrame:
    """Catalogue lines that cannot be parsed (fewer than two commas, or NULL)."""
    return catalog.where(~F.coalesce(_catalog_line_ok(F.col("line")), F.lit(False)))


def movie_catalog(catalog: DataFrame) -> DataFrame:
    """One row per movie id: (movie_id, title, genres array, line_no) of its latest line."""
    latest = latest_per_key(parsed_catalog_lines(catalog), "movie_id", "line_no", ["title", "genres_text"])
    return latest.select(
        "movie_id", "title", split_trimmed("genres_text", GENRE_SEPARATOR).alias("genres"), "line_no"
    )


def movie_genres(catalog: DataFrame) -> DataFrame:
    """One row per (movie_id, pos, genre) of the parsed catalogue; repeated genres repeat."""
    return movie_catalog(catalog).select("movie_id", F.posexplode("genres").alias("pos", "genre"))


def typed_viewers(viewers: DataFrame) -> DataFrame:
    """Viewers with trimmed ids, integer age and both age-band schemes."""
    age = integer_number("age", "int")
    return viewers.select(
        trim_outer("user_id").alias("user_id"),
        F.col("gender"),
        age.alias("age"),
        trim_outer("occupation_id").alias("occupation_id"),
    ).select(
        "user_id",
        "gender",
        "age",
        "occupation_id",
        age_band_closed_right("age").alias("band_closed_right"),
        age_band_closed_left("age").alias("band_closed_left"),
    )


# ---------------------------------------------------------------- per movie


def movie_stats(facts: DataFrame) -> DataFrame:
    """(movie_id, rating_sum, n_ratings): the mergeable state of each movie's mean.

    ``facts`` comes from ``rating_facts`` (or ``counted_ratings``): NULL ratings are skipped.
    """
    return _counted_groups(facts, "movie_id")


def _titles(catalog: DataFrame) -> DataFrame:
    return movie_catalog(catalog).select("movie_id", "title")


def ratings_by_movie(ratings: DataFrame, catalog: DataFrame, unknown_title: str = UNKNOWN) -> DataFrame:
    """(movie_id, title, avg_rating, n_ratings) for every movie with a counted rating.

    Movies missing from the catalogue are kept with ``unknown_title``; unrated movies are absent.
    """
    stats = movie_stats(rating_facts(ratings))
    return lookup_with_default(stats, _titles(catalog), "movie_id", "title", unknown_title).select(
        "movie_id", "title", mean_of("rating_sum", "n_ratings").alias("avg_rating"), "n_ratings"
    )


def _best_first():
    return [F.col("avg_rating").desc(), F.col("movie_id").asc()]


def ratings_leaderboard(
    ratings: DataFrame, catalog: DataFrame, min_ratings: int = MIN_RATINGS, unknown_title: str = UNKNOWN
) -> DataFrame:
    """Movies with at least ``min_ratings`` counted ratings, numbered best mean first (ties by id)."""
    qualifying = ratings_by_movie(ratings, catalog, unknown_title).where(F.col("n_ratings") >= min_ratings)
    return number_rows(qualifying, _best_first())


def ratings_best_movie(
    ratings: DataFrame, catalog: DataFrame, min_ratings: int = MIN_RATINGS, unknown_title: str = UNKNOWN
) -> DataFrame:
    """The qualifying movie with the highest mean, ties to the smallest id; no row if none qualifies."""
    qualifying = ratings_by_movie(ratings, catalog, unknown_title).where(F.col("n_ratings") >= min_ratings)
    return qualifying.orderBy(*_best_first()).limit(1)


def movies_also_liked(ratings: DataFrame, catalog: DataFrame, k: int = SIMILAR_MOVIES, min_both: int = MIN_RATINGS) -> DataFrame:
    """(movie_id, position, similar_id, similar_title, n_both, similarity): the ``k`` movies most often liked together.

    A viewer likes a movie once one of their ratings of it reaches ``LIKED``. Similarity is the
    share of viewers who like both among those who like either. Movies with fewer than
    ``min_both`` likes cannot form a pair and leave before viewers' likes are paired. Movies are
    dealt to blocks, and each pair of blocks is counted by itself, so no row is shuffled for a pair of likes.
    """
    likes = counted_ratings(ratings).where(F.col("rating") >= LIKED).select("user_id", "movie_id").distinct()
    likes = stored(likes, "likes")
    popular = likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("likes")).where(F.col("likes") >= min_both)
    # Pairs of short numbers are cheaper to count than pairs of ids.
    numbered = index_rows(popular, "m")
    small = F.broadcast(numbered) if fits_broadcast(numbered) else numbered
    liked = likes.join(small, "movie_id").groupBy("user_id").agg(F.collect_list("m").alias("liked"))
    liked = stored(liked.where(F.size("liked") > 1).select("liked"), "liked-lists")
    most, total = liked.agg(F.max(F.size("liked")), F.sum(F.size("liked"))).first()
    blocks = max(MIN_BLOCKS, -(-(most or 0) // LIKES_PER_BLOCK), -(-(total or 0) // LIKES_PER_TASK))
    both = count_pairs(liked, blocks, min_both).withColumnRenamed("item", "m")
    directed = both.select(F.explode(F.array(F.struct("m", "other"), F.struct(F.col("other").alias("m"), F.col("m").alias("other")))).alias("p"), "n_both").select("p.*", "n_both")
    other = numbered.select(F.col("m").alias("other"), F.col("movie_id").alias("similar_id"), F.col("likes").alias("other_likes"))
    scored = directed.join(numbered, "m").join(other, "other").withColumn(
        "similarity", F.col("n_both") / (F.col("likes") + F.col("other_likes") - F.col("n_both"))
    )
    top = top_k_per_group(scored, ["movie_id"], [F.col("similarity").desc(), F.col("similar_id").asc()], k)
    titles = _titles(catalog).select(F.col("movie_id").alias("similar_id"), F.col("title").alias("similar_title"))
    return lookup_with_default(top, titles, "similar_id", "similar_title", UNKNOWN).select(
        "movie_id", "position", "similar_id", "similar_title", "n_both", "similarity"
    )


def viewer_recommendations(ratings: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, position, movie_id, title, score): the ``k`` unseen movies that best match what each viewer likes.

    A movie scores the similarity of every liked movie beside which ``movies_also_liked`` lists it. Movies that
    the viewer has rated, high or low, are left out.
    """
    similar = stored(movies_also_liked(ratings, catalog).select("movie_id", "similar_id", "similarity"), "similar-movies")
    seen = stored(counted_ratings(ratings).groupBy("user_id", "movie_id").agg(F.max("rating").alias("best")), "seen")
    beside = F.broadcast(similar) if fits_broadcast(similar) else similar
    scores = seen.where(F.col("best") >= LIKED).join(beside, "movie_id").groupBy("user_id", F.col("similar_id").alias("movie_id"))
    unseen = scores.agg(F.sum("similarity").alias("score")).join(seen, ["user_id", "movie_id"], "left_anti")
    top = top_k_per_group(unseen, ["user_id"], [F.round("score", 9).desc(), F.col("movie_id").asc()], k)
    return lookup_with_default(top, _titles(catalog), "movie_id", "title", UNKNOWN).select("user_id", "position", "movie_id", "title", "score")


# ---------------------------------------------------------------- genres


def ratings_genre_leaderboard(ratings: DataFrame, catalog: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """(genre, position, movie_id, title, avg_rating, n_ratings): qualifying movies per genre, best mean first.

    All rows are numbered in one distributed sort led by genre; a genre's first number then gives
    the positions within it, so no task has to hold a whole genre.
    """
    movies = ratings_by_movie(ratings, catalog).where(F.col("n_ratings") >= min_ratings)
    joined = movies.join(movie_catalog(catalog).select("movie_id", "genres"), "movie_id", "left")
    genres = F.array_distinct(F.coalesce("genres", F.array(F.lit(UNKNOWN))))
    rows = joined.select(F.explode(genres).alias("genre"), *movies.columns)
    numbered = number_rows(rows, [F.col("genre").asc(), *_best_first()], "row")
    first = numbered.groupBy("genre").agg(F.min("row").alias("first"))
    return numbered.join(first, "genre").select("genre", (F.col("row") - F.col("first") + 1).alias("position"), *movies.columns)


def _genre_fanout(stats: DataFrame, catalog: DataFrame, unmatched: str | None, keys: list[str]) -> DataFrame:
    """Weighted regroup: per-movie sums and counts fanned out to genres, then summed per genre."""
    genres = movie_catalog(catalog).select("movie_id", "genres")
    how = "left" if unmatched is not None else "inner"
    joined = stats.join(genres, "movie_id", how)
    if unmatched is not None:
        joined = joined.withColumn(
            "genres", F.when(F.col("genres").isNull(), F.array(F.lit(unmatched))).otherwise(F.col("genres"))
        )
    return (
        joined.select(*keys, "rating_sum", "n_ratings", F.explode("genres").alias("genre"))
        .groupBy("genre", *keys)
        .agg(F.sum("rating_sum").alias("rating_sum"), F.sum("n_ratings").alias("n_ratings"))
    )


def ratings_by_genre(ratings: DataFrame, catalog: DataFrame, unmatched: str | None = UNKNOWN) -> DataFrame:
    """(position, genre, avg_rating, n_ratings): a rating counts once per genre entry of its movie.

    The mean is over ratings, not over movie means. Ratings of uncatalogued movies go to
    ``unmatched`` (or are dropped when it is None).
    """
    per_genre = _genre_fanout(movie_stats(rating_facts(ratings)), catalog, unmatched, [])
    out = per_genre.select("genre", mean_of("rating_sum", "n_ratings").alias("avg_rating"), "n_ratings")
    # Genres come from the fixed catalogue, so the numbered result is small.
    return number_small(out, [F.col("avg_rating").desc(), F.col("genre").asc()]).select(
        "position", "genre", "avg_rating", "n_ratings"
    )


def ratings_by_genre_year(ratings: DataFrame, catalog: DataFrame, unmatched: str | None = UNKNOWN) -> DataFrame:
    """(genre, year, avg_rating, n_ratings) by genre entry and UTC year of the rating."""
    stats = _counted_groups(rating_facts(ratings), "movie_id", epoch_utc_year("ts").alias("year"))
    per = _genre_fanout(stats, catalog, unmatched, ["year"])
    return per.select("genre", "year", mean_of("rating_sum", "n_ratings").alias("avg_rating"), "n_ratings")


def viewer_genres(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """(user_id, genre, n_ratings): counted ratings per viewer and genre entry; uncatalogued movies are left out."""
    per_movie = _counted_groups(rating_facts(ratings), "user_id", "movie_id")
    return _genre_fanout(per_movie, catalog, None, ["user_id"]).select("user_id", "genre", "n_ratings")


# ---------------------------------------------------------------- viewers


def _rated_by_viewers(ratings: DataFrame, viewers: DataFrame, *cols: str) -> DataFrame:
    """(user_id, movie_id, rating_sum, n_ratings, cols...) for ratings of known viewers.

    The viewer table is checked by size first. A table that fits is broadcast and every rating
    row is looked up where it is, with no shuffle of the ratings. A larger one needs a shuffle
    join on user id; the ratings are then first reduced to one row per (user, movie) by map-side
    partial aggregation, so a user holding a large share of all ratings brings at most one row
    per movie into the join.
    """
    people = typed_viewers(viewers).select("user_id", *cols)
    facts = rating_facts(ratings)
    if fits_broadcast(viewers):
        rows = facts.select(
            "user_id", "movie_id", F.col("rating").alias("rating_sum"),
            F.when(F.col("rating").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("n_ratings"),
        )
        return rows.join(F.broadcast(people), "user_id")
    return _counted_groups(facts, "user_id", "movie_id").join(people, "user_id")


def _pair_groups(rated: DataFrame, *keys) -> DataFrame:
    """(keys..., rating_sum, n_ratings) summed over rows or pairs; groups without a counted rating drop."""
    per = rated.groupBy(*keys).agg(F.sum("rating_sum").alias("rating_sum"), F.sum("n_ratings").alias("n_ratings"))
    return per.where(F.col("n_ratings") > 0)


def ratings_by_gender(ratings: DataFrame, viewers: DataFrame, catalog: DataFrame) -> DataFrame:
    """(movie_id, gender, avg_rating, title) per observed pair; gender exactly as stored."""
    per = _pair_groups(_rated_by_viewers(ratings, viewers, "gender"), "movie_id", "gender")
    return (
        lookup_with_default(per, _titles(catalog), "movie_id", "title", UNKNOWN)
        .select("movie_id", "gender", mean_of("rating_sum", "n_ratings").alias("avg_rating"), "title")
        .orderBy("movie_id", "gender")
    )


def ratings_by_gender_wide(
    ratings: DataFrame, viewers: DataFrame, catalog: DataFrame, fill: float = 0.0
) -> DataFrame:
    """(movie_id, title, male_avg, female_avg) for every catalogued movie; ``fill`` where empty.

    Only genders exactly ``M`` and ``F`` count.
    """
    rated = _rated_by_viewers(ratings, viewers, "gender").where(F.col("gender").isin("M", "F"))
    per = pivot_means(rated, ["movie_id"], "gender", GENDER_WIDE_COLUMNS, "rating_sum", "n_ratings")
    return _titles(catalog).join(per, "movie_id", "left").select(
        "movie_id", "title", *[F.coalesce(name, F.lit(fill)).alias(name) for _, name in GENDER_WIDE_COLUMNS]
    )




def ratings_by_age_wide(ratings: DataFrame, viewers: DataFrame, catalog: DataFrame) -> DataFrame:
    """(movie_id, title, age_0_18, age_18_35, age_35_50, age_50_plus) for every catalogued movie.

    Right-closed bands; ratings by viewers without a readable age are dropped; empty cells are NULL.
    """
    rated = _rated_by_viewers(ratings, viewers, "band_closed_right").where(F.col("band_closed_right").isNotNull())
    per = pivot_means(rated, ["movie_id"], "band_closed_right", AGE_WIDE_COLUMNS, "rating_sum", "n_ratings")
    return _titles(catalog).join(per, "movie_id", "left").select(
        "movie_id", "title", *[name for _, name in AGE_WIDE_COLUMNS]
    )


def ratings_by_age(ratings: DataFrame, viewers: DataFrame, catalog: DataFrame) -> DataFrame:
    """(movie_id, age_group, avg_rating, title) per observed pair; left-closed bands plus Unknown."""
    rated = _rated_by_viewers(ratings, viewers, "band_closed_left")
    per = _pair_groups(rated, "movie_id", F.col("band_closed_left").alias("age_group"))
    return (
        lookup_with_default(per, _titles(catalog), "movie_id", "title", UNKNOWN)
        .select("movie_id", "age_group", mean_of("rating_sum", "n_ratings").alias("avg_rating"), "title")
        .orderBy("movie_id", "age_group")
    )


def ratings_by_occupation(ratings: DataFrame, viewers: DataFrame, occupations: DataFrame) -> DataFrame:
    """(position, occupation, avg_rating, n_ratings); no counted rating is lost.

    A viewer's occupation id resolves to its name; an unlisted id stands for itself; an unknown
    viewer or a NULL id gives ``Unknown``. Ratings are reduced to one row per user first.
    """
    per_user = _counted_groups(rating_facts(ratings), "user_id").select(
        "user_id", F.col("rating_sum").alias("s"), F.col("n_ratings").alias("n")
    )
    users = typed_viewers(viewers).select("user_id", "occupation_id", F.lit(True).alias("_known"))
    names = occupations.select(F.col("occupation_id"), F.col("occupation").alias("_name"))
    resolved = per_user.join(users, "user_id", "left").join(names, "occupation_id", "left")
    occupation = (
        F.when(F.col("_known").isNull() | F.col("occupation_id").isNull(), F.lit(UNKNOWN))
        .when(F.col("_name").isNotNull(), F.col("_name"))
        .otherwise(F.col("occupation_id"))
    )
    per = resolved.groupBy(occupation.alias("occupation")).agg(F.sum("s").alias("s"), F.sum("n").alias("n_ratings"))
    out = per.select("occupation", mean_of("s", "n_ratings").alias("avg_rating"), "n_ratings")
    return number_rows(out, [F.col("avg_rating").desc(), F.col("occupation").asc()])


# ---------------------------------------------------------------- time and users


def ratings_by_year(ratings: DataFrame) -> DataFrame:
    """(year, avg_rating, n_ratings) by UTC calendar year; unreadable times form the NULL year."""
    per_day = _counted_groups(rating_facts(ratings), epoch_day("ts").alias("day"))
    per = per_day.groupBy(year_of_epoch_day("day").alias("year")).agg(
        F.sum("rating_sum").alias("rating_sum"), F.sum("n_ratings").alias("n_ratings")
    )
    return per.select("year", mean_of("rating_sum", "n_ratings").alias("avg_rating"), "n_ratings").orderBy(
        F.col("year").asc_nulls_last()
    )


def ratings_user_activity(ratings: DataFrame) -> DataFrame:
    """(user_id, n_ratings, avg_rating, n_movies, first_ts, last_ts) per user with counted ratings.

    Distinct movies are counted by grouping on (user, movie) first, which also pre-reduces.
    """
    counted_ts = F.when(F.col("rating").isNotNull(), F.col("ts"))
    per_pair = (
        rating_facts(ratings)
        .groupBy("user_id", "movie_id")
        .agg(
            F.sum("rating").alias("s"),
            F.count("rating").alias("n"),
            F.min(counted_ts).alias("lo"),
            F.max(counted_ts).alias("hi"),
        )
        .where(F.col("n") > 0)
    )
    per = per_pair.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"),
        F.sum("s").alias("s"),
        F.count(F.lit(1)).alias("n_movies"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
    )
    return per.select("user_id", "n_ratings", mean_of("s", "n_ratings").alias("avg_rating"), "n_movies", "first_ts", "last_ts")


def ratings_orphans(ratings: DataFrame, catalog: DataFrame, viewers: DataFrame) -> DataFrame:
    """One row of data-quality counts over counted ratings, the catalogue and the viewers.

    One grouping-sets aggregate computes the counts per movie, per user and overall in a
    single scan and shuffle of the ratings and is checkpointed; the movie rows meet the
    catalogue, the user rows the viewers, and the overall row gives the rejected rows.
    """
    g = F.grouping_id().alias("g")
    sets = rating_facts(ratings).groupingSets([["movie_id"], ["user_id"], []], "movie_id", "user_id")
    checkpoint_root(ratings.sparkSession)
    # One row per movie, per user and overall; stored once so the three branches below read it
    # instead of each planning its own scan of the ratings.
    counts = sets.agg(F.count("rating").alias("n"), F.count(F.lit(1)).alias("rows"), g).checkpoint(eager=True)
    # grouping_id: 1 = per movie (user_id rolled up), 2 = per user, 3 = overall.
    stats = counts.where((F.col("g") == 1) & (F.col("n") > 0)).select("movie_id", F.col("n").alias("n_ratings"))
    movies = movie_catalog(catalog).select("movie_id", F.lit(True).alias("_cat"))
    by_movie = stats.join(movies, "movie_id", "full")
    movie_part = by_movie.agg(
        F.coalesce(F.sum(F.when(F.col("_cat").isNull(), F.col("n_ratings"))), F.lit(0)).alias("orphan_movie_ratings"),
        F.count(F.when(F.col("_cat").isNull(), F.lit(1))).alias("orphan_movies"),
        F.count(F.when(F.col("n_ratings").isNull(), F.lit(1))).alias("unrated_movies"),
    )
    per_user = counts.where((F.col("g") == 2) & (F.col("n") > 0)).select("user_id", "n")
    known = typed_viewers(viewers).select("user_id").distinct()
    unknown_users = per_user.join(known, "user_id", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("unknown_user_ratings")
    )
    rejected = counts.where(F.col("g") == 3).agg(F.coalesce(F.sum(F.col("rows") - F.col("n")), F.lit(0)).alias("rejected_rows"))
    row = one_row(movie_part, unknown_users, rejected)
    return row.select("orphan_movie_ratings", "orphan_movies", "unknown_user_ratings", "unrated_movies", "rejected_rows")


# ---------------------------------------------------------------- entry points over a table folder


def _read(spark, root, *names):
    return read_tables(spark, root, *names)


def movie_genres_from_tables(spark, root):
    return movie_genres(*_read(spark, root, "movie_catalog"))


def ingest_viewers_from_tables(spark, root):
    return typed_viewers(*_read(spark, root, "viewers"))


def ratings_by_movie_from_tables(spark, root):
    return ratings_by_movie(*_read(spark, root, "movie_ratings", "movie_catalog"))


def ratings_leaderboard_from_tables(spark, root):
    return ratings_leaderboard(*_read(spark, root, "movie_ratings", "movie_catalog"))


def ratings_genre_leaderboard_from_tables(spark, root):
    return ratings_genre_leaderboard(*_read(spark, root, "movie_ratings", "movie_catalog"))


def movies_also_liked_from_tables(spark, root):
    return movies_also_liked(*_read(spark, root, "movie_ratings", "movie_catalog"))


def ratings_best_movie_from_tables(spark, root):
    return ratings_best_movie(*_read(spark, root, "movie_ratings", "movie_catalog"))


def ratings_by_genre_from_tables(spark, root):
    return ratings_by_genre(*_read(spark, root, "movie_ratings", "movie_catalog"))


def ratings_by_genre_year_from_tables(spark, root):
    return ratings_by_genre_year(*_read(spark, root, "movie_ratings", "movie_catalog"))


def ratings_by_gender_from_tables(spark, root):
    return ratings_by_gender(*_read(spark, root, "movie_ratings", "viewers", "movie_catalog"))


def ratings_by_gender_wide_from_tables(spark, root):
    return ratings_by_gender_wide(*_read(spark, root, "movie_ratings", "viewers", "movie_catalog"))


def ratings_by_age_wide_from_tables(spark, root):
    return ratings_by_age_wide(*_read(spark, root, "movie_ratings", "viewers", "movie_catalog"))


def ratings_by_age_from_tables(spark, root):
    return ratings_by_age(*_read(spark, root, "movie_ratings", "viewers", "movie_catalog"))


def ratings_by_occupation_from_tables(spark, root):
    return ratings_by_occupation(*_read(spark, root, "movie_ratings", "viewers", "occupations"))


def ratings_by_year_from_tables(spark, root):
    return ratings_by_year(*_read(spark, root, "movie_ratings"))


def ratings_user_activity_from_tables(spark, root):
    return ratings_user_activity(*_read(spark, root, "movie_ratings"))


def ratings_orphans_from_tables(spark, root):
    return ratings_orphans(*_read(spark, root, "movie_ratings", "movie_catalog", "viewers"))


def viewer_recommendations_from_tables(spark, root):
    return viewer_recommendations(*read_tables(spark, root, "movie_ratings", "movie_catalog"))
