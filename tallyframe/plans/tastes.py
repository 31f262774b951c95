"""Groups of viewers who watch the same genres, to plan a programme for each."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.ratings import viewer_genres
from tallyframe.sources.tables import read_tables
from tallyframe.workspace import scratch_dir, stored

GROUPS = 8
# Searches from different starting centres, of which the best counts.
STARTS = 6


def genre_shares(ratings: DataFrame, catalog: DataFrame) -> tuple[DataFrame, list[str]]:
    """(user_id, shares) and the genres in the order of the shares, which sum to 1 for each viewer."""
    watched = stored(viewer_genres(ratings, catalog), "viewer-genres")
    # Genres come from the catalogue's short list.
    genres = [row.genre for row in watched.select("genre").distinct().orderBy("genre").collect()]
    counts = watched.groupBy("user_id").pivot("genre", genres).agg(F.sum("n_ratings"))
    counts = counts.toDF("user_id", *(f"n_{i}" for i in range(len(genres))))
    known = [F.coalesce(f"n_{i}", F.lit(0)) for i in range(len(genres))]
    total = sum(known, F.lit(0))
    return counts.select("user_id", F.array(*(n / total for n in known)).cast("array<double>").alias("shares")), genres


def _squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x)


def taste_centres(profiles: DataFrame, k: int = GROUPS) -> list[list[float]]:
    """Centres of ``k`` groups of the profiles, or the different profiles themselves if there are no more than ``k``.

    Equal profiles are searched once, weighted by their viewers. A search that fills all groups is
    preferred, then the one with the least squared distance.
    """
    different = stored(profiles.groupBy("shares").agg(F.count(F.lit(1)).alias("viewers")), "profiles")
    few = different.select("shares").limit(k + 1).collect()
    if len(few) <= k:
        return sorted(row.shares for row in few)
    points = different.select(array_to_vector("shares").alias("features"), "viewers").cache()
    found = []
    for seed in range(STARTS):
        # Random starts are different profiles, so they also fill all groups where profiles are few.
        start = "random" if seed % 2 else "k-means||"
        model = KMeans(k=k, seed=seed, initMode=start, weightCol="viewers", maxIter=100, tol=1e-6).fit(points)
        filled = sum(size > 0 for size in model.summary.clusterSizes)
        found.append((-filled, model.summary.trainingCost, seed, [c.tolist() for c in model.clusterCenters()]))
    points.unpersist()
    return min(found)[-1]


def viewer_taste_groups(ratings: DataFrame, catalog: DataFrame, folder: str, k: int = GROUPS) -> DataFrame:
    """(user_id, taste_group, distance): the group of each viewer by the genres they watch, numbered from 1.

    A viewer's profile holds each genre's share of their counted ratings, a rating counting once per genre
    of its movie. ``distance`` is Euclidean, from the profile to the mean profile of the group. What each
    group watches goes to ``folder``: taste_group, viewers, genre and mean_share, one row per genre.
    """
    shares, genres = genre_shares(ratings, catalog)
    profiles = stored(shares, "genre-shares")
    centres = taste_centres(profiles, k)
    if not centres:
        return profiles.select("user_id", F.lit(0).alias("taste_group"), F.lit(0.0).alias("distance"))
    near = [F.struct(_squared_distance(F.col("shares"), F.lit(c)).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres, 1)]
    grouped = stored(profiles.withColumn("taste_group", F.array_min(F.array(*near))["i"]), "taste-groups")
    means = [F.avg(F.col("shares")[i]) for i in range(len(genres))]
    groups = grouped.groupBy("taste_group").agg(F.count(F.lit(1)).alias("viewers"), F.array(*means).alias("centre"))
    watches = F.inline(F.arrays_zip(F.lit(genres).alias("genre"), F.col("centre").alias("mean_share")))
    groups.select("taste_group", "viewers", watches).write.parquet(folder)
    # One row per group.
    placed = grouped.join(F.broadcast(groups), "taste_group")
    return placed.select("user_id", "taste_group", F.sqrt(_squared_distance(F.col("shares"), F.col("centre"))).alias("distance"))


def viewer_taste_groups_from_tables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return viewer_taste_groups(*read_tables(spark, root, "movie_ratings", "movie_catalog"), folder or scratch_dir(spark, "taste-groups"))
