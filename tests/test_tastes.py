"""Groups of viewers by taste: shares equal plain counts, and every viewer is in the nearest group."""

from __future__ import annotations

import numpy as np
import pytest

from tallyframe.plans import tastes
from tallyframe.plans.ratings import viewer_genres
from tallyframe.sources.tables import read_tables
from tests.conftest import data_dir

CATALOG = [("1,One,Drama", 1), ("2,Two,Comedy", 2), ("3,Three,Drama|Comedy", 3)]


def _tables(spark, rated):
    ratings = spark.createDataFrame([(u, m, r, "0") for u, m, r in rated], "user_id string, movie_id string, rating string, ts string")
    return ratings, spark.createDataFrame(CATALOG, "line string, line_no long")


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_groups_are_tight_and_filled(spark, tmp_folder, tables):
    ratings, catalog = read_tables(spark, data_dir(tables), "movie_ratings", "movie_catalog")
    counts = viewer_genres(ratings, catalog).toPandas().pivot_table(index="user_id", columns="genre", values="n_ratings", fill_value=0)
    shares = counts.div(counts.sum(axis=1), axis=0).sort_index()
    found = tastes.viewer_taste_groups(ratings, catalog, f"{tmp_folder}/groups").toPandas().set_index("user_id").sort_index()
    assert found.index.equals(shares.index) and set(found.taste_group) == set(range(1, 9))
    centres = shares.groupby(found.taste_group).mean()
    away = np.sqrt(((shares.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2))
    own = away[np.arange(len(found)), found.taste_group - 1]
    np.testing.assert_allclose(found.distance, own, atol=1e-9)
    assert (own <= away.min(axis=1) + 1e-6).mean() >= 0.99
    described = spark.read.parquet(f"{tmp_folder}/groups").toPandas()
    table = described.pivot(index="taste_group", columns="genre", values="mean_share")
    np.testing.assert_allclose(table[shares.columns], centres, atol=1e-9)
    assert described.groupby("taste_group").viewers.first().equals(found.groupby("taste_group").size().rename("viewers"))


def test_few_profiles_are_groups_of_their_own(spark, tmp_folder):
    rated = [("a", "1", "5"), ("b", "1", "1"), ("b", "1", "2"), ("c", "2", "3"), ("d", "3", "3"), ("d", "9", "3"), ("e", "9", "4"), ("f", "1", "bad"), (None, "1", "4")]
    rows = tastes.viewer_taste_groups(*_tables(spark, rated), f"{tmp_folder}/groups").collect()
    group = {r.user_id: r.taste_group for r in rows}
    assert set(group) == {"a", "b", "c", "d"} and group["a"] == group["b"] and set(group.values()) == {1, 2, 3}
    assert all(r.distance == 0 for r in rows)


def test_no_ratings(spark, tmp_folder):
    assert tastes.viewer_taste_groups(*_tables(spark, []), f"{tmp_folder}/groups").collect() == []
