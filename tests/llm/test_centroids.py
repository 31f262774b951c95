"""Clusters of vectors against a plain search over all centroids in Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from tallyframe.llm import centroids


def plain_clusters(vectors, clusters=16, rounds=3):
    kept = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items() if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    middle = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(middle))

    for _ in range(rounds):
        groups = {}
        for v in kept.values():
            groups.setdefault(near(v)[1], []).append(v)
        for k, own in groups.items():
            middle[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = {i: near(v) for i, v in kept.items()}
    total = sum(d for d, _ in found.values())
    inertia = {k: sum(d for d, own in found.values() if own == k) for _, k in found.values()}
    return {(i, k, d, inertia[k], total, hashlib.sha256(",".join(map(str, middle[k])).encode()).hexdigest()) for i, (d, k) in found.items()}


@pytest.mark.parametrize("n", [0, 5, 400])
def test_clusters_equal_plain_search(spark, n):
    draw = random.Random(n)
    middles = [[draw.gauss(0, 1) for _ in range(64)] for _ in range(9)]
    vectors = {i: [float(np.float32(x + draw.gauss(0, 0.3))) for x in middles[i % 9]] for i in range(n)}
    if n > 5:
        vectors |= {1000: [float("nan")] * 64, 1001: [1.0] * 63, 1002: None, 1003: [None] + [0.0] * 63, 1004: [], 1005: [float("inf")] + [0.0] * 63}
        vectors |= {2000 + i: [0.25] * 64 for i in range(90)} | {3000: [-90000.0, 90000.0] * 32}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").selectExpr("*", "1 as cluster").repartition(3)
    assert {tuple(r) for r in centroids.cluster_vectors(table).collect()} == plain_clusters(vectors)


def test_transform_is_exact_and_keeps_distances():
    rows = np.random.default_rng(3).integers(-(1 << 24), 1 << 24, (50, 64))
    coefficients = centroids.transformed(rows)
    assert (centroids.restored(coefficients) == rows).all()
    assert (coefficients[:, 0] == rows.sum(axis=1)).all()
    assert (((coefficients[0] - coefficients) ** 2).sum(axis=1) == 64 * ((rows[0] - rows) ** 2).sum(axis=1)).all()
    same = np.concatenate([rows[:3], rows[:3]])
    assert centroids.nearest(centroids.transformed(rows[:3]), centroids.transformed(same))[0].tolist() == [0, 1, 2]
