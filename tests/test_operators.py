"""Operators agree with brute-force Python versions on generated tables (NULL keys and ties included)."""

from __future__ import annotations

import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tallyframe.operators.aggregates import one_row, pivot_means
from tallyframe.operators.joins import latest_per_key
from tallyframe.operators.ranking import top_k, top_k_per_group

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
rows = st.lists(st.tuples(keys, st.integers(0, 5), st.sampled_from(["x", "y", "z", "w"])), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_latest_per_key(spark, data):
    numbered = [(k, i, v) for i, (k, _, v) in enumerate(data)]
    df = spark.createDataFrame(numbered, "k string, n long, v string")
    got = {(r.k, r.v, r.n) for r in latest_per_key(df, "k", "n", ["v"]).collect()}
    best = {}
    for k, n, v in numbered:
        if k not in best or n > best[k][1]:
            best[k] = (v, n)
    assert got == {(k, v, n) for k, (v, n) in best.items()}


@settings(max_examples=15, deadline=None)
@given(rows, st.integers(1, 4))
def test_top_k_per_group_and_overall(spark, data, k):
    df = spark.createDataFrame(data, "g string, score int, word string")
    order = [F.col("score").desc(), F.col("word").asc()]
    got = {(r.g, r.position, r.score, r.word) for r in top_k_per_group(df, ["g"], order, k).collect()}
    groups = defaultdict(list)
    for g, s, w in data:
        groups[g].append((s, w))
    want = set()
    for g, items in groups.items():
        for pos, (s, w) in enumerate(sorted(items, key=lambda t: (-t[0], t[1]))[:k], start=1):
            want.add((g, pos, s, w))
    assert got == want
    overall = [(r.position, r.score, r.word) for r in top_k(df, order, k).orderBy("position").collect()]
    ranked = sorted(((s, w) for _, s, w in data), key=lambda t: (-t[0], t[1]))[:k]
    assert overall == [(i, s, w) for i, (s, w) in enumerate(ranked, start=1)]


@settings(max_examples=15, deadline=None)
@given(rows)
def test_pivot_means(spark, data):
    df = spark.createDataFrame([(g, w, float(s), 1) for g, s, w in data], "g string, w string, s double, n long")
    labels = [("x", "mx"), ("y", "my")]
    got = {r.g: (r.mx, r.my) for r in pivot_means(df, ["g"], "w", labels, "s", "n").collect()}
    sums = defaultdict(lambda: defaultdict(list))
    for g, s, w in data:
        sums[g][w].append(s)
    want = {
        g: tuple((sum(by[v]) / len(by[v])) if by.get(v) else None for v, _ in labels) for g, by in sums.items()
    }
    assert got == want


def test_one_row_combines_global_aggregates(spark):
    a = spark.range(10).agg(F.count(F.lit(1)).alias("n"), F.sum("id").alias("s"))
    b = spark.range(0).agg(F.count(F.lit(1)).alias("empty"))
    row = one_row(a, b).first().asDict()
    assert row == {"n": 10, "s": 45, "empty": 0}
