"""Aggregation building blocks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine single-row global aggregates into one row holding all their columns as BIGINT.

    Each part is unpivoted to (name, value) rows, the parts are unioned and one global aggregate
    folds them back, so no join (and no cross product) is needed.
    """
    names = [c for p in parts for c in p.columns]
    long_parts = [
        p.select(*[F.col(c).cast("long").alias(c) for c in p.columns]).unpivot([], p.columns, "_name", "_v")
        for p in parts
    ]
    union = reduce(DataFrame.unionByName, long_parts)
    return union.agg(*[F.max(F.when(F.col("_name") == n, F.col("_v"))).alias(n) for n in names])


def pivot_means(
    df: DataFrame,
    keys: Sequence[str],
    by: str,
    labels: Sequence[tuple[str, str]],
    sum_col: str,
    count_col: str,
) -> DataFrame:
    """One row per key with a mean column per label of ``by``: (keys..., name1, name2, ...).

    ``labels`` pairs each value of ``by`` with its output column name; the list is fixed, so no
    pass is spent discovering values. Inputs carry partial sums and counts, so the means are
    means over the underlying rows; a label with no rows gives NULL.
    """
    aggs = []
    for value, name in labels:
        hit = F.col(by) == value
        aggs += [F.sum(F.when(hit, F.col(sum_col))).alias(f"{name}__s"), F.sum(F.when(hit, F.col(count_col))).alias(f"{name}__n")]
    wide = df.groupBy(*keys).agg(*aggs)
    means = [F.try_divide(F.col(f"{n}__s").cast("double"), F.col(f"{n}__n")).alias(n) for _, n in labels]
    return wide.select(*keys, *means)
