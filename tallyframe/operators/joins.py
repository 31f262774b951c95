"""Lookups and key handling.

Joins are written declaratively; Catalyst and adaptive execution choose broadcast or sort-merge
from the measured size of each side, so no side is broadcast on a guess.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast on purpose (a few hundred bytes per row at most).
BROADCAST_MAX_ROWS = 2_000_000


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of ``cols`` from the row with the greatest ``order``.

    Built as a grouped ``max`` over a struct led by ``order``, so it aggregates partially on the
    map side and never gathers a key's rows in one place.
    """
    keys = [key] if isinstance(key, str) else list(key)
    winner = F.max(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in cols], F.col(f"_w.{order}").alias(order)
    )


def lookup_with_default(
    facts: DataFrame, dim: DataFrame, key: str, value: str, default: str | None, alias: str | None = None
) -> DataFrame:
    """Left-join one value column of ``dim`` onto ``facts``; a miss gets ``default``.

    Every fact row is kept. ``dim`` must hold one row per key (see ``latest_per_key``).
    """
    out = facts.join(dim.select(key, value), key, "left")
    filled = F.coalesce(F.col(value), F.lit(default)) if default is not None else F.col(value)
    return out.withColumn(alias or value, filled)


def remove_matching(df: DataFrame, stop: DataFrame, col: str, stop_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals no value of ``stop_col``; repeats of ``df`` survive.

    A stop list that passes the size check is broadcast, so the rows are filtered where they
    are; a larger one is joined by shuffle (adaptive execution splits a very common value).
    """
    keys = stop.select(F.col(stop_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    if fits_broadcast(stop):
        keys = F.broadcast(keys)
    return df.join(keys, col, "left_anti")


def fits_broadcast(dim: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``dim`` is small enough to copy to every task, judged by its row count.

    Counting a Parquet dimension reads only file footers, so the check costs no scan.
    """
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return dim.count() <= limit
