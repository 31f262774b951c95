"""Ordering operations: top-k overall and per group, and distributed row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.workspace import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so only ``k`` rows ever meet in one task.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, name: str = "position"
) -> DataFrame:
    """At most ``k`` rows per group, numbered from 1; ties do not add rows.

    Filtering ``row_number`` by a literal lets Spark insert a group limit before the shuffle,
    so a large group sends only ``k`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long")).where(F.col(name) <= k)


def number_small(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of a result whose size is bounded by a small dimension (labels, countries).

    A window without partitioning runs in one task; use it only where the row count is bounded
    by a fixed list, never by the facts. ``number_rows`` is the general form.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def index_rows(df: DataFrame, name: str = "index", start: int = 0) -> DataFrame:
    """Consecutive integers from ``start`` over the rows in their current partition order.

    Rows are tagged with their partition and in-partition sequence and checkpointed so the
    tags stay fixed; per-partition counts (one row per partition, a size bound set by the
    partition count) give each partition its offset. No task sees more than its own rows.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    index = (F.col("_seq") - F.col("_first") + F.col("_offset") + start).cast("long")
    return numbered.select(index.alias(name), *df.columns)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows from 1 in ``order`` without gathering them in one task.

    The rows are range-partitioned and sorted, then indexed partition by partition
    (``index_rows``); the result keeps the sorted partition order. ``order`` must make the
    order total for positions to be reproducible across runs.
    """
    return index_rows(df.orderBy(*order), name, start=1)
