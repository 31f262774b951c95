"""Session settings that suit the analyses on large inputs.

The analyses rely on adaptive execution for runtime broadcast decisions, partition coalescing
and skew-join splitting, and on partitions sized to fit executor memory. ``apply`` sets these
on a session the caller owns; nothing in the library changes session settings by itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

LARGE_INPUT_SETTINGS = {
    # Re-plan at runtime from measured stage sizes: broadcast small sides, merge tiny partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Split a join partition that a hot key makes many times larger than the median.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Read splits and spill-friendly partitions of about this size.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
}
SHUFFLE_PARTITIONS_PER_CORE = 3


def apply(spark: SparkSession, total_cores: int) -> None:
    """Set the large-input settings and a shuffle width of a few partitions per core."""
    for key, value in LARGE_INPUT_SETTINGS.items():
        spark.conf.set(key, value)
    spark.conf.set("spark.sql.shuffle.partitions", str(max(1, total_cores * SHUFFLE_PARTITIONS_PER_CORE)))
