"""Batch-partitioned result tables written from ``foreachBatch``.

A *change table* holds, per micro-batch, the rows that batch produced (new rows for appends,
new values of the keys it touched for running aggregates), partitioned by ``batch_id``.
Writing a batch overwrites only its own partition, which makes a replay after a failure
idempotent. Reading merges on read: appends are the union of all batches, keyed results take
each key's row from the latest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into partition ``batch_id`` of the change table at ``path``.

    The columns are stored beside the table, since a batch without rows leaves no file to tell them.
    """
    df.sparkSession.createDataFrame([], df.schema).write.mode("ignore").parquet(schema_root(path))
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def schema_root(path: str) -> str:
    """Folder beside a change table that tells its columns."""
    return f"{path.rstrip('/')}__schema"


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """All batch partitions of a change table, which may hold no rows yet."""
    columns = spark.read.parquet(schema_root(path)).schema
    return spark.read.schema(StructType(list(columns.fields)).add(BATCH, "long")).parquet(path)


def read_appended(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All rows ever appended, without the batch column."""
    if schema is None:
        return read_changes(spark, path).drop(BATCH)
    full = StructType(list(schema.fields)).add(BATCH, "long")
    return spark.read.schema(full).parquet(path).drop(BATCH)


def snapshot_root(path: str) -> str:
    """Folder beside a change table that holds its compacted snapshots (``upto=<batch>``)."""
    return f"{path.rstrip('/')}__snapshots"


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Batch id covered by the newest complete snapshot of the change table, if any."""
    root = snapshot_root(path)
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = root_path.getFileSystem(conf)
    done = []
    for status in fs.listStatus(root_path):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name[len("upto="):]))
    return max(done) if done else None


def latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in df.columns if c not in keys and c != BATCH]
    latest = df.groupBy(*keys).agg(F.max(F.struct(F.col(BATCH), *[F.col(c) for c in values])).alias("_w"))
    return latest.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values])


def read_since_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest snapshot (as batch ``upto``) plus the batch partitions written after it.

    Older partitions are skipped by partition pruning on the batch id.
    """
    changes = read_changes(spark, path)
    upto = latest_snapshot(spark, path)
    if upto is None:
        return changes
    snapshot = spark.read.parquet(f"{snapshot_root(path)}/upto={upto}").withColumn(BATCH, F.lit(upto).cast("long"))
    return changes.where(F.col(BATCH) > upto).unionByName(snapshot.select(*changes.columns))


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest batch that wrote it (merge on read).

    A grouped ``max`` over a struct led by the batch id aggregates partially on the map side.
    """
    return latest_rows(read_since_snapshot(spark, path), keys)


def compact(spark: SparkSession, path: str, merged: Callable[[DataFrame], DataFrame], every: int) -> int | None:
    """Store ``merged(changes)`` as a snapshot once ``every`` batches arrived since the last one.

    ``merged`` folds batch rows into the current table (latest row per key, or contributions
    gathered per key). The snapshot is a new folder ``upto=<batch>``; earlier snapshots and
    batch partitions stay where they are, and reads skip them. Returns the snapshot's batch id.
    """
    newest = read_changes(spark, path).agg(F.max(BATCH)).first()[0]
    upto = latest_snapshot(spark, path)
    if newest is None or newest - (upto if upto is not None else -1) < every:
        return None
    target = f"{snapshot_root(path)}/upto={newest}"
    if path_exists(spark, target):
        return None
    merged(read_since_snapshot(spark, path)).write.mode("errorifexists").parquet(target)
    return newest


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def file_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int) -> DataFrame:
    """A stream over the Parquet files arriving in ``source``, oldest first.

    A file counts however old it is beside the newest one seen; Spark's default would skip it after a week.
    """
    reader: DataStreamReader = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option("latestFirst", False)
        .option("maxFileAge", "36500d")
    )
    return reader.parquet(source)


def query_name(work: str) -> str:
    """Name under which a job working in ``work`` appears in ``spark.streams.active``."""
    return "tallyframe:" + work.rstrip("/")


def run_stream(
    stream_df: DataFrame,
    on_batch,
    checkpoint: str,
    output_mode: str = "update",
    name: str | None = None,
    interval: str | None = None,
):
    """Feed micro-batches to ``on_batch(df, batch_id)``.

    Without ``interval``: process everything available now, then stop. With an interval such
    as ``"1 minute"``: process what is available, then keep running in the background on a
    processing-time trigger; the running query is returned (and listed under ``name``).
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if interval is not None:
        query = writer.trigger(processingTime=interval).start()
        query.processAllAvailable()
        return query
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None
