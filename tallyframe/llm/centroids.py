"""Groups of like vectors around centroids, found by comparing Walsh-Hadamard coefficients.

Vectors are rounded down to integers and transformed once. The transform is exact and keeps distances up
to a fixed factor, and its first coefficients describe a vector coarsely. So a few coefficients show
that most centroids are further away than the best one so far; only the others are compared in full.
Every distance, sum and mean is an exact integer, so results do not depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import binary_column
from tallyframe.workspace import stored

# Coefficients compared before centroids are left out again.
STEPS = (8, 16, 32)
# Scaled components must stay below this for squared distances between transforms to fit 64 bits.
LIMIT = 1 << 24
_ROWS = 8192


def coarse_order(size: int) -> np.ndarray:
    """Places of the transform's coefficients by their number of sign changes, fewest first."""
    signs = transformed(np.eye(size, dtype=np.int64), ordered=False)
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1), kind="stable")


def transformed(rows: np.ndarray, ordered: bool = True) -> np.ndarray:
    """Walsh-Hadamard transform of integer rows whose length is a power of two, coarse coefficients first."""
    n, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(n, size // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        half *= 2
    return rows[:, coarse_order(size)] if ordered else rows


def restored(rows: np.ndarray) -> np.ndarray:
    """The rows whose transform is given, or sums of rows from sums of transforms."""
    back = np.empty_like(rows)
    back[:, coarse_order(rows.shape[1])] = rows
    return transformed(back, ordered=False) // rows.shape[1]


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, ties to the smaller number, and its squared distance, from transforms."""
    size = rows.shape[1]
    steps = [0, *(s for s in STEPS if s < size), size]
    partial = ((rows[:, None, : steps[1]] - centroids[None, :, : steps[1]]) ** 2).sum(axis=2)
    likely = partial.argmin(axis=1)
    bound = ((rows - centroids[likely]) ** 2).sum(axis=1)
    row, centroid = np.nonzero(partial <= bound[:, None])
    total = partial[row, centroid]
    for start, end in zip(steps[1:], steps[2:], strict=False):
        total = total + ((rows[row, start:end] - centroids[centroid, start:end]) ** 2).sum(axis=1)
        kept = total <= bound[row]
        row, centroid, total = row[kept], centroid[kept], total[kept]
    order = np.lexsort((centroid, total, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return centroid[first], total[first] // size


def _as_rows(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(binary_column(column)[0].tobytes(), np.int32).reshape(-1, size).astype(np.int64)


def _transforms(size: int, scale: int):
    """The id and transform of every usable vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            offsets = vectors.offsets.to_numpy()
            usable = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False) & (np.diff(offsets) == size))
            for some in np.array_split(usable, len(usable) // _ROWS + 1):
                values = vectors.take(pa.array(some)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                with np.errstate(invalid="ignore", over="ignore"):
                    scaled = np.floor(values * scale)
                    good = (np.abs(scaled) < LIMIT).all(axis=1)
                own = transformed(scaled[good].astype(np.int64)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(some[good])), pa.array([row.tobytes() for row in own], pa.binary())], ["id", "coefficients"]
                )

    return run


def _cluster_sums(centroids: np.ndarray):
    """Number of vectors and sums of their coefficients by nearest centroid, one row each a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            rows = _as_rows(batch.column(0), centroids.shape[1])
            for start in range(0, len(rows), _ROWS):
                part = rows[start : start + _ROWS]
                cluster, _ = nearest(part, centroids)
                count += np.bincount(cluster, minlength=len(count))
                np.add.at(sums, cluster, part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(count))), pa.array(count), pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _as_rows(batch.column(1), centroids.shape[1])
            for start in range(0, len(rows), _ROWS):
                cluster, distance = nearest(rows[start : start + _ROWS], centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0)[start : start + _ROWS], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """Transforms of the vectors whose ids have the smallest keyed hashes."""
    draw = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    return np.array([np.frombuffer(r.coefficients, np.int32) for r in vectors.orderBy(draw, "coefficients").select("coefficients").limit(clusters).collect()], dtype=np.int64)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Deal vectors to ``clusters`` groups by squared distance; ``rounds`` times each centroid moves to its group's mean.

    Components count as the whole part of ``scale`` times their value. Returns a row per vector: the id,
    cluster, squared distance, the distances summed over its cluster and over all (``cluster_inertia``,
    ``inertia``) and ``centroid_sha256`` of the centroid's components. Ties go to the smaller number, means
    are rounded down, and a centroid without vectors stays. Vectors are left out unless they have exactly
    ``size`` finite components whose scaled size is below 2**24. Repeated rows count each; fewer vectors than
    ``clusters`` give fewer clusters, and none an empty result.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    result = f"id {kind}, cluster int, distance long"
    plain = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = stored(plain.mapInArrow(_transforms(size, scale), f"id {kind}, coefficients binary"), "vectors")
    centroids = first_centroids(rows, clusters, seed)
    if not len(centroids):
        assigned = spark.createDataFrame([], result)
    for _ in range(rounds if len(centroids) else 0):
        # One row a task and centroid; these are added up before a row for each centroid reaches the driver.
        sums = rows.select("coefficients").mapInArrow(_cluster_sums(centroids), "cluster long, n long, sums array<long>").groupBy("cluster")
        for r in sums.agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(size))).alias("sums")).where("n > 0").collect():
            centroids[r.cluster] = transformed(restored(np.array([r.sums])) // r.n)[0]
    if len(centroids):
        assigned = stored(rows.mapInArrow(_assigned(centroids), result), "assigned")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in restored(centroids.reshape(-1, size)).tolist()]
    described = [(i, own, sum(inertia.values()), digests[i]) for i, own in inertia.items()]
    described = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
