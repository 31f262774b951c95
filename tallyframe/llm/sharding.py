"""Deal documents into shards of near-equal bytes by ranges of a key.

Splitters come from a sample in which a row's chance grows with its size, so ranges hold about
equal bytes whatever the sizes. Ranges that turn out overfull are divided again. The key is a
hash of the text with a hash of the row below it: copies of a text stay in one range, unless
they alone would overfill a shard.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.workspace import scratch_dir

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
ROWS_PER_RANGE = 1_000_000
_ROW_BITS = 24
_LISTS = 16


def _range_of(splitters: np.ndarray):
    @F.pandas_udf("int")
    def number(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), "right").astype(np.int32))

    return number


def _sampled(rows: DataFrame, rate: float) -> np.ndarray:
    """Sorted keys of sampled rows, each drawn with a chance of ``rate`` times its size."""
    draw = F.pmod(F.xxhash64("key", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    return np.sort(np.array([r.key for r in rows.where(draw < F.col("size") * rate).select("key").collect()], dtype=np.int64))


def _quantiles(keys: np.ndarray, parts: int) -> np.ndarray:
    return keys[np.linspace(0, len(keys), parts + 1)[1:-1].astype(int)] if len(keys) else keys


def splitters_for(rows: DataFrame, shards: int) -> np.ndarray:
    """Boundaries of ranges, none of which holds more than a small part of a shard if it can be divided.

    The sample and the boundaries grow with the number of ranges alone, one per million rows or less.
    Overfull ranges are sampled anew, all in one pass and more densely each time.
    """
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    if not count:
        return np.zeros(0, np.int64)
    ranges = max(shards * RANGES_PER_SHARD, count // ROWS_PER_RANGE)
    texts_only = ~np.int64((1 << _ROW_BITS) - 1)
    rate = ranges * SAMPLES_PER_RANGE / total
    splitters = np.unique(_quantiles(_sampled(rows, rate), ranges) & texts_only)
    while True:
        rows = rows.withColumn("range", _range_of(splitters)("key"))
        sizes = rows.groupBy("range").agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
        overfull = [
            r for r in sizes.where(F.col("size") > 2 * total / ranges).collect()
            if r.low != r.high and (r.low & texts_only != r.high & texts_only or r.size > total / shards)
        ]
        if not overfull:
            return splitters
        rate *= 2
        keys = _sampled(rows.where(F.col("range").isin([r.range for r in overfull])), rate)
        more = [splitters]
        for r in overfull:
            own = _quantiles(keys[np.searchsorted(keys, r.low) : np.searchsorted(keys, r.high, "right")], int(np.ceil(r.size * ranges / total)))
            if r.low & texts_only != r.high & texts_only:
                # A boundary on both sides of each text, so that a very common one gets a range of its own.
                own &= texts_only
                last = np.iinfo(np.int64).max & texts_only
                own = np.concatenate([own, own[own < last] + (1 << _ROW_BITS), [r.high & texts_only]])
            more.append(own)
        splitters = np.unique(np.concatenate(more).astype(np.int64))


def shard_by_bytes(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a shard, with shards near equal in bytes, and a place in it.

    Size is the text's UTF-8 bytes plus one; a null text has none. ``slot`` numbers the documents
    of a shard from 0 without gaps. Rows alike in id and text stay in one range.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    below = F.lit((1 << _ROW_BITS) - 1)
    row_hash = F.xxhash64(id_col, text_col)
    stored = scratch_dir(spark, "shard-keys")
    docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"),
        F.xxhash64(text_col).bitwiseAND(F.bitwise_not(below)).bitwiseOR(row_hash.bitwiseAND(below)).alias("key"),
        F.pmod(F.shiftright(row_hash, 32), F.lit(_LISTS)).cast("int").alias("list"),
    ).write.parquet(stored)
    rows = spark.read.parquet(stored)
    rows = rows.withColumn("range", _range_of(splitters_for(rows, shards))("key"))

    lists = rows.groupBy("range", "list").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    bytes_of: dict[int, int] = {}
    for r in lists:
        bytes_of[r["range"]] = bytes_of.get(r["range"], 0) + r["size"]
    load, shard_of = [(0, s) for s in range(shards)], {}
    for number, size in sorted(bytes_of.items(), key=lambda x: (-x[1], x[0])):
        least, shard = heapq.heappop(load)
        shard_of[number] = shard
        heapq.heappush(load, (least + size, shard))
    used = [0] * shards
    places = []
    for r in sorted(lists, key=lambda r: (r["range"], r["list"])):
        shard = shard_of[r["range"]]
        places.append((r["range"], r["list"], shard, used[shard]))
        used[shard] += r["n"]
    places = spark.createDataFrame(places, "range int, list int, shard int, base long")

    # A window per list of a range: lists are a hash of the row, so copies of a text spread over them.
    order = "row_number() over (partition by range, list order by key, id)"
    return rows.withColumn("place", F.expr(order)).join(F.broadcast(places), ["range", "list"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("base") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
