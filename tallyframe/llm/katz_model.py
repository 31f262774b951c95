"""Katz backoff model of the bytes that spell words, and the sorted tables that hold such models.

A text is its words, lower-cased, each closed by a space, then one end mark. The probability of
that sequence is the product over its bytes, each given the bytes before it.

Counts are discounted by Good-Turing; what a context loses goes to the shorter context, scaled so
that the probabilities after each context sum to one. Every order is a sorted table in files that
scoring tasks map into memory, so a model may outgrow an executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyframe.llm.arrays import BLOCK_BYTES, LOWER, Texts, Words, segment_ids, spread, text_blocks, words
from tallyframe.llm.shared_files import mapped_array, new_file
from tallyframe.workspace import scratch_dir

ORDER = 6
END = 10
# Counts over this are trusted as they are.
MAX_DISCOUNTED = 5
_HELD_KEYS = 2 << 20


class Table(NamedTuple):
    """Sorted keys with values, in files of ascending key ranges. A key's place is the number of keys before it."""

    files: list[tuple[str, str]]
    firsts: np.ndarray
    starts: np.ndarray
    value_type: str

    def look_up(self, keys: np.ndarray, missing: float = np.nan) -> tuple[np.ndarray, np.ndarray]:
        """Places and values of the keys; -1 and ``missing`` for those not in the table."""
        places, out = np.full(len(keys), -1), np.full(len(keys), missing)
        home = np.searchsorted(self.firsts, keys, "right") - 1
        for i in np.unique(home[home >= 0]):
            stored, values = mapped_array(self.files[i][0], "<i8"), mapped_array(self.files[i][1], self.value_type)
            own = np.flatnonzero(home == i)
            at = np.minimum(np.searchsorted(stored, keys[own]), len(stored) - 1)
            hit = stored[at] == keys[own]
            places[own[hit]] = self.starts[i] + at[hit]
            out[own[hit]] = values[at[hit]]
        return places, out

    def find(self, keys: np.ndarray, missing: float = np.nan) -> np.ndarray:
        """Values of the keys; ``missing`` for those not in the table."""
        return self.look_up(keys, missing)[1]

    def at(self, places: np.ndarray) -> np.ndarray:
        """Values at places of the table."""
        out = np.zeros(len(places))
        home = np.searchsorted(self.starts, places, "right") - 1
        for i in np.unique(home):
            own = home == i
            out[own] = mapped_array(self.files[i][1], self.value_type)[places[own] - self.starts[i]]
        return out


FILE_SCHEMA = "first long, size long, keys string, values string"


class TableFile:
    """One task's part of a table, written as its sorted keys arrive."""

    def __init__(self, folder: str, value_type: str = "<f8"):
        self._folder, self._value_type = folder, value_type
        self._names, self._streams = [], []
        self._first, self._size = None, 0

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        if not len(keys):
            return
        if not self._size:
            self._first = int(keys[0])
            for suffix in (".keys", ".values"):
                name, stream = new_file(self._folder, suffix)
                self._names.append(name)
                self._streams.append(stream)
        self._streams[0].write(keys.astype("<i8").tobytes())
        self._streams[1].write(values.astype(self._value_type).tobytes())
        self._size += len(keys)

    def close(self) -> list[dict]:
        """The row of ``FILE_SCHEMA`` that lists the file; none if no key came."""
        for stream in self._streams:
            stream.close()
        return [dict(zip(("first", "size", "keys", "values"), (self._first, self._size, *self._names)))] if self._size else []


def listed_table(files: list[Row], value_type: str = "<f8") -> Table:
    """The table made of the files that tasks have listed."""
    files = sorted(files, key=lambda r: r["first"])
    starts = np.cumsum([0, *(r["size"] for r in files)])[:-1] if files else np.zeros(0, np.int64)
    return Table([(r["keys"], r["values"]) for r in files], np.array([r["first"] for r in files], dtype=np.int64), starts, value_type)


def store_table(rows: DataFrame, folder: str) -> Table:
    """Write rows (key long, value double) with distinct keys as a mapped table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = TableFile(folder)
        for batch in batches:
            file.add(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        if listed := file.close():
            yield pa.RecordBatch.from_pylist(listed)

    listed = f"{folder}/files"
    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, FILE_SCHEMA).write.parquet(listed)
    return listed_table(rows.sparkSession.read.schema(FILE_SCHEMA).parquet(listed).collect())


def spelled_words(texts: Texts, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words in lower case, each closed by a space, and their bounds."""
    length = found.end - found.start + 1
    places = spread(found.start, length)
    bounds = np.append(0, np.cumsum(length))
    places[bounds[1:] - 1] = len(texts.buf)
    return np.append(LOWER[texts.buf], np.uint8(32))[places], bounds


def spelled(texts: Texts, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """All texts as ``word space word space ... end``, and their bounds."""
    data, ends = spelled_words(texts, found)
    bounds = ends[found.bounds]
    return np.insert(data, bounds[1:], END), bounds + np.arange(len(bounds))


def grams(data: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """For each byte, it and the ``order - 1`` bytes before it, packed; end marks stand before a text."""
    place = np.arange(len(data)) - bounds[:-1][segment_ids(bounds)]
    out = data.astype(np.int64)
    for back in range(1, order):
        before = np.full(len(data), END, dtype=np.int64)
        before[back:] = data[:-back]
        before[place < back] = END
        out |= before << (8 * back)
    return out


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    distinct, back = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(back, np.concatenate(counts)).astype(np.int64)


def counted_keys(keys_of, limit: int = BLOCK_BYTES):
    """A task that counts the keys ``keys_of`` finds in blocks of text, summed as far as memory allows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list] = ([], [])
        for batch in batches:
            for texts in text_blocks(batch.column(0), limit):
                distinct, counts = np.unique(keys_of(texts), return_counts=True)
                held[0].append(distinct)
                held[1].append(counts)
                if sum(map(len, held[0])) > _HELD_KEYS:
                    keys, counts = summed(*held)
                    held = ([keys], [counts])
                    if len(keys) > _HELD_KEYS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])
                        held = ([], [])
        if held[0]:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, summed(*held))), ["key", "n"])

    return run


class Model(NamedTuple):
    """Log10 probabilities of grams and log10 backoff weights of contexts, by order."""

    probability: list[Table]
    backoff: list[Table]


def discounts(counts_of_counts: dict[int, int], most: int = MAX_DISCOUNTED) -> list[float]:
    """Katz's factor for each count up to ``most``. Where Good-Turing has too few counts to give one
    between 0 and 1, half a count is taken off."""
    n = [counts_of_counts.get(r, 0) for r in range(most + 2)]
    out = []
    for r in range(1, most + 1):
        factor = 0.0
        if n[1] and n[r]:
            spare = (most + 1) * n[most + 1] / n[1]
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - spare) / (1 - spare) if spare < 1 else 0.0
        out.append(factor if 0 < factor < 1 else 1 - 0.5 / r)
    return out


def train(texts: DataFrame, order: int = ORDER) -> Model:
    """Fit a model to the only column of ``texts``. Counts cover all of it."""
    spark = texts.sparkSession
    folder = scratch_dir(spark, "katz")
    counted = texts.mapInArrow(counted_keys(lambda block: grams(*spelled(block, words(block)), order)), "key long, n long")
    counted.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    top = spark.read.schema("key long, n long").parquet(f"{folder}/counts")
    below = None
    probability, backoff = [], []
    for k in range(1, order + 1):
        mask = (1 << (8 * k)) - 1
        own = top.groupBy(F.col("key").bitwiseAND(F.lit(mask)).alias("key")).agg(F.sum("n").alias("n")) if k < order else top
        stored = f"{folder}/order-{k}"
        own.withColumn("context", F.shiftright("key", 8)).write.parquet(f"{stored}/counts")
        own = spark.read.schema("key long, n long, context long").parquet(f"{stored}/counts")
        rare = {r.n: r["count"] for r in own.where(F.col("n") <= MAX_DISCOUNTED + 1).groupBy("n").count().collect()}
        factor = F.lit(1.0)
        for r, d in enumerate(discounts(rare), 1):
            factor = F.when(F.col("n") == r, F.lit(d)).otherwise(factor)
        # One count is kept free in every context, so that unseen bytes always have a share.
        totals = own.groupBy("context").agg((F.sum("n") + 1).alias("total"))
        seen = own.join(totals, "context").select("key", "context", (factor * F.col("n") / F.col("total")).alias("p"))
        shorter = F.lit(1 / 256) if below is None else F.col("lower")
        if below is not None:
            seen = seen.withColumn("suffix", F.col("key").bitwiseAND(F.lit(mask >> 8))).join(below, "suffix")
        seen.select("key", "context", "p", shorter.alias("lower")).write.parquet(f"{stored}/seen")
        seen = spark.read.schema("key long, context long, p double, lower double").parquet(f"{stored}/seen")
        below = seen.select(F.col("key").alias("suffix"), F.col("p").alias("lower"))
        weights = seen.groupBy("context").agg(F.sum("p").alias("p"), F.sum("lower").alias("lower"))
        free = F.greatest(1 - F.col("lower"), F.lit(1e-12))
        probability.append(store_table(seen.select("key", F.log10("p").alias("value")), f"{stored}/p"))
        backoff.append(store_table(weights.select(F.col("context").alias("key"), F.log10((1 - F.col("p")) / free).alias("value")), f"{stored}/b"))
    return Model(probability, backoff)


def log_probability(model: Model, keys: np.ndarray) -> np.ndarray:
    """Log10 probability of each gram's last byte after the others; unseen grams fall back to a shorter context."""
    order = len(model.probability)
    out, left = np.zeros(len(keys)), np.arange(len(keys))
    for k in range(order, 0, -1):
        own = keys[left] & ((1 << (8 * k)) - 1)
        value = model.probability[k - 1].find(own)
        seen = ~np.isnan(value)
        out[left[seen]] += value[seen]
        left, own = left[~seen], own[~seen]
        if not len(left):
            return out
        out[left] += model.backoff[k - 1].find(own >> 8, missing=0.0)
    out[left] -= np.log10(256)
    return out


def spelling_scores(model: Model, texts: Texts) -> np.ndarray:
    """Log10 probability of each text's words and end."""
    data, bounds = spelled(texts, words(texts))
    distinct, back = np.unique(grams(data, bounds, len(model.probability)), return_inverse=True)
    return np.add.reduceat(log_probability(model, distinct)[back], bounds[:-1])


def held_out(id_col: str, folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that is not learned from. Rows without an id never do."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))
