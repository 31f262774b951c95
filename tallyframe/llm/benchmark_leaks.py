"""Passages of benchmark items in documents, also with words changed, added or left out.

Windows as long as an item are embedded by random walks that turn few edits into few differing
places (CGK), and sampled places make the keys under which windows and items meet. Several walks
and samples make a miss unlikely. What meets is verified by its exact edit distance in words.
Any word pair of an item can show where a window begins, so edits at one end hide nothing. Windows
are formed only where enough word pairs of the benchmark stand: a passage with few edits must keep
that many. Long items are sought by stretches, at least one of which must hold no more than its share of the edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tallyframe.llm.arrays import BLOCK_BYTES, mix, text_blocks, words
from tallyframe.llm.bitmaps import key_bitmap
from tallyframe.workspace import stored

# Edits allowed for each word of an item.
EDIT_RATE = 0.2
# Items of more words are sought by stretches of at most as many.
STRETCH = 60
WALKS = 8
SAMPLES = 4
SAMPLED_PLACES = 2
# Keys that a window and an item must share; windows within the allowed edits share several.
MIN_KEYS = 2
# Added to the length of a stretch, so that it is told from a whole item.
_PART = 1 << 16
_U = np.uint64


def pair_hashes(found: np.ndarray) -> np.ndarray:
    return mix(found[:-1] * _U(0x9E3779B97F4A7C15) + found[1:])


def fresh(pairs: np.ndarray) -> np.ndarray:
    """Which word pairs differ from the eight before them, so that repetitive text does not count as a match."""
    out = np.ones(len(pairs), dtype=bool)
    for back in range(1, min(9, len(pairs))):
        out[back:] &= pairs[back:] != pairs[:-back]
    return out


def _start_keys(pairs: np.ndarray, shape: int, places: np.ndarray | int) -> np.ndarray:
    """Keys of word pairs by the item's shape and their place in it; place -1 stands for any."""
    return mix(pairs + mix(np.atleast_1d(places).astype(np.uint64) + _U((int(shape) + 1) << 32)))


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys a bitmap lists, opened to one byte a bit for speed."""
    return table[(keys & _U(len(table) - 1)).astype(np.int64)]


def embedding_keys(windows: np.ndarray, shape: int) -> np.ndarray:
    """Keys (one row per window) from sampled places of random walks over windows of equal length and shape."""
    m, n = windows.shape
    steps = 2 * n
    padded = np.concatenate([windows, np.zeros((m, 1), np.uint64)], axis=1)
    picked = np.random.default_rng(n).integers(0, steps, (WALKS * SAMPLES, SAMPLED_PLACES))
    rows, at = np.arange(m)[:, None], np.zeros((m, WALKS), dtype=np.int64)
    keys = np.zeros((m, WALKS * SAMPLES), np.uint64)
    walk = np.arange(WALKS, dtype=np.uint64) * _U(1_000_003)
    for step in range(steps):
        word = padded[rows, at]
        chosen = np.flatnonzero((picked == step).any(axis=1))
        if len(chosen):
            keys[:, chosen] = mix(keys[:, chosen] * _U(31) + word[:, chosen // SAMPLES] + _U(step))
        at = np.minimum(at + (mix(word + walk + _U(step)) & _U(1)).astype(np.int64), n)
    return mix(keys + (np.arange(WALKS * SAMPLES, dtype=np.uint64) + _U(1)) * _U(shape * 64 + 1)).view(np.int64)


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits between the item and any part of the text."""
    place = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for i, word in enumerate(item, 1):
        new = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (text != word)))
        row = np.minimum.accumulate(new - place) + place
    return int(row.min())


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Items, or the stretches of long ones; ``shape`` tells the lengths of both apart."""
    for batch in batches:
        out = {name: [] for name in _ITEMS.names}
        for texts in text_blocks(batch.column(1)):
            found = words(texts)
            for i, (a, b) in enumerate(zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True)):
                if b - a < 2:
                    continue
                cuts = np.linspace(a, b, -(-(b - a) // STRETCH) + 1).astype(int).tolist()
                for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                    shape = end - start + (_PART if len(cuts) > 2 else 0)
                    own = found.hash[start:end]
                    pairs = pair_hashes(own)
                    starts = np.concatenate([_start_keys(pairs, shape, -1), _start_keys(pairs, shape, np.arange(len(pairs)))])
                    row = (batch.column(0)[texts.first + i].as_py(), b - a, shape, start - a, b - end, int(fresh(pairs).sum()),
                           found.hash[a:b].tobytes(), embedding_keys(own[None], shape)[0], pairs.view(np.int64), starts.view(np.int64))
                    for name, value in zip(out, row, strict=True):
                        out[name].append(value)
        yield pa.RecordBatch.from_pydict(out, schema=_ITEMS)


_ITEMS = pa.schema([
    *((name, pa.int64()) for name in ("item", "n", "shape", "before", "after", "fresh")), ("words", pa.binary()),
    *((name, pa.list_(pa.int64())) for name in ("keys", "pairs", "starts")),
])


def _begins(pairs: np.ndarray, places: np.ndarray, shape: int, starts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of a shape begin by the word pairs at ``places``, and their texts.

    A window stays in the text of its pair, also where the item's first words are missing.
    """
    n = shape % _PART
    begins = [np.zeros(0, np.int64)]
    step = max(1, (1 << 20) // n)
    for i in range(0, len(places), step):
        some = places[i : i + step]
        at, j = np.nonzero(_has(starts, _start_keys(pairs[some, None], shape, np.arange(n - 1))))
        text = np.searchsorted(bounds, some[at], "right") - 1
        begins.append(np.clip(some[at] - j, bounds[text], np.maximum(bounds[text + 1] - n, bounds[text])))
    begin = np.unique(np.concatenate(begins))
    return begin, np.searchsorted(bounds, begin, "right") - 1


def _windows(shared):
    """Windows that may hold an item: where it begins, its words with some around, and its keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *bitmaps, shapes = shared.value
        in_items, starts = (np.unpackbits(bits, bitorder="little").view(bool) for bits in bitmaps)
        for batch in batches:
            met: dict[int, list[tuple]] = {shape: [] for shape in shapes}
            for texts in text_blocks(batch.column(1), 4 * BLOCK_BYTES):
                found = words(texts)
                if len(found.hash) < 2:
                    continue
                pairs = pair_hashes(found.hash)
                hit = _has(in_items, pairs)
                hit[found.bounds[1:-1][(found.bounds[1:-1] > 0) & (found.bounds[1:-1] < len(found.hash))] - 1] = False
                places, total = np.flatnonzero(hit), np.append(0, np.cumsum(hit & fresh(pairs)))
                for shape, (least, before, after) in shapes.items():
                    n = shape % _PART
                    edits = int(n * EDIT_RATE)
                    begin, text = _begins(pairs, places[_has(starts, _start_keys(pairs[places], shape, -1))], shape, starts, found.bounds)
                    end = np.minimum(begin + n, found.bounds[text + 1])
                    dense = total[np.maximum(end - 1, begin)] - total[begin] >= max(1, least - 2 * edits)
                    begin, end, text = begin[dense], end[dense], text[dense]
                    if not len(begin):
                        continue
                    at = begin[:, None] + np.arange(n)
                    own = np.where(at < end[:, None], found.hash[np.minimum(at, len(found.hash) - 1)], _U(0))
                    # The whole item may stand around a stretch, with all its edits on one side.
                    more = int((n + before + after) * EDIT_RATE)
                    low, high = np.maximum(begin - before - more, found.bounds[text]), np.minimum(end + after + more, found.bounds[text + 1])
                    offset = texts.offsets[text]
                    around = [found.hash[a:b].tobytes() for a, b in zip(low, high, strict=True)]
                    met[shape].append((texts.first + text, found.start[begin] - offset, found.end[end - 1] - offset, around, own))
            for shape, parts in met.items():
                if parts:
                    row, start, end, around, own = (np.concatenate(x) if isinstance(x[0], np.ndarray) else sum(x, []) for x in zip(*parts, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), pa.array(start), pa.array(end), pa.array(around, pa.binary()),
                         pa.array(list(embedding_keys(own, shape)), pa.list_(pa.int64()))],
                        ["row", "start", "end", "around", "keys"],
                    )

    return run


@F.pandas_udf(IntegerType())
def _edits(item: pd.Series, around: pd.Series) -> pd.Series:
    return pd.Series([edit_distance(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(item, around, strict=True)], dtype="int32")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item (item_id, text) with at most one edit in five words.

    Returns a row per document and item: the id, item_id, the fewest edits, the item's n_words, and the
    start and end byte of the best window; for items of over 60 words, of a stretch of them. Words are compared in lower case, white space is
    not compared. Null and empty texts and items of one word match nothing.
    """
    spark = docs.sparkSession
    kinds = "item long, n long, shape long, before long, after long, fresh long, words binary, keys array<long>, pairs array<long>, starts array<long>"
    items = stored(benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(_item_rows, kinds), "items")
    shapes = items.groupBy("shape").agg(F.min("fresh"), F.max("before"), F.max("after")).orderBy("shape").collect()
    shapes = {shape: tuple(rest) for shape, *rest in shapes}
    bitmaps = [key_bitmap(items.select(F.explode(c)), sparse=256) for c in ("pairs", "starts")]
    shared = spark.sparkContext.broadcast((*bitmaps, shapes))
    kind = docs.schema[id_col].dataType.simpleString()
    windows = docs.select(id_col, text_col).mapInArrow(_windows(shared), f"row {kind}, start long, end long, around binary, keys array<long>")
    met = windows.withColumn("key", F.explode("keys")).drop("keys").join(items.select("item", "n", "words", F.explode("keys").alias("key")), "key")
    met = met.groupBy("row", "start", "end", "around", "item", "n", "words").agg(F.count("*").alias("keys")).where(F.col("keys") >= MIN_KEYS)
    pairs = met.withColumn("edits", _edits("words", "around")).where(F.col("edits") <= F.floor(F.col("n") * EDIT_RATE))
    best = pairs.groupBy("row", "item", "n").agg(F.min(F.struct("edits", "start", "end")).alias("best"))
    return best.select(F.col("row").alias(id_col), F.col("item").alias("item_id"), "best.edits", F.col("n").alias("n_words"), "best.start", "best.end")


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item. Rows without an id stay."""
    return docs.join(find_leaks(docs, benchmark, id_col, text_col).select(id_col).distinct(), id_col, "left_anti").select(docs.columns)
