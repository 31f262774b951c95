"""Toxicity scores from two language models, one of toxic and one of ordinary texts.

Both are Kneser-Ney models over the bytes of words. They share the shorter contexts, whose counts
are pooled, so a rare expression says little for either class while an expression that only one
class uses says much. A text is judged by its log-likelihood ratio a word, over the whole text and in its most
telling words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import Texts, segment_ids, text_blocks, words
from tallyframe.llm.katz_model import grams, held_out, spelled_words

ORDER = 5
DISCOUNT = 0.75
# Different labelled texts to learn from, per class; those with the smallest hashes of their text are taken.
MAX_TEXTS = 4000
_TOP = 3


class Model(NamedTuple):
    """Sorted grams and contexts with log ratios of toxic to ordinary probability, and the weights of a text's features."""

    gram: np.ndarray
    gram_ratio: np.ndarray
    context: np.ndarray
    context_ratio: np.ndarray
    weights: np.ndarray


def _grouped(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    distinct, back = np.unique(keys, return_inverse=True)
    return distinct, back, *(np.bincount(back, v, minlength=len(distinct)) for v in values)


def ratios(keys: np.ndarray, counts: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, ...]:
    """Log ratios of seen grams, and of unseen ones by context, from counts (2, n) of ordinary and toxic texts."""
    shared = np.full(len(keys), 1 / 256)
    for k in range(1, order):
        own, back = np.unique(keys & ((1 << (8 * k)) - 1), return_inverse=True)
        wider = np.unique(keys & ((1 << (8 * (k + 1))) - 1)) & ((1 << (8 * k)) - 1)
        followed = np.bincount(np.searchsorted(own, wider), minlength=len(own)).astype(float)
        _, context, total, kinds = _grouped(own >> 8, followed, np.ones(len(own)))
        lower = np.zeros(len(own))
        lower[back] = shared
        value = (followed - DISCOUNT + DISCOUNT * kinds[context] * lower) / total[context]
        shared = value[back]
    logs, spare = [], []
    for count in counts:
        contexts, back, total, kinds = _grouped(keys >> 8, count, count > 0)
        left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        logs.append(np.log(np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[back] + left[back] * shared))
        spare.append(np.log(left))
    return keys, logs[1] - logs[0], contexts, spare[1] - spare[0]


def _found(keys: np.ndarray, table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, values[at]


def features(texts: Texts, tables: tuple[np.ndarray, ...]) -> np.ndarray:
    """Per text: a constant, the mean log ratio of its words, and its highest ones."""
    found = words(texts)
    data, bounds = spelled_words(texts, found)
    out = np.zeros((len(texts.offsets) - 1, 2 + _TOP))
    out[:, 0] = 1
    if not len(found.hash) or not len(tables[0]):
        return out
    distinct, back = np.unique(grams(data, bounds, ORDER), return_inverse=True)
    seen, ratio = _found(distinct, *tables[:2])
    known, spare = _found(distinct >> 8, *tables[2:4])
    word = np.add.reduceat(np.where(seen, ratio, np.where(known, spare, 0.0))[back], bounds[:-1])
    text = segment_ids(found.bounds)
    n = np.diff(found.bounds)
    out[:, 1] = np.bincount(text, word, minlength=len(out)) / np.maximum(n, 1)
    order = np.lexsort((-word, text))
    for i in range(_TOP):
        has = n > i
        out[has, 2 + i] = np.clip(word[order[found.bounds[:-1][has] + i]], 0, 12)
    return out


def _fitted(rows: np.ndarray, labels: np.ndarray, steps: int = 30, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression."""
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - p) - ridge * weights
        weights += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights)), slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> Model:
    """Fit to documents (doc_id, text) by their labels (doc_id, toxic). At most ``max_texts``
    different texts of each class are used, each once; three quarters of them give the counts, the
    others the weights. Documents without a label are left out."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # Only hashes are joined to the labels; the few chosen texts are then looked up by hash.
    labelled = texts.select("doc_id", "hash").join(known, "doc_id").select("toxic", "hash").distinct()
    chosen = [r for c in (0, 1) for r in labelled.where(F.col("toxic") == c).orderBy("hash").limit(max_texts).collect()]
    chosen = docs.sparkSession.createDataFrame(chosen, "toxic int, hash long")
    sample = texts.join(F.broadcast(chosen), "hash").groupBy("toxic", "hash").agg(F.min("text").alias("text"))
    sample = sample.withColumn("use", F.pmod(F.shiftright("hash", 7), F.lit(4)) > 0)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for texts in text_blocks(batch.column(0)):
                found = words(texts)
                data, bounds = spelled_words(texts, found)
                text = segment_ids(bounds[found.bounds])
                own = toxic[texts.first + text]
                keys, back = np.unique(grams(data, bounds, ORDER), return_inverse=True)
                counts = [np.bincount(back, own == c, minlength=len(keys)).astype(np.int64) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, counts)], ["gram", "ordinary", "toxic"])

    counts = sample.where("use").select("text", "toxic").mapInArrow(counted, "gram long, ordinary long, toxic long")
    table = counts.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).orderBy("gram").toArrow()
    tables = ratios(table["gram"].to_numpy(), np.array([table["ordinary"].to_numpy(), table["toxic"].to_numpy()]))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(0)):
                found = features(texts, tables)
                yield pa.RecordBatch.from_arrays([batch.column(1)[texts.first : texts.first + len(found)], pa.array(list(found))], ["toxic", "features"])

    held = sample.where("not use").select("text", "toxic").mapInArrow(described, "toxic int, features array<double>").collect()
    if len({r.toxic for r in held}) < 2:
        return Model(*tables, np.array([-2.0, 1.0] + [0.5] * _TOP))
    return Model(*tables, _fitted(np.array([r.features for r in held]), np.array([r.toxic for r in held])))


def score_texts(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``score``, 0 to 1: how likely the text is toxic. Null counts as empty."""
    spot = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = [1 / (1 + np.exp(-np.clip(features(texts, model[:4]) @ model.weights, -30, 30))) for texts in text_blocks(batch.column(spot))]
            column = pa.array(np.concatenate(scores) if scores else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    return docs.mapInArrow(run, ", ".join([*fields, "score double"]))


def fit_on_labels(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> Model:
    """Fit to the labelled documents outside the held-out fold."""
    return fit(docs, labels.where(~held_out("doc_id", folds, fold)))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's id, whether its label was held out, its score and the predicted label."""
    scored = score_texts(docs.select("doc_id", "text").withColumn("held_out", held_out("doc_id", 5, 0)), fit_on_labels(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic."""
    kept = docs.columns
    plain = docs.withColumnRenamed("score", "_score") if "score" in kept else docs
    return score_texts(plain, fit_on_labels(docs, labels)).where("score < 0.5").drop("score").toDF(*kept)
