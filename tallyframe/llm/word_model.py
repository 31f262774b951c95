"""Katz backoff language model over word pairs, and text scores from it.

The tokens of a text are its words, lower-cased, then one end. Each is predicted from the token
before it; before the first word stands an end. A pair never counted falls back to the counts of
single words, and a word never counted to the bytes that spell it, as learned from the different
words of the corpus. At each step the weight of the fallback is what Good-Turing discounts have
left over, divided by what the fallback gives to tokens not counted there, so that the
probabilities after every token sum to one.

Words are numbered in the order of their hashes and a pair is one number, previous word first. So
the pairs of a word lie together in a sorted table, and a word that a large part of all tokens
follows is dealt to many files. Tables are memory-mapped one file at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm import katz_model
from tallyframe.llm.arrays import BLOCK_BYTES, LOWER, Texts, spread, text_blocks, whole_groups, words
from tallyframe.llm.katz_model import FILE_SCHEMA, MAX_DISCOUNTED, Table, TableFile, held_out, listed_table, store_table
from tallyframe.workspace import scratch_dir

END_HASH = 0
# Larger blocks look up more words and pairs at once, which reads each table page less often.
_BLOCK = 4 * BLOCK_BYTES
_HELD_BYTES = 48 << 20
_CHUNK_ROWS = 1 << 19
_RARE = range(1, MAX_DISCOUNTED + 2)


class Tokens(NamedTuple):
    """Tokens of a block of texts: hashes, byte ranges (empty for ends), and the bounds of each text."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def tokens(texts: Texts) -> Tokens:
    found = words(texts)
    ends = found.bounds[1:]
    columns = (found.hash.view(np.int64), END_HASH), (found.start, 0), (found.end, 0)
    return Tokens(*(np.insert(values, ends, value) for values, value in columns), found.bounds + np.arange(len(found.bounds)))


def cut_out(texts: Texts, start: np.ndarray, end: np.ndarray) -> Texts:
    """The byte ranges in lower case, each as a text of its own."""
    return Texts(0, LOWER[texts.buf[spread(start, end - start)]], np.append(0, np.cumsum(end - start)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, word, n), summed within the task as far as memory allows."""
    held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

    def merged() -> tuple[np.ndarray, np.ndarray, pa.Array]:
        keys, counts, spelled = zip(*held)
        distinct, first, back = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        return distinct, np.bincount(back, np.concatenate(counts)).astype(np.int64), pa.concat_arrays(spelled).take(pa.array(first))

    def row_batch() -> pa.RecordBatch:
        keys, counts, spelled = merged()
        return pa.RecordBatch.from_arrays([pa.array(keys), spelled.cast(pa.string()), pa.array(counts)], ["key", "word", "n"])

    for batch in batches:
        for texts in text_blocks(batch.column(0)):
            found = tokens(texts)
            distinct, first, counts = np.unique(found.hash, return_index=True, return_counts=True)
            cut = cut_out(texts, found.start[first], found.end[first])
            buffers = [None, pa.py_buffer(cut.offsets.astype(np.int64)), pa.py_buffer(cut.buf)]
            held.append((distinct, counts, pa.Array.from_buffers(pa.large_string(), len(distinct), buffers)))
            if sum(part.nbytes for parts in held for part in parts) > _HELD_BYTES:
                held = [merged()]
                if sum(part.nbytes for part in held[0]) > _HELD_BYTES // 2:
                    yield row_batch()
                    held = []
    if held:
        yield row_batch()


class Counts(NamedTuple):
    """Word counts by hash, their discounts, and how many tokens and different tokens there are."""

    table: Table
    factors: np.ndarray
    n_tokens: int
    n_words: int

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Probability of tokens counted so often; one count is kept free for words never seen."""
        return discounted(counts, self.factors) / (self.n_tokens + 1)


class Model(NamedTuple):
    """``unseen`` is the log10 weight of the spelling, ``weights`` those of single words after each word."""

    counts: Counts
    spelling: katz_model.Model
    unseen: float
    pairs: Table
    pair_factors: np.ndarray
    weights: Table


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts after their Good-Turing discounts."""
    kept = np.concatenate([[1.0], factors, [1.0]])
    return counts * kept[np.minimum(counts, MAX_DISCOUNTED + 1).astype(np.int64)]


def _count_pairs(counts: Counts):
    """Counts of pair numbers, for texts whose words are all counted."""

    def pair_numbers(texts: Texts) -> np.ndarray:
        distinct, back = np.unique(np.append(END_HASH, tokens(texts).hash), return_inverse=True)
        number = counts.table.look_up(distinct)[0][back]
        return number[:-1] * counts.n_words + number[1:]

    return katz_model.counted_keys(pair_numbers, _BLOCK)


def _store_pairs(counts: Counts, folder: str):
    """Write sorted pair counts to a table file. Returns the file's row, and for each previous word how
    many pairs occur once, twice and so on, and what single-word counts give to the words after it."""
    names = ["word", "lower", *(f"n{r}" for r in _RARE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = TableFile(folder, "<f4")
        for table in whole_groups(batches, "key", lambda batch: np.ones(len(batch), np.int64), _CHUNK_ROWS):
            keys, n = (table.column(name).to_numpy() for name in ("key", "n"))
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            keys, n = keys[starts], np.add.reduceat(n, starts)
            file.add(keys, n)
            previous, word = np.divmod(keys, counts.n_words)
            starts = np.flatnonzero(np.append(True, previous[1:] != previous[:-1]))
            lower = counts.probability(counts.table.at(word))
            columns = [previous[starts], np.add.reduceat(lower, starts), *(np.add.reduceat((n == r).astype(np.int64), starts) for r in _RARE)]
            empty = [pa.nulls(len(starts), kind) for kind in (pa.int64(), pa.int64(), pa.string(), pa.string())]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *empty], [*names, "first", "size", "keys", "values"])
        for listed in file.close():
            kinds = [pa.int64(), pa.float64(), *(pa.int64() for _ in _RARE)]
            values = [pa.array([listed[name]]) for name in ("first", "size", "keys", "values")]
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, kind) for kind in kinds), *values], [*names, "first", "size", "keys", "values"])

    return run, "word long, lower double, " + "".join(f"n{r} long, " for r in _RARE) + FILE_SCHEMA


def _spelled_share(vocabulary: DataFrame, spelling: katz_model.Model) -> float:
    """What the spelling model gives to all words of the vocabulary together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(0)):
                yield pa.RecordBatch.from_pydict({"share": [float(np.sum(10 ** katz_model.spelling_scores(spelling, texts)))]})

    return vocabulary.select("word").mapInArrow(run, "share double").agg(F.sum("share")).first()[0] or 0.0


def train(texts: DataFrame, order: int = katz_model.ORDER) -> Model:
    """Fit a model to the only column of ``texts``. Counts cover all of it.

    ``order`` is the number of bytes in the longest grams of the spelling. Texts may have up to three
    billion different words, the most whose pairs have a 64-bit number; more raise a ``ValueError``.
    """
    spark = texts.sparkSession
    folder = scratch_dir(spark, "words")
    counted = texts.mapInArrow(_count_words, "key long, word string, n long").groupBy("key", "word").agg(F.sum("n").alias("n"))
    counted.write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.schema("key long, word string, n long").parquet(f"{folder}/vocabulary")
    rare = [F.count_if(F.col("n") == r).alias(f"n{r}") for r in _RARE]
    total = vocabulary.agg(F.sum("n").alias("n"), F.count("*").alias("words"), *rare).first()
    if total.words**2 >= 1 << 63:
        raise ValueError(f"{total.words} different words are too many to number their pairs")
    table = store_table(vocabulary.select("key", F.col("n").cast("double").alias("value")), f"{folder}/counts")
    once = {r: total[f"n{r}"] for r in _RARE}
    counts = Counts(table, np.array(katz_model.discounts(once)), total.n or 0, total.words)
    spelling = katz_model.train(vocabulary.select("word"), order)
    free = max(1 - _spelled_share(vocabulary, spelling), 1e-12)
    left = 1 + sum((1 - d) * r * once[r] for r, d in enumerate(counts.factors, 1))
    unseen = float(np.log10(left / (counts.n_tokens + 1) / free))

    run, schema = _store_pairs(counts, f"{folder}/pairs")
    pairs = texts.mapInArrow(_count_pairs(counts), "key long, n long")
    pairs.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, schema).write.parquet(f"{folder}/followers")
    stored = spark.read.schema(schema).parquet(f"{folder}/followers")
    pair_table = listed_table(stored.where("keys is not null").select("first", "size", "keys", "values").collect(), "<f4")
    after = stored.where("keys is null")
    total = after.agg(*(F.sum(f"n{r}").alias(f"n{r}") for r in _RARE)).first()
    pair_factors = np.array(katz_model.discounts({r: total[f"n{r}"] or 0 for r in _RARE}))
    lost = F.lit(1.0)
    for r, d in enumerate(pair_factors, 1):
        lost += F.sum(f"n{r}") * float((1 - d) * r)
    weight = F.log10(lost / F.greatest(1 - F.sum("lower"), F.lit(1e-12)))
    weights = store_table(after.groupBy(F.col("word").alias("key")).agg(weight.alias("value")), f"{folder}/weights")
    return Model(counts, spelling, unseen, pair_table, pair_factors, weights)


def token_scores(model: Model, texts: Texts, found: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of each token after the one before it, and how often training texts have it."""
    distinct, first, back = np.unique(np.append(END_HASH, found.hash), return_index=True, return_inverse=True)
    number, count = model.counts.table.look_up(distinct, missing=0.0)
    single = np.zeros(len(distinct))
    known = number >= 0
    single[known] = np.log10(model.counts.probability(count[known]))
    if not known.all():
        at = np.maximum(first[~known] - 1, 0)
        empty = distinct[~known] == END_HASH
        new = cut_out(texts, np.where(empty, 0, found.start[at]), np.where(empty, 0, found.end[at]))
        single[~known] = model.unseen + katz_model.spelling_scores(model.spelling, new)

    # Weights and totals belong to the previous word; a word never seen says nothing about the next.
    weight, total = np.zeros(len(distinct)), np.log10(count + 1)
    weight[known] = model.weights.find(number[known], missing=0.0) - total[known]
    before, token = back[:-1], back[1:]
    out = single[token] + weight[before]
    both = np.flatnonzero(known[before] & known[token])
    pairs, pair = np.unique(number[before[both]] * model.counts.n_words + number[token[both]], return_inverse=True)
    n = model.pairs.find(pairs, missing=0.0)[pair]
    seen = n > 0
    out[both[seen]] = np.log10(discounted(n[seen], model.pair_factors)) - total[before[both[seen]]]
    return out, count[token]


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` is the log10 probability of the tokens under single-word counts with one added to
    each, ``score`` that of the backoff model. A null or empty text has the end alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, v = model.counts.n_tokens, model.counts.n_words
        for batch in batches:
            for texts in text_blocks(batch.column(1), _BLOCK):
                found = tokens(texts)
                score, count = token_scores(model, texts, found)
                base = np.log10((count + 1) / (n + v + 1))
                starts = found.bounds[:-1]
                sums = [np.add.reduceat(values, starts) for values in ((count > 0).astype(np.int64), base, score)]
                columns = [np.diff(found.bounds), sums[0], np.full(len(starts), n), *sums[1:]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[texts.first : texts.first + len(starts)], *map(pa.array, columns)],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.select(id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def cross_scores(docs: DataFrame, folds: int = 7, fold: int = 2) -> DataFrame:
    """Scores of all documents by a model that has not seen the held-out fold."""
    model = train(docs.where(~held_out("doc_id", folds, fold)).select("text"))
    scores = score_texts(docs, model)
    return scores.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), *scores.columns[1:])
