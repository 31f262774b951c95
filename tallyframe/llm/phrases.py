"""Phrases whose words stand together far more often than their parts would by chance.

A phrase is scored by its weakest cut in two: how often it occurs against how often both parts do. It
occurs no more often than its last part, so no phrase that begins with a word can score above the
number of all words over that word's count. Phrases are therefore grown from the most promising first
words, a word at a time and only from phrases that are frequent themselves. Growth ends
once no other first word can reach the lowest score wanted.

Words and phrases travel as 64-bit keys. Which keys are still of interest is told to the tasks by bitmaps of a
fixed size; a chance hit there costs time, while the counts that decide are kept by key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.arrays import LOWER, Texts, binary_column, mix, segment_ids, spread, text_blocks, words
from tallyframe.llm.bitmaps import key_bitmap, listed
from tallyframe.workspace import stored

MAX_WORDS = 5
# First words up to this many times as frequent as a phrase must be are tried first.
FIRST_REACH = 16
_LISTS = 64
_CHAIN_BYTES = 1 << 20
_U = np.uint64
_GAPS, _BREAKS = np.zeros((2, 256), dtype=bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAPS[list(b" \t")] = True
_GAPS |= _BREAKS


def worded(texts: Texts, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words of a block, which differ by language, their byte ranges, and where a new piece begins."""
    found = words(texts, _GAPS)
    text = segment_ids(found.bounds)
    keys = mix(found.hash + langs[texts.first + text] * _U(0x9E3779B97F4A7C15))
    piece = np.append(0, np.cumsum(_BREAKS[texts.buf]))[found.start]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
    return np.maximum(keys, _U(1)), found.start, found.end, new


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and how often they occur; an empty word stands for all of a language."""
    for batch in batches:
        langs = batch.column(1).to_numpy().view(np.uint64)
        for texts in text_blocks(batch.column(2)):
            keys, start, end, _ = worded(texts, langs)
            distinct, first, n = np.unique(keys, return_index=True, return_counts=True)
            size = end[first] - start[first]
            data = LOWER[texts.buf[spread(start[first], size)]]
            offsets = np.append(0, np.cumsum(size)).astype(np.int32)
            text = np.searchsorted(texts.offsets, start, "right") - 1
            own = batch.column(0)[texts.first : texts.first + len(texts.offsets) - 1]
            total = np.bincount(text, minlength=len(own))
            spelled = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            names = ["lang", "word", "key", "n"]
            yield pa.RecordBatch.from_arrays([own.take(pa.array(text[first])), spelled, pa.array(distinct.view(np.int64)), pa.array(n)], names)
            yield pa.RecordBatch.from_arrays([own, pa.array([b""] * len(own), pa.binary()), pa.array(np.zeros(len(own), np.int64)), pa.array(total)], names)


def longer(keys: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Keys of phrases with one more word."""
    return np.maximum(mix(keys * _U(0xD1342543DE82EF95) + following), _U(1))


def _chains(shared):
    """Runs of frequent words as keys, each run closed by a 0; single words between rare ones are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for batch in batches:
            langs = batch.column(0).to_numpy().view(np.uint64)
            for texts in text_blocks(batch.column(1)):
                keys, start, _, new = worded(texts, langs)
                known = listed(frequent, keys)
                joined = known[1:] & known[:-1] & ~new[1:]
                kept = np.append(False, joined)
                kept[:-1] |= joined
                place = np.flatnonzero(kept[: len(keys)])
                closed = ~np.append(joined, False)[place]
                out = np.zeros(len(place) + closed.sum(), np.uint64)
                out[np.arange(len(place)) + np.cumsum(closed) - closed] = keys[place]
                text = np.searchsorted(texts.offsets, start[place], "right") - 1
                size = np.bincount(text, 1 + closed, minlength=1).astype(np.int64)
                offsets = np.append(0, np.cumsum(size[size > 0])) * 8
                yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)])], ["chain"])

    return run


def _chain_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The chains of many texts at a time."""
    for batch in batches:
        buf, offsets = binary_column(batch.column(0))
        i = 0
        while i < len(offsets) - 1:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _CHAIN_BYTES, "right")) - 1)
            yield np.frombuffer(buf[offsets[i] : offsets[j]].tobytes(), np.uint64)
            i = j


def _prefixes(chain: np.ndarray, bitmaps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places and keys of phrases one word longer than there are bitmaps, all of whose beginnings are listed."""
    at = np.flatnonzero(chain)
    keys = chain[at]
    for i, bits in enumerate(bitmaps):
        open_ = listed(bits, keys) & (chain[at + i + 1] > 0)
        at = at[open_]
        keys = longer(keys[open_], chain[at + i + 1])
    return at, keys


def _grown(shared: list):
    """Counts of the phrases that continue listed ones by a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chain in _chain_arrays(batches):
            keys, n = np.unique(_prefixes(chain, [b.value for b in shared])[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return run


def _described(shared: list):
    """Frequent phrases by the keys of their words, with the lowest and highest key of the words beside them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps = [b.value for b in shared]
        for chain in _chain_arrays(batches):
            signed = chain.view(np.int64)
            before = np.append(0, signed)
            for size in range(2, len(bitmaps) + 1):
                at, keys = _prefixes(chain, bitmaps[: size - 1])
                own = listed(bitmaps[size - 1], keys)
                at, keys = at[own], keys[own]
                if not len(at):
                    continue
                order = np.argsort(keys, kind="stable")
                at, keys = at[order], keys[order]
                first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                beside = (before[at], signed[at + size])
                spans = [f.reduceat(side, first) for side in beside for f in (np.minimum, np.maximum)]
                spelled = chain[at[first][:, None] + np.arange(size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.tobytes() for row in spelled], pa.binary()), pa.array(np.diff(np.append(first, len(at)))), *map(pa.array, spans)],
                    ["words", "n", "low_before", "high_before", "low_after", "high_after"],
                )

    return run


def _cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word of a phrase, with the keys of the parts before it and from it on."""
    for batch in batches:
        out = []
        for i, phrase in enumerate(batch.column(0).to_pylist()):
            row = np.frombuffer(phrase, np.uint64)
            for cut in range(len(row)):
                sides = row[:cut], row[cut:]
                out.append((i, cut, row[cut], *(_key(side) for side in sides)))
        place, cut, word, first, rest = (np.array(c, np.uint64).view(np.int64) for c in zip(*out, strict=True)) if out else np.zeros((5, 0), np.int64)
        columns = [*(c.take(pa.array(place)) for c in batch.columns), *map(pa.array, (cut, word, first, rest))]
        yield pa.RecordBatch.from_arrays(columns, ["words", "a", "cut", "word_key", "first_key", "rest_key"])


def _key(phrase: np.ndarray) -> np.uint64:
    """The key of a phrase by those of its words; 0 for none."""
    key = phrase[:1]
    for word in phrase[1:]:
        key = longer(key, word)
    return key[0] if len(key) else _U(0)


def _parts(shared):
    """Counts of listed phrases wherever they stand."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chain in _chain_arrays(batches):
            at = np.flatnonzero(chain)
            keys = chain[at]
            for size in range(2, MAX_WORDS):
                inside = chain[at + size - 1] > 0
                at = at[inside]
                keys = longer(keys[inside], chain[at + size - 1])
                found, n = np.unique(keys[listed(shared.value, keys)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    return run


def _counts(chains: DataFrame, task) -> DataFrame:
    return chains.mapInArrow(task, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _frequent_phrases(chains: DataFrame, first_words: DataFrame, least: int) -> DataFrame:
    """(words, a) of all phrases that begin with the given words, occur ``least`` times and not always inside a longer one."""
    share = chains.sparkSession.sparkContext.broadcast
    bitmaps = [share(key_bitmap(first_words))]
    while len(bitmaps) < MAX_WORDS:
        bitmaps.append(share(key_bitmap(_counts(chains, _grown(bitmaps[:])).where(F.col("n") >= least).select("key"))))
    kinds = "words binary, n long, low_before long, high_before long, low_after long, high_after long"
    sides = [least_or_most(f"{name}_{side}").alias(f"{name}_{side}") for side in ("before", "after") for name, least_or_most in (("low", F.min), ("high", F.max))]
    found = chains.mapInArrow(_described(bitmaps), kinds).groupBy("words").agg(F.sum("n").alias("a"), *sides)
    # Where the same word always stands beside a phrase, the phrase with that word is just as frequent.
    inside = " or ".join(f"low_{side} = high_{side} and low_{side} != 0" for side in ("before", "after"))
    return stored(found.where((F.col("a") >= least) & F.expr(f"octet_length(words) = {8 * MAX_WORDS} or not ({inside})")).select("words", "a"), "phrases")


def _scored(chains: DataFrame, phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Phrases with their language, text and lowest-scoring cut."""
    cuts = stored(phrases.mapInArrow(_cuts, "words binary, a long, cut long, word_key long, first_key long, rest_key long"), "cuts")
    wanted = chains.sparkSession.sparkContext.broadcast(key_bitmap(cuts.where("cut > 0").select(F.explode(F.array("first_key", "rest_key")))))
    parts = stored(_counts(chains, _parts(wanted)).union(known.select("key", "n")), "parts")
    named = known.select(F.col("key").alias("word_key"), "lang", "total", F.col("word").cast("string").alias("word"))
    rows = cuts.join(named, "word_key").join(parts.toDF("first_key", "l"), "first_key", "left").join(parts.toDF("rest_key", "r"), "rest_key", "left")
    whole = [f"cast({c} as decimal(19))" for c in ("a", "total", "l", "r")]
    score = F.expr("1000 * {} * {} div ({} * {})".format(*whole))
    rows = rows.withColumn("own", F.when(F.col("cut") > 0, F.struct(score.alias("score"), "cut", "l", "r")))
    spelled = F.array_sort(F.collect_list(F.struct("cut", "word")))
    return rows.groupBy("words", "a", "lang", F.col("total").alias("n")).agg(F.min("own").alias("own"), F.concat_ws(" ", spelled["word"]).alias("phrase")).select(
        "lang", "phrase", "a", "own.l", "own.r", "n", "own.score"
    )


def _best(rows: DataFrame, top: int) -> DataFrame:
    """The ``top`` rows of each language with their rank, first chosen in many lists and then among those."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    lists = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_LISTS))).orderBy(*order)
    few = rows.withColumn("rank", F.row_number().over(lists)).where(F.col("rank") <= top)
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The best-scored phrases of 2 to 5 words of each language, ``top`` at most.

    Texts are read in lower case (A-Z); phrases do not cross ``.,;:!?`` or line ends. A phrase must occur ``least``
    times. Its score is ``floor(1000 * a * n / (l * r))``: a counts the phrase, n all words of the language, l and
    r both parts at the cut with the lowest score, the earliest among equals. A phrase that only ever occurs
    inside one longer phrase is left out. Returns lang, rank, phrase, a, l, r, n, score. A null language
    reads as ``und``, null and empty texts hold nothing, repeated rows count each, and an empty table has no phrases.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.col(text_col).alias("text"))
    counted = texts.mapInArrow(_word_counts, "lang string, word binary, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
    counted = stored(counted.where((F.col("n") >= least) | (F.octet_length("word") == 0)), "words")
    totals = counted.where("octet_length(word) = 0 and n > 0").select("lang", F.col("n").alias("total"))
    known = counted.where("octet_length(word) > 0").join(F.broadcast(totals), "lang").withColumn("bound", F.expr("1000 * total div n"))

    frequent = spark.sparkContext.broadcast(key_bitmap(known.select("key")))
    chains = stored(texts.select("lang_key", "text").mapInArrow(_chains(frequent), "chain binary"), "chains")
    lowest = totals.select("lang", F.expr(f"1000 * total div {least * FIRST_REACH}").alias("lowest"))
    while True:
        open_ = known.join(F.broadcast(lowest), "lang")
        phrases = _frequent_phrases(chains, open_.where("bound >= lowest").select("key"), least)
        best = stored(_best(_scored(chains, phrases, known), top), "best")
        reached = best.where(F.col("rank") == top).select("lang", F.col("score").alias("reached"))
        left = open_.where("bound < lowest").join(F.broadcast(reached), "lang", "left").where("bound >= coalesce(reached, 0)")
        if left.isEmpty():
            return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        lowest = totals.join(F.broadcast(reached), "lang", "left").select("lang", F.coalesce("reached", F.lit(0)).alias("lowest"))
