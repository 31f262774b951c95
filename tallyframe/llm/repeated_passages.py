"""Removal of long passages that stand at more than one place of a corpus.

Every window of ``length`` bytes is dealt to the group of its anchor, the least hashed k-gram in
it, so equal windows always meet in one group and neighbouring windows travel as one piece of
text. Groups whose pieces differ get a run-length Burrows-Wheeler index; the match lengths that
it streams say which windows start elsewhere too. Nothing is sampled: each window is judged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm import run_index
from tallyframe.llm.arrays import (
    BLOCK_BYTES,
    INVERSE,
    binary_column,
    mix,
    powers,
    prefix_sums,
    range_hash,
    spread,
    text_blocks,
    whole_groups,
)
from tallyframe.llm.bitmaps import key_bitmap, listed
from tallyframe.workspace import stored

ANCHOR_BYTES = 32
# Groups with more distinct pieces than this are divided by the longest possible anchor, the whole window.
MAX_PIECES = 4000
_INDEX_SYMBOLS = 500_000
_POS = np.uint64((1 << 22) - 1)


def anchored_runs(sums: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: anchor hash, first window start, number of windows."""
    n, k = len(sums) - 1, ANCHOR_BYTES
    last = n - length + 1
    if last <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = mix((sums[k:] - sums[:-k]) * powers(n + 1, INVERSE)[: n - k + 1])
    least = (grams & ~_POS) | np.arange(len(grams), dtype=np.uint64)
    reach, wanted = 1, length - k + 1
    while reach * 2 <= wanted:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:last], least[wanted - reach : wanted - reach + last])
    anchor = (least & _POS).astype(np.int64)
    begin, end = offsets[:-1], offsets[1:] - length + 1
    begin, end = begin[end > begin], end[end > begin]
    new = np.empty(last, dtype=bool)
    new[0] = True
    np.not_equal(anchor[1:], anchor[:-1], out=new[1:])
    new[begin] = True
    new[end[end < last]] = True
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, last))
    text = np.searchsorted(begin, start, "right") - 1
    inside = (text >= 0) & (start < end[text]) if len(end) else np.zeros(len(start), bool)
    start, count = start[inside], count[inside]
    return grams[anchor[start]], start, count


def _parts(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Blocks of whole texts, and very long texts in parts that overlap by a window less one byte."""
    size = BLOCK_BYTES
    for texts in text_blocks(column, size):
        rows = np.arange(texts.first, texts.first + len(texts.offsets) - 1)
        if len(texts.buf) <= size:
            yield texts.buf, texts.offsets, rows, 0
            continue
        for base in range(0, len(texts.buf) - length + 1, size):
            part = texts.buf[base : base + size + length - 1]
            yield part, np.array([0, len(part)]), rows, base


def _anchors(length: int, repeated=None):
    """Anchors with their number; or with ``repeated``, a shared bitmap, the places of the anchors listed there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_keys = batch.column(0).to_numpy(zero_copy_only=False)
            for buf, offsets, rows, base in _parts(batch.column(1), length):
                sums = prefix_sums(buf)
                anchor, start, count = anchored_runs(sums, offsets, length)
                if repeated is None:
                    key, n = np.unique(anchor, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["anchor", "n"])
                    continue
                known = listed(repeated.value, anchor)
                anchor, start, count = anchor[known], start[known], count[known]
                text = np.searchsorted(offsets, start, "right") - 1
                piece = range_hash(sums, start, start + count + length - 1)
                columns = {
                    "anchor": anchor.view(np.int64), "piece": piece.view(np.int64), "row": row_keys[rows[text]],
                    "at": ((base + start - offsets[text]) << 8) | count,
                }
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

    return run


def _cut_pieces(length: int):
    """Text of the pieces at the listed places; one row per window, by its hash, in crowded groups.

    Rows come sorted by their key; of rows with the same key, and so the same text, one is enough.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows, places = batch.column(0), batch.column(2)
            for i in range(len(batch)):
                if rows[i].as_py() == last:
                    continue
                last = rows[i].as_py()
                data = np.frombuffer((batch.column(1)[i].as_py() or "").encode(), dtype=np.uint8)
                out = {"anchor": [], "row": [], "at": [], "known": [], "text": []}
                crowded = []
                for p in places[i].as_py():
                    if p["crowded"]:
                        crowded.append(p["at"])
                        continue
                    start, count = p["at"] >> 8, p["at"] & 255
                    for name, value in zip(out, (p["anchor"], rows[i].as_py(), p["at"], p["known"], data[start : start + count + length - 1].tobytes()), strict=True):
                        out[name].append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], f.type) for f in _PIECES], schema=_PIECES
                )
                if crowded:
                    at = np.array(crowded)
                    start = spread(at >> 8, at & 255)
                    own = range_hash(prefix_sums(data), start, start + length).view(np.int64)
                    n = len(start)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own), pa.array(np.full(n, rows[i].as_py())), pa.array((start << 8) | 1),
                         pa.array(np.zeros(n, bool)), pa.nulls(n, pa.binary())], schema=_PIECES
                    )

    return run


_PIECES = pa.schema(
    [("anchor", pa.int64()), ("row", pa.int64()), ("at", pa.int64()), ("known", pa.bool_()), ("text", pa.binary())]
)


def _match_pieces(length: int):
    """Spans of windows that start elsewhere too, from pieces sorted by anchor."""

    def matched(table: pa.Table) -> pa.RecordBatch:
        whole = table.column("text").is_valid().to_numpy()
        anchor, row, at, known = (table.column(c).to_numpy() for c in ("anchor", "row", "at", "known"))
        _, group, size = np.unique(anchor[~whole], return_inverse=True, return_counts=True)
        again = size[group] > 1
        rows, first, last = row[~whole][again], at[~whole][again] >> 8, at[~whole][again] >> 8
        if whole.any():
            buf, offsets = binary_column(table.column("text").filter(pa.array(whole)))
            text, starts = run_index.join_strings(buf, offsets)
            index = run_index.build(text, int(np.diff(offsets).max()))
            found = run_index.matching_statistics(index) >= length
            edge = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
            begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
            piece = np.searchsorted(starts, begin, "right") - 1
            asked = ~known[whole][piece]
            piece, begin, end = piece[asked], begin[asked], end[asked]
            shift = (at[whole] >> 8)[piece] - starts[piece]
            rows = np.concatenate([rows, row[whole][piece]])
            first, last = np.concatenate([first, begin + shift]), np.concatenate([last, end + shift])
        return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(first), pa.array(last + length)], ["row", "start", "end"])

    def weight(batch: pa.RecordBatch) -> np.ndarray:
        return (batch.column("at").to_numpy() & 255) + length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", weight, _INDEX_SYMBOLS):
            yield matched(table)

    return run


def row_key(id_col: str, text_col: str) -> F.Column:
    """A key of a row's id and text, so that null and repeated ids need no special care."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def repeated_spans(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte spans of windows that also start elsewhere: (row, start, end), one row per stretch.

    ``row`` is ``row_key`` of the document. Stretches of one document may touch or overlap.
    """
    if not ANCHOR_BYTES < length <= 255 + ANCHOR_BYTES:
        raise ValueError(f"length must be over {ANCHOR_BYTES} and at most {255 + ANCHOR_BYTES}")
    spark = docs.sparkSession
    texts = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    counts = texts.mapInArrow(_anchors(length), "anchor long, n long")
    repeated = key_bitmap(counts.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"))
    located = _anchors(length, spark.sparkContext.broadcast(repeated))
    places = stored(texts.mapInArrow(located, "anchor long, piece long, row long, at long"), "repeats")

    # Stored, so that Spark can split the joins below where one piece stands at very many places.
    pieces = places.groupBy("anchor", "piece").agg(F.count("*").alias("n"), F.min(F.struct("row", "at")).alias("place"))
    pieces = stored(pieces, "pieces")
    groups = pieces.groupBy("anchor").agg(F.count("*").alias("pieces"), F.min("n").alias("least"))
    mixed = groups.where("pieces > 1 and least = 1").select("anchor", (F.col("pieces") > MAX_PIECES).alias("crowded"))
    wanted = pieces.join(mixed, "anchor").groupBy(F.col("place.row").alias("row")).agg(
        F.collect_list(F.struct("anchor", F.col("place.at").alias("at"), (F.col("n") > 1).alias("known"), "crowded")).alias("places")
    )
    cut = texts.join(wanted.hint("merge"), "row").mapInArrow(_cut_pieces(length), "anchor long, row long, at long, known boolean, text binary")
    partly = cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_match_pieces(length), "row long, start long, end long")

    start = F.shiftright("at", 8)
    whole = places.join(pieces.where("n > 1").select("anchor", "piece"), ["anchor", "piece"]).select(
        "row", start.alias("start"), (start + F.col("at").bitwiseAND(255) + (length - 1)).alias("end")
    )
    return whole.unionByName(partly)


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite spans that touch or overlap."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > end[:-1])
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


def _remaining(data: bytes, spans: list | None) -> tuple[bytes, int]:
    if not spans:
        return data, 0
    packed = np.array(spans, dtype=np.int64)
    start, end = merged(packed >> 32, packed & 0xFFFFFFFF)
    keep = np.ones(len(data), dtype=bool)
    keep[spread(start, end - start)] = False
    return np.frombuffer(data, np.uint8)[keep].tobytes(), len(start)


def _with_spans(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """The documents with one more column, at the end: the packed spans of each."""
    row, packed = (f"{name}_{'_'.join(docs.columns)}" for name in ("row", "spans"))
    spans = repeated_spans(docs, length, id_col, text_col).groupBy(F.col("row").alias(row)).agg(
        F.collect_set(F.shiftleft("start", 32).bitwiseOR(F.col("end"))).alias(packed)
    )
    return docs.withColumn(row, row_key(id_col, text_col)).join(spans, row, "left").drop(row)


def removal_report(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What stays of each document without the bytes of strings of ``length`` bytes that start elsewhere too.

    One row per input row: the id, n_bytes, n_removed, n_spans (unbroken stretches removed) and
    kept_sha256 of the remaining bytes. A null text counts as empty. Rows with the same id are
    separate documents, and copies of a document repeat each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = (text.as_py() or "").encode()
                kept, n = _remaining(data, spans.as_py())
                out.append((len(data), len(data) - len(kept), n, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c) for c in zip(*out, strict=True)] if out else [pa.array([], t) for t in (pa.int64(),) * 3 + (pa.string(),)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = _with_spans(docs.select(id_col, text_col), length, id_col, text_col)
    return rows.mapInArrow(run, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string").withColumnRenamed("id", id_col)


def without_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with their repeated passages cut out; other columns and the row count stay.

    A character of which only some bytes were repeated goes as a whole. A null text stays null.
    """
    spot = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                None if not text.is_valid else _remaining(text.as_py().encode(), spans.as_py())[0].decode(errors="ignore")
                for text, spans in zip(batch.column(spot), batch.column(batch.num_columns - 1), strict=True)
            ]
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            kept[spot] = pa.array(texts, batch.column(spot).type)
            yield pa.RecordBatch.from_arrays(kept, batch.schema.names[:-1])

    return _with_spans(docs, length, id_col, text_col).mapInArrow(run, docs.schema)
