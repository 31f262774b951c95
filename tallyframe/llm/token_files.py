"""Documents as flat files of token ids with 64-bit document offsets, for memory-mapped training reads.

The documents are dealt to files by ranges of their ids. Each file holds unsigned little-endian
ids; beside it lies a file of 64-bit document offsets and one of document ids. Where a file begins in the
whole sequence follows from the sums of the files before it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.llm.arrays import BLOCK_BYTES, text_blocks, words
from tallyframe.llm.shared_files import mapped_array, new_file
from tallyframe.llm.word_memo import WordMemo
from tallyframe.workspace import scratch_dir

TEXT_BYTES_PER_FILE = 32 << 20
# More text makes larger files, so lists of files stay short.
MAX_PARTS = 50_000
_NULL_ID = -(1 << 63)


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path), WordMemo()


def _encode(path: str, end_id: int, kind: str, cuts: np.ndarray):
    """The range of each document and the ids of its text with the end id, by words: the tokenizer drops white space and joins nothing across it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, memo = _tokenizer(path)
        for batch in batches:
            parts = pa.array(np.searchsorted(cuts, batch.column(0).fill_null(_NULL_ID).to_numpy(), "left").astype(np.int32))
            for texts in text_blocks(batch.column(1), 4 * BLOCK_BYTES):
                found = words(texts)

                def encode(places: np.ndarray, found=found, texts=texts) -> tuple[np.ndarray, np.ndarray]:
                    data = texts.buf.tobytes()
                    new = [data[a:b].decode() for a, b in zip(found.start[places].tolist(), found.end[places].tolist(), strict=True)]
                    ids = [e.ids for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)]
                    return np.array([i for x in ids for i in x], np.int32), np.array([len(x) for x in ids], np.int64)

                ids, length = memo.encode(found.hash, encode)
                ends = np.append(0, np.cumsum(length))[found.bounds[1:]]
                ids = np.insert(ids, ends, end_id).astype(kind)
                offsets = np.append(0, ends + np.arange(1, len(ends) + 1)) * ids.itemsize
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)])
                part = slice(texts.first, texts.first + len(ends))
                yield pa.RecordBatch.from_arrays(
                    [parts[part], batch.column(0)[part], data.cast(pa.binary())], ["part", "id", "ids"]
                )

    return run


def _write(folder: str, width: int):
    """One file for each part; the rows come sorted by part and document id."""
    listed = ["part", "tokens", "n", "file", "offsets", "doc_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out, sizes, ids = None, None, [], []

        def close() -> pa.RecordBatch:
            out[1].close()
            ends = np.append(0, np.cumsum(np.array(sizes, dtype=np.uint64)))
            names = [out[0]]
            for suffix, data in ((".offsets", ends.astype("<u8")), (".ids", np.array(ids, dtype="<i8"))):
                name, stream = new_file(folder, suffix)
                stream.write(data.tobytes())
                stream.close()
                names.append(name)
            return pa.RecordBatch.from_pydict({k: [v] for k, v in zip(listed, [current, int(ends[-1]), len(ids), *names], strict=True)})

        for batch in batches:
            for part, doc_id, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != current:
                    if out:
                        yield close()
                    current, out, sizes, ids = part, new_file(folder, ".tokens"), [], []
                out[1].write(data)
                sizes.append(len(data) // width)
                ids.append(_NULL_ID if doc_id is None else doc_id)
        if out:
            yield close()

    return run


def id_cuts(docs: DataFrame, part_bytes: int) -> np.ndarray:
    """Ids that close ranges of documents, all but the last; there are ``MAX_PARTS`` ranges at most.

    Ranges hold about ``part_bytes`` of text or more, and about equal numbers of documents.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(MAX_PARTS, max(1, -(-size // part_bytes)))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], max(10_000, 20 * parts))).first()[0] if parts > 1 else []
    return np.unique(np.array(cuts or [], dtype=np.int64))


def id_ranges(docs: DataFrame, part_bytes: int) -> tuple[F.Column, int]:
    """The number of the range of ids that a document falls in, and how many ranges there are."""
    cuts = id_cuts(docs, part_bytes)

    @F.pandas_udf("int")
    def number(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(np.int64), "left").astype(np.int32))

    return number(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID))), len(cuts) + 1


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, kind: str = "<u2") -> DataFrame:
    """Write the ids of all documents (doc_id, text) in ascending doc_id order.

    Returns a row per file: part, tokens, n, base (ids in all files before it) and the names of
    its three files. A null text has the end id alone; a null doc_id stands first. ``kind`` must
    hold the largest id: two bytes do up to 65,535.
    """
    spark = docs.sparkSession
    cuts = id_cuts(docs, TEXT_BYTES_PER_FILE)
    encoded = docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(
        _encode(tokenizer, end_id, kind, cuts), "part int, id long, ids binary"
    )
    listed = f"{folder}/files"
    encoded.repartitionById(len(cuts) + 1, "part").sortWithinPartitions("part", "id").mapInArrow(
        _write(folder, np.dtype(kind).itemsize), "part long, tokens long, n long, file string, offsets string, doc_ids string"
    ).write.parquet(listed)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(listed).withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, kind: str = "<u2") -> DataFrame:
    """Every document of the files: doc_id, start in the whole sequence, n_tokens, and the CRC-32 of its ids as 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, offsets_name, ids_name, base in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tokens, offsets, ids = mapped_array(name, kind), mapped_array(offsets_name, "<u8").astype(np.int64), mapped_array(ids_name, "<i8")
                sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(ids), mask=np.array(ids) == _NULL_ID), pa.array(offsets[:-1] + base), pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    columns = files.select("file", "offsets", "doc_ids", "base", "part")
    parts = (files.agg(F.max("part")).first()[0] or 0) + 1
    return columns.repartitionById(parts, F.col("part").cast("int")).drop("part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write all documents to token files in the shared folder and read them back."""
    folder = scratch_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs.select("doc_id", "text"), folder, tokenizer, end_id))
