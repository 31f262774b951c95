"""SimHash fingerprints of texts, and search for those within a Hamming radius.

Every pair of neighbouring words votes on each bit with the hash of the pair, as often as it
occurs. The bits are cut into more than half as many blocks as the radius, so two fingerprints within it
differ by at most one bit in some block. Each is listed under its blocks, sought ones also under
all blocks one bit away, and only those that meet are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import mix, text_blocks, words
from tallyframe.llm.near_duplicates import shingle_hashes
from tallyframe.llm.token_files import id_ranges

BITS = 128
# Texts of 200 words and more with one word replaced lie within 11 bits in 99 of 100 cases, unrelated ones over 40 apart.
RADIUS = 11
TEXT_BYTES_PER_PART = 32 << 20
_FIRST = -(1 << 63)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of packed bits per text. Texts without words have no votes and all bits unset."""
    out = [np.zeros((0, BITS // 8), np.uint8)]
    for block in text_blocks(texts, 1 << 19):
        terms, bounds = shingle_hashes(words(block), 2)
        votes = np.stack([mix(terms ^ np.uint64(i + 1)) for i in range(BITS // 64)], axis=1)
        bits = np.unpackbits(votes.view(np.uint8), axis=1)
        n = np.diff(bounds)
        filled = n > 0
        found = np.zeros((len(n), BITS), dtype=bool)
        if filled.any():
            found[filled] = 2 * np.add.reduceat(bits, bounds[:-1][filled], axis=0, dtype=np.int32) > n[filled, None]
        out.append(np.packbits(found, axis=1))
    return np.concatenate(out)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits, row by row."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by part and id, each part closed by the document that follows it."""

    def described(ids: list, texts: list[str]) -> pa.RecordBatch:
        edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts[:-1], texts[1:], strict=True)]
        own, other = fingerprints(pa.array(texts, pa.string())), fingerprints(pa.array(edited, pa.string()))
        columns = {
            "doc_id": pa.array([None if i == _FIRST else i for i in ids], pa.int64()),
            "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array([f.tobytes().hex() for f in own[:-1]], pa.string()),
            "edited_fingerprint": pa.array([f.tobytes().hex() for f in other], pa.string()),
            "near_edited": pa.array(likeness(own[:-1], other)),
            "near_next": pa.array(likeness(own[:-1], own[1:])),
        }
        return pa.RecordBatch.from_pydict(columns)

    ids, texts, size = [], [], 0
    for batch in batches:
        for closing, doc_id, text in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if closing.as_py():
                yield described(ids, texts)
                ids, texts, size = [], [], 0
                continue
            ids.append(doc_id.as_py())
            if size > 1 << 21 and len(ids) > 1:
                yield described(ids[:-1], texts)
                ids, texts, size = ids[-1:], texts[-1:], len(texts[-1])


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint of each document (doc_id, text) against an edited text and against the next document.

    The edited text has its last half replaced by the start of the next document in ascending
    doc_id, the first after the last. Null texts count as empty, null ids stand first.
    """
    part, parts = id_ranges(docs, TEXT_BYTES_PER_PART)
    rows = docs.select(part.alias("part"), F.lit(False).alias("closing"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST)).alias("id"), "text")
    # The first document of each part also closes the part before it: one small row for each part.
    firsts = sorted((r["part"], r["id"]) for r in rows.groupBy("part").agg(F.min("id").alias("id")).collect())
    closes = docs.sparkSession.createDataFrame([(firsts[i - 1][0], first) for i, (_, first) in enumerate(firsts)], "part int, id long")
    heads = rows.drop("part").join(F.broadcast(closes), "id").groupBy("part", "id").agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))
    heads = heads.select("part", F.lit(True).alias("closing"), "id", "text")
    dealt = rows.union(heads).repartitionById(parts, "part").sortWithinPartitions("part", "closing", "id", F.coalesce("text", F.lit("")))
    return dealt.mapInArrow(
        _compared,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each distinct hexadecimal fingerprint of ``queries``, how many rows of ``prints`` lie within the radius.

    Equal fingerprints are counted once before they are compared.
    """
    per_half = max(2, -(-(radius // 2 + 1) // 2))
    edges = [round(i * 64 / per_half) for i in range(per_half + 1)]
    spans = [(half, a, b) for half in (0, 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def block(halves: list[F.Column], span: tuple[int, int, int]) -> F.Column:
        half, a, b = span
        return F.shiftrightunsigned(halves[half], a).bitwiseAND(F.lit((1 << (b - a)) - 1).cast("long"))

    def packed(rows: DataFrame, names: list[str]) -> DataFrame:
        """The fingerprint as two numbers, and a key for each block: its number above its bits."""
        quarters = [F.conv(F.substring("fingerprint", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
        halves = [F.shiftleft(quarters[i], 32).bitwiseOR(quarters[i + 1]).alias(name) for i, name in zip((0, 2), names, strict=True)]
        rows = rows.select(*halves, *[c for c in rows.columns if c != "fingerprint"])
        keys = [block([F.col(n) for n in names], span) + F.lit(i << 32).cast("long") for i, span in enumerate(spans)]
        return rows.select("*", F.explode(F.array(*keys)).alias("key"))

    flips = F.array(*[F.lit(x).cast("long") for x in [0, *(1 << i for i in range(max(b - a for _, a, b in spans)))]])
    sought = packed(queries.select("fingerprint").distinct(), ["high", "low"]).withColumn("flip", F.explode(flips))
    sought = sought.select("high", "low", F.col("key").bitwiseXOR(F.col("flip")).alias("key"))
    counted = packed(prints.groupBy("fingerprint").agg(F.count("*").alias("n")), ["other_high", "other_low"])
    differ = [F.col(n).bitwiseXOR(F.col(f"other_{n}")) for n in ("high", "low")]
    # A pair that meets under several blocks counts under the first.
    first = F.coalesce(*[F.when(F.bit_count(block(differ, span)) <= 1, F.lit(i)) for i, span in enumerate(spans)])
    near = (F.bit_count(differ[0]) + F.bit_count(differ[1]) <= radius) & (F.shiftrightunsigned("key", 32) == first)
    # Each sought fingerprint has become over a hundred rows, which Spark's size estimate misses: they must not be broadcast.
    met = sought.hint("merge").join(counted, "key").where(near).groupBy("high", "low").agg(F.sum("n").alias("n_near"))
    return met.select(F.lower(F.concat(*[F.lpad(F.hex(n), 16, "0") for n in ("high", "low")])).alias("fingerprint"), "n_near")
