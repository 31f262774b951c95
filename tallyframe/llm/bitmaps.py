"""Bitmaps of 64-bit keys, by which tasks leave out most rows that a later count or join would drop.

Their size has a fixed bound. A key that is not meant may be let through by chance, so what
passes must still be settled by its key; no key that is meant is ever left out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 26
_BUCKET = 1 << 15


def key_bitmap(keys: DataFrame, sparse: int = 64) -> np.ndarray:
    """One bit for each slot that a key of the only column falls in.

    It takes 8 MB at most, and is halved while fewer than one in ``sparse`` bits are set.
    """
    slot = F.col(keys.columns[0]).bitwiseAND(F.lit(_SLOTS - 1))
    parts = keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15).cast("int").alias("bucket"))
    out = np.zeros((_SLOTS // _BUCKET, _BUCKET // 8), dtype=np.uint8)
    for r in parts.agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(_BUCKET - 1))).alias("bits")).collect():
        out[r.bucket] = np.frombuffer(r.bits, np.uint8)
    out = out.ravel()
    while len(out) > 1 and np.bitwise_count(out).sum() * sparse < 8 * len(out):
        out = out[: len(out) // 2] | out[len(out) // 2 :]
    return out


def listed(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned keys have their bit set."""
    slot = keys & np.uint64(8 * len(bits) - 1)
    return (bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
