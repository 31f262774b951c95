"""Near-duplicate documents by MinHash signatures posted under their coordinates.

Documents with the same set of shingles form one class. A class is posted under the rarest
coordinates of its signature; two classes that agree on enough of all coordinates must meet under
one of these. The posting lists give groups of candidates, and links within a group are confirmed
on the full sets. Lists are merged by following links from one document to those not reached yet,
so a group of copies costs about its size, and never are all its pairs put out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.arrays import binary_column, mix, segment_ids, spread, text_blocks, whole_groups, words
from tallyframe.llm.components import connected_components
from tallyframe.workspace import stored

COORDINATES = 32
# Chance that two sets just similar enough agree on fewer coordinates than are asked for, and so are missed.
MAX_MISSED = 1e-5
# Classes whose coordinates tell which are common, and how many of these must have one that is.
ORDERING_CLASSES = 100_000
COMMON = 20
# A group's rows beyond this many bytes are compared in several tasks.
BLOCK_BYTES = 16 << 20
_U = np.uint64
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * _U(2) + _U(1)


def least_agreeing(percent: int) -> int:
    """How many coordinates two sets must agree on, so that hardly any pair of the given similarity is missed."""
    alike, missed, least = percent / 100, 0.0, 0
    while least < COORDINATES:
        missed += comb(COORDINATES, least) * alike**least * (1 - alike) ** (COORDINATES - least)
        if missed > MAX_MISSED:
            break
        least += 1
    return max(least, 1)


def shingle_hashes(found, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, or of all words of a shorter text; and their bounds."""
    count = np.diff(found.bounds)
    length = np.minimum(count, width)
    n = np.where(count > 0, count - length + 1, 0)
    bounds = np.append(0, np.cumsum(n))
    start = spread(found.bounds[:-1], n)
    own = np.repeat(length, n)
    out = own.astype(np.uint64)
    for i in range(width):
        inside = i < own
        out[inside] = mix(out[inside] * _U(0x9E3779B97F4A7C15) + found.hash[start[inside] + i])
    return out, bounds


def distinct_shingles(found, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, and their bounds."""
    hashes, bounds = shingle_hashes(found, width)
    text = segment_ids(bounds)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(bounds)))


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                hashes, bounds = distinct_shingles(words(texts), width)
                n = np.diff(bounds)
                filled = np.flatnonzero(n)
                sums, signature = np.zeros((2, len(n)), np.uint64), np.zeros((len(n), COORDINATES), np.uint32)
                if len(filled):
                    start = bounds[:-1][filled]
                    for i in range(2):
                        sums[i, filled] = np.add.reduceat(mix(hashes + _U(i + 1)), start)
                    for i, factor in enumerate(_FACTORS):
                        signature[filled, i] = np.minimum.reduceat(((hashes ^ (hashes >> _U(29))) * factor) >> _U(32), start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[texts.first : texts.first + len(n)], pa.array(n), *(pa.array(s.view(np.int64)) for s in sums),
                     pa.array([row.tobytes() for row in signature], pa.binary())],
                    ["doc", "n", "set_a", "set_b", "signature"],
                )

    return run


def _coordinates(signatures: pa.Array) -> np.ndarray:
    """One row of numbers per signature: each coordinate's position above its value."""
    buf, _ = binary_column(signatures)
    return (np.arange(COORDINATES) << 32) | np.frombuffer(buf.tobytes(), np.uint32).reshape(-1, COORDINATES).astype(np.int64)


def _posted(take: Callable[[np.ndarray], np.ndarray]):
    """Each class under those of its coordinates that ``take`` chooses."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = take(_coordinates(batch.column(1)))
            yield pa.RecordBatch.from_arrays([pa.array(group.ravel()), pa.array(np.repeat(batch.column(0).to_numpy(), group.shape[1]))], ["grp", "id"])

    return run


def postings(classes: DataFrame, least: int) -> DataFrame:
    """Each class (id, signature) under coordinates (grp), such that any two with enough agreement share one.

    Two classes that agree on ``least`` coordinates share one of the rarest of each, whatever order of rarity is
    used for all. So a coordinate that many texts have by a common phrase does not bring them all together.
    A sample is enough to find the common ones, since the order decides only how large the groups are.
    """
    step = max(1, classes.count() // ORDERING_CLASSES)
    some = classes.where(F.pmod(F.xxhash64("id"), F.lit(step)) == 0).select("id", "signature")
    counts = some.mapInArrow(_posted(lambda c: c), "grp long, id long").groupBy("grp").count().where(F.col("count") >= COMMON)
    found = sorted((r["grp"], r["count"]) for r in counts.collect())
    common, often = np.array([(-1, 0), *found], np.int64).T

    def rarest(coordinates: np.ndarray) -> np.ndarray:
        place = np.searchsorted(common, coordinates, "right") - 1
        order = np.argsort(np.where(common[place] == coordinates, often[place], 0), axis=1, kind="stable")
        return np.take_along_axis(coordinates, order[:, : COORDINATES - least + 1], axis=1)

    return classes.select("id", "signature").mapInArrow(_posted(rarest), "grp long, id long")


def agreeing(signatures: np.ndarray, one: int, others: np.ndarray, least: int) -> np.ndarray:
    return (signatures[others] == signatures[one]).sum(axis=1) >= least


def _as_signatures(least: int) -> Callable:
    """Whether signatures agree on enough coordinates."""

    def opened(column) -> Callable[[int, np.ndarray], np.ndarray]:
        buf, _ = binary_column(column)
        signatures = np.frombuffer(buf.tobytes(), np.uint32).reshape(-1, COORDINATES)
        return lambda one, others: agreeing(signatures, one, others, least)

    return opened


def _as_sets(percent: int) -> Callable:
    """Whether sets reach the similarity. Only those whose signatures agree enough are compared in full."""
    least = least_agreeing(percent)

    def opened(column) -> Callable[[int, np.ndarray], np.ndarray]:
        buf, offsets = binary_column(column)
        data, bounds = np.frombuffer(buf.tobytes(), np.uint64), offsets // 8
        head = COORDINATES // 2
        signatures = data[spread(bounds[:-1], np.full(len(bounds) - 1, head))].view(np.uint32).reshape(-1, COORDINATES)
        start, size = bounds[:-1] + head, np.diff(bounds) - head

        def alike(one: int, others: np.ndarray) -> np.ndarray:
            out = agreeing(signatures, one, others, least)
            out &= 100 * np.minimum(size[others], size[one]) >= percent * np.maximum(size[others], size[one])
            near = others[out]
            if len(near):
                own = data[start[one] : start[one] + size[one]]
                values = data[spread(start[near], size[near])]
                hit = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
                shared = np.add.reduceat(hit.astype(np.int64), np.cumsum(size[near]) - size[near])
                out[out] = 100 * shared >= percent * (size[near] + size[one] - shared)
            return out

        return alike

    return opened


def _linked(opened: Callable):
    """Links that span each group's components, following each row to the like rows not reached yet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", lambda b: np.diff(binary_column(b.column("payload"))[1]) + 1, 1 << 20):
            key, ids = table.column("key").to_numpy(), table.column("id").to_numpy()
            alike = opened(table.column("payload"))
            border = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
            a, b = [], []
            for start, end in zip(border[:-1].tolist(), border[1:].tolist(), strict=True):
                left = np.arange(start, end)
                while len(left) > 1:
                    reached, left = [left[0]], left[1:]
                    while reached and len(left):
                        one = reached.pop()
                        near = alike(one, left)
                        if near.any():
                            found, left = left[near], left[~near]
                            a.append(np.full(len(found), ids[one]))
                            b.append(ids[found])
                            reached.extend(found.tolist())
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def links_within_groups(rows: DataFrame, opened: Callable) -> DataFrame:
    """Links (a, b) that connect all like rows (grp, id, payload) of each group.

    A large group is dealt to several blocks, each with the group's first row. Rows that this leaves
    unconnected to the first row are dealt to blocks of their own, and each of these is compared with
    each block of the whole group, one pair of blocks at a time. So no link is lost, and no task holds more than two blocks.
    """
    sizes = rows.groupBy("grp").agg(F.min("id").alias("first"), F.count("*").alias("n"), F.sum(F.octet_length("payload")).alias("size"))
    sizes = stored(sizes.where("n > 1").select("grp", "first", F.ceil(F.col("size") / BLOCK_BYTES).cast("int").alias("blocks")), "sizes")
    rows = stored(rows.join(sizes, "grp"), "groups")

    def compared(rows: DataFrame, blocks: F.Column) -> DataFrame:
        dealt = rows.select(F.explode(blocks).alias("block"), "grp", "id", "payload").withColumn("key", F.xxhash64("grp", "block"))
        return dealt.select("key", "id", "payload").repartition("key").sortWithinPartitions("key", "id").mapInArrow(_linked(opened), "a long, b long")

    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    each = F.sequence(F.lit(0), F.col("blocks") - 1)
    links = compared(rows, F.when(F.col("id") == F.col("first"), each).otherwise(F.array(own)))
    split = rows.where("blocks > 1")
    if split.isEmpty():
        return links
    links = stored(links, "links")
    joined = connected_components(links)
    split = split.join(joined.withColumnsRenamed({"node": "id", "component": "own"}), "id", "left")
    split = split.join(joined.withColumnsRenamed({"node": "first", "component": "main"}), "first", "left")
    split = stored(split.withColumn("apart", F.coalesce("own", "id") != F.coalesce("main", "first")), "apart")
    apart = split.where("apart").groupBy("grp").agg(F.ceil(F.sum(F.octet_length("payload")) / BLOCK_BYTES).cast("int").alias("apart_blocks"))
    split = split.join(stored(apart, "apart-sizes"), "grp")
    # Pairs of a block of unconnected rows and a block of all rows, numbered in one sequence.
    with_all = F.transform(each, lambda b: F.pmod(F.xxhash64("id"), "apart_blocks").cast("int") * F.col("blocks") + b)
    with_apart = F.transform(F.sequence(F.lit(0), F.col("apart_blocks") - 1), lambda b: b * F.col("blocks") + own)
    return links.union(compared(split, F.when(F.col("apart"), F.array_union(with_all, with_apart)).otherwise(with_apart)))


def near_duplicate_components(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's set size and the smallest id it is linked with, directly or through others.

    Two documents are linked if their sets of ``width``-word shingles share at least ``percent`` of
    their union. Returns the id, n_shingles, component_id and kept (whether it is the smallest of
    its component). Texts without words, null ones too, are linked with nothing; so are rows
    without an id, which are kept. Rows with the same id count as one document.
    """
    least = least_agreeing(percent)
    sets = docs.select(F.col(id_col).cast("long").alias("doc"), text_col).mapInArrow(
        _signatures(width), "doc long, n long, set_a long, set_b long, signature binary"
    )
    sets = stored(sets, "signatures")

    same_set = ["n", "set_a", "set_b"]
    classes = sets.where("n > 0 and doc is not null").groupBy(*same_set).agg(F.min("doc").alias("id"), F.first("signature").alias("signature"))
    classes = stored(classes, "classes")

    posted = postings(classes, least)
    shared = posted.groupBy("grp").count().where("count > 1").select("grp")
    signatures = classes.select("id", F.col("signature").alias("payload"))
    candidates = connected_components(links_within_groups(posted.join(shared, "grp").join(signatures, "id"), _as_signatures(least)))

    wanted = candidates.withColumnsRenamed({"node": "id", "component": "grp"}).join(signatures, "id")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(3)):
                hashes, bounds = distinct_shingles(words(texts), width)
                part = slice(texts.first, texts.first + len(bounds) - 1)
                heads = batch.column(2)[part].to_pylist()
                payload = [head + hashes[a:b].tobytes() for head, a, b in zip(heads, bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(1)[part], batch.column(0)[part], pa.array(payload, pa.binary())], ["grp", "id", "payload"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    full = wanted.select("id", "grp", "payload").join(texts, "id").mapInArrow(with_sets, "grp long, id long, payload binary")
    linked = connected_components(links_within_groups(full, _as_sets(percent)))

    homes = classes.join(linked.withColumnRenamed("node", "id"), "id", "left").select(*same_set, F.coalesce("component", "id").alias("home"))
    component = F.coalesce("home", "doc")
    return sets.select("doc", *same_set).join(homes, same_set, "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("doc").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"),
    )
