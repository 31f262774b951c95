"""Near-duplicate components against a comparison of all pairs, in one block and in many."""

import re

import numpy as np
import pytest

from tallyframe.llm import near_duplicates


def shingles(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def plain_components(texts, width, percent):
    sets = [shingles(t, width) for t in texts]
    home = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and home[i] != home[j] and 100 * len(a & b) >= percent * len(a | b):
                    home[i] = home[j] = min(home[i], home[j])
                    changed = True
    return [(len(s), h, h == i) for i, (s, h) in enumerate(zip(sets, home, strict=True))]


@pytest.mark.parametrize("block_bytes", [1 << 24, 4000])
def test_components_equal_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(2)
    texts = [None, "", " \n", "One", "one", "one two", "One  two", "two one"]
    for size in (12, 60, 90):
        base = [f"w{i}" for i in rng.integers(0, 500, size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.integers(0, 4)):
                copy[rng.integers(size)] = f"x{rng.integers(9)}"
            texts.append(" ".join(copy))
    texts += [" ".join(f"w{i}" for i in rng.integers(0, 500, 40)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, grp int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates.near_duplicate_components(docs, 3, 85).collect()}
    assert [got[i] for i in range(len(texts))] == plain_components(texts, 3, 85)


def test_rows_without_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (3, "a b c d"), (3, "a b c d")], "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicates.near_duplicate_components(docs).collect()), key=str)
    assert got == [(3, 1, 3, True), (3, 1, 3, True), (4, 1, 3, False), (None, 1, None, True)]
    assert near_duplicates.near_duplicate_components(docs.where("doc_id > 9")).collect() == []


def test_common_coordinates_bring_few_together(spark):
    rng = np.random.default_rng(5)
    signatures = rng.integers(0, 1 << 32, (400, near_duplicates.COORDINATES), dtype=np.uint32)
    signatures[:, :8] = 7
    signatures[1::2, :17] = signatures[::2, :17]
    classes = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(signatures)], "id long, signature binary")
    groups = {}
    for row in near_duplicates.postings(classes, 17).collect():
        groups.setdefault(row.grp, set()).add(row.id)
    assert max(len(g) for g in groups.values()) == 2
    assert all(any({i, i + 1} <= g for g in groups.values()) for i in range(0, 400, 2))
