"""Repeated-passage removal against a plain count of all windows."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import repeated_passages, run_index

WORDS = ["alpha", "beta", "gamma", "delta", "épsilon", "zeta", "eta", "theta", "iota", "kappa", "ab", "c", "наука"]


def plain_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        runs = int(np.sum(np.diff(np.append(False, gone).astype(int)) == 1))
        out.append((len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts():
    rng = np.random.default_rng(5)

    def prose(n):
        return " ".join(rng.choice(WORDS) + str(rng.integers(40)) for _ in range(n))

    shared = [prose(60) for _ in range(4)]
    texts = [None, "", "short", prose(200), "ab" * 300, "x" * 199, "y" * 201, shared[0] + shared[0]]
    texts += [prose(30) + shared[i % 4] + prose(30) for i in range(24)]
    texts += [texts[10], texts[10], texts[11][:-1] + "!", texts[12][3:]]
    return texts


@pytest.mark.parametrize("crowd", [4000, 3])
def test_removal_equals_plain_count(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "MAX_PIECES", crowd)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in repeated_passages.removal_report(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain_removal(texts, 200)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(None, text, 1), (None, text, 1), (7, text[:150], 2), (7, "é" * 20, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = sorted((tuple(r) for r in repeated_passages.without_repeats(docs).collect()), key=str)
    assert kept == sorted([(None, "", 1), (None, "", 1), (7, text[:150], 2), (7, "é" * 20, 3)], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.removal_report(docs).collect() == []


def test_match_lengths_equal_pairwise_comparison():
    rng = np.random.default_rng(1)
    for _ in range(60):
        strings = [rng.integers(0, 3, rng.integers(0, 30)).astype(np.uint8) for _ in range(rng.integers(1, 6))]
        offsets = np.cumsum([0, *map(len, strings)])
        text, starts = run_index.join_strings(np.concatenate(strings), offsets)
        lengths = run_index.matching_statistics(run_index.build(text, max(map(len, strings))))
        places = [(i, p) for i, s in enumerate(strings) for p in range(len(s))]
        tails = {(i, p): bytes(strings[i][p:]) for i, p in places}
        for place in places:
            best = max((common(tails[place], tails[o]) for o in places if o != place), default=0)
            assert lengths[starts[place[0]] + place[1]] == best


def common(a, b):
    n = 0
    while n < min(len(a), len(b)) and a[n] == b[n]:
        n += 1
    return n


def test_very_many_equal_rows_and_helper_names(spark):
    text = " ".join(f"word{i}" for i in range(150))
    rows = [(1, text)] * 2500 + [(2, text[:500] + "!"), (3, "?" + text[600:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_row", F.lit(1)).repartition(3)
    wanted = Counter(zip([r[0] for r in rows], plain_removal([r[1] for r in rows], 200), strict=True))
    got = Counter((r[0], tuple(r)[1:]) for r in repeated_passages.removal_report(docs).collect())
    assert got == wanted
    assert repeated_passages.without_repeats(docs).where("text = ''").count() == 2500
