"""Planted benchmark passages with edits, and fingerprints against a bit-by-bit comparison."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import benchmark_leaks, fingerprints


def prose(rng, n):
    return " ".join(f"w{i}" for i in rng.integers(0, 3000, n))


def test_planted_items_are_found_and_clean_texts_left(spark):
    rng = np.random.default_rng(4)
    items = [prose(rng, n) for n in (2, 8, 15, 30, 59, 200)] + [None, "", "alone"]
    rows, wanted = [(0, None), (1, ""), (2, "alone"), (3, items[2]), (4, items[4].upper().replace(" ", " \n"))], {(3, 2), (4, 4)}
    for i in range(120):
        item = int(rng.integers(2, 6))
        found = items[item].split(" ")
        for _ in range(int(len(found) * 0.12)):
            at = int(rng.integers(len(found)))
            found[at : at + 1] = [[], ["new"], [found[at], "more"]][rng.integers(3)]
        rows.append((10 + i, f"{prose(rng, 40)} {' '.join(found)} {prose(rng, 40)}"))
        wanted.add((10 + i, item))
    rows += [(500 + i, prose(rng, 300)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert got <= wanted and len(got) >= 0.97 * len(wanted)
    kept = {r.doc_id for r in benchmark_leaks.without_leaks(docs, benchmark).collect()}
    assert kept == {i for i, _ in rows} - {i for i, _ in got}
    assert benchmark_leaks.find_leaks(docs, benchmark.where("false")).collect() == []


def test_items_without_their_first_words_are_found_at_the_start_of_any_text(spark):
    rng = np.random.default_rng(5)
    item = prose(rng, 30)
    rows = [(i, f"{item.split(' ', i % 4)[-1]} {prose(rng, 40)}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r.doc_id: r.edits for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert got == {i: i % 4 for i, _ in rows}


def test_edits_gathered_at_the_start_of_an_item_hide_nothing(spark):
    rng = np.random.default_rng(9)
    items = [prose(rng, 40 + i) for i in range(10)]
    rows = []
    for i, item in enumerate(items):
        found = item.split(" ")
        rows.append((i, f"{prose(rng, 30)} {' '.join(found[8:])} {prose(rng, 30)}"))
        found[1:8:2] = ["other"] * 4
        rows.append((100 + i, f"{prose(rng, 30)} {' '.join(found)} {prose(rng, 30)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert got == {(i, i % 100) for i, _ in rows}


def test_long_items_are_found_at_the_full_edit_rate(spark):
    rng = np.random.default_rng(12)
    lengths = [20, 60, 61, 100, 150, 200, 300]
    items = [prose(rng, n) for n in lengths for _ in range(40)]
    rows = []
    for i, item in enumerate(items):
        found = item.split(" ")
        for at in rng.choice(len(found), len(found) // 5, replace=False):
            found[at] = "other"
        rows.append((i, f"{prose(rng, 50)} {' '.join(found)} {prose(rng, 50)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert got <= {(i, i) for i in range(len(items))}
    found = {n: sum((i, i) in got for i in range(40 * k, 40 * k + 40)) / 40 for k, n in enumerate(lengths)}
    assert min(found.values()) >= 0.9, found


def test_short_table_equals_comparing_every_item_with_every_text(spark):
    rng = np.random.default_rng(13)
    items = [prose(rng, int(n)) for n in rng.integers(10, 90, 12)]
    texts = [None, "", *items[:3], *(prose(rng, 80) for _ in range(10))]
    texts += [f"{prose(rng, 9)} {i.rsplit(' ', 1)[0]}" for i in items] + [" ".join(i.split(" ")[: len(i.split(" ")) // 2]) for i in items]
    hashes = [found.hash for found in (benchmark_leaks.words(t) for x in [*items, *texts] for t in benchmark_leaks.text_blocks(pa.array([x], pa.string())))]
    plain = {
        (j, i): benchmark_leaks.edit_distance(item, text)
        for i, item in enumerate(hashes[: len(items)]) for j, text in enumerate(hashes[len(items) :])
        if benchmark_leaks.edit_distance(item, text) <= len(item) // 5
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id): r.edits for r in benchmark_leaks.find_leaks(docs, benchmark).collect()} == plain
    assert benchmark_leaks.find_leaks(docs.limit(0), benchmark).collect() == []
    assert fingerprints.edit_likeness(docs.limit(0)).collect() == []


@pytest.mark.parametrize("part_bytes", [1 << 25, 2000])
def test_edited_texts_and_likeness(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(fingerprints, "TEXT_BYTES_PER_PART", part_bytes)
    rng = np.random.default_rng(6)
    texts = [None, "", "é", *[prose(rng, int(n)) for n in rng.integers(1, 400, 60)], "same text", "same text"]
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in fingerprints.edit_likeness(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        after, half = texts[(i + 1) % len(texts)] or "", len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (got[i * 3].n_chars, got[i * 3].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    long = [r for r in got.values() if r.n_chars > 500]
    assert np.mean([r.near_edited > r.near_next for r in long]) > 0.9
    assert got[189].fingerprint == got[192].fingerprint and got[189].near_next == 1


@pytest.mark.parametrize("radius", [0, 3, 8, fingerprints.RADIUS])
def test_search_finds_all_within_the_radius(spark, radius):
    rng = np.random.default_rng(7)
    values = [0, *(int.from_bytes(rng.bytes(16), "big") for _ in range(19))]
    for v in values[:20]:
        for flips in range(1, 15):
            values.append(v ^ sum(1 << int(b) for b in rng.choice(128, flips, replace=False)))
    prints = spark.createDataFrame([(f"{v:032x}",) for v in values + values[:3]], "fingerprint string")
    got = {r.fingerprint: r.n_near for r in fingerprints.near_fingerprints(prints, prints, radius).collect()}
    assert got == {f"{v:032x}": sum((v ^ w).bit_count() <= radius for w in values + values[:3]) for v in values}


def test_sought_fingerprints_do_not_pass_through_the_driver(spark):
    prints = spark.createDataFrame([(f"{v:032x}",) for v in range(20)], "fingerprint string")
    near = fingerprints.near_fingerprints(prints, prints)
    assert len(near.collect()) == 20
    assert "BroadcastHashJoin" not in near._jdf.queryExecution().executedPlan().toString()


def test_texts_with_one_word_replaced_are_near(spark):
    rng = np.random.default_rng(10)
    texts = [prose(rng, 300) for _ in range(50)]
    edited = [f"other {t.split(' ', 1)[1]}" for t in texts]
    own, other = ([(bytes(f).hex(),) for f in fingerprints.fingerprints(pa.array(t))] for t in (texts, edited))
    near = fingerprints.near_fingerprints(*(spark.createDataFrame(x, "fingerprint string") for x in (own, other)))
    assert near.where("n_near = 1").count() >= 48
