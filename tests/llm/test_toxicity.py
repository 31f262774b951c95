"""Toxicity scores on made-up labelled texts: held-out accuracy, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import toxicity


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(8)
    parts, rude = ["ka", "lo", "mi", "ner", "stu", "é", "van"], ["grubble", "snorkfax", "blimey"]
    rows, labels = [], []
    for i in range(600):
        found = ["".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(rng.integers(5, 80))]
        toxic = i % 4 == 0
        if toxic:
            found[rng.integers(len(found))] = rng.choice(rude)
        rows.append((i, " ".join(found), "x"))
        labels.append((i, int(toxic)))
    rows += [(600, None, "x"), (601, "", "x"), (None, "no id", "x"), (602, "long " * 20000, "x")]
    labels += [(600, 1), (601, None), (None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_texts_are_told_apart(tables):
    docs, labels = tables
    got = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert len(got) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    held = [(r.predicted, int(i % 4 == 0)) for i, r in got.items() if r.held_out and i < 600]
    assert len(held) > 80 and np.mean([p == t for p, t in held]) > 0.97


def test_filter_keeps_columns_and_clean_rows(tables):
    docs, labels = tables
    kept = toxicity.without_toxic(docs, labels)
    assert kept.schema.names == docs.schema.names
    ids = {r.doc_id for r in kept.collect()}
    assert len([i for i in range(600) if i % 4 and i in ids]) > 440 and len([i for i in range(0, 600, 4) if i in ids]) < 8


def test_no_labels_and_no_documents(tables):
    docs, labels = tables
    assert toxicity.toxicity_scores(docs.limit(3), labels.where("false")).count() == 3
    assert toxicity.toxicity_scores(docs.where("false"), labels).collect() == []


def test_copies_of_a_text_do_not_change_the_model(tables):
    docs, labels = (t.where("doc_id < 600") for t in tables)
    first = docs.join(labels.where("toxic = 1"), "doc_id").orderBy(F.xxhash64("text")).limit(1)
    copies = first.select(F.explode(F.sequence(F.lit(1000), F.lit(1300))).alias("doc_id"), "text", "score", "toxic")
    plain = toxicity.fit(docs, labels, max_texts=100)
    crowded = toxicity.fit(docs.union(copies.drop("toxic")), labels.union(copies.select("doc_id", "toxic")), max_texts=100)
    assert all(a.shape == b.shape and np.allclose(a, b) for a, b in zip(plain, crowded, strict=True))
