"""The spelling model: exact sums of probabilities, and held-out text."""

import numpy as np
import pytest

from tallyframe.llm import katz_model
from tallyframe.llm.arrays import text_blocks


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(3)
    parts = ["ka", "lo", "mi", "ner", "stu", "é"]
    texts = [" ".join("".join(rng.choice(parts, rng.integers(3, 8))) for _ in range(rng.integers(1, 60))) for _ in range(400)]
    texts += [None, "", " \t", "UPPER upper", "word " * 500, texts[0]]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_probabilities_sum_to_one_after_every_context(docs):
    model = katz_model.train(docs.select("text"), order=4)
    for context in [b"\n\n\n", b"ka ", b"ner", b"zzz", b"er ", b"a k", b"\xa9 s"]:
        key = int.from_bytes(context, "big") << 8
        total = np.sum(10 ** katz_model.log_probability(model, key + np.arange(256)))
        assert total == pytest.approx(1, abs=1e-9)


def test_longer_contexts_spell_new_texts_better(docs):
    held = katz_model.held_out("doc_id", 7, 2)
    known, new = docs.where(~held).select("text"), docs.where(held).select("text").toArrow()["text"].combine_chunks()
    totals = [sum(katz_model.spelling_scores(katz_model.train(known, order), t).sum() for t in text_blocks(new)) for order in (1, 4)]
    assert totals[0] < totals[1] < 0
