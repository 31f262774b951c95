"""The word-pair model: a brute-force Katz model of small texts, sums of probabilities, held-out text."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import katz_model, word_model
from tallyframe.llm.arrays import text_blocks


def split(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), ""]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up sentences in which each word depends on the one before it, and odd rows."""
    rng = np.random.default_rng(3)
    names = ["".join(rng.choice(["ka", "lo", "mi", "ner", "stu", "é"], 3)) for _ in range(60)]
    texts = []
    for _ in range(400):
        at, out = rng.integers(60), []
        for _ in range(rng.integers(1, 50)):
            out.append(names[at] if rng.random() > 0.03 else "x" + str(rng.integers(10**6)))
            at = (7 * at + min(rng.geometric(0.3), 9)) % 60
        texts.append(" ".join(out))
    texts += [None, "", " \t", "UPPER upper É", "word " * 500, "x" * 5000, texts[0]]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture(scope="module")
def trained(docs):
    return word_model.train(docs.where("doc_id % 5 > 0").select("text"), order=3)


def brute_force(training, spelled):
    """Probability of a token after another, from plain counters; ``spelled`` gives that of a spelling."""
    single, pairs = Counter(), defaultdict(Counter)
    for text in training:
        before = ""
        for token in split(text):
            single[token] += 1
            pairs[before][token] += 1
            before = token
    n = sum(single.values())
    kept = [katz_model.discounts(Counter(c)) for c in (single.values(), [m for after in pairs.values() for m in after.values()])]

    def cut(count, factors):
        return count * (factors[count - 1] if count <= len(factors) else 1)

    known = {w: cut(c, kept[0]) / (n + 1) for w, c in single.items()}
    unseen = (1 - sum(known.values())) / (1 - sum(map(spelled, known)))

    def lower(token):
        return known[token] if token in known else unseen * spelled(token)

    def after(before, token):
        if before not in pairs:
            return lower(token)
        seen = {w: cut(c, kept[1]) / (single[before] + 1) for w, c in pairs[before].items()}
        return seen[token] if token in seen else lower(token) * (1 - sum(seen.values())) / (1 - sum(map(lower, seen)))

    return after, single


def test_scores_equal_a_brute_force_model(docs, trained):
    def spelled(word):
        return 10 ** float(katz_model.spelling_scores(trained.spelling, next(text_blocks(pa.array([word]))))[0])

    rows = docs.collect()
    after, single = brute_force([r.text for r in rows if r.doc_id % 5], spelled)
    chosen = [r for r in rows if r.doc_id % 40 == 0 or r.doc_id >= 400 and len(r.text or "") < 2000]
    scores = {r.doc_id: r for r in word_model.score_texts(docs, trained).collect()}
    assert len(scores) == len(rows)
    for row in chosen:
        found = split(row.text)
        expected = sum(math.log10(after(a, b)) for a, b in zip(["", *found], found))
        assert scores[row.doc_id].score == pytest.approx(expected, rel=1e-6)
        assert scores[row.doc_id].n_known == sum(t in single for t in found)


def test_probabilities_sum_to_one_after_every_word(docs, trained):
    known = sorted({t for r in docs.where("doc_id % 5 > 0").collect() for t in split(r.text)} - {""})
    unseen = trained.unseen + math.log10(1 - word_model._spelled_share(docs.sparkSession.createDataFrame([(w,) for w in ["", *known]], "word string"), trained.spelling))
    for before in [known[0], known[len(known) // 2], "word", "upper", "neverseen"]:
        texts = next(text_blocks(pa.array([f"{before} {w}" for w in known] + [before])))
        found = word_model.tokens(texts)
        score = word_model.token_scores(trained, texts, found)[0]
        total = np.sum(10 ** score[found.bounds[:-1] + 1])
        number = trained.counts.table.look_up(found.hash[:1])
        weight = trained.weights.find(number[0])[0] - math.log10(number[1][0] + 1) if number[0][0] >= 0 else 0.0
        assert total + 10 ** (weight + unseen) == pytest.approx(1, abs=1e-6)


def test_base_scores_against_plain_counts(docs):
    rows = {r.doc_id: r for r in word_model.cross_scores(docs).collect()}
    found = {r.doc_id: split(r.text) for r in docs.collect()}
    counts = Counter(t for i, ts in found.items() if not rows[i].held_out for t in ts)
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(found) and any(r.held_out for r in rows.values())
    for i, r in rows.items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found[i]), sum(t in counts for t in found[i]), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in found[i]))
    held = [r for i, r in rows.items() if r.held_out and i < 400]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_empty_table(spark):
    assert word_model.cross_scores(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_model_of_no_texts_still_scores(spark):
    model = word_model.train(spark.createDataFrame([], "text string"))
    rows = word_model.score_texts(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), model).collect()
    assert all(r.score < 0 and r.n_known == 0 for r in rows)
