"""Best phrases of each language against counting everything."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import phrases


def plain_collocations(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(found)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = set()
    for lang, f in counts.items():
        n, frequent = total[lang], {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {part for p, a in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1) if f[part := p[i : i + size]] == a}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out |= {(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.mark.parametrize(("least", "top", "reach"), [(5, 30, 16), (5, 30, 1), (8, 5000, 2), (3, 1, 1)])
def test_best_phrases_equal_plain_counts(spark, monkeypatch, least, top, reach):
    monkeypatch.setattr(phrases, "FIRST_REACH", reach)
    draw = random.Random(7)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "New", "York", "x'y"]
    fixed = ["new york city hall park", "the Old Bridge", "one two three four five six", "a a a a a a"]
    rows = [(None, None), ("en", ""), ("en", " \t"), ("und", "w1 w2"), ("fr", "\n;.")]
    for i in range(300):
        parts = [draw.choice(fixed) if draw.random() < 0.1 else draw.choice(vocabulary[: draw.choice([5, 64])]) for _ in range(draw.randrange(60))]
        rows.append((draw.choice(["en", "en", "de", None]), "".join(p + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for p in parts)))
    rows += [("de", "gleich und gleich gesellt sich gern")] * 20
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    got = phrases.collocations(docs, least, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == plain_collocations(rows, least, top)


def test_no_rows_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_counting_words_of_many_texts_takes_little_memory():
    texts = [" ".join(f"w{i * j % 9973}" for i in range(150)) for j in range(1500)]
    columns = [pa.array(["en"] * len(texts)), pa.array(np.ones(len(texts), np.int64)), pa.array(texts)]
    batch = pa.RecordBatch.from_arrays(columns, ["lang", "lang_key", "text"])
    list(phrases._word_counts(iter([batch[:1]])))  # fills the tables that all blocks share
    tracemalloc.start()
    counted = sum(b.column(3).to_numpy().sum() for b in phrases._word_counts(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 2 * 150 * len(texts) and peak < 12e6
