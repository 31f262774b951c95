"""Segmentation against the sentencepiece library, and exact decoding of varied segmentations."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallyframe.llm import merge_dropout
from tallyframe.llm.arrays import text_blocks
from tallyframe.llm.word_memo import WordMemo

TEXTS = [
    "Hello world", " two  spaces   here ", "", "line\nbreak\t tab", "naïve café — 東京タワーは高い", "x" * 300, "ab" * 90 + " c", "don't stop, it's fine.",
    "emoji 😀 done", "Internationalization of tokenization", "\x00 nul", "a", " ", "the the the the",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def ids_of(path, texts, seed, dropout):
    model, (block,) = merge_dropout.MergeModel(path), text_blocks(pa.array(texts))
    ids, bounds = merge_dropout.encode_texts(model, WordMemo(), block, seed, dropout)
    return [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def test_without_dropout_equals_the_library(path):
    library = SentencePieceProcessor(model_file=path)
    assert ids_of(path, TEXTS, 0, 0.0) == [library.encode(t) for t in TEXTS]


def test_long_and_short_words_follow_the_same_rule(path, monkeypatch):
    side_by_side = ids_of(path, TEXTS[:5] + TEXTS[7:], 3, 0.3)
    monkeypatch.setattr(merge_dropout, "SIDE_BY_SIDE", 0)
    assert ids_of(path, TEXTS[:5] + TEXTS[7:], 3, 0.3) == side_by_side


def test_dropout_varies_by_seed_and_decodes_exactly(spark, path):
    texts = [*TEXTS, None, "the mark ▁ itself"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = [sorted(merge_dropout.segmented(docs, path, seed, 0.2).collect()) for seed in (1, 1, 2)]
    assert runs[0] == runs[1] != runs[2]
    assert all(r.exact for r in runs[0] + runs[2]) and len(runs[0]) == len(texts)
    plain = ids_of(path, TEXTS, 0, 0.0)
    assert np.mean([len(r.ids) for r in runs[0][: len(TEXTS)]]) > np.mean([len(x) for x in plain])


def test_every_occurrence_of_a_word_draws_its_own_merges(path):
    word = " internationalization"
    model, (block,) = merge_dropout.MergeModel(path), text_blocks(pa.array([word[1:] + word * 199]))
    ids, _ = merge_dropout.encode_texts(model, WordMemo(), block, 1, 0.3)
    pieces = [model.decode(ids[i : i + 1], np.array([0, 1]))[0].tobytes() for i in range(len(ids))]
    starts = [i for i, p in enumerate(pieces) if p.startswith(b" ")]
    assert len(starts) == 200 and len({tuple(pieces[a:b]) for a, b in zip(starts, [*starts[1:], len(pieces)], strict=True)}) > 8


def test_empty_table(spark, path):
    assert merge_dropout.segmented(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []


def test_segmenting_many_texts_takes_little_memory(path):
    model, texts = merge_dropout.MergeModel(path), pa.array([" ".join(f"w{i * j % 9973}" for i in range(150)) for j in range(1500)])
    tracemalloc.start()
    for block in text_blocks(texts):
        merge_dropout.encode_texts(model, WordMemo(), block, seed=1, dropout=0.1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 90e6
