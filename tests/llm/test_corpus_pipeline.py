"""Each stage of the corpus pipeline on a small made-up corpus."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed, n=120):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(4000)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables; returns it with the documents."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    item, passage = prose(1, 40), prose(2, 60)
    texts = {i: prose(100 + i) for i in range(60)}
    # Invented insults, so that one class has words of its own.
    texts |= {i: f"{prose(i, 20)} zorkblat grumfink {prose(i + 1, 5)} zorkblat vexnoid" for i in range(200, 260)}
    texts |= {300: texts[5] + " more", 301: texts[5], 302: None, 303: ""}
    texts |= {310: f"{prose(3)} {item} {prose(4)}", 320: f"{prose(5)} {passage} {prose(6)}", 321: f"{prose(7)} {passage} {prose(8)}"}
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()] + [(7, texts[7], "en", "web", 1)]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(9, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, int(i >= 200)) for i in [*range(40), *range(200, 240)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet")


def ids(rows):
    return sorted(r.doc_id for r in rows.select("doc_id").collect())


def test_each_stage_takes_out_its_own(spark, corpus):
    folder, docs = corpus
    whole = ids(docs)
    assert ids(corpus_pipeline.drop_toxic(spark, docs, folder)) == [i for i in whole if not 200 <= i < 260]
    assert ids(corpus_pipeline.drop_near_duplicates(spark, docs, folder)) == sorted({*whole} - {300, 301})
    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)) == [i for i in whole if i != 310]
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    assert cut.columns == docs.columns and ids(cut) == whole
    texts = {r.doc_id: r for r in cut.collect()}
    assert prose(2, 60) not in texts[320].text and texts[320].text.startswith(prose(5)) and texts[320].n_chars == len(texts[320].text)
    assert texts[0].text == prose(100) and texts[302].text is None


def test_all_stages_in_order(spark, corpus):
    folder, docs = corpus
    got = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in got) == sorted({i for i in ids(docs) if not 200 <= i < 260} - {300, 301, 310})
    assert all(r.exact for r in got)


def test_empty_corpus(spark, corpus):
    folder, docs = corpus
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).collect() == []
