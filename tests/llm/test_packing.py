"""Archives, shards and token files: exact round trips and balance on small made-up tables."""

import gzip
import hashlib
import io
import os
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tallyframe.llm import sharding, token_files, warc

TEXTS = [None, "", "  \n", "It's  a test, isn't it?", "Ünïcode ΑΣ  x y　z", "<|endoftext|> tail", "a" * 5000, "\x00\x01 \x1f", "é ́x"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 101, (TEXTS[i % len(TEXTS)] or "") + str(i // 20) if i >= len(TEXTS) else TEXTS[i], i) for i in range(101)]
    return spark.createDataFrame(rows + [(None, "no id", 5)], "doc_id long, text string, start int").repartition(5)


@pytest.mark.parametrize("file_bytes", [1 << 25, 3000])
def test_token_files_equal_direct_encoding(spark, docs, monkeypatch, file_bytes):
    monkeypatch.setattr(token_files, "TEXT_BYTES_PER_FILE", file_bytes)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start, wanted = Tokenizer.from_file(path), 0, []
    for row in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id)):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        wanted.append((row.doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    got = token_files.token_file_round_trip(docs, path).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == wanted


def test_archives_hold_every_page_and_equal_payloads_once(spark):
    long, other = "é" * 600, "z" * 1000
    rows = [(1, "http://a/ b", long, 1), (2, None, long, 2), (9, "http://c", long, 3), (3, "u", None, 4), (4, "u", "x", 5), (5, "u", "x", 6), (6, "u", other, 7), (None, "u", other, 8), (7, "u", "\r\n\r\nWARC/1.1", 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to int").drop("refers_to")
    got = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    assert len(got) == len(rows) and all(r.verified for r in got.values())
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {1: 9, 2: 9}


def test_reader_rejects_damaged_archives():
    record = warc.pack_record(1, "u", b"payload", None, "1970-01-01T00:00:00Z")
    assert [r.fields["Page-ID"] for r in warc.read_records(io.BytesIO(record * 3))] == ["1"] * 3
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record[:-9])))


def test_shards_are_balanced_and_slots_gapless(spark):
    rows = [(i, None if i == 3 else f"text {i % 700} " * (1 + i % 13), i) for i in range(4000)]
    rows += [(10_000 + i, "a copied text " * 4, 0) for i in range(2500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(4)
    shards = defaultdict(list)
    for r in sharding.shard_by_bytes(docs).collect():
        shards[r.shard].append(r)
    assert sum(map(len, shards.values())) == len(rows) and set(shards) == set(range(8))
    loads = [sum(r.size for r in rows) for rows in shards.values()]
    assert max(loads) < 1.05 * min(loads)
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())
    homes = defaultdict(set)
    for shard, rows in shards.items():
        for r in rows:
            homes[r.text_crc32].add(shard)
    assert sum(len(h) > 1 for h in homes.values()) <= 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert sharding.shard_by_bytes(docs).collect() == []
    assert token_files.token_file_round_trip(docs, path).collect() == []
    assert warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_a_very_common_text_takes_few_passes(spark, monkeypatch):
    rows = [(i, f"text {i}") for i in range(20_000)] + [(50_000 + i, "a copied text ") for i in range(600)]
    passes = []
    sampled = sharding._sampled
    monkeypatch.setattr(sharding, "_sampled", lambda rows, rate: passes.append(keys := sampled(rows, rate)) or keys)
    got = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert len(passes) <= 4 and sum(map(len, passes)) < 20_000
    sizes = defaultdict(int)
    for r in got:
        sizes[r.shard] += r.size
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_archives_of_other_programs_are_read(spark, tmp_folder):
    def record(kind, content_type, block, *fields):
        head = [f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:0>", f"Content-Type:{content_type}", f"Content-Length: {len(block)}", *fields]
        return gzip.compress("\r\n".join(["WARC/1.0", *head]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hello</p>"
    right, wrong = (f"WARC-Payload-Digest: sha256:{hashlib.sha256(x).hexdigest()}" for x in (b"<p>hello</p>", b"other"))
    records = [record("warcinfo", "application/warc-fields", b"software: x\r\n\r\n"), record("response", "application/http; msgtype=response", http)]
    records += [record("response", "application/http", http, digest) for digest in (right, wrong)]
    with open(f"{tmp_folder}/other.warc.gz", "wb") as f:
        f.write(b"".join(records))
    got = warc.read_archives(spark.createDataFrame([(f"file://{tmp_folder}/other.warc.gz",)], "file string")).collect()
    assert [(r.record_type, r.payload_bytes, r.page_id, r.verified) for r in got] == [
        ("warcinfo", 15, None, True), ("response", 12, None, True), ("response", 12, None, True), ("response", 12, None, False)
    ]
    assert got[1].payload_digest == hashlib.sha1(b"<p>hello</p>").hexdigest()
