"""Round trips of the file formats, packing and exact search, on rows made up for the tests."""

import base64
import gzip
import hashlib
import io
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm.packing import deal_evenly, fill_windows, pack_documents
from tallyloom.llm.range_coder import BLOCK_IDS, decode_blocks, encode_blocks
from tallyloom.llm.token_files import read_token_files, write_token_files
from tallyloom.llm.token_ids import WordEncoder
from tallyloom.llm.topk_search import top_inner_products
from tallyloom.llm.warc import DamagedArchive, _records, _Source, archive_pages, archived_pages, packed_member, record_bytes, register
from tallyloom.session import run_folder

TEXTS = ["", " ", "  a", "a  b", "a \n b", "\n", "a\n", "don't  stop", "a\tb c", "x y z", "<|endoftext|> hi", "\x00 a", "é é b",
         "ΟΔΟΣ ΣΑΣ", "a\x1c b", "日本語 テキスト 12", "🙂 🙂\n\n🙂 x", "the cat sat on the mat " * 900, "The cat, the dog.", " x", " The cat", "a,", ", a", "x \u00a0y", "x\u3000 y", " "]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_agrees_with_the_tokenizer(name):
    encoder = WordEncoder(tokenizer(name), max_words=20)
    for texts in (TEXTS, TEXTS[::-1]):
        ids, lengths = encoder.encode(texts)
        expected = [e.ids for e in Tokenizer.from_file(tokenizer(name)).encode_batch(texts, add_special_tokens=False)]
        assert lengths.tolist() == [len(e) for e in expected] and ids.tolist() == sum(expected, [])


@pytest.mark.parametrize("vocabulary", [1, 2, 300, 600, 50_257, 200_000])
def test_range_coder_round_trip(vocabulary):
    draw = np.random.default_rng(vocabulary)
    ids = np.concatenate((draw.integers(0, vocabulary, 3000), np.full(2500, vocabulary - 1), draw.integers(0, min(vocabulary, 7), 900)))
    for count in (0, 1, BLOCK_IDS, BLOCK_IDS + 1, len(ids)):
        payloads = encode_blocks(ids[:count], vocabulary)
        lengths = [min(BLOCK_IDS, count - i) for i in range(0, count, BLOCK_IDS)]
        back = decode_blocks(payloads, lengths, vocabulary)
        assert np.concatenate([*back, np.zeros(0, np.uint32)]).tolist() == ids[:count].tolist()


def test_range_coder_learns_to_the_end_of_a_block():
    draw = np.random.default_rng(1)
    ids = np.concatenate((draw.integers(0, 256, 1200), draw.integers(300, 308, BLOCK_IDS - 1200)))
    assert len(encode_blocks(ids, 50_257)[0]) < 2200


def documents(spark):
    rows = [(i * 7 % 29, t) for i, t in enumerate(TEXTS)] + [(40, None), (None, "no id"), (41, "again"), (41, "again")]
    return spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, start int"), rows


def test_token_files_round_trip(spark):
    frame, rows = documents(spark)
    folder = run_folder(spark, "token-test")
    found = read_token_files(write_token_files(frame, folder, tokenizer("byte_bpe_50k.json"), 2)).orderBy("start").collect()
    encoder = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    expected, start = [], 0
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found] == expected
    empty = write_token_files(frame.limit(0), run_folder(spark, "token-test"), tokenizer("byte_bpe_50k.json"), 2)
    assert read_token_files(empty).count() == 0


def test_packing_places_each_id_once(spark):
    frame, rows = documents(spark)
    found = pack_documents(frame, tokenizer("word_bpe_49k.json"), 1, capacity=64, piece_tokens=32, with_ids=True).toPandas()
    encoder = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    assert found.length.sum() == sum(len(encoder.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    for _, window in found.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == (window.length.cumsum() - window.length).tolist() and window.length.sum() <= 64
    for doc, text in rows[:len(TEXTS)]:
        pieces = found[found.doc_id == doc].sort_values("start")
        assert np.concatenate(pieces.ids.tolist()).tolist() == [*encoder.encode(text, add_special_tokens=False).ids, 1]
        assert pieces.ids_crc32.tolist() == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in pieces.ids]


def test_differencing_is_nearly_even():
    sizes = np.random.default_rng(3).integers(1, 500, 400)
    window = deal_evenly(sizes, 20)
    sums = np.bincount(window, sizes, 20)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() <= 5


@pytest.mark.parametrize("capacity", [1, 3, 64, 2048])
def test_windows_are_full_whatever_the_sizes(capacity):
    draw = np.random.default_rng(capacity)
    for sizes in (np.ones(60_000 if capacity > 3 else 60, np.int64), draw.integers(1, max(1, capacity // 4) + 1, 500), np.array([capacity])):  # documents are cut into quarters of a window
        window, windows = fill_windows(sizes, capacity)
        sums = np.bincount(window, sizes, windows)
        assert len(sums) == windows and sums.max() <= capacity and sums.sum() == sizes.sum()
        if capacity >= 64:
            assert windows <= sizes.sum() / capacity * 1.03 + 1


@pytest.mark.parametrize("kind", ["stepped", "gzip", "plain"])
def test_damaged_archives_are_refused(kind):
    # Records made up for the test.
    row = {"record_id": "urn:a", "record_type": "response", "date": "2026-01-31T00:00:00Z", "target_uri": "http://a.example/", "refers_to": None,
           "payload_digest": None, "payload_length": None, "payload": random.Random(1).randbytes(3000)}
    pack = {"stepped": packed_member, "gzip": gzip.compress, "plain": bytes}[kind]
    archive = pack(record_bytes(row)) * 2
    read = lambda data: [record.all() for record in _records(_Source(io.BytesIO(data)))]
    assert read(archive) == [record_bytes(row)] * 2
    for length in (len(archive) - 900, len(archive) // 2 + 30, len(archive) // 2 + 12, len(archive) // 2 + 3):
        with pytest.raises((DamagedArchive, zlib.error)):
            read(archive[:length])
    if kind != "plain":
        with pytest.raises((DamagedArchive, zlib.error)):
            read(archive[:1500] + bytes([archive[1500] ^ 1]) + archive[1501:])


def test_archive_round_trip(spark):
    rows = [(i, f"http://a.example/{i}", random.Random(i % 9).randbytes(i % 9 * 30).hex()) for i in range(40)] + [(50, None, None), (51, "http://b.example/\r\nx", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, first string")
    folder = run_folder(spark, "archive-test")
    archive_pages(pages, folder, "2026-01-31T00:00:00Z")
    first = {}
    for page, _, html in rows:
        first.setdefault(html or "", page)
    expected = [(p, len(h or ""), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
                 "response" if first[h or ""] == p else "revisit", None if first[h or ""] == p else first[h or ""]) for p, _, h in rows]
    assert [tuple(r) for r in archived_pages(spark, folder).orderBy("page_id").collect()] == expected
    register(spark)
    responses = spark.read.format("warc").load(folder).where(F.col("record_type") == "response")
    assert {r.record_id: bytes(r.payload).decode() for r in responses.collect()} == {f"urn:page:{p}": h for h, p in first.items()}
    assert spark.read.format("warc").load(folder).where(F.col("target_uri").startswith("http://a.example/1")).count() == 11


def test_search_matches_a_full_scan(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(0, 0.3, (300, 8)).round(1)
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [1.0, float("nan")] * 4, 1), (1002, [None] * 8, 1), (1003, [], 1), (1004, [5.0, 5.0], 1), (None, [9.0] * 8, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    whole = np.floor(np.float32(vectors).astype(float) * 256).astype(int)
    expected = []
    for query in range(0, 300, 20):
        best = sorted((-int(whole[query] @ whole[i]), i) for i in range(300) if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    is_query = F.col("vec_id") % 20 == 0
    for settings in ({}, {"block_rows": 16, "queries_at_once": 4}):
        found = top_inner_products(frame, is_query, **settings).orderBy("query_id", "rank").collect()
        assert [tuple(r) for r in found] == expected
    assert top_inner_products(frame.limit(0), is_query).count() == 0
