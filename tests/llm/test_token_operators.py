"""Token files, packing and counts against the tokenizers library on whole texts."""

from __future__ import annotations

import weakref

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from archivescan.llm import packing, simple8b, token_counts, token_files
from archivescan.llm.word_encoder import free_encoders, tokenizer_file, word_encoder
from archivescan.session import stage_path

# Invented texts with nulls, special strings, odd white space, a repeated row and a long text.
TEXTS = [(5, "Some words, some more words."), (1, None), (2, ""), (3, "a  b\t c\r\n\n d <|endoftext|>x"), (4, "don't é ́ 日本 語"),
         (5, "Some words, some more words."), (None, "no id"), (9, "repeated words of a long text " * 3000), (8, " \n ")]
SCHEMA = "doc_id long, text string, start string, _piece int"


def documents(spark, rows=None):
    return spark.createDataFrame([(*row, "x", 1) for row in (TEXTS if rows is None else rows)], SCHEMA)


def encoded(name, end=None):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [e.ids + ([] if end is None else [end]) for e in tokenizer.encode_batch([t or "" for _, t in TEXTS], add_special_tokens=False)]


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 3000])
@pytest.mark.parametrize("bits", [1, 7, 16, 31, 60, 64])
def test_simple8b_round_trip(size, bits):
    ids = np.random.default_rng(size + bits).integers(0, 2**bits, size, np.uint64, endpoint=False) if bits < 64 else (
        np.arange(size, dtype=np.uint64) - np.uint64(3))
    words, blocks, escapes = simple8b.pack(ids)
    assert (simple8b.unpack(words, blocks, escapes, size) == ids).all()


def test_token_files_round_trip(spark):
    manifest = token_files.write_token_files(documents(spark), stage_path(spark, "ids"), tokenizer_file("word_bpe_49k.json"), 1)
    read = token_files.read_token_files(manifest).collect()
    ids = encoded("word_bpe_49k.json", 1)
    expected = sorted(((t[0] is not None, t[0] or 0), np.array(own, "<u4").tobytes()) for t, own in zip(TEXTS, ids))
    got = sorted(read, key=lambda r: r.start)
    assert sorted(((r.doc_id is not None, r.doc_id or 0), bytes(r.ids)) for r in got) == expected
    assert [r.start for r in got] == [0, *np.cumsum([len(r.ids) // 4 for r in got])[:-1]]
    assert [r.doc_id for r in got] == sorted((t[0] for t in TEXTS), key=lambda i: (i is not None, i or 0))


def test_packing_places_every_id_once(spark):
    length = 64
    pieces = packing.document_pieces(documents(spark), tokenizer_file("byte_bpe_50k.json"), 0, length)
    placed = packing.pack_pieces(pieces, length, group_pieces=4).collect()
    assert sorted(bytes(r.ids) for r in placed) == sorted(
        np.array(own[at:at + length], "<u4").tobytes() for own in encoded("byte_bpe_50k.json", 0) for at in range(0, len(own), length))
    ends = {}
    for row in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0) and row.length == len(row.ids) // 4
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= length


def test_first_fit_matches_a_plain_search():
    sizes = sorted(np.random.default_rng(3).integers(1, 100, 500).tolist(), reverse=True)
    room, bins = [], []
    for size in sizes:
        at = next((i for i, left in enumerate(room) if left >= size), len(room))
        room += [100] * (at == len(room))
        room[at] -= size
        bins.append(at)
    assert packing.first_fit(sizes, 100)[0] == bins


def test_counts_come_from_the_cache_when_known(spark):
    cache, path = stage_path(spark, "counts"), tokenizer_file("byte_bpe_50k.json")
    counted = token_counts.count_tokens(documents(spark), cache, path).collect()
    assert sorted(r.n_tokens for r in counted) == sorted(map(len, encoded("byte_bpe_50k.json")))
    stored = spark.read.parquet(cache)
    assert stored.count() == len({t or "" for _, t in TEXTS})
    more = documents(spark, [*TEXTS, (77, "one new text")])
    assert token_counts.count_tokens(more, cache, path).filter("n_tokens is null").count() == 0
    assert spark.read.parquet(cache).count() == stored.count() + 1


def test_empty_tables(spark):
    empty = documents(spark).filter("doc_id > 1000")
    manifest = token_files.write_token_files(empty, stage_path(spark, "ids"), tokenizer_file("word_bpe_49k.json"), 1)
    assert token_files.read_token_files(manifest).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert token_counts.count_tokens(empty, stage_path(spark, "counts"), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_freed_encoders_leave_the_worker_and_load_again():
    path, texts = tokenizer_file("byte_bpe_50k.json"), pa.array([text for _, text in TEXTS])
    counts, kept = word_encoder(path).count(texts).tolist(), weakref.ref(word_encoder(path))
    free_encoders()
    assert kept() is None
    assert word_encoder(path).count(texts).tolist() == counts
