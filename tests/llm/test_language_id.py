"""Language identification by accuracy on documents that the model hasn't learned from, and on odd rows."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from archivescan.llm import language_id

SCHEMA = "doc_id long, text string, lang string, language int"


def test_held_out_documents_get_their_language(spark, odd):
    found = language_id.document_languages(spark, odd)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score", "accepted"]
    documents = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "lang", "text").distinct()
    rows = found.join(documents, "doc_id").collect()
    assert found.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    lettered = [any(c.isalpha() for c in r.text or "") for r in rows]
    assert all((r.lang_pred == "und") != letter and 0 <= r.score <= 1 for r, letter in zip(rows, lettered))
    judged = [(r.lang_pred == r.lang, r.accepted) for r, letter in zip(rows, lettered) if letter and r.lang and r.held_out]
    assert len(judged) > 100 and np.mean([right for right, _ in judged]) > 0.95
    assert np.mean([right for right, accepted in judged if accepted]) >= np.mean([right for right, _ in judged])


def test_odd_rows(spark):
    # Invented sentences.
    words = {"en": "the house and the garden with their old trees", "de": "das haus und der garten mit ihren alten bäumen"}
    rows = [(2 * i + k, f"{text} {i % 9}", name, 1) for i in range(60) for k, (name, text) in enumerate(words.items())]
    model = language_id.learn_languages(spark.createDataFrame(rows, SCHEMA))
    texts = [None, "", " 12 -- 3!", "the garden", "der garten und das haus", "the trees " * 300_000, "漢", "the garden"]
    asked = spark.createDataFrame([(i if i else None, text, "xx", 1) for i, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in language_id.with_language(asked, model).collect()}
    assert [found[i or None].language for i in range(7)][:6] == ["und", "und", "und", "en", "de", "en"]
    assert found[6].language in words and found[3][1:] == found[7][1:]
    nothing = language_id.learn_languages(asked.filter(F.lit(False)))
    assert {(r.language, r.score, r.accepted) for r in language_id.with_language(asked, nothing).collect()} == {("und", 0.0, False)}
    assert language_id.with_language(asked.filter(F.lit(False)), model).count() == 0


def test_pieces_of_a_long_text_lose_no_subword(monkeypatch):
    text = "Some words, with Capitals and 12 digits; then more. " * 5
    whole = np.bincount(np.concatenate(list(language_id.subwords(text))), minlength=1 << language_id.BUCKET_BITS)
    monkeypatch.setattr(language_id, "PIECE", 50)
    pieces = np.bincount(np.concatenate(list(language_id.subwords(text))), minlength=1 << language_id.BUCKET_BITS)
    assert not set(np.flatnonzero(whole)) - set(np.flatnonzero(pieces))
