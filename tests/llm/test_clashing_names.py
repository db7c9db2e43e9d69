"""Columns of the caller that are named like those an operator adds."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

import corpus_pipeline
from archivescan.llm.token_counts import count_tokens

# Made up: text that passes every quality rule.
TEXT = "The river {0} rose after the long rain and carried branches past the old mill, where nobody had worked since spring {0}."


def documents(spark, rows: int):
    return (spark.range(rows).select(F.col("id").alias("doc_id"), F.concat(F.lit(TEXT.replace("{0}", "")), F.col("id").cast("string")).alias("text"),
                                     F.lit("web").alias("source"), F.lit("en").alias("lang"))
            .withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in (
                "topic", "n_tokens", "n_words", "weight", "selected", "kept", "_digest", "a.b")}))


def test_token_counts_keep_other_columns(spark, tmp_path, monkeypatch):
    vocabulary = tmp_path / "words.json"
    vocabulary.write_text(json.dumps({"version": "1.0", "added_tokens": [], "normalizer": None, "post_processor": None, "decoder": None,
                                      "truncation": None, "padding": None, "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False,
                                                                                            "trim_offsets": True, "use_regex": True},
                                      "model": {"type": "BPE", "vocab": {chr(code): code - 33 for code in range(33, 127)} | {"Ġ": 94}, "merges": []}}))
    docs = documents(spark, 3)
    counted = count_tokens(docs, str(tmp_path / "cache"), str(vocabulary))
    assert sorted(counted.columns) == sorted(docs.columns)
    rows = counted.orderBy("doc_id").collect()
    assert [row["n_tokens"] for row in rows] == [len(row["text"]) for row in rows]
    assert [row["_digest"] for row in rows] == ["_digest 0", "_digest 1", "_digest 2"]


def test_pipeline_stages_keep_all_columns(spark):
    docs = documents(spark, 40)
    given = {row.doc_id: row for row in docs.collect()}
    for stage in (corpus_pipeline.quality_rules, corpus_pipeline.mixing):
        for rows in (docs, docs.select("doc_id", "text", "source", "lang"), docs.limit(0)):
            kept = stage(spark, rows, "")
            assert kept.schema.names == rows.columns
            found = kept.collect()
            assert all(row == tuple(given[row.doc_id])[:len(row)] for row in found)
            assert bool(found) == (not rows.isEmpty())
