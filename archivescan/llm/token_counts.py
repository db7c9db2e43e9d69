"""Token counts of texts through a cache keyed by content and tokenizer digests.

A text's digest is joined to the stored counts; only distinct texts that no
earlier run counted are encoded, and their counts are appended to the cache.
Copies of a text are merged in each task before the shuffle, so one text that
fills a large share of the table costs one row per task.

The content digest covers the exact text, as any change of case or white space
could change its count; a null text counts as an empty one. The tokenizer
digest covers the vocabulary file and the library version. Repeated rows and
ids keep a row each. An empty table adds nothing to the cache.
"""

from __future__ import annotations

import hashlib
import importlib.metadata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivescan.llm.word_encoder import text_slices, tokenizer_file, word_encoder
from archivescan.session import ensure_workers, stage_path, track_intermediate

CACHE = "digest binary, tokenizer string, n_tokens long"


def tokenizer_digest(path: str) -> str:
    """SHA-256 of a vocabulary file together with the version of the library that reads it."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + f"{library} {importlib.metadata.version(library)}".encode()).hexdigest()


def _counter(path: str):
    if not path.endswith(".model"):
        return word_encoder(path).count
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return lambda texts: np.array([len(ids) for ids in model.encode(texts.to_pylist(), num_threads=1)], np.int64)


def stored_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """``digest, n_tokens`` that the cache folder holds for a tokenizer digest; empty if there is no cache yet."""
    try:
        table = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        table = spark.createDataFrame([], CACHE)
    return table.filter(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(documents: DataFrame, cache: str, tokenizer: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the token count of ``text`` as column ``name``; new counts are appended to the ``cache`` folder.

    A column that already has that name is replaced. All others pass through, whatever their names.
    """
    spark = documents.sparkSession
    ensure_workers(spark)
    version = tokenizer_digest(tokenizer)
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            for rows in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("digest"), pa.array([version] * rows.num_rows), pa.array(counter(rows.column("text")))],
                    ["digest", "tokenizer", "n_tokens"])

    misses = (documents.select(digest.alias("digest"), content.alias("text"))
              .join(stored_counts(spark, cache, version), "digest", "left_anti")
              .groupBy("digest").agg(F.first("text").alias("text")))
    misses.mapInArrow(count, CACHE).write.mode("append").parquet(cache)
    key = "_digest"
    while key in documents.columns:
        key = f"_{key}"
    counts = stored_counts(spark, cache, version).select(F.col("digest").alias(key), F.col("n_tokens").alias(name))
    kept = [F.col(f"`{column}`") for column in documents.columns if column != name]
    return documents.select(*kept, digest.alias(key)).join(counts, key, "left").drop(key)


def document_token_counts(spark: SparkSession, tables: str, cache: str | None = None, limit: int = 1024) -> DataFrame:
    """Size of every document for a model: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``cache`` is a folder that outlives the job; without one the job starts a new cache.
    """
    if cache is None:
        cache = stage_path(spark, "token-counts")
        track_intermediate(cache)
    documents = (spark.read.parquet(f"{tables}/documents.parquet")
                 .select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")))
    return (count_tokens(documents, cache, tokenizer_file("byte_bpe_50k.json"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
