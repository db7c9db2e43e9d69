"""Character profiles of texts and small models on them, fitted on bounded samples of rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled texts that a model learns from, at most; chosen by a hash of the id.
TRAINING_ROWS = 12_000
PAIR_BINS = 256
# Bytes profiled at a time, as the work takes some thirty times their memory.
PIECE_BYTES = 1 << 20
PROFILE_SIZE = PAIR_BINS + 2


def text_profiles(texts: pa.Array) -> np.ndarray:
    """One row for each text: square roots of its shares of byte pairs, hashed into bins, then evenness and length.

    Evenness is low where few pairs repeat all over. Null and empty texts give zeros. A
    profile depends on its own text alone.
    """
    texts = pc.fill_null(texts, "").cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    profiles = np.zeros((len(texts), PROFILE_SIZE))
    if offsets[-1] == offsets[0]:
        return profiles
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets -= offsets[0]
    counts = np.zeros((len(texts), PAIR_BINS))
    for start in range(0, len(data) - 1, PIECE_BYTES):
        stop = min(start + PIECE_BYTES, len(data) - 1)
        part = data[start:stop + 1].astype(np.uint32)
        pairs = ((part[:-1] * 257 + part[1:]) * np.uint32(2654435761)) >> np.uint32(24)
        first, last = np.searchsorted(offsets[1:], [start, stop - 1], "right")
        owner = np.repeat(np.arange(last - first + 1), np.diff(np.clip(offsets[first:last + 2], start, stop)))
        # The last byte of a text has no partner.
        ends = offsets[first + 1:last + 2] - 1 - start
        within = np.ones(len(pairs), bool)
        within[ends[(ends >= 0) & (ends < len(pairs))]] = False
        found = np.bincount((owner * PAIR_BINS + pairs)[within], minlength=(last - first + 1) * PAIR_BINS)
        counts[first:last + 1] += found.reshape(-1, PAIR_BINS)
    shares = counts / np.maximum(1, counts.sum(1, keepdims=True))
    profiles[:, :PAIR_BINS] = np.sqrt(shares)
    profiles[:, -2] = -(shares * np.log(np.where(shares > 0, shares, 1))).sum(1) / np.log(PAIR_BINS)
    profiles[:, -1] = np.log1p(np.diff(offsets)) / 10
    return profiles


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, the bias first."""
    x = np.column_stack([np.ones(len(features)), features])
    beta, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (labels - p) - penalty * beta)
        beta += step
        if np.abs(step).max() < 1e-5:
            break
    return beta


def labelled_rows(documents: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled texts; ids with several labels or texts are left out."""
    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias("_label"), F.max(label).alias("_most"))
              .filter(F.col("_label") == F.col("_most")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (documents.select("doc_id", "text").join(chosen, "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("text").alias("_other"), F.first("_label").alias("label"))
            .filter(F.col("text") == F.col("_other")).select("doc_id", "text", "label"))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> tuple[pa.Array, np.ndarray]:
    """The texts of :func:`labelled_rows` by id, and whether their ``label`` is 1."""
    table = labelled_rows(documents, labels, label, rows).orderBy("doc_id").select("text", "label").toArrow()
    return table.column("text").combine_chunks(), table.column("label").to_numpy() == 1
