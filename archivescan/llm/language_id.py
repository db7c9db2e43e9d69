"""Language of texts from averaged embeddings of hashed subwords and a linear softmax.

Subwords are runs of two to four bytes of the lower-case text, where digits, signs and
white space count as one gap. Each is hashed to a row of a table of embeddings; the mean
of a text's rows goes through a linear layer, one output for each language.

The model is trained in the driver by stochastic gradient descent on a bounded sample:
``TRAINING_ROWS`` labelled texts at most, the languages in equal numbers as far as they
have texts, with ``TRAINING_SUBWORDS`` subwords spread over each text. A fifth of the sample
is kept back to calibrate the scores and to find the score below which a language is doubtful.

Whole texts are judged, in pieces of ``PIECE`` bytes, so a long text needs no more memory than
a short one. Null texts and texts without a letter have no language: ``und`` with score 0.
Without labelled texts no row has one. Repeated rows give equal rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from archivescan.operators.rowid import stage
from archivescan.session import ensure_workers

TRAINING_ROWS = 10_000
TRAINING_SUBWORDS = 512
BUCKET_BITS = 13
DIMENSIONS = 16
WIDTHS = (2, 3, 4)
PIECE = 1 << 20
NO_LANGUAGE = "und"
# Most frequent names of languages whose rows are thinned out before the sample is drawn.
COMMON_LANGUAGES = 10_000
# Largest share of wrong languages among accepted texts of the calibration sample.
ERROR_SHARE = 0.01

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
# Bytes of letters stand for themselves, other ASCII characters for a gap.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[[byte for byte in range(128) if not chr(byte).isalpha()]] = 32


def subwords(text: str) -> Iterator[np.ndarray]:
    """Buckets of all subwords of a text, one array for each piece of it."""
    overlap = max(WIDTHS) - 1
    for start in range(0, len(text), PIECE):
        piece = f" {text[max(0, start - overlap):start + PIECE]} ".lower().encode("utf-8", "replace")
        data = _LETTERS[np.frombuffer(piece, np.uint8)]
        data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))]
        found = []
        for width in WIDTHS:
            if len(data) >= width:
                mixed = np.full(len(data) - width + 1, width, np.uint32)
                for k in range(width):
                    mixed = (mixed ^ data[k:len(data) - width + 1 + k]) * _FACTORS[k]
                    mixed ^= mixed >> np.uint32(15)
                found.append(mixed >> np.uint32(32 - BUCKET_BITS))
        yield np.concatenate(found)


class LanguageModel(NamedTuple):
    """``scores`` has a row for each bucket and a column for each language."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float
    least_score: float

    def judge(self, text: str) -> np.ndarray:
        """The probability of each language."""
        total, count = np.zeros(len(self.languages)), 0
        for buckets in subwords(text):
            total += np.bincount(buckets, minlength=len(self.scores)) @ self.scores
            count += len(buckets)
        return _softmax(self.sharpness * (total / max(1, count) + self.bias))


def _softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def _shares(samples: np.ndarray) -> np.ndarray:
    """Share of each bucket among the subwords of each text."""
    buckets = 1 << BUCKET_BITS
    at = samples + np.arange(len(samples))[:, None] * buckets
    return (np.bincount(at.ravel(), minlength=len(samples) * buckets) / samples.shape[1]).reshape(-1, buckets).astype(np.float32)


def train(samples: np.ndarray, languages: list[str], steps: int = 800, batch: int = 64, rate: float = 20.0) -> LanguageModel:
    """Fit the model to ``samples``, the buckets of ``TRAINING_SUBWORDS`` subwords of each text."""
    names = sorted(set(languages))
    target = np.searchsorted(names, languages) if names else np.zeros(0, int)
    random = np.random.default_rng(7)
    order = random.permutation(len(samples))
    kept_back, learning = order[:len(order) // 5], order[len(order) // 5:]
    embeddings = random.normal(0, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((DIMENSIONS, len(names)), np.float32)
    bias = np.zeros(len(names), np.float32)
    for step in range(steps if len(learning) else 0):
        rows = random.choice(learning, batch)
        shares = _shares(samples[rows])
        hidden = shares @ embeddings
        error = _softmax(hidden @ layer + bias)
        error[np.arange(len(rows)), target[rows]] -= 1
        error *= rate * (1 - step / steps) / len(rows)
        change = shares.T @ (error @ layer.T)
        layer -= hidden.T @ error
        bias -= 0.01 * error.sum(0)
        embeddings -= change
    model = LanguageModel(names, (embeddings @ layer).astype(np.float64), bias.astype(np.float64), 1.0, 0.0)
    return _calibrated(model, samples[kept_back], target[kept_back])


def _calibrated(model: LanguageModel, samples: np.ndarray, target: np.ndarray) -> LanguageModel:
    """Choose how sharp the scores are and the least score to accept, on texts that the model hasn't seen."""
    if not len(samples):
        return model
    outputs = np.vstack([_shares(part) @ model.scores for part in np.array_split(samples, len(samples) // 256 + 1)]) + model.bias
    rows = np.arange(len(samples))
    # A little doubt about every label keeps scores below certainty where the sample has no errors.
    doubt = 1 / (len(samples) + 2)

    def loss(sharpness: float) -> float:
        logs = np.log(_softmax(sharpness * outputs) + 1e-12)
        return -((1 - doubt) * logs[rows, target].sum() + doubt * logs.mean(1).sum())

    sharpness = min(2.0 ** np.arange(-4, 5, 0.5), key=loss)
    judged = _softmax(sharpness * outputs)
    order = np.argsort(-judged.max(1), kind="stable")
    wrong = np.cumsum(judged.argmax(1)[order] != target[order]) / (rows + 1)
    fine = np.flatnonzero(wrong <= ERROR_SHARE)
    least = float(judged.max(1)[order][fine[-1]]) if len(fine) else 1.0
    return model._replace(sharpness=float(sharpness), least_score=least)


def _has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def learn_languages(labelled: DataFrame, rows: int = TRAINING_ROWS, doc_id: str = "doc_id", text: str = "text",
                    language: str = "lang") -> LanguageModel:
    """Train on at most ``rows`` texts of ``labelled``, chosen by a hash of their ids.

    Rows without a language or a letter teach nothing. Of rows with one id a single one is used.
    """
    ensure_workers(labelled.sparkSession)
    named = labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(language).alias("language"))
    usable = named.filter(F.col("language").isNotNull() & F.col("doc_id").isNotNull() & _has_letter("text"))
    drawn = usable.select("doc_id", "language", F.xxhash64("doc_id").alias("draw"))
    # Thin out common languages first, so that ranking their rows is little work for one task.
    common = (drawn.groupBy("language").agg(F.count("*").alias("n")).filter(F.col("n") > 2 * rows)
              .orderBy(F.desc("n"), "language").limit(COMMON_LANGUAGES))
    place = F.pmod("draw", F.lit(1 << 40)) / float(1 << 40)
    thinned = drawn.join(F.broadcast(common), "language", "left").filter(place * F.coalesce("n", F.lit(0)) <= 2 * rows)
    within = Window.partitionBy("language").orderBy("draw", "doc_id")
    chosen = stage(thinned.withColumn("turn", F.row_number().over(within)).filter(F.col("turn") <= rows)
                   .orderBy("turn", "draw", "language").limit(rows).select("doc_id").distinct(), "language-sample")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = []
            for text in batch.column("text"):
                # As many subwords of each piece as go to the whole text, then spread over all of them.
                found = np.concatenate([piece[np.linspace(0, len(piece) - 1, TRAINING_SUBWORDS).astype(int)]
                                        for piece in subwords(text.as_py())])
                drawn.append(found[np.linspace(0, len(found) - 1, TRAINING_SUBWORDS).astype(int)].astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("language"), pa.array(drawn, pa.binary())],
                                             ["doc_id", "language", "subwords"])

    # The sample holds at most ``rows`` ids.
    kind = named.schema["doc_id"].dataType.simpleString()
    table = (usable.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "language")
             .mapInArrow(sample, f"doc_id {kind}, language string, subwords binary")
             .groupBy("doc_id").agg(F.min(F.struct("language", "subwords")).alias("kept"))
             .orderBy("doc_id").select("kept.*").toArrow())
    samples = np.frombuffer(b"".join(table.column("subwords").to_pylist()), np.uint16).reshape(-1, TRAINING_SUBWORDS)
    return train(samples.astype(np.int64), table.column("language").to_pylist())


def with_language(documents: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, language, score, accepted`` of every row.

    ``accepted`` is false where the score is too low to trust the language.
    """
    ensure_workers(documents.sparkSession)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.when(_has_letter(text), F.col(text)).alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in batch.column("text"):
                name, score = NO_LANGUAGE, 0.0
                if text.is_valid and model.languages:
                    judged = model.judge(text.as_py())
                    name, score = model.languages[judged.argmax()], float(judged.max())
                names.append(name)
                scores.append(score)
            accepted = [name != NO_LANGUAGE and score >= model.least_score for name, score in zip(names, scores)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(accepted, pa.bool_())], ["doc_id", "language", "score", "accepted"])

    return rows.mapInArrow(judge, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, language string, score double, accepted boolean")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; a fifth of the documents, by a checksum of the id, is held out from learning."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_languages(documents.filter(~held_out))
    return with_language(documents, model).select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
                                                  "score", "accepted")
