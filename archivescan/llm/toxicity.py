"""Toxicity scores from a weighted lexicon of word beginnings, matched by Aho-Corasick.

Texts are folded first: compatibility forms, look-alike letters and digits that
stand for letters become plain lower-case letters, and punctuation becomes
spaces. The lexicon is learned from labelled texts: the shortest word beginnings
that occur almost only in toxic ones, weighted by their log odds. Two-word
phrases that hold such a beginning but occur only in harmless texts are
exceptions, whose matches don't count. The summed weight, as it is and per
hundred words, gives the score through a logistic curve fitted on other
labelled texts than the lexicon.

Null and empty texts score as a text without a match. Repeated rows keep a row
each. Without labels of both kinds nothing can be learned and all scores are 0.
"""

from __future__ import annotations

import math
import unicodedata
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from archivescan.llm.text_profiles import fit_logistic, labelled_rows
from archivescan.llm.word_encoder import text_slices
from archivescan.operators.rowid import stage
from archivescan.session import ensure_workers

STEM_LETTERS = range(3, 11)

# Cyrillic and Greek letters that look like the Latin letters below them.
LOOKALIKES = "асеіјорѕхуԁԛԝһαβεικνορτυχω"
LATIN = "aceijopsxydqwhabeiknoptuxw"
# Digits and signs used for letters.
SUBSTITUTES = "013457@$"
LETTERS = "oieastas"
PUNCTUATION = "\t\n\r\x0b\x0c!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„‘’‚–—…¡¿·•"
FOLDS = str.maketrans(LOOKALIKES + SUBSTITUTES + PUNCTUATION, LATIN + LETTERS + " " * len(PUNCTUATION))


def folded(text: str | None) -> str:
    """A text as lower-case words between spaces, without disguises."""
    text = (text or "").lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return f" {text.translate(FOLDS)} "


class Lexicon(NamedTuple):
    """What a task needs to score texts: weights, harmless phrases and the curve (bias, sum, density)."""

    weights: dict[str, float]
    exceptions: list[str]
    curve: tuple[float, float, float] | None


def automaton(lexicon: Lexicon):
    import ahocorasick

    matcher = ahocorasick.Automaton()
    for stem, weight in lexicon.weights.items():
        matcher.add_word(f" {stem}", (len(stem), weight))
    for phrase in lexicon.exceptions:
        matcher.add_word(f" {phrase} ", (len(phrase) + 1, 0.0))
    if len(matcher):
        matcher.make_automaton()
    return matcher


def match_features(matcher, text: str) -> tuple[float, float]:
    """Log of the summed weight of a folded text, as it is and per hundred words."""
    hits, spared = {}, []
    for end, (length, weight) in matcher.iter(text) if len(matcher) else ():
        if weight:
            hits[end - length] = weight
        else:
            spared.append((end - length, end))
    for start, end in spared:
        for at in [at for at in hits if start <= at < end - 1]:
            del hits[at]
    total = sum(hits.values())
    return math.log1p(total), math.log1p(100 * total / max(1, len(text.split()))) if total else 0.0


def _stems(word: str) -> list[str]:
    return [word[:n] for n in STEM_LETTERS if n <= len(word)]


def _texts_with(rows: DataFrame, find: Callable[[str], set[str]]) -> DataFrame:
    """``key, bad, good``: how many toxic and harmless texts hold each key that ``find`` returns."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                seen[label].update(find(text.as_py()))
        for label, found in seen.items():
            texts, none = pa.array(list(found.values()), pa.int64()), pa.array(np.zeros(len(found), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), *((texts, none) if label else (none, texts))],
                                             ["key", "bad", "good"])

    return (rows.select("text", "toxic").mapInArrow(count, "key string, bad long, good long")
            .groupBy("key").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))


def learn_weights(rows: DataFrame, n_bad: int, n_good: int, least: int = 3, purity: float = 0.9) -> dict[str, float]:
    """Shortest word beginnings that at least ``least`` toxic texts hold and few harmless ones.

    ``rows`` are folded texts and whether each is ``toxic``, with ``n_bad`` and ``n_good`` of either kind.
    """
    def stems(text: str) -> set[str]:
        return {stem for word in set(text.split()) for stem in _stems(word)}

    bad = dict(_texts_with(rows.filter("toxic"), stems).filter(F.col("bad") >= least).select("key", "bad").collect())
    common = frozenset(bad)
    good = dict(_texts_with(rows.filter("not toxic"), lambda text: stems(text) & common).select("key", "good").collect())
    n_bad, n_good = max(1, n_bad), max(1, n_good)
    weights: dict[str, float] = {}
    for stem in sorted(bad, key=lambda stem: (len(stem), stem)):
        in_bad, in_good = bad[stem] / n_bad, good.get(stem, 0) / n_good
        if in_bad >= purity * (in_bad + in_good) and not any(stem[:n] in weights for n in STEM_LETTERS if n < len(stem)):
            # A rare beginning is only trusted if harmless texts would have shown it by now.
            odds = math.log((bad[stem] + 0.5) / (n_bad + 1)) - math.log((good.get(stem, 0) + 0.5) / (n_good + 1))
            if odds > 2:
                weights[stem] = round(odds, 4)
    return weights


def learn_exceptions(rows: DataFrame, weights: dict[str, float], least: int = 3) -> list[str]:
    """Two-word phrases with a lexicon word that at least ``least`` harmless texts hold and no toxic one."""
    def phrases(text: str) -> set[str]:
        words = text.split()
        hit = [any(stem in weights for stem in _stems(word)) for word in words]
        return {f"{a} {b}" for a, b, x, y in zip(words, words[1:], hit, hit[1:]) if x or y}

    found = _texts_with(rows, phrases).filter((F.col("good") >= least) & (F.col("bad") == 0))
    return sorted(key for key, in found.select("key").collect())


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Learn weights and exceptions on two thirds of the ``doc_id, text, label`` rows and the curve on the rest.

    Tasks fold, count and match the texts; only counts and the two features of each text leave them.
    """
    ensure_workers(labelled.sparkSession)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                plain = [folded(text) for text in rows.column("text").to_pylist()]
                own = [zlib.crc32(text.encode("utf-8", "replace")) % 3 != 0 for text in plain]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(plain, pa.string()), rows.column("toxic"), pa.array(own, pa.bool_())],
                                                 ["doc_id", "text", "toxic", "own"])

    kind = labelled.schema["doc_id"].dataType.simpleString()
    rows = stage(labelled.select("doc_id", "text", (F.col("label") == 1).alias("toxic"))
                 .mapInArrow(fold, f"doc_id {kind}, text string, toxic boolean, own boolean"), "labelled-texts")
    sizes = {(own, toxic): n for own, toxic, n in rows.groupBy("own", "toxic").count().collect()}
    if len({toxic for _, toxic in sizes}) < 2:
        return Lexicon({}, [], None)
    first, rest = rows.filter("own"), rows.filter("not own")
    weights = learn_weights(first, sizes.get((True, True), 0), sizes.get((True, False), 0))
    exceptions = learn_exceptions(first, weights)
    if not {(False, True), (False, False)} <= set(sizes):
        rest = rows

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = automaton(Lexicon(weights, exceptions, None))
        for batch in batches:
            found = np.array([match_features(matcher, text.as_py()) for text in batch.column("text")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(found[:, 0]), pa.array(found[:, 1])],
                                             ["doc_id", "toxic", "total", "density"])

    features = (rest.select("doc_id", "text", "toxic").mapInArrow(match, f"doc_id {kind}, toxic boolean, total double, density double")
                .orderBy("doc_id").toArrow())
    found = np.column_stack([features.column("total").to_numpy(), features.column("density").to_numpy()])
    return Lexicon(weights, exceptions, tuple(fit_logistic(found, features.column("toxic").to_numpy().astype(float)).tolist()))


def with_toxicity(documents: DataFrame, lexicon: Lexicon, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the score ``name``, 0 to 1, higher for likelier toxic; other columns pass through."""
    ensure_workers(documents.sparkSession)
    kept = [field for field in documents.schema if field.name != name]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = automaton(lexicon)
        for batch in batches:
            for rows in text_slices(batch, text):
                scores = np.zeros(rows.num_rows)
                if lexicon.curve:
                    found = np.array([match_features(matcher, folded(value)) for value in rows.column(text).to_pylist()])
                    scores = 1 / (1 + np.exp(-np.clip(lexicon.curve[0] + found @ np.array(lexicon.curve[1:]), -30, 30)))
                yield pa.RecordBatch.from_arrays([*(rows.column(field.name) for field in kept), pa.array(scores)],
                                                 [*(field.name for field in kept), name])

    rows = documents.select(*(F.col(f"`{field.name}`") for field in kept))
    return rows.mapInArrow(score, StructType([*kept, StructField(name, DoubleType())]))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    A fifth of the documents, by a checksum of the id, is held out from learning.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(~held_out)
    lexicon = learn_lexicon(labelled_rows(documents, labels, "toxic"))
    return with_toxicity(documents, lexicon, name="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
