"""Mix documents to target shares of tokens by iterative proportional fitting.

Tokens are summed for each combination of the dimensions, such as source,
language and topic. Raking scales these cells to one dimension's targets after the
other until all hold. A cell's factor, over the largest factor, is the probability
with which its documents are drawn, so the sample is the largest one that meets
the targets without repeating a document.

Only the table of cells is raked. It stays in Spark and is written after every round.
Null values of a dimension are a value of their own. Whether a document is drawn
depends on its id alone, so a repeated run draws the same sample. An empty table stays empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from archivescan.llm.text_profiles import PAIR_BINS, text_profiles
from archivescan.llm.word_encoder import text_slices
from archivescan.operators.rowid import stage
from archivescan.session import ensure_workers

TOPICS = 6
# Profiles are kept as whole numbers of this many steps.
STEPS = 65_535
# Cells up to this number are broadcast to the documents; more are joined by a shuffle.
BROADCAST_CELLS = 200_000


class Topics(NamedTuple):
    """Centroids of character profiles, each less the usual profile of its language."""

    usual: dict[str | None, np.ndarray]
    centroids: np.ndarray

    def assign(self, texts: pa.Array, languages: list[str | None]) -> np.ndarray:
        if not len(self.centroids):
            return np.zeros(len(texts), np.int32)
        plain = np.zeros(PAIR_BINS)
        profiles = text_profiles(texts)[:, :PAIR_BINS] - np.array([self.usual.get(name, plain) for name in languages])
        return np.argmax(profiles @ self.centroids.T - (self.centroids ** 2).sum(1) / 2, axis=1).astype(np.int32)


def _sums_by_key(profiles: DataFrame, key: str, kind: str, find: Callable[[pa.RecordBatch], tuple[list, np.ndarray]]) -> dict[str | int | None, np.ndarray]:
    """Sums of all rows for each key, each with the number of its rows at the end.

    ``find`` gives the keys of a batch and its rows of whole numbers, whose sums don't depend on the partitions.
    Each task sends one row for each key.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str | int | None, np.ndarray] = {}
        for batch in batches:
            keys, values = find(batch)
            numbers = {name: number for number, name in enumerate(dict.fromkeys(keys))}
            own = np.array([numbers[name] for name in keys], np.int64)
            for name, number in numbers.items():
                rows = values[own == number]
                sums[name] = sums.get(name, 0) + np.append(rows.sum(0), len(rows))
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string() if kind == "string" else pa.int32()),
                                              pa.array(list(sums.values()), pa.list_(pa.int64()))], [key, "sums"])

    totals = (profiles.mapInArrow(add, f"{key} {kind}, sums array<long>").select(key, F.posexplode("sums").alias("at", "value"))
              .groupBy(key, "at").agg(F.sum("value").alias("value")).orderBy(key, "at").toArrow())
    values = totals.column("value").to_numpy().reshape(-1, PAIR_BINS + 1)
    return dict(zip(totals.column(key).to_pylist()[::PAIR_BINS + 1], values))


def _whole(profiles: pa.Array) -> np.ndarray:
    return np.array([np.frombuffer(profile, np.uint16) for profile in profiles.to_pylist()], np.int64).reshape(-1, PAIR_BINS)


def fit_topics(documents: DataFrame, text: str = "text", language: str = "lang", topics: int = TOPICS, rounds: int = 15) -> Topics:
    """k-means over all texts. Without the languages' own profiles, topics would only repeat the languages.

    Texts are profiled once, in steps of 1 / ``STEPS``; every round sends only sums.
    """
    ensure_workers(documents.sparkSession)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                found = np.rint(text_profiles(rows.column("text"))[:, :PAIR_BINS] * STEPS).astype(np.uint16)
                yield pa.RecordBatch.from_arrays([rows.column("lang"), pa.array([row.tobytes() for row in found], pa.binary())], ["lang", "profile"])

    profiles = stage(documents.select(F.col(text).alias("text"), F.col(language).cast("string").alias("lang")).filter("text is not null")
                     .mapInArrow(profile, "lang string, profile binary"), "topic-profiles")
    sums = _sums_by_key(profiles, "lang", "string", lambda batch: (batch.column("lang").to_pylist(), _whole(batch.column("profile"))))
    usual = {name: total[:-1] // total[-1] for name, total in sums.items()}

    def centred(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return _whole(rows.column("profile")) - np.array([usual[name] for name in rows.column("lang").to_pylist()]).reshape(-1, PAIR_BINS)

    # The first centroids are different texts.
    order = F.xxhash64("profile", "lang")
    seeds = (profiles.groupBy(F.pmod(order, F.lit(topics)).alias("topic")).agg(F.min(F.struct(order.alias("order"), "lang", "profile")).alias("seed"))
             .orderBy("topic").select("seed.lang", "seed.profile").toArrow())
    centroids = centred(seeds) / STEPS

    def nearest(rows: pa.RecordBatch) -> tuple[list, np.ndarray]:
        values = centred(rows)
        return np.argmax(values / STEPS @ centroids.T - (centroids ** 2).sum(1) / 2, axis=1).tolist(), values

    for _ in range(rounds if len(centroids) else 0):
        before = centroids.copy()
        for k, total in _sums_by_key(profiles, "topic", "int", nearest).items():
            centroids[k] = total[:-1] / total[-1] / STEPS
        if np.array_equal(before, centroids):
            break
    return Topics({name: mean / STEPS for name, mean in usual.items()}, centroids)


def with_topics(documents: DataFrame, topics: Topics, text: str = "text", language: str = "lang", topic: str = "topic", tokens: str = "n_tokens") -> DataFrame:
    """Add the ``topic`` nearest to each text and its number of white-space ``tokens``; other columns pass through."""
    ensure_workers(documents.sparkSession)
    kept = [field for field in documents.schema if field.name not in (topic, tokens)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text):
                found = topics.assign(rows.column(text), rows.column(language).to_pylist())
                words = [len((value or "").split()) for value in rows.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(rows.column(field.name) for field in kept), pa.array(found), pa.array(words, pa.int64())],
                                                 [*(field.name for field in kept), topic, tokens])

    schema = StructType([*kept, StructField(topic, IntegerType()), StructField(tokens, LongType())])
    return documents.select(*(F.col(f"`{field.name}`") for field in kept)).mapInArrow(assign, schema)


def tempered_targets(cells: DataFrame, dimension: str, exponent: float) -> DataFrame:
    """``dimension, target``: each value's share of tokens to the power ``exponent``, made to sum to one."""
    shares = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("share"))
    return shares.crossJoin(shares.agg(F.sum("share").alias("all"))).select(dimension, (F.col("share") / F.col("all")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, rounds: int = 30) -> DataFrame:
    """Add ``weight`` to cells with a positive number of ``tokens``, so that weights sum to the targets in each dimension.

    ``targets`` maps a dimension to a table of its values and their ``target`` shares.
    Stops when no share is off by more than ``tolerance`` of its target, when a round brings the
    shares no closer (targets that contradict each other can't all hold), or after ``rounds``.
    """
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    total = cells.agg(F.sum("weight")).first()[0] or 0.0
    before = math.inf
    for _ in range(rounds):
        off = []
        for dimension, target in targets.items():
            sums = cells.groupBy(dimension).agg(F.sum("weight").alias("_sum"))
            scale = (sums.join(target, dimension).select(dimension, (F.col("target") * total / F.col("_sum")).alias(f"_by_{dimension}")))
            cells = cells.join(scale, dimension).withColumn("weight", F.col("weight") * F.col(f"_by_{dimension}"))
            off.append(F.max(F.abs(F.col(f"_by_{dimension}") - 1)))
        cells = stage(cells, "raked-cells")
        worst = cells.agg(F.greatest(*off, F.lit(0.0))).first()[0]
        cells = cells.drop(*(f"_by_{dimension}" for dimension in targets))
        if not worst or worst <= tolerance or worst > 0.95 * before:
            break
        before = worst
    return cells


def with_mixture(documents: DataFrame, dimensions: list[str], exponent: float, doc_id: str = "doc_id", tokens: str = "n_tokens") -> DataFrame:
    """Add ``weight`` (wanted over present tokens), ``probability`` and ``selected`` to every row.

    Targets are the tempered shares of each dimension: 1 keeps the mixture, 0 makes all values equal.
    Rows without tokens keep weight 0 and are not selected.
    """
    names = {f"_cell_{i}": F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")) for i, name in enumerate(dimensions)}
    rows = documents.withColumns(names)
    cells = stage(rows.filter(F.col(tokens) > 0).groupBy(*names).agg(F.sum(tokens).alias("tokens")), "mixture-cells")
    targets = {name: stage(tempered_targets(cells, name, exponent), "mixture-targets") for name in names}
    raked = rake(cells, targets).select(*names, (F.col("weight") / F.col("tokens")).alias("weight"))
    largest = raked.agg(F.max("weight")).first()[0] or 1.0
    if cells.count() <= BROADCAST_CELLS:
        raked = F.broadcast(raked)
    draw = F.pmod(F.xxhash64(F.col(doc_id), F.lit("mixture")), F.lit(1 << 40)) / float(1 << 40)
    weight = F.when(F.col(tokens) > 0, F.coalesce("weight", F.lit(0.0))).otherwise(0.0)
    return (rows.drop("weight").join(raked, list(names), "left").drop(*names)
            .withColumn("weight", weight).withColumn("probability", F.col("weight") / largest)
            .withColumn("selected", draw < F.col("probability")))


def mix_documents(documents: DataFrame, exponent: float = 0.9) -> DataFrame:
    """Topics, weights and the draw for documents with ``doc_id, text, source, lang``; their columns pass through."""
    return with_mixture(with_topics(documents, fit_topics(documents)), ["source", "lang", "topic"], exponent)


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents a mixture closer to equal shares of sources, languages and topics draws."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source", "lang")
    return mix_documents(documents).drop("text")
