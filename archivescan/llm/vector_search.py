"""Nearest neighbours by inner product through an inverted multi-index.

Each half of a vector is quantised with its own codebook, so a vector lies in
the cell of a pair of centroids. A query visits cells by the falling sum of its
products with the two centroids, with a heap, until the cells it has seen hold a
given share of all vectors. Their members are compared on the original vectors.

Vectors that are null, zero, of another length than most, or hold a null or
non-finite value take no part. Of equal vectors only the smallest ids can be
among the nearest, so the index keeps as many as a result may need and a vector
repeated in a large share of the rows fills no cell. Rows with the same id count once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from archivescan.operators.rowid import stage
from archivescan.session import ensure_workers

CENTROIDS = 32
# Vectors that the codebooks are fitted on, at most; every vector is indexed.
TRAINING_ROWS = 20_000
# Members of a cell row that one task compares at a time.
CHUNK_ROWS = 8_192


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id, vector`` (doubles) of the rows that can take part, one for each id."""
    rows = (table.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
                    & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 0
    return rows.filter(F.size("vector") == size).groupBy("id").agg(F.min("vector").alias("vector"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _closest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids ** 2).sum(1) - 2 * points @ centroids.T, axis=1)


def fit_codebooks(sample: np.ndarray, centroids: int = CENTROIDS, rounds: int = 12) -> list[np.ndarray]:
    """k-means centroids of the first and second half of the sample's vectors."""
    books = []
    middle = sample.shape[1] // 2
    for half in (sample[:, :middle], sample[:, middle:]):
        book = half[np.random.default_rng(7).permutation(len(half))[:centroids]].copy()
        for _ in range(rounds):
            nearest = _closest(half, book)
            for k in np.unique(nearest):
                book[k] = half[nearest == k].mean(0)
        books.append(book)
    return books


def visited_cells(query: np.ndarray, books: list[np.ndarray], members: np.ndarray, enough: float) -> list[tuple[int, int]]:
    """Centroid pairs in order of their summed product with the query until they hold ``enough`` members."""
    middle = len(query) // 2
    products = [books[0] @ query[:middle], books[1] @ query[middle:]]
    order = [np.argsort(-p, kind="stable") for p in products]
    first, second = (p[o].tolist() for p, o in zip(products, order))
    heap, cells, seen = [(-first[0] - second[0], 0, 0)], [], 0
    while heap and seen < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(order[0][i]), int(order[1][j])
        if members[cell]:
            cells.append(cell)
            seen += members[cell]
        if j + 1 < len(second):
            heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
    return cells


def _best(queries: pa.Table, members: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest members for each query among the cells that it visits, with ties at the end."""
    members = members.sort_by([("second", "ascending"), ("id", "ascending")])
    ids, points = members.column("id").to_numpy(), _matrix(members.column("vector").combine_chunks())
    starts = np.searchsorted(members.column("second").to_numpy(), np.arange(CENTROIDS + 1))
    for batch in queries.to_batches(max_chunksize=512):
        asked, own = _matrix(batch.column("vector")), batch.column("id").to_numpy()
        visits = np.zeros((len(own), CENTROIDS), bool)
        cells = batch.column("cells")
        visits[np.repeat(np.arange(len(own)), cells.value_lengths().to_numpy()), cells.flatten().to_numpy()] = True
        scores = np.full((len(own), len(ids)), -np.inf)
        for cell in np.flatnonzero(visits.any(0) & (np.diff(starts) > 0)):
            rows, part = np.flatnonzero(visits[:, cell]), slice(starts[cell], starts[cell + 1])
            scores[rows, part] = asked[rows] @ points[part].T
        scores[own[:, None] == ids] = -np.inf
        # The product of a block may differ in its last bits from that of one pair, so near ties all stay.
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
        row, column = np.nonzero((scores >= (least - 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0))))[:, None])
                                 & (scores > -np.inf))
        exact = (asked[row] * points[column]).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(ids[column]), pa.array(exact)],
                                         ["query_id", "vec_id", "score"])


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int, visit_share: float = 0.65,
                    vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products found for each query, its own id left out.

    Ties go to the smaller id. ``visit_share`` is the share of indexed vectors whose cells a
    query visits: vectors without clusters need about two thirds for a recall of 0.9, clustered ones far less.
    It always visits enough of them for ``k`` results, if there are so many vectors.
    """
    spark = table.sparkSession
    ensure_workers(spark)
    vectors = stage(usable_vectors(table, vec_id, vector), "vectors")
    twins = Window.partitionBy("vector").orderBy("id")
    entries = vectors.withColumn("_twin", F.row_number().over(twins)).filter(F.col("_twin") <= k + 1).drop("_twin")
    sample = vectors.orderBy(F.xxhash64("id")).limit(TRAINING_ROWS).select("vector").toArrow().column("vector").combine_chunks()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    books = fit_codebooks(_matrix(sample))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"))
            middle = points.shape[1] // 2
            cells = [_closest(points[:, :middle], books[0]), _closest(points[:, middle:], books[1])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c.astype(np.int32)) for c in cells)],
                                             ["id", "vector", "first", "second"])

    index = stage(entries.mapInArrow(place, "id long, vector array<double>, first int, second int"), "vector-index")
    members = np.zeros((CENTROIDS, CENTROIDS), np.int64)
    for row in index.groupBy("first", "second").count().collect():  # at most one row for each centroid pair
        members[row["first"], row["second"]] = row["count"]
    chunks = np.maximum(1, -(-members.sum(1) // CHUNK_ROWS)).tolist()

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"id": [], "at": [], "first": [], "cells": []}
            for at, query in enumerate(_matrix(batch.column("vector"))):
                by_first: dict[int, list[int]] = {}
                for first, second in visited_cells(query, books, members, max(visit_share * members.sum(), k + 1)):
                    by_first.setdefault(first, []).append(second)
                rows["at"] += [at] * len(by_first)
                rows["first"] += by_first
                rows["cells"] += by_first.values()
            at = pa.array(rows["at"], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("vector").take(at), pa.array(rows["first"], pa.int32()),
                 pa.array(rows["cells"], pa.list_(pa.int32()))], ["id", "vector", "first", "cells"])

    def compare(asked: pa.Table, own: pa.Table) -> pa.Table:
        found = list(_best(asked, own, k)) if asked.num_rows and own.num_rows else []
        return pa.Table.from_batches(found, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    # Cells with the same first centroid are compared together, in chunks of bounded size.
    chunk_count = F.get(F.array(*map(F.lit, chunks)), F.col("first"))
    asked = (vectors.join(queries.select(F.col(vec_id).cast("long").alias("id")).distinct(), "id", "left_semi")
             .mapInArrow(visit, "id long, vector array<double>, first int, cells array<int>")
             .withColumn("chunk", F.explode(F.sequence(F.lit(0), chunk_count - 1))))
    owned = index.withColumn("chunk", F.pmod(F.xxhash64("id"), chunk_count).cast("int"))
    found = (asked.groupBy("first", "chunk").cogroup(owned.groupBy("first", "chunk"))
             .applyInArrow(compare, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    table = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_vectors(table, table.filter(F.col("vec_id") % 20 == 0), k=20)
