"""Groups of near-duplicate texts: an exact n-gram Jaccard join with grouped prefixes.

A text is the set of its distinct word shingles, as 64-bit hashes. In one common
order of all shingles, rarest first, two sets can only reach the similarity if
their prefixes share a shingle, so rare shingles find the candidates and
passages that many documents share hardly ever do.

1. Count the documents of each shingle; only shared shingles are kept.
2. Write for each document the shared shingles of its prefix with their ranks.
   Equal sets are one member from here on.
3. In each shingle's list, compare every member with the one nearest the front
   of the order (the plainest copy), and join what links into components.
4. Group each list by component and size up pairs of groups. Only pairs that
   could still link two components are expanded into members and compared.

Members of one component are never paired again, so a large group of copies
costs rows in proportion to its size, and no link between components is lost.

Null and empty texts link with nothing. Repeated rows and ids keep a row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from archivescan.llm.word_encoder import free_encoders, text_slices
from archivescan.operators.components import connected_components
from archivescan.operators.rowid import stage
from archivescan.session import ensure_workers
from archivescan.sources.storage import file_system

# Shared shingles that tasks may hold as a lookup table (12 bytes each); more of them are joined instead.
LOOKUP_ROWS = 16_000_000
SLICE = 1 << 20
# Shingles that a task gathers before it sends them.
RUN_SHINGLES = 1_000_000
_random = np.random.default_rng(20_011)
BYTE_VALUES = _random.integers(1, 2**63, 256, np.uint64)
WORD_FACTORS = _random.integers(1, 2**62, 64, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = int(WORD_FACTORS[-1])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit sums over all bits (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size, base, np.uint64)), dtype=np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text with fewer words is one shingle."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    if offsets[-1] == offsets[0]:
        return [np.zeros(0, np.uint64)] * len(texts)
    data = LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    solid = (data != 32) & ((data < 9) | (data > 13))
    before, after = np.zeros_like(solid), np.zeros_like(solid)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = False, False
    first, last = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after)
    # A word's hash is a polynomial in its bytes, moved to the start of the data.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data) - 1), out=sums[1:])
    hashes = _mixed((sums[last + 1] - sums[first]) * _powers(pow(BASE, -1, 1 << 64), len(data))[first])
    ends = np.searchsorted(first, offsets)
    end = np.repeat(ends[1:], np.diff(ends))
    at = np.arange(len(hashes))
    shingles = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        inside = at + k < end
        shingles[inside] += hashes[at[inside] + k] * WORD_FACTORS[k]
    shingles = _mixed(shingles)
    return [np.unique(shingles[start:max(stop - words + 1, start + 1)]) if stop > start else shingles[:0]
            for start, stop in zip(ends[:-1], ends[1:])]


def shared_shingles(documents: DataFrame, words: int) -> DataFrame:
    """``shingle, documents`` of the shingles that at least two rows of ``text`` hold.

    Tasks send sorted runs of hashes, one for each range, rather than a row for
    every shingle; a shingle that many rows of a task hold is sent once with its count.
    """
    spark = documents.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def runs(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        cuts = np.searchsorted(shingles, [(k << 64) // ranges for k in range(1, ranges)])
        cuts = [0, *cuts.tolist(), len(shingles)]
        filled = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.RecordBatch.from_pydict({
            "range": pa.array([k for k, _, _ in filled], pa.int32()),
            "shingles": [shingles[a:b].tobytes() for _, a, b in filled],
            "counts": [counts[a:b].astype(np.uint32).tobytes() for _, a, b in filled]})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        held, size = [], 0
        for batch in batches:
            for rows in text_slices(batch, "text", SLICE):
                held += (sets := shingle_sets(rows.column("text"), words))
                size += sum(map(len, sets))
                if size > RUN_SHINGLES:
                    yield runs(held)
                    held, size = [], 0
        if size:
            yield runs(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.frombuffer(shingles.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.uint32))
                for batch in batches for shingles, counts in zip(batch.column("shingles"), batch.column("counts"))]
        if not held:
            return
        shingles, counts = (np.concatenate(parts) for parts in zip(*held))
        del held
        order = np.argsort(shingles)
        shingles, counts = shingles[order], counts[order]
        starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
        totals = np.add.reduceat(counts, starts, dtype=np.int64)
        starts, totals = starts[totals > 1], totals[totals > 1]
        yield pa.RecordBatch.from_arrays([pa.array(shingles[starts].view(np.int64)), pa.array(totals)], ["shingle", "documents"])

    # One range is one partition, so the files written from this follow each other in order.
    return (documents.select("text").mapInArrow(split, "range int, shingles binary, counts binary")
            .repartitionById(ranges, "range").select("shingles", "counts").mapInArrow(count, "shingle long, documents long"))


def _shared_table(folder: str, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shared shingles and their document counts.

    The files are in order, so the table fills in place and never exists twice in memory.
    """
    import pyarrow.parquet as pq
    from pyarrow.fs import FileSelector

    store, inner = file_system(folder)
    parts = {int(file.base_name.split("-")[1]): file.path for file in store.get_file_info(FileSelector(inner))
             if file.base_name.startswith("part-")}
    shingles, documents, end = np.empty(rows, np.uint64), np.empty(rows, np.uint32), 0
    for _, path in sorted(parts.items()):
        part = pq.read_table(path, filesystem=store)
        start, end = end, end + len(part)
        shingles[start:end] = part.column("shingle").to_numpy().view(np.uint64)
        documents[start:end] = part.column("documents").to_numpy()
    pa.default_memory_pool().release_unused()
    return shingles, documents


def prefix_length(size: Column, percent: int) -> Column:
    return size - F.ceil(size * percent / F.lit(100)) + 1


MEMBERS = "size long, fingerprint long, lone long, prefix array<long>, shingles array<long>"


def _members_by_lookup(documents: DataFrame, shared: DataFrame, words: int, percent: int) -> DataFrame:
    total = shared.count()
    folder = shared.inputFiles()[0].rpartition("/")[0] if total else ""
    others = [field.name for field in documents.schema if field.name != "text"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        known, documents_of = _shared_table(folder, total) if folder else (np.zeros(0, np.uint64), np.zeros(0, np.uint32))
        for batch in batches:
            for rows in text_slices(batch, "text", SLICE):
                sets = shingle_sets(rows.column("text"), words)
                found = []
                for own in sets:
                    at = np.searchsorted(known, own)
                    hit = at < len(known)
                    hit[hit] = known[at[hit]] == own[hit]
                    at = at[hit]
                    lone = len(own) - len(at)
                    room = max(0, len(own) - -(-len(own) * percent // 100) + 1 - lone)
                    prefix = known[at[np.argsort(documents_of[at], kind="stable")[:room]]]
                    found.append((len(own), int(own.sum(dtype=np.uint64).view(np.int64)), lone, prefix.view(np.int64),
                                  own.view(np.int64) if len(prefix) else None))
                columns = [pa.array(values, kind) for values, kind in zip(
                    zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())))]
                yield pa.RecordBatch.from_arrays([rows.column(name) for name in others] + columns,
                                                 [*others, *(part.split()[0] for part in MEMBERS.split(", "))])

    fields = ", ".join(f"`{name}` {documents.schema[name].dataType.simpleString()}" for name in others)
    # Each task loads the table and frees it again, so there are only a few tasks for each core.
    tasks = 4 * documents.sparkSession.sparkContext.defaultParallelism
    return documents.coalesce(tasks).mapInArrow(find, f"{fields}, {MEMBERS}" if fields else MEMBERS)


def _members_by_join(documents: DataFrame, shared: DataFrame, words: int, percent: int) -> DataFrame:
    """The same rows as :func:`_members_by_lookup` for any number of shared shingles."""
    others = [field.name for field in documents.schema if field.name != "text"]
    fields = ", ".join(f"`{name}` {documents.schema[name].dataType.simpleString()}" for name in others)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        for batch in batches:
            for rows in text_slices(batch, "text", SLICE):
                sets = shingle_sets(rows.column("text"), words)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(name) for name in others] + [
                        pa.array([int(own.sum(dtype=np.uint64).view(np.int64)) for own in sets]),
                        pa.array([own.view(np.int64) for own in sets], pa.list_(pa.int64()))],
                    [*others, "fingerprint", "shingles"])

    sets = stage(documents.mapInArrow(hashes, f"{fields}, fingerprint long, shingles array<long>")
                 .withColumn("_row", F.monotonically_increasing_id()), "shingle-sets")
    common = (sets.select("_row", F.explode("shingles").alias("shingle")).join(shared, "shingle")
              .withColumn("negative", F.col("shingle") < 0)
              .groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("documents", "negative", "shingle"))).alias("common")))
    size = F.size("shingles").cast("long")
    lone = size - F.coalesce(F.size("common"), F.lit(0))
    room = F.greatest(prefix_length(size, percent) - lone, F.lit(0)).cast("int")
    return (sets.join(common, "_row", "left")
            .withColumns({"size": size, "lone": lone,
                          "prefix": F.coalesce(F.slice(F.col("common.shingle"), F.lit(1), room), F.array().cast("array<long>"))})
            .withColumn("shingles", F.when(F.size("prefix") > 0, F.col("shingles")))
            .select(*others, *(part.split()[0] for part in MEMBERS.split(", "))))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets can reach the similarity if this is the first shingle that they share."""
    left = F.least(F.col(f"{a}.most") - F.col(f"{a}.rank"), F.col(f"{b}.most") - F.col(f"{b}.rank"))
    return (left + 1) * (100 + percent) >= (F.col(f"{a}.size") + F.col(f"{b}.size")) * percent


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose sets reach the similarity."""
    both = (pairs.join(sets.select(F.col("node").alias("src"), F.col("shingles").alias("_a")), "src")
            .join(sets.select(F.col("node").alias("dst"), F.col("shingles").alias("_b")), "dst"))
    common = F.size(F.array_intersect("_a", "_b"))
    return both.filter(common * (100 + percent) >= (F.size("_a") + F.size("_b")) * percent).select("src", "dst")


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                          text: str = "text", keep: tuple[str, ...] = (), lookup_rows: int = LOOKUP_ROWS) -> DataFrame:
    """``doc_id, n_shingles, component_id, group_id`` and the columns ``keep`` of every row.

    Rows link when their sets of ``words``-word shingles have a Jaccard similarity of
    at least ``percent`` per cent. ``component_id`` is the smallest id that a chain of
    links reaches, the row's own included; null ids count only where a component has no other.
    ``group_id`` tells components apart even where ids repeat; it is null for texts without words.
    """
    ensure_workers(documents.sparkSession)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *keep)
    shared = stage(shared_shingles(rows, words), "shared-shingles")
    find = _members_by_lookup if shared.count() <= lookup_rows else _members_by_join
    members = stage(find(rows, shared, words, percent).withColumn("_row", F.monotonically_increasing_id()), "shingle-members")

    # One node for all rows with the same set.
    nodes = (members.filter("size > 0").groupBy("fingerprint", "size")
             .agg(F.min("_row").alias("node"), F.min("doc_id").alias("first_id")))
    sets = members.join(nodes.select(F.col("node").alias("_row")), "_row", "left_semi").withColumnRenamed("_row", "node")
    lists = stage(sets.filter(F.size("prefix") > 0)
                  .select("node", "size", F.col("size").alias("most"), "lone", F.posexplode("prefix").alias("at", "shingle"))
                  .withColumn("rank", F.col("lone") + F.col("at") + 1).drop("lone", "at"), "shingle-lists")
    plainest = lists.groupBy("shingle").agg(F.min(F.struct("rank", "node", "size", "most")).alias("hub"))
    hubs = plainest.select("shingle", "hub.*")
    stars = (lists.alias("a").join(hubs.alias("b"), "shingle")
             .filter((F.col("a.node") != F.col("b.node")) & _may_link("a", "b", percent))
             .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")).distinct())
    near = stage(_links(stars, sets, percent), "near-links")
    joined = connected_components(near.select(F.col("src").alias("node")).union(near.select("dst")), near)

    # What the stars left open: lists that still hold several components.
    lists = (lists.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    groups = stage(lists.groupBy("shingle", "component")
                   .agg(F.min("rank").alias("rank"), F.min("size").alias("size"), F.max("most").alias("most")), "list-groups")
    open_pairs = (groups.alias("a").join(groups.alias("b"), "shingle")
                  .filter((F.col("a.component") < F.col("b.component")) & _may_link("a", "b", percent))
                  .select(F.col("a.component").alias("_left"), "b.*").withColumnRenamed("component", "_right"))
    left = lists.withColumnRenamed("component", "_left").alias("a")
    right = lists.withColumnRenamed("component", "_right").alias("b")
    # A member must be able to link with some member of the other group before it meets them all.
    facing = (open_pairs.alias("b").join(left, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a._left") == F.col("b._left"))
                                         & _may_link("a", "b", percent)).select("a.*", "b._right").alias("a"))
    rest = (facing.join(right, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a._right") == F.col("b._right"))
                        & _may_link("a", "b", percent))
            .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")).distinct())
    edges = near.union(stage(_links(rest, sets, percent), "near-links"))
    joined = connected_components(edges.select(F.col("src").alias("node")).union(edges.select("dst")), edges)

    nodes = nodes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = nodes.join(smallest, "component").select("fingerprint", "size", "component_id", F.col("component").alias("group_id"))
    return (members.select("doc_id", "fingerprint", "size", *keep).join(labels, ["fingerprint", "size"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "group_id", *keep))


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest ``doc_id``. Texts without words all stay.

    Only the keys of rows that go, or that occur twice, are joined to the texts.
    """
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), F.coalesce("text", F.lit("")))
    groups = stage(near_duplicate_groups(documents.withColumn("_key", key), words, percent, keep=("_key",))
                   .filter("group_id is not null").select("doc_id", "group_id", "_key"), "duplicate-groups")
    first = groups.groupBy("group_id").agg(F.min(F.struct("doc_id", "_key"))["_key"].alias("_first"))
    leaving = groups.join(first, "group_id").filter(F.col("_key") != F.col("_first")).select("_key").distinct()
    repeated = stage(groups.groupBy("_key").count().filter("count > 1").select("_key").join(leaving, "_key", "left_anti"), "repeated-rows")
    rows = documents.withColumn("_key", key)
    once = rows.join(leaving.union(repeated), "_key", "left_anti")
    return once.unionByName(rows.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])).select(documents.columns)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles and a similarity of 85 per cent."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"), words=4, percent=85)
