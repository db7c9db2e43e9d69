"""Pack token ids of documents into training sequences of equal length with little padding.

Documents are cut into pieces of one sequence length; whole pieces fill a
sequence each, and only the remainders are packed. Remainders are dealt at
random into groups of about ``GROUP_PIECES``; each group runs first-fit
decreasing on its own, finding the first sequence with room through a
tournament tree over the room left. Groups do not grow with the table, and
random dealing gives each of them the same mix of lengths.

Null texts count as empty: they hold the end id alone. Repeated rows and ids are
packed as separate documents. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from archivescan.llm.token_files import with_end_id
from archivescan.llm.word_encoder import text_slices, tokenizer_file, word_encoder
from archivescan.operators.rowid import stage
from archivescan.session import ensure_workers

GROUP_PIECES = 10_000
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def document_pieces(documents: DataFrame, tokenizer: str, end_id: int, length: int,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and cut the ids into pieces of at most ``length``.

    Returns ``doc_id, start, length, doc_tokens, ids``; ``start`` counts the ids of the
    document before the piece, and ``ids`` are little-endian unsigned 32-bit integers.
    """
    ensure_workers(documents.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, ends = with_end_id(*encoder.encode(rows.column("text")), end_id)
                tokens = np.diff(ends)
                pieces = -(-tokens // length)
                owner = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
                bounds = np.append(ends[owner] + start, len(ids))
                values = pa.Array.from_buffers(pa.binary(), len(owner), [
                    None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(owner)), pa.array(start), pa.array(np.diff(bounds)),
                     pa.array(tokens[owner]), values], ["doc_id", "start", "length", "doc_tokens", "ids"])

    return (documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(cut, PIECES))


def first_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """``bins, offsets``: each size goes to the first bin that has room, in the given order."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # a node holds the most room below it; bins are the leaves
    bins, offsets = [], []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id, offset`` to pieces whose ``length`` is at most ``capacity``.

    Other columns pass through. Sequence ids are unique, not dense; offsets in a
    sequence have no gaps.
    """
    ensure_workers(pieces.sparkSession)
    staged = stage(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    loose = staged.filter(F.col("length") < capacity)
    groups = max(1, math.ceil(loose.count() / group_pieces))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("_piece", "ascending")])
        bins, offsets = first_fit(group.column("length").to_pylist(), capacity)
        first = (group.column("_group")[0].as_py() << 32) * 2 + 1
        return (group.drop_columns(["_group"]).append_column("sequence_id", pa.array(np.array(bins) * 2 + first, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64())))

    placed = StructType([*staged.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    packed = (loose.withColumn("_group", F.pmod(F.xxhash64("_piece"), F.lit(groups)))
              .groupBy("_group").applyInArrow(pack, placed))
    full = (staged.filter(F.col("length") >= capacity)
            .withColumn("sequence_id", F.col("_piece") * 2).withColumn("offset", F.lit(0).cast("long")))
    return full.unionByName(packed).drop("_piece")


def pack_documents(documents: DataFrame, length: int = 1024) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``."""
    pieces = document_pieces(documents, tokenizer_file("byte_bpe_50k.json"), end_id=0, length=length)
    return pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), length)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 ids, one row per piece; see :func:`pack_documents`."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))
