"""Token-id files: whole texts as ids, packed with Simple-8b, in document order.

The table is range-partitioned by document id and every task writes its range
as one file, so the files read one after the other give the documents in
ascending id order. A file is a row of frames; a frame holds the ids of a few
megabytes of text with the id and length of each document and the word offset
of each block. Files are named per attempt and reach readers only through the
manifest table that the job commits, so a repeated task leaves no half file in use.

Null texts count as empty and a null document id sorts first. Repeated ids each
keep their own entry. An empty table gives an empty manifest and no files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from archivescan.llm.simple8b import pack, unpack
from archivescan.llm.word_encoder import text_slices, tokenizer_file, word_encoder
from archivescan.operators.rowid import stage
from archivescan.session import ensure_workers, stage_path, track_intermediate
from archivescan.sources.storage import file_system

MAGIC = b"IDS8B001"
MANIFEST = "part int, path string, documents long, ids long"
# Sections of a frame, after a header that gives the length of each.
SECTIONS = (np.int64, np.uint8, np.int64, np.int64, np.uint64, np.uint64)


def with_end_id(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to the ids of every text."""
    return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))


def frame_bytes(doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray) -> bytes:
    words, blocks, escapes = pack(ids)
    sections = (pc.fill_null(doc_ids, 0).to_numpy(zero_copy_only=False), pc.is_valid(doc_ids).to_numpy(zero_copy_only=False),
                np.diff(ends), blocks, words, escapes)
    header = np.array([len(section) for section in sections], np.int64)
    return header.tobytes() + b"".join(np.asarray(s, kind).tobytes() for s, kind in zip(sections, SECTIONS))


def read_frames(stream) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """``document ids, ids, ends`` of every frame of an open token file."""
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token-id file")
    while header := stream.read(8 * len(SECTIONS)):
        doc_ids, known, lengths, blocks, words, escapes = (
            np.frombuffer(stream.read(int(n) * np.dtype(kind).itemsize), kind)
            for n, kind in zip(np.frombuffer(header, np.int64), SECTIONS))
        ends = np.concatenate([[0], np.cumsum(lengths)])
        yield pa.array(doc_ids, mask=known == 0), unpack(words, blocks, escapes, int(ends[-1])), ends


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of every text below ``folder``; returns the manifest, one row per file.

    ``tokenizer`` is a file of the ``tokenizers`` library that every executor can
    read. ``end_id`` follows the ids of each document. ``doc_id`` is an integer column.
    """
    ensure_workers(documents.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path, stream, documents, total = TaskContext.get().partitionId(), "", None, 0, 0
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for rows in text_slices(batch, "text"):
                if stream is None:
                    path = f"{folder}/ids-{part:06d}-{uuid.uuid4().hex}.s8b"
                    store, inner = file_system(path)
                    store.create_dir(os.path.dirname(inner), recursive=True)
                    stream = store.open_output_stream(inner)
                    stream.write(MAGIC)
                ids, ends = with_end_id(*encoder.encode(rows.column("text")), end_id)
                stream.write(frame_bytes(rows.column("doc_id"), ids, ends))
                documents, total = documents + rows.num_rows, total + len(ids)
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path],
                                              "documents": [documents], "ids": [total]})

    order = ["doc_id", F.xxhash64("text")]
    ranged = (documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
              .repartitionByRange(*order).sortWithinPartitions(*order))
    return stage(ranged.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files of a manifest.

    ``start`` counts the ids of all documents before it; ``ids`` holds its own
    as little-endian unsigned 32-bit integers.
    """
    ensure_workers(manifest.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, inner = file_system(path)
                with store.open_input_stream(inner, buffer_size=1 << 20) as stream:
                    for doc_ids, ids, ends in read_frames(stream):
                        values = pa.Array.from_buffers(pa.binary(), len(doc_ids), [
                            None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                        yield pa.RecordBatch.from_arrays([doc_ids, pa.array(ends[:-1] + start), values],
                                                         ["doc_id", "start", "ids"])
                        start += int(ends[-1])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    return files.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def document_token_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document as token ids and index the files: ``doc_id, start, n_tokens, ids_crc32``.

    The index says where in the stream of all ids a document begins, how many
    ids it has with the end id 1, and their checksum, all read back from the files.
    """
    folder = stage_path(spark, "token-files")
    track_intermediate(folder)
    manifest = write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), folder,
                                 tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
