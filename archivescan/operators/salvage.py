"""Recover the intact members of archives whose central directory is lost, as after a broken download.

Members are read one after the other from the first byte of the file, each by its local header.
"""

from __future__ import annotations

import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from archivescan.functions.archive import (BZIP2, DEFLATED, LOCAL_HEADER_SIZE, LZMA, READ_ERRORS, STORED, BadArchive, BatchWriter,
                                           is_directory, open_archive)
from archivescan.session import bounded_file_batches, ensure_workers

MEMBERS = "path string, header_offset long, member string, size long, sha1 string, content binary"
LOCAL_HEADER, DESCRIPTOR = b"PK\x03\x04", b"PK\x07\x08"
ENCRYPTED, SIZES_FOLLOW, UTF8_NAME = 0x1, 0x8, 0x800
READ_BYTES = 1024 * 1024
ZIP64_EXTRA, UNKNOWN_SIZE = 1, 0xFFFFFFFF
DECOMPRESSORS = {DEFLATED: lambda: zlib.decompressobj(-zlib.MAX_WBITS), BZIP2: bz2.BZ2Decompressor,
                 LZMA: lambda: lzma.LZMADecompressor(lzma.FORMAT_ALONE)}


def _number(data, start: int, width: int) -> int:
    return int.from_bytes(data[start:start + width], "little")


def _sizes(header, extra) -> tuple[int, int, bool]:
    """Stored and plain size by the local header, and whether they are 64 bits wide."""
    stored, plain = _number(header, 18, 4), _number(header, 22, 4)
    at = 0
    while at + 4 <= len(extra):
        kind, length = _number(extra, at, 2), _number(extra, at + 2, 2)
        if kind == ZIP64_EXTRA:
            at += 4
            if plain == UNKNOWN_SIZE:
                plain, at = _number(extra, at, 8), at + 8
            if stored == UNKNOWN_SIZE:
                stored = _number(extra, at, 8)
            return stored, plain, True
        at += 4 + length
    return stored, plain, False


def _descriptor(data, at: int, wide: bool) -> tuple[int, int, int, int]:
    """Checksum, stored and plain size after a member's data, and where the descriptor ends."""
    at += 4 * (data[at:at + 4] == DESCRIPTOR)
    width = 8 if wide else 4
    end = at + 4 + 2 * width
    if end > len(data):
        raise EOFError("the descriptor is cut off")
    return _number(data, at, 4), _number(data, at + 4, width), _number(data, at + 4 + width, width), end


def _stored_end(data: memoryview, start: int, wide: bool) -> int:
    """End of uncompressed data of unknown length: where a descriptor tells just this length and checksum."""
    for found in re.finditer(re.escape(DESCRIPTOR), data[start:]):
        at = found.start()
        if _number(data, start + at + 8, 8 if wide else 4) == at and _number(data, start + at + 4, 4) == zlib.crc32(data[start:start + at]):
            return start + at
    raise EOFError("no descriptor ends the data")


def _inflate(data: memoryview, start: int, method: int) -> tuple[bytes, int]:
    """The plain bytes of the compressed stream at ``start``, as far as there are any, and where it ends."""
    inflater, pieces, at = DECOMPRESSORS[method](), [], start
    if method == LZMA:
        # ZIP stores the properties after their length; the decompressor wants them before the (unknown) size.
        at += 4 + _number(data, start + 2, 2)
        inflater.decompress(bytes(data[start + 4:at]) + b"\xff" * 8)
    while not inflater.eof and at < len(data):
        pieces.append(inflater.decompress(data[at:at + READ_BYTES]))
        at = min(at + READ_BYTES, len(data))
    return b"".join(pieces), at - len(inflater.unused_data)


def salvaged(data: memoryview) -> Iterator[tuple[int, str, bytes]]:
    """Header position, name and bytes of each intact member.

    Ends where no local header follows, or after a damaged member whose header doesn't tell its length.
    """
    at = 0
    while data[at:at + 4] == LOCAL_HEADER and at + LOCAL_HEADER_SIZE <= len(data):
        offset, header = at, data[at:at + LOCAL_HEADER_SIZE]
        flags, method = _number(header, 6, 2), _number(header, 8, 2)
        named = at + LOCAL_HEADER_SIZE + _number(header, 26, 2)
        start = named + _number(header, 28, 2)
        stored, plain, wide = _sizes(header, data[named:start])
        follows = bool(flags & SIZES_FOLLOW)
        known = stored > 0 or not follows
        if start > len(data) or (known and start + stored > len(data)):
            return
        content = None
        try:
            if known and method == STORED or not (stored or follows):
                content, end = bytes(data[start:start + stored]), start + stored
            elif method == STORED:
                end = _stored_end(data, start, wide)
                content = bytes(data[start:end])
            else:
                content, end = _inflate(data[:start + stored] if known else data, start, method)
            expected = _number(header, 14, 4), stored, plain, end
            if follows:
                expected = _descriptor(data, end, wide)
            if flags & ENCRYPTED or (zlib.crc32(content), end - start, len(content)) != expected[:3]:
                content = None
            else:
                at = expected[3]
        except (KeyError, *READ_ERRORS):
            content = None
        if content is not None:
            yield offset, bytes(data[offset + LOCAL_HEADER_SIZE:named]).decode("utf-8" if flags & UTF8_NAME else "cp437", "replace"), content
        elif known:
            # The length is right even where the data is not. A descriptor may lie before the next header.
            end = start + stored
            gaps = (12, 16, 20, 24) if follows else (0,)
            at = next((end + gap for gap in gaps if data[end + gap:end + gap + 4] == LOCAL_HEADER), len(data))
        else:
            return


def _salvage(batches, schema):
    writer = BatchWriter(schema)
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            buffer = content.as_buffer() if content.is_valid else pa.py_buffer(b"")
            try:
                open_archive(buffer)
            except BadArchive:
                for offset, name, data in salvaged(memoryview(buffer)):
                    if not is_directory(name) and writer.add(len(data), path=path, header_offset=offset, member=name, size=len(data),
                                                             sha1=hashlib.sha1(data).hexdigest(), content=data):
                        yield writer.flush()
    last = writer.flush()
    if last is not None:
        yield last


def salvage_members(files: DataFrame, folder: str) -> DataFrame:
    """Write the intact members of those ``files`` that can't be opened as archives to ``folder``, with their bytes."""
    spark = files.sparkSession
    ensure_workers(spark)
    schema = to_arrow_schema(StructType.fromDDL(MEMBERS))
    with bounded_file_batches(spark):
        (files.select("path", "content").mapInArrow(lambda batches: _salvage(batches, schema), MEMBERS)
         .write.mode("errorifexists").parquet(folder))
    return spark.read.schema(MEMBERS).parquet(folder)


def mark_known(members: DataFrame, listing: DataFrame) -> DataFrame:
    """Add ``known``: whether ``listing`` has a member with the same ``sha1``."""
    elsewhere = listing.select("sha1").filter("sha1 is not null").distinct().withColumn("known", F.lit(True))
    return members.join(elsewhere, "sha1", "left").withColumn("known", F.coalesce("known", F.lit(False)))
