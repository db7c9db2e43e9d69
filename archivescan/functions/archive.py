"""Per-archive helpers that run inside scan tasks: open a ZIP held in memory,
read its members, and collect output rows into bounded Arrow batches."""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib

import pyarrow as pa

# Flush an output batch once it holds this many rows or bytes of payload, so a
# Python worker never holds an unbounded batch however large the archive.
MAX_BATCH_ROWS = 512
MAX_BATCH_BYTES = 32 * 1024 * 1024


class BadArchive(Exception):
    """The file is not a readable ZIP archive."""


class BadMember(Exception):
    """A member's bytes cannot be read back (CRC mismatch or corrupt stream)."""


# What zipfile raises for a member that is damaged, encrypted or compressed in an unknown way.
READ_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError, NotImplementedError, IndexError,
               lzma.LZMAError, struct.error)


def open_archive(buffer) -> zipfile.ZipFile:
    """Open a ZIP from an in-memory buffer (``bytes`` or a pyarrow ``Buffer``)."""
    source = pa.BufferReader(buffer) if isinstance(buffer, pa.Buffer) else pa.BufferReader(pa.py_buffer(buffer))
    try:
        return zipfile.ZipFile(source)
    except (zipfile.BadZipFile, zipfile.LargeZipFile, ValueError, EOFError, OSError, IndexError) as exc:
        raise BadArchive(str(exc) or type(exc).__name__) from exc


def members(archive: zipfile.ZipFile):
    """``(index, ZipInfo)`` for every central-directory entry, in directory order."""
    return enumerate(archive.infolist())


def read_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> bytes:
    try:
        return archive.read(info)
    except READ_ERRORS as exc:
        raise BadMember(str(exc) or type(exc).__name__) from exc


def is_directory(name: str) -> bool:
    return name.endswith("/")


class BatchWriter:
    """Collects rows column by column and emits ``pyarrow.RecordBatch`` objects
    of bounded row count and payload size."""

    def __init__(self, schema: pa.Schema, max_rows: int = MAX_BATCH_ROWS, max_bytes: int = MAX_BATCH_BYTES):
        self.schema = schema
        self.names = schema.names
        self.max_rows = max_rows
        self.max_bytes = max_bytes
        self._reset()

    def _reset(self):
        self.columns = {name: [] for name in self.names}
        self.rows = 0
        self.bytes = 0

    def add(self, size_hint: int = 0, **values):
        for name in self.names:
            self.columns[name].append(values.get(name))
        self.rows += 1
        self.bytes += size_hint
        return self.rows >= self.max_rows or self.bytes >= self.max_bytes

    def flush(self):
        if not self.rows:
            return None
        batch = pa.RecordBatch.from_pydict(self.columns, schema=self.schema)
        self._reset()
        return batch


LOCAL_HEADER_SIZE = 30
STORED, DEFLATED, BZIP2, LZMA = 0, 8, 12, 14


def raw_member(view, info: zipfile.ZipInfo) -> bytes:
    """The stored (still compressed) bytes of one member, sliced out of the archive buffer.

    Lets a large archive hand its members to other tasks without inflating
    them first; :func:`inflate_member` finishes the read there.
    """
    offset = info.header_offset
    header = bytes(view[offset : offset + LOCAL_HEADER_SIZE])
    if len(header) < LOCAL_HEADER_SIZE or header[:4] != b"PK\x03\x04":
        raise BadMember("missing local file header")
    name_length, extra_length = int.from_bytes(header[26:28], "little"), int.from_bytes(header[28:30], "little")
    start = offset + LOCAL_HEADER_SIZE + name_length + extra_length
    name = bytes(view[offset + LOCAL_HEADER_SIZE : offset + LOCAL_HEADER_SIZE + name_length])
    if name.decode("utf-8" if int.from_bytes(header[6:8], "little") & 0x800 else "cp437", "replace") != info.orig_filename:
        raise BadMember("file names in directory and header differ")
    data = bytes(view[start : start + info.compress_size])
    if len(data) != info.compress_size:
        raise BadMember("member data is truncated")
    return data


def inflate_member(raw: bytes, method: int, crc: int, flags: int = 0) -> bytes:
    """Decompress a member's stored bytes and check its CRC-32."""
    if flags & 0x1:
        raise BadMember("member is encrypted")
    try:
        if method == STORED:
            data = raw
        elif method == DEFLATED:
            inflater = zlib.decompressobj(-zlib.MAX_WBITS)
            data = inflater.decompress(raw) + inflater.flush()
        elif method == BZIP2:
            import bz2

            data = bz2.decompress(raw)
        elif method == LZMA:
            data = zipfile.LZMADecompressor().decompress(raw)
        else:
            raise BadMember(f"unsupported compression method {method}")
    except (zlib.error, lzma.LZMAError, struct.error, OSError, ValueError, EOFError) as exc:
        raise BadMember(str(exc) or type(exc).__name__) from exc
    if zlib.crc32(data) & 0xFFFFFFFF != crc:
        raise BadMember("Bad CRC-32")
    return data


def open_path(path: str):
    """A seekable file object for ``path`` on the local disk or a ``pyarrow.fs`` store.

    Plain paths and ``file:`` URIs are local; ``s3a://`` is read as ``s3://``;
    other URIs (``hdfs://``, ``gs://``, ``s3://``) go through
    ``pyarrow.fs.FileSystem.from_uri``. Only the byte ranges a reader asks for
    are fetched, so a ZIP's central directory and single members can be read
    without loading the archive.
    """
    from pyarrow import fs

    if path.startswith("s3a://"):
        path = "s3://" + path[len("s3a://"):]
    if "://" in path and not path.startswith("file://"):
        filesystem, inner = fs.FileSystem.from_uri(path)
    else:
        inner = path[len("file://"):] if path.startswith("file://") else path
        inner = inner[len("file:"):] if inner.startswith("file:") else inner
        filesystem = fs.LocalFileSystem()
    return filesystem.open_input_file(inner)


class _SeekableFile(io.RawIOBase):
    """A pyarrow file as a raw stream whose bad seeks raise ``OSError``, as
    ``zipfile`` expects when it probes before the start of a small file."""

    def __init__(self, handle):
        self._handle = handle

    def readable(self):
        return True

    def seekable(self):
        return True

    def seek(self, offset, whence=0):
        try:
            return self._handle.seek(offset, whence)
        except Exception as exc:
            raise OSError(str(exc)) from exc

    def tell(self):
        return self._handle.tell()

    def readinto(self, buffer):
        data = self._handle.read(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def close(self):
        self._handle.close()
        super().close()


def open_archive_at(path: str) -> zipfile.ZipFile:
    """Open a ZIP by path, reading only its central directory."""
    try:
        return zipfile.ZipFile(io.BufferedReader(_SeekableFile(open_path(path))))
    except (zipfile.BadZipFile, zipfile.LargeZipFile, ValueError, EOFError, OSError, IndexError) as exc:
        raise BadArchive(str(exc) or type(exc).__name__) from exc
