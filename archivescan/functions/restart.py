"""Restart points inside compressed ZIP members.

A deflate stream can be taken up again at the start of any of its blocks by whoever knows the
bit position and the 32 KB of text before it. Python's ``zlib`` module offers neither, so this
module calls the library behind it directly, through :mod:`ctypes`.
"""

from __future__ import annotations

import ctypes
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from archivescan.functions.archive import DEFLATED, LOCAL_HEADER_SIZE, BadMember

READ_BYTES = 256 * 1024
WINDOW_BYTES = 32 * 1024
# Values of zlib.h.
Z_OK, Z_STREAM_END, Z_BUF_ERROR = 0, 1, -5
Z_BLOCK = 5
AFTER_BLOCK, IN_LAST_BLOCK, UNUSED_BITS = 128, 64, 7


class _Stream(ctypes.Structure):
    _fields_ = [("next_in", ctypes.c_void_p), ("avail_in", ctypes.c_uint), ("total_in", ctypes.c_ulong),
                ("next_out", ctypes.c_void_p), ("avail_out", ctypes.c_uint), ("total_out", ctypes.c_ulong),
                ("msg", ctypes.c_char_p), ("state", ctypes.c_void_p), ("zalloc", ctypes.c_void_p),
                ("zfree", ctypes.c_void_p), ("opaque", ctypes.c_void_p), ("data_type", ctypes.c_int),
                ("adler", ctypes.c_ulong), ("reserved", ctypes.c_ulong)]


def _library():
    """The zlib that Python itself uses, whether its module is a file of its own or built in."""
    library = ctypes.CDLL(getattr(zlib, "__file__", None))
    library.zlibVersion.restype = ctypes.c_char_p
    return library


@dataclass(frozen=True)
class Restart:
    """Where reading can start: ``position`` in the file, ``bits`` left of the byte before it, ``offset`` in the text."""

    position: int
    bits: int = 0
    offset: int = 0
    window: bytes = b""


def member_start(handle, info: zipfile.ZipInfo) -> int:
    """Position in the file of the first stored byte of a member."""
    handle.seek(info.header_offset)
    header = handle.read(LOCAL_HEADER_SIZE)
    if len(header) < LOCAL_HEADER_SIZE or header[:4] != b"PK\x03\x04":
        raise BadMember("missing local file header")
    return (info.header_offset + LOCAL_HEADER_SIZE + int.from_bytes(header[26:28], "little")
            + int.from_bytes(header[28:30], "little"))


def inflate_from(handle, restart: Restart) -> Iterator[tuple[Restart, bytes]]:
    """The text from a restart point to the end of its deflate stream, in pieces of at most ``READ_BYTES``.

    With each piece comes the last restart point at or before it.
    """
    library = _library()
    stream = _Stream()
    target = ctypes.byref(stream)
    if library.inflateInit2_(target, -zlib.MAX_WBITS, library.zlibVersion(), ctypes.sizeof(stream)) != Z_OK:
        raise MemoryError("no memory for a decompressor")
    try:
        handle.seek(restart.position - (restart.bits > 0))
        if restart.bits:
            library.inflatePrime(target, restart.bits, handle.read(1)[0] >> (8 - restart.bits))
        if restart.window:
            library.inflateSetDictionary(target, restart.window, len(restart.window))
        output = ctypes.create_string_buffer(READ_BYTES)
        window, length = ctypes.create_string_buffer(WINDOW_BYTES), ctypes.c_uint()
        position, offset, status = restart.position, restart.offset, Z_OK
        while status != Z_STREAM_END:
            source = handle.read(READ_BYTES)
            if not source:
                raise BadMember("member data is truncated")
            data = ctypes.create_string_buffer(source, len(source))
            stream.next_in, stream.avail_in = ctypes.addressof(data), len(source)
            full = False
            while status != Z_STREAM_END and (stream.avail_in or full):
                stream.next_out, stream.avail_out = ctypes.addressof(output), READ_BYTES
                status = library.inflate(target, Z_BLOCK)
                if status not in (Z_OK, Z_STREAM_END, Z_BUF_ERROR):
                    raise BadMember((stream.msg or b"corrupt deflate stream").decode())
                size = READ_BYTES - stream.avail_out
                full = stream.avail_out == 0
                if size:
                    yield restart, output.raw[:size] if full else ctypes.string_at(output, size)
                    offset += size
                if stream.data_type & AFTER_BLOCK and not stream.data_type & IN_LAST_BLOCK:
                    library.inflateGetDictionary(target, window, ctypes.byref(length))
                    restart = Restart(position + len(source) - stream.avail_in, stream.data_type & UNUSED_BITS, offset,
                                      ctypes.string_at(window, length.value))
            position += len(source)
    finally:
        library.inflateEnd(target)


def member_text(archive: zipfile.ZipFile, info: zipfile.ZipInfo, handle) -> Iterator[tuple[Restart, bytes]]:
    """A whole member in pieces, each with a restart point. Only deflated members have more than the first one."""
    first = Restart(member_start(handle, info))
    if info.compress_type == DEFLATED:
        yield from inflate_from(handle, first)
        return
    with archive.open(info) as member:
        while piece := member.read(READ_BYTES):
            yield first, piece
