"""A tiny DICOM Part 10 writer for tests, independent of the reader under test.

Elements are given as (tag, vr, value bytes); sequences as (tag, "SQ", [items])
where each item is a list of elements. ``undefined=True`` encodes sequences
and items with undefined length and delimiters.
"""

from __future__ import annotations

import struct
import zlib

EXPLICIT_LE = "1.2.840.10008.1.2.1"
IMPLICIT_LE = "1.2.840.10008.1.2"
DEFLATED_LE = "1.2.840.10008.1.2.1.99"
EXPLICIT_BE = "1.2.840.10008.1.2.2"
JPEG_BASELINE = "1.2.840.10008.1.2.4.50"

LONG = {"OB", "OD", "OF", "OL", "OV", "OW", "SQ", "UC", "UN", "UR", "UT", "SV", "UV"}


def pad(value: bytes, vr: str) -> bytes:
    if len(value) % 2:
        value += b"\x00" if vr in ("UI", "OB", "UN") else b" "
    return value


def _tag(tag: int, little: bool) -> bytes:
    return struct.pack("<HH" if little else ">HH", tag >> 16, tag & 0xFFFF)


def encode(elements, explicit=True, little=True, undefined=False) -> bytes:
    out = b""
    u32 = "<I" if little else ">I"
    u16 = "<H" if little else ">H"
    for tag, vr, value in elements:
        if vr == "SQ":
            items = b""
            for item in value:
                body = encode(item, explicit, little, undefined)
                if undefined:
                    items += _tag(0xFFFEE000, little) + struct.pack(u32, 0xFFFFFFFF) + body
                    items += _tag(0xFFFEE00D, little) + struct.pack(u32, 0)
                else:
                    items += _tag(0xFFFEE000, little) + struct.pack(u32, len(body)) + body
            if undefined:
                items_len = 0xFFFFFFFF
                items += _tag(0xFFFEE0DD, little) + struct.pack(u32, 0)
            else:
                items_len = len(items)
            if explicit:
                out += _tag(tag, little) + b"SQ\x00\x00" + struct.pack(u32, items_len) + items
            else:
                out += _tag(tag, little) + struct.pack(u32, items_len) + items
            continue
        value = pad(value, vr)
        if explicit:
            if vr in LONG:
                out += _tag(tag, little) + vr.encode() + b"\x00\x00" + struct.pack(u32, len(value)) + value
            else:
                out += _tag(tag, little) + vr.encode() + struct.pack(u16, len(value)) + value
        else:
            out += _tag(tag, little) + struct.pack(u32, len(value)) + value
    return out


def encapsulated_pixels(fragments, explicit=True) -> bytes:
    """Pixel data (7FE0,0010) with undefined length: an empty offset table and fragments."""
    body = struct.pack("<HHI", 0xFFFE, 0xE000, 0)
    for fragment in fragments:
        body += struct.pack("<HHI", 0xFFFE, 0xE000, len(fragment)) + fragment
    header = struct.pack("<HH", 0x7FE0, 0x0010)
    header += (b"OB\x00\x00" if explicit else b"") + struct.pack("<I", 0xFFFFFFFF)
    return header + body + struct.pack("<HHI", 0xFFFE, 0xE0DD, 0)


def part10(dataset: bytes, syntax: str = EXPLICIT_LE, sop_uid: str = "1.2.3") -> bytes:
    """Preamble, ``DICM``, file meta group, then ``dataset`` (deflated for that syntax)."""
    meta_elements = [
        (0x00020001, "OB", b"\x00\x01"),
        (0x00020002, "UI", b"1.2.840.10008.5.1.4.1.1.7"),
        (0x00020003, "UI", sop_uid.encode()),
        (0x00020010, "UI", syntax.encode()),
    ]
    body = encode(meta_elements)
    group_length = encode([(0x00020000, "UL", struct.pack("<I", len(body)))])
    if syntax == DEFLATED_LE:
        compressor = zlib.compressobj(9, zlib.DEFLATED, -zlib.MAX_WBITS)
        dataset = compressor.compress(dataset) + compressor.flush()
    return b"\x00" * 128 + b"DICM" + group_length + body + dataset


def text(value: str, codec: str = "ascii") -> bytes:
    return value.encode(codec)


def us(*values: int, little: bool = True) -> bytes:
    return struct.pack(("<" if little else ">") + "H" * len(values), *values)
