"""Read the header of one DICOM Part 10 instance into the DICOM JSON model.

This is the per-instance helper that the scan tasks call; it never touches
Spark. It walks the element stream of explicit or implicit VR little endian,
deflated explicit VR little endian and explicit VR big endian datasets,
including sequences of defined and undefined length and encapsulated pixel
data, and renders every top-level element as PS3.18 Annex F describes:
``{"vr": ..., "Value": [...]}``, ``{"vr": ..., "InlineBinary": ...}`` or just
``{"vr": ...}`` for an empty element.

Pixel data is fingerprinted from its stored bytes before any tag is removed,
and removed tags are skipped before their values are decoded, so bulk data is
never converted to text.
"""

from __future__ import annotations

import base64
import hashlib
import json
import math
import struct
import zlib

# Transfer syntax UIDs (PS3.5 Section 10 and Annex A).
IMPLICIT_LE = "1.2.840.10008.1.2"
EXPLICIT_LE = "1.2.840.10008.1.2.1"
DEFLATED_LE = "1.2.840.10008.1.2.1.99"
EXPLICIT_BE = "1.2.840.10008.1.2.2"

PIXEL_DATA = 0x7FE00010
SPECIFIC_CHARACTER_SET = 0x00080005
UNDEFINED = 0xFFFFFFFF
ITEM = 0xFFFEE000
ITEM_END = 0xFFFEE00D
SEQUENCE_END = 0xFFFEE0DD

# Bulk tags removed from the metadata by default: overlay data, pixel data,
# VOI LUT sequence and LUT data.
DEFAULT_DROP_TAGS = ("60003000", "7FE00010", "00283010", "00283006")

# Explicit VRs encoded with two reserved bytes and a 32-bit length (PS3.5 7.1.2).
LONG_LENGTH_VRS = frozenset(
    {"OB", "OD", "OF", "OL", "OV", "OW", "SQ", "UC", "UN", "UR", "UT", "SV", "UV"}
)
BINARY_VRS = frozenset({"OB", "OD", "OF", "OL", "OV", "OW", "UN"})
# Text VRs decoded with the instance's character set; the rest are ASCII.
CHARSET_VRS = frozenset({"SH", "LO", "ST", "LT", "UT", "PN", "UC"})
# Text VRs holding one value that is never split on backslash.
SINGLE_TEXT_VRS = frozenset({"ST", "LT", "UT", "UR"})
NUMERIC_FORMATS = {
    "US": "H", "SS": "h", "UL": "I", "SL": "i",
    "FL": "f", "FD": "d", "SV": "q", "UV": "Q",
}

# Value representations of standard attributes (PS3.6 data dictionary), used
# when the dataset is implicit VR and therefore does not carry them.
STANDARD_VRS = {
    0x00080005: "CS", 0x00080008: "CS", 0x00080012: "DA", 0x00080013: "TM",
    0x00080016: "UI", 0x00080018: "UI", 0x00080020: "DA", 0x00080021: "DA",
    0x00080022: "DA", 0x00080023: "DA", 0x00080030: "TM", 0x00080031: "TM",
    0x00080032: "TM", 0x00080033: "TM", 0x00080050: "SH", 0x00080060: "CS",
    0x00080064: "CS", 0x00080070: "LO", 0x00080080: "LO", 0x00080090: "PN",
    0x00081010: "SH", 0x00081030: "LO", 0x0008103E: "LO", 0x00081090: "LO",
    0x00081140: "SQ", 0x00081150: "UI", 0x00081155: "UI", 0x00082111: "ST",
    0x00100010: "PN", 0x00100020: "LO", 0x00100030: "DA", 0x00100040: "CS",
    0x00101010: "AS", 0x00101020: "DS", 0x00101030: "DS", 0x00180015: "CS",
    0x00180050: "DS", 0x00180060: "DS", 0x00180088: "DS", 0x00181020: "LO",
    0x00185100: "CS", 0x0020000D: "UI", 0x0020000E: "UI", 0x00200010: "SH",
    0x00200011: "IS", 0x00200012: "IS", 0x00200013: "IS", 0x00200032: "DS",
    0x00200037: "DS", 0x00200052: "UI", 0x00201041: "DS", 0x00204000: "LT",
    0x00280002: "US", 0x00280004: "CS", 0x00280006: "US", 0x00280008: "IS",
    0x00280010: "US", 0x00280011: "US", 0x00280030: "DS", 0x00280100: "US",
    0x00280101: "US", 0x00280102: "US", 0x00280103: "US", 0x00281050: "DS",
    0x00281051: "DS", 0x00281052: "DS", 0x00281053: "DS", 0x00281054: "LO",
    0x00283002: "US", 0x00283003: "LO", 0x00283006: "US", 0x00283010: "SQ",
    0x60000010: "US", 0x60000011: "US", 0x60000040: "CS", 0x60000050: "SS",
    0x60000100: "US", 0x60000102: "US", 0x60003000: "OW", 0x7FE00010: "OW",
}

# Specific Character Set defined terms and the Python codecs that decode them
# (PS3.3 C.12.1.1.2); an absent value means the default repertoire.
CHARSET_CODECS = {
    "": "latin_1", "ISO_IR 6": "latin_1", "ISO 2022 IR 6": "latin_1",
    "ISO_IR 100": "latin_1", "ISO 2022 IR 100": "latin_1",
    "ISO_IR 101": "iso8859_2", "ISO 2022 IR 101": "iso8859_2",
    "ISO_IR 109": "iso8859_3", "ISO 2022 IR 109": "iso8859_3",
    "ISO_IR 110": "iso8859_4", "ISO 2022 IR 110": "iso8859_4",
    "ISO_IR 144": "iso8859_5", "ISO 2022 IR 144": "iso8859_5",
    "ISO_IR 127": "iso8859_6", "ISO 2022 IR 127": "iso8859_6",
    "ISO_IR 126": "iso8859_7", "ISO 2022 IR 126": "iso8859_7",
    "ISO_IR 138": "iso8859_8", "ISO 2022 IR 138": "iso8859_8",
    "ISO_IR 148": "iso8859_9", "ISO 2022 IR 148": "iso8859_9",
    "ISO_IR 203": "iso8859_15", "ISO 2022 IR 203": "iso8859_15",
    "ISO_IR 13": "shift_jis", "ISO 2022 IR 13": "shift_jis",
    "ISO_IR 166": "tis_620", "ISO 2022 IR 166": "tis_620",
    "ISO 2022 IR 87": "iso2022_jp", "ISO 2022 IR 159": "iso2022_jp_2",
    "ISO 2022 IR 149": "euc_kr", "ISO 2022 IR 58": "gb2312",
    "ISO_IR 192": "utf_8", "GB18030": "gb18030", "GBK": "gbk",
}

PAD = " \x00"


class NotDicom(ValueError):
    """The bytes are not a complete DICOM Part 10 instance."""


def tag_key(tag: int) -> str:
    return f"{tag:08X}"


def implicit_vr(tag: int, extra_vrs: dict | None) -> str:
    if extra_vrs and tag in extra_vrs:
        return extra_vrs[tag]
    vr = STANDARD_VRS.get(tag)
    if vr:
        return vr
    group, element = tag >> 16, tag & 0xFFFF
    if element == 0:
        return "UL"
    if group & 1 and 0x10 <= element <= 0xFF:
        return "LO"
    if group & 0xFF00 == 0x6000:
        return STANDARD_VRS.get(0x60000000 | element, "UN")
    return "UN"


def codec_for(value: bytes) -> str:
    terms = value.decode("latin_1").split("\\")
    first = terms[0].strip(PAD)
    if not first and len(terms) > 1:
        first = terms[1].strip(PAD)
    return CHARSET_CODECS.get(first, "latin_1")


def _number(text: str, integer: bool):
    try:
        return int(text)
    except ValueError:
        pass
    try:
        number = float(text)
    except ValueError:
        return text
    if not math.isfinite(number):
        return None
    if integer and number.is_integer():
        return int(number)
    return number


def _person_name(text: str):
    groups = text.split("=")
    name = {}
    for key, group in zip(("Alphabetic", "Ideographic", "Phonetic"), groups):
        group = group.strip(PAD)
        if group:
            name[key] = group
    return name or None


def element_json(vr: str, raw: bytes, codec: str, little: bool) -> dict:
    """Render one non-sequence element as a DICOM JSON model object."""
    out = {"vr": vr}
    if not raw:
        return out
    if vr in BINARY_VRS:
        out["InlineBinary"] = base64.b64encode(raw).decode("ascii")
        return out
    fmt = NUMERIC_FORMATS.get(vr)
    if fmt is not None:
        size = struct.calcsize(fmt)
        count = len(raw) // size
        values = list(struct.unpack(("<" if little else ">") + fmt * count, raw[: count * size]))
        if vr in ("FL", "FD"):
            values = [v if math.isfinite(v) else None for v in values]
        if values:
            out["Value"] = values
        return out
    if vr == "AT":
        count = len(raw) // 4
        pairs = struct.unpack(("<" if little else ">") + "HH" * count, raw[: count * 4])
        values = [f"{pairs[i]:04X}{pairs[i + 1]:04X}" for i in range(0, len(pairs), 2)]
        if values:
            out["Value"] = values
        return out
    text = raw.decode(codec if vr in CHARSET_VRS else "latin_1", errors="replace")
    if vr in SINGLE_TEXT_VRS:
        text = text.rstrip(PAD)
        if text:
            out["Value"] = [text]
        return out
    if not text.strip(PAD):
        return out
    parts = [part.strip(PAD) for part in text.split("\\")]
    if vr == "PN":
        values = [_person_name(part) if part else None for part in parts]
    elif vr in ("IS", "DS"):
        values = [_number(part, vr == "IS") if part else None for part in parts]
    else:
        values = [part or None for part in parts]
    out["Value"] = values
    return out


class DatasetReader:
    """Walks one dataset buffer; positions are offsets into ``buf``."""

    def __init__(self, buf: bytes, explicit: bool, little: bool, extra_vrs: dict | None):
        self.buf = buf
        self.explicit = explicit
        self.little = little
        self.extra_vrs = extra_vrs
        self.u16 = struct.Struct("<H" if little else ">H").unpack_from
        self.u32 = struct.Struct("<I" if little else ">I").unpack_from

    def render(self, vr: str, raw: bytes, codec: str) -> dict:
        """What the result holds for one non-sequence element."""
        return element_json(vr, raw, codec, self.little)

    def tag_at(self, pos: int) -> int:
        return (self.u16(self.buf, pos)[0] << 16) | self.u16(self.buf, pos + 2)[0]

    def header(self, pos: int, end: int):
        """Return (tag, vr, length, value offset) of the element at ``pos``."""
        if pos + 8 > end:
            raise NotDicom("dataset ends inside an element header")
        tag = self.tag_at(pos)
        if tag >> 16 == 0xFFFE:
            return tag, None, self.u32(self.buf, pos + 4)[0], pos + 8
        if self.explicit:
            vr = self.buf[pos + 4 : pos + 6].decode("latin_1")
            if vr in LONG_LENGTH_VRS:
                if pos + 12 > end:
                    raise NotDicom("dataset ends inside an element header")
                return tag, vr, self.u32(self.buf, pos + 8)[0], pos + 12
            if not vr.isalpha() or not vr.isupper():
                raise NotDicom(f"invalid VR at offset {pos}")
            return tag, vr, self.u16(self.buf, pos + 6)[0], pos + 8
        return tag, implicit_vr(tag, self.extra_vrs), self.u32(self.buf, pos + 4)[0], pos + 8

    def dataset(self, pos: int, end: int, codec: str, until_item_end: bool,
                drop: frozenset | None = None, top: dict | None = None):
        """Parse elements from ``pos``; returns (dict, next position)."""
        out = {}
        while pos < end:
            tag, vr, length, value = self.header(pos, end)
            if tag == ITEM_END:
                if until_item_end:
                    return out, value
                raise NotDicom("unexpected item delimiter")
            if tag >> 16 == 0xFFFE:
                raise NotDicom("unexpected item tag in dataset")
            if tag >> 16 == 0x0002:
                # File meta elements belong to the meta group only.
                pos = self._skip(tag, vr, length, value, end, codec)
                continue
            if tag == PIXEL_DATA and (top is not None or length == UNDEFINED):
                # An icon inside a sequence may be encapsulated too; only the instance's own pixels are kept apart.
                raw, pos = self._pixel_value(length, value, end)
                if top is not None:
                    top["pixels"], top["encapsulated"] = raw, length == UNDEFINED
                key = tag_key(tag)
                if drop is None or key not in drop:
                    if length == UNDEFINED:
                        out[key] = {"vr": vr or "OB", "InlineBinary": base64.b64encode(raw).decode("ascii")}
                    else:
                        out[key] = self.render(vr or "OW", raw, codec)
                continue
            key = tag_key(tag)
            if vr == "UN" and self.explicit and length != UNDEFINED:
                # A known attribute sent as UN keeps its value encoding (PS3.5 6.2.2),
                # so it is decoded with the dictionary's VR.
                known = implicit_vr(tag, self.extra_vrs)
                if known not in ("UN", "SQ"):
                    vr = known
            if vr == "SQ" or (length == UNDEFINED and vr == "UN"):
                if vr == "UN" and (self.explicit or not self.little):
                    # Unknown content of undefined length is always implicit VR little endian (PS3.5 6.2.2).
                    inner = type(self)(self.buf, explicit=False, little=True, extra_vrs=self.extra_vrs)
                    items, pos = inner._sequence(length, value, end, codec)
                else:
                    items, pos = self._sequence(length, value, end, codec)
                if drop is not None and key in drop:
                    continue
                out[key] = {"vr": "SQ", "Value": items} if items else {"vr": "SQ"}
                continue
            if length == UNDEFINED:
                raise NotDicom(f"undefined length on {vr} element {key}")
            stop = value + length
            if stop > end:
                raise NotDicom("dataset ends inside an element value")
            pos = stop
            if tag == SPECIFIC_CHARACTER_SET:
                codec = codec_for(self.buf[value:stop])
            if drop is not None and key in drop:
                continue
            out[key] = self.render(vr, self.buf[value:stop], codec)
        if until_item_end:
            raise NotDicom("item without delimiter")
        return out, pos

    def _skip(self, tag, vr, length, value, end, codec):
        if vr == "SQ" or length == UNDEFINED:
            _, pos = self._sequence(length, value, end, codec)
            return pos
        if value + length > end:
            raise NotDicom("dataset ends inside an element value")
        return value + length

    def _sequence(self, length: int, value: int, end: int, codec: str):
        items = []
        stop = end if length == UNDEFINED else value + length
        if stop > end:
            raise NotDicom("dataset ends inside a sequence")
        pos = value
        while pos < stop:
            tag, _, item_length, item_value = self.header(pos, stop)
            if tag == SEQUENCE_END:
                if length != UNDEFINED:
                    raise NotDicom("sequence delimiter in defined-length sequence")
                return items, item_value
            if tag != ITEM:
                raise NotDicom("expected a sequence item")
            if item_length == UNDEFINED:
                item, pos = self.dataset(item_value, stop, codec, until_item_end=True)
            else:
                item_stop = item_value + item_length
                if item_stop > stop:
                    raise NotDicom("dataset ends inside a sequence item")
                item, _ = self.dataset(item_value, item_stop, codec, until_item_end=False)
                pos = item_stop
            items.append(item)
        if length == UNDEFINED:
            raise NotDicom("sequence without delimiter")
        return items, pos

    def _pixel_value(self, length: int, value: int, end: int):
        """Stored pixel value: native bytes, or encapsulated items with their headers."""
        if length != UNDEFINED:
            stop = value + length
            if stop > end:
                raise NotDicom("dataset ends inside pixel data")
            return self.buf[value:stop], stop
        pos = value
        while True:
            if pos + 8 > end:
                raise NotDicom("dataset ends inside encapsulated pixel data")
            tag = self.tag_at(pos)
            item_length = self.u32(self.buf, pos + 4)[0]
            if tag == SEQUENCE_END:
                return self.buf[value:pos], pos + 8
            if tag != ITEM or item_length == UNDEFINED or pos + 8 + item_length > end:
                raise NotDicom("malformed encapsulated pixel data")
            pos += 8 + item_length


def _file_meta(data: bytes):
    """Parse the explicit VR little endian file meta group after ``DICM``."""
    if len(data) < 132 or data[128:132] != b"DICM":
        raise NotDicom("no DICM marker at offset 128")
    reader = DatasetReader(data, explicit=True, little=True, extra_vrs=None)
    pos = 132
    end = len(data)
    syntax = None
    seen = False
    while pos + 8 <= end and reader.tag_at(pos) >> 16 == 0x0002:
        tag, vr, length, value = reader.header(pos, end)
        if length == UNDEFINED or value + length > end:
            raise NotDicom("file meta group ends inside an element")
        if tag == 0x00020010:
            syntax = data[value : value + length].decode("latin_1").strip(PAD)
        seen = True
        pos = value + length
    if not seen:
        raise NotDicom("missing file meta group")
    return syntax or EXPLICIT_LE, pos


def read_dataset(data: bytes, drop_tags=DEFAULT_DROP_TAGS, extra_vrs: dict | None = None,
                 reader_class: type[DatasetReader] = DatasetReader):
    """Parse a Part 10 instance with a reader of ``reader_class``.

    Returns ``(elements, top, syntax)``: the dataset without group 0002 and ``drop_tags``, the
    transfer syntax, and of an instance with top-level pixel data its stored value as
    ``top["pixels"]`` and whether it is ``top["encapsulated"]``. Raises :class:`NotDicom` when
    the bytes lack the marker or the dataset ends inside an element.
    """
    syntax, pos = _file_meta(data)
    buf = data
    if syntax == DEFLATED_LE:
        try:
            inflater = zlib.decompressobj(-zlib.MAX_WBITS)
            buf = inflater.decompress(data[pos:]) + inflater.flush()
        except zlib.error as exc:
            raise NotDicom(f"deflated dataset does not inflate: {exc}") from exc
        if not inflater.eof:
            raise NotDicom("deflated dataset is truncated")
        pos = 0
    top: dict = {}
    reader = reader_class(buf, syntax != IMPLICIT_LE, syntax != EXPLICIT_BE, extra_vrs)
    try:
        elements, _ = reader.dataset(pos, len(buf), "latin_1", until_item_end=False, drop=frozenset(drop_tags), top=top)
    except struct.error as exc:
        raise NotDicom(f"dataset ends inside an element: {exc}") from exc
    return elements, top, syntax


def read_instance(data: bytes, drop_tags=DEFAULT_DROP_TAGS, extra_vrs: dict | None = None):
    """``(meta, pixel_hash)`` of a Part 10 instance: see :func:`read_dataset`.

    ``meta`` is the dataset in the DICOM JSON model and ``pixel_hash`` the hex SHA-1 of the
    stored value of top-level pixel data (``None`` when the instance has none).
    """
    meta, top, _ = read_dataset(data, drop_tags, extra_vrs)
    return meta, hashlib.sha1(top["pixels"]).hexdigest() if "pixels" in top else None


def normalise_tag_list(tags) -> tuple:
    """Trim and upper-case a caller's tag list; ``hash`` and ``pixel_hash`` keep their case."""
    if isinstance(tags, str):
        tags = tags.split(",")
    out = []
    for tag in tags:
        tag = tag.strip()
        if not tag:
            continue
        low = tag.lower()
        out.append(low if low in ("hash", "pixel_hash") else tag.upper())
    return tuple(out)


def instance_json(data: bytes, drop_tags=DEFAULT_DROP_TAGS, extra_vrs: dict | None = None):
    """Metadata JSON string of one instance, with ``hash`` and ``pixel_hash`` added.

    Returns ``(json_text, file_sha1, pixel_hash)``.
    """
    meta, pixel_hash = read_instance(data, drop_tags, extra_vrs)
    file_hash = hashlib.sha1(data).hexdigest()
    meta["hash"] = file_hash
    if pixel_hash is not None:
        meta["pixel_hash"] = pixel_hash
    for key in ("hash", "pixel_hash"):
        if key in drop_tags:
            meta.pop(key, None)
    text = json.dumps(meta, sort_keys=True, ensure_ascii=False, separators=(",", ":"), allow_nan=False)
    return text, file_hash, pixel_hash
