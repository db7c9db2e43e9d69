"""The DICOM header reader on hand-assembled instances, with literal expected JSON."""

from __future__ import annotations

import hashlib
import json
import struct

import pytest

from archivescan.functions.dicom import NotDicom, instance_json, normalise_tag_list, read_instance
from tests.dicom_bytes import (DEFLATED_LE, EXPLICIT_BE, EXPLICIT_LE, IMPLICIT_LE, JPEG_BASELINE, encapsulated_pixels,
                               encode, part10, us)

PIXELS = bytes(range(16))


# Made-up instances: the names, identifiers and dates below are invented for the tests.
def basic_elements(little=True):
    return [
        (0x00080005, "CS", b"ISO_IR 192"),
        (0x00080018, "UI", b"1.2.3.4"),
        (0x00080020, "DA", b"20260115"),
        (0x00080060, "CS", b"CT "),
        (0x00100010, "PN", "Doe^Jane=ドウ^ジェーン".encode("utf-8")),
        (0x00100020, "LO", b"  P001  "),
        (0x00100030, "DA", b""),
        (0x00180050, "DS", b"1.25"),
        (0x00200013, "IS", b"7 "),
        (0x00200032, "DS", b"-1.5\\2\\3.25"),
        (0x00280010, "US", us(4, little=little)),
        (0x00280011, "US", us(8, little=little)),
        (0x7FE00010, "OW", PIXELS),
    ]


EXPECTED_BASIC = {
    "00080005": {"vr": "CS", "Value": ["ISO_IR 192"]},
    "00080018": {"vr": "UI", "Value": ["1.2.3.4"]},
    "00080020": {"vr": "DA", "Value": ["20260115"]},
    "00080060": {"vr": "CS", "Value": ["CT"]},
    "00100010": {"vr": "PN", "Value": [{"Alphabetic": "Doe^Jane", "Ideographic": "ドウ^ジェーン"}]},
    "00100020": {"vr": "LO", "Value": ["P001"]},
    "00100030": {"vr": "DA"},
    "00180050": {"vr": "DS", "Value": [1.25]},
    "00200013": {"vr": "IS", "Value": [7]},
    "00200032": {"vr": "DS", "Value": [-1.5, 2, 3.25]},
    "00280010": {"vr": "US", "Value": [4]},
    "00280011": {"vr": "US", "Value": [8]},
}


@pytest.mark.parametrize("syntax, explicit, little", [
    (EXPLICIT_LE, True, True),
    (IMPLICIT_LE, False, True),
    (DEFLATED_LE, True, True),
    (EXPLICIT_BE, True, False),
])
def test_transfer_syntaxes_give_the_same_json_and_pixel_hash(syntax, explicit, little):
    data = part10(encode(basic_elements(little), explicit=explicit, little=little), syntax)
    meta, pixel_hash = read_instance(data)
    assert meta == EXPECTED_BASIC
    assert pixel_hash == hashlib.sha1(PIXELS).hexdigest()


def test_instance_json_adds_hashes_and_sorts_keys():
    data = part10(encode(basic_elements()))
    text, file_hash, pixel_hash = instance_json(data)
    meta = json.loads(text)
    assert file_hash == hashlib.sha1(data).hexdigest()
    assert meta["hash"] == file_hash
    assert meta["pixel_hash"] == hashlib.sha1(PIXELS).hexdigest()
    assert "7FE00010" not in meta
    assert list(meta) == sorted(meta)
    assert text == json.dumps(meta, sort_keys=True, ensure_ascii=False, separators=(",", ":"))


def test_default_filter_removes_bulk_tags_but_keeps_nested_ones():
    lut_item = [(0x00283002, "US", us(2, 0, 16)), (0x00283006, "US", us(1, 2))]
    elements = [
        (0x00081140, "SQ", [[(0x00081155, "UI", b"9.8.7"), (0x60003000, "OW", b"\x00\x00")]]),
        (0x00283010, "SQ", [lut_item]),
        (0x60003000, "OW", b"\x00\x00\x00\x00"),
    ]
    meta, pixel_hash = read_instance(part10(encode(elements)))
    assert pixel_hash is None
    assert set(meta) == {"00081140"}
    item = meta["00081140"]["Value"][0]
    assert item["00081155"] == {"vr": "UI", "Value": ["9.8.7"]}
    assert item["60003000"] == {"vr": "OW", "InlineBinary": "AAA="}


@pytest.mark.parametrize("undefined", [False, True])
@pytest.mark.parametrize("explicit", [False, True])
def test_sequences_of_defined_and_undefined_length(undefined, explicit):
    elements = [(0x00081140, "SQ", [[(0x00081150, "UI", b"1.2"), (0x00081155, "UI", b"3.4")],
                                    [(0x00081155, "UI", b"5.6")]]),
                (0x00100020, "LO", b"X")]
    syntax = EXPLICIT_LE if explicit else IMPLICIT_LE
    meta, _ = read_instance(part10(encode(elements, explicit=explicit, undefined=undefined), syntax))
    assert meta == {
        "00081140": {"vr": "SQ", "Value": [
            {"00081150": {"vr": "UI", "Value": ["1.2"]}, "00081155": {"vr": "UI", "Value": ["3.4"]}},
            {"00081155": {"vr": "UI", "Value": ["5.6"]}},
        ]},
        "00100020": {"vr": "LO", "Value": ["X"]},
    }


def test_encapsulated_pixels_hash_the_stored_fragments_with_item_headers():
    fragments = [b"\xff\xd8abcd", b"ef\xff\xd9"]
    pixels = encapsulated_pixels(fragments)
    data = part10(encode([(0x00080060, "CS", b"OT")]) + pixels, JPEG_BASELINE)
    meta, pixel_hash = read_instance(data)
    stored = pixels[12:-8]
    assert pixel_hash == hashlib.sha1(stored).hexdigest()
    assert meta == {"00080060": {"vr": "CS", "Value": ["OT"]}}


def test_character_sets():
    latin = [(0x00080005, "CS", b"ISO_IR 100"), (0x00100010, "PN", "Müller^Zoë".encode("latin-1"))]
    meta, _ = read_instance(part10(encode(latin)))
    assert meta["00100010"]["Value"] == [{"Alphabetic": "Müller^Zoë"}]
    plain = [(0x00100010, "PN", b"Smith^John")]
    meta, _ = read_instance(part10(encode(plain)))
    assert meta["00100010"]["Value"] == [{"Alphabetic": "Smith^John"}]


def test_value_shapes_by_vr():
    elements = [
        (0x00080008, "CS", b"ORIGINAL\\\\AXIAL"),
        (0x00091001, "UN", b"\x01\x02"),
        (0x00200010, "SH", b" "),
        (0x00204000, "LT", b"  line one\\two  "),
        (0x00280030, "DS", b"0.5\\0.25"),
        (0x00280106, "SS", struct.pack("<hh", -3, 4)),
        (0x00281052, "FD", struct.pack("<d", float("nan"))),
        (0x00209165, "AT", struct.pack("<HH", 0x0010, 0x0020)),
    ]
    meta, _ = read_instance(part10(encode(elements)))
    assert meta == {
        "00080008": {"vr": "CS", "Value": ["ORIGINAL", None, "AXIAL"]},
        "00091001": {"vr": "UN", "InlineBinary": "AQI="},
        "00200010": {"vr": "SH"},
        "00204000": {"vr": "LT", "Value": ["  line one\\two"]},
        "00280030": {"vr": "DS", "Value": [0.5, 0.25]},
        "00280106": {"vr": "SS", "Value": [-3, 4]},
        "00281052": {"vr": "FD", "Value": [None]},
        "00209165": {"vr": "AT", "Value": ["00100020"]},
    }


def test_implicit_vr_private_tags_and_unknown_tags():
    elements = [(0x00090010, "LO", b"ACME 1.0"), (0x00091001, "UN", b"ab"), (0x00111234, "UN", b"cd")]
    meta, _ = read_instance(part10(encode(elements, explicit=False), IMPLICIT_LE))
    assert meta["00090010"] == {"vr": "LO", "Value": ["ACME 1.0"]}
    assert meta["00091001"] == {"vr": "UN", "InlineBinary": "YWI="}
    assert meta["00111234"] == {"vr": "UN", "InlineBinary": "Y2Q="}


def test_rejects_missing_marker_and_truncation():
    with pytest.raises(NotDicom):
        read_instance(b"")
    with pytest.raises(NotDicom):
        read_instance(b"\x00" * 128 + b"XXXX" + b"\x00" * 20)
    whole = part10(encode(basic_elements()))
    with pytest.raises(NotDicom):
        read_instance(whole[:-5])
    with pytest.raises(NotDicom):
        read_instance(b"\x00" * 128 + b"DICM")
    deflated = part10(encode(basic_elements()), DEFLATED_LE)
    with pytest.raises(NotDicom):
        read_instance(deflated[:-10])


def test_custom_filter_list_is_trimmed_and_case_folded():
    assert normalise_tag_list(" 7fe00010, 00100010,00100030 ,hash") == ("7FE00010", "00100010", "00100030", "hash")
    data = part10(encode(basic_elements()))
    text, _, pixel_hash = instance_json(data, normalise_tag_list(" 7fe00010, 00100010,00100030 ,hash"))
    meta = json.loads(text)
    assert "hash" not in meta and "00100010" not in meta and "00100030" not in meta
    assert meta["pixel_hash"] == pixel_hash
    text, _, _ = instance_json(data, ())
    assert "7FE00010" in json.loads(text)


def test_known_attribute_sent_as_un_keeps_its_vr():
    elements = [(0x00100020, "UN", b"P7"), (0x00280010, "UN", us(16)), (0x00091001, "UN", b"xy")]
    meta, _ = read_instance(part10(encode(elements)))
    assert meta["00100020"] == {"vr": "LO", "Value": ["P7"]}
    assert meta["00280010"] == {"vr": "US", "Value": [16]}
    assert meta["00091001"] == {"vr": "UN", "InlineBinary": "eHk="}
