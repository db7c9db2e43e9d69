"""Property tests: random inputs against direct Python statements of the result."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from archivescan.functions.dicom import read_instance
from archivescan.operators import text_lines as text
from tests import brute
from tests.conftest import listing, make_zip
from tests.dicom_bytes import IMPLICIT_LE, encode, part10

LINE_TEXT = st.text(alphabet=st.sampled_from(list("ab \t\r\né日﻿")), max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(members=st.lists(LINE_TEXT, min_size=1, max_size=8), chunk_bytes=st.integers(min_value=1, max_value=64))
def test_lines_equal_python_split_and_rejoin(spark, members, chunk_bytes):
    data = [(f"m{i}.txt", body.encode("utf-8")) for i, body in enumerate(members)]
    archive = make_zip(data)
    scan = text.scan_text(listing(spark, [("/p/a.zip", archive)]), chunk_bytes=chunk_bytes)
    got = sorted(tuple(r) for r in text.chunk_lines(scan.chunks).collect())
    assert got == sorted(brute.text_lines([{"path": "/p/a.zip", "content": archive}]))
    kept = text.chunk_lines(scan.chunks, keep_newline=True).orderBy("member_index", "line_no").collect()
    rejoined = collections.defaultdict(str)
    for row in kept:
        rejoined[row.member] += row.text
    assert dict(rejoined) == {name: body.decode("utf-8") for name, body in data if body}


PADDED = st.text(alphabet=st.sampled_from(list("AZaz09 .-^é")), max_size=30)


@settings(max_examples=200, deadline=None)
@given(value=PADDED, implicit=st.booleans())
def test_text_values_come_back_trimmed(value, implicit):
    raw = value.encode("utf-8")
    elements = [(0x00080005, "CS", b"ISO_IR 192"), (0x00100020, "LO", raw), (0x00081030, "LO", raw)]
    syntax = IMPLICIT_LE if implicit else "1.2.840.10008.1.2.1"
    meta, _ = read_instance(part10(encode(elements, explicit=not implicit), syntax))
    expected = value.strip(" \x00")
    element = meta["00100020"]
    if expected:
        assert element == {"vr": "LO", "Value": [expected]}
    else:
        assert element == {"vr": "LO"}
    assert meta["00081030"] == element
