"""Frames, header elements, shareable copies and merged tables, on hand-made instances and whole tables."""

from __future__ import annotations

import functools
import hashlib
import json
import struct
from collections import Counter

import pytest
from archivescan.operators import sinks
from archivescan.operators.commit_log import read_commits
from archivescan.operators.packages import read_packages, write_packages
from archivescan.session import stage_path
from tests.dicom_bytes import encode, part10, text, us

IMPLICIT, JPEG = "1.2.840.10008.1.2", "1.2.840.10008.1.2.4.50"


def header(frames, rows=2, columns=3, bits=16):
    count = [] if frames is None else [(0x00280008, "IS", text(str(frames)))]
    return encode([(0x00280002, "US", us(1)), *count, (0x00280010, "US", us(rows)), (0x00280011, "US", us(columns)),
                   (0x00280100, "US", us(bits))])


def plain(frames, pixels, **size):
    return part10(header(frames, **size) + encode([(0x7FE00010, "OB", pixels)]))


def item(value):
    return struct.pack("<HHI", 0xFFFE, 0xE000, len(value)) + value


def compressed(frames, fragments, offsets=()):
    pixels = struct.pack("<HH2sHI", 0x7FE0, 0x0010, b"OB", 0, 0xFFFFFFFF) + item(struct.pack(f"<{len(offsets)}I", *offsets))
    return part10(header(frames) + pixels + b"".join(map(item, fragments)) + struct.pack("<HHI", 0xFFFE, 0xE0DD, 0), JPEG)


def test_packages_stream_members_in_order(spark):
    rows = [(f"{study}.zip", f"{number:04}.dcm", bytes([study]) * 40_000) for study in range(3) for number in range(100)]
    members = spark.createDataFrame(rows, "archive string, member string, content binary").repartition(5)
    folder = stage_path(spark, "streamed")
    archives = write_packages(members, folder)
    found = read_packages(spark, archives, folder).collect()
    assert Counter(map(tuple, found)) == Counter((archive, member, 40_000, hashlib.sha1(data).hexdigest()) for archive, member, data in rows)
    assert [r.member for r in found if r.archive == "1.zip"] == sorted(member for archive, member, _ in rows if archive == "1.zip")


def test_merging_widens_types_or_changes_nothing(spark):
    write = functools.partial(sinks.merge_table, name="merge_test", path=stage_path(spark, "merge"))
    write(spark.createDataFrame([(1, "a")], "id int, Name string"), mode="append")
    write(spark.createDataFrame([("b", 1 << 40, 0.5)], "NAME string, id long, extra double"), mode="append")
    assert sorted(map(tuple, spark.table("merge_test").collect())) == [(1, "a", None), (1 << 40, "b", 0.5)]
    for mode in ("append", "overwrite"):
        with pytest.raises(TypeError):
            write(spark.createDataFrame([(b"x",)], "id binary"), mode=mode)
    assert spark.table("merge_test").count() == 2
    write(spark.createDataFrame([(3,)], "id short"), mode="overwrite")
    assert list(map(tuple, spark.table("merge_test").collect())) == [(3, None, None)]
    sinks.drop_table(spark, "merge_test")
