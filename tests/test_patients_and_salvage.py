"""Patient histories, files of a cohort, and members of damaged archives. All patients are made up."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import random
import zipfile

import pytest

from archivescan.operators.patients import fetch_members, imaged_by_all, patient_history
from archivescan.operators.salvage import mark_known, salvage_members, salvaged
from tests.conftest import listing, make_zip

DETAILS = "rowid long, path string, modification_time timestamp, patient_id string, patient_name string, birth_date date, sex string"


def expected_history(rows):
    """The periods by going through each patient's rows in order."""
    periods = []
    for patient in sorted({row[3] for row in rows}):
        seen, now = set(), (None, None, None)
        mine = []
        for rowid, path, time, _, *said in sorted((row for row in rows if row[3] == patient), key=lambda row: (row[2], row[1], row[0])):
            if time in seen:
                continue
            seen.add(time)
            then, now = now, tuple(new if new is not None else old for new, old in zip(said, now))
            if not mine or now != then:
                mine.append([patient, *now, time, None])
        for period, following in zip(mine, mine[1:]):
            period[5] = following[4]
        periods += map(tuple, mine)
    return periods


def test_history_equals_a_walk_through_the_rows(spark):
    draw = random.Random(3)
    start = dt.datetime(2026, 1, 1)
    rows = [(number, draw.choice("abc"), start + dt.timedelta(days=draw.randrange(12)), draw.choice("PQR"), draw.choice(["Doe^A", "Doe^B", None]),
             draw.choice([dt.date(1980, 1, 1), None]), draw.choice(["F", "O", None])) for number in range(120)]
    rows.append((500, "z", start, "only nulls", None, None, None))
    got = patient_history(spark.createDataFrame(rows, DETAILS)).collect()
    key = lambda row: (row[0], row[4])
    assert sorted(map(tuple, got), key=key) == sorted(expected_history(rows), key=key)
    assert patient_history(spark.createDataFrame([], DETAILS)).collect() == []


def metadata(rowid, path, patient, modality, content):
    import json

    header = {"00100020": {"vr": "LO", "Value": [patient]}, "00080060": {"vr": "CS", "Value": [modality]}}
    return rowid, path, json.dumps(header | {"hash": hashlib.sha1(content).hexdigest()})


def test_cohort_files_come_from_their_archives_only(spark, tmp_path):
    files = listing(spark, [("/a.zip", make_zip([("x.dcm", b"one"), ("x.dcm", b"two"), ("x.dcm", b"two"), ("y.dcm", b"other")])),
                            ("/b.zip", make_zip([("z.dcm", b"three")])), ("/c.zip", b"not an archive, so opening it would fail")])
    table = spark.createDataFrame([metadata(1, "/a.zip::x.dcm", "P", "US", b"one"), metadata(2, "/a.zip::x.dcm", "P ", "CT", b"two"),
                                   metadata(3, "/a.zip::x.dcm", "P", "CT", b"two"), metadata(4, "/b.zip::z.dcm", "P", "MR", b"three"),
                                   metadata(5, "/a.zip::y.dcm", "Q", "US", b"other"), metadata(6, "/c.zip::w.dcm", "p", "MR", b"")],
                                  "rowid long, path string, meta string")
    wanted = imaged_by_all(table, ("US", "MR"))
    assert sorted(row.rowid for row in wanted.collect()) == [1, 2, 3, 4]
    fetched = fetch_members(files, wanted, str(tmp_path / "files")).collect()
    assert sorted((row.path, bytes(row.content), row.length) for row in fetched) == [
        ("/a.zip::x.dcm", b"one", 3), ("/a.zip::x.dcm", b"two", 3), ("/b.zip::z.dcm", b"three", 5)]
    assert fetch_members(files, imaged_by_all(table, ("US", "XA")), str(tmp_path / "none")).count() == 0


class Pipe(io.BytesIO):
    """A target that can't go back, so sizes and checksums follow each member's data."""

    def seekable(self):
        return False

    def seek(self, *_):
        raise io.UnsupportedOperation

    def tell(self):
        raise io.UnsupportedOperation


@pytest.mark.parametrize("piped", [False, True])
@pytest.mark.parametrize("compression", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA])
def test_every_cut_gives_the_members_before_it(compression, piped):
    members = [("a/", b""), ("a/one.dcm", b"first " * 50), ("nested.zip", make_zip([("in.txt", b"inside")])), ("empty", b""),
               ("ünï.txt", bytes(range(256))), ("a/one.dcm", b"again")]
    target = Pipe() if piped else io.BytesIO()
    with zipfile.ZipFile(target, "w", compression) as archive:
        for name, data in members:
            archive.writestr(name, data)
    whole = target.getvalue()
    offsets = [info.header_offset for info in zipfile.ZipFile(io.BytesIO(whole)).infolist()]
    directory = whole.index(b"PK\x01\x02", offsets[-1])
    everything = [(offset, *member) for offset, member in zip(offsets, members)]
    for cut in range(0, len(whole), 7):
        ends = [*offsets[1:], directory]
        assert list(salvaged(memoryview(whole[:cut]))) == [member for member, end in zip(everything, ends) if end <= cut]


def test_damaged_members_are_left_out(spark, tmp_path):
    whole = make_zip([("one", b"1" * 40), ("two", b"2" * 40), ("three", b"3" * 40)], zipfile.ZIP_STORED)
    damaged = bytearray(whole[:whole.index(b"PK\x01\x02")])
    damaged[damaged.index(b"2" * 40)] ^= 1
    files = listing(spark, [("/cut.zip", bytes(damaged)), ("/good.zip", make_zip([("copy", b"3" * 40)])), ("/page.zip", b"<html>"), ("/empty.zip", b"")])
    members = salvage_members(files, str(tmp_path / "salvaged"))
    readable = spark.createDataFrame([(hashlib.sha1(b"3" * 40).hexdigest(),), (None,)], "sha1 string")
    rows = mark_known(members, readable).collect()
    assert sorted((row.path, row.member, bytes(row.content), row.known) for row in rows) == [
        ("/cut.zip", "one", b"1" * 40, False), ("/cut.zip", "three", b"3" * 40, True)]
