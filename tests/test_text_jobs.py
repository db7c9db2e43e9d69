"""Zipped-text jobs against plain-Python expected results, plus hand-made edge cases."""

from __future__ import annotations

import collections

import pytest

from archivescan.operators import text_lines as text
from archivescan.operators.dicom_scan import BadInputError
from archivescan.plans import text_jobs
from tests import brute
from tests.conftest import listing, make_zip


@pytest.fixture(scope="module")
def files(sf001):
    rows = brute.listing_rows(f"{sf001}/text_archives.parquet")
    return [r for r in rows if brute.glob_match(r["path"], "*.zip")]


def test_lines_match_expected(spark, sf001, files):
    got = sorted(tuple(r) for r in text_jobs.zip_text_lines(spark, sf001).collect())
    assert got == sorted(brute.text_lines(files))


def test_member_stats_match_expected(spark, sf001, files):
    got = sorted(tuple(r) for r in text_jobs.zip_text_member_stats(spark, sf001).collect())
    assert got == sorted(brute.member_stats(files))


def test_bad_members_match_expected(spark, sf001, files):
    got = sorted(tuple(r) for r in text_jobs.zip_text_bad_members(spark, sf001).collect())
    want = brute.text_members(files)[1]
    assert got == sorted(want, key=lambda r: (r[0], r[1] if r[1] is not None else -1))


def test_tagged_lines_and_export(spark, sf001, files):
    want = collections.Counter(f"{a}, {m} {t}" for a, _, m, _, t in brute.text_lines(files))
    tagged = collections.Counter(r.line for r in text_jobs.zip_text_tagged_lines(spark, sf001).collect())
    assert tagged == want
    exported = collections.Counter(r.value for r in text_jobs.zip_text_export(spark, sf001).collect())
    assert exported == want


def test_roundtrip_keeps_every_line(spark, sf001, files):
    want = collections.Counter(t for *_, t in brute.text_lines(files))
    got = collections.Counter(r.value for r in text_jobs.zip_text_roundtrip(spark, sf001).collect())
    assert got == want


def test_duplicate_members(spark, sf001, files):
    groups = collections.defaultdict(list)
    for archive, _, name, data in brute.text_members(files)[0]:
        if data:
            groups[brute.sha1(data)].append(f"{archive}::{name}")
    want = {k: (len(v), sorted(v)) for k, v in groups.items() if len(v) > 1}
    got = {r.sha1: (r.copies, r.locations) for r in text_jobs.zip_text_duplicate_members(spark, sf001).collect()}
    assert got == want


def test_grep_is_literal_and_case_sensitive(spark, sf001, files):
    want = sorted(r for r in brute.text_lines(files) if "FINDINGS:" in r[4])
    got = sorted(tuple(r) for r in text_jobs.zip_text_grep(spark, sf001).collect())
    assert got == want


def test_single_archive_and_missing_archive(spark, sf001, files):
    archive = files[0]["path"]
    got = sorted(tuple(r) for r in text_jobs.zip_text_lines_single(spark, sf001, archive).collect())
    assert got == sorted(r for r in brute.text_lines(files) if r[0] == archive)
    with pytest.raises(FileNotFoundError):
        text_jobs.zip_text_lines_single(spark, sf001, "/landing/exports/none.zip")


# Made-up text members exercising line-end and encoding edge cases.
EDGE_MEMBERS = [
    ("crlf.txt", b"one\r\ntwo\r\n"),
    ("no_final_newline.txt", b"first\n\nlast"),
    ("bom.txt", "﻿header\nrow".encode("utf-8")),
    ("empty.txt", b""),
    ("blank.txt", b"  \n\t\r\n\n"),
    ("latin1.txt", "café\n".encode("latin-1")),
    ("dir/", b""),
    ("inner.zip", make_zip([("x.txt", b"nested\n")])),
    ("crlf.txt", b"duplicate name\n"),
]


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_edge_cases_against_expected(spark):
    data = make_zip(EDGE_MEMBERS)
    df = listing(spark, [("/x/a.zip", data), ("/x/broken.zip", b"not a zip")])
    scan = text.scan_text(df, chunk_bytes=8)
    rows = [{"path": "/x/a.zip", "content": data}, {"path": "/x/broken.zip", "content": b"not a zip"}]
    assert sorted(tuple(r) for r in text.chunk_lines(scan.chunks).collect()) == sorted(brute.text_lines(rows))
    assert sorted(tuple(r) for r in text.member_stats(scan.chunks).collect()) == sorted(brute.member_stats(rows))
    reasons = sorted((r.member or "", r.reason) for r in scan.rejections.collect())
    assert reasons == [("", "bad_archive"), ("inner.zip", "not_utf8"), ("latin1.txt", "not_utf8")]


def test_strict_policy_names_the_bad_archive(spark):
    df = listing(spark, [("/x/good.zip", make_zip([("a.txt", b"a\n")])), ("/x/bad.zip", b"junk")])
    with pytest.raises(Exception) as error:
        text.chunk_lines(text.scan_text(df, on_error="fail").chunks).collect()
    assert "/x/bad.zip" in str(error.value)
    good = listing(spark, [("/x/good.zip", make_zip([("a.txt", b"a\n")]))])
    assert [tuple(r) for r in text.chunk_lines(text.scan_text(good, on_error="fail").chunks).collect()] == \
        [("/x/good.zip", 0, "a.txt", 1, "a")]
    assert issubclass(BadInputError, RuntimeError)


def test_lines_do_not_depend_on_partitions(spark, sf001):
    files = text_jobs.text_files(spark, sf001)
    one = sorted(tuple(r) for r in text.read_lines(files, num_partitions=1).collect())
    many = sorted(tuple(r) for r in text.read_lines(files, num_partitions=5).collect())
    assert one == many


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_split_archives_give_the_same_lines(spark, sf001):
    files = text_jobs.text_files(spark, sf001)
    whole = text.scan_text(files, split_bytes=None)
    split = text.scan_text(files, split_bytes=1)
    assert sorted(tuple(r) for r in text.chunk_lines(split.chunks).collect()) == \
        sorted(tuple(r) for r in text.chunk_lines(whole.chunks).collect())
    assert sorted(tuple(r) for r in text.member_stats(split.chunks).collect()) == \
        sorted(tuple(r) for r in text.member_stats(whole.chunks).collect())
    key = lambda r: (r[0], r[1] if r[1] is not None else -1)
    assert sorted((tuple(r) for r in split.rejections.collect()), key=key) == \
        sorted((tuple(r) for r in whole.rejections.collect()), key=key)
    edge = listing(spark, [("/x/a.zip", make_zip(EDGE_MEMBERS))])
    assert sorted(tuple(r) for r in text.chunk_lines(text.scan_text(edge, split_bytes=1, chunk_bytes=8).chunks)
                  .collect()) == sorted(tuple(r) for r in text.chunk_lines(text.scan_text(edge).chunks).collect())


def test_keep_newline_rejoins_member_bytes(spark):
    members = [("a.txt", b"one\r\ntwo\n\nlast"), ("b.txt", b"x\n"), ("c.txt", b"")]
    df = listing(spark, [("/x/k.zip", make_zip(members))])
    for chunk_bytes in (4, 1 << 20):
        lines = text.chunk_lines(text.scan_text(df, chunk_bytes=chunk_bytes).chunks, keep_newline=True)
        rejoined = {}
        for row in lines.orderBy("member", "line_no").collect():
            rejoined[row.member] = rejoined.get(row.member, "") + row.text
        assert rejoined == {"a.txt": "one\r\ntwo\n\nlast", "b.txt": "x\n"}


def test_carriage_return_without_newline_is_text(spark):
    df = listing(spark, [("/x/r.zip", make_zip([("a.txt", b"one\r\ntwo\r")]))])
    rows = [tuple(r)[3:] for r in text.read_lines(df).orderBy("line_no").collect()]
    assert rows == [(1, "one"), (2, "two\r")]


def test_missing_root_is_an_error(spark, sf001):
    with pytest.raises(FileNotFoundError):
        text_jobs.strict_lines(text_jobs.text_files(spark, sf001), root="/landing/exports/none")
    with pytest.raises(FileNotFoundError):
        text_jobs.text_scan(spark, sf001, root="/landing/none")
    lines = text.chunk_lines(text_jobs.text_scan(spark, sf001, root="/landing/exports/weekly").chunks).collect()
    assert lines and all(r.archive.startswith("/landing/exports/weekly/") for r in lines)


def test_member_encodings(spark):
    # Deliberately broken encodings, made up for the test.
    members = [("ok", "gr\u00fc\u00df".encode()), ("empty", b""), ("bom", b"\xef\xbb\xbfa"), ("latin", b"ab\ngr\xfc\xdf\r\n\t\x0c"),
               ("control", b"a\x00\xff"), ("overlong", b"abc\xc0\xaf"), ("cut", "xy\u20ac".encode()[:-1]), ("surrogate", b"\xed\xa0\x80")]
    chunks = text.scan_text(listing(spark, [("/e/a.zip", make_zip(members))]), chunk_bytes=4).chunks
    got = [tuple(r)[2:] for r in text.member_encodings(chunks).orderBy("member_index").collect()]
    assert got == [("ok", "utf8", None), ("empty", "utf8", None), ("bom", "utf8", None), ("latin", "latin1", 5),
                   ("control", "neither", 2), ("overlong", "latin1", 3), ("cut", "neither", 2), ("surrogate", "neither", 0)]


def test_encoding_report_agrees_with_member_statistics(spark, sf001):
    valid = {(r.archive, r.member_index): r.utf8 for r in text_jobs.zip_text_member_stats(spark, sf001).collect()}
    report = text_jobs.zip_text_encoding_report(spark, sf001).collect()
    assert {(r.archive, r.member_index): r.encoding == "utf8" for r in report if r.source == "text_archives"} == valid
    assert all((r.bad_offset is None) == (r.encoding == "utf8") for r in report)
