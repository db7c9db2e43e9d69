"""Scan edge cases on hand-made archives, connected components, and streaming restarts."""

from __future__ import annotations

import collections
import datetime as dt
import json
import random
import tempfile

import pytest

from archivescan.operators.archives import expand_members
from archivescan.operators.components import connected_components, star_edges
from archivescan.operators.dicom_scan import ingest_rows, scan_dicom, spread
from archivescan.session import stage_path
from archivescan.streaming import  text_stream
from tests.conftest import listing, make_zip
from tests.dicom_bytes import IMPLICIT_LE, encode, part10


# Made-up DICOM instances and archives, built for the tests.
def instance(uid: str, modality: bytes = b"CT", implicit: bool = False) -> bytes:
    elements = [(0x00080018, "UI", uid.encode()), (0x00080060, "CS", modality), (0x7FE00010, "OW", b"px" * 4)]
    if implicit:
        return part10(encode(elements, explicit=False), IMPLICIT_LE, uid)
    return part10(encode(elements), sop_uid=uid)


def bad_crc_zip() -> bytes:
    data = bytearray(make_zip([("IM1.dcm", instance("9.9"))], compression=0))
    position = data.find(b"DICM")
    data[position] ^= 0xFF
    return bytes(data)


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_member_selection_and_rejections(spark):
    archive = make_zip([("a/IM1.dcm", instance("1.1")), ("a/IM1.dcm", instance("1.1")), ("B.DCM", instance("1.2", implicit=True)),
                        ("dir/", b""), ("notes.txt", b"n"), ("inner.zip", make_zip([("x.dcm", instance("1.3"))])),
                        ("__MACOSX/._B.DCM", b"\x00\x05\x16\x07")])
    files = listing(spark, [("/t/a.zip", archive), ("/t/empty.zip", make_zip([])), ("/t/crc.zip", bad_crc_zip()),
                            ("/t/junk.zip", b"<html>error</html>"), ("/t/x.DCM", instance("2.1"))])
    scan = scan_dicom(files)
    rows = [(r.rowid, r.path) for r in scan.instances.orderBy("rowid").collect()]
    assert rows == [(1, "/t/a.zip::a/IM1.dcm"), (2, "/t/a.zip::a/IM1.dcm"), (3, "/t/a.zip::B.DCM"),
                    (4, "/t/x.DCM")]
    rejected = sorted((r.path, r.member or "", r.reason) for r in scan.rejections.collect())
    assert rejected == [("/t/a.zip", "__MACOSX/._B.DCM", "not_dicom"), ("/t/crc.zip", "IM1.dcm", "bad_member"),
                        ("/t/junk.zip", "", "bad_archive")]
    members = {(r.archive, r.member_index): (r.member, r.is_dir, r.sha1 is None) for r in expand_members(files).collect()}
    assert members[("/t/a.zip", 3)] == ("dir/", True, False)
    assert members[("/t/crc.zip", 0)] == ("IM1.dcm", False, True)
    assert not any(a == "/t/junk.zip" for a, _ in members)


def test_fail_policy_names_the_file(spark):
    files = listing(spark, [("/t/good.zip", make_zip([("1.dcm", instance("1"))])), ("/t/crc.zip", bad_crc_zip())])
    with pytest.raises(Exception) as error:
        scan_dicom(files, on_error="fail")
    assert "/t/crc.zip" in str(error.value)
    with pytest.raises(ValueError):
        scan_dicom(files, num_partitions=0)


def test_rowids_do_not_depend_on_partitioning(spark):
    rng = random.Random(7)
    entries, expected = [], []
    for a in range(23):
        names = [f"{m:03d}.dcm" for m in range(rng.randint(0, 6))]
        path = f"/t/{rng.choice('xyz')}/{a:03d}.zip"
        entries.append((path, make_zip([(n, instance(f"{a}.{n[:3]}")) for n in names])))
        expected.extend(f"{path}::{n}" for n in names)
    expected.sort(key=lambda p: (p.split("::")[0], p.split("::")[1]))
    files = listing(spark, entries)
    results = [sorted(tuple(r) for r in ingest_rows(scan_dicom(files, num_partitions=n)).collect())
               for n in (1, 4, 9)]
    assert results[0] == results[1] == results[2]
    assert [r[1] for r in results[0]] == expected
    assert [r[0] for r in results[0]] == list(range(1, len(expected) + 1))


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    pairs = [(f"n{rng.randint(0, 60):02d}", f"k{rng.randint(0, 40):02d}") for _ in range(90)]
    memberships = spark.createDataFrame(pairs, "node string, key string")
    nodes = memberships.select("node").distinct()
    labels = {r.node: r.component for r in connected_components(nodes, star_edges(memberships, "node", "key")).collect()}
    parent = {n: n for n, _ in pairs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = collections.defaultdict(list)
    for n, k in pairs:
        by_key[k].append(n)
    for group in by_key.values():
        for other in group[1:]:
            a, b = find(group[0]), find(other)
            parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    want = {n: min(group) for group in members.values() for n in group}
    assert labels == want


def write_batch(spark, folder, name, entries):
    listing(spark, entries).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def stream_of(spark, folder):
    schema = "path string, modification_time timestamp, length bigint, content binary"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true") \
        .parquet(folder)


T0 = dt.datetime(2026, 3, 1, 10, 15, tzinfo=dt.timezone.utc)


def test_text_stream_lines(spark):
    landing = tempfile.mkdtemp(prefix="archivescan-landing-")
    out, checkpoint = stage_path(spark, "s"), stage_path(spark, "sc")
    write_batch(spark, landing, "b1", [("/e/a.zip", make_zip([("r.txt", b"a\nb\n")]), T0)])
    text_stream.start_lines(stream_of(spark, landing), out, checkpoint).awaitTermination()
    write_batch(spark, landing, "b2", [("/e/b.zip", make_zip([("r.txt", b"c")]), T0)])
    text_stream.start_lines(stream_of(spark, landing), out, checkpoint).awaitTermination()
    text_stream.start_lines(stream_of(spark, landing), out, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("archive", "line_no", "text").collect())
    assert got == [("/e/a.zip", 1, "a"), ("/e/a.zip", 2, "b"), ("/e/b.zip", 1, "c")]


def test_member_glob_names_only_and_content(spark):
    archive = make_zip([("a/IM1.dcm", instance("1.1")), ("notes.txt", b"n"), ("B.DCM", instance("1.2"))])
    files = listing(spark, [("/t/a.zip", archive)])
    names = [(r.member_index, r.member, r.sha1) for r in
             expand_members(files, member_glob="*.dcm", with_hash=False).orderBy("member_index").collect()]
    assert names == [(0, "a/IM1.dcm", None), (2, "B.DCM", None)]
    strict = expand_members(files, member_glob="*.dcm", ignore_case=False).collect()
    assert [r.member for r in strict] == ["a/IM1.dcm"]
    content = {r.member: bytes(r.content) for r in expand_members(files, with_content=True).collect()}
    assert content["notes.txt"] == b"n"


def test_remove_tags_on_stored_metadata(spark):
    from archivescan.operators.dicom_columns import remove_tags

    meta = json.dumps({"00080060": {"vr": "CS", "Value": ["CT"]}, "00100010": {"vr": "PN"},
                       "00081140": {"vr": "SQ", "Value": [{"00100010": {"vr": "PN"}}]},
                       "hash": "ab", "pixel_hash": "cd"}, sort_keys=True, separators=(",", ":"))
    df = spark.createDataFrame([(meta,)], "meta string")
    out = json.loads(df.select(remove_tags("meta", " 00100010 ,HASH").alias("m")).collect()[0].m)
    assert set(out) == {"00080060", "00081140", "pixel_hash"}
    assert out["00081140"]["Value"][0] == {"00100010": {"vr": "PN"}}


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_split_archives_give_the_same_rows(spark):
    rng = random.Random(11)
    entries = []
    for a in range(9):
        members = [(f"{m:02d}.dcm", instance(f"{a}.{m}", implicit=bool(m % 2))) for m in range(rng.randint(0, 7))]
        if a == 4:
            members += [("dup.dcm", instance("4.x")), ("dup.dcm", instance("4.x")), ("junk.dcm", b"not dicom")]
        entries.append((f"/s/{a}.zip", make_zip(members)))
    entries += [("/s/crc.zip", bad_crc_zip()), ("/s/junk.zip", b"nope"), ("/s/loose.dcm", instance("9.9"))]
    files = listing(spark, entries)
    whole = scan_dicom(files, split_bytes=None)
    split = scan_dicom(files, split_bytes=1, num_partitions=3)
    assert sorted(tuple(r) for r in ingest_rows(split).collect()) == sorted(tuple(r) for r in ingest_rows(whole).collect())
    assert sorted(tuple(r) for r in split.rejections.collect()) == sorted(tuple(r) for r in whole.rejections.collect())
    with pytest.raises(Exception) as error:
        ingest_rows(scan_dicom(listing(spark, [("/s/crc.zip", bad_crc_zip())]), split_bytes=1, on_error="fail")).count()
    assert "/s/crc.zip" in str(error.value)


def test_one_wanted_task_does_not_join_a_whole_large_table(spark):
    rows = spark.range(0, 40, 1, 40)
    assert [spread(rows, n).rdd.getNumPartitions() for n in (1, 7, 12, 40)] == [20, 20, 20, 40]
    assert spread(spark.range(0, 40, 1, 2), 1).rdd.getNumPartitions() == 1
