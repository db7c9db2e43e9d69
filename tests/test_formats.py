"""Named formats over a real folder tree, against the DataFrame jobs."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from archivescan.operators.dicom_scan import ingest_rows, scan_dicom
from archivescan.operators.text_lines import read_lines, tag_lines
from archivescan.operators.transactions import synthetic_transactions
from archivescan.sources import formats
from archivescan.sources.file_log import FileLog
from archivescan.sources.files import read_file_tree
from tests.conftest import make_zip
from tests.dicom_bytes import IMPLICIT_LE, encode, part10


# Made-up DICOM instances for a scratch folder tree.
def instance(uid: str, syntax=None) -> bytes:
    elements = [(0x00080018, "UI", uid.encode()), (0x00080060, "CS", b"MR"), (0x7FE00010, "OW", uid.encode() * 2)]
    if syntax == IMPLICIT_LE:
        return part10(encode(elements, explicit=False), IMPLICIT_LE, uid)
    return part10(encode(elements), sop_uid=uid)


@pytest.fixture(scope="module")
def tree():
    root = tempfile.mkdtemp(prefix="archivescan-tree-")
    os.makedirs(f"{root}/sub/deeper")
    files = {
        "a.zip": make_zip([("IM1.dcm", instance("1.1")), ("IM2.DCM", instance("1.2", IMPLICIT_LE)),
                           ("NOTES.txt", b"x\n")]),
        "sub/b.zip": make_zip([("S/1.dcm", instance("2.1")), ("dir/", b"")]),
        "sub/deeper/c.zip": make_zip([("c.dcm", instance("3.1"))]),
        "loose.dcm": instance("4.1"),
        "bad.zip": b"this is not a zip archive",
        "text.zip": make_zip([("r.txt", b"one\r\ntwo\nthree"), ("e.csv", b"h\nv\n")]),
    }
    for name, data in files.items():
        with open(f"{root}/{name}", "wb") as handle:
            handle.write(data)
    return root


@pytest.fixture(scope="module")
def registered(spark):
    formats.register(spark)
    return spark


def test_zipdcm_matches_dataframe_scan(registered, tree):
    spark = registered
    df = (spark.read.format("zipdcm").option("numPartitions", 3).option("onError", "skip").load(tree))
    rows = df.orderBy("rowid").collect()
    expected = ingest_rows(scan_dicom(read_file_tree(spark, tree, "*.zip"), on_error="skip")).orderBy("rowid")
    assert [(r.path, r.meta) for r in rows] == [(r.path, r.meta) for r in expected.collect()]
    assert len({r.rowid for r in rows}) == len(rows) == 4
    again = spark.read.format("zipdcm").option("numPartitions", 1).option("onError", "skip").load(tree)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in rows)


def test_zipdcm_options(registered, tree):
    spark = registered
    loose = spark.read.format("zipdcm").option("pathGlobFilter", "*.dcm").load(tree).collect()
    assert [r.path for r in loose] == [f"{tree}/loose.dcm"]
    flat = (spark.read.format("zipdcm").option("recursiveFileLookup", "false").option("onError", "skip")
            .load(tree).collect())
    assert {r.path.split("::")[0] for r in flat} == {f"{tree}/a.zip"}
    single = spark.read.format("zipdcm").load(f"{tree}/sub/b.zip").collect()
    assert [r.path for r in single] == [f"{tree}/sub/b.zip::S/1.dcm"]
    custom = spark.read.format("zipdcm").option("dicomKeysFilter", " 00080060 ,HASH").load(f"{tree}/sub/b.zip")
    meta = custom.collect()[0].meta
    assert '"00080060"' not in meta and '"hash"' not in meta and '"7FE00010"' in meta
    with pytest.raises(Exception):
        spark.read.format("zipdcm").load(f"{tree}/missing").collect()
    with pytest.raises(Exception):
        spark.read.format("zipdcm").load(tree).collect()
    with pytest.raises(Exception):
        spark.read.format("zipdcm").option("numPartitions", 0).load(tree).collect()


def test_zip_lines_once_per_line(registered, tree):
    spark = registered
    expected = sorted(r.line for r in tag_lines(read_lines(read_file_tree(spark, tree, "*.zip"))).collect())
    for n in (1, 2, 64):
        got = sorted(r.line for r in spark.read.format("Zip").option("numPartitions", n).load(tree).collect())
        assert got == expected
    assert f"{tree}/text.zip, r.txt one" in expected and f"{tree}/text.zip, r.txt three" in expected
    single = spark.read.format("Zip").load(f"{tree}/text.zip").collect()
    assert len(single) == 5
    kept = [r.line for r in spark.read.format("Zip").option("keepNewline", "true").load(f"{tree}/text.zip").collect()]
    prefix = f"{tree}/text.zip, r.txt "
    assert "".join(line[len(prefix):] for line in kept if line.startswith(prefix)) == "one\r\ntwo\nthree"


def test_fake_matches_dataframe_generator(registered):
    spark = registered
    df = spark.read.format("fake").option("length", 1003).option("partitions", 5).load()
    assert df.count() == 1003
    assert sorted(tuple(r) for r in df.collect()) == \
        sorted(tuple(r) for r in synthetic_transactions(spark, 1003).collect())
    assert spark.read.format("fake").load().count() == 0


def test_split_by_bytes_never_exceeds_parts():
    files = [(f"f{i}", size) for i, size in enumerate([10, 1, 1, 1, 50, 2, 2])]
    for parts in range(1, 10):
        groups = formats.split_by_bytes(files, parts)
        assert 1 <= len(groups) <= parts
        assert [p for g in groups for _, p in g.files] == [f for f, _ in files]
    assert [g.files for g in formats.split_by_bytes([], 4)] == [[]]


def test_empty_folder_reads_as_empty_table(registered):
    empty = tempfile.mkdtemp(prefix="archivescan-empty-")
    assert registered.read.format("zipdcm").load(empty).count() == 0
    assert registered.read.format("Zip").load(empty).count() == 0


def test_path_mode_scan_matches_content_scan(spark, tree, sf001):
    import pyarrow.parquet as pq

    from archivescan.operators.dicom_scan import scan_dicom_paths

    root = tempfile.mkdtemp(prefix="archivescan-landing-tree-")
    for row in pq.read_table(f"{sf001}/dicom_files.parquet").to_pylist():
        target = root + row["path"]
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as handle:
            handle.write(row["content"])
    for glob in ("*.zip", "*.dcm"):
        listing = read_file_tree(spark, root, glob)
        by_content = scan_dicom(listing)
        by_path = scan_dicom_paths(listing.drop("content"), task_bytes=20_000)
        assert sorted(tuple(r) for r in ingest_rows(by_path).collect()) == \
            sorted(tuple(r) for r in ingest_rows(by_content).collect())
        key = lambda r: (r[0], r[1] if r[1] is not None else -1)
        assert sorted((tuple(r) for r in by_path.rejections.collect()), key=key) == \
            sorted((tuple(r) for r in by_content.rejections.collect()), key=key)
    with pytest.raises(Exception) as error:
        ingest_rows(scan_dicom_paths(read_file_tree(spark, tree, "*.zip").drop("content"), on_error="fail")).count()
    assert "bad.zip" in str(error.value)


def test_path_mode_text_scan_matches_content_scan(spark, sf001):
    import pyarrow.parquet as pq

    from archivescan.operators.text_lines import chunk_lines, member_stats, scan_text, scan_text_paths

    root = tempfile.mkdtemp(prefix="archivescan-export-tree-")
    for row in pq.read_table(f"{sf001}/text_archives.parquet").to_pylist():
        target = root + row["path"]
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as handle:
            handle.write(row["content"])
    listing = read_file_tree(spark, root, "*.zip")
    by_content = scan_text(listing)
    by_path = scan_text_paths(listing.drop("content"), task_bytes=10_000)
    assert sorted(tuple(r) for r in chunk_lines(by_path.chunks).collect()) == \
        sorted(tuple(r) for r in chunk_lines(by_content.chunks).collect())
    assert sorted(tuple(r) for r in member_stats(by_path.chunks).collect()) == \
        sorted(tuple(r) for r in member_stats(by_content.chunks).collect())
    key = lambda r: (r[0], r[1] if r[1] is not None else -1)
    assert sorted((tuple(r) for r in by_path.rejections.collect()), key=key) == \
        sorted((tuple(r) for r in by_content.rejections.collect()), key=key)


def test_zipdcm_decodes_with_a_tag_dictionary(registered, tree):
    spark = registered
    folder = tempfile.mkdtemp(prefix="archivescan-dictionary-")
    # An attribute that only the caller's dictionary knows, made up for the test.
    data = part10(encode([(0x00080018, "UI", b"9.1"), (0x00191234, "SH", b"abcd")], explicit=False), IMPLICIT_LE, "9.1")
    with open(f"{folder}/one.zip", "wb") as handle:
        handle.write(make_zip([("1.dcm", data)]))
    spark.createDataFrame([("00191234", "SH"), ("00080018", "UI")], "tag string, vr string").write.parquet(f"{folder}/tags")
    read = spark.read.format("zipdcm")
    plain = json.loads(read.load(folder).first().meta)["00191234"]
    named = json.loads(read.option("tagDictionary", f"{folder}/tags").load(folder).first().meta)["00191234"]
    assert plain["vr"] == "UN"
    assert named == {"vr": "SH", "Value": ["abcd"]}


def test_filters_open_only_archives_that_can_match(registered, tree):
    spark = registered
    # With this policy the scan stops at bad.zip, if it opens it.
    rows = spark.read.format("zipdcm").option("onError", "fail").load(tree)
    everything = {row.path: row.rowid for row in spark.read.format("zipdcm").option("onError", "skip").load(tree).collect()}
    for condition, names in [(rows.path == f"{tree}/a.zip::IM1.dcm", {"a.zip::IM1.dcm"}),
                             (rows.path.startswith(f"{tree}/sub/"), {"sub/b.zip::S/1.dcm", "sub/deeper/c.zip::c.dcm"}),
                             (rows.path.startswith(f"{tree}/a.zip::IM2"), {"a.zip::IM2.DCM"}),
                             (rows.path.isin(f"{tree}/a.zip::IM1.dcm", f"{tree}/sub/b.zip::S/1.dcm"), {"a.zip::IM1.dcm", "sub/b.zip::S/1.dcm"}),
                             (rows.path == f"{tree}/none.zip::x.dcm", set())]:
        assert {row.path: row.rowid for row in rows.filter(condition).collect()} == {
            f"{tree}/{name}": everything[f"{tree}/{name}"] for name in names}
    with pytest.raises(Exception, match="bad.zip"):
        rows.filter(rows.path.endswith("IM1.dcm")).collect()
    lines = spark.read.format("Zip").option("onError", "fail").load(tree)
    assert lines.filter(lines.line.startswith(f"{tree}/text.zip, r")).count() == 3


def test_stream_reads_each_file_once(registered, tmp_path):
    spark = registered
    folder, log, checkpoint, table = (str(tmp_path / name) for name in ("landing", "log", "checkpoint", "table"))
    os.makedirs(folder)

    def land(name, *uids, time=None):
        with open(f"{folder}/{name}", "wb") as file:
            file.write(make_zip([(f"{uid}.dcm", instance(uid)) for uid in uids]))
        if time is not None:
            os.utime(f"{folder}/{name}", (time, time))

    def follow():
        stream = spark.readStream.format("zipdcm").option("fileLog", log).load(folder)
        query = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table)
        query.awaitTermination()
        rows = spark.read.schema(stream.schema).parquet(table).collect()
        assert len({row.rowid for row in rows}) == len(rows)
        return sorted(row.path.rpartition("/")[2] for row in rows)

    assert follow() == []
    land("m.zip", "1.1", "1.2")
    assert follow() == ["m.zip::1.1.dcm", "m.zip::1.2.dcm"]
    land("late.zip", "2.1", time=1_000_000)
    # A stream that stops between noting a file and starting its batch.
    FileLog(log).add(formats.list_files(folder, "*.zip", True))
    land("z.zip", "3.1")
    wanted = ["late.zip::2.1.dcm", "m.zip::1.1.dcm", "m.zip::1.2.dcm", "z.zip::3.1.dcm"]
    assert follow() == wanted
    assert follow() == wanted
