"""DICOM jobs on the landing tables against plain-Python expected results."""

from __future__ import annotations

import collections
import json

import pytest

from archivescan.plans import dicom_jobs, dicom_reports
from tests import brute


@pytest.fixture(scope="module")
def files(sf001):
    return brute.listing_rows(f"{sf001}/dicom_files.parquet")


@pytest.fixture(scope="module")
def ingest_expected(files):
    return brute.dicom_scan([r for r in files if brute.glob_match(r["path"], "*.zip")])


@pytest.fixture(scope="module")
def full_expected(files):
    return brute.dicom_scan([r for r in files if r["path"].lower().endswith((".zip", ".dcm"))])


def test_ingest_table_rows(spark, sf001, ingest_expected):
    got = [tuple(r) for r in dicom_jobs.dicom_ingest_table(spark, sf001).orderBy("rowid").collect()]
    want = [(i["rowid"], i["path"], i["meta"]) for i in ingest_expected[0]]
    assert got == want


def test_ingest_summary(spark, sf001, ingest_expected):
    instances = ingest_expected[0]
    row = dicom_jobs.dicom_ingest_summary(spark, sf001).collect()[0]
    assert row.asDict() == {
        "paths": len({i["path"] for i in instances}),
        "zipfiles": len({i["file_path"] for i in instances}),
        "rowids": len(instances),
        "records": len(instances),
    }


def test_rowid_check_is_independent_of_partitions(spark, sf001, ingest_expected):
    n = len(ingest_expected[0])
    rows = dicom_jobs.dicom_rowid_check(spark, sf001, counts=(1, 3)).collect()
    assert sorted(tuple(r) for r in rows) == [(1, n, n, 1, n), (3, n, n, 1, n)]
    with pytest.raises(ValueError):
        dicom_jobs.dicom_rowid_check(spark, sf001, counts=(0,))


def test_hashes_and_paths_of_full_scan(spark, sf001, full_expected):
    got = {r.rowid: (r.path, r.length, r.hash) for r in dicom_jobs.dicom_file_hash(spark, sf001).collect()}
    want = {i["rowid"]: (i["path"], i["length"], brute.sha1(i["member_data"])) for i in full_expected[0]}
    assert got == want
    pixels = {r.rowid: r.pixel_hash for r in dicom_jobs.dicom_pixel_hash(spark, sf001).collect()}
    assert pixels == {i["rowid"]: i["pixel_hash"] for i in full_expected[0]}


def test_header_columns(spark, sf001, full_expected):
    got = sorted((r.asDict() for r in dicom_jobs.dicom_header_columns(spark, sf001).collect()),
                 key=lambda r: r["rowid"])
    want = [brute.header(i) for i in full_expected[0]]
    assert got == want


def test_bad_file_report(spark, sf001, full_expected):
    got = sorted(tuple(r) for r in dicom_jobs.dicom_bad_file_report(spark, sf001).collect())
    assert got == sorted(full_expected[1], key=lambda r: (r[0], r[1] or ""))
    assert {r[2] for r in got} <= {"bad_archive", "bad_member", "not_dicom"}


def test_path_split(spark, sf001):
    for row in dicom_jobs.dicom_path_split(spark, sf001).collect():
        if row.dcmfile is None:
            assert row.zipfile == row.path and "::" not in row.path
        else:
            assert f"{row.zipfile}::{row.dcmfile}" == row.path
            assert "::" not in row.zipfile


def test_members_per_archive_order(spark, sf001, ingest_expected):
    rows = [tuple(r) for r in dicom_jobs.dicom_members_per_archive(spark, sf001).collect()]
    counts = collections.defaultdict(set)
    for i in ingest_expected[0]:
        counts[i["file_path"]].add(i["path"].split("::", 1)[1])
    want = sorted(((k, len(v)) for k, v in counts.items()), key=lambda kv: (-kv[1], kv[0]))
    assert rows == want


def test_top_paths(spark, sf001, ingest_expected):
    rows = [tuple(r) for r in dicom_jobs.dicom_top_paths(spark, sf001, n=10).collect()]
    want = sorted(ingest_expected[0], key=lambda i: (tuple(-b for b in i["path"].encode()), i["rowid"]))[:10]
    assert [r[0] for r in rows] == [i["rowid"] for i in want]


def test_tag_filter_keys(spark, sf001, files):
    selected = [r for r in files if brute.glob_match(r["path"], "*.zip")]
    expected, _ = brute.dicom_scan(selected, drop_tags=("7FE00010", "00100010", "00100030", "hash"))
    got = {r.rowid: r["keys"] for r in dicom_jobs.dicom_tag_filter(spark, sf001).collect()}
    assert got == {i["rowid"]: sorted(json.loads(i["meta"])) for i in expected}
    for i in expected:
        keys = got[i["rowid"]]
        assert "hash" not in keys and "7FE00010" not in keys
        assert ("pixel_hash" in keys) == (i["pixel_hash"] is not None)


def test_meta_json_query_agrees_with_header_columns(spark, sf001):
    queried = {r.rowid: r for r in dicom_jobs.dicom_meta_json_query(spark, sf001).collect()}
    scan = dicom_jobs.ingest_scan(spark, sf001)
    from archivescan.operators.dicom_columns import header_columns
    for row in header_columns(scan.instances, keep=("hash", "pixel_hash")).collect():
        q = queried[row.rowid]
        assert (q.modality, q.patient_id, q.rows, q.hash, q.pixel_hash) == \
            (row.modality, row.patient_id, row.rows, row.hash, row.pixel_hash)


def test_csv_export_round_trips_meta(spark, sf001, ingest_expected):
    got = sorted(tuple(r) for r in dicom_jobs.dicom_csv_export(spark, sf001).collect())
    assert got == [(i["rowid"], i["path"], i["meta"]) for i in ingest_expected[0]]


def test_table_overwrite_adopts_wider_schema(spark, sf001, ingest_expected):
    df = dicom_jobs.dicom_table_overwrite(spark, sf001, table_name="overwrite_probe")
    assert df.columns == ["rowid", "path", "meta", "modality"]
    assert df.count() == len(ingest_expected[0])


def test_incremental_ingest_equals_full_ingest(spark, sf001, ingest_expected):
    rows = dicom_jobs.dicom_incremental_ingest(spark, sf001).collect()
    assert sorted((r.path, r.meta) for r in rows) == sorted((i["path"], i["meta"]) for i in ingest_expected[0])
    assert len({r.rowid for r in rows}) == len(rows)


def test_single_archive_scan_equals_ingest_subset(spark, sf001, ingest_expected):
    archive = ingest_expected[0][0]["file_path"]
    rows = [tuple(r) for r in dicom_jobs.dicom_single_archive_scan(spark, sf001, archive).orderBy("rowid").collect()]
    subset = [i for i in ingest_expected[0] if i["file_path"] == archive]
    assert rows == [(n, i["path"], i["meta"]) for n, i in enumerate(subset, start=1)]
    with pytest.raises(ValueError):
        dicom_jobs.dicom_single_archive_scan(spark, sf001, "/landing/imaging/notes.txt")


def test_discovery_requires_an_existing_root(spark, sf001):
    with pytest.raises(FileNotFoundError):
        dicom_jobs.dicom_file_discovery(spark, sf001, root="/landing/imaging/no-such-collection")


def test_study_and_patient_catalogs(spark, sf001, full_expected):
    headers = [dict(brute.header(i), file_path=i["file_path"]) for i in full_expected[0]]
    studies = {r.study_instance_uid: r for r in dicom_jobs.dicom_study_catalog(spark, sf001).collect()}
    by_study = collections.defaultdict(list)
    for h in headers:
        if h["study_instance_uid"] is not None:
            by_study[h["study_instance_uid"]].append(h)
    assert set(studies) == set(by_study)
    for uid, rows in by_study.items():
        got = studies[uid]
        assert got.copies == len(rows)
        assert got.instances == len({h["sop_instance_uid"] for h in rows if h["sop_instance_uid"]})
        assert got.series == len({h["series_instance_uid"] for h in rows if h["series_instance_uid"]})
        assert got.modalities == sorted({h["modality"] for h in rows if h["modality"]})
    patients = {r.patient_id: r for r in dicom_jobs.dicom_patient_index(spark, sf001).collect()}
    assert set(patients) == {h["patient_id"] for h in headers if h["patient_id"]}


def test_instance_dedup_keeps_latest_copy(spark, sf001, full_expected):
    best = {}
    for i in full_expected[0]:
        uid = brute.header(i)["sop_instance_uid"]
        if uid is None:
            continue
        key = (-i["modification_time"].timestamp(), i["path"], i["rowid"])
        count = best.get(uid, (None, 0))[1] + 1
        if uid not in best or key < best[uid][0]:
            best[uid] = (key, count)
        else:
            best[uid] = (best[uid][0], count)
    got = {r.sop_instance_uid: (r.path, r.copies) for r in dicom_jobs.dicom_instance_dedup(spark, sf001).collect()}
    assert got == {uid: (key[1], count) for uid, (key, count) in best.items()}


def test_series_gaps_and_private_tags_run(spark, sf001):
    for row in dicom_jobs.dicom_series_gaps(spark, sf001).collect():
        assert row.missing == max(row.max_number - row.min_number + 1 - row.distinct_numbers, 0)
    for row in dicom_jobs.dicom_private_tags(spark, sf001).collect():
        assert row.elements == sorted(row.elements)


def test_provenance_split_column_helpers(spark):
    df = spark.createDataFrame([("a.zip::x::y.dcm",), ("loose.dcm",)], "path string")
    zipfile, dcmfile = dicom_reports.split_provenance("path")
    assert [tuple(r) for r in df.select(zipfile, dcmfile).collect()] == [("a.zip", "x::y.dcm"), ("loose.dcm", None)]


def test_split_scan_matches_on_landing_table(spark, sf001, ingest_expected):
    from archivescan.operators.dicom_scan import scan_dicom
    from archivescan.sources.files import select_files

    files = select_files(dicom_jobs.imaging_files(spark, sf001), glob="*.zip", recursive=True)
    rows = [tuple(r) for r in ingest_rows_of(scan_dicom(files, split_bytes=50_000)).orderBy("rowid").collect()]
    assert rows == [(i["rowid"], i["path"], i["meta"]) for i in ingest_expected[0]]


def ingest_rows_of(scan):
    return scan.instances.select("rowid", "path", "meta")


def test_repeated_incremental_run_is_a_no_op(spark, sf001):
    from archivescan.plans.incremental import incremental_ingest, read_ingested
    from archivescan.session import stage_path
    from archivescan.sources.files import select_files

    files = select_files(dicom_jobs.imaging_files(spark, sf001), glob="*.zip", recursive=True)
    table = stage_path(spark, "incremental-test")
    first = incremental_ingest(files, table)
    before = sorted(tuple(r) for r in read_ingested(spark, table).select("rowid", "path", "meta").collect())
    assert incremental_ingest(files, table) == 0
    after = sorted(tuple(r) for r in read_ingested(spark, table).select("rowid", "path", "meta").collect())
    assert first == len(before) and before == after


def test_reexport_conflicts(spark, sf001, full_expected):
    copies = collections.defaultdict(list)
    for i in full_expected[0]:
        uid = brute.header(i)["sop_instance_uid"]
        if uid:
            copies[uid].append(i)
    want = {uid: (len(v), len({i["hash"] for i in v}), sorted(i["path"] for i in v))
            for uid, v in copies.items() if len({i["hash"] for i in v}) > 1}
    got = {r.sop_instance_uid: (r.copies, r.versions, r.paths)
           for r in dicom_jobs.dicom_reexport_conflicts(spark, sf001).collect()}
    assert got == want


def test_nested_archives(spark, sf001, files):
    import io
    import zipfile

    want = set()
    for row in files:
        if not row["path"].lower().endswith(".zip"):
            continue
        archive = brute.open_zip(row["content"] or b"")
        if archive is None:
            continue
        for index, info in enumerate(archive.infolist()):
            if info.filename.lower().endswith(".zip") and not info.filename.endswith("/"):
                try:
                    count = len(zipfile.ZipFile(io.BytesIO(archive.read(info))).infolist())
                except Exception:
                    count = None
                want.add((row["path"], index, info.filename, info.file_size, count))
    got = {tuple(r) for r in dicom_jobs.zip_nested_archives(spark, sf001).collect()}
    assert got == want


def test_ingest_under_a_root(spark, sf001, ingest_expected):
    root = ingest_expected[0][0]["file_path"].rsplit("/", 2)[0]
    rows = dicom_jobs.dicom_ingest_table(spark, sf001, root=root).collect()
    assert rows and all(r.path.startswith(root + "/") for r in rows)
    assert len(rows) == sum(1 for i in ingest_expected[0] if i["file_path"].startswith(root + "/"))
    with pytest.raises(FileNotFoundError):
        dicom_jobs.dicom_ingest_table(spark, sf001, root="/landing/imaging/missing")
