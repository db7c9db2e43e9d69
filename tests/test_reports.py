"""DICOM reports at the largest scale against plain-Python expected results."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import statistics

import pytest

from archivescan.plans import dicom_jobs, dicom_reports
from tests import brute


@pytest.fixture(scope="module")
def sf01(test_data):
    return f"{test_data}/sf0.1"


@pytest.fixture(scope="module")
def files(sf01):
    return brute.listing_rows(f"{sf01}/dicom_files.parquet")


@pytest.fixture(scope="module")
def full(files):
    instances, rejections = brute.dicom_scan([r for r in files if r["path"].lower().endswith((".zip", ".dcm"))])
    for i in instances:
        i["header"] = brute.header(i)
    return instances, rejections


def utc_date(ts: dt.datetime) -> dt.date:
    return ts.astimezone(dt.timezone.utc).date()


def test_late_series(spark, sf01, full):
    series = collections.defaultdict(lambda: [None, None])
    for i in full[0]:
        h = i["header"]
        if h["series_instance_uid"] is None:
            continue
        entry = series[h["series_instance_uid"]]
        if h["study_date"] is not None:
            entry[0] = min(filter(None, [entry[0], h["study_date"]]))
        entry[1] = min(filter(None, [entry[1], i["modification_time"]]))
    want = {uid: (d, (utc_date(t) - d).days) for uid, (d, t) in series.items()
            if d is not None and (utc_date(t) - d).days > 30}
    got = {r.series_instance_uid: (r.study_date, r.lag_days) for r in dicom_jobs.dicom_late_series(spark, sf01).collect()}
    assert got == want and got


def test_collection_summary(spark, sf01, files, full):
    def collection(path):
        parts = path.split("/")
        return parts[3] if len(parts) > 3 else None

    want = collections.defaultdict(lambda: [0, 0, 0, 0, set()])
    for row in files:
        entry = want[collection(row["path"])]
        entry[0] += 1
        entry[1] += row["length"]
    for path, member, _ in full[1]:
        if member is None:
            want[collection(path)][2] += 1
    for i in full[0]:
        entry = want[collection(i["file_path"])]
        entry[3] += 1
        if i["header"]["patient_id"]:
            entry[4].add(i["header"]["patient_id"])
    want = {k: (v[0], v[1], v[2], v[3], len(v[4])) for k, v in want.items()}
    got = {r.collection: (r.files, r.bytes, r.bad_files, r.instances, r.patients)
           for r in dicom_jobs.dicom_collection_summary(spark, sf01).collect()}
    assert got == want


def test_duplicate_pixels_and_series_gaps(spark, sf01, full):
    groups = collections.defaultdict(list)
    for i in full[0]:
        if i["pixel_hash"]:
            groups[i["pixel_hash"]].append(i)
    want = {k: (len(v), len({i["header"]["sop_instance_uid"] for i in v if i["header"]["sop_instance_uid"]}),
                sorted(i["path"] for i in v)) for k, v in groups.items() if len(v) > 1}
    got = {r.pixel_hash: (r.copies, r.sop_uids, r.paths) for r in dicom_jobs.dicom_duplicate_pixels(spark, sf01).collect()}
    assert got == want

    numbers = collections.defaultdict(list)
    for i in full[0]:
        h = i["header"]
        if h["series_instance_uid"] and h["instance_number"] is not None:
            numbers[h["series_instance_uid"]].append(h["instance_number"])
    want = {}
    for uid, values in numbers.items():
        counts = collections.Counter(values)
        lo, hi = min(values), max(values)
        want[uid] = (lo, hi, len(counts), max(hi - lo + 1 - len(counts), 0), sum(c for c in counts.values() if c > 1))
    got = {r.series_instance_uid: (r.min_number, r.max_number, r.distinct_numbers, r.missing, r.repeated)
           for r in dicom_jobs.dicom_series_gaps(spark, sf01).collect()}
    assert got == want


def test_header_validation(spark, sf01, full):
    want = {}
    for i in full[0]:
        meta = json.loads(i["meta"])
        problems = set()
        for code, tag in [("missing_sop_uid", "00080018"), ("missing_study_uid", "0020000D"),
                          ("missing_series_uid", "0020000E"), ("missing_patient_id", "00100020"),
                          ("missing_modality", "00080060"), ("missing_study_date", "00080020")]:
            if brute._clean(brute._first(meta, tag)) is None:
                problems.add(code)
        date_text = brute._clean(brute._first(meta, "00080020"))
        if date_text is not None and brute._date(date_text) is None:
            problems.add("bad_study_date")
        if problems:
            want[i["rowid"]] = sorted(problems)
    got = {r.rowid: r.problems for r in dicom_jobs.dicom_header_validation(spark, sf01).collect()}
    assert got == want and got


def test_tag_presence_and_private_tags(spark, sf01, full, test_data):
    counts = collections.Counter()
    creators = collections.defaultdict(lambda: [set(), set()])
    for n, i in enumerate(full[0]):
        meta = json.loads(i["meta"])
        counts.update(meta.keys())
        for tag, element in meta.items():
            if len(tag) != 8 or not int(tag[:4], 16) & 1:
                continue
            group, elem = tag[:4], int(tag[4:], 16)
            if 0x10 <= elem <= 0xFF and element.get("Value"):
                key = (element["Value"][0].strip(), group)
                creators[key][0].add(n)
                block = f"{elem:02X}"
                creators[key][1].update(t for t in meta if t[:4] == group and t[4:6] == block)
    got = {r.tag: r.instances for r in dicom_jobs.dicom_tag_presence(spark, sf01).collect()}
    assert got == dict(counts)
    got = {(r.private_creator, r.tag_group): (r.instances, r.elements)
           for r in dicom_jobs.dicom_private_tags(spark, sf01).collect()}
    assert got == {k: (len(v[0]), sorted(v[1])) for k, v in creators.items()} and got


def test_approximations_within_tolerance(spark, sf01, full):
    patients = collections.defaultdict(set)
    sizes = collections.defaultdict(list)
    for i in full[0]:
        patients[i["file_path"].split("/")[3]].add(i["header"]["patient_id"])
        sizes[i["header"]["modality"]].append(i["length"])
    for row in dicom_jobs.dicom_approx_distinct_patients(spark, sf01).collect():
        exact = len(patients[row.collection] - {None})
        assert abs(row.patients - exact) <= (1 if exact < 20 else 0.05 * exact)
    for row in dicom_jobs.dicom_instance_size_quantiles(spark, sf01).collect():
        values = sorted(sizes[row.modality])
        assert row.instances == len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact = math.ceil(q * len(values))
            ranks = [k + 1 for k, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * len(values) + 1


def test_archive_skew(spark, sf01, files):
    instances, _ = brute.dicom_scan([r for r in files if brute.glob_match(r["path"], "*.zip")])
    members = collections.defaultdict(set)
    for i in instances:
        members[i["file_path"]].add(i["path"].split("::", 1)[1])
    counts = [len(v) for v in members.values()]
    row = dicom_jobs.dicom_archive_skew(spark, sf01).collect()[0]
    assert (row.archives, row.median_members, row.max_members) == \
        (len(counts), float(statistics.median(counts)), max(counts))
    assert row.skew_ratio == pytest.approx(max(counts) / statistics.median(counts))


def test_overlap_clusters(spark, sf01, full):
    by_uid = collections.defaultdict(set)
    for i in full[0]:
        if i["header"]["sop_instance_uid"]:
            by_uid[i["header"]["sop_instance_uid"]].add(i["path"].split("::", 1)[0])
    parent = {z: z for zs in by_uid.values() for z in zs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for zs in by_uid.values():
        zs = sorted(zs)
        for z in zs[1:]:
            a, b = find(zs[0]), find(z)
            parent[max(a, b)] = min(a, b)
    comps = collections.defaultdict(list)
    for z in parent:
        comps[find(z)].append(z)
    want = {z: (min(c), len(c)) for c in comps.values() for z in c}
    got = {r.zipfile: (r.cluster, r.cluster_size) for r in dicom_jobs.dicom_archive_overlap_clusters(spark, sf01).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_reports_use_utc_dates_in_any_session_zone(spark):
    header = spark.createDataFrame(
        [("CT", dt.datetime(2026, 3, 1, 2, 0, tzinfo=dt.timezone.utc), 10, "1.2", dt.date(2026, 1, 1), "a::b")],
        "modality string, modification_time timestamp, length long, series_instance_uid string, "
        "study_date date, path string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        month = dicom_reports.modality_month_counts(header).collect()[0].month
        lag = dicom_reports.late_series(header).collect()[0].lag_days
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert month == dt.date(2026, 3, 1)
    assert lag == 59


def test_multiframe_inventory(spark, sf01, full):
    want = collections.defaultdict(lambda: [0, 0, 0])
    for i in full[0]:
        meta = json.loads(i["meta"])
        frames = brute._first(meta, "00280008")
        if isinstance(frames, int) and frames > 1:
            entry = want[(i["header"]["series_instance_uid"], i["header"]["modality"])]
            entry[0] += 1
            entry[1] += frames
            entry[2] += i["length"]
    got = {(r.series_instance_uid, r.modality): [r.instances, r.frames, r.bytes]
           for r in dicom_jobs.dicom_multiframe_inventory(spark, sf01).collect()}
    assert got == dict(want) and got


@pytest.mark.parametrize("counts", [[3], [1, 9], [5, 1, 4, 4, 2], [2, 2, 8, 1, 7, 7]])
def test_archive_skew_median_is_exact(spark, counts):
    rows = [(f"z{i}", c) for i, c in enumerate(counts)]
    row = dicom_reports.archive_skew(spark.createDataFrame(rows, "zipfile string, members long")).collect()[0]
    assert (row.archives, row.median_members, row.max_members) == \
        (len(counts), float(statistics.median(counts)), max(counts))
