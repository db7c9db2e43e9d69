"""Runs that stop at any write and are repeated, versions that stay readable, and the monthly history."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from archivescan.operators import commit_log
from archivescan.plans import dicom_jobs, incremental
from archivescan.session import stage_path
from archivescan.sources.files import select_files
from tests.conftest import listing, make_zip
from tests.dicom_bytes import encode, part10, text


class Stopped(Exception):
    pass


def pairs(rows):
    return Counter((r.path, r.meta) for r in rows.collect())


def archives(spark):
    good = part10(encode([(0x00100020, "LO", text("P1"))]))
    at = [dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in (1, 1, 2, 4)]
    return listing(spark, [("/a/1.zip", make_zip([("a.dcm", good), ("b.dcm", good), ("a.dcm", good)]), at[0]),
                           ("/a/2.zip", b"not an archive", at[1]), ("/a/3.zip", make_zip([("x.txt", b"x")]), at[2]),
                           ("/a/4.zip", make_zip([("c.dcm", good), ("d.dcm", b"cut")]), at[3])])


@pytest.mark.parametrize("writes", range(5))
def test_a_run_stopped_at_any_write_can_be_repeated(spark, monkeypatch, writes):
    files, table, left = archives(spark), stage_path(spark, "stopped"), [writes]
    incremental.incremental_ingest(files.filter("path = '/a/1.zip'"), table)
    before = pairs(incremental.read_ingested(spark, table))

    def counted(write):
        def stopping(*values):
            left[0] -= 1
            if left[0] < 0:
                raise Stopped
            return write(*values)
        return stopping

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "write_part", counted(incremental.write_part))
        patch.setattr(incremental, "write_commit", counted(incremental.write_commit))
        if writes < 4:
            with pytest.raises(Stopped):
                incremental.incremental_ingest(files, table)
            assert pairs(incremental.read_ingested(spark, table)) == before
    incremental.incremental_ingest(files, table)
    assert incremental.incremental_ingest(files, table) == 0
    found = incremental.read_ingested(spark, table)
    assert Counter(r.path for r in found.collect()) == {"/a/1.zip::a.dcm": 2, "/a/1.zip::b.dcm": 1, "/a/4.zip::c.dcm": 1}
    assert found.select("rowid").distinct().count() == 4
    assert pairs(incremental.read_ingested(spark, table, version=1)) == before
    rejected = incremental.read_ingested(spark, table, incremental.REJECTED)
    assert {(r.path, r.member) for r in rejected.collect()} == {("/a/2.zip", None), ("/a/4.zip", "d.dcm")}


def test_a_version_is_committed_once(spark):
    table = stage_path(spark, "commits")
    commit_log.write_commit(spark, table, commit_log.Commit(1, "first", {}))
    with pytest.raises(Exception, match="exists"):
        commit_log.write_commit(spark, table, commit_log.Commit(1, "second", {}))
    assert [commit.run for commit in commit_log.read_commits(spark, table)] == ["first"]


def test_months_become_versions(spark):
    files, table = archives(spark), stage_path(spark, "months")
    for _ in range(2):
        incremental.monthly_ingest(files, table)
        found = [tuple(r) for r in incremental.version_history(spark, table).orderBy("version").collect()]
        assert found == [(1, dt.date(2026, 1, 1), 2, 3, 3, 1), (2, dt.date(2026, 2, 1), 1, 0, 3, 1), (3, dt.date(2026, 4, 1), 1, 1, 4, 2)]


def test_last_version_holds_the_full_ingest(spark, odd):
    table = stage_path(spark, "versioned-test")
    history = dicom_jobs.dicom_versioned_ingest(spark, odd, table).orderBy("version").collect()
    assert pairs(incremental.read_ingested(spark, table)) == pairs(dicom_jobs.dicom_ingest_table(spark, odd))
    selected = select_files(dicom_jobs.imaging_files(spark, odd), glob="*.zip").select("path", "modification_time").collect()
    assert Counter(r.modification_time.strftime("%Y-%m-01") for r in selected) == {str(r.month): r.files for r in history}
    middle = history[len(history) // 2]
    at_middle = incremental.read_ingested(spark, table, version=middle.version)
    assert (at_middle.count(), at_middle.select("file_path").distinct().count()) == (middle.records, middle.archives)
