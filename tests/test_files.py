"""File-name globs and listing selection."""

from __future__ import annotations

import re

import pytest

from archivescan.sources.files import glob_regex, named_file, require_root, select_files
from tests.conftest import listing


@pytest.mark.parametrize("glob, name, matches", [
    ("*.zip", "a.zip", True),
    ("*.zip", "a.ZIP", False),
    ("*.zip", ".zip", True),
    ("*.zip", "a.zip.md5", False),
    ("?.dcm", "a.dcm", True),
    ("?.dcm", "ab.dcm", False),
    ("[ab]*.zip", "b1.zip", True),
    ("[!ab]*.zip", "b1.zip", False),
    ("*.{zip,dcm}", "x.dcm", True),
    ("*.{zip,dcm}", "x.txt", False),
    ("batch 0*.zip", "batch 000.zip", True),
    ("a+b(1).zip", "a+b(1).zip", True),
    ("\\*.zip", "*.zip", True),
    ("\\*.zip", "a.zip", False),
])
def test_glob_regex(glob, name, matches):
    assert bool(re.match(glob_regex(glob), name)) is matches


def test_select_files_root_glob_and_recursion(spark):
    files = listing(spark, [(p, b"x") for p in [
        "/r/a.zip", "/r/A.ZIP", "/r/_incoming/b.zip", "/r/sub/deep/c.zip", "/r/notes.txt", "/rx/d.zip"]])
    flat = sorted(r.path for r in select_files(files, "/r", "*.zip", recursive=False).collect())
    deep = sorted(r.path for r in select_files(files, "/r", "*.zip", recursive=True).collect())
    assert flat == ["/r/a.zip"]
    assert deep == ["/r/_incoming/b.zip", "/r/a.zip", "/r/sub/deep/c.zip"]
    require_root(files, "/r/sub")
    with pytest.raises(FileNotFoundError):
        require_root(files, "/nothing")
    assert named_file(files, "/r/A.ZIP").count() == 1
    with pytest.raises(ValueError):
        named_file(files, "/r/notes.txt")
    with pytest.raises(FileNotFoundError):
        named_file(files, "/r/missing.zip")
