"""Streams over tables that are stored as folders of several files."""

from __future__ import annotations

import datetime as dt
import tempfile

from archivescan.streaming import text_stream
from tests.conftest import listing, make_zip


def table_of(name, *parts):
    """A new folder of tables in which each DataFrame is one file of ``<name>.parquet``."""
    tables = tempfile.mkdtemp(prefix="archivescan-tables-")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{tables}/{name}.parquet")
    return tables


def test_text_stream_reads_every_file(spark):
    tables = table_of("text_archives", listing(spark, [("/e/a.zip", make_zip([("r.txt", b"a\nb\n")]))]),
                      listing(spark, [("/e/b.zip", make_zip([("r.txt", b"c")]))]))
    lines = text_stream.zip_text_stream_lines(spark, tables).collect()
    assert sorted((r.archive, r.line_no, r.text) for r in lines) == [("/e/a.zip", 1, "a"), ("/e/a.zip", 2, "b"), ("/e/b.zip", 1, "c")]
