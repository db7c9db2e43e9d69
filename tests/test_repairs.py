from __future__ import annotations

import struct
import zipfile

from pyspark.sql import functions as F

from archivescan.functions.dicom import DatasetReader
from archivescan.operators import sinks
from archivescan.operators.components import connected_components
from archivescan.operators.text_lines import chunk_lines, scan_text
from archivescan.operators.transactions import RAW_COLUMNS, validity_checks
from archivescan.plans import transaction_jobs
from archivescan.plans.incremental import unread_files
from archivescan.session import stage_path
from tests.conftest import listing, make_zip

# Invented transactions.
ROW = ("0b4b5a9e-1111-4222-8333-444455556666", "7", "10.0", "2024-01-02", "Made Up Works", "approved")


def raw_table(spark, folder, rows):
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS)).write.mode("overwrite").parquet(
        f"{folder}/card_transactions.parquet")


def test_replaced_table_gives_new_rows(spark):
    folder = stage_path(spark, "replaced")
    raw_table(spark, folder, [ROW, ROW])
    assert transaction_jobs.transactions_dedup(spark, folder).count() == 1
    other = ("1" + ROW[0][1:], *ROW[1:])
    raw_table(spark, folder, [ROW, other])
    assert transaction_jobs.transactions_dedup(spark, folder).count() == 2


def test_trailing_newline_is_invalid(spark):
    for column in ("transaction_id", "card_id"):
        row = dict(zip(RAW_COLUMNS, ROW))
        row[column] += "\n"
        frame = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in RAW_COLUMNS))
        assert frame.select(validity_checks()[column]).first()[0] is False


def test_csv_keeps_carriage_returns(spark):
    values = ["a\rb", "a\r\nb", "end\r", "\r", "plain", "", None, "x\ny"]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, value string")
    path = stage_path(spark, "csv-returns")
    sinks.write_csv(frame, path)
    assert [r.value for r in sinks.read_csv(spark, path, frame.schema).orderBy("id").collect()] == values


def test_long_chain_converges(spark):
    chain = [0, *range(200, 0, -1)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    found = connected_components(edges.select(F.col("src").alias("node")).union(edges.select("dst")), edges)
    assert found.count() == 201 and found.select("component").distinct().collect()[0][0] == 0


def test_lzma_members_read_alike_at_every_size(spark):
    data = make_zip([("a.txt", b"one\ntwo\n")], zipfile.ZIP_LZMA)
    renamed = make_zip([("b.txt", b"three\n")]).replace(b"b.txt", b"c.txt", 1)  # local header only
    files = listing(spark, [("/x/a.zip", data), ("/x/b.zip", renamed)])
    for size in (1, None):
        scan = scan_text(files, split_bytes=size)
        assert sorted(r.text for r in chunk_lines(scan.chunks).collect()) == ["one", "two"]
        assert [r.path for r in scan.rejections.collect()] == ["/x/b.zip"]


def element(tag, vr, value, length=None):
    return struct.pack("<HH2sHI", tag >> 16, tag & 0xFFFF, vr, 0, len(value) if length is None else length) + value


def item(value, tag=0xE000):
    return struct.pack("<HHI", 0xFFFE, tag, len(value)) + value


def test_unknown_sequence_and_encapsulated_icon():
    implicit = struct.pack("<HHI", 0x0008, 0x0060, 2) + b"CT"
    end = item(b"", 0xE0DD)
    unknown = element(0x00091001, b"UN", item(implicit) + end, 0xFFFFFFFF)
    icon = element(0x7FE00010, b"OB", item(b"") + item(b"\x01\x02") + end, 0xFFFFFFFF)
    data = unknown + element(0x00880200, b"SQ", item(icon) + end, 0xFFFFFFFF)
    found, stop = DatasetReader(data, True, True, None).dataset(0, len(data), "latin_1", False, top={})
    assert stop == len(data)
    assert found["00091001"] == {"vr": "SQ", "Value": [{"00080060": {"vr": "CS", "Value": ["CT"]}}]}
    assert found["00880200"]["Value"][0]["7FE00010"]["vr"] == "OB"


def test_unread_files_move_no_content(spark):
    files = listing(spark, [("/x/a.zip", b"1"), ("/x/b.zip", b"2")])
    left = unread_files(files, files.filter("path = '/x/a.zip'").select("path"))
    assert [r.path for r in left.collect()] == ["/x/b.zip"]
    assert "Exchange hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
