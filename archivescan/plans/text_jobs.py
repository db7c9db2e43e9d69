"""Text-export jobs: each takes a session and the folder holding ``text_archives``.

``text_archives`` is a listing of zipped exports (path, modification time,
length and bytes). Lines come from every ``*.zip`` (case-sensitive) at any
depth; bad archives and members are skipped and reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivescan.operators import sinks
from archivescan.operators import text_lines as text
from archivescan.operators.text_lines import TextScan
from archivescan.plans.dicom_jobs import _unique_name
from archivescan.session import stage_path
from archivescan.sources.files import named_file, read_listing_table, require_root, select_files

TEXT_GLOB = "*.zip"


def text_files(spark: SparkSession, tables: str) -> DataFrame:
    """The export landing listing: one row per file with its bytes."""
    return read_listing_table(spark, f"{tables}/text_archives.parquet")


def text_scan(spark: SparkSession, tables: str, root: str | None = None, **options) -> TextScan:
    """One expansion of every ``*.zip`` export (below ``root`` when given), staged for lines and reports.

    A root with no file below it is an error, never an empty result.
    """
    files = text_files(spark, tables)
    if root:
        require_root(files, root)
    return text.scan_text(select_files(files, root, glob=TEXT_GLOB, recursive=True), **options)


def zip_text_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of every member of every zipped export, with provenance."""
    return text.chunk_lines(text_scan(spark, tables).chunks)


def zip_text_tagged_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One provenance-tagged string per line: ``<archive>, <member> <text>``."""
    return text.tag_lines(zip_text_lines(spark, tables))


def zip_text_lines_single(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Lines of one named archive (no glob applies, so ``.ZIP`` works too).

    Without ``path``, the largest archive in the listing is read.
    """
    files = text_files(spark, tables)
    if path is None:
        largest = (files.filter(F.lower("path").endswith(".zip")).select("path", "length")
                   .orderBy(F.desc("length"), F.asc("path")).first())
        if largest is None:
            raise FileNotFoundError("no ZIP archive in the listing")
        path = largest["path"]
    return text.chunk_lines(text.scan_text(named_file(files, path, (".zip",))).chunks)


def zip_text_member_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per member: bytes, lines, blank and CRLF lines, final newline, UTF-8 validity."""
    return text.member_stats(text_scan(spark, tables).chunks)


def zip_text_encoding_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per text member of the new and the legacy exports: its encoding, and where UTF-8 first breaks."""
    reports = []
    for table in ("text_archives", "text_legacy_archives"):
        files = select_files(read_listing_table(spark, f"{tables}/{table}.parquet"), glob=TEXT_GLOB, recursive=True)
        reports.append(text.member_encodings(text.scan_text(files).chunks).select(F.lit(table).alias("source"), "*"))
    return reports[0].unionByName(reports[1])


def zip_text_bad_members(spark: SparkSession, tables: str) -> DataFrame:
    """Archives and members the line reader skips, also written as a quarantine table."""
    name = _unique_name("text_quarantine")
    sinks.save_table(text_scan(spark, tables).rejections, name, path=stage_path(spark, "quarantine"))
    return sinks.query_table(spark, name).select("path", "member_index", "member", "reason")


def zip_text_duplicate_members(spark: SparkSession, tables: str) -> DataFrame:
    """Members stored more than once with identical bytes, such as re-sent archives."""
    return text.duplicate_members(text_scan(spark, tables).chunks)


def zip_text_export(spark: SparkSession, tables: str) -> DataFrame:
    """Tagged lines written to a text folder (overwrite) and read back."""
    folder = stage_path(spark, "text-export")
    scan = text_scan(spark, tables)
    sinks.write_text(text.tag_lines(text.chunk_lines(scan.chunks)), folder)
    return sinks.read_text(spark, folder)


def zip_text_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Line texts written to a text folder (overwrite) and read back unchanged."""
    folder = stage_path(spark, "text-roundtrip")
    sinks.write_text(zip_text_lines(spark, tables).select("text"), folder)
    return sinks.read_text(spark, folder)


def zip_text_grep(spark: SparkSession, tables: str, literal: str = "FINDINGS:") -> DataFrame:
    """Lines containing a literal string (case-sensitive), with their provenance."""
    return text.grep_lines(zip_text_lines(spark, tables), literal)


def strict_lines(files: DataFrame, root: str | None = None) -> DataFrame:
    """Lines with the fail-fast policy over a listing, below ``root`` when given.

    A missing root is an error, never an empty result.
    """
    if root:
        require_root(files, root)
    return text.chunk_lines(text.scan_text(select_files(files, root, glob=TEXT_GLOB, recursive=True),
                                           on_error="fail").chunks)
