"""Incremental ingest: add newly arrived archives to an existing metadata table.

The table has three parts: the instances, the files that each run took, and the files and
members that it rejected. A run compares the listing with the paths of the files taken so far,
reads only the others, and makes all three parts visible by one commit. A run that stopped
anywhere can be repeated, and the same input again finds nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from archivescan.operators.commit_log import Commit, read_commits, read_part, write_commit, write_part
from archivescan.operators.dicom_scan import scan_dicom, scan_dicom_paths
from archivescan.operators.rowid import stage

INSTANCES, FILES, REJECTED = "instances", "files", "rejected"
SCHEMAS = {INSTANCES: "version int, rowid long, path string, meta string, file_path string, modification_time timestamp",
           FILES: "version int, path string",
           REJECTED: "version int, path string, member_index int, member string, reason string"}
# Paths of new files that are broadcast to the scan, about 100 bytes each.
BROADCAST_PATHS = 200_000


def unread_files(files: DataFrame, seen: DataFrame) -> DataFrame:
    """The rows of ``files`` whose ``path`` is not in ``seen``; only paths are compared and shuffled.

    Up to ``BROADCAST_PATHS`` chosen paths go to the tasks that read the files, so no bytes are moved.
    """
    new = stage(files.select("path").join(seen.select("path"), "path", "left_anti").distinct(), "new-paths")
    return files.join(F.broadcast(new) if new.count() <= BROADCAST_PATHS else new, "path", "left_semi")


def incremental_ingest(files: DataFrame, table: str, run: str | None = None, **scan_options) -> int:
    """Add the instances of files that no earlier run took to the folder ``table``; returns the rows added.

    A ``run`` with a name is committed once, even if it finds no file; without a name, a run that
    finds none leaves no commit. A listing without ``content`` is read by path, which suits
    millions of new files. Row ids continue above the table's largest.
    """
    spark = files.sparkSession
    commits = read_commits(spark, table)
    if run is not None and any(commit.run == run for commit in commits):
        return 0
    version = commits[-1].version + 1 if commits else 1
    if commits:
        files = unread_files(files, read_ingested(spark, table, FILES))
    if run is None and commits and files.select("path").isEmpty():
        return 0
    largest = read_ingested(spark, table).agg(F.max("rowid")).first()[0] or 0
    scan = (scan_dicom if "content" in files.columns else scan_dicom_paths)(files, **scan_options)
    rows = scan.instances.withColumn("rowid", F.col("rowid") + F.lit(largest))
    parts = {}
    for part, found in ((INSTANCES, rows), (FILES, files), (REJECTED, scan.rejections)):
        names = [field.split()[0] for field in SCHEMAS[part].split(", ")]
        parts[part] = write_part(found.withColumn("version", F.lit(version)).select(*names), table, part)
    write_commit(spark, table, Commit(version, run or "", parts))
    return spark.read.schema(SCHEMAS[INSTANCES]).parquet(f"{table}/{parts[INSTANCES]}").count()


def read_ingested(spark: SparkSession, table: str, part: str = INSTANCES, version: int | None = None) -> DataFrame:
    """The instances, or another part, of an ingested table as of a version."""
    return read_part(spark, table, part, SCHEMAS[part], version)


def monthly_ingest(files: DataFrame, table: str, **scan_options) -> None:
    """One run for each calendar month (UTC) in which a file arrived, oldest first. Committed months are not read again."""
    month = F.date_trunc("month", F.to_utc_timestamp("modification_time", F.current_timezone()))
    months = [row.month for row in files.select(F.date_format(month, "yyyy-MM-01").alias("month")).distinct().orderBy("month").collect()]
    for first in months:
        start = F.to_timestamp(F.lit(f"{first}T00:00:00Z"))
        end = F.to_timestamp(F.date_format(F.add_months(F.lit(first).cast("date"), 1), "yyyy-MM-dd'T00:00:00Z'"))
        arrived = files.filter((F.col("modification_time") >= start) & (F.col("modification_time") < end))
        incremental_ingest(arrived, table, run=first, **scan_options)


def version_history(spark: SparkSession, table: str) -> DataFrame:
    """``version, month, files, added, records, archives`` of each monthly run; the last two count the table as of that version."""
    names = [(commit.version, commit.run) for commit in read_commits(spark, table)]
    commits = spark.createDataFrame(names, "version int, month string")
    files = read_ingested(spark, table, FILES).groupBy("version").agg(F.count("*").alias("files"))
    # A file is taken by one run, so an archive's first version is the one that added its rows.
    archives = (read_ingested(spark, table).groupBy("file_path").agg(F.min("version").alias("version"), F.count("*").alias("rows"))
                .groupBy("version").agg(F.sum("rows").alias("added"), F.count("*").alias("own_archives")))
    # One row per commit.
    so_far = Window.orderBy("version")
    return (commits.join(files, "version", "left").join(archives, "version", "left").na.fill(0)
            .select("version", F.col("month").cast("date").alias("month"), "files", "added",
                    F.sum("added").over(so_far).alias("records"), F.sum("own_archives").over(so_far).alias("archives")))
