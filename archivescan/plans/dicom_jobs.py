"""Imaging jobs: each takes a session and the folder holding the landing tables.

The folder holds ``dicom_files`` (a listing of the imaging landing zone:
path, modification time, length and bytes of every file) and
``tag_dictionary``. Each job returns a DataFrame; jobs that write (tables,
quarantines, exports) put their output under the session's checkpoint folder
or in the catalog, and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivescan.operators import dicom_columns as cols
from archivescan.operators import sinks
from archivescan.operators.archives import expand_members
from archivescan.operators.dicom_scan import DicomScan, ingest_rows, scan_dicom, vrs_by_tag
from archivescan.plans import dicom_reports as reports
from archivescan.plans.incremental import incremental_ingest, monthly_ingest, read_ingested, version_history
from archivescan.session import stage_path
from archivescan.sources.files import (extension_is, inventory, named_file, read_listing_table, require_root,
                                       select_files)

INGEST_GLOB = "*.zip"
META_SCHEMA = "rowid BIGINT, path STRING, meta STRING"


def imaging_files(spark: SparkSession, tables: str) -> DataFrame:
    """The imaging landing listing: one row per file with its bytes."""
    return read_listing_table(spark, f"{tables}/dicom_files.parquet")


def dictionary_vrs(spark: SparkSession, tables: str) -> dict | None:
    """Value representations from ``tag_dictionary``, for decoding implicit-VR datasets.

    The dictionary is reference data with one row for each attribute that DICOM
    defines, whatever the number of files, so it is collected and shipped with the
    scan's tasks. None when the folder has no dictionary.
    """
    try:
        dictionary = spark.read.parquet(f"{tables}/tag_dictionary.parquet")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return vrs_by_tag(dictionary.select("tag", "vr").collect())


def ingest_scan(spark: SparkSession, tables: str, root: str | None = None, glob: str = INGEST_GLOB,
                recursive: bool = True, **options) -> DicomScan:
    """The ingest selection: ``*.zip`` (case-sensitive) at any depth of the tree.

    With ``root``, only files below it are read, and a root with no file
    below it is an error.
    """
    files = imaging_files(spark, tables)
    if root:
        require_root(files, root)
    options.setdefault("extra_vrs", dictionary_vrs(spark, tables))
    return scan_dicom(select_files(files, root, glob, recursive), **options)


def full_scan(spark: SparkSession, tables: str, **options) -> DicomScan:
    """Every ``.zip`` and ``.dcm`` file, any case: archives and loose instances."""
    files = imaging_files(spark, tables)
    options.setdefault("extra_vrs", dictionary_vrs(spark, tables))
    return scan_dicom(files.filter(extension_is("path", ".zip", ".dcm")), **options)


def header_table(scan: DicomScan) -> DataFrame:
    """Header columns of the good instances, without row ids, for reports."""
    return cols.header_columns(scan.rows, keep=("file_path", "member_index", "modification_time", "length",
                                                "hash", "pixel_hash"))


def _unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def archive_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Imaging archives (``*.zip`` anywhere in the tree) with size and time, bytes unread."""
    return inventory(select_files(imaging_files(spark, tables), glob=INGEST_GLOB, recursive=True))


def dicom_file_discovery(spark: SparkSession, tables: str, root: str = "/landing/imaging/alder-ct",
                         glob: str = INGEST_GLOB) -> DataFrame:
    """Files a scan of ``root`` would read, with recursion off and on."""
    files = imaging_files(spark, tables)
    require_root(files, root)
    flat = select_files(files, root, glob, recursive=False).select(F.lit(False).alias("recursive"), "path")
    deep = select_files(files, root, glob, recursive=True).select(F.lit(True).alias("recursive"), "path")
    return flat.unionByName(deep)


def zip_member_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Every central-directory entry of every readable imaging archive."""
    files = imaging_files(spark, tables).filter(extension_is("path", ".zip"))
    return expand_members(files)


def dicom_header_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Typed header columns of every good instance, loose or zipped."""
    return cols.header_columns(full_scan(spark, tables).instances)


def dicom_tag_filter(spark: SparkSession, tables: str,
                     drop_tags: str = " 7fe00010, 00100010,00100030 ,hash") -> DataFrame:
    """Top-level metadata keys left after removing a caller's tag list instead of the default."""
    scan = ingest_scan(spark, tables, drop_tags=drop_tags)
    return scan.instances.select("rowid", "path", cols.meta_keys("meta").alias("keys"))


def dicom_pixel_hash(spark: SparkSession, tables: str) -> DataFrame:
    """SHA-1 of the stored pixel data of every good instance, to find identical images."""
    return full_scan(spark, tables).instances.select("rowid", "path", "pixel_hash")


def dicom_file_hash(spark: SparkSession, tables: str) -> DataFrame:
    """Byte length and SHA-1 of every whole instance file, loose or zipped."""
    return full_scan(spark, tables).instances.select("rowid", "path", "length", "hash")


def dicom_path_split(spark: SparkSession, tables: str) -> DataFrame:
    """Each instance path split at its first ``::`` into archive and member."""
    zipfile, dcmfile = reports.split_provenance("path")
    return full_scan(spark, tables).instances.select("rowid", "path", zipfile.alias("zipfile"),
                                                     dcmfile.alias("dcmfile"))


def dicom_tag_presence(spark: SparkSession, tables: str) -> DataFrame:
    """How many instances carry each top-level attribute, with its dictionary keyword."""
    dictionary = spark.read.parquet(f"{tables}/tag_dictionary.parquet")
    return reports.tag_presence(full_scan(spark, tables).rows, dictionary)


def dicom_ingest_table(spark: SparkSession, tables: str, table_name: str | None = None,
                       root: str | None = None) -> DataFrame:
    """Scan the archives into the metadata table, quarantining bad input beside it.

    Drops ``table_name`` (by parameter) if it exists, writes the rejections to
    ``<table_name>_quarantine`` and the metadata rows to ``table_name``, and
    returns the table. ``root`` limits the scan to one subtree (an error when
    nothing lies below it).
    """
    name = table_name or _unique_name("dicom_metadata")
    scan = ingest_scan(spark, tables, root=root)
    sinks.drop_table(spark, name)
    sinks.drop_table(spark, f"{name}_quarantine")
    sinks.save_table(scan.rejections, f"{name}_quarantine", path=stage_path(spark, "quarantine"))
    sinks.save_table(ingest_rows(scan), name, path=stage_path(spark, "table"))
    return sinks.query_table(spark, name)


def dicom_csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest rows written to a CSV folder (overwrite, no header) and read back."""
    folder = stage_path(spark, "dicom-csv")
    sinks.write_csv(ingest_rows(ingest_scan(spark, tables)), folder)
    return sinks.read_csv(spark, folder, META_SCHEMA)


def dicom_ingest_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct paths, archives and row ids, and records, read through SQL by table name."""
    name = _unique_name("dicom_ingest")
    ingest_rows(ingest_scan(spark, tables)).createOrReplaceTempView(name)
    return reports.ingest_summary(spark, name)


def dicom_members_per_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct DICOM members per archive of the ingest, largest first."""
    return reports.members_per_archive(ingest_rows(ingest_scan(spark, tables)))


def dicom_top_paths(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """Preview of the ingest: the ``n`` rows with the greatest paths."""
    return reports.top_paths(ingest_rows(ingest_scan(spark, tables)), n)


def dicom_loose_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Loose instances selected by ``*.dcm`` (case-sensitive) anywhere in the tree."""
    files = select_files(imaging_files(spark, tables), glob="*.dcm", recursive=True)
    return ingest_rows(scan_dicom(files, extra_vrs=dictionary_vrs(spark, tables)))


def dicom_single_archive_scan(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Metadata rows of one named archive; no glob applies to a named file.

    Without ``path``, the largest ZIP (any case of the extension) in the
    listing is scanned.
    """
    files = imaging_files(spark, tables)
    if path is None:
        largest = (files.filter(extension_is("path", ".zip")).select("path", "length")
                   .orderBy(F.desc("length"), F.asc("path")).first())
        if largest is None:
            raise FileNotFoundError("no ZIP archive in the listing")
        path = largest["path"]
    return ingest_rows(scan_dicom(named_file(files, path), extra_vrs=dictionary_vrs(spark, tables)))


def dicom_rowid_check(spark: SparkSession, tables: str, counts=(1, 2, 7, 64)) -> DataFrame:
    """Row-id statistics of the ingest at several requested partition counts."""
    for n in counts:
        if int(n) < 1:
            raise ValueError(f"numPartitions must be at least 1, got {n}")
    parts = []
    for n in counts:
        rows = ingest_rows(ingest_scan(spark, tables, num_partitions=int(n)))
        parts.append(rows.agg(F.lit(int(n)).cast("int").alias("num_partitions"),
                              F.count("*").alias("records"),
                              F.count_distinct("rowid").alias("rowids"),
                              F.min("rowid").alias("min_rowid"),
                              F.max("rowid").alias("max_rowid")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def dicom_bad_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Files and members the scan rejects, also written as a quarantine table."""
    scan = full_scan(spark, tables)
    name = _unique_name("dicom_quarantine")
    sinks.save_table(scan.rejections.select("path", "member", "reason"), name,
                     path=stage_path(spark, "quarantine"))
    return sinks.query_table(spark, name)


def strict_scan(files: DataFrame, extra_vrs: dict | None = None) -> DataFrame:
    """The ingest scan with the fail-fast policy over an already selected listing."""
    return ingest_rows(scan_dicom(select_files(files, glob=INGEST_GLOB, recursive=True), on_error="fail",
                                  extra_vrs=extra_vrs))


def dicom_incremental_ingest(spark: SparkSession, tables: str, cutoff: str = "2026-07-01T00:00:00Z") -> DataFrame:
    """Two runs into one table: files that arrived before ``cutoff``, then everything.

    The second run anti-joins the listing with the paths already loaded
    before any bytes are read, so loaded archives are never read again.
    """
    files = select_files(imaging_files(spark, tables), glob=INGEST_GLOB, recursive=True)
    table = stage_path(spark, "incremental")
    vrs = dictionary_vrs(spark, tables)
    incremental_ingest(files.filter(F.col("modification_time") < F.lit(cutoff).cast("timestamp")), table,
                       extra_vrs=vrs)
    incremental_ingest(files, table, extra_vrs=vrs)
    return read_ingested(spark, table).select("rowid", "path", "meta")


def dicom_versioned_ingest(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Ingest the archives in monthly runs, one commit each, and list what every version of the table holds.

    ``table`` is a folder that outlives the job; months that it has committed are not read again.
    """
    files = select_files(imaging_files(spark, tables), glob=INGEST_GLOB, recursive=True)
    table = table or stage_path(spark, "versioned")
    monthly_ingest(files, table, extra_vrs=dictionary_vrs(spark, tables))
    return version_history(spark, table)


def dicom_late_series(spark: SparkSession, tables: str) -> DataFrame:
    """Series whose first archive arrived more than 30 days after the study date."""
    return reports.late_series(header_table(full_scan(spark, tables)))


def dicom_approx_distinct_patients(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct patients and exact instances per collection."""
    return reports.approx_distinct_patients(header_table(full_scan(spark, tables)))


def dicom_instance_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate instance-size percentiles per modality, for sizing partitions."""
    return reports.instance_size_quantiles(header_table(full_scan(spark, tables)))


def dicom_private_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Private tag blocks by creator, to plan their removal before sharing metadata."""
    return reports.private_tags(full_scan(spark, tables).rows)


def dicom_archive_skew(spark: SparkSession, tables: str) -> DataFrame:
    """How uneven archives are: median and largest member count and their ratio."""
    return reports.archive_skew(reports.members_per_archive(ingest_rows(ingest_scan(spark, tables))))


def dicom_table_overwrite(spark: SparkSession, tables: str, table_name: str | None = None) -> DataFrame:
    """Write the ingest rows to a table, overwrite it with a wider schema, query it by name."""
    name = table_name or _unique_name("dicom_metadata")
    scan = ingest_scan(spark, tables)
    rows = ingest_rows(scan)
    sinks.drop_table(spark, name)
    location = stage_path(spark, "table")
    sinks.save_table(rows, name, path=location)
    modality = cols.header_columns(scan.instances).select("rowid", "modality")
    wider = rows.join(modality, "rowid", "left").select("rowid", "path", "meta", "modality")
    sinks.save_table(wider, name, path=stage_path(spark, "table"))
    return sinks.query_table(spark, name)


def dicom_collection_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per collection: files, bytes, rejected files, good instances and patients."""
    scan = full_scan(spark, tables)
    return reports.collection_summary(imaging_files(spark, tables), scan.rejections, header_table(scan))


def dicom_study_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """One catalog row per study: patient, date, modalities, series, instances, copies."""
    return reports.study_catalog(header_table(full_scan(spark, tables)))


def dicom_series_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """One row per series: study, modality, instance-number range, instances, archives."""
    return reports.series_catalog(header_table(full_scan(spark, tables)))


def dicom_patient_index(spark: SparkSession, tables: str) -> DataFrame:
    """One row per patient: studies, first and last study date, instances."""
    return reports.patient_index(header_table(full_scan(spark, tables)))


def dicom_modality_month_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Instances and bytes received per modality and UTC arrival month."""
    return reports.modality_month_counts(header_table(full_scan(spark, tables)))


def dicom_duplicate_pixels(spark: SparkSession, tables: str) -> DataFrame:
    """Pixel data stored more than once, with the instances and paths carrying it."""
    return reports.duplicate_pixels(header_table(full_scan(spark, tables)))


def dicom_duplicate_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Files delivered more than once with identical bytes, such as re-downloads."""
    return reports.duplicate_files(imaging_files(spark, tables))


def dicom_instance_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per instance UID: the most recent copy and the number of copies."""
    return reports.instance_dedup(header_table(full_scan(spark, tables)))


def dicom_archive_overlap_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Archives grouped into clusters that share instances, directly or through others."""
    return reports.archive_overlap_clusters(header_table(full_scan(spark, tables)))


def dicom_reexport_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Instances delivered in several versions with different bytes."""
    return reports.reexport_conflicts(header_table(full_scan(spark, tables)))


def dicom_multiframe_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Multi-frame instances per series and modality, with total frames and bytes."""
    return reports.multiframe_inventory(full_scan(spark, tables).rows)


def zip_nested_archives(spark: SparkSession, tables: str) -> DataFrame:
    """ZIP archives stored inside imaging archives, with their own entry counts."""
    from archivescan.operators.archives import nested_archives

    return nested_archives(imaging_files(spark, tables).filter(extension_is("path", ".zip")))


def dicom_header_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Instances with missing identifiers or invalid dates, also written as a quarantine table."""
    flagged = cols.header_problems(full_scan(spark, tables).instances)
    name = _unique_name("dicom_header_quarantine")
    sinks.save_table(flagged, name, path=stage_path(spark, "quarantine"))
    return sinks.query_table(spark, name)


def dicom_series_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Per series: instance numbers missing between the lowest and highest, and repeats."""
    return reports.series_gaps(header_table(full_scan(spark, tables)))


def dicom_meta_json_query(spark: SparkSession, tables: str) -> DataFrame:
    """Attributes read from the stored metadata table through SQL, by JSON path."""
    name = _unique_name("dicom_metadata")
    dicom_ingest_table(spark, tables, name)
    return spark.sql(META_JSON_QUERY_SQL, args={"table_name": name})


META_JSON_QUERY_SQL = """
SELECT rowid,
       get_json_object(meta, '$.00080060.Value[0]') AS modality,
       get_json_object(meta, '$.00100020.Value[0]') AS patient_id,
       CAST(get_json_object(meta, '$.00280010.Value[0]') AS INT) AS rows,
       get_json_object(meta, '$.hash') AS hash,
       get_json_object(meta, '$.pixel_hash') AS pixel_hash
FROM IDENTIFIER(:table_name)
"""


# Reference SQL (DuckDB dialect, tables as views under their own names) for
# the jobs whose result does not need the archives opened.

ARCHIVE_INVENTORY_SQL = r"""
SELECT path, modification_time, length
FROM dicom_files
WHERE ends_with(path, '.zip')"""

ALDER_CT_DISCOVERY_SQL = r"""
SELECT false AS recursive, path FROM dicom_files
WHERE starts_with(path, '/landing/imaging/alder-ct/') AND ends_with(path, '.zip')
  AND NOT contains(substr(path, length('/landing/imaging/alder-ct/') + 1), '/')
UNION ALL
SELECT true AS recursive, path FROM dicom_files
WHERE starts_with(path, '/landing/imaging/alder-ct/') AND ends_with(path, '.zip')"""

DUPLICATE_FILES_SQL = r"""
SELECT sha1(content) AS content_sha1, count(*) AS files, list(path ORDER BY path) AS paths,
       min(modification_time) AS first_seen, max(modification_time) AS last_seen
FROM dicom_files
WHERE length > 0
GROUP BY sha1(content)
HAVING count(*) >= 2"""
