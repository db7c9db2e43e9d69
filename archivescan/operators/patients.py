"""Patients across archives: their history of names, birth dates and sexes, and the original files of a cohort."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from archivescan.functions.archive import BadMember, BatchWriter, open_archive, read_member
from archivescan.operators.dicom_columns import clean_text, dicom_date, header_columns, tag_value
from archivescan.operators.rowid import stage
from archivescan.session import bounded_file_batches, ensure_workers

DETAILS = ("patient_name", "birth_date", "sex")
FETCHED = "path string, length long, sha1 string, content binary"
# Archive paths that are broadcast to the tasks that read the archives, about 100 bytes each.
BROADCAST_PATHS = 200_000


def patient_details(instances: DataFrame) -> DataFrame:
    """What each instance with a patient ID says about its patient."""
    header = F.parse_json("meta")
    return instances.select("rowid", "path", "modification_time",
                            clean_text(tag_value(header, "00100020")).alias("patient_id"),
                            clean_text(tag_value(header, "00100010", "Value[0].Alphabetic")).alias("patient_name"),
                            dicom_date(tag_value(header, "00100030")).alias("birth_date"),
                            clean_text(tag_value(header, "00100040")).alias("sex")).filter("patient_id is not null")


def patient_history(details: DataFrame) -> DataFrame:
    """One row per patient and period in which name, birth date and sex stay the same.

    Of rows of one time the first by path and row id counts. A null leaves the value in force. Rows are reduced
    to one for each patient and delivery before they are put in order.
    """
    said = details.groupBy("patient_id", "modification_time").agg(F.min(F.struct("path", "rowid", *DETAILS)).alias("first"))
    in_order = Window.partitionBy("patient_id").orderBy("modification_time")
    in_force = said.select("patient_id", "modification_time", F.struct(*[
        F.last(f"first.{name}", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias(name)
        for name in DETAILS]).alias("now"))
    changes = in_force.withColumn("before", F.lag("now").over(in_order)).filter(~F.col("now").eqNullSafe(F.col("before")))
    return changes.select("patient_id", "now.*", F.col("modification_time").alias("valid_from"),
                          F.lead("modification_time").over(in_order).alias("valid_to"))


def imaged_by_all(metadata: DataFrame, modalities: tuple[str, ...]) -> DataFrame:
    """``rowid, path, patient_id, hash`` of all metadata rows of patients who have images of each of the modalities."""
    rows = header_columns(metadata, keep=(F.get_json_object("meta", "$.hash").alias("hash"),)).filter("patient_id is not null")
    patients = (rows.filter(F.col("modality").isin(*modalities)).groupBy("patient_id")
                .agg(F.count_distinct("modality").alias("found")).filter(F.col("found") == len(set(modalities))))
    return rows.join(patients, "patient_id", "left_semi").select("rowid", "path", "patient_id", "hash")


def _fetch(batches, schema):
    writer = BatchWriter(schema)
    for batch in batches:
        for path, content, wanted in zip(batch.column("path").to_pylist(), batch.column("content"), batch.column("wanted").to_pylist()):
            archive = open_archive(content.as_buffer())
            left = {(member["path"], member["hash"]) for member in wanted}
            names = {name for name, _ in left}
            for info in archive.infolist():
                name = f"{path}::{info.filename}"
                if name not in names:
                    continue
                try:
                    data = read_member(archive, info)
                except BadMember:
                    continue
                key = name, hashlib.sha1(data).hexdigest()
                # Members of one name are told apart by their bytes.
                if key in left:
                    left.remove(key)
                    if writer.add(len(data), path=name, length=len(data), sha1=key[1], content=data):
                        yield writer.flush()
            if left:
                raise ValueError(f"{path} has changed since it was scanned: {len(left)} wanted members are missing")
    last = writer.flush()
    if last is not None:
        yield last


def fetch_members(files: DataFrame, wanted: DataFrame, folder: str) -> DataFrame:
    """Write the members that ``wanted`` names by ``path`` and ``hash`` to ``folder``, opening only their archives.

    Members of one path with the same bytes are written once.
    """
    spark = files.sparkSession
    ensure_workers(spark)
    schema = to_arrow_schema(StructType.fromDDL(FETCHED))
    # A list holds no more entries than its archive has members.
    lists = stage(wanted.groupBy(F.substring_index("path", "::", 1).alias("path"))
                  .agg(F.collect_set(F.struct("path", "hash")).alias("wanted")), "wanted-members")
    paths = lists.select("path")
    holding = files.select("path", "content").join(F.broadcast(paths) if paths.count() <= BROADCAST_PATHS else paths, "path", "left_semi")
    with bounded_file_batches(spark):
        (holding.join(lists, "path").mapInArrow(lambda batches: _fetch(batches, schema), FETCHED)
         .write.mode("errorifexists").parquet(folder))
    return spark.read.schema(FETCHED).parquet(folder)
