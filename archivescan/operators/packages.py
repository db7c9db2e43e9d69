"""Repack instances into one ZIP archive per study.

Only the wanted members leave the archives that hold them. They are dealt out and sorted by study, and
a task writes the archives of its studies one after the other, member by member, so a study may be
far larger than a task's memory. An archive appears under its name when it is complete.
A retried task writes its archives again.
"""

from __future__ import annotations

import hashlib
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from archivescan.functions.archive import BatchWriter, open_archive, open_archive_at, read_member
from archivescan.operators.rowid import stage
from archivescan.session import bounded_file_batches, ensure_workers
from archivescan.sources.storage import file_system

WANTED = "array<struct<member_index int, archive string, member string>>"
MEMBERS = "archive string, member string, content binary"
PACKED = "archive string, member string, size long, sha1 string"
READ_BYTES = 1 << 20
# The same members always give the same archive.
MEMBER_TIME = (1980, 1, 1, 0, 0, 0)


def wanted_members(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """``archive, member, content`` of the instances that ``wanted`` names.

    ``wanted`` has ``file_path, member_index`` (null for a loose file) and the new names ``archive, member``.
    """
    ensure_workers(files.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(MEMBERS))
    # A list holds no more entries than its archive has members.
    lists = wanted.groupBy(F.col("file_path").alias("path")).agg(
        F.collect_list(F.struct("member_index", "archive", "member")).cast(WANTED).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BatchWriter(schema)
        for batch in batches:
            for content, names in zip(batch.column("content"), batch.column("wanted").to_pylist()):
                buffer = content.as_buffer()
                archive = None
                for name in names:
                    if name["member_index"] is None:
                        data = buffer.to_pybytes()
                    else:
                        archive = archive or open_archive(buffer)
                        data = read_member(archive, archive.infolist()[name["member_index"]])
                    if writer.add(len(data), archive=name["archive"], member=name["member"], content=data):
                        yield writer.flush()
        if writer.rows:
            yield writer.flush()

    return files.select("path", "content").join(lists, "path").select("content", "wanted").mapInArrow(fetch, MEMBERS)


class _Package:
    """A ZIP archive that gets its name once it is complete."""

    def __init__(self, folder: str, name: str):
        self.store, inner = file_system(folder)
        self.draft, self.path = f"{inner}/.{uuid.uuid4().hex}", f"{inner}/{name}"
        self.stream = self.store.open_output_stream(self.draft)
        self.archive = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1)

    def add(self, name: str, data: bytes) -> None:
        member = zipfile.ZipInfo(name, MEMBER_TIME)
        member.compress_type = zipfile.ZIP_DEFLATED
        self.archive.writestr(member, data)

    def finish(self) -> None:
        self.archive.close()
        self.stream.close()
        self.store.move(self.draft, self.path)


def write_packages(members: DataFrame, folder: str) -> DataFrame:
    """Write ``archive, member, content`` as ZIP archives to a new ``folder``; returns the archives' names."""
    spark = members.sparkSession
    ensure_workers(spark)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, package, done = None, None, []
        for batch in batches:
            names = zip(batch.column("archive").to_pylist(), batch.column("member").to_pylist())
            for (archive, member), content in zip(names, batch.column("content")):
                if archive != current:
                    if package:
                        package.finish()
                    current, package = archive, _Package(folder, archive)
                    done.append(archive)
                package.add(member, content.as_py())
        if package:
            package.finish()
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["archive"])

    store, inner = file_system(folder)
    store.create_dir(inner)
    with bounded_file_batches(spark):
        return stage(members.repartition("archive").sortWithinPartitions("archive", "member").mapInArrow(pack, "archive string"),
                     "packages")


def read_packages(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """``archive, member, size, sha1`` of every member of the named archives of ``folder``, read in small pieces."""
    ensure_workers(spark)
    schema = to_arrow_schema(StructType.fromDDL(PACKED))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BatchWriter(schema)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with open_archive_at(f"{folder}/{name}") as archive:
                    for info in archive.infolist():
                        digest = hashlib.sha1()
                        with archive.open(info) as member:
                            while piece := member.read(READ_BYTES):
                                digest.update(piece)
                        if writer.add(archive=name, member=info.filename, size=info.file_size, sha1=digest.hexdigest()):
                            yield writer.flush()
        if writer.rows:
            yield writer.flush()

    return archives.select("archive").mapInArrow(read, PACKED)
