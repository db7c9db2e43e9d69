"""Archive expansion: one row per ZIP member, never extracting to disk.

``expand_members`` runs one ``mapInArrow`` stage over listing rows and emits a
row per central-directory entry with its size and SHA-1. Archives that are not
readable ZIPs give no rows; a member failing its CRC keeps its row with a null
fingerprint. Nested archives are listed as members but never opened.

A member-name pattern is applied to the central directory before anything is
decompressed, and ``with_hash=False`` lists names and sizes without reading
member bytes at all. ``with_content=True`` adds the member bytes for
downstream steps; only then do member bytes leave the task.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from archivescan.operators.dicom_scan import spread
from archivescan.operators.rowid import stage
from archivescan.session import bounded_file_batches, ensure_workers

MEMBER_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member_index", T.IntegerType()),
    T.StructField("member", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("size", T.LongType()),
    T.StructField("sha1", T.StringType()),
])
CONTENT_SCHEMA = T.StructType(MEMBER_SCHEMA.fields + [T.StructField("content", T.BinaryType())])


def _member_batches(batches, with_hash, with_content, pattern, ignore_case):
    import hashlib
    import re

    import pyarrow as pa

    from archivescan.functions.archive import BadArchive, BadMember, BatchWriter, open_archive, read_member
    from pyspark.sql.pandas.types import to_arrow_schema

    matcher = re.compile(pattern, re.IGNORECASE if ignore_case else 0) if pattern else None
    writer = BatchWriter(to_arrow_schema(CONTENT_SCHEMA if with_content else MEMBER_SCHEMA))
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for row, path in enumerate(paths):
            buffer = contents[row].as_buffer() if contents[row].is_valid else pa.py_buffer(b"")
            try:
                archive = open_archive(buffer)
            except BadArchive:
                continue
            for index, info in enumerate(archive.infolist()):
                if matcher is not None and not matcher.match(info.filename.rsplit("/", 1)[-1]):
                    continue
                digest, data = None, None
                if (with_hash or with_content) and not info.filename.endswith("/"):
                    try:
                        data = read_member(archive, info)
                        digest = hashlib.sha1(data).hexdigest() if with_hash else None
                    except BadMember:
                        data = None
                elif with_hash:
                    digest = hashlib.sha1(b"").hexdigest()
                if writer.add(len(data) if with_content and data else 0, archive=path, member_index=index,
                              member=info.filename, is_dir=info.filename.endswith("/"), size=info.file_size,
                              sha1=digest, content=data if with_content else None):
                    yield writer.flush()
    last = writer.flush()
    if last is not None:
        yield last


def expand_members(files: DataFrame, with_hash: bool = True, num_partitions: int | None = None,
                   member_glob: str | None = None, ignore_case: bool = True,
                   with_content: bool = False) -> DataFrame:
    """``archive, member_index, member, is_dir, size, sha1`` for every member of every readable ZIP.

    ``member_glob`` keeps members whose last name component matches (case
    ignored unless ``ignore_case=False``); ``member_index`` stays the position
    in the whole central directory. Without ``content`` the listing is staged
    at once, with input batches bounded by bytes; ``with_content`` adds the
    member bytes and stays lazy for the caller's next step.
    """
    from archivescan.sources.files import glob_regex

    spark = files.sparkSession
    ensure_workers(spark)
    rows = spread(files.select("path", "content"), num_partitions)
    body = functools.partial(_member_batches, with_hash=with_hash, with_content=with_content,
                             pattern=glob_regex(member_glob) if member_glob else None, ignore_case=ignore_case)
    if with_content:
        return rows.mapInArrow(body, CONTENT_SCHEMA)
    with bounded_file_batches(spark):
        return stage(rows.mapInArrow(body, MEMBER_SCHEMA), "members")


NESTED_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member_index", T.IntegerType()),
    T.StructField("member", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("nested_members", T.IntegerType()),
])


def _nested_batches(batches):
    import pyarrow as pa

    from archivescan.functions.archive import BadArchive, BatchWriter, open_archive
    from pyspark.sql.pandas.types import to_arrow_schema

    writer = BatchWriter(to_arrow_schema(NESTED_SCHEMA))
    for batch in batches:
        for row in batch.to_pylist():
            try:
                count = len(open_archive(pa.py_buffer(row["content"])).infolist()) if row["content"] is not None \
                    else None
            except BadArchive:
                count = None
            if writer.add(archive=row["archive"], member_index=row["member_index"], member=row["member"],
                          size=row["size"], nested_members=count):
                yield writer.flush()
    last = writer.flush()
    if last is not None:
        yield last


def nested_archives(files: DataFrame) -> DataFrame:
    """Members that are themselves ZIP archives (by name, any case), with their own entry count.

    One level deep: the nested archive's central directory is read, nothing
    inside it is opened. ``nested_members`` is null when the member is not a
    readable ZIP or fails its CRC.
    """
    members = expand_members(files, with_hash=False, member_glob="*.zip", with_content=True)
    with bounded_file_batches(files.sparkSession):
        return stage(members.filter(~members.is_dir).mapInArrow(_nested_batches, NESTED_SCHEMA), "nested")
