"""DICOM scan: one metadata row per instance, loose or inside ZIP archives.

Plan: listing rows (path, modification time, bytes) → optional repartition of
the *file rows* by path → one ``mapInArrow`` stage that opens each archive in
memory, walks its central directory, reads ``.dcm`` members (any case) and
renders their headers as JSON → staged Parquet table → dense ``rowid``.

The stage emits good instances and rejections side by side (``reason`` is
null for good rows), so one pass over the bytes feeds both the metadata table
and its quarantine table. Nothing is extracted to disk; bulk tags are skipped
before their values are decoded.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from archivescan.functions.dicom import DEFAULT_DROP_TAGS, normalise_tag_list
from archivescan.operators.rowid import BROADCAST_ROWS, group_offsets, stage, with_dense_rowid
from archivescan.session import bounded_file_batches, ensure_workers

STAGE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("mtime_us", T.LongType()),
    T.StructField("member_index", T.IntegerType()),
    T.StructField("member", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("pixel_hash", T.StringType()),
    T.StructField("meta", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("method", T.IntegerType()),
    T.StructField("crc", T.LongType()),
    T.StructField("flags", T.IntegerType()),
    T.StructField("raw", T.BinaryType()),
])

# Archives larger than this are not parsed by the task that reads them: their
# ``.dcm`` members are sliced out still compressed and spread over many tasks,
# so one huge archive never becomes one straggler task.
SPLIT_BYTES = 256 * 1024 * 1024
# Input splits that one task reads at most where a caller asks for few tasks; Spark cuts splits of up to 128 MB.
JOINED_SPLITS = 2

ON_ERROR = ("skip", "fail")


class BadInputError(RuntimeError):
    """Raised by a fail-fast scan; the message names the bad file."""


def _scan_batches(batches, drop_tags, extra_vrs, on_error, split_bytes=None, pending=None, files_with_rows=None):
    """mapInArrow body: listing batches in, instance and rejection rows out.

    Archives above ``split_bytes`` give one pending row per ``.dcm`` member
    instead, holding the member's stored bytes for :func:`_parse_slices`; the
    ``pending`` accumulator counts them, so the driver learns without another
    job whether a second pass is needed; ``files_with_rows`` counts files that
    gave at least one good instance (retried tasks can only make it larger).
    """
    import pyarrow as pa

    from archivescan.functions.archive import (BadArchive, BadMember, BatchWriter, is_directory,
                                               open_archive, raw_member, read_member)
    from archivescan.functions.dicom import NotDicom, instance_json

    from pyspark.sql.pandas.types import to_arrow_schema

    writer = BatchWriter(to_arrow_schema(STAGE_SCHEMA))

    def reject(file_path, mtime, index, member, reason, detail):
        if on_error == "fail":
            where = file_path if member is None else f"{file_path} (member {member})"
            raise BadInputError(f"Processing {where} failed: {reason}: {detail}")
        return writer.add(file_path=file_path, mtime_us=mtime, member_index=index, member=member,
                          path=file_path if member is None else f"{file_path}::{member}", reason=reason)

    def instance(file_path, mtime, index, member, ordinal, data):
        text, file_hash, pixel_hash = instance_json(data, drop_tags, extra_vrs)
        return writer.add(len(text), file_path=file_path, mtime_us=mtime, member_index=index,
                          member=member, ordinal=ordinal,
                          path=file_path if member is None else f"{file_path}::{member}",
                          length=len(data), hash=file_hash, pixel_hash=pixel_hash, meta=text)

    for batch in batches:
        paths = batch.column("path").to_pylist()
        mtimes = batch.column("mtime_us").to_pylist()
        contents = batch.column("content")
        for row, file_path in enumerate(paths):
            mtime = mtimes[row]
            buffer = contents[row].as_buffer() if contents[row].is_valid else pa.py_buffer(b"")
            full = False
            lowered = file_path.lower()
            if lowered.endswith(".dcm"):
                try:
                    full = instance(file_path, mtime, None, None, 1, buffer.to_pybytes())
                    if files_with_rows is not None:
                        files_with_rows.add(1)
                except NotDicom as exc:
                    full = reject(file_path, mtime, None, None, "not_dicom", exc)
            else:
                try:
                    archive = open_archive(buffer)
                except BadArchive as exc:
                    full = reject(file_path, mtime, None, None, "bad_archive", exc)
                    archive = None
                ordinal = 0
                split = split_bytes is not None and len(buffer) > split_bytes
                for index, info in enumerate(archive.infolist() if archive else ()):
                    name = info.filename
                    if is_directory(name) or not name.lower().endswith(".dcm"):
                        continue
                    if split:
                        try:
                            raw = raw_member(memoryview(buffer), info)
                        except BadMember as exc:
                            full = reject(file_path, mtime, index, name, "bad_member", exc) or full
                            continue
                        full = writer.add(len(raw), file_path=file_path, mtime_us=mtime, member_index=index,
                                          member=name, path=f"{file_path}::{name}", method=info.compress_type,
                                          crc=info.CRC, flags=info.flag_bits, raw=raw) or full
                        if pending is not None:
                            pending.add(1)
                        if full:
                            yield writer.flush()
                            full = False
                        continue
                    try:
                        data = read_member(archive, info)
                    except BadMember as exc:
                        full = reject(file_path, mtime, index, name, "bad_member", exc) or full
                        continue
                    try:
                        full = instance(file_path, mtime, index, name, ordinal + 1, data) or full
                        ordinal += 1
                    except NotDicom as exc:
                        full = reject(file_path, mtime, index, name, "not_dicom", exc) or full
                    if full:
                        yield writer.flush()
                        full = False
                if ordinal and files_with_rows is not None:
                    files_with_rows.add(1)
            if full:
                yield writer.flush()
    last = writer.flush()
    if last is not None:
        yield last


def _parse_slices(batches, drop_tags, extra_vrs, on_error):
    """mapInArrow body for pending member rows: inflate, check the CRC, parse."""
    from archivescan.functions.archive import BadMember, BatchWriter, inflate_member
    from archivescan.functions.dicom import NotDicom, instance_json

    from pyspark.sql.pandas.types import to_arrow_schema

    writer = BatchWriter(to_arrow_schema(STAGE_SCHEMA))
    for batch in batches:
        for row in batch.to_pylist():
            keep = {k: row[k] for k in ("file_path", "mtime_us", "member_index", "member", "path")}
            try:
                data = inflate_member(row["raw"], row["method"], row["crc"], row["flags"])
                text, file_hash, pixel_hash = instance_json(data, drop_tags, extra_vrs)
            except (BadMember, NotDicom) as exc:
                reason = "bad_member" if isinstance(exc, BadMember) else "not_dicom"
                if on_error == "fail":
                    raise BadInputError(f"Processing {row['file_path']} (member {row['member']}) failed: "
                                        f"{reason}: {exc}") from exc
                full = writer.add(**keep, reason=reason)
            else:
                full = writer.add(len(text), **keep, length=len(data), hash=file_hash, pixel_hash=pixel_hash,
                                  meta=text)
            if full:
                yield writer.flush()
    last = writer.flush()
    if last is not None:
        yield last


def _member_ordinals(rows: DataFrame) -> DataFrame:
    """Fill ``ordinal`` (1.. per file, in member order) for the good rows of split archives.

    Ranks (file, member index) keys with the range-partitioned prefix sum, so
    the members of one huge archive are numbered by many tasks, never by one
    window over the whole file.
    """
    # A loose file has no member index; -1 keeps it a usable join key.
    index = F.coalesce(F.col("member_index"), F.lit(-1)).alias("_index")
    keys = rows.select(F.struct("file_path", index).alias("_key"), F.lit(1).alias("_one"))
    members = keys.count()
    ranked = group_offsets(keys, "_key", "_one", members)
    ranked = ranked.select(F.col("_key.file_path").alias("file_path"), F.col("_key._index").alias("_index"),
                           "_offset")
    starts = ranked.groupBy("file_path").agg(F.min("_offset").alias("_start"))
    if members <= BROADCAST_ROWS:
        # One row per archive, and there are no more archives than members.
        starts = F.broadcast(starts)
    ordinals = (ranked.join(starts, "file_path")
                .select("file_path", "_index", (F.col("_offset") - F.col("_start") + 1).cast("int")
                        .alias("ordinal")))
    return (rows.drop("ordinal").withColumn("_index", index).join(ordinals, ["file_path", "_index"])
            .select(*STAGE_SCHEMA.names))


class DicomScan:
    """Result of one pass over the bytes.

    ``rows``: good instances without row ids (``file_path, modification_time,
    member_index, member, path, length, hash, pixel_hash, meta``), for reports
    that never show an id; ``instances``: the same rows with the dense
    ``rowid``, computed on first use; ``rejections``: files and members the
    scan refused, with the reason.
    """

    def __init__(self, staged: DataFrame, files: int | None = None):
        self._staged = staged
        self._files = files
        self._instances = None
        self.rows = staged.filter(F.col("reason").isNull()).select(
            "path", "meta", "file_path", F.timestamp_micros("mtime_us").alias("modification_time"),
            "member_index", "member", "length", "hash", "pixel_hash")
        self.rejections = staged.filter(F.col("reason").isNotNull()).select(
            F.col("file_path").alias("path"), "member_index", "member", "reason")

    @property
    def instances(self) -> DataFrame:
        if self._instances is None:
            good = self._staged.filter(F.col("reason").isNull())
            self._instances = with_dense_rowid(good, "file_path", "ordinal", groups=self._files).select(
                "rowid", "path", "meta", "file_path",
                F.timestamp_micros("mtime_us").alias("modification_time"),
                "member_index", "member", "length", "hash", "pixel_hash")
        return self._instances


def scan_dicom(files: DataFrame, drop_tags=DEFAULT_DROP_TAGS, on_error: str = "skip",
               num_partitions: int | None = None, extra_vrs: dict | None = None,
               split_bytes: int | None = SPLIT_BYTES) -> DicomScan:
    """Scan the selected listing rows: ``.dcm`` rows are instances, others are ZIP archives.

    ``drop_tags`` lists top-level keys removed from ``meta`` (a comma-separated
    string or a sequence; items are trimmed, case-folded, and may name ``hash``
    or ``pixel_hash``). ``on_error="fail"`` stops the job at the first bad
    file or member with an error naming it. ``num_partitions`` spreads the file
    rows over that many tasks, or over more where those would read too much each
    (see :func:`spread`); by default the listing's own partitioning is kept unless
    it has fewer partitions than the cluster has cores. ``rowid`` does not depend on it.

    Archives larger than ``split_bytes`` are spread by member: the first pass
    slices out their compressed ``.dcm`` members, which are then repartitioned
    by (archive, member) and inflated and parsed by many tasks.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if num_partitions is not None and int(num_partitions) < 1:
        raise ValueError("num_partitions must be at least 1")
    spark = files.sparkSession
    ensure_workers(spark)
    drop = normalise_tag_list(drop_tags)
    rows = files.select("path", F.unix_micros("modification_time").alias("mtime_us"), "content")
    rows = spread(rows, num_partitions)
    counter = spark.sparkContext.accumulator(0)
    files_with_rows = spark.sparkContext.accumulator(0)
    body = functools.partial(_scan_batches, drop_tags=drop, extra_vrs=extra_vrs, on_error=on_error,
                             split_bytes=split_bytes, pending=counter, files_with_rows=files_with_rows)
    with bounded_file_batches(spark):
        staged = stage(rows.mapInArrow(body, STAGE_SCHEMA), "dicom-scan")
    if split_bytes is None or counter.value == 0:
        return DicomScan(staged, files=files_with_rows.value)
    pending = staged.filter(F.col("raw").isNotNull())
    tasks = max(spark.sparkContext.defaultParallelism,
                int(pending.agg(F.sum(F.length("raw"))).first()[0] // (64 * 1024 * 1024)) + 1)
    parse = functools.partial(_parse_slices, drop_tags=drop, extra_vrs=extra_vrs, on_error=on_error)
    split = stage(pending.repartition(tasks, "file_path", "member_index").mapInArrow(parse, STAGE_SCHEMA),
                  "dicom-split")
    good = _member_ordinals(split.filter(F.col("reason").isNull()))
    combined = (staged.filter(F.col("raw").isNull())
                .unionByName(good).unionByName(split.filter(F.col("reason").isNotNull())))
    return DicomScan(combined)


MEMBER_ROWS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("mtime_us", T.LongType()),
    T.StructField("member_index", T.IntegerType()),
    T.StructField("member", T.StringType()),
    T.StructField("stored", T.LongType()),
    T.StructField("reason", T.StringType()),
])


def _list_members(batches, on_error):
    """Path mode, first pass: one row per ``.dcm`` member from each archive's central directory."""
    from archivescan.functions.archive import BadArchive, BatchWriter, is_directory, open_archive_at

    from pyspark.sql.pandas.types import to_arrow_schema

    writer = BatchWriter(to_arrow_schema(MEMBER_ROWS))
    for batch in batches:
        for row in batch.to_pylist():
            path, mtime = row["path"], row["mtime_us"]
            if path.lower().endswith(".dcm"):
                full = writer.add(file_path=path, mtime_us=mtime, stored=row["length"])
            else:
                try:
                    archive = open_archive_at(path)
                except BadArchive as exc:
                    if on_error == "fail":
                        raise BadInputError(f"Processing {path} failed: bad_archive: {exc}") from exc
                    full = writer.add(file_path=path, mtime_us=mtime, reason="bad_archive")
                else:
                    full = False
                    for index, info in enumerate(archive.infolist()):
                        if is_directory(info.filename) or not info.filename.lower().endswith(".dcm"):
                            continue
                        full = writer.add(file_path=path, mtime_us=mtime, member_index=index, member=info.filename,
                                          stored=info.compress_size) or full
            if full:
                yield writer.flush()
    last = writer.flush()
    if last is not None:
        yield last


def _read_members(batches, drop_tags, extra_vrs, on_error):
    """Path mode, second pass: read the listed members from storage and parse them."""
    from archivescan.functions.archive import (BadArchive, BadMember, BatchWriter, open_archive_at, open_path,
                                               read_member)
    from archivescan.functions.dicom import NotDicom, instance_json

    from pyspark.sql.pandas.types import to_arrow_schema

    writer = BatchWriter(to_arrow_schema(STAGE_SCHEMA))
    archives = {}
    for batch in batches:
        for row in batch.to_pylist():
            path, index, name = row["file_path"], row["member_index"], row["member"]
            keep = {"file_path": path, "mtime_us": row["mtime_us"], "member_index": index, "member": name,
                    "path": path if name is None else f"{path}::{name}"}
            try:
                if name is None:
                    with open_path(path) as handle:
                        data = handle.read()
                else:
                    if path not in archives:
                        archives.clear()
                        archives[path] = open_archive_at(path)
                    data = read_member(archives[path], archives[path].infolist()[index])
                text, file_hash, pixel_hash = instance_json(data, drop_tags, extra_vrs)
            except (BadArchive, BadMember, NotDicom) as exc:
                reason = ("not_dicom" if isinstance(exc, NotDicom) else
                          "bad_member" if isinstance(exc, BadMember) else "bad_archive")
                if on_error == "fail":
                    where = path if name is None else f"{path} (member {name})"
                    raise BadInputError(f"Processing {where} failed: {reason}: {exc}") from exc
                full = writer.add(**keep, reason=reason)
            else:
                full = writer.add(len(text), **keep, length=len(data), hash=file_hash, pixel_hash=pixel_hash,
                                  meta=text)
            if full:
                yield writer.flush()
    last = writer.flush()
    if last is not None:
        yield last


def scan_dicom_paths(files: DataFrame, drop_tags=DEFAULT_DROP_TAGS, on_error: str = "skip",
                     task_bytes: int = 64 * 1024 * 1024, extra_vrs: dict | None = None) -> DicomScan:
    """The DICOM scan for a listing without ``content``: tasks read files from storage by path.

    The first pass reads each archive's central directory (a few KB to MB) and
    lists its ``.dcm`` members; member rows, which carry no bytes, are spread
    over about ``total stored bytes / task_bytes`` tasks by (archive, member),
    and each task reads only its members' byte ranges. No file content passes
    through the JVM, archives beyond 2 GiB work, and one huge archive is read
    by many tasks. Results equal :func:`scan_dicom` on the same files.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    spark = files.sparkSession
    ensure_workers(spark)
    drop = normalise_tag_list(drop_tags)
    listed = files.select("path", F.unix_micros("modification_time").alias("mtime_us"), "length")
    listed = spread(listed, None)
    members = stage(listed.mapInArrow(functools.partial(_list_members, on_error=on_error), MEMBER_ROWS),
                    "dicom-members")
    good = members.filter(F.col("reason").isNull())
    stored = good.agg(F.sum("stored")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, int(stored // task_bytes) + 1)
    read = functools.partial(_read_members, drop_tags=drop, extra_vrs=extra_vrs, on_error=on_error)
    parsed = stage(good.repartition(tasks, "file_path", "member_index")
                   .sortWithinPartitions("file_path", "member_index")
                   .mapInArrow(read, STAGE_SCHEMA), "dicom-paths")
    bad_files = (members.filter(F.col("reason").isNotNull())
                 .select(*[F.col(c) if c in MEMBER_ROWS.names and c != "stored" else F.lit(None)
                           .cast(STAGE_SCHEMA[c].dataType).alias(c) for c in STAGE_SCHEMA.names]))
    bad_files = bad_files.withColumn("path", F.col("file_path"))
    instances = _member_ordinals(parsed.filter(F.col("reason").isNull()))
    return DicomScan(instances.unionByName(parsed.filter(F.col("reason").isNotNull())).unionByName(bad_files))


def spread(rows: DataFrame, num_partitions: int | None) -> DataFrame:
    """Give file rows the wanted number of tasks, by default at least one for each core.

    Input splits are joined for fewer tasks, but at most ``JOINED_SPLITS`` of them, so that a task's
    share does not grow with the table. File bytes are shuffled only where a table has fewer splits
    than wanted tasks, such as a small one stored as one file.
    """
    splits = rows.rdd.getNumPartitions()
    wanted = int(num_partitions or max(splits, rows.sparkSession.sparkContext.defaultParallelism))
    return rows.coalesce(max(wanted, -(-splits // JOINED_SPLITS))) if wanted <= splits else rows.repartition(wanted, "path")


def vrs_by_tag(entries) -> dict[int, str]:
    """Value representations by tag number from ``(tag, vr)`` pairs; entries without a single VR are left out."""
    return {int(tag, 16): vr for tag, vr in entries if tag and vr and len(vr) == 2}


def ingest_rows(scan: DicomScan) -> DataFrame:
    """The ingest table's columns: ``rowid, path, meta``."""
    return scan.instances.select("rowid", "path", "meta")
