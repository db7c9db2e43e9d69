"""Zipped text: lines with provenance, member statistics and rejections.

One ``mapInArrow`` stage opens each archive in memory and emits every
non-directory member as line-aligned chunks of bounded size (a member is cut
only right after a ``\\n``, so no line spans two chunks and a very large
member never becomes one huge value). Each chunk carries the number of its
first line, the member's UTF-8 validity and its SHA-1. Splitting into lines,
stripping terminators and counting blank or CRLF lines then happen in the JVM
with built-in string functions.

Bad input follows the scan's policy: ``skip`` (the default) drops an archive
that is not a ZIP, a member failing its CRC, or a member that is not UTF-8,
and reports it; ``fail`` stops the job with an error naming the archive.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from archivescan.operators.dicom_scan import BadInputError, spread
from archivescan.operators.rowid import stage
from archivescan.session import bounded_file_batches, ensure_workers

# Target chunk size; a single longer line makes a longer chunk.
CHUNK_BYTES = 4 * 1024 * 1024
# Control characters of Latin-1, without tab, line feed, form feed and carriage return.
LATIN1_CONTROLS = re.compile(rb"[\x00-\x08\x0b\x0e-\x1f\x7f-\x9f]")

CHUNK_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("mtime_us", T.LongType()),
    T.StructField("member_index", T.IntegerType()),
    T.StructField("member", T.StringType()),
    T.StructField("chunk", T.IntegerType()),
    T.StructField("first_line", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("last_chunk", T.BooleanType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("sha1", T.StringType()),
    T.StructField("utf8", T.BooleanType()),
    T.StructField("bad_offset", T.LongType()),
    T.StructField("latin1", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("method", T.IntegerType()),
    T.StructField("crc", T.LongType()),
    T.StructField("flags", T.IntegerType()),
    T.StructField("raw", T.BinaryType()),
])

# Archives larger than this hand their members, still compressed, to other
# tasks (see the DICOM scan), so one huge export is read by many tasks.
SPLIT_BYTES = 256 * 1024 * 1024


def _chunks(data: bytes, limit: int):
    """Split ``data`` after newlines into pieces of about ``limit`` bytes."""
    if len(data) <= limit:
        yield 0, data
        return
    start = 0
    while start < len(data):
        cut = data.rfind(b"\n", start, start + limit)
        if cut < start:
            cut = data.find(b"\n", start + limit)
            if cut == -1:
                cut = len(data) - 1
        yield start, data[start : cut + 1]
        start = cut + 1


def _emit_member(writer, reject, path, mtime, index, name, data, chunk_bytes):
    """Chunk rows of one member's bytes; yields full batches."""
    import hashlib

    utf8, bad_offset, latin1 = True, None, None
    try:
        data.decode("utf-8")
    except UnicodeDecodeError as exc:
        utf8, bad_offset, latin1 = False, exc.start, not LATIN1_CONTROLS.search(data)
        if reject(path, mtime, index, name, "not_utf8", exc):
            yield writer.flush()
    digest = hashlib.sha1(data).hexdigest()
    first_line = 1
    pieces = list(_chunks(data, chunk_bytes))
    for number, (_, piece) in enumerate(pieces):
        full = writer.add(len(piece), archive=path, mtime_us=mtime, member_index=index, member=name,
                          chunk=number, first_line=first_line, content=piece,
                          last_chunk=number == len(pieces) - 1, bytes=len(data), sha1=digest, utf8=utf8,
                          bad_offset=bad_offset, latin1=latin1)
        first_line += piece.count(b"\n")
        if full:
            yield writer.flush()


def _rejecter(writer, on_error):
    def reject(archive, mtime, index, member, reason, detail):
        if on_error == "fail":
            where = archive if member is None else f"{archive} (member {member})"
            raise BadInputError(f"Processing {where} failed: {reason}: {detail}")
        return writer.add(archive=archive, mtime_us=mtime, member_index=index, member=member, reason=reason)

    return reject


def _text_batches(batches, on_error, chunk_bytes, split_bytes=None, pending=None):
    import pyarrow as pa

    from archivescan.functions.archive import (BadArchive, BadMember, BatchWriter, is_directory,
                                               open_archive, raw_member, read_member)
    from pyspark.sql.pandas.types import to_arrow_schema

    writer = BatchWriter(to_arrow_schema(CHUNK_SCHEMA))
    reject = _rejecter(writer, on_error)
    for batch in batches:
        paths = batch.column("path").to_pylist()
        mtimes = batch.column("mtime_us").to_pylist()
        contents = batch.column("content")
        for row, path in enumerate(paths):
            mtime = mtimes[row]
            buffer = contents[row].as_buffer() if contents[row].is_valid else pa.py_buffer(b"")
            try:
                archive = open_archive(buffer)
            except BadArchive as exc:
                if reject(path, mtime, None, None, "bad_archive", exc):
                    yield writer.flush()
                continue
            split = split_bytes is not None and len(buffer) > split_bytes
            for index, info in enumerate(archive.infolist()):
                if is_directory(info.filename):
                    continue
                try:
                    if split:
                        raw = raw_member(memoryview(buffer), info)
                        if pending is not None:
                            pending.add(1)
                        if writer.add(len(raw), archive=path, mtime_us=mtime, member_index=index,
                                      member=info.filename, method=info.compress_type, crc=info.CRC,
                                      flags=info.flag_bits, raw=raw):
                            yield writer.flush()
                        continue
                    data = read_member(archive, info)
                except BadMember as exc:
                    if reject(path, mtime, index, info.filename, "bad_member", exc):
                        yield writer.flush()
                    continue
                yield from _emit_member(writer, reject, path, mtime, index, info.filename, data, chunk_bytes)
    last = writer.flush()
    if last is not None:
        yield last


def _text_slices(batches, on_error, chunk_bytes):
    """Second pass for split archives: inflate each member and emit its chunks."""
    from archivescan.functions.archive import BadMember, BatchWriter, inflate_member
    from pyspark.sql.pandas.types import to_arrow_schema

    writer = BatchWriter(to_arrow_schema(CHUNK_SCHEMA))
    reject = _rejecter(writer, on_error)
    for batch in batches:
        for row in batch.to_pylist():
            try:
                data = inflate_member(row["raw"], row["method"], row["crc"], row["flags"])
            except BadMember as exc:
                if reject(row["archive"], row["mtime_us"], row["member_index"], row["member"], "bad_member", exc):
                    yield writer.flush()
                continue
            yield from _emit_member(writer, reject, row["archive"], row["mtime_us"], row["member_index"],
                                    row["member"], data, chunk_bytes)
    last = writer.flush()
    if last is not None:
        yield last


@dataclass
class TextScan:
    """Chunks of every readable member (``utf8`` flags the valid ones) and rejections."""

    chunks: DataFrame
    rejections: DataFrame


def scan_text(files: DataFrame, on_error: str = "skip", num_partitions: int | None = None,
              chunk_bytes: int = CHUNK_BYTES, split_bytes: int | None = SPLIT_BYTES) -> TextScan:
    """Expand text archives once; both the lines and the reports read the staged result.

    Archives larger than ``split_bytes`` are read by member in a second,
    repartitioned pass.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    if num_partitions is not None and int(num_partitions) < 1:
        raise ValueError("num_partitions must be at least 1")
    ensure_workers(files.sparkSession)
    rows = spread(files.select("path", F.unix_micros("modification_time").alias("mtime_us"), "content"),
                  num_partitions)
    spark = files.sparkSession
    counter = spark.sparkContext.accumulator(0)
    body = functools.partial(_text_batches, on_error=on_error, chunk_bytes=chunk_bytes, split_bytes=split_bytes,
                             pending=counter)
    with bounded_file_batches(spark):
        staged = stage(rows.mapInArrow(body, CHUNK_SCHEMA), "text-scan")
    if split_bytes is not None and counter.value > 0:
        pending = staged.filter(F.col("raw").isNotNull())
        tasks = max(spark.sparkContext.defaultParallelism,
                    int(pending.agg(F.sum(F.length("raw"))).first()[0] // (64 * 1024 * 1024)) + 1)
        second = functools.partial(_text_slices, on_error=on_error, chunk_bytes=chunk_bytes)
        split = stage(pending.repartition(tasks, "archive", "member_index").mapInArrow(second, CHUNK_SCHEMA),
                      "text-split")
        staged = staged.filter(F.col("raw").isNull()).unionByName(split)
    chunks = staged.filter(F.col("chunk").isNotNull())
    rejections = staged.filter(F.col("reason").isNotNull()).select(
        F.col("archive").alias("path"), "member_index", "member", "reason")
    return TextScan(chunks, rejections)


def chunk_lines(chunks: DataFrame, keep=(), keep_newline: bool = False) -> DataFrame:
    """``archive, member_index, member, line_no, text`` from UTF-8 chunks.

    A member splits after each ``\\n``; a last unterminated line counts; an
    empty member gives no rows; ``text`` loses its ``\\n`` or ``\\r\\n`` unless
    ``keep_newline`` is set, in which case each line keeps its terminator.
    """
    text = F.decode(F.col("content"), "UTF-8")
    # Drop one final newline, then split: each segment is one line, and an
    # empty member has none. No filter after the explode needs the chunk.
    body = F.regexp_replace(text, r"\n\z", "")
    parts = F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    # Per-chunk values are computed before the explode; expressions written next
    # to the generator would be evaluated again for every exploded line.
    per_chunk = (chunks.filter(F.col("utf8"))
                 .select("archive", "member_index", "member", "first_line", *keep, parts.alias("_parts"),
                         F.size(parts).alias("_segments"),
                         (F.col("last_chunk") & ~text.endswith("\n")).alias("_open_tail")))
    exploded = per_chunk.select("archive", "member_index", "member", "first_line", *keep, "_segments", "_open_tail",
                                F.posexplode("_parts").alias("pos", "segment"))
    # The last segment of a member that does not end in a newline has no
    # terminator at all, so a carriage return there is text.
    tail = F.col("_open_tail") & (F.col("pos") == F.col("_segments") - 1)
    if keep_newline:
        line = F.when(tail, F.col("segment")).otherwise(F.concat(F.col("segment"), F.lit("\n")))
    else:
        line = F.when(tail, F.col("segment")).otherwise(F.regexp_replace("segment", r"\r\z", ""))
    return exploded.select("archive", "member_index", "member",
                           (F.col("first_line") + F.col("pos")).cast("long").alias("line_no"),
                           line.alias("text"), *keep)


def read_lines(files: DataFrame, on_error: str = "skip", num_partitions: int | None = None,
               keep_newline: bool = False) -> DataFrame:
    """Lines of every member of every archive in ``files``."""
    return chunk_lines(scan_text(files, on_error, num_partitions).chunks, keep_newline=keep_newline)


def tag_lines(lines: DataFrame) -> DataFrame:
    """One string per line: ``<archive>, <member> <text>``."""
    return lines.select(F.concat(F.col("archive"), F.lit(", "), F.col("member"), F.lit(" "),
                                 F.col("text")).alias("line"))


def member_stats(chunks: DataFrame) -> DataFrame:
    """Per member: bytes, lines, blank lines, CRLF endings, final newline, UTF-8 validity.

    Counts are over bytes (decoded as Latin-1, which maps each byte to one
    character), so members that are not UTF-8 are counted too.
    """
    raw = F.decode(F.col("content"), "ISO-8859-1")
    parts = F.split(raw, "\n", -1)
    n = F.size(parts)
    terminated = F.slice(parts, 1, n - 1)
    tail = F.element_at(parts, -1)
    lines = (n - 1) + F.when(tail != "", 1).otherwise(0)
    blank = (F.size(F.filter(terminated, lambda s: s.rlike(r"^[ \t\r]*\z")))
             + F.when((tail != "") & tail.rlike(r"^[ \t\r]*\z"), 1).otherwise(0))
    crlf = F.size(F.filter(terminated, lambda s: s.endswith("\r")))
    per_chunk = chunks.select(
        "archive", "member_index", "member", "bytes", "utf8",
        lines.alias("lines"), blank.alias("blank"), crlf.alias("crlf"),
        F.when(F.col("last_chunk"), raw.endswith("\n")).alias("_final"))
    return (per_chunk.groupBy("archive", "member_index", "member", "bytes", "utf8")
            .agg(F.sum("lines").cast("long").alias("lines"),
                 F.sum("blank").cast("long").alias("blank_lines"),
                 F.sum("crlf").cast("long").alias("crlf_lines"),
                 F.coalesce(F.max("_final"), F.lit(False)).alias("final_newline"))
            .select("archive", "member_index", "member", "bytes", "lines", "blank_lines", "crlf_lines",
                    "final_newline", "utf8"))


def member_encodings(chunks: DataFrame) -> DataFrame:
    """Per member: ``utf8``, else ``latin1`` when no byte is a control character but white space, else ``neither``.

    ``bad_offset`` is where the first invalid UTF-8 sequence starts.
    """
    encoding = F.when(F.col("utf8"), "utf8").when(F.col("latin1"), "latin1").otherwise("neither")
    return chunks.filter(F.col("chunk") == 0).select("archive", "member_index", "member", encoding.alias("encoding"), "bad_offset")


def duplicate_members(chunks: DataFrame) -> DataFrame:
    """Members stored more than once with identical, non-empty bytes."""
    members = (chunks.filter((F.col("chunk") == 0) & (F.col("bytes") > 0))
               .select("sha1", F.concat_ws("::", "archive", "member").alias("location")))
    return (members.groupBy("sha1")
            .agg(F.count("*").alias("copies"), F.array_sort(F.collect_list("location")).alias("locations"))
            .filter(F.col("copies") >= 2))


def grep_lines(lines: DataFrame, literal: str) -> DataFrame:
    """Lines containing ``literal`` (case-sensitive, no pattern syntax)."""
    return lines.filter(F.instr(F.col("text"), literal) > 0)


TEXT_MEMBER_ROWS = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("mtime_us", T.LongType()),
    T.StructField("member_index", T.IntegerType()),
    T.StructField("member", T.StringType()),
    T.StructField("stored", T.LongType()),
    T.StructField("reason", T.StringType()),
])


def _list_text_members(batches, on_error):
    """Path mode, first pass: one row per non-directory member, from the central directory."""
    from archivescan.functions.archive import BadArchive, BatchWriter, is_directory, open_archive_at
    from pyspark.sql.pandas.types import to_arrow_schema

    writer = BatchWriter(to_arrow_schema(TEXT_MEMBER_ROWS))
    for batch in batches:
        for row in batch.to_pylist():
            try:
                archive = open_archive_at(row["path"])
            except BadArchive as exc:
                if on_error == "fail":
                    raise BadInputError(f"Processing {row['path']} failed: bad_archive: {exc}") from exc
                if writer.add(archive=row["path"], mtime_us=row["mtime_us"], reason="bad_archive"):
                    yield writer.flush()
                continue
            for index, info in enumerate(archive.infolist()):
                if is_directory(info.filename):
                    continue
                if writer.add(archive=row["path"], mtime_us=row["mtime_us"], member_index=index,
                              member=info.filename, stored=info.compress_size):
                    yield writer.flush()
    last = writer.flush()
    if last is not None:
        yield last


def _read_text_members(batches, on_error, chunk_bytes):
    """Path mode, second pass: read the listed members from storage and emit their chunks."""
    from archivescan.functions.archive import BadArchive, BadMember, BatchWriter, open_archive_at, read_member
    from pyspark.sql.pandas.types import to_arrow_schema

    writer = BatchWriter(to_arrow_schema(CHUNK_SCHEMA))
    reject = _rejecter(writer, on_error)
    archives = {}
    for batch in batches:
        for row in batch.to_pylist():
            path, index, name = row["archive"], row["member_index"], row["member"]
            try:
                if path not in archives:
                    archives.clear()
                    archives[path] = open_archive_at(path)
                data = read_member(archives[path], archives[path].infolist()[index])
            except (BadArchive, BadMember) as exc:
                if reject(path, row["mtime_us"], index, name, "bad_member", exc):
                    yield writer.flush()
                continue
            yield from _emit_member(writer, reject, path, row["mtime_us"], index, name, data, chunk_bytes)
    last = writer.flush()
    if last is not None:
        yield last


def scan_text_paths(files: DataFrame, on_error: str = "skip", chunk_bytes: int = CHUNK_BYTES,
                    task_bytes: int = 64 * 1024 * 1024) -> TextScan:
    """The text scan for a listing without ``content``: tasks read members from storage by path.

    Central directories are listed first; member rows (no bytes) are spread
    over about ``total stored bytes / task_bytes`` tasks by (archive, member),
    and each task reads only its members. Results equal :func:`scan_text`.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    spark = files.sparkSession
    ensure_workers(spark)
    listed = spread(files.select("path", F.unix_micros("modification_time").alias("mtime_us")), None)
    members = stage(listed.mapInArrow(functools.partial(_list_text_members, on_error=on_error), TEXT_MEMBER_ROWS),
                    "text-members")
    good = members.filter(F.col("reason").isNull())
    stored = good.agg(F.sum("stored")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, int(stored // task_bytes) + 1)
    read = functools.partial(_read_text_members, on_error=on_error, chunk_bytes=chunk_bytes)
    staged = stage(good.repartition(tasks, "archive", "member_index")
                   .sortWithinPartitions("archive", "member_index")
                   .mapInArrow(read, CHUNK_SCHEMA), "text-paths")
    bad_archives = members.filter(F.col("reason").isNotNull()).select(
        F.col("archive").alias("path"), F.col("member_index"), F.col("member"), "reason")
    rejections = staged.filter(F.col("reason").isNotNull()).select(
        F.col("archive").alias("path"), "member_index", "member", "reason").unionByName(bad_archives)
    return TextScan(staged.filter(F.col("chunk").isNotNull()), rejections)
