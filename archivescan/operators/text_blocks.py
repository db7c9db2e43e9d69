"""An index of large zipped text members by blocks of whole lines.

A deflated member can only be read from its start, so one task has to read it all. The index is
made in one such pass. It keeps a restart point for each block of about a megabyte of text, and
from then on any number of tasks read blocks of the same member, each inflating little more than
its own. Neither pass holds more than a piece of a member, whatever its size or that of its lines.
"""

from __future__ import annotations

import functools
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from archivescan.operators.dicom_scan import spread
from archivescan.operators.rowid import stage
from archivescan.operators.text_lines import TEXT_MEMBER_ROWS, _list_text_members
from archivescan.session import ensure_workers

WINDOW_BYTES = 1024 * 1024
# Text that one task reads through the index.
TASK_BYTES = 64 * 1024 * 1024

BLOCKS = """archive string, member_index int, member string, block bigint, first_line bigint, lines bigint, start bigint,
            bytes bigint, method int, restart_position bigint, restart_bits int, restart_offset bigint, restart_window binary"""


def line_blocks(pieces, window: int = WINDOW_BYTES):
    """Blocks of whole lines from the ``(restart point, bytes)`` pieces of a text.

    A line belongs to the window of ``window`` bytes that holds its first byte. Yields the restart
    point, then window number, number of the first line, lines, start and size of each block.
    """
    offset, first_line, start, newlines, restart, last = 0, 1, None, 0, None, b""
    for point, data in pieces:
        position = 0
        while position < len(data):
            if start is None:
                start, newlines, restart = offset + position, 0, point
            # The block ends with the first line end after which the next window has begun.
            next_window = (start // window + 1) * window - offset
            end = data.find(b"\n", max(next_window - 1, position)) + 1
            newlines += data.count(b"\n", position, end or len(data))
            if not end:
                break
            yield restart, start // window, first_line, newlines, start, offset + end - start
            first_line += newlines
            start, position = None, end
        offset += len(data)
        last = data[-1:]
    if start is not None:
        yield restart, start // window, first_line, newlines + (last != b"\n"), start, offset - start


def _readable(archive, info) -> bool:
    """Whether a member can be read to its end and has its stored checksum."""
    from archivescan.functions.archive import READ_ERRORS
    from archivescan.functions.restart import READ_BYTES

    try:
        with archive.open(info) as member:
            while member.read(READ_BYTES):
                pass
    except READ_ERRORS:
        return False
    return True


def _index_members(batches, window, schema):
    from archivescan.functions.archive import BatchWriter, open_archive_at, open_path
    from archivescan.functions.restart import member_text

    writer = BatchWriter(schema)
    for batch in batches:
        for row in batch.to_pylist():
            with open_archive_at(row["archive"]) as archive, open_path(row["archive"]) as handle:
                info = archive.infolist()[row["member_index"]]
                if not _readable(archive, info):
                    continue
                for restart, block, first_line, lines, start, size in line_blocks(member_text(archive, info, handle), window):
                    if writer.add(len(restart.window), archive=row["archive"], member_index=row["member_index"], member=row["member"],
                                  block=block, first_line=first_line, lines=lines, start=start, bytes=size, method=info.compress_type,
                                  restart_position=restart.position, restart_bits=restart.bits, restart_offset=restart.offset,
                                  restart_window=zlib.compress(restart.window)):
                        yield writer.flush()
    last = writer.flush()
    if last is not None:
        yield last


def index_text_blocks(files: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """One row for each block of whole lines of every text member in a listing of archives (``path``, ``modification_time``).

    Archives and members that can't be read give no rows, nor do empty members. Tasks read the archives
    by path. The result is staged, and can be saved to be used by later jobs.
    """
    ensure_workers(files.sparkSession)
    listed = spread(files.select("path", F.unix_micros("modification_time").alias("mtime_us")), None)
    members = stage(listed.mapInArrow(functools.partial(_list_text_members, on_error="skip"), TEXT_MEMBER_ROWS), "text-members")
    readable = members.filter("reason is null").select("archive", "member_index", "member", "stored")
    body = functools.partial(_index_members, window=window, schema=to_arrow_schema(T.StructType.fromDDL(BLOCKS)))
    return stage(readable.repartition(_tasks(readable, "stored"), "archive", "member_index").mapInArrow(body, BLOCKS), "text-blocks")


def _tasks(rows: DataFrame, size: str) -> int:
    total = rows.agg(F.sum(size)).first()[0] or 0
    return max(rows.sparkSession.sparkContext.defaultParallelism, total // TASK_BYTES + 1)


def block_pieces(row: dict):
    """The bytes of one indexed block, in pieces, read from its restart point."""
    from archivescan.functions.archive import DEFLATED, BadMember, open_archive_at, open_path
    from archivescan.functions.restart import READ_BYTES, Restart, inflate_from

    skip, left = row["start"] - row["restart_offset"], row["bytes"]
    if row["method"] == DEFLATED:
        restart = Restart(row["restart_position"], row["restart_bits"], row["restart_offset"], zlib.decompress(row["restart_window"]))
        with open_path(row["archive"]) as handle:
            for _, data in inflate_from(handle, restart):
                piece = data[skip:skip + left]
                skip, left = max(0, skip - len(data)), left - len(piece)
                if piece:
                    yield piece
                if not left:
                    return
        raise BadMember("the archive has changed since it was indexed")
    with open_archive_at(row["archive"]) as archive, archive.open(archive.infolist()[row["member_index"]]) as member:
        member.seek(row["start"])
        while left:
            piece = member.read(min(left, READ_BYTES))
            if not piece:
                raise BadMember("the archive has changed since it was indexed")
            left -= len(piece)
            yield piece


def _read_blocks(batches, schema):
    from archivescan.functions.archive import BatchWriter

    writer = BatchWriter(schema)
    for batch in batches:
        for row in batch.to_pylist():
            for number, piece in enumerate(block_pieces(row)):
                if writer.add(len(piece), **row, piece=number, content=piece):
                    yield writer.flush()
    last = writer.flush()
    if last is not None:
        yield last


def _digest_blocks(batches, schema):
    import hashlib

    from archivescan.functions.archive import BatchWriter

    writer = BatchWriter(schema)
    for batch in batches:
        for row in batch.to_pylist():
            digest = hashlib.sha1()
            for piece in block_pieces(row):
                digest.update(piece)
            if writer.add(**row, sha1=digest.hexdigest()):
                yield writer.flush()
    last = writer.flush()
    if last is not None:
        yield last


def _through_index(blocks: DataFrame, body, columns: str) -> DataFrame:
    ensure_workers(blocks.sparkSession)
    schema = T.StructType(blocks.schema.fields + T.StructType.fromDDL(columns).fields)
    return (blocks.repartition(_tasks(blocks, "bytes"), "archive", "member_index", "block")
            .mapInArrow(functools.partial(body, schema=to_arrow_schema(schema)), schema)
            .drop("method", "restart_position", "restart_bits", "restart_offset", "restart_window"))


def read_text_blocks(blocks: DataFrame) -> DataFrame:
    """The bytes of the given rows of an index: ``content`` in numbered pieces, so that no line is too long for a row."""
    return _through_index(blocks, _read_blocks, "piece int, content binary")


def with_block_digests(blocks: DataFrame) -> DataFrame:
    """The given rows of an index with the SHA-1 of each block's bytes, read through the index."""
    return _through_index(blocks, _digest_blocks, "sha1 string")
