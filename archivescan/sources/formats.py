"""Named formats: ``spark.read.format("zipdcm" | "Zip" | "fake")``.

These are Spark Python data sources for callers who want the familiar
``spark.read.format(...).option(...).load(path)`` form over a real file
system. They share the per-file helpers of the DataFrame jobs, but a data
source cannot return a DataFrame plan, so:

* ``zipdcm`` numbers rows ``file index * 2**32 + ordinal``: unique and in file
  then member order, but not dense. The DataFrame job
  :func:`archivescan.operators.dicom_scan.scan_dicom` gives dense ids.
* ``Zip`` splits lines in Python inside the task; the DataFrame job
  :func:`archivescan.operators.text_lines.read_lines` splits them in the JVM.
* ``fake`` computes the same hash formulas as
  :func:`archivescan.operators.transactions.synthetic_transactions`, row for
  row, without a JVM expression per column.

Files are listed on the driver (sorted by path) and split into contiguous groups of
about equal bytes: ``numPartitions`` of them at most, or by default one for each 64 MB.
Each task opens its own files, so file bytes never pass through the driver. A filter on
``path`` (``zipdcm``) or on the start of ``line`` (``Zip``) leaves out archives that can't match.

``spark.readStream.format("zipdcm")`` follows a folder; see :class:`ZipDicomStream`.
"""

from __future__ import annotations

import fnmatch
import hashlib
import os

from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, In, InputPartition,
                                    StringStartsWith)

from archivescan.functions.dicom import DEFAULT_DROP_TAGS, normalise_tag_list
from archivescan.sources.file_log import FileLog

# Bytes of archives for each task, unless the caller names a number of tasks.
TASK_BYTES = 64 * 1024 * 1024


class FileGroup(InputPartition):
    """Consecutive files of the sorted listing: ``(index, path)`` pairs."""

    def __init__(self, files):
        self.files = files


def _filesystem(path: str):
    """``(pyarrow filesystem, path inside it, prefix to rebuild full paths)``."""
    from pyarrow import fs

    if path.startswith("s3a://"):
        path = "s3://" + path[len("s3a://"):]
    if "://" in path and not path.startswith("file://"):
        filesystem, inner = fs.FileSystem.from_uri(path)
        return filesystem, inner, path[: len(path) - len(inner)] if path.endswith(inner) else ""
    inner = path[len("file://"):] if path.startswith("file://") else path
    inner = inner[len("file:"):] if inner.startswith("file:") else inner
    return fs.LocalFileSystem(), os.path.abspath(inner), ""


def list_files(path: str, glob: str | None, recursive: bool, extensions=(".zip", ".dcm")):
    """Sorted ``(path, size)`` of the files a load of ``path`` reads.

    A named file must end in one of ``extensions`` (any case) and no glob
    applies to it; a directory gives its files whose names match ``glob``.
    A missing path raises ``FileNotFoundError``; no match is an empty list.
    Works on any ``pyarrow.fs`` store (local, ``s3://``, ``hdfs://``, ``gs://``).
    """
    from pyarrow import fs

    filesystem, inner, prefix = _filesystem(path)
    info = filesystem.get_file_info(inner)
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(path)
    if info.type == fs.FileType.File:
        if not inner.lower().endswith(tuple(extensions)):
            raise ValueError(f"cannot read {path}: its name must end in {' or '.join(extensions)}")
        return [(prefix + inner, info.size)]
    found = []
    for entry in filesystem.get_file_info(fs.FileSelector(inner, recursive=recursive)):
        if entry.type == fs.FileType.File and (glob is None or fnmatch.fnmatchcase(entry.base_name, glob)):
            found.append((prefix + entry.path, entry.size))
    return sorted(found)


def _read_all(path: str) -> bytes:
    from archivescan.functions.archive import open_path

    with open_path(path) as handle:
        return handle.read()


def split_by_bytes(files, parts: int | None, numbers=None):
    """At most ``parts`` contiguous groups of roughly equal total size, by default one for each ``TASK_BYTES``.

    Files are numbered from 0 unless ``numbers`` gives theirs. No files still gives one empty group, so an empty folder reads as an
    empty table instead of a task without a partition.
    """
    if not files:
        return [FileGroup([])]
    total = sum(size for _, size in files) or len(files)
    parts = max(1, min(parts or total // TASK_BYTES + 1, len(files)))
    target = total / parts
    groups, current, acc = [], [], 0.0
    for index, (path, size) in zip(numbers or range(len(files)), files):
        current.append((index, path))
        acc += size or 1
        if acc >= target and len(groups) < parts - 1:
            groups.append(FileGroup(current))
            current, acc = [], 0.0
    if current:
        groups.append(FileGroup(current))
    return groups


def _bool(value, default: bool) -> bool:
    if value is None:
        return default
    return str(value).strip().lower() in ("true", "1", "yes")


def _partitions(options) -> int | None:
    n = options.get("numPartitions")
    if n is not None and int(n) < 1:
        raise ValueError("numPartitions must be at least 1")
    return n and int(n)


def _path(options) -> str:
    if not options.get("path"):
        raise ValueError("option 'path' is required")
    return options["path"]


def can_match(path: str, separator: str, filters) -> bool:
    """Whether a value that is ``path``, or begins with it and ``separator``, can pass all ``filters``."""
    start = path + separator

    def equal(value):
        return value == path or str(value).startswith(start)

    for condition in filters:
        if isinstance(condition, EqualTo) and not equal(condition.value):
            return False
        if isinstance(condition, In) and not any(equal(value) for value in condition.value):
            return False
        if isinstance(condition, StringStartsWith) and not (start.startswith(condition.value) or condition.value.startswith(start)):
            return False
    return True


class ArchiveReader(DataSourceReader):
    """Reads files whose rows carry the file's path at the start of one column."""

    column = separator = glob = ""
    extensions = (".zip",)

    def __init__(self, options):
        self.root = _path(options)
        self.recursive = _bool(options.get("recursiveFileLookup"), True)
        self.parts = _partitions(options)
        self.filters = []

    def pushFilters(self, filters):
        # Spark still applies them all: here they only tell which files to open.
        self.filters = [condition for condition in filters if getattr(condition, "attribute", None) == (self.column,)]
        return filters

    def partitions(self):
        # Numbers come from the whole listing, so row ids don't depend on filters.
        files = list_files(self.root, self.glob, self.recursive, self.extensions)
        wanted = [number for number, (path, _) in enumerate(files) if can_match(path, self.separator, self.filters)]
        return split_by_bytes([files[number] for number in wanted], self.parts, wanted)


def _dictionary_vrs(path: str) -> dict[int, str]:
    import pyarrow.parquet as pq

    from archivescan.operators.dicom_scan import vrs_by_tag

    filesystem, inner, _ = _filesystem(path)
    entries = pq.read_table(inner, filesystem=filesystem, columns=["tag", "vr"])
    return vrs_by_tag(zip(entries.column("tag").to_pylist(), entries.column("vr").to_pylist()))


class InstanceParser:
    """Parses the instances of files, as the options of ``zipdcm`` say."""

    def __init__(self, options):
        self.drop = normalise_tag_list(options.get("dicomKeysFilter", ",".join(DEFAULT_DROP_TAGS)))
        self.on_error = options.get("onError", "fail")
        self.vrs = _dictionary_vrs(options["tagDictionary"]) if options.get("tagDictionary") else None

    def rows(self, files):
        import pyarrow as pa

        from archivescan.operators.dicom_scan import _scan_batches

        for index, path in files:
            content = _read_all(path)
            batch = pa.RecordBatch.from_pydict(
                {"path": [path], "mtime_us": [0], "content": [content]},
                schema=pa.schema([("path", pa.string()), ("mtime_us", pa.int64()), ("content", pa.binary())]))
            for out in _scan_batches(iter([batch]), self.drop, self.vrs, self.on_error):
                rows = out.to_pydict()
                for ordinal, row_path, meta, reason in zip(rows["ordinal"], rows["path"], rows["meta"],
                                                           rows["reason"]):
                    if reason is None:
                        yield ((index << 32) + ordinal, row_path, meta)


class ZipDicomReader(ArchiveReader):
    column, separator, extensions = "path", "::", (".zip", ".dcm")

    def __init__(self, options):
        super().__init__(options)
        self.glob = options.get("pathGlobFilter", "*.zip")
        self.parser = InstanceParser(options)

    def read(self, partition):
        return self.parser.rows(partition.files)


class ZipDicomStream(DataSourceStreamReader):
    """The instances of files that arrive in a folder, each file once.

    The option ``fileLog`` names a folder for this stream alone, kept as long as its checkpoint. It lists the
    files that each batch takes, written before the batch starts, so a restarted stream repeats a batch with the
    same files and row ids. Files are told apart by path: one that arrives late is read whatever its time, and
    one that is replaced is not read again. They must appear whole, under their final names.
    """

    def __init__(self, options):
        self.root = _path(options)
        self.glob = options.get("pathGlobFilter", "*.zip")
        self.recursive = _bool(options.get("recursiveFileLookup"), True)
        self.parts = _partitions(options)
        self.parser = InstanceParser(options)
        if not options.get("fileLog"):
            raise ValueError("option 'fileLog' is required: a folder that keeps which files the stream has read")
        self.log = FileLog(options["fileLog"])

    def initialOffset(self):
        return {"entry": 0}

    def latestOffset(self):
        return {"entry": self.log.add(list_files(self.root, self.glob, self.recursive))}

    def partitions(self, start, end):
        numbers, files = self.log.read(start["entry"], end["entry"])
        return split_by_bytes(files, self.parts, numbers)

    def read(self, partition):
        return self.parser.rows(partition.files)


class ZipDicomDataSource(DataSource):
    """``zipdcm``: one ``(rowid, path, meta)`` row per DICOM instance, loose or zipped.

    Options: ``path``, ``pathGlobFilter`` (default ``*.zip``),
    ``recursiveFileLookup`` (default true), ``numPartitions`` (at most that many
    tasks), ``dicomKeysFilter`` (comma-separated tags to drop),
    ``onError`` (``fail`` or ``skip``), ``tagDictionary`` (a Parquet file or folder
    with the columns ``tag`` and ``vr``, to decode files that store no VRs). Streams
    take the same options and need ``fileLog``.
    """

    @classmethod
    def name(cls):
        return "zipdcm"

    def schema(self):
        return "rowid BIGINT, path STRING, meta STRING"

    def reader(self, schema):
        return ZipDicomReader(self.options)

    def streamReader(self, schema):
        return ZipDicomStream(self.options)


class ZipLinesReader(ArchiveReader):
    column, separator, glob = "line", ", ", "*.zip"

    def __init__(self, options):
        super().__init__(options)
        self.recursive = True
        self.on_error = options.get("onError", "skip")
        self.keep_newline = _bool(options.get("keepNewline"), False)

    def read(self, partition):
        from archivescan.functions.archive import BadArchive, BadMember, open_archive, read_member
        from archivescan.operators.dicom_scan import BadInputError

        for _, path in partition.files:
            content = _read_all(path)
            try:
                archive = open_archive(content)
            except BadArchive as exc:
                if self.on_error == "fail":
                    raise BadInputError(f"Processing {path} failed: bad_archive: {exc}") from exc
                continue
            for info in archive.infolist():
                if info.filename.endswith("/"):
                    continue
                try:
                    text = read_member(archive, info).decode("utf-8")
                except (BadMember, UnicodeDecodeError) as exc:
                    if self.on_error == "fail":
                        raise BadInputError(f"Processing {path} (member {info.filename}) failed: {exc}") from exc
                    continue
                parts = text.split("\n")
                open_tail = parts[-1] != ""
                if not open_tail:
                    parts.pop()
                prefix = f"{path}, {info.filename} "
                for number, line in enumerate(parts, start=1):
                    terminated = not (open_tail and number == len(parts))
                    if self.keep_newline:
                        yield (prefix + line + ("\n" if terminated else ""),)
                    else:
                        yield (prefix + (line[:-1] if terminated and line.endswith("\r") else line),)


class ZipLinesDataSource(DataSource):
    """``Zip``: one provenance-tagged line per text line of every member of every ``*.zip``.

    Options: ``path`` (a directory or one archive), ``numPartitions``
    (each line is read once whatever the count), ``onError``
    (``skip`` by default, or ``fail``), ``keepNewline`` (keep each line's
    terminator).
    """

    @classmethod
    def name(cls):
        return "Zip"

    def schema(self):
        return "line STRING"

    def reader(self, schema):
        return ZipLinesReader(self.options)


class IdRange(InputPartition):
    def __init__(self, start: int, end: int):
        self.start = start
        self.end = end


def _h(seed: int, tag: str, row: int) -> int:
    return int(hashlib.md5(f"{seed}:{tag}:{row}".encode()).hexdigest()[:15], 16)


def synthetic_row(seed: int, row: int, start, days: int):
    """One generated transaction, equal to the DataFrame generator's row ``row``."""
    import datetime as dt

    from archivescan.operators.transactions import COMPANY_SUFFIXES, NAME_SYLLABLES

    digest = hashlib.md5(f"{seed}:uuid:{row}".encode()).hexdigest()
    variant = "89ab"[int(digest[16], 16) % 4]
    uuid = f"{digest[0:8]}-{digest[8:12]}-4{digest[13:16]}-{variant}{digest[17:20]}-{digest[20:32]}"
    n = len(NAME_SYLLABLES)

    def name(tag):
        return (NAME_SYLLABLES[_h(seed, tag + "1", row) % n] + NAME_SYLLABLES[_h(seed, tag + "2", row) % n]).capitalize()

    shape = _h(seed, "shape", row) % 3
    if shape == 0:
        merchant = f"{name('a')} {COMPANY_SUFFIXES[_h(seed, 'suffix', row) % len(COMPANY_SUFFIXES)]}"
    elif shape == 1:
        merchant = f"{name('a')}-{name('b')}"
    else:
        merchant = f"{name('a')}, {name('b')} and {name('c')}"
    tenths = _h(seed, "amount", row) % 100000 + 1
    date = start + dt.timedelta(days=_h(seed, "date", row) % days)
    status = "declined" if _h(seed, "status", row) % 11 == 0 else "approved"
    return (uuid, str(_h(seed, "card", row) % 2000 + 1), f"{tenths // 10}.{tenths % 10}", date.isoformat(),
            merchant, status)


class FakeReader(DataSourceReader):
    def __init__(self, options):
        import datetime as dt

        self.length = int(options.get("length", 0))
        self.parts = int(options.get("partitions", 1))
        if self.length < 0 or self.parts < 1:
            raise ValueError("length must be >= 0 and partitions >= 1")
        self.seed = int(options.get("seed", 42))
        self.start = dt.date.fromisoformat(options.get("startDate", "2000-01-01"))
        end = dt.date.fromisoformat(options.get("endDate", "2026-12-31"))
        self.days = (end - self.start).days + 1

    def partitions(self):
        step, extra = divmod(self.length, self.parts)
        ranges, start = [], 0
        for i in range(self.parts):
            end = start + step + (1 if i < extra else 0)
            ranges.append(IdRange(start, end))
            start = end
        return ranges

    def read(self, partition):
        for row in range(partition.start, partition.end):
            yield synthetic_row(self.seed, row, self.start, self.days)


class FakeDataSource(DataSource):
    """``fake``: exactly ``length`` synthetic card transactions in ``partitions`` tasks.

    Options: ``length`` (default 0), ``partitions`` (default 1), ``seed``
    (default 42), ``startDate`` and ``endDate``. The load path is ignored.
    """

    @classmethod
    def name(cls):
        return "fake"

    def schema(self):
        return ("transaction_id STRING, card_id STRING, transaction_amount STRING, transaction_date STRING, "
                "merchant STRING, status STRING")

    def reader(self, schema):
        return FakeReader(self.options)


def register(spark) -> None:
    """Register ``zipdcm``, ``Zip`` and ``fake`` with the session."""
    from archivescan.session import ensure_workers

    ensure_workers(spark)
    # Readers that take filters are refused without this setting.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    for source in (ZipDicomDataSource, ZipLinesDataSource, FakeDataSource):
        spark.dataSource.register(source)
