"""Plain-Python expected results, computed row by row without Spark.

Slow and single-machine on purpose: each helper states a job's result in the
most direct way, so tests can compare the distributed plan against it on
small tables.
"""

from __future__ import annotations

import datetime as dt
import fnmatch
import hashlib
import io
import json
import re
import zipfile

import pyarrow.parquet as pq

from archivescan.functions.dicom import DEFAULT_DROP_TAGS, NotDicom, instance_json


def listing_rows(path: str):
    table = pq.read_table(path)
    return sorted(table.to_pylist(), key=lambda r: r["path"])


def glob_match(path: str, glob: str) -> bool:
    return fnmatch.fnmatchcase(path.rsplit("/", 1)[-1], glob)


def open_zip(data: bytes):
    try:
        return zipfile.ZipFile(io.BytesIO(data))
    except Exception:
        return None


def dicom_scan(files, drop_tags=DEFAULT_DROP_TAGS):
    """(instances, rejections) over listing rows already selected, in rowid order."""
    instances, rejections = [], []
    for row in sorted(files, key=lambda r: r["path"]):
        path, data = row["path"], row["content"] or b""
        if path.lower().endswith(".dcm"):
            members = [(None, None, data)]
        else:
            archive = open_zip(data)
            if archive is None:
                rejections.append((path, None, "bad_archive"))
                continue
            members = []
            for index, info in enumerate(archive.infolist()):
                if info.filename.endswith("/") or not info.filename.lower().endswith(".dcm"):
                    continue
                try:
                    members.append((index, info.filename, archive.read(info)))
                except Exception:
                    rejections.append((path, info.filename, "bad_member"))
        for index, name, member in members:
            try:
                text, file_hash, pixel_hash = instance_json(member, drop_tags)
            except NotDicom:
                rejections.append((path, name, "not_dicom"))
                continue
            instances.append({
                "rowid": len(instances) + 1,
                "path": path if name is None else f"{path}::{name}",
                "file_path": path, "modification_time": row["modification_time"],
                "meta": text, "length": len(member), "hash": file_hash, "pixel_hash": pixel_hash,
                "member_data": member,
            })
    return instances, rejections


def _first(meta, tag, key=None):
    element = meta.get(tag) or {}
    values = element.get("Value") or [None]
    value = values[0]
    if key and isinstance(value, dict):
        value = value.get(key)
    return value


def _clean(value):
    if value is None:
        return None
    value = str(value).strip(" \x00")
    return value or None


def _date(value):
    value = _clean(value)
    if value is None or not re.fullmatch(r"[0-9]{8}", value):
        return None
    try:
        return dt.datetime.strptime(value, "%Y%m%d").date()
    except ValueError:
        return None


def header(instance):
    meta = json.loads(instance["meta"])
    number = _first(meta, "00200013")
    return {
        "rowid": instance["rowid"], "path": instance["path"],
        "sop_instance_uid": _clean(_first(meta, "00080018")),
        "study_instance_uid": _clean(_first(meta, "0020000D")),
        "series_instance_uid": _clean(_first(meta, "0020000E")),
        "patient_id": _clean(_first(meta, "00100020")),
        "patient_name": _clean(_first(meta, "00100010", "Alphabetic")),
        "modality": _clean(_first(meta, "00080060")),
        "study_date": _date(_first(meta, "00080020")),
        "instance_number": number if isinstance(number, int) else None,
        "rows": _first(meta, "00280010"),
        "columns": _first(meta, "00280011"),
    }


def text_members(files):
    """Per readable non-directory member: (archive, index, name, bytes); plus rejections."""
    members, rejections = [], []
    for row in sorted(files, key=lambda r: r["path"]):
        archive = open_zip(row["content"] or b"")
        if archive is None:
            rejections.append((row["path"], None, None, "bad_archive"))
            continue
        for index, info in enumerate(archive.infolist()):
            if info.filename.endswith("/"):
                continue
            try:
                data = archive.read(info)
            except Exception:
                rejections.append((row["path"], index, info.filename, "bad_member"))
                continue
            try:
                data.decode("utf-8")
            except UnicodeDecodeError:
                rejections.append((row["path"], index, info.filename, "not_utf8"))
            members.append((row["path"], index, info.filename, data))
    return members, rejections


def lines_of(data: bytes):
    """1-based (line_no, text) after splitting after each newline, terminators removed."""
    text = data.decode("utf-8")
    segments = text.split("\n")
    out = []
    for number, line in enumerate(segments, start=1):
        terminated = number < len(segments)
        out.append((number, line[:-1] if terminated and line.endswith("\r") else line))
    if text.endswith("\n") or text == "":
        out.pop()
    return out


def text_lines(files):
    rows = []
    for archive, index, name, data in text_members(files)[0]:
        try:
            data.decode("utf-8")
        except UnicodeDecodeError:
            continue
        for number, line in lines_of(data):
            rows.append((archive, index, name, number, line))
    return rows


def member_stats(files):
    rows = []
    for archive, index, name, data in text_members(files)[0]:
        segments = data.split(b"\n")
        tail = segments[-1]
        terminated = segments[:-1]
        lines = len(terminated) + (1 if tail else 0)
        blank = sum(1 for s in terminated if re.fullmatch(rb"[ \t\r]*", s)) + \
            (1 if tail and re.fullmatch(rb"[ \t\r]*", tail) else 0)
        crlf = sum(1 for s in terminated if s.endswith(b"\r"))
        try:
            data.decode("utf-8")
            utf8 = True
        except UnicodeDecodeError:
            utf8 = False
        rows.append((archive, index, name, len(data), lines, blank, crlf, data.endswith(b"\n"), utf8))
    return rows


def sha1(data: bytes) -> str:
    return hashlib.sha1(data).hexdigest()
