"""Files by path from inside tasks, on the local disk or any store ``pyarrow.fs`` reaches."""

from __future__ import annotations


def file_system(path: str):
    """``(file system, path inside it)``: plain paths and ``file:`` URIs are local, ``s3a://`` is S3."""
    from pyarrow import fs

    if path.startswith("s3a://"):
        path = "s3://" + path.removeprefix("s3a://")
    if "://" in path and not path.startswith("file://"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:").replace("///", "/", 1)
