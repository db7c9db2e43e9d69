"""Session plumbing: ship this package to Python workers and find the staging folder.

Scan stages run Python code of this package inside executor tasks, so the
package must be importable there. :func:`ensure_workers` zips the package once
per SparkContext and registers it with ``addPyFile``, which Spark distributes to
every executor.

Intermediate tables (the parsed instances that a dense row id reads twice, the
per-file offsets, exported folders of the round-trip jobs) are written under
the folder the cluster names in ``spark.checkpoint.dir``, which must be shared
storage visible to every executor. Only a local-mode session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_lock = threading.Lock()
_shipped: set[str] = set()
_intermediate: list[str] = []


def _zip_package() -> str:
    folder = tempfile.mkdtemp(prefix="archivescan-pyfiles-")
    target = os.path.join(folder, "archivescan.zip")
    parent = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for root, dirs, files in os.walk(_PACKAGE_DIR):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    archive.write(full, os.path.relpath(full, parent))
    return target


def ensure_workers(spark: SparkSession) -> None:
    """Make ``archivescan`` importable in the session's Python workers (once per context)."""
    context = spark.sparkContext
    key = context.applicationId
    with _lock:
        if key in _shipped:
            return
        context.addPyFile(_zip_package())
        _shipped.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder,
    recorded in the session so later calls reuse it; any other session must
    name shared storage itself.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that every executor can reach"
        )
    with _lock:
        configured = spark.sparkContext.getCheckpointDir()
        if not configured:
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="archivescan-checkpoint-"))
            configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def stage_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one intermediate table."""
    return f"{checkpoint_root(spark)}/archivescan/{name}-{uuid.uuid4().hex}"


def track_intermediate(path: str) -> None:
    """Remember an intermediate folder this process wrote, for :func:`release_intermediates`."""
    with _lock:
        _intermediate.append((threading.get_ident(), path))


def intermediates_mark() -> int:
    """A position in the list of staged folders, for :func:`release_intermediates` ``since``."""
    with _lock:
        return len(_intermediate)


def release_intermediates(spark: SparkSession, since: int | None = None) -> int:
    """Delete intermediate folders this process staged; returns how many.

    Only folders created by :func:`archivescan.operators.rowid.stage` in this
    process are removed; job outputs, tables and stream checkpoints are kept.
    With ``since`` (a :func:`intermediates_mark`), only folders this thread
    staged after the mark go, which lets a stream drop each micro-batch's
    scratch data once the batch's output is written. DataFrames that still
    read those folders must not be used afterwards.
    """
    from pyarrow import fs

    me = threading.get_ident()
    with _lock:
        if since is None:
            paths = [path for _, path in _intermediate]
            _intermediate[:] = []
        else:
            head, tail = _intermediate[:since], _intermediate[since:]
            paths = [path for owner, path in tail if owner == me]
            _intermediate[:] = head + [(owner, path) for owner, path in tail if owner != me]
    for path in paths:
        uri = path if "://" in path else "file://" + os.path.abspath(path.removeprefix("file:"))
        filesystem, inner = fs.FileSystem.from_uri(uri)
        if filesystem.get_file_info(inner).type != fs.FileType.NotFound:
            filesystem.delete_dir(inner)
    return len(paths)


# Input Arrow batches for stages that receive whole files: few rows, bounded bytes.
FILE_BATCH_ROWS = 64
FILE_BATCH_BYTES = 256 * 1024 * 1024


@contextlib.contextmanager
def bounded_file_batches(spark: SparkSession, rows: int = FILE_BATCH_ROWS, size: int = FILE_BATCH_BYTES):
    """Cap Arrow input batches while a stage that receives whole files runs.

    Spark's default batch is 10,000 rows with no byte limit, which for rows
    holding archives could put many gigabytes in one Python worker. Only
    settings looser than the cap are tightened, and the session's own values
    come back afterwards.
    """
    caps = {"spark.sql.execution.arrow.maxRecordsPerBatch": rows,
            "spark.sql.execution.arrow.maxBytesPerBatch": size}
    saved = {key: spark.conf.get(key, None) for key in caps}
    for key, cap in caps.items():
        current = saved[key]
        if current is None or int(current) <= 0 or int(current) > cap:
            spark.conf.set(key, str(cap))
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
