"""File listings: the input of every archive job.

A file listing is a DataFrame with one row per file and the columns
``path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY`` —
the shape of Spark's ``binaryFile`` source. It can come from a real file system
(:func:`read_file_tree`) or from a table that already holds files and their
bytes, such as a landing-zone export (:func:`read_listing_table`).

:func:`select_files` applies a root, a file-name glob and the recursion flag to
a listing as column expressions, so the root prefix reaches the Parquet scan as
a pushed filter and ``content`` is read only when a later step uses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_EXTENSIONS = (".zip", ".dcm")


def as_listing(df: DataFrame) -> DataFrame:
    """Give a ``binaryFile`` listing the listing column names.

    ``modificationTime`` becomes ``modification_time`` and local ``file:``
    paths lose their scheme. Other tables pass through untouched, so filters
    on ``path`` still reach their scan.
    """
    if "modificationTime" in df.columns:
        df = df.withColumnRenamed("modificationTime", "modification_time")
        df = df.withColumn("path", F.regexp_replace("path", r"^file:(//)?", ""))
    return df


def read_file_tree(spark: SparkSession, root: str, glob: str | None = "*.zip",
                   recursive: bool = True) -> DataFrame:
    """List (and lazily read) files under ``root`` with Spark's ``binaryFile`` source.

    Spark lists directories in parallel and packs files into tasks by size.
    Unlike a plain glob walk, ``binaryFile`` skips empty files and names that
    start with ``_`` or ``.``. A missing root raises ``AnalysisException``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(bool(recursive)).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return as_listing(reader.load(root))


def read_listing_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table already in listing shape (``path, modification_time, length, content``)."""
    return as_listing(spark.read.parquet(path))


def glob_regex(glob: str) -> str:
    """Translate a Hadoop-style file-name glob into an anchored Java regex.

    Supports ``*``, ``?``, ``[abc]``, ``[!abc]``, ``{a,b}`` and backslash
    escapes; matching is case-sensitive.
    """
    out = []
    i = 0
    depth = 0
    while i < len(glob):
        c = glob[i]
        if c == "\\" and i + 1 < len(glob):
            out.append("\\" + glob[i + 1] if not glob[i + 1].isalnum() else glob[i + 1])
            i += 2
            continue
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            close = glob.find("]", i + 1)
            if close == -1:
                out.append("\\[")
            else:
                body = glob[i + 1 : close]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = close
        elif c == "{":
            depth += 1
            out.append("(?:")
        elif c == "}" and depth:
            depth -= 1
            out.append(")")
        elif c == "," and depth:
            out.append("|")
        elif c in ".^$+()|{}]":
            out.append("\\" + c)
        else:
            out.append(c)
        i += 1
    return "^" + "".join(out) + "$"


def file_name(path: Column | str = "path") -> Column:
    """Last path component."""
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"[^/]*$", 0)


def extension_is(path: Column | str, *extensions: str) -> Column:
    """True when the path ends in one of ``extensions``, ignoring case."""
    lowered = F.lower(F.col(path) if isinstance(path, str) else path)
    cond = F.lit(False)
    for ext in extensions:
        cond = cond | lowered.endswith(ext.lower())
    return cond


def select_files(files: DataFrame, root: str | None = None, glob: str | None = None,
                 recursive: bool = True) -> DataFrame:
    """Rows of a listing under ``root`` whose file name matches ``glob``.

    ``recursive=False`` keeps only files directly in ``root``. Names starting
    with ``_`` are kept; case matters in the glob.
    """
    cond = F.lit(True)
    if root:
        prefix = root.rstrip("/") + "/"
        cond = cond & F.col("path").startswith(prefix)
        if not recursive:
            cond = cond & ~F.substring(F.col("path"), len(prefix) + 1, 1 << 30).contains("/")
    if glob:
        cond = cond & file_name("path").rlike(glob_regex(glob))
    return files.filter(cond)


def require_root(files: DataFrame, root: str) -> None:
    """Raise ``FileNotFoundError`` when no file lies below ``root`` at all.

    Reads only the ``path`` column, stopping at the first match.
    """
    prefix = root.rstrip("/") + "/"
    found = files.select("path").filter(F.col("path").startswith(prefix)).limit(1).count()
    if not found:
        raise FileNotFoundError(root)


def check_named_file(path: str, extensions=ARCHIVE_EXTENSIONS) -> None:
    """A file named directly must end in one of ``extensions`` (any case)."""
    if not path.lower().endswith(tuple(ext.lower() for ext in extensions)):
        raise ValueError(f"cannot read {path}: its name must end in {' or '.join(extensions)}")


def named_file(files: DataFrame, path: str, extensions=ARCHIVE_EXTENSIONS) -> DataFrame:
    """The listing row of one named file; no glob applies. Missing files are an error."""
    check_named_file(path, extensions)
    selected = files.filter(F.col("path") == F.lit(path))
    if not selected.select("path").limit(1).count():
        raise FileNotFoundError(path)
    return selected


def inventory(files: DataFrame) -> DataFrame:
    """Path, modification time and size of each file, without reading its bytes."""
    return files.select("path", "modification_time", "length")
