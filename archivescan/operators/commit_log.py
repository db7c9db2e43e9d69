"""Tables that grow by whole runs, each made visible by one commit.

A run writes its rows to new folders under the table's folder. Readers don't look for such
folders: they read those that the table's commits name. A commit is one small file,
``commits/<version>.json``, that appears complete or not at all and is never replaced. So

* a run that stops before its commit leaves nothing that a reader sees, and can be repeated;
* the table can be read as of any version;
* of two runs that commit the same version, one fails.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Commit(NamedTuple):
    """``parts`` maps the name of each part of the table to the folder that the run wrote."""

    version: int
    run: str
    parts: dict[str, str]


def _files(spark: SparkSession, folder: str):
    """Hadoop's file context for a folder and the folder's path."""
    jvm, settings = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.getFileSystem(settings).getUri(), settings), path


def read_commits(spark: SparkSession, table: str) -> list[Commit]:
    """All commits of a table, oldest first; none if there is no table yet."""
    files, folder = _files(spark, f"{table}/commits")
    if not files.util().exists(folder):
        return []
    rows = spark.read.schema("version int, run string, parts map<string,string>").json(f"{table}/commits").collect()
    return sorted(Commit(row.version, row.run, row.parts) for row in rows)


def write_part(rows: DataFrame, table: str, part: str) -> str:
    """Write ``rows`` to a new folder that no reader sees before a commit names it; returns its name."""
    name = f"{part}-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{table}/{name}")
    return name


def write_commit(spark: SparkSession, table: str, commit: Commit) -> None:
    """Make a run visible. Fails if the version exists, which means that another run came first."""
    files, folder = _files(spark, f"{table}/commits")
    jvm = spark._jvm
    jvm_path, options = jvm.org.apache.hadoop.fs.Path, jvm.org.apache.hadoop.fs.Options
    files.mkdir(folder, jvm.org.apache.hadoop.fs.permission.FsPermission.getDirDefault(), True)
    # Spark's readers skip names that start with a dot.
    draft = jvm_path(folder, f".{uuid.uuid4().hex}")
    flags = jvm.java.util.EnumSet.of(jvm.org.apache.hadoop.fs.CreateFlag.CREATE)
    stream = files.create(draft, flags, spark.sparkContext._gateway.new_array(options.CreateOpts, 0))
    try:
        stream.write(json.dumps(commit._asdict()).encode())
    finally:
        stream.close()
    files.rename(draft, jvm_path(folder, f"{commit.version:010d}.json"), spark.sparkContext._gateway.new_array(options.Rename, 0))


def read_part(spark: SparkSession, table: str, part: str, schema: StructType | str, version: int | None = None) -> DataFrame:
    """One part of the table as of ``version``, by default the newest."""
    folders = [f"{table}/{commit.parts[part]}" for commit in read_commits(spark, table)
               if part in commit.parts and (version is None or commit.version <= version)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
