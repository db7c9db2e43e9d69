"""Sinks: CSV and text folders that read back unchanged, and catalog tables.

CSV keeps every value only with the right options: quotes are escaped by
doubling (RFC 4180), outer white space is never trimmed, an empty string is
written as ``""`` while null is written as nothing, and values may hold line
breaks, so the reader needs ``multiLine``. :func:`write_csv` and
:func:`read_csv` pair those options.

Spark's CSV reader maps both an unquoted empty field (null) and a quoted one
(``""``, an empty string) to null. :func:`read_csv` therefore reads quoted
empty fields as a marker string and turns the marker back into ``""``, so the
files stay plain CSV while nulls and empty strings stay distinct.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DoubleType, FloatType, IntegerType, LongType, NullType, ShortType, StringType,
                               StructField, StructType)

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Read-side stand-in for a quoted empty field; never written to any file.
EMPTY_MARKER = "\u0000\u0001empty-field\u0001\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = False) -> None:
    """Write ``df`` as CSV files under ``path`` (overwriting by default, no header)."""
    (df.write.mode(mode).options(**CSV_OPTIONS)
     .option("quoteAll", "false").option("escapeQuotes", "true")
     .option("header", str(header).lower()).csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = False) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with a fixed schema."""
    df = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
          .option("emptyValue", EMPTY_MARKER)
          .option("header", str(header).lower()).schema(schema).csv(path))
    return df.select(*[
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields])


def write_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column string DataFrame as text files, one value per line."""
    df.write.mode(mode).text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder back as lines (column ``value``), splitting on ``\\n`` only."""
    return spark.read.option("lineSep", "\n").text(path)


def drop_table(spark: SparkSession, name: str) -> None:
    """``DROP TABLE IF EXISTS`` with the table name passed as a parameter."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table_name)", args={"table_name": name})


def save_table(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet",
               mode: str = "overwrite") -> None:
    """Save ``df`` as catalog table ``name``; overwrite replaces rows and adopts the new schema.

    With ``path`` the table's files live there (shared storage) instead of
    the warehouse folder.
    """
    writer = df.write.mode(mode).format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def query_table(spark: SparkSession, name: str) -> DataFrame:
    """``SELECT *`` from a table named by parameter."""
    return spark.sql("SELECT * FROM IDENTIFIER(:table_name)", args={"table_name": name})


WHOLE_NUMBERS = (ByteType(), ShortType(), IntegerType(), LongType())
# Types in which every value of the types before it has a place.
WIDENING = (WHOLE_NUMBERS, (*WHOLE_NUMBERS[:3], DoubleType()), (FloatType(), DoubleType()))


def wider_type(one: DataType, two: DataType) -> DataType:
    """The one of two types that holds all values of both; an error if neither does."""
    if one == two or isinstance(two, NullType):
        return one
    if isinstance(one, NullType):
        return two
    for chain in WIDENING:
        if one in chain and two in chain:
            return max(one, two, key=chain.index)
    raise TypeError(f"no common wider type of {one.simpleString()} and {two.simpleString()}")


def merged_schema(old: StructType, new: StructType) -> StructType:
    """All columns of both, the old ones first, matched by name without regard to case."""
    arriving = {field.name.lower(): field for field in new}
    fields = [StructField(field.name, wider_type(field.dataType, arriving.pop(field.name.lower(), field).dataType)) for field in old]
    return StructType([*fields, *(StructField(field.name, field.dataType) for field in arriving.values())])


def merge_table(df: DataFrame, name: str, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Overwrite or append to table ``name``, keeping every column it ever had.

    A column that the written rows or the earlier ones lack is null there, and of two types the wider one
    holds. Types without a common wider one raise ``TypeError`` before anything is written.

    Rows go to a new folder below ``path``. An overwrite points the table to that folder; an append adds the
    rows to the table's own, and only the table's definition changes for earlier files.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode}")
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    old = query_table(spark, name).schema if exists else StructType()
    schema = merged_schema(old, df.schema)
    arriving = {column.lower(): column for column in df.columns}
    rows = df.select(*((F.col(f"`{arriving[field.name.lower()]}`") if field.name.lower() in arriving else F.lit(None))
                       .cast(field.dataType).alias(field.name) for field in schema))
    if mode == "overwrite" or not exists:
        save_table(rows, name, path=f"{path.rstrip('/')}/{uuid.uuid4().hex}", fmt=fmt)
        return
    if schema != StructType([StructField(field.name, field.dataType) for field in old]):
        details = {row.col_name: row.data_type for row in
                   spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:table_name)", args={"table_name": name}).collect()}
        if details["Type"] != "EXTERNAL":
            raise ValueError(f"{name} has no folder of its own, so dropping its definition would delete its rows")
        drop_table(spark, name)
        spark.catalog.createTable(name, path=details["Location"], source=details["Provider"], schema=schema)
    rows.write.mode("append").format(fmt).saveAsTable(name)
