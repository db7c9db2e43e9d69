"""Dense, partition-independent row numbers and staged intermediate tables.

A dense row id 1..N in a global order needs to know, for every row, how many
rows precede it. Numbering rows through one unpartitioned window would send
the whole table through one task, so the ids are built in two levels:

1. the scan numbers items inside each file (``ordinal`` 1..k), which one task
   can do because a file is read by one task;
2. per-file counts are range-partitioned by file path into pieces of at most
   a million files, a window computes each piece's running sum, and only one
   total per piece goes through an unpartitioned window.

``rowid = offset(file) + ordinal``. Because the counts are read twice, they
are staged as a Parquet table under the checkpoint folder first, which also
keeps retried tasks from seeing different range boundaries.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from archivescan.session import stage_path, track_intermediate

# Per-file offset tables up to this many rows are broadcast to the join;
# larger ones (tens of millions of files) go through a shuffle join instead.
BROADCAST_ROWS = 2_000_000
# Keys per range piece when summing counts; one piece for up to a million files.
ROWS_PER_RANGE = 1_000_000


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder under the checkpoint root and read it back.

    Cuts lineage so later steps read the materialised rows instead of
    recomputing (and possibly re-ordering) them.
    """
    spark = df.sparkSession
    path = stage_path(spark, name)
    track_intermediate(path)
    df.write.mode("errorifexists").parquet(path)
    # The schema is known, so reading back needs no footer inference.
    return spark.read.schema(df.schema).parquet(path)


def group_offsets(counts: DataFrame, key: str, count: str, groups: int) -> DataFrame:
    """``key, _offset``: rows in all groups whose key sorts before this one.

    ``counts`` has one row per distinct ``key`` (``groups`` rows) with its row
    count. Keys are range-partitioned into pieces of at most
    ``ROWS_PER_RANGE`` keys; inside each piece a window sums the counts of
    the keys before it, and one total per piece goes through a second,
    unpartitioned window over at most ``groups / ROWS_PER_RANGE + 1`` rows.
    """
    pieces = max(1, math.ceil(groups / ROWS_PER_RANGE))
    within = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    ranged = (counts.select(key, F.col(count).cast("long").alias(count))
              .repartitionByRange(pieces, key)
              .withColumn("_part", F.spark_partition_id()))
    local = stage(ranged.withColumn("_before", F.coalesce(F.sum(count).over(within), F.lit(0))), "offsets")
    totals = local.groupBy("_part").agg(F.sum(count).alias("_total"))
    preceding = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("_part", F.coalesce(F.sum("_total").over(preceding), F.lit(0)).alias("_base"))
    return local.join(F.broadcast(base), "_part").select(key, (F.col("_base") + F.col("_before")).alias("_offset"))


def with_dense_rowid(rows: DataFrame, group: str, ordinal: str, name: str = "rowid",
                     groups: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N ordered by ``group`` then ``ordinal``.

    ``ordinal`` must number the rows of each group densely from 1, as the scan
    does for the instances of one file. ``rows`` should be a staged table,
    since it is read once for the counts and once for the result. ``groups``
    is the number of distinct groups, or an upper bound of it (it only sizes
    the range pieces and decides the broadcast); it is counted when omitted.
    """
    counts = rows.groupBy(group).agg(F.max(ordinal).alias("_n"))
    if groups is None:
        groups = counts.count()
    offsets = group_offsets(counts, group, "_n", groups)
    if groups <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    return (rows.join(offsets, group)
            .withColumn(name, (F.col("_offset") + F.col(ordinal)).cast("long"))
            .drop("_offset"))
