"""Reports over scanned DICOM metadata: catalogs, counts, duplicates and profiles.

Every function takes DataFrames produced by the scan (``instances`` with
``rowid, path, meta, file_path, modification_time, length, hash,
pixel_hash``) or by :func:`archivescan.operators.dicom_columns.header_columns`
and returns a DataFrame. All of them are plain aggregations, so Spark
combines partial aggregates map-side before shuffling; a hot key such as one
patient holding a tenth of all instances costs one partial row per task, not
its instances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivescan.functions.dates import utc_date
from archivescan.operators.components import connected_components, star_edges
from archivescan.operators.dicom_columns import meta_keys


def split_provenance(path: Column | str = "path"):
    """``(zipfile, dcmfile)``: text before the first ``::`` (the whole path when
    there is none) and the text after it (null for a loose file)."""
    col = F.col(path) if isinstance(path, str) else path
    at = F.instr(col, "::")
    zipfile = F.when(at > 0, F.substring_index(col, "::", 1)).otherwise(col)
    dcmfile = F.when(at > 0, F.expr("substr({0}, instr({0}, '::') + 2)".format(
        path if isinstance(path, str) else "path")))
    return zipfile, dcmfile


def with_provenance(df: DataFrame) -> DataFrame:
    zipfile, dcmfile = split_provenance("path")
    return df.withColumn("zipfile", zipfile).withColumn("dcmfile", dcmfile)


def collection_of(path: Column | str = "path") -> Column:
    """Third path component: ``/landing/imaging/<collection>/...``."""
    col = F.col(path) if isinstance(path, str) else path
    return F.get(F.split(col, "/"), 3)


INGEST_SUMMARY_SQL = """
SELECT count(DISTINCT path) AS paths,
       count(DISTINCT split_part(path, '::', 1)) AS zipfiles,
       count(DISTINCT rowid) AS rowids,
       count(1) AS records
FROM IDENTIFIER(:table_name)
"""


def ingest_summary(spark, table_name: str) -> DataFrame:
    """One row of distinct paths, archives and row ids, and records, of a metadata table."""
    return spark.sql(INGEST_SUMMARY_SQL, args={"table_name": table_name})


def members_per_archive(rows: DataFrame) -> DataFrame:
    """Distinct DICOM member names per archive, largest first, then by archive."""
    return (with_provenance(rows).groupBy("zipfile")
            .agg(F.count_distinct("dcmfile").alias("members"))
            .orderBy(F.desc("members"), F.asc("zipfile")))


def top_paths(rows: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` rows with the greatest paths (binary order), ties by rowid."""
    return rows.orderBy(F.desc("path"), F.asc("rowid")).limit(n)


def archive_skew(per_archive: DataFrame) -> DataFrame:
    """Archives, median and maximum members per archive, and their ratio.

    The median is exact without gathering all counts in one task: counts are
    ranked by the range-partitioned prefix sum (ties broken by archive), and
    only the one or two middle ranks are kept; with an even number of archives
    it is the mean of the two middle counts.
    """
    from archivescan.operators.rowid import group_offsets

    stats = per_archive.agg(F.count("*").alias("archives"), F.max("members").alias("max_members")).first()
    archives, max_members = int(stats["archives"]), stats["max_members"]
    spark = per_archive.sparkSession
    if archives == 0:
        return spark.createDataFrame(
            [], "archives bigint, median_members double, max_members bigint, skew_ratio double")
    keys = per_archive.select(F.struct("members", "zipfile").alias("_key"), F.lit(1).alias("_one"))
    ranked = group_offsets(keys, "_key", "_one", archives)
    middle = {(archives - 1) // 2, archives // 2}
    median = (ranked.filter(F.col("_offset").isin(*middle))
              .agg(F.avg(F.col("_key.members")).alias("median_members")))
    return median.select(
        F.lit(archives).cast("long").alias("archives"),
        F.col("median_members").cast("double"),
        F.lit(max_members).cast("long").alias("max_members"),
        (F.lit(max_members) / F.col("median_members")).cast("double").alias("skew_ratio"),
    )


def tag_presence(instances: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Instances holding each top-level metadata key, with its dictionary keyword.

    The tag dictionary is a fixed, standard-sized table; it is joined after the
    aggregation, when both sides are one row per tag.
    """
    keys = instances.select(F.explode(meta_keys("meta")).alias("tag"))
    counts = keys.groupBy("tag").agg(F.count("*").alias("instances"))
    words = dictionary.select("tag", "keyword")
    return counts.join(words, "tag", "left").select("tag", "keyword", "instances")


def private_tags(instances: DataFrame) -> DataFrame:
    """Private tag blocks by creator: instances and the data tags seen in each block.

    A creator is an element (gggg,00xx) with odd group and xx in 10..FF; its
    block holds the elements (gggg,xxyy).
    """
    elements = instances.select(
        F.struct("file_path", "member_index").alias("rowid"),
        F.explode(F.from_json("meta", "map<string,variant>")).alias("tag", "value"))
    elements = elements.filter(F.col("tag").rlike(r"^[0-9A-F]{3}[13579BDF][0-9A-F]{4}$"))
    group = F.substring("tag", 1, 4)
    element = F.substring("tag", 5, 4)
    creators = (elements.filter(element.rlike(r"^00[1-9A-F][0-9A-F]$"))
                .select("rowid", group.alias("tag_group"), F.substring(element, 3, 2).alias("block"),
                        F.trim(F.try_variant_get("value", "$.Value[0]", "string")).alias("private_creator"))
                .filter(F.col("private_creator").isNotNull()))
    data = (elements.filter(~element.startswith("00"))
            .select("rowid", group.alias("tag_group"), F.substring(element, 1, 2).alias("block"), "tag"))
    counted = creators.groupBy("private_creator", "tag_group").agg(
        F.count_distinct("rowid").alias("instances"))
    seen = (creators.join(data, ["rowid", "tag_group", "block"])
            .groupBy("private_creator", "tag_group")
            .agg(F.array_sort(F.collect_set("tag")).alias("elements")))
    return (counted.join(seen, ["private_creator", "tag_group"], "left")
            .select("private_creator", "tag_group", F.col("instances").cast("long"),
                    F.coalesce("elements", F.array().cast("array<string>")).alias("elements")))


def collection_summary(files: DataFrame, rejections: DataFrame, header: DataFrame) -> DataFrame:
    """Per collection: files, bytes, wholly rejected files, instances and patients."""
    per_file = files.groupBy(collection_of("path").alias("collection")).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes"))
    bad = (rejections.filter(F.col("member").isNull())
           .groupBy(collection_of("path").alias("collection"))
           .agg(F.count_distinct("path").alias("bad_files")))
    inst = header.groupBy(collection_of("file_path").alias("collection")).agg(
        F.count("*").alias("instances"), F.count_distinct("patient_id").alias("patients"))
    return (per_file.join(bad, "collection", "left").join(inst, "collection", "left")
            .select("collection", "files", "bytes",
                    F.coalesce("bad_files", F.lit(0)).cast("long").alias("bad_files"),
                    F.coalesce("instances", F.lit(0)).cast("long").alias("instances"),
                    F.coalesce("patients", F.lit(0)).cast("long").alias("patients")))


def study_catalog(header: DataFrame) -> DataFrame:
    """One row per study UID: patient, date, modalities, series, instances, copies."""
    return (header.filter(F.col("study_instance_uid").isNotNull())
            .groupBy("study_instance_uid")
            .agg(F.min("patient_id").alias("patient_id"),
                 F.min("study_date").alias("study_date"),
                 F.array_sort(F.collect_set("modality")).alias("modalities"),
                 F.count_distinct("series_instance_uid").alias("series"),
                 F.count_distinct("sop_instance_uid").alias("instances"),
                 F.count("*").alias("copies")))


def series_catalog(header: DataFrame) -> DataFrame:
    """One row per series UID: study, modality, instance-number range, instances, archives."""
    zipfile, _ = split_provenance("path")
    return (header.filter(F.col("series_instance_uid").isNotNull())
            .groupBy("series_instance_uid")
            .agg(F.min("study_instance_uid").alias("study_instance_uid"),
                 F.min("modality").alias("modality"),
                 F.count_distinct("sop_instance_uid").alias("instances"),
                 F.min("instance_number").alias("min_instance_number"),
                 F.max("instance_number").alias("max_instance_number"),
                 F.count_distinct(zipfile).alias("archives")))


def patient_index(header: DataFrame) -> DataFrame:
    """One row per patient ID: studies, first and last study date, instances."""
    return (header.filter(F.col("patient_id").isNotNull())
            .groupBy("patient_id")
            .agg(F.count_distinct("study_instance_uid").alias("studies"),
                 F.min("study_date").alias("first_study_date"),
                 F.max("study_date").alias("last_study_date"),
                 F.count_distinct("sop_instance_uid").alias("instances")))


def modality_month_counts(header: DataFrame) -> DataFrame:
    """Instances and bytes per modality and arrival month (UTC)."""
    return (header.groupBy("modality", F.trunc(utc_date(F.col("modification_time")), "month").alias("month"))
            .agg(F.count("*").alias("instances"), F.sum("length").cast("long").alias("bytes")))


def duplicate_pixels(header: DataFrame) -> DataFrame:
    """Pixel hashes held by two or more instances, with their UIDs and paths."""
    return (header.filter(F.col("pixel_hash").isNotNull())
            .groupBy("pixel_hash")
            .agg(F.count("*").alias("copies"),
                 F.count_distinct("sop_instance_uid").alias("sop_uids"),
                 F.array_sort(F.collect_list("path")).alias("paths"))
            .filter(F.col("copies") >= 2))


def reexport_conflicts(header: DataFrame) -> DataFrame:
    """SOP instance UIDs stored more than once whose copies differ in bytes.

    Exact re-exports and re-downloads share the file hash and are left out;
    what remains are instances whose stored versions disagree. ``paths`` lists
    every copy, sorted.
    """
    return (header.filter(F.col("sop_instance_uid").isNotNull())
            .groupBy("sop_instance_uid")
            .agg(F.count("*").alias("copies"),
                 F.count_distinct("hash").alias("versions"),
                 F.array_sort(F.collect_list("path")).alias("paths"))
            .filter(F.col("versions") > 1))


def multiframe_inventory(instances: DataFrame) -> DataFrame:
    """Instances with more than one frame, per series and modality: count, frames, bytes.

    Multi-frame instances dominate pixel volume; this sizes a later pixel
    extraction without opening any archive again.
    """
    v = F.parse_json("meta")
    frames = F.try_variant_get(v, "$['00280008'].Value[0]", "bigint")
    series = F.regexp_replace(F.try_variant_get(v, "$['0020000E'].Value[0]", "string"), r"^[ \x00]+|[ \x00]+$", "")
    modality = F.regexp_replace(F.try_variant_get(v, "$['00080060'].Value[0]", "string"), r"^[ \x00]+|[ \x00]+$", "")
    multi = instances.select(F.when(series != "", series).alias("series_instance_uid"),
                             F.when(modality != "", modality).alias("modality"),
                             frames.alias("frames"), "length").filter(F.col("frames") > 1)
    return (multi.groupBy("series_instance_uid", "modality")
            .agg(F.count("*").alias("instances"), F.sum("frames").cast("long").alias("frames"),
                 F.sum("length").cast("long").alias("bytes")))


def duplicate_files(files: DataFrame) -> DataFrame:
    """Files delivered more than once with identical bytes (SHA-1 of the content)."""
    return (files.filter(F.col("length") > 0)
            .select("path", "modification_time", F.sha1("content").alias("content_sha1"))
            .groupBy("content_sha1")
            .agg(F.count("*").alias("files"),
                 F.array_sort(F.collect_list("path")).alias("paths"),
                 F.min("modification_time").alias("first_seen"),
                 F.max("modification_time").alias("last_seen"))
            .filter(F.col("files") >= 2))


def instance_dedup(header: DataFrame) -> DataFrame:
    """One row per SOP instance UID: the latest copy (ties: smallest path, then
    position in the archive, which is row-id order) and the number of copies.

    The choice is a ``min`` over a struct ordering key, so it stays a plain
    aggregation whose partial results combine map-side.
    """
    key = F.struct(F.negative(F.unix_micros("modification_time")).alias("neg_time"),
                   F.col("path"), F.col("member_index"))
    best = (header.filter(F.col("sop_instance_uid").isNotNull())
            .groupBy("sop_instance_uid")
            .agg(F.min(key).alias("k"), F.count("*").alias("copies")))
    return best.select("sop_instance_uid", F.col("k.path").alias("path"),
                       F.timestamp_micros(F.negative(F.col("k.neg_time"))).alias("modification_time"),
                       "copies")


def latest_copies(header: DataFrame) -> DataFrame:
    """The copies that :func:`instance_dedup` keeps, with their study and where their bytes are."""
    order = F.struct(F.negative(F.unix_micros("modification_time")), "path", "member_index")
    found = F.struct("study_instance_uid", "file_path", "member_index")
    return (header.filter(F.col("sop_instance_uid").isNotNull())
            .groupBy("sop_instance_uid").agg(F.min_by(found, order).alias("kept")).select("sop_instance_uid", "kept.*"))


def archive_overlap_clusters(header: DataFrame) -> DataFrame:
    """Archives linked (directly or through others) by a shared SOP instance UID."""
    zipfile, _ = split_provenance("path")
    members = (header.filter(F.col("sop_instance_uid").isNotNull())
               .select(zipfile.alias("zipfile"), "sop_instance_uid").distinct())
    nodes = members.select(F.col("zipfile").alias("node")).distinct()
    edges = star_edges(members, "zipfile", "sop_instance_uid")
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("zipfile"), F.col("component").alias("cluster"), "cluster_size"))


def series_gaps(header: DataFrame) -> DataFrame:
    """Per series: instance-number range, distinct numbers, missing and repeated numbers."""
    numbered = header.filter(F.col("series_instance_uid").isNotNull() & F.col("instance_number").isNotNull())
    per_number = numbered.groupBy("series_instance_uid", "instance_number").agg(F.count("*").alias("n"))
    return (per_number.groupBy("series_instance_uid")
            .agg(F.min("instance_number").alias("min_number"),
                 F.max("instance_number").alias("max_number"),
                 F.count("*").alias("distinct_numbers"),
                 F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).cast("long").alias("repeated"))
            .select("series_instance_uid", "min_number", "max_number", "distinct_numbers",
                    F.greatest(F.col("max_number") - F.col("min_number") + 1 - F.col("distinct_numbers"),
                               F.lit(0)).cast("long").alias("missing"),
                    "repeated"))


def late_series(header: DataFrame, days: int = 30) -> DataFrame:
    """Series whose first archive arrived more than ``days`` after the study date."""
    per_series = (header.filter(F.col("series_instance_uid").isNotNull())
                  .groupBy("series_instance_uid")
                  .agg(F.min("study_date").alias("study_date"),
                       F.min("modification_time").alias("first_arrival")))
    lag = F.datediff(utc_date(F.col("first_arrival")), F.col("study_date"))
    return (per_series.filter(F.col("study_date").isNotNull())
            .select("series_instance_uid", "study_date", "first_arrival", lag.cast("int").alias("lag_days"))
            .filter(F.col("lag_days") > days))


def approx_distinct_patients(header: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients (HyperLogLog++) and exact instances per collection."""
    return (header.groupBy(collection_of("file_path").alias("collection"))
            .agg(F.approx_count_distinct("patient_id", rsd).alias("patients"),
                 F.count("*").alias("instances")))


def instance_size_quantiles(header: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of instance size per modality.

    ``percentile_approx`` returns lengths that occur in the group, with rank
    error at most 1/accuracy of the group size.
    """
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (header.groupBy("modality")
            .agg(F.count("*").alias("instances"), q.alias("q"))
            .select("modality", "instances",
                    F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99")))
