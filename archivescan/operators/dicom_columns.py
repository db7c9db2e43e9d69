"""Column views over the stored metadata JSON.

The scan stores each instance's header as one JSON string. These functions
read attributes back out with Spark's VARIANT type: ``parse_json`` once per
row, then ``try_variant_get`` per path, all inside the JVM, so typed columns,
validation flags and tag lists never need a Python worker or a second pass
over the archives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivescan.functions.dicom import normalise_tag_list


def tag_value(variant: Column, tag: str, path: str = "Value[0]", type_: str = "string") -> Column:
    """``try_variant_get`` of ``$['<tag>'].<path>``; null when absent or of another type."""
    return F.try_variant_get(variant, f"$['{tag}'].{path}", type_)


def clean_text(value: Column) -> Column:
    """Outer spaces and NULs removed; an empty result becomes null."""
    stripped = F.regexp_replace(value, r"^[ \x00]+|[ \x00]+$", "")
    return F.when(stripped != "", stripped)


def dicom_date(value: Column) -> Column:
    """A ``yyyyMMdd`` DA value as DATE, null unless it is a real calendar date."""
    text = clean_text(value)
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def header_columns(instances: DataFrame, keep=()) -> DataFrame:
    """Typed header columns of each instance, plus ``keep`` columns of the scan.

    Text is already decoded by the instance's character set; outer padding is
    removed and empty values become null. A study date that is not a valid
    ``yyyyMMdd`` date gives null.
    """
    v = F.parse_json("meta")
    ids = ["rowid"] if "rowid" in instances.columns else []
    return instances.select(
        *ids, "path", *keep,
        clean_text(tag_value(v, "00080018")).alias("sop_instance_uid"),
        clean_text(tag_value(v, "0020000D")).alias("study_instance_uid"),
        clean_text(tag_value(v, "0020000E")).alias("series_instance_uid"),
        clean_text(tag_value(v, "00100020")).alias("patient_id"),
        clean_text(tag_value(v, "00100010", "Value[0].Alphabetic")).alias("patient_name"),
        clean_text(tag_value(v, "00080060")).alias("modality"),
        dicom_date(tag_value(v, "00080020")).alias("study_date"),
        tag_value(v, "00200013", type_="bigint").alias("instance_number"),
        tag_value(v, "00280010", type_="int").alias("rows"),
        tag_value(v, "00280011", type_="int").alias("columns"),
    )


# Header problems flagged for quarantine: (code, tag) for required identifiers.
REQUIRED_ELEMENTS = (
    ("missing_sop_uid", "00080018"),
    ("missing_study_uid", "0020000D"),
    ("missing_series_uid", "0020000E"),
    ("missing_patient_id", "00100020"),
    ("missing_modality", "00080060"),
    ("missing_study_date", "00080020"),
)


def header_problems(instances: DataFrame) -> DataFrame:
    """``rowid, path, problems``: sorted problem codes, one row per flagged instance.

    An element counts as missing when absent or holding only spaces or NULs; a
    present study date that is not a valid ``yyyyMMdd`` date is ``bad_study_date``.
    """
    v = F.parse_json("meta")
    codes = []
    for code, tag in REQUIRED_ELEMENTS:
        raw = tag_value(v, tag)
        codes.append(F.when(clean_text(raw).isNull(), F.lit(code)))
    date_text = clean_text(tag_value(v, "00080020"))
    codes.append(F.when(date_text.isNotNull() & dicom_date(tag_value(v, "00080020")).isNull(),
                        F.lit("bad_study_date")))
    problems = F.array_sort(F.array_distinct(F.filter(F.array(*codes), lambda c: c.isNotNull())))
    return (instances.select("rowid", "path", problems.alias("problems"))
            .filter(F.size("problems") > 0))


def meta_keys(meta: Column | str = "meta") -> Column:
    """Sorted top-level keys of a metadata JSON string."""
    return F.array_sort(F.json_object_keys(F.col(meta) if isinstance(meta, str) else meta))


def remove_tags(meta: Column | str, tags) -> Column:
    """Drop top-level keys from stored metadata JSON (tags nested in sequences stay).

    For metadata already written by a scan; a new scan should instead pass the
    list to :func:`archivescan.operators.dicom_scan.scan_dicom`, which skips
    the elements before decoding them.
    """
    listed = F.array(*[F.lit(t) for t in normalise_tag_list(tags)]) if tags else F.array().cast("array<string>")
    parsed = F.from_json(F.col(meta) if isinstance(meta, str) else meta, "map<string,variant>")
    kept = F.map_filter(parsed, lambda k, _: ~F.array_contains(listed, k))
    return F.to_json(kept)
