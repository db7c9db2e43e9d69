"""Make metadata shareable: drop what identifies a person, replace identifiers by pseudonyms.

A pseudonym is a keyed hash (HMAC-SHA256) of the identifier alone, so it is the same in every row,
attribute and run with the same key, references between instances still resolve, and nobody
without the key can compute it from an original.
"""

from __future__ import annotations

import hashlib
import hmac
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from archivescan.functions.dicom import PAD
from archivescan.session import ensure_workers

# Names, dates, times, free text and unknown content.
REMOVED_VRS = frozenset({"PN", "DA", "TM", "DT", "LT", "ST", "UT", "UN"})
# Study and series description, and the fingerprints of the original files.
REMOVED_KEYS = frozenset({"00081030", "0008103E", "hash", "pixel_hash"})
PATIENT_ID = "00100020"
# UIDs that the standard itself defines, such as those of transfer syntaxes.
STANDARD_UIDS = "1.2.840.10008."
# UIDs under this root end in any 128-bit number.
UID_ROOT = "2.25."


def _keeps(tag: str, element) -> bool:
    return tag not in REMOVED_KEYS and int(tag[:4], 16) % 2 == 0 and element["vr"] not in REMOVED_VRS


def pseudonymised(elements: dict, key: bytes) -> dict:
    """The elements that may be shared, sequences included, with pseudonyms for patient IDs and UIDs."""

    def digest(kind: str, value: str) -> bytes:
        return hmac.digest(key, f"{kind}:{value.strip(PAD)}".encode(), hashlib.sha256)[:16]

    def replaced(tag: str, vr: str, value):
        if vr == "SQ":
            return pseudonymised(value, key)
        if not isinstance(value, str) or not value.strip(PAD):
            return value
        if tag == PATIENT_ID:
            return digest("patient", value).hex()
        if vr == "UI" and not value.strip(PAD).startswith(STANDARD_UIDS):
            return UID_ROOT + str(int.from_bytes(digest("uid", value)))
        return value

    return {tag: element | {"Value": [replaced(tag, element["vr"], value) for value in element["Value"]]}
            if "Value" in element else element for tag, element in elements.items() if _keeps(tag, element)}


def deidentify(instances: DataFrame, key: bytes) -> DataFrame:
    """``rowid, meta, removed``: metadata without identifying elements, and how many top-level keys are gone."""
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")
    ensure_workers(instances.sparkSession)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text in batch.column("meta").to_pylist():
                elements = json.loads(text)
                shared = pseudonymised(elements, key)
                texts.append(json.dumps(shared, sort_keys=True, ensure_ascii=False, separators=(",", ":")))
                removed.append(len(elements) - len(shared))
            yield pa.RecordBatch.from_arrays([batch.column("rowid"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                                             ["rowid", "meta", "removed"])

    return instances.select("rowid", "meta").mapInArrow(clean, "rowid long, meta string, removed long")
