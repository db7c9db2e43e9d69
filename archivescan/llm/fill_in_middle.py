"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into units, a word with the white space before it each. A hash of the
seed and the document's id chooses two cuts and the form, so any run on any cluster
gives the same training text. The forms are ``plain`` (unchanged), ``psm``
(``<P>`` prefix ``<S>`` suffix ``<M>`` middle) and ``spm``, with the suffix first.

Tasks work on whole Arrow batches: texts become lists of units, the units of all
texts are one flat array with the index of their text, their place in it decides
their part, and the parts are joined again. No Python code runs for a single text.

Null and empty texts have no units and stay plain, as do texts that hold a marker,
for which the original could not be told from the output. A null id counts as an
empty one. Repeated rows give equal rows. Further columns are left out, so their names
don't matter. A text is worked on whole; a task needs some ten times its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from archivescan.llm.word_encoder import text_slices
from archivescan.session import ensure_workers

# A unit ends where white space follows another character.
UNIT_END = b"([^\x20\x09-\x0D])([\x20\x09-\x0D])"
# Set between units to split there; no UTF-8 text holds this byte.
BETWEEN = b"\xff"
MARKER = "<[PSM]>"
FILLED = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"


def unit_counts(texts: pa.Array) -> pa.Array:
    """How many units each text has."""
    ends = pc.cast(pc.count_substring_regex(texts, UNIT_END), pa.int64())
    return pc.add(ends, pc.cast(pc.greater(pc.binary_length(texts), 0), pa.int64()))


def cut_texts(texts: pa.Array, low: pa.Array, high: pa.Array) -> list[pa.Array]:
    """Prefixes, middles and suffixes: the units before ``low``, those before ``high`` and the rest."""
    units = pc.split_pattern(pc.replace_substring_regex(texts, UNIT_END, b"\\1" + BETWEEN + b"\\2"), BETWEEN)
    flat, parents = pc.list_flatten(units), pc.list_parent_indices(units)
    starts = pc.subtract(pc.cast(units.offsets, pa.int64()), units.offsets[0].as_py())
    ordinals = pc.subtract(pa.array(np.arange(len(flat))), pc.take(starts, parents))
    after_low = pc.greater_equal(ordinals, pc.take(low, parents))
    after_high = pc.greater_equal(ordinals, pc.take(high, parents))
    parts = []
    for role in (pc.invert(after_low), pc.and_not(after_low, after_high), after_high):
        sizes = np.bincount(pc.filter(parents, role).to_numpy(), minlength=len(texts))
        offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(flat, role)), pa.scalar(b"", texts.type)))
    return parts


def _join(*parts: pa.Array | bytes) -> pa.Array:
    kind = pa.large_binary()
    return pc.binary_join_element_wise(*(pa.scalar(part, kind) if isinstance(part, bytes) else part for part in parts),
                                       pa.scalar(b"", kind))


def _characters(parts: pa.Array) -> pa.Array:
    return pc.cast(pc.utf8_length(pc.cast(parts, pa.large_string())), pa.int64())


def fill_in_middle(documents: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_units, form, prefix_chars, middle_chars, output`` of every row.

    About ``percent`` per cent of the texts are rearranged, ``suffix_first`` per cent
    of these as ``spm``. The lengths, in characters, are null for plain texts.
    """
    ensure_workers(documents.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), *draws)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = pc.cast(part.column("text"), pa.large_binary())
                counts = unit_counts(texts)
                cuts = [part.column(f"draw{k}").to_numpy() % (counts.to_numpy() + 1) for k in range(2)]
                marked = pc.match_substring_regex(texts, MARKER).to_numpy(zero_copy_only=False)
                moved = (counts.to_numpy() > 0) & ~marked & (part.column("draw2").to_numpy() % 100 < percent)
                spm = moved & (part.column("draw3").to_numpy() % 100 < suffix_first)
                chosen = pa.array(np.flatnonzero(moved))
                prefix, middle, suffix = cut_texts(texts.take(chosen), pa.array(np.minimum(*cuts)[moved]),
                                                   pa.array(np.maximum(*cuts)[moved]))
                filled = pc.if_else(pa.array(spm[moved]), _join(b"<S>", suffix, b"<P>", prefix, b"<M>", middle),
                                    _join(b"<P>", prefix, b"<S>", suffix, b"<M>", middle))
                mask, nothing = pa.array(moved), pa.nulls(part.num_rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), counts, pa.array(np.where(spm, "spm", np.where(moved, "psm", "plain"))),
                     pc.replace_with_mask(nothing, mask, _characters(prefix)),
                     pc.replace_with_mask(nothing, mask, _characters(middle)),
                     pc.cast(pc.cast(pc.replace_with_mask(texts, mask, filled), pa.large_string()), pa.string())],
                    [field.split()[0] for field in FILLED.split(", ")])

    return rows.mapInArrow(fill, FILLED)


def original_text(form: Column | str = "form", output: Column | str = "output") -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    form, output = (F.col(column) if isinstance(column, str) else column for column in (form, output))
    parts = F.split(output, MARKER)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    rebuilt = [F.when(form == name, F.concat(*(F.get(parts, F.lit(k)) for k in places))) for name, places in order.items()]
    return F.coalesce(*rebuilt, output)


def middle_filled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Form and checksums of every document's training text, and of the text rebuilt from it."""
    filled = fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet"))
    return filled.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                         F.sha2("output", 256).alias("output_sha256"), F.sha2(original_text(), 256).alias("restored_sha256"))
