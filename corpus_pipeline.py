"""From raw documents to packed training sequences, one filter after the other.

Each stage takes ``(spark, docs, sf_dir)``, works on everything that the stage before
it kept, and is written before the next one reads it. ``sf_dir`` is the folder of the tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivescan.llm.jaccard_join import drop_near_duplicates
from archivescan.llm.mixing import mix_documents
from archivescan.llm.packing import pack_documents
from archivescan.llm.quality_rules import document_rules, with_text_statistics, with_verdict
from archivescan.llm.text_profiles import labelled_rows
from archivescan.llm.toxicity import learn_lexicon, with_toxicity
from archivescan.operators.rowid import stage


def select_with(docs: DataFrame, needed: list[str], choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``choose`` returns, with all their columns.

    It sees the ``needed`` columns and, packed into one, the others, so the columns it adds can't replace any of them.
    """
    others = [name for name in docs.columns if name not in needed]
    packed = [F.struct(*(F.col(f"`{name}`") for name in others)).alias("_others")] if others else []
    return choose(docs.select(*needed, *packed)).select(
        *(F.col(name) if name in needed else F.col("_others").getField(name).alias(name) for name in docs.columns))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half, by a lexicon learned from the labelled ones among them."""
    lexicon = learn_lexicon(labelled_rows(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "toxic"))
    return with_toxicity(docs, lexicon, name="_toxicity").filter("_toxicity < 0.5").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return select_with(docs, ["text"], lambda rows: with_verdict(with_text_statistics(rows), document_rules()).filter("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs, words=5, percent=80)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the calibrated mixture of sources, languages and topics draws."""
    return select_with(docs, ["doc_id", "text", "source", "lang"], lambda rows: mix_documents(rows).filter("selected"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name)
    return docs
