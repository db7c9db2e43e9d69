"""Quality of documents by hierarchical empirical Bayes over their sites.

A classifier on character profiles gives each document's own evidence. Its
estimates are averaged for each site and each section of a site; a section is
shrunk toward its site and a site toward all documents, the more the fewer rows it
has. How strongly is estimated from the table itself: from the spread between
groups against the spread within them. The section's rate then takes the
place of the overall rate as the prior of its documents.

All group figures are sums that tasks combine before the shuffle, so a site with a
large share of the rows costs no more than another. Null sites and sections are
groups of their own. Without labels of both kinds every probability is the share of good labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from archivescan.llm.text_profiles import fit_logistic, labelled_texts, text_profiles
from archivescan.llm.word_encoder import text_slices
from archivescan.operators.rowid import stage
from archivescan.session import ensure_workers

# Weakest and strongest shrinkage, in rows.
LEAST_ROWS, MOST_ROWS = 1.0, 1e6


def fit_quality(texts: pa.Array, good: np.ndarray) -> np.ndarray:
    """Classifier weights, or only a bias if the labels are all alike."""
    if len(good) and 0 < good.sum() < len(good):
        return fit_logistic(text_profiles(texts), good.astype(float), ridge=0.02)
    share = (good.sum() + 0.5) / (len(good) + 1)
    return np.array([np.log(share / (1 - share))])


def _shrinkage(groups: DataFrame, center: Column) -> float:
    """Rows that the prior of a group counts for: variance within groups over variance between them."""
    row = groups.agg(
        F.count("*").alias("groups"), F.sum("rows").alias("rows"), F.sum(F.col("rows") * F.col("rows")).alias("square"),
        F.sum(F.col("squares") - F.col("total") * F.col("total") / F.col("rows")).alias("within"),
        F.sum(F.col("rows") * F.pow(F.col("total") / F.col("rows") - center, 2)).alias("between")).first()
    if not row["rows"] or row["rows"] <= row["groups"] or row["groups"] < 2:
        return LEAST_ROWS
    within = row["within"] / (row["rows"] - row["groups"])
    spread = (row["between"] - (row["groups"] - 1) * within) / (row["rows"] - row["square"] / row["rows"])
    return float(np.clip(within / spread, LEAST_ROWS, MOST_ROWS)) if spread > 0 else MOST_ROWS


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def with_quality(documents: DataFrame, weights: np.ndarray, doc_id: str = "doc_id", text: str = "text",
                 site: str = "source", section: str = "lang") -> DataFrame:
    """``doc_id, site, section, evidence, site_rate, section_rate, probability`` of every row."""
    ensure_workers(documents.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                odds = np.full(rows.num_rows, weights[0])
                if len(weights) > 1:
                    odds = odds + text_profiles(rows.column("text")) @ weights[1:]
                evidence = 1 / (1 + np.exp(-np.clip(odds, -12, 12)))
                yield pa.RecordBatch.from_arrays([*(rows.column(name) for name in ("doc_id", "site", "section")), pa.array(evidence)],
                                                 ["doc_id", "site", "section", "evidence"])

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(site).cast("string").alias("site"),
                            F.col(section).cast("string").alias("section"), F.col(text).alias("text"))
    judged = stage(rows.mapInArrow(judge, "doc_id long, site string, section string, evidence double"), "quality-evidence")
    figures = (F.count("*").alias("rows"), F.sum("evidence").alias("total"), F.sum(F.col("evidence") * F.col("evidence")).alias("squares"))
    sections = stage(judged.groupBy("site", "section").agg(*figures), "quality-sections")
    sites = sections.groupBy("site").agg(*(F.sum(name).alias(name) for name in ("rows", "total", "squares")))
    overall = sites.agg(F.sum("total") / F.sum("rows")).first()[0]
    if overall is None:
        overall = 0.5
    strength = _shrinkage(sites, F.lit(overall))
    sites = sites.select(F.col("site").alias("_site"), ((F.col("total") + strength * overall) / (F.col("rows") + strength)).alias("site_rate"))
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("_site"))).drop("_site")
    strength = _shrinkage(sections, F.col("site_rate"))
    rates = sections.select(F.col("site").alias("_site"), F.col("section").alias("_section"), "site_rate",
                            ((F.col("total") + strength * F.col("site_rate")) / (F.col("rows") + strength)).alias("section_rate"))
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("section_rate")) - _log_odds(F.lit(overall))
    return (judged.join(rates, F.col("site").eqNullSafe(F.col("_site")) & F.col("section").eqNullSafe(F.col("_section")))
            .drop("_site", "_section").withColumn("probability", 1 / (1 + F.exp(-odds))))


def document_quality_model(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that each document is of good quality, with its parts; ``kept`` from one half on.

    A document's source is its site and its language the section of the site.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    weights = fit_quality(*labelled_texts(documents, spark.read.parquet(f"{tables}/labels.parquet"), "quality"))
    return with_quality(documents, weights).withColumn("kept", F.col("probability") >= 0.5)
