"""Quality rules as a short-circuit cascade, in built-in SQL functions only.

A rule is a condition that rejects a document. The cascade times every rule and
counts what it rejects on a sample, then tries the rules in order of rejections
per second, so most junk is settled by cheap rules and the dear ones see what is
left. The order changes the cost, never the verdict: a document is kept when no
rule rejects it.

Words are runs without ASCII white space. Null and empty texts have no words;
all their counts are zero. Repeated rows keep a row each.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SAMPLE_ROWS = 1_000


def _share(part: str, percent: int, whole: str = "n_words") -> Column:
    return F.col(part) * 100 > F.col(whole) * percent


def document_rules(text: str = "text") -> dict[str, Column]:
    """Rules for running text in any language; they use the columns of :func:`with_text_statistics`."""
    content = F.col(text)
    return {
        "no_words": F.col("n_words") == 0,
        "symbols": _share("n_symbols", 10),
        "repeated_words": (F.col("n_words") >= 20) & _share("n_repeat_words", 85),
        "repeated_lines": F.col("n_dup_lines") * 2 > F.regexp_count(content, F.lit("\n")) + 1,
        "exclamations": F.regexp_count(content, F.lit("!")) * 100 > F.col("n_words") * 30,
        "capitals": (F.col("n_words") >= 20) & (F.regexp_count(content, F.lit(r"\p{Lu}")) * 2 > F.col("word_chars")),
        "digits": (F.col("n_words") >= 20) & (F.regexp_count(content, F.lit("[0-9]")) * 2 > F.col("word_chars")),
    }


def with_text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, replacing columns of those names.

    ``word_chars`` counts characters in words, ``n_symbols`` those of ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words in any three-word window that the text holds more than once.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(content, F.lit(SPACES))
    lines = F.filter(F.split(content, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    words = documents.withColumns({
        "_words": F.when(trimmed != "", F.split(trimmed, "[\\x20\\x09-\\x0D]+")).otherwise(F.array().cast("array<string>")),
        "_lines": lines,
    })
    hashes = words.withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
    windows = hashes.withColumn("_windows", F.transform(
        F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - 2, F.lit(0))),
        lambda first, at: F.xxhash64(first, F.get("_hashes", at + 1), F.get("_hashes", at + 2))))
    # Equal windows are neighbours once sorted; texts without any skip the sort.
    ordered = windows.withColumn("_ordered", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))))

    def covered(entry: Column, place: Column) -> Column:
        twin = (F.get("_ordered", place - 1)["window"].eqNullSafe(entry["window"])
                | F.get("_ordered", place + 1)["window"].eqNullSafe(entry["window"]))
        at = entry["at"]
        return F.when(twin, F.array(at, at + 1, at + 2)).otherwise(F.array().cast("array<int>"))

    repeats = F.size(F.array_distinct(F.flatten(F.transform("_ordered", covered))))
    # A filter on the counts must run after them. Pushed below, it would sort again for every word,
    # which the row number, always at least 0, prevents.
    sorted_once = F.col("_ordered").isNotNull() & (F.monotonically_increasing_id() >= 0)
    return ordered.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(content, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.when(sorted_once, repeats).otherwise(0).cast("long"),
    }).drop("_words", "_lines", "_hashes", "_windows", "_ordered")


def cascade_order(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by falling rejections per second on ``sample``, which is read once for each rule."""
    gain = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        gain[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=gain.get, reverse=True)


def with_verdict(documents: DataFrame, rules: dict[str, Column], name: str = "kept",
                 sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add boolean ``name``: true when no rule rejects the row. A rule that is null doesn't reject.

    The first ``sample_rows`` rows that Spark reads set the order of the rules.
    """
    sample = documents.limit(sample_rows).persist()
    try:
        order = cascade_order(sample, rules)
    finally:
        sample.unpersist()
    verdict = F.when(F.lit(False), False)
    for rule in order:
        verdict = verdict.when(rules[rule], False)
    return documents.withColumn(name, verdict.otherwise(True))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics and verdict of every document.

    ``base_failed`` marks texts under 50 words or with over half of their words in
    repeated windows; ``kept`` documents pass that base and every rule.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    judged = with_verdict(with_text_statistics(documents), document_rules())
    base_failed = (F.col("n_words") < 50) | _share("n_repeat_words", 50)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias("kept"))
