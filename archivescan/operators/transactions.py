"""Card transactions: validation and typing, deduplication, and a reproducible generator.

All rules are column expressions, so validation, typing and grouping run in
whole-stage generated code with no Python worker. Deduplication compares the
smallest and largest typed row of each id (``min``/``max`` of a struct), which
Spark aggregates partially before the shuffle; a card or merchant holding a
large share of the rows is never grouped on.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from archivescan.operators.rowid import stage

RAW_COLUMNS = ("transaction_id", "card_id", "transaction_amount", "transaction_date", "merchant", "status")
TYPED_COLUMNS = RAW_COLUMNS
RAW_SCHEMA = ", ".join(f"{c} STRING" for c in RAW_COLUMNS)

UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _trimmed(name: str) -> Column:
    return F.trim(F.col(name))


def validity_checks() -> dict[str, Column]:
    """Column name → condition that is true only for a valid value (null counts as invalid)."""
    amount = _trimmed("transaction_amount")
    amount_value = amount.try_cast("decimal(38,10)")
    fraction = F.regexp_extract(amount, r"\.([0-9]+)\z", 1)
    date_text = F.col("transaction_date")
    return {
        "transaction_id": F.col("transaction_id").rlike(UUID_PATTERN),
        "card_id": F.col("card_id").rlike(r"^[1-9][0-9]{0,3}\z")
                   & F.col("card_id").cast("int").between(1, 2000),
        "transaction_amount": amount.rlike(r"^[0-9]+(\.[0-9]+)?\z")
                              & fraction.rlike(r"^([0-9]0*)?\z")
                              & amount_value.between(F.lit(0.1).cast("decimal(38,10)"),
                                                     F.lit(10000).cast("decimal(38,10)")),
        "transaction_date": date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
                            & F.try_to_date(date_text, "yyyy-MM-dd").isNotNull(),
        "merchant": _trimmed("merchant") != "",
        "status": F.lower(_trimmed("status")).isin("approved", "declined"),
    }


def typed_values() -> list[Column]:
    return [
        F.col("transaction_id"),
        F.col("card_id").cast("int").alias("card_id"),
        _trimmed("transaction_amount").try_cast("decimal(6,1)").alias("transaction_amount"),
        F.try_to_date(F.col("transaction_date"), "yyyy-MM-dd").alias("transaction_date"),
        _trimmed("merchant").alias("merchant"),
        F.lower(_trimmed("status")).alias("status"),
    ]


@dataclass
class CleanResult:
    """Typed valid rows, and the invalid raw rows with the columns that failed."""

    valid: DataFrame
    invalid: DataFrame


def clean_transactions(raw: DataFrame, keep=()) -> CleanResult:
    """Validate and type raw string transactions; repeats are kept.

    The valid side filters on one boolean expression, so it stays in
    whole-stage generated code; only the quarantine side lists which columns
    failed.
    """
    checks = {name: F.coalesce(cond, F.lit(False)) for name, cond in validity_checks().items()}
    ok = functools.reduce(lambda a, b: a & b, checks.values())
    valid = raw.filter(ok).select(*typed_values(), *keep)
    failed = F.array_compact(F.array(*[F.when(~cond, F.lit(name)) for name, cond in checks.items()]))
    invalid = raw.filter(~ok).withColumn("failed_columns", failed)
    return CleanResult(valid, invalid)


@dataclass
class DedupResult:
    """One row per agreeing id with its copy count, and the rows of conflicting ids."""

    unique: DataFrame
    conflicts: DataFrame


def dedup_transactions(typed: DataFrame, source: str | None = None, reread: bool = False) -> DedupResult:
    """Collapse exact copies per ``transaction_id``; ids whose copies differ give no row.

    With ``source`` naming a column, ``sources`` counts distinct sources per id.
    ``reread=True`` writes the per-id aggregate once for callers that read both
    the unique rows and the conflicts, so the shuffle runs once.
    """
    value = F.struct(*[F.col(c) for c in TYPED_COLUMNS[1:]])
    aggs = [F.count("*").alias("copies"), F.min(value).alias("lo"), F.max(value).alias("hi")]
    if source:
        aggs += [F.min(source).alias("_src_lo"), F.max(source).alias("_src_hi")]
    grouped = typed.groupBy("transaction_id").agg(*aggs)
    if reread:
        grouped = stage(grouped, "transaction-copies")
    agreeing = grouped.filter(F.col("lo") == F.col("hi"))
    columns = [F.col("transaction_id")] + [F.col(f"lo.{c}").alias(c) for c in TYPED_COLUMNS[1:]] + ["copies"]
    if source:
        columns.append(F.when(F.col("_src_lo") == F.col("_src_hi"), 1).otherwise(2).cast("int").alias("sources"))
    unique = agreeing.select(*columns)
    conflict_ids = grouped.filter(F.col("lo") != F.col("hi")).select("transaction_id")
    conflicts = typed.join(conflict_ids, "transaction_id", "left_semi")
    return DedupResult(unique, conflicts)


def csv_records(lines: DataFrame) -> DataFrame:
    """Transaction records parsed from the lines of zipped CSV members.

    Members whose names end in ``.csv`` (any case) are read as CSV: the first
    line is a header and is dropped, blank lines are skipped, fields may be
    quoted with ``""`` for a quote. The six fields keep their text unchanged;
    an empty field is an empty string and a missing one is null.
    """
    csv = lines.filter(F.lower("member").endswith(".csv") & (F.col("line_no") > 1)
                       & ~F.col("text").rlike(r"^[ \t]*\z"))
    options = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    unquoted = F.regexp_replace("text", r'"[^"]*"', "")
    count = F.size(F.split(unquoted, ",", -1))
    parsed = csv.select("archive", "member_index", "member", "line_no",
                        F.from_csv("text", RAW_SCHEMA, options).alias("r"), count.alias("_fields"))
    return parsed.select(
        "archive", "member_index", "member", "line_no",
        *[F.when(F.lit(i) < F.col("_fields"), F.coalesce(F.col(f"r.{c}"), F.lit(""))).alias(c)
          for i, c in enumerate(RAW_COLUMNS)])


def daily_card_totals(dedup: DataFrame) -> DataFrame:
    """Per card and day: transactions, declines and approved amount."""
    approved = F.when(F.col("status") == "approved", F.col("transaction_amount"))
    return (dedup.groupBy("card_id", "transaction_date")
            .agg(F.count("*").alias("transactions"),
                 F.count(F.when(F.col("status") == "declined", 1)).alias("declined"),
                 F.coalesce(F.sum(approved), F.lit(0)).cast("decimal(16,1)").alias("approved_amount")))


def merchant_decline_rate(dedup: DataFrame) -> DataFrame:
    """Per merchant: transactions, declines and the decline rate."""
    return (dedup.groupBy("merchant")
            .agg(F.count("*").alias("transactions"),
                 F.count(F.when(F.col("status") == "declined", 1)).alias("declined"))
            .withColumn("decline_rate", (F.col("declined") / F.col("transactions")).cast("double")))


def monthly_rollup(dedup: DataFrame) -> DataFrame:
    """Transactions and approved amount by (year, month), by year, and in total."""
    approved = F.when(F.col("status") == "approved", F.col("transaction_amount"))
    return (dedup.rollup(F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"))
            .agg(F.count("*").alias("transactions"),
                 F.coalesce(F.sum(approved), F.lit(0)).cast("decimal(18,1)").alias("approved_amount"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "transactions", "approved_amount"))


def top_cards(dedup: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cards with the highest approved spend (ties by card id), ranked from 1.

    ``orderBy(...).limit(n)`` plans as a distributed top-k: each task keeps
    its best ``n`` rows, so only ``n`` rows per task reach the final merge.
    """
    from pyspark.sql import Window

    approved = F.when(F.col("status") == "approved", F.col("transaction_amount"))
    per_card = (dedup.groupBy("card_id")
                .agg(F.coalesce(F.sum(approved), F.lit(0)).cast("decimal(16,1)").alias("approved_amount"),
                     F.count("*").alias("transactions")))
    best = per_card.orderBy(F.desc("approved_amount"), F.asc("card_id")).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("approved_amount"), F.asc("card_id"))).cast("int"))
    return ranked.select("rank", "card_id", "approved_amount", "transactions")


def amount_quantiles(dedup: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per status (rank error 1/accuracy)."""
    q = F.percentile_approx("transaction_amount", [0.5, 0.9, 0.99], accuracy)
    return (dedup.groupBy("status").agg(F.count("*").alias("transactions"), q.alias("q"))
            .select("status", "transactions",
                    *[F.col("q")[i].cast("decimal(6,1)").alias(name)
                      for i, name in enumerate(("p50", "p90", "p99"))]))


def approx_distinct_cards(dedup: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Transactions and the estimated number of distinct cards per merchant."""
    return (dedup.groupBy("merchant")
            .agg(F.count("*").alias("transactions"), F.approx_count_distinct("card_id", rsd).alias("cards")))


# Syllables and endings from which the generator builds merchant names.
NAME_SYLLABLES = ("ari", "bel", "ced", "dor", "el", "gar", "ka", "lo", "mer", "mon", "ny", "ost",
                  "phi", "qu", "rin", "sa", "tis", "tor", "ul", "um", "van", "wen", "xo", "zel")
COMPANY_SUFFIXES = ("Holdings", "Trading", "Stores", "Works", "Market", "Supply")


def _hash(seed: int, tag: str) -> Column:
    """A 60-bit non-negative hash of ``seed:tag:id``; the same under any partitioning."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), F.col("id").cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def _name(seed: int, tag: str) -> Column:
    words = F.array(*[F.lit(s) for s in NAME_SYLLABLES])
    n = len(NAME_SYLLABLES)
    first = F.element_at(words, (_hash(seed, tag + "1") % n + 1).cast("int"))
    second = F.element_at(words, (_hash(seed, tag + "2") % n + 1).cast("int"))
    return F.initcap(F.concat(first, second))


def synthetic_transactions(spark: SparkSession, length: int, partitions: int | None = None, seed: int = 42,
                           start_date: str = "2000-01-01", end_date: str = "2026-12-31",
                           typed: bool = False) -> DataFrame:
    """``length`` synthetic card transactions in ``partitions`` partitions.

    Every value is a hash of (seed, column, row index), so the table is the
    same whatever the partitioning and can be regenerated exactly. Columns
    follow the raw export: a version-4 UUID, a card 1..2000, an amount
    0.1..10000.0 in tenths, a date in ``[start_date, end_date]``, a company
    name, and ``approved`` ten times in eleven. Strings by default; ``typed``
    gives INT, DECIMAL(6,1) and DATE.
    """
    if length < 0:
        raise ValueError("length must be non-negative")
    if partitions is not None and partitions < 1:
        raise ValueError("partitions must be at least 1")
    ids = spark.range(0, int(length), 1, partitions or spark.sparkContext.defaultParallelism)
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("uuid"), F.col("id").cast("string")))
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]),
                           (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int") % 4 + 1))
    uuid = F.concat(F.substring(digest, 1, 8), F.lit("-"), F.substring(digest, 9, 4), F.lit("-4"),
                    F.substring(digest, 14, 3), F.lit("-"), variant, F.substring(digest, 18, 3), F.lit("-"),
                    F.substring(digest, 21, 12))
    days = F.datediff(F.lit(end_date).cast("date"), F.lit(start_date).cast("date")) + 1
    date = F.date_add(F.lit(start_date).cast("date"), (_hash(seed, "date") % days).cast("int"))
    amount = ((_hash(seed, "amount") % 100000 + 1) / 10).cast("decimal(6,1)")
    suffixes = F.array(*[F.lit(s) for s in COMPANY_SUFFIXES])
    shape = _hash(seed, "shape") % 3
    merchant = (F.when(shape == 0, F.concat(_name(seed, "a"), F.lit(" "),
                                            F.element_at(suffixes, (_hash(seed, "suffix") % len(COMPANY_SUFFIXES)
                                                                    + 1).cast("int"))))
                .when(shape == 1, F.concat(_name(seed, "a"), F.lit("-"), _name(seed, "b")))
                .otherwise(F.concat(_name(seed, "a"), F.lit(", "), _name(seed, "b"), F.lit(" and "),
                                    _name(seed, "c"))))
    status = F.when(_hash(seed, "status") % 11 == 0, F.lit("declined")).otherwise(F.lit("approved"))
    card = (_hash(seed, "card") % 2000 + 1).cast("int")
    columns = [uuid.alias("transaction_id"), card.alias("card_id"), amount.alias("transaction_amount"),
               date.alias("transaction_date"), merchant.alias("merchant"), status.alias("status")]
    df = ids.select(*columns)
    if not typed:
        df = df.select("transaction_id", F.col("card_id").cast("string"),
                       F.col("transaction_amount").cast("string"),
                       F.date_format("transaction_date", "yyyy-MM-dd").alias("transaction_date"),
                       "merchant", "status")
    return df
