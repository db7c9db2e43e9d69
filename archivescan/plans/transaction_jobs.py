"""Transaction jobs over ``card_transactions`` (a raw, all-text export) and the
CSV exports inside ``text_archives``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivescan.operators import sinks
from archivescan.operators import transactions as tx
from archivescan.operators.rowid import stage
from archivescan.plans.dicom_jobs import _unique_name
from archivescan.plans.text_jobs import zip_text_lines
from archivescan.session import stage_path


def raw_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """The raw, all-text transaction export."""
    return spark.read.parquet(f"{tables}/card_transactions.parquet")


def transactions_typed_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Valid rows, typed; invalid rows go to a quarantine table with the failed columns."""
    result = tx.clean_transactions(raw_transactions(spark, tables))
    sinks.save_table(result.invalid, _unique_name("transactions_quarantine"),
                     path=stage_path(spark, "quarantine"))
    return result.valid


def deduplicated(spark: SparkSession, tables: str) -> DataFrame:
    """Valid, typed transactions with one row per agreeing id."""
    return tx.dedup_transactions(tx.clean_transactions(raw_transactions(spark, tables)).valid).unique


def transactions_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per agreeing transaction id; conflicting ids go to a conflicts table."""
    result = tx.dedup_transactions(tx.clean_transactions(raw_transactions(spark, tables)).valid, reread=True)
    sinks.save_table(result.conflicts, _unique_name("transactions_conflicts"),
                     path=stage_path(spark, "conflicts"))
    return result.unique


def transactions_daily_card_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per card and day: transactions, declines and approved amount."""
    return tx.daily_card_totals(deduplicated(spark, tables))


def transactions_merchant_decline_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Decline rate per merchant over deduplicated transactions."""
    return tx.merchant_decline_rate(deduplicated(spark, tables))


def transactions_monthly_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions and approved amount by year and month, with subtotals and a total."""
    return tx.monthly_rollup(deduplicated(spark, tables))


def transactions_top_cards(spark: SparkSession, tables: str) -> DataFrame:
    """The ten cards with the highest approved spend."""
    return tx.top_cards(deduplicated(spark, tables))


def transactions_amount_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate amount percentiles per status."""
    return tx.amount_quantiles(deduplicated(spark, tables))


def transactions_approx_distinct_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct cards and exact transactions per merchant."""
    return tx.approx_distinct_cards(deduplicated(spark, tables))


def transactions_csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """The raw export written as CSV (overwrite, no header) and read back exactly."""
    folder = stage_path(spark, "transactions-csv")
    sinks.write_csv(raw_transactions(spark, tables), folder)
    return sinks.read_csv(spark, folder, tx.RAW_SCHEMA)


def zip_csv_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Records of the CSV exports inside the zipped text archives, with provenance."""
    return tx.csv_records(zip_text_lines(spark, tables))


def transactions_all_sources_clean(spark: SparkSession, tables: str) -> DataFrame:
    """The raw export and the zipped CSV exports validated, typed and deduplicated together."""
    raw = raw_transactions(spark, tables).withColumn("source", F.lit("card_transactions"))
    zipped = (tx.csv_records(zip_text_lines(spark, tables))
              .select(*tx.RAW_COLUMNS).withColumn("source", F.lit("text_archives")))
    # Read three times (quarantine, per-id aggregate, conflicts): write the
    # combined input once instead of parsing the zipped CSV lines again.
    combined = stage(raw.unionByName(zipped), "combined-transactions")
    cleaned = tx.clean_transactions(combined, keep=("source",))
    sinks.save_table(cleaned.invalid, _unique_name("transactions_quarantine"),
                     path=stage_path(spark, "quarantine"))
    result = tx.dedup_transactions(cleaned.valid, source="source", reread=True)
    sinks.save_table(result.conflicts, _unique_name("transactions_conflicts"),
                     path=stage_path(spark, "conflicts"))
    return result.unique


def synthetic_transactions(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """A synthetic table shaped like the raw export, with as many rows as it has.

    For load tests and demos that must not touch real card data; the values
    are a deterministic function of (seed, row index).
    """
    n = raw_transactions(spark, tables).count()
    return tx.synthetic_transactions(spark, n, seed=seed)


# Reference SQL (DuckDB dialect, tables as views under their own names) that
# states what the transaction jobs return, for tests.

VALID_TRANSACTIONS_CTE = r"""
valid AS (
  SELECT transaction_id,
         CAST(card_id AS INTEGER) AS card_id,
         CAST(trim(transaction_amount) AS DECIMAL(6,1)) AS transaction_amount,
         CAST(transaction_date AS DATE) AS transaction_date,
         trim(merchant) AS merchant,
         lower(trim(status)) AS status
  FROM card_transactions
  WHERE regexp_full_match(transaction_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
    AND regexp_full_match(card_id, '[1-9][0-9]{0,3}')
    AND CAST(card_id AS INTEGER) BETWEEN 1 AND 2000
    AND regexp_full_match(trim(transaction_amount), '[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(regexp_extract(trim(transaction_amount), '\.([0-9]+)$', 1), '([0-9]0*)?')
    AND TRY_CAST(trim(transaction_amount) AS DECIMAL(38,10)) BETWEEN 0.1 AND 10000.0
    AND regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_STRPTIME(transaction_date, '%Y-%m-%d') IS NOT NULL
    AND trim(merchant) <> ''
    AND lower(trim(status)) IN ('approved', 'declined')
)"""

VALID_TRANSACTIONS_SQL = f"WITH {VALID_TRANSACTIONS_CTE}\nSELECT * FROM valid"

DEDUP_CTE = VALID_TRANSACTIONS_CTE + r""",
dedup AS (
  SELECT transaction_id, min(card_id) AS card_id, min(transaction_amount) AS transaction_amount,
         min(transaction_date) AS transaction_date, min(merchant) AS merchant, min(status) AS status,
         count(*) AS copies
  FROM valid
  GROUP BY transaction_id
  HAVING min(card_id) = max(card_id) AND min(transaction_amount) = max(transaction_amount)
     AND min(transaction_date) = max(transaction_date) AND min(merchant) = max(merchant)
     AND min(status) = max(status)
)"""

DEDUPLICATED_TRANSACTIONS_SQL = f"WITH {DEDUP_CTE}\nSELECT * FROM dedup"

DAILY_CARD_TOTALS_SQL = f"""WITH {DEDUP_CTE}
SELECT card_id, transaction_date, count(*) AS transactions,
       count(*) FILTER (WHERE status = 'declined') AS declined,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE status = 'approved'), 0) AS DECIMAL(16,1))
         AS approved_amount
FROM dedup GROUP BY card_id, transaction_date"""

MERCHANT_DECLINE_RATE_SQL = f"""WITH {DEDUP_CTE}
SELECT merchant, count(*) AS transactions, count(*) FILTER (WHERE status = 'declined') AS declined,
       CAST(count(*) FILTER (WHERE status = 'declined') AS DOUBLE) / count(*) AS decline_rate
FROM dedup GROUP BY merchant"""

MONTHLY_ROLLUP_SQL = f"""WITH {DEDUP_CTE}
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       count(*) AS transactions,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE status = 'approved'), 0) AS DECIMAL(18,1))
         AS approved_amount
FROM dedup GROUP BY ROLLUP (year(transaction_date), month(transaction_date))"""

TOP_CARDS_SQL = f"""WITH {DEDUP_CTE},
per_card AS (
  SELECT card_id,
         CAST(coalesce(sum(transaction_amount) FILTER (WHERE status = 'approved'), 0) AS DECIMAL(16,1))
           AS approved_amount,
         count(*) AS transactions
  FROM dedup GROUP BY card_id
)
SELECT CAST(row_number() OVER (ORDER BY approved_amount DESC, card_id) AS INTEGER) AS rank,
       card_id, approved_amount, transactions
FROM per_card ORDER BY approved_amount DESC, card_id LIMIT 10"""

RAW_EXPORT_SQL = "SELECT * FROM card_transactions"
