"""Transaction jobs against their DuckDB reference SQL, and the generator."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb
import pytest

from archivescan.operators import sinks
from archivescan.operators import transactions as tx
from archivescan.plans import transaction_jobs as jobs
from archivescan.session import stage_path


def duck(tables: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW card_transactions AS SELECT * FROM read_parquet('{tables}/card_transactions.parquet')")
    return con.sql(sql).fetchall()


def normal(value):
    if isinstance(value, float):
        return round(value, 12)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows):
    return collections.Counter(tuple(normal(v) for v in row) for row in rows)


CASES = [
    (jobs.transactions_typed_clean, jobs.VALID_TRANSACTIONS_SQL),
    (jobs.transactions_dedup, jobs.DEDUPLICATED_TRANSACTIONS_SQL),
    (jobs.transactions_daily_card_totals, jobs.DAILY_CARD_TOTALS_SQL),
    (jobs.transactions_merchant_decline_rate, jobs.MERCHANT_DECLINE_RATE_SQL),
    (jobs.transactions_monthly_rollup, jobs.MONTHLY_ROLLUP_SQL),
    (jobs.transactions_top_cards, jobs.TOP_CARDS_SQL),
    (jobs.transactions_csv_roundtrip, jobs.RAW_EXPORT_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    got = as_multiset(tuple(r) for r in job(spark, tables).collect())
    want = as_multiset(duck(tables, sql))
    assert got == want


def test_quantiles_are_within_rank_error(spark, sf001):
    dedup = duck(sf001, jobs.DEDUPLICATED_TRANSACTIONS_SQL)
    by_status = collections.defaultdict(list)
    for row in dedup:
        by_status[row[5]].append(row[2])
    for row in jobs.transactions_amount_quantiles(spark, sf001).collect():
        values = sorted(by_status[row.status])
        assert row.transactions == len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "a returned quantile must occur in the group"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.005 * len(values) + 1


def test_approx_distinct_cards_within_tolerance(spark, sf001):
    dedup = duck(sf001, jobs.DEDUPLICATED_TRANSACTIONS_SQL)
    cards = collections.defaultdict(set)
    for row in dedup:
        cards[row[4]].add(row[1])
    for row in jobs.transactions_approx_distinct_cards(spark, sf001).collect():
        exact = len(cards[row.merchant])
        assert abs(row.cards - exact) <= (1 if exact < 20 else 0.05 * exact)


# Made-up raw rows covering each validity rule.
RAW = [
    ("0b7d6b1e-58a4-4c1f-9d2e-1f2a3b4c5d6e", "12", " 12.30", "2024-02-29", " Acme, Inc ", "Approved"),
    ("0b7d6b1e-58a4-4c1f-9d2e-1f2a3b4c5d6e", "12", "12.3", "2024-02-29", "Acme, Inc", "approved"),
    ("1b7d6b1e-58a4-4c1f-9d2e-1f2a3b4c5d6e", "0", "5.0", "2024-01-01", "A", "approved"),
    ("2b7d6b1e-58a4-4c1f-9d2e-1f2a3b4c5d6e", "7", "12.35", "2024-01-01", "A", "approved"),
    ("3b7d6b1e-58a4-4c1f-9d2e-1f2a3b4c5d6e", "7", "n/a", "2024-01-01", "A", "approved"),
    ("4b7d6b1e-58a4-4c1f-9d2e-1f2a3b4c5d6e", "7", "1.0", "2026-02-30", "A", "approved"),
    ("5b7d6b1e-58a4-4c1f-9d2e-1f2a3b4c5d6e", "7", "1.0", "2024/01/01", "A", "approved"),
    ("6B7D6B1E-58A4-4C1F-9D2E-1F2A3B4C5D6E", "7", "1.0", "2024-01-01", "A", "approved"),
    ("7b7d6b1e-58a4-4c1f-9d2e-1f2a3b4c5d6e", "7", "1.0", "2024-01-01", "   ", "approved"),
    ("8b7d6b1e-58a4-4c1f-9d2e-1f2a3b4c5d6e", "7", "1.0", "2024-01-01", "A", None),
    ("9b7d6b1e-58a4-4c1f-9d2e-1f2a3b4c5d6e", "2001", "10000.0", "2024-01-01", "A", "DECLINED "),
    ("ab7d6b1e-58a4-4c1f-9d2e-1f2a3b4c5d6e", "2000", "10000.0", "2024-01-01", "A", "DECLINED "),
    ("ab7d6b1e-58a4-4c1f-9d2e-1f2a3b4c5d6e", "2000", "10000.0", "2024-01-01", "A", "approved"),
]


def test_validation_rules_and_conflicts(spark):
    raw = spark.createDataFrame(RAW, tx.RAW_SCHEMA)
    cleaned = tx.clean_transactions(raw)
    valid = sorted(tuple(r) for r in cleaned.valid.collect())
    assert valid == [
        ("0b7d6b1e-58a4-4c1f-9d2e-1f2a3b4c5d6e", 12, decimal.Decimal("12.3"), dt.date(2024, 2, 29), "Acme, Inc",
         "approved"),
        ("0b7d6b1e-58a4-4c1f-9d2e-1f2a3b4c5d6e", 12, decimal.Decimal("12.3"), dt.date(2024, 2, 29), "Acme, Inc",
         "approved"),
        ("ab7d6b1e-58a4-4c1f-9d2e-1f2a3b4c5d6e", 2000, decimal.Decimal("10000.0"), dt.date(2024, 1, 1), "A",
         "approved"),
        ("ab7d6b1e-58a4-4c1f-9d2e-1f2a3b4c5d6e", 2000, decimal.Decimal("10000.0"), dt.date(2024, 1, 1), "A",
         "declined"),
    ]
    failed = {r.transaction_id[:2]: r.failed_columns for r in cleaned.invalid.collect()}
    assert failed["1b"] == ["card_id"] and failed["2b"] == ["transaction_amount"]
    assert failed["4b"] == ["transaction_date"] and failed["5b"] == ["transaction_date"]
    assert failed["6B"] == ["transaction_id"] and failed["7b"] == ["merchant"] and failed["8b"] == ["status"]
    assert failed["9b"] == ["card_id"]
    dedup = tx.dedup_transactions(cleaned.valid)
    assert [(r.transaction_id[:2], r.copies) for r in dedup.unique.collect()] == [("0b", 2)]
    assert sorted(r.status for r in dedup.conflicts.collect()) == ["approved", "declined"]


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up values: nulls, empty strings, padding, quotes, commas, line breaks and non-ASCII text.
    rows = [("a", None), ("", "x"), (" lead", "trail "), ('q"uote,comma', "back\\slash"), ("multi\nline", "ü日"),
            ("\\N", "#c"), ("a", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    folder = stage_path(spark, "csv-test")
    sinks.write_csv(df, folder)
    back = sinks.read_csv(spark, folder, "a string, b string")
    assert collections.Counter(tuple(r) for r in back.collect()) == collections.Counter(rows)


def test_zip_csv_records(spark, sf001):
    rows = jobs.zip_csv_transactions(spark, sf001).collect()
    assert rows
    for row in rows:
        assert row.line_no > 1 and row.member.lower().endswith(".csv")
    assert all(r.transaction_id is not None for r in rows)


def test_all_sources_counts_sources(spark, sf001):
    rows = jobs.transactions_all_sources_clean(spark, sf001).collect()
    assert {r.sources for r in rows} <= {1, 2}
    assert len({r.transaction_id for r in rows}) == len(rows)
    assert all(r.copies >= r.sources for r in rows)


def test_csv_field_parsing(spark):
    lines = spark.createDataFrame(
        [("a.zip", 0, "e.CSV", 1, "transaction_id,card_id,transaction_amount,transaction_date,merchant,status"),
         ("a.zip", 0, "e.CSV", 2, 'id1,1,2.0,2024-01-01,"Acme, ""Big"" Co",approved'),
         ("a.zip", 0, "e.CSV", 3, "id2,,2.0,2024-01-01,,approved"),
         ("a.zip", 0, "e.CSV", 4, "   "),
         ("a.zip", 0, "e.CSV", 5, "id3,1"),
         ("a.zip", 1, "notes.txt", 2, "x,y,z,w,v,u")],
        "archive string, member_index int, member string, line_no long, text string")
    got = [tuple(r)[3:] for r in tx.csv_records(lines).orderBy("line_no").collect()]
    assert got == [(2, "id1", "1", "2.0", "2024-01-01", 'Acme, "Big" Co', "approved"),
                   (3, "id2", "", "2.0", "2024-01-01", "", "approved"),
                   (5, "id3", "1", None, None, None, None)]


def test_generator_is_exact_and_partition_independent(spark):
    assert tx.synthetic_transactions(spark, 0).count() == 0
    a = {tuple(r) for r in tx.synthetic_transactions(spark, 1003, partitions=5).collect()}
    b = {tuple(r) for r in tx.synthetic_transactions(spark, 1003, partitions=2).collect()}
    assert a == b and len(a) == 1003
    typed = tx.synthetic_transactions(spark, 1003, partitions=5, typed=True)
    cleaned = tx.clean_transactions(tx.synthetic_transactions(spark, 1003, partitions=3))
    assert cleaned.invalid.count() == 0
    stats = typed.agg({"card_id": "min", "transaction_amount": "max"}).collect()[0]
    assert stats[0] >= 1 and stats[1] <= decimal.Decimal("10000.0")
    with pytest.raises(ValueError):
        tx.synthetic_transactions(spark, 3, partitions=0)


def test_generator_matches_duckdb_hash_formula(spark):
    card = tx.synthetic_transactions(spark, 50, seed=42).select("card_id").collect()
    want = duckdb.connect().sql(
        "SELECT CAST(CAST(('0x' || substr(md5('42:card:' || range), 1, 15)) AS BIGINT) % 2000 + 1 AS VARCHAR) "
        "FROM range(50) ORDER BY range").fetchall()
    assert [r[0] for r in card] == [w[0] for w in want]
