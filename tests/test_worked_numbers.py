"""Analyses over a ledger of seven made-up rows, against numbers worked out by hand."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import fraud, transactions

T, P = "TRANSFER", "PAYMENT"
COLUMNS = "step int, type string, amount double, name_orig string, old_balance_org double, new_balance_org double, new_balance_dest double, is_fraud int"
ROWS = [
    (1, T, 100.0, "A", 100.0, 0.0, 0.0, 1),
    (24, T, 300.0, "A", 500.0, 200.0, 50.0, 0),
    (25, T, 200.0, "A", 200.0, 0.0, 200.0, 1),
    (720, P, 10.0, "A", 10.0, 0.0, 0.0, 0),
    (721, P, 30.0, "B", 0.0, 0.0, 0.0, 0),
    (721, None, 50.0, None, 80.0, None, None, None),
    (30, P, None, "B", 5.0, 0.0, 1.0, 1),
]
STAGED = {
    transactions.total_amount_by_type: [(T, 600), (P, 40), (None, 50)],
    transactions.amount_quantile_by_type: [(T, 280), (P, 28), (None, 50)],
    transactions.frequent_senders: [("A", 4)],
    transactions.emptied_account_fraud: [(4, 3, 75)],
    transactions.running_transfer_total: [(1, 100, 100), (24, 300, 400), (25, 200, 600)],
}
LEDGER = {
    transactions.monthly_volume: [(1, T, 3, 600), (1, P, 2, 10), (2, P, 1, 30)],
    transactions.daily_volume: [(1, T, 2), (2, T, 1), (2, P, 1), (30, P, 1), (31, P, 1)],
    transactions.daily_mean_amount: [(1, T, 200), (2, T, 200), (2, P, None), (30, P, 10), (31, P, 30)],
    transactions.daily_fraud: [(1, 1), (2, 2)],
    fraud.overall_fraud_rate: [(7, 3, 300 / 7)],
    fraud.fraud_rate_by_type: [(T, 3, 2, 200 / 3), (P, 3, 1, 100 / 3)],
    fraud.fraud_share_by_type: [(T, 2, 3, 2 / 3), (P, 1, 3, 1 / 3)],
    fraud.amount_statistics: [("fraud", 150, 150, 195), ("non_fraud", 340 / 3, 30, 273)],
    fraud.zero_balance_rates: [(100, 100 / 3)],
    fraud.fraud_z_scores: [(T, -1), (T, 0), (P, None)],
}


def in_order(rows):
    """Rows sorted column by column, nulls last."""
    return sorted(rows, key=lambda row: [(v is None, isinstance(v, str), v if v is not None else 0) for v in row])


@pytest.mark.parametrize("analysis", [*STAGED, *LEDGER], ids=lambda a: a.__name__)
def test_analysis_gives_the_worked_numbers(spark, analysis):
    rows = spark.createDataFrame(ROWS, COLUMNS)
    ledger = analysis in LEDGER
    found = analysis(rows.withColumn("is_fraud", F.col("is_fraud").cast("boolean")) if ledger else rows).collect()
    expected = (LEDGER if ledger else STAGED)[analysis]
    assert len(found) == len(expected)
    for row, numbers in zip(in_order(map(tuple, found)), in_order(expected), strict=True):
        assert [v if v is None or isinstance(v, str) else pytest.approx(v) for v in numbers] == list(row)
