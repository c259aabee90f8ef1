"""Amount cut-offs learned from the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import is_true
from ledgerlens.operators.ordered import running_totals


def tuned_amount_cutoffs(ledger: DataFrame) -> DataFrame:
    """For each type with fraud, the amount from which on flagging its transactions gives the highest F1; of equal ones the highest.

    Every amount that occurs is tried. Amounts are counted first and added up from the highest down over many tasks.
    Transactions without an amount are never flagged, but their fraud counts as missed.
    """
    fraud = F.count_if(is_true("is_fraud"))
    frauds = ledger.groupBy("type").agg(fraud.alias("_frauds")).where(F.col("_frauds") > 0)
    amounts = ledger.where(F.col("amount").isNotNull()).groupBy("type", "amount").agg(F.count(F.lit(1)).alias("_rows"), fraud.alias("_fraud"))
    flags = running_totals(amounts, "type", F.col("amount").desc(), {"flagged": "_rows", "fraud_flagged": "_fraud"}).join(frauds, "type")
    f1 = 2 * F.col("fraud_flagged") / (F.col("flagged") + F.col("_frauds"))
    best = flags.groupBy("type").agg(F.max(F.struct(f1.alias("f1"), F.col("amount").alias("cutoff"), "flagged", "fraud_flagged", "_frauds")).alias("best"))
    return best.select(F.col("type").alias("type_name"), "best.*").select(
        "type_name",
        "cutoff",
        "flagged",
        "fraud_flagged",
        (F.col("fraud_flagged") / F.col("flagged")).alias("precision"),
        (F.col("fraud_flagged") / F.col("_frauds")).alias("recall"),
        "f1",
    )
