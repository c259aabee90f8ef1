"""Fraud rules that need no labels.

* R01: the sender was emptied by an amount above the median.
* R02: the amount lies more than three deviations above the mean of its type.
* R05: the sender was emptied by exactly the amount, give or take one unit.

The amounts that R01 and R02 compare with are limits: taken from the judged rows themselves
or from an earlier period.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import is_true
from ledgerlens.operators.quantiles import global_exact_quantiles

RULES = ["r01", "r02", "r05"]
#: Rules that must fire together for an alert.
ALERT_FLAGS = 2


def amount_limits(ledger: DataFrame) -> DataFrame:
    """What the rules compare amounts with: for each type ``mean`` and ``deviation`` (sample), and in every row the ``median`` of all amounts.

    The row of the null type holds the median alone, so it is there even without types.
    """
    (median,) = global_exact_quantiles(ledger.select("amount"), "amount", [0.5])
    by_type = ledger.where(F.col("type").isNotNull()).groupBy("type").agg(F.avg("amount").alias("mean"), F.stddev_samp("amount").alias("deviation"))
    none = ledger.sparkSession.createDataFrame([(None, None, None)], "type string, mean double, deviation double")
    return by_type.unionByName(none).withColumn("median", F.lit(median).cast("double"))


def with_rules(ledger: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``r01``, ``r02``, ``r05`` (never null) and ``flag_count``. A rule whose inputs are missing doesn't fire.

    :param limits: a written table of :func:`amount_limits`; a type that it lacks never fires R02.
    """
    median = limits.where(F.col("type").isNull()).first()["median"]
    emptied = F.col("new_balance_org") == 0
    typical = limits.where(F.col("type").isNotNull()).select("type", F.col("mean").alias("_mean"), F.col("deviation").alias("_deviation"))
    fired = {
        "r01": is_true(emptied & (F.col("amount") > F.lit(median).cast("double"))),
        "r02": is_true((F.col("_deviation") > 0) & (F.col("amount") - F.col("_mean") > 3 * F.col("_deviation"))),
        "r05": is_true(emptied & (F.abs("balance_drain") <= 1)),
    }
    judged = ledger.join(typical, "type", "left").withColumns(fired).drop("_mean", "_deviation")
    return judged.withColumn("flag_count", reduce(lambda a, b: a + b, [F.col(r).cast("int") for r in RULES]))


def fraud_alerts(ledger: DataFrame, limits: DataFrame) -> DataFrame:
    """Transactions that at least two rules flag, in their own columns and those of :func:`with_rules`."""
    return with_rules(ledger, limits).where(F.col("flag_count") >= ALERT_FLAGS)


def rule_scorecard(ledger: DataFrame, limits: DataFrame) -> DataFrame:
    """How well each rule, and an alert, finds the labelled fraud: a row each with ``flagged``, ``fraud_flagged``, ``precision``, ``recall`` and ``f1``.

    A missing label counts as no fraud. A share of nothing is null.
    """
    judged, fraud = with_rules(ledger, limits), is_true("is_fraud")
    columns = {r.upper(): F.col(r) for r in RULES} | {f"flag_count >= {ALERT_FLAGS}": F.col("flag_count") >= ALERT_FLAGS}
    counts = [
        F.struct(F.lit(name).alias("rule"), F.count_if(fired).alias("flagged"), F.count_if(fired & fraud).alias("fraud_flagged"))
        for name, fired in columns.items()
    ]
    rows = judged.agg(F.array(*counts).alias("rules"), F.count_if(fraud).alias("fraud")).select(F.explode("rules").alias("r"), "fraud").select("r.*", "fraud")
    rates = rows.withColumn("precision", F.expr("try_divide(fraud_flagged, flagged)")).withColumn("recall", F.expr("try_divide(fraud_flagged, fraud)"))
    return rates.withColumn("f1", F.expr("try_divide(2 * precision * recall, precision + recall)")).drop("fraud")
