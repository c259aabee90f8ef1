"""Transaction volume, amount, balance-consistency and distribution analyses.

Inputs are either staged rows (raw values, 0/1 flags) or ledger rows (boolean
flags, ``balance_drain``, ``log_amount``); each function says which.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import percent, sim_day, sim_month
from ledgerlens.functions.stats import corrected_excess_kurtosis, corrected_skewness
from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.operators.quantiles import exact_quantiles, global_exact_quantiles

# Types studied by the amount-distribution analyses (exact text).
DISTRIBUTION_TYPES = ["TRANSFER", "CASH_OUT"]
GRID_POINTS = 200


# ---- staged rows -------------------------------------------------------------


def total_amount_by_type(staged: DataFrame) -> DataFrame:
    """Sum of non-null amounts per type as stored (a null type is its own group)."""
    return staged.groupBy("type").agg(F.sum("amount").alias("total_amount"))


def amount_quantile_by_type(staged: DataFrame, p: float = 0.9) -> DataFrame:
    """Exact interpolated p-quantile of the amount per type as stored."""
    q = exact_quantiles(staged, "amount", [p], ["type"], ["p90_amount"])
    return q.select("type", "p90_amount")


def frequent_senders(staged: DataFrame, threshold: int = 3) -> DataFrame:
    """Senders with more than ``threshold`` rows, with their row count."""
    return (
        staged.groupBy("name_orig")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .where(F.col("transaction_count") > threshold)
    )


def emptied_account_fraud(staged: DataFrame) -> DataFrame:
    """Among rows that emptied a funded sender (old > 0, new = 0): count, fraud
    count and fraud percentage rounded half away from zero to 2 decimals."""
    emptied = staged.where((F.col("old_balance_org") > 0) & (F.col("new_balance_org") == 0))
    return emptied.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
    ).select(
        "total_count",
        "fraud_count",
        F.round(percent(F.col("fraud_count"), F.col("total_count")), 2).alias("fraud_percentage"),
    )


def running_transfer_total(staged: DataFrame) -> DataFrame:
    """Every TRANSFER row with the cumulative TRANSFER amount up to its step.

    Amounts are summed per step first (one row per step), the running total is
    a window over that small table, and it is joined back by step once its
    size is checked. Rows of one step share the total.
    """
    transfers = staged.where(F.col("type") == "TRANSFER").select("step", "amount")
    per_step = transfers.groupBy("step").agg(F.sum("amount").alias("_step_total"))
    upto = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    totals, _ = bounded_broadcast(
        per_step.select("step", F.sum("_step_total").over(upto).alias("running_transfer_total"))
    )
    return transfers.join(totals, "step").select(
        F.col("step").cast("int").alias("step"),
        F.col("amount").alias("transfer_amount"),
        "running_transfer_total",
    )


# ---- ledger rows -------------------------------------------------------------


def monthly_volume(ledger: DataFrame) -> DataFrame:
    """Rows and total amount per 30-day simulated month and type."""
    return (
        ledger.where(F.col("type").isNotNull())
        .groupBy(sim_month("step").alias("sim_month"), F.col("type").alias("transaction_type"))
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_amount"))
    )


def daily_volume(ledger: DataFrame) -> DataFrame:
    """Rows per simulated day and type."""
    return (
        ledger.where(F.col("type").isNotNull())
        .groupBy(sim_day("step").alias("sim_day"), F.col("type").alias("type_name"))
        .agg(F.count(F.lit(1)).alias("transaction_count"))
    )


def daily_mean_amount(ledger: DataFrame) -> DataFrame:
    """Mean non-null amount per simulated day and type."""
    return (
        ledger.where(F.col("type").isNotNull())
        .groupBy(sim_day("step").alias("sim_day"), F.col("type").alias("type_name"))
        .agg(F.avg("amount").alias("mean_amount"))
    )


def daily_fraud(ledger: DataFrame) -> DataFrame:
    """Fraud rows per simulated day of their own step; days without fraud are absent."""
    return (
        ledger.where(F.col("is_fraud"))
        .groupBy(sim_day("step").alias("sim_day"))
        .agg(F.count(F.lit(1)).alias("fraud_count"))
    )


def inconsistent_balance_pct(ledger: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Percent of all rows whose abs(balance_drain) exceeds ``tolerance``."""
    return ledger.agg(
        percent(F.count_if(F.abs("balance_drain") > tolerance), F.count(F.lit(1))).alias("pct_inconsistent")
    )


def balance_anomalies(transformed: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Legitimate rows whose sender balance change misses the amount by more than ``tolerance``."""
    return transformed.where(
        (F.col("is_fraud") == F.lit(False)) & (F.abs("balance_drain") > tolerance)
    ).select("transaction_id", "step", "amount", "balance_drain", "is_fraud")


def log_amounts_by_type(ledger: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Log amounts of the distribution types (exact text), one row per ledger row."""
    return ledger.where(F.col("type").isin(types or DISTRIBUTION_TYPES)).select(
        "log_amount", F.col("type").alias("type_name")
    )


def balance_drain_values(ledger: DataFrame) -> DataFrame:
    """The balance drain of every ledger row."""
    return ledger.select("balance_drain")


def ledger_profile_by_type(ledger: DataFrame) -> DataFrame:
    """Per type: shares of inconsistent drains, inflow identities and zero-zero
    rows with a positive amount, and the drain range."""
    n = F.count(F.lit(1))
    old, new, amount = F.col("old_balance_org"), F.col("new_balance_org"), F.col("amount")
    return (
        ledger.where(F.col("type").isNotNull())
        .groupBy(F.col("type").alias("type_name"))
        .agg(
            n.alias("row_count"),
            percent(F.count_if(F.abs("balance_drain") > 1), n).alias("pct_inconsistent"),
            percent(F.count_if(new == old + amount), n).alias("pct_inflow_identity"),
            percent(F.count_if((old == 0) & (new == 0) & (amount > 0)), n).alias("pct_zero_zero"),
            F.min("balance_drain").alias("min_drain"),
            F.max("balance_drain").alias("max_drain"),
        )
    )


def log_amount_moments(ledger: DataFrame) -> DataFrame:
    """Per distribution type: n, mean, sample deviation, bias-corrected skewness, min, max."""
    values = log_amounts_by_type(ledger).where(F.col("log_amount").isNotNull())
    agg = values.groupBy("type_name").agg(
        F.count("log_amount").alias("n"),
        F.avg("log_amount").alias("mean"),
        F.stddev_samp("log_amount").alias("sd"),
        F.skewness("log_amount").alias("_g1"),
        F.min("log_amount").alias("min"),
        F.max("log_amount").alias("max"),
    )
    spread = F.col("sd").isNotNull() & (F.col("sd") > 0)
    return agg.select(
        "type_name",
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("sd")).alias("sd"),
        F.when(spread, corrected_skewness(F.col("_g1"), F.col("n"))).alias("skewness"),
        "min",
        "max",
    )


def normal_fit_curve(moments: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """Normal density with each type's mean and deviation at ``points`` even
    points from min to max inclusive; types without spread are absent."""
    fitted = moments.where(F.col("sd").isNotNull() & (F.col("sd") > 0))
    idx = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index")
    grid = fitted.select("type_name", "mean", "sd", "min", "max", idx)
    x = F.col("min") + F.col("point_index") * (F.col("max") - F.col("min")) / F.lit(float(points - 1))
    z = (x - F.col("mean")) / F.col("sd")
    density = F.exp(-(z * z) / 2.0) / (F.col("sd") * F.lit(math.sqrt(2.0 * math.pi)))
    return grid.select("type_name", F.col("point_index").cast("int"), x.alias("x"), density.alias("density"))


def log_amount_tails(ledger: DataFrame) -> DataFrame:
    """Per distribution type: corrected excess kurtosis, percent of values with
    z > 3 and the exact 99.9th percentile of log amount."""
    values = log_amounts_by_type(ledger).where(F.col("log_amount").isNotNull())
    moments = values.groupBy("type_name").agg(
        F.count("log_amount").alias("_n"),
        F.avg("log_amount").alias("_mean"),
        F.stddev_samp("log_amount").alias("_sd"),
        F.kurtosis("log_amount").alias("_g2"),
    )
    # At most one row per distribution type: a fixed, tiny lookup.
    moments, _ = bounded_broadcast(moments, len(DISTRIBUTION_TYPES))
    z = (F.col("log_amount") - F.col("_mean")) / F.col("_sd")
    spread = F.col("_sd").isNotNull() & (F.col("_sd") > 0)
    beyond = values.join(moments, "type_name").groupBy("type_name").agg(
        F.count_if(spread & (z > 3)).alias("_above"),
    )
    p999 = exact_quantiles(values, "log_amount", [0.999], ["type_name"], ["p999_log_amount"])
    return (
        moments.join(beyond, "type_name")
        .join(p999.select("type_name", "p999_log_amount"), "type_name")
        .select(
            "type_name",
            F.when(spread, corrected_excess_kurtosis(F.col("_g2"), F.col("_n"))).alias("excess_kurtosis"),
            F.when(spread, percent(F.col("_above"), F.col("_n"))).alias("pct_above_z3"),
            "p999_log_amount",
        )
    )


def balance_drain_histogram(ledger: DataFrame, bins: int = 100, lower_p: float = 0.01) -> DataFrame:
    """Histogram of balance drain in ``bins`` equal bins after dropping values
    below the exact ``lower_p`` quantile; the last bin is closed; empty bins
    are reported with count 0."""
    drains = ledger.select(F.col("balance_drain").alias("v")).where(F.col("v").isNotNull())
    (lo,) = global_exact_quantiles(drains, "v", [lower_p])
    spark = ledger.sparkSession
    if lo is None:
        return spark.range(bins).select(
            F.col("id").cast("int").alias("bin_index"),
            F.lit(None).cast("double").alias("bin_low"),
            F.lit(None).cast("double").alias("bin_high"),
            F.lit(0).cast("long").alias("row_count"),
        )
    kept = drains.where(F.col("v") >= F.lit(lo))
    a, b = kept.agg(F.min("v"), F.max("v")).first()
    if a == b:
        a, b = a - 0.5, b + 0.5
    width = (b - a) / bins
    counts = kept.groupBy(
        F.least(F.floor((F.col("v") - F.lit(a)) / F.lit(width)), F.lit(bins - 1)).cast("int").alias("bin_index")
    ).agg(F.count(F.lit(1)).alias("row_count"))
    # The bin list has exactly ``bins`` rows.
    all_bins = F.broadcast(spark.range(bins).select(F.col("id").cast("int").alias("bin_index")))
    return all_bins.join(counts, "bin_index", "left").select(
        "bin_index",
        (F.lit(a) + F.col("bin_index") * F.lit(width)).alias("bin_low"),
        (F.lit(a) + (F.col("bin_index") + 1) * F.lit(width)).alias("bin_high"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
    )
