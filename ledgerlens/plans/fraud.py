"""Fraud rates, amount statistics, z-scores, drain cutoffs, rule posteriors,
sampling and densities. Inputs are ledger rows unless stated otherwise."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import is_true, percent, sim_day
from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.operators.quantiles import approx_quantiles, exact_quantiles, global_exact_quantiles
from ledgerlens.plans.transactions import DISTRIBUTION_TYPES, GRID_POINTS
from ledgerlens.session import concurrently

# Drain-percentile levels: (label, probability).
DRAIN_LEVELS = [("75th", 0.75), ("90th", 0.90), ("95th", 0.95), ("99th", 0.99)]
DEFAULT_SAMPLE_SIZE = 150_000
#: Equal ranges of the sample's random priorities in which rows are counted.
PRIORITY_RANGES = 1 << 16
DEFAULT_SEED = 42
# Terms of the series that stands for the kernels of a cell.
KERNEL_TERMS = 24


def _fraud() -> Column:
    return is_true("is_fraud")


def overall_fraud_rate(ledger: DataFrame) -> DataFrame:
    """All rows, fraud rows and the fraud rate in percent (null with no rows)."""
    return ledger.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(_fraud()).alias("fraud_transactions"),
    ).select(
        "total_transactions",
        "fraud_transactions",
        percent(F.col("fraud_transactions"), F.col("total_transactions")).alias("fraud_rate"),
    )


def fraud_counts_by_type(ledger: DataFrame) -> DataFrame:
    """Per non-null type: rows and fraud rows."""
    return (
        ledger.where(F.col("type").isNotNull())
        .groupBy(F.col("type").alias("type_name"))
        .agg(F.count(F.lit(1)).alias("total_transactions"), F.count_if(_fraud()).alias("fraud_transactions"))
    )


def fraud_rate_by_type(ledger: DataFrame) -> DataFrame:
    """Fraud rate in percent per type, highest first, then by type name."""
    counts = fraud_counts_by_type(ledger)
    return counts.select(
        "type_name",
        "total_transactions",
        "fraud_transactions",
        percent(F.col("fraud_transactions"), F.col("total_transactions")).alias("fraud_rate"),
    ).orderBy(F.col("fraud_rate").desc_nulls_last(), F.col("type_name").asc())


def fraud_share_by_type(ledger: DataFrame) -> DataFrame:
    """Per type: fraud count, all rows and the fraud share as a fraction."""
    counts = fraud_counts_by_type(ledger)
    return counts.select(
        F.col("type_name").alias("transaction_type"),
        F.col("fraud_transactions").alias("fraud_count"),
        F.col("total_transactions").alias("total_count"),
        F.try_divide(F.col("fraud_transactions").cast("double"), F.col("total_transactions").cast("double")).alias(
            "fraud_rate"
        ),
    )


def amount_statistics(ledger: DataFrame) -> DataFrame:
    """Mean, exact median and 95th percentile of amount for fraud and
    legitimate rows (null labels left out)."""
    labelled = ledger.where(F.col("is_fraud").isNotNull()).select(
        F.when(F.col("is_fraud"), F.lit("fraud")).otherwise(F.lit("non_fraud")).alias("group_name"), "amount"
    )
    means = labelled.groupBy("group_name").agg(F.avg("amount").alias("mean_amount"))
    qs = exact_quantiles(labelled, "amount", [0.5, 0.95], ["group_name"], ["median_amount", "p95_amount"])
    return means.join(qs, "group_name").select("group_name", "mean_amount", "median_amount", "p95_amount")


def zero_balance_rates(ledger: DataFrame) -> DataFrame:
    """Among fraud rows, percent whose sender / receiver balance afterwards is 0."""
    fraud = ledger.where(_fraud())
    n = F.count(F.lit(1))
    return fraud.agg(
        percent(F.count_if(F.col("new_balance_org") == 0), n).alias("pct_sender_zero"),
        percent(F.count_if(F.col("new_balance_dest") == 0), n).alias("pct_receiver_zero"),
    )


def type_amount_moments(ledger: DataFrame) -> DataFrame:
    """Per non-null type: mean and sample deviation of all non-null amounts,
    materialised and size-checked for broadcasting."""
    stats = (
        ledger.where(F.col("type").isNotNull())
        .groupBy(F.col("type").alias("type_name"))
        .agg(F.avg("amount").alias("_mean"), F.stddev_samp("amount").alias("_sd"))
    )
    broadcastable, _ = bounded_broadcast(stats)
    return broadcastable


def fraud_z_scores(ledger: DataFrame) -> DataFrame:
    """Z-score of each fraud row's amount against all rows of its type; null
    when the amount or a usable deviation is missing."""
    stats = type_amount_moments(ledger)
    fraud = ledger.where(_fraud() & F.col("type").isNotNull()).select(F.col("type").alias("type_name"), "amount")
    z = F.when(F.col("_sd") > 0, (F.col("amount") - F.col("_mean")) / F.col("_sd"))
    return fraud.join(stats, "type_name").select("type_name", z.alias("z_score"))


def z_score_box_stats(ledger: DataFrame) -> DataFrame:
    """Box summary of fraud z-scores per type: quartiles, IQR, whiskers at the
    furthest points within 1.5 IQR, outliers and values above 3."""
    z = fraud_z_scores(ledger).where(F.col("z_score").isNotNull())
    quart = exact_quantiles(z, "z_score", [0.25, 0.5, 0.75], ["type_name"], ["q1", "median", "q3"])
    quart = quart.select("type_name", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))
    quart, _ = bounded_broadcast(quart)
    low = F.col("q1") - 1.5 * F.col("iqr")
    high = F.col("q3") + 1.5 * F.col("iqr")
    zc = F.col("z_score")
    summary = z.join(quart, "type_name").groupBy("type_name").agg(
        F.min(F.when(zc >= low, zc)).alias("whisker_low"),
        F.max(F.when(zc <= high, zc)).alias("whisker_high"),
        F.count_if((zc < low) | (zc > high)).alias("outlier_count"),
        F.count_if(zc > 3).alias("above_3_count"),
    )
    return quart.join(summary, "type_name").select(
        "type_name", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outlier_count", "above_3_count"
    )


def _above_cutoffs(ledger: DataFrame, levels: list[tuple[str, float | None]]) -> DataFrame:
    """Rows and fraud rows with abs(drain) strictly above each cutoff, in one
    aggregation pass; levels with no row above are dropped."""
    a = F.abs(F.col("balance_drain"))
    live = [(name, cut) for name, cut in levels if cut is not None]
    if not live:
        return ledger.sparkSession.createDataFrame(
            [], "level_name string, cutoff double, transactions_above bigint, fraud_above bigint, fraud_probability double"
        )
    aggs = []
    for i, (_, cut) in enumerate(live):
        aggs += [
            F.count_if(a > F.lit(cut)).alias(f"_n{i}"),
            F.count_if((a > F.lit(cut)) & _fraud()).alias(f"_f{i}"),
        ]
    counts = ledger.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("level_name"),
                    F.lit(float(cut)).alias("cutoff"),
                    F.col(f"_n{i}").alias("transactions_above"),
                    F.col(f"_f{i}").alias("fraud_above"),
                )
                for i, (name, cut) in enumerate(live)
            ]
        )
    )
    return (
        counts.select(rows.alias("_l"))
        .select("_l.*")
        .where(F.col("transactions_above") > 0)
        .withColumn("fraud_probability", percent(F.col("fraud_above"), F.col("transactions_above")))
    )


def fraud_by_drain_percentile(ledger: DataFrame) -> DataFrame:
    """Fraud probability (percent) above the exact 75/90/95/99th percentiles of
    abs(balance_drain); levels overlap."""
    drains = ledger.select(F.abs("balance_drain").alias("a")).where(F.col("a").isNotNull())
    cuts = global_exact_quantiles(drains, "a", [p for _, p in DRAIN_LEVELS])
    return _above_cutoffs(ledger, [(name, cut) for (name, _), cut in zip(DRAIN_LEVELS, cuts)])


def approx_drain_cutoffs(ledger: DataFrame, max_rank_error: float = 0.001) -> DataFrame:
    """As :func:`fraud_by_drain_percentile` with sketch-based cutoffs (values
    present in the data, rank within ``max_rank_error`` x n); the counts are
    exact for the cutoffs reported."""
    drains = ledger.select(F.abs("balance_drain").alias("a")).where(F.col("a").isNotNull())
    names = [f"_c{i}" for i in range(len(DRAIN_LEVELS))]
    row = approx_quantiles(drains, "a", [p for _, p in DRAIN_LEVELS], names=names, max_rank_error=max_rank_error).first()
    return _above_cutoffs(ledger, [(name, row[c]) for (name, _), c in zip(DRAIN_LEVELS, names)])


def approx_amount_quantiles_by_type(ledger: DataFrame, max_rank_error: float = 0.001) -> DataFrame:
    """Sketch-based amount quantiles per type (q50, q90, q95, q99) in one pass."""
    rows = ledger.where(F.col("type").isNotNull() & F.col("amount").isNotNull()).select(
        F.col("type").alias("type_name"), "amount"
    )
    return approx_quantiles(
        rows, "amount", [0.5, 0.9, 0.95, 0.99], ["type_name"], ["q50", "q90", "q95", "q99"], max_rank_error
    )


def rule_counts(ledger: DataFrame, rule: Column) -> DataFrame:
    """One row: total, fraud, fired and fraud-and-fired counts for a rule
    (null never fires)."""
    fired = is_true(rule)
    return ledger.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_fraud()).alias("fraud"),
        F.count_if(fired).alias("fired"),
        F.count_if(fired & _fraud()).alias("fraud_and_fired"),
    )


def rule_posterior(ledger: DataFrame) -> DataFrame:
    """Bayes posterior of fraud given rule R01 (sender emptied and amount above
    the global median), in percent, with the direct count alongside."""
    (median,) = global_exact_quantiles(ledger.select("amount"), "amount", [0.5])
    r01 = (F.col("new_balance_org") == 0) & (F.col("amount") > F.lit(median))
    counts = rule_counts(ledger, r01 if median is not None else F.lit(False))
    p_fraud = percent(F.col("fraud"), F.col("total"))
    p_r_given_f = percent(F.col("fraud_and_fired"), F.col("fraud"))
    p_r = percent(F.col("fired"), F.col("total"))
    return counts.select(
        p_fraud.alias("p_fraud"),
        p_r_given_f.alias("p_r01_given_fraud"),
        p_r.alias("p_r01"),
        F.try_divide(p_r_given_f * p_fraud, p_r).alias("p_fraud_given_r01"),
        percent(F.col("fraud_and_fired"), F.col("fired")).alias("p_fraud_given_r01_direct"),
    )


def fraud_rate_by_period(ledger: DataFrame, split_day: int = 18) -> DataFrame:
    """Rows, fraud rows and fraud rate for days 1..split_day against later days."""
    day = sim_day("step")
    period = F.when(day <= split_day, F.lit(f"days_1_{split_day}")).when(
        day >= split_day + 1, F.lit(f"days_{split_day + 1}_on")
    )
    return (
        ledger.select(period.alias("period"), _fraud().alias("_f"))
        .where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("total_transactions"), F.count_if("_f").alias("fraud_transactions"))
        .withColumn("fraud_rate", percent(F.col("fraud_transactions"), F.col("total_transactions")))
    )


def consistent_ledger_lift(ledger: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Fraud probability and lift given a consistent ledger (abs drain within
    ``tolerance``), class shares of it and exact median drains per class."""
    c = is_true(F.abs("balance_drain") <= tolerance)
    fraud = F.col("is_fraud") == F.lit(True)
    legit = F.col("is_fraud") == F.lit(False)
    counts = ledger.agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(c).alias("_c"),
        F.count_if(is_true(fraud)).alias("_f"),
        F.count_if(is_true(fraud) & c).alias("_fc"),
        F.count_if(is_true(legit)).alias("_l"),
        F.count_if(is_true(legit) & c).alias("_lc"),
    )
    classes = ledger.where(F.col("is_fraud").isNotNull()).select(
        F.when(F.col("is_fraud"), F.lit("fraud")).otherwise(F.lit("legit")).alias("_class"), "balance_drain"
    )
    medians = {r["_class"]: r["median"] for r in exact_quantiles(classes, "balance_drain", [0.5], ["_class"], ["median"]).collect()}
    p_given_c = percent(F.col("_fc"), F.col("_c"))
    return counts.select(
        p_given_c.alias("p_fraud_given_consistent"),
        F.try_divide(p_given_c, percent(F.col("_f"), F.col("_all"))).alias("lift"),
        percent(F.col("_fc"), F.col("_f")).alias("pct_fraud_consistent"),
        percent(F.col("_lc"), F.col("_l")).alias("pct_legit_consistent"),
        F.lit(medians.get("fraud")).cast("double").alias("median_drain_fraud"),
        F.lit(medians.get("legit")).cast("double").alias("median_drain_legit"),
    )


def sample_per_type(
    transformed: DataFrame, n: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED, types: list[str] | None = None
) -> DataFrame:
    """Up to ``n`` rows per distribution type, uniformly without replacement.

    Each row gets a seeded hash of its transaction id as a uniform priority;
    the sample is the ``min(n, rows)`` smallest priorities of its type. Counts of
    rows in equal ranges of the priority tell in which range the n-th of a type lies, so only rows up
    to that range are sorted. Same seed and input give the same rows on any partitioning.
    """
    types = types or DISTRIBUTION_TYPES
    # Uniform in [0, 1) from a 64-bit seeded hash of the id.
    priority = (F.xxhash64(F.lit(seed), F.col("transaction_id")).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    rows = transformed.where(F.col("type").isin(types)).select(
        "transaction_id", F.col("type").alias("type_name"), "log_amount", priority.alias("_u"), F.floor(priority * PRIORITY_RANGES).alias("_range")
    )
    so_far = Window.partitionBy("type_name").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    counts = rows.groupBy("type_name", "_range").agg(F.count(F.lit(1)).alias("_rows")).withColumn("_upto", F.sum("_rows").over(so_far))
    # One row for each type; a type with fewer than n rows is kept whole.
    last = counts.groupBy("type_name").agg(F.coalesce(F.min(F.when(F.col("_upto") >= n, F.col("_range"))), F.max("_range")).alias("_last"))
    top = Window.partitionBy("type_name").orderBy("_u", "transaction_id")
    return (
        rows.join(F.broadcast(last), "type_name")
        .where(F.col("_range") <= F.col("_last"))
        .withColumn("_r", F.row_number().over(top))
        .where(F.col("_r") <= n)
        .select("transaction_id", "type_name", "log_amount")
    )


def log_amount_kde(sample: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of log amount per type from the sample.

    Bandwidth h = s * k^(-1/5); ``points`` even x values from min - 3h to
    max + 3h. A fast Gauss transform: values are summed up in cells one bandwidth
    wide, as the first terms of a series around the cell's middle, and only
    cells meet the grid. The terms left out are below 1e-15 of a kernel's height.
    Types with zero spread are absent.
    """
    values = sample.where(F.col("log_amount").isNotNull()).select("type_name", F.col("log_amount").alias("v"))
    params = values.groupBy("type_name").agg(
        F.count("v").alias("_k"), F.stddev_samp("v").alias("_s"), F.min("v").alias("_min"), F.max("v").alias("_max")
    )
    h = F.col("_s") * F.pow(F.col("_k").cast("double"), F.lit(-0.2))
    params = params.where(F.col("_s") > 0).select(
        "type_name",
        "_k",
        h.alias("_h"),
        (F.col("_min") - 3 * h).alias("_x0"),
        (F.col("_max") + 3 * h).alias("_x1"),
    )
    # One row per sampled type: a tiny lookup.
    params, _ = bounded_broadcast(params, len(DISTRIBUTION_TYPES) * 10)
    step = (F.col("_x1") - F.col("_x0")) / F.lit(float(points - 1))
    # exp(-(t - u)^2 / 2) = exp(-t^2 / 2) * sum of t^n / n! * u^n * exp(-u^2 / 2), with the grid point at t and the
    # value at u bandwidths from the middle of the cell
    at = (F.col("v") - F.col("_x0")) / F.col("_h")
    placed = values.join(params, "type_name").select("type_name", F.floor(at).alias("_cell"), (at - F.floor(at) - 0.5).alias("_u"))
    terms = [F.sum(F.pow("_u", F.lit(n)) * F.exp(-F.col("_u") * F.col("_u") / 2.0)).alias(f"_m{n}") for n in range(KERNEL_TERMS)]
    cells = placed.groupBy("type_name", "_cell").agg(*terms).join(params, "type_name")
    met = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"))
    met = met.withColumn("_t", F.col("point_index") * step / F.col("_h") - F.col("_cell") - 0.5)
    series = reduce(lambda total, n: total * F.col("_t") / float(n + 1) + F.col(f"_m{n}"), range(KERNEL_TERMS - 2, -1, -1), F.col(f"_m{KERNEL_TERMS - 1}"))
    sums = met.groupBy("type_name", "point_index").agg(F.sum(series * F.exp(-F.col("_t") * F.col("_t") / 2.0)).alias("_kernels"))
    sums = sums.withColumn("_kernels", F.col("_kernels") / math.sqrt(2.0 * math.pi))
    return sums.join(params, "type_name").select(
        "type_name",
        F.col("point_index").cast("int"),
        (F.col("_x0") + F.col("point_index") * step).alias("x"),
        (F.col("_kernels") / F.col("_h") / F.col("_k")).alias("density"),
    )


def fraud_summary(ledger: DataFrame) -> DataFrame:
    """Long report (section, metric, value) of the fraud analyses.

    The parts are independent, so they are built from separate driver threads
    and their preparatory jobs (quantile brackets, cutoffs) run side by side.
    """

    def long(frame: DataFrame, section: str, metrics: list[tuple[str, str]]) -> DataFrame:
        stacked = F.explode(
            F.array(
                *[
                    F.struct(F.lit(section).alias("section"), F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"))
                    for m, c in metrics
                ]
            )
        )
        return frame.select(stacked.alias("_m")).select("_m.*")

    def overall() -> DataFrame:
        return long(
            overall_fraud_rate(ledger),
            "overall",
            [("fraud_rate_pct", "fraud_rate"), ("fraud_transactions", "fraud_transactions"), ("total_transactions", "total_transactions")],
        )

    def by_type() -> DataFrame:
        return fraud_rate_by_type(ledger).select(
            F.lit("fraud_by_type").alias("section"), F.col("type_name").alias("metric"), F.col("fraud_rate").cast("double").alias("value")
        )

    def amounts() -> DataFrame:
        stats = amount_statistics(ledger)
        return reduce(
            lambda a, b: a.unionByName(b),
            [
                stats.select(
                    F.lit("amount").alias("section"),
                    F.concat(F.col("group_name"), F.lit(f"_{suffix}")).alias("metric"),
                    F.col(col).cast("double").alias("value"),
                )
                for col, suffix in [("mean_amount", "mean"), ("median_amount", "median"), ("p95_amount", "p95")]
            ],
        )

    def zero_balance() -> DataFrame:
        return long(
            zero_balance_rates(ledger),
            "zero_balance",
            [("pct_fraud_sender_zero", "pct_sender_zero"), ("pct_fraud_receiver_zero", "pct_receiver_zero")],
        )

    def conditional() -> DataFrame:
        return fraud_by_drain_percentile(ledger).select(
            F.lit("conditional").alias("section"),
            F.concat(F.lit("P(fraud|drain>"), F.col("level_name"), F.lit(")")).alias("metric"),
            F.col("fraud_probability").cast("double").alias("value"),
        )

    def bayes() -> DataFrame:
        return long(
            rule_posterior(ledger),
            "bayes",
            [("p_fraud", "p_fraud"), ("p_r01_given_fraud", "p_r01_given_fraud"), ("p_r01", "p_r01"), ("p_fraud_given_r01", "p_fraud_given_r01")],
        )

    parts = concurrently(overall, by_type, amounts, zero_balance, conditional, bayes)
    return reduce(lambda a, b: a.unionByName(b), parts)
