"""The published reports, written as headered CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import materialize
from ledgerlens.plans import complaints as cp
from ledgerlens.plans import fraud as fr
from ledgerlens.plans import macro as mc
from ledgerlens.plans import transactions as tx
from ledgerlens.sources.common import write_csv_report


def _write(report: DataFrame, path: str) -> DataFrame:
    """Compute a report once, write it as CSV in its order and return it."""
    done = materialize(report.coalesce(1))
    write_csv_report(done, path)
    return done


def fraud_summary_report(ledger: DataFrame, path: str) -> DataFrame:
    """Write the long fraud summary (section, metric, value)."""
    return _write(fr.fraud_summary(ledger), path)


def macro_correlation_report(ledger: DataFrame, observations: DataFrame, path: str, start_month: str = mc.DEFAULT_START_MONTH) -> DataFrame:
    """Write the two volume-against-macro correlations."""
    dataset = mc.volume_with_macro(mc.period_type_counts(ledger), observations, start_month)
    return _write(mc.macro_correlations(dataset), path)


def complaint_top_issues_report(staged_complaints: DataFrame, path: str) -> DataFrame:
    """Write the top five issue ranks per product, ties included."""
    return _write(cp.top_issues(staged_complaints), path)


def complaint_spike_report(complaints: DataFrame, observations: DataFrame, path: str) -> DataFrame:
    """Write the complaint spike months with CPI and unemployment alongside."""
    spikes = cp.spike_months(cp.monthly_complaints(complaints))
    return _write(cp.spikes_with_macro(spikes, observations), path)


def transaction_analysis_report(ledger: DataFrame, path: str, density_path: str) -> DataFrame:
    """Write the transaction analysis: daily figures, normal curves of log amount, the drain histogram and the share of inconsistent balances.

    One long report with ``section``, ``type_name`` ('all' for sections that don't go by type), ``point``, ``x`` and ``value``.
    The density curves of log amount are written to ``density_path``.

    :param ledger: numbered ledger rows, such as those of the published warehouse.
    """
    every, day = F.lit("all"), F.col("sim_day")
    sections = [
        ("daily_volume", tx.daily_volume(ledger), "type_name", day, day, "transaction_count"),
        ("daily_fraud", tx.daily_fraud(ledger), every, day, day, "fraud_count"),
        ("daily_mean_amount", tx.daily_mean_amount(ledger), "type_name", day, day, "mean_amount"),
        ("normal_fit_curve", tx.normal_fit_curve(tx.log_amount_moments(ledger)), "type_name", F.col("point_index"), F.col("x"), "density"),
        ("balance_drain_histogram", tx.balance_drain_histogram(ledger), every, F.col("bin_index"), F.col("bin_low"), "row_count"),
        ("inconsistent_balance_pct", tx.inconsistent_balance_pct(ledger), every, F.lit(0), F.lit(None), "pct_inconsistent"),
    ]
    rows = [
        found.select(
            F.lit(section).alias("section"),
            (F.col(kind) if isinstance(kind, str) else kind).alias("type_name"),
            point.cast("int").alias("point"),
            x.cast("double").alias("x"),
            F.col(value).cast("double").alias("value"),
        )
        for section, found, kind, point, x, value in sections
    ]
    write_csv_report(fr.log_amount_kde(materialize(fr.sample_per_type(ledger))), density_path)
    return _write(reduce(DataFrame.unionByName, rows), path)
