"""Complaint counts, issue rankings and spike detection with macro context."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.schemas import CPI_SERIES, UNEMPLOYMENT_SERIES
from ledgerlens.sources.macro import macro_series

SPIKE_WINDOW = 6
SPIKE_DEVIATIONS = 2.0
TOP_RANKS = 5


def complaints_by_year_month(complaints: DataFrame) -> DataFrame:
    """Complaints per product, year and month of receipt (null date: one group)."""
    return complaints.groupBy(
        "product",
        F.year("date_received").cast("int").alias("year"),
        F.month("date_received").cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("complaint_count"))


def monthly_complaints(complaints: DataFrame) -> DataFrame:
    """Complaints per product and calendar month (first day of the month)."""
    return complaints.groupBy("product", F.trunc("date_received", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("complaint_count")
    )


def spike_months(
    monthly: DataFrame,
    window_rows: int = SPIKE_WINDOW,
    deviations: float = SPIKE_DEVIATIONS,
    include_current: bool = True,
) -> DataFrame:
    """Months whose count is strictly above mean + ``deviations`` sample
    deviations of a ``window_rows``-row window ending at the month (or just
    before it when ``include_current`` is false). Months without complaints are
    skipped, not zero; the threshold needs a full window.

    The window is per product over monthly aggregates, so each partition holds
    one row per month of one product.
    """
    rows = monthly.where(F.col("month").isNotNull())
    end = 0 if include_current else -1
    w = Window.partitionBy("product").orderBy("month").rowsBetween(-(window_rows - 1) + end, end)
    stats = rows.select(
        "product",
        "month",
        "complaint_count",
        F.avg("complaint_count").over(w).alias("_mean"),
        F.stddev_samp("complaint_count").over(w).alias("_sd"),
        F.count("complaint_count").over(w).alias("_k"),
    )
    threshold = F.when(F.col("_k") == window_rows, F.col("_mean") + F.lit(deviations) * F.col("_sd"))
    return (
        stats.select("product", "month", "complaint_count", threshold.alias("threshold"))
        .where(F.col("complaint_count") > F.col("threshold"))
    )


def top_issues(staged: DataFrame, ranks: int = TOP_RANKS) -> DataFrame:
    """Issues ranked by complaint count within each product (competition
    ranking), keeping ranks up to ``ranks`` with ties (so possibly more rows)."""
    counts = staged.groupBy("product", "issue").agg(F.count(F.lit(1)).alias("complaint_count"))
    w = Window.partitionBy("product").orderBy(F.col("complaint_count").desc())
    return (
        counts.select("*", F.rank().over(w).cast("int").alias("issue_rank"))
        .where(F.col("issue_rank") <= ranks)
        .select("product", "issue_rank", "issue", "complaint_count")
        .orderBy("product", "issue_rank", F.col("issue").asc_nulls_last())
    )


def spikes_with_macro(spikes: DataFrame, observations: DataFrame) -> DataFrame:
    """Spike rows with CPI and unemployment of their month; rows are kept when
    a month has no macro data."""
    macro = macro_series(observations, [CPI_SERIES, UNEMPLOYMENT_SERIES]).select(
        F.col("obs_date").alias("month"), F.col(CPI_SERIES).alias("cpi"), F.col(UNEMPLOYMENT_SERIES).alias("unrate")
    )
    return spikes.join(macro, "month", "left").select(
        "product", "month", "complaint_count", "threshold", "cpi", "unrate"
    )
