"""Daily volume series, calendar mapping, macro join and correlation statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import sim_day
from ledgerlens.functions.stats import correlation_p_value
from ledgerlens.operators.joins import materialize
from ledgerlens.operators.ordered import average_ranks
from ledgerlens.schemas import CPI_SERIES, UNEMPLOYMENT_SERIES
from ledgerlens.sources.macro import series_with_counts

DEFAULT_START_MONTH = "2019-01-01"


class MacroDataError(ValueError):
    """A calendar month lacks macro data, or has it more than once."""

# (label, x column, y column) of the published correlations.
CORRELATION_PAIRS = [
    ("D1 CPI vs TRANSFER volume", CPI_SERIES, "transfer_count"),
    ("D2 Unemployment vs CASH_OUT volume", UNEMPLOYMENT_SERIES, "cash_out_count"),
]


def period_type_counts(ledger: DataFrame) -> DataFrame:
    """Per simulated day (``month_number``): TRANSFER, CASH_OUT and all rows."""
    return (
        ledger.where(F.col("type").isNotNull())
        .groupBy(sim_day("step").alias("month_number"))
        .agg(
            F.count_if(F.col("type") == "TRANSFER").alias("transfer_count"),
            F.count_if(F.col("type") == "CASH_OUT").alias("cash_out_count"),
            F.count(F.lit(1)).alias("total_count"),
        )
    )


def with_months(counts: DataFrame, start_month: str = DEFAULT_START_MONTH) -> DataFrame:
    """Give the k-th period (ascending ``month_number``) the ``month`` ``start_month`` + k - 1."""
    position = F.row_number().over(Window.orderBy("month_number"))
    return counts.select("*", F.add_months(F.to_date(F.lit(start_month)), (position - 1).cast("int")).alias("month"))


def volume_with_macro(
    counts: DataFrame, observations: DataFrame, start_month: str = DEFAULT_START_MONTH
) -> DataFrame:
    """Give the k-th period (ascending ``month_number``) the calendar month
    ``start_month`` + k - 1 and attach CPIAUCSL and UNRATE of that month.

    Months go by position, as the volume study defines them. The series are
    small monthly tables; the period list has one row per simulated day, so the
    position window runs over a bounded table. The joined rows are computed
    once and checked: if either series has no row, or more than one row, for
    some month, :class:`MacroDataError` is raised and nothing is returned.
    """
    months = with_months(counts, start_month)
    series = series_with_counts(observations, [CPI_SERIES, UNEMPLOYMENT_SERIES])
    wide = series.groupBy(F.col("obs_date").alias("month")).pivot("series_id", [CPI_SERIES, UNEMPLOYMENT_SERIES]).agg(
        F.first("value").alias("value"), F.first("rows").alias("rows")
    )
    joined = materialize(months.join(wide, "month", "left"))
    bad = (F.coalesce(F.col(f"{CPI_SERIES}_rows"), F.lit(0)) != 1) | (
        F.coalesce(F.col(f"{UNEMPLOYMENT_SERIES}_rows"), F.lit(0)) != 1
    )
    first_bad = joined.where(bad).agg(F.min("month")).first()[0]
    if first_bad is not None:
        raise MacroDataError(f"macro data missing or repeated for month {first_bad}")
    return joined.select(
        "month_number",
        "transfer_count",
        "cash_out_count",
        "total_count",
        "month",
        F.col(f"{CPI_SERIES}_value").alias(CPI_SERIES),
        F.col(f"{UNEMPLOYMENT_SERIES}_value").alias(UNEMPLOYMENT_SERIES),
    )


def correlation_stats(pairs: DataFrame, label: str = "correlation") -> DataFrame:
    """Pearson and Spearman correlations with two-sided p-values, and the
    least-squares fit of y on x, per ``label`` over rows (label, x, y).

    Rows with a null x or y are left out. With fewer than three rows, or a
    constant column, the statistics are null.
    """
    ranked = average_ranks(pairs.select(label, "x", "y"), label, {"rx": "x", "ry": "y"})

    def corr(a: str, b: str) -> Column:
        return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))

    enough = F.count(F.lit(1)) >= 3
    agg = ranked.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        F.when(enough, corr("x", "y")).alias("pearson_r"),
        F.when(enough, corr("rx", "ry")).alias("spearman_r"),
        F.when(enough, F.try_divide(F.covar_samp("x", "y"), F.var_samp("x"))).alias("ols_slope"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    return agg.select(
        label,
        "pearson_r",
        correlation_p_value(F.col("pearson_r"), F.col("_n")).alias("pearson_p"),
        "spearman_r",
        correlation_p_value(F.col("spearman_r"), F.col("_n")).alias("spearman_p"),
        "ols_slope",
        (F.col("_my") - F.col("ols_slope") * F.col("_mx")).alias("ols_intercept"),
        (F.col("pearson_r") * F.col("pearson_r")).alias("r_squared"),
    )


def macro_correlations(dataset: DataFrame, max_month_number: int | None = None) -> DataFrame:
    """Both published correlations over the volume-with-macro rows
    (optionally only ``month_number <= max_month_number``)."""
    if max_month_number is not None:
        dataset = dataset.where(F.col("month_number") <= max_month_number)
    pairs = reduce(
        lambda a, b: a.unionByName(b),
        [
            dataset.select(F.lit(name).alias("correlation"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
            for name, x, y in CORRELATION_PAIRS
        ],
    )
    return correlation_stats(pairs).orderBy("correlation")
