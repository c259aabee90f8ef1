"""Landed macro-economic series: loading a folder of series files, and reading
chosen series side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import nan_to_null
from ledgerlens.schemas import CPI_SERIES, UNEMPLOYMENT_SERIES
from ledgerlens.sources.common import read_source, write_parquet


def read_series_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load every ``<SERIES_ID>.csv`` of ``folder`` into one long table.

    Each file holds (date, value) pairs with a header line, bound by position
    (the date column is often unnamed). ``series_id`` comes from the file name,
    ``obs_date`` is parsed as a date and ``value`` is a double, null where the
    text is empty or NaN. One scan over all files; any series present is loaded.
    """
    raw = read_source(spark, f"{folder.rstrip('/')}/*.csv", fmt="csv").select("*", "_metadata.file_name")
    date_col, value_col = raw.columns[0], raw.columns[1]
    value = F.expr(f"try_cast(`{value_col}` AS DOUBLE)")
    return raw.select(
        F.regexp_replace(F.col("file_name"), r"(?i)\.csv$", "").alias("series_id"),
        F.try_to_date(F.col(f"`{date_col}`"), "yyyy-MM-dd").alias("obs_date"),
        nan_to_null(value).alias("value"),
    )


def ingest_macro_series(spark: SparkSession, folder: str, staged_path: str | None = None) -> DataFrame:
    """Load a folder of landed series; overwrite the staged long table when a
    path is given and return the staged rows."""
    long = read_series_folder(spark, folder)
    if staged_path is None:
        return long
    write_parquet(long, staged_path)
    return spark.read.parquet(staged_path)


def series_with_counts(observations: DataFrame, series_ids: Sequence[str]) -> DataFrame:
    """Per (series_id, obs_date) of the listed series: its row count and value."""
    return (
        observations.where(F.col("series_id").isin(list(series_ids)))
        .groupBy("series_id", "obs_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("value").alias("value"))
    )


def macro_series(observations: DataFrame, series_ids: Sequence[str] = (CPI_SERIES, UNEMPLOYMENT_SERIES)) -> DataFrame:
    """One row per date with one value column per listed series.

    Exact repeated rows count once; two different values (a null and a number
    included) for one series at one date make the query fail.
    """
    ids = list(series_ids)
    per_date = (
        observations.select("series_id", "obs_date", "value")
        .where(F.col("series_id").isin(ids))
        .distinct()
        .groupBy("series_id", "obs_date")
        .agg(F.count(F.lit(1)).alias("_rows"), F.max("value").alias("_value"))
    )
    checked = F.when(F.col("_rows") > 1, F.raise_error(
        F.concat(F.lit("conflicting values for series "), F.col("series_id"), F.lit(" at "), F.col("obs_date").cast("string"))
    ).cast("double")).otherwise(F.col("_value"))
    wide = per_date.withColumn("_checked", checked).groupBy("obs_date").pivot("series_id", ids).agg(F.first("_checked"))
    return wide.select("obs_date", *[F.col(f"`{s}`").cast("double").alias(s) for s in ids])
