"""Shared reading and writing helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import CSV_NULL_TOKENS
from ledgerlens.sources.quoted_csv import read_quoted_csv


class MissingColumnError(ValueError):
    """A required input column is absent."""

    def __init__(self, column: str, source: str = "input"):
        super().__init__(f"{source} lacks required column {column!r}")
        self.column = column


def require_columns(df: DataFrame, required: Sequence[str], source: str = "input") -> None:
    """Fail naming the first required column missing from ``df``.

    Only the schema is inspected, so no rows are read.
    """
    present = set(df.columns)
    for column in required:
        if column not in present:
            raise MissingColumnError(column, source)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_source(spark: SparkSession, path: str, fmt: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read a landed file or folder as Parquet or headered CSV (all columns as text).

    CSV is read with RFC 4180 quoting (doubled quotes, quoted newlines when
    ``multi_line``) and common null tokens; columns bind by header name.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported format {fmt!r}")
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("quote", '"')
        .option("mode", "PERMISSIVE")
    )
    df = read_quoted_csv(spark, path) if multi_line else reader.csv(path)
    # Spark keeps "NA" and friends as text; map them to null column by column.
    return df.select(
        *[F.when(~F.col(f"`{c}`").isin(CSV_NULL_TOKENS), F.col(f"`{c}`")).alias(c) for c in df.columns]
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table, replacing any table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a small report as one headered CSV file in folder ``path``.

    Reports are bounded by construction (a handful of rows), so one task
    writes them.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .csv(path)
    )
