"""Generic data-quality measures. Each returns a one-row DataFrame or a Column
aggregate; nothing is collected here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """One row ``violations``: distinct non-null values of ``column`` occurring
    in more than one row (ids 1, 1, 1, 2 give 1). Partial aggregation keeps a
    hot value from reaching a reducer whole."""
    return (
        df.select(column)
        .where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .agg(F.count_if(F.col("_rows") > 1).alias("violations"))
    )


def null_count(column: str) -> Column:
    """Aggregate: rows where ``column`` is null."""
    return F.count_if(F.col(column).isNull())


def label_rows(frame: DataFrame, labels: dict[str, object]) -> DataFrame:
    """Prefix literal label columns to a (one-row) result."""
    return frame.select(*[F.lit(v).alias(k) for k, v in labels.items()], *frame.columns)
