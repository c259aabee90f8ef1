"""Ingest of the consumer complaint export: eight columns, two products."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlens.schemas import COMPLAINT_COLUMNS, COMPLAINT_CSV_HEADERS, COMPLAINT_PRODUCTS
from ledgerlens.sources.common import require_columns, write_parquet


@dataclass(frozen=True)
class ComplaintIngestCounts:
    rows_read: int
    rows_kept: int


def normalize_complaint_headers(raw: DataFrame) -> DataFrame:
    """Accept the public download's headers ("Complaint ID", ...) as well as
    snake-case ones, binding by name."""
    renames = {k: v for k, v in COMPLAINT_CSV_HEADERS.items() if k in raw.columns and v not in raw.columns}
    return raw.withColumnsRenamed(renames) if renames else raw


def stage_complaints(raw: DataFrame, products: list[str] | None = None) -> DataFrame:
    """Keep the eight analysed columns of rows whose product matches exactly.

    Case and blanks matter and a null product is dropped. Values are unchanged
    (the date stays text); repeated rows are kept.
    """
    raw = normalize_complaint_headers(raw)
    require_columns(raw, COMPLAINT_COLUMNS, "complaint export")
    keep = products or COMPLAINT_PRODUCTS
    return raw.where(F.col("product").isin(keep)).select(
        F.col("complaint_id").cast("long").alias("complaint_id"),
        *[F.col(c).cast("string").alias(c) for c in COMPLAINT_COLUMNS[1:]],
    )


def ingest_complaints(raw: DataFrame, staged_path: str) -> ComplaintIngestCounts:
    """Stage the complaint export and overwrite the staged Parquet table,
    counting rows read and rows kept in the same pass."""
    read_obs = Observation("complaints_read")
    kept_obs = Observation("complaints_kept")
    counted = normalize_complaint_headers(raw).observe(read_obs, F.count(F.lit(1)).alias("rows"))
    staged = stage_complaints(counted).observe(kept_obs, F.count(F.lit(1)).alias("rows"))
    write_parquet(staged, staged_path)
    return ComplaintIngestCounts(rows_read=int(read_obs.get["rows"]), rows_kept=int(kept_obs.get["rows"]))


def complaints_table(staged: DataFrame) -> DataFrame:
    """Warehouse complaints: typed id and date, ``company_response`` as ``resolution``.

    The date is parsed only from ``YYYY-MM-DD`` text naming a real day; any
    other form (such as ``MM/DD/YYYY``) gives null.
    """
    d = F.col("date_received")
    parsed = F.when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(d, "yyyy-MM-dd"))
    return staged.select(
        F.col("complaint_id").cast("long").alias("complaint_id"),
        parsed.alias("date_received"),
        "product",
        "sub_product",
        "issue",
        "company",
        "state",
        F.col("company_response").alias("resolution"),
    )
