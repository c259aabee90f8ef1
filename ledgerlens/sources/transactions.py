"""Ingest of the raw transaction export into a staged, snake-case table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.ledger import nan_to_null
from ledgerlens.operators.joins import materialize
from ledgerlens.schemas import STAGED_TRANSACTION_TYPES, TRANSACTION_RENAMES, TRANSACTION_REQUIRED
from ledgerlens.sources.common import require_columns, write_parquet

STAGED_ORDER = list(STAGED_TRANSACTION_TYPES)


@dataclass(frozen=True)
class IngestCounts:
    rows_read: int
    rows_written: int


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Rename the raw export to snake case and type it, keeping every row.

    Fails before reading any row when a required column is missing, naming the
    first one. Columns beyond the required ones are kept under their own names
    (first, in input order). NaN becomes null; text is neither trimmed nor
    recased. Values are cast by name, so CSV text and typed Parquet both work.
    """
    require_columns(raw, TRANSACTION_REQUIRED, "transaction export")
    extra = [c for c in raw.columns if c not in TRANSACTION_REQUIRED]
    out = []
    for c in extra + TRANSACTION_REQUIRED:
        name = TRANSACTION_RENAMES.get(c, c)
        dtype = STAGED_TRANSACTION_TYPES.get(name)
        col = F.col(f"`{c}`")
        source_type = raw.schema[c].dataType
        if dtype is not None and source_type != dtype:
            # Text (from CSV) is parsed leniently: unparsable values become null.
            col = F.expr(f"try_cast(`{c}` AS {dtype.simpleString()})") if isinstance(source_type, T.StringType) else col.cast(dtype)
        if isinstance(dtype, T.DoubleType):
            col = nan_to_null(col)
        out.append(col.alias(name))
    staged = raw.select(*out)
    ordered = [c for c in STAGED_ORDER if c in staged.columns]
    rest = [c for c in staged.columns if c not in ordered]
    return staged.select(*ordered, *rest)


def ingest_transactions(raw: DataFrame, staged_path: str) -> IngestCounts:
    """Stage the raw export and overwrite the staged Parquet table.

    Rows read and rows written are counted during the single write pass.
    """
    read, written = Observation("transactions_read"), Observation("transactions_written")
    staged = stage_transactions(raw.observe(read, F.count(F.lit(1)).alias("rows")))
    write_parquet(staged.observe(written, F.count(F.lit(1)).alias("rows")), staged_path)
    return IngestCounts(rows_read=int(read.get["rows"]), rows_written=int(written.get["rows"]))


def with_line_numbers(export: DataFrame) -> DataFrame:
    """Number the lines of an export without line numbers: ``source_row`` from 1 in file order.

    ``export`` reads files directly. Files go by path, lines by their place. Each piece of a file
    that Spark reads keeps its lines in order, so the pieces' row counts give their offsets;
    how the files are split doesn't matter. Every task gets the offsets, one row for each piece, and no lines are moved.
    """
    tagged = materialize(
        export.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_at"),
        )
    )
    pieces = tagged.groupBy("_file", "_start").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_file", "_start", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return tagged.join(F.broadcast(offsets), ["_file", "_start"]).select(number.alias("source_row"), *export.columns)
