"""End-to-end refresh: ingest all sources, transform, load the warehouse and
write the four reports, in order, stopping at the first failure."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import reports as rp
from ledgerlens.plans.ledger import write_transformed
from ledgerlens.plans.load import load_warehouse
from ledgerlens.plans.published import Warehouse
from ledgerlens.plans.warehouse import fact_as_ledger
from ledgerlens.sources.common import read_source, write_parquet
from ledgerlens.sources.complaints import complaints_table, ingest_complaints
from ledgerlens.sources.macro import read_series_folder
from ledgerlens.sources.transactions import ingest_transactions, with_line_numbers

LOG_SCHEMA = "step_order int, step string, status string, rows_written bigint"


@dataclass(frozen=True)
class RefreshInputs:
    """Where the landed inputs are.

    ``transactions`` and ``complaints`` are files or folders; their format is
    ``"parquet"`` or ``"csv"`` (headered), by default CSV when the path ends in
    ``.csv``. ``macro`` is either a folder of per-series CSV files or a Parquet
    long table (series_id, obs_date, value).
    """

    transactions: str
    complaints: str
    macro: str
    macro_is_folder: bool = True
    transactions_format: str | None = None
    complaints_format: str | None = None


@dataclass
class RefreshResult:
    steps: list[tuple[int, str, str, int | None]] = field(default_factory=list)
    error: BaseException | None = None

    def log(self, spark: SparkSession) -> DataFrame:
        """A row for each step that started: its order and name, ``ok`` or ``failed``, and the rows of its table or report."""
        return spark.createDataFrame(self.steps, LOG_SCHEMA)


class RefreshFailed(RuntimeError):
    def __init__(self, step: str, cause: BaseException, result: RefreshResult):
        super().__init__(f"refresh stopped at {step}: {cause}")
        self.step = step
        self.result = result


def refresh_all(spark: SparkSession, inputs: RefreshInputs, out_dir: str, raise_on_failure: bool = True) -> RefreshResult:
    """Run every stage in order into ``out_dir``; stop at the first failure.

    Layout under ``out_dir``: ``staged/{transactions,complaints,macro}``,
    ``transformed``, ``warehouse`` and ``reports/<report>``. The reports read the published
    warehouse. A second run gives the same log, tables and reports.
    """
    out = out_dir.rstrip("/")
    staged, transformed = {name: f"{out}/staged/{name}" for name in ("transactions", "complaints", "macro")}, f"{out}/transformed"
    warehouse = Warehouse(spark, f"{out}/warehouse")

    def written(path: str) -> int:
        return spark.read.parquet(path).count()

    def transactions() -> int:
        export = read_source(spark, inputs.transactions, inputs.transactions_format)
        if "source_row" not in export.columns:
            export = with_line_numbers(export)
        return ingest_transactions(export, staged["transactions"]).rows_written

    def macro() -> int:
        write_parquet(read_series_folder(spark, inputs.macro) if inputs.macro_is_folder else spark.read.parquet(inputs.macro), staged["macro"])
        return written(staged["macro"])

    def complaints() -> int:
        return ingest_complaints(read_source(spark, inputs.complaints, inputs.complaints_format, multi_line=True), staged["complaints"]).rows_kept

    def transform() -> int:
        write_transformed(spark.read.parquet(staged["transactions"]), transformed)
        return written(transformed)

    def load() -> int:
        # The gate's raw-row checks read the typed staged rows under raw names.
        typed_raw = spark.read.parquet(staged["transactions"]).withColumnsRenamed({"is_fraud": "isFraud"})
        complaint_rows = complaints_table(spark.read.parquet(staged["complaints"]))
        return load_warehouse(spark, typed_raw, spark.read.parquet(transformed), complaint_rows, warehouse.folder).count()

    def report(write: Callable[..., DataFrame], name: str, needs_macro: bool, of_complaints: bool = False) -> Callable[[], int]:
        def run() -> int:
            tables = warehouse.tables()
            source = tables["complaints"] if of_complaints else fact_as_ledger(tables["fact_transactions"], tables["dim_transaction_type"])
            observations = [spark.read.parquet(staged["macro"])] if needs_macro else []
            return write(source, *observations, f"{out}/reports/{name}").count()

        return run

    stages = [
        ("ingest_transactions", transactions),
        ("ingest_macro_series", macro),
        ("ingest_complaints", complaints),
        ("transform_transactions", transform),
        ("load_warehouse", load),
        ("fraud_summary_report", report(rp.fraud_summary_report, "fraud_summary", needs_macro=False)),
        ("macro_correlation_report", report(rp.macro_correlation_report, "macro_correlations", needs_macro=True)),
        ("complaint_top_issues_report", report(rp.complaint_top_issues_report, "top_issues", needs_macro=False, of_complaints=True)),
        ("complaint_spike_report", report(rp.complaint_spike_report, "spike_months", needs_macro=True, of_complaints=True)),
    ]
    result = RefreshResult()
    for order, (name, run) in enumerate(stages, start=1):
        try:
            result.steps.append((order, name, "ok", run()))
        except Exception as exc:  # the failure is recorded, then the run stops
            result.steps.append((order, name, "failed", None))
            result.error = exc
            if raise_on_failure:
                raise RefreshFailed(name, exc, result) from exc
            break
    return result
