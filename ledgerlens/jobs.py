"""Entry points: one function per analysis, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the landed inputs as Parquet tables ``txn_log``,
``complaint_feed`` and ``macro_obs``; the warehouse load and the refresh read
the corrected exports ``txn_clean`` and ``complaint_clean``. Each function returns a DataFrame;
analyses are lazy, while ingest, load and report jobs also write their
outputs (under a fresh folder in the session's shared checkpoint folder) and
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.joins import materialize
from ledgerlens.plans import complaints as cp
from ledgerlens.plans import flows
from ledgerlens.plans import fraud as fr
from ledgerlens.plans import macro as mc
from ledgerlens.plans import quality as qc
from ledgerlens.plans import reports as rp
from ledgerlens.plans import rules
from ledgerlens.plans import transactions as tx
from ledgerlens.plans import warehouse as wh
from ledgerlens.plans.cutoffs import tuned_amount_cutoffs as _tuned_amount_cutoffs
from ledgerlens.plans.fraud_model import fraud_model as _fraud_model
from ledgerlens.plans.ledger import ledger_rows, transform_transactions as _transform
from ledgerlens.plans.load import analysis_views
from ledgerlens.plans.load import load_warehouse as _load_warehouse
from ledgerlens.plans.parity import view_parity
from ledgerlens.plans.published import Warehouse
from ledgerlens.plans.quarantine import quarantine
from ledgerlens.plans.repair import publish_repaired_log as _publish_repaired_log
from ledgerlens.session import concurrently, scratch_path
from ledgerlens.sources.common import read_table, write_parquet
from ledgerlens.sources.complaints import complaints_table as _complaints_table
from ledgerlens.sources.complaints import ingest_complaints as _ingest_complaints
from ledgerlens.sources.complaints import stage_complaints
from ledgerlens.sources.macro import macro_series as _macro_series
from ledgerlens.sources.transactions import ingest_transactions as _ingest_transactions
from ledgerlens.sources.transactions import stage_transactions, with_line_numbers

TRANSACTIONS = "txn_log"
COMPLAINTS = "complaint_feed"
MACRO = "macro_obs"
#: Exports corrected at the source, which the warehouse's quality gate lets through.
CLEAN_TRANSACTIONS = "txn_clean"
CLEAN_COMPLAINTS = "complaint_clean"


# ---- inputs ------------------------------------------------------------------


def raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRANSACTIONS)


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_transactions(raw_transactions(spark, tables_dir))


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_rows(staged(spark, tables_dir))


def transformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered ledger, computed once into the shared checkpoint folder
    (as the pipeline writes it once), so analyses reading it more than once
    do not renumber."""
    return materialize(_transform(staged(spark, tables_dir)))


def complaint_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COMPLAINTS)


def staged_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_complaints(complaint_feed(spark, tables_dir))


def complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _complaints_table(staged_complaints(spark, tables_dir))


def macro_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MACRO)


def _dims(spark: SparkSession, tables_dir: str, rows: DataFrame):
    return tuple(concurrently(lambda: wh.dim_transaction_type(rows), lambda: wh.dim_account(rows), lambda: wh.dim_time(rows)))


def _transformed_and_dims(spark: SparkSession, tables_dir: str):
    """The numbered ledger and the three dimensions, built side by side and
    written once, as the warehouse build writes them."""
    base = ledger(spark, tables_dir)
    return concurrently(
        lambda: transformed(spark, tables_dir),
        lambda: materialize(wh.dim_transaction_type(base)),
        lambda: materialize(wh.dim_account(base)),
        lambda: materialize(wh.dim_time(base)),
    )


# ---- ingest and transform ---------------------------------------------------


def ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "staged-transactions")
    _ingest_transactions(raw_transactions(spark, tables_dir), out)
    return spark.read.parquet(out)


def transform_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "transformed-transactions")
    write_parquet(_transform(staged(spark, tables_dir)), out)
    return spark.read.parquet(out)


def ingest_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "staged-complaints")
    _ingest_complaints(complaint_feed(spark, tables_dir), out)
    return spark.read.parquet(out)


# ---- warehouse --------------------------------------------------------------


def dim_transaction_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.dim_transaction_type(ledger(spark, tables_dir))


def dim_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.dim_account(ledger(spark, tables_dir))


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.dim_time(ledger(spark, tables_dir))


def fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, types, accounts, _ = _transformed_and_dims(spark, tables_dir)
    return wh.fact_transactions(rows, types, accounts)


def complaints_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complaints(spark, tables_dir)


def macro_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _macro_series(macro_observations(spark, tables_dir))


def _clean_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered ledger of the corrected export, written once."""
    return materialize(_transform(stage_transactions(read_table(spark, tables_dir, CLEAN_TRANSACTIONS))))


def _publish_clean(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, DataFrame, DataFrame]:
    """Publish the corrected exports; the warehouse, and the ledger and complaints that it was loaded from."""
    rows, numbered = read_table(spark, tables_dir, CLEAN_TRANSACTIONS), _clean_ledger(spark, tables_dir)
    clean_complaints = _complaints_table(stage_complaints(read_table(spark, tables_dir, CLEAN_COMPLAINTS)))
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    _load_warehouse(spark, rows, numbered, clean_complaints, warehouse.folder)
    return warehouse, numbered, clean_complaints


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse, _, _ = _publish_clean(spark, tables_dir)
    return warehouse.table("fact_transactions")


def warehouse_view_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each view over the published warehouse held against the analysis of the same name over the ledger."""
    warehouse, numbered, clean_complaints = _publish_clean(spark, tables_dir)
    analyses = {
        "monthly_volume": tx.monthly_volume(numbered),
        "fraud_share_by_type": fr.fraud_share_by_type(numbered),
        "complaints_by_year_month": cp.complaints_by_year_month(clean_complaints),
        "balance_anomalies": tx.balance_anomalies(numbered),
    }
    return view_parity(analysis_views(warehouse.tables()), analyses)


def quarantine_faulty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and complaints that the warehouse load would fail on, with their reasons; the others are written for it."""
    return quarantine(_transform(staged(spark, tables_dir)), staged_complaints(spark, tables_dir), scratch_path(spark, "quarantine"))


def publish_repaired_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse published from the raw log and complaint feed, after repairs and without what can't be repaired."""
    folders = scratch_path(spark, "warehouse"), scratch_path(spark, "quarantine")
    return _publish_repaired_log(raw_transactions(spark, tables_dir), complaint_feed(spark, tables_dir), *folders)


def transaction_analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction analysis of the published warehouse."""
    tables = _publish_clean(spark, tables_dir)[0].tables()
    published = wh.fact_as_ledger(tables["fact_transactions"], tables["dim_transaction_type"])
    return rp.transaction_analysis_report(published, scratch_path(spark, "transaction-analysis"), scratch_path(spark, "log-amount-density"))


# ---- money flows ------------------------------------------------------------


def transaction_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.transaction_velocity(_clean_ledger(spark, tables_dir))


def cashed_out_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.cashed_out_transfers(staged(spark, tables_dir))


def account_statement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.account_statement_audit(staged(spark, tables_dir))


def stolen_money_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.stolen_money_trace(staged(spark, tables_dir))


def fraud_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud scores of the later days, learned from the first ones."""
    return _fraud_model(_clean_ledger(spark, tables_dir), scratch_path(spark, "fraud-model"))


def tuned_amount_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tuned_amount_cutoffs(ledger_rows(stage_transactions(read_table(spark, tables_dir, CLEAN_TRANSACTIONS))))


# ---- quality ----------------------------------------------------------------


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qc.check_unique(
        transformed(spark, tables_dir), raw_transactions(spark, tables_dir), complaint_feed(spark, tables_dir)
    )


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qc.check_not_null(raw_transactions(spark, tables_dir))


def check_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qc.check_non_negative(raw_transactions(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ledger(spark, tables_dir)
    return qc.check_foreign_keys(rows, *_dims(spark, tables_dir, rows))


def quality_gate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, types, accounts, times = _transformed_and_dims(spark, tables_dir)
    return qc.quality_gate_report(rows, raw_transactions(spark, tables_dir), types, accounts, times)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, types, accounts, times = _transformed_and_dims(spark, tables_dir)
    return qc.check_constraints(
        {
            "dim_transaction_type": types,
            "dim_account": accounts,
            "dim_time": times,
            "fact_transactions": materialize(wh.lookup_fact(rows, types, accounts)),
            "complaints": complaints(spark, tables_dir),
        }
    )


# ---- transaction analyses ---------------------------------------------------


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.monthly_volume(ledger(spark, tables_dir))


def total_amount_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.total_amount_by_type(staged(spark, tables_dir))


def amount_quantile_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.amount_quantile_by_type(staged(spark, tables_dir))


def frequent_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.frequent_senders(staged(spark, tables_dir))


def emptied_account_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.emptied_account_fraud(staged(spark, tables_dir))


def running_transfer_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.running_transfer_total(staged(spark, tables_dir))


def inconsistent_balance_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.inconsistent_balance_pct(ledger(spark, tables_dir))


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.daily_volume(ledger(spark, tables_dir))


def daily_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.daily_fraud(ledger(spark, tables_dir))


def daily_mean_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.daily_mean_amount(ledger(spark, tables_dir))


def balance_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.balance_anomalies(transformed(spark, tables_dir))


def log_amounts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.log_amounts_by_type(ledger(spark, tables_dir))


def balance_drain_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.balance_drain_values(ledger(spark, tables_dir))


def ledger_profile_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.ledger_profile_by_type(ledger(spark, tables_dir))


def log_amount_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.log_amount_moments(ledger(spark, tables_dir))


def normal_fit_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.normal_fit_curve(tx.log_amount_moments(ledger(spark, tables_dir)))


def log_amount_tails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.log_amount_tails(ledger(spark, tables_dir))


def balance_drain_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.balance_drain_histogram(ledger(spark, tables_dir))


# ---- fraud analyses ---------------------------------------------------------


def fraud_share_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.fraud_share_by_type(ledger(spark, tables_dir))


def overall_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.overall_fraud_rate(ledger(spark, tables_dir))


def fraud_rate_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.fraud_rate_by_type(ledger(spark, tables_dir))


def amount_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.amount_statistics(ledger(spark, tables_dir))


def zero_balance_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.zero_balance_rates(ledger(spark, tables_dir))


def fraud_z_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.fraud_z_scores(ledger(spark, tables_dir))


def z_score_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.z_score_box_stats(ledger(spark, tables_dir))


def fraud_by_drain_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.fraud_by_drain_percentile(ledger(spark, tables_dir))


def approx_drain_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.approx_drain_cutoffs(ledger(spark, tables_dir))


def approx_amount_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.approx_amount_quantiles_by_type(ledger(spark, tables_dir))


def rule_posterior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.rule_posterior(ledger(spark, tables_dir))


def fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that at least two fraud rules flag."""
    rows = transformed(spark, tables_dir)
    alerts = rules.fraud_alerts(rows, materialize(rules.amount_limits(rows)))
    return alerts.select("transaction_id", "step", "type", "amount", "name_orig", "name_dest", "is_fraud", *rules.RULES, "flag_count")


def fraud_rule_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of the fraud rules against the labels."""
    rows = ledger(spark, tables_dir)
    return rules.rule_scorecard(rows, materialize(rules.amount_limits(rows)))


def fraud_rate_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.fraud_rate_by_period(ledger(spark, tables_dir))


def consistent_ledger_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.consistent_ledger_lift(ledger(spark, tables_dir))


def sample_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.sample_per_type(transformed(spark, tables_dir))


def log_amount_kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.log_amount_kde(materialize(fr.sample_per_type(transformed(spark, tables_dir))))


# ---- macro and complaints ---------------------------------------------------


def period_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mc.period_type_counts(ledger(spark, tables_dir))


def volume_with_macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mc.volume_with_macro(mc.period_type_counts(ledger(spark, tables_dir)), macro_observations(spark, tables_dir))


def complaints_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cp.complaints_by_year_month(complaints(spark, tables_dir))


def monthly_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cp.monthly_complaints(complaints(spark, tables_dir))


def spike_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cp.spike_months(cp.monthly_complaints(complaints(spark, tables_dir)))


# ---- reports ----------------------------------------------------------------


def fraud_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.fraud_summary_report(ledger(spark, tables_dir), scratch_path(spark, "fraud-summary"))


def macro_correlation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.macro_correlation_report(
        ledger(spark, tables_dir), macro_observations(spark, tables_dir), scratch_path(spark, "macro-correlations")
    )


def complaint_top_issues_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.complaint_top_issues_report(staged_complaints(spark, tables_dir), scratch_path(spark, "top-issues"))


def complaint_spike_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.complaint_spike_report(
        complaints(spark, tables_dir), macro_observations(spark, tables_dir), scratch_path(spark, "spike-months")
    )


# ---- whole pipeline ---------------------------------------------------------


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole refresh over the corrected exports (the macro table is already in
    long form) into a fresh folder; returns the step log, which ends at the
    first failed step."""
    from ledgerlens.plans.refresh import RefreshInputs
    from ledgerlens.plans.refresh import refresh_all as _refresh_all

    d = tables_dir.rstrip("/")
    inputs = RefreshInputs(
        f"{d}/{CLEAN_TRANSACTIONS}.parquet", f"{d}/{CLEAN_COMPLAINTS}.parquet", f"{d}/{MACRO}.parquet", macro_is_folder=False
    )
    result = _refresh_all(spark, inputs, scratch_path(spark, "refresh"), raise_on_failure=False)
    return result.log(spark)


# ---- building blocks as jobs ------------------------------------------------


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each required column of both raw inputs: whether it is present and
    how many rows fill it (schema check first, then one counting pass each)."""
    from pyspark.sql import functions as F

    from ledgerlens.schemas import COMPLAINT_COLUMNS, TRANSACTION_REQUIRED

    parts = []
    for source, df, required in [
        (TRANSACTIONS, raw_transactions(spark, tables_dir), TRANSACTION_REQUIRED),
        (COMPLAINTS, complaint_feed(spark, tables_dir), COMPLAINT_COLUMNS),
    ]:
        present = [c for c in required if c in df.columns]
        counts = df.agg(*[F.count(F.col(c)).alias(c) for c in present]) if present else None
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(order).alias("column_order"),
                        F.lit(c).alias("column_name"),
                        F.lit(c in present).alias("present"),
                        (F.col(f"`{c}`") if c in present else F.lit(None)).cast("long").alias("non_null_rows"),
                    )
                    for order, c in enumerate(required, start=1)
                ]
            )
        )
        base = counts if counts is not None else spark.range(1)
        parts.append(base.select(F.lit(source).alias("source"), stacked.alias("_c")).select("source", "_c.*"))
    return parts[0].unionByName(parts[1])


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read and rows kept by the transaction and complaint ingests, counted
    while they write."""
    tx_counts = _ingest_transactions(raw_transactions(spark, tables_dir), scratch_path(spark, "staged-transactions"))
    cp_counts = _ingest_complaints(complaint_feed(spark, tables_dir), scratch_path(spark, "staged-complaints"))
    return spark.createDataFrame(
        [(TRANSACTIONS, tx_counts.rows_read, tx_counts.rows_written), (COMPLAINTS, cp_counts.rows_read, cp_counts.rows_kept)],
        "source string, rows_read long, rows_kept long",
    )


def parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger rows written to a fresh Parquet table and read back."""
    out = scratch_path(spark, "ledger")
    write_parquet(ledger(spark, tables_dir), out)
    return spark.read.parquet(out)


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged transaction table as a later stage scans it: the projection
    the ledger needs, with filters and column pruning pushed into the scan."""
    out = scratch_path(spark, "staged-transactions")
    _ingest_transactions(raw_transactions(spark, tables_dir), out)
    return ledger_rows(spark.read.parquet(out))


def csv_report_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A report written as headered CSV and read back as text."""
    from ledgerlens.sources.common import read_source, write_csv_report

    out = scratch_path(spark, "fraud-rate-report")
    write_csv_report(fr.fraud_rate_by_type(ledger(spark, tables_dir)), out)
    return read_source(spark, out, fmt="csv")


def register_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the warehouse tables as built (before the gate) and the four
    views; return each name with its row count queried through SQL."""
    from ledgerlens.plans.load import VIEW_NAMES
    from ledgerlens.plans.load import register_views as _register

    rows, types, accounts, times = _transformed_and_dims(spark, tables_dir)
    tables = {
        "dim_transaction_type": types,
        "dim_account": accounts,
        "dim_time": times,
        "fact_transactions": materialize(wh.fact_transactions(rows, types, accounts)),
        "complaints": complaints(spark, tables_dir),
    }
    _register(tables)
    names = list(tables) + VIEW_NAMES
    query = " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names)
    return spark.sql(query)


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with boolean flags and an integer step."""
    from pyspark.sql import functions as F

    rows = staged(spark, tables_dir)
    return rows.select(
        *[c for c in rows.columns if c not in ("step", "is_fraud", "is_flagged_fraud")],
        F.col("step").cast("int").alias("step"),
        F.col("is_fraud").cast("boolean").alias("is_fraud"),
        F.col("is_flagged_fraud").cast("boolean").alias("is_flagged_fraud"),
    )


def derive_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows with balance drain and log amount."""
    return ledger(spark, tables_dir)


def assign_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap-free id of every line, with its line number."""
    return transformed(spark, tables_dir).select("transaction_id", "source_row")


def filter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint rows of the two analysed products (exact text)."""
    return staged_complaints(spark, tables_dir)


def reconcile_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows against fact rows (rows whose lookups all match); the load
    requires them to be equal."""
    from pyspark.sql import functions as F

    rows, types, accounts, _ = _transformed_and_dims(spark, tables_dir)
    source = raw_transactions(spark, tables_dir).agg(F.count(F.lit(1)).alias("source_rows"))
    looked_up = wh.lookup_fact(rows, types, accounts)
    matched = F.col("transaction_type_id").isNotNull() & F.col("sender_account_id").isNotNull() & F.col("receiver_account_id").isNotNull()
    facts = looked_up.agg(F.count_if(matched).alias("fact_rows"))
    return source.join(facts).select("source_rows", "fact_rows", (F.col("source_rows") == F.col("fact_rows")).alias("reconciled"))


def top_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cp.top_issues(staged_complaints(spark, tables_dir))


def spikes_with_macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    spikes = cp.spike_months(cp.monthly_complaints(complaints(spark, tables_dir)))
    return cp.spikes_with_macro(spikes, macro_observations(spark, tables_dir))


def fraud_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.fraud_summary(ledger(spark, tables_dir))


def macro_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mc.macro_correlations(volume_with_macro(spark, tables_dir))


def periods_to_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each simulated day's calendar month, assigned by position."""
    return mc.with_months(period_type_counts(spark, tables_dir)).select("month_number", "month")


def pearson(spark: SparkSession, tables_dir: str) -> DataFrame:
    return macro_correlations(spark, tables_dir).select("correlation", "pearson_r", "pearson_p")


def spearman(spark: SparkSession, tables_dir: str) -> DataFrame:
    return macro_correlations(spark, tables_dir).select("correlation", "spearman_r", "spearman_p")


def ols_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return macro_correlations(spark, tables_dir).select("correlation", "ols_slope", "ols_intercept", "r_squared")


def macro_correlations_first_18(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation statistics over simulated days 1 to 18 only, the sample
    the macro study also examines."""
    return mc.macro_correlations(volume_with_macro(spark, tables_dir), max_month_number=18)


def transform_raw_export(spark: SparkSession, export: str) -> DataFrame:
    """The transactions of a CSV export without line numbers, typed and numbered in file order.

    ``export`` is the file, or a folder of files that follow one another by name.
    """
    lines = with_line_numbers(spark.read.csv(export, header=True))
    path = scratch_path(spark, "transformed")
    write_parquet(_transform(stage_transactions(lines)).drop("source_row"), path)
    return spark.read.parquet(path)
