"""Sources, the warehouse load and the streaming jobs, as round trips through
fresh temporary folders."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans.ledger import transform_transactions
from ledgerlens.plans.load import load_warehouse
from ledgerlens.plans.published import Warehouse
from ledgerlens.plans.quality import DataQualityError
from ledgerlens.sources.common import MissingColumnError, read_source
from ledgerlens.sources.complaints import complaints_table, ingest_complaints, stage_complaints
from ledgerlens.sources.macro import macro_series, read_series_folder
from ledgerlens.sources.transactions import ingest_transactions, stage_transactions
from ledgerlens.streaming import jobs as sj

# Made-up complaint export for the test: reordered and extra columns, a quoted
# newline, doubled quotes, an NA token and a product outside the kept two.
COMPLAINT_CSV = '''Issue,Extra,Complaint ID,Date received,Product,Sub-product,Company,State,Company response to consumer
"Fee, ""late"" charge",x,1,2020-01-05,Credit card,NA,Acme,CA,Closed
"Line one
line two",y,2,01/06/2020,Checking or savings account,Savings,Acme,NY,Closed with explanation
Other,z,3,2020-01-07,Mortgage,,Acme,TX,Closed
Spaced,w,4,2020-02-30,credit card,,Acme,TX,Closed
'''


def test_complaint_csv_binds_by_name_and_keeps_quoted_text(spark, scratch):
    path = os.path.join(scratch, "complaints.csv")
    with open(path, "w") as fh:
        fh.write(COMPLAINT_CSV)
    raw = read_source(spark, path, multi_line=True)
    out = os.path.join(scratch, "staged")
    counts = ingest_complaints(raw, out)
    assert (counts.rows_read, counts.rows_kept) == (4, 2)
    staged = {r["complaint_id"]: r for r in spark.read.parquet(out).collect()}
    assert staged[1]["issue"] == 'Fee, "late" charge' and staged[1]["sub_product"] is None
    assert staged[2]["issue"] == "Line one\nline two"
    table = {r["complaint_id"]: r for r in complaints_table(spark.read.parquet(out)).collect()}
    assert str(table[1]["date_received"]) == "2020-01-05" and table[2]["date_received"] is None


def test_complaint_ingest_requires_columns(spark):
    df = spark.createDataFrame([(1, "x")], "complaint_id long, product string")
    with pytest.raises(MissingColumnError):
        stage_complaints(df)


def test_transaction_csv_ingest_counts(spark, scratch):
    path = os.path.join(scratch, "tx.csv")
    with open(path, "w") as fh:
        fh.write("step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud,source_row\n")
        fh.write("1,TRANSFER,10.5,C1,20,9.5,C2,0,10.5,1,0,1\n")
        fh.write("2,PAYMENT,NA,C3,0,0,M1,0,0,0,0,2\n")
    out = os.path.join(scratch, "staged")
    counts = ingest_transactions(read_source(spark, path), out)
    assert counts.rows_written == 2
    rows = {r["source_row"]: r for r in spark.read.parquet(out).collect()}
    assert rows[1]["amount"] == 10.5 and rows[2]["amount"] is None and rows[1]["is_fraud"] == 1


def test_series_folder_loads_every_file(spark, scratch):
    for sid, lines in {"CPIAUCSL": ["2020-01-01,258.6", "2020-02-01,259.0"], "UNRATE": ["2020-01-01,3.5", "2020-02-01,"], "OTHER": ["2020-01-03,1.1"]}.items():
        with open(os.path.join(scratch, f"{sid}.csv"), "w") as fh:
            fh.write(",value\n" + "\n".join(lines) + "\n")
    long = read_series_folder(spark, scratch)
    assert long.count() == 5
    wide = {str(r["obs_date"]): r for r in macro_series(long).collect()}
    assert wide["2020-01-01"]["UNRATE"] == 3.5 and wide["2020-02-01"]["UNRATE"] is None


def _clean_inputs(spark, tables):
    """A clean slice of the given tables: the rows the load's rules accept."""
    raw = spark.read.parquet(f"{tables}/txn_log.parquet").dropDuplicates(["source_row"]).na.drop(
        subset=["type", "nameOrig", "nameDest", "isFraud", "isFlaggedFraud", "amount"]
    ).where(F.col("amount") >= 0)
    feed = spark.read.parquet(f"{tables}/complaint_feed.parquet").dropDuplicates(["complaint_id"])
    return raw, feed


def test_warehouse_load_is_idempotent_and_gated(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    raw, feed = _clean_inputs(spark, tables)
    complaints = complaints_table(stage_complaints(feed))
    wh_dir = os.path.join(scratch, "warehouse")
    fact = load_warehouse(spark, raw, transform_transactions(stage_transactions(raw)), complaints, wh_dir)
    first = sorted(fact.collect())
    assert len(first) == raw.count()
    assert spark.sql("SELECT count(*) FROM monthly_volume").first()[0] > 0
    again = load_warehouse(spark, raw, transform_transactions(stage_transactions(raw)), complaints, wh_dir)
    assert sorted(again.collect()) == first

    dirty = spark.read.parquet(f"{tables}/txn_log.parquet")
    with pytest.raises(DataQualityError):
        load_warehouse(spark, dirty, transform_transactions(stage_transactions(dirty)), complaints, wh_dir)
    assert sorted(Warehouse(spark, wh_dir).table("fact_transactions").collect()) == first


def test_corrected_exports_are_published_and_reported(spark, data_root):
    from ledgerlens import jobs

    tables = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{tables}/txn_clean.parquet").count()
    assert jobs.load_warehouse(spark, tables).count() == rows > 0
    steps = jobs.refresh_all(spark, tables).collect()
    assert [(s["step_order"], s["status"]) for s in steps] == [(k, "ok") for k in range(1, 10)], steps
    assert [s["step"] for s in steps][:5] == ["ingest_transactions", "ingest_macro_series", "ingest_complaints", "transform_transactions", "load_warehouse"]
    assert [s["rows_written"] for s in steps][4] == rows


def test_stream_ingest_and_counts_survive_restarts(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/txn_log.parquet")
    src = os.path.join(scratch, "landing")
    out_rows, ck_rows = os.path.join(scratch, "rows"), os.path.join(scratch, "ck_rows")
    out_days, ck_days = os.path.join(scratch, "days"), os.path.join(scratch, "ck_days")
    out_types, ck_types = os.path.join(scratch, "types"), os.path.join(scratch, "ck_types")
    hi = raw.agg(F.max("source_row")).first()[0]
    cuts = [0, hi // 3, 2 * hi // 3, hi + 1]
    os.makedirs(src)
    for i in range(3):
        piece = raw.where((F.col("source_row") > cuts[i]) & (F.col("source_row") <= cuts[i + 1]))
        staging = os.path.join(scratch, f"aside-{i}")
        piece.coalesce(1).write.parquet(staging)
        part = [f for f in os.listdir(staging) if f.startswith("part-")][0]
        os.rename(os.path.join(staging, part), os.path.join(src, f"piece-{i}.parquet"))
        for _ in range(2):  # each landing is followed by a run and a restart
            sj.stream_transaction_ingest(spark, src, raw.schema, out_rows, ck_rows, max_files_per_trigger=1)
            sj.stream_daily_fraud(spark, src, raw.schema, out_days, ck_days)
            sj.stream_fraud_counts_by_type(spark, src, raw.schema, out_types, ck_types)
    assert spark.read.parquet(out_rows).count() == raw.count()
    expected_days = {
        r["d"]: r["n"]
        for r in raw.where(F.col("isFraud") == 1).groupBy(((F.col("step") - 1) / 24).cast("int").alias("d")).count().withColumnRenamed("count", "n").collect()
    }
    got_days = {r["sim_day"] - 1: r["fraud_count"] for r in sj.daily_fraud_from_counts(spark, out_days).collect()}
    assert got_days == expected_days
    types = {r["type_name"]: r["total_transactions"] for r in sj.fraud_rate_from_counts(spark, out_types).collect()}
    expected_types = {r["type"]: r["count"] for r in raw.where(F.col("type").isNotNull()).groupBy("type").count().collect()}
    assert types == expected_types


def test_refresh_from_landed_csv_files_runs_every_step(spark, data_root, scratch):
    from ledgerlens.plans.refresh import RefreshInputs, refresh_all

    raw, feed = _clean_inputs(spark, f"{data_root}/sf0.001")
    tx_csv, cp_csv, macro_dir = (os.path.join(scratch, n) for n in ("tx_csv", "cp_csv", "macro"))
    raw.coalesce(1).write.option("header", True).csv(tx_csv)
    renames = {"complaint_id": "Complaint ID", "date_received": "Date received", "product": "Product", "sub_product": "Sub-product",
               "issue": "Issue", "company": "Company", "state": "State", "company_response": "Company response to consumer"}
    feed.withColumnsRenamed(renames).coalesce(1).write.option("header", True).option("escape", '"').csv(cp_csv)
    obs = spark.read.parquet(f"{data_root}/sf0.001/macro_obs.parquet").dropDuplicates(["series_id", "obs_date"])
    os.makedirs(macro_dir)
    for sid in ("CPIAUCSL", "UNRATE", "DEXUSEU"):
        rows = obs.where(F.col("series_id") == sid).orderBy("obs_date").collect()
        with open(os.path.join(macro_dir, f"{sid}.csv"), "w") as fh:
            fh.write(",value\n" + "".join(f"{r['obs_date']},{'' if r['value'] is None else r['value']}\n" for r in rows))
    inputs = RefreshInputs(tx_csv, cp_csv, macro_dir, transactions_format="csv", complaints_format="csv")
    result = refresh_all(spark, inputs, os.path.join(scratch, "out"))
    assert [s[2] for s in result.steps] == ["ok"] * 9, result.steps
    fact = Warehouse(spark, os.path.join(scratch, "out", "warehouse")).table("fact_transactions")
    assert fact.count() == raw.count()
    summary = spark.read.option("header", True).csv(os.path.join(scratch, "out", "reports", "fraud_summary"))
    assert summary.where(F.col("metric") == "total_transactions").first()["value"] == str(float(raw.count()))

    reports = {name: sorted(spark.read.text(os.path.join(scratch, "out", "reports", name)).collect()) for name in ("fraud_summary", "macro_correlations", "top_issues", "spike_months")}
    again = refresh_all(spark, inputs, os.path.join(scratch, "out"))
    assert again.steps == result.steps
    for name, lines in reports.items():
        assert sorted(spark.read.text(os.path.join(scratch, "out", "reports", name)).collect()) == lines
