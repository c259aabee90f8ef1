"""Hand-made cases for the domain analyses."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import complaints as cp
from ledgerlens.plans import fraud as fr
from ledgerlens.plans import macro as mc
from ledgerlens.plans import quality as qc
from ledgerlens.plans import transactions as tx
from ledgerlens.plans import warehouse as wh
from ledgerlens.plans.ledger import ledger_rows, transform_transactions
from ledgerlens.sources.common import MissingColumnError
from ledgerlens.sources.transactions import stage_transactions

RAW_SCHEMA = (
    "source_row long, step int, type string, amount double, nameOrig string, oldbalanceOrg double, "
    "newbalanceOrig double, nameDest string, oldbalanceDest double, newbalanceDest double, isFraud int, isFlaggedFraud int"
)


def raw_rows(spark, rows):
    """Rows given as dicts over the raw export's columns; missing values are null."""
    cols = [c.split()[0] for c in RAW_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], RAW_SCHEMA)


def ledger_of(spark, rows):
    return ledger_rows(stage_transactions(raw_rows(spark, rows)))


def row(i, **kw):
    base = dict(source_row=i, step=1, type="PAYMENT", amount=10.0, nameOrig=f"C{i}", oldbalanceOrg=10.0,
                newbalanceOrig=0.0, nameDest="M1", oldbalanceDest=0.0, newbalanceDest=0.0, isFraud=0, isFlaggedFraud=0)
    base.update(kw)
    return base


def test_missing_required_column_is_named(spark):
    df = raw_rows(spark, [row(1)]).drop("isFraud")
    with pytest.raises(MissingColumnError, match="isFraud"):
        stage_transactions(df)


def test_staging_renames_and_turns_nan_into_null(spark):
    df = stage_transactions(raw_rows(spark, [row(1, oldbalanceDest=float("nan"), type=" CASH_OUT")]))
    r = df.first()
    assert df.columns[0] == "source_row" and "old_balance_org" in df.columns
    assert r["old_balance_dest"] is None and r["type"] == " CASH_OUT"


def test_balance_drain_and_log_amount(spark):
    rows = [row(1, oldbalanceOrg=100.0, newbalanceOrig=0.0, amount=100.0),
            row(2, oldbalanceOrg=0.0, newbalanceOrig=0.0, amount=50.0),
            row(3, oldbalanceOrg=100.0, newbalanceOrig=150.0, amount=50.0),
            row(4, amount=-1.0), row(5, amount=None)]
    got = {r["source_row"]: r for r in ledger_of(spark, rows).collect()}
    assert [got[i]["balance_drain"] for i in (1, 2, 3)] == [0.0, -50.0, -100.0]
    assert got[4]["log_amount"] is None and got[5]["log_amount"] is None and got[5]["balance_drain"] is None


def test_anomalies_and_inconsistent_share(spark):
    rows = [row(i, oldbalanceOrg=d + 10.0, newbalanceOrig=0.0, amount=10.0) for i, d in enumerate([0.1, 0.5, 1.0, 2.0], 1)]
    led = transform_transactions(stage_transactions(raw_rows(spark, rows)))
    assert tx.balance_anomalies(led).count() == 3
    assert tx.inconsistent_balance_pct(led).first()[0] == pytest.approx(25.0)


def test_transaction_ids_follow_file_order(spark):
    rows = [row(3), row(1), row(2), row(2)]
    out = transform_transactions(stage_transactions(raw_rows(spark, rows))).orderBy("transaction_id").collect()
    assert [(r["transaction_id"], r["source_row"]) for r in out] == [(1, 1), (2, 2), (3, 2), (4, 3)]


def test_account_dimension_fixture(spark):
    led = ledger_of(spark, [row(1, nameOrig="B", nameDest="A"), row(2, nameOrig="A", nameDest="C")])
    assert sorted((r["name"], r["id"]) for r in wh.dim_account(led).collect()) == [("A", 1), ("B", 2), ("C", 3)]


def test_quality_checks_catch_planted_faults(spark):
    rows = [row(1), row(1), row(2, isFraud=None), row(3, nameOrig=None, amount=-1.0), row(4, amount=0.0)]
    raw = raw_rows(spark, rows)
    led = transform_transactions(stage_transactions(raw))
    types, accounts, times = wh.dim_transaction_type(led), wh.dim_account(led), wh.dim_time(led)
    unknown = spark.createDataFrame([(5, "PAYMENT", "nobody", "M1", 1)], "source_row long, type string, name_orig string, name_dest string, step int")
    fk = {r["check"]: r["violations"] for r in qc.check_foreign_keys(led.select(*unknown.columns).unionByName(unknown), types, accounts, times).collect()}
    assert fk == {"type": 0, "sender": 2, "receiver": 0, "step": 0}
    assert qc.check_not_null(raw).first()["violations"] == 1
    assert qc.check_non_negative(raw).first()["violations"] == 1
    report = qc.quality_gate_report(led, raw, types, accounts, times)
    with pytest.raises(qc.DataQualityError, match="is_fraud_not_null"):
        qc.enforce_gate(report)


def test_repeated_ids_count_values_not_rows(spark):
    from ledgerlens.operators.quality import repeated_values

    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "id long")
    assert repeated_values(df, "id").first()["violations"] == 1


def test_moments_fixture(spark):
    import math

    vals = [1, 2, 2, 3, 7, 15, 40]
    led = ledger_of(spark, [row(i, type="TRANSFER", amount=math.expm1(v)) for i, v in enumerate(vals, 1)])
    m = tx.log_amount_moments(led).first()
    assert m["skewness"] == pytest.approx(2.083359, abs=1e-6)


def test_z_scores_null_for_constant_or_single_types(spark):
    rows = [row(1, type="TRANSFER", amount=5.0, isFraud=1), row(2, type="CASH_OUT", amount=3.0, isFraud=1),
            row(3, type="CASH_OUT", amount=3.0)]
    assert [r["z_score"] for r in fr.fraud_z_scores(ledger_of(spark, rows)).collect()] == [None, None]


def test_equal_drains_give_no_cutoff_rows(spark):
    rows = [row(i, oldbalanceOrg=20.0, newbalanceOrig=0.0, amount=10.0) for i in range(1, 6)]
    assert fr.fraud_by_drain_percentile(ledger_of(spark, rows)).count() == 0


def test_running_transfer_total_fixture(spark):
    rows = [row(1, type="TRANSFER", step=1, amount=10.0), row(2, type="TRANSFER", step=1, amount=20.0),
            row(3, type="TRANSFER", step=2, amount=5.0), row(4, type="PAYMENT", step=1, amount=99.0)]
    staged = stage_transactions(raw_rows(spark, rows))
    got = sorted((r["step"], r["transfer_amount"], r["running_transfer_total"]) for r in tx.running_transfer_total(staged).collect())
    assert got == [(1, 10.0, 30.0), (1, 20.0, 30.0), (2, 5.0, 35.0)]


def test_histogram_puts_maximum_in_last_bin_and_sums(spark):
    rows = [row(i, oldbalanceOrg=float(i), newbalanceOrig=0.0, amount=0.0) for i in range(1, 201)]
    hist = tx.balance_drain_histogram(ledger_of(spark, rows)).orderBy("bin_index").collect()
    assert len(hist) == 100 and hist[-1]["row_count"] >= 1
    lo = 1 + 0.01 * 199
    assert sum(r["row_count"] for r in hist) == sum(1 for i in range(1, 201) if i >= lo)


def test_posterior_equals_direct_count(spark):
    rows = [row(i, amount=float(i), newbalanceOrig=0.0 if i % 2 else 5.0, isFraud=int(i % 3 == 0)) for i in range(1, 61)]
    r = fr.rule_posterior(ledger_of(spark, rows)).first()
    assert r["p_fraud_given_r01"] == pytest.approx(r["p_fraud_given_r01_direct"])


def test_sample_is_exact_size_and_stable(spark):
    rows = [row(i, type="TRANSFER" if i % 3 else "CASH_OUT") for i in range(1, 301)]
    led = transform_transactions(stage_transactions(raw_rows(spark, rows)))
    a = fr.sample_per_type(led, n=50, seed=1)
    b = fr.sample_per_type(led.repartition(7), n=50, seed=1)
    counts = {r["type_name"]: r["count"] for r in a.groupBy("type_name").count().collect()}
    assert counts == {"TRANSFER": 50, "CASH_OUT": 50}
    assert sorted(r[0] for r in a.select("transaction_id").collect()) == sorted(r[0] for r in b.select("transaction_id").collect())
    assert fr.sample_per_type(led, n=1000).count() == 300


def test_kde_integrates_to_one(spark):
    import math

    rows = [row(i, type="TRANSFER", amount=math.expm1(1 + (i % 17) * 0.3)) for i in range(1, 200)]
    led = transform_transactions(stage_transactions(raw_rows(spark, rows)))
    kde = fr.log_amount_kde(fr.sample_per_type(led)).orderBy("point_index").collect()
    dx = kde[1]["x"] - kde[0]["x"]
    assert len(kde) == 200 and sum(r["density"] for r in kde) * dx == pytest.approx(1.0, abs=0.02)


def test_issue_ranks_keep_ties(spark):
    counts = [9, 8, 7, 6, 5, 5, 4]
    rows = [(i, "d", "Credit card", None, f"issue{k}", "co", "S", "r") for k, c in enumerate(counts) for i in range(c)]
    df = spark.createDataFrame(rows, "complaint_id long, date_received string, product string, sub_product string, issue string, company string, state string, company_response string")
    ranks = sorted(r["issue_rank"] for r in cp.top_issues(df).collect())
    assert ranks == [1, 2, 3, 4, 5, 5]


@pytest.mark.parametrize(
    "counts, spike, threshold",
    [([10, 12, 9, 11, 10, 30], True, 29.799449), ([10, 12, 9, 11, 10, 20], False, 20.099383), ([5] * 6, False, None), ([10, 12, 9, 11, 40], False, None)],
)
def test_spike_window_includes_current_month(spark, counts, spike, threshold):
    import datetime as dt

    rows = [("P", dt.date(2020, m + 1, 1), c) for m, c in enumerate(counts)]
    monthly = spark.createDataFrame(rows, "product string, month date, complaint_count long")
    got = cp.spike_months(monthly).collect()
    assert bool(got) == spike
    if spike:
        assert got[0]["threshold"] == pytest.approx(threshold, abs=1e-6)


def test_months_by_position_and_missing_macro_fails(spark):
    import datetime as dt

    counts = spark.createDataFrame([(1, 1, 1, 2), (2, 1, 0, 1), (4, 0, 1, 1)], "month_number int, transfer_count long, cash_out_count long, total_count long")
    obs = spark.createDataFrame(
        [(s, dt.date(2019, m, 1), float(m)) for s in ("CPIAUCSL", "UNRATE") for m in (1, 2, 3)], "series_id string, obs_date date, value double"
    )
    got = mc.volume_with_macro(counts, obs).orderBy("month_number").collect()
    assert [r["month"] for r in got] == [dt.date(2019, 1, 1), dt.date(2019, 2, 1), dt.date(2019, 3, 1)]
    with pytest.raises(mc.MacroDataError):
        mc.volume_with_macro(counts, obs.where(~((F.col("series_id") == "UNRATE") & (F.month("obs_date") == 2))))


def test_spearman_with_ties(spark):
    pairs = spark.createDataFrame([("t", float(x), float(y)) for x, y in zip([1, 2, 2, 3, 9], [2, 1, 5, 5, 4])], "correlation string, x double, y double")
    assert mc.correlation_stats(pairs).first()["spearman_r"] == pytest.approx(0.394737, abs=1e-6)


def test_correlations_need_three_rows_and_spread(spark):
    pairs = spark.createDataFrame(
        [("two", 1.0, 2.0), ("two", 2.0, 3.0), ("flat", 1.0, 5.0), ("flat", 1.0, 6.0), ("flat", 1.0, 7.0)],
        "correlation string, x double, y double",
    )
    got = {r["correlation"]: r for r in mc.correlation_stats(pairs).collect()}
    for label in ("two", "flat"):
        assert got[label]["pearson_r"] is None and got[label]["ols_slope"] is None and got[label]["pearson_p"] is None
