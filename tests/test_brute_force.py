"""Queries with no exact SQL statement, checked against brute-force versions
computed with pandas and NumPy over the same rows."""

import math

import numpy as np
import pandas as pd
import pytest

from compare import duckdb_rows
from ledgerlens import jobs
from ledgerlens.plans.sql import sql_statement


@pytest.fixture(scope="module")
def ledger_pdf(data_root):
    cols, rows = duckdb_rows(sql_statement("transform_transactions"), f"{data_root}/sf0.01")
    return pd.DataFrame(rows, columns=cols)


def _rank_ok(values: np.ndarray, q: float, p: float) -> bool:
    values = np.sort(values)
    n = len(values)
    lo = np.searchsorted(values, q, side="left") + 1
    hi = np.searchsorted(values, q, side="right")
    tol = max(1.0, 0.001 * n)
    return q in set(values) and (lo - tol <= p * n <= hi + tol)


def test_sketch_amount_quantiles_within_rank_bound(spark, data_root, ledger_pdf):
    got = jobs.approx_amount_quantiles_by_type(spark, f"{data_root}/sf0.01").collect()
    by_type = ledger_pdf[ledger_pdf.type.notna() & ledger_pdf.amount.notna()].groupby("type").amount
    assert len(got) == by_type.ngroups
    for r in got:
        vals = by_type.get_group(r["type_name"]).to_numpy(dtype=float)
        qs = [r["q50"], r["q90"], r["q95"], r["q99"]]
        assert qs == sorted(qs)
        for q, p in zip(qs, [0.5, 0.9, 0.95, 0.99]):
            assert _rank_ok(vals, q, p), (r["type_name"], p, q)


def test_sketch_cutoffs_counts_agree_with_cutoffs(spark, data_root, ledger_pdf):
    got = jobs.approx_drain_cutoffs(spark, f"{data_root}/sf0.01").collect()
    a = ledger_pdf.balance_drain.abs()
    fraud = ledger_pdf.is_fraud.map(lambda v: bool(v) if v is not None and v == v else False)
    vals = a.dropna().to_numpy(dtype=float)
    for r in got:
        p = {"75th": 0.75, "90th": 0.90, "95th": 0.95, "99th": 0.99}[r["level_name"]]
        assert _rank_ok(vals, r["cutoff"], p)
        above = a > r["cutoff"]
        assert r["transactions_above"] == int(above.sum())
        assert r["fraud_above"] == int((above & fraud).sum())


def test_sample_takes_whole_small_types(spark, data_root, ledger_pdf):
    got = jobs.sample_per_type(spark, f"{data_root}/sf0.01")
    counts = {r["type_name"]: r["count"] for r in got.groupBy("type_name").count().collect()}
    expected = ledger_pdf[ledger_pdf.type.isin(["TRANSFER", "CASH_OUT"])].groupby("type").size().to_dict()
    assert counts == expected
    assert got.select("transaction_id").distinct().count() == sum(expected.values())


def test_kde_equals_brute_force_when_sample_is_whole(spark, data_root, ledger_pdf):
    got = jobs.log_amount_kde(spark, f"{data_root}/sf0.01").collect()
    for t in ["TRANSFER", "CASH_OUT"]:
        v = ledger_pdf[(ledger_pdf.type == t)].log_amount.dropna().to_numpy(dtype=float)
        h = v.std(ddof=1) * len(v) ** (-0.2)
        x = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
        dens = np.exp(-(((x[:, None] - v[None, :]) / h) ** 2) / 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
        rows = sorted((r for r in got if r["type_name"] == t), key=lambda r: r["point_index"])
        assert np.allclose([r["x"] for r in rows], x, rtol=1e-9, atol=1e-9)
        assert np.allclose([r["density"] for r in rows], dens, rtol=1e-9, atol=1e-12)


def test_macro_correlations_equal_numpy(spark, data_root):
    cols, rows = duckdb_rows(sql_statement("volume_with_macro"), f"{data_root}/sf0.01")
    data = pd.DataFrame(rows, columns=cols)
    got = {r["correlation"]: r for r in jobs.macro_correlation_report(spark, f"{data_root}/sf0.01").collect()}
    for label, x, y in [("D1 CPI vs TRANSFER volume", "CPIAUCSL", "transfer_count"), ("D2 Unemployment vs CASH_OUT volume", "UNRATE", "cash_out_count")]:
        xs, ys = data[x].to_numpy(dtype=float), data[y].to_numpy(dtype=float)
        r = np.corrcoef(xs, ys)[0, 1]
        rs = np.corrcoef(pd.Series(xs).rank().to_numpy(), pd.Series(ys).rank().to_numpy())[0, 1]
        slope, intercept = np.polyfit(xs, ys, 1)
        g = got[label]
        assert g["pearson_r"] == pytest.approx(r, rel=1e-9)
        assert g["spearman_r"] == pytest.approx(rs, rel=1e-9)
        assert g["ols_slope"] == pytest.approx(slope, rel=1e-7)
        assert g["ols_intercept"] == pytest.approx(intercept, rel=1e-7)
        assert g["r_squared"] == pytest.approx(r * r, rel=1e-9)
        assert 0.0 <= g["pearson_p"] <= 1.0 and 0.0 <= g["spearman_p"] <= 1.0


def test_first_18_days_correlations_equal_numpy(spark, data_root):
    cols, rows = duckdb_rows(sql_statement("volume_with_macro"), f"{data_root}/sf0.01")
    data = pd.DataFrame(rows, columns=cols)
    data = data[data.month_number <= 18]
    got = {r["correlation"]: r for r in jobs.macro_correlations_first_18(spark, f"{data_root}/sf0.01").collect()}
    r = np.corrcoef(data["CPIAUCSL"].to_numpy(dtype=float), data["transfer_count"].to_numpy(dtype=float))[0, 1]
    assert got["D1 CPI vs TRANSFER volume"]["pearson_r"] == pytest.approx(r, rel=1e-9)


def test_kde_equals_the_direct_sum(spark):
    from ledgerlens.plans.fraud import log_amount_kde

    pick = np.random.default_rng(8)
    values = {"TRANSFER": np.concatenate([pick.normal(10, 2, 3000), [40.0]]), "CASH_OUT": pick.uniform(0, 1, 50), "DEBIT": np.ones(5)}
    sample = spark.createDataFrame([(t, float(v)) for t, vs in values.items() for v in vs], "type_name string, log_amount double")
    got = log_amount_kde(sample).collect()
    assert len(got) == 400
    for r in got:
        v = values[r["type_name"]]
        h = v.std(ddof=1) * len(v) ** -0.2
        direct = np.exp(-(((r["x"] - v) / h) ** 2) / 2).sum() / (len(v) * h * np.sqrt(2 * np.pi))
        assert abs(r["density"] - direct) < 1e-12
