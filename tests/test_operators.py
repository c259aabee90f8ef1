"""Hand-made cases for the generic operators and column functions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import hour_of_day, sim_day, sim_month, sim_week
from ledgerlens.functions.stats import t_test_p_values
from ledgerlens.operators.numbering import number_distinct_sorted, number_rows_by_key, sorted_over_tasks
from ledgerlens.operators.joins import materialize
from ledgerlens.operators.quantiles import approx_quantiles, exact_quantiles, global_exact_quantiles


def test_simulated_time_columns(spark):
    steps = [1, 24, 25, 168, 169, 743]
    df = spark.createDataFrame([(s,) for s in steps], "step int")
    got = df.select("step", sim_day("step"), sim_week("step"), hour_of_day("step")).orderBy("step").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 1, 0), (1, 1, 23), (2, 1, 0), (7, 1, 23), (8, 2, 0), (31, 5, 22)]


def test_thirty_day_months(spark):
    # Days 30 and 31 fall in months 1 and 2.
    df = spark.createDataFrame([(29 * 24 + 1,), (30 * 24 + 1,)], "step int")
    assert [r[0] for r in df.select(sim_month("step")).collect()] == [1, 2]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_row_numbers_follow_key_with_copies(spark, partitions):
    rng = random.Random(7)
    rows = []
    for key in range(1, 400):
        if rng.random() < 0.9:  # leave gaps in the key
            for _ in range(1 + (rng.random() < 0.1)):  # some lines delivered twice
                rows.append((key, f"v{key}"))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k long, v string").repartition(partitions)
    out = number_rows_by_key(df, "k", "id", partitions=5).orderBy("id").collect()
    assert [r["id"] for r in out] == list(range(1, len(rows) + 1))
    assert [r["k"] for r in out] == sorted(k for k, _ in rows)


def test_row_numbers_spread_repeated_and_distant_keys(spark):
    rows = [(1, "a")] * 30 + [(2, "hot")] * 4000 + [(k * 10_000_000_000, "c") for k in range(1, 3971)]
    df = spark.createDataFrame(rows, "k long, v string").repartition(4)
    out = number_rows_by_key(df, "k", "id", first=5, partitions=8).orderBy("id").collect()
    assert [r["id"] for r in out] == list(range(5, 8005))
    assert [(r["k"], r["v"]) for r in out] == rows
    tasks = sorted_over_tasks(df, [F.col("k"), F.col("v")], 8).groupBy("_part").count().collect()
    assert len(tasks) == 8 and max(t["count"] for t in tasks) < 2000


def test_distinct_values_numbered_in_code_point_order(spark):
    senders = spark.createDataFrame([("B",), ("A",), ("A",), (None,), ("b",), (" A",), ("é",), ("z",)], "name string")
    out = number_distinct_sorted(senders, "name", "id", num_partitions=3).orderBy("id").collect()
    assert [(r["id"], r["name"]) for r in out] == [(1, " A"), (2, "A"), (3, "B"), (4, "b"), (5, "z"), (6, "é")]


def test_distributed_numbering_is_gap_free(spark):
    names = spark.createDataFrame([(f"C{i * 7919 % 10007}",) for i in range(5000)], "name string").repartition(6)
    out = number_distinct_sorted(names, "name", "id", num_partitions=5).orderBy("id").collect()
    expected = sorted({f"C{i * 7919 % 10007}" for i in range(5000)})
    assert [r["name"] for r in out] == expected and [r["id"] for r in out] == list(range(1, len(expected) + 1))


def test_exact_quantiles_match_numpy_with_ties_and_groups(spark):
    rng = np.random.default_rng(3)
    groups = {"a": rng.integers(0, 50, 997).astype(float), "b": rng.lognormal(3, 2, 3001), "c": np.array([7.0])}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("a", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 0.95, 0.999, 1.0]
    names = [f"p{i}" for i in range(len(probs))]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"], names, accuracy=500).collect()}
    for g, vals in groups.items():
        for p, n in zip(probs, names):
            assert got[g][n] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)
    assert got["empty"]["p3"] is None


def test_global_quantile_fixture(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 7, 15, 40]], "v double")
    median, p95 = global_exact_quantiles(df, "v", [0.5, 0.95])
    assert median == 3.0
    assert p95 == pytest.approx(32.5)


def test_quantiles_with_null_group_key(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("x", 5.0)], "g string, v double")
    got = {r["g"]: r["m"] for r in exact_quantiles(df, "v", [0.5], ["g"], ["m"]).collect()}
    assert got == {None: 2.0, "x": 5.0}


def test_approx_quantiles_rank_bound(spark):
    vals = list(range(1, 10001))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(4)
    row = approx_quantiles(df, "v", [0.5, 0.9, 0.99], names=["a", "b", "c"], max_rank_error=0.001).first()
    for p, name in [(0.5, "a"), (0.9, "b"), (0.99, "c")]:
        assert abs(row[name] - p * len(vals)) <= max(1, 0.001 * len(vals))


def test_student_t_p_values():
    r = np.array([0.5, 0.5, -0.5703823311308416, -0.24777748217800236])
    n = np.array([3, 4, 31, 31])
    p = t_test_p_values(r, n)
    assert p[0] == pytest.approx(2 / 3, rel=1e-12)
    assert p[1] == pytest.approx(0.5, rel=1e-12)
    assert p[2] == pytest.approx(0.0008074343598524561, rel=1e-9)
    assert p[3] == pytest.approx(0.17896710432420623, rel=1e-9)
    assert math.isnan(t_test_p_values(np.array([0.3]), np.array([2]))[0])


def test_spark_p_values_equal_numpy_series(spark):
    from pyspark.sql import functions as F

    from ledgerlens.functions.stats import correlation_p_value

    cases = [(0.5, 3), (0.5, 4), (-0.5703823311308416, 31), (-0.4942030471732976, 31), (-0.24777748217800236, 31),
             (-0.36150402884426047, 31), (0.01, 1000), (0.9, 5), (1.0, 10), (0.0, 7), (0.3, 2), (None, 10), (0.2, 100001)]
    df = spark.createDataFrame(cases, "r double, n long")
    got = df.select(correlation_p_value(F.col("r"), F.col("n")).alias("p")).collect()
    want = t_test_p_values(np.array([c[0] if c[0] is not None else np.nan for c in cases]), np.array([c[1] for c in cases]))
    for (r, n), row, w in zip(cases, got, want):
        if r is None or n < 3:
            assert row["p"] is None
        else:
            assert row["p"] == pytest.approx(w, rel=1e-9, abs=1e-12), (r, n)


def test_rows_of_a_frequent_key_are_dealt_over_tasks(spark):
    from pyspark.sql import functions as F

    from ledgerlens.operators.joins import frequent_keys, spread_left_join

    rows = [("hot", i) for i in range(600)] + [(f"k{i}", 600 + i) for i in range(400)] + [(None, 1000), (None, 1001), ("missing", 1002)]
    big = spark.createDataFrame(rows, "name string, v long").repartition(4)
    lookup = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i + 2) for i in range(400)], "name string, id long")
    frequent = frequent_keys(big, "name")
    assert [(r["name"], r["copies"] > 2) for r in frequent.collect()] == [("hot", True)]
    adaptive = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = spread_left_join(big, lookup, "name", frequent, "v").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, value in adaptive.items():
            spark.conf.set(k, value)
    assert sorted(r["v"] for r in joined) == list(range(1003))
    assert all(r["id"] == 1 for r in joined if r["name"] == "hot")
    assert {r["id"] for r in joined if r["name"] in (None, "missing")} == {None}
    assert len({r["task"] for r in joined if r["name"] == "hot"}) > 1


def test_unmatched_rows_count_nulls_and_every_repeat(spark):
    from ledgerlens.plans.quality import unmatched_rows

    facts = spark.createDataFrame([("a",), ("a",), ("b",), ("x",), ("x",), (None,)], "name string")
    keys = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "key string")
    assert unmatched_rows(facts, "name", keys, "key").first()["violations"] == 3
    assert unmatched_rows(facts.limit(0), "name", keys, "key").first()["violations"] == 0


@pytest.mark.parametrize("ties", [1, 40])
def test_brackets_are_narrowed_until_few_values_remain(spark, monkeypatch, ties):
    """A coarse sketch leaves thousands of values in each bracket; most of them lie close together."""
    from ledgerlens.operators import quantiles

    rounds = []
    monkeypatch.setattr(quantiles, "materialize", lambda df: rounds.append(df) or materialize(df))
    rng = np.random.default_rng(3)
    values = np.exp(3 * rng.standard_normal(12_000)).round(9 if ties == 1 else 1)
    df = spark.createDataFrame([("a" if i % 3 else "b", float(v)) for i, v in enumerate(values)], "g string, v double")
    probs = [0.0, 0.37, 0.5, 0.999, 1.0]
    long = quantiles.exact_quantiles_long(df, "v", probs, ["g"], accuracy=10, walked=130).collect()
    assert len(rounds) > 1
    for r in long:
        group = [v for i, v in enumerate(values) if ("a" if i % 3 else "b") == r["g"]]
        assert r["quantile"] == pytest.approx(float(np.quantile(group, probs[r["_level"]])), rel=1e-12)


def test_sample_is_the_smallest_priorities_of_each_type(spark):
    from ledgerlens.plans.fraud import sample_per_type

    rows = spark.range(3000).selectExpr("id AS transaction_id", "IF(id % 10 = 0, 'TRANSFER', 'CASH_OUT') AS type", "double(id) AS log_amount")
    sampled = [tuple(r) for r in sample_per_type(rows, n=400, seed=7).collect()]
    hashes = {r[0]: r[1] for r in rows.selectExpr("transaction_id", "xxhash64(7, transaction_id)").collect()}
    cash = sorted((i for i in range(3000) if i % 10), key=hashes.get)[:400]
    assert sorted(i for i, t, _ in sampled if t == "CASH_OUT") == sorted(cash)
    assert sorted(i for i, t, _ in sampled if t == "TRANSFER") == list(range(0, 3000, 10))
    assert sample_per_type(rows.limit(0), n=5).collect() == []
