"""Looking back along an order that is dealt over many tasks, against plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.ordered import average_ranks, running_totals, with_previous


@pytest.fixture(scope="module")
def rows():
    """One key on half of the rows, many ties and a few nulls."""
    rng = random.Random(5)
    return [(i, rng.choice(["hot", "hot", "hot", f"k{rng.randrange(40)}"]), float(rng.randrange(30))) for i in range(600)]


def test_previous_row_across_tasks(spark, rows):
    df = spark.createDataFrame(rows, "id long, key string, v double").repartition(7)
    found = {r["id"]: r["previous"] and r["previous"]["id"] for r in with_previous(df, ["key", "v", "id"], ["id"]).collect()}
    order = [r[0] for r in sorted(rows, key=lambda r: (r[1], r[2], r[0]))]
    assert found == dict(zip(order, [None, *order]))


def test_nothing_comes_before_nothing(spark):
    empty = spark.createDataFrame([], "id long, key string")
    assert with_previous(empty, ["id"], ["key"]).columns == ["id", "key", "previous"]
    assert with_previous(empty, ["id"], ["key"]).collect() == []
    assert running_totals(empty, "key", F.col("id").asc(), {"total": "id"}).collect() == []


def test_running_totals_across_tasks(spark, rows):
    df = spark.createDataFrame([*rows, (999, None, 1.0)], "id long, key string, v double").repartition(7)
    found = {r["id"]: r["total"] for r in running_totals(df, "key", F.col("id").desc(), {"total": "v"}).collect()}
    assert found == {i: sum(v for j, k, v in rows if k == key and j >= i) for i, key, _ in rows}


def test_equal_values_share_their_mean_rank(spark, rows):
    df = spark.createDataFrame([*rows, (999, "hot", None)], "id long, key string, v double").withColumn("w", -F.col("id")).repartition(7)
    found = {r["id"]: (r["rv"], r["rw"]) for r in average_ranks(df, "key", {"rv": "v", "rw": "w"}).collect()}
    expected = {}
    for i, key, v in rows:
        others = [(x, j) for j, k, x in rows if k == key]
        below, ties = sum(x < v for x, _ in others), sum(x == v for x, _ in others)
        expected[i] = (below + (ties + 1) / 2, sum(j >= i for _, j in others))
    assert found == expected
