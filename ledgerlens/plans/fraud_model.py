"""A fraud score learned from an earlier period.

Each transaction falls into a cell: its pattern (type, whether it emptied the sender exactly, whether it withdraws the
amount of a recent transfer), its size and its hour. There are at most some ten thousand cells however long the log is,
so Spark counts transactions and frauds for each, and a logistic regression is fitted to these counts. Counts are
exact and sorted, so the same log gives the same model.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import hour_of_day, is_true, sim_day
from ledgerlens.plans.flows import latest_transfers
from ledgerlens.schemas import TRANSACTION_TYPES

#: The last simulated day that the model learns from.
LAST_LEARNED_DAY = 18
FEATURES = ["pattern", "size", "hour"]
#: Half powers of ten that amounts are told apart by; larger ones count as the largest.
LARGEST_SIZE = 20


def with_cells(ledger: DataFrame) -> DataFrame:
    """``transaction_id``, ``step``, ``is_fraud`` and the features as text. Labels play no part in the features, nor do later transactions."""
    echoes = latest_transfers(ledger).select("amount", "step", F.lit("CASH_OUT").alias("type"), F.lit(True).alias("_echo"))
    emptied = is_true((F.col("new_balance_org") == 0) & (F.col("amount") > 0) & (F.abs("balance_drain") <= 1))
    kind = F.when(F.col("type").isin(TRANSACTION_TYPES), F.col("type")).otherwise(F.lit("other"))
    pattern = F.concat_ws(" ", kind, F.when(emptied, F.lit("emptied")), F.when(is_true("_echo"), F.lit("echo")))
    size = F.least(F.floor(2 * F.log10(F.greatest(F.col("amount"), F.lit(0.0)) + 1)), F.lit(LARGEST_SIZE))
    return ledger.join(echoes, ["amount", "step", "type"], "left").select(
        "transaction_id",
        "step",
        "is_fraud",
        pattern.alias("pattern"),
        F.coalesce(size.cast("string"), F.lit("none")).alias("size"),
        F.coalesce(hour_of_day("step").cast("string"), F.lit("none")).alias("hour"),
    )


def _fit(levels: np.ndarray, rows: np.ndarray, frauds: np.ndarray, ridge: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression on counts, by Newton's method. The first column of ``levels`` is the constant and isn't shrunk."""
    weights, penalty = np.zeros(levels.shape[1]), np.full(levels.shape[1], ridge)
    penalty[0] = 1e-6
    weights[0] = np.log(frauds.sum() / (rows.sum() - frauds.sum()))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(levels @ weights, -30, 30)))
        gradient = levels.T @ (frauds - rows * p) - penalty * weights
        curvature = (levels * (rows * p * (1 - p))[:, None]).T @ levels + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        weights += step * min(1.0, 4.0 / max(np.abs(step).max(), 1e-300))
        if np.abs(step).max() < 1e-10:
            break
    return weights


def learn(cells: DataFrame, last_day: int = LAST_LEARNED_DAY) -> DataFrame:
    """The model: a weight for each ``feature`` and ``value``, and the constant under the feature ``constant``.

    Fails if the period has no fraud, or nothing else. Rows without a label teach nothing.

    :param cells: of :func:`with_cells`.
    """
    known = cells.where((sim_day("step") <= last_day) & F.col("is_fraud").isNotNull())
    counts = known.groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_fraud").alias("frauds"))
    found = sorted(tuple(r) for r in counts.collect())  # bounded by the number of cells
    rows, frauds = (np.array([r[i] for r in found], dtype=float) for i in (-2, -1))
    if not 0 < frauds.sum() < rows.sum():
        raise ValueError(f"days 1 to {last_day} must hold both fraud and other transactions to learn from")
    names = [("constant", "")] + sorted({(f, r[i]) for r in found for i, f in enumerate(FEATURES)})
    place = {name: i for i, name in enumerate(names)}
    levels = np.zeros((len(found), len(names)))
    levels[:, 0] = 1
    for i, feature in enumerate(FEATURES):
        levels[np.arange(len(found)), [place[feature, r[i]] for r in found]] = 1
    weights = _fit(levels, rows, frauds)
    model = [(*name, float(w)) for name, w in zip(names, weights)]
    return cells.sparkSession.createDataFrame(model, "feature string, value string, weight double").coalesce(1)


def score(cells: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``score``, from 0 to 1: how likely a transaction is fraud. What the model hasn't seen weighs nothing."""
    weights = {(r["feature"], r["value"]): r["weight"] for r in model.collect()}  # one for each value of a feature

    def weight(feature: str) -> Column:
        known = [F.lit(x) for (f, value), w in sorted(weights.items()) if f == feature for x in (value, w)]
        return F.coalesce(F.create_map(*known)[F.col(feature)], F.lit(0.0))

    total = sum((weight(f) for f in FEATURES), F.lit(weights["constant", ""]))
    return cells.withColumn("score", 1 / (1 + F.exp(-total)))


def ranking_quality(scored: DataFrame) -> DataFrame:
    """How often a fraud scores higher than another transaction, ties counting half: ``frauds``, ``others`` and ``quality`` (null without either).

    Scores are counted first; there are no more of them than cells.
    """
    fraud = is_true("is_fraud")
    counts = scored.groupBy("score").agg(F.count_if(fraud).alias("_f"), F.count_if(~fraud).alias("_o"))
    below = F.sum("_o").over(Window.orderBy("score").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_o") / 2
    totals = counts.withColumn("_won", F.col("_f") * below).agg(F.sum("_f").alias("frauds"), F.sum("_o").alias("others"), F.sum("_won").alias("_won"))
    return totals.select("frauds", "others", F.try_divide("_won", F.col("frauds") * F.col("others")).alias("quality"))


def fraud_model(ledger: DataFrame, folder: str, last_day: int = LAST_LEARNED_DAY) -> DataFrame:
    """Learn from the days up to ``last_day`` and score every later transaction: ``transaction_id`` and ``score``.

    Writes the model to ``<folder>/model``, for :func:`score`, the scores to ``<folder>/scores`` and their quality to ``<folder>/quality``.

    :param ledger: numbered ledger rows. They are read several times, so they should be a written table.
    """
    spark, cells = ledger.sparkSession, with_cells(ledger)
    learn(cells, last_day).write.parquet(f"{folder}/model")
    later = score(cells.where(sim_day("step") > last_day), spark.read.parquet(f"{folder}/model"))
    later.select("transaction_id", "score", "is_fraud").write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    ranking_quality(scored).write.parquet(f"{folder}/quality")
    return scored.select("transaction_id", "score")
