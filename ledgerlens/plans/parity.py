"""Whether two tables hold the same rows, repeats and rounding allowed for."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import materialize
from ledgerlens.plans.load import VIEW_NAMES


def _without_partner(left: np.ndarray, right: np.ndarray, tolerance: float) -> tuple[int, int]:
    """Rows on each side that are close to no free row of the other; rows go by their first number."""
    left, right = (side[np.lexsort(side.T[::-1])] for side in (left, right))
    free = list(range(len(right)))
    for row in left:
        for place, other in enumerate(free):
            if np.isclose(right[other], row, rtol=tolerance, atol=0, equal_nan=True).all():
                del free[place]
                break
            if right[other][0] > row[0] + abs(row[0]) * tolerance * 2:
                break
    return len(left) - len(right) + len(free), len(free)


def compare_rows(left: DataFrame, right: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """One row: ``left_rows``, ``right_rows``, and the rows ``only_left`` and ``only_right``.

    Rows are equal if all columns are, nulls being equal and doubles close within ``tolerance`` times their size. Each row has
    at most one partner. Equal rows cancel out by counting. What is left, rows that differ at least in
    rounding, is matched among rows that agree in all other columns, so these should hold a key.
    """
    doubles = [c for c, kind in left.dtypes if kind == "double"]
    keys = [c for c in left.columns if c not in doubles]
    right = right.select(*[F.col(c).cast(kind).alias(c) for c, kind in left.dtypes])
    sides = left.select("*", F.lit(1).alias("_side")).unionByName(right.select("*", F.lit(-1).alias("_side")))
    counted = materialize(sides.groupBy(*left.columns).agg(F.count_if(F.col("_side") > 0).alias("_l"), F.count_if(F.col("_side") < 0).alias("_r")))
    rows = counted.agg(F.coalesce(F.sum("_l"), F.lit(0)).alias("left_rows"), F.coalesce(F.sum("_r"), F.lit(0)).alias("right_rows"))
    over = counted.withColumn("_more", F.col("_l") - F.col("_r")).where("_more <> 0")
    if not doubles:
        alone = over.select(F.greatest("_more", F.lit(0)).alias("only_left"), F.greatest(-F.col("_more"), F.lit(0)).alias("only_right"))
    else:

        def match(group: pd.DataFrame) -> pd.DataFrame:
            repeated = group.loc[group.index.repeat(group["_more"].abs())]
            numbers = repeated[doubles].to_numpy(float)
            return pd.DataFrame([_without_partner(numbers[repeated["_more"] > 0], numbers[repeated["_more"] < 0], tolerance)], columns=["only_left", "only_right"])

        alone = over.groupBy(*keys).applyInPandas(match, "only_left bigint, only_right bigint")
    sums = alone.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("only_left", "only_right")])
    return rows.join(sums)  # one row each


def view_parity(views: dict[str, DataFrame], analyses: dict[str, DataFrame]) -> DataFrame:
    """Each warehouse view held against the analysis of the same name over the ledger.

    :return: ``view_name``, ``view_rows``, ``ledger_rows``, ``only_in_view`` and ``only_in_ledger``; the last two are 0 for a correct warehouse.
    """
    columns = ["view_rows", "ledger_rows", "only_in_view", "only_in_ledger"]
    parts = [compare_rows(views[name], analyses[name]).toDF(*columns).select(F.lit(name).alias("view_name"), *columns) for name in VIEW_NAMES]
    return reduce(DataFrame.unionByName, parts)
