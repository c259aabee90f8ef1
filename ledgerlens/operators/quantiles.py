"""Exact interpolated quantiles that scale, and approximate ones with a rank bound.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task's memory, which fails when one group holds a large share of a very large
table. :func:`exact_quantiles` instead:

1. brackets each requested level with ``percentile_approx`` (whose rank error
   is at most n / accuracy), one small row per (group, level);
2. counts, per bracket, the values below it, and keeps only the distinct values
   inside it with their multiplicity (about 4 n / accuracy + 6 per bracket);
3. narrows a bracket with too many candidates for one task: splits it into pieces, and keeps
   those that hold the sought ranks, by the pieces' counts, until few values remain;
4. walks these in order with a window to find the two neighbours of
   position 1 + p (n - 1), and interpolates between them.

A bracket that misses its target rank (it cannot, given the sketch's bound)
makes the query fail rather than return a wrong value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import bounded_broadcast, materialize

DEFAULT_ACCURACY = 100_000
#: Distinct values that one task may walk through, about.
WALKED = 1_000_000
#: Pieces that a bracket with more is split into.
PIECES = 64


def _level_names(probs: Sequence[float], names: Sequence[str] | None) -> list[str]:
    if names is None:
        return [f"q_{p}" for p in probs]
    if len(names) != len(probs):
        raise ValueError("one name per probability is required")
    return list(names)


def _narrowed(candidates: DataFrame, sought: DataFrame, walked: int) -> DataFrame:
    """Of each bracket only pieces around the sought ranks, with at most about ``walked`` distinct values each.

    :param candidates: ``_bid``, ``_v`` (distinct), ``_m`` (its rows) and ``_below`` (rows below the bracket's candidates).
    :param sought: a row for each ``_bid`` with ``_rank_lo`` and ``_rank_hi``.
    """
    shares, before = [k / PIECES for k in range(1, PIECES)], Window.partitionBy("_bid").orderBy("_piece").rowsBetween(Window.unboundedPreceding, 0)
    kept, walked = materialize(candidates), max(walked, 2 * PIECES)  # pieces can't get smaller than one value
    while (kept.groupBy("_bid").count().agg(F.max("count")).first()[0] or 0) > walked:
        cuts = kept.groupBy("_bid").agg(F.percentile_approx("_v", shares, 10 * PIECES).alias("_cuts"))
        split = kept.join(cuts, "_bid").withColumn("_piece", F.size(F.filter("_cuts", lambda c: c < F.col("_v")))).drop("_cuts")
        pieces = split.groupBy("_bid", "_piece").agg(F.sum("_m").alias("_rows"), F.first("_below").alias("_start"))
        upto = pieces.withColumn("_upto", F.col("_start") + F.sum("_rows").over(before)).join(sought, "_bid")
        holding = upto.where((F.col("_upto") >= F.col("_rank_lo")) & (F.col("_upto") - F.col("_rows") < F.col("_rank_hi")))
        first = F.min(F.col("_upto") - F.col("_rows")).over(Window.partitionBy("_bid"))
        kept = materialize(split.drop("_below").join(holding.select("_bid", "_piece", first.alias("_below")), ["_bid", "_piece"]).select(*candidates.columns))
    return kept


def exact_quantiles_long(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    walked: int = WALKED,
) -> DataFrame:
    """Exact quantiles in long form: ``group_cols..., _level (int), _n, quantile``.

    One row per group and level; ``quantile`` is null for a group with no
    non-null value (such a group still appears if it has rows).
    """
    if not probs:
        raise ValueError("at least one probability is required")
    for p in probs:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {p} outside [0, 1]")
    group_cols = list(group_cols)
    v = F.col(value) if isinstance(value, str) else value
    base = df.select(*group_cols, v.cast("double").alias("_v"))

    # The sketch answers level q with a value whose rank is within eps*n of
    # ceil(q*n); the targets sit within 2 positions of p*n. A margin m around p
    # is therefore wide enough once m*n >= 2*eps*n + 3. Ask for a ladder of
    # margins and let each group pick the narrowest sufficient one.
    eps = 1.0 / accuracy
    ladder = []
    m = 3.0 * eps
    while m < 1.0:
        ladder.append(m)
        m *= 2.0
    levels_asked = []
    for p in probs:
        for m in ladder:
            levels_asked += [max(0.0, p - m), min(1.0, p + m)]
    sketch = base.groupBy(*group_cols).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", levels_asked, accuracy).alias("_approx"),
    )
    n = F.col("_n").cast("double")
    need = F.lit(2.0 * eps) * n + F.lit(3.0)

    def bound(level: int, side: int) -> F.Column:
        expr = None
        for j, m in enumerate(ladder):
            value = F.col("_approx")[(level * len(ladder) + j) * 2 + side]
            expr = F.when(F.lit(m) * n >= need, value) if expr is None else expr.when(F.lit(m) * n >= need, value)
        fallback = F.lit(float("-inf") if side == 0 else float("inf"))
        return expr.otherwise(fallback) if expr is not None else fallback

    levels = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("level"),
                    F.lit(float(p)).alias("p"),
                    bound(i, 0).alias("lo"),
                    bound(i, 1).alias("hi"),
                )
                for i, p in enumerate(probs)
            ]
        )
    )
    brackets = sketch.select(*group_cols, "_n", levels.alias("_b")).select(
        *group_cols,
        "_n",
        F.col("_b.level").alias("_level"),
        F.col("_b.p").alias("_p"),
        F.col("_b.lo").alias("_lo"),
        F.col("_b.hi").alias("_hi"),
    )
    # Positions (1-based) of the two neighbours around 1 + p(n - 1).
    pos = F.col("_p") * (F.col("_n") - 1).cast("double")
    brackets = (
        brackets.withColumn("_rank_lo", (F.floor(pos) + 1).cast("long"))
        .withColumn("_frac", pos - F.floor(pos))
        .withColumn("_rank_hi", F.least(F.col("_rank_lo") + 1, F.col("_n")))
        .withColumn("_bid", F.monotonically_increasing_id())
    )
    # One row per (group, level); materialised so the ids are fixed.
    brackets, _ = bounded_broadcast(brackets)

    live = brackets.where(F.col("_n") > 0).select(*[F.col(g).alias(f"_g_{g}") for g in group_cols], "_bid", "_lo", "_hi")
    values = base.where(F.col("_v").isNotNull())
    if group_cols:
        # Null-safe: a null group value forms its own group.
        cond = [values[g].eqNullSafe(live[f"_g_{g}"]) for g in group_cols]
        joined = values.join(live, cond).select("_bid", "_v", "_lo", "_hi")
    else:
        # A global quantile has one bracket per level: inline them as literals.
        spans = [
            F.struct(F.lit(r["_bid"]).alias("_bid"), F.lit(r["_lo"]).alias("_lo"), F.lit(r["_hi"]).alias("_hi"))
            for r in live.collect()
        ]
        if not spans:
            joined = values.select(F.lit(0).cast("long").alias("_bid"), "_v", F.col("_v").alias("_lo"), F.col("_v").alias("_hi")).where(F.lit(False))
        else:
            joined = values.select("_v", F.explode(F.array(*spans)).alias("_s")).select(
                "_s._bid", "_v", "_s._lo", "_s._hi"
            )
    below = joined.groupBy("_bid").agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    candidates = (
        joined.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        .groupBy("_bid", "_v")
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    walk = Window.partitionBy("_bid").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    candidates, sought = candidates.join(below, "_bid"), brackets.select("_bid", "_rank_lo", "_rank_hi")
    # The sketch bounds how many values a bracket can hold.
    if 24 * eps * (brackets.agg(F.max("_n")).first()[0] or 0) + 6 > walked:
        candidates = _narrowed(candidates, sought, walked)
    ranked = (
        candidates.join(sought, "_bid")
        .withColumn("_cum", F.col("_below") + F.sum("_m").over(walk))
    )
    picked = ranked.groupBy("_bid").agg(
        F.min(F.when(F.col("_cum") >= F.col("_rank_lo"), F.col("_v"))).alias("_at_lo"),
        F.min(F.when(F.col("_cum") >= F.col("_rank_hi"), F.col("_v"))).alias("_at_hi"),
        F.first("_below").alias("_below_any"),
    )
    result = brackets.join(picked, "_bid", "left")
    found = (
        F.col("_at_lo").isNotNull()
        & F.col("_at_hi").isNotNull()
        & (F.col("_below_any") < F.col("_rank_lo"))
    )
    interpolated = F.col("_at_lo") + F.col("_frac") * (F.col("_at_hi") - F.col("_at_lo"))
    quantile = (
        F.when(F.col("_n") == 0, F.lit(None).cast("double"))
        .when(found, interpolated)
        .otherwise(F.raise_error(F.lit("quantile bracket missed its target rank")).cast("double"))
    )
    return result.select(*group_cols, F.col("_level"), "_n", quantile.alias("quantile"))


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact quantiles, one row per group with one column per level.

    The value at position 1 + p(n - 1) among the n non-null values sorted
    ascending, interpolating linearly between neighbours (as SQL
    ``quantile_cont`` and NumPy's default do). Also returns ``_n``, the count
    of non-null values.
    """
    names = _level_names(probs, names)
    long = exact_quantiles_long(df, value, probs, group_cols, accuracy)
    group_cols = list(group_cols)
    cols = [F.max(F.when(F.col("_level") == i, F.col("quantile"))).alias(name) for i, name in enumerate(names)]
    if group_cols:
        return long.groupBy(*group_cols).agg(F.max("_n").alias("_n"), *cols)
    return long.agg(F.max("_n").alias("_n"), *cols)


def global_exact_quantiles(
    df: DataFrame, value: str | Column, probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY
) -> list[float | None]:
    """Exact quantiles over all rows, returned to the driver as a few scalars
    (one per level), for use as literals in later plans."""
    row = exact_quantiles(df, value, probs, (), [f"_q{i}" for i in range(len(probs))], accuracy).first()
    return [row[f"_q{i}"] for i in range(len(probs))]


def approx_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    names: Sequence[str] | None = None,
    max_rank_error: float = 0.001,
) -> DataFrame:
    """Approximate quantiles from a mergeable sketch in one aggregation pass.

    Each result is a value present in the data whose rank lies within
    ``max_rank_error`` x n of p x n (the sketch's accuracy is set from it, with
    a safety factor of 10).
    """
    names = _level_names(probs, names)
    v = F.col(value) if isinstance(value, str) else value
    accuracy = int(10.0 / max_rank_error)
    approx = F.percentile_approx(v.cast("double"), list(probs), accuracy)
    agg = df.groupBy(*group_cols) if group_cols else df.groupBy()
    out = agg.agg(approx.alias("_q"))
    return out.select(*group_cols, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
