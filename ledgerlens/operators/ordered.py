"""Looking back along an order without a window over all rows or over a whole hot key.

Rows are sorted over many tasks and written once. Each task works on its own stretch of the order, and what it
needs from the stretches before is one small row for each of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.numbering import sorted_over_tasks


def with_previous(rows: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` of the row before in the order of all rows; null for the first row.

    One key on a third of the rows is dealt over tasks like any others. Rows that are equal in ``order`` follow one another in any order.
    """
    tagged = sorted_over_tasks(rows, [F.col(c).asc() for c in order])
    carried = F.struct(*columns)
    ends = {r["_part"]: r["last"] for r in tagged.groupBy("_part").agg(F.max_by(carried, "_pos").alias("last")).collect()}  # a row for each task
    parts = sorted(ends)
    before = tagged.sparkSession.createDataFrame(
        [(part, ends[last]) for last, part in zip(parts, parts[1:])],
        f"_part int, _carried {tagged.select(carried.alias('c')).schema['c'].dataType.simpleString()}",
    )
    in_part = F.lag(carried).over(Window.partitionBy("_part").orderBy("_pos"))
    return (
        tagged.withColumn("_lag", in_part)
        .join(F.broadcast(before), "_part", "left")
        .withColumn("previous", F.when(F.col("_pos") == 0, F.col("_carried")).otherwise(F.col("_lag")))
        .select(*rows.columns, "previous")
    )


def running_totals(rows: DataFrame, group: str, order: Column, totals: dict[str, str]) -> DataFrame:
    """Add running totals within each group, the row itself included.

    :param rows: at most one row for each group and place in ``order``; rows without a group are left out.
    :param totals: the new columns, each with the column that it sums up.
    """
    tagged = sorted_over_tasks(rows.where(F.col(group).isNotNull()), [F.col(group).asc(), order])
    so_far = Window.partitionBy("_part", group).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = tagged.groupBy("_part", group).agg(*[F.sum(c).alias(f"_all_{name}") for name, c in totals.items()])
    carried = stretches.select("_part", group, *[F.coalesce(F.sum(f"_all_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}") for name in totals])
    summed = tagged.withColumns({name: F.sum(c).over(so_far) for name, c in totals.items()}).join(carried, ["_part", group])
    return summed.select(*rows.columns, *[(F.col(name) + F.col(f"_before_{name}")).alias(name) for name in totals])


def average_ranks(rows: DataFrame, group: str, ranks: dict[str, str]) -> DataFrame:
    """Add ranks within each group, equal values sharing the mean of their places.

    Values are counted before they are sorted, so many ties make the work smaller. All columns are sorted in one go.

    :param ranks: the new columns, each with the number that it ranks. Rows where one of these is null are left out.
    """
    complete = rows.dropna(subset=[group, *ranks.values()])
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(c).cast("double").alias("value")) for name, c in ranks.items()]))
    counts = complete.select(group, values.alias("v")).groupBy(F.struct(group, "v.name").alias("ranking"), "v.value").agg(F.count(F.lit(1)).alias("ties"))
    places = running_totals(counts, "ranking", F.col("value").asc(), {"upto": "ties"})
    rank = F.col("upto") - (F.col("ties") - 1) / 2

    def ranked(found: DataFrame, name: str) -> DataFrame:
        place = places.where(F.col("ranking.name") == name).select(F.col(f"ranking.{group}").alias("_group"), F.col("value").alias("_value"), rank.alias(name))
        return found.join(place, (F.col(group) == F.col("_group")) & (F.col(ranks[name]) == F.col("_value"))).drop("_group", "_value")

    return reduce(ranked, ranks, complete)
