"""Repair the roles of chat turns at minimum cost and render the conversation.

A legal conversation may open with the system and then alternates, user first. For each
turn the repair keeps or changes its role, merges it into the turn before, or puts an empty
turn in front. Costs of stretches of turns combine like matrices, so a long conversation is
repaired in parts that agree on the role at which they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.scratch import Scratch

ROLES = ("system", "user", "assistant")
START = 3
#: Roles that may follow each role, and the start.
LEGAL = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 0.5
#: Turns of a conversation that one part holds, at most.
PART_TURNS = 1024
BORDER = ("part", "parts", "before", "after", "repair_cost")


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """Cost of going from one role to the next, and the role to insert between them (-1: none)."""
    cost, insert = np.full((4, 3), np.inf), np.full((4, 3), -1)
    for before in range(4):
        for after in range(3):
            if after in LEGAL[before]:
                cost[before, after] = 0
            elif after == before:
                cost[before, after] = MERGE
            else:
                for between in LEGAL[before]:
                    if after in LEGAL[between]:
                        cost[before, after], insert[before, after] = INSERT, between
    return cost, insert


STEP_COST, STEP_INSERT = _steps()


def _role_costs(role: str | None) -> np.ndarray:
    """Cost of taking a turn as each role; naming an unknown role costs little."""
    known = (role or "").strip().lower()
    return np.array([0.0 if known == r else RELABEL if known in ROLES else NAME for r in ROLES])


def part_costs(roles: list[str | None]) -> np.ndarray:
    """Least cost of a stretch of turns by the role before it and the role it ends with."""
    total = np.full((4, 4), np.inf)
    np.fill_diagonal(total, 0)
    for role in roles:
        step = total[:, :, None] + STEP_COST[None]
        total = np.concatenate([step.min(axis=1) + _role_costs(role), np.full((4, 1), np.inf)], axis=1)
    return total


def repair(roles: list[str | None], before: int, last: int) -> list[tuple[int, int, bool]]:
    """The cheapest repair of a stretch between two given roles: for each turn its role, the role inserted before it (-1: none), whether it is merged."""
    costs, choices = np.full(4, np.inf), []
    costs[before] = 0
    for role in roles:
        step = costs[:, None] + STEP_COST
        choices.append(step.argmin(axis=0))
        costs = np.append(step.min(axis=0) + _role_costs(role), np.inf)
    out, now = [], last
    for chosen in reversed(choices):
        previous = int(chosen[now])
        insert = int(STEP_INSERT[previous, now])
        out.append((now, insert, previous == now))
        now = previous
    return out[::-1]


def meet(parts: list[list[float]]) -> tuple[float, list[tuple[int, int]]]:
    """The least cost of a whole conversation, and for each of its parts the role before it and its last role."""
    matrices = [np.array(p).reshape(4, 4) for p in parts]
    reached, choices = np.array([np.inf, np.inf, np.inf, 0.0]), []
    for m in matrices:
        choices.append((reached[:, None] + m).argmin(axis=0))
        reached = (reached[:, None] + m).min(axis=0)
    # a conversation may not end with the system
    last = 1 + int(reached[1:3].argmin()) if np.isfinite(reached[1:3]).any() else int(reached.argmin())
    cost, ends = float(reached[last]), []
    for chosen in reversed(choices):
        ends.append((int(chosen[last]), last))
        last = ends[-1][0]
    return cost, ends[::-1]


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows with their place among those of the same conversation in this task, from 0."""
    last, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        runs = pc.run_end_encode(batch.column(0))
        ends = runs.run_ends.to_numpy()
        starts = np.append(0, ends[:-1])
        place = np.arange(batch.num_rows) - np.repeat(starts, ends - starts)
        if last == (runs.values[0].as_py(),):
            place[: ends[0]] += seen
        last, seen = (runs.values[-1].as_py(),), int(place[-1]) + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place, pa.int64())], [*batch.schema.names, "place"])


def _in_parts(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """The distinct turns with their ``place`` in the conversation and the ``block`` of places they fall in.

    Rows are sorted over all tasks, so a conversation of any length is spread over several, whatever its turn numbers.
    """
    columns = ["conv_id", "turn", "role", "text"]
    order = [F.col(c).asc_nulls_last() for c in columns]
    turns = turns.select(*columns).distinct().repartitionByRange(*order).sortWithinPartitions(*order)
    schema = ", ".join(f"{name} {kind}" for name, kind in [*turns.dtypes, ("place", "bigint")])
    turns = scratch.save(turns.mapInArrow(_placed, schema).withColumn("task", F.spark_partition_id()), "turns")

    # only the first conversation of a task can have begun in an earlier one: at most a row for each task
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    held = turns.groupBy("conv_id", "task").agg(F.count("*").alias("n")).withColumn("before", F.sum("n").over(earlier))
    begun = held.filter("before > 0").select(F.col("conv_id").alias("begun"), F.col("task").alias("later"), "before")
    same = (F.col("task") == F.col("later")) & F.col("conv_id").eqNullSafe(F.col("begun"))
    place = F.col("place") + F.coalesce("before", F.lit(0))
    joined = turns.join(F.broadcast(begun), same, "left").select("conv_id", place.alias("place"), "role", "text")
    return joined.withColumn("block", F.floor(F.col("place") / PART_TURNS).cast("bigint"))


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Roles at which the parts of each conversation meet."""
    for batch in batches:
        rows = []
        for conv_id, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            cost, ends = meet([p["costs"] for p in parts])
            rows += [(conv_id, p["block"], k, len(parts), *end, cost) for k, (p, end) in enumerate(zip(parts, ends, strict=True))]
        types = [batch.schema.field(0).type, pa.int64(), *[pa.int32()] * 4, pa.float64()]
        columns = zip(*rows, strict=True) if rows else [()] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "block", *BORDER])


def _rendered(turns: list[tuple[str, int, int, bool]], first: bool, final: bool) -> str:
    pieces = []
    for text, role, insert, merged in turns:
        text = text.replace("<|", "<\\|")  # or a text could pass for a turn of its own
        if merged:
            pieces.append("\n" + text)
            continue
        for name, content in ([(ROLES[insert], "")] if insert >= 0 else []) + [(ROLES[role], text)]:
            pieces.append(("" if first else "<|end|>\n") + f"<|{name}|>\n{content}")
            first = False
    return "".join(pieces) + ("<|end|>\n" if final else "")


def format_chats(turns: DataFrame) -> DataFrame:
    """Repaired and rendered conversations.

    Turns are put in order and cut into parts by their place. The first pass looks at roles alone and finds the roles at which parts meet; the second brings the
    texts of each part together, once, and renders them.

    :param turns: ``conv_id``, ``turn``, ``role`` and ``text``. Exactly repeated rows count once. Turns go by
        number, nulls last, ties by role and text; a null text is empty; null ids are one conversation.
    :return: a row for each part of a conversation, ``part`` from 0 (usually the only one): ``turns``,
        ``repair_cost`` of the whole conversation, ``roles`` after repair and ``rendered``. Texts of parts
        join to the whole conversation. Where a text holds ``<|``, which begins a mark, a backslash parts the two.
    """
    scratch = Scratch(turns.sparkSession, "chats")
    id_type = dict(turns.dtypes)["conv_id"]
    turns = _in_parts(turns, scratch)

    @F.pandas_udf("array<double>")
    def costs(roles: pd.Series) -> pd.Series:
        return pd.Series([part_costs(list(r)).ravel() for r in roles])

    roles = turns.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct("place", "role"))).alias("turns"))
    parts = roles.select("conv_id", F.struct("block", costs("turns.role").alias("costs")).alias("part"))
    parts = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    schema = f"conv_id {id_type}, block bigint, part int, parts int, before int, after int, repair_cost double"
    borders = scratch.save(parts.mapInArrow(_borders, schema), "borders")

    both = turns.select("conv_id", "block", F.struct("place", "role", "text").alias("turn")).unionByName(
        borders.select("conv_id", "block", F.struct(*BORDER).alias("border")), allowMissingColumns=True
    )
    whole = both.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list("turn")).alias("turns"), F.max("border").alias("border"))

    @F.pandas_udf("roles array<string>, rendered string")
    def render(roles: pd.Series, texts: pd.Series, border: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for own, text, part, parts, before, after in zip(roles, texts, *(border[c] for c in BORDER[:4]), strict=True):
            done = repair(list(own), before, after)
            pieces = [(t or "", *d) for t, d in zip(text, done, strict=True)]
            rows.append(([ROLES[r] for r, _, _ in done], _rendered(pieces, part == 0, part == parts - 1)))
        return pd.DataFrame(rows, columns=["roles", "rendered"])

    done = whole.withColumn("done", render("turns.role", "turns.text", "border"))
    return done.select("conv_id", "border.part", F.size("turns").alias("turns"), "border.repair_cost", "done.roles", "done.rendered")
