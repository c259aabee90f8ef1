"""Best-fit packing of tokenised documents into sequences of a fixed length.

The packing is planned on the histogram of piece lengths, which has at most as many
entries as a sequence has tokens, so the plan's cost doesn't depend on the corpus:

1. Linear grouping: large lengths are cut into groups of equally many pieces, and each
   piece counts as long as the longest of its group.
2. Configurations of these few sizes are chosen, fullest first, and each is used as often
   as its groups last.
3. Actual lengths take the places of the rounded ones.
4. Small pieces go best-fit into the gaps, then into sequences of their own.

Each task numbers its pieces of each length while it tokenises. With the tasks' counts this gives a
piece's rank among all of its length, and the plan says where each rank goes; token ids stay where they were written.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import tokenizer_on_workers
from ledgerlens.llm.words import in_small_batches, text_slices
from ledgerlens.scratch import Scratch

GROUPS = 1000
#: Pieces above this share of a sequence are large; at most three of them fit in one.
LARGE = 0.25


@dataclass
class PackingPlan:
    """Where pieces go: of each length, the ranks from ``rank`` on take one place in each of as many
    sequences, starting with ``sequence``, at ``offset``. Sorted by length, then rank."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset for pieces given by length and rank."""
        step = np.int64(1) << 44
        at = np.searchsorted(self.length * step + self.rank, length * step + rank, "right") - 1
        return self.sequence[at] + rank - self.rank[at], self.offset[at]


def _configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> Iterator[tuple[list[int], int]]:
    """Groups that share a sequence, and how often: always the fullest set around the largest group left."""
    counts = counts.copy()
    while counts.any():
        first = int(np.flatnonzero(counts).max())
        counts[first] -= 1
        room = capacity - sizes[first]
        best, filled = [first], 0
        left = np.flatnonzero((counts > 0) & (sizes <= room))
        if len(left):
            best, filled = [first, int(left[-1])], sizes[left[-1]]
            pairs = sizes[left][:, None] + sizes[left][None]
            pairs[pairs > room] = 0
            lone = np.flatnonzero(counts[left] == 1)
            pairs[lone, lone] = 0
            if pairs.max() > filled:
                i, j = np.unravel_index(int(pairs.argmax()), pairs.shape)
                best = [first, int(left[i]), int(left[j])]
        counts[first] += 1
        each = np.bincount(best, minlength=len(sizes))
        times = int((counts[each > 0] // each[each > 0]).min())
        counts -= times * each
        yield best, times


def plan_packing(counts: np.ndarray, capacity: int) -> PackingPlan:
    """Plan for ``counts[n]`` pieces of each length n up to ``capacity``."""
    used = np.zeros(capacity + 1, np.int64)
    places: list[tuple[int, int, int, int]] = []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free tokens: first sequence, how many
    sequences = 0

    def put(length: int, times: int, sequence: int, offset: int) -> None:
        places.append((length, int(used[length]), sequence, offset))
        used[length] += times

    large = np.arange(int(capacity * LARGE) + 1, capacity + 1)
    large = large[counts[large] > 0]
    if len(large):
        total = counts[large].sum()
        group = ((np.cumsum(counts[large]) - 1) * GROUPS) // total
        _, last = np.unique(group[::-1], return_index=True)
        ends = len(large) - np.sort(last)[::-1]
        sizes = large[ends - 1]
        runs = [[[int(n), int(counts[n])] for n in part] for part in np.split(large, ends[:-1])]
        amounts = np.array([sum(c for _, c in r) for r in runs])
        for members, times in _configurations(sizes, amounts, capacity):
            while times:
                taken = []
                for k, g in enumerate(members):  # the longest left; a group that comes again shares them out
                    length, count = runs[g].pop()
                    share = -(-count // (1 + members[k + 1 :].count(g)))
                    taken.append((length, share))
                    if count > share:
                        runs[g].append([length, count - share])
                some = min(times, *(c for _, c in taken))
                offset = 0
                for (length, count), g in sorted(zip(taken, members, strict=True), reverse=True):
                    put(length, some, sequences, offset)
                    offset += length
                    if count > some:
                        runs[g].append([length, count - some])
                for g in set(members):
                    runs[g].sort()
                gaps[capacity - offset].append((sequences, some))
                sequences += some
                times -= some

    for length in range(int(capacity * LARGE), 0, -1):
        left = int(counts[length])
        free = length
        while left:
            while free <= capacity and not gaps[free]:
                free += 1
            if free > capacity:
                fit = capacity // length
                new = -(-left // fit)
                gaps[capacity].append((sequences, new))
                sequences += new
                free = capacity
            sequence, many = gaps[free].pop()
            some = min(many, left)
            if many > some:
                gaps[free].append((sequence + some, many - some))
            put(length, some, sequence, capacity - free)
            gaps[free - length].append((sequence, some))
            left -= some
            free = length if free - length >= length else free
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    return PackingPlan(*table.T, sequences)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Token ids of whole texts, cut every ``capacity`` tokens.

    :param documents: ``doc_id`` and ``text``; a null text is empty.
    :param tokenizer: a tokenizer file whose tokenizer drops white space.
    :return: ``doc_id``, ``piece`` from 0, ``start`` (the document's tokens before it), ``length``,
        ``ids``, unsigned little-endian 32-bit numbers, the ``task`` that cut the piece, and ``nth``, its number from 0 among
        the task's pieces of that length. Each document ends with id 0.
    """
    get = tokenizer_on_workers(documents, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(1)):
                ids, first = get().encode(data, offsets)
                lengths = np.diff(first)
                pieces = -(-lengths // capacity)
                doc = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, lengths[doc] - start)
                order = np.argsort(length, kind="stable")
                counts = np.bincount(length, minlength=capacity + 1)
                nth = np.empty(len(doc), np.int64)
                nth[order] = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts - seen, counts)
                seen += counts
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4  # pieces follow one another in ids
                values = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(lengths)).take(pa.array(doc)),
                        *map(pa.array, (piece.astype(np.int32), start, length)),
                        values,
                        *map(pa.array, (np.full(len(doc), task, np.int32), nth)),
                    ],
                    ["doc_id", "piece", "start", "length", "ids", "task", "nth"],
                )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, nth bigint"
    return in_small_batches(documents).select("doc_id", "text").mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int, scratch: Scratch) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``.

    :param pieces: a written table with ``length``, 1 to ``capacity``, ``task`` and ``nth`` as :func:`token_pieces`
        gives them; other columns stay. Repeated rows are packed as often as they occur.
    """
    sizes = scratch.save(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():  # at most `capacity` rows
        counts[length] = n
    plan = plan_packing(counts, capacity)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = scratch.save(sizes.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "before")
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("nth") + F.col("before"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.places(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    columns = [c for c in pieces.columns if c not in ("task", "nth")]
    return ranked.withColumn("place", place("length", "rank")).select(*columns, "place.*")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as the plan finds.

    Only documents longer than a sequence are cut. An empty or null text is its closing id 0.

    :return: the columns of :func:`token_pieces`, ``sequence_id`` and ``offset``; the pieces of a
        sequence follow one another without gaps from offset 0. An empty table gives no rows.
    """
    scratch = Scratch(documents.sparkSession, "packing")
    return pack(scratch.save(token_pieces(documents, tokenizer, capacity), "pieces"), capacity, scratch)


def placements(documents: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """As :func:`pack_documents`, with ``ids_crc32``, the checksum of a piece's ids, in place of the ids."""
    scratch = Scratch(documents.sparkSession, "packing")
    pieces = token_pieces(documents, tokenizer, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(scratch.save(pieces, "pieces"), capacity, scratch)
