"""Mix sources of documents to target weights, dealt over output shards.

Each source's documents lie in a random but fixed order on an axis of words, repeated as
often as its target asks, and cut into blocks. A splitting tree divides the exact block
quotas of all sources among the shards: at each node the left half's share is drawn from
the multivariate hypergeometric distribution, as if all blocks had been shuffled and cut
in two. Shards then draw disjoint ranges of each source's permuted blocks and order what
they drew by a local shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import in_small_batches, split_words, text_slices
from ledgerlens.scratch import Scratch

#: Documents whose places on the axis one task works out, about.
ORDERED = 50_000
#: Bound on sources times shards, the size of the quota table that tasks get.
MAX_QUOTAS = 4_000_000
MAX_BLOCKS = 500_000_000


def word_counts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of the whole text (null: 0)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(2)):
                sizes = np.diff(split_words(data, offsets).first)
                ids, sources = (batch.column(k).slice(at, len(sizes)) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([ids, sources, pa.array(sizes)], ["doc_id", "source", "size"])

    return in_small_batches(documents).select("doc_id", "source", "text").mapInArrow(counted, "doc_id bigint, source string, size bigint")


def capped_targets(sizes: np.ndarray, weights: np.ndarray, cap: float) -> np.ndarray:
    """Share the sum of ``sizes`` by weight; what a source can't take above ``cap`` times its size is shared again."""
    targets, open_ = np.zeros(len(sizes)), sizes > 0
    left = float(sizes.sum())
    while open_.any():
        share = left * weights / weights[open_].sum()
        over = open_ & (share > cap * sizes)
        if not over.any():
            targets[open_] = share[open_]
            break
        targets[over] = cap * sizes[over]
        left -= targets[over].sum()
        open_ &= ~over
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Deal ``quotas[source]`` blocks over shards of nearly equal size: an array by shard and source."""
    out = np.zeros((shards, len(quotas)), np.int64)
    nodes = [(0, shards, quotas)]
    while nodes:
        low, high, held = nodes.pop()
        if high - low == 1:
            out[low] = held
            continue
        middle = (low + high) // 2
        total = int(held.sum())
        here = np.random.default_rng([seed, low, high])
        left = here.multivariate_hypergeometric(held, total * (middle - low) // (high - low), method="marginals")
        nodes += [(low, middle, left), (middle, high, held - left)]
    return out


@dataclass
class MixPlan:
    """Quotas and shards of every source, by its number."""

    size: np.ndarray
    words: np.ndarray
    block_words: int
    blocks: np.ndarray
    factor: np.ndarray
    ends: np.ndarray  # by source and shard: where the shard's permuted blocks end

    def draws(self, source: int, start: int, size: int) -> list[tuple[int, int]]:
        """Shard and words of each time that the document at ``start`` of its source's axis is drawn."""
        out = []
        at, end = start, int(self.words[source])
        while size and at < end:
            block = at // self.block_words * int(self.factor[source]) % int(self.blocks[source])
            out.append((int(np.searchsorted(self.ends[source], block, "right")), min(size, end - at)))
            at += int(self.size[source])
        return out


def _plan(size: np.ndarray, targets: np.ndarray, shard_words: int, seed: int) -> MixPlan:
    words = np.rint(targets).astype(np.int64)
    total = int(words.sum())
    block_words = max(256, -(-total // MAX_BLOCKS))
    blocks = -(-words // block_words)
    shard_words = max(shard_words, -(-total * len(size) // MAX_QUOTAS))
    shards = max(1, -(-total // shard_words))
    factor = np.ones_like(blocks)
    for k, n in enumerate(blocks.tolist()):
        step = max(1, int(n * 0.6180339887))
        while math.gcd(step, max(1, n)) > 1:
            step += 1
        factor[k] = step
    ends = np.cumsum(split_quotas(blocks, shards, seed), axis=0).T.copy()
    return MixPlan(size, words, block_words, blocks, factor, ends)


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    cap: float = 3.0,
    shard_words: int = 4_000_000,
    seed: int = 7,
) -> DataFrame:
    """Decide how often, and into which shards, each document goes.

    :param documents: ``doc_id`` (unique), ``source`` and ``text``. Null is a source of its own.
    :param weights: weights of the sources by code point, null last, repeating.
    :param cap: most words of a source's target, in times its own.
    :param shard_words: words of an output shard, about: what one task sorts, and reads in a later job. Shards grow
        where sources and shards would make more than ``MAX_QUOTAS`` quotas.
    :return: for each document ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (its
        source's words in the mix, which has as many words as the input) and ``draws``, an array of
        ``shard``, ``words`` and ``place``, the order within the shard. A source takes its target to
        the word: the last document drawn may count in part. Reruns agree. Documents without words
        are never drawn; an empty table gives no rows.
    """
    scratch = Scratch(documents.sparkSession, "mixing")
    counts = scratch.save(word_counts(documents), "sizes")
    found = counts.groupBy("source").agg(F.sum("size").alias("n")).limit(MAX_QUOTAS + 1).collect()
    if len(found) > MAX_QUOTAS:
        raise ValueError(f"more than {MAX_QUOTAS} sources")
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    size = np.array([r.n for r in found], np.int64)
    targets = capped_targets(size, np.resize(np.array(weights, float), len(size)), cap)
    plan = _plan(size, targets, shard_words, seed)
    rows = [(r.source, k, int(r.n), float(t)) for k, (r, t) in enumerate(zip(found, targets, strict=True))]
    sources = documents.sparkSession.createDataFrame(rows, "source string, source_number int, source_size bigint, target double")

    parts = max(1, -(-counts.count() // ORDERED))
    order = F.xxhash64("doc_id", F.lit(seed))
    placed = counts.join(sources, counts["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    placed = placed.withColumn("order", order).withColumn("part", F.pmod(F.shiftright("order", 8), F.lit(parts)).cast("int"))
    sums = placed.groupBy("source_number", "part").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("source_number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source_number", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    running = Window.partitionBy("source_number", "part").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("start", F.sum("size").over(running) - F.col("size")).join(sums, ["source_number", "part"])

    @F.pandas_udf("array<struct<shard:int,words:bigint>>")
    def draws(source: pd.Series, start: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([[{"shard": s, "words": w} for s, w in plan.draws(*row)] for row in zip(source, start, size, strict=True)])

    return placed.withColumn("drawn", draws("source_number", F.col("start") + F.col("before"), "size")).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.transform("drawn", lambda d, k: F.struct(d["shard"].alias("shard"), d["words"].alias("words"), F.xxhash64("doc_id", k, F.lit(seed)).alias("place"))).alias("draws"),
    )


def draw_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix itself: a row of ``documents`` for each time it is drawn, shard by shard in shuffled order.

    Texts stay whole: a document that a source's target would cut is drawn if at least half of it is due.
    """
    draws = mix.select("doc_id", F.explode(F.filter("draws", lambda d: d["words"] * 2 >= F.col("size"))).alias("_draw"))
    drawn = documents.join(draws, "doc_id").repartition("_draw.shard").sortWithinPartitions("_draw.shard", "_draw.place")
    return drawn.select(*documents.columns)
