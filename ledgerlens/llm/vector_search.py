"""Exact search for the highest inner products with cover trees over queries and data alike."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Data vectors, and queries, that one task indexes, about.
BLOCK = 8192
LEAF = 48
#: Balls that a ball is split into at once, at most.
FANOUT = 16
_NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    """A ball around ``center`` that holds all of ``rows``; a leaf has no children."""

    center: np.ndarray
    radius: float
    norm: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)

    @cached_property
    def balls(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Centres, radii and norms of the children, or of a leaf itself."""
        own = self.children or [self]
        return np.array([c.center for c in own]), np.array([c.radius for c in own]), np.array([c.norm for c in own])


def cover_tree(points: np.ndarray, rows: np.ndarray, center: int, cover: float | None = None) -> Node:
    """Balls within balls, down to leaves of at most ``LEAF`` rows, or of equal ones.

    The centres of a node's children are more than half its cover apart and leave no row out. Where
    that takes too many, rows from all over the node are its centres, and their balls halve the cover.
    """
    own = points[rows]
    squares = np.einsum("ij,ij->i", own, own)

    def distances(to: int) -> np.ndarray:
        return np.sqrt(np.maximum(squares - 2 * (own @ points[to]) + points[to] @ points[to], 0))

    distance = distances(center)
    node = Node(points[center], float(distance.max()), float(np.sqrt((points[center] ** 2).sum())), rows)
    cover = node.radius if cover is None else min(cover, node.radius)
    if len(rows) <= LEAF or node.radius == 0:
        return node
    while not node.children:
        cover /= 2
        owner, nearest, centers = np.zeros(len(rows), np.int64), distance, [center]
        while nearest.max() > cover and len(centers) < FANOUT:
            centers.append(int(rows[nearest.argmax()]))
            other = distances(centers[-1])
            owner, nearest = np.where(other < nearest, len(centers) - 1, owner), np.minimum(nearest, other)
        if nearest.max() > cover:  # the farthest row makes sure that there are two balls
            cover *= 2
            centers = [center, int(rows[distance.argmax()]), *rows[:: -(-len(rows) // (FANOUT - 2))].tolist()]
            owner = ((points[centers] ** 2).sum(axis=1) - 2 * (own @ points[centers].T)).argmin(axis=1)
        if len(centers) > 1:
            node.children = [cover_tree(points, rows[owner == k], c, cover) for k, c in enumerate(centers) if (owner == k).any()]
    return node


def _bounds(q: Node, x: Node) -> np.ndarray:
    """For each child of ``x``, or the leaf itself: no inner product between its ball and that of ``q`` is higher."""
    centers, radii, norms = x.balls
    return centers @ q.center + q.norm * radii + norms * q.radius + q.radius * radii


def top_products(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the k best data rows of each query, best first, ties to the smaller id; its own id is left out.

    Vectors hold whole numbers. Missing places have the lowest score.
    """
    scores, found = np.full((len(queries), k), _NONE), np.zeros((len(queries), k), np.int64)
    if not len(queries) or not len(data):
        return scores, found
    stack = [(np.inf, cover_tree(queries, np.arange(len(queries)), 0), cover_tree(data, np.arange(len(data)), 0))]
    while stack:
        bound, q, x = stack.pop()
        least = scores[q.rows, -1].min() - 0.5
        if bound < least:
            continue
        if q.children and (q.radius > x.radius or not all(c.children for c in x.children or [x])):
            stack += [(bound, c, x) for c in q.children]
            continue
        bounds, balls = _bounds(q, x), x.children or [x]
        near = [(bounds[k], balls[k]) for k in bounds.argsort() if bounds[k] >= least]
        stack += [(b, q, c) for b, c in near if c.children]
        leaves = [c.rows for _, c in near if not c.children]
        if leaves:  # the products with all leaves of a ball are taken at once
            within = np.concatenate(leaves)
            new = queries[q.rows] @ data[within].T
            better = new.max(axis=1) >= scores[q.rows, -1] - 0.5
            rows, new = q.rows[better], np.rint(new[better]).astype(np.int64)
            if not len(rows):
                continue
            new[query_ids[rows][:, None] == ids[within][None]] = _NONE
            both = np.concatenate([scores[rows], new], axis=1)
            which = np.concatenate([found[rows], np.broadcast_to(ids[within], new.shape)], axis=1)
            order = np.lexsort((which, -both.astype(np.float64)), axis=-1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(both, order, 1), np.take_along_axis(which, order, 1)
    return scores, found


def _matrix(vectors: pd.Series) -> np.ndarray:
    width = max(map(len, vectors), default=0)
    if width and min(map(len, vectors)) == width:
        return np.stack(vectors.to_list()).astype(np.float64)
    return np.array([np.pad(np.asarray(v, np.float64), (0, width - len(v))) for v in vectors]).reshape(len(vectors), width)


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query, exactly.

    Data and queries are dealt into blocks by a hash of their id; every block of data meets every block
    of queries in a task of its own, and the blocks' best are merged.

    :param vectors: ``vec_id`` (unique) and ``vector``, whole numbers whose products stay below 2^53. Shorter
        vectors count as followed by zeros. Null vectors, or with null elements, take no part.
    :param queries: the same columns. A query doesn't find its own id.
    :return: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties go to the smaller id. Fewer than
        ``k`` rows where there are fewer vectors.
    """
    whole = "vector is not null and vec_id is not null and not exists(vector, x -> x is null)"
    vectors, queries = vectors.filter(whole), queries.filter(whole)
    blocks, parts = (max(1, -(-df.count() // BLOCK)) for df in (vectors, queries))

    def one(of: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(of).cast("bigint"))

    def each(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(of - 1).cast("bigint")))

    dealt = vectors.select("vec_id", "vector", one(blocks).alias("block"), each(parts).alias("part"))
    asked = queries.select("vec_id", "vector", each(blocks).alias("block"), one(parts).alias("part"))

    def best(data: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        both = _matrix(pd.concat([asks["vector"], data["vector"]]))
        query_ids = asks["vec_id"].to_numpy()
        scores, ids = top_products(both[: len(asks)], query_ids, both[len(asks) :], data["vec_id"].to_numpy(), k)
        real = scores > _NONE
        return pd.DataFrame({"query_id": np.repeat(query_ids, k)[real.ravel()], "vec_id": ids[real], "score": scores[real]})

    found = dealt.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(best, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
