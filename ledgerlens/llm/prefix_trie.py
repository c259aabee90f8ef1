"""The tree of openings that conversations share.

A node is a sequence of first turns; its members are the conversations that begin with it.
Conversations are dealt into shards. In each, every turn at every place has a bitmap of the
conversations that have it there. Walking the tree depth first, a node's bitmap intersected with
those of the next place gives its children, and set bits count members. Nodes of the same
opening then add up over shards, so an opening that many conversations share costs a row for each shard.

What lies below a node is counted without climbing the tree: each node belongs to its smallest
member, and the nodes below a node belong to its members. A second walk adds up what they own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import frequent_keys, spread_left_join
from ledgerlens.scratch import Scratch

#: Conversations in a shard, about, which is the length of its bitmaps.
SHARD_CONVERSATIONS = 4096
#: Places in a shard; longer conversations go on in further shards.
SHARD_PLACES = 256
_NODE = ["node_a", "node_b", "parent_a", "parent_b", "depth", "text_bytes", "conv_id", "n_convs", "leaves", "owned"]


def walk_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard's places.

    :param rows: turns with ``conv_id``, ``depth`` (their place from 1), the keys of the openings that they end
        (``node_a``, ``node_b``) and continue (``parent_a``, ``parent_b``), ``text_bytes``, and the
        conversation's ``leaves`` and ``owned``.
    :return: a row for each node: the smallest ``conv_id``, ``n_convs`` and the members' summed ``leaves`` and ``owned``.
    """
    rows = rows.sort_values(["conv_id", "depth"], ignore_index=True)
    bit, ids = pd.factorize(rows["conv_id"])
    depth = rows["depth"].to_numpy()
    top = int(depth.min())
    first_row = np.searchsorted(bit, np.arange(len(ids)))  # a conversation's turns follow one another without gaps
    turn = list(zip((depth - top).tolist(), rows["node_a"].to_numpy().tolist(), rows["node_b"].to_numpy().tolist(), strict=True))
    leaves, owned = (rows[c].to_numpy()[first_row] for c in ("leaves", "owned"))

    postings: dict[tuple, int] = {}
    openings: dict[tuple, int] = {}
    present = [0] * (int(depth.max()) - top + 2)
    parents = list(zip(rows["parent_a"], rows["parent_b"], strict=True))
    for row, (key, b) in enumerate(zip(turn, bit.tolist(), strict=True)):
        postings[key] = postings.get(key, 0) | 1 << b
        present[key[0]] |= 1 << b
        if not key[0]:
            openings[parents[row]] = openings.get(parents[row], 0) | 1 << b

    found, members, sums = [], [], []
    stack = [(opening, 0) for opening in openings.values()]
    while stack:
        node, place = stack.pop()
        rest = node & present[place]
        while rest:
            smallest = (rest & -rest).bit_length() - 1
            row = int(first_row[smallest]) + place
            child = rest & postings[turn[row]]
            rest ^= child
            n = child.bit_count()
            if n == 1:
                sums.append((leaves[smallest], owned[smallest]))
            else:
                bits = np.frombuffer(child.to_bytes(-(-len(ids) // 8), "little"), np.uint8)
                own = np.flatnonzero(np.unpackbits(bits, bitorder="little"))
                sums.append((leaves[own].sum(), owned[own].sum()))
            found.append(row)
            members.append(n)
            stack.append((child, place + 1))
    nodes = rows.iloc[found].assign(n_convs=members)
    nodes[["leaves", "owned"]] = np.array(sums, np.int64).reshape(-1, 2)
    return nodes[_NODE]


def _hashed(turns: DataFrame) -> DataFrame:
    """Each turn's place and the keys of the openings it ends and continues; texts stay behind."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    short = turns.select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("bigint").alias("text_bytes")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = short.withColumn("depth", F.row_number().over(order)).withColumn("last", F.lead("a").over(order).isNull())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def opening(turn: str) -> tuple[Column, Column]:
        own = F.xxhash64(turn, "depth")
        node = F.bit_xor(own).over(so_far)
        return node, node.bitwiseXOR(own)

    (node_a, parent_a), (node_b, parent_b) = opening("a"), opening("b")
    return placed.select(
        "conv_id", "depth", "last", "text_bytes", node_a.alias("node_a"), node_b.alias("node_b"), parent_a.alias("parent_a"), parent_b.alias("parent_b")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends.

    Turns go by number, nulls first; equal numbers by a hash of role and text. Null roles and texts are empty, repeated
    rows are turns of their own, other columns are ignored. Openings are told apart by 128-bit hashes.
    One task orders a conversation's turns, spilling to disk if they are many.

    :param turns: ``conv_id`` (not null), ``turn``, ``role`` and ``text``.
    :param conversations: all ``conv_id``, if some have no turns.
    :return: two tables. Nodes: ``conv_id`` (the smallest member), ``depth`` (turns in the opening, from 0 for the root),
        ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree),
        ``saved_bytes`` (over its subtree, the bytes of the last text times the members after the first) and ``node``, its key.
        Ends: ``conv_id`` and the ``node`` that is the whole conversation. Both are empty without conversations.
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    rows = scratch.save(_hashed(turns), "turns")
    ends = rows.filter("last").select("conv_id", "node_a", "node_b")
    if conversations is not None:
        turnless = conversations.select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(turnless.select("conv_id", F.lit(0).cast("bigint").alias("node_a"), F.lit(0).cast("bigint").alias("node_b")))
    ends = scratch.save(ends.select("conv_id", F.struct("node_a", "node_b").alias("node")), "ends")

    shards = max(1, -(-ends.count() // SHARD_CONVERSATIONS))
    shard = [F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"), F.floor((F.col("depth") - 1) / SHARD_PLACES).alias("cut")]
    kinds = dict(turns.select("conv_id").dtypes) | {"depth": "int"}
    schema = ", ".join(f"{c} {kinds.get(c, 'bigint')}" for c in _NODE)

    def walk(values: DataFrame) -> DataFrame:
        return values.drop("last").groupBy(*shard).applyInPandas(walk_shard, schema).withColumn("node", F.struct("node_a", "node_b"))

    none = F.lit(0).cast("bigint")
    merged = walk(rows.withColumns({"leaves": none, "owned": none})).groupBy("node").agg(
        F.first(F.struct("parent_a", "parent_b")).alias("parent"),
        F.first("depth").alias("depth"),
        F.first("text_bytes").alias("text_bytes"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
    )
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    root = root.withColumns({"node": F.struct(none.alias("node_a"), none.alias("node_b")), "depth": F.lit(0), "text_bytes": none})
    nodes = scratch.save(merged.unionByName(root, allowMissingColumns=True), "nodes")

    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    saved = (F.col("n_convs") - 1) * F.col("text_bytes")
    nodes = nodes.join(children, "node", "left").withColumns({"n_children": F.coalesce("n_children", none), "saved": saved})
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = scratch.save(nodes.withColumn("own_below", F.sum("saved").over(below)), "counted")

    owners = scratch.save(nodes.groupBy("conv_id").agg(F.count_if(F.col("n_children") == 0).alias("leaves"), F.sum("saved").alias("owned")), "owners")
    valued = rows.join(owners, "conv_id", "left").withColumns({"leaves": F.coalesce("leaves", none), "owned": F.coalesce("owned", none)})
    sums = walk(valued).groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("owned").alias("members_own"))
    everything = owners.agg(F.sum("leaves").alias("n_leaves"), F.sum("owned").alias("members_own")).withColumn("node", F.struct(none.alias("node_a"), none.alias("node_b")))

    full = nodes.join(sums.unionByName(everything), "node").join(owners.select("conv_id", "owned"), "conv_id")
    full = scratch.save(full.withColumn("saved_bytes", F.col("members_own") - F.col("owned") + F.col("own_below")), "full")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = spread_left_join(full, parents, "parent", frequent_keys(full, "parent"), "conv_id")
    columns = ["conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "node"]
    return full.select(*columns), ends
