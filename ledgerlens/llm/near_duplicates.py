"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Banded MinHash signatures propose pairs. Signatures are then compared batch by batch,
and a pair is dropped as soon as its posterior probability of reaching the similarity
falls below the chosen miss probability. Survivors are decided on their full shingle sets.

A group of copies costs links in proportion to its members, not to its pairs: equal sets
are one node; every node is first held against the smallest id of each of its buckets;
only nodes that are still in different components then meet inside a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import smallest_reachable
from ledgerlens.llm.words import in_small_batches, mixed, shingles, split_words, text_slices
from ledgerlens.scratch import Scratch

SIGNATURE_SIZE = 256
BATCH = 32
_MULTIPLIERS = mixed(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)


def band_width(similarity: float, miss: float = 1e-4) -> int:
    """The widest band with which a pair at ``similarity`` shares no bucket with at most probability ``miss``."""
    fits = [r for r in range(1, 17) if (1 - similarity**r) ** (SIGNATURE_SIZE // r) <= miss]
    return max(fits, default=1)


def fewest_matches(similarity: float, miss: float) -> np.ndarray:
    """For 32, 64, ... compared hashes, the fewest matches that keep a pair.

    With a uniform prior the similarity given m matches of n has density
    s^m (1 - s)^(n - m), normalised; a pair stays while the part of it above
    ``similarity`` is at least ``miss``.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    fewest = []
    for n in range(BATCH, SIGNATURE_SIZE + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log_density = m * np.log(s) + (n - m) * np.log1p(-s)
        density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
        above = density[:, s >= similarity].sum(axis=1) / density.sum(axis=1)
        fewest.append(int(np.argmax(above >= miss)))
    return np.array(fewest)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """16 bits of each MinHash value, a row for each non-empty set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    out = np.empty((len(sets), SIGNATURE_SIZE), np.uint16)
    product = np.empty_like(flat)
    for k, factor in enumerate(_MULTIPLIERS):
        np.multiply(flat, factor, out=product)
        out[:, k] = np.minimum.reduceat(product, starts).astype(np.uint16)
    return out


def _buckets(signatures: np.ndarray, width: int) -> np.ndarray:
    bands = SIGNATURE_SIZE // width
    values = signatures[:, : bands * width].reshape(len(signatures), bands, width).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), values.shape[:2])
    for k in range(width):
        keys = mixed(keys + values[:, :, k] * np.uint64(0x9E3779B97F4A7C15))
    return keys.view(np.int64)


def sketch(documents: DataFrame, similarity: float, words: int) -> DataFrame:
    """Set size, set hash, signature and buckets of each document (``doc_id``, ``text``).

    The last three are null where the set is empty.
    """
    width = band_width(similarity)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(1)):
                sets = list(shingles(split_words(data, offsets), words))
                full = [s for s in sets if len(s)]
                place = np.cumsum([len(s) > 0 for s in sets]) - 1
                missing = np.array([len(s) == 0 for s in sets])
                signatures = _signatures(full) if full else np.zeros((1, SIGNATURE_SIZE), np.uint16)
                buckets = _buckets(signatures, width)
                place = np.maximum(place, 0)
                sums = [np.array([np.sum(mixed(s ^ np.uint64(salt))) for s in sets], np.uint64).view(np.int64) for salt in (1, 2)]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sets) + 1, dtype=np.int32) * buckets.shape[1]),
                    pa.array(buckets[place].ravel()),
                    mask=pa.array(missing),
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(sums[0], mask=missing),
                        pa.array(sums[1], mask=missing),
                        pa.array([None if m else signatures[p].tobytes() for m, p in zip(missing, place, strict=True)], pa.binary()),
                        lists,
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature", "buckets"],
                )

    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary, buckets array<bigint>"
    return in_small_batches(documents).select("doc_id", "text").mapInArrow(sketched, schema)


def _matches_enough(a: np.ndarray, b: np.ndarray, fewest: np.ndarray) -> np.ndarray:
    """Compare signature rows batch by batch; which pairs are never pruned."""
    left = np.arange(len(a))
    matches = np.zeros(len(a), np.int64)
    for k, least in enumerate(fewest):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (a[left, part] == b[left, part]).sum(axis=1)
        left, matches = left[matches >= least], matches[matches >= least]
    keep = np.zeros(len(a), bool)
    keep[left] = True
    return keep


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, fewest: np.ndarray) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets reach the similarity: pruned by signature, decided on full sets."""

    def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (sign_a, sign_b, set_a, set_b) in enumerate(zip(*batch.columns[2:], strict=True)):
                signs = [np.frombuffer(x.as_buffer(), np.uint16)[None] for x in (sign_a, sign_b)]
                if _matches_enough(*signs, fewest)[0]:
                    x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (set_a, set_b))
                    keep[i] = _similar(x, y, percent)
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep)) for c in batch.columns[:2]], ["a", "b"])

    a = sets.select(F.col("doc_id").alias("a"), F.col("signature").alias("sign_a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("signature").alias("sign_b"), F.col("shingles").alias("set_b"))
    joined = pairs.join(b, "b").join(a, "a").select("a", "b", "sign_a", "sign_b", "set_a", "set_b")
    return joined.mapInArrow(decided, "a bigint, b bigint")


def _full_sets(documents: DataFrame, words: int) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(1)):
                sets = [s.tobytes() for s in shingles(split_words(data, offsets), words)]
                ids = batch.column(0).slice(at, len(sets))
                signs = batch.column(2).slice(at, len(sets))
                yield pa.RecordBatch.from_arrays([ids, signs, pa.array(sets, pa.binary())], ["doc_id", "signature", "shingles"])

    return documents.select("doc_id", "text", "signature").mapInArrow(hashed, "doc_id bigint, signature binary, shingles binary")


#: Members of a bucket that are compared in one task.
BLOCK = 1024


def _links_across(members: DataFrame, sets: DataFrame, similarity: float, percent: int, fewest: np.ndarray) -> DataFrame:
    """Links between members of one bucket that are still in different components.

    ``members``: ``bucket``, ``band``, ``doc_id``, ``component``, without the buckets' hubs. A
    bucket is cut into blocks of about ``BLOCK`` members and every two blocks meet in a task
    of their own, so a large bucket spreads over many tasks. A task returns a spanning
    forest of what it links, never all pairs, and decides a pair only in its first common band.
    """
    width = band_width(similarity)
    split = (
        members.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        .filter("low <> high")
        .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    placed = (
        members.join(split, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", "band", "doc_id", "component", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .join(sets, "doc_id")
    )

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        ids, block, band = group["doc_id"].to_numpy(), group["block"].to_numpy(), group["band"].iloc[0]
        component = group["component"].to_numpy().copy()
        signs = np.frombuffer(b"".join(group["signature"]), np.uint16).reshape(len(ids), -1)
        full = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        within = group["i"].iloc[0] == group["j"].iloc[0]
        earlier = signs[:, : band * width].reshape(len(ids), band, width)
        found = []
        for x in range(len(ids)):
            others = np.flatnonzero((component != component[x]) & (ids > ids[x]) & ((block != block[x]) | within))
            if not len(others):
                continue
            others = others[_matches_enough(np.broadcast_to(signs[x], (len(others), signs.shape[1])), signs[others], fewest)]
            others = others[~(earlier[others] == earlier[x]).all(axis=2).any(axis=1)]
            for y in others:
                if component[y] != component[x] and _similar(full[x], full[y], percent):
                    component[component == component[y]] = component[x]
                    found.append((ids[x], ids[y]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return placed.groupBy("bucket", "i", "j").applyInPandas(linked, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, similarity_percent: int = 80, words: int = 5, miss: float = 1e-5) -> DataFrame:
    """The near-duplicate component of every document.

    Two documents are linked when their sets of distinct ``words``-word shingles (words are
    runs without white space, A-Z in lower case) have 100 * intersection >=
    ``similarity_percent`` * union. A document of fewer words has its whole sequence as one
    shingle. Documents without words, or with null text, are linked with nothing.

    :param documents: ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
    :param miss: posterior probability under which a pair is given up before its sets are compared.
    :return: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links)
        and ``kept`` (whether the document is that one). An empty table gives no rows.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    fewest = fewest_matches(similarity_percent / 100, miss)
    sketches = scratch.save(sketch(documents, similarity_percent / 100, words), "sketches")

    nodes = sketches.filter("set_a is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    in_buckets = scratch.save(
        sketches.join(nodes.select(F.col("node").alias("doc_id")), "doc_id").select("doc_id", F.posexplode("buckets").alias("band", "bucket")), "in-buckets"
    )
    shared = in_buckets.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).filter("n > 1").select("bucket", "hub")
    members = scratch.save(in_buckets.join(shared, "bucket"), "members")
    scratch.release("in-buckets")

    ids = members.select("doc_id").distinct()
    candidates = sketches.join(ids, "doc_id").select("doc_id", "signature")
    sets = scratch.save(_full_sets(documents.select("doc_id", "text").join(candidates, "doc_id"), words), "sets")

    to_hubs = members.filter("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    hub_links = smallest_reachable(_confirmed(to_hubs, sets, similarity_percent, fewest), scratch, "hub-links")
    grouped = (
        members.filter("doc_id <> hub")  # pairs with the hub are decided
        .join(hub_links, F.col("doc_id") == F.col("node"), "left")
        .select("bucket", "band", "doc_id", F.coalesce("root", "doc_id").alias("component"))
    )
    links = _links_across(grouped, sets, similarity_percent / 100, similarity_percent, fewest)
    links = links.unionByName(hub_links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    roots = smallest_reachable(links, scratch, "links")

    component = nodes.join(roots, "node", "left").select("set_a", "set_b", F.coalesce("root", "node").alias("component_id"))
    linked = sketches.filter("set_a is not null").join(component, ["set_a", "set_b"])
    alone = sketches.filter("set_a is null").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id", F.expr("doc_id = component_id").alias("kept")]
    return linked.select(*columns).unionByName(alone.select(*columns))
