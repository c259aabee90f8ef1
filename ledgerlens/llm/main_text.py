"""The main text of web pages, by gradient-boosted trees over their elements.

The trees give each element a probability of belonging to the article. A page is then
decoded as a whole: of all ways to keep elements in which nothing is kept below a dropped
one, the likeliest wins.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.dom import Element, features, parse, text_of
from ledgerlens.llm.layouts import page


@dataclass
class TreeModel:
    """Boosted trees as arrays: of each node its feature (-1: leaf), threshold, children and value."""

    trees: list[np.ndarray]
    weights: list[float]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for tree, weight in zip(self.trees, self.weights, strict=True):
            at = np.zeros(len(rows), np.int64)
            while (inner := tree[at, 0] >= 0).any():
                here = at[inner]
                left = rows[inner, tree[here, 0].astype(np.int64)] <= tree[here, 1]
                at[inner] = np.where(left, tree[here, 2], tree[here, 3])
            total += weight * tree[at, 4]
        return 2 * total


def _as_array(tree) -> np.ndarray:
    rows: list[list[float]] = []

    def visit(node) -> int:
        at = len(rows)
        rows.append([-1, 0, 0, 0, node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            rows[at][:2] = [split.featureIndex(), split.threshold()]
            rows[at][2:4] = [visit(node.leftChild()), visit(node.rightChild())]
        return at

    visit(tree._call_java("rootNode"))
    return np.array(rows)


def labelled(html: str) -> tuple[list[Element], np.ndarray]:
    """Elements of a page that carries labels, and 1 for those that hold or belong to the article."""
    elements = parse(html)
    inside = np.zeros(len(elements))
    for k, e in enumerate(elements[1:], 1):
        inside[k] = inside[e.parent] if e.label is None else int(e.label)
    for k in range(len(elements) - 1, 0, -1):
        if inside[k]:
            inside[elements[k].parent] = 1
    return elements, inside


def fit_main_text(pages: DataFrame, sample_pages: int = 300, layouts: int = 800, seed: int = 11) -> TreeModel:
    """Learn from layouts made of the pages' own text.

    :param pages: ``page_id`` and ``html``.
    :param sample_pages: bound on the pages that lend their text, those with the smallest hash of their id.
    :param layouts: labelled pages made of it.
    """
    chosen = pages.filter("length(html) > 0").orderBy(F.xxhash64("page_id"), "page_id").select("page_id").limit(sample_pages)
    place = {r.page_id: k for k, r in enumerate(chosen.collect())}
    # Only the chosen pages are sent here, not those that each task would have chosen.
    lent = pages.filter(F.col("page_id").isin(list(place))).groupBy("page_id").agg(F.max("html").alias("html")).collect()
    texts = [x for r in sorted(lent, key=lambda r: place[r.page_id]) for x in text_of(parse(r.html)).split("\n") if x] or ["text"]

    def laid_out(numbers: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in numbers:
            made = [labelled(page(texts, random.Random(f"{seed}-{number}"))) for number in frame["id"]]
            if made:
                yield pd.DataFrame({"features": [r for e, _ in made for r in features(e)], "label": np.concatenate([labels for _, labels in made])})

    rows = pages.sparkSession.range(0, layouts, 1, 4).mapInPandas(laid_out, "features array<double>, label double")
    examples = rows.select(array_to_vector("features").alias("features"), "label").cache()
    model = GBTClassifier(maxIter=12, maxDepth=5, stepSize=0.4, seed=seed).fit(examples)
    examples.unpersist()
    return TreeModel([_as_array(t) for t in model.trees], list(model.treeWeights))


def decode(elements: list[Element], log_odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which every kept one lies in a kept one."""
    worth = np.asarray(log_odds, float).copy()
    for k in range(len(elements) - 1, 0, -1):
        worth[elements[k].parent] += max(worth[k], 0.0)
    kept = worth > 0
    for k in range(1, len(elements)):
        kept[k] &= kept[elements[k].parent]
    return kept


def main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, read from its whole ``html``.

    Blocks are joined by line feeds; a page without an article, and null html, give an empty text.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                parsed = [parse(h or "") for h in part.column(2).to_pylist()]
                odds = model.log_odds(np.concatenate([features(e) for e in parsed]))
                parts = np.split(odds, np.cumsum([len(e) for e in parsed])[:-1])
                texts = [text_of(e, decode(e, o)) for e, o in zip(parsed, parts, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extracted, "page_id bigint, url string, text string")
