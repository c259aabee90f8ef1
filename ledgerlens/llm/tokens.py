"""Token ids of whole text columns for tokenizers that drop white space.

Such a tokenizer treats every word by itself, so each distinct word is encoded once per
Python worker and texts are put together from the words' ids with array operations.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from ledgerlens.llm.words import WORD_CLASSES, Words, in_small_batches, split_words, text_slices

#: Distinct words that a worker remembers before it starts anew.
REMEMBERED = 400_000
#: Letters whose words go straight to the merges: lower case already, and composed.
_PLAIN = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþßÿ"


def _part_classes() -> np.ndarray:
    """White space 0, ASCII letters and digits 1, other ASCII 2, bytes of other characters 3."""
    classes = np.full(256, 3, np.uint8)
    for b in range(128):
        classes[b] = 0 if WORD_CLASSES[b] == 0 else 1 if chr(b).isalnum() else 2
    return classes


_PARTS = _part_classes()


def _split_parts(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words, cut where ASCII letters or digits meet ASCII punctuation.

    No piece of the tokenizer's pattern spans such a place, unless an apostrophe stands before it.
    """
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = _PARTS[data]
    left, right = kind[:-1], kind[1:]
    cut = (left == 0) | (right == 0) | (left + right == 3) & (left > 0) & (right > 0)
    cut[1:] &= ~((data == ord("'")) & (right[1:] == 1))
    cut[offsets] = True
    start = np.flatnonzero(cut[:-1] & (right[:-1] > 0))
    return Words(data, start, np.flatnonzero(cut[1:] & (left[1:] > 0)) + 1, np.searchsorted(start, offsets))


class WordTokenizer:
    """Encodes texts by way of their distinct words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        whole = self._tokenizer.encode("Ab'd  c,\nd9", add_special_tokens=False)
        parts = self._tokenizer.encode_batch(["ab'd", "c", ",", "d9"], add_special_tokens=False)
        if whole.ids != [i for e in parts for i in e.ids]:
            raise ValueError(f"{path}: this tokenizer keeps white space or case, so its words can't be encoded one by one")
        as_bytes = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._letters = {ord(c): as_bytes(c)[0][0] for c in _PLAIN}
        self._plain = re.compile(f"[{_PLAIN}]+").fullmatch
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._number: dict[int, int] = {}
        self._ids = np.zeros(1 << 20, np.uint32)
        self._begin, self._length = np.zeros(REMEMBERED, np.int64), np.zeros(REMEMBERED, np.int64)
        self._used = 0

    def _word_ids(self, word: str) -> list[int]:
        lower = word.lower()
        if self._plain(lower):
            return [t.id for t in self._tokenizer.model.tokenize(lower.translate(self._letters))]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, hashes: list[int], texts: list[str]) -> None:
        known = len(self._number)
        if known + len(texts) > len(self._begin):
            self._begin, self._length = (np.concatenate([x, np.zeros(len(texts), np.int64)]) for x in (self._begin, self._length))
        found = [self._word_ids(t) for t in texts]
        flat = np.fromiter((i for ids in found for i in ids), np.uint32)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        while self._used + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used : self._used + len(flat)] = flat
        self._begin[known : known + len(found)] = self._used + np.cumsum(lengths) - lengths
        self._length[known : known + len(found)] = lengths
        self._used += len(flat)
        self._number.update(zip(hashes, range(known, known + len(found)), strict=True))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each text's followed by id 0, and where each text's begin."""
        raw = data.tobytes()
        words = (split_words if any(s in raw for s in self._special) else _split_parts)(data, offsets)
        if len(self._number) > REMEMBERED:
            self._forget()
        word, distinct = pd.factorize(words.hashes())
        numbers = np.fromiter(map(self._number.get, distinct.tolist(), itertools.repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            example = np.zeros(len(distinct), np.int64)
            example[word[::-1]] = np.arange(len(word))[::-1]
            numbers[new] = np.arange(len(new)) + len(self._number)
            spans = zip(words.start[example[new]].tolist(), words.end[example[new]].tolist(), strict=True)
            self._learn(distinct[new].tolist(), [raw[a:b].decode() for a, b in spans])
        begin, length = self._begin[numbers][word], self._length[numbers][word]
        before = np.concatenate([[0], np.cumsum(length)])
        text = np.repeat(np.arange(len(words)), np.diff(words.first))
        first = before[words.first] + np.arange(len(words) + 1)
        ids = np.zeros(first[-1], np.uint32)
        place = np.arange(before[-1])
        ids[place + np.repeat(text, length)] = self._ids[place + np.repeat(begin - before[:-1], length)]
        return ids, first


def tokenizer_on_workers(df: DataFrame, path: str):
    """Ship a tokenizer file to the executors; the result makes the tokenizer there."""
    df.sparkSession.sparkContext.addFile(path)
    name = os.path.basename(path)
    made: list[WordTokenizer] = []

    def get() -> WordTokenizer:
        if not made:
            made.append(WordTokenizer(SparkFiles.get(name)))
        return made[0]

    return get


def token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each document, the closing id 0 included; a null text is empty."""
    get = tokenizer_on_workers(documents, tokenizer)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(1)):
                lengths = np.diff(get().encode(data, offsets)[1])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(lengths)), pa.array(lengths)], ["doc_id", "n_tokens"])

    return in_small_batches(documents).select("doc_id", "text").mapInArrow(counted, "doc_id bigint, n_tokens bigint")
