"""Word boundaries and word hashes of whole Arrow text columns, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE_BYTES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Byte classes: 0 between words, 1 in words.
WORD_CLASSES = 1 - np.isin(np.arange(256), np.frombuffer(SPACE_BYTES, np.uint8)).astype(np.uint8)
#: As before, but runs of ASCII punctuation are words of their own (class 2).
TOKEN_CLASSES = WORD_CLASSES + np.array([b < 128 and chr(b).isprintable() and not chr(b).isalnum() and b != 32 for b in range(256)], np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _byte_codes()
_POWERS = np.ones(1, np.uint64)
_INVERSE_POWERS = np.ones(1, np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSE_POWERS
    if len(_POWERS) < n:
        size = max(n, SLICE_BYTES)
        factors = np.full(size, _BASE, np.uint64)
        inverses = np.full(size, _BASE_INVERSE, np.uint64)
        factors[0] = inverses[0] = 1
        _POWERS, _INVERSE_POWERS = np.cumprod(factors), np.cumprod(inverses)
    return _POWERS, _INVERSE_POWERS


@dataclass
class Words:
    """The words of consecutive texts.

    ``first[i] : first[i + 1]`` are the words of text ``i``; ``start`` and ``end`` are
    their byte positions in ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, equal for words that differ only in the case of A-Z."""
        return self.range_hashes(self.start, self.end)

    def range_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges, by differences of one running polynomial sum."""
        powers, inverses = _powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_CODES[self.data] * powers[: len(self.data)], out=sums[1:])
        return mixed((sums[end] - sums[start]) * inverses[start] + (end - start).astype(np.uint64))


def text_slices(column: pa.Array, slice_bytes: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``slice_bytes``.

    Yields the first row's number, the run's bytes and the byte offsets of its rows (one
    more than rows). Null texts are empty. A longer text makes a run of its own.
    """
    slice_bytes = slice_bytes or SLICE_BYTES
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def split_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORD_CLASSES) -> Words:
    """Find the maximal runs of bytes of one class other than 0, text by text."""
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = classes[data]
    changes = kind[1:] != kind[:-1]
    changes[offsets] = True
    begins = changes[:-1] & (kind[1:-1] > 0)
    ends = changes[1:] & (kind[1:-1] > 0)
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def shingles(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    h = words.hashes()
    runs = np.zeros(len(h), np.uint64)
    for k in range(size):
        runs[: len(h) - k] += h[k:] * _powers(size + 1)[0][k + 1]
    runs = mixed(runs)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            factors = _powers(size + 1)[0][1 : b - a + 1]
            yield mixed(np.array([np.sum(h[a:b] * factors)], np.uint64) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


#: Texts that a Python worker gets at a time; long ones add up.
TEXTS_AT_ONCE = "1000"


def in_small_batches(documents: DataFrame) -> DataFrame:
    """The same documents, in a session that hands Python few texts at a time.

    A batch is held by Spark and by the worker at once, so its size is what bounds their memory.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
    return documents


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python few texts at a time in the jobs that run inside; the session's own setting returns afterwards."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, TEXTS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(name, before)
