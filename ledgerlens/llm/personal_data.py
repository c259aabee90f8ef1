"""Personal data in texts: e-mail and network addresses, card and phone numbers.

Patterns find what is written in full. A conditional random field over the shapes of words adds
what they miss: numbers written another way, card numbers with a wrong digit, addresses
spelled out with (at). It only looks near digits, at signs and the like, as nothing else
can belong to these kinds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm import crf
from ledgerlens.llm.words import Words, mixed, split_words, text_slices

KINDS = ("email", "ip", "card", "phone")
#: A start that can't lie inside a longer match, and repeats that never give back, keep the search linear.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_RUN = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@")

#: Labels: 0 outside, then the first word and a further word of each kind.
LABELS = 1 + 2 * len(KINDS)
#: Words on each side of a digit or at sign that may belong to personal data.
REACH = 6
FEATURES = 1 << 15
_LETTER, _DIGIT = 1, 2
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _classes() -> np.ndarray:
    """White space 0, letters 1, digits 2, every punctuation character a class of its own."""
    classes = np.arange(256) + 3
    for b in range(256):
        classes[b] = 0 if b < 33 or b == 127 else _DIGIT if 48 <= b < 58 else _LETTER if b > 127 or chr(b).isalpha() else b
    return classes.astype(np.uint8)


_CLASSES = _classes()
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)


def _allowed() -> np.ndarray:
    allowed = np.ones((LABELS + 1, LABELS), bool)
    for k in range(len(KINDS)):
        allowed[:, 2 + 2 * k] = False
        allowed[[1 + 2 * k, 2 + 2 * k], 2 + 2 * k] = True
    return allowed


def _sum_digits(number: str) -> int:
    digits = [int(d) for d in reversed(number)]
    return sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while True:
        found = PATTERNS["email"].match(text, at) if at else None  # a match may begin where the last one ended
        while not found:
            run = _RUN.search(text, at)
            if not run:
                return
            found = PATTERNS["email"].match(text, run.start())
            at = run.end()
        yield found.span()
        at = found.end()


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind (its number), start and end of the personal data that is written in full."""
    spans = [(0, *s) for s in _emails(text)] if "@" in text else []
    for m in PATTERNS["ip"].finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            spans.append((1, *m.span()))
    for m in PATTERNS["card"].finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _sum_digits(digits) % 10 == 0:
            spans.append((2, *m.span()))
    for m in PATTERNS["phone"].finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            spans.append((3, *m.span()))
    return spans


def _shapes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A number for the shape of each word, and its class."""
    kind = _CLASSES[words.data[words.start]].astype(np.uint64) if len(words.start) else np.zeros(0, np.uint64)
    length = np.minimum(words.end - words.start, 20)
    capitals = np.concatenate([[0], np.cumsum(_UPPER[words.data])])
    capitals = np.minimum(capitals[words.end] - capitals[words.start], 2)
    first = words.data[words.start].astype(np.int64) if len(words.start) else length
    second = words.data[np.minimum(words.start + 1, len(words.data) - 1)].astype(np.int64) if len(words.start) else length
    leading = np.where((length == 1) | (first > 50), 9, (first - 48) * 10 + (second - 48))  # tells years and zeros from other numbers
    detail = np.where(kind == _LETTER, np.minimum(length, 4) * 3 + capitals, np.where(kind == _DIGIT, length * 128 + leading, np.minimum(length, 2)))
    return kind * np.uint64(1 << 20) + detail.astype(np.uint64), kind


def _candidates(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words that may belong to personal data: their numbers, features, and the lengths of the runs they form."""
    shape, kind = _shapes(words)
    n, hashes = len(shape), words.hashes()
    lines = np.concatenate([[0], np.cumsum(words.data == 10)])
    line = lines[words.start] + np.repeat(np.arange(len(words)), np.diff(words.first))
    glued = np.append(False, words.start[1:] == words.end[:-1])[:n]
    spelled = np.zeros(n, bool)
    spelled[1:] = (hashes[1:] == _AT) & ((kind[:-1] == ord("(")) | (kind[:-1] == ord("[")))
    sure = np.concatenate([[0], np.cumsum((kind == _DIGIT) | (kind == ord("@")) | spelled)])
    at = np.arange(n)
    low = np.maximum(np.searchsorted(line, line, "left"), at - REACH)
    high = np.minimum(np.searchsorted(line, line, "right"), at + REACH + 1)
    chosen = np.flatnonzero(sure[high] > sure[low])
    if not len(chosen):
        return chosen, np.zeros((0, 1), np.int64), chosen

    def around(values: np.ndarray, offset: int) -> np.ndarray:
        other = np.clip(chosen + offset, 0, n - 1)
        return np.where((chosen + offset == other) & (line[other] == line[chosen]), values[other], 0).astype(np.uint64)

    plain = np.where(kind == _LETTER, kind, np.where(kind == _DIGIT, shape >> np.uint64(7), shape))  # numbers by length, words all alike
    joined = (plain * np.uint64(2) + glued).astype(np.uint64)
    near = {o: around(joined, o) for o in range(-6, 7)}
    word = np.where(kind == _LETTER, hashes, 0).astype(np.uint64)
    found = [near[-1], near[0], near[1], around(shape, 0), around(word, 0), around(word, -1), around(word, -2), around(word, 1)]
    for first, last in ((-1, 0), (0, 1), (-1, 1), (-2, 0), (0, 2), (-2, 2), (-4, 0), (0, 4), (-3, 1), (-1, 3), (-6, 0), (0, 6)):
        total = np.zeros(len(chosen), np.uint64)
        for o in range(first, last + 1):
            total = mixed(total * _PRIME + near[o])
        found.append(total)
    salts = mixed(np.arange(1, len(found) + 1, dtype=np.uint64) * _PRIME)
    numbers = [mixed(f + salt) % np.uint64(FEATURES) for f, salt in zip(found, salts, strict=True)]
    breaks = np.flatnonzero(np.append(True, (np.diff(chosen) > 1) | (np.diff(line[chosen]) > 0)))
    return chosen, np.stack(numbers, axis=1).astype(np.int64), np.diff(np.append(breaks, len(chosen)))


def _split(data: np.ndarray, offsets: np.ndarray) -> Words:
    return split_words(data, offsets, _CLASSES)


_AT = _split(np.frombuffer(b"at", np.uint8), np.array([0, 2])).hashes()[0]


def fit_tagger(examples: list[tuple[str, list[tuple[str, int, int]]]]) -> crf.ChainField:
    """Learn the tagger from a small labelled table: texts with the kind, start and end of each piece of personal data."""
    (_, data, offsets), *more = text_slices(pa.array([t for t, _ in examples]), 1 << 30)
    words = _split(data, offsets)
    chosen, features, lengths = _candidates(words)
    labels = np.zeros(len(words.start), np.int64)
    for k, (text, spans) in enumerate(examples):
        for kind, start, end in spans:
            a, b = (offsets[k] + len(text[:x].encode()) for x in (start, end))
            inside = np.arange(np.searchsorted(words.start, a), np.searchsorted(words.start, b))
            labels[inside] = 2 + 2 * KINDS.index(kind)
            labels[inside[0]] -= 1
    return crf.fit(features, labels[chosen], lengths, _allowed(), FEATURES)


def tagged_spans(data: np.ndarray, offsets: np.ndarray, model: crf.ChainField) -> Iterator[tuple[int, int, int, int]]:
    """Text number, kind, start and end (in characters) of the personal data that the tagger sees."""
    words = _split(data, offsets)
    chosen, features, lengths = _candidates(words)
    if not len(chosen):
        return
    labels = model.decode(features, lengths)
    begins = np.flatnonzero(labels % 2 == 1)
    stops = np.append(np.flatnonzero((labels == 0) | (labels % 2 == 1)), len(labels))
    last = stops[np.searchsorted(stops, begins, "right")] - 1
    characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    start, end = words.start[chosen[begins]], words.end[chosen[last]]
    text = np.searchsorted(offsets, start, "right") - 1
    base = characters[offsets[text]]
    yield from zip(text.tolist(), (labels[begins] // 2).tolist(), (characters[start] - base).tolist(), (characters[end] - base).tolist(), strict=True)


def personal_data(documents: DataFrame, model: crf.ChainField) -> DataFrame:
    """The personal data in whole texts.

    Matches of the patterns always stay; the tagger adds spans that overlap none of them. Repeated rows
    are judged each by itself, a null or empty text has no spans, and other columns are ignored.

    :param documents: ``doc_id`` and ``text``.
    :return: ``doc_id`` and ``spans`` by kind (as in ``KINDS``), then start: ``kind``, ``start`` and ``end``
        in characters, end exclusive, and ``written`` (whether a pattern matches it in full).
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("written", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(1)):
                found: list[list[tuple[int, int, int, bool]]] = [[] for _ in offsets[1:]]
                sure = np.concatenate([[0], np.cumsum((data - 48 < 10) | (data == 64))])
                for k in np.flatnonzero(np.diff(sure[offsets])).tolist():
                    found[k] = [(*s, True) for s in pattern_spans(data[offsets[k] : offsets[k + 1]].tobytes().decode())]
                written = [sorted((s[1], s[2]) for s in f) for f in found]
                for k, kind, start, end in tagged_spans(data, offsets, model):
                    if not any(a < end and start < b for a, b in written[k]):
                        found[k].append((kind, start, end, False))
                rows = [[{"kind": KINDS[s[0]], "start": s[1], "end": s[2], "written": s[3]} for s in sorted(f)] for f in found]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(rows)), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    kind = dict(documents.select("doc_id").dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint, written: boolean>>")
