"""Phrases whose words stand together more often than their parts alone would explain.

Every place in a text begins a suffix. Suffixes go to tasks by their leading words, and each
task splits its suffixes by a three-way quicksort, word by word: the part that equals the pivot
is one phrase, and its size is the phrase's count. Parts below the least count are given up at once.

Four things keep the shuffle small and even: a suffix ends at the first word that is itself too
rare, each task adds up equal suffixes before it sends them, the most frequent words are sent as
two-byte codes, and a suffix that begins with words found everywhere is routed by its further
words too, so that no leading words fill one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import Words, mixed, small_batches, split_words, text_slices
from ledgerlens.scratch import Scratch

#: Punctuation and line ends that no phrase spans.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Words of a phrase, at most.
LONGEST = 5
#: Bytes of text whose equal suffixes are added up together.
SLICE_BYTES = 6 << 20
#: Words that one task sorts, about.
ROUTED = 500_000
#: A word is common if it makes up more than this share of all words, so there are at most 500 of them.
COMMON = 0.002
#: Size of the table of frequent words' hashes. Beyond some ten million frequent words it lets rare ones pass, which only costs time.
FILTER_BITS = 1 << 26
#: Words that have a two-byte code. Code 0 ends a suffix, code 1 stands for any other word.
CODED = (1 << 16) - 2

_ENDS = np.isin(np.arange(256), np.frombuffer(PIECE_ENDS, np.uint8))
_CLASSES = np.where(_ENDS | np.isin(np.arange(256), (9, 32)), 0, 1).astype(np.uint8)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_FACTORS = mixed(np.arange(1, LONGEST + 1, dtype=np.uint64)) | np.uint64(1)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SLICE_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _keyed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray, Words, np.ndarray]]:
    """For each stretch of texts: its languages, each word's language, the words, and keys that tell words of all languages apart."""
    for table in _gathered(batches):
        if not table.num_rows:
            continue
        lang, text = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns)
        coded = lang.fill_null("und").dictionary_encode()
        names = coded.dictionary.to_pylist()
        salts = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little") for n in names], np.uint64)
        numbers = coded.indices.to_numpy()
        for at, data, offsets in text_slices(text, SLICE_BYTES):
            words = split_words(_LOWER[data], offsets, _CLASSES)
            own = np.repeat(numbers[at : at + len(words)], np.diff(words.first))
            yield names, own, words, mixed(words.hashes() ^ salts[own])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for names, own, words, keys in _keyed_words(batches):
        number, distinct = pd.factorize(keys)
        example = np.zeros(len(distinct), np.int64)
        example[number] = np.arange(len(number))
        length = words.end[example] - words.start[example]
        ends = np.concatenate([[0], np.cumsum(length)])
        letters = words.data[np.arange(ends[-1]) + np.repeat(words.start[example] - ends[:-1], length)]
        text = pa.Array.from_buffers(pa.large_string(), len(distinct), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
        lang = pa.array(names, pa.string()).take(pa.array(own[example]))
        counts = pa.array(np.bincount(number, minlength=len(distinct)))
        yield pa.RecordBatch.from_arrays([lang, text.cast(pa.string()), pa.array(distinct.view(np.int64)), counts], ["lang", "word", "key", "n"])


def _suffixes(words: Words, keys: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct suffixes of at least two frequent words: a row for each place in them (0: ended), where one begins, and their counts."""
    bit = keys % np.uint64(FILTER_BITS)
    known = (frequent[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
    ends = np.concatenate([[0], np.cumsum(_ENDS[words.data])])
    piece = ends[words.start] + np.repeat(np.arange(len(words)), np.diff(words.first))
    follows = np.zeros(len(keys) + LONGEST, bool)  # whether the word goes on a phrase of the word before
    follows[1 : len(keys)] = known[1:] & known[:-1] & (piece[1:] == piece[:-1])
    padded = np.concatenate([keys, np.zeros(LONGEST, np.uint64)])
    start = np.flatnonzero(follows[1 : len(keys) + 1])
    table, alive = np.zeros((LONGEST, len(start)), np.uint64), np.ones(len(start), bool)
    table[0] = keys[start]
    for depth in range(1, LONGEST):
        alive = alive & follows[start + depth]
        table[depth] = np.where(alive, padded[start + depth], 0)
    order = np.lexsort(table[::-1])
    table = table[:, order]
    first = np.flatnonzero(np.append(True, (table[:, 1:] != table[:, :-1]).any(axis=0))) if len(start) else start
    return table[:, first], start[order][first], np.diff(np.append(first, len(start)))


def _packed(codes: np.ndarray, table: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Suffixes as compressed codes and counts, and the keys of words without a code."""
    planes = codes.astype("<u2").reshape(-1, 1).view(np.uint8).T  # low bytes, then high bytes
    return pa.compress(planes.tobytes() + counts.astype("<u4").tobytes(), "zstd", asbytes=True), table[codes == 1].tobytes()


def _unpacked(size: int, packed: bytes, others: bytes, coded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(pa.decompress(packed, size * (2 * LONGEST + 4), "zstd"), np.uint8)
    codes = raw[: 2 * LONGEST * size].reshape(2, -1).T.copy().view("<u2").reshape(LONGEST, size)
    table = coded[codes]
    table[codes == 1] = np.frombuffer(others, np.uint64)
    return table, raw[2 * LONGEST * size :].view("<u4").astype(np.int64)


def _routes(table: np.ndarray, common: np.ndarray, routes: int) -> np.ndarray:
    """The task of each suffix, by its words up to the first that isn't common, two at least."""
    key = table[0] * _FACTORS[0] + table[1] * _FACTORS[1]
    further = np.isin(table[0], common) & np.isin(table[1], common)
    for depth in range(2, LONGEST):
        key += np.where(further, table[depth] * _FACTORS[depth], 0).astype(np.uint64)
        further &= np.isin(table[depth], common)
    return (mixed(key) % np.uint64(routes)).astype(np.int64)


def count_phrases(table: np.ndarray, counts: np.ndarray, least: int, common: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Phrases and their counts among some suffixes, by multikey quicksort.

    Phrases below ``least`` are left out, unless all their words are ``common``: other tasks have more of those.

    :param table: a row for each place in a suffix, 0 where it has ended.
    """
    everywhere = set(common.tolist())
    parts = [(np.arange(table.shape[1]), [], True)]
    while parts:
        at, before, shared = parts.pop()
        depth = len(before)
        if int(counts[at].sum()) < least:
            at = at[np.isin(table[depth, at], common)] if shared else at[:0]
        if not len(at):
            continue
        words = table[depth, at]
        pivot = words[len(words) // 2]
        parts += [(at[words < pivot], before, shared), (at[words > pivot], before, shared)]
        equal = at[words == pivot]
        if not pivot:
            continue
        phrase, n = [*before, int(pivot)], int(counts[equal].sum())
        shared = shared and phrase[-1] in everywhere
        if depth and (n >= least or shared):
            yield phrase, n
        if depth + 1 < table.shape[0] and (n >= least or shared):
            parts.append((equal, phrase, shared))


def phrase_counts(documents: DataFrame, words: DataFrame, least: int, scratch: Scratch) -> DataFrame:
    """``words`` (keys) and ``n`` of all phrases of 2 to 5 words that occur ``least`` times."""
    bit = F.expr(f"pmod(pmod(key, {FILTER_BITS}) + {FILTER_BITS}, {FILTER_BITS}) + 1")  # a power of two: the same for signed and unsigned keys
    bits = words.filter(F.col("n") >= least).select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
    frequent = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, bitmap in bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit"))).collect():  # 4 kB each, FILTER_BITS in all
        frequent[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(bitmap, np.uint8)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = np.array([r.key for r in words.filter(F.col("n") > total * COMMON).select("key").collect()], np.int64).view(np.uint64)  # 500 at most
    routes = max(documents.sparkSession.sparkContext.defaultParallelism, total // ROUTED)
    level = F.floor(8 * F.log2("n"))
    sizes = sorted(words.groupBy(level.alias("level")).count().collect(), reverse=True)  # a few hundred rows
    lowest = max([r.level + 1 for r, n in zip(sizes, np.cumsum([r["count"] for r in sizes]), strict=True) if n > CODED], default=0)
    most = words.filter(level >= lowest).select("key").collect()  # CODED at most
    coded = np.concatenate([np.zeros(2, np.uint64), np.array([r.key for r in most], np.int64).view(np.uint64)])
    by_key = np.argsort(coded[2:]) + 2

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, found, keys in _keyed_words(batches):
            table, start, counts = _suffixes(found, keys, frequent)
            if not len(counts):
                continue
            near = by_key[np.minimum(np.searchsorted(coded[by_key], keys), len(by_key) - 1)]
            code = np.append(np.where(coded[near] == keys, near, 1), np.zeros(LONGEST, np.int64))
            codes = np.where(table > 0, code[start + np.arange(LONGEST)[:, None]], 0)
            route = _routes(table, common, routes)
            order = np.argsort(route, kind="stable")
            ends = np.flatnonzero(np.append(np.diff(route[order]) > 0, True)) + 1
            parts = np.split(order, ends[:-1])
            rows = [(int(route[p[0]]), len(p), *_packed(codes[:, p], table[:, p], counts[p])) for p in parts]
            types = {"route": pa.int64(), "size": pa.int64(), "packed": pa.binary(), "others": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types.values(), strict=True)], list(types))

    def split(group: pd.DataFrame) -> pd.DataFrame:
        tables, counts = zip(*(_unpacked(*row, coded) for row in group[["size", "packed", "others"]].itertuples(index=False)), strict=True)
        found = list(count_phrases(np.concatenate(tables, axis=1), np.concatenate(counts), least, common))
        return pd.DataFrame({"words": [np.array(p, np.uint64).view(np.int64) for p, _ in found], "n": [n for _, n in found]})

    sent = documents.select("lang", "text").mapInArrow(send, "route bigint, size bigint, packed binary, others binary")
    parts = sent.groupBy("route").applyInPandas(split, "words array<bigint>, n bigint")
    return scratch.save(parts.groupBy("words").agg(F.sum("n").alias("n")).filter(F.col("n") >= least), "phrases")


def collocations(documents: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of 2 to 5 words that hold together best, for each language.

    Words are runs without blanks or tabs, A-Z in lower case; phrases don't span ``.,;:!?`` or line ends.
    A phrase that occurs ``least`` times is cut after each of its words; with counts a of the phrase, l and r of
    the two parts and n of all words, a cut scores 1000 * a * n / (l * r), rounded down. The lowest score counts,
    then the earliest cut. Phrases that never occur outside one longer phrase are left out.

    Words are told apart by 64-bit hashes. Repeated rows count as often as they occur; a null text is empty, a null
    language is ``und``; other columns are ignored. A table without phrases gives no rows.

    :param documents: ``lang`` and ``text``.
    :return: the ``top`` phrases of each language by score, then count, then text: ``lang``, ``rank`` from 1,
        ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    scratch = Scratch(documents.sparkSession, "collocations")
    with small_batches(documents.sparkSession):
        counted = documents.select("lang", "text").mapInArrow(_count_words, "lang string, word string, key bigint, n bigint")
        words = scratch.save(counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "words")
        phrases = phrase_counts(documents, words, least, scratch)

    longer = phrases.filter("size(words) > 2").select("n", F.expr("explode(array(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1)))").alias("words"))
    longer = longer.groupBy("words").agg(F.max("n").alias("longer"))
    candidates = phrases.join(longer, "words", "left").filter("longer is null or longer < n").select("words", F.col("n").alias("a"))

    singles = words.filter(F.col("n") >= least).select(F.array("key").alias("part"), "n", "lang")
    parts = singles.unionByName(phrases.select(F.col("words").alias("part"), "n"), allowMissingColumns=True)
    cuts = candidates.select("*", F.expr("explode(sequence(1, size(words) - 1))").alias("k"))
    cuts = cuts.select("*", F.expr("slice(words, 1, k)").alias("left"), F.expr("slice(words, k + 1, size(words))").alias("right"))
    cuts = cuts.join(parts.select(F.col("part").alias("left"), F.col("n").alias("l"), "lang"), "left")
    cuts = cuts.join(parts.select(F.col("part").alias("right"), F.col("n").alias("r")), "right")
    whole = cuts.groupBy("words", "a").agg(F.max("lang").alias("lang"), F.collect_list(F.struct("k", "l", "r")).alias("cuts"))

    wide = "cast({} as decimal(38, 0))".format
    score = f"(1000 * {wide('a')} * {wide('n')}) div ({wide('c.l')} * {wide('c.r')})"
    scored = whole.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
    scored = scored.withColumn("cut", F.expr(f"array_min(transform(cuts, c -> struct({score} as score, c.k, c.l, c.r)))"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    leading = scratch.save(scored.withColumn("place", F.rank().over(best)).filter(F.col("place") <= top).drop("place", "cuts"), "leading")

    spelled = leading.select("words", F.posexplode("words").alias("at", "key")).join(words.select("key", "word"), "key")
    spelled = spelled.groupBy("words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    ranked = leading.join(spelled, "words").withColumn("phrase", F.concat_ws(" ", "spelled.word"))
    final = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return ranked.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
