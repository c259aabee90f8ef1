"""Collocations, the prefix tree and the personal-data tagger on small rows made up for the tests."""

import collections
import re

import numpy as np
import pytest

from ledgerlens.llm import collocations, personal_data, prefix_trie
from ledgerlens.llm.personal_examples import labelled_examples


def _brute_collocations(rows, least):
    counts, total = collections.Counter(), collections.Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, min(5, len(words) - i) + 1):
                    counts[(lang or "und", *words[i : i + k])] += 1
    frequent = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    rows = []
    for (lang, *words), a in frequent.items():
        text = " ".join(words)
        if any(p[0] == lang and len(p) > len(words) + 1 and f" {text} " in f" {' '.join(p[1:])} " and n >= a for p, n in frequent.items()):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * total[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        rows.append((lang, -score, -a, text.encode(), left, right, total[lang]))
    rows.sort()
    ranks = collections.Counter()
    out = []
    for lang, score, a, text, left, right, n in rows:
        ranks[lang] += 1
        out.append((lang, ranks[lang], text.decode(), -a, left, right, n, -score))
    return out


@pytest.mark.parametrize("common", [0.002, 0.05])
def test_collocations_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(collocations, "COMMON", common)
    monkeypatch.setattr(collocations, "ROUTED", 300)
    pick = np.random.default_rng(3)
    words = ["the", "The", "of", "of", "New", "york", "é", "日本", "a-b", "x."] + [f"w{k}" for k in range(12)]
    rows = [(lang, " ".join(pick.choice(words, 60)) + "\nnew york, stock exchange new york") for lang in ("en", "fr", None) for _ in range(20)]
    rows += [(None, None), ("en", ""), ("en", " \t\n"), ("de", "one"), ("en", "again " * 500), *rows[:5]]
    table = spark.createDataFrame([(a, b, 1) for a, b in rows], "lang string, text string, n int")
    want = _brute_collocations(rows, 5)
    got = sorted(tuple(r) for r in collocations.collocations(table, least=5, top=10_000).collect())
    assert len(want) > 100 and got == want
    top = sorted(tuple(r) for r in collocations.collocations(table, least=5, top=7).collect())
    assert top == [r for r in want if r[1] <= 7]
    assert collocations.collocations(table.limit(0)).count() == 0


def _brute_trie(conversations):
    members = collections.defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        parent = members[path[:-1]][0] if path else None
        rows.append((ids[0], len(path), parent, len(ids), len(children), len(leaves), saved))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("places, shard", [(256, 4096), (2, 5)])
def test_prefix_trie_equals_brute_force(spark, monkeypatch, places, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_PLACES", places)
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard)
    pick = np.random.default_rng(5)
    turns = {c: [(str(pick.choice(["user", "assistant"])), str(pick.choice(["", "é", "a", "long text"]))) for _ in range(pick.integers(1, 7))] for c in range(40)}
    turns |= {100 + c: [("user", "a")] * 9 for c in range(20)} | {200: [("user", "a")] * 30}
    rows = [(c, k if k else None, r or None, t or None, "extra") for c, v in turns.items() for k, (r, t) in enumerate(v)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    turns[300] = []
    nodes, ends = prefix_trie.prefix_trie(table, spark.createDataFrame([(c,) for c in turns], "conv_id long"))
    got = sorted((tuple(r)[:7] for r in nodes.collect()), key=lambda r: r[:2])
    assert got == _brute_trie(turns)
    keys = {r.node: r.depth for r in nodes.collect()}
    assert {r.conv_id: keys[r.node] for r in ends.collect()} == {c: len(v) for c, v in turns.items()}
    assert [t.count() for t in prefix_trie.prefix_trie(table.limit(0))] == [0, 0]


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain_spans(text):
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            luhn = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
            if {
                "email": True,
                "ip": kind != "ip" or all(int(p) <= 255 for p in m.group().split(".")),
                "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                yield number, *m.span()


def test_patterns_match_as_plain_regular_expressions():
    pick = np.random.default_rng(1)
    parts = ["1", "2", "25", "300", ".", ".", "-", " ", "@", "@", "a", "_", "+", "(", ")", "é", "4111111111111111", "%", "x.y"]
    for _ in range(5000):
        text = "".join(pick.choice(parts, pick.integers(1, 22)))
        assert personal_data.pattern_spans(text) == list(_plain_spans(text)), text
    for text in ("a" * 300_000, "1." * 100_000, "1 " * 100_000, "+1" * 100_000, "a@" * 100_000):
        personal_data.pattern_spans(text)  # in linear time


def test_tagger_finds_unseen_personal_data_and_keeps_what_is_written_in_full(spark):
    model = personal_data.fit_tagger(labelled_examples())
    examples = labelled_examples(600, seed=77)
    texts = [t for t, _ in examples] + [None, "", "plain words, and no numbers. " * 2000, "12 " * 20_000]
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(0, texts[0], "x")], "doc_id long, text string, spans string")
    rows = personal_data.personal_data(table, model).collect()
    assert len(rows) == len(texts) + 1
    found = {r.doc_id: r.spans for r in rows}
    for k, text in enumerate(texts[: len(examples)]):
        assert [(personal_data.KINDS.index(s.kind), s.start, s.end) for s in found[k] if s.written] == sorted(_plain_spans(text))
    unwritten = {(k, *s) for k, (t, spans) in enumerate(examples) for s in spans if not any(a < s[2] and s[1] < b for _, a, b in _plain_spans(t))}
    tagged = {(k, s.kind, s.start, s.end) for k in range(len(examples)) for s in found[k] if not s.written}
    assert len(tagged & unwritten) > 0.9 * max(len(tagged), len(unwritten)) > 100
    assert not any(found[k] for k in range(len(examples), len(examples) + 3))
    assert personal_data.personal_data(table.limit(0), model).count() == 0
