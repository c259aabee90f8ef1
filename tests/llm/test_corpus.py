"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made up for the tests."""

import gzip
import hashlib
import itertools
import json
import os
import random
import re
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from ledgerlens.llm import chat, dom, fingerprints, main_text, mixing, near_duplicates, packing, quality, token_lengths, vector_search, warc
from ledgerlens.scratch import Scratch

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "One"), (6, "x " * 30_000), (7, "é —   日本")]
WORDS = [f"w{k}" for k in range(400)]


def texts(seed: int, copies: int = 30) -> list[tuple[int, str | None]]:
    pick = random.Random(seed)
    rows = list(ODD)
    for _ in range(12):
        base = pick.choices(WORDS, k=pick.choice((4, 40, 150)))
        for _ in range(copies // 6):
            changed = [w if pick.random() > 0.01 else pick.choice(WORDS) for w in base]
            rows.append((len(rows) + 1, " ".join(changed)))
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, size string")


def test_near_duplicate_components_equal_brute_force(spark):
    rows = texts(1)
    sets = {}
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i, _ in rows}
    for a, b in itertools.combinations(root, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    got = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in root}
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


def test_packing_keeps_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    rows, whole = texts(2) + [(999, "Don't,x 'tis a\"b 12 é")], Tokenizer.from_file(path)
    packed = packing.pack_documents(frame(spark, rows), path, capacity=256).collect()
    for i, text in rows:
        pieces = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces])
        assert ids.tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == [256 * k for k in range(len(pieces))]
    for _, group in itertools.groupby(sorted(packed, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for r in group:
            assert r.offset == at
            at += r.length
        assert at <= 256


@pytest.mark.parametrize("seed", range(40))
def test_packing_plans_fill_sequences(seed):
    pick = np.random.default_rng(seed)
    capacity = int(pick.integers(4, 60))
    counts = pick.integers(0, 9, capacity + 1) * pick.integers(0, 2, capacity + 1)
    counts[0], counts[1] = 0, 1
    plan = packing.plan_packing(counts, capacity)
    lengths = np.repeat(np.arange(capacity + 1), counts)
    sequence, offset = plan.places(lengths, np.concatenate([np.arange(c) for c in counts]))
    taken = {(s, o + k) for s, o, n in zip(sequence, offset, lengths, strict=True) for k in range(n)}
    assert len(taken) == lengths.sum() and max(o for _, o in taken) < capacity
    assert plan.sequences <= -(-lengths.sum() // capacity) * 1.5 + 1


def test_mix_takes_targets_to_the_word(spark):
    rows = [(k, None if k % 7 == 0 else f"s{k % 3}", "w " * (k % 50)) for k in range(1, 600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = mixing.mix_sources(docs, shard_words=2000).collect()
    again = mixing.mix_sources(docs.repartition(5), shard_words=2000).collect()
    assert sorted(map(str, mix)) == sorted(map(str, again))
    assert len({d.shard for r in mix for d in r.draws}) > 3
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        assert sum(d.words for r in own for d in r.draws) == round(own[0].target) <= 3 * own[0].source_size + 1
    assert all(sum(d.words for d in r.draws) <= 3 * r.size for r in mix)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_quality_scores_tell_held_out_noise(spark):
    pick = random.Random(3)
    rows = [(k, " ".join(w + ("" if k % 4 else pick.choice(("$$$", "%%%"))) for w in pick.choices(WORDS, k=40))) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(300)], "doc_id long, quality int")
    docs = frame(spark, rows + [(1000, None)])
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all((scores[k] >= 0.5) == (k % 4 > 0) for k in range(300, 400)) and 0 <= scores[1000] <= 1


def cut(text: str) -> set[str]:
    parts, at = set(), 0
    while at < len(text):
        length = 4 if at < 16 else 16 if at < 64 else 64 if at < 256 else 250
        run = re.match(r"\n+" if text[at] == "\n" else r"[^\n]+", text[at:])[0]
        parts.add(run[: 250 if run[0] == "\n" else length])
        at += min(len(run), 250 if run[0] == "\n" else length)
    return parts


def common_share(a: str, b: str) -> float:
    both, either = (sum(map(len, s)) for s in (cut(a) & cut(b), cut(a) | cut(b)))
    return both / either if either else 1.0


def test_fingerprint_likeness_is_the_share_of_parts(spark):
    rows = [(i, t if t is None else t[:9000].replace("w1", "\nw1")) for i, t in texts(4, copies=12)]
    rows += [(len(rows) + 1, rows[-1][1]), (len(rows) + 2, "\n" * 600 + "abc" * 90)]
    made = fingerprints.fingerprint_edits(frame(spark, rows)).cache()
    got = {r.doc_id: r for r in made.collect()}
    for k, (i, t) in enumerate(rows):
        own, following = t or "", rows[(k + 1) % len(rows)][1] or ""
        quarter = len(own) // 4
        edited = own[: len(own) - quarter] + following[:quarter]
        assert got[i].n_chars == len(own) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].near_edited == pytest.approx(common_share(own, edited))
        assert got[i].near_next == pytest.approx(common_share(own, following))
        assert (got[i].fingerprint == got[rows[k - 1][0]].fingerprint) == (own == (rows[k - 1][1] or ""))
    stored = made.select("near_edited", fingerprints.likeness(*(fingerprints.read(F.col(c)) for c in ("fingerprint", "edited_fingerprint"))).alias("again"))
    assert all(r.again == r.near_edited for r in stored.collect())
    assert fingerprints.fingerprint_edits(frame(spark, [])).count() == 0


def test_overfull_tables_are_made_larger(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "PER_TABLE", 14)
    text = "".join(f"line {k}\n" for k in range(60))
    rows = [(1, text), (2, text.replace("line 7\n", "")), (3, "line 8\n" * 2)]
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(frame(spark, rows)).collect()}
    assert any(len(t.split(",")) > fingerprints.SIZES[0] for t in got[1].fingerprint.split(" ")[1:])
    assert [got[k].near_next for k in (1, 2, 3)] == pytest.approx([common_share(rows[k][1], rows[(k + 1) % 3][1]) for k in range(3)])


def test_short_texts_are_like_their_edits(spark):
    rows = [(k, " ".join(random.Random(k).choices(WORDS, k=k))) for k in (4, 10, 25, 50)]
    assert all(r.near_edited > 0.3 for r in fingerprints.fingerprint_edits(frame(spark, rows)).collect())


def test_cover_tree_search_equals_brute_force():
    pick = np.random.default_rng(5)
    data = np.rint(pick.normal(size=(900, 6)) * 9 + pick.integers(0, 4, (900, 1)) * 20)
    data[300:400] = data[300]
    scores, ids = vector_search.top_products(data[:90], np.arange(90), data, np.arange(900), 5)
    for q in range(90):
        order = [k for k in np.lexsort((np.arange(900), -(data @ data[q]))) if k != q][:5]
        assert ids[q].tolist() == order and scores[q].tolist() == (data @ data[q])[order].tolist()


def test_evenly_spread_vectors_get_small_leaves():
    data = np.rint(np.random.default_rng(6).normal(size=(3000, 64)) * 40)
    stack, leaves = [vector_search.cover_tree(data, np.arange(3000), 0)], []
    while stack:
        node = stack.pop()
        assert np.sqrt(((data[node.rows] - node.center) ** 2).sum(axis=1)).max() <= node.radius + 1e-6
        stack += node.children
        leaves += [] if node.children else [node.rows]
    assert sorted(np.concatenate(leaves)) == list(range(3000)) and max(map(len, leaves)) <= vector_search.LEAF


def test_blocks_of_queries_and_data_find_the_best(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 60)
    data = np.rint(np.random.default_rng(7).normal(size=(200, 8)) * 9)
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], "vec_id long, vector array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in vector_search.search(vectors, vectors, 3).collect()}
    for q in range(200):
        order = [k for k in np.lexsort((np.arange(200), -(data @ data[q]))) if k != q][:3]
        assert [found[q, n] for n in (1, 2, 3)] == order


def test_repaired_roles_cost_the_least():
    for roles in itertools.product(("system", "user", "assistant", None), repeat=4):
        total = chat.part_costs(list(roles))
        joined = (chat.part_costs(list(roles[:2]))[:, :, None] + chat.part_costs(list(roles[2:]))[None]).min(axis=1)
        assert np.array_equal(total[:, :3], joined[:, :3])
        before = chat.START
        for role, insert, merged in chat.repair(list(roles), chat.START, int(total[chat.START, 1:3].argmin()) + 1):
            assert merged == (role == before)
            assert merged or role in chat.LEGAL[insert if insert >= 0 else before]
            before = role


@pytest.mark.parametrize("size", [1, 2, 1024])
def test_chats_render_with_odd_rows(spark, monkeypatch, size):
    monkeypatch.setattr(chat, "PART_TURNS", size)
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "user", None), (1, None, None, "end"), (2, 5000, "assistant", "b"), (2, 3, "system", "a")]
    got = {(r.conv_id, r.part): r.rendered for r in chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert len(got) == {1: 5, 2: 3, 1024: 2}[size]
    whole = {i: "".join(got[k] for k in sorted(got) if k[0] == i) for i in (1, 2)}
    assert whole[1] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nend<|end|>\n"
    assert whole[2] == "<|system|>\na<|end|>\n<|user|>\n<|end|>\n<|assistant|>\nb<|end|>\n"


def test_turns_without_numbers_are_cut_into_parts(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 100)
    # made-up turns: one long conversation whose numbers are missing or restart, beside short ones
    rows = [(None, None if k % 2 else k % 6, "user", f"t{k:04}") for k in range(2050)] + [(k, 0, "user", "hi") for k in range(50)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = sorted((r for r in chat.format_chats(turns).collect() if r.conv_id is None), key=lambda r: r.part)
    assert [r.turns for r in got] == [100] * 20 + [50]
    ordered = sorted(rows[:2050], key=lambda r: (r[1] is None, r[1] or 0, r[3]))
    assert "".join(r.rendered for r in got) == "<|user|>\n" + "\n".join(r[3] for r in ordered) + "<|end|>\n"


def test_context_limits_equal_sums(spark):
    lengths = [1, 1, 5, 9, 9, 9, 40]
    counts = spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long")
    for r in token_lengths.context_limits(token_lengths.length_histogram(counts)).collect():
        assert r.kept_tokens == sum(min(n, r.context_limit) for n in lengths)
        assert r.whole_tokens == sum(n for n in lengths if n <= r.context_limit)
        assert r.share_within == pytest.approx(sum(n <= r.context_limit for n in lengths) / len(lengths))


def test_main_text_leaves_out_surroundings(spark):
    article = "".join(f"<p>Sentence {k} of the article, with &amp; more<br>words in it.</p>" for k in range(6))
    page = f"<html><body><div class='menu'><a href='/'>Home</a></div><div class='content'><h1>Title</h1>{article}</div><div class='comments'><p>Nice one!</p></div><footer>&copy; us</footer></body></html>"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.main_text(pages, main_text.fit_main_text(pages, layouts=400)).collect()}
    assert got[1].split("\n") == ["Title", *(f"Sentence {k} of the article, with & more words in it." for k in range(6))]
    assert got[2] == got[3] == ""


def test_archive_derivatives_read_back(spark):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n9\r\n<p>a b</p\r\n1\r\n>\r\n0\r\n\r\n"
    head = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Target-URI", "http://a/"), ("WARC-Payload-Digest", "sha1:X")]
    rows = [(1, warc.write_record(head, http)), (2, None), (3, b"junk")]
    got = warc.derive_records(spark.createDataFrame(rows, "source_id long, record binary")).collect()
    made = {r.record_type: r for r in got if r.source_id == 1}
    assert made["conversion"].content == "a b" and {r.refers_to for r in made.values()} == {"<urn:uuid:1>"}
    assert all(r.payload_digest == "sha1:X" and r.content.encode() in bytes(r.record) for r in made.values())
    assert [r.error is not None for r in got if r.source_id > 1] == [True, True]


def response(body: bytes, *http: str) -> bytes:
    head = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Concurrent-To", "<urn:uuid:2>"), ("WARC-Concurrent-To", "<urn:uuid:3>")]
    return warc.write_record(head, "\r\n".join(["HTTP/1.1 200 OK", *http, "", ""]).encode() + body)


def test_archive_payloads_as_servers_send_them(spark):
    page = "<meta charset=iso-8859-1><p>caf\u00e9</p>".encode("latin-1")
    html, members = "Content-Type: text/html", gzip.compress(b"<p>one</p>") + gzip.compress(b"<p>two</p>")
    bare = zlib.compressobj(wbits=-15)
    long = b"<p>" + b"word " * 400_000 + b"</p>"
    cases = {
        1: (response(b"\x89PNG\r\n\0\0", "Content-Type: image/png"), None),
        2: (response(members, html, "Content-Encoding: gzip"), "one\ntwo"),
        3: (response(page, html), "caf\u00e9"),
        4: (response(b"\x0b\x02\x80", html, "Content-Encoding: br"), None),
        5: (response(zstandard.compress(b"<p>one</p>"), html, "Content-Encoding: zstd"), "one"),
        6: (response(bare.compress(b"<p>one</p>") + bare.flush(), html, "Content-Encoding: deflate"), "one"),
        7: (response(members[:20], html, "Content-Encoding: gzip"), None),
        8: (response(b'{"a": 1}', "Content-Type: application/json"), '{"a": 1}'),
        9: (response(b"", html), ""),
        10: (response(long, html), long[3:-5].decode()),
    }
    rows = [(k, record, "extra") for k, (record, _) in cases.items()]
    table = spark.createDataFrame(rows, "source_id long, record binary, content string")
    got = {(r.source_id, r.record_type): r for r in warc.derive_records(table).collect()}
    assert {k: got[k, "conversion"].content if (k, "conversion") in got else None for k in cases} == {k: text and text.strip() for k, (_, text) in cases.items()}
    assert [k for k in cases if got[k, "metadata"].error] == [4, 7]
    headers = json.loads(got[1, "metadata"].content)["WARC-Header"]
    assert [value for name, value in headers if name == "WARC-Concurrent-To"] == ["<urn:uuid:2>", "<urn:uuid:3>"]
    assert warc.derive_records(table.limit(0)).count() == 0


def test_broken_markup_closes_as_in_browsers():
    assert dom.text_of(dom.parse("<p><b>one<br>two<p>three</p><ul><li>x<li>y</ul><script>no</script>")) == "one two\nthree\nx\ny"


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>t</title><meta name=a><body><p>one</p><p>two</p></body></html>",
        "<head><style>s</style><p>one<p>two",
        "<title>t</title><p>one</p><iframe src=a><p>two</p>",
        "<head><script>s</script></head><p>one</p><object data=a><noscript><iframe></noscript><p>two</p><object>no</object>",
        "<p>one<select><option>no</select><svg><svg><title>no</title></svg>no</svg><p>two<script>no<p>no",
    ],
)
def test_unclosed_heads_and_frames_leave_the_page(page):
    assert dom.text_of(dom.parse(page)) == "one\ntwo"


def test_scratch_tables_can_be_released(spark):
    scratch = Scratch(spark, "test")
    assert scratch.save(spark.range(3), "t").count() == 3
    scratch.release("t")
