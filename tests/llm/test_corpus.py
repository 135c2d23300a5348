"""Every corpus operator against a brute-force version, on the odd tables and on small rows built here.

All texts built here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetspark.llm import (
    encoding,
    exact_dedup,
    extraction,
    licenses,
    near_dedup,
    packing,
    quality_rules,
    repeats,
    token_counts,
    warc,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"w{i * i % 997}" for i in range(3000))
PASSAGE = "".join(f"{i * 7919 % 1000:03d} " for i in range(130))
ROWS = [
    (1, None, None, None, None), (2, "", "en", "a", 0), (3, "one two", "en", "a", 7), (4, "one two", "en", "b", 7),
    (5, LONG, "en", "b", 1), (6, LONG.replace("w25 ", "x ", 1), "en", "b", 1), (7, PASSAGE + "seven", "en", None, 1),
    (8, "eight " + PASSAGE, "en", "c", 1), (9, "Zürich <|endoftext|> 中文 it's 12½", "de", "c", 1), (9, "again", "de", "c", 1),
]


@pytest.fixture(scope="module")
def texts(odd):
    return {r["doc_id"]: r["text"] or "" for r in pq.read_table(os.path.join(odd, "documents.parquet")).to_pylist()}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, DOCS)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_encoding_equals_the_library(spark, odd, texts):
    lib = library("word_bpe_49k.json")
    for r in encoding.encoding_round_trip(spark, odd).collect():
        ids = lib.encode(texts[r.doc_id], add_special_tokens=False).ids
        text = lib.decode(ids, skip_special_tokens=False)
        assert tuple(r)[1:] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text.encode()))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_codec_on_odd_characters(name):
    from fleetspark.llm.bpe import read_vocabulary, shared_codec, vocabulary_path

    lib, codec = library(name), shared_codec(read_vocabulary(vocabulary_path(name)))
    rng, pool = np.random.default_rng(0), list("aAbZé É\t\n\x1c\x85\xa0'sS't1²½٣ªº_-.ΣσςİıŁdž中ー😀́​ﬁ%$…–“�\x00")
    for _ in range(3000):
        text = "".join(rng.choice(pool, rng.integers(0, 25))) + rng.choice(["", "<|endoftext|>", " x"])
        ids = lib.encode(text, add_special_tokens=False).ids
        mine = codec.encode(text)
        assert np.frombuffer(mine, "<u4").tolist() == ids, repr(text)
        assert codec.decode(mine) == lib.decode(ids, skip_special_tokens=False)


def test_token_counts_equal_the_library(spark, odd, texts):
    lib = library("byte_bpe_50k.json")
    for r in token_counts.document_token_counts(spark, odd).collect():
        n = len(lib.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert tuple(r)[1:] == (len(texts[r.doc_id].encode()), n, n > 512)


def test_packing_places_every_id_once(rows):
    pieces = packing.pack_documents(rows).collect()
    covered, sequences = Counter(), defaultdict(list)
    for p in pieces:
        covered[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    totals = {(p.doc_id, p.doc_tokens) for p in pieces}
    assert sum(covered.values()) == sum(n for _, n in totals) and len(totals) == len(ROWS)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS


def test_hilbert_curve_visits_neighbours():
    cells = np.array([(x, y) for x in range(16) for y in range(16)])
    path = cells[np.argsort(packing.hilbert_keys(cells, bits=4))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def shingles(text: str) -> set:
    words = text.encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, odd, texts):
    sets = {k: shingles(t) for k, t in texts.items()}
    places, shared = defaultdict(list), Counter()
    for k in sorted(sets):
        for s in sets[k]:
            shared.update((other, k) for other in places[s])
            places[s].append(k)
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for (a, b), n in shared.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    for r in near_dedup.document_groups(spark, odd).collect():
        assert tuple(r) == (r.doc_id, len(sets[r.doc_id]), root(r.doc_id), root(r.doc_id) == r.doc_id)


def brute_cuts(texts: list[bytes], size: int) -> list[tuple[int, int, str]]:
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if seen[t[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        runs = len(re.findall(b"\1+", gone))
        out.append((sum(gone), runs, sha(bytes(c for c, g in zip(t, gone) if not g))))
    return out


def test_each_passage_is_looked_up_at_one_anchor(spark):
    text = "".join(np.random.default_rng(3).choice(list("abcdefgh \n"), 5000))
    found = repeats.anchor_table(spark.createDataFrame([(1, text)], "doc_id long, text string"), repeats.PASSAGE).collect()
    starts = [s for r in found for s in range(r.position - r.reach_before, r.position + r.reach_after - 399)]
    assert sorted(starts) == list(range(5000 - 399))


@pytest.mark.parametrize("size", [repeats.PASSAGE, repeats.SHORT_PASSAGE])
@pytest.mark.parametrize("gathered", [repeats.GATHERED, 3, 0])
def test_repeats_equal_brute_force(spark, gathered, size):
    rng = np.random.default_rng(2)
    base = "".join(rng.choice(list("abcdefgh \n"), 2500))
    texts = []
    for _ in range(50):
        parts = []
        for _ in range(rng.integers(0, 6)):
            at = rng.integers(0, 2000)
            parts += [base[at:at + rng.integers(300, 700)], str(rng.random()), "ab" * rng.integers(0, 260)]
        texts.append("".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeats.remove_repeats(docs, size, gathered).select("doc_id", "_cut.n_removed", "_cut.n_spans", F.sha2("_cut.rest", 256)).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == brute_cuts([t.encode() for t in texts], size.passage)


def test_exact_copies(spark, odd, texts):
    same = defaultdict(list)
    for k, t in texts.items():
        same[t].append(k)
    for r in exact_dedup.document_copies(spark, odd).collect():
        group = same[texts[r.doc_id]]
        assert tuple(r) == (r.doc_id, max(group), len(group), r.doc_id == max(group), sha(texts[r.doc_id].encode()))


def test_stages_keep_every_text_without_an_id_of_its_own(spark):
    near = LONG.replace("w25 ", "x ", 1)
    data = [(None, "no id"), (None, "no id either"), (None, "copied"), (4, "copied"), (3, "copied"), (None, "twice"), (None, "twice"),
            (9, "nine"), (9, "nine"), (9, "another nine"), (5, LONG), (7, near), (7, "seven"), (None, near + " y"), (8, None), (2, "")]
    docs = spark.createDataFrame([(*r, None, None, None) for r in data], DOCS)
    once = exact_dedup.drop_copies(docs).select("doc_id", "text").collect()
    assert Counter(r.text or "" for r in once) == Counter({t or "" for _, t in data})
    assert {(4, "copied"), (9, "nine"), (9, "another nine"), (None, "no id"), (None, "twice"), (8, None)} <= set(map(tuple, once))
    docs = spark.createDataFrame([(*r, None, None, None) for r in once], DOCS)
    apart = set(map(tuple, near_dedup.drop_near_duplicates(docs).select("doc_id", "text").collect()))
    assert apart == set(map(tuple, once)) - {(7, near), (None, near + " y")}
    docs = spark.createDataFrame([(1, PASSAGE + "seven"), (9, "eight " + PASSAGE), (9, LONG[:900]), (None, PASSAGE)], "doc_id long, text string")
    cut = repeats.drop_repeats(docs.withColumn("n_chars", F.lit(0))).collect()
    assert sorted((r.doc_id or 0, r.text[:9]) for r in cut) == [(0, ""), (1, "seven"), (9, "eight "), (9, LONG[:9])]


def test_radix_trie_keeps_texts_apart():
    trie, want = exact_dedup.RadixTrie(), defaultdict(list)
    for i, text in enumerate([b"", b"ab", b"abc", b"a", b"ab", b"b", b"abd", b"", b"abcde"]):
        trie.insert(text, i)
        want[text].append(i)
    assert sorted(trie.take()) == sorted((t, max(k), len(k)) for t, k in want.items())


def test_archives_give_pages_back(spark):
    page = "<p>" + "x" * 200
    data = [(1, "http://a.example/x", page), (2, "http://b.example/y", page), (3, None, None), (4, "http://a.example/x", "short"),
            (5, "http://a.example/x", "short"), (6, "http://a.example/x", "WARC/1.1\r\n\r\n" + page)]
    from fleetspark.runtime import fresh_folder

    pages, folder = spark.createDataFrame(data, "page_id long, url string, html string"), fresh_folder(spark, "archives")
    _, index = warc.archive_pages(pages, folder)
    got = {r.page_id: r for r in warc.read_records(warc.find_captures(index, folder, pages), folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        k: ("revisit", 1) if k == 2 else ("response", None) for k in range(1, 7)}
    for page_id, _, html in data:
        body = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(body), sha(body))


def test_archived_pages_include_those_without_an_id(spark):
    from fleetspark.runtime import fresh_folder

    page, folder = "<p>" + "x" * 200, fresh_folder(spark, "pages-table")
    data = [(1, "http://a.example/x", page), (None, "http://a.example/x", "short"), (None, None, None), (None, "http://b.example/y", page)]
    spark.createDataFrame(data, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    got = Counter((r.page_id, r.payload_digest) for r in warc.archived_pages(spark, folder).collect())
    assert got == Counter((page_id, sha((html or "").encode())) for page_id, _, html in data)


def test_main_text_leaves_the_rest_of_a_page():
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header><div id=menu><a href=x>Home</a></div>
      <div class=content><h1>Head line</h1><p>First paragraph of some length, with more words to make it long &amp; rich.</p><p>Short.</p>
      <aside>Side bar with a lot of text in it</aside><p>Another   paragraph with <a href=q>a link</a> in it.</p></div><form><label>Name</label></form>
      <section id=comments><p>A reader says lots of things, at length, and then some more of them.</p></section><footer>foot</footer></body></html>"""
    assert extraction.main_text(page) == ("Head line\nFirst paragraph of some length, with more words to make it long & rich.\nShort.\n"
                                          "Another paragraph with a link in it.")
    assert extraction.main_text("") == ""


@pytest.mark.parametrize("middle", [
    "<ul><li>one</li><li>two</li><li>three</li><li>four</li></ul>", "<table><tr><td>1</td><td>2</td><td>3</td><td>4</td></tr></table>",
    "<ul><li><a href=a>First link</a></li><li><a href=b>Second link</a></li><li><a href=c>Third link</a></li></ul>"])
def test_main_text_goes_on_after_short_blocks(middle):
    blocks = ["A paragraph before the list that is long enough to count as text, whatever stands around it.",
              *re.findall(r">([^<>]+)<", middle),
              "A paragraph after the list, which is longer than the one before it and so would be the heavier part of this page."]
    assert extraction.main_text(f"<body><p>{blocks[0]}</p>{middle}<p>{blocks[-1]}</p></body>") == "\n".join(blocks)


@pytest.mark.parametrize("page", [
    "<div class='content sidebar-right'>{}</div>", "<main><div class=elementor-widget>{}</div></main>", "<div id=banner-content>{}</div>",
    "<div class=elementor-widget>{}</div><div class=elementor-widget><p>More text, in a block of its own that is kept as well.</p></div>",
    "<div class=social><article>{}</article></div><p>" + "Other text that is longer than the article. " * 9 + "</p>"])
def test_main_text_stays_whatever_its_container_is_called(page):
    text = "The text of an article that takes up most of its page, or that the page marks as an article."
    menu = "<div class=menu><p>Choose a page</p></div><div class=comments><article class=comment-body>I like it</article></div>"
    got = extraction.main_text(f"<body>{page.format(f'<p>{text}</p>')}{menu}</body>")
    assert text in got and "Choose" not in got and "like it" not in got


def test_licence_phrases_and_expressions():
    assert licenses.evaluate("MIT OR GPL-2.0-only") == ({"mit", "gpl"}, 0.25)
    assert licenses.evaluate("(MIT AND GPL-3.0+) OR Apache-2.0") == ({"mit", "gpl", "apache"}, 0.25)
    assert licenses.evaluate("GPL-2.0 WITH Classpath-exception-2.0")[1] == 0.5
    assert licenses.evaluate("(MIT OR") is None
    assert licenses.scan_text("x MIT license, mit LICENSE")[:5] == (5, 2, 1, 3, "mit")
    assert licenses.scan_text("// SPDX-License-Identifier: Apache-2.0")[4:] == ("", "apache", 0.25)


def test_quality_measures_equal_brute_force(spark, odd, texts):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for r in quality_rules.document_quality(spark, odd).collect():
        text = texts[r.doc_id]
        words = word.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if seen[w] > 1:
                covered.update(range(i, i + 8))
        lines = [line for line in text.split("\n") if word.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.kept and r.base_failed)


@pytest.mark.parametrize("empty", [True, False])
def test_stages_take_odd_rows_and_extra_columns(spark, rows, empty):
    docs = rows.withColumn("count", F.lit(1)).withColumn("value", F.lit("x"))
    docs = docs.limit(0) if empty else docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert kept.count() <= docs.count()
    assert packing.pack_documents(docs).count() == (0 if empty else len(ROWS) + sum(
        (n - 1) // 2048 for n in (r.doc_tokens for r in packing.pack_documents(docs).where("start = 0").collect())))
