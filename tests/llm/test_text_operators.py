"""The text operators against plain versions of themselves, on small rows made up for the tests."""

import base64
import hashlib
import io
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from rxsignal.llm import contamination, fingerprints, similarity, warc
from rxsignal.llm.bpe import Encoder, decode_tokens, encode_texts
from rxsignal.llm.components import connected_components
from rxsignal.llm.jobs import RULES, ranks_path
from rxsignal.llm.languages import identify_languages, learn_languages
from rxsignal.llm.passages import remove_repeated_passages
from rxsignal.llm.quality import score_quality, train
from rxsignal.llm.url_rules import judge_urls, rules_table
from rxsignal.llm.wrappers import align, extract_articles, fold, page_article, page_slots

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOC = "doc_id long, text string, N_WORDS string"


def words_of(seed, n, vocabulary=500):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, empty, null, repeated and long texts, and a column that clashes."""
    base, shared = words_of(1, 60), words_of(2, 12)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:-1], "Other"]), " ".join(["x", *base[1:]]), "\n".join(words_of(3, 50) + shared),
             "!".join(shared + words_of(4, 50)), "", None, "one", "One!", "é漢 \t ünï", " ".join(words_of(5, 4000)), "a " * 90, "a " * 90]
    return spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] + [(0, texts[0], "old")], DOC)


def test_repeated_passages_go_and_the_rest_stays(docs, spark):
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()]
    count = Counter(tuple(w[i:i + 8]) for _, w in rows for i in range(len(w) - 7))
    expected = Counter()
    for id_, w in rows:
        gone = {j for i in range(len(w) - 7) if count[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        expected[id_, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)] += 1
    found = remove_repeated_passages(docs, window=8)
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(r.kept_text.split())) for r in found.collect()) == expected
    assert remove_repeated_passages(spark.createDataFrame([], DOC)).count() == 0


@pytest.mark.parametrize("limit", [1 << 20, 40])  # all items at once, and in several passes
def test_benchmark_passages_are_found(docs, spark, monkeypatch, limit):
    monkeypatch.setattr(contamination, "PATTERN_BYTES", limit)
    items = [(1, " ".join(words_of(2, 12)).upper()), (2, "ONE"), (2, "é漢"), (3, None), (None, "w1"), (4, "...")]
    found = contamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"), window=10)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    expected = Counter()
    for row in docs.collect():
        w, hit, names = split(row.text), set(), set()
        for id_, text in items:
            item = split(text)
            n = min(10, len(item))
            for window in [item[i:i + n] for i in range(len(item) - n + 1)] if n else []:
                for i in range(len(w) - n + 1):
                    if w[i:i + n] == window:
                        hit |= set(range(i, i + n))
                        names |= {str(id_)} - {"None"}
        expected[row.doc_id, len(w), len(hit), tuple(sorted(names))] += 1
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.found_items)) for r in found.collect()) == expected
    nothing = contamination.find_benchmark_passages(docs, spark.createDataFrame([], "item_id long, text string"))
    assert nothing.filter("n_hit > 0").count() == 0


@pytest.mark.parametrize("block", [512, 2])  # a group in one block, and over several
def test_similar_documents_match_all_pairs(docs, spark, monkeypatch, block):
    monkeypatch.setattr(similarity, "BLOCK", block)
    sets = {}
    for row in docs.filter("doc_id > 0").collect():
        w = re.findall("[0-9a-z\x80-\U0010ffff]+", (row.text or "").lower())
        sets[row.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = {i: {j for j in sets if j != i and a and len(a & sets[j]) >= 0.8 * len(a | sets[j])} for i, a in sets.items()}
    found = {r.doc_id: r for r in similarity.similar_documents(docs.filter("doc_id > 0")).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in links.items()}
    for i, near in links.items():
        assert all(found[i].class_id == found[j].class_id for j in near) and found[i].class_id <= i
    assert similarity.similar_documents(spark.createDataFrame([], DOC)).count() == 0


@pytest.mark.parametrize("block", [1024, 7])  # a bucket in one block, and over several
def test_near_copies_among_half_similar_texts(spark, monkeypatch, block):
    """Texts that share a bucket with many others, which are unlike them, are still compared with each other."""
    monkeypatch.setattr(similarity, "BUCKET_BLOCK", block, raising=False)
    monkeypatch.setattr(similarity, "BANDS", 1)  # so that no other bucket makes up for it
    common = words_of(10, 64, 10**6)
    texts = [" ".join([*common, *words_of(100 + i, 24, 10**6), *last]) for i in range(80) for last in (["a"], ["b"])]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    band = [v[:2 * similarity.ROWS] for part in similarity._sketch(5)([batch]) for v in part.column("minhash").to_pylist()]
    met = {i for i in range(len(texts)) if band[i] == band[i ^ 1]}
    assert max(Counter(band).values()) > 10 and len(met) > 100
    found = similarity.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.n_links == 1 and r.class_id == r.doc_id & ~1} == met


def test_components_of_a_long_path_and_a_loop(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (200, 200)], "a long, b long")
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    assert len({labels[i] for i in range(41)}) == 1 and len(set(labels.values())) == 3 and len(labels) == 44


def test_tokens_equal_the_reference_encoder(docs):
    with open(ranks_path(), "rb") as file:
        data = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    r, parts = random.Random(1), ["'s", "'re", "'", "x", "LL", " ", "  ", "\n", "\t", "é", "漢", "字", "9", "½", "!", "😀", "\u3000", "\x1c"]
    texts = ["".join(r.choices(parts, k=r.randrange(25))) for _ in range(3000)] + ["", "ab" * 400, "a" * 3000, " " * 300 + "a"]
    found = [ids[a:b].tolist() for ids, at in Encoder(data).encode(pa.array(texts)) for a, b in zip(at[:-1], at[1:])]
    assert found == [other.encode_ordinary(t) for t in texts]
    back = decode_tokens(encode_texts(docs, ranks_path()), ranks_path()).collect()
    assert all(bytes(x.decoded) == (x.text or "").encode() for x in back) and len(back) == docs.count()


def test_encoding_needs_little_memory_beside_the_texts():
    with open(ranks_path(), "rb") as file:
        encoder = Encoder(file.read())
    texts = pa.array([" ".join(words_of(seed, 300)) for seed in range(2000)])
    tracemalloc.start()
    try:
        n = sum(len(ids) for ids, _ in encoder.encode(texts))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n > 600_000 and most < 60 << 20


def test_archives_give_back_every_page(spark):
    rows = [(1, "http://a/ %0D", "x" * 2000), (2, None, "x" * 2000), (3, "u", "x" * 2000), (4, "u", "short"), (5, "u", "short"),
            (None, "u", None), (6, "line\r\nbreak", "ü" * 700), (None, "v", "ü" * 700)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(pages, warc.archive_folder(pages))).collect()
    refers = {1: 3, 2: 3}
    expected = Counter()
    for id_, url, html in rows:
        data, to = (html or "").encode(), 6 if url == "v" else refers.get(id_)
        expected[id_, url, "response" if to is None else "revisit", to, len(data), hashlib.sha1(data).hexdigest(), data if to is None else None] += 1
    assert Counter((*r[:6], r.payload and bytes(r.payload) if r.record_type == "revisit" else bytes(r.payload)) for r in found) == expected


def test_damaged_archives_are_refused():
    record = warc._record(1, "u", b"payload", None, "1970-01-01T00:00:00Z")
    assert [r[0] for r in warc.read_records(io.BytesIO(record * 3))] == [1, 1, 1]
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(record + record[:-12])))
    changed = warc.gzip.compress(warc.gzip.decompress(record).replace(b"payload", b"pay-oad"))
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(changed)))


def test_archives_of_other_writers():
    def record(kind, block, *fields):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}>", *fields, f"Content-Length: {len(block)}"]
        return warc.gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    url, page = "WARC-Target-URI: <http://a/%20b>", b"<p>text</p>"
    sha = hashlib.sha1(page).hexdigest()
    file = b"".join([
        record("warcinfo", b"software: made up for this test\r\n"), record("request", b"GET / HTTP/1.1\r\n\r\n", url),
        record("response", b"HTTP/1.1 200 OK\r\n\r\n" + page, url),
        record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n4\r\n<p>t\r\n7\r\next</p>\r\n0\r\n\r\n", url, f"WARC-Payload-Digest: sha1:{sha}"),
        record("response", b"1 2 3", "WARC-Target-URI: dns:a", "Content-Type: text/dns"),
        record("revisit", b"", url, "WARC-Refers-To:\r\n <urn:uuid:response>", f"WARC-Payload-Digest: SHA-1:{sha.upper()}")])
    whole = (None, "http://a/%20b", "response", None, len(page), sha, "urn:uuid:response", None, page)
    assert list(warc.read_records(io.BytesIO(file))) == [
        whole, whole, (None, "dns:a", "response", None, 5, hashlib.sha1(b"1 2 3").hexdigest(), "urn:uuid:response", None, b"1 2 3"),
        (None, "http://a/%20b", "revisit", None, None, sha, "urn:uuid:revisit", "urn:uuid:response", None)]


def test_url_rules(spark):
    cases = {"http://A.Example.ORG/en/123?q#f": ("a.example.org", "/en/123", "example.org/en/1", "block"), "x://org": ("org", "", None, "allow"),
             "x://b.org/?": ("b.org", "/", "org/", "allow"), "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
             "https://www.x.com/de/1": ("www.x.com", "/de/1", "com/de/", "block"), "no host": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in [*cases, *cases]], "url string, Rule string")
    found = judge_urls(pages, rules_table(spark, RULES)).collect()
    assert Counter(tuple(r) for r in found) == Counter({(u, *x): 2 for u, x in cases.items()})


def test_wrappers_and_articles(spark):
    assert fold(["h", "p", "p", "h", "p", "p", "p"]) == [[("h", "p"), True, False]]
    assert align(fold(["a", "b"]), fold(["a", "a", "c"])) == [[("a",), True, False], [("b",), False, True], [("c",), False, True]]
    head = "<head><title>t</title><script>'</p>'</script></head><nav><ul><li>menu<li>menu</ul></nav>"
    pages = [(1, "http://a/1", f"{head}<div class=ad>buy</div><article><h1>T &amp;</h1><p>a <b>b</b>c<br>\n d<p>e &lt;i&gt;</article><footer>f"),
             (2, "http://b/1", f"{head}<div id=x1><h2>T</h2><p>long text of the page</p></div><div class='comments'><p>no</p></div>"),
             (3, "http://b/2", None), (4, None, ""), (5, "http://b/3", "plain")]
    found = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "T &\na bc d\ne <i>", 2: "T\nlong text of the page", 3: "", 4: "", 5: "plain"}


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article><p>the article</article><div class=sidebar>links</div></div>",
    "<article class='post comments-open'><p>the article</p><div class=comments>no</div></article>",
    "<body><form action=/><nav>a menu longer than the article</nav><div><p>the article</p></div></form>",
    "<html><head><meta charset=utf-8><title>t</title><body><p>the article</p>",
    "<html><head><title>t</title><p>the article</p>",
    "<head><title>t</title>the article",
    "<article><div class='text no-share'>the article</div><div class='site-footer'>no</div></article>",
    "<main><p>the article</p></main><div class=comments><article>a comment longer than the article</article></div>"])
def test_elements_around_the_article_do_not_hide_it(page):
    slots = page_slots(page)
    assert page_article(slots, set()) == "the article"


def test_pages_of_other_templates_keep_their_text(spark):
    bodies = ["<article><p>marked</p></article>", "<nav>menu</nav><div id=story><p>one</p><p>two</p></div>", "<article><p>short</p></article><div>a longer text beside it</div>"]
    own = ["<div id=main><p>first text</p><p>and more of it</p></div>"] * 5 + ["<div id=main><p>hint</p></div><div id=story><p>a long story</p><p>told in two parts</p></div>"]
    pages = [(i, "http://a/", b) for i, b in enumerate(bodies)] + [(10 + i, "http://b/", b) for i, b in enumerate(own)]
    found = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {0: "marked", 1: "one\ntwo", 2: "short", **dict.fromkeys(range(10, 15), "first text\nand more of it"), 15: "a long story\ntold in two parts"}


def test_text_of_the_template_goes_and_headlines_stay(spark):
    words = "amber birch cedar daisy ember fern grove hazel".split()
    notice = "<p>Subscribe to our letter today</p>"
    pages = [(i, "http://a/", f"<article><header><h1>About {w}</h1></header><p>{w} is here</p>{notice}</article>") for i, w in enumerate(words)]
    pages += [(10 + i, "http://a/", f"<div id=story><h2>On {w}</h2><p>a tale of {w}</p></div><div>All rights reserved</div>") for i, w in enumerate(words[:3])]
    pages += [(20 + i, "http://copies/", f"<article><h1>One text</h1><p>first</p><p>second</p><p>{w}</p></article>") for i, w in enumerate(words[:4])]
    found = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: t for i, t in found.items() if i < 10} == {i: f"About {w}\n{w} is here" for i, w in enumerate(words)}
    assert all(found[10 + i].startswith(f"On {w}\na tale of {w}") for i, w in enumerate(words[:3]))
    assert {i: t for i, t in found.items() if i >= 20} == {20 + i: f"One text\nfirst\nsecond\n{w}" for i, w in enumerate(words[:4])}


def test_languages_use_all_evidence(spark):
    texts = {"en": "the thing with the others that they think", "de": "der schöne Tag und die schwere Nacht über"}
    model = learn_languages(spark.createDataFrame([(t * 20, n) for n, t in texts.items()] + [(None, "fr"), ("x", None)], "text string, lang string"))
    rows = [(texts["en"], "http://a.com/", "de")] + [(texts["de"], "http://b.com/", None)] * 9 + [("", "http://b.com/", "xx"), (None, None, "en-GB")]
    found = identify_languages(spark.createDataFrame(rows, "text string, url string, declared string"), model).collect()
    assert Counter((r.text, r.lang) for r in found) == Counter({(texts["en"], "en"): 1, (texts["de"], "de"): 9, ("", "de"): 1, (None, "en"): 1})
    assert identify_languages(spark.createDataFrame(rows, "text string, url string, declared string"), {}).filter("lang is null").count() == 12


def test_quality_on_held_out_texts(spark):
    r = random.Random(3)
    good = [" ".join(words_of(r.random(), 40, 3000)) for _ in range(160)]
    bad = ["### ".join(words_of(r.random(), 40, 3000)) if i % 2 else " ".join([words_of(i, 1, 3000)[0]] * 40) for i in range(160)]
    rows = spark.createDataFrame([(t, 1) for t in good] + [(t, 0) for t in bad] + [(None, 1), ("x", None)], "text string, label int")
    model = train(rows.filter(F.crc32(F.col("text").cast("binary")) % 4 > 0), steps=3000)
    held = score_quality(rows.filter(F.crc32(F.col("text").cast("binary")) % 4 == 0), model).collect()
    assert np.mean([(x.score > 0.5) == x.label for x in held]) > 0.95
    assert all(0 <= x.score <= 1 for x in score_quality(spark.createDataFrame([("",), (None,)], "text string"), train(rows.limit(0))).collect())


def test_fingerprints(docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "BUCKET_BYTES", 3000)
    one = fingerprints.fingerprint("a b\nc d\n\ne")
    assert fingerprints.differing_paragraphs(one, fingerprints.fingerprint("a b\nc x\n\ne")) == [(0, 1)]
    assert fingerprints.likeness(one, one) == 1 and len({fingerprints.fingerprint(t) for t in ("", "\n", " ", "\n\n", "a", "a ", "a\n")}) == 7
    rows = sorted([(r.doc_id, r.text or "") for r in docs.filter("doc_id > 0").collect()], reverse=True)
    found = {r.doc_id: r for r in fingerprints.edit_sensitivity(docs.filter("doc_id > 0")).collect()}
    for (id_, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        n = len(text) // 3
        assert found[id_].edited_text == text[:len(text) - n] + after[:n] and found[id_].fingerprint == fingerprints.fingerprint(text)


def test_edits_are_located():
    lines = [" ".join(words_of(i, 80)) for i in range(6)]
    before = fingerprints.fingerprint("\n".join(lines))
    moved = fingerprints.fingerprint("\n".join(["New", *lines]))
    assert fingerprints.differing_paragraphs(before, moved) in ([(0, 0)], [(0, 0), (0, 1)])
    changed = fingerprints.fingerprint("\n".join([*lines[:3], "word " + lines[3], *lines[4:]]))
    assert fingerprints.differing_paragraphs(before, changed) == [(0, 3)]
    # A word in front changes one run of the line only.
    assert fingerprints.likeness(*map(fingerprints.fingerprint, (lines[0], "word " + lines[0]))) > 0.7


def test_tables_without_documents_or_ids(spark, docs):
    assert fingerprints.edit_sensitivity(docs.limit(0)).count() == 0
    assert fingerprints.edit_sensitivity(docs.withColumn("doc_id", F.lit(None).cast("long"))).count() == docs.count()


def test_rare_languages_count_together(spark, monkeypatch):
    monkeypatch.setattr("rxsignal.llm.languages.MAX_LANGUAGES", 2)
    rows = [("aaaa", "en-GB"), ("aaaa", "EN"), ("bbbb", "de_AT"), ("bbbb", "de"), ("cccc", "fr"), ("dddd", "xx")]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert set(model) == {"en", "de", "und"}
