"""Collocations against plain counting of all phrases, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from rxsignal.llm import phrases

DOC = "doc_id long, lang string, text string, PHRASE string, n long"


def plain(rows, min_count, covered, limit):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        scored = []
        for p, a in found.items():
            if 100 * inside[p] < covered * a:
                score, _, l, r = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(11)
    common = ["New", "york", "city", "hall", "é", "a", "the", "漢字", "x\x00y", "Ä"]

    def text(n):
        return "".join(r.choice(common) + r.choice([" "] * 8 + ["  ", "\t", ". ", "\n", ",", " \x0b"]) for _ in range(n))

    rows = [(r.choice(["en", "en", "de", None]), text(r.randrange(60))) for _ in range(300)]
    rows += [("en", None), (None, ""), ("", "one two one two one two"), ("en", " ,, "), ("en", "a " * 3000), ("de", "New York City Hall")] + rows[:40]
    return spark.createDataFrame([(i, lang, t, "old", 7) for i, (lang, t) in enumerate(rows)], DOC)


@pytest.mark.parametrize("budget", [100_000, 40])  # whole subtrees, and prefixes of up to three words
def test_collocations_equal_plain_counts(docs, monkeypatch, budget):
    monkeypatch.setattr(phrases.count_phrases, "__defaults__", (budget,))
    expected = plain([(r.lang, r.text) for r in docs.collect()], 5, 80, 50)
    found = phrases.find_collocations(docs, min_count=5, limit=50)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_no_texts(spark, docs):
    assert phrases.find_collocations(docs.limit(0)).count() == 0
    assert phrases.find_collocations(docs.filter("text = ''")).count() == 0
