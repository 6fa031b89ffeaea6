"""Collocations, against plain counting of all phrases."""

import re
from collections import Counter

import pytest

from svcpulse.llm import collocations


def _plainly(rows, least, top):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f.update((lang, *w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    found = {}
    for (lang, *w), a in f.items():
        if len(w) < 2 or a < least:
            continue
        score, _, l, r = min((2000000 * a // (f[(lang, *w[:k])] + f[(lang, *w[k:])]), k, f[(lang, *w[:k])], f[(lang, *w[k:])]) for k in range(1, len(w)))
        found[lang, *w] = (score, a, l, r)
    gone = set()
    for (lang, *w), (_, a, _, _) in found.items():
        for k in range(2, len(w)):
            for i in range(len(w) - k + 1):
                part = (lang, *w[i : i + k])
                if 100 * a >= 80 * found[part][1]:
                    gone.add(part)
    out = []
    for lang in n:
        best = sorted((-s, -a, " ".join(p[1:]).encode(), l, r) for p, (s, a, l, r) in found.items() if p[0] == lang and p not in gone)
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(best[:top])]
    return sorted(out)


@pytest.fixture
def rows(texts):
    """Made-up texts with phrases inside longer ones, breaks, other cases, and odd rows."""
    say = ["New York City, new York state. in New\tYork city!", "of the of the of the of the", "a b c d\na b c d; x b c", "ÄB äb ab\x0bab äb", "one"]
    return [(s, lang) for i, s in enumerate(say) for lang in ("en", "de", None, "und") for _ in range(i + 2)] + [(t, "en") for t in texts.values()]


@pytest.mark.parametrize("least, top, split", [(3, 5, 1000), (2, 2000, 3)])
def test_collocations_equal_plain_counts(spark, rows, least, top, split, monkeypatch):
    monkeypatch.setattr(collocations, "SPLIT", split)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n long")
    assert sorted(map(tuple, collocations.collocations(docs, least, top).collect())) == _plainly(rows, least, top)


def test_frequent_phrases_of_real_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang")
    want = _plainly([tuple(r) for r in docs.collect()], collocations.MIN_COUNT, collocations.TOP)
    assert sorted(map(tuple, collocations.document_collocations(spark, sf001).collect())) == want


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
    assert collocations.collocations(spark.createDataFrame([(None, None)], "text string, lang string")).collect() == []
