"""Word-pair scores and language weights against plain counts of the same texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from svcpulse.llm import language, ngram_lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("n, top", [(0, 5), (1, 1), (1, 1 << 32), (7, 10), (500, 300), (5000, 1 << 20), (5000, 1 << 62)])
def test_levels_are_searched_in_place(n, top):
    r = np.random.default_rng(n)
    values = np.unique(r.integers(0, top, n, dtype=np.uint64))
    level = ngram_lm.EliasFano.encode(values).mapped()
    asked = np.concatenate([values, r.integers(0, 2 * top, 2000, dtype=np.uint64), np.array([0, top], np.uint64)])
    place = {int(v): i for i, v in enumerate(values)}
    assert level.find(asked).tolist() == [place.get(int(v), -1) for v in asked]
    assert level.at(np.arange(len(values))).tolist() == values.tolist()


def test_pairs_are_found_after_their_context_only(monkeypatch):
    monkeypatch.setattr(ngram_lm, "LOOKUPS", 100)
    r = np.random.default_rng(2)
    # one context holds a third of all pairs
    context = np.where(r.random(6000) < 0.3, 7, r.integers(0, 400, 6000)).astype(np.uint64)
    keys = np.unique(context << np.uint64(32) | r.integers(0, 5000, 6000, dtype=np.uint64))
    known = keys[::2]
    found = ngram_lm.PairLevels(known, np.full(len(known), 0.001)).find(keys)
    assert ((found > 0) == np.isin(keys, known)).all()
    assert set(found[found > 0]) == {1 + 3 * ngram_lm.STEPS}
    assert not ngram_lm.PairLevels(keys[:0], np.zeros(0)).find(keys).any()


@pytest.mark.parametrize("bundle_bytes", [ngram_lm.BUNDLE_BYTES, 20_000])
def test_pair_scores_equal_a_plain_calculation(docs, texts, monkeypatch, bundle_bytes):
    monkeypatch.setattr(ngram_lm, "BUNDLE_BYTES", bundle_bytes)
    learned = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).withColumn("learn", F.col("doc_id") % 5 != 0)
    got = {r["doc_id"]: r for r in ngram_lm.scores(learned, "learn").collect()}
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for i, t in texts.items()}
    words, pairs = Counter(), Counter()
    for i in texts:
        if i % 5:
            words.update(tokens[i])
            # a text starts as often as one ends
            pairs.update(zip(["", *tokens[i]], tokens[i]))
    words[""], total = words["\n"], sum(words.values())
    for i, own in tokens.items():
        want = 0
        for v, w in zip(["", *own], own):
            plain = (words[w] + 0.1) / (total + 0.1 * len(words))
            want += math.log10((pairs[v, w] + ngram_lm.SMOOTHING * plain) / (words[v] + ngram_lm.SMOOTHING))
        # a stored probability is off by half a step at most
        assert abs(got[i]["score"] - want) <= len(own) / ngram_lm.STEPS


def test_language_weights_equal_plain_counts(spark):
    rows = [(1, "The cat, the HAT", "en"), (2, "Größe und Maß", "de"), (3, "el gato y el perro", "es"), (4, None, "fr"), (5, "", "fr"), (6, "unmarked", None), (7, "a", "en")]
    model = language.fit_from(spark.createDataFrame([(i, t, lang) for i, t, lang in rows for _ in range(2)], "doc_id long, text string, lang string"))
    used = {r["doc_id"] for r in spark.range(8).selectExpr("id AS doc_id").where(language.outside_fold("doc_id", 4, 2)).collect()}
    counts: dict[str, Counter] = {}
    for i, text, lang in rows:
        if i in used and text and lang:
            folded = re.sub(rb"[\x00-\x40\x5b-\x60\x7b-\x7f]", b" ", text.encode()).lower() + b" "
            counts.setdefault(lang, Counter()).update(zip(folded, folded[1:]))
    assert model.languages == sorted(counts)
    share = [{p: n / sum(counts[k].values()) / 2 for p, n in counts[k].items()} for k in model.languages]
    for code, weights in zip(model.code.T, model.weights):
        for a, b in {p for s in share for p in s}:
            side = {bit: np.mean([s.get((a, b), 0) for s, own in zip(share, code) if own == bit] or [s.get((a, b), 0) for s in share]) for bit in (1, -1)}
            assert weights[a << 8 | b] == pytest.approx(math.log((side[1] + 1e-6) / (side[-1] + 1e-6)), abs=1e-5)
