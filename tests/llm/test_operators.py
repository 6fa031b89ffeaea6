"""Every operator on odd rows, against brute force, the library itself or an exact round trip."""

import itertools
import re

import numpy as np
import pytest

from svcpulse.llm import bpe, components, language, licenses, line_quality, mixing, near_texts, near_vectors, ngram_lm, rules, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _runs(text):
    w = WORD.findall(text or "")
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(bpe.default_tokenizer())


def test_near_texts_match_brute_force(docs, texts):
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    rows, found = near_texts.near_texts(unique)
    got = {r["doc_id"]: r["n_links"] for r in rows.join(found, "row").collect()}
    want = dict.fromkeys(texts, 0)
    for a, b in itertools.combinations(texts, 2):
        x, y = _runs(texts[a]), _runs(texts[b])
        if x and y and len(x & y) >= 0.8 * len(x | y):
            want[a] += 1
            want[b] += 1
    assert got == want


def test_distinct_texts_keeps_one_of_each_group(docs, texts):
    kept = near_texts.distinct_texts(docs)
    assert kept.columns == docs.columns
    found = [r["text"] for r in kept.collect()]
    assert len(found) == len(set(found)) + sum(t in (None, "") for t in found) - len({None, ""} & set(found))
    assert {0, 40} & {r["doc_id"] for r in kept.collect()} != {0, 40}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame([*chain, *star, (500, 500)], "a long, b long").repartition(8)
    root = {r["node"]: r["root"] for r in components.components(edges).collect()}
    assert len({root[i] for i in range(61)}) == 1 and len({root[i] for i in range(100, 160)}) == 1
    assert root[0] != root[100] and 500 not in root


def test_components_in_few_and_many_tasks(spark, monkeypatch):
    draw = np.random.default_rng(4)
    pairs = draw.integers(0, 400, (300, 2)).tolist()
    want = {i: {i} for pair in pairs for i in pair}
    for a, b in pairs:
        for i in (both := want[a] | want[b]):
            want[i] = both
    for size in (components.EDGES_PER_TASK, 20):
        monkeypatch.setattr(components, "EDGES_PER_TASK", size)
        found = {}
        for r in components.components(spark.createDataFrame(pairs, "a long, b long").repartition(8)).collect():
            found.setdefault(r["root"], set()).add(r["node"])
        assert {tuple(sorted(g)) for g in found.values()} == {tuple(sorted(g)) for g in want.values() if len(g) > 1}


def test_near_vectors_match_brute_force(spark):
    r = np.random.default_rng(1)
    base = r.normal(size=(30, 8))
    x = np.concatenate([base, base[:10] + 0.1 * r.normal(size=(10, 8)), base[:5]]).tolist()
    odd = [None, [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0] * 3]
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(x + odd)], "vec_id long, embedding array<double>, label int")
    got = {row["vec_id"]: row["n_links"] for row in near_vectors.near_vectors(df).collect()}
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9 - 1e-12).sum(axis=1) - 1
    assert [got[i] for i in range(len(x))] == want.tolist()
    assert all(got[len(x) + k] == 0 for k in range(len(odd)))
    assert near_vectors.near_vectors(df.limit(0)).count() == 0


def test_mix_meets_targets(docs):
    rows = mixing.curriculum(docs).toPandas()
    assert len(rows) == docs.count() and (rows.taken <= 3 * rows["size"]).all()
    by = rows.groupby("target").agg(taken=("taken", "sum"))
    sources = rows.drop_duplicates(["source_size", "target"])
    assert abs(sources.target.sum() - rows["size"].sum()) < 1
    assert (abs(by.taken - by.index) <= 1).all()
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.curriculum(docs.limit(0)).count() == 0


def test_encoding_equals_the_library(docs, library):
    path = bpe.default_tokenizer()
    for r in bpe.decode_column(bpe.encode_column(docs, path), path).select("text", "ids", "decoded").collect():
        want = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == want
        assert r["decoded"] == library.decode(want, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, library, tmp_path):
    path = str(tmp_path / "ids")
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    token_files.write(unique, path, bpe.default_tokenizer())
    text, start = {r["doc_id"]: r["text"] for r in unique.collect()}, 0
    for r in sorted(token_files.read(spark, path).collect(), key=lambda r: r["doc_id"]):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == [*library.encode(text[r["doc_id"]] or "", add_special_tokens=False).ids, token_files.END_ID]
        assert r["start"] == start
        start += len(ids)
    assert [r["doc_id"] for r in token_files.read(spark, path, [7]).collect()] == [7]


def test_rules_reject_junk_and_keep_columns(docs, labels):
    kept = rules.keep_good(docs, labels)
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns and set(range(40)) <= ids and not {42, 43, 44, 45} & ids
    table = {"a": np.arange(100.0), "b": np.zeros(100)}
    assert [c.measure for rule in rules.learn_rules(table, np.arange(100) > 70) for c in rule] == ["a"]


def test_line_quality_separates_lines():
    import pyarrow as pa

    good, bad = ["plain words in a line\nand more of them"] * 30, ["### $$$ words %%%\n&&& ### more"] * 30
    each = []
    for t in good + bad:
        x, length, _ = line_quality.line_features(pa.array([t]))
        each.append((x, length))
    model = line_quality.fit([e[0] for e in each], [e[1] for e in each], np.arange(60) < 30)
    score = model.document_scores(pa.array([good[0], bad[0], None, ""]))
    assert score[0] > 0.7 > score[1] and ((score >= 0) & (score <= 1)).all()


def test_line_quality_learns_from_long_documents(spark):
    good, bad = "plain words in a line\nand more of them\n" * 50, "### $$$ words %%%\n&&& ### more\n" * 50
    docs = spark.createDataFrame([(i, bad if i % 2 else good) for i in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2 = 0) AS quality")
    assert {r["doc_id"] for r in line_quality.keep_good(docs, labels).collect()} == set(range(0, 40, 2))
    for some in (labels.limit(0), labels.where("quality = 0"), labels.where("doc_id = 0")):
        assert line_quality.keep_good(docs, some).count() == 40


def test_languages(spark):
    rows = [(i, ("the cat sat with that hat " if i % 2 else "der Hund und das Haus ist ") * 3, "en" if i % 2 else "de") for i in range(60)]
    df = spark.createDataFrame([*rows, (90, None, None), (91, "123 !?", "en")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.with_language(df, language.fit_from(df)).collect()}
    assert all(found[i] == lang for i, _, lang in rows) and found[90] == found[91] == language.UNKNOWN


def test_licenses(spark):
    df = spark.createDataFrame([(1, "x\nReleased under the MIT License."), (2, "CC-BY and cc by"), (3, None), (4, "mit der license")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.with_licenses(df, licenses.index_from(df)).collect()}
    assert [found[i]["labels"] for i in (1, 2, 3, 4)] == ["mit", "cc-by", "", ""]
    assert (found[2]["n_base"], found[2]["first_word"], found[2]["last_word"]) == (2, 0, 3)


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the MIT License.", "mit"),
    ("This project is available under the terms of the MIT license", "mit"),
    ("SPDX-License-Identifier: MIT", "mit"),
    ("Distributed under the Apache License, Version 2.0", "apache-2.0"),
    ("the Apache 2.0 license", "apache-2.0"),
    ("Server: Apache/2.0.52", ""),
    ("under the GNU Lesser General Public License; see COPYING", "gpl,lgpl"),
    ("the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License", "gpl,lgpl,lgpl-2.1"),
    ("covered by version 3 of the GNU Affero General Public License", "agpl,agpl-3.0,gpl"),
    ("it is released under GPLv3", "gpl-3.0"),
    ("You can use it under the GNU General Public License v2", "gpl,gpl-2.0"),
    ("Text is shared as CC BY-SA 4.0", "cc-by,cc-by-sa-4.0"),
    ("a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa-4.0"),
    ("a license to sing, and MIT students", ""),
])
def test_license_wordings(text, labels):
    import pyarrow as pa

    ids, first = licenses.word_ids(pa.array(["other words", text]))
    index = licenses.build_index(np.ones(len(licenses.WORDS)), 100)
    assert all(doc == 1 for doc, _, _ in index.find(ids, first))
    found = {label for _, label, _ in index.find(ids, first)}
    base = {label for phrase, label in licenses.PHRASES.items() if phrase in " ".join(re.findall("[a-z0-9]+", text.lower()))}
    assert ",".join(sorted(found | base)) == labels


def test_near_vectors_of_several_lengths(spark):
    rows = [(i, [1.0, i / 100, 0.0]) for i in range(5)] + [(i, [1.0, i / 100]) for i in range(5, 8)] + [(8, [2.0] * 4), (9, [2.0] * 4), (10, [1.0] * 5)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        **dict.fromkeys(range(5), (4, 0)), **dict.fromkeys(range(5, 8), (2, 5)), 8: (1, 8), 9: (1, 8), 10: (0, 10),
    }


def test_dictionary_sample_is_bounded_without_ids(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(token_files, "SAMPLE_DOCUMENTS", 50)
    monkeypatch.setattr(token_files.zstandard, "train_dictionary", lambda size, samples: seen.extend(samples) or token_files.zstandard.ZstdCompressionDict(b"x"))
    for text in ("concat('text ', id)", "'one text'"):
        docs = spark.range(400).selectExpr("CAST(NULL AS long) AS doc_id", f"{text} AS text")
        seen.clear()
        token_files.train_dictionary(docs, bpe.default_tokenizer(), 2)
        assert len(seen) <= 50


def test_near_texts_in_small_blocks(docs, monkeypatch):
    unique = docs.where("doc_id IN (1, 2, 3, 41)").dropDuplicates(["doc_id"])
    # more blocks than texts, so that most are empty
    monkeypatch.setattr(near_texts, "BLOCK_RUNS", 8)
    rows, found = near_texts.near_texts(unique)
    assert {r["doc_id"]: r["n_links"] for r in rows.join(found, "row").collect()} == {1: 0, 2: 0, 3: 1, 41: 1}


def test_candidates_keep_the_promised_recall(spark):
    draw, n = np.random.default_rng(0), 40_000
    left, other = draw.integers(0, 1 << 16, (2, n, near_texts.TOKENS)).astype(np.uint16)
    right = np.where(draw.random(left.shape) < near_texts.THRESHOLD, left, other)
    rows = [(i + k * n, bytearray(t.tobytes())) for k, side in enumerate((left, right)) for i, t in enumerate(side)]
    edges = near_texts.candidates(spark.createDataFrame(rows, "node long, tokens binary"))
    found = edges.where(f"abs(a - b) = {n}").selectExpr("least(a, b) AS pair").distinct().count()
    assert found >= near_texts.RECALL * n


def test_rare_languages_are_learned_from_large_corpora(spark):
    common = "concat('the cat sat with that hat ', id)"
    rare = "id IN (4, 8, 11)"
    docs = spark.range(80_000).selectExpr("id AS doc_id", f"if({rare}, 'der Hund und das Haus ist', {common}) AS text", f"if({rare}, 'de', 'en') AS lang")
    assert language.fit_from(docs).languages == ["de", "en"]


def test_scores_match_counts(docs, texts):
    from pyspark.sql import functions as F

    rows = ngram_lm.scores(docs.withColumn("learn", F.coalesce(F.col("doc_id") % 5 != 0, F.lit(False))), "learn").toPandas()
    count, total = {}, 0
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for i, t in texts.items()}
    for i in [*[i for i in texts if i % 5], 1]:  # row 1 is there twice
        total += len(tokens[i])
        for w in tokens[i]:
            count[w] = count.get(w, 0) + 1
    assert rows.train_tokens.eq(total).all()
    for r in rows.dropna(subset=["doc_id"]).itertuples():
        want = sum(np.log10((count.get(w, 0) + 0.1) / (total + 0.1 * (len(count) + 1))) for w in tokens[r.doc_id])
        assert abs(r.base_score - want) < 1e-6 * abs(want)
    values = np.unique(np.random.default_rng(0).integers(0, 1 << 62, 5000, dtype=np.uint64))
    assert (ngram_lm.EliasFano.from_bytes(ngram_lm.EliasFano.encode(values).to_bytes()).decode() == values).all()


def test_pages_of_one_template_stay_apart(spark, monkeypatch):
    """Made-up pages that share most of their words, a few near copies, and one large group of near copies."""
    draw, near = np.random.default_rng(3), near_texts.near_texts
    word = lambda: f"w{draw.integers(1 << 40)}"
    template = [word() for _ in range(64)]
    pages = {i: [*template, *(word() for _ in range(40))] for i in range(600)}
    pages |= {1000 + i: [*pages[i][:-1], word()] for i in range(20)}
    one = [word() for _ in range(200)]
    pages |= {2000 + i: [*one[:-1], word()] for i in range(150)}
    monkeypatch.setattr(near_texts, "BLOCK_TEXTS", 48)
    sizes = []
    monkeypatch.setattr(near_texts, "parted", lambda sets, t, plain=near_texts.parted: sizes.append(plain(sets, t)) or sizes[0])
    rows, found = near(spark.createDataFrame([(i, " ".join(w)) for i, w in pages.items()], "doc_id long, text string"))
    got = {r["doc_id"]: r["n_links"] for r in rows.join(found, "row").collect()}
    assert got == {i: 149 if i >= 2000 else int(i < 20 or i >= 1000) for i in pages}
    assert all(r["count"] == 2 or r["count"] == 150 for r in sizes[0].groupBy("root").count().collect())


def test_learned_models_ignore_row_order(docs, labels):
    for fit in (rules.learn_from, lambda d, l: line_quality.fit_from(d, l).weights.tolist()):
        assert fit(docs.repartition(1), labels) == fit(docs.repartition(7, "text"), labels)


def test_line_features_ignore_other_texts():
    import pyarrow as pa

    pair = ["ends with same", "same begins here"]
    both = line_quality.line_features(pa.array(pair))[0]
    assert (both == np.concatenate([line_quality.line_features(pa.array([t]))[0] for t in pair])).all()


def test_kept_pieces_are_bounded(monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_BYTES", 1 << 20)
    encoder, draw = token_files.Encoder(bpe.default_tokenizer()), np.random.default_rng(1)
    for _ in range(40):
        text = "".join(map(chr, draw.integers(0x4E00, 0x9000, 20_000)))
        (ids,) = encoder.encode([text.encode()])
        assert np.frombuffer(ids, "<u4").tolist() == encoder.library.encode(text, add_special_tokens=False).ids
        assert sum(len(k) + len(v) for k, v in encoder.kept.items()) < 2 << 20


def test_near_vectors_in_many_pieces(spark, monkeypatch):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(150, 6))
    x = np.concatenate([base, base + 0.15 * draw.normal(size=base.shape)])
    monkeypatch.setattr(near_vectors, "INTERVAL", 32)
    monkeypatch.setattr(near_vectors, "PIECE", 8)
    got = near_vectors.near_vectors(spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9 - 1e-12).sum(axis=1) - 1
    assert [r["n_links"] for r in sorted(got, key=lambda r: r["vec_id"])] == want.tolist()
