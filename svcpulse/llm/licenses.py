"""Licence scan with a positional index of rare words.

Well-known licence notices and the usual ways to name a licence are kept as word lists.
How many documents hold each of their words is counted over the whole corpus, and each
list is indexed by the words that are rarest there.  Wherever a file holds such a word,
the index gives the place where the list would have to begin; places on which enough
rare words agree are compared with it word by word, and its key phrases must all be
there.  A name must stand as a whole, whatever words are before and after it.

Independently of the notices, fixed short phrases are found wherever their words stand
one after another.  Null and empty texts have no words and no labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from svcpulse.llm.frames import add_columns
from svcpulse.llm.textbytes import Spans, slices, span_hashes, utf8
from svcpulse.sources.tables import read_table

# Phrases that count wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def _versions(name: str, version: str) -> list[str]:
    """The usual ways to put a version to the name of a licence."""
    by = "as published by the free software foundation"
    forms = [f"{name} {v}" for v in (version, f"v{version}", f"v {version}", f"version {version}", f"{by} version {version}", f"{by} either version {version}")]
    return [*forms, f"version {version} of the {name}"]


def _names() -> list[tuple[str, str]]:
    """Labels and names of licences."""
    out = [("mit", n) for n in ("mit license", "mit licence", "mit x11 license", "license identifier mit", "licensed under mit", "opensource org licenses mit")]
    out += [("apache-2.0", n) for name in ("apache license", "apache software license") for n in _versions(name, "2 0")]
    # "Apache 2.0" alone may be the web server
    short = ("apache 2 0 license", "license identifier apache 2 0", "licensed under apache 2 0", "apache org licenses license 2 0")
    out += [("apache-2.0", n) for n in ("apache license version 2", *short)]
    out += [("mpl-2.0", n) for name in ("mozilla public license", "mpl") for n in _versions(name, "2 0")]
    out += [("bsd", n) for n in ("bsd license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd")]
    out.append(("gpl", "gpl"))
    out += [("lgpl", n) for n in ("lesser general public license", "library general public license", "lgpl")]
    out += [("agpl", n) for n in ("affero general public license", "agpl")]
    for label, name, versions in (
        ("gpl", "gnu general public license", ("2", "3")),
        ("lgpl", "lesser general public license", ("2 1", "3")),
        ("agpl", "affero general public license", ("3",)),
    ):
        for v in versions:
            full = f"{label}-{v.replace(' ', '.') if ' ' in v else v + '.0'}"
            long = [*_versions(name, v), *([] if label == "gpl" else [f"version {v} of the gnu {name}"])]
            short = [f"{label}v{v}", f"{label} v{v}", f"{label} version {v}", f"{label} {v if ' ' in v else v + ' 0'}"]
            out += [(full, n) for n in [*long, *short]]
    for kind, titles in {
        "by": ["attribution"],
        "by-sa": ["attribution sharealike", "attribution share alike"],
        "by-nc": ["attribution noncommercial", "attribution non commercial"],
    }.items():
        short = kind.replace("-", " ")
        names = [f"cc {short}", f"creativecommons org licenses {short}", *(f"creative commons {t}" for t in titles)]
        out += [(f"cc-{kind}-4.0", f"{n} 4 0") for n in names]
    return out


# Public licence notices: label, words of the notice, key phrases that it must hold.
NOTICES = [
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at", ["in compliance with the license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ["free of charge", "obtaining a copy of this software"]),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", ["free software", "gnu general public license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ["source and binary forms", "following conditions are met"]),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["public domain"]),
    *((label, name, [name]) for label, name in _names()),
]
# Rarest words of each notice that are indexed, and the share of a notice's weight that must be in place.
INDEXED_WORDS = 4
MIN_SHARE = 0.8

# Words are runs of ASCII letters (in lower case), digits and all characters beyond ASCII.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True

WORDS = sorted({w for text in [*PHRASES, *(n[1] for n in NOTICES)] for w in text.split()})
WORD_IDS = {w: i for i, w in enumerate(WORDS)}


def _word_table() -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer("".join(WORDS).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in WORDS])
    h = span_hashes(data, np.concatenate([[0], ends[:-1]]), ends)
    order = np.argsort(h)
    return h[order], order


HASHES, HASH_IDS = _word_table()


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The id of each word in ``WORDS`` (-1: another word), and each text's first word."""
    ids, counts = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for a, b in slices(texts):
        data, offsets = utf8(texts.slice(a, b - a))
        data = LOWER[data]
        words = Spans(data, offsets, IN_WORD)
        h = span_hashes(data, words.start, words.end)
        at = np.minimum(np.searchsorted(HASHES, h), len(HASHES) - 1)
        ids.append(np.where(HASHES[at] == h, HASH_IDS[at], -1))
        counts.append(words.counts)
    return np.concatenate(ids), np.cumsum(np.concatenate(counts))


def _stands(ids: np.ndarray, at: np.ndarray, end: np.ndarray, phrase: str) -> np.ndarray:
    """Whether the phrase's words stand at ``at`` and after it, before ``end``."""
    want = [WORD_IDS[w] for w in phrase.split()]
    ok = at + len(want) <= end
    for k, w in enumerate(want):
        ok &= ids[np.minimum(at + k, len(ids) - 1)] == w
    return ok


@dataclass
class NoticeIndex:
    """Weight of every word, and the postings of each notice's rarest words."""

    weight: np.ndarray
    postings: list[list[tuple[int, int]]]

    def find(self, ids: np.ndarray, first: np.ndarray) -> list[tuple[int, str, float]]:
        """(text, label, share of the notice in place) for every notice found."""
        out = []
        sorted_by_id = np.argsort(ids, kind="stable")
        ranked = ids[sorted_by_id]
        for (label, text, keys), posting in zip(NOTICES, self.postings):
            starts = []
            for word, place in posting:
                lo, hi = np.searchsorted(ranked, [word, word + 1])
                starts.append(sorted_by_id[lo:hi] - place)
            begin, votes = np.unique(np.concatenate(starts), return_counts=True)
            begin = begin[2 * votes > len(posting)]
            if not len(begin):
                continue
            # the text is that of the notice's middle word, so that its ends may be cut off
            words = [WORD_IDS[w] for w in text.split()]
            doc = np.searchsorted(first, np.clip(begin + posting[0][1], 0, len(ids) - 1), "right") - 1
            have = np.zeros(len(begin))
            for k, w in enumerate(words):
                at = begin + k
                inside = (at >= first[doc]) & (at < first[doc + 1])
                have += self.weight[w] * (inside & (ids[np.clip(at, 0, len(ids) - 1)] == w))
            share = have / self.weight[words].sum()
            ok = share >= MIN_SHARE
            for key in keys:
                at = begin + text[: text.index(key)].count(" ")
                ok &= (at >= first[doc]) & _stands(ids, np.maximum(at, 0), first[doc + 1], key)
            out += [(int(d), label, float(s)) for d, s in zip(doc[ok], share[ok])]
        return out


def build_index(frequency: np.ndarray, n_docs: int) -> NoticeIndex:
    """Index each notice by its words with the highest inverse document frequency."""
    weight = np.log((n_docs + 1) / (frequency + 0.5)).clip(0.01)
    postings = []
    for _, text, keys in NOTICES:
        words = [WORD_IDS[w] for w in text.split()]
        # every word of a name must be there, so its rarest one finds all places
        places = sorted(range(len(words)), key=lambda k: (-weight[words[k]], k))[: 1 if keys == [text] else INDEXED_WORDS]
        postings.append([(words[k], k) for k in places])
    return NoticeIndex(weight, postings)


def index_from(docs: DataFrame) -> NoticeIndex:
    """Count over all documents how many hold each licence word, and index the notices."""

    def count(batches):
        total = np.zeros(len(WORDS) + 1, np.int64)
        for b in batches:
            ids, first = word_ids(b.column("text"))
            doc = np.repeat(np.arange(len(first) - 1), np.diff(first))[ids >= 0]
            total[: len(WORDS)] += np.bincount(np.unique(doc * len(WORDS) + ids[ids >= 0]) % len(WORDS), minlength=len(WORDS))
            total[-1] += b.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["word", "n"])

    schema = StructType([StructField("word", LongType()), StructField("n", LongType())])
    total = np.zeros(len(WORDS) + 1)
    for r in docs.select("text").mapInArrow(count, schema).groupBy("word").agg(F.sum("n").alias("n")).collect():
        total[r["word"]] = r["n"]
    return build_index(total[:-1], int(total[-1]))


FIELDS = [
    StructField("n_words", LongType()),
    StructField("n_base", LongType()),
    StructField("first_word", LongType()),
    StructField("last_word", LongType()),
    StructField("base_labels", StringType()),
    StructField("labels", StringType()),
    StructField("score", DoubleType()),
]


def with_licenses(docs: DataFrame, index: NoticeIndex) -> DataFrame:
    """``docs`` with the licence findings of every whole text as new last columns.

    ``score`` is the best notice's share in place, and at least 0.5 where a phrase stands."""

    def scan(texts: pa.Array) -> list[pa.Array]:
        ids, first = word_ids(texts)
        n = len(first) - 1
        places, low, high = np.zeros(n, np.int64), np.full(n, len(ids) + 1), np.full(n, -1)
        base: dict[int, set[str]] = {}
        for phrase, label in PHRASES.items():
            at = np.flatnonzero(ids == WORD_IDS[phrase.split()[0]])
            doc = np.searchsorted(first, at, "right") - 1
            ok = _stands(ids, at, first[doc + 1], phrase)
            at, doc = at[ok] - first[doc[ok]], doc[ok]
            places += np.bincount(doc, minlength=n)
            np.minimum.at(low, doc, at)
            np.maximum.at(high, doc, at)
            for d in np.unique(doc):
                base.setdefault(int(d), set()).add(label)
        found, score = {d: set(names) for d, names in base.items()}, np.where(places > 0, 0.5, 0.0)
        for d, label, share in index.find(ids, first):
            found.setdefault(d, set()).add(label)
            score[d] = max(score[d], share)
        joined = lambda by: pa.array([",".join(sorted(by.get(d, ()))) for d in range(n)], pa.string())
        none = places == 0
        return [
            pa.array(np.diff(first)), pa.array(places), pa.array(low, pa.int64(), mask=none), pa.array(high, pa.int64(), mask=none),
            joined(base), joined(found), pa.array(np.minimum(score, 1.0)),
        ]

    return add_columns(docs, "text", FIELDS, scan)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_licenses(docs, index_from(docs)).drop("text")
