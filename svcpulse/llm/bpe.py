"""Byte-pair encoding and decoding with a deterministic merge automaton.

The merges of a tokenizer file are compiled, one after another, into an automaton over
tokens that accepts exactly the sequences that merging would produce.  It starts with
one state in which every symbol may follow every symbol.  The merge gadget of (u, v)
gives u a new state, a copy of its old one without v and without the tokens that
later merges build on v there; the new token uv leads where v led.  Tokens are numbered
so that what a gadget removes is one interval, so a state is a short sorted table.

A word is encoded from left to right by table look-ups: at each position exactly one
token ends that the automaton allows after what was read before.  Decoding emits the
labels of the tokens' arcs.  Ids and decoded text are those of the ``tokenizers``
library for the same file.

Null and empty texts have no ids and decode to an empty text.
"""

import json
import os
import unicodedata
from bisect import bisect_right
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from svcpulse.llm.frames import add_columns
from svcpulse.sources.tables import read_table

# Encoded words that a task keeps for reuse; beyond that it starts afresh.
KEPT_WORDS = 300_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the others for those from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


def later_letters() -> str:
    """Letters and numbers that the regex module knows and Python's own Unicode tables don't.

    The tokenizer's library takes them as unassigned."""
    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    return "".join(c for c in known if unicodedata.category(c) == "Cn")


class MergeAutomaton:
    """Which tokens may follow each other, compiled from an ordered list of merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        n = max(vocabulary.values(), default=-1) + 1
        steps = [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges]
        # tokens grow from their left part: newest first, so that a gadget removes one interval
        grown: list[list[int]] = [[] for _ in range(n)]
        made = [-1] * n
        for rank, (u, _, t) in enumerate(steps):
            made[t] = rank
            grown[u].append(t)
        self.place, end, at = [0] * n, [0] * n, 0
        stack = [(t, False) for t in range(n) if made[t] < 0]
        while stack:
            t, done = stack.pop()
            if done:
                end[t] = at
                continue
            self.place[t] = at
            at += 1
            stack.append((t, True))
            stack += [(c, False) for c in grown[t]]  # the newest is popped first
        # a state is the interval that its gadget removed and the state that it copied
        removed: list[tuple[int, int, int]] = [(0, 0, -1)]
        self.state = [0] * n
        older = [len(g) for g in grown]
        seen = [0] * n
        for u, v, t in steps:
            self.state[t] = self.state[v]
            # tokens that earlier merges built on v stay allowed
            stop = self.place[grown[v][seen[v] - 1]] if seen[v] else end[v]
            removed.append((self.place[v], stop, self.state[u]))
            self.state[u] = len(removed) - 1
            seen[u] += 1
        assert seen == older
        self.removed = removed
        self.tables: dict[int, tuple[list[int], list[int]]] = {}

    def table(self, state: int) -> tuple[list[int], list[int]]:
        """Sorted starts and ends of what may not follow in ``state``."""
        found, k = [], state
        while k > 0:
            lo, hi, k = self.removed[k]
            found.append((lo, hi))
        found.sort()
        starts, ends = [], []
        for lo, hi in found:
            if ends and lo < ends[-1]:
                ends[-1] = max(ends[-1], hi)
            else:
                starts.append(lo)
                ends.append(hi)
        self.tables[state] = starts, ends
        return starts, ends

    def allows(self, before: int, after: int) -> bool:
        """Whether token ``after`` may follow token ``before``."""
        state, place = self.state[before], self.place[after]
        starts, ends = self.tables.get(state) or self.table(state)
        k = bisect_right(starts, place) - 1
        return k < 0 or place >= ends[k]


class Codec:
    """Encoder and decoder for one tokenizer file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = [""] * (max([*self.vocabulary.values(), *self.special.values()]) + 1)
        for token, i in [*self.vocabulary.items(), *self.special.items()]:
            self.labels[i] = token
        # a merge's left part may end in the suffix of no word, so plain joining names the new token
        self.automaton = MergeAutomaton(self.vocabulary, [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]])
        self.letters = byte_letters()
        # every beginning of a token inside a word, with the token's id if it is whole
        self.prefixes: dict[str, int] = {}
        for token, i in self.vocabulary.items():
            inner = token[: -len(self.suffix)] if self.suffix and token.endswith(self.suffix) else token
            for k in range(1, len(inner) + 1):
                self.prefixes.setdefault(inner[:k], -1)
            if inner is token:
                self.prefixes[token] = i
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        split = split.replace(r"\s", r"\p{White_Space}")
        self.words = self.careful_words = regex.compile(split)
        self.later = frozenset(later_letters())
        if self.later:
            # set differences are slow, so only words with such characters use them
            for name in "LN":
                split = split.replace(rf"\p{{{name}}}", rf"[\p{{{name}}}--[{''.join(sorted(self.later))}]]")
            self.careful_words = regex.compile("(?V1)" + split)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.kept: dict[bytes, list[int]] = {}
        self.known: dict[str, list[int]] = {}

    def word(self, word: str) -> list[int]:
        """Ids of one pre-split word, by the automaton.

        Of all ways to reach a position only one is allowed, so none is tried twice."""
        text = "".join([self.letters[b] for b in word.encode()])
        n, allows, prefixes = len(text), self.automaton.allows, self.prefixes.get
        last = [-2] + [-1] * n  # the token that ends at each position
        start = [0] * (n + 1)
        waiting = [0]
        while last[n] < 0:
            at = waiting.pop()
            before, end = last[at], at + 1
            while end < n and (t := prefixes(text[at:end])) is not None:
                if t >= 0 and last[end] < 0 and (at == 0 or allows(before, t)):
                    last[end], start[end] = t, at
                    waiting.append(end)
                end += 1
            if end == n and (t := self.vocabulary.get(text[at:] + self.suffix)) is not None and (at == 0 or allows(before, t)):
                last[n], start[n] = t, at
        out, i = [], n
        while i:
            out.append(last[i])
            i = start[i]
        return out[::-1]

    def piece(self, piece: str) -> list[int]:
        """Ids of a stretch of text without ASCII white space."""
        out: list[int] = []
        for k, part in enumerate(self.specials.split(piece) if self.specials else [piece]):
            if k % 2:
                out.append(self.special[part])
            elif part:
                # letters are folded one by one: a final sigma is no special case
                folded = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                words = self.words if self.later.isdisjoint(folded) else self.careful_words
                for word in words.findall(folded):
                    if (ids := self.known.get(word)) is None:
                        if len(self.known) >= KEPT_WORDS:
                            self.known.clear()
                        ids = self.word(word)
                        if len(word) <= 64:
                            self.known[word] = ids
                    out += ids
        return out

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a whole text in UTF-8.  No token spans ASCII white space."""
        kept, out = self.kept, []
        for piece in text.split():
            ids = kept.get(piece)
            if ids is None:
                if len(kept) >= KEPT_WORDS:
                    kept.clear()
                ids = self.piece(piece.decode())
                if len(piece) <= 64:
                    kept[piece] = ids
            out += ids
        return np.array(out, np.int32)

    def decode(self, ids: list[int]) -> str:
        """The labels of ``ids``, separated by spaces, as files without a decoder have it."""
        return " ".join([self.labels[i] for i in ids])


_codecs: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """The compiled file, once per Python process."""
    if path not in _codecs:
        _codecs[path] = Codec(path)
    return _codecs[path]


def _binary(texts: pa.Array) -> list[bytes | None]:
    return texts.cast(pa.binary()).to_pylist()


def encode_column(docs: DataFrame, path: str, column: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with the ids of every whole text as a new last column."""

    def run(texts: pa.Array) -> list[pa.Array]:
        encode = codec(path).encode
        ids = [encode(t or b"") for t in _binary(texts)]
        offsets = np.cumsum([0, *map(len, ids)])
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))]

    return add_columns(docs, column, [StructField(name, ArrayType(IntegerType()))], run)


def decode_column(docs: DataFrame, path: str, column: str = "ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the text of every id array as a new last column."""
    return _map_ids(docs, column, StructField(name, StringType()), lambda ids: codec(path).decode(ids))


def _map_ids(docs: DataFrame, column: str, field: StructField, change: Callable[[list[int]], str]) -> DataFrame:
    at = docs.columns.index(column)

    def run(batches):
        for b in batches:
            # a few hundred documents at a time keep the id lists short-lived
            for i in range(0, b.num_rows, 256):
                part = b.slice(i, 256)
                ids = part.column(at)
                flat, offsets = ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
                new = [change(flat[a:z].tolist()) for a, z in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(new, pa.string())], names=[*b.schema.names, field.name])

    return docs.mapInArrow(run, type(docs.schema)([*docs.schema.fields, field]))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``tokenizer`` is a file that all executors can read; by default the word-end
    vocabulary in the folder that TOKENIZER_DIR names."""
    path = tokenizer or default_tokenizer()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    both = decode_column(encode_column(docs, path).drop("text"), path)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_tokenizer() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
