"""Language identification by error-correcting output codes.

Each language gets a codeword of bits, as different from the others as possible.  One
binary classifier per bit weighs the byte pairs and triples of a whole text.  The
predicted language is the one whose codeword costs least under an exponential loss of
the classifiers' margins; a text whose two best codewords cost almost the same is
flagged as ambiguous.

Classifiers are fitted on all documents with a known language, so that rare languages are
learned however large the corpus is; one document in four stays out for measuring.  A text
that is null or holds no letter is ``und`` with score 0; so is every text if no
document has a language.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from svcpulse.llm.frames import add_columns, outside_fold
from svcpulse.llm.rules import LETTERS
from svcpulse.llm.textbytes import slices, sums, utf8
from svcpulse.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 16
# Buckets whose weights one group works out.
BUCKETS_AT_ONCE = 1 << 10
# Languages whose counts a task holds at once; beyond that it hands them on.
HELD_LANGUAGES = 64
# Two codewords whose shares of the score differ by less are ambiguous.
AMBIGUOUS = 0.2

# Letters in lower case, other ASCII characters as a space, all other bytes as they are.
FOLD = np.arange(256, dtype=np.uint32)
FOLD[:128][~LETTERS[:128]] = 32
FOLD[65:91] += 32
HAS_LETTER = regex.compile(r"\p{L}")


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte pair and the byte triple that start at each byte of a text.

    At the end of a text they run on into spaces."""
    b = np.concatenate([FOLD[data], np.full(2, 32, np.uint32)])
    second, third = b[1:-1].copy(), b[2:].copy()
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    second[last] = third[last] = 32
    third[np.maximum(last - 1, 0)] = 32
    pair = b[:-2] << 8 | second
    return pair, (((pair << 8 | third) * np.uint32(0x9E3779B1)) >> np.uint32(16)) + np.uint32(BUCKETS)


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of +1 and -1: every way to split up to 5 languages, else the best of many random codes."""
    if n <= 5:
        rows = [(1, *r) for r in product((1, -1), repeat=n - 1)][1:]
        return np.array(rows or [(1,) * n]).T
    draw, best, found = np.random.default_rng(n), -1, None
    for _ in range(100):
        code = draw.choice((-1, 1), (n, int(np.ceil(10 * np.log2(n)))))
        apart = code @ code.T - 2 * code.shape[1] * np.eye(n)
        if (nearest := -apart.max()) > best or found is None:
            best, found = nearest, code
    return found


@dataclass
class LanguageCode:
    """Languages, their codewords, and one weight per bucket and bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether it is ambiguous, for every whole text."""
        margins, letters = [np.zeros((0, self.code.shape[1]))], []
        for a, b in slices(texts):
            part = texts.slice(a, b - a)
            data, offsets = utf8(part)
            pair, triple = grams(data, offsets)
            n = np.maximum(np.diff(offsets), 1)
            margins.append(np.stack([(sums(w[pair], offsets) + sums(w[triple], offsets)) / n for w in self.weights], axis=1))
            plain = sums(LETTERS[data], offsets) > 0
            letters += [bool(p or (t := part[i].as_py()) and HAS_LETTER.search(t)) for i, p in enumerate(plain)]
        known = np.array(letters, bool) & bool(self.languages)
        if not self.languages:
            return [UNKNOWN] * len(known), np.zeros(len(known)), np.zeros(len(known), bool)
        # a margin is a mean log ratio of a few tenths
        loss = np.exp(-np.clip(4 * np.concatenate(margins), -20, 20)[:, None, :] * self.code[None]).mean(axis=2)
        share = 1 / np.maximum(loss, 1e-12)
        share /= share.sum(axis=1, keepdims=True)
        order = np.sort(share, axis=1)
        close = known & (order[:, -1] - (order[:, -2] if order.shape[1] > 1 else 0) < AMBIGUOUS)
        found = [self.languages[k] if on else UNKNOWN for k, on in zip(share.argmax(axis=1), known)]
        return found, np.where(known, order[:, -1], 0.0), close


def bit_weights(share: np.ndarray, code: np.ndarray) -> np.ndarray:
    """One weight per bit and bucket from each language's ``share`` of its text in a bucket.

    Every language weighs the same; a bit that all languages agree on separates nothing."""
    weights = []
    for bit in code.T:
        on, off = (share[bit == side].mean(axis=0) if (bit == side).any() else share.mean(axis=0) for side in (1, -1))
        weights.append(np.log((on + 1e-6) / (off + 1e-6)))
    return np.array(weights, np.float32)


def fit_from(docs: DataFrame) -> LanguageCode:
    """Fit on documents with a language; one in four stays out for measuring."""
    rows = docs.where(outside_fold("doc_id", 4, 2) & F.col("lang").isNotNull()).select("text", F.col("lang").alias("label"))

    def counted(total: dict[str, np.ndarray]):
        for name, c in total.items():
            at = np.flatnonzero(c)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(c[at], pa.int64())], names=["label", "bucket", "n"])

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for b in batches:
            # texts of one language lie together
            b = b.sort_by("label")
            label = np.array(b.column("label").to_pylist(), object)
            for i, j in slices(b.column("text")):
                data, offsets = utf8(b.column("text").slice(i, j - i))
                pair, triple = grams(data, offsets)
                cuts = [0, *(np.flatnonzero(label[i + 1 : j] != label[i : j - 1]) + 1).tolist(), j - i]
                for x, y in zip(cuts, cuts[1:]):
                    own, name = slice(offsets[x], offsets[y]), label[i + x]
                    if name not in total:
                        if len(total) == HELD_LANGUAGES:
                            yield from counted(total)
                            total = {}
                        total[name] = np.zeros(2 * BUCKETS, np.int64)
                    total[name][:BUCKETS] += np.bincount(pair[own], minlength=BUCKETS)
                    total[name][BUCKETS:] += np.bincount(triple[own] - np.uint32(BUCKETS), minlength=BUCKETS)
        yield from counted(total)

    schema = StructType([StructField("label", StringType()), StructField("bucket", LongType()), StructField("n", LongType())])
    # every byte starts one pair and one triple
    sizes = rows.groupBy("label").agg((2 * F.sum(F.octet_length("text"))).alias("n")).where("n > 0").collect()
    sizes = dict(sorted((r["label"], r["n"]) for r in sizes))
    names, total = list(sizes), np.array(list(sizes.values()), float)
    code = codewords(len(names)) if names else np.ones((0, 1), int)

    def weigh(key, group):
        share = np.zeros((len(names), BUCKETS_AT_ONCE))
        label = pc.index_in(group.column("label"), pa.array(names)).to_numpy()
        share[label, group.column("bucket").to_numpy() % BUCKETS_AT_ONCE] = group.column("n").to_numpy() / total[label]
        return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "weights": pa.array([bit_weights(share, code).tobytes()], pa.binary())})

    # only the weights of the bits reach the driver, not the counts of every language
    weights = np.zeros((code.shape[1], 2 * BUCKETS), np.float32)
    if names:
        counts = rows.mapInArrow(count, schema).groupBy("label", "bucket").agg(F.sum("n").alias("n"))
        parts = counts.groupBy(F.floor(F.col("bucket") / BUCKETS_AT_ONCE).alias("part")).applyInArrow(weigh, "part long, weights binary")
        for r in parts.toLocalIterator():
            at = r["part"] * BUCKETS_AT_ONCE
            weights[:, at : at + BUCKETS_AT_ONCE] = np.frombuffer(r["weights"], np.float32).reshape(-1, BUCKETS_AT_ONCE)
    return LanguageCode(names, code, weights)


def with_language(docs: DataFrame, model: LanguageCode) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous`` as new last columns."""

    def predict(texts: pa.Array) -> list[pa.Array]:
        names, score, close = model.predict(texts)
        return [pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(close, pa.bool_())]

    return add_columns(docs, "text", [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())], predict)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = with_language(docs.select("doc_id", "text"), fit_from(docs))
    return found.select("doc_id", (~outside_fold("doc_id", 4, 2)).alias("held_out"), "lang_pred", "score", "ambiguous")
