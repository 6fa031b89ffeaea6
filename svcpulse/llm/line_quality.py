"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features are simple shares (symbols, capitals, repeated
words and so on) of the line itself and of the lines before and after it, and
neighbouring labels influence each other.  The forward-backward algorithm gives each
line's probability of being bad; their mean, weighted by line length, is turned into the
probability that the document is good.

Only documents are labelled, so lines start with the label of their document; lines of
bad documents that the first model finds good are relabelled and the model is fitted
again.  It is fitted on a bounded sample of labelled documents of any length, of long ones
on stretches of lines from start to end, and applied to all lines of all documents.

Null and empty texts have one empty line and get a score too.  Without labels of both
kinds every document scores the share of good labels (0.5 if there are none), and
``keep_good`` keeps all.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField

from svcpulse.llm.frames import add_columns, fresh, labelled_sample, outside_fold
from svcpulse.llm.rules import LETTERS, MARKS, SYMBOLS, UPPER
from svcpulse.llm.textbytes import IS_SPACE, STARTS_CHAR, Spans, lines, mix, slices, span_hashes, utf8
from svcpulse.sources.tables import read_table

# Labelled documents that the model is fitted on, at most, and lines of one of them;
# longer documents give so many stretches, evenly spread.
MAX_LABELLED = 6_000
MAX_FIT_LINES = 60
STRETCHES = 4
THRESHOLD = 0.7
FEATURES = 8


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line (own, previous and next line), line lengths, first line per text."""
    own, length, counts = [np.zeros((0, FEATURES), np.float32)], [np.zeros(0)], [np.zeros(1, np.int64)]
    for a, b in slices(texts):
        data, offsets = utf8(texts.slice(a, b - a))
        start, end, first = lines(data, offsets)
        words = Spans(data, offsets, ~IS_SPACE)
        hashes = span_hashes(data, words.start, words.end)
        lo, hi = np.searchsorted(words.start, start), np.searchsorted(words.start, end)

        def amount(flags: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(flags)])
            return total[j] - total[i]

        echo = np.zeros(len(words), bool)
        echo[1:] = hashes[1:] == hashes[:-1]
        echo[words.first[:-1][words.counts > 0]] = False
        n = np.maximum(hi - lo, 1)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        keys = mix(span_hashes(data, start, end) + text.astype(np.uint64))
        again = np.ones(len(start), bool)
        again[np.unique(keys, return_index=True)[1]] = False
        chars = amount(STARTS_CHAR[data], start, end)
        own.append(np.stack([
            np.minimum(amount(SYMBOLS[data], start, end) / n, 2),
            np.minimum(amount(MARKS[data], start, end) / n, 2),
            amount(UPPER[data], start, end) / np.maximum(amount(LETTERS[data], start, end), 1),
            amount(echo, lo, hi) / n,
            np.log1p(hi - lo) / 4,
            np.minimum(amount(STARTS_CHAR[data] & ~IS_SPACE[data], start, end) / n, 30) / 10,
            again & (hi > lo),
            hi == lo,
        ], axis=1).astype(np.float32))
        length.append(chars + 1.0)
        counts.append(np.diff(first))
    x = np.concatenate(own)
    first = np.cumsum(np.concatenate(counts))
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    full = first[:-1][first[:-1] < first[1:]]
    before[full] = 0
    after[first[1:][first[:-1] < first[1:]] - 1] = 0
    return np.concatenate([x, before, after, np.ones((len(x), 1), np.float32)], axis=1), np.concatenate(length), first


@dataclass
class LineField:
    """Weights of the features for a bad line, of the four label pairs, and the document curve.

    ``learned`` is false where there were no labels of both kinds."""

    weights: np.ndarray
    pairs: np.ndarray
    curve: np.ndarray
    learned: bool = False

    def marginals(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being bad, and the expected count of each label pair.

        All documents advance together, one line at a time, the longest ones first."""
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        begin, sizes = first[:-1][order], sizes[order]
        odds = np.exp(np.clip(x @ self.weights, -30, 30))
        local = np.stack([1 / (1 + odds), odds / (1 + odds)], axis=1)
        step = np.exp(self.pairs - self.pairs.max())
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(longest), "left")
        ahead = np.empty_like(local)
        for t in range(longest):
            at = begin[: active[t]] + t
            a = local[at] if t == 0 else (ahead[at - 1] @ step) * local[at]
            ahead[at] = a / a.sum(axis=1, keepdims=True)
        bad, seen = np.empty(len(x)), np.zeros((2, 2))
        back = np.ones((len(sizes), 2))
        for t in range(longest - 1, -1, -1):
            k = active[t]
            at = begin[:k] + t
            p = ahead[at] * back[:k]
            bad[at] = p[:, 1] / p.sum(axis=1)
            if t:
                right = local[at] * back[:k]
                both = ahead[at - 1][:, :, None] * step * right[:, None, :]
                seen += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
                r = right @ step.T
                back[:k] = r / r.sum(axis=1, keepdims=True)
        return bad, seen

    def document_scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each whole text is good."""
        x, length, first = line_features(texts)
        bad, _ = self.marginals(x, first)
        return self.good(_share(bad, length, first))

    def good(self, share: np.ndarray) -> np.ndarray:
        z = self.curve[0] + self.curve[1] * share
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _share(bad: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean of ``bad`` per document, weighted by line length."""
    part = lambda v: np.diff(np.concatenate([[0.0], np.cumsum(v)])[first])
    return part(bad * length) / np.maximum(part(length), 1)


def _fit_lines(field: LineField, x: np.ndarray, first: np.ndarray, label: np.ndarray, rounds: int) -> None:
    """Raise the likelihood of the line labels by gradient steps with momentum (Adam)."""
    inner = np.ones(len(x), bool)
    inner[first[:-1][first[:-1] < first[1:]]] = False
    at = np.flatnonzero(inner)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (label[at - 1], label[at]), 1)
    value = np.concatenate([field.weights, field.pairs.ravel()])
    speed, size = np.zeros_like(value), np.zeros_like(value)
    for k in range(1, rounds + 1):
        field.weights, field.pairs = value[:-4], value[-4:].reshape(2, 2)
        bad, seen = field.marginals(x, first)
        slope = np.concatenate([x.T @ (label - bad), (pairs - seen).ravel()]) / len(x) - 1e-4 * value
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        value = value + 0.3 * (speed / (1 - 0.9**k)) / (np.sqrt(size / (1 - 0.99**k)) + 1e-8)
    field.weights, field.pairs = value[:-4], value[-4:].reshape(2, 2)


def _fit_curve(share: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic curve from the share of bad lines to the probability of a good document."""
    x, w = np.stack([np.ones_like(share), share], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (good - p) - 1e-2 * w)
    return w


def fit(features: list[np.ndarray], lengths: list[np.ndarray], good: np.ndarray, rounds: int = 80) -> LineField:
    """A model from each document's line features and lengths and its label."""
    share = (good.sum() + 1) / (len(good) + 2)
    field = LineField(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)), np.array([np.log(share / (1 - share)), 0.0]))
    if good.all() or not good.any():
        return field
    x, length = np.concatenate(features).astype(float), np.concatenate(lengths)
    first = np.cumsum([0, *map(len, features)])
    document = np.repeat(np.arange(len(good)), np.diff(first))
    label = (~good[document]).astype(np.int64)
    _fit_lines(field, x, first, label, rounds)
    bad, _ = field.marginals(x, first)
    # a bad document keeps at least its worst line
    worst = np.maximum.reduceat(bad, first[:-1])[document]
    _fit_lines(field, x, first, label & ((bad > 0.5) | (bad == worst)), rounds)
    bad, _ = field.marginals(x, first)
    field.curve = _fit_curve(_share(bad, length, first), good)
    field.learned = True
    return field


def fit_lines(n: int) -> np.ndarray:
    """Which of a document's ``n`` lines the fit takes: all, or stretches from its start to its end."""
    if n <= MAX_FIT_LINES:
        return np.arange(n)
    size = MAX_FIT_LINES // STRETCHES
    return (np.linspace(0, n - size, STRETCHES).astype(np.int64)[:, None] + np.arange(size)).ravel()


def fit_from(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> LineField:
    """Fit on labelled documents (``quality`` 1 is good); one in four stays out for measuring."""

    def pack(texts: pa.Array) -> list[pa.Array]:
        x, length, first = line_features(texts)
        x = np.concatenate([x, length[:, None]], axis=1).astype(np.float32)
        return [pa.array([x[i + fit_lines(j - i)].tobytes() for i, j in zip(first, first[1:])], pa.binary())]

    rows = labelled_sample(docs.where(outside_fold("doc_id", 4, 2)), labels, "quality", max_rows)
    found = add_columns(rows, "text", [StructField("lines", BinaryType())], pack).select("label", "lines").toPandas()
    # in an order of their own, so that the same rows always give the same model
    found = found.assign(lines=found["lines"].map(bytes)).sort_values(["lines", "label"])
    each = [np.frombuffer(b, np.float32).reshape(-1, 3 * FEATURES + 2) for b in found["lines"]]
    return fit([e[:, :-1] for e in each], [e[:, -1] for e in each], (found["label"] == 1).to_numpy(bool))


def with_quality(docs: DataFrame, field: LineField, name: str = "score") -> DataFrame:
    """``docs`` with the probability of being good as a new last column."""
    return add_columns(docs, "text", [StructField(name, DoubleType())], lambda texts: [pa.array(field.document_scores(texts), pa.float64())])


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with their columns as they were.

    Without labels of both kinds nothing tells documents apart, and all stay."""
    field = fit_from(docs, labels)
    if not field.learned:
        return docs
    (name,) = fresh(docs, "score")
    return with_quality(docs, field, name).where(F.col(f"`{name}`") >= threshold).drop(name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and predicted label of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = with_quality(docs, fit_from(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (~outside_fold("doc_id", 4, 2)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
