"""Quality rules learned from labelled documents, applied as Spark expressions.

Every whole text gets a few counts.  Two fixed limits reject fragments and texts that
repeat themselves.  Further rules are learned by sequential covering: a conjunction of
thresholds grows on one part of the labelled rows until it covers rejected documents
only, is pruned on the other part, and the rows it covers are set aside before the next
one grows.  The result is an ordered list that reads like hand-written rules and runs
inside Spark's generated code.

Null and empty texts have no words, so they are rejected.  Without labels of both kinds
no rule is learned and the fixed limits decide alone.  Repeated rows each get the same
result, and other columns pass through, whatever they are called.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from svcpulse.llm.frames import add_columns, fresh, labelled_sample, outside_fold
from svcpulse.llm.textbytes import IS_SPACE, STARTS_CHAR, Spans, lines, mix, slices, span_hashes, sums, utf8, window_hashes
from svcpulse.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
# Labelled documents that the rules are learned from, at most.
MAX_LABELLED = 20_000

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_marks", "n_echoes"]
# What rules may test, each from the counts above.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(n_letters, 1)",
    "echo_share": "n_echoes / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


SYMBOLS = _bytes("#*$%&|<>")
MARKS = _bytes("!?")
UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = UPPER | _bytes("abcdefghijklmnopqrstuvwxyz")


def text_stats(texts: pa.Array) -> list[pa.Array]:
    """The counts named in ``STATS`` for every whole text."""
    parts = []
    for a, b in slices(texts):
        data, offsets = utf8(texts.slice(a, b - a))
        n = len(offsets) - 1
        words = Spans(data, offsets, ~IS_SPACE)
        hashes = span_hashes(data, words.start, words.end)
        # words in a window that the same text holds twice
        windows, first = window_hashes(hashes, words.first, WINDOW)
        text = np.repeat(np.arange(n), np.diff(first))
        keys = mix(windows + text.astype(np.uint64))
        again = np.sort(keys)
        again = np.unique(again[1:][again[1:] == again[:-1]])
        cover = np.zeros(len(words) + 1, np.int64)
        if len(again):
            at = np.flatnonzero(again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys)
            at += words.first[text[at]] - first[text[at]]
            np.add.at(cover, at, 1)
            np.add.at(cover, at + WINDOW, -1)
        repeated = np.cumsum(cover[:-1]) > 0
        # lines with a word that equal an earlier line
        start, end, first_line = lines(data, offsets)
        own = np.repeat(np.arange(n), np.diff(first_line))
        full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
        keys = mix(span_hashes(data, start[full], end[full]) + own[full].astype(np.uint64))
        _, one = np.unique(keys, return_index=True)
        line_counts = np.bincount(own[full], minlength=n)
        echo = np.zeros(len(words), bool)
        echo[1:] = hashes[1:] == hashes[:-1]
        echo[words.first[:-1][words.counts > 0]] = False
        parts.append([
            words.counts, sums(STARTS_CHAR[data] & ~IS_SPACE[data], offsets), sums(SYMBOLS[data], offsets),
            line_counts - np.bincount(own[full][one], minlength=n), sums(repeated, words.first), line_counts,
            sums(UPPER[data], offsets), sums(LETTERS[data], offsets), sums(MARKS[data], offsets), sums(echo, words.first),
        ])
    return [pa.array(np.concatenate([p[k] for p in parts]) if parts else [], pa.int64()) for k in range(len(STATS))]


@dataclass(frozen=True)
class Condition:
    """``measure`` is above ``limit``, or at most ``limit``."""

    measure: str
    above: bool
    limit: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.measure] > self.limit) == self.above


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(table.values()))), bool)
    for c in rule:
        out &= c.holds(table)
    return out


def _best_condition(table: dict[str, np.ndarray], bad: np.ndarray) -> Condition | None:
    """The threshold with the highest information gain for covering bad rows."""
    p0, n = bad.sum(), len(bad)
    best, found = 1e-9, None
    for name, x in table.items():
        order = np.argsort(x, kind="stable")
        v, hits = x[order], np.cumsum(bad[order])
        cut = np.flatnonzero(v[1:] > v[:-1])
        for above in (True, False):
            p = p0 - hits[cut] if above else hits[cut]
            size = n - cut - 1 if above else cut + 1
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(p > 0, p * (np.log2(p / size) - np.log2(p0 / n)), 0.0)
            if len(gain) and gain.max() > best:
                k = cut[gain.argmax()]
                best, found = gain.max(), Condition(name, above, float((v[k] + v[k + 1]) / 2))
    return found


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9, min_rows: int = 5, max_conditions: int = 4) -> list[Rule]:
    """An ordered list of rules, each covering rows of which at least ``min_precision`` are bad."""
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    grow = np.random.default_rng(0).random(len(bad)) < 2 / 3
    while (left & grow & bad).sum() >= min_rows:
        sub, want = {k: v[left & grow] for k, v in table.items()}, bad[left & grow]
        rule: Rule = ()
        while len(rule) < max_conditions and not want.all() and (c := _best_condition(sub, want)):
            rule += (c,)
            on = c.holds(sub)
            sub, want = {k: v[on] for k, v in sub.items()}, want[on]
        held = {k: v[left & ~grow] for k, v in table.items()}
        truth = bad[left & ~grow]

        def worth(r: Rule) -> float:
            on = _covered(r, held)
            return (2.0 * truth[on].sum() - on.sum()) / max(on.sum(), 1)

        if rule:
            rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
            # of two limits on the same side, only the later, tighter one counts
            rule = tuple({(c.measure, c.above): c for c in rule}.values())
        on = _covered(rule, table) & left if rule else np.zeros(len(bad), bool)
        if (on & bad).sum() < min_rows or (on & bad).sum() < min_precision * on.sum():
            break
        rules.append(rule)
        left &= ~on
    return rules


def passes(rules: list[Rule], column: dict[str, str]) -> Column:
    """The ordered rules as one conditional expression: false where a rule rejects.

    ``column`` maps each name in ``STATS`` to the column that holds it."""
    out = None
    for rule in rules:
        test = F.lit(True)
        for c in rule:
            x = _measure(c.measure, column)
            test = test & (x > c.limit if c.above else x <= c.limit)
        out = F.when(test, False) if out is None else out.when(test, False)
    return F.lit(True) if out is None else out.otherwise(True)


def _measure(name: str, column: dict[str, str]) -> Column:
    words = MEASURES[name].replace("(", "( ").replace(",", " ,").split(" ")
    return F.expr(" ".join(f"`{column[w]}`" if w in column else w for w in words))


def _fields(names: list[str]) -> list[StructField]:
    return [StructField(n, LongType()) for n in names]


def learn_from(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> list[Rule]:
    """Rules from the labelled documents (``quality`` 0 is bad); one in four stays out for measuring."""
    rows = labelled_sample(docs.where(outside_fold("doc_id", 4, 2)), labels, "quality", max_rows)
    same = {s: s for s in STATS}
    counted = add_columns(rows, "text", _fields(STATS), text_stats)
    found = counted.select("label", *(_measure(m, same).cast("double").alias(m) for m in MEASURES)).toPandas()
    # in an order of their own, so that the same rows always give the same rules
    found = found.sort_values([*MEASURES, "label"])
    return learn_rules({m: found[m].to_numpy() for m in MEASURES}, (found["label"] == 0).to_numpy())


def base_failed(column: dict[str, str]) -> Column:
    """Fewer than 10 words, or over 20% of the words in five-word windows that occur twice."""
    words, repeats = F.col(f"`{column['n_words']}`"), F.col(f"`{column['n_repeat_words']}`")
    return (words < MIN_WORDS) | (repeats * 100 > words * MAX_REPEAT_PERCENT)


def judge(docs: DataFrame, rules: list[Rule]) -> tuple[DataFrame, dict[str, str], Column]:
    """``docs`` with the counts as new columns, those columns' names, and the verdict."""
    names = dict(zip(STATS, fresh(docs, *STATS)))
    counted = add_columns(docs, "text", _fields(list(names.values())), text_stats)
    return counted, names, ~base_failed(names) & passes(rules, names)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they were."""
    counted, names, good = judge(docs, learn_from(docs, labels))
    return counted.where(good).drop(*names.values())


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted, names, good = judge(docs, learn_from(docs, read_table(spark, folder, "labels")))
    return counted.select("doc_id", *STATS[:5], base_failed(names).alias("base_failed"), good.alias("kept"), *STATS[5:])
