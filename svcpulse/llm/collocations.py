"""Word sequences that belong together, found from counters of the words that follow.

Every phrase is the prefix of a stripe: a counter of its next words.  Tasks build stripes
from their texts, and stripes of one prefix are merged entry by entry.  The merged stripes
hold how often each phrase occurs (an entry), and how much of a phrase its commonest longer
form explains (the largest entry of its stripe, or the entry where it follows another word).

Words are counted first, then pairs, then phrases of three and four words.  A phrase can't be
frequent if a part of it isn't, so stripes are built only where all parts may be frequent.
Tasks tell that from a bit table of fixed size; where it lets others pass, this costs time
but changes no result, as every entry is counted fully.

Stripes travel in bundles, one for each shuffle partition.  A prefix as common as a large part
of all words has its stripe split by follower, so that no task merges it alone; there can only
be a few such prefixes.

A phrase of two to four words that is frequent enough is scored at its weakest cut: its count
against the counts of both sides.  Phrases that mostly occur inside a longer one are dropped.

Null and empty texts have no words; a null language counts as ``und``.  Repeated rows count
each time.  Tasks tell words apart by 64-bit hashes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from svcpulse.llm.frames import settle
from svcpulse.llm.licenses import LOWER
from svcpulse.llm.textbytes import Spans, mix, slices, span_hashes, utf8
from svcpulse.sources.tables import read_table

MIN_COUNT = 30
TOP = 2000
# A phrase goes when a longer one has at least this percentage of its count.
SUBSUMED = 80
# Bytes that end a piece of text, and those that end a word.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_ENDS = PIECE_ENDS + b" \t"
# Phrases that a task counts before it passes stripes on.
HELD = 4_000_000
# A prefix is split if it has more than one in so many words, so there are fewer than these.
SPLIT = 1000
# log2 of the bits that tell frequent phrases (16 MB); a bitmap of Spark has 2^15.
TABLE_BITS = 27

_IN_WORD = np.ones(256, bool)
_IN_WORD[list(WORD_ENDS)] = False
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(PIECE_ENDS)] = True

STRIPES = "shard int, prefixes binary, sizes binary, followers binary, counts binary"
ENTRIES = "prefix long, follower long, phrase long, n long"


def longer(prefix: np.ndarray, follower: np.ndarray) -> np.ndarray:
    """Hash of the phrase one word longer."""
    return mix(prefix * np.uint64(0xD6E8FEB86659FD93) + follower)


class Words:
    """Hashes of all words of some texts, and whether the next word follows in the same piece."""

    def __init__(self, texts: pa.Array, languages: np.ndarray):
        self.data, offsets = utf8(texts)
        self.data = LOWER[self.data]
        self.spans = Spans(self.data, offsets, _IN_WORD)
        text = self.text = self.spans.text
        self.hashes = mix(span_hashes(self.data, self.spans.start, self.spans.end) + languages[text])
        piece = np.cumsum(_ENDS_PIECE[self.data])[self.spans.start]
        self.goes_on = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])

    def strings(self, at: np.ndarray) -> pa.Array:
        """The words at some places."""
        start, size = self.spans.start[at], self.spans.end[at] - self.spans.start[at]
        offsets = np.concatenate([[0], np.cumsum(size)])
        where = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.data[where]))


def _with_language(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    return docs.select("text", F.xxhash64(lang).alias("language"), lang.alias("lang"))


def _word_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for b in batches:
        for i, j in slices(b.column(0)):
            part = b.slice(i, j - i)
            yield part, Words(part.column(0), part.column(1).to_numpy().view(np.uint64))


def word_counts(docs: DataFrame) -> DataFrame:
    """``phrase`` (hash), ``lang``, ``word`` and its count ``n``."""

    def count(batches):
        for part, words in _word_slices(batches):
            unique, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
            lang = part.column(2).take(pa.array(words.text[at]))
            yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), lang, words.strings(at), pa.array(n)], names=["phrase", "lang", "word", "n"])

    found = _with_language(docs).mapInArrow(count, "phrase long, lang string, word string, n long")
    return found.groupBy("phrase", "lang", "word").agg(F.sum("n").alias("n"))


def bit_table(phrases: DataFrame) -> np.ndarray:
    """Bits that are set for every ``phrase``, by the highest bits of its hash."""
    slot = F.shiftrightunsigned("phrase", 64 - TABLE_BITS)
    maps = phrases.groupBy(F.shiftright(slot, 15).alias("at")).agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
    table = np.zeros((1 << (TABLE_BITS - 15), 1 << 12), np.uint8)
    for r in maps.collect():
        table[r["at"]] = np.frombuffer(r["bits"], np.uint8)
    return table.ravel()


def _in_table(table: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    slot = phrase >> np.uint64(64 - TABLE_BITS)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


Followers = list[tuple[np.ndarray, np.ndarray]]


def pairs(words: Words, frequent: np.ndarray) -> Followers:
    """Prefixes and followers of all pairs of words that may both be frequent."""
    on = _in_table(frequent, words.hashes)
    at = np.flatnonzero(words.goes_on & on[:-1] & on[1:])
    return [(words.hashes[at], words.hashes[at + 1])]


def long_phrases(words: Words, frequent: np.ndarray) -> Followers:
    """Prefixes and followers of all three and four words whose pairs may all be frequent."""
    w = words.hashes
    pair = longer(w[:-1], w[1:])
    on = words.goes_on & _in_table(frequent, pair)
    three = np.flatnonzero(on[:-1] & on[1:])
    four = three[:-1][np.diff(three) == 1]
    return [(pair[three], w[three + 2]), (longer(pair[four], w[four + 2]), w[four + 3])]


def _merged(prefix: np.ndarray, follower: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stripes added up: every prefix with each of its followers once."""
    phrase = longer(prefix, follower)
    order = np.argsort(phrase)
    phrase = phrase[order]
    first = np.flatnonzero(np.concatenate([[True], phrase[1:] != phrase[:-1]])) if len(phrase) else np.zeros(0, np.int64)
    total = np.add.reduceat(n[order], first) if len(first) else n[:0]
    return prefix[order[first]], follower[order[first]], total


def _binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Binary values that hold ``values`` from each edge to the next."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _bundles(held: Followers, split: np.ndarray, shards: int) -> pa.RecordBatch:
    """Stripes of some places, one row for each shard."""
    none = np.zeros(0, np.uint64)
    prefix, follower = (np.concatenate([none, *(h[i] for h in held)]) for i in (0, 1))
    prefix, follower, n = _merged(prefix, follower, np.ones(len(prefix), np.int64))
    own = np.where(np.isin(prefix, split), follower, np.uint64(0))
    shard = (mix(prefix + own) % np.uint64(shards)).astype(np.int32)
    order = np.lexsort((prefix, shard))
    prefix, follower, n, shard = prefix[order], follower[order], n[order], shard[order]
    begins = np.flatnonzero(np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (shard[1:] != shard[:-1])])) if len(prefix) else np.zeros(0, np.int64)
    to = np.unique(shard)
    edges, stripe_edges = np.append(np.searchsorted(shard, to), len(shard)), np.append(np.searchsorted(shard[begins], to), len(begins))
    sizes = np.diff(np.append(begins, len(prefix))).astype(np.uint32)
    columns = [pa.array(to), _binary(prefix[begins], stripe_edges), _binary(sizes, stripe_edges), _binary(follower, edges), _binary(n.astype(np.uint32), edges)]
    return pa.RecordBatch.from_arrays(columns, names=["shard", "prefixes", "sizes", "followers", "counts"])


def frequent_followers(docs: DataFrame, places: Callable[[Words, np.ndarray], Followers], frequent: DataFrame, words: int, min_count: int) -> DataFrame:
    """Entries of merged stripes with at least ``min_count``: ``prefix``, ``follower``, their ``phrase`` and ``n``.

    ``places`` names prefixes and followers in the texts, given a bit table of the
    ``frequent`` phrases one level below; ``words`` is the number of all words."""
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = spark.sparkContext.broadcast(bit_table(frequent))
    split = np.array(sorted(r["phrase"] for r in frequent.where(F.col("n") * SPLIT > words).select("phrase").collect()), np.int64).view(np.uint64)

    def build(batches):
        held, size = [], 0
        for _, part in _word_slices(batches):
            held += places(part, table.value)
            size += len(part.hashes)
            if size > HELD:
                yield _bundles(held, split, shards)
                held, size = [], 0
        yield _bundles(held, split, shards)

    def merge(batches):
        none = np.zeros(0, np.uint64)
        merged, waiting, size = (none, none, none.astype(np.int64)), [], 0
        for b in batches:
            for prefixes, sizes, followers, counts in zip(*(c.to_pylist() for c in b.columns[1:])):
                waiting.append((np.repeat(np.frombuffer(prefixes, np.uint64), np.frombuffer(sizes, np.uint32)), np.frombuffer(followers, np.uint64), np.frombuffer(counts, np.uint32).astype(np.int64)))
                size += len(waiting[-1][0])
                if size > max(HELD, len(merged[0])):
                    merged, waiting, size = _merged(*map(np.concatenate, zip(merged, *waiting))), [], 0
        prefix, follower, n = _merged(*map(np.concatenate, zip(merged, *waiting)))
        on = n >= min_count
        columns = [x[on].view(np.int64) for x in (prefix, follower, longer(prefix, follower), n)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["prefix", "follower", "phrase", "n"])

    return settle(_with_language(docs).mapInArrow(build, STRIPES).repartitionById(shards, F.col("shard")).mapInArrow(merge, ENTRIES))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to four words with at least ``min_count`` places, and each language's number of words.

    The first has ``lang``, ``words`` (an array) and ``a``; the second ``lang`` and ``n``."""
    counted = settle(word_counts(docs))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    words = totals.agg(F.sum("n")).first()[0] or 0
    one = counted.where(F.col("n") >= min_count)
    two = frequent_followers(docs, pairs, one, words, min_count)
    more = frequent_followers(docs, long_phrases, two, words, min_count)
    last = one.select(F.col("phrase").alias("follower"), F.col("word").alias("last"))

    def grown(shorter: DataFrame, entries: DataFrame) -> DataFrame:
        begun = shorter.select(F.col("phrase").alias("prefix"), "lang", "words")
        return entries.join(begun, "prefix").join(last, "follower").select("phrase", "lang", F.concat("words", F.array("last")).alias("words"), "n")

    known = [one.select("phrase", "lang", F.array("word").alias("words"), "n")]
    for entries in (two, more, more):
        known.append(grown(known[-1], entries))
    found = known[0].unionAll(known[1]).unionAll(known[2]).unionAll(known[3])
    return settle(found.select("lang", "words", F.col("n").alias("a"))), totals


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of each ``lang``, by ``rank``.

    ``score`` is 2,000,000 times the count ``a`` of the phrase over the counts ``l`` and ``r``
    of both sides of its weakest cut, rounded down; ``n`` is the language's number of words."""
    known, totals = frequent_phrases(docs, min_count)
    phrases = known.where(F.size("words") > 1)
    side = lambda name: known.select("lang", F.col("words").alias(f"{name}_words"), F.col("a").alias(name))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"l_words": F.slice("words", F.lit(1), F.col("k")), "r_words": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))})
    score = F.expr("CAST(CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r) AS LONG)")
    cuts = cuts.join(side("l"), ["lang", "l_words"]).join(side("r"), ["lang", "r_words"]).withColumn("score", score)
    weakest = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inside = F.explode(F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1)))
    # what a phrase two words longer explains, the one between explains too
    explained = known.where(F.size("words") > 2).select("lang", inside.alias("words"), "a").groupBy("lang", "words").agg(F.max("a").alias("most"))
    kept = weakest.join(explained, ["lang", "words"], "left").where(F.col("most").isNull() | (100 * F.col("most") < SUBSUMED * F.col("a")))
    rows = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations(read_table(spark, folder, "documents"))
