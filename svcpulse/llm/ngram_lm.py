"""Language-model scores from an Elias-Fano trie of word pairs.

The model is learned from nine documents in ten and scores all of them.  Its size grows
with the corpus, so it is never in one place: n-grams are spread over shards by hash, and
every shard builds its part of the trie in compact, memory-mapped levels.  The first
level holds contexts with monotone pointers to their successors; successors are stored
relative to their context, with quantised log probabilities.  A look-up finds the context,
then its successor between two pointers, and reads only the blocks that it meets.

Documents are bundled.  Each bundle asks the shards once for every different word and
pair it holds, and gets back word counts and pair probabilities.  A token's probability
after its predecessor v is ``(c(v, w) + m p(w)) / (c(v) + m)``: the pair's own frequency,
smoothed by the word's.  Frequent words and pairs cost no more than one request a bundle.

Null and empty texts are one end token.  Without training documents all counts are 0.
"""

import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcpulse.llm.frames import outside_fold
from svcpulse.llm.licenses import LOWER
from svcpulse.llm.textbytes import IS_SPACE, Spans, mix, slices, span_hashes, sums, utf8
from svcpulse.sources.tables import read_table

FOLDS = 10
# Weight of the word's own probability against the pair's count.
SMOOTHING = 2.0
UNSEEN_WEIGHT = 0.1
# Text bytes of a bundle, and bundles' worth of n-grams in a shard.
BUNDLE_BYTES = 8 << 20
BUNDLES_PER_SHARD = 4
# Steps of a quantised log10 probability.
STEPS = 4096
# Bytes of a block of unary bits, and keys looked up at once.
BLOCK = 32
LOOKUPS = 1 << 17
# Place of the set bit with 0 to 7 others ahead of it, for every byte.
PLACES = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1), axis=1, kind="stable")

END, START = mix(np.array([1, 2], np.uint64))
_LOW32 = np.uint64(0xFFFFFFFF)


def mapped(values: np.ndarray) -> np.ndarray:
    """``values`` in an unnamed file of this task, read through the page cache."""
    if not values.nbytes:
        return values
    with tempfile.TemporaryFile() as f:
        values.tofile(f)
        f.flush()
        return np.asarray(np.memmap(f, values.dtype, "r", shape=values.shape))


class EliasFano:
    """A rising sequence of integers: low bytes as they are, high bits in unary.

    Element ``i`` with high part ``h`` sets bit ``h + i``, so the zeros count high parts.
    ``before`` holds the zeros and the ones ahead of every block of bits; with it a look-up
    reads one block instead of the whole sequence.
    """

    def __init__(self, n: int, low_bytes: int, low: np.ndarray, high: np.ndarray, before: np.ndarray | None = None):
        self.n, self.low_bytes, self.low, self.high, self.before = n, low_bytes, low, high, before

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = values.astype("<u8")
        n, top = len(values), int(values[-1]) if len(values) else 0
        k = 0
        while k < 7 and top >> (8 * k) > 8 * n:
            k += 1
        low = values.view(np.uint8).reshape(-1, 8)[:, :k]
        head = (values >> np.uint64(8 * k)).astype(np.int64)
        bits = np.zeros((int(head[-1]) if n else 0) + n + 1, np.uint8)
        bits[head + np.arange(n)] = 1
        return cls(n, k, np.ascontiguousarray(low), np.packbits(bits))

    def to_bytes(self) -> bytes:
        return np.array([self.n, self.low_bytes], "<i8").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        n, k = (int(x) for x in np.frombuffer(data, "<i8", 2))
        return cls(n, k, np.frombuffer(data, np.uint8, n * k, 16).reshape(n, k), np.frombuffer(data, np.uint8, offset=16 + n * k))

    def mapped(self) -> "EliasFano":
        """The same sequence in mapped files, ready for look-ups."""
        high = np.concatenate([self.high, np.zeros(-len(self.high) % BLOCK, np.uint8)])
        ones = np.cumsum(np.bitwise_count(high.reshape(-1, BLOCK)).sum(axis=1, dtype=np.int64))
        ones = np.concatenate([[0], ones[:-1]])
        before = np.stack([8 * BLOCK * np.arange(len(ones)) - ones, ones])
        return EliasFano(self.n, self.low_bytes, mapped(self.low), mapped(high), mapped(before))

    def decode(self) -> np.ndarray:
        out = np.zeros((self.n, 8), np.uint8)
        out[:, : self.low_bytes] = self.low
        head = np.flatnonzero(np.unpackbits(self.high))[: self.n] - np.arange(self.n)
        return out.view("<u8").ravel() + (head.astype(np.uint64) << np.uint64(8 * self.low_bytes))

    def _select(self, bit: int, rank: np.ndarray) -> np.ndarray:
        """Place of the zero or one (``bit``) that has ``rank`` others of its kind ahead of it."""
        block = np.searchsorted(self.before[bit], rank, "right") - 1
        rest = rank - self.before[bit][block]
        own = self.high.reshape(-1, BLOCK)[block]
        upto = np.cumsum(np.bitwise_count(own if bit else ~own), axis=1, dtype=np.int16)
        byte = np.count_nonzero(upto <= rest[:, None].astype(np.int16), axis=1)
        row = np.arange(len(rank))
        rest = rest - np.where(byte > 0, upto[row, byte - 1], 0)
        return 8 * (BLOCK * block + byte) + PLACES[own[row, byte] if bit else ~own[row, byte], rest]

    def _low(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros((len(at), 8), np.uint8)
        out[:, : self.low_bytes] = self.low[at]
        return out.view("<u8").ravel()

    def at(self, index: np.ndarray) -> np.ndarray:
        """The elements at ``index``."""
        head = self._select(1, index) - index
        return self._low(index) + (head.astype(np.uint64) << np.uint64(8 * self.low_bytes))

    def find(self, values: np.ndarray, begin: np.ndarray | int = 0, end: np.ndarray | None = None) -> np.ndarray:
        """Place of each value between ``begin`` and ``end``, -1 where it isn't there."""
        out = np.full(len(values), -1)
        head = (values >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        # the zeros around a high part enclose the elements that have it
        top = int(self.at(np.array([self.n - 1]))[0] >> np.uint64(8 * self.low_bytes)) if self.n else -1
        asked = np.flatnonzero(head <= top)
        head = head[asked]
        last = self._select(0, head) - head
        first = np.where(head > 0, self._select(0, np.maximum(head - 1, 0)) - np.maximum(head - 1, 0), 0)
        first = np.maximum(first, begin if np.isscalar(begin) else begin[asked])
        stop = last if end is None else np.minimum(last, end[asked])
        low = values[asked] & np.uint64((1 << (8 * self.low_bytes)) - 1)
        left, right = first.copy(), stop.copy()
        while len(open_ := np.flatnonzero(left < right)):
            middle = (left[open_] + right[open_]) // 2
            below = self._low(middle) < low[open_]
            left[open_] = np.where(below, middle + 1, left[open_])
            right[open_] = np.where(below, right[open_], middle)
        inside = np.flatnonzero(left < stop)
        hit = inside[self._low(left[inside]) == low[inside]]
        out[asked[hit]] = left[hit]
        return out


class PairLevels:
    """Two trie levels: contexts with pointers, and their successors with probabilities."""

    def __init__(self, keys: np.ndarray, probability: np.ndarray):
        """``keys``: rising, context in the high and successor in the low 32 bits."""
        context = keys >> np.uint64(32)
        begin = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(keys) else np.zeros(0, np.int64)
        self.contexts = EliasFano.encode(context[begin]).mapped()
        self.pointers = EliasFano.encode(np.append(begin, len(keys)).astype(np.uint64)).mapped()
        # successors rise inside a context; adding the context's number keeps the whole level rising
        number = np.repeat(np.arange(len(begin), dtype=np.uint64), np.diff(np.append(begin, len(keys))))
        self.successors = EliasFano.encode(number << np.uint64(32) | keys & _LOW32).mapped()
        self.codes = mapped(np.clip(1 - np.round(np.log10(probability) * STEPS), 1, 65535).astype(np.uint16))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Codes of the probabilities of ``keys``, 0 where a pair is unknown.

        Finds each context, then its successor between the context's pointers."""
        out = np.zeros(len(keys), np.uint16)
        for i in range(0, len(keys), LOOKUPS):
            part = keys[i : i + LOOKUPS]
            context = self.contexts.find(part >> np.uint64(32))
            known = np.flatnonzero(context >= 0)
            context = context[known]
            begin, end = (self.pointers.at(context + k).astype(np.int64) for k in (0, 1))
            place = self.successors.find(context.astype(np.uint64) << np.uint64(32) | part[known] & _LOW32, begin, end)
            hit = place >= 0
            out[i + known[hit]] = self.codes[place[hit]]
        return out


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token (words with A-Z in lower case, then one end), and each text's first."""
    parts, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for a, b in slices(texts):
        data, offsets = utf8(texts.slice(a, b - a))
        data = LOWER[data]
        words = Spans(data, offsets, ~IS_SPACE)
        out = np.full(len(words) + len(offsets) - 1, END, np.uint64)
        out[np.arange(len(words)) + words.text] = span_hashes(data, words.start, words.end)
        parts.append(out)
        counts.append(words.counts + 1)
    return np.concatenate(parts), np.cumsum(np.concatenate(counts))


def _pairs(token: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token, and the key of the pair."""
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[first[:-1]] = START
    return before, (before >> np.uint64(32) << np.uint64(32)) | token >> np.uint64(32)


def _requests(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the shard of each, and the order in which shards get them."""
    unique = np.sort(keys)
    unique = unique[np.append(True, unique[1:] != unique[:-1])[: len(unique)]]
    shard = (mix(unique) % np.uint64(shards)).astype(np.int64)
    return unique, shard, np.argsort(shard, kind="stable")


def vocabulary(docs: DataFrame) -> tuple[int, int]:
    """Number of tokens of ``docs``, and of different ones."""

    def count(batches):
        for b in batches:
            unique, n = np.unique(tokens(b.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(n, pa.int64())], names=["token", "n"])

    r = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).agg(F.sum("n"), F.count("*")).first()
    return r[0] or 0, r[1]


def scores(docs: DataFrame, training: str) -> DataFrame:
    """``doc_id``, ``text`` and the boolean column ``training`` -> token counts and log10 probabilities."""
    docs = docs.select("doc_id", "text", F.col(training).alias("training"))
    total, different = vocabulary(docs.where("training"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bundles = 1 + size // BUNDLE_BYTES
    shards = 1 + bundles // BUNDLES_PER_SHARD
    dealt = docs.withColumn("bundle", F.pmod(F.xxhash64("doc_id", "text"), F.lit(bundles)))

    def ask(key, group):
        token, first = tokens(group.column("text").combine_chunks())
        learn = np.repeat(group.column("training").combine_chunks().to_numpy(zero_copy_only=False).astype(bool), np.diff(first))
        rows = []
        for level, keys in enumerate((token, _pairs(token, first)[1])):
            unique, shard, order = _requests(keys, shards)
            n = np.bincount(np.searchsorted(unique, keys[learn]), minlength=len(unique)).astype("<u4")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            for s in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[s] : cuts[s + 1]]
                rows.append((key[0].as_py(), int(s), level, EliasFano.encode(unique[own]).to_bytes(), n[own].tobytes()))
        return _table(rows, "bundle", "shard", "level", "keys", "n")

    def answer(key, group):
        asked = [EliasFano.from_bytes(k).decode() for k in group.column("keys").to_pylist()]
        n = np.concatenate([np.frombuffer(x, "<u4") for x in group.column("n").to_pylist()])
        unique, place = np.unique(np.concatenate(asked), return_inverse=True)
        count = np.bincount(place, weights=n, minlength=len(unique))
        if key[1].as_py():
            seen = count > 0
            levels = PairLevels(unique[seen], count[seen] / total)
            found = [levels.find(k).tobytes() for k in asked]
        else:
            cuts = np.cumsum([0, *map(len, asked)])
            found = [count[place[i:j]].astype("<u8").tobytes() for i, j in zip(cuts, cuts[1:])]
        return _table(list(zip(group.column("bundle").to_pylist(), group.column("shard").to_pylist(), group.column("level").to_pylist(), found)), "bundle", "shard", "level", "found")

    def score(key, group, answers):
        token, first = tokens(group.column("text").combine_chunks())
        before, pair = _pairs(token, first)
        by_shard = sorted(zip(answers.column("level").to_pylist(), answers.column("shard").to_pylist(), answers.column("found").to_pylist()))
        found = []
        for level, (keys, kind) in enumerate(((token, "<u8"), (pair, "<u2"))):
            unique, _, order = _requests(keys, shards)
            value = np.empty(len(unique), kind)
            value[order] = np.frombuffer(b"".join(x for at, _, x in by_shard if at == level), kind)
            found.append((unique, value))
        words, count = found[0]
        c = count[np.searchsorted(words, token)].astype(float)
        plain = (c + UNSEEN_WEIGHT) / (total + UNSEEN_WEIGHT * (different + 1))
        # a text starts as often as one ends
        context = count[np.searchsorted(words, np.where(before == START, END, before))].astype(float)
        code = found[1][1][np.searchsorted(found[1][0], pair)]
        together = np.where(code > 0, total * 10.0 ** ((1.0 - code) / STEPS), 0.0)
        smooth = (np.minimum(together, context) + SMOOTHING * plain) / (context + SMOOTHING)
        return pa.table({
            "doc_id": group.column("doc_id"), "training": group.column("training"),
            "n_tokens": pa.array(np.diff(first)), "n_known": pa.array(sums(c > 0, first)),
            "base_score": pa.array(np.add.reduceat(np.log10(plain), first[:-1])), "score": pa.array(np.add.reduceat(np.log10(smooth), first[:-1])),
        })

    asked = dealt.groupBy("bundle").applyInArrow(ask, "bundle long, shard long, level long, keys binary, n binary")
    answers = asked.groupBy("shard", "level").applyInArrow(answer, "bundle long, shard long, level long, found binary")
    result = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"
    return dealt.groupBy("bundle").cogroup(answers.groupBy("bundle")).applyInArrow(score, result).withColumn("train_tokens", F.lit(total).cast("long"))


def _table(rows: list[tuple], *names: str) -> pa.Table:
    kind = {"keys": pa.binary(), "n": pa.binary(), "found": pa.binary()}
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table({n: pa.array(c, kind.get(n, pa.int64())) for n, c in zip(names, columns)})


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; one in ten is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", outside_fold("doc_id", FOLDS, 0).alias("training"))
    found = scores(docs, "training")
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
