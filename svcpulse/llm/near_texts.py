"""Near-duplicate texts by a chosen-path join on the Jaccard similarity of word runs.

A text is the set of its five-word runs.  Similar sets agree on many min-hash tokens, so
the join splits all texts on the value of a sampled token, each part again on further
sampled tokens, and so on: two similar texts stay together on some path with a known
probability.  Parts that are small enough are compared pair by pair; runs of the whole
scheme are repeated until the target recall is reached.  In a part that is large, each text
is held against one of them: those that share enough tokens with it are linked by it and split
no further.  That may separate a pair, which then meets in other runs, where others are chosen.
Parts that stay large after all splits go on as one group.
A group that is too large for one block is first parted where no links can be: similar sets
share one of the rarest runs of each, and pages that only share a template don't.

What was found similar is then checked exactly, on the full sets, in blocks of bounded
size: every link inside a group is counted, and groups are the connected components of
exact links.  Texts with equal sets are compared once and counted as often as they occur.

Texts of fewer than five words are one run.  Null texts and texts without words link with
nothing.  Repeated ids and null ids are separate documents.
"""

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from svcpulse.llm.components import LINKS, Links, components, runs
from svcpulse.llm.frames import add_columns, fresh, settle
from svcpulse.llm.near_vectors import labelled
from svcpulse.llm.textbytes import IS_SPACE, Spans, mix, slices, span_hashes, utf8, window_hashes
from svcpulse.sources.tables import read_table

WIDTH = 5
THRESHOLD = 0.8
# Share of pairs at the threshold that must be found.
RECALL = 0.999
TOKENS = 32
# Sampled tokens per split below the first, and splits at most.
BRANCHES = 2
DEPTH = 4
# Parts of at most so many texts are compared pair by pair.
SMALL = 48
# Texts and word runs of a block that is checked exactly.
BLOCK_TEXTS = 2048
BLOCK_RUNS = 2_000_000

_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _agreement(threshold: float) -> np.ndarray:
    """Probability that a pair at the threshold agrees on 0, 1, ... of its min-hash tokens."""
    return np.array([comb(TOKENS, k) * threshold**k * (1 - threshold) ** (TOKENS - k) for k in range(TOKENS + 1)])


def least_tokens(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """Tokens that a candidate pair must agree on; this loses a tenth of what ``recall`` allows at most."""
    return int(np.searchsorted(np.cumsum(_agreement(threshold)), (1 - recall) / 10, "right"))


def repeats(threshold: float = THRESHOLD, recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs needed so that a pair at the threshold agrees on enough tokens and stays together in one of them.

    All runs sample the same tokens, so a pair that agrees on few of them is at risk in each."""
    share = np.arange(TOKENS + 1) / TOKENS
    chance = np.where(np.arange(TOKENS + 1) >= least_tokens(threshold, recall), _agreement(threshold), 0)
    parted = 1 - share * (1 - (1 - share) ** BRANCHES) ** (depth - 1)
    times = 1
    while chance @ (1 - parted**times) < recall:
        times += 1
    return times


def word_runs(texts: pa.Array):
    """For each slice of texts: sorted distinct 48-bit hashes of word runs, and each text's first."""
    for a, b in slices(texts):
        data, offsets = utf8(texts.slice(a, b - a))
        words = Spans(data, offsets, ~IS_SPACE)
        hashes = span_hashes(data, words.start, words.end)
        windows, first = window_hashes(hashes, words.first, WIDTH)
        n = len(offsets) - 1
        text = np.repeat(np.arange(n, dtype=np.uint64), np.diff(first))
        # shorter texts are one run, hashed together with those of the same length
        for size in range(1, WIDTH):
            short = np.flatnonzero(words.counts == size)
            at = (words.first[short][:, None] + np.arange(size)).ravel()
            whole, _ = window_hashes(hashes[at], np.arange(len(short) + 1) * size, size)
            windows, text = np.concatenate([windows, whole]), np.concatenate([text, short.astype(np.uint64)])
        # texts of a slice fit 16 bits, as each of them has a byte or is one of few empty ones
        for at in range(0, n, 1 << 16):
            own = (text >= at) & (text < at + (1 << 16)) if n > 1 << 16 else slice(None)
            keys = np.unique((text[own] - np.uint64(at)) << np.uint64(48) | windows[own] >> np.uint64(16))
            here = min(n - at, 1 << 16)
            yield keys & np.uint64((1 << 48) - 1), np.searchsorted(keys >> np.uint64(48), np.arange(here + 1, dtype=np.uint64))


def _nodes(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each text's set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets + np.uint64(1)))])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _sketches(texts: pa.Array) -> list[pa.Array]:
    """Fingerprint (null without words), number of runs and min-hash tokens of each text."""
    node, size, tokens = [], [], []
    for sets, first in word_runs(texts):
        full = np.flatnonzero(np.diff(first))
        token = np.zeros((len(first) - 1, TOKENS), np.uint16)
        if len(full):
            for k, factor in enumerate(_FACTORS):
                least = np.minimum.reduceat((sets + np.uint64(1)) * factor, first[full])
                token[full, k] = mix(least) >> np.uint64(48)
        node.append(_nodes(sets, first))
        size.append(np.diff(first))
        tokens.append(token)
    n = np.concatenate(size)
    flat = np.concatenate(tokens).tobytes()
    step = 2 * TOKENS
    return [pa.array(np.concatenate(node), pa.int64(), mask=n == 0), pa.array(n, pa.int64()), pa.array([flat[i : i + step] for i in range(0, len(flat), step)], pa.binary())]


def _split(path: np.ndarray, tokens: np.ndarray) -> list[np.ndarray]:
    """The parts that each text falls into when its part is split on sampled tokens."""
    out = []
    for branch in range(BRANCHES):
        chosen = mix(path + np.uint64(branch * 7919 + 1))
        value = tokens[np.arange(len(path)), (chosen % np.uint64(TOKENS)).astype(np.int64)]
        out.append(mix(chosen + value.astype(np.uint64)))
    return out


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, TOKENS)


PATHS = "node long, tokens binary, path long"


def _path_rows(b: pa.RecordBatch, paths: list[np.ndarray]) -> pa.RecordBatch:
    node, tokens = b.column("node"), b.column("tokens")
    again = np.tile(np.arange(b.num_rows), len(paths))
    return pa.RecordBatch.from_arrays([node.take(pa.array(again)), tokens.take(pa.array(again)), pa.array(np.concatenate(paths).view(np.int64))], names=["node", "tokens", "path"])


def candidates(nodes: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``node`` and ``tokens`` -> edges (``a``, ``b``) that connect all texts found similar."""
    times = repeats(threshold, recall)

    def begin(batches):
        for b in batches:
            tokens = _tokens(b.column("tokens"))
            for k in range(times):
                # the first split of each run is on a token of its own
                top = mix(tokens[:, k % TOKENS].astype(np.uint64) + np.uint64((k + 1) << 20))
                yield _path_rows(b, _split(top, tokens))

    def deeper(batches):
        for b in batches:
            yield _path_rows(b, _split(b.column("path").to_numpy().view(np.uint64), _tokens(b.column("tokens"))))

    least = least_tokens(threshold, recall)

    def compare(batches):
        """Neighbours at every distance inside a part; parts are small and sorted together."""
        held = None
        for b in batches:
            t = pa.Table.from_batches([b]) if held is None else pa.concat_tables([held, pa.Table.from_batches([b])])
            path = t.column("path").to_numpy()
            # the last part may go on in the next batch
            held = t.slice(int(np.searchsorted(path, path[-1]))) if len(path) else t
            yield _close(t.slice(0, t.num_rows - held.num_rows))
        if held is not None:
            yield _close(held)

    def _close(t: pa.Table) -> pa.RecordBatch:
        path, node, tokens = t.column("path").to_numpy(), t.column("node").to_numpy(), _tokens(t.column("tokens"))
        a, b = [node[:0]], [node[:0]]
        for far in range(1, SMALL):
            i = np.flatnonzero(path[far:] == path[:-far])
            if not len(i):
                break
            i = i[(tokens[i] == tokens[i + far]).sum(axis=1) >= least]
            a.append(node[i])
            b.append(node[i + far])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    def hold(batches):
        """How many tokens each text of a large part shares with the chosen one."""
        for b in batches:
            agree = (_tokens(b.column("tokens")) == _tokens(b.column("chosen_tokens"))).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in ("node", "tokens", "path", "chosen")), pa.array(agree, pa.int32())], names=["node", "tokens", "path", "chosen", "agree"])

    found = None
    rows = nodes.select("node", "tokens").mapInArrow(begin, PATHS)
    turn = F.xxhash64("path", "node")
    for level in range(2, DEPTH + 1):
        rows = settle(rows)
        if found is not None and rows.isEmpty():
            break
        parts = rows.groupBy("path").agg(F.count("*").alias("n"), F.min(turn).alias("first")).where("n > 1").withColumnRenamed("path", "part")
        together = rows.join(parts, F.col("path") == F.col("part"))
        small = together.where(F.col("n") <= SMALL).select("node", "tokens", "path").repartition("path").sortWithinPartitions("path")
        edges = small.mapInArrow(compare, "a long, b long").distinct()
        large = together.where(F.col("n") > SMALL)
        chosen = large.where(turn == F.col("first")).select("part", F.col("node").alias("chosen"), F.col("tokens").alias("chosen_tokens"))
        large = settle(large.drop("n", "first").join(chosen, "part").mapInArrow(hold, f"{PATHS}, chosen long, agree int"))
        linked = large if level == DEPTH else large.where(F.col("agree") >= least)
        edges = edges.unionAll(linked.select(F.col("node").alias("a"), F.col("chosen").alias("b")))
        found = edges if found is None else found.unionAll(edges)
        rows = large.where(F.col("agree") < least).select("node", "tokens", "path").mapInArrow(deeper, PATHS)
    return found


def parted(sets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``node``, ``root`` and ``runs`` of large groups -> ``node`` and the ``root`` of its part of the group.

    No pair at the threshold is parted: with all runs in one order, it shares a run among the
    first ``size - threshold * size + 1`` of either text.  Rare runs come first, so texts meet
    few others there.  Texts that meet none are left out."""

    def each(batches):
        for b in batches:
            for i, j in slices(b.column("runs"), 1 << 20):
                part = b.slice(i, j - i)
                own = [np.frombuffer(x, np.int64) for x in part.column("runs").to_pylist()]
                size = np.array([len(x) for x in own])
                columns = [np.repeat(part.column(c).to_numpy(), size) for c in ("node", "root")] + [np.repeat(size, size), np.concatenate(own)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "root", "size", "run"])

    runs_ = sets.select("node", "root", "runs").mapInArrow(each, "node long, root long, size long, run long")
    shared = runs_.groupBy("root", "run").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("n", "run"))
    first = runs_.join(shared, ["root", "run"]).withColumn("place", place)
    first = settle(first.where((F.col("n") > 1) & (F.col("place") <= F.col("size") - F.ceil(F.col("size") * threshold - 1e-6) + 1)).select("node", "root", "run"))
    to = first.groupBy("root", "run").agg(F.min("node").alias("to"))
    return components(first.join(to, ["root", "run"]).select(F.col("node").alias("a"), F.col("to").alias("b")))


def exact_links(texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``node``, ``text``, ``copies`` and ``root`` of similar texts -> exact links per block.

    ``whole`` is true where one block held the whole group, so that ``near`` names its component."""

    def sets(batches):
        for b in batches:
            for i, j in slices(b.column("text")):
                part, packed = b.slice(i, j - i), []
                nodes = []
                for runs_, first in word_runs(part.column("text")):
                    packed += [runs_[x:y].tobytes() for x, y in zip(first, first[1:])]
                    nodes.append(_nodes(runs_, first))
                # an id may be shared by other texts; only the one that was found counts
                same = pa.array(np.concatenate(nodes) == part.column("node").to_numpy())
                cols = [part.column(c) for c in ("node", "copies", "root")] + [pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays([c.filter(same) for c in cols], names=["node", "copies", "root", "runs"])

    whole = settle(texts.mapInArrow(sets, "node long, copies long, root long, runs binary").dropDuplicates(["node"]))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum(F.length("runs")) / (8 * BLOCK_RUNS))).cast("int").alias("blocks")
    large = settle(whole.groupBy("root").agg(blocks).where("blocks > 1").select("root"))
    if not large.isEmpty():
        parts = parted(whole.join(large, "root", "left_semi"), threshold)
        again = whole.join(large, "root", "left_semi").drop("root").join(parts, "node").select(*whole.columns)
        whole = settle(whole.join(large, "root", "left_anti").unionByName(again))
    groups = whole.groupBy("root").agg(blocks)
    # each block meets itself and every other block of its group
    placed = whole.join(groups, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = placed.select("*", other).withColumn("pair", F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")))

    def check(batches):
        for group in runs(batches, "pair"):
            group = group.combine_chunks()
            block, copies, node = (group.column(c).combine_chunks().to_numpy() for c in ("block", "copies", "node"))
            sets_ = [np.frombuffer(x, np.uint64) for x in group.column("runs").to_pylist()]
            links, everyone = Links(copies), np.arange(len(node))
            other_ = group.column("other").combine_chunks().to_numpy()
            same = bool((block == other_).all())
            if not same and block.min() == block.max():
                continue  # the other block is empty
            rows, cols = (everyone, everyone) if same else (np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max()))
            if len(rows) and len(cols):
                linked = similar([sets_[i] for i in rows], [sets_[j] for j in cols], threshold)
                if same:
                    np.fill_diagonal(linked, False)
                links.add(rows, cols, linked, both=not same)
            found = links.table(node)
            only = pa.array([group.column("blocks")[0].as_py() == 1] * found.num_rows, pa.bool_())
            yield pa.RecordBatch.from_arrays([*found.columns, only], names=[*found.schema.names, "whole"])

    return dealt.repartition("pair").sortWithinPartitions("pair", "node").mapInArrow(check, LINKS + ", whole boolean")


def similar(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets have at least the Jaccard similarity ``threshold``, exactly.

    Hashes that few sets hold add their few pairs one by one; the others are counted by
    products of 0/1 matrices, some columns at a time."""
    shape = len(left), len(right)
    size = [np.array([len(s) for s in side]) for side in (left, right)]
    value = [np.concatenate(side) for side in (left, right)]
    shared = np.intersect1d(np.unique(value[0]), np.unique(value[1]))
    common = np.zeros(shape[0] * shape[1], np.float32)
    sides = []
    for v, n in zip(value, size):
        at = np.minimum(np.searchsorted(shared, v), max(len(shared) - 1, 0))
        on = np.flatnonzero(shared[at] == v) if len(shared) else np.zeros(0, np.int64)
        on = on[np.argsort(at[on], kind="stable")]
        sides.append((at[on], np.repeat(np.arange(len(n)), n)[on], np.bincount(at[on], minlength=len(shared))))
    (at0, own0, n0), (at1, own1, n1) = sides
    rare = n0 * n1 <= max(shape)
    few = np.flatnonzero(rare[at0])
    first = np.cumsum(n1) - n1
    for part in np.array_split(few, 1 + len(few) // 100_000):
        times = n1[at0[part]]
        ends = np.cumsum(times)
        to = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[at0[part]] - ends + times, times)
        spot, n = np.unique(np.repeat(own0[part], times) * shape[1] + own1[to], return_counts=True)
        common[spot] += n
    common = common.reshape(shape)
    place = np.cumsum(~rare) - 1
    width = 2048
    for low in range(0, int((~rare).sum()), width):
        blocks = []
        for (at, own, _), rows in zip(sides, shape):
            on = ~rare[at] & (place[at] >= low) & (place[at] < low + width)
            m = np.zeros((rows, width), np.float32)
            m[own[on], place[at[on]] - low] = 1
            blocks.append(m)
        common += blocks[0] @ blocks[1].T
    return common >= threshold * (size[0][:, None] + size[1][None, :] - common) - 1e-6


def near_texts(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[DataFrame, DataFrame]:
    """Sketches of all documents, and each one's links and group.

    The first has ``row`` (place among the documents), ``doc_id`` and ``node``; the second
    ``row``, ``n_links``, ``component_id`` (the smallest ``row`` of the group) and ``kept``."""
    fields = [StructField("node", LongType()), StructField("size", LongType()), StructField("tokens", BinaryType())]
    sketch = add_columns(docs.select("doc_id", "text"), "text", fields, _sketches)
    rows = settle(sketch.select("doc_id", F.xxhash64("text").alias("text_hash"), "node", "size", "tokens").withColumn("row", F.monotonically_increasing_id()))
    full = rows.where("node IS NOT NULL")
    nodes = settle(full.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("one"), F.min("tokens").alias("tokens"), F.count("*").alias("copies"), F.min("row").alias("least")))
    groups = components(candidates(nodes, threshold, recall))
    found = groups.join(nodes, "node").select("node", "root", "copies", F.col("one.doc_id").alias("one"), F.col("one.text_hash").alias("one_hash"))
    texts = docs.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("one")) & (F.xxhash64("text") == F.col("one_hash")))
    links = settle(exact_links(texts.select("node", "text", "copies", "root"), threshold))
    return rows.select("row", "doc_id", "text_hash", "node"), labelled(rows.select("row", "node"), nodes, links, "row")


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with its columns as they were."""
    id_, hash_ = fresh(docs, "_id", "_hash")
    rows, found = near_texts(docs)
    kept = rows.join(found.where("kept").select("row"), "row").select(F.col("doc_id").alias(id_), F.col("text_hash").alias(hash_)).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(id_)) & (F.xxhash64("text") == F.col(hash_))
    # rows that repeat an id with the same text are copies too
    return docs.join(kept, same).dropDuplicates([id_, hash_]).select(*docs.columns)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group, number of near copies and verdict for every document.

    ``group_id`` is the id of the document that stays."""
    rows, found = near_texts(read_table(spark, folder, "documents"))
    rows = rows.select("row", "doc_id")
    chosen = rows.select(F.col("row").alias("component_id"), F.col("doc_id").alias("group_id"))
    return rows.join(found, "row").join(chosen, "component_id").select("doc_id", "group_id", "n_links", "kept")
