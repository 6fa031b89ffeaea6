"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least t are at most ``sqrt(2 - 2 t)`` apart.  With cells
of that width on the leading principal dimensions, vectors are put in the order of their
cells and cut into intervals.  Two intervals meet only if their bounding boxes are near
enough; then both are halved again and again, pairs of pieces that are provably distant
are skipped, and small pieces are compared exactly in double precision.  No pair is lost.

Equal vectors are compared once and counted as often as they occur.  Links are counted,
not listed, so a large group of near copies gives one row per vector and block.

Vectors that are null, zero, or hold null or non-finite components link with nothing.
Vectors of different lengths have no cosine; each length is joined on its own.  Repeated
ids are separate vectors that share the id.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcpulse.llm.components import LINKS, Links, components, runs
from svcpulse.llm.frames import settle, with_offsets
from svcpulse.sources.tables import read_table

THRESHOLD = 0.9
GRID_DIMENSIONS = 6
# Vectors of an interval, and of the pieces that are compared at once.
INTERVAL = 4096
PIECE = 512


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, size: int, dimensions: int) -> np.ndarray:
    """Leading principal directions of all unit vectors, from their summed products."""

    def products(batches):
        total = np.zeros((size, size))
        for b in batches:
            x = _matrix(b.column(0), size)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "value"])

    total = np.zeros(size * size)
    # size * size numbers, whatever the number of vectors
    for r in vectors.select("embedding").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        total[r["cell"]] = r["value"]
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1][:, :dimensions]


def _gap(a: np.ndarray, b: np.ndarray) -> float:
    """Squared distance between the bounding boxes of two sets of points."""
    apart = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return float((apart**2).sum())


def join_sequences(links: Links, x: np.ndarray, low: np.ndarray, rows: np.ndarray, cols: np.ndarray, threshold: float) -> None:
    """Halve two stretches of the grid order until they are distant or small enough to compare.

    ``low`` holds the coordinates on the leading axes."""
    if _gap(low[rows], low[cols]) > 2 - 2 * threshold + 1e-9:
        return
    same = rows[0] == cols[0]
    if max(len(rows), len(cols)) <= PIECE:
        # single precision only rules out pieces without any link
        if (x[rows].astype(np.float32) @ x[cols].astype(np.float32).T > threshold - 1e-4).sum() > same * len(rows):
            linked = x[rows] @ x[cols].T >= threshold
            if same:
                np.fill_diagonal(linked, False)
            if linked.any():
                links.add(rows, cols, linked, both=not same)
        return
    halves = lambda part: np.array_split(part, 2) if len(part) > PIECE else [part]
    for i, a in enumerate(halves(rows)):
        for j, b in enumerate(halves(cols)):
            if not same or i <= j:
                join_sequences(links, x, low, a, b, threshold)


def near_links(vectors: DataFrame, size: int, threshold: float = THRESHOLD) -> DataFrame:
    """``node``, ``embedding`` (distinct, valid) and ``copies`` -> ``node``, ``links``, ``near`` per block."""
    dims = min(GRID_DIMENSIONS, size)
    axes = principal_axes(vectors, size, dims)
    width = float(np.sqrt(2 - 2 * threshold))

    def place(batches):
        for b in batches:
            low = _matrix(b.column(b.schema.names.index("embedding")), size) @ axes
            cells = np.floor(low / width).astype(np.int64)
            new = [pa.FixedSizeListArray.from_arrays(pa.array(v.ravel()), dims).cast(pa.list_(t)) for v, t in ((cells, pa.int64()), (low, pa.float64()))]
            yield pa.RecordBatch.from_arrays([*b.columns, *new], names=[*b.schema.names, "cells", "low"])

    kind = "node long, embedding array<double>, copies long"
    placed = settle(vectors.select("node", "embedding", "copies").mapInArrow(place, kind + ", cells array<long>, low array<double>"))

    def number(batches):
        part, at = TaskContext.get().partitionId(), 0
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array([part] * b.num_rows, pa.int32()), pa.array(np.arange(at, at + b.num_rows))], names=[*b.schema.names, "part", "at"])
            at += b.num_rows

    ordered = placed.repartitionByRange("cells", "node").sortWithinPartitions("cells", "node")
    ordered = settle(ordered.mapInArrow(number, kind + ", cells array<long>, low array<double>, part int, at long"))
    offsets = with_offsets(ordered.groupBy("part").agg(F.count("*").alias("n")), "part", "n", "before")
    ordered = ordered.join(F.broadcast(offsets), "part").withColumn("interval", F.floor((F.col("before") + F.col("at")) / INTERVAL))
    # intervals whose boxes are near: they must share or neighbour a cell on the first axis
    sides = [f(F.col("low")[k]).alias(f"{n}{k}") for k in range(dims) for f, n in ((F.min, "lo"), (F.max, "hi"))]
    boxes = settle(ordered.groupBy("interval").agg(F.min(F.col("cells")[0]).alias("c0"), F.max(F.col("cells")[0]).alias("c1"), *sides))
    left = boxes.select(F.explode(F.sequence("c0", "c1")).alias("cell"), F.struct("*").alias("a"))
    right = boxes.select(F.explode(F.sequence(F.col("c0") - 1, F.col("c1") + 1)).alias("cell"), F.struct("*").alias("b"))
    gap = sum((F.pow(F.greatest(F.lit(0.0), F.col(f"a.lo{k}") - F.col(f"b.hi{k}"), F.col(f"b.lo{k}") - F.col(f"a.hi{k}")), 2) for k in range(dims)), F.lit(0.0))
    met = left.join(right, "cell").where((F.col("a.interval") <= F.col("b.interval")) & (gap <= width**2 + 1e-9))
    pairs = met.select(F.col("a.interval").alias("i"), F.col("b.interval").alias("j")).distinct()
    pairs = pairs.withColumn("pair", F.xxhash64("i", "j"))
    sent = pairs.select("pair", F.explode(F.array_distinct(F.array("i", "j"))).alias("interval"))
    dealt = ordered.select("interval", "before", "at", "node", "embedding", "copies", "low").join(sent, "interval")

    def compare(batches):
        for group in runs(batches, "pair"):
            group = group.combine_chunks()
            col = lambda name: group.column(name).combine_chunks()
            interval = col("interval").to_numpy()
            x, low = _matrix(col("embedding"), size), col("low").flatten().to_numpy().reshape(-1, dims)
            links = Links(col("copies").to_numpy())
            rows, cols = np.flatnonzero(interval == interval.min()), np.flatnonzero(interval == interval.max())
            join_sequences(links, x, low, rows, cols, threshold)
            yield links.table(col("node").to_numpy())

    return dealt.repartition("pair").sortWithinPartitions("pair", "interval", "at").mapInArrow(compare, LINKS)


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id`` and ``embedding`` -> ``vec_id``, ``n_links``, ``component_id``, ``kept``."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    # NaN and infinity fail the comparison, as does a null component
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))) & F.exists("embedding", lambda v: v != 0)
    rows = settle(rows.select("vec_id", F.when(F.coalesce(finite, F.lit(False)), F.col("embedding")).alias("embedding")))
    rows = rows.withColumn("node", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
    nodes = settle(rows.where("node IS NOT NULL").groupBy("node").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("least")))
    # copies need no join, so a length with one distinct vector is done
    sizes = sorted(r["size"] for r in nodes.groupBy(F.size("embedding").alias("size")).count().where("count > 1").collect())
    links = vectors.sparkSession.createDataFrame([], LINKS)
    for size in sizes:
        links = links.unionAll(settle(near_links(nodes.where(F.size("embedding") == size), size, threshold)))
    return labelled(rows.select("vec_id", "node"), nodes, links, "vec_id")


def labelled(rows: DataFrame, nodes: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """Each row's links and component, from those of its node.

    ``rows``: ``key`` and ``node`` (null: links with nothing).  ``nodes``: ``node``, ``copies`` and
    ``least``, the smallest key of its copies.  ``links``: as ``Links`` counts them; where ``whole`` is
    true, ``near`` is the same for a whole component already."""
    done = F.col("whole") if "whole" in links.columns else F.lit(False)
    roots = components(links.where(~done).select(F.col("node").alias("a"), F.col("near").alias("b")))
    roots = roots.unionAll(links.where(done).select("node", F.col("near").alias("root")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "copies", "least").join(counts, "node", "left").join(roots, "node", "left")
    known = settle(known.select("node", "copies", "least", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root")))
    lowest = known.groupBy("root").agg(F.min("least").alias("component_id"))
    result = known.join(lowest, "root").select("node", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    found = rows.join(result, "node", "left").select(key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", key).alias("component_id"))
    return found.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_vectors(read_table(spark, folder, "embeddings"))
