"""Connected components, and link counting inside bounded blocks.

``components`` contracts a graph held in a DataFrame.  In every round each partition
replaces its edges by a spanning forest, each node joins the neighbour (or itself) that an
order puts first, and edges are drawn anew between the joined nodes.  Long chains take few
rounds too, and no task needs to see a whole component.  As edges get fewer, so do the
partitions: a forest over more edges connects more of them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcpulse.llm.frames import settle

# Edges of a task, about; a forest of so many takes a fraction of a second.
EDGES_PER_TASK = 1 << 14


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges of one partition -> as few edges that connect the same nodes, each to its smallest."""
    parent: dict[int, int] = {}

    def root(i: int) -> int:
        while (up := parent.setdefault(i, i)) != i:
            parent[i] = i = parent[up]
        return i

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    found = [(r, i) for i in parent if (r := root(i)) != i]
    yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _thinned(edges: DataFrame, tasks: int | None = None) -> DataFrame:
    ordered = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return settle((ordered.coalesce(tasks) if tasks else ordered).mapInArrow(_forest, "a long, b long"))


def components(edges: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) of longs -> ``node`` and ``root`` (the same for a whole component).

    Only nodes with an edge to another node appear."""
    edges = _thinned(edges)
    joined = None
    turn = 0
    while left := edges.count():
        turn += 1
        tasks = 1 + left // EDGES_PER_TASK
        # by turns the smallest neighbour, which ends stars at once, and a random one, which halves chains
        rank = (lambda c: F.col(c)) if turn % 2 else (lambda c: F.xxhash64(F.lit(turn), c))
        ranked = lambda c: F.struct(rank(c).alias("r"), F.col(c).alias("n"))
        both = edges.select("a", ranked("b").alias("to")).unionAll(edges.select(F.col("b").alias("a"), ranked("a").alias("to")))
        first = both.groupBy("a").agg(F.min("to").alias("to"))
        step = settle(first.select(F.col("a").alias("was"), F.least("to", ranked("a"))["n"].alias("now")).coalesce(tasks))
        ends = edges.join(step, F.col("a") == F.col("was")).select(F.col("now").alias("a"), "b")
        edges = _thinned(ends.join(step, F.col("b") == F.col("was")).select("a", F.col("now").alias("b")), tasks)
        if joined is None:
            joined = step.select(F.col("was").alias("node"), F.col("now").alias("root"))
        else:
            joined = joined.join(step, F.col("root") == F.col("was"), "left").select("node", F.coalesce("now", "root").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if joined is None else settle(joined)


class Links:
    """Counts links between the nodes of one block and keeps a spanning forest of them."""

    def __init__(self, copies: np.ndarray):
        self.copies = copies
        self.count = np.zeros(len(copies), np.int64)
        self.parent = np.arange(len(copies))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def add(self, rows: np.ndarray, cols: np.ndarray, linked: np.ndarray, both: bool) -> None:
        """``linked[i, j]``: node ``rows[i]`` links with ``cols[j]``; with ``both``, count it for either."""
        self.count[rows] += linked @ self.copies[cols]
        if both:
            self.count[cols] += self.copies[rows] @ linked
        # every column joins its first row, and rows that share a column meet there
        hit = np.flatnonzero(linked.any(axis=0))
        left = {(int(i), int(j)) for i, j in zip(linked[:, hit].argmax(axis=0), hit)}
        near = np.flatnonzero(linked.any(axis=1))
        left |= {(int(i), int(j)) for i, j in zip(near, linked[near].argmax(axis=1))}
        self._join(left, rows, cols)
        # what these edges leave apart is joined pair by pair
        tops = np.array([self.root(int(r)) for r in rows]), np.array([self.root(int(c)) for c in cols])
        apart = linked & (tops[0][:, None] != tops[1][None, :])
        if apart.any():
            a, b = tops[0][:, None], tops[1][None, :]
            pairs = np.unique(np.stack([np.broadcast_to(a, apart.shape)[apart], np.broadcast_to(b, apart.shape)[apart]]), axis=1)
            everyone = np.arange(len(self.parent))
            self._join({(int(i), int(j)) for i, j in pairs.T}, everyone, everyone)

    def _join(self, pairs: set[tuple[int, int]], rows: np.ndarray, cols: np.ndarray) -> None:
        for i, j in pairs:
            a, b = self.root(int(rows[i])), self.root(int(cols[j]))
            if a != b:
                self.parent[max(a, b)] = min(a, b)

    def table(self, nodes: np.ndarray) -> pa.RecordBatch:
        """``node``, ``links`` and ``near`` (a node of its tree) for every node with a link."""
        on = np.flatnonzero(self.count)
        near = nodes[[self.root(int(i)) for i in on]] if len(on) else nodes[:0]
        return pa.RecordBatch.from_arrays([pa.array(nodes[on], pa.int64()), pa.array(self.count[on], pa.int64()), pa.array(near, pa.int64())], names=["node", "links", "near"])


LINKS = "node long, links long, near long"


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of a sorted partition, one table per value of ``key``."""
    held, last = [], None
    for b in batches:
        k = b.column(b.schema.names.index(key)).to_numpy(zero_copy_only=False)
        if not len(k):
            continue
        cuts = [0, *(np.flatnonzero(k[1:] != k[:-1]) + 1).tolist(), len(k)]
        for i, j in zip(cuts, cuts[1:]):
            if held and k[i] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(b.slice(i, j - i))
            last = k[i]
    if held:
        yield pa.Table.from_batches(held)
