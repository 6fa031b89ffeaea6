"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from svcpulse.llm.textbytes import slices
from svcpulse.session import settle


def fresh(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores added until no column of ``df`` is called so."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def add_columns(df: DataFrame, column: str, fields: list[StructField], compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with new last columns that ``compute`` derives from the text ``column``.

    ``compute`` gets whole texts, about 8 MB at a time.  Rows and all other columns
    pass through unchanged."""
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, j in slices(b.column(at), 8 << 20):
                part = b.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part.column(at))], names=[*b.schema.names, *(f.name for f in fields)])

    return df.mapInArrow(run, StructType([*df.schema.fields, *fields]))


def with_offsets(parts: DataFrame, part: str, amount: str, name: str) -> DataFrame:
    """One row per task partition -> the same with the sum of ``amount`` over lower ``part``.

    The input has as many rows as the data had partitions, so one task orders them."""
    totals = parts.groupBy(part).agg(F.sum(amount).alias(amount))
    return totals.select(part, F.expr(f"coalesce(sum({amount}) OVER (ORDER BY {part} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L)").alias(name))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and ``label`` of about ``max_rows`` labelled documents at most, picked by a hash of their id.

    Rows without a label are left out.  The picked ids are a bounded number, so they
    are broadcast to the documents instead of moving texts."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("_id"), F.col(label).alias("label"))
    share = min(1.0, max_rows / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).dropDuplicates(["_id"])
    return docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("text", "label")


def outside_fold(column: str, folds: int, fold: int):
    """True for ids whose CRC-32 (of the id as text) modulo ``folds`` is not ``fold``; null ids count as 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(0)) % folds != fold


__all__ = ["add_columns", "fresh", "labelled_sample", "outside_fold", "settle", "with_offsets"]
