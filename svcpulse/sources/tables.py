"""Readers for a folder of Parquet tables, one ``<name>.parquet`` per table.

Readers stay lazy; column pruning and filter pushdown happen when a report
selects what it needs, so a 2-column report reads 2 columns of the scan.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from svcpulse.functions.validity import is_valid_request

# The request table's columns, in order.  ``received_at`` is when the row reached
# the ingest system; the other ten describe the request itself.
REQUEST_COLUMNS = [
    "request_id",
    "timestamp",
    "service_name",
    "endpoint",
    "latency_ms",
    "status_code",
    "is_success",
    "relevance_score",
    "region",
    "user_id",
    "received_at",
]
REQUEST_FIELDS = REQUEST_COLUMNS[:10]
# Spark type of each request column.
REQUEST_TYPES = {
    "request_id": "string",
    "timestamp": "timestamp",
    "service_name": "string",
    "endpoint": "string",
    "latency_ms": "double",
    "status_code": "int",
    "is_success": "boolean",
    "relevance_score": "double",
    "region": "string",
    "user_id": "string",
    "received_at": "timestamp",
}


def conform(df: DataFrame, mapping: dict[str, str | Column] | None = None, with_received: bool = False) -> DataFrame:
    """Project any table onto the request columns, in order and typed.

    ``mapping`` gives, per request column, a source column name or an
    expression; unmapped request columns are taken from a same-named column
    when present and are typed nulls otherwise.  Every other column is
    dropped.  The projection is row-local (no shuffle)."""
    mapping = dict(mapping or {})
    names = REQUEST_COLUMNS if with_received else REQUEST_FIELDS
    cols = []
    for name in names:
        src = mapping.get(name, name if name in df.columns else None)
        expr = F.lit(None) if src is None else (F.col(src) if isinstance(src, str) else src)
        cols.append(expr.cast(REQUEST_TYPES[name]).alias(name))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request table with its eleven columns in canonical order."""
    return read_table(spark, folder, "requests").select(*REQUEST_COLUMNS)


def read_valid_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Request rows that pass the validity rule (the input of every report)."""
    return read_requests(spark, folder).where(is_valid_request())
