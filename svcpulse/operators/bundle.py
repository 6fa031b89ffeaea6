"""The seven health reports as one bundle over a shared input.

All reports are built from the same DataFrame, so they read the same file
listing of the input (one snapshot) and Spark can reuse identical exchanges.
``keys`` adds leading group columns, e.g. ``run_id`` to report many request
tables at once.
"""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from svcpulse.operators import health

REPORT_NAMES = [
    "overall_latency",
    "per_service_latency",
    "failure_rates_by_service",
    "failure_rates_by_endpoint",
    "relevance_by_service",
    "hourly_metrics",
    "region_metrics",
]


def report_bundle(df: DataFrame, keys: Sequence[str] = (), exact: bool = False) -> dict[str, DataFrame]:
    """The seven reports, keyed by their table names, as lazy DataFrames."""
    keys = list(keys)
    return {
        "overall_latency": health.latency_overall(df, keys=keys, exact=exact),
        "per_service_latency": health.latency_by(df, [*keys, "service_name"], exact=exact),
        "failure_rates_by_service": health.failure_by(df, [*keys, "service_name"], worst_first=not keys),
        "failure_rates_by_endpoint": health.failure_by(df, [*keys, "service_name", "endpoint"]),
        "relevance_by_service": health.relevance_by(df, [*keys, "service_name"], exact=exact),
        "hourly_metrics": health.health_by_hour(df, keys=keys, exact=exact),
        "region_metrics": health.health_by_region(df, keys=keys, exact=exact),
    }


def write_bundle(bundle: dict[str, DataFrame], folder: str, concurrency: int = 4) -> dict[str, str]:
    """Write each report as its own Parquet table ``folder/<name>`` (replaced on rerun).

    The writes are independent Spark jobs; up to ``concurrency`` of them are
    submitted at once from a thread pool, so small reports do not leave the
    cluster idle while they wait their turn."""
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in bundle}

    def write(name: str) -> None:
        bundle[name].write.mode("overwrite").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        for f in [pool.submit(write, name) for name in bundle]:
            f.result()
    return paths


@contextmanager
def shared_input(
    df: DataFrame,
    persist: bool = False,
    partition_by: Sequence[str] = (),
    partitions: int | None = None,
) -> Iterator[DataFrame]:
    """Optionally prepare one input for several reports, and release it after.

    ``partition_by`` hash-partitions the rows on those columns first (into
    ``partitions`` parts, or the session default); it only pays off when the
    reports group by exactly those columns, since any other grouping shuffles
    again.  ``persist`` keeps the prepared rows in memory and on disk while
    the block runs, which helps when the input is costly to recompute (for
    example freshly generated rows) and rarely for a pruned Parquet scan.
    Both are off by default."""
    prepared = df
    if partition_by:
        prepared = prepared.repartition(partitions, *partition_by) if partitions else prepared.repartition(*partition_by)
    if persist:
        prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield prepared
    finally:
        if persist:
            prepared.unpersist()
