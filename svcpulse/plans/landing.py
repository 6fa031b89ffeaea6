"""Jobs that land tables: the report bundle, day-partitioned requests, and
tables merged arrival day by arrival day."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcpulse.functions.timebuckets import utc_day, utc_hour
from svcpulse.functions.validity import is_valid_request
from svcpulse.operators import health
from svcpulse.operators.bundle import report_bundle as _bundle
from svcpulse.operators.bundle import shared_input, write_bundle
from svcpulse.operators.dedupe import latest_delivery
from svcpulse.operators.joins import broadcast_if_small
from svcpulse.plans.batches import CommitLog, arrival_marks, received_on, version_path
from svcpulse.session import job_dir
from svcpulse.sources.tables import REQUEST_COLUMNS, read_requests, read_valid_requests


def report_bundle(
    spark: SparkSession, folder: str, out_dir: str | None = None, persist: bool = False, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the seven health reports of the valid requests as tables under
    fixed names (replaced on rerun) and return each table's row count.

    All seven are built from one DataFrame, i.e. one listing of the input
    files, so they describe the same snapshot.  ``persist`` and ``partition_by``
    cache and hash-partition that input first (see
    :func:`svcpulse.operators.bundle.shared_input`)."""
    base = job_dir(spark, "report_bundle", folder, out_dir)
    with shared_input(read_valid_requests(spark, folder), persist=persist, partition_by=partition_by) as valid:
        paths = write_bundle(_bundle(valid), base)
    counts = None
    for name, path in paths.items():
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts.orderBy("report_name")


def write_requests_by_day(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write valid request rows into a folder partitioned by UTC day, replacing
    only the partitions written, and return the row count of each.

    Rows are rebalanced by day before the write: adaptive execution groups
    rows of a day into tasks of a target size and splits a busy day over
    several tasks, so each day gets a few full-size files rather than one
    small file per input task."""
    base = job_dir(spark, "write_requests_by_day", folder, out_dir)
    rows = read_valid_requests(spark, folder).withColumn("day", utc_day("timestamp"))
    (
        rows.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(base)
    )
    written = rows.select("day").distinct().withColumnRenamed("day", "_d")
    landed = spark.read.schema(rows.schema).parquet(base).groupBy("day").agg(F.count(F.lit(1)).alias("row_count"))
    return (
        landed.join(written, landed["day"].eqNullSafe(written["_d"]), "left_semi")
        .orderBy(F.col("day").asc_nulls_first())
    )


def upsert_requests_by_arrival(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge request rows into a table keyed by request_id, one arrival day at
    a time; a later arrival replaces the stored row.  Returns the final table.

    Each arrival day is written once, reduced to the latest delivery per
    request_id, and the latest of all days is picked on read, so no day
    rewrites what others stored.  A stopped job resumes after its last
    committed day; a day that has received more rows since is written anew."""
    base = job_dir(spark, "upsert_requests_by_arrival", folder, out_dir)
    source = read_requests(spark, folder)
    log = CommitLog(spark, base)
    done = log.latest()
    for day, mark in arrival_marks(source):
        key = day.isoformat()
        if done.get(key, ("", 0))[0] == mark:
            continue
        seq = max((n for _, n in done.values()), default=0) + 1
        latest_delivery(received_on(source, day)).write.mode("overwrite").parquet(version_path(base, f"{key}-{seq}"))
        log.commit(key, mark, seq)
        done[key] = mark, seq
    if not done:
        return source.limit(0)
    stored = spark.read.schema(source.schema).parquet(*(version_path(base, f"{k}-{n}") for k, (_, n) in sorted(done.items())))
    return latest_delivery(stored).select(*REQUEST_COLUMNS)


def hourly_health_incremental(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Keep the hourly health table current as arrival days come in: after
    each day, recompute only the event hours that day's valid rows touch,
    from all valid rows received so far, and upsert them.  Returns the table.

    A day's valid rows are stored once, partitioned by event day, so the
    recomputation reads only the event days that were touched.  The touched
    hours (a set bounded by the time span) are broadcast after a size check
    and matched null-safely, since a null timestamp is an hour of its own."""
    base = job_dir(spark, "hourly_health_incremental", folder, out_dir)
    source = read_requests(spark, folder).where(is_valid_request())
    log = CommitLog(spark, base)
    done = log.latest()
    stored = source.withColumn("event_day", utc_day("timestamp"))
    for day, mark in arrival_marks(source):
        key = day.isoformat()
        if done.get(key, ("", 0))[0] == mark:
            continue
        last = max((n for _, n in done.values()), default=0)
        seq = last + 1
        rows_at = lambda k, n: f"{base}/rows/{k}-{n}"
        received_on(stored, day).write.mode("overwrite").partitionBy("event_day").parquet(rows_at(key, seq))
        done[key] = mark, seq
        arrived = spark.read.schema(stored.schema).parquet(rows_at(key, seq))
        days = [r["event_day"] for r in arrived.select("event_day").distinct().collect()]
        touched = broadcast_if_small(arrived.select(utc_hour("timestamp").alias("_h")).distinct())
        parts = [spark.read.schema(stored.schema).parquet(rows_at(k, n)) for k, (_, n) in sorted(done.items())]
        so_far = reduce(DataFrame.unionAll, parts)
        in_days = F.col("event_day").isin([d for d in days if d is not None])
        so_far = health.with_hour(so_far.where(in_days | F.col("event_day").isNull() if None in days else in_days))
        affected = so_far.join(touched, so_far["hour"].eqNullSafe(touched["_h"]), "left_semi")
        table = health.health_by(affected, ["hour"])
        if last:
            prev = spark.read.parquet(version_path(base, str(last)))
            table = prev.join(touched, prev["hour"].eqNullSafe(touched["_h"]), "left_anti").unionByName(table)
        table.write.mode("overwrite").parquet(version_path(base, str(seq)))
        log.commit(key, mark, seq)
    if not done:
        return health.health_by_hour(source)
    last = max(n for _, n in done.values())
    return spark.read.parquet(version_path(base, str(last))).orderBy(F.col("hour").asc_nulls_first())
