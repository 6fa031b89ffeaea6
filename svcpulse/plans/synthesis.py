"""Synthesis jobs: request tables drawn from the profile tables of a folder.

The run table (``synth_runs``) says how many rows each run makes, from which
seed, over which time span; the profile tables (``service_profiles``,
``status_weights``, ``region_weights``) give the distributions.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcpulse.functions.validity import is_valid_request
from svcpulse.operators import default_traffic, health, synth
from svcpulse.operators.bundle import report_bundle, write_bundle
from svcpulse.plans.series import SPAN_END, SPAN_START
from svcpulse.session import job_dir
from svcpulse.sources.tables import read_table, read_valid_requests

# Runs asking for fewer rows than this are rejected by the full run.
MIN_RUN_RECORDS = 1_000


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "synth_runs").select(*synth.RUN_COLUMNS)


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "service_profiles")


def row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids 0 .. num_records - 1 for every requested run."""
    return synth.row_ids(_runs(spark, folder)).select("run_id", "id")


def _ids(spark: SparkSession, folder: str) -> DataFrame:
    return synth.row_ids(_runs(spark, folder))


def synth_service(spark: SparkSession, folder: str) -> DataFrame:
    """A service per synthetic row, weighted by traffic weight."""
    return synth.with_service(_ids(spark, folder), _profiles(spark, folder)).select("run_id", "id", "service_name")


def _with_profile(spark: SparkSession, folder: str) -> DataFrame:
    p = _profiles(spark, folder)
    return synth.with_profile(synth.with_service(_ids(spark, folder), p), p)


def synth_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """An endpoint of the row's service, uniformly."""
    return synth.with_endpoint(_with_profile(spark, folder)).select("run_id", "id", "service_name", "endpoint")


def synth_latency(spark: SparkSession, folder: str) -> DataFrame:
    """A log-normal latency from the row's service profile."""
    return synth.with_latency(_with_profile(spark, folder)).select("run_id", "id", "service_name", "latency_ms")


def synth_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """A Beta relevance score from the row's service profile."""
    return synth.with_relevance(_with_profile(spark, folder)).select(
        "run_id", "id", "service_name", "relevance_score"
    )


def synth_status_code(spark: SparkSession, folder: str) -> DataFrame:
    """A status code by the status weights, and its success flag."""
    w = read_table(spark, folder, "status_weights")
    return synth.with_status(_ids(spark, folder), w).select("run_id", "id", "status_code", "is_success")


def synth_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform whole-second timestamp in the run's span."""
    return synth.with_timestamp(_ids(spark, folder)).select("run_id", "id", "timestamp")


def synth_region(spark: SparkSession, folder: str) -> DataFrame:
    """A region by the region weights."""
    w = read_table(spark, folder, "region_weights")
    return synth.with_region(_ids(spark, folder), w).select("run_id", "id", "region")


def synth_user_id(spark: SparkSession, folder: str) -> DataFrame:
    """A pseudo user id that rarely repeats."""
    return synth.with_user_id(_ids(spark, folder)).select("run_id", "id", "user_id")


def synth_request_uuid(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible version-4 UUID per row."""
    return synth.with_request_id(_ids(spark, folder)).select("run_id", "id", "request_id")


def _synthetic(spark: SparkSession, folder: str, runs: DataFrame | None = None) -> DataFrame:
    return synth.synthetic_requests(
        _runs(spark, folder) if runs is None else runs,
        _profiles(spark, folder),
        read_table(spark, folder, "status_weights"),
        read_table(spark, folder, "region_weights"),
    )


def synthetic_requests(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible request table per requested run."""
    return _synthetic(spark, folder)


def generate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """A request table per requested run from the default traffic, without any profile table.

    :func:`svcpulse.operators.synth.generate_requests` makes one such table from a
    row count, a seed and a span."""
    traffic = (default_traffic.service_profiles(spark), default_traffic.status_weights(spark), default_traffic.region_weights(spark))
    return synth.synthetic_requests(_runs(spark, folder), *traffic)


def synthetic_twin(spark: SparkSession, folder: str, start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END) -> DataFrame:
    """An equally large request table that behaves like the valid requests, to load-test or share without real callers."""
    return synth.twin(read_valid_requests(spark, folder), end, int((end - start).total_seconds()) // 3_600)


def synthetic_health_by_region(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Regional health (exact percentiles) of each run's synthetic table.

    The exact percentiles read their input twice, so the generated rows are
    landed as a table first (generated once, lineage cut there).  Only the
    columns the report reads are landed, so Catalyst prunes the other draws
    (relevance, ids, timestamps) out of generation."""
    base = job_dir(spark, "synthetic_health_by_region", folder, out_dir)
    needed = _synthetic(spark, folder).select("run_id", "region", "latency_ms", "status_code", "is_success")
    needed.write.mode("overwrite").parquet(f"{base}/generated")
    generated = spark.read.parquet(f"{base}/generated")
    return health.health_by_region(generated, keys=["run_id"], exact=True)


def synthetic_fidelity(spark: SparkSession, folder: str) -> DataFrame:
    """Observed category shares of each run against the weights drawn from."""
    return synth.fidelity(
        _synthetic(spark, folder),
        _runs(spark, folder),
        _profiles(spark, folder),
        read_table(spark, folder, "status_weights"),
        read_table(spark, folder, "region_weights"),
    )


def report_run_synthetic(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The full run: per run, reject requests below ``MIN_RUN_RECORDS`` rows;
    otherwise synthesise the run's table, drop invalid rows, count the kept
    rows and write the seven health reports keyed by run_id.

    The generated rows are written once (partitioned by run) and everything
    after reads that table, so generation is not repeated per report, the
    reports' lineage starts at a stored table, and the validity rule is a
    filter pushed into the Parquet scan (applied before the write it would
    be pushed below the generator and evaluate the draws twice)."""
    base = job_dir(spark, "report_run_synthetic", folder, out_dir)
    runs = _runs(spark, folder)
    accepted = runs.where(F.col("num_records") >= MIN_RUN_RECORDS)
    generated = _synthetic(spark, folder, accepted)
    generated.write.mode("overwrite").partitionBy("run_id").parquet(f"{base}/generated")
    # Read with the declared shape: when every run is rejected no file is written.
    kept = spark.read.schema(generated.schema).parquet(f"{base}/generated").where(is_valid_request())
    write_bundle(report_bundle(kept, keys=["run_id"]), f"{base}/reports")
    counts = kept.groupBy("run_id").agg(F.count(F.lit(1)).alias("record_count"))
    ok = F.col("num_records") >= MIN_RUN_RECORDS
    return (
        runs.select("run_id", ok.alias("accepted"))
        .join(counts, on="run_id", how="left")
        .select(
            "run_id",
            "accepted",
            F.when(F.col("accepted"), F.coalesce("record_count", F.lit(0))).cast("long").alias("record_count"),
        )
        .orderBy("run_id")
    )
