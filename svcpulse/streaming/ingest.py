"""Continuous ingest of raw collector lines."""

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from svcpulse.plans.ingest import REQUEST_LINES_SCHEMA
from svcpulse.sources import request_lines as rl
from svcpulse.streaming.reports import enough_files, landing_files


def _land_batch(out_dir: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = rl.parse_request_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rl.accepted_requests(parsed).write.mode("overwrite").parquet(f"{out_dir}/requests/batch={batch_id}")
            rl.rejected_lines(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        finally:
            parsed.unpersist()

    return land


def start_line_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting line files from ``source``: accepted rows go to
    ``out_dir/requests``, rejected lines (with a reason) to
    ``out_dir/quarantine``, one sub-folder per micro-batch.

    ``available_now`` processes what has landed and stops; otherwise the
    query keeps running and picks up new files as they land."""
    lines = landing_files(spark, REQUEST_LINES_SCHEMA, source, enough_files(spark, files_per_batch))
    writer = lines.writeStream.foreachBatch(_land_batch(out_dir.rstrip("/"))).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _landed(spark: SparkSession, path: str, shape: DataFrame) -> DataFrame:
    try:
        return spark.read.schema(shape.schema).parquet(path)
    except AnalysisException:
        # No micro-batch has landed anything yet.
        return spark.createDataFrame([], shape.schema)


def _empty_parse(spark: SparkSession) -> DataFrame:
    return rl.parse_request_lines(spark.createDataFrame([], REQUEST_LINES_SCHEMA))


def read_ingested_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted request rows landed so far by :func:`start_line_ingest`."""
    shape = rl.accepted_requests(_empty_parse(spark))
    return _landed(spark, f"{out_dir.rstrip('/')}/requests", shape).select(*shape.columns)


def read_ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines landed so far by :func:`start_line_ingest`."""
    shape = rl.rejected_lines(_empty_parse(spark))
    return _landed(spark, f"{out_dir.rstrip('/')}/quarantine", shape).select(*shape.columns)
