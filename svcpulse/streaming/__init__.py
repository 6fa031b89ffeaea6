"""Structured Streaming versions of the ingest and the running reports.

Sources are folders of Parquet files that land over time (read with a
declared schema, oldest files first).  Progress and aggregation state live in
the query's checkpoint folder, so a stopped query resumes where it stopped.
Sinks are written from ``foreachBatch`` with the batch id in the output path
and overwrite mode: Spark replays an unfinished batch with the same id and
input after a restart, so every line or row lands exactly once.
"""
from svcpulse.streaming.ingest import read_ingest_quarantine, read_ingested_requests, start_line_ingest

__all__ = [
    "read_ingest_quarantine",
    "read_ingested_requests",
    "start_line_ingest",
]
