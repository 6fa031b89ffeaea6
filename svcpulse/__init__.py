"""svcpulse: service-health analytics over request telemetry, built on Spark DataFrames.

The library turns a table of HTTP request records (one row per request) into
health reports: latency percentiles, failure rates, 4xx/5xx breakdowns and
relevance statistics by service, endpoint, region, hour and day.  It also
cleans and audits raw request data, ingests raw collector lines (batch and
streaming), keeps hourly tables current as late rows arrive, and synthesises
reproducible request tables at cluster scale.

Layout:

* ``svcpulse.functions``  column expressions (validity, success flag, UTC
  buckets, exact half-up rounding, percentiles, keyed random draws)
* ``svcpulse.sources``    readers and conformers for request-shaped tables
* ``svcpulse.operators``  ``DataFrame -> DataFrame`` reports and transforms
* ``svcpulse.plans``      jobs over a folder of tables, incl. ones that write
* ``svcpulse.streaming``  Structured Streaming versions of ingest and reports
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
