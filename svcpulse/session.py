"""Where jobs put the tables they write.

Jobs that land tables write below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) unless the caller names an output folder.  Where a
session has no such setting, they write below its warehouse folder, which every
executor reaches too; never to a machine-local temporary folder.
"""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context), else the warehouse."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (d or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints").rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str, out_dir: str | None = None) -> str:
    """Output folder of ``job`` run on input folder ``source``.

    ``out_dir`` if given; otherwise a folder below the shared one, named by
    the job and a fingerprint of the input folder, so rerunning a job on the
    same input finds (and resumes) its own state, and a run on another input
    never sees it."""
    if out_dir:
        return out_dir.rstrip("/")
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/svcpulse/{job}/{tag}"


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and go on from the written table.

    The copy survives lost executors, and nothing before it is computed again."""
    path = f"{shared_dir(df.sparkSession)}/svcpulse/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
