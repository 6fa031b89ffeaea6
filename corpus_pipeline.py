"""From raw documents to training tokens, in five stages.

1. ``quality_rules``   learned rules reject fragments, symbol soup and repetition
2. ``line_quality``    a model of lines rejects documents that are mostly junk
3. ``near_duplicates`` one document of each group of near copies stays
4. ``mixing``          sources are mixed to target weights, in training order
5. ``encoding``        texts become byte-pair token ids

Every stage works on what the one before it kept.  All but the last return the columns
of ``documents``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svcpulse.llm import bpe, line_quality, mixing, near_texts, rules
from svcpulse.session import shared_dir
from svcpulse.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the rules learned from ``labels``."""
    return rules.keep_good(docs, read_table(spark, folder, "labels"))


def keep_clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines are good, by a model fitted on ``labels``."""
    return line_quality.keep_good(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_texts.distinct_texts(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, as often as their source's weight asks for."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``source``, token ``ids`` and their number."""
    return bpe.encode_column(docs.select("doc_id", "source", "text"), bpe.default_tokenizer()).drop("text").withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_quality", keep_clean_lines),
    ("near_duplicates", near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, folder, "documents")
    path = f"{shared_dir(spark)}/svcpulse/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
