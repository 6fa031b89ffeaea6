"""Mix sources to target weights along a training curriculum.

Every source gets a target number of words: its weight's share of all words, but never
more than three times what it has; what it can't use goes to the others by weight.  A
source's documents form a stream in a fixed pseudo-random order, repeated up to its
target.  Its weight may rise or fall during training.  Integrated over time, that gives
the words the mix has asked of the source by each moment; inverted, it gives the moment
at which a document's turn comes.  Sorted by that moment, the documents are the
training order, and every stretch of it has the proportions of its time.

All steps are DataFrame operations.  Running totals are taken over range partitions, so
a source of any size is spread over many tasks; only one row per source, and one per
partition, meet in one task.

Null and empty texts have no words: they belong to the mix but are never taken.  A null
source is a source of its own.  The order depends on ids and sizes alone, so reruns
agree.  Repeated rows are separate documents.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from svcpulse.llm.frames import fresh, settle
from svcpulse.sources.tables import read_table

# Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
# How each weight changes: -1 falls from twice its mean to nothing, 0 stays, 1 rises likewise.
TILTS = (-0.5, 0.0, 0.5)
MAX_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: str):
    """Number of words in the whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, tilts=TILTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """``source`` and ``source_size`` -> the same with ``target`` and ``tilt``.

    Targets are ``level * weight`` up to each source's limit.  Taking sources by how soon
    they reach their limit, the level is the largest of what would be left to the others."""
    names = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(names) - 1) % len(weights) + 1
    known = sizes.withColumns({"_turn": turn, "_all": F.sum("source_size").over(Window.partitionBy(F.lit(0)))})
    known = known.withColumns({
        "_weight": F.element_at(F.array(*map(F.lit, weights)), F.col("_turn")),
        "tilt": F.element_at(F.array(*map(F.lit, tilts)), (F.col("_turn") - 1) % len(tilts) + 1),
        "_limit": F.col("source_size") * F.lit(float(max_passes)),
    })
    soonest = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    left = F.col("_all") - F.sum("_limit").over(soonest.rowsBetween(Window.unboundedPreceding, 0)) + F.col("_limit")
    others = F.sum("_weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("_level").over(Window.partitionBy(F.lit(0)))
    return known.withColumn("_level", left / others).withColumn("target", F.least("_limit", level * F.col("_weight"))).select("source", "source_size", "target", "tilt")


def curriculum(docs: DataFrame, weights=WEIGHTS, tilts=TILTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``size``, ``source_size``, ``target``,
    ``taken`` (words, repeats counted), ``position`` (moment of its first turn, from 0 to 1;
    null if it has none) and ``turns`` (moments of all whole copies that the mix takes)."""
    rows = settle(docs.select("doc_id", "source", count_words("text").alias("size"), F.xxhash64("text").alias("text_hash")))
    order = F.xxhash64(F.lit("mix"), "doc_id", "text_hash")
    dealt = settle(rows.withColumn("_order", order).repartitionByRange("source", "_order", "doc_id").withColumn("_part", F.spark_partition_id()))
    # words of a source in lower partitions, from one row per partition and source
    parts = dealt.groupBy("source", "_part").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    targets = source_targets(parts.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, tilts, max_passes)
    targets = targets.withColumnRenamed("source", "_name")
    plan = parts.join(targets, F.col("source").eqNullSafe(F.col("_name"))).select(F.col("source").alias("_source"), F.col("_part").alias("_in"), "_before", "source_size", "target", "tilt")
    here = Window.partitionBy("_part", "source").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("_upto", F.sum("size").over(here))
    placed = placed.join(plan, (F.col("_part") == F.col("_in")) & F.col("source").eqNullSafe(F.col("_source")))
    begin = F.col("_before") + F.col("_upto") - F.col("size")
    budget = F.round("target").cast("long")
    none = F.lit(0).cast("long")
    taken = sum((F.greatest(none, F.least(F.col("size"), budget - begin - F.col("source_size") * k)) for k in range(max_passes)), none)

    def moment(words):
        """When the mix has asked the source for so many words."""
        # demand by time t is target * ((1 - tilt) t + tilt t^2); solved for t
        asked, flat = F.least(words / F.col("target"), F.lit(1.0)), 1 - F.col("tilt")
        return 2 * asked / (flat + F.sqrt(flat * flat + 4 * F.col("tilt") * asked))

    copies = F.when(F.col("size") > 0, F.round(taken / F.col("size"))).otherwise(0).cast("int")
    # the source's stream begins anew after each pass, so copies are a whole pass apart
    turns = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), lambda k: moment(begin + k * F.col("source_size"))))
    return placed.withColumn("taken", taken).select(
        "doc_id", "text_hash", "size", "source_size", "target", "taken",
        F.when(F.col("taken") > 0, moment(begin)).alias("position"),
        turns.alias("turns"),
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """``docs`` in training order, each row as often as the mix takes it whole, columns as they were.

    A repeat follows when its source's stream comes to the document again."""
    id_, hash_, turns = fresh(docs, "_id", "_hash", "_turns")
    taken = curriculum(docs, **options).where("turns IS NOT NULL")
    taken = taken.groupBy(F.col("doc_id").alias(id_), F.col("text_hash").alias(hash_)).agg(F.max("turns").alias(turns))
    found = docs.join(taken, F.col("doc_id").eqNullSafe(F.col(id_)) & (F.xxhash64("text") == F.col(hash_)))
    (at,) = fresh(found, "_at")
    return found.withColumn(at, F.explode(turns)).orderBy(at, id_).select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, in training order."""
    return curriculum(read_table(spark, folder, "documents")).drop("text_hash", "turns").orderBy(F.col("position").asc_nulls_last(), "doc_id")
