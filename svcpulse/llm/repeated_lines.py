"""Drop lines that an earlier document has too: boilerplate, templates, shared passages.

Lines are compared by a key: the line without white space at its ends, A-Z in lower case.
A key of at least ten characters keeps its lines only in the document with the smallest id
that holds it; shorter lines always stay.

Only hashes of lines move.  They are range-partitioned and sorted by document and position,
so a window sees the first occurrence of each key and then streams over the others.  Keys
that fill much of the corpus would meet in one task; a frequency sketch finds them, and they
are settled by one small aggregation instead.  The result is a bitmap for each document,
run-length compressed: texts are read again only by whoever wants them without the lines.

Everything here is DataFrame operations.  A null or empty text is one empty line.  Rows that
share an id are one document when a line's first document is chosen; rows with a null id come
after all others.  Exact repeats of a row share a bitmap.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from svcpulse.llm.frames import fresh, settle
from svcpulse.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
# Characters that a line's key needs before its repeats are dropped.
MIN_CHARS = 10
# The most frequent keys, which skip the shuffle, and the size of the sketch that finds them:
# any key with more than about 1 in 5,000 lines is among them.
FREQUENT_KEYS = 1000
SKETCH_ITEMS = 16_384


def _lower(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``line`` (from 0) and a 96-bit hash (``key``, ``check``) of every line that may be dropped."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(_lower(F.col("text")))).alias("line", "_text"))
    keys = lines.select("doc_id", "text_hash", "line", F.btrim("_text", F.lit(SPACES)).alias("_key")).where(F.length("_key") >= min_chars)
    return keys.select("doc_id", "text_hash", "line", F.xxhash64("_key").alias("key"), F.hash("_key").alias("check"))


def later_lines(keys: DataFrame) -> DataFrame:
    """The lines of :func:`line_keys` whose key an earlier document has."""
    frequent = keys.agg(F.expr(f"approx_top_k(key, {FREQUENT_KEYS}, {SKETCH_ITEMS})").alias("top")).select(F.explode("top.item").alias("often"))
    frequent = F.broadcast(settle(frequent))
    often = keys.join(frequent, F.col("key") == F.col("often")).drop("often")
    # the smallest id, null only if all are
    first = often.groupBy(F.col("key").alias("_key"), F.col("check").alias("_check")).agg(F.min("doc_id").alias("first"))
    often = often.join(F.broadcast(first), (F.col("key") == F.col("_key")) & (F.col("check") == F.col("_check"))).drop("_key", "_check")
    others = keys.join(frequent, F.col("key") == F.col("often"), "left_anti").repartitionByRange("key", "check")
    upto_here = Window.partitionBy("key", "check").orderBy(F.col("doc_id").asc_nulls_last(), "line").rowsBetween(Window.unboundedPreceding, 0)
    others = others.withColumn("first", F.first("doc_id").over(upto_here))
    return often.unionByName(others).where(~F.col("doc_id").eqNullSafe(F.col("first"))).select("doc_id", "text_hash", "line")


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_dropped`` and ``flips`` of every document that loses lines.

    ``flips`` is the document's keep bitmap, compressed: the numbers of the lines at which
    dropping begins, ends, begins again and so on."""
    dropped = later_lines(settle(line_keys(docs, min_chars))).groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("at"))
    begins = "filter(at, (x, i) -> i = 0 OR at[i - 1] < x - 1)"
    ends = "filter(at, (x, i) -> i = size(at) - 1 OR at[i + 1] > x + 1)"
    flips = F.expr(f"flatten(zip_with({begins}, {ends}, (a, b) -> array(a, b + 1)))")
    return dropped.select("doc_id", "text_hash", F.size("at").cast("long").alias("n_dropped"), flips.alias("flips"))


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, and ``n_lines`` (before) and ``n_dropped`` as new last columns.

    Texts that lose nothing stay as they are, nulls too."""
    id_, hash_, dropped, flips, lines = fresh(docs, "_id", "_hash", "n_dropped", "_flips", "n_lines")
    found = keep_bitmaps(docs, min_chars).toDF(id_, hash_, dropped, flips)
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col(id_)) & (F.xxhash64("text") == F.col(hash_)), "left")
    joined = joined.withColumn(lines, F.size(_lines(F.col("text"))).cast("long"))
    # the stretches that stay: up to the first flip, from the second to the third, ...
    bounds = f"concat(array(0), `{flips}`, array(int(`{lines}`)))"
    stays = F.expr(f"flatten(transform(sequence(0, size(`{flips}`), 2), i -> slice(split(text, '\\n', -1), {bounds}[i] + 1, {bounds}[i + 1] - {bounds}[i])))")
    text = F.when(F.col(flips).isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")).alias("text")
    return joined.select(*(text if c == "text" else F.col(f"`{c}`") for c in docs.columns), lines, F.coalesce(dropped, F.lit(0)).cast("long").alias(dropped))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of every document, and the SHA-256 of what stays."""
    found = without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


DOCUMENT_LINES_SQL = """
WITH line AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line, unnest(range(len(string_split(coalesce(text, ''), chr(10))))) AS nr FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM line),
marked AS (SELECT *, length(key) < 10 OR doc_id = min(doc_id) OVER (PARTITION BY key) AS stays FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY nr) FILTER (stays), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
