"""Group rejected lines by what they have in common, to find the senders behind them.

A JSON object's template is its fields and their types.  Other lines, such as cut-off objects
or plain log lines, have their values masked and form a prefix tree of words: a line's
template is its longest beginning that enough lines share.  Lines cut off at different places
so come under one template, while every frequent format keeps its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svcpulse.functions.rounding import pct
from svcpulse.operators.health import rows

# Percentage of the lines without JSON that have to share a beginning, and its words at most.
MIN_SHARE_PCT = 2
DEPTH = 40
# Patterns of values, and what stands for them; a text without an end was cut off.
MASKS = [
    (r'(:\s*)"(?:[^"\\]|\\.)*"', "$1<text>"),
    (r'(:\s*)"[^"]*$', "$1<cut>"),
    (r"(?<=\s|^)/\S*", "<path>"),
    (r"(?<![\w<])[-+]?\d[\w.:+-]*", "<number>"),
    (r"\s*([,:{}\[\]])\s*", "$1 "),
]


def masked(line: Column) -> Column:
    """The words of a line, with values replaced by their kind."""
    for pattern, kind in MASKS:
        line = F.regexp_replace(line, pattern, kind)
    return F.split(F.trim(line), r"\s+")


def line_templates(rejected: DataFrame, min_share_pct: int = MIN_SHARE_PCT) -> DataFrame:
    """Rejected lines (``collector``, ``received_at``, ``line``, ``reason``) per reason and template, most lines first.

    An incomplete template ends with three dots."""
    fields = F.schema_of_variant(F.try_parse_json("line"))
    fields = F.when(fields.startswith("OBJECT<"), F.regexp_replace(fields, r"DECIMAL\(\d+,\d+\)|DOUBLE|BIGINT", "NUMBER"))
    lines = rejected.select("collector", "received_at", "line", "reason", fields.alias("fields"), F.when(fields.isNull(), masked(F.col("line"))).alias("words"))

    shapes = lines.where("words IS NOT NULL").groupBy("words").agg(rows().alias("n"))
    total = shapes.agg(F.sum("n")).first()[0] or 0
    begins = F.transform(F.sequence(F.lit(0), F.least(F.size("words"), F.lit(DEPTH))), lambda k: F.slice("words", F.lit(1), k))
    tree = shapes.select("words", "n", F.explode(begins).alias("begin"))
    shared = tree.groupBy("begin").agg(F.sum("n").alias("_n"))
    # one line alone has no beginning in common with others but the empty one
    shared = shared.where(((F.col("_n") > 1) & (F.col("_n") * 100 >= total * min_share_pct)) | (F.size("begin") == 0)).select("begin")
    longest = tree.join(shared, "begin").groupBy(F.col("words").alias("_words")).agg(F.max(F.struct(F.size("begin").alias("size"), "begin"))["begin"].alias("begin"))

    named = lines.join(longest, F.col("words") == F.col("_words"), "left")
    whole = F.size("begin") == F.size("words")
    text = F.array_join(F.when(whole, F.col("begin")).otherwise(F.concat("begin", F.array(F.lit("...")))), " ")
    named = named.withColumn("template", F.coalesce("fields", text))
    all_lines = rejected.select(rows()).scalar()
    found = named.groupBy("reason", "template").agg(
        rows().alias("line_count"),
        F.count_distinct("collector").alias("collectors"),
        F.mode("collector", True).alias("main_collector"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min("line").alias("example"),
    )
    return found.withColumn("share_pct", pct(F.col("line_count"), all_lines)).orderBy(F.desc("line_count"), "reason", "template")
