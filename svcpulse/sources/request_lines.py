"""Parse raw collector lines (one JSON object per line) into request rows.

Parsing is declarative and reads each line once: every field is read with
``from_json`` as text under a declared schema (Spark keeps numbers as their
literal text) and broken lines land in a corrupt-record column; fields are
then typed with ``try_cast``, so a number and numeric text parse alike and a
bad value becomes null instead of failing the job.  Each line gets exactly one outcome:

* ``not_json``       not one JSON object after trimming (empty, cut off, text)
* ``missing_key``    request_id or timestamp absent, null or unparseable
* ``invalid_value``  fails the validity rule (latency, relevance, status)
* ``accepted``       everything else

Timestamps are ISO-8601 text with ``Z`` or a numeric offset (converted to
UTC), or epoch milliseconds as a number.  The parse is row-local (no
shuffle), so it scales with the number of input tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from svcpulse.functions.validity import is_valid_request
from svcpulse.sources.tables import REQUEST_FIELDS

LINE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REQUEST_FIELDS])
# The same fields plus a column that receives the text of a line that is not
# valid JSON, so one parse both types the fields and detects broken lines.
_CORRUPT = "_corrupt_line"
_WRAPPED_SCHEMA = T.StructType([T.StructField("r", T.ArrayType(LINE_SCHEMA)), T.StructField(_CORRUPT, T.StringType())])
_NESTED_SCHEMA = T.StructType([T.StructField("r", T.ArrayType(T.ArrayType(LINE_SCHEMA))), T.StructField(_CORRUPT, T.StringType())])
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    # Strict JSON: NaN and Infinity tokens make a line invalid.
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}
_WHITESPACE = " \t\r\n\f"
OUTCOMES = ["accepted", "not_json", "missing_key", "invalid_value"]


# A JSON number, or the same as text.
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Date, time and offset; a date alone names no moment.
_MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}.*(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"
# Epoch milliseconds of the years 1 to 9999.
_FIRST_MS, _LAST_MS = -62_135_596_800_000, 253_402_300_799_999
# A boolean value of the flag, not a text that looks like one.
_FLAG = r'(?<!\\)"is_success"\s*:\s*(true|false)'
# Lines that may close the array around them, or hold a second flag inside another value.
_CLOSES_ARRAY = r"\}\s*\]\s*,"
_TWO_FLAGS = r'(?s)"is_success".*"is_success"'


def _number(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def _whole(text: Column) -> Column:
    n = _number(text)
    return F.when(n == F.floor(n), n).try_cast("int")


def _parse_timestamp(text: Column) -> Column:
    ms = _number(text)
    epoch = F.when(ms.between(_FIRST_MS, _LAST_MS), F.timestamp_millis(F.when(ms.between(_FIRST_MS, _LAST_MS), ms).try_cast("long")))
    return F.when(text.rlike(_NUMBER), epoch).when(text.rlike(_MOMENT), text.try_cast("timestamp"))


def _field(name: str) -> Column:
    return F.col(f"_j.{name}")


def parse_request_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the ten typed request columns and an ``outcome`` to every line."""
    text = F.btrim(F.col(line), F.lit(_WHITESPACE))
    # inside an array, a second object on the line counts as one and trailing text is an error
    wrapped = F.from_json(F.concat(F.lit('{"r":['), text, F.lit("]}")), _WRAPPED_SCHEMA, _PARSE_OPTIONS)
    is_object = text.startswith("{") & text.endswith("}") & wrapped[_CORRUPT].isNull() & (F.size(wrapped["r"]) == 1)
    # a line that closes this array itself fails inside two arrays
    nested = F.from_json(F.concat(F.lit('{"r":[['), text, F.lit("]]}")), _NESTED_SCHEMA, _PARSE_OPTIONS)
    is_object = is_object & F.when(text.rlike(_CLOSES_ARRAY), nested[_CORRUPT].isNull()).otherwise(True)
    flag = F.regexp_extract(text, _FLAG, 1) != ""
    own_flag = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), "$.is_success", "variant")) == "BOOLEAN"
    flag = F.when(text.rlike(_TWO_FLAGS), F.coalesce(own_flag, flag)).otherwise(flag)
    staged = lines.select("*", F.coalesce(is_object, F.lit(False)).alias("_obj"), F.get(wrapped["r"], 0).alias("_j"), flag.alias("_flag"))
    typed = staged.select(
        *lines.columns,
        "_obj",
        _field("request_id").alias("request_id"),
        _parse_timestamp(_field("timestamp")).alias("timestamp"),
        _field("service_name").alias("service_name"),
        _field("endpoint").alias("endpoint"),
        _number(_field("latency_ms")).alias("latency_ms"),
        _whole(_field("status_code")).alias("status_code"),
        F.when(F.col("_obj") & _field("is_success").isin("true", "false") & F.col("_flag"), _field("is_success") == "true").alias("is_success"),
        _number(_field("relevance_score")).alias("relevance_score"),
        _field("region").alias("region"),
        _field("user_id").alias("user_id"),
    )
    outcome = (
        F.when(~F.col("_obj"), F.lit("not_json"))
        .when(F.col("request_id").isNull() | F.col("timestamp").isNull(), F.lit("missing_key"))
        .when(~is_valid_request(), F.lit("invalid_value"))
        .otherwise(F.lit("accepted"))
    )
    return typed.withColumn("outcome", outcome).drop("_obj")


def accepted_requests(parsed: DataFrame) -> DataFrame:
    """Accepted lines as request rows keyed by line_id."""
    return parsed.where(F.col("outcome") == "accepted").select(
        "line_id", *REQUEST_FIELDS, "received_at"
    )


def rejected_lines(parsed: DataFrame, line: str = "line") -> DataFrame:
    """Rejected lines with their text and the reason."""
    return parsed.where(F.col("outcome") != "accepted").select(
        "line_id", "collector", "received_at", F.col(line).alias("line"), F.col("outcome").alias("reason")
    )


def outcome_counts(parsed: DataFrame, key: str = "collector") -> DataFrame:
    """Per ``key``: total lines and lines per outcome (they sum to the total)."""
    return (
        parsed.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES],
        )
        .orderBy(F.col(key).asc_nulls_first())
    )


def landed_lines(parsed: DataFrame, line: str = "line") -> DataFrame:
    """All lines in one shape for a single write partitioned by ``outcome``:
    typed request fields for every line, and the raw text kept only for
    rejected lines (null for accepted ones)."""
    return parsed.select(
        "line_id",
        "collector",
        "received_at",
        *REQUEST_FIELDS,
        F.when(F.col("outcome") != "accepted", F.col(line)).alias("line"),
        "outcome",
    )
