"""Read and write measurements as a document store dump in JSON Lines format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    nvl2,
    parse_json,
    raise_error,
    regexp_extract,
    regexp_replace,
    reverse,
    struct,
    substr,
    substring,
    to_json,
    translate,
    trim,
    try_element_at,
    variant_get,
    when,
)

from airtally.functions.json_values import is_json, parse_json_fields
from airtally.functions.literals import MICROSECOND_TIMESTAMP_OPTIONS, literal

# All fields except `value`, which can be any JSON type and is extracted from the line verbatim.
DOCUMENT_SCHEMA = "_id bigint, device_id string, type string, datetime string"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NON_VALUE_FIELD = rf'\s*+(?!"value"){_STRING}\s*+:\s*+(?:{_STRING}|[\w.+-]++)\s*+'
_VALUE_AND_SUFFIX = rf'(?s)\A\s*+\{{(?:{_NON_VALUE_FIELD},)*+\s*+"value"\s*+:\s*+(.*)'
# Match the fields after `value` on the reversed string. Trying every comma would take quadratic time.
_REVERSED_STRING = r'"(?:[^"]++|"(?=\\))*+"'
_REVERSED_FIELD = (
    rf"(?:{_REVERSED_STRING}|[\w.+-]++)\s*+:\s*+{_REVERSED_STRING}\s*+,\s*+"
)
_REVERSED_SUFFIX = rf"\A\s*+\}}\s*+(?:{_REVERSED_FIELD})*+"
_ISO_TIME = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|\+00:00)?\z"
# Maps the first character of a JSON value to its type.
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
    "n": "null",
}


def write_dump(measurements: DataFrame, dump_dir: str) -> None:
    """Export measurements as JSON Lines, omitting `datetime` if null and `value` if it is not valid JSON."""
    fields = struct(col("measurement_id").alias("_id"), "device_id", "type", "datetime")
    document = to_json(fields, MICROSECOND_TIMESTAMP_OPTIONS)
    # Valid JSON has line breaks only between tokens, so replacing them with spaces is safe.
    single_line_value = translate("value", "\r\n", "  ")
    document_with_value = concat(
        lit('{"value":'), single_line_value, lit(","), substr(document, lit(2))
    )
    line = when(is_json(col("value")), document_with_value).otherwise(document)
    measurements.select(line).write.text(dump_dir)


def read_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Read a dump as typed measurements, with `value` as JSON text and `value_kind` as its JSON type.

    The job fails on a malformed document or a timestamp that is not ISO 8601 in UTC.
    """
    line, raw_value = col("line"), col("spelled")
    lines = spark.read.text(dump_dir).toDF("line").filter(trim(line) != "")
    reversed_tail = reverse(regexp_extract(line, _VALUE_AND_SUFFIX, 1))
    documents = lines.withColumns(
        {
            "members": parse_json_fields(line, DOCUMENT_SCHEMA, mode="FAILFAST"),
            "spelled": reverse(regexp_replace(reversed_tail, _REVERSED_SUFFIX, "")),
        }
    )
    # The regexes cannot isolate `value` if other fields hold arrays or objects. Fall back to reserializing it.
    reserialized_value = to_json(variant_get(parse_json(line), "$.value", "variant"))
    parsed_df = documents.withColumn(
        "value", when(is_json(raw_value), raw_value).otherwise(reserialized_value)
    )
    json_type = try_element_at(
        literal(_JSON_TYPE_BY_FIRST_CHAR, "map<string, string>"),
        substring("value", 1, 1),
    )
    return parsed_df.select(
        col("members._id").alias("measurement_id"),
        "members.device_id",
        "members.type",
        "value",
        _parse_timestamp(col("members.datetime"), col("members._id")).alias("datetime"),
        nvl2("value", coalesce(json_type, lit("number")), lit("missing")).alias(
            "value_kind"
        ),
    )


def _parse_timestamp(text: Column, document_id: Column) -> Column:
    parsed = when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))
    error_message = format_string(
        "Document %s has a datetime that cannot be parsed: '%s'", document_id, text
    )
    return when(text.isNotNull(), coalesce(parsed, raise_error(error_message)))
