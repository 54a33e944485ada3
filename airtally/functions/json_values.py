"""Strict JSON validation and extraction of numeric values from device payloads."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substring,
    to_json,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Fast path: nearly every payload has the form `612` or `{"value": 3}`, and both bypass the JSON parser.
_PLAIN_NUMBER = r"-?+(?:[1-9][0-9]{0,99}+|0)(?:\.[0-9]++)?+"
_WRAPPER_PREFIX = '{"value": '
_BARE_NUMBER = rf"\A{_PLAIN_NUMBER}\z"
_WRAPPED_NUMBER = rf"\A\Q{_WRAPPER_PREFIX}\E{_PLAIN_NUMBER}\}}\z"

# Spark's variant parser fails when a number's length or the nesting depth reaches this limit. The limits
# of `from_json` are configurable, except for field name length, so very long names are truncated.
_PARSER_LIMIT = 1000
_UNLIMITED_PARSER_OPTIONS = {
    "maxNestingDepth": "2147483647",
    "maxNumLen": "2147483647",
    "maxStringLen": "2147483647",
}
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_CHARACTER = r"""(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
_NAME_OR_STRING = (
    rf'("{_CHARACTER}{{0,1000}}+){_CHARACTER}*+("\s*+:)|("{_CHARACTER}*+"?)'
)
_ANY_NUMBER = r"[ \t\r\n]*+(-?+(?:[1-9][0-9]*+|0)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)[ \t\r\n]*+"
_LONG_NUMBER = rf'\A(?:{_ANY_NUMBER}|\s*+\{{\s*+"value"\s*+:{_ANY_NUMBER}\}}\s*+)\z'


def is_json(text: Column) -> Column:
    """Return whether `text` is exactly one strictly valid JSON value; false for null."""
    is_valid = (
        text.rlike(_BARE_NUMBER)
        | text.rlike(_WRAPPED_NUMBER)
        | _is_fully_parsable(text)
    )
    is_oversized = octet_length(text) >= _PARSER_LIMIT
    return coalesce(
        is_valid | (is_oversized & _parses_without_limits(text)), lit(False)
    )


def parse_json_fields(text: Column, schema: str, **options: str) -> Column:
    """Strictly parse the `schema` fields of a JSON object, regardless of the size or depth of other fields."""
    truncated = regexp_replace(text, _NAME_OR_STRING, "$1$2$3")
    parser_input = when(octet_length(text) < _PARSER_LIMIT, text).otherwise(truncated)
    return from_json(
        parser_input,
        schema,
        _STRICT_PARSER_OPTIONS | _UNLIMITED_PARSER_OPTIONS | options,
    )


def json_number(text: Column, unwrap: Column | bool = False) -> Column:
    """Extract a finite number from a JSON value, or return null if there is none.

    Accepts numbers, booleans (as 1 and 0) and decimal strings. Where `unwrap` is true, also reads
    the `value` field of an object; pass objects through `shrink_oversized_json` first.
    """
    unwrap = lit(unwrap)
    is_wrapped = text.startswith(_WRAPPER_PREFIX) & text.rlike(_WRAPPED_NUMBER)
    unwrapped_text = substring(
        text, len(_WRAPPER_PREFIX) + 1, octet_length(text) - (len(_WRAPPER_PREFIX) + 1)
    )
    return (
        when(is_wrapped, when(unwrap, unwrapped_text.cast("double")))
        .when(text.rlike(_BARE_NUMBER), text.cast("double"))
        .when(_is_fully_parsable(text), _parse_number(text, unwrap))
        .when(
            text.rlike(_LONG_NUMBER) & (unwrap | ~is_json_object(text)),
            _parse_long_number(text),
        )
    )


def shrink_oversized_json(text: Column, unwrap: Column) -> Column:
    """Where `unwrap` is true, replace an oversized JSON object with its numeric `value`, or null if it has none.

    The object's other fields may be too large or too deeply nested for `json_number`. The parser used here
    has no limits but does not support codegen, so apply this in a separate projection. All other rows then
    skip it after a single comparison and are still parsed with codegen.
    """
    str_value, bool_value = (
        parse_json_fields(text, f"value {dtype}")["value"]
        for dtype in ("string", "boolean")
    )
    decimal_strings = regexp_extract_all(trim(str_value), lit(rf"\A{_DECIMAL}\z"), 0)
    number = coalesce(
        bool_value.cast("double"), _extract_finite_number(decimal_strings)
    ).cast("string")
    should_shrink = (
        (octet_length(text) >= _PARSER_LIMIT) & unwrap & is_json_object(text)
    )
    return when(should_shrink, when(_parses_without_limits(text), number)).otherwise(
        text
    )


def is_json_object(text: Column) -> Column:
    """Return whether `text` is a JSON object, assuming it is valid JSON."""
    return text.rlike(r"\A\s*+\{")


def is_finite(number: Column) -> Column:
    """Return whether `number` is neither NaN nor infinite; null for null."""
    return F.abs(number) < math.inf


def _is_fully_parsable(text: Column) -> Column:
    # Spark's parser stops after the first value and would accept `612 ppm`. To reject trailing content, wrap
    # the text in an array with a sentinel after it. The sentinel is the text's hash, so a payload cannot forge it.
    sentinel = md5(text)
    parsed = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    return try_variant_get(parsed, "$[1]", "string") == sentinel


def _parses_without_limits(text: Column) -> Column:
    # Only a single JSON value is valid both as an object field value and as an array element.
    sentinel = md5(text)

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit(f'{{"text":{prefix}'),
            text,
            lit(f'{suffix},"seal":"'),
            sentinel,
            lit('"}'),
        )
        return parse_json_fields(wrapped, "seal string")["seal"] == sentinel

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def _parse_long_number(text: Column) -> Column:
    return _extract_finite_number(array(regexp_replace(text, _LONG_NUMBER, "$1$2")))


def _parse_number(text: Column, unwrap: Column) -> Column:
    json_path = when(unwrap & is_json_object(text), "$.value").otherwise("$")
    scalar = to_json(try_variant_get(try_parse_json(text), json_path, "variant"))
    for pattern, replacement in (
        ("true", "1"),
        ("false", "0"),
        ('" *+([^ "]*+) *+"', "$1"),
    ):
        scalar = regexp_replace(scalar, rf"\A{pattern}\z", replacement)
    return _extract_finite_number(
        regexp_extract_all(scalar, lit(rf"\A{_DECIMAL}\z"), 0)
    )


def _extract_finite_number(decimal_strings: Column) -> Column:
    """Extract a finite number from an array of at most one string. Array filtering avoids re-evaluating the input."""
    numbers = decimal_strings.cast("array<double>")
    return get(array_remove(array_remove(numbers, math.inf), -math.inf), 0)
