"""Encoding and parsing for the tracker wire format: one strict JSON object per message.

``from_json`` alone is too permissive for validation: it ignores trailing content after the first value, and
quoted and unquoted numbers look the same when read as strings. Two preprocessing steps address this:

* Insert a space after every double quote. Outside strings this is insignificant whitespace; every string,
  including every field name, now starts with a space, which no other token does.
* Wrap the text in an array, followed by an end sentinel. The parser finds the sentinel as the second element
  only if the text was exactly one value, and a payload can't forge it because its field name has no leading
  space.

This full parse would dominate a stream's processing time, so it is a fallback for the few payloads that aren't
the simple JSON that trackers emit. A single regex validates and parses the rest.

Spark's parser enforces limits against malicious input. It rejects nesting of about 1,000 levels, numbers of over
1,000 digits and field names of 50,000 characters. Such payloads count as invalid JSON objects and are quarantined
with their raw bytes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    is_valid_utf8,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    to_json,
    unix_seconds,
    when,
)

from haulsight.functions.numbers import JSON_INTEGER, JSON_NUMBER

# Fields of a reading, in the order trackers write them. x is the latitude, y the longitude.
PAYLOAD_FIELDS = {
    "timestamp": "bigint",
    "id": "bigint",
    "x": "double",
    "y": "double",
    "fuel_level": "double",
}
NUMBER_PATTERNS = {"bigint": JSON_INTEGER, "double": JSON_NUMBER}
MAX_EPOCH_SECONDS = 253_402_300_799

# Schemas for :func:`with_parsed_payload`: tokens for ``PAYLOAD_FIELDS`` only, or for every field.
DECLARED_TOKENS_SCHEMA = (
    "struct<"
    + "".join(f"` {name}`: string, " for name in PAYLOAD_FIELDS)
    + "end: string>"
)
ALL_TOKENS_SCHEMA = "map<string, string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# A simple payload has no escapes, no arrays, at most one level of nesting, and spaces only after a colon or comma.
# Invalid UTF-8 bytes decode to the replacement character U+FFFD.
_STRING_PATTERN = r'"[^"\\\x00-\x1f\x{fffd}]*+"'
_SCALAR_PATTERN = f"(?:{_STRING_PATTERN}|{JSON_NUMBER}|true|false|null)"
_FLAT_OBJECT_PATTERN = rf"\{{{_STRING_PATTERN}: ?{_SCALAR_PATTERN}(?:, ?{_STRING_PATTERN}: ?{_SCALAR_PATTERN}){{0,32}}\}}"
_DECLARED_FIELD_PATTERNS = [
    f'"{name}": ?({NUMBER_PATTERNS[data_type]})'
    for name, data_type in PAYLOAD_FIELDS.items()
]
_EXTRA_FIELD_PATTERN = f'(?!"(?:{"|".join(PAYLOAD_FIELDS)})"){_STRING_PATTERN}: ?(?:{_SCALAR_PATTERN}|{_FLAT_OBJECT_PATTERN})'
_SIMPLE_PAYLOAD_PATTERN = rf"\{{(?:(?:{'|'.join(_DECLARED_FIELD_PATTERNS)}|{_EXTRA_FIELD_PATTERN})(?:, ?|\}}\z)){{5,32}}(?<=\}})"
# Fast path: most payloads contain only the declared fields, in order.
_CANONICAL_PAYLOAD_PATTERN = rf"\{{{', ?'.join(_DECLARED_FIELD_PATTERNS)}\}}\z"


def encode_payload(
    timestamp: Column, machine_id: Column, lon: Column, lat: Column, fuel_level: Column
) -> Column:
    """Serialize a reading as single-line JSON in UTF-8 bytes."""
    values = (unix_seconds(timestamp), machine_id, lat, lon, fuel_level)
    return to_json(
        struct(*(value.alias(name) for name, value in zip(PAYLOAD_FIELDS, values)))
    ).cast("binary")


def extract_numeric_fields(payload: Column) -> Column:
    """Extract a simple payload's numbers as strings in ``PAYLOAD_FIELDS`` order; unparseable fields are empty."""
    # Each field has a capture group in both patterns, and at most one of the two matches.
    replacement = " ".join(
        f"${group}${group + len(PAYLOAD_FIELDS)}"
        for group in range(1, len(PAYLOAD_FIELDS) + 1)
    )
    payload_pattern = (
        rf"\A(?:{_CANONICAL_PAYLOAD_PATTERN}|{_SIMPLE_PAYLOAD_PATTERN}|(?s:.*))"
    )
    return split(
        regexp_replace(payload.cast("string"), payload_pattern, replacement), " "
    )


def layout(payload: Column) -> Column:
    """Return the payload text with numbers normalized (``-36.025`` becomes ``-1.01``), or null for invalid UTF-8.

    Strings and leading zeros are preserved, so the result has the same fields and types as the payload and is
    valid JSON only if the payload is.
    """
    text = payload.cast("string")
    next_digits_pattern = r'\G((?:[^"1-9]+|"(?:[^"\\]+|\\.)*+")*+)[1-9]\d*'
    return when(is_valid_utf8(text), regexp_replace(text, next_digits_pattern, r"$1\1"))


def with_parsed_payload(
    df: DataFrame, payload: Column, token_schema: str = DECLARED_TOKENS_SCHEMA
) -> DataFrame:
    """Add an ``object`` column of JSON tokens by field; null unless the payload is one strict UTF-8 JSON object."""
    text = payload.cast("string")
    wrapped_json = concat(
        lit('{"body":['), replace(text, lit('"'), lit('" ')), lit(',{"end":""}]}')
    )
    parsed_json = when(
        is_valid_utf8(text),
        from_json(
            wrapped_json,
            f"body array<{token_schema}>, error string",
            _STRICT_JSON_OPTIONS,
        ),
    )
    is_single_object = "frame.error IS NULL AND size(frame.body) = 2 AND get(frame.body, 1)['end'] IS NOT NULL"
    parsed_df = df.withColumn("frame", parsed_json)
    return parsed_df.withColumn(
        "object", expr(f"if({is_single_object}, get(frame.body, 0), NULL)")
    ).drop("frame")


def field_token_sql(field_name: str) -> str:
    """Build SQL that selects the token for one of the ``PAYLOAD_FIELDS`` from ``object``."""
    return f"object.` {field_name}`"


def json_type(token: str) -> str:
    """Build SQL that returns a token's JSON type, distinguishing ``integer`` from other ``number`` values."""
    return rf"""CASE
        WHEN {token} IS NULL THEN 'null'
        WHEN startswith({token}, ' ') THEN 'string'
        WHEN startswith({token}, '{{') THEN 'object'
        WHEN startswith({token}, '[') THEN 'array'
        WHEN {token} IN ('true', 'false') THEN 'boolean'
        WHEN {token} RLIKE r'\A{JSON_INTEGER}\z' THEN 'integer'
        ELSE 'number'
    END"""
