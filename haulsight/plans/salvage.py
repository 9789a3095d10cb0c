"""Recover quarantined readings affected by known firmware faults that can be repaired unambiguously."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)

from haulsight.functions.numbers import JSON_NUMBER
from haulsight.functions.payload import PAYLOAD_FIELDS
from haulsight.operators import decode

_DECLARED_FIELD_PATTERN = rf'"(?:{"|".join(PAYLOAD_FIELDS)})"\s*:\s*'


def _replace_single_quotes(text: Column) -> Column:
    return when(text.contains('"'), text).otherwise(translate(text, "'", '"'))


def _lowercase_field_names(text: Column) -> Column:
    """Lowercase payloads with miscased fields. Skip complete payloads so an extra ``ID`` can't overwrite ``id``."""
    exact_count, any_case_count = (
        regexp_count(text, lit(flags + _DECLARED_FIELD_PATTERN))
        for flags in ("", "(?i)")
    )
    return when(
        (exact_count < len(PAYLOAD_FIELDS)) & (any_case_count == len(PAYLOAD_FIELDS)),
        lower(text),
    ).otherwise(text)


def _unquote_numbers(text: Column) -> Column:
    return regexp_replace(text, f'({_DECLARED_FIELD_PATTERN})"({JSON_NUMBER})"', "$1$2")


def _drop_milliseconds(text: Column) -> Column:
    return regexp_replace(
        text, r'("timestamp"\s*:\s*[0-9]{10})[0-9]{3}(?=[\s,}])', "$1"
    )


def _swap_axes(text: Column) -> Column:
    latitude = regexp_extract(text, rf'"x"\s*:\s*({JSON_NUMBER})', 1).try_cast("double")
    parts = transform(
        split(text, '"x"'), lambda part: replace(part, lit('"y"'), lit('"x"'))
    )
    return when(F.abs(latitude) > 90, array_join(parts, '"y"')).otherwise(text)


# Repairs are applied in this order. Each returns the text unchanged if its fault is not present.
REPAIRS: dict[str, Callable[[Column], Column]] = {
    "single_quotes": _replace_single_quotes,
    "name_case": _lowercase_field_names,
    "quoted_number": _unquote_numbers,
    "milliseconds": _drop_milliseconds,
    "swapped_axes": _swap_axes,
}


def repair_rejected_messages(rejected: DataFrame) -> DataFrame:
    """Apply ``REPAIRS`` to quarantined messages and return the valid readings with the ``repairs`` applied to each.

    Repaired payloads must pass the same strict decoder as any other message. Missing values are never imputed.
    """
    df = rejected.filter("reason NOT IN ('empty', 'not_utf8')").selectExpr(
        "message_id",
        "publish_time",
        "reason",
        "string(NULL) AS repairs",
        "string(payload) AS text",
    )
    for name, repair in REPAIRS.items():
        applied_repairs = when(
            col("repaired") != col("text"), concat_ws(",", "repairs", lit(name))
        )
        df = df.withColumn("repaired", repair(col("text")))
        df = df.withColumns(
            {"repairs": coalesce(applied_repairs, "repairs"), "text": col("repaired")}
        )
    return decode.decode_valid_readings(
        df.withColumn("payload", col("text").cast("binary")).drop("text", "repaired")
    )
