"""Numeric expressions that handle nulls, NaNs and infinities in sensor data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, pmod, when

ColumnOrName = Column | str

JSON_INTEGER = r"-?(?:[1-9]\d*|0)"
JSON_NUMBER = rf"{JSON_INTEGER}(?:\.\d+)?(?:[eE][+-]?\d+)?"


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right`` if both are finite, otherwise null."""
    return when(is_finite(left) & is_finite(right), column(left) - column(right))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact over the full bigint range."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, column(value)).otherwise(0))
