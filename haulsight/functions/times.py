"""UTC calendar arithmetic on epoch microseconds."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    make_date,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from haulsight.functions.numbers import ColumnOrName, column, floor_divide

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def period_index(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the epoch-aligned period of length ``seconds`` that contains ``timestamp``."""
    return floor_divide(unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def period_start(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds`` since the epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def whole_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, rounded down."""
    return floor_divide(unix_micros(end) - unix_micros(start), MICROS_PER_SECOND)


def exact_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def utc_day(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC without an offset, such as ``2024-01-15T04:57:33``."""
    second_of_day = pmod(period_index(timestamp, 1), lit(DAY))
    time_parts = (
        floor(second_of_day / HOUR),
        floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )
    padded_parts = (lpad(part.cast("string"), 2, "0") for part in time_parts)
    return concat(
        utc_day(timestamp).cast("string"), lit("T"), concat_ws(":", *padded_parts)
    )


def start_of_day(day: dt.date) -> Column:
    """Return midnight UTC at the start of ``day``, as a literal to allow predicate pushdown."""
    return lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))


def end_of_day(day: dt.date) -> Column:
    """Return the exclusive end of ``day``: midnight UTC on the following day."""
    return start_of_day(day + dt.timedelta(days=1))


def is_on_day(timestamp: ColumnOrName, day: dt.date) -> Column:
    return (column(timestamp) >= start_of_day(day)) & (
        column(timestamp) < end_of_day(day)
    )


def year_to_date(year: ColumnOrName) -> Column:
    """Return 1 January of ``year``, or null if it is outside 1..9999."""
    return when(column(year).between(1, 9999), make_date(year, lit(1), lit(1)))
