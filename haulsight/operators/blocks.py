"""Sliding windows over time series with one row per machine and timestamp.

Tracker timestamps have one-second resolution, so a six-hour block holds at most 21,600 rows per machine at any
reporting rate. Each block is padded with rows just outside it, and windows are partitioned by ``(id, block)``.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, sequence, unix_micros

from haulsight.functions.times import HOUR, MICROS_PER_SECOND, period_index, add_seconds

BLOCK_SECONDS = 6 * HOUR


def replicate_into_blocks(
    series: DataFrame, *, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Replicate each row into every ``block`` whose look-back or look-ahead windows may include it."""
    first_block = period_index(add_seconds("timestamp", -look_ahead), BLOCK_SECONDS)
    last_block = period_index(add_seconds("timestamp", look_back), BLOCK_SECONDS)
    return series.withColumns(
        {
            "micros": unix_micros("timestamp"),
            "block": explode(sequence(first_block, last_block)),
        }
    )


def block_window(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by machine, block and ``partition_cols``, ordered by time."""
    return Window.partitionBy("id", "block", *partition_cols).orderBy("micros")


def seconds_frame(start: int, end: int) -> WindowSpec:
    """Return a range frame from ``start`` to ``end`` seconds relative to the current row, inclusive."""
    return block_window().rangeBetween(
        start * MICROS_PER_SECOND, end * MICROS_PER_SECOND
    )


def drop_block_replicas(df: DataFrame) -> DataFrame:
    """Drop the replicas created by :func:`replicate_into_blocks`."""
    return df.filter(col("block") == period_index("timestamp", BLOCK_SECONDS)).drop(
        "block", "micros"
    )
