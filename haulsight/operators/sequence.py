"""Lags, running totals and runs over each key's ordered rows, computed slice by slice.

The results equal those of a window over the whole key; see :mod:`haulsight.operators.slices`.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from haulsight.operators.slices import (
    REPLICA_COLUMN,
    SLICE_COLUMN,
    RowWiseTransform,
    Slicing,
    unchanged,
)
from haulsight.session import materialize

_COPY_NUMBER_COLUMN = "copy_number"


def _deduplicate_by_position(
    rows: DataFrame, position_columns: Sequence[str], first_by: str | None
) -> DataFrame:
    """Keep one row per sort position. Columns are aggregated separately so that Spark can prune unused ones."""
    value_columns = [name for name in rows.columns if name not in position_columns]
    aggregates = (
        (min_by(name, first_by) if first_by else any_value(name)).alias(name)
        for name in value_columns
    )
    return (
        rows.groupBy(*position_columns).agg(*aggregates).select(*rows.columns)
        if value_columns
        else rows.distinct()
    )


def with_previous(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    *,
    first_by: str | None = None,
    keep: RowWiseTransform = unchanged,
    derive: RowWiseTransform = unchanged,
) -> DataFrame:
    """Add ``slice`` and, for each of ``columns``, its lag within the key as ``previous_<column>``.

    With ``first_by``, a key's rows that tie on ``order`` are deduplicated to the one with the lowest
    ``first_by``. Without it, tied rows must be exact duplicates, and all of them are retained.

    ``keep`` is a filter, passed separately so that skew detection applies it only to its sample. Unfiltered
    files are counted from their footers, so skew detection scans the data just once.
    ``derive`` adds expensive columns. It runs after the shuffle, where all tasks share the work even if the
    rows come from a few files.
    """
    slicing = Slicing.plan(rows, key, order, keep)
    rows = keep(rows)
    if slicing.has_crowded_position and first_by:
        rows = _deduplicate_by_position(rows, [key, *order], first_by)
    elif slicing.has_crowded_position:
        # A unique ID lets duplicates be split across slices. The checkpoint keeps the IDs stable.
        rows, order = materialize(
            rows.withColumn(_COPY_NUMBER_COLUMN, monotonically_increasing_id())
        ), [*order, _COPY_NUMBER_COLUMN]
        slicing = Slicing.plan(rows, key, order)
    sliced = derive(slicing.shuffle(slicing.assign_with_echoes(rows)))

    window = Window.partitionBy(key, SLICE_COLUMN).orderBy(
        *order, *([first_by] if first_by else [])
    )
    if first_by:
        is_duplicate = reduce(
            and_, (col(name).eqNullSafe(lag(name).over(window)) for name in order)
        )
        sliced = sliced.withColumn("repeated", is_duplicate).filter("NOT repeated")
    lagged = sliced.withColumns(
        {f"previous_{name}": lag(name).over(window) for name in columns}
    )
    return lagged.filter(~col(REPLICA_COLUMN)).drop(
        REPLICA_COLUMN, "repeated", _COPY_NUMBER_COLUMN
    )


def _with_running_aggregate(
    sliced: DataFrame,
    key: str,
    order: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    *,
    last_row: int,
    direction: Callable[[str], Column] = asc,
) -> DataFrame:
    """Compute a running aggregate within each slice, then combine it with the totals of the key's preceding slices."""
    slice_totals = (
        sliced.filter(col(SLICE_COLUMN) > 0)
        .groupBy(col(key).alias("carry_key"), col(SLICE_COLUMN).alias("carry_slice"))
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
    )
    carry_window = Window.partitionBy("carry_key").orderBy(direction("carry_slice"))
    carry_window = carry_window.rowsBetween(Window.unboundedPreceding, -1)
    carry = struct(
        *(aggregate(col(name)).over(carry_window).alias(name) for name in values)
    )
    # Safe to broadcast: there is one row per slice of a split key, and Slicing caps the number of split points.
    carries = broadcast(
        slice_totals.select("carry_key", "carry_slice", carry.alias("carry"))
    )

    slice_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(*map(direction, order))
    slice_window = slice_window.rowsBetween(Window.unboundedPreceding, last_row)
    same_slice = col(key).eqNullSafe(col("carry_key")) & (
        col(SLICE_COLUMN) == col("carry_slice")
    )
    return (
        sliced.withColumns(
            {
                name: aggregate(value).over(slice_window)
                for name, value in values.items()
            }
        )
        .join(carries, same_slice, "left")
        .withColumns({name: combine(col(name), col("carry")[name]) for name in values})
        .drop("carry_key", "carry_slice", "carry")
    )


def with_running_sums(
    sliced: DataFrame, key: str, order: Sequence[str], **values: Column
) -> DataFrame:
    """Add the running sum of each non-null value per key, up to and including the current row."""

    def add_carry(slice_sum: Column, carry: Column) -> Column:
        return slice_sum + coalesce(carry, lit(0))

    return _with_running_aggregate(
        sliced, key, order, values, F.sum, add_carry, last_row=0
    )


def with_preceding_max(
    sliced: DataFrame, key: str, order: Sequence[str], **values: Column
) -> DataFrame:
    """Add the maximum non-null value over the key's preceding rows, excluding the current row."""
    return _with_running_aggregate(
        sliced, key, order, values, F.max, greatest, last_row=-1
    )


def with_following_min(
    sliced: DataFrame, key: str, order: Sequence[str], **values: Column
) -> DataFrame:
    """Add the minimum non-null value over the key's following rows, excluding the current row."""
    return _with_running_aggregate(
        sliced, key, order, values, F.min, least, last_row=-1, direction=desc
    )


def merge_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    min_previous_end: Column,
    agg_funcs: Mapping[str, Callable],
) -> DataFrame:
    """Merge consecutive time intervals into runs (gaps and islands).

    ``intervals`` have ``slice``, ``started_at`` and ``ended_at``, and don't overlap within a key. An interval
    extends the previous run if that ended at or after the interval's ``min_previous_end``. ``agg_funcs`` maps a
    column to an aggregate that can be reapplied to its partial results, such as ``F.sum``, :func:`at_start` or
    :func:`at_end`.

    Runs are formed within each slice first. Only the first and last runs of a slice can cross a slice
    boundary, so for a split key only those are shuffled to a single task.
    """

    def merge_within_slices(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy("ended_at")
        new_run_flag = when(lag("ended_at").over(window) >= col("reach"), 0).otherwise(
            1
        )
        aggregates = {
            "started_at": F.min,
            "ended_at": F.max,
            "reach": F.min,
            **agg_funcs,
        }
        return (
            rows.withColumn("run", F.sum(new_run_flag).over(window))
            .groupBy(*keys, SLICE_COLUMN, "run")
            .agg(
                *(aggregate(name).alias(name) for name, aggregate in aggregates.items())
            )
        )

    slice_runs = merge_within_slices(intervals.withColumn("reach", min_previous_end))
    is_boundary_run = (col("run") == 1) | (
        col("run") == F.max("run").over(Window.partitionBy(*keys, SLICE_COLUMN))
    )
    regrouped = slice_runs.withColumn(
        SLICE_COLUMN, when(is_boundary_run, 0).otherwise(col(SLICE_COLUMN))
    )
    return merge_within_slices(regrouped).drop(SLICE_COLUMN, "run", "reach")


def at_start(name: str) -> Column:
    """Return an aggregate for :func:`merge_runs` that takes the value from the run's first interval."""
    return min_by(name, "ended_at")


def at_end(name: str) -> Column:
    """Return an aggregate for :func:`merge_runs` that takes the value from the run's last interval."""
    return max_by(name, "ended_at")
