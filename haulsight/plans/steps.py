"""Build steps, the input to most reports: each reading paired with the same machine's previous reading.

Each step builder takes the log and preserves its columns. Spark prunes unused columns at the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, try_divide

from haulsight.functions.fuel import is_fuel_level_in_range
from haulsight.functions.geo import great_circle_metres, located, with_coordinates
from haulsight.functions.numbers import finite_difference, is_finite
from haulsight.functions.times import HOUR, whole_seconds
from haulsight.operators.sequence import with_previous
from haulsight.thresholds import (
    MAX_GAP_SECONDS,
    MAX_PLAUSIBLE_SPEED,
    THEFT_DROP_THRESHOLD,
)

LOG_ORDER = ("timestamp", "log_id")

_LAGGED_COLUMNS = ("log_id", "timestamp", "lon", "lat", "location", "fuel_level")


def stamped(log: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``id`` and ``timestamp``, which are required to order a machine's readings."""
    return log.filter("id IS NOT NULL AND timestamp IS NOT NULL")


def fixes(log: DataFrame) -> DataFrame:
    """Keep rows with an ``id``, a ``timestamp`` and a valid position, and add ``lon`` and ``lat``."""
    return located(stamped(log))


def with_speeds(df: DataFrame) -> DataFrame:
    """Add ``seconds``, ``metres`` and ``speed`` relative to the reading in the ``previous_`` columns.

    Each is null if the previous reading or a position it needs is missing. The speed is also null when no whole
    second has elapsed.
    """
    measures = {
        "seconds": whole_seconds("previous_timestamp", "timestamp"),
        "metres": great_circle_metres("previous_lon", "previous_lat", "lon", "lat"),
    }
    return df.withColumns(measures).withColumn("speed", try_divide("metres", "seconds"))


def with_step_measures(df: DataFrame) -> DataFrame:
    """Apply :func:`with_speeds` and add ``fuel_diff``, the fuel level change (null unless both levels are finite)."""
    return with_speeds(df).withColumn(
        "fuel_diff", finite_difference("fuel_level", "previous_fuel_level")
    )


def log_steps(log: DataFrame) -> DataFrame:
    """Build the steps used for alerting from all of a machine's rows, including duplicates and faulty readings."""
    return with_step_measures(
        with_previous(
            log, "id", LOG_ORDER, _LAGGED_COLUMNS, keep=stamped, derive=with_coordinates
        )
    )


def track_steps(log: DataFrame) -> DataFrame:
    """Build steps between valid positions, keeping the first row loaded per machine and timestamp."""
    steps = with_previous(
        log, "id", ["timestamp"], _LAGGED_COLUMNS, first_by="log_id", keep=fixes
    )
    return with_step_measures(steps)


def _filter_valid_levels(log: DataFrame) -> DataFrame:
    return stamped(log).filter(is_fuel_level_in_range())


def gauge_steps(log: DataFrame) -> DataFrame:
    """Build steps between in-range fuel levels, keeping the first row loaded per machine and timestamp."""
    lagged_columns = ("timestamp", "fuel_level", "location")
    steps = with_previous(
        log,
        "id",
        ["timestamp"],
        lagged_columns,
        first_by="log_id",
        keep=_filter_valid_levels,
    )
    return steps.withColumns(
        {
            "seconds": whole_seconds("previous_timestamp", "timestamp"),
            "fuel_diff": col("fuel_level") - col("previous_fuel_level"),
        }
    )


def gauge_levels(log: DataFrame) -> DataFrame:
    """Return the same deduplicated fuel levels as :func:`gauge_steps`, without the lagged columns."""
    levels = _filter_valid_levels(log).groupBy("id", "timestamp")
    return levels.agg(
        F.min("log_id").alias("log_id"),
        min_by("fuel_level", "log_id").alias("fuel_level"),
    )


def steps_to_intervals(steps: DataFrame) -> DataFrame:
    """Add the ``started_at`` and ``ended_at`` columns that :func:`haulsight.operators.sequence.merge_runs` expects."""
    return steps.withColumns(
        {"started_at": col("previous_timestamp"), "ended_at": col("timestamp")}
    )


def is_observed() -> Column:
    """Check that a step has no reporting gap and a physically plausible speed."""
    return col("seconds").between(1, MAX_GAP_SECONDS) & (
        col("speed") <= MAX_PLAUSIBLE_SPEED
    )


def burn_steps(log: DataFrame) -> DataFrame:
    """Return observed fuel consumption steps with ``burn``, ``hours`` and ``km``, excluding refills and thefts."""
    fuel_readings = stamped(log).filter(is_finite("fuel_level"))
    steps = with_step_measures(
        with_previous(fuel_readings, "id", LOG_ORDER, _LAGGED_COLUMNS, keep=located)
    )
    measures = {
        "burn": col("previous_fuel_level") - col("fuel_level"),
        "hours": col("seconds") / HOUR,
        "km": col("metres") / 1000,
    }
    return steps.withColumns(measures).filter(
        col("burn").between(0, -THEFT_DROP_THRESHOLD) & is_observed()
    )
