"""Machine movement reports derived from GPS tracks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from haulsight.functions.geo import great_circle_metres
from haulsight.functions.numbers import finite_difference, sum_where
from haulsight.functions.times import add_seconds, utc_day, whole_seconds
from haulsight.operators.joins import broadcast_if_small
from haulsight.operators.sequence import at_end, at_start, merge_runs, with_running_sums
from haulsight.plans.steps import (
    steps_to_intervals,
    is_observed,
    log_steps,
    track_steps,
)
from haulsight.session import materialize
from haulsight.thresholds import (
    MAX_GAP_SECONDS,
    MOVING_SPEED_THRESHOLD,
    MAX_PLAUSIBLE_SPEED,
    REPORTING_INTERVAL_SECONDS,
    SPEED_LIMIT,
)


def is_moving() -> Column:
    return is_observed() & (col("speed") >= MOVING_SPEED_THRESHOLD)


def is_idle() -> Column:
    return is_observed() & (col("speed") < MOVING_SPEED_THRESHOLD)


def daily_utilization(log: DataFrame) -> DataFrame:
    """Compute moving time, idle time and distance per machine and UTC day, assigning each step to its end date."""
    moving = col("speed") >= MOVING_SPEED_THRESHOLD
    return (
        track_steps(log)
        .filter(is_observed())
        .groupBy("id", utc_day("timestamp").alias("day"))
        .agg(
            sum_where(moving, "seconds").alias("moving_seconds"),
            sum_where(~moving, "seconds").alias("idle_seconds"),
            sum_where(moving, "metres").alias("moving_metres"),
            (sum_where(moving, "seconds") / F.sum("seconds")).alias("utilization"),
        )
    )


def odometer(log: DataFrame) -> DataFrame:
    """Compute cumulative operating time and distance at each position. GPS drift while parked adds no distance."""
    totals = with_running_sums(
        track_steps(log),
        "id",
        ["timestamp"],
        operating_seconds=when(is_observed(), col("seconds")).otherwise(0),
        total_metres=when(is_moving(), col("metres")).otherwise(0.0),
    )
    return totals.select(
        "log_id", "id", "timestamp", "operating_seconds", "total_metres"
    )


def detect_trips(log: DataFrame, max_stop_seconds: int = 120) -> DataFrame:
    """Sessionize each track into trips: runs of moving steps at most ``max_stop_seconds`` apart."""
    steps = steps_to_intervals(track_steps(log).filter(is_moving())).withColumns(
        {
            "start_location": col("previous_location"),
            "end_location": col("location"),
            "moving_steps": lit(1),
            "top_speed": col("speed"),
        }
    )
    aggregations = {
        "start_location": at_start,
        "end_location": at_end,
        "moving_steps": F.sum,
        "metres": F.sum,
        "top_speed": F.max,
    }
    return merge_runs(
        steps, ["id"], add_seconds("started_at", -max_stop_seconds), aggregations
    )


def idle_periods(log: DataFrame, min_seconds: int = 180) -> DataFrame:
    """Detect periods in which a machine was stationary but still reporting, with the location and fuel used."""
    aggregations = {
        "seconds": F.sum,
        "previous_location": at_start,
        "previous_fuel_level": at_start,
        "fuel_level": at_end,
    }
    periods = merge_runs(
        steps_to_intervals(track_steps(log).filter(is_idle())),
        ["id"],
        col("started_at"),
        aggregations,
    )
    return periods.filter(col("seconds") >= min_seconds).select(
        "id",
        "started_at",
        "ended_at",
        "seconds",
        col("previous_location").alias("location"),
        finite_difference("previous_fuel_level", "fuel_level").alias("fuel_used"),
    )


def reporting_gaps(log: DataFrame, min_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return each tracker's reporting gaps, with the distance moved and the fuel level change across each gap."""
    gaps = log_steps(log).filter(col("seconds") > min_seconds)
    renamed = gaps.withColumnsRenamed(
        {"previous_timestamp": "silent_from", "timestamp": "silent_until"}
    )
    return renamed.select(
        "id", "silent_from", "silent_until", "seconds", "metres", "fuel_diff"
    )


def filter_fast_steps(log: DataFrame, threshold: float = SPEED_LIMIT) -> DataFrame:
    """Return the track steps that are faster than ``threshold`` metres per second."""
    return track_steps(log).filter(col("speed") > threshold)


def position_spikes(log: DataFrame, threshold: float = SPEED_LIMIT) -> DataFrame:
    """Detect single-point GPS outliers.

    A fix is an outlier if the speeds to and from it exceed ``threshold``, but the direct speed between its
    neighbours does not.
    """
    return _find_spikes(filter_fast_steps(log, threshold), threshold)


def speeding_causes(log: DataFrame, threshold: float = SPEED_LIMIT) -> DataFrame:
    """Label each speeding alert with its most likely ``cause``, so that only real speeding needs manual review.

    Each alert is compared with the steps before and after it, and the first matching cause applies:

    - ``spike``: an adjacent step also exceeds the threshold and doubles back, so their shared fix is an outlier.
    - ``clock``: an adjacent step lasts longer but is not a reporting gap, and shifting their shared timestamp
      towards the midpoint by at most one reporting interval brings both within the threshold.
    - ``jump``: the speed exceeds ``MAX_PLAUSIBLE_SPEED``.
    - ``driving``: none of the above.
    """
    steps = log_steps(log).filter("speed IS NOT NULL")
    alerts = materialize(steps.filter(col("speed") > threshold))

    def as_neighbour(near: str, far: str, side: str) -> Column:
        step = struct(
            "seconds",
            "metres",
            "speed",
            col(f"{far}lon").alias("lon"),
            col(f"{far}lat").alias("lat"),
        )
        return struct(
            col(f"{near}timestamp").alias("meets_at"),
            lit(side).alias("side"),
            step.alias("step"),
        )

    sides = array(
        as_neighbour("", "previous_", "before"), as_neighbour("previous_", "", "after")
    )
    alert_keys = alerts.select(
        "id", explode(array("previous_timestamp", "timestamp")).alias("meets_at")
    )
    neighbours = steps.select("id", inline(sides)).join(
        broadcast_if_small(alert_keys), alert_keys.columns, "semi"
    )
    neighbours = materialize(neighbours)
    for side, join_key in (("before", "previous_timestamp"), ("after", "timestamp")):
        adjacent_steps = (
            neighbours.filter(col("side") == side)
            .drop("side")
            .toDF("id", join_key, side)
        )
        alerts = alerts.join(adjacent_steps, ["id", join_key], "left")

    def is_spike(side: str, endpoint_prefix: str) -> Column:
        distance = great_circle_metres(
            f"{side}.lon",
            f"{side}.lat",
            f"{endpoint_prefix}lon",
            f"{endpoint_prefix}lat",
        )
        return (col(f"{side}.speed") > threshold) & (
            distance <= threshold * expr(f"seconds + {side}.seconds")
        )

    def is_clock_jitter(side: str) -> Column:
        shift = least(
            expr(f"({side}.seconds - seconds) / 2"), lit(REPORTING_INTERVAL_SECONDS)
        )
        return (
            (col(f"{side}.seconds") <= MAX_GAP_SECONDS)
            & (col("metres") <= threshold * (col("seconds") + shift))
            & (col(f"{side}.metres") <= threshold * (col(f"{side}.seconds") - shift))
        )

    cause = (
        when(is_spike("before", "") | is_spike("after", "previous_"), "spike")
        .when(is_clock_jitter("before") | is_clock_jitter("after"), "clock")
        .when(col("speed") > MAX_PLAUSIBLE_SPEED, "jump")
        .otherwise("driving")
    )
    return alerts.select(
        "log_id",
        "id",
        "timestamp",
        "location",
        "seconds",
        "speed",
        cause.alias("cause"),
    )


def _find_spikes(fast_steps: DataFrame, threshold: float) -> DataFrame:
    """Find spikes by grouping fast steps by endpoint; a fix with an inbound and an outbound step is a candidate."""

    def build_endpoint(prefix: str, *extra_columns: str) -> Column:
        return struct(
            *(col(prefix + name).alias(name) for name in ("timestamp", "lon", "lat")),
            *extra_columns,
        )

    step = struct(
        "speed",
        build_endpoint("previous_").alias("start"),
        build_endpoint("", "id", "location").alias("end"),
    )
    endpoints = posexplode(array("log_id", "previous_log_id")).alias(
        "is_start", "log_id"
    )
    candidates = (
        fast_steps.select(step.alias("step"), endpoints)
        .groupBy("log_id")
        .agg(
            F.max(when(col("is_start") == 0, col("step"))).alias("there"),
            F.max(when(col("is_start") == 1, col("step"))).alias("back"),
        )
    )
    direct_metres = great_circle_metres(
        "there.start.lon", "there.start.lat", "back.end.lon", "back.end.lat"
    )
    direct_speed = try_divide(
        direct_metres, whole_seconds("there.start.timestamp", "back.end.timestamp")
    )
    return candidates.select(
        "log_id",
        "there.end.id",
        "there.end.timestamp",
        "there.end.location",
        col("there.speed").alias("speed_in"),
        col("back.speed").alias("speed_out"),
        direct_speed.alias("speed_past"),
    ).filter(col("speed_past") <= threshold)
