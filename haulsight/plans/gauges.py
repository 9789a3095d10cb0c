"""Time series reports on each machine's fuel gauge readings."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    first,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from haulsight.functions.numbers import sum_where
from haulsight.functions.times import HOUR, MICROS_PER_SECOND, exact_seconds, utc_day
from haulsight.operators.blocks import (
    block_window,
    replicate_into_blocks,
    drop_block_replicas,
    seconds_frame,
)
from haulsight.operators.sequence import at_end, at_start, merge_runs
from haulsight.plans.steps import steps_to_intervals, gauge_levels, gauge_steps
from haulsight.thresholds import MAX_GAP_SECONDS, REFILL_THRESHOLD, THEFT_DROP_THRESHOLD

# Smaller increases between consecutive readings are treated as sensor noise.
MIN_STEP_RISE = 1.0

_SMOOTHING_SECONDS = 60


def detect_refuels(log: DataFrame, min_step_rise: float = MIN_STEP_RISE) -> DataFrame:
    """Detect refuelling events: runs of rising readings whose total increase exceeds ``REFILL_THRESHOLD``."""
    runs = merge_refuel_runs(gauge_steps(log).filter(col("fuel_diff") > min_step_rise))
    return runs.select(
        "id",
        "started_at",
        "ended_at",
        "level_before",
        "level_after",
        "added",
        "location",
    )


def merge_refuel_runs(
    rising_steps: DataFrame, **extra_aggregations: Callable
) -> DataFrame:
    """Merge consecutive rising gauge steps into refuelling events, applying any extra column aggregations."""
    levels = {
        "level_before": col("previous_fuel_level"),
        "level_after": col("fuel_level"),
    }
    aggregations = {
        "level_before": at_start,
        "level_after": at_end,
        "location": at_end,
        **extra_aggregations,
    }
    return (
        merge_runs(
            steps_to_intervals(rising_steps).withColumns(levels),
            ["id"],
            col("started_at"),
            aggregations,
        )
        .withColumn("added", col("level_after") - col("level_before"))
        .filter(col("added") > REFILL_THRESHOLD)
    )


def daily_balance(log: DataFrame) -> DataFrame:
    """Compute the fuel balance per machine and UTC day: opening + added - burned - lost = closing."""
    fuel_diff = col("fuel_diff")
    return (
        gauge_steps(log)
        .groupBy("id", utc_day("timestamp").alias("day"))
        .agg(
            min_by(coalesce("previous_fuel_level", "fuel_level"), "timestamp").alias(
                "opening"
            ),
            sum_where(fuel_diff > 0, fuel_diff).alias("added"),
            sum_where(
                fuel_diff.between(THEFT_DROP_THRESHOLD, 0), F.abs(fuel_diff)
            ).alias("burned"),
            sum_where(fuel_diff < THEFT_DROP_THRESHOLD, -fuel_diff).alias("lost"),
            max_by("fuel_level", "timestamp").alias("closing"),
        )
    )


def detect_stuck_gauges(log: DataFrame, min_seconds: int = 600) -> DataFrame:
    """Detect periods in which a gauge kept reporting exactly the same level, which could mask a theft."""
    within_max_gap = exact_seconds("previous_timestamp", "timestamp") <= MAX_GAP_SECONDS
    flat_steps = steps_to_intervals(
        gauge_steps(log).filter((col("fuel_diff") == 0) & within_max_gap)
    ).withColumn("steps", lit(1))
    return (
        merge_runs(
            flat_steps, ["id"], col("started_at"), {"fuel_level": F.min, "steps": F.sum}
        )
        .filter(exact_seconds("started_at", "ended_at") >= min_seconds)
        .select(
            "id",
            "started_at",
            "ended_at",
            "fuel_level",
            (col("steps") + 1).alias("readings"),
        )
    )


def detect_slow_siphons(
    log: DataFrame, seconds: int = 300, threshold: float = THEFT_DROP_THRESHOLD
) -> DataFrame:
    """Detect readings where the fuel drop over the last ``seconds`` exceeds the threshold but no single step does."""
    level = col("fuel_level")
    trailing_window = seconds_frame(-seconds, 0)
    is_sudden_drop = level - lag(level).over(block_window()) < threshold
    window_diffs = (
        replicate_into_blocks(gauge_levels(log), look_back=seconds)
        .withColumn("steep_at", when(is_sudden_drop, col("timestamp")))
        .withColumns(
            {
                "steep_at": F.max("steep_at").over(block_window()),
                "baseline_at": first("timestamp").over(trailing_window),
                "fuel_diff": level - first(level).over(trailing_window),
            }
        )
    )
    is_gradual = col("steep_at").isNull() | (col("steep_at") <= col("baseline_at"))
    alerts = drop_block_replicas(window_diffs).filter(
        (col("fuel_diff") < threshold) & is_gradual
    )
    return alerts.select("log_id", "id", "timestamp", "baseline_at", "fuel_diff")


def smooth_fuel_levels(log: DataFrame) -> DataFrame:
    """Apply exponential smoothing to each gauge with a one-minute time constant, resetting after gaps and refills.

    The recurrence unrolls to a running sum of levels weighted by ``exp(t / 60)``, which a window function can
    compute. Blocks are short enough that these weights do not overflow a double. Readings before a block's
    one-hour lookback have a weight under 1e-23, far below double precision.
    """
    level = col("fuel_level")
    window = block_window()
    elapsed_seconds = (col("micros") - lag("micros").over(window)) / MICROS_PER_SECOND
    is_same_segment = (elapsed_seconds <= MAX_GAP_SECONDS) & (
        level - lag(level).over(window) <= REFILL_THRESHOLD
    )
    segments = (
        replicate_into_blocks(gauge_levels(log), look_back=HOUR)
        .withColumn(
            "kept_share",
            when(is_same_segment, exp(-elapsed_seconds / _SMOOTHING_SECONDS)),
        )
        .withColumn("spell", count_if(col("kept_share").isNull()).over(window))
    )
    segment_window = block_window("spell")
    growth = exp(
        (col("micros") - F.min("micros").over(segment_window))
        / (_SMOOTHING_SECONDS * MICROS_PER_SECOND)
    )
    weighted = (1 - coalesce("kept_share", lit(0.0))) * col("growth") * level
    smoothed = F.sum(weighted).over(segment_window) / col("growth")
    clamped = greatest(
        F.min(level).over(segment_window),
        least(F.max(level).over(segment_window), smoothed),
    )
    levels = segments.withColumn("growth", growth).withColumn("smoothed", clamped)
    return drop_block_replicas(levels).select(
        "log_id", "id", "timestamp", "fuel_level", "smoothed"
    )
