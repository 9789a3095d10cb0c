"""Track and activity datasets for map visualisation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    sequence,
    shiftright,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from haulsight.functions.geo import interpolate, located, grid_cell_index
from haulsight.functions.times import MINUTE, exact_seconds, period_index
from haulsight.operators.simplify import simplify
from haulsight.plans.steps import track_steps
from haulsight.thresholds import MAX_GAP_SECONDS


def activity_heatmap(
    log: DataFrame, zoom_levels: Sequence[int] = (0, 4, 8)
) -> DataFrame:
    """Count readings and machines per grid cell; zoom level ``z`` has ``2 ** z`` cells per degree.

    The log is aggregated once by machine and cell at the highest zoom level, then rolled up to the lower levels.
    """
    max_zoom = max(zoom_levels)
    machine_cells = (
        located(log)
        .groupBy(
            "id",
            grid_cell_index("lon", 2**max_zoom).alias("x"),
            grid_cell_index("lat", 2**max_zoom).alias("y"),
        )
        .agg(count("*").alias("readings"), F.max("timestamp").alias("last_seen"))
    )
    zoom_cells = (
        struct(
            lit(2**zoom).alias("cells_per_degree"),
            shiftright("x", max_zoom - zoom).alias("cell_x"),
            shiftright("y", max_zoom - zoom).alias("cell_y"),
        )
        for zoom in zoom_levels
    )
    return (
        machine_cells.select("*", inline(array(*zoom_cells)))
        .groupBy("cells_per_degree", "cell_x", "cell_y")
        .agg(
            F.sum("readings").alias("readings"),
            count_distinct("id").alias("machines"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def resample_tracks(log: DataFrame) -> DataFrame:
    """Resample each machine's track at minute boundaries, interpolating except across reporting gaps."""
    step_seconds = exact_seconds("previous_timestamp", "timestamp")
    within_max_gap = step_seconds <= MAX_GAP_SECONDS
    start = when(within_max_gap, col("previous_timestamp")).otherwise(
        timestamp_micros(unix_micros("timestamp") - 1)
    )
    first = period_index(start, MINUTE) + 1
    last = period_index("timestamp", MINUTE)
    samples = (
        track_steps(log)
        .filter(first <= last)
        .withColumn("minute", explode(sequence(first, last)))
    )

    minute_at = timestamp_seconds(col("minute") * MINUTE)
    is_interpolated = minute_at != col("timestamp")
    fraction = exact_seconds("previous_timestamp", minute_at) / step_seconds
    lon, lat = interpolate("previous_lon", "previous_lat", "lon", "lat", fraction)
    return samples.select(
        "id",
        minute_at.alias("minute_at"),
        when(is_interpolated, lon).otherwise(col("lon")).alias("lon"),
        when(is_interpolated, lat).otherwise(col("lat")).alias("lat"),
        is_interpolated.alias("interpolated"),
    )


def simplify_tracks(log: DataFrame, tolerance_metres: float = 25.0) -> DataFrame:
    """Simplify each track, dropping positions that can be reconstructed to within ``tolerance_metres``."""
    track = track_steps(log).select(
        "log_id", "id", "timestamp", "location", "lon", "lat"
    )
    return simplify(track, tolerance_metres, MAX_GAP_SECONDS).drop("lon", "lat")
