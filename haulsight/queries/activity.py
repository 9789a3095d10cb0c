"""Machine movement and utilization queries."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.plans import estimates, maps, movement
from haulsight.session import new_scratch_path
from haulsight.sources.inputs import InputTables


def daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moving time, idle time and distance per machine and day.

    Helps identify underused machines. Only observed track steps are included, and ``utilization`` is the fraction
    of their time spent moving.
    """
    return movement.daily_utilization(InputTables(spark, data_dir).log())


def odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative distance and operating time at each position, for service planning.

    One row per track point. Time accumulates over observed steps and distance only over moving ones, so GPS drift
    on a parked machine adds no distance.
    """
    return movement.odometer(InputTables(spark, data_dir).log())


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its endpoints, length and maximum speed.

    A trip is a sequence of moving track steps with no stop longer than two minutes. This summarizes thousands of
    positions as a readable trip log.
    """
    return movement.detect_trips(InputTables(spark, data_dir).log())


def idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return idle periods of at least three minutes, with their location and fuel use.

    One row per run of consecutive idle track steps. Reducing idling is the easiest way to save fuel.
    """
    return movement.idle_periods(InputTables(spark, data_dir).log())


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated GPS outliers, which cause most false speeding alerts.

    One row per track point whose inbound and outbound speeds both exceed 40 m/s, while the direct speed from the
    previous point to the next does not.
    """
    return movement.position_spikes(InputTables(spark, data_dir).log())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracker's reporting gaps, with the distance and fuel change across them.

    One row per log step longer than five minutes. Movement or fuel loss while the tracker was off may indicate
    unauthorized use.
    """
    return movement.reporting_gaps(InputTables(spark, data_dir).log())


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tracks to one position per machine and minute, for map playback.

    Positions are interpolated between track points up to five minutes apart, crossing the antimeridian when that
    is shorter. Longer gaps are not filled.
    """
    return maps.resample_tracks(InputTables(spark, data_dir).log())


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks so that dropped positions can be reconstructed to within 25 metres.

    Reduces the cost of storing and rendering old tracks. Tracks are split at midnight and at gaps longer than five
    minutes before simplification; retained rows are unchanged.
    """
    return maps.simplify_tracks(InputTables(spark, data_dir).log())


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and machines per grid cell at three zoom levels.

    One row per occupied cell at 1, 16 and 256 cells per degree, with its last visit time. Allows mapping the whole
    fleet without scanning the log.
    """
    return maps.activity_heatmap(InputTables(spark, data_dir).log())


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed quantiles for each machine type.

    One row per type with the median, 90th and 99th percentile speeds of its log steps, with a rank error of at most
    0.01 percent. Useful for setting per-type speed limits.
    """
    return estimates.speed_quantiles(InputTables(spark, data_dir).log())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall load delay quantiles from stored sketches.

    The delay, in seconds from event time to load time, indicates how long a stream should wait for late data. One
    row per load day, plus an overall row with a null day.
    """
    sketches = estimates.DelaySketches(spark, new_scratch_path(spark, "delay-sketches"))
    sketches.store(InputTables(spark, data_dir).log())
    return sketches.quantiles()


def approx_active_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active machines per map region, day and trailing week from stored sketches.

    One row per one-degree cell and day with readings. Daily distinct counts can't be summed into a weekly count,
    but their sketches can be merged.
    """
    sketches = estimates.ActivitySketches(
        spark, new_scratch_path(spark, "activity-sketches")
    )
    sketches.store(InputTables(spark, data_dir).log())
    return sketches.active_machines()
