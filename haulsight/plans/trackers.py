"""Detect tracker faults that cause false alerts until they are repaired."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_replace, when

from haulsight.functions import vectors
from haulsight.functions.geo import located, with_coordinates
from haulsight.functions.times import DAY, MINUTE, exact_seconds
from haulsight.operators.rows import first_row_per_key
from haulsight.operators.sequence import with_previous
from haulsight.operators.zones import ZoneIndex
from haulsight.plans.steps import stamped
from haulsight.session import materialize, materialize_if_large

# No backlog is this old, so a longer load delay indicates a clock reset.
_CLOCK_RESET_SECONDS = 30 * DAY


def clock_health_report(log: DataFrame) -> DataFrame:
    """Count each machine's readings whose clock was ``ahead`` of the load time, was ``reset`` or went ``backwards``.

    A single future-dated alert stalls the high-watermark load for the whole fleet.

    A backward jump is counted when a reading's timestamp is over a minute before that of the previously loaded one
    and the next reading continues from there, with a load-time interval within 50% of its event-time interval.
    This excludes isolated late readings and backlogs sent in one burst.
    """
    order_by = ("loaded_at", "log_id")
    readings = with_previous(
        log.select("id", "timestamp", *order_by),
        "id",
        order_by,
        ["timestamp"],
        keep=stamped,
    )
    readings = materialize_if_large(
        readings.select(
            "id", "timestamp", *order_by, col("previous_timestamp").alias("before")
        )
    )
    readings = with_previous(
        readings, "id", order_by, ["timestamp", "loaded_at", "before"]
    )
    event_delta = exact_seconds("previous_timestamp", "timestamp")
    load_delta = exact_seconds("previous_loaded_at", "loaded_at")
    is_backward_jump = (
        (exact_seconds("previous_timestamp", "previous_before") > MINUTE)
        & (col("timestamp") < col("previous_before"))
        & (F.abs(load_delta - event_delta) < event_delta / 2)
    )
    seconds_ahead = exact_seconds("loaded_at", "timestamp")
    return readings.groupBy("id").agg(
        count("*").alias("readings"),
        count_if(seconds_ahead > 0).alias("ahead"),
        F.max(when(seconds_ahead > 0, seconds_ahead)).alias("most_seconds_ahead"),
        count_if(seconds_ahead < -_CLOCK_RESET_SECONDS).alias("reset"),
        count_if(is_backward_jump).alias("backwards"),
    )


def detect_shared_ids(
    log: DataFrame, max_spread_metres: float = 200.0, min_conflicts: int = 3
) -> DataFrame:
    """Find ids with conflicting positions at the same timestamp, as when several trackers share one id.

    Their readings interleave, so nearly every step looks like speeding or theft. A timestamp is ``contested`` if
    the bounding-box diagonal of its positions exceeds ``max_spread_metres``. ``POINT(0 0)`` is ignored because
    trackers report it when they have no fix. Fewer than ``min_conflicts`` such timestamps are treated as GPS errors.
    """
    fixes = (
        located(stamped(log))
        .filter("lon != 0 OR lat != 0")
        .withColumn("spot", vectors.from_degrees("lon", "lat"))
    )
    by_timestamp = (
        fixes.groupBy("id", "timestamp")
        .agg(
            vectors.bbox_min("spot").alias("low"),
            vectors.bbox_max("spot").alias("high"),
        )
        .withColumn("across", vectors.distance("low", "high"))
    )
    conflict_timestamp = when(col("across") > max_spread_metres, col("timestamp"))
    by_machine = by_timestamp.groupBy("id").agg(
        count("*").alias("instants"),
        count(conflict_timestamp).alias("contested"),
        F.min(conflict_timestamp).alias("first_contested_at"),
        F.max(conflict_timestamp).alias("last_contested_at"),
        F.max("across").alias("widest_metres"),
    )
    return by_machine.filter(col("contested") >= min_conflicts)


def swapped_axes(log: DataFrame, zones: DataFrame) -> DataFrame:
    """Return rows that fall within a site only after swapping latitude and longitude, with the corrected location."""
    lease_index = ZoneIndex(zones.filter("kind = 'lease'"))
    swapped = regexp_replace(
        "stored_location", r"\APOINT\((\S+) (\S+)\)\z", "POINT($2 $1)"
    )
    readings = log.select(
        "log_id", "id", "timestamp", col("location").alias("stored_location")
    )
    on_site = lease_index.join(located(readings.withColumn("location", swapped))).drop(
        "lon", "lat", "kind", "speed_limit"
    )
    candidates = materialize(first_row_per_key(on_site, ["log_id"], ["zone_id"]))
    already_on_site = lease_index.join(
        with_coordinates(
            candidates.select("log_id", col("stored_location").alias("location"))
        )
    )
    return candidates.join(already_on_site, "log_id", "anti").drop("zone_id")
