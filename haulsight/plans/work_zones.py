"""Analyse machine activity in each site's geofenced work zones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
)

from haulsight.functions.geo import located, grid_cell_index
from haulsight.functions.numbers import finite_difference, is_finite
from haulsight.functions.times import (
    HOUR,
    MINUTE,
    exact_seconds,
    period_start,
    utc_day,
    whole_seconds,
)
from haulsight.operators.graph import shortest_path_costs
from haulsight.operators.joins import broadcast_if_small
from haulsight.operators.rows import first_row_per_key, union_all
from haulsight.operators.sequence import merge_runs, with_previous
from haulsight.operators.slices import SLICE_COLUMN
from haulsight.operators.zones import ZoneIndex
from haulsight.plans.gauges import MIN_STEP_RISE, merge_refuel_runs
from haulsight.plans.steps import gauge_steps, log_steps, stamped, track_steps
from haulsight.session import materialize
from haulsight.thresholds import (
    MAX_GAP_SECONDS,
    REFILL_THRESHOLD,
    SPEED_LIMIT,
    THEFT_DROP_THRESHOLD,
)

_CELLS_PER_DEGREE = 256
_TILE_BITS = 6


def detect_zone_visits(log: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per continuous visit of a machine to a zone. Overlapping zones are evaluated independently."""
    is_continuous = exact_seconds("previous_timestamp", "timestamp") <= MAX_GAP_SECONDS
    track = track_steps(log).select(
        "id",
        SLICE_COLUMN,
        "lon",
        "lat",
        col("timestamp").alias("started_at"),
        col("timestamp").alias("ended_at"),
        when(is_continuous, col("previous_timestamp"))
        .otherwise(col("timestamp"))
        .alias("seen_before_at"),
        lit(1).alias("readings"),
    )
    zone_matches = ZoneIndex(zones).join(track)
    visits = merge_runs(
        zone_matches,
        ["id", "zone_id", "kind"],
        col("seen_before_at"),
        {"readings": F.sum},
    )
    return visits.select(
        "id",
        "zone_id",
        col("started_at").alias("entered_at"),
        col("ended_at").alias("last_seen_at"),
        "kind",
        whole_seconds("started_at", "ended_at").alias("seconds"),
        "readings",
    )


def detect_speed_violations(log: DataFrame, zones: DataFrame) -> DataFrame:
    """Return readings that exceed the lowest speed limit of the zones containing them.

    A reading that exceeds any limit also exceeds the lowest, so only violated limits need to be compared.
    """
    steps = log_steps(log).select("log_id", "id", "timestamp", "speed", "lon", "lat")
    violations = (
        ZoneIndex(zones.filter(is_finite("speed_limit")))
        .join(steps)
        .filter("speed > speed_limit")
    )
    columns = ("log_id", "id", "timestamp", "speed", "zone_id", "speed_limit")
    return first_row_per_key(
        violations.select(*columns), ["log_id"], ["speed_limit", "zone_id"]
    )


def haul_legs(log: DataFrame, zones: DataFrame, max_seconds: int = 3600) -> DataFrame:
    """Return one row per haul leg, from the last position in a loading zone to the first in a dump zone."""
    track = track_steps(log).select("id", "timestamp", "fuel_level", "lon", "lat")
    zone_matches = ZoneIndex(zones.filter(col("kind").isin("load", "dump"))).join(track)
    zone_matches = materialize(
        zone_matches.select("id", "timestamp", "fuel_level", "zone_id", "kind")
    )
    lag_columns = ("timestamp", "fuel_level", "zone_id", "kind")
    transitions = with_previous(
        zone_matches, "id", ["timestamp"], lag_columns, first_by="zone_id"
    )
    within_time_limit = exact_seconds("previous_timestamp", "timestamp") <= max_seconds
    return transitions.filter(
        (col("previous_kind") == "load") & (col("kind") == "dump") & within_time_limit
    ).select(
        "id",
        col("previous_timestamp").alias("left_at"),
        col("timestamp").alias("arrived_at"),
        col("previous_zone_id").alias("load_zone_id"),
        col("zone_id").alias("dump_zone_id"),
        whole_seconds("previous_timestamp", "timestamp").alias("seconds"),
        finite_difference("previous_fuel_level", "fuel_level").alias("fuel_used"),
    )


def daily_production(log: DataFrame, zones: DataFrame) -> DataFrame:
    """Return loads delivered, machine count, and mean leg duration and fuel use per site and UTC day."""
    sites = zones.select(col("zone_id").alias("load_zone_id"), "site")
    return (
        haul_legs(log, zones)
        .join(broadcast_if_small(sites), "load_zone_id")
        .groupBy("site", utc_day("arrived_at").alias("day"))
        .agg(
            count("*").alias("loads"),
            count_distinct("id").alias("machines"),
            avg("seconds").alias("mean_leg_seconds"),
            avg(when(col("fuel_used").between(0, 100), col("fuel_used"))).alias(
                "mean_leg_fuel"
            ),
        )
    )


def hourly_occupancy(log: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the occupancy of each loading, dump and fuel zone per UTC hour, to find where machines queue.

    ``peak_machines`` is the maximum of the per-minute distinct machine counts; ``machine_minutes`` is their sum.
    """
    fixes = located(stamped(log)).select(
        "id", period_start("timestamp", MINUTE).alias("minute"), "lon", "lat"
    )
    zone_matches = ZoneIndex(
        zones.filter(col("kind").isin("load", "dump", "fuel"))
    ).join(fixes)
    zone_columns = ("zone_id", "site", "kind")
    by_minute = zone_matches.groupBy(*zone_columns, "minute").agg(
        count_distinct("id").alias("machines")
    )
    return by_minute.groupBy(
        *zone_columns, period_start("minute", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("busy_minutes"),
        F.sum("machines").alias("machine_minutes"),
        F.max("machines").alias("peak_machines"),
    )


def refuel_locations(log: DataFrame, zones: DataFrame) -> DataFrame:
    """Match each refuel to a fuel bay containing any of its readings, breaking ties by lowest ``zone_id``.

    ``dip_recovery`` marks a refuel that directly follows a sudden drop and ends at most ``REFILL_THRESHOLD`` above
    the pre-drop level. ``at_bay`` is false only for refuels observed outside every known bay. It is null for dip
    recoveries, and for unmatched refuels that span a reporting gap or have no known position.
    """
    fuel_diff = col("fuel_diff")
    steps = gauge_steps(log).filter(
        (fuel_diff > MIN_STEP_RISE) | (fuel_diff < THEFT_DROP_THRESHOLD)
    )
    steps = materialize(steps.drop("type", "brand", "year", "loaded_at"))
    rises = steps.filter(fuel_diff > 0)

    positions = located(
        rises.selectExpr(
            "id", "timestamp", "explode(array(previous_location, location)) AS location"
        )
    )
    zone_matches = ZoneIndex(zones.filter("kind = 'fuel'")).join(positions)
    bays = zone_matches.groupBy("id", "timestamp").agg(
        F.min(struct("zone_id", "site")).alias("bay")
    )
    located_steps = positions.select(
        "id", "timestamp", lit(True).alias("located")
    ).distinct()
    rises = rises.join(located_steps, ["id", "timestamp"], "left").join(
        bays, ["id", "timestamp"], "left"
    )
    refuels = merge_refuel_runs(rises, bay=F.min, located=F.max, seconds=F.max)

    drops = steps.filter(fuel_diff < 0).selectExpr(
        "id", "timestamp AS started_at", "previous_fuel_level AS undipped"
    )
    is_dip_recovery = (
        col("level_after") - col("undipped") <= REFILL_THRESHOLD
    ).eqNullSafe(True)
    is_observed = col("located") & (col("seconds") <= MAX_GAP_SECONDS)
    at_bay = when(~is_dip_recovery & (isnotnull("bay") | is_observed), isnotnull("bay"))
    return refuels.join(drops, ["id", "started_at"], "left").select(
        "id",
        "ended_at",
        "added",
        "location",
        "bay.*",
        is_dip_recovery.alias("dip_recovery"),
        at_bay.alias("at_bay"),
    )


def _cell_id(x: str, y: str, shift_bits: int = 0) -> Column:
    return shiftright(x, shift_bits).cast("bigint") * 2**32 + shiftright(y, shift_bits)


def travel_time_to_fuel(log: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the shortest travel time from each visited grid cell to a fuel bay, using observed cell transitions."""
    is_drivable = col("seconds").between(1, MAX_GAP_SECONDS) & (
        col("speed") <= SPEED_LIMIT
    )
    track = track_steps(log).withColumns(
        {
            "cell_x": grid_cell_index("lon", _CELLS_PER_DEGREE),
            "cell_y": grid_cell_index("lat", _CELLS_PER_DEGREE),
            "from_x": when(
                is_drivable, grid_cell_index("previous_lon", _CELLS_PER_DEGREE)
            ),
            "from_y": when(
                is_drivable, grid_cell_index("previous_lat", _CELLS_PER_DEGREE)
            ),
        }
    )
    cell_columns = ("cell_x", "cell_y")
    origin_columns = ("from_x", "from_y")
    bays = ZoneIndex(zones.filter("kind = 'fuel'")).join(
        track.select(*cell_columns, "lon", "lat")
    )
    # Union both aggregates into one plan so that they share the track's scan and shuffle.
    aggregates = [
        track.groupBy(*cell_columns, *origin_columns).agg(
            F.min("seconds").alias("cost"), lit(False).alias("is_bay")
        ),
        bays.select(*cell_columns, lit(True).alias("is_bay")).distinct(),
    ]
    transitions = materialize(union_all(aggregates))

    source_nodes = transitions.filter("is_bay").select(
        _cell_id(*cell_columns).alias("node"),
        _cell_id(*cell_columns, _TILE_BITS).alias("tile"),
        lit(0).cast("bigint").alias("value"),
    )
    reversed_edges = transitions.select(
        _cell_id(*cell_columns).alias("start"),
        _cell_id(*cell_columns, _TILE_BITS).alias("start_tile"),
        _cell_id(*origin_columns).alias("end"),
        _cell_id(*origin_columns, _TILE_BITS).alias("end_tile"),
        "cost",
    ).filter("start != end")
    cells = (
        transitions.select(*cell_columns)
        .distinct()
        .withColumn("node", _cell_id(*cell_columns))
    )
    travel_times = cells.join(
        shortest_path_costs(source_nodes, reversed_edges), "node", "left"
    )
    return travel_times.select(*cell_columns, col("value").alias("seconds"))
