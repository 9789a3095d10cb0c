"""Work zone, road and proximity queries."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.plans import neighbours, roads, surveyed_roads, work_zones
from haulsight.session import new_scratch_path
from haulsight.sources.inputs import InputTables


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per machine visit to a work zone.

    A visit lasts while consecutive track points are inside the zone and at most five minutes apart. Long dwell
    times in a loading or dump zone indicate queueing.
    """
    inputs = InputTables(spark, data_dir)
    return work_zones.detect_zone_visits(inputs.log(), inputs.zones())


def zone_speed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that exceed their zone's speed limit.

    A yard needs a much lower limit than the fleet-wide one. One row per violating log step, with the lowest limit
    among the zones containing its endpoint.
    """
    inputs = InputTables(spark, data_dir)
    return work_zones.detect_speed_violations(inputs.log(), inputs.zones())


def haul_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each haul leg from a loading zone to a dump zone, with its duration and fuel use.

    Each leg represents one delivered load. It runs from the last track point in a loading zone to the first in a
    dump zone, and lasts at most one hour.
    """
    inputs = InputTables(spark, data_dir)
    return work_zones.haul_legs(inputs.log(), inputs.zones())


def travel_time_to_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from each visited grid cell to a fuel bay.

    Shows where a new bay would save the most time. One row per 1/256-degree cell; ``seconds`` is based on the
    fastest observed transitions between cells, and is null if no bay is reachable.
    """
    inputs = InputTables(spark, data_dir)
    return work_zones.travel_time_to_fuel(inputs.log(), inputs.zones())


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time windows in which each machine was within 25 metres of another.

    Identifies near misses for site safety, using each machine's last position per 30-second window. One row per
    machine and window with ``neighbours``, including the distance to the nearest.
    """
    return neighbours.close_encounters(InputTables(spark, data_dir).log())


def theft_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three other machines that came closest to each theft alert.

    Their operators are potential witnesses. A machine qualifies if it reported within 200 metres and five minutes
    of the alert. One row per alert and rank (``place``).
    """
    return neighbours.theft_witnesses(InputTables(spark, data_dir).log())


def theft_nearest_fuel_bay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest fuel bay and its site for each theft alert.

    Used to route alerts to the responsible team. One row per alert, with the distance to the bay's centre. The
    search radius is unbounded; the result is null if the alert has no valid location.
    """
    inputs = InputTables(spark, data_dir)
    return neighbours.find_nearest_fuel_bay(inputs.log(), inputs.zones())


def theft_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group theft alerts into hotspots by single-linkage clustering with a 100-metre threshold.

    Shows where guards or cameras are needed. One row per alert with a valid location, including its hotspot's alert
    and machine counts. Each hotspot is identified by its lowest ``log_id``.
    """
    return neighbours.find_theft_hotspots(InputTables(spark, data_dir).log())


def haul_road_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save the road networks, then map-match each track point and compute road distances.

    Sites have no road maps, and straight lines between fixes underestimate distance on bends. One row per track
    point, with its snapped position and ``road_metres`` since the previous point; null when off-road.
    """
    return roads.infer_and_match(
        InputTables(spark, data_dir).log(), new_scratch_path(spark, "roads")
    )


def road_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and mean speed per surveyed road, to plan maintenance and find closed roads still in use.

    Positions are matched to the nearest road within 25 metres. One row per road with a valid centre line, even if
    unused; ``driven_metres`` and ``mean_speed`` come from moving steps that start and end on that road.
    """
    inputs = InputTables(spark, data_dir)
    return surveyed_roads.aggregate_road_traffic(inputs.log(), inputs.road_surveys())


def site_daily_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads delivered, machine count, and mean leg duration and fuel use per site and day.

    Aggregates ``haul_legs`` by loading site and arrival day to measure production without a weighbridge.
    """
    inputs = InputTables(spark, data_dir)
    return work_zones.daily_production(inputs.log(), inputs.zones())


def zone_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly occupancy of each loading zone, dump zone and fuel bay.

    One row per zone and occupied hour. ``peak_machines`` is the maximum machine count in any one minute; high
    values indicate queueing.
    """
    inputs = InputTables(spark, data_dir)
    return work_zones.hourly_occupancy(inputs.log(), inputs.zones())


def refuel_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refuel to the fuel bay where it took place, if any.

    One row per refuel. ``at_bay`` is false when fuel was added outside every known bay.
    """
    inputs = InputTables(spark, data_dir)
    return work_zones.refuel_locations(inputs.log(), inputs.zones())
