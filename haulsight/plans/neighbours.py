"""Proximity reports: encounters between machines, and spatial context for theft alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, row_number, when

from haulsight.functions.geo import HALF_CIRCUMFERENCE_METRES, located, with_coordinates
from haulsight.functions.times import period_start
from haulsight.operators.clusters import with_clusters
from haulsight.operators.joins import lookup_join
from haulsight.operators.proximity import NeighbourSearch
from haulsight.operators.rows import first_row_per_key, last_per
from haulsight.operators.zones import parse_zone_boundaries
from haulsight.plans.fuel_theft import theft_alerts
from haulsight.plans.steps import LOG_ORDER, stamped
from haulsight.session import materialize, run_concurrently

# Nearly every alert is within this radius of a fuel bay; only the rest fall back to a global search.
_SITE_METRES = 20_000.0


def _select_gps_fixes(log: DataFrame, *extra_columns: str) -> DataFrame:
    return located(stamped(log)).select(
        col("id").alias("owner"), "timestamp", "lon", "lat", *extra_columns
    )


def close_encounters(
    log: DataFrame, radius_metres: float = 25.0, window_seconds: int = 30
) -> DataFrame:
    """Return the number of neighbours within ``radius_metres`` and the nearest distance, per machine and window."""
    fixes = _select_gps_fixes(log, "log_id").withColumn(
        "window_start", period_start("timestamp", window_seconds)
    )
    positions = materialize(
        last_per(fixes, ["owner", "window_start"], LOG_ORDER).drop(*LOG_ORDER)
    )
    pairs = NeighbourSearch(
        radius_metres, on=["window_start"], counting=True, cell_radii=8
    ).pairs(positions, positions)
    neighbour_distance = when(col("target.owner") != col("probe.owner"), col("metres"))
    return (
        pairs.groupBy(col("probe.owner").alias("id"), "probe.window_start")
        .agg(
            (F.sum("weight") - 1).alias("neighbours"),
            F.min(neighbour_distance).alias("nearest_metres"),
        )
        .filter("neighbours > 0")
    )


def _locate_alerts(log: DataFrame) -> DataFrame:
    alerts = theft_alerts(log).select("log_id", "id", "timestamp", "location")
    return materialize(with_coordinates(alerts).drop("location"))


def theft_witnesses(
    log: DataFrame, radius_metres: float = 200.0, seconds: int = 300, top_k: int = 3
) -> DataFrame:
    """Return the ``top_k`` nearest other machines within ``radius_metres`` and ``seconds`` of each theft alert."""
    alerts = (
        _locate_alerts(log).filter("lon IS NOT NULL").withColumnRenamed("id", "owner")
    )
    search = NeighbourSearch(radius_metres, wanted=top_k, seconds=seconds)
    pairs = search.pairs(
        alerts, materialize(search.near_any(alerts, _select_gps_fixes(log)))
    )
    rank = row_number().over(
        Window.partitionBy("log_id").orderBy("metres", "witness_id")
    )
    return (
        pairs.filter("target.owner != probe.owner")
        .groupBy(
            "probe.log_id",
            col("probe.owner").alias("id"),
            col("target.owner").alias("witness_id"),
        )
        .agg(F.min("metres").alias("metres"))
        .select("log_id", rank.alias("place"), "id", "witness_id", "metres")
        .filter(col("place") <= top_k)
    )


def find_nearest_fuel_bay(log: DataFrame, zones: DataFrame) -> DataFrame:
    """Match each theft alert to the fuel bay with the nearest centre, with no distance limit."""
    location_keys = ["lon", "lat"]
    centres = parse_zone_boundaries(zones.filter("kind = 'fuel'")).selectExpr(
        "zone_id AS owner",
        "site",
        "(west + east) / 2 AS lon",
        "(south + north) / 2 AS lat",
    )
    alerts, bays = run_concurrently(
        log.sparkSession, lambda: _locate_alerts(log), lambda: materialize(centres)
    )

    def find_nearest(search: NeighbourSearch, probes: DataFrame) -> DataFrame:
        pairs = search.pairs(probes, bays)
        candidates = pairs.selectExpr(
            "probe.lon", "probe.lat", "target.owner AS zone_id", "target.site", "metres"
        )
        return materialize(
            first_row_per_key(candidates, location_keys, ["metres", "zone_id"])
        )

    # Deduplicate locations before searching: trackers without a GPS fix all report the same one, far from every site.
    points = (
        alerts.filter("lon IS NOT NULL")
        .select(*location_keys)
        .distinct()
        .withColumn("owner", lit(None).cast("bigint"))
    )
    on_site = find_nearest(NeighbourSearch(_SITE_METRES), points)
    off_site = find_nearest(
        NeighbourSearch(HALF_CIRCUMFERENCE_METRES),
        points.join(on_site, location_keys, "anti"),
    )
    return lookup_join(alerts, on_site.unionByName(off_site), location_keys).drop(
        *location_keys
    )


def find_theft_hotspots(log: DataFrame, radius_metres: float = 100.0) -> DataFrame:
    """Cluster theft alerts into hotspots: connected components linking alerts at most ``radius_metres`` apart."""
    alerts = _locate_alerts(log).filter("lon IS NOT NULL").drop("timestamp")
    clustered_alerts = materialize(
        with_clusters(alerts, "log_id", radius_metres).select("log_id", "id", "cluster")
    )
    cluster_sizes = clustered_alerts.groupBy("cluster").agg(
        count("*").alias("hotspot_alerts"),
        count_distinct("id").alias("hotspot_machines"),
    )
    return lookup_join(
        clustered_alerts, materialize(cluster_sizes), ["cluster"]
    ).select(
        "log_id",
        "id",
        col("cluster").alias("hotspot_id"),
        "hotspot_alerts",
        "hotspot_machines",
    )
