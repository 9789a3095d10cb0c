"""Infer the haul road network from GPS tracks, and map-match the tracks to measure road distances.

Sites have no road maps and their roads move as the pit grows. Driving steps are sampled onto a grid. Cells
crossed by several steps become nodes, placed at the weighted centroid of their samples, and transitions
between those cells become segments. Network size scales with the area covered rather than traffic volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from haulsight.functions import vectors
from haulsight.functions.times import exact_seconds
from haulsight.functions.vectors import AXES
from haulsight.operators.graph import connected_components
from haulsight.operators.joins import broadcast_if_small, lookup_join
from haulsight.operators.proximity import replicate_into_cells
from haulsight.operators.routing import ENDPOINT_PAIRS, route_lengths
from haulsight.operators.sequence import with_previous
from haulsight.plans.steps import track_steps
from haulsight.session import materialize
from haulsight.sources.tables import VersionedTable
from haulsight.thresholds import (
    MAX_GAP_SECONDS,
    MOVING_SPEED_THRESHOLD,
    REPORTING_INTERVAL_SECONDS,
    SPEED_LIMIT,
)

SEGMENT_SCHEMA = (
    "network_id bigint, segment_id bigint, start_node bigint, end_node bigint, start_lon double, "
    "start_lat double, end_lon double, end_lat double, metres double, passes double"
)

_ENDPOINTS = ("start", "end")
_CELL_METRES = 50.0
# Longer steps are down-weighted because linear interpolation between their GPS fixes is less reliable.
_TRUSTED_SECONDS = 45
_INDEX_METRES = 100.0
_TILE_METRES = 12_800.0
# Side length of a district, a cubic spatial partition. One task computes all routes that start in it.
_DISTRICT_METRES = _TILE_METRES / 4


def _cell(point_col: str, cell_size: float) -> Column:
    return xxhash64(vectors.grid_cell(point_col, cell_size))


def _aggregate_cell_traffic(steps: DataFrame) -> DataFrame:
    """Sample each driving step at half-cell intervals and sum the weights per (cell, next cell) pair."""
    driving_steps = steps.filter(
        (col("seconds") <= MAX_GAP_SECONDS)
        & col("speed").between(MOVING_SPEED_THRESHOLD, SPEED_LIMIT)
    )
    lines = driving_steps.select(
        vectors.from_degrees("previous_lon", "previous_lat").alias("start"),
        vectors.from_degrees("lon", "lat").alias("end"),
        ceil(col("metres") / (_CELL_METRES / 2)).alias("samples"),
        # Quantize weights to multiples of 1/64 so that floating-point sums are exact in any order.
        (floor(64 * least(lit(1), _TRUSTED_SECONDS / col("seconds"))) / 64).alias(
            "weight"
        ),
    ).withColumn("sample", explode(sequence(lit(1), col("samples"))))
    sample_points = lines.select(
        vectors.between("start", "end", "(sample - 1) / samples").alias("here"),
        vectors.between("start", "end", "sample / samples").alias("next"),
        "weight",
    )
    transitions = sample_points.groupBy(
        _cell("here", _CELL_METRES).alias("node"),
        _cell("next", _CELL_METRES).alias("next_node"),
    )
    weighted_sums = (
        F.sum(col(f"here.{axis}") * col("weight")).alias(axis) for axis in AXES
    )
    return transitions.agg(F.sum("weight").alias("samples"), *weighted_sums)


def infer_segments(steps: DataFrame, min_passes: int = 3) -> DataFrame:
    """Infer road segments from :func:`haulsight.plans.steps.track_steps` and group them into connected networks."""
    traffic = materialize(_aggregate_cell_traffic(steps))
    leaves_cell = col("node") != col("next_node")
    centroid = struct(*((F.sum(axis) / F.sum("samples")).alias(axis) for axis in AXES))
    nodes = (
        traffic.groupBy("node")
        .agg(
            centroid.alias("spot"),
            F.sum(when(leaves_cell, col("samples"))).alias("passes"),
        )
        .filter(col("passes") >= min_passes)
        .select("node", "spot", _cell("spot", _TILE_METRES).alias("tile"))
    )
    nodes = materialize(nodes)
    edges = (
        traffic.filter(leaves_cell)
        .groupBy(
            least("node", "next_node").alias("start"),
            greatest("node", "next_node").alias("end"),
        )
        .agg(F.sum("samples").alias("passes"))
    )
    for end in _ENDPOINTS:
        edges = edges.join(nodes.toDF(end, f"{end}_spot", f"{end}_tile"), end)
    edges = materialize(edges)
    networks = connected_components(nodes, edges).toDF("start", "network_id")

    coordinates = {
        f"{end}_{name}": value
        for end in _ENDPOINTS
        for name, value in vectors.to_degrees(f"{end}_spot").items()
    }
    attributes = {
        "segment_id": xxhash64("start", "end"),
        "metres": vectors.distance("start_spot", "end_spot"),
    }
    segments = edges.join(networks, "start").withColumns(coordinates | attributes)
    return segments.withColumnsRenamed({"start": "start_node", "end": "end_node"})


def _with_endpoint_vectors(segments: DataFrame) -> DataFrame:
    return segments.withColumns(
        {end: vectors.from_degrees(f"{end}_lon", f"{end}_lat") for end in _ENDPOINTS}
    )


def _index_segments_by_cell(
    segments: DataFrame, margin: float, cell_size: float, cell_col: str
) -> DataFrame:
    """Replicate each segment into every grid cell within ``margin`` of it, with the cell hash in ``cell_col``."""
    return replicate_into_cells(
        segments, cell_col, "start", "end", margin, cell_size
    ).withColumn(cell_col, xxhash64(cell_col))


def _snap_to_segments(
    track: DataFrame, segments: DataFrame, max_offset: float
) -> DataFrame:
    """Find each track row's nearest ``segment_id`` within ``max_offset`` and the fraction along it (``share``)."""
    segment_index = materialize(
        _index_segments_by_cell(segments, max_offset, _INDEX_METRES, "cell").select(
            "cell", "segment_id", *_ENDPOINTS
        )
    )
    candidates = (
        track.withColumn("spot", vectors.from_degrees("lon", "lat"))
        .withColumn("cell", _cell("spot", _INDEX_METRES))
        .join(broadcast_if_small(segment_index), "cell", "left")
        .withColumn("share", vectors.nearest_point_fraction("spot", "start", "end"))
        .withColumn("foot", vectors.between("start", "end", "share"))
        .withColumn("offset_metres", vectors.distance("spot", "foot"))
    )
    # Pack the offset in millimetres and a segment ID tie-breaker into one bigint that a hash aggregate can compare.
    offset = col("offset_metres")
    rank = when(
        offset <= max_offset,
        floor(offset * 1000) * 2**32 + pmod("segment_id", lit(2**32)),
    )
    nearest = (
        min_by(name, "rank").alias(name)
        for name in ("segment_id", "share", "offset_metres")
    )
    return (
        candidates.withColumn("rank", rank)
        .groupBy("log_id", "id", "timestamp")
        .agg(*nearest)
    )


def _routes(transitions: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute route lengths for each observed (``from_segment``, ``to_segment``) pair within the same network.

    Each district receives all segments within its largest search radius, including those in other tiles.
    """
    origins = segments.select(
        col("segment_id").alias("from_segment"),
        col("metres").alias("from_metres"),
        "network_id",
        "start",
        _cell("start", _TILE_METRES).alias("tile"),
        _cell("start", _DISTRICT_METRES).alias("district"),
    )
    pairs = transitions.filter("from_segment != to_segment").groupBy(
        "from_segment", "to_segment", "network_id"
    )
    requests = materialize(
        pairs.agg(F.max("reach").alias("reach")).join(
            origins, ["from_segment", "network_id"]
        )
    )
    districts = requests.groupBy("tile", "network_id", "district").agg(
        vectors.bbox_min("start").alias("low"),
        vectors.bbox_max("start").alias("high"),
        F.max("reach").alias("reach"),
    )
    # Pad the radius: a route may leave from the far end of its first segment and arrive at the far end of its last.
    padding = 8 * _CELL_METRES
    nearby_segments = (
        _index_segments_by_cell(
            segments, _reach(MAX_GAP_SECONDS) + padding, _TILE_METRES, "tile"
        )
        .join(districts, ["tile", "network_id"])
        .filter(
            vectors.min_bbox_distance("start", "start", "low", "high")
            <= col("reach") + padding
        )
        .selectExpr(
            "district", "segment_id", "start_node AS start", "end_node AS end", "metres"
        )
    )
    return materialize(route_lengths(requests, materialize(nearby_segments)))


def _reach(seconds: Column | int) -> Column | float:
    """Return the maximum travel distance at the speed limit, allowing one reporting interval of clock skew."""
    return (seconds + REPORTING_INTERVAL_SECONDS) * SPEED_LIMIT


def _road_metres() -> Column:
    """Return the shortest road distance from the previous point; null if a cross-segment route exceeds ``reach``."""
    exit_metres = {
        "start": expr("previous_share * from_metres"),
        "end": expr("(1 - previous_share) * from_metres"),
    }
    entry_metres = {
        "start": expr("share * metres"),
        "end": expr("(1 - share) * metres"),
    }
    shortest = least(
        *(
            exit_metres[src] + col(f"{src}_{dst}") + entry_metres[dst]
            for src, dst in ENDPOINT_PAIRS
        )
    )
    same_segment_metres = expr("abs(share - previous_share) * metres")
    return when(expr("from_segment = to_segment"), same_segment_metres).when(
        shortest <= col("reach"), shortest
    )


def match_tracks(
    track: DataFrame, segments: DataFrame, max_offset: float = 40.0
) -> DataFrame:
    """Snap every track row to the nearest road and compute the road distance from the previous row.

    The road columns are null for off-road points. ``road_metres`` is also null after a reporting gap and when
    no route between the two points could have been driven in the elapsed time.
    """
    segments = _with_endpoint_vectors(segments)
    snapped = materialize(_snap_to_segments(track, segments, max_offset))
    seconds = exact_seconds("previous_timestamp", "timestamp")
    transitions = with_previous(
        snapped, "id", ["timestamp"], ["timestamp", "segment_id", "share"]
    ).withColumns(
        {
            "from_segment": when(
                seconds <= MAX_GAP_SECONDS, col("previous_segment_id")
            ),
            "to_segment": col("segment_id"),
            "reach": _reach(seconds),
        }
    )
    enriched = lookup_join(
        transitions,
        segments.select("segment_id", "network_id", "metres", *_ENDPOINTS),
        ["segment_id"],
    )
    enriched = materialize(enriched)
    routed = lookup_join(
        enriched, _routes(enriched, segments), ["from_segment", "to_segment"]
    )
    return routed.withColumn("foot", vectors.between("start", "end", "share")).select(
        "log_id",
        "id",
        "timestamp",
        "network_id",
        "segment_id",
        *(
            degrees.alias(f"road_{name}")
            for name, degrees in vectors.to_degrees("foot").items()
        ),
        "offset_metres",
        _road_metres().alias("road_metres"),
    )


def infer_and_match(log: DataFrame, path: str) -> DataFrame:
    """Overwrite the road segment table at ``path`` and return the map-matched tracks."""
    table = VersionedTable(log.sparkSession, path, SEGMENT_SCHEMA)
    columns = (
        "log_id",
        "id",
        "timestamp",
        "lon",
        "lat",
        "previous_lon",
        "previous_lat",
        "seconds",
        "metres",
        "speed",
    )
    steps = materialize(track_steps(log).select(*columns))
    table.replace(infer_segments(steps))
    return match_tracks(steps, table.read())
