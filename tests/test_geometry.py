"""Test zone joins, neighbour search, clustering, shortest paths and track simplification against brute force."""

import heapq
import math
import random
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from haulsight.functions.geo import EARTH_RADIUS_METRES, with_coordinates
from haulsight.operators.clusters import with_clusters
from haulsight.operators.graph import shortest_path_costs
from haulsight.operators.proximity import NeighbourSearch
from haulsight.operators.zones import ZoneIndex
from haulsight.plans.maps import simplify_tracks
from haulsight.sources.inputs import InputTables
from tests.building import DEGREES_PER_METRE, make_df, collect_sorted_tuples
from tests.comparing import run_view

POINT_SCHEMA = "owner bigint, lon double, lat double"


def haversine_metres(point_a: tuple, point_b: tuple) -> float:
    (lon1, lat1), (lon2, lat2) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_METRES * math.asin(math.sqrt(min(haversine, 1)))


def test_parses_only_well_formed_in_range_wkt_points(spark):
    valid = {
        "POINT(-180 90)": (-180, 90),
        "POINT(0.0 0.0)": (0, 0),
        "POINT(1e1 -2.5E-1)": (10, -0.25),
    }
    pairs = ("180.1 0", "+1 2", "1. 2", "1d 2", "1 2 3", "NaN 2", "1e999 2")
    invalid = [
        *(f"POINT({pair})" for pair in pairs),
        "point(1 2)",
        "POINT(1 2) ",
        "",
        None,
    ]
    parsed_df = with_coordinates(
        make_df(spark, "location string", [(wkt,) for wkt in (*valid, *invalid)])
    )
    assert {
        wkt: (lon, lat) for wkt, lon, lat in collect_sorted_tuples(parsed_df)
    } == valid | dict.fromkeys(invalid, (None, None))


def is_inside(point: tuple, ring: list[tuple]) -> bool:
    x, y = map(Fraction, point)
    crossings = 0
    for (x1, y1), (x2, y2) in pairwise(ring):
        is_collinear = (x2 - x1) * (y - y1) == (x - x1) * (y2 - y1)
        if (
            is_collinear
            and min(x1, x2) <= x <= max(x1, x2)
            and min(y1, y2) <= y <= max(y1, y2)
        ):
            return True
        crossings += (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    return crossings % 2 == 1


@pytest.mark.parametrize("scale", [1 / 64, 8])
def test_zone_join_handles_edges_and_vertices_of_self_intersecting_rings(
    large_spark, scale
):
    rng = random.Random(4)
    vertices = [
        [(rng.randint(-6, 6), rng.randint(-6, 6)) for _ in range(size)]
        for size in (3, 4, 5, 9, 30)
    ]
    rings = [
        [*ring, ring[0]]
        for ring in (*vertices, [(-2, 1), (3, 1), (1, 1)], [(2, 2)] * 3)
    ]
    boundaries = (
        "POLYGON((" + ", ".join(f"{x * scale} {y * scale}" for x, y in ring) + "))"
        for ring in rings
    )
    zones_df = make_df(
        large_spark,
        "work_zones",
        [{"zone_id": n, "boundary": wkt} for n, wkt in enumerate(boundaries)],
    )
    grid = [(x / 2, y / 2) for x in range(-13, 14) for y in range(-13, 14)]
    points_df = make_df(
        large_spark,
        POINT_SCHEMA,
        [(point_id, x * scale, y * scale) for point_id, (x, y) in enumerate(grid)],
    )
    expected = [
        (n, zone_id)
        for n, point in enumerate(grid)
        for zone_id, ring in enumerate(rings)
        if is_inside(point, ring)
    ]
    assert (
        collect_sorted_tuples(ZoneIndex(zones_df).join(points_df), "owner", "zone_id")
        == expected
    )


@pytest.fixture(scope="module")
def crowd() -> list[tuple]:
    """Generate dense clusters at the antimeridian and North Pole, many coincident points, and sparse outliers."""
    rng = random.Random(6)

    def sample_near_antimeridian(stddev: float) -> tuple:
        return (rng.gauss(0, stddev) * DEGREES_PER_METRE) % 360 - 180, rng.gauss(
            0, stddev
        ) * DEGREES_PER_METRE

    points = [
        sample_near_antimeridian(stddev) for stddev in (12, 400) for _ in range(200)
    ] + [sample_near_antimeridian(12)] * 40
    points += [
        (rng.uniform(-180, 180), 90 - rng.uniform(0, 60) * DEGREES_PER_METRE)
        for _ in range(80)
    ]
    return [(point_id, *point) for point_id, point in enumerate(points)]


def test_counts_dense_neighbours_without_enumerating_all_pairs(crowded_spark, crowd):
    points_df = make_df(crowded_spark, POINT_SCHEMA, crowd)
    pairs_df = NeighbourSearch(25.0, counting=True).pairs(points_df, points_df)
    neighbour_distance = when(col("target.owner") != col("probe.owner"), col("metres"))
    actual = collect_sorted_tuples(
        pairs_df.groupBy("probe.owner")
        .agg(F.sum("weight"), F.min(neighbour_distance), count("*"))
        .toDF(*"abcd")
    )
    for (owner, in_range_count, min_distance, _), (_, *point) in zip(
        actual, crowd, strict=True
    ):
        distances = [
            metres
            for n, *other in crowd
            if n != owner and (metres := haversine_metres(point, other)) <= 25
        ]
        assert (in_range_count, min_distance) == (
            len(distances) + 1,
            pytest.approx(min(distances, default=None), abs=1e-6),
        )
    assert sum(row[3] for row in actual) < sum(row[1] for row in actual)


def test_clusters_are_connected_components_of_nearby_points(crowded_spark, crowd):
    clusters = {}
    for root_id, *_ in crowd:
        queue = [] if root_id in clusters else [root_id]
        clusters.setdefault(root_id, root_id)
        for point_id in queue:
            neighbours = [
                n
                for n, *point in crowd
                if n not in clusters
                and haversine_metres(crowd[point_id][1:], point) <= 100
            ]
            clusters |= dict.fromkeys(neighbours, root_id)
            queue += neighbours
    clustered_df = with_clusters(
        make_df(crowded_spark, POINT_SCHEMA, crowd), "owner", 100.0
    )
    assert collect_sorted_tuples(clustered_df, "owner", "cluster") == sorted(
        clusters.items()
    )


def test_shortest_paths_can_exit_and_reenter_tile(spark):
    rng = random.Random(7)
    edges = [
        (node, node + rng.randint(-12, 12), rng.randint(0, 9))
        for node in range(90)
        for _ in range(2)
    ]
    min_costs, queue = {}, [(0, 3), (5, 80), (1, 500)]
    seeds_df = make_df(
        spark,
        "node bigint, tile bigint, value bigint",
        [(node, node // 30, path_cost) for path_cost, node in queue],
    )
    heapq.heapify(queue)
    while queue:
        path_cost, node = heapq.heappop(queue)
        if min_costs.setdefault(node, path_cost) == path_cost:
            for _, end, cost in (
                edge for edge in edges if edge[0] == node and edge[1] not in min_costs
            ):
                heapq.heappush(queue, (path_cost + cost, end))
    schema = "start bigint, start_tile bigint, end bigint, end_tile bigint, cost bigint"
    edges_df = make_df(
        spark,
        schema,
        [(start, start // 30, end, end // 30, cost) for start, end, cost in edges],
    )
    assert collect_sorted_tuples(shortest_path_costs(seeds_df, edges_df)) == sorted(
        min_costs.items()
    )


def thinned(piece: list[dict]) -> set[int]:
    first, last = piece[0], piece[-1]

    def compute_interpolation_error(row: dict) -> float:
        fraction = (row["timestamp"] - first["timestamp"]) / (
            last["timestamp"] - first["timestamp"]
        )
        delta_lon = math.remainder(last["lon"] - first["lon"], 360)
        interpolated = (
            first["lon"] + delta_lon * fraction,
            first["lat"] + (last["lat"] - first["lat"]) * fraction,
        )
        return haversine_metres(interpolated, (row["lon"], row["lat"]))

    errors = [compute_interpolation_error(row) for row in piece[1:-1]]
    if max(errors, default=0) <= 25:
        return {first["log_id"], last["log_id"]}
    split_index = next(
        i for i, error in enumerate(errors, start=1) if error >= max(errors) - 1e-6
    )
    return thinned(piece[: split_index + 1]) | thinned(piece[split_index:])


def test_track_simplification_matches_recursive_reference(spark, rough_dir):
    track = run_view(
        "SELECT * FROM track_steps ORDER BY id, timestamp", rough_dir
    ).to_pylist()
    segments = []
    for previous, row in zip([None, *track], track):
        is_continuation = row["previous_at"] and previous["day"] == row["day"]
        if (
            not is_continuation
            or (row["timestamp"] - row["previous_at"]).total_seconds() > 300
        ):
            segments.append([])
        segments[-1].append(row)
    # Use small Arrow batches so that track segments span batch boundaries.
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    simplified = collect_sorted_tuples(
        simplify_tracks(InputTables(session, rough_dir).log()), "log_id"
    )
    assert [log_id for (log_id,) in simplified] == sorted(
        set().union(*map(thinned, segments))
    )
    assert len(simplified) < len(track)
