"""Test road inference and map matching with noisy tracks generated along known roads."""

import math
import random

import pytest

from haulsight.plans import roads
from haulsight.sources.inputs import InputTables
from haulsight.sources.tables import VersionedTable
from tests.building import DEGREES_PER_METRE, make_df, make_log_row, records
from tests.comparing import run_view

# The road runs 1,000 metres east, 200 north and 1,000 back west. At one site it crosses the antimeridian.
ROUTE_LENGTH_METRES = 2_200
SITES = (10.0, 179.995)
HAIRPIN_CUTTER, STRAY = 90, 91


def get_road_position(metres: float) -> tuple[float, float]:
    return min(metres, 1_000, ROUTE_LENGTH_METRES - metres), min(
        max(metres - 1_000, 0), 200
    )


def make_wkt_point(site_lon: float, east: float, north: float) -> str:
    return f"POINT({math.remainder(site_lon + east * DEGREES_PER_METRE, 360)} {north * DEGREES_PER_METRE})"


@pytest.fixture(scope="module")
def matched(spark, tmp_path_factory):
    rng = random.Random(8)
    gps_fixes = [
        (
            machine_id,
            metres / 4,
            make_wkt_point(
                SITES[machine_id % 2],
                *(rng.gauss(coord, 3) for coord in get_road_position(metres)),
            ),
        )
        for machine_id in range(24)
        for metres in range(rng.randrange(60), ROUTE_LENGTH_METRES, 60)
    ]
    gps_fixes += [
        (HAIRPIN_CUTTER, time, make_wkt_point(SITES[0], *get_road_position(metres)))
        for time, metres in ((0, 500), (200, 1_700))
    ]
    gps_fixes += [
        (STRAY, time, make_wkt_point(SITES[0], 4 * time, -500))
        for time in range(0, 150, 15)
    ]
    rows = [
        make_log_row(log_id, int(time), id=machine_id, location=wkt)
        for log_id, (machine_id, time, wkt) in enumerate(gps_fixes)
    ]
    path = tmp_path_factory.mktemp("roads")
    tracks = records(roads.infer_and_match(make_df(spark, "iot_log", rows), path))
    assert len(tracks) == len(rows)
    return tracks, records(VersionedTable(spark, path, roads.SEGMENT_SCHEMA).read())


def test_infers_one_network_per_site_along_known_road(matched):
    _, segments = matched
    assert len({segment["network_id"] for segment in segments}) == len(SITES)
    road_points = [get_road_position(metres) for metres in range(ROUTE_LENGTH_METRES)]
    for segment in segments:
        east = min(
            (
                math.remainder(segment["start_lon"] - site_lon, 360) / DEGREES_PER_METRE
                for site_lon in SITES
            ),
            key=abs,
        )
        assert (
            min(
                math.dist((east, segment["start_lat"] / DEGREES_PER_METRE), point)
                for point in road_points
            )
            < 20
        )


def test_tracks_snap_to_road_and_isolated_track_is_unmatched(matched):
    tracks, _ = matched
    offsets = [row["offset_metres"] for row in tracks if row["id"] != STRAY]
    assert sum(offset is not None and offset < 12 for offset in offsets) > 0.9 * len(
        offsets
    )
    assert {row["segment_id"] for row in tracks if row["id"] == STRAY} == {None}


def test_distance_follows_road_around_bends(matched):
    tracks, _ = matched

    def sum_road_metres(machine_id: int) -> float:
        return sum(row["road_metres"] or 0 for row in tracks if row["id"] == machine_id)

    assert sum_road_metres(HAIRPIN_CUTTER) == pytest.approx(1_200, rel=0.08)
    assert [sum_road_metres(machine_id) for machine_id in range(24)] == pytest.approx(
        [ROUTE_LENGTH_METRES - 60] * 24, rel=0.1
    )


def test_returns_each_track_row_once_on_dirty_data(large_spark, rough_dir, tmp_path):
    tracks = records(
        roads.infer_and_match(InputTables(large_spark, rough_dir).log(), tmp_path)
    )
    expected = run_view("SELECT log_id FROM track_steps", rough_dir)[
        "log_id"
    ].to_pylist()
    assert sorted(row["log_id"] for row in tracks) == sorted(expected)
    assert any(row["road_metres"] for row in tracks)


def match_to_straight_road(spark, tmp_path, rows: list[dict]) -> list[dict]:
    log_df = make_df(
        spark, "iot_log", [row | {"log_id": log_id} for log_id, row in enumerate(rows)]
    )
    return records(roads.infer_and_match(log_df, tmp_path).orderBy("log_id"))


def test_routes_span_tiles_up_to_step_distance_limit(spark, tmp_path):
    traffic = [
        make_log_row(0, n * 15, north_metres=n * 300, id=machine_id)
        for machine_id in range(4)
        for n in range(70)
    ]
    sparse_rows = [
        make_log_row(0, time, north_metres=north, id=9)
        for time, north in ((0, 4_000), (280, 8_000), (580, 19_000))
    ]
    unreachable_row = make_log_row(0, 600, north_metres=9_000, id=9)
    distances = [
        row["road_metres"]
        for row in match_to_straight_road(
            spark, tmp_path, [*traffic, *sparse_rows, unreachable_row]
        )
    ]
    assert (
        distances[-3:-1] == pytest.approx([4_000, 11_000], rel=0.01)
        and distances[-1] is None
    )


def test_infers_road_with_one_minute_reporting_interval(spark, tmp_path):
    rows = [
        make_log_row(0, n * 60, north_metres=n * 120, id=machine_id)
        for machine_id in range(10)
        for n in range(20)
    ]
    assert (
        sum(
            row["segment_id"] is not None
            for row in match_to_straight_road(spark, tmp_path, rows)
        )
        >= 190
    )
