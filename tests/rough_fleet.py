"""Generate a small fleet dataset with every data quality issue the jobs must handle, at far higher rates than real data.

All data, including the corrupted payloads, is synthetic.
"""

import datetime as dt
import math
import random

from tests.building import DEGREES_PER_METRE, timestamp_at, make_message, write_tables

DAY = 86_400
SKEWED_MACHINE_ID = 7
MACHINES = [
    SKEWED_MACHINE_ID,
    0,
    1,
    2,
    3,
    4,
    5,
    -6,
    2**63 - 1,
    -(2**63),
    700_000_000_000_010,
    11,
]
# One site straddles the antimeridian, one is near the North Pole and one is centred on (0, 0).
SITES = [(179.9995, -16.5), (25.0, 89.9), (0.0, 0.0)]
TYPES = ["Haul Truck", "haul truck ", "Grader", "", "Ätzer", "\U0001f69c", "Ａ", None]

LOAD_DELAYS = [1.5, -5, 3600, 3600.5, DAY]
BAD_LEVELS = [None, math.nan, math.inf, -math.inf, -1.0, 255.0, 0.0, -0.0, 100.0]
BAD_LOCATIONS = [
    None,
    "POINT EMPTY",
    "POINT(None None)",
    "POINT(1 91)",
    "POINT(01 2)",
    "POINT(1  2)",
    "POINT(1 2)\n",
    "POINT(0.0 0.0)",
    "POINT(-180 90)",
    "POINT(1e1 -2E-1)",
]
BAD_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe",
    b"[1, 2]",
    b'{"timestamp": 17',
    b"{'id': 1}",
    b'{"id": 1} x',
    b"{}",
    b'{"timestamp": 1, "id": 1, "x": 1, "y": null, "fuel_level": 1, "flags": [true], "on": false}',
    b'{"timestamp": 1.0, "id": 1, "x": 1, "y": 1, "fuel_level": 1}',
    b'{"timestamp": 1, "id": "1", "x": 1, "y": 1, "fuel_level": 1}',
    b'{"timestamp": 1, "id": 1, "x": 91, "y": 1, "fuel_level": 1}',
    b'{"timestamp": 1, "id": 1, "x": 1, "y": 1, "fuel_level": NaN}',
]


def _offset_coordinates(site: tuple, east: float, north: float) -> tuple[float, float]:
    lon = site[0] + east * DEGREES_PER_METRE / math.cos(math.radians(site[1]))
    return round((lon + 180) % 360 - 180, 7), round(
        site[1] + north * DEGREES_PER_METRE, 7
    )


def _simulate_work_session(
    rng: random.Random, site: tuple, start: int, n_readings: int, intervals: list
):
    """Yield (seconds, position, fuel level) for a machine circling its site, with stops, refuelling and fuel theft."""
    time, angle, level, mode = start, rng.uniform(0, 0.3), 80.0, "drive"
    for _ in range(n_readings):
        if rng.random() < 0.12:
            mode = rng.choice(
                ["drive", "drive", "drive", "idle", "stuck", "refuel", "siphon"]
            )
        interval = rng.choice([60, 150] if mode in ("idle", "stuck") else intervals)
        time += interval
        angle += min(interval, 20) * 0.025 if mode in ("drive", "siphon") else 0.0
        fuel_delta = {
            "drive": -0.25,
            "idle": -0.05,
            "stuck": 0.0,
            "refuel": 7.0,
            "siphon": -3.0,
        }[mode]
        level = min(
            100.0,
            max(
                2.0,
                level + fuel_delta + rng.choices([0, -10, -25, 30], [40, 1, 3, 2])[0],
            ),
        )
        gps_error = rng.choices([0.0, 5_000.0], [15, 1])[0]
        east, north = (
            400 * trig_fn(angle) + rng.uniform(-2, 2)
            for trig_fn in (math.cos, math.sin)
        )
        yield time, _offset_coordinates(site, east, north - gps_error), round(level, 2)


def _generate_readings(rng: random.Random, start_times: list[int]):
    for index, machine in enumerate(MACHINES):
        is_skewed = machine == SKEWED_MACHINE_ID
        intervals = (
            [0, 0, 1, 2, 5, 9] if is_skewed else [*[15] * 16, 0, 1, 60, 120, 300, 301]
        )
        for start in start_times:
            for reading in _simulate_work_session(
                rng, SITES[index % 3], start, 170 if is_skewed else 35, intervals
            ):
                yield machine, *reading


def _log(rng: random.Random) -> list[dict]:
    rows = []
    for machine, time, (lon, lat), level in _generate_readings(
        rng, [4 * DAY - 700, 4 * DAY + 21_000, 5 * DAY - 600]
    ):
        event_time = rng.choices(
            [time, time + 0.4, time + 0.9, time - 1_704_700_000, None], [70, 3, 2, 1, 1]
        )[0]
        rows.append(
            {
                "id": rng.choices([machine, None], [60, 1])[0],
                "timestamp": None if event_time is None else timestamp_at(event_time),
                "fuel_level": rng.choice(BAD_LEVELS) if rng.random() < 0.06 else level,
                "location": (
                    rng.choice(BAD_LOCATIONS)
                    if rng.random() < 0.06
                    else f"POINT({lon} {lat})"
                ),
                "type": TYPES[machine % 4 - 1],
                "brand": rng.choice(["Oxhaul", None]),
                "year": rng.choice([dt.date(2019, 1, 1), None]),
                "loaded_at": timestamp_at(
                    min(time + rng.choices(LOAD_DELAYS, [30, 1, 1, 1, 4])[0], 5.5 * DAY)
                ),
            }
        )
    stuck_clock = {
        "id": SKEWED_MACHINE_ID,
        "timestamp": dt.datetime(1969, 12, 31, 23, 59, 45, tzinfo=dt.timezone.utc),
    }
    rows += [row | stuck_clock for row in rng.sample(rows, 200)] + rng.sample(rows, 60)
    rows += [row | {"location": "POINT(-16.5 179.9)"} for row in rows[:3]]
    rng.shuffle(rows)
    return [row | {"log_id": index - 100} for index, row in enumerate(rows)]


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for machine, time, (lon, lat), level in _generate_readings(
        rng, [8 * DAY - 500, 8 * DAY + 42_500]
    ):
        delay = rng.choices(
            [0, 1.25, 40, 600, 600.5, 5_000, -30], [10, 20, 6, 1, 1, 1, 1]
        )[0]
        extra_fields = rng.choices(
            [{}, {"modem": {"id": 2}}, {"note": 'say "é"\\'}], [8, 1, 1]
        )[0]
        message = make_message(
            0, time + delay, time, level, id=machine, x=lat, y=lon, **extra_fields
        )
        rows.append(message)
        if rng.random() < 0.05:
            rows.append(
                message
                | {"publish_time": timestamp_at(time + rng.choice([50, 50_000]))}
            )
        if rng.random() < 0.06:
            rows.append(message | {"payload": rng.choice(BAD_PAYLOADS)})
    rng.shuffle(rows)
    rows = [row | {"message_id": index - 100} for index, row in enumerate(rows)]
    redelivered = next(row for row in rows if row["payload"] not in BAD_PAYLOADS)
    return rows + rng.sample(rows, 80) + [redelivered] * 150


def _entry(rng: random.Random) -> dict:
    year = rng.choice([2019, 2019, 1, 9999, 0, 20190, None])
    return {
        "type": rng.choice(TYPES),
        "brand": rng.choice(["Oxhaul", None]),
        "year": year,
    }


def _generate_updates(rng: random.Random) -> list[dict]:
    attribute_sets = [_entry(rng), _entry(rng), {}]
    rows = [
        {
            "update_id": index * 37 % 101 - 20,
            "id": rng.choice([*[SKEWED_MACHINE_ID] * 5, *MACHINES[:8], 99]),
            "changed_at": timestamp_at(
                8 * DAY + rng.choice([0, 43_200]) + 100 * rng.randint(-8, 8)
            ),
            "removed": rng.random() < 0.25,
        }
        | rng.choice(attribute_sets)
        for index in range(100)
    ]
    return rows + rng.sample(rows, 10)


def _zones() -> list[tuple]:
    def make_polygon(
        site: tuple, east: float, north: float, radius: float, n_vertices: int = 14
    ) -> str:
        """Return WKT for a non-convex star polygon, clamping vertices past the antimeridian to longitude 180."""
        polar_coords = (
            (radius * (1 if i % 2 else 0.7), 2 * math.pi * i / n_vertices)
            for i in range(n_vertices)
        )
        offsets = (
            (distance * math.cos(angle), distance * math.sin(angle))
            for distance, angle in polar_coords
        )
        vertices = [
            _offset_coordinates(site, east + dx, north + dy) for dx, dy in offsets
        ]
        pairs = [f"{180.0 if lon < -170 else lon} {lat}" for lon, lat in vertices]
        return f"POLYGON(({', '.join([*pairs, pairs[0]])}))"

    rows = []
    for index, site in enumerate(SITES):
        rows += [
            (f"Pit {index}", "load", 8.0, make_polygon(site, 0, 400, 200)),
            (f"Pit {index}", "dump", 8.0, make_polygon(site, -300, 300, 260)),
            (f"Pit {index}", "dump", math.nan, make_polygon(site, -400, 0, 200)),
            (f"Pit {index}", "fuel", 5.0, make_polygon(site, -200, -350, 150)),
            (None, "fuel", 4.0, make_polygon(site, -200, -350, 150)),
            (f"Pit {index}", None, 11.0, make_polygon(site, 0, 0, 520, n_vertices=400)),
        ]
    rows += [
        (
            "Wide",
            "lease",
            30.0,
            "POLYGON((-180 -30, 180 -30, 180 0, -180 0, -180 -30))",
        ),
        ("Open", "fuel", 1.0, "POLYGON((-1 -1, 1 -1, 1 1, -1 1))"),
        ("Tight", "fuel", 1.0, "POLYGON((-1 -1,1 -1,1 1,-1 -1))"),
        ("Empty", "load", 1.0, "POLYGON EMPTY"),
        ("None", "dump", None, None),
    ]
    return [(index * 7 % 23, *row) for index, row in enumerate(rows)]


def _generate_roads() -> list[tuple]:
    """Generate roads for each site: segments of the machines' circular route, one duplicated, and a crossing road."""

    def make_linestring(site: tuple, vertices: list[tuple]) -> str:
        return f"LINESTRING({', '.join('{} {}'.format(*_offset_coordinates(site, *vertex)) for vertex in vertices)})"

    def make_arc(first: int, last: int) -> list[tuple]:
        return [
            (415 * math.cos(step / 2), 415 * math.sin(step / 2))
            for step in range(first, last + 1)
        ]

    shapes = [
        make_arc(0, 4),
        make_arc(0, 4)[::-1],
        make_arc(4, 4) + make_arc(4, 9),
        [(-900, 30), (900, 30)],
        make_arc(11, 11) * 2,
    ]
    lines = [make_linestring(site, vertices) for site in SITES for vertices in shapes]
    lines += [
        None,
        "LINESTRING EMPTY",
        "LINESTRING(1 1)",
        "LINESTRING(0 0,1 1)",
        "LINESTRING(0 0, 1 91)",
    ]
    return [
        (index * 7 % 23, "Site", [True, False, None][index % 3], wkt)
        for index, wkt in enumerate(lines)
    ]


def write(folder, seed: int = 1) -> None:
    rng = random.Random(seed)
    log = _log(rng)
    write_tables(
        folder,
        iot_log=log,
        gps_messages=_generate_messages(rng),
        equipment=[
            {"id": rng.choice([*MACHINES[:9], 98, None])} | _entry(rng)
            for _ in range(40)
        ]
        * 2,
        equipment_updates=_generate_updates(rng),
        theft_reviews=[
            (
                index,
                rng.choice(log)["log_id"],
                timestamp_at(6 * DAY + index % 3),
                rng.choice([True, False, None]),
            )
            for index in range(1500)
        ],
        work_zones=_zones(),
        road_surveys=_generate_roads(),
    )
