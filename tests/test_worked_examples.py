"""Test each query on small boundary-case inputs against hand-calculated expected results.

Times are seconds after 8 January 2024, 00:00 UTC, and positions are metres north of the equator at 10 degrees east.
"""

import datetime as dt
import math
from typing import NamedTuple

import pytest

from haulsight.queries.catalog import QUERIES
from tests.building import (
    DEGREES_PER_METRE,
    START,
    timestamp_at,
    make_log_row,
    make_message,
    collect_sorted_tuples,
    write_tables,
)
from tests.comparing import STATEMENTS

DAY = 86_400
JAN_8, JAN_9, JAN_12 = (dt.date(2024, 1, day) for day in (8, 9, 12))
Y2020 = dt.date(2020, 1, 1)


class Example(NamedTuple):
    tables: dict
    columns: str
    rows: list[tuple]


def make_position_rows(*fixes: tuple, first: int = 0, **overrides) -> list[dict]:
    """Build log rows from ``(seconds, metres)`` or ``(seconds, metres, fuel_level)`` tuples."""
    indexed_fixes = enumerate(fixes, first)
    return [
        make_log_row(n, time, *level, north_metres=north, **overrides)
        for n, (time, north, *level) in indexed_fixes
    ]


def make_fuel_rows(*readings: tuple, first: int = 0, **overrides) -> list[dict]:
    """Build log rows from ``(seconds, fuel_level)`` tuples."""
    return [
        make_log_row(n, time, level, **overrides)
        for n, (time, level) in enumerate(readings, first)
    ]


def make_messages(*readings: tuple, first: int = 0, **overrides) -> list[dict]:
    """Build messages from ``(publish_time, event_time, fuel_level[, metres])`` tuples."""
    return [
        make_message(
            n,
            publish_time,
            event_time,
            level,
            x=sum(north) * DEGREES_PER_METRE,
            **overrides,
        )
        for n, (publish_time, event_time, level, *north) in enumerate(readings, first)
    ]


def make_zone(
    zone_id: int,
    kind: str,
    south: float,
    north: float,
    speed_limit: float | None = None,
) -> tuple:
    vertices = [
        (9.999, south),
        (10.001, south),
        (10.001, north),
        (9.999, north),
        (9.999, south),
    ]
    return (
        zone_id,
        "Pit",
        kind,
        speed_limit,
        f"POLYGON(({', '.join(f'{lon} {lat * DEGREES_PER_METRE}' for lon, lat in vertices)}))",
    )


def make_linestring(*vertices: tuple) -> str:
    """Build a WKT linestring from ``(metres east, metres north)`` vertices."""
    return f"LINESTRING({', '.join(f'{10 + east * DEGREES_PER_METRE} {north * DEGREES_PER_METRE}' for east, north in vertices)})"


def drop(first: int, north: float, seconds: int = 1_000, **overrides) -> list[dict]:
    return make_position_rows(
        (seconds - 1, north, 90.0), (seconds, north, 60.0), first=first, **overrides
    )


GRADER = [(1, "Grader", "Oxhaul", 2020)]
CHANGES = [
    (1, 1, timestamp_at(3_600), False, "Dozer", None, 2020),
    (2, 1, timestamp_at(3_600), False, "Loader", None, 2020),
    (3, 1, timestamp_at(4_000), False, "Loader", None, 2020),
    (4, 1, timestamp_at(7_201), True, None, None, None),
]
EQUIPMENT_TABLES = {"equipment": GRADER, "equipment_updates": CHANGES * 2}
# A fuel change of exactly -10 does not count as theft.
FUEL_LEVEL_ROWS = make_fuel_rows((0, 90.0), (15, 80.0), (30, 69.5))
MALFORMED_MESSAGE = {"message_id": 9, "publish_time": timestamp_at(59), "payload": b"{"}
MESSAGES = [
    *make_messages((0, 0, 90.0), (15, 15, 80.0), (30, 30, 69.5, 615)),
    MALFORMED_MESSAGE,
]
# Speeds of 39 and 41 m/s, and a duplicate reading.
SPEEDING_ROWS = make_position_rows((0, 0), (10, 390), (20, 800), (20, 800))
# The last row has an event time between the other two but is loaded a day late.
LATE_ARRIVAL_ROWS = [
    *make_position_rows((0, 0), (20, 1_000)),
    make_log_row(2, 10, north_metres=990, loaded_at=timestamp_at(DAY)),
]
WORK_SESSION_ROWS = make_position_rows(
    (DAY - 300, 0), (DAY, 600), (DAY + 301, 900), (DAY + 401, 949), (DAY + 402, 1_050)
)
# Machine 1 burns 6 units per hour plus 1 per kilometre, then has a theft. Machine 2 burns exactly 10 units.
FUEL_CONSUMPTION_ROWS = make_position_rows(
    (0, 0, 90.0),
    (300, 0, 89.5),
    (600, 2_000, 87.0),
    (900, 2_000, 76.0),
    type="A",
    brand="X",
)
FUEL_CONSUMPTION_ROWS += make_position_rows(
    (0, 0, 90.0), (300, 1_000, 80.0), first=10, id=2, type="B", brand="X"
)
HAUL_TABLES = {
    "iot_log": make_position_rows(
        (0, 0, 60.0), (9, 0, 59.0), (3_609, 1_000, 55.0), (3_700, 0), (7_301, 1_000)
    ),
    "work_zones": [make_zone(1, "load", -10, 10), make_zone(2, "dump", 990, 1_010)],
}
WITNESS_CANDIDATE_ROWS = make_position_rows(
    (700, 199), (699, 1), (1_300, 5), (999, 201), first=2
)
FUEL_BAY_ZONES = [make_zone(5, "fuel", -10, 10)]

EXAMPLES = {
    "telemetry_stream_job": Example(
        {"gps_messages": MESSAGES},
        "sink message_id fuel_diff",
        [
            ("fuel_theft", 2, -10.5),
            *(("iot_log", n, None) for n in range(3)),
            ("quarantine", 9, None),
        ],
    ),
    "messages_to_daily_alerts": Example(
        {"gps_messages": MESSAGES * 2, "equipment": GRADER},
        "kind message_id type value",
        [("fuel_theft", 2, "Grader", -10.5), ("speeding", 2, "Grader", 41)],
    ),
    "stream_enrich_to_log": Example(
        {
            "gps_messages": MESSAGES[:1] * 2
            + make_messages((1, 1, 5.0), first=1, id=2),
            "equipment": GRADER,
        },
        "message_id location type year",
        [(0, "POINT(10.0 0.0)", "Grader", Y2020)] * 2
        + [(1, "POINT(10.0 0.0)", None, None)],
    ),
    "stream_log_compaction": Example(
        {
            "gps_messages": make_messages(
                (0, 0, 1.0), (DAY - 0.5, 1, 1.0), (DAY, 2, 1.0)
            )
        },
        "message_id load_day",
        [(0, JAN_8), (1, JAN_8), (2, JAN_9)],
    ),
    "topic_replay_job": Example(
        {
            "iot_log": [
                *make_fuel_rows((10, 90.0), (30, 89.0), (31, None)),
                make_log_row(3, 0, 100.0, loaded_at=timestamp_at(20)),
            ]
        },
        "log_id record_key portion fuel_diff",
        [(0, "1", 1, None), (1, "1", 1, -11), (3, "1", 1, -10)],
    ),
    "stream_enrich_hourly_refresh": Example(
        EQUIPMENT_TABLES
        | {
            "gps_messages": make_messages(
                (3_599, 0, 1.0), (3_600, 0, 1.0), (10_799, 0, 1.0), (10_800, 0, 1.0)
            )
        },
        "snapshot_at type",
        [(0, "Grader"), (3_600, "Loader"), (7_200, "Loader"), (10_800, None)],
    ),
    "stream_fuel_theft_alerts": Example(
        {"gps_messages": MESSAGES * 2 + make_messages((31, 29, 80.5), first=3)},
        "message_id fuel_diff",
        [(2, -10.5), (3, -11)],
    ),
    "stream_fuel_theft_warm_start": Example(
        {
            "gps_messages": MESSAGES,
            "iot_log": make_fuel_rows((-30, 100.5), (-15, math.nan)),
        },
        "message_id fuel_diff from_log",
        [(0, -10.5, True), (2, -10.5, False)],
    ),
    "stream_fuel_theft_event_time": Example(
        {
            "gps_messages": make_messages(
                (20, 20, 50.0), (610, 10, 90.0), (615.5, 15, 55.0), (616, 617, 0.0)
            )
        },
        "message_id fuel_diff",
        [(0, -40)],
    ),
    "stream_restart_fuel_changes": Example(
        {"gps_messages": make_messages((8.5 * DAY - 1, 0, 9.0), (8.5 * DAY, 1, 7.0))},
        "message_id run fuel_diff",
        [(0, 1, None), (1, 2, -2)],
    ),
    "stream_speeding_alerts": Example(
        {
            "gps_messages": [
                make_message(n, 9, n, y=lon)
                for n, lon in enumerate([179.9999, -179.9999, -179.9989])
            ]
        },
        "message_id speed",
        [(2, 111.1951)],
    ),
    "stream_theft_then_speeding": Example(
        {
            "gps_messages": make_messages((0, 0, 90.0), (1, 1, 70.0), (2, 2, 50.0))
            + make_messages((1_801, 1_801, 50.0), (1_802, 1_802, 50.0, 45), first=3),
        },
        "theft_message_id speeding_message_id speed",
        [(2, 4, 45)],
    ),
    "stream_zone_crossings": Example(
        {
            "gps_messages": make_messages(
                (5, 5, 1.0),
                (6, 4, 1.0, 50),
                (7, 7, 1.0, 10),
                (8, 8, 1.0, 11),
                (9, 9, 1.0),
            ),
            "work_zones": FUEL_BAY_ZONES,
        },
        "message_id direction",
        [(3, "exit"), (4, "enter")],
    ),
    "stream_deduplicate": Example(
        {
            "gps_messages": make_messages(
                (5, 0, 50.0), (4, 0, 50), (6, 0, 49.0), (3 * DAY, 0, 49.0)
            )
            * 2,
        },
        "message_id",
        [(1,), (2,)],
    ),
    "stream_latest_status": Example(
        {"gps_messages": make_messages((10, 10, 3.0), (11, 5, 2.0), (12, 13, 1.0))},
        "message_id fuel_level",
        [(0, 3)],
    ),
    "stream_silence_alerts": Example(
        {
            "gps_messages": make_messages((0, 0, 1.0), (1_800, 0, 1.0), (3_601, 0, 1.0))
            + make_messages((5_401, 0, 1.0), first=3, id=2)
        },
        "message_id last_heard alert_at",
        [(1, 1_800, 3_600)],
    ),
    "stream_windows_30s": Example(
        {
            "gps_messages": make_messages((DAY, 0, 9.0), (29, 29, 5.0), (30, 30, 7.0))
            + make_messages((29, 29, 5.0), first=1)
        },
        "window_start window_end readings min_fuel max_fuel last_fuel",
        [(0, 30, 3, 5, 9, 5), (30, 60, 1, 7, 7, 7)],
    ),
    "stream_low_fuel_sliding": Example(
        {
            "gps_messages": make_messages(
                (0, 60, 29.0), (1, 61, 9.0), (2, 62, 9.0), (3, 299, 9.0), (4, 300, 30.0)
            )
        },
        "window_start messages max_fuel",
        [(0, 4, 29)],
    ),
    "stream_work_sessions": Example(
        {
            "gps_messages": make_messages(
                (0, 0, 9.0), (1, 600, 8.0), (2, 901, 7.0), (DAY, 300, 6.0)
            )
            * 2
        },
        "started_at ended_at messages min_fuel",
        [(0, 600, 3, 6), (901, 901, 1, 7)],
    ),
    "stream_flow_metrics": Example(
        {
            "gps_messages": [
                MALFORMED_MESSAGE,
                MALFORMED_MESSAGE,
                *make_messages((59.9, 50, 1.0), (60, 65, 1.0)),
            ]
        },
        "minute_start deliveries messages rejected max_delay_seconds",
        [(0, 3, 2, 2, 9), (60, 1, 1, 0, -5)],
    ),
    "step_speeds": Example(
        {"iot_log": SPEEDING_ROWS},
        "log_id previous_log_id seconds metres speed",
        [
            (0, None, None, None, None),
            (1, 0, 10, 390, 39),
            (2, 1, 10, 410, 41),
            (3, 2, 0, 0, None),
        ],
    ),
    "speeding_backfill": Example({"iot_log": SPEEDING_ROWS}, "log_id speed", [(2, 41)]),
    "daily_speeding_load": Example(
        {
            "iot_log": LATE_ARRIVAL_ROWS
            + make_position_rows((DAY + 1, 5_000_000), (DAY + 2, 5_000_060), first=3)
        },
        "log_id run_day high_watermark speed",
        [(1, JAN_8, None, 50), (4, JAN_9, 20, 60)],
    ),
    "speeding_load_audit": Example(
        {"iot_log": LATE_ARRIVAL_ROWS},
        "log_id finding speed",
        [(1, "spurious", 50), (2, "missed", 99)],
    ),
    "speeding_late_row_upsert": Example(
        {"iot_log": LATE_ARRIVAL_ROWS},
        "run_day log_id action speed",
        [
            (JAN_8, 1, "insert", 50),
            (JAN_9, 1, "delete", None),
            (JAN_9, 2, "insert", 99),
        ],
    ),
    "speeding_episodes": Example(
        {
            "iot_log": make_position_rows(
                (0, 0), (1, 50), (60, 50), (61, 110), (121, 110), (122, 155)
            )
        },
        "started_at ended_at alerts top_speed",
        [(1, 61, 2, 60), (122, 122, 1, 45)],
    ),
    "speeding_ranking": Example(
        {
            "iot_log": [
                row
                for n in range(11)
                for row in make_position_rows(
                    (0, 0), (1, 50), (2, 50 + 9 * n), first=3 * n, id=n
                )
            ]
        },
        "place id alerts share",
        [
            (rank, n, 1 + (n > 4), (1 + (n > 4)) / 17)
            for rank, n in enumerate([5, 6, 7, 8, 9, 10, 0, 1, 2, 3], 1)
        ],
    ),
    "speeding_causes": Example(
        {"iot_log": make_position_rows((0, 0), (15, 450), (17, 900), (45, 1_350))},
        "log_id speed cause",
        [(2, 225, "clock")],
    ),
    "position_spikes": Example(
        {
            "iot_log": make_position_rows(
                (0, 0), (10, 1_000), (20, 100), (30, 100), (40, 600), (50, 1_100)
            )
        },
        "log_id speed_in speed_out speed_past",
        [(1, 100, 90, 5)],
    ),
    "fuel_theft_backfill": Example(
        {"iot_log": FUEL_LEVEL_ROWS}, "log_id fuel_diff", [(2, -10.5)]
    ),
    "daily_fuel_diff_load": Example(
        {"iot_log": make_fuel_rows((DAY - 1, 90.0), (DAY, 80.0), (DAY + 1, 77.0))},
        "run_day log_id fuel_diff",
        [(JAN_8, 0, None), (JAN_9, 1, None), (JAN_9, 2, 3)],
    ),
    "fuel_theft_daily_carry_over": Example(
        {
            "iot_log": make_fuel_rows(
                (DAY - 1, 90.0), (DAY, 70.0), (DAY + 1, 60.0), (DAY + 2, 49.0)
            )
        },
        "log_id run_day fuel_diff carried",
        [(1, JAN_9, -20, True), (3, JAN_9, -11, False)],
    ),
    "theft_persistence_check": Example(
        {
            "iot_log": make_fuel_rows(
                (0, 90.0),
                (1, 60.0),
                (121, 80.0),
                (122, 50.0),
                (242, 69.0),
                (243, 80.0),
                (900, 9.0),
            )
        },
        "log_id followers best_level verdict",
        [(1, 1, 80, "recovered"), (3, 1, 69, "lasting"), (6, 0, None, "unknown")],
    ),
    "theft_circumstances": Example(
        {"iot_log": make_fuel_rows((0, 90.0), (300, 70.0), (601, 40.0))},
        "after_silence left_out alerts fuel_lost",
        [(None, grouping_id, 2, 50) for grouping_id in (1, 3, 5, 7)]
        + [
            (after_gap, grouping_id, 1, lost)
            for after_gap, lost in ((False, 20), (True, 30))
            for grouping_id in (0, 2, 4, 6)
        ],
    ),
    "theft_order_audit": Example(
        {"gps_messages": make_messages((30, 10, 90.0), (31, 0, 100.0), (32, 20, 89.0))},
        "message_id arrival_diff event_diff verdict",
        [(2, -11, -1, "arrival_only")],
    ),
    "fleet_alert_scorecard": Example(
        {
            "iot_log": FUEL_LEVEL_ROWS
            + make_position_rows((0, 0), (10, 410), first=5, id=2),
            "equipment": GRADER,
        },
        "id type readings thefts fuel_lost speedings top_speed",
        [(1, "Grader", 3, 1, 10.5, 0, 0), (2, None, 2, 0, 0, 1, 41)],
    ),
    "theft_threshold_backtest": Example(
        {
            "iot_log": FUEL_LEVEL_ROWS,
            "theft_reviews": [
                (1, 1, timestamp_at(9), True),
                (2, 2, timestamp_at(9), True),
                (3, 2, timestamp_at(10), False),
            ],
        },
        "threshold alerts thefts precision recall",
        [(-threshold, 0, 0, None, 0) for threshold in (50, 40, 30, 25, 20, 15)]
        + [(-10, 1, 0, 0, 0), (-5, 2, 1, 0.5, 1)],
    ),
    "message_quarantine": Example(
        {
            "gps_messages": [
                MALFORMED_MESSAGE,
                MALFORMED_MESSAGE,
                make_message(1, 0, 0, x=90),
                make_message(2, 0, 0, x=90.1),
                make_message(3, 0, 0, id="1"),
            ]
        },
        "message_id reason deliveries",
        [(2, "out_of_range", 1), (3, "wrong_type", 1), (9, "not_json_object", 2)],
    ),
    "payload_schema_drift": Example(
        {
            "gps_messages": [
                (1, timestamp_at(1), b'{"x": 1, "x": 1.0, "X": {"y": 1}}'),
                (2, timestamp_at(2), b'{"x": 1e2}'),
                MALFORMED_MESSAGE,
            ]
            * 2
        },
        "member json_type messages first_seen last_seen declared",
        [("X", "object", 1, 1, 1, False), ("x", "number", 2, 1, 2, True)],
    ),
    "replay_message_files": Example(
        {"gps_messages": [MALFORMED_MESSAGE, *make_messages((DAY, 61, 1.0)) * 2]},
        "publish_day deliveries timestamp_text",
        [(JAN_9, 2, "2024-01-08T00:01:01")],
    ),
    "log_merge_messages": Example(
        {
            "iot_log": FUEL_LEVEL_ROWS[:1],
            "gps_messages": make_messages((0, 0, 90.0), (2, 0, 89.0), (1, 0, 89.0)),
            "equipment": GRADER,
        },
        "source source_id type",
        [("log", 0, None), ("message", 2, "Grader")],
    ),
    "log_deduplicate": Example(
        {
            "iot_log": [
                make_log_row(0, 0, math.nan, loaded_at=timestamp_at(5)),
                make_log_row(1, 0, math.nan, type="A"),
                make_log_row(2, 0, None),
            ]
        },
        "log_id copies",
        [(1, 2), (2, 1)],
    ),
    "log_reenrich": Example(
        {
            "iot_log": [
                make_log_row(
                    n, 0, type=["Grader", "grader"][n], brand="Oxhaul", year=Y2020
                )
                for n in (0, 1)
            ],
            "equipment": GRADER,
        },
        "log_id old_type type",
        [(1, "grader", "Grader")],
    ),
    "log_retention_rollup": Example(
        {
            "iot_log": make_fuel_rows(
                (4 * DAY - 3_600, 100.0),
                (4 * DAY - 2, 0.0),
                (4 * DAY - 1, 255.0),
                (4 * DAY, 9.0),
            )
        },
        "hour_start readings min_fuel max_fuel mean_fuel",
        [(4 * DAY - 3_600, 3, 0, 100, 50)],
    ),
    "warehouse_named_tables": Example(
        {
            "iot_log": make_fuel_rows((0, 90.0), (20, 75.0))
            + make_fuel_rows(
                (10, 82.0), (4 * DAY, 5.0), first=2, loaded_at=timestamp_at(4 * DAY)
            ),
        },
        "refresh table_name day row_count max_log_id",
        [
            (1, "fuel_theft", JAN_8, 1, 1),
            (1, "iot_log", JAN_8, 2, 1),
            (2, "fuel_theft", JAN_12, 1, 3),
            (2, "iot_log", JAN_8, 3, 2),
            (2, "iot_log", JAN_12, 1, 3),
        ],
    ),
    "retired_machine_archive": Example(
        EQUIPMENT_TABLES
        | {
            "iot_log": FUEL_LEVEL_ROWS,
            "gps_messages": MESSAGES,
            "theft_reviews": [(1, 2, timestamp_at(0)), (2, 7, timestamp_at(0))],
        },
        "table_name id retired_at live_rows archived_rows",
        [
            ("gps_messages", None, None, 1, 0),
            ("gps_messages", 1, 7_201, 0, 3),
            ("iot_log", 1, 7_201, 0, 3),
            ("theft_reviews", None, None, 1, 0),
            ("theft_reviews", 1, 7_201, 0, 1),
        ],
    ),
    "log_quality_report": Example(
        {
            "iot_log": [
                make_log_row(n, 5, 100 + n / 2, loaded_at=timestamp_at(time))
                for n, time in enumerate([3_605, 3_605.5, 4])
            ]
        },
        "readings machines bad_fuel ahead late same_instant",
        [(3, 1, 2, 1, 1, 2)],
    ),
    "equipment_first_match": Example(
        {
            "equipment": [
                *GRADER * 2,
                (1, None, "A", 1),
                (1, "grader", "A", 1),
                (None, "", "", 1),
                (2, "", "", 20_190),
            ]
        },
        "id type year register_rows variants",
        [(1, "Grader", Y2020, 4, 3), (2, "", None, 1, 1)],
    ),
    "equipment_upsert": Example(
        {
            "equipment": [*GRADER, (2, "A", None, 0)],
            "equipment_updates": [
                *CHANGES,
                (0, 3, timestamp_at(0), False, "B", None, 1),
            ],
        },
        "id type update_id",
        [(2, "A", None), (3, "B", 0)],
    ),
    "equipment_history": Example(
        EQUIPMENT_TABLES,
        "version valid_from valid_to type",
        [(1, None, 3_600, "Grader"), (2, 3_600, 7_201, "Loader")],
    ),
    "enrich_as_of_reading": Example(
        EQUIPMENT_TABLES
        | {
            "gps_messages": make_messages(
                (DAY, 3_599, 1.0), (DAY, 3_600, 1.0), (0, 7_201, 1.0)
            )
        },
        "timestamp update_id type",
        [(3_599, None, "Grader"), (3_600, 2, "Loader"), (7_201, 4, None)],
    ),
    "register_coverage": Example(
        {
            "equipment": [*GRADER, (2, None, None, None)],
            "gps_messages": MESSAGES * 2,
            "iot_log": [make_log_row(0, 7, id=3)],
        },
        "id log_rows messages last_heard status",
        [
            (1, 0, 3, 30, "reporting"),
            (2, 0, 0, None, "silent"),
            (3, 1, 0, 7, "unregistered"),
        ],
    ),
    # Machine 1 sends one late reading, then a backlog of old readings. Machine 2's clock jumps backwards.
    "tracker_clock_health": Example(
        {
            "iot_log": [
                make_log_row(n, time, loaded_at=timestamp_at(1_000 + n))
                for n, time in enumerate([900, 0, 915, 15, 30, 45])
            ]
            + [
                make_log_row(9 + n, time, id=2, loaded_at=timestamp_at(900 + 15 * n))
                for n, time in enumerate([902, 15, 30, 45])
            ]
        },
        "id ahead most_seconds_ahead backwards",
        [(1, 0, None, 0), (2, 1, 2, 1)],
    ),
    # Machine 2 has only one bad GPS fix, so it is not flagged.
    "shared_tracker_ids": Example(
        {
            "iot_log": make_position_rows(
                *((time, north) for time in (0, 15, 30) for north in (0, 900))
            )
            + make_position_rows((0, 0), (0, 900), (15, 0), first=10, id=2)
        },
        "id contested last_contested_at widest_metres",
        [(1, 3, 30, 900)],
    ),
    "swapped_axis_repairs": Example(
        {
            "iot_log": [
                make_log_row(0, 0),
                make_log_row(1, 1, location="POINT(0.0 10.0)"),
            ],
            "work_zones": [make_zone(1, "lease", -9, 9)],
        },
        "log_id location",
        [(1, "POINT(10.0 0.0)")],
    ),
    "daily_utilization": Example(
        {"iot_log": WORK_SESSION_ROWS},
        "day moving_seconds idle_seconds moving_metres utilization",
        [(JAN_9, 300, 100, 600, 0.75)],
    ),
    "odometer": Example(
        {"iot_log": WORK_SESSION_ROWS},
        "log_id operating_seconds total_metres",
        [(0, 0, 0), (1, 300, 600), (2, 300, 600), (3, 400, 600), (4, 400, 600)],
    ),
    "trips": Example(
        {
            "iot_log": make_position_rows(
                (-10, 0), (0, 50), (120, 50), (130, 150), (251, 150), (261, 170)
            )
        },
        "started_at ended_at moving_steps metres top_speed",
        [(-10, 130, 2, 150, 10), (251, 261, 1, 20, 2)],
    ),
    "idle_periods": Example(
        {
            "iot_log": make_position_rows(
                (0, 0, 9.0), (90, 44), (180, 44, 7.0), (481, 44), (660, 44), (670, 99)
            )
        },
        "started_at ended_at seconds fuel_used",
        [(0, 180, 180, 2)],
    ),
    "reporting_gaps": Example(
        {
            "iot_log": make_position_rows((0, 0), (300, 0, 9.0), (601, 70, 5.0)),
        },
        "silent_from seconds metres fuel_diff",
        [(300, 301, 70, -4)],
    ),
    "track_resample": Example(
        {
            "iot_log": [
                make_log_row(n, n, location=f"POINT({lon} 0)")
                for n, lon in ((0, 179.7), (300, -179.3), (601, 0))
            ]
        },
        "minute_at lon interpolated",
        [
            (60 * n, lon, 0 < n < 5)
            for n, lon in enumerate([179.7, 179.9, -179.9, -179.7, -179.5, -179.3])
        ],
    ),
    "activity_heatmap": Example(
        {
            "iot_log": [
                make_log_row(n, n, id=n or None, location="POINT(-0.001 0.5)")
                for n in range(2)
            ]
        },
        "cells_per_degree cell_x cell_y readings machines last_seen",
        [(1, -1, 0, 2, 1, 1), (16, -1, 8, 2, 1, 1), (256, -1, 128, 2, 1, 1)],
    ),
    "refuel_events": Example(
        {
            "iot_log": make_fuel_rows(
                (0, 10.0),
                (1, 20.0),
                (2, 21.0),
                (3, 22.5),
                (DAY, 31.5),
                (DAY + 1, 255.0),
            )
        },
        "started_at ended_at level_before added",
        [(2, DAY, 21, 10.5)],
    ),
    "daily_fuel_balance": Example(
        {"iot_log": [*FUEL_LEVEL_ROWS, make_log_row(3, DAY, 100.0)]},
        "day opening added burned lost closing",
        [(JAN_8, 90, 0, 10, 10.5, 69.5), (JAN_9, 69.5, 30.5, 0, 0, 100)],
    ),
    "slow_siphon_alerts": Example(
        {
            "iot_log": make_fuel_rows(
                (0, 90.0), (150, 80.0), (300, 79.0), (301, 78.0), (302, 60.0)
            )
        },
        "log_id baseline_at fuel_diff",
        [(2, 0, -11)],
    ),
    "stuck_fuel_gauges": Example(
        {
            "iot_log": make_fuel_rows(
                (0, 7.0),
                (300, 7.0),
                (400, 255.0),
                (600, 7.0),
                (901, 7.0),
                (1_201, 7.0),
                (1_500, 7.0),
            )
        },
        "started_at ended_at readings",
        [(0, 600, 3)],
    ),
    "fuel_level_smoothing": Example(
        {
            "iot_log": make_fuel_rows(
                (0, 50.0), (60, 60.0), (61, 70.5), (361, 60.5), (662, 9.0)
            )
        },
        "log_id smoothed",
        [(0, 50), (1, 60 - 10 / math.e), (2, 70.5), (3, 60.5 + 10 / math.e**5), (4, 9)],
    ),
    "fuel_efficiency_rollup": Example(
        {"iot_log": FUEL_CONSUMPTION_ROWS},
        "level type burn burn_per_hour burn_per_km",
        [
            ("brand", "A", 3, 18, 1.5),
            ("brand", "B", 10, 120, 10),
            ("fleet", None, 13, 52, 13 / 3),
            ("type", "A", 3, 18, 1.5),
            ("type", "B", 10, 120, 10),
        ],
    ),
    "fuel_burn_outliers": Example(
        {
            "iot_log": [
                row
                for n in (1, 3, 5, 7)
                for row in make_fuel_rows((0, 9.0), (300, 9.0 - n), first=n, id=n)
            ]
        },
        "id burn_per_hour type_median outlier",
        [(1, 12, 48, False), (3, 36, 48, False), (5, 60, 48, False), (7, 84, 48, True)],
    ),
    "fuel_range_estimate": Example(
        {"iot_log": FUEL_CONSUMPTION_ROWS},
        "id fuel_level hours_left",
        [(1, 76, 76 / 18), (2, 80, 80 / 120)],
    ),
    "fuel_burn_model": Example(
        {"iot_log": FUEL_CONSUMPTION_ROWS},
        "type step_count per_hour per_km",
        [("A", 2, 6, 1), ("B", 1, None, None)],
    ),
    "unexplained_fuel_use": Example(
        {"iot_log": FUEL_CONSUMPTION_ROWS},
        "id burn expected_burn unexplained",
        [(1, 3, 3, 0), (2, 10, None, None)],
    ),
    "zone_visits": Example(
        {
            "iot_log": make_position_rows(
                (0, 0), (300, 10), (601, 0), (602, 11), (603, 0)
            ),
            "work_zones": FUEL_BAY_ZONES,
        },
        "entered_at last_seen_at seconds readings",
        [(0, 300, 300, 2), (601, 601, 0, 1), (603, 603, 0, 1)],
    ),
    "zone_speed_violations": Example(
        {
            "iot_log": SPEEDING_ROWS,
            "work_zones": [
                make_zone(1, "lease", 0, 900, 42),
                make_zone(3, "road", 300, 400, 5),
                make_zone(2, "road", 0, 400, 5),
            ],
        },
        "log_id zone_id speed_limit",
        [(1, 2, 5)],
    ),
    "haul_legs": Example(
        HAUL_TABLES,
        "left_at arrived_at load_zone_id dump_zone_id fuel_used",
        [(9, 3_609, 1, 2, 4)],
    ),
    "site_daily_production": Example(
        HAUL_TABLES,
        "site day loads mean_leg_seconds mean_leg_fuel",
        [("Pit", JAN_8, 1, 3_600, 4)],
    ),
    "zone_hourly_occupancy": Example(
        {
            "iot_log": make_position_rows((0, 0), (59, 0), (3_599, 0), (3_600, 0))
            + make_position_rows((9, 0), first=9, id=2),
            "work_zones": FUEL_BAY_ZONES,
        },
        "hour_start busy_minutes machine_minutes peak_machines",
        [(0, 2, 3, 2), (3_600, 1, 1, 1)],
    ),
    # Each grid cell spans 434 metres north to south.
    "travel_time_to_fuel": Example(
        {
            "iot_log": make_position_rows(
                (0, 1_400), (301, 1_000), (601, 500), (621, 0)
            ),
            "work_zones": FUEL_BAY_ZONES,
        },
        "cell_y seconds",
        [(0, 0), (1, 20), (2, 320), (3, None)],
    ),
    "close_encounters": Example(
        {
            "iot_log": [
                make_log_row(n, time, id=n, location=f"POINT({lon} 0)")
                for n, (time, lon) in enumerate(
                    [(0, 179.9999), (29, -179.9999), (30, 179.9999), (5, 179.9996)]
                )
            ]
        },
        "id window_start neighbours nearest_metres",
        [(0, 0, 1, 22.23902), (1, 0, 1, 22.23902)],
    ),
    "theft_witnesses": Example(
        {
            "iot_log": drop(0, 0)
            + [row | {"id": row["log_id"]} for row in WITNESS_CANDIDATE_ROWS]
        },
        "place witness_id metres",
        [(1, 4, 5), (2, 2, 199)],
    ),
    "theft_nearest_fuel_bay": Example(
        {
            "iot_log": drop(0, 700_000),
            "work_zones": [
                *FUEL_BAY_ZONES,
                make_zone(4, "fuel", -10, 10),
                make_zone(1, "load", 699_000, 701_000),
            ],
        },
        "log_id zone_id metres",
        [(1, 4, 700_000)],
    ),
    "theft_hotspot_clusters": Example(
        {
            "iot_log": [
                row
                for n, north in enumerate([0, 99, 198, 299])
                for row in drop(2 * n, north, id=n)
            ]
        },
        "log_id hotspot_id hotspot_alerts",
        [(1, 1, 3), (3, 1, 3), (5, 1, 3), (7, 7, 1)],
    ),
    # Cases: a refuel ending just outside the bay, a gauge dip, a rise across a reporting gap, and an unexplained rise.
    "refuel_locations": Example(
        {
            "iot_log": make_position_rows(
                (0, 0, 20.0),
                (15, 50, 60.0),
                (30, 99, 30.0),
                (45, 99, 60.0),
                (60, 99, 59.0),
            )
            + make_position_rows(
                (361, 99, 75.0), (375, 99, 74.0), (675, 99, 90.0), first=5
            ),
            "work_zones": FUEL_BAY_ZONES,
        },
        "ended_at zone_id dip_recovery at_bay",
        [
            (15, 5, False, True),
            (45, None, True, None),
            (361, None, False, None),
            (675, None, False, False),
        ],
    ),
    # Road 2 duplicates road 1 in reverse. Road 3 is a single 400 km arc.
    "road_traffic": Example(
        {
            "iot_log": make_position_rows(
                (0, 0), (300, 900), (310, 1_006), (320, 1_008), (999, 300_000)
            ),
            "road_surveys": [
                (1, "Pit", True, make_linestring((24, -9), (24, -9), (24, 1_000))),
                (2, "Pit", None, make_linestring((24, 1_000), (24, -9))),
                (3, "Far", False, make_linestring((0, 100_000), (0, 500_000))),
                (4, "Pit", False, make_linestring((0, 0))),
                (5, "Sea", False, "LINESTRING(179.999 0, -179.999 0)"),
            ],
        },
        "road_id length_metres readings machines driven_metres mean_speed",
        [
            (1, 1_009, 3, 1, 1_006, 1_006 / 310),
            (2, 1_009, 0, 0, 0, None),
            (3, 400_000, 1, 1, 0, None),
            (5, 222.3902, 0, 0, 0, None),
        ],
    ),
}


def test_every_query_with_an_exact_result_has_an_example():
    assert set(STATEMENTS) <= set(EXAMPLES)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path_factory, side_by_side, name):
    def normalize_value(value):
        if isinstance(value, dt.datetime):
            return (value - START).total_seconds()
        return (
            pytest.approx(value, rel=1e-6, abs=1e-6)
            if isinstance(value, float)
            else value
        )

    def check_example(name: str) -> None:
        tables, columns, expected = EXAMPLES[name]
        result_df = QUERIES[name](
            spark, write_tables(tmp_path_factory.mktemp(name), **tables)
        )
        actual = [
            tuple(map(normalize_value, row))
            for row in collect_sorted_tuples(result_df, *columns.split())
        ]
        assert actual == expected

    side_by_side(check_example)
