"""Tests for the alert rules on hand-written rows, and for repeated, interrupted or skipped daily runs."""

import datetime as dt
import math
import re
import shutil

import pytest

from haulsight.plans import fuel_theft, movement, speeding
from haulsight.plans.daily import list_load_days
from haulsight.plans.fuel_loads import FuelDiffLoad, TheftCarryOver
from haulsight.plans.speeding_loads import (
    HighWatermarkLoad,
    LateRowUpsert,
    audit_speeding_alerts,
)
from haulsight.sources.inputs import InputTables
from tests.building import (
    timestamp_at,
    make_df,
    make_log_row,
    make_message,
    collect_sorted_tuples,
    write_tables,
)
from tests.comparing import assert_matches_sql

DAY = 86_400
FIRST_DAY = dt.date(2024, 1, 8)

JOBS = {
    "daily_speeding_load": (HighWatermarkLoad, lambda job: job.speeding.read()),
    "speeding_late_row_upsert": (
        LateRowUpsert,
        lambda job: job.changes.read().drop("location"),
    ),
    "daily_fuel_diff_load": (FuelDiffLoad, lambda job: job.fuel_diffs.read()),
    "fuel_theft_daily_carry_over": (TheftCarryOver, lambda job: job.fuel_theft.read()),
}


def test_theft_requires_drop_exceeding_threshold_between_finite_levels(spark, tmp_path):
    levels = [50.0, 40.0, 29.5, math.nan, 5.0, math.inf, 70.0, None, 10.0, -5.0]
    log = make_df(
        spark,
        "iot_log",
        [make_log_row(index, index, level) for index, level in enumerate(levels)],
    )
    assert collect_sorted_tuples(
        fuel_theft.backfill(log, tmp_path), "log_id", "fuel_diff"
    ) == [(2, -10.5), (9, -15.0)]
    assert collect_sorted_tuples(
        fuel_theft.backfill(log, tmp_path, threshold=-12), "log_id"
    ) == [(9,)]


def test_speed_requires_one_second_gap_and_two_valid_positions(spark, tmp_path):
    rows = [
        make_log_row(1, 0),
        make_log_row(2, 0.5, north_metres=900),
        make_log_row(3, 10.5, north_metres=1_400),
        make_log_row(4, 20, location="POINT EMPTY"),
        make_log_row(5, 30, location="POINT(179.9999 0)"),
        make_log_row(6, 40, location="POINT(-179.9999 0)"),
    ]
    log = make_df(spark, "iot_log", rows)
    speeds = [
        speed
        for _, speed in collect_sorted_tuples(
            speeding.step_speeds(log), "log_id", "speed"
        )
    ]
    assert speeds == [
        None,
        None,
        pytest.approx(50, rel=1e-4),
        None,
        None,
        pytest.approx(2.2239, rel=1e-4),
    ]
    assert collect_sorted_tuples(speeding.backfill(log, tmp_path), "log_id") == [(3,)]
    assert collect_sorted_tuples(
        speeding.backfill(log, tmp_path, threshold=2), "log_id"
    ) == [(3,), (6,)]


def test_out_of_order_message_causes_false_alert_in_arrival_order(spark):
    arrivals = [
        make_message(1, 30, 10, 90.0),
        make_message(2, 31, 0, 100.0),
        make_message(3, 32, 20, 89.0),
    ]
    messages = make_df(spark, "gps_messages", arrivals)
    actual = collect_sorted_tuples(
        fuel_theft.audit_arrival_order(messages),
        "message_id",
        "arrival_diff",
        "event_diff",
        "verdict",
    )
    assert actual == [(3, -11.0, -1.0, "arrival_only")]


def test_classifies_each_speeding_cause(spark):
    track = [
        (0, 0),
        (15, 5_000),
        (30, 100),
        (31, 200),
        (60, 300),
        (75, 400),
        (90, 1_200),
        (105, 9_000),
    ]
    log = make_df(
        spark,
        "iot_log",
        [
            make_log_row(n, time, north_metres=metres)
            for n, (time, metres) in enumerate(track)
        ],
    )
    causes = collect_sorted_tuples(movement.speeding_causes(log), "log_id", "cause")
    assert causes == [
        (1, "spike"),
        (2, "spike"),
        (3, "clock"),
        (6, "driving"),
        (7, "jump"),
    ]


def test_steady_speeding_is_classified_as_driving_regardless_of_reporting_interval(
    spark,
):
    readings = [
        (interval, index * interval) for interval in (1, 5, 10) for index in range(30)
    ]
    rows = [
        make_log_row(n, time, north_metres=50 * time, id=machine)
        for n, (machine, time) in enumerate(readings)
    ]
    assert (
        collect_sorted_tuples(
            movement.speeding_causes(make_df(spark, "iot_log", rows)), "cause"
        )
        == [("driving",)] * 87
    )


def test_every_stored_alert_is_assigned_a_cause(spark, rough_dir, tmp_path):
    log = InputTables(spark, rough_dir).log()
    assert collect_sorted_tuples(
        movement.speeding_causes(log), "log_id"
    ) == collect_sorted_tuples(speeding.backfill(log, tmp_path), "log_id")


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_redelivered_rows_are_preserved_regardless_of_log_size(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    rows = [
        make_log_row(1, 0, 90.0),
        *[make_log_row(2, 10, 70.0, 500)] * 400,
        make_log_row(3, 20, 69.0, 600),
    ]
    log = make_df(spark, "iot_log", rows)
    job = FuelDiffLoad(spark, tmp_path)
    steps = collect_sorted_tuples(
        speeding.step_speeds(log), "log_id", "previous_log_id", "seconds"
    )
    assert steps == [(1, None, None), (2, 1, 10), *[(2, 2, 0)] * 399, (3, 2, 10)]
    job.run(log, FIRST_DAY)
    assert collect_sorted_tuples(job.fuel_diffs.read(), "log_id", "fuel_diff") == [
        (1, None),
        *[(2, 0.0)] * 399,
        (2, 20.0),
        (3, 1.0),
    ]
    scorecard = fuel_theft.machine_scorecard(log, make_df(spark, "equipment", []))
    assert collect_sorted_tuples(scorecard, "readings", "thefts", "speedings") == [
        (402, 1, 1)
    ]


def test_late_reading_is_paired_with_adjacent_readings_months_apart(spark, tmp_path):
    gap_seconds = 70 * DAY
    rows = [
        make_log_row(1, -gap_seconds, loaded_at=timestamp_at(0)),
        make_log_row(2, gap_seconds, loaded_at=timestamp_at(0), north_metres=500),
    ]
    rows += [make_log_row(3, 0, north_metres=100_000, loaded_at=timestamp_at(DAY))]
    job = LateRowUpsert(spark, tmp_path, threshold=0.01)
    job.catch_up(make_df(spark, "iot_log", rows))
    assert dict(
        collect_sorted_tuples(job.speeding(), "log_id", "speed")
    ) == pytest.approx({2: 99_500 / gap_seconds, 3: 100_000 / gap_seconds})


def test_high_watermark_load_misses_late_alert(spark, tmp_path):
    on_time_rows = [make_log_row(1, 100), make_log_row(2, 110, north_metres=1_000)]
    late_rows = [
        make_log_row(3, 0, id=2, loaded_at=timestamp_at(DAY)),
        make_log_row(4, 10, id=2, north_metres=990, loaded_at=timestamp_at(DAY)),
    ]
    log = make_df(spark, "iot_log", on_time_rows + late_rows)
    job = HighWatermarkLoad(spark, tmp_path)
    job.catch_up(log)
    assert collect_sorted_tuples(job.speeding.read(), "log_id", "high_watermark") == [
        (2, None)
    ]
    assert collect_sorted_tuples(
        audit_speeding_alerts(log, job.speeding.read()), "log_id", "finding"
    ) == [(4, "missed")]


def test_late_readings_update_and_delete_alerts_after_interrupted_run(spark, tmp_path):
    rows = [
        make_log_row(1, 0),
        make_log_row(2, 20, north_metres=1_000),
        make_log_row(3, 10, north_metres=100, loaded_at=timestamp_at(DAY)),
        make_log_row(4, 15, north_metres=990, loaded_at=timestamp_at(2 * DAY)),
    ]
    log = make_df(spark, "iot_log", rows)
    job = LateRowUpsert(spark, tmp_path)
    days = list_load_days(log)
    for day in days[:2]:
        job.run(log, day)
    shutil.rmtree(next(tmp_path.glob(f"speeding/step={days[1].toordinal()}*")))
    assert job.processed_through() == days[0]
    job.run(log, days[2])
    changes = collect_sorted_tuples(job.changes.read(), "run_day", "log_id", "action")
    assert changes == [
        (days[0], 2, "insert"),
        (days[1], 2, "update"),
        (days[2], 2, "delete"),
        (days[2], 4, "insert"),
    ]
    assert (
        collect_sorted_tuples(job.speeding(), "log_id") == [(4,)]
        and job.processed_through() == days[2]
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_upsert_corrects_alerts_without_reading_stored_alerts(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    rows = [
        make_log_row(1, 0),
        make_log_row(2, 20, north_metres=1_000),
        make_log_row(3, 40, north_metres=2_000),
    ]
    rows += [
        make_log_row(4, 10, north_metres=100, loaded_at=timestamp_at(DAY)),
        make_log_row(5, 30, north_metres=1_990, loaded_at=timestamp_at(DAY)),
    ]
    log = make_df(spark, "iot_log", rows)
    job = LateRowUpsert(spark, tmp_path)
    first_day, second_day = list_load_days(log)
    job.run(log, first_day)
    alert_files = list(tmp_path.glob("speeding*/*/*.parquet"))
    for file in alert_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_text("unreadable")
    job.run(log, second_day)
    changes = collect_sorted_tuples(
        job.changes.read_loads([second_day]), "log_id", "action"
    )
    assert alert_files and changes == [(2, "update"), (3, "delete"), (5, "insert")]


def test_upsert_scans_period_summaries_and_affected_days_once_with_broadcast_join(
    spark, tmp_path, plans_run_by
):
    rows = [
        make_log_row(1, 0),
        make_log_row(2, 20, north_metres=1_000),
        make_log_row(3, 10, north_metres=100, loaded_at=timestamp_at(DAY)),
    ]
    no_auto_broadcast_spark = spark.newSession()
    no_auto_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    log = InputTables(
        no_auto_broadcast_spark, write_tables(tmp_path, iot_log=rows)
    ).log()
    job = LateRowUpsert(no_auto_broadcast_spark, tmp_path / "out")
    first_day, second_day = list_load_days(log)
    job.run(log, first_day)
    plans = plans_run_by(lambda: job.run(log, second_day))
    assert len([plan for plan in plans if re.search("ReadSchema: .*period", plan)]) == 1
    (rescan_plan,) = (
        plan for plan in plans if "LessThan(loaded_at" in plan and "LeftSemi" in plan
    )
    assert "BroadcastHashJoin" in rescan_plan and "hashpartitioning" not in rescan_plan
    assert collect_sorted_tuples(
        job.changes.read_loads([second_day]), "log_id", "action"
    ) == [(2, "update")]


def test_single_reading_is_corrected_without_rescanning_its_day(
    spark, tmp_path, plans_run_by
):
    rows = [
        make_log_row(1, 20, north_metres=1_000),
        make_log_row(2, 10, loaded_at=timestamp_at(DAY)),
    ]
    log = InputTables(spark, write_tables(tmp_path, iot_log=rows)).log()
    job = LateRowUpsert(spark, tmp_path / "out")
    plans = plans_run_by(lambda: job.catch_up(log))
    assert not any(
        "LessThan(loaded_at" in plan and "LeftSemi" in plan for plan in plans
    )
    assert collect_sorted_tuples(job.changes.read(), "log_id", "action") == [
        (1, "insert")
    ]


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_late_readings_adjacent_to_duplicates_and_rows_with_nulls(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    rows = [
        make_log_row(1, -10),
        *[make_log_row(2, 10, north_metres=1_000)] * 2,
        make_log_row(3, 0, id=None),
    ]
    rows += [
        make_log_row(4, 0, timestamp=None),
        make_log_row(5, 0, id=2, location=None),
        make_log_row(6, 10, id=2),
    ]
    rows += [
        make_log_row(7, 30, id=2, location=None),
        make_log_row(8, 20, id=2, north_metres=900, loaded_at=timestamp_at(DAY)),
    ]
    rows += [
        make_log_row(9, 0, north_metres=990, loaded_at=timestamp_at(DAY)),
        make_log_row(10, 0, id=None, loaded_at=timestamp_at(2 * DAY)),
    ]
    job = LateRowUpsert(spark, tmp_path)
    job.catch_up(make_df(spark, "iot_log", rows))
    changes = collect_sorted_tuples(job.changes.read(), "log_id", "action")
    assert changes == [(2, "delete"), (2, "insert"), (8, "insert"), (9, "insert")]
    assert collect_sorted_tuples(job.speeding(), "log_id") == [(8,), (9,)]


def test_rows_with_null_keys_or_outside_load_day_are_quarantined(spark, tmp_path):
    rows = [
        make_log_row(1, 0),
        make_log_row(2, 5, id=None),
        make_log_row(3, 9, timestamp=None),
        make_log_row(4, -9, loaded_at=timestamp_at(9)),
    ]
    job = TheftCarryOver(spark, tmp_path)
    job.run(make_df(spark, "iot_log", rows), FIRST_DAY)
    assert collect_sorted_tuples(job.set_aside.read(), "log_id") == [(2,), (3,), (4,)]


@pytest.mark.parametrize("name", JOBS)
def test_rerun_after_interrupted_or_completed_run_is_idempotent(
    spark, rough_dir, tmp_path_factory, side_by_side, name
):
    def assert_idempotent(name: str) -> None:
        job_class, read_output = JOBS[name]
        log = InputTables(spark, rough_dir).log()
        output_dir = tmp_path_factory.mktemp(name)
        days = list_load_days(log)
        for index, day in enumerate(days):
            existing_partitions = set(output_dir.glob("*/*=*"))
            job_class(spark, output_dir).run(log, day)
            for partition in sorted(
                set(output_dir.glob("*/*=*")) - existing_partitions
            )[index % 2 :: 2]:
                # The upsert records its progress only after these two tables are written.
                if partition.parent.name not in ("speeding_changes", "processed_hours"):
                    shutil.rmtree(partition)
            job_class(spark, output_dir).run(log, day)
        job = job_class(spark, output_dir)
        job.run(log, days[0])
        assert_matches_sql(read_output(job), name, rough_dir)
        assert not list(output_dir.rglob("_staging*"))

    side_by_side(assert_idempotent)
