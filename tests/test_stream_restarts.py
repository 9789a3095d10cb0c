"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import shutil
import time
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from haulsight.session import BACKLOG_BATCH_BYTES
from haulsight.sources.backlog import Backlog
from haulsight.sources.inputs import read_input
from haulsight.sources.messages import file_stream
from haulsight.streaming import (
    deduplicate,
    enrichment,
    fuel,
    motion,
    status,
    summaries,
    telemetry,
)
from tests.building import (
    make_arrow_table,
    timestamp_at,
    make_df,
    make_message,
    collect_sorted_tuples,
)
from tests.comparing import assert_matches_sql


def warm_theft_stream(spark, folder, log):
    job = fuel.FuelTheftStream(spark, folder)
    job.warm_start(log())
    return job


def flushed_alerts(job):
    job.flush()
    job.flush()
    return job.fuel_theft.read()


# Query name -> (job factory, input table names, result reader).
JOBS = {
    "stream_enrich_to_log": (
        enrichment.LogStream,
        ["equipment"],
        lambda job: job.iot_log.read(),
    ),
    "stream_enrich_hourly_refresh": (
        enrichment.SnapshotLogStream,
        ["equipment", "equipment_updates"],
        lambda job: job.iot_log.read(),
    ),
    "stream_fuel_theft_alerts": (
        telemetry.TelemetryStream,
        ["equipment"],
        lambda job: job.fuel_theft.read(),
    ),
    "stream_fuel_theft_warm_start": (
        warm_theft_stream,
        ["log"],
        lambda job: job.fuel_theft.read(),
    ),
    "stream_fuel_theft_event_time": (fuel.OrderedFuelTheftStream, [], flushed_alerts),
    "stream_restart_fuel_changes": (
        fuel.FuelChangeStream,
        [],
        lambda job: job.fuel_changes.read().drop("run"),
    ),
    "stream_speeding_alerts": (
        motion.SpeedingStream,
        [],
        lambda job: job.speeding.read(),
    ),
    "stream_theft_then_speeding": (
        motion.SpeedingAfterTheftStream,
        [],
        lambda job: job.getaways.read(),
    ),
    "stream_zone_crossings": (
        motion.ZoneCrossingStream,
        ["zones"],
        lambda job: job.crossings.read(),
    ),
    "stream_deduplicate": (
        deduplicate.DeduplicationStream,
        [],
        lambda job: job.readings.read(),
    ),
    "stream_latest_status": (
        status.LatestStatusStream,
        [],
        lambda job: job.status.read(),
    ),
    "stream_silence_alerts": (
        status.SilenceStream,
        [],
        lambda job: job.silences.read(),
    ),
    "stream_windows_30s": (summaries.FixedWindowStream, [], lambda job: job.windows()),
    "stream_low_fuel_sliding": (
        summaries.LowFuelStream,
        [],
        lambda job: job.low_fuel(),
    ),
    "stream_work_sessions": (
        summaries.WorkSessionStream,
        [],
        lambda job: job.sessions(),
    ),
    "stream_flow_metrics": (
        summaries.FlowMetricsStream,
        [],
        lambda job: job.minutes.read(),
    ),
}


def split_message_batches(data_dir: str) -> list:
    """Batch messages in arrival order, splitting within both work periods and between duplicates of one message."""
    path = f"{data_dir}/gps_messages.parquet"
    messages = pq.read_table(path).sort_by(
        [("publish_time", "ascending"), ("message_id", "ascending")]
    )
    message_ids = messages["message_id"].to_pylist()
    duplicate_boundary = message_ids.index(max(message_ids, key=message_ids.count)) + 20
    boundaries = sorted(
        {
            0,
            len(message_ids) // 5,
            duplicate_boundary,
            len(message_ids) * 3 // 4,
            len(message_ids),
        }
    )
    return [messages[start:end] for start, end in pairwise(boundaries)]


def list_partitions(folder: Path) -> set[Path]:
    return set(folder.glob("*/*=*"))


def simulate_partial_write(folder: Path, batch_id: int, partitions: set[Path]) -> None:
    """Simulate a mid-batch crash by deleting the batch's checkpoint commit and some of its output partitions."""
    for commit in (folder / "checkpoint" / "commits").glob(f"*{batch_id}*"):
        commit.unlink()
    for partition in sorted(partitions)[batch_id % 2 :: 2]:
        shutil.rmtree(partition)


def write_message_file(input_dir: Path, *messages: dict) -> None:
    input_dir.mkdir(exist_ok=True)
    staging_path = input_dir / "_draft"
    pq.write_table(make_arrow_table("gps_messages", list(messages)), staging_path)
    staging_path.rename(input_dir / f"{messages[0]['message_id']}.parquet")


def test_end_to_end_run_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    write_message_file(
        input_dir,
        make_message(1, 0, 0, 90.0),
        make_message(2, 15, 15, 40.0, x=0.01),
        make_message(3, 30, 30, None),
    )
    equipment_df = make_df(spark, "equipment", [(1, "Grader", "Oxhaul", 2020)])
    for _ in range(2):
        alerts_df = telemetry.run_end_to_end(
            spark,
            file_stream(spark, str(input_dir)),
            lambda: equipment_df,
            str(output_dir),
        )
        assert collect_sorted_tuples(alerts_df, "kind", "message_id", "type") == [
            ("fuel_theft", 2, "Grader"),
            ("speeding", 2, "Grader"),
        ]
    log_df = spark.read.parquet(str(output_dir / "iot_log"))
    assert collect_sorted_tuples(log_df, "message_id", "location") == [
        (1, "POINT(10.0 0.0)"),
        (2, "POINT(10.0 0.01)"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(output_dir / "quarantine")), "message_id", "reason"
    ) == [(3, "missing_field")]


@pytest.mark.parametrize(
    ("refresh_seconds", "later_type"), [(0, "Grader"), (3600, None)]
)
def test_running_stream_reloads_register_after_refresh_interval(
    spark, tmp_path, refresh_seconds, later_type
):
    input_dir = tmp_path / "inbox"
    register_dir = tmp_path / "register"
    register_dir.mkdir()
    pq.write_table(
        make_arrow_table("equipment", [(2, "Dozer", None, None)]),
        register_dir / "0.parquet",
    )
    write_message_file(input_dir, make_message(1, 0, 0))
    load_equipment = partial(read_input, spark, "equipment", str(register_dir))
    job = enrichment.LogStream(spark, tmp_path / "out", load_equipment, refresh_seconds)
    query = job.start(file_stream(spark, str(input_dir)), trigger_seconds=0)
    try:
        query.processAllAvailable()
        pq.write_table(
            make_arrow_table("equipment", [(1, "Grader", None, None)]),
            register_dir / "1.parquet",
        )
        write_message_file(input_dir, make_message(2, 15, 15))
        deadline = time.monotonic() + 120
        while not job.iot_log.has(1) and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.iot_log.read(), "message_id", "type") == [
        (1, None),
        (2, later_type),
    ]


def test_running_stream_applies_register_updates_at_next_hour_boundary(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    updates_dir = tmp_path / "updates"
    updates_dir.mkdir()
    write_message_file(input_dir, make_message(1, 0, 0))
    equipment_df = make_df(spark, "equipment", [(1, "Dozer", None, None)])
    load_updates = partial(read_input, spark, "equipment_updates", str(updates_dir))
    job = enrichment.SnapshotLogStream(
        spark, tmp_path / "out", lambda: equipment_df, load_updates
    )
    query = job.start(file_stream(spark, str(input_dir)), trigger_seconds=0)
    try:
        query.processAllAvailable()
        pq.write_table(
            make_arrow_table(
                "equipment_updates", [(1, 1, timestamp_at(60), False, "Grader")]
            ),
            updates_dir / "1.parquet",
        )
        for batch_id, publish_seconds in ((1, 3_599), (2, 3_600)):
            write_message_file(
                input_dir, make_message(batch_id + 1, publish_seconds, publish_seconds)
            )
            deadline = time.monotonic() + 120
            while not job.iot_log.has(batch_id) and time.monotonic() < deadline:
                query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.iot_log.read(), "message_id", "type") == [
        (1, "Dozer"),
        (2, "Dozer"),
        (3, "Grader"),
    ]


def test_late_redelivery_is_counted_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = summaries.WorkSessionStream(spark, tmp_path / "out")
    for messages in (
        [make_message(1, 0, 0)],
        [make_message(2, 700, 200)],
        [make_message(3, 86_400, 300), make_message(1, 0, 0)],
    ):
        write_message_file(input_dir, *messages)
        job.drain(file_stream(spark, str(input_dir)))
    assert collect_sorted_tuples(job.sessions(), "messages") == [(3,)]


def test_late_duplicate_is_dropped_after_restart_without_scanning_other_partitions(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    write_message_file(
        input_dir,
        *(make_message(hour, 3_600 * hour, 3_600 * hour) for hour in range(3)),
    )
    deduplicate.DeduplicationStream(spark, output_dir).drain(
        file_stream(spark, str(input_dir))
    )

    # Corrupt the other hourly partitions and the earlier output so that accessing either fails.
    for partition in sorted(output_dir.glob("seen_readings/slot=*"))[1:]:
        (partition / "step=unreadable").mkdir()
    for file in output_dir.glob("readings/*/*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))
    write_message_file(
        input_dir, make_message(8, 5 * 86_400, 0), make_message(9, 5 * 86_400, 1)
    )
    job = deduplicate.DeduplicationStream(spark, output_dir)
    job.drain(file_stream(spark, str(input_dir)))
    assert collect_sorted_tuples(job.readings.read_loads([1]), "message_id") == [(9,)]


def test_job_fails_fast_on_unreadable_register(spark, tmp_path):
    with pytest.raises(AnalysisException):
        enrichment.LogStream(
            spark,
            tmp_path / "out",
            lambda: read_input(spark, "equipment", str(tmp_path / "missing")),
        )


def test_late_and_future_readings_are_quarantined_and_out_of_order_reading_raises_no_alert(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    job = fuel.OrderedFuelTheftStream(spark, tmp_path / "out")
    write_message_file(
        input_dir, make_message(1, 10, 10, 90.0), make_message(2, 11, 5_000, 10.0)
    )
    job.drain(file_stream(spark, str(input_dir)))
    write_message_file(
        input_dir,
        make_message(3, 12, 0, 100.0),
        make_message(4, 20, 20, 89.0),
        make_message(5, 700, 30, 10.0),
    )
    job.drain(file_stream(spark, str(input_dir)))
    assert flushed_alerts(job).isEmpty()
    assert collect_sorted_tuples(job.untimely.read(), "message_id") == [(2,), (5,)]


def test_counts_are_reported_for_each_micro_batch(spark, tmp_path):
    input_dir, reports = tmp_path / "inbox", []
    write_message_file(input_dir, make_message(1, 0, 0), make_message(2, 1, 1, None))
    job = summaries.FlowMetricsStream(
        spark, tmp_path / "out", lambda *counts: reports.append(counts)
    )
    job.drain(file_stream(spark, str(input_dir)))
    job.drain(file_stream(spark, str(input_dir)))
    assert reports == [(0, 2, 1)]


def make_batched_backlog(spark, path: Path, num_batches: int) -> Backlog:
    session = spark.newSession()
    session.conf.set(BACKLOG_BATCH_BYTES.key, path.stat().st_size // num_batches + 1)
    return Backlog(session, str(path))


def test_unordered_backlog_replays_in_order_and_resumes_after_interruption(
    spark, rough_dir, tmp_path
):
    backlog = make_batched_backlog(spark, Path(rough_dir, "gps_messages.parquet"), 3)
    job = fuel.FuelTheftStream(backlog.spark, tmp_path)
    batches = backlog.deliveries(job.path("backlog"))
    job.drain(next(batches))
    next(batches)
    job.drain(backlog)
    assert job.fuel_theft.loads() == ["0", "1", "2"]
    assert_matches_sql(
        job.fuel_theft.read().drop("from_log"), "stream_fuel_theft_alerts", rough_dir
    )


def test_backlog_with_single_publish_time_is_not_split(spark, tmp_path):
    write_message_file(
        tmp_path, make_message(2, 20, 15, 40.0), make_message(1, 20, 0, 90.0)
    )
    job = fuel.FuelTheftStream(spark, tmp_path / "out")
    job.drain(make_batched_backlog(spark, tmp_path / "2.parquet", 4))
    assert collect_sorted_tuples(job.fuel_theft.read(), "message_id", "fuel_diff") == [
        (2, -50.0)
    ]


def test_changing_batch_size_does_not_reprocess_backlog(spark, tmp_path):
    write_message_file(tmp_path, make_message(1, 0, 0), make_message(2, 15, 15))
    job = fuel.FuelChangeStream(spark, tmp_path / "out")
    for num_batches in (1, 2):
        job.drain(make_batched_backlog(spark, tmp_path / "1.parquet", num_batches))
    assert collect_sorted_tuples(job.fuel_changes.read(), "message_id") == [(1,), (2,)]
