"""Tests that compaction never drops or duplicates readings and enables partition pruning in the daily jobs."""

import datetime as dt
import shutil

import pyarrow.parquet as pq
import pytest

from haulsight.plans.daily import filter_by_load_range
from haulsight.plans.speeding_loads import LateRowUpsert
from haulsight.sources.backlog import Backlog
from haulsight.sources.inputs import InputTables
from haulsight.sources.tables import AppendTable
from haulsight.streaming.compaction import CompactedLog, replay_and_compact
from haulsight.streaming.enrichment import STREAM_LOG_SCHEMA, LogStream, to_batch_log
from tests.building import timestamp_at, make_df, make_log_row, collect_sorted_tuples
from tests.comparing import assert_matches_sql

DAY = 86_400
DAYS = [dt.date(2024, 1, 8 + offset) for offset in range(4)]


@pytest.fixture
def append(spark, tmp_path):
    """Return a function that appends log rows as the stream's next micro-batch."""
    table = AppendTable(spark, tmp_path / "iot_log", STREAM_LOG_SCHEMA)

    def append_batch(*rows: dict) -> None:
        stream_rows = [
            row | {"message_id": row["log_id"], "publish_time": row["loaded_at"]}
            for row in rows
        ]
        table.append(make_df(spark, STREAM_LOG_SCHEMA, stream_rows), len(table.loads()))

    return append_batch


def corrupt_partition(tmp_path, day: dt.date) -> None:
    """Corrupt a compacted day partition so that any job reading it fails."""
    (file,) = tmp_path.glob(f"iot_log_by_day/*/load_day={day}/*.parquet")
    file.write_bytes(bytes(file.stat().st_size))


def test_each_reading_appears_exactly_once_across_compactions(spark, append, tmp_path):
    log = CompactedLog(spark, tmp_path / "iot_log")
    log.compact()
    assert log.read().isEmpty()

    append(make_log_row(1, 10), make_log_row(2, DAY - 1))
    append()
    append(make_log_row(3, 5, loaded_at=timestamp_at(DAY)))
    log.compact()
    append(make_log_row(4, DAY + 1))
    expected = [(1, DAYS[0]), (2, DAYS[0]), (3, DAYS[1]), (4, DAYS[1])]
    assert (
        log.compacted_through() == 2
        and collect_sorted_tuples(log.read(), "message_id", "load_day") == expected
    )

    for batch in range(3):
        shutil.rmtree(tmp_path / "iot_log" / f"load={batch}")
    for _ in range(2):
        log.compact()
    assert (
        log.compacted_through() == 3
        and collect_sorted_tuples(log.read(), "message_id", "load_day") == expected
    )


def test_compaction_writes_one_sorted_file_per_day(spark, append, tmp_path):
    for batch in range(3):
        append(
            *(make_log_row(log_id, log_id * 7 % 30) for log_id in range(batch, 30, 3))
        )
    CompactedLog(spark, tmp_path / "iot_log").compact()
    (file,) = tmp_path.glob("iot_log_by_day/*/*/*.parquet")
    assert pq.read_table(file)["timestamp"].to_pylist() == [
        timestamp_at(seconds) for seconds in range(30)
    ]


def test_late_reading_rescans_only_partitions_containing_its_hour(
    spark, append, tmp_path
):
    late_row = make_log_row(
        4, DAY + 10, north_metres=990, loaded_at=timestamp_at(2 * DAY)
    )
    append(
        make_log_row(1, 0),
        make_log_row(2, DAY),
        make_log_row(3, DAY + 20, north_metres=1_000),
        late_row,
        make_log_row(5, 3 * DAY),
    )
    compacted = CompactedLog(spark, tmp_path / "iot_log")
    compacted.compact()
    log = to_batch_log(compacted.read())
    job = LateRowUpsert(spark, tmp_path / "out")
    job.run(log, DAYS[1])

    for day in (DAYS[0], DAYS[3]):
        corrupt_partition(tmp_path, day)
    assert collect_sorted_tuples(
        filter_by_load_range(log, since=DAYS[2], through=DAYS[2]), "log_id"
    ) == [(4,)]
    job.run(log, DAYS[2])
    assert collect_sorted_tuples(job.changes.read(), "log_id", "action") == [
        (3, "delete"),
        (3, "insert"),
        (4, "insert"),
    ]


def test_reading_29_days_late_skips_intermediate_partitions(spark, append, tmp_path):
    history = [
        make_log_row(10 * day + n, day * DAY + 20 * (n % 2), id=n // 2)
        for day in range(29)
        for n in range(4)
    ]
    append(
        *history,
        make_log_row(999, 10, north_metres=990, loaded_at=timestamp_at(29 * DAY)),
    )
    compacted = CompactedLog(spark, tmp_path / "iot_log")
    compacted.compact()
    log = to_batch_log(compacted.read())
    job = LateRowUpsert(spark, tmp_path / "out")
    days = [DAYS[0] + dt.timedelta(days=offset) for offset in range(30)]
    job.run(log, days[28])

    for day in days[1:29]:
        corrupt_partition(tmp_path, day)
    for file in tmp_path.glob("out/processed_hours/*/*/*.parquet"):
        if set(pq.read_table(file)["load_day"].to_pylist()) & set(days[1:29]):
            file.write_bytes(bytes(file.stat().st_size))
    reprocessed_ids = []
    find_changes = job._changes
    job._changes = lambda df: reprocessed_ids.extend(
        collect_sorted_tuples(df, "id")
    ) or find_changes(df)
    job.run(log, days[29])
    assert collect_sorted_tuples(job.speeding(), "log_id") == [(3,), (999,)] and set(
        reprocessed_ids
    ) == {(1,)}


def test_running_stream_is_compacted_between_micro_batches(spark, rough_dir, tmp_path):
    inputs = InputTables(spark, rough_dir)
    job = LogStream(spark, tmp_path, inputs.equipment)
    log = replay_and_compact(
        job, Backlog(spark, inputs.path("gps_messages"), min_portions=4)
    )
    assert (
        job.iot_log.loads() == ["0", "1", "2", "3"]
        and len(list(tmp_path.glob("iot_log_by_day/load=*"))) > 1
    )

    assert len(log.superseded_folders()) == 4
    for folder in log.superseded_folders():
        shutil.rmtree(folder)
    assert_matches_sql(log.read(), "stream_log_compaction", rough_dir)
