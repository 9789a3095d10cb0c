"""Maintenance jobs that rewrite the log, equipment register or messages are lossless and safe to rerun."""

import datetime as dt
import json
import re
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from haulsight.plans import log_upkeep, messages, register, retirement
from haulsight.sources.inputs import InputTables
from haulsight.sources.messages import MessageFiles, file_stream
from haulsight.sources.tables import VersionedTable, superseded_folders
from haulsight.streaming.deduplicate import DeduplicationStream
from tests.building import (
    timestamp_at,
    make_df,
    make_log_row,
    make_message,
    records,
    collect_sorted_tuples,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_view


@pytest.fixture
def inputs(spark, rough_dir) -> InputTables:
    return InputTables(spark, rough_dir)


def test_message_merge_is_idempotent(spark, inputs, rough_dir, tmp_path):
    early_df = inputs.messages().filter(col("publish_time") < timestamp_at(8 * 86_400))
    for backlog_df in (early_df, inputs.messages(), inputs.messages()):
        merged_log = log_upkeep.MergedLog(spark, tmp_path)
        merged_log.start_from(inputs.log())
        merged_log.merge(backlog_df, inputs.equipment())
    assert_matches_sql(
        merged_log.table.read().drop("location", "loaded_at"),
        "log_merge_messages",
        rough_dir,
    )
    assert_matches_sql(
        merged_log.quarantine.read().drop("payload"), "message_quarantine", rough_dir
    )


def test_log_deduplication_partitions_by_day_and_is_idempotent(inputs, tmp_path):
    deduplicated_df = log_upkeep.write_deduplicated_log(inputs.log(), tmp_path)
    assert deduplicated_df.agg(F.sum("copies")).first()[0] == inputs.log().count()
    assert {"day=2024-01-12", "day=1969-12-31"} < {
        partition.name for partition in tmp_path.glob("*/day=*")
    }
    rerun_df = log_upkeep.write_deduplicated_log(
        deduplicated_df.drop("copies"), tmp_path
    )
    assert_same_rows(
        rerun_df.drop("copies").toArrow(), deduplicated_df.drop("copies").toArrow()
    )


def test_reenrich_updates_only_register_columns_and_is_idempotent(
    spark, inputs, tmp_path
):
    assert not log_upkeep.reenrich(inputs.log(), inputs.equipment(), tmp_path).isEmpty()
    corrected_df = VersionedTable(spark, tmp_path, log_upkeep.LOG_SCHEMA).read()
    assert_same_rows(
        corrected_df.drop(*register.ENTRY_COLUMNS).toArrow(),
        inputs.log().drop(*register.ENTRY_COLUMNS).toArrow(),
    )
    assert log_upkeep.reenrich(corrected_df, inputs.equipment(), tmp_path).isEmpty()


def test_retention_counts_each_row_once_across_reruns_and_later_runs(
    spark, inputs, rough_dir, tmp_path
):
    retention = log_upkeep.Retention(spark, tmp_path)
    retention.run(inputs.log(), dt.date(2024, 1, 1))
    for _ in range(2):
        retention.run(retention.log.read(), dt.date(2024, 1, 12))
    assert_matches_sql(retention.summaries(), "log_retention_rollup", rough_dir)
    rolled_up_count = retention.summaries().agg(F.sum("readings")).first()[0]
    assert rolled_up_count + retention.log.read().count() == inputs.log().count()


def test_register_upserts_are_order_independent_and_idempotent(
    spark, inputs, rough_dir, tmp_path
):
    stored_register = register.StoredRegister(spark, tmp_path)
    for remainder in (2, 0, 1, 2):
        stored_register.start_from(inputs.equipment())
        stored_register.apply(
            inputs.equipment_updates().filter(pmod("update_id", lit(3)) == remainder)
        )
    assert_matches_sql(stored_register.read(), "equipment_upsert", rough_dir)


def test_message_archive_is_lossless(spark, inputs, tmp_path):
    archive = MessageFiles(spark, tmp_path)
    for _ in range(2):
        archive.write(inputs.messages(), "all")
    assert_same_rows(archive.read().toArrow(), inputs.messages().toArrow())
    assert {"publish_day=2024-01-15", "publish_day=2024-01-16"} <= {
        partition.name for partition in tmp_path.glob("*/*")
    }


def test_published_payloads_are_strict_json_and_round_trip_exactly(
    spark, inputs, rough_dir, tmp_path
):
    messages.publish(inputs.log(), tmp_path)
    published_df = messages.parse_published_readings(
        MessageFiles(spark, tmp_path).read()
    )
    expected = run_view(
        "SELECT log_id, floor(epoch(timestamp))::BIGINT AS timestamp, id, lat AS x, lon AS y, fuel_level "
        "FROM stamped_log WHERE lon IS NOT NULL AND isfinite(fuel_level) ORDER BY log_id",
        rough_dir,
    ).to_pylist()
    actual = records(published_df.orderBy("log_id"))
    payloads = [json.loads(row.pop("payload")) for row in actual]
    assert actual == expected
    assert [list(payload.items()) for payload in payloads] == [
        list(row.items())[1:] for row in expected
    ]


def test_stream_consumes_published_messages_and_dry_run_publishes_nothing(
    spark, tmp_path, capfd
):
    log_df = make_df(spark, "iot_log", [make_log_row(1, 0, 0.1 + 0.2, 1e-3)])
    topic_dir = str(tmp_path / "topic")
    messages.publish(log_df, topic_dir, dry_run=True)
    assert '"fuel_level":0.30000000000000004' in capfd.readouterr().out and not list(
        tmp_path.iterdir()
    )
    messages.publish(log_df, topic_dir)
    job = DeduplicationStream(spark, tmp_path / "out")
    job.drain(file_stream(spark, topic_dir, "json"))
    assert collect_sorted_tuples(
        job.readings.read(), "message_id", "timestamp", "fuel_level"
    ) == [(1, timestamp_at(0), 0.1 + 0.2)]


def test_dry_run_prints_every_message(spark, tmp_path, capfd):
    messages.publish(
        make_df(spark, "iot_log", [make_log_row(n, n) for n in range(21)]),
        tmp_path,
        dry_run=True,
    )
    assert (
        len(
            {
                json.loads(line)["timestamp"]
                for line in capfd.readouterr().out.splitlines()
            }
        )
        == 21
    )


def test_publish_appends_new_loads_and_rejects_duplicate_load_id(spark, tmp_path):
    for log_id, load_id in enumerate([None, None, "monday"]):
        messages.publish(
            make_df(spark, "iot_log", [make_log_row(log_id, 0)]), tmp_path, load_id
        )
    with pytest.raises(FileExistsError):
        messages.publish(
            make_df(spark, "iot_log", [make_log_row(3, 0)]), tmp_path, "monday"
        )
    assert collect_sorted_tuples(
        MessageFiles(spark, tmp_path).read(), "message_id"
    ) == [(0,), (1,), (2,)]


def test_retention_counts_appended_rows_and_rejects_changed_history(spark, tmp_path):
    def run_retention(rows: list) -> tuple:
        retention = log_upkeep.Retention(spark, tmp_path)
        retention.run(make_df(spark, "iot_log", rows), dt.date(2024, 1, 9))
        return (
            retention.summaries().agg(F.sum("readings")).first()[0],
            retention.log.read().count(),
        )

    expired_row = make_log_row(1, 0)
    recent_row = make_log_row(2, 86_400)
    late_row = make_log_row(3, 5, loaded_at=timestamp_at(86_401))
    assert run_retention([expired_row, recent_row]) == (1, 1)
    assert run_retention(
        [expired_row, recent_row, late_row, make_log_row(4, 86_402)]
    ) == (2, 2)
    assert run_retention([recent_row, late_row]) == (2, 1)
    with pytest.raises(ValueError, match="not those it summarised"):
        run_retention([expired_row, make_log_row(5, 0)])
    assert superseded_folders(spark, tmp_path / "iot_log") == [
        f"{tmp_path}/iot_log/table_version=0"
    ]


def test_interrupted_retirement_resumes_and_preserves_all_rows(
    spark, inputs, rough_dir, tmp_path
):
    source_dfs = inputs.log(), inputs.messages(), inputs.theft_reviews()
    job = retirement.RetirementArchive(spark, tmp_path)
    job.start_from(*source_dfs)
    job.run(make_df(spark, "equipment_updates", [(1, 7, timestamp_at(0), True)]))
    # Simulate a crash: only the log was fully moved, and messages were archived but remain in the live table.
    for partition in (
        "theft_reviews/table_version=1",
        "theft_reviews_archive/load=0",
        "gps_messages/table_version=1",
    ):
        shutil.rmtree(tmp_path / partition)

    for _ in range(2):
        job = retirement.RetirementArchive(spark, tmp_path)
        job.start_from(*source_dfs)
        job.run(
            make_df(
                spark,
                "equipment_updates",
                [(1, 7, timestamp_at(0), True), (2, 3, timestamp_at(0), True)],
            )
        )
    for table_name, source_df in zip(retirement.ARCHIVED_TABLES, source_dfs):
        assert_same_rows(
            job.live[table_name].read().union(job.archive[table_name].read()).toArrow(),
            source_df.toArrow(),
        )
    retired_counts_df = job.account().filter("archived_rows > 0 OR id IN (3, 7)")
    assert (
        collect_sorted_tuples(retired_counts_df, "id", "live_rows")
        == [(3, 0)] * 3 + [(7, 0)] * 3
    )


def test_retirement_splits_each_table_in_one_scan_and_looks_up_reviewed_rows_once(
    spark, inputs, tmp_path, plans_run_by
):
    job = retirement.RetirementArchive(spark, tmp_path)
    job.start_from(inputs.log(), inputs.messages(), inputs.theft_reviews())
    plans = plans_run_by(lambda: (job.run(inputs.equipment_updates()), job.account()))
    for schema_pattern in (
        "location",
        "payload",
        "is_theft",
        "<log_id:bigint,id:bigint>",
    ):
        (plan,) = (
            plan for plan in plans if re.search(f"ReadSchema: .*{schema_pattern}", plan)
        )
        assert schema_pattern != "location" or not re.search(
            "Sort|hashpartitioning", plan
        )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_retirement_counts_cover_nulls_duplicates_and_fully_archived_or_untouched_tables(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    log_df = make_df(
        spark,
        "iot_log",
        [
            make_log_row(1, 0),
            make_log_row(1, 0),
            make_log_row(2, 0, id=None),
            make_log_row(3, 0, id=2),
        ],
    )
    reviews_df = make_df(
        spark,
        "theft_reviews",
        [
            (1, 2, timestamp_at(0)),
            (2, 3, timestamp_at(0)),
            (3, 99, timestamp_at(0)),
            (4, None, timestamp_at(0)),
        ],
    )
    job = retirement.RetirementArchive(spark, tmp_path)
    job.start_from(
        log_df, make_df(spark, "gps_messages", [make_message(1, 0, 0)] * 2), reviews_df
    )
    job.run(
        make_df(
            spark,
            "equipment_updates",
            [(1, 1, timestamp_at(0), True), (2, None, timestamp_at(0), True)],
        )
    )
    assert collect_sorted_tuples(
        job.account(), "table_name", "id", "live_rows", "archived_rows"
    ) == [
        ("gps_messages", 1, 0, 2),
        ("iot_log", None, 1, 0),
        ("iot_log", 1, 0, 2),
        ("iot_log", 2, 1, 0),
        ("theft_reviews", None, 3, 0),
        ("theft_reviews", 2, 1, 0),
    ]
    assert job.archive["theft_reviews"].has(0) and not list(tmp_path.rglob("_staging*"))

    job.live["theft_reviews"].replace(
        make_df(spark, "theft_reviews", [(5, 1, timestamp_at(0))])
    )
    assert collect_sorted_tuples(
        job.account().filter("table_name = 'theft_reviews'"), "id", "live_rows"
    ) == [(1, 1)]
