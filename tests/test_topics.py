"""Readings are consumed from a topic in bounded batches without loss or duplication."""

import json
import re
import shutil

import pytest

from haulsight.operators import decode
from haulsight.plans.messages import log_to_messages
from haulsight.sources.tables import MAX_OPEN_FILES
from haulsight.sources.topics import (
    Subscription,
    TopicBacklog,
    TopicFolder,
    from_kafka,
    to_kafka,
)
from haulsight.streaming.fuel import TopicTheftStream
from tests.building import (
    timestamp_at,
    make_df,
    make_log_row,
    records,
    collect_sorted_tuples,
)


def test_subscription_limits_batch_size_and_forwards_kafka_options():
    subscription = Subscription(
        "gps", "latest", 500, {"kafka.security.protocol": "SSL"}
    )
    assert subscription.kafka_options("broker.test:9092") == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "subscribe": "gps",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "includeHeaders": "true",
        "kafka.security.protocol": "SSL",
    }
    with pytest.raises(ValueError):
        Subscription(records_per_portion=0)


def test_readings_round_trip_through_keyed_kafka_records(spark):
    sent_df = to_kafka(
        log_to_messages(
            make_df(
                spark, "iot_log", [make_log_row(8, 5, id=-3), make_log_row(9, 6, None)]
            )
        ),
        "gps",
    )
    (record,) = records(sent_df)
    assert (record["topic"], record["key"], record["timestamp"]) == (
        "gps",
        b"-3",
        timestamp_at(5),
    )
    assert json.loads(record["value"])["id"] == -3
    received_df = from_kafka(
        sent_df.selectExpr("*", "0 AS partition", "7L AS offset"), with_envelope=True
    )
    assert collect_sorted_tuples(
        decode.decode_valid_readings(received_df),
        "message_id",
        "log_id",
        "record_key",
        "id",
    ) == [(7, 8, "-3", -3)]


def test_message_ids_are_derived_from_kafka_partition_and_offset(spark):
    payload = b'{"timestamp": 1, "id": 2, "x": 3, "y": 4, "fuel_level": 5}'
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    kafka_df = make_df(
        spark,
        schema,
        [
            (1, 0, timestamp_at(0), payload),
            (0, 7, timestamp_at(0), payload),
            (0, 8, timestamp_at(0), None),
        ],
    )
    assert collect_sorted_tuples(
        decode.decode_valid_readings(from_kafka(kafka_df)), "message_id", "lat", "lon"
    ) == [(7, 3, 4), (2**48, 3, 4)]


def test_interrupted_replay_resumes_and_consumes_new_records(spark, tmp_path):
    def publish(*rows):
        TopicFolder(spark, tmp_path, "gps").publish(
            to_kafka(log_to_messages(make_df(spark, "iot_log", rows)), "gps")
        )

    def consume(output_dir, starting_offsets):
        job = TopicTheftStream(spark, tmp_path / output_dir)
        job.drain(
            TopicBacklog(
                spark,
                tmp_path,
                Subscription("gps", starting_offsets, 2),
                with_envelope=True,
            )
        )
        return job

    publish(
        *(
            make_log_row(n, 100 + n, fuel_level)
            for n, fuel_level in enumerate([99.0, 90.0, 89.0, 70.0])
        )
    )
    consume("all", "1")
    assert consume("newest", "latest").readings.read().isEmpty()
    for commit in tmp_path.glob("all/checkpoint/commits/*1*"):
        commit.unlink()
    shutil.rmtree(tmp_path / "all/fuel_theft/load=1")

    publish(make_log_row(4, 200, 50.0, loaded_at=timestamp_at(0)))
    job = consume("all", "earliest")
    actual = collect_sorted_tuples(
        job.readings.read(), "log_id", "portion", "fuel_diff"
    )
    assert actual == [(1, 1, None), (2, 1, -1.0), (3, 2, -19.0), (4, 3, -20.0)]
    assert collect_sorted_tuples(job.fuel_theft.read(), "log_id") == [(3,), (4,)]
    assert collect_sorted_tuples(
        consume("newest", "latest").readings.read(), "log_id"
    ) == [(4,)]


def make_kafka_records(spark, log_ids):
    return to_kafka(
        log_to_messages(
            make_df(
                spark, "iot_log", [make_log_row(log_id, log_id) for log_id in log_ids]
            )
        )
    )


def test_backlog_is_batched_in_one_scan_without_shuffle_or_sort(
    spark, tmp_path, plans_run_by
):
    TopicFolder(spark, tmp_path).publish(make_kafka_records(spark, range(9)))
    original_conf = spark.conf.getAll
    backlog = TopicBacklog(spark, tmp_path, Subscription(records_per_portion=3))
    plans = plans_run_by(lambda: list(backlog.deliveries(tmp_path / "queue")))
    (plan,) = (plan for plan in plans if "Scan parquet" in plan)
    assert "Exchange" not in plan and "Sort" not in plan
    assert spark.conf.getAll == original_conf and not spark.catalog.listTables(
        pattern="fan_out*"
    )


def test_many_batches_are_rebalanced_to_limit_open_files_per_task(
    spark, tmp_path, plans_run_by
):
    TopicFolder(spark, tmp_path).publish(make_kafka_records(spark, range(9)))
    backlog = TopicBacklog(spark, tmp_path, Subscription(records_per_portion=1))
    assert any(
        "REBALANCE" in plan
        for plan in plans_run_by(lambda: next(backlog.deliveries(tmp_path / "queue")))
    )


@pytest.mark.parametrize("size", [1, MAX_OPEN_FILES])
def test_batches_contain_consecutive_offsets_regardless_of_size(
    large_spark, tmp_path, size
):
    offsets = range(2 * MAX_OPEN_FILES + 1)
    TopicFolder(large_spark, tmp_path).publish(make_kafka_records(large_spark, offsets))
    next(
        TopicBacklog(
            large_spark, tmp_path, Subscription(records_per_portion=size)
        ).deliveries(tmp_path / "queue")
    )
    queued_df = large_spark.read.parquet(str(tmp_path / "queue"))
    assert collect_sorted_tuples(queued_df, "offset", "portion") == [
        (offset, offset - offset % size) for offset in offsets
    ]


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_offsets_stay_consecutive_across_empty_duplicate_null_and_interrupted_publishes(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    topic = TopicFolder(spark, tmp_path)
    empty_df = make_kafka_records(spark, [])
    null_payload_df = make_df(
        spark,
        "message_id bigint, publish_time timestamp, payload binary, id bigint",
        [(1, timestamp_at(0))],
    )
    duplicates_df = make_kafka_records(spark, [1, 2] * 10)
    assert topic.end_offset() == 0
    for batch_df, expected_end_offset in [
        (empty_df, 0),
        (duplicates_df, 20),
        (to_kafka(null_payload_df), 21),
        (empty_df, 21),
    ]:
        topic.publish(batch_df)
        assert topic.end_offset() == expected_end_offset

    # Simulate a crash before the last publish recorded its end offset.
    next(tmp_path.glob("*/load=3/_end_offset")).unlink()
    topic.publish(make_kafka_records(spark, [3]))
    assert topic.end_offset() == 22 and collect_sorted_tuples(
        topic.records(), "offset"
    ) == [(offset,) for offset in range(22)]


def test_alerts_are_written_without_rescanning_stored_readings(
    spark, tmp_path, plans_run_by
):
    rows = [
        make_log_row(n, n, fuel_level)
        for n, fuel_level in enumerate([90.0, 89.0, None, 70.0, 60.0])
    ] + [make_log_row(5, 5, id=None)]
    TopicFolder(spark, tmp_path).publish(
        to_kafka(log_to_messages(make_df(spark, "iot_log", [*rows, rows[3]])))
    )
    job = TopicTheftStream(spark, tmp_path / "job")
    backlog = TopicBacklog(
        spark, tmp_path, Subscription(records_per_portion=2), with_envelope=True
    )
    plans = plans_run_by(lambda: job.drain(backlog))
    assert not any(re.search("ReadSchema: .*fuel_diff", plan) for plan in plans)
    assert collect_sorted_tuples(job.readings.read(), "log_id", "fuel_diff") == [
        (0, None),
        (1, -1),
        (3, -19),
        (3, 0),
        (4, -10),
    ]
    assert collect_sorted_tuples(job.fuel_theft.read(), "log_id", "portion") == [(3, 2)]
    assert job.fuel_theft.loads() == ["0", "1", "2"] and not list(
        tmp_path.rglob("_staging*")
    )
