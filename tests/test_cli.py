"""Tests for the CLI commands used in a deployment, from publishing messages to generating daily alerts."""

import pyarrow.parquet as pq
import pytest

from haulsight import cli
from haulsight.queries.catalog import QUERIES
from tests.building import make_log_row, make_message, write_tables


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)


@pytest.fixture
def data(tmp_path) -> str:
    log = [
        make_log_row(1, 0, 90.0),
        make_log_row(2, 15, 50.0, north_metres=900),
        make_log_row(3, 30, 49.0, north_metres=950),
    ]
    backlog = [make_message(4, 45, 45, 9.0)]
    return write_tables(
        tmp_path,
        iot_log=log,
        gps_messages=backlog,
        equipment=[(1, "Grader", "Oxhaul", 2020)],
    )


def read_sorted_column(path: str, column: str) -> list:
    return sorted(pq.read_table(path)[column].to_pylist())


def test_published_readings_flow_through_stream_into_daily_job(data):
    cli.main(f"publish --log {data}/iot_log.parquet --out {data}/topic".split())
    source_args = (
        f"--source {data}/topic --format json --equipment {data}/equipment.parquet"
    )
    cli.main(f"stream telemetry --once {source_args} --out {data}/live".split())
    cli.main(f"compact --stream-log {data}/live/iot_log".split())
    cli.main(
        f"daily speeding --day 2024-01-08 --stream-log {data}/live/iot_log --out {data}/daily".split()
    )
    assert read_sorted_column(f"{data}/live/iot_log", "type") == ["Grader"] * 3
    assert read_sorted_column(f"{data}/live/fuel_theft", "fuel_diff") == [-40.0]
    assert read_sorted_column(f"{data}/daily/speeding", "log_id") == [2]


def test_backfill_applies_threshold_option(data):
    cli.main(
        f"backfill fuel-theft --threshold -0.5 --log {data}/iot_log.parquet --out {data}/thefts".split()
    )
    assert read_sorted_column(f"{data}/thefts", "log_id") == [2, 3]


def test_queries_are_listed_and_run_by_name(data, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    cli.main(f"query fleet_alert_scorecard --data {data} --out {data}/scores".split())
    assert read_sorted_column(f"{data}/scores", "thefts") == [1]


def test_stream_reports_missing_table_option(data):
    with pytest.raises(SystemExit, match="--work-zones"):
        cli.main(
            f"stream zone-crossings --source {data}/gps_messages.parquet --out {data}/live".split()
        )


def test_warm_start_enables_alert_on_first_message(data):
    source_args = (
        f"--source {data}/gps_messages.parquet --warm-start {data}/iot_log.parquet"
    )
    cli.main(
        f"stream telemetry --once {source_args} --equipment {data}/equipment.parquet --out {data}/live".split()
    )
    assert read_sorted_column(f"{data}/live/fuel_theft", "fuel_diff") == [-40.0]


def test_nonexistent_stream_log_raises_file_not_found(data):
    with pytest.raises(FileNotFoundError):
        cli.main(
            f"daily speeding --stream-log {data}/nowhere --out {data}/daily".split()
        )


def test_upkeep_merges_backlog_and_applies_retention(data):
    log_args = f"--log {data}/iot_log.parquet"
    table_args = f"--gps-messages {data}/gps_messages.parquet --equipment {data}/equipment.parquet"
    cli.main(f"upkeep merge {log_args} {table_args} --out {data}/merged".split())
    cli.main(
        f"upkeep retain {log_args} --keep-from 2024-01-09 --out {data}/short".split()
    )
    assert read_sorted_column(f"{data}/merged/iot_log", "source_id") == [1, 2, 3, 4]
    assert read_sorted_column(f"{data}/short/hourly_summaries", "readings") == [3]


def test_trained_model_predicts_on_another_log(data, rough_dir):
    cli.main(f"train type --log {rough_dir}/iot_log.parquet --out {data}/model".split())
    cli.main(
        f"predict type --trained {data}/model --log {data}/iot_log.parquet --out {data}/types".split()
    )
    assert read_sorted_column(f"{data}/types", "id") == [1] and read_sorted_column(
        f"{data}/types", "predicted_type"
    ) != [None]


def test_every_query_has_multiline_description(capsys):
    for name in QUERIES:
        cli.main(["describe", name])
        assert len(capsys.readouterr().out.splitlines()) > 2, name


def test_topic_is_consumed_into_catalog_tables(spark, data):
    cli.main(
        f"publish --log {data}/iot_log.parquet --out {data}/topics --topic gps".split()
    )
    source_args = f"--topic-folder {data}/topics --source gps --max-records 2 --option maxFileAge=9d"
    cli.main(
        f"stream topic-theft {source_args} --database replayed --out {data}/replay".split()
    )
    assert sorted(
        row.portion for row in spark.table("replayed.readings").collect()
    ) == [1, 1, 2]
    assert [row.log_id for row in spark.table("replayed.fuel_theft").collect()] == [2]


def test_superseded_versions_are_listed_after_warehouse_refresh(spark, data, capsys):
    for _ in range(3):
        cli.main(
            f"warehouse --log {data}/iot_log.parquet --database refreshed --out {data}/warehouse".split()
        )
    assert spark.table("refreshed.speeding").count() == 1
    cli.main(f"superseded --table {data}/warehouse/speeding".split())
    assert capsys.readouterr().out.split() == [
        f"{data}/warehouse/speeding/table_version=0"
    ]
