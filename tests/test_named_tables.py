"""Test that reading a table by its catalog name returns its current contents."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from haulsight.plans import fuel_theft
from haulsight.plans.speeding_loads import LateRowUpsert
from haulsight.plans.warehouse import Warehouse
from haulsight.sources.tables import AppendTable, DailyTable, VersionedTable
from tests.building import timestamp_at, make_df, make_log_row, collect_sorted_tuples

SCHEMA = "key bigint, value bigint"


@pytest.fixture
def log(spark):
    return make_df(
        spark,
        "iot_log",
        [
            make_log_row(n, n, fuel_level)
            for n, fuel_level in enumerate([90.0, 70.0, 59.0])
        ],
    )


def test_other_sessions_read_only_latest_backfill_result(spark, log, tmp_path):
    reader_session = spark.newSession()
    fuel_theft.backfill(log, tmp_path, name="backfilled")
    assert collect_sorted_tuples(reader_session.table("backfilled"), "log_id") == [
        (1,),
        (2,),
    ]
    fuel_theft.backfill(log, tmp_path, threshold=-15)
    assert collect_sorted_tuples(
        reader_session.sql("SELECT log_id FROM backfilled")
    ) == [(1,)]


def test_append_daily_and_partitioned_tables_can_be_registered_when_empty(
    spark, tmp_path
):
    append_table = AppendTable(spark, tmp_path / "a", SCHEMA)
    daily_table = DailyTable(spark, tmp_path / "b", SCHEMA)
    partitioned_table = VersionedTable(spark, tmp_path / "c", SCHEMA, ["key"])
    for name, table in {
        "growing": append_table,
        "daily": daily_table,
        "partitioned": partitioned_table,
    }.items():
        table.name_as(name)
        assert (
            spark.table(name).dtypes == table.read().dtypes
            and spark.table(name).isEmpty()
        )
    for value, day in enumerate([8, 9, 8]):
        batch_df = make_df(spark, SCHEMA, [(day, value)])
        append_table.append(batch_df, value)
        daily_table.replace_day(batch_df, dt.date(2024, 1, day))
        partitioned_table.replace(batch_df)
    assert collect_sorted_tuples(spark.table("growing")) == [(8, 0), (8, 2), (9, 1)]
    assert collect_sorted_tuples(spark.table("daily")) == [
        (8, 2),
        (9, 1),
    ] and collect_sorted_tuples(spark.table("partitioned")) == [(8, 2)]
    partitioned_table.replace(make_df(spark, SCHEMA, []))
    assert spark.table("partitioned").isEmpty()

    daily_table.name_as("growing")
    append_table.append(make_df(spark, SCHEMA, [(0, 0)]), "later")
    assert spark.table("growing").count() == 2


def test_registered_table_excludes_retracted_alerts(spark, tmp_path):
    rows = [
        make_log_row(1, 0),
        make_log_row(2, 20, north_metres=1_000),
        make_log_row(3, 10, north_metres=990, loaded_at=timestamp_at(86_400)),
    ]
    job = LateRowUpsert(spark, tmp_path)
    job.name_as("standing")
    job.catch_up(make_df(spark, "iot_log", rows))
    assert (
        collect_sorted_tuples(spark.table("standing"))
        == collect_sorted_tuples(job.speeding())
        and spark.table("standing_changes").count() == 3
    )


def test_failed_refresh_preserves_data_and_tables_can_be_reregistered(
    spark, log, tmp_path
):
    warehouse = Warehouse(spark, tmp_path, "attached")
    warehouse.refresh(log)
    with pytest.raises(PySparkException):
        warehouse.refresh(
            log.repartition(2).withColumn("fuel_level", 1 / (log.log_id - 2))
        )
    parquet_files = sorted(tmp_path.rglob("*.parquet"))

    spark.sql("DROP DATABASE attached CASCADE")
    Warehouse(session := spark.newSession(), tmp_path, "attached")
    assert [
        session.table(f"attached.{name}").count()
        for name in ("iot_log", "fuel_theft", "speeding")
    ] == [3, 2, 0]
    assert sorted(tmp_path.rglob("*.parquet")) == parquet_files
