"""Output table writes can be retried after an interruption without losing or duplicating rows."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from haulsight import session
from haulsight.sources.tables import (
    AppendTable,
    DailyTable,
    MergeTable,
    PeriodTable,
    VersionedTable,
    superseded_folders,
)
from tests.building import make_df, collect_sorted_tuples

SCHEMA = "key bigint, value bigint"


def test_new_table_is_empty_and_has_declared_schema(spark, tmp_path):
    df = AppendTable(spark, tmp_path, SCHEMA).read()
    assert df.dtypes == [("key", "bigint"), ("value", "bigint")] and df.isEmpty()
    with pytest.raises(ValueError, match="another schema"):
        AppendTable(spark, tmp_path, "key bigint, value double")


def test_append_resolves_columns_by_name_and_is_idempotent_per_load(spark, tmp_path):
    for load_id, value in ((1, 10), (2, 20), (1, 30)):
        df = make_df(
            spark, "value int, note string, key bigint", [(value, "unused", load_id)]
        )
        AppendTable(spark, tmp_path, SCHEMA).append(df, load_id)
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "key", "value") == [
        (1, 10),
        (2, 20),
    ]


def test_failed_write_preserves_existing_data_and_leaves_no_partial_output(
    spark, tmp_path
):
    table = VersionedTable(spark, tmp_path, SCHEMA)
    table.replace(make_df(spark, SCHEMA, [(1, 1)]))
    original_paths = set(tmp_path.iterdir())
    with pytest.raises(Exception, match="lost"):
        table.replace(
            table.read().withColumn("value", raise_error("lost").cast("bigint"))
        )
    assert (
        collect_sorted_tuples(table.read()) == [(1, 1)]
        and set(tmp_path.iterdir()) == original_paths
    )


def test_table_instance_deletes_only_its_own_versions(spark, tmp_path):
    VersionedTable(spark, tmp_path, SCHEMA).replace(make_df(spark, SCHEMA, [(1, 0)]))
    table = VersionedTable(spark, tmp_path, SCHEMA)
    for _ in range(3):
        table.replace(table.read().withColumn("value", col("value") + 1))
    assert collect_sorted_tuples(table.read()) == [(1, 3)] and collect_sorted_tuples(
        table.read(before=3)
    ) == [(1, 2)]
    assert sorted(
        version_dir.name[-1] for version_dir in tmp_path.glob("table_version=*")
    ) == ["0", "2", "3"]


def test_replace_day_overwrites_only_target_partition(spark, tmp_path):
    table = DailyTable(spark, tmp_path, SCHEMA)
    for day, rows in (
        (8, [(8, 1)]),
        (9, [(9, 1)]),
        (10, [(10, 1)]),
        (8, [(8, 2)]),
        (10, []),
    ):
        table.replace_day(make_df(spark, SCHEMA, rows), dt.date(2024, 1, day))
    assert collect_sorted_tuples(table.read()) == [(8, 2), (9, 1)]


def test_merge_is_idempotent_across_compactions(spark, tmp_path):
    table = MergeTable(
        spark,
        tmp_path,
        SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("value").alias("value")),
        2,
    )
    for step in range(7):
        for _ in range(2):
            table.merge(make_df(spark, SCHEMA, [(0, 1), (0, 1), (step + 1, 5)]), step)
        assert (
            collect_sorted_tuples(table.read(before=step).filter("key = 0"))
            == [(0, 2 * step)][:step]
        )
    assert collect_sorted_tuples(table.read()) == [
        (0, 14),
        *((key, 5) for key in range(1, 8)),
    ]
    assert len(list(tmp_path.glob("step=*"))) < 7


def test_small_merges_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = MergeTable(
        spark,
        tmp_path,
        SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("value").alias("value")),
        2,
    )
    table.merge(
        spark.range(20_000).selectExpr("xxhash64(id) AS key", "1L AS value"), -1
    )
    for step in range(9):
        table.merge(make_df(spark, SCHEMA, [(step, 1)]), step)
    table.merge(make_df(spark, SCHEMA, [(3, 1)]), 3)
    step_dirs = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert "step=0-from--1" in step_dirs and len(step_dirs) <= 4
    assert table.read().agg(F.sum("value")).first()[0] == 20_009


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert session.new_scratch_path(spark, "scratch").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    session.materialize(spark.range(3))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


@pytest.mark.parametrize("restarts", [False, True])
def test_hot_partition_is_compacted_and_steps_are_idempotent(spark, tmp_path, restarts):
    def open_table():
        return PeriodTable(
            spark,
            tmp_path,
            "value bigint",
            lambda df: df.distinct(),
            folders_before_rewrite=2,
        )

    table = open_table()
    for step in [0, 1, 2, 2, 3, 4, 5]:
        table = open_table() if restarts else table
        df = make_df(spark, "period bigint, value bigint", [(-1, step), (step, step)])
        table.add(df, table.slots_of(df), step)
        for superseded_dir in superseded_folders(spark, tmp_path) if restarts else []:
            shutil.rmtree(superseded_dir)
        assert collect_sorted_tuples(table.read(table.slots_of(df), before=step)) == [
            (-1, prior_step) for prior_step in range(step)
        ]
    assert sorted(step_dir.name for step_dir in tmp_path.glob("slot=32767/*")) == [
        "step=4-from-0",
        "step=5",
    ]
