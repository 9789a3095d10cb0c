"""Test that approximate aggregates stay within their stated error bounds."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from haulsight.plans import estimates
from haulsight.sources.inputs import InputTables
from tests.building import timestamp_at, records
from tests.comparing import run_view


@pytest.fixture(params=["rough", "sample"])
def data_dir(request, rough_dir, sample_tables) -> str:
    return rough_dir if request.param == "rough" else str(sample_tables / "sf0.1")


def query_grouped_values(sql: str, data_dir: str) -> dict:
    groups = defaultdict(list)
    for key, value in zip(
        *(column.to_pylist() for column in run_view(sql, data_dir).columns)
    ):
        groups[key].append(value)
    return groups


def assert_near_rank(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    values, size = sorted(values), len(values)
    min_rank = math.floor((quantile - rank_error) * size)
    max_rank = math.ceil((quantile + rank_error) * size) + 1
    assert (
        values[max(min_rank, 1) - 1] - 1e-6
        <= estimate
        <= values[min(max_rank, size) - 1] + 1e-6
    )


def test_speed_quantiles(spark, data_dir):
    speeds = query_grouped_values(
        "SELECT type, speed FROM log_steps WHERE speed IS NOT NULL", data_dir
    )
    actual = records(estimates.speed_quantiles(InputTables(spark, data_dir).log()))
    assert {row["type"]: row["speeds"] for row in actual} == {
        key: len(values) for key, values in speeds.items()
    }
    for row in actual:
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert_near_rank(row[name], speeds[row["type"]], quantile, 0.001)


def test_delay_quantiles_from_sketches_stored_in_two_runs(spark, data_dir, tmp_path):
    delay_sql = "(epoch_us(loaded_at) - epoch_us(timestamp)) / 1e6"
    delays = query_grouped_values(
        f"SELECT load_day, {delay_sql} FROM located_log WHERE timestamp IS NOT NULL",
        data_dir,
    )
    delays[None] = [delay for daily_delays in delays.values() for delay in daily_delays]
    log_df = InputTables(spark, data_dir).log()
    sketches = estimates.DelaySketches(spark, tmp_path)
    sketches.store(log_df.filter(col("loaded_at") < timestamp_at(4.1 * 86_400)))
    sketches.store(log_df.filter(col("loaded_at") >= timestamp_at(4 * 86_400)))
    actual = records(sketches.quantiles())
    assert {row["load_day"]: row["readings"] for row in actual} == {
        day: len(values) for day, values in delays.items()
    }
    for row in actual:
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert_near_rank(row[name], delays[row["load_day"]], quantile, 0.005)


def test_active_machines(spark, data_dir, tmp_path):
    sql = "SELECT floor(lon)::INT AS x, floor(lat)::INT AS y, day, id FROM stamped_log WHERE lon IS NOT NULL"
    ids_by_cell_day = defaultdict(list)
    for row in run_view(sql, data_dir).to_pylist():
        ids_by_cell_day[row["x"], row["y"], row["day"]].append(row["id"])
    sketches = estimates.ActivitySketches(spark, tmp_path)
    sketches.store(InputTables(spark, data_dir).log())
    actual = {
        (row["cell_x"], row["cell_y"], row["day"]): row
        for row in records(sketches.active_machines())
    }
    assert actual.keys() == ids_by_cell_day.keys()
    for (x, y, day), row in actual.items():
        weekly_ids = {
            machine_id
            for days_ago in range(7)
            for machine_id in ids_by_cell_day.get(
                (x, y, day - dt.timedelta(days=days_ago)), ()
            )
        }
        assert row["readings"] == len(ids_by_cell_day[x, y, day])
        assert row["machines_day"] == pytest.approx(
            len(set(ids_by_cell_day[x, y, day])), rel=0.05, abs=2
        )
        assert row["machines_week"] == pytest.approx(len(weekly_ids), rel=0.05, abs=2)
