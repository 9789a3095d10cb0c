"""Test that physical plans prune columns, push down filters, minimise shuffles and stay inside the JVM."""

import re

import pytest
from pyspark.sql.functions import col

from haulsight.operators import decode
from haulsight.operators.slices import Slicing
from haulsight.plans import fuel_theft, gauges, movement, register, speeding, work_zones
from haulsight.session import MIN_SLICE_ROWS, SMALL_INPUT_BYTES
from haulsight.sources.inputs import InputTables
from tests.building import timestamp_at


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("session", ["spark", "large_spark"])
@pytest.mark.parametrize(
    "report", [speeding.step_speeds, fuel_theft.theft_alerts, movement.reporting_gaps]
)
def test_step_reports_use_single_scan_shuffle_and_sort(
    request, rough_dir, plan_of, session, report
):
    operators = extract_operators(
        plan_of(report(InputTables(request.getfixturevalue(session), rough_dir).log()))
    )
    assert [
        operators.count(name) for name in ("Scan", "Exchange", "Sort", "Window")
    ] == [1, 1, 1, 1]


def test_fuel_report_prunes_string_columns_and_pushes_down_filters(
    large_spark, rough_dir, plan_of
):
    log_df = (
        InputTables(large_spark, rough_dir)
        .log()
        .filter(col("loaded_at") >= timestamp_at(0))
    )
    plan = plan_of(gauges.daily_balance(log_df))
    assert "string" not in re.search(r"ReadSchema: .*", plan)[0]
    pushed_filters = re.search(r"PushedFilters: .*", plan)[0]
    assert (
        "GreaterThanOrEqual(loaded_at" in pushed_filters
        and "LessThanOrEqual(fuel_level" in pushed_filters
    )


def test_filtering_readings_does_not_reparse_payloads(spark, rough_dir, plan_of):
    plan = plan_of(
        decode.decode_valid_readings(InputTables(spark, rough_dir).messages()).filter(
            "id = 7 AND fuel_level > 1"
        )
    )
    assert plan.count("regexp_replace") == 1 and plan.count("from_json") == 1


def test_filtering_on_rejection_reason_does_not_reparse_payloads(
    spark, rough_dir, plan_of
):
    rejected_df = decode.select_rejected_messages(
        decode.decode(InputTables(spark, rough_dir).messages())
    )
    assert plan_of(rejected_df.filter("reason != 'empty'")).count(
        "from_json"
    ) == plan_of(rejected_df).count("from_json")


def test_thousands_of_slice_boundaries_are_not_inlined_in_plan(spark, plan_of):
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": 4000,
        SMALL_INPUT_BYTES.key: 0,
        MIN_SLICE_ROWS.key: 20,
    }.items():
        session.conf.set(key, value)
    df = session.range(100_000).selectExpr("7L AS key", "id AS position")
    slicing = Slicing.plan(df, "key", ["position"])
    sliced_df = slicing.assign(df)
    assert len(slicing.cuts) > 4_000 and len(plan_of(sliced_df)) < 50_000
    assert sliced_df.filter("slice != greatest(ceil(position / 20), 1)").isEmpty()


def test_small_equipment_register_is_broadcast(spark, rough_dir, plan_of):
    inputs = InputTables(spark, rough_dir)
    readings_df = inputs.log().select("id", "timestamp")
    assert "BroadcastHashJoin" in extract_operators(
        plan_of(register.enrich(readings_df, inputs.equipment()))
    )


def test_zone_lookup_uses_equi_joins_without_python_udfs(
    large_spark, rough_dir, plan_of
):
    inputs = InputTables(large_spark, rough_dir)
    plan = plan_of(work_zones.detect_zone_visits(inputs.log(), inputs.zones()))
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|SinglePartition", plan)
