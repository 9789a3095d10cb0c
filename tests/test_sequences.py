"""Test that sliced window operators match plain Python loops and distribute skewed keys across tasks."""

import random
import statistics
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from haulsight.operators import sequence
from haulsight.operators.joins import as_of_join, fits_broadcast, lookup_join
from haulsight.operators.quantiles import exact_medians
from haulsight.operators.slices import SLICE_COLUMN, Slicing
from haulsight.plans.steps import log_steps, track_steps
from tests.building import (
    timestamp_at,
    make_df,
    make_log_row,
    records,
    collect_sorted_tuples,
)

SCHEMA = "id bigint, position bigint, value bigint"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate skewed rows sorted by key and position. Two hot keys account for most rows."""
    rng = random.Random(2)
    keys = rng.choices([7, -(2**63), *range(100, 140)], [40, 25, *[1] * 40], k=3_000)
    return sorted(
        (key, position, rng.randint(-50, 50))
        for position, key in enumerate(keys, start=-1_500)
    )


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def test_lag_crosses_slice_boundaries(large_spark, rows):
    lagged_df = sequence.with_previous(
        make_df(large_spark, SCHEMA, rows), "id", ["position"], ["value"]
    )
    assert lagged_df.select(SLICE_COLUMN).distinct().count() > 10
    expected = [
        (*row, previous[2])
        for group in group_by_key(rows)
        for previous, row in zip([(None,) * 3, *group], group)
    ]
    assert collect_sorted_tuples(lagged_df.drop(SLICE_COLUMN)) == expected


@pytest.mark.parametrize("copies", [1, 2_000])
def test_lag_deduplicates_to_first_row_per_position(large_spark, rows, copies):
    rows_with_duplicates = rows + [
        (key, position, value + 100)
        for key, position, value in rows + rows[-1:] * copies
    ]
    df = make_df(large_spark, SCHEMA, rows_with_duplicates)
    lagged_df = sequence.with_previous(
        df, "id", ["position"], ["value"], first_by="value"
    )
    expected = [
        (*row, previous[2])
        for group in group_by_key(rows)
        for previous, row in zip([(None,) * 3, *group], group)
    ]
    assert collect_sorted_tuples(lagged_df.drop(SLICE_COLUMN)) == expected


def test_running_aggregates_cross_slice_boundaries(large_spark, rows):
    df = make_df(large_spark, SCHEMA, rows)
    order_by = ["position"]
    value_col = col("value")
    sliced_df = Slicing.plan(df, "id", order_by).assign(df)
    sliced_df = sequence.with_running_sums(sliced_df, "id", order_by, total=value_col)
    sliced_df = sequence.with_preceding_max(sliced_df, "id", order_by, record=value_col)
    sliced_df = sequence.with_following_min(sliced_df, "id", order_by, low=value_col)
    expected = []
    for group in group_by_key(rows):
        values = [row[2] for row in group]
        preceding_maxima = [None, *accumulate(values, max)]
        following_minima = [
            *reversed(list(accumulate(reversed(values[1:]), min))),
            None,
        ]
        expected += [
            (*row, *aggregates)
            for row, *aggregates in zip(
                group, accumulate(values), preceding_maxima, following_minima
            )
        ]
    assert collect_sorted_tuples(sliced_df.drop(SLICE_COLUMN)) == expected


@pytest.mark.parametrize("pause", [2, 9, 10_000])
def test_runs_are_merged_across_any_number_of_slices(large_spark, rows, pause):
    df = make_df(large_spark, SCHEMA, rows)
    intervals_df = Slicing.plan(df, "id", ["position"]).assign(df)
    intervals_df = intervals_df.withColumns(
        {"started_at": col("position"), "ended_at": col("position")}
    )
    runs_df = sequence.merge_runs(
        intervals_df, ["id"], col("position") - pause, {"value": F.sum}
    )
    expected = []
    for key, position, value in rows:
        if expected and expected[-1][0] == key and position - expected[-1][2] <= pause:
            expected[-1] = (key, expected[-1][1], position, expected[-1][3] + value)
        else:
            expected.append((key, position, position, value))
    assert collect_sorted_tuples(runs_df) == expected


def test_medians_are_exact(large_spark, rows):
    medians_df = exact_medians(
        make_df(large_spark, SCHEMA, rows), "id", "value", unique_by="position"
    )
    assert collect_sorted_tuples(medians_df) == [
        (group[0][0], statistics.median(row[2] for row in group))
        for group in group_by_key(rows)
    ]


@pytest.mark.parametrize(
    ("steps", "fault"),
    [
        (log_steps, {}),
        (log_steps, {"timestamp": timestamp_at(0)}),
        (
            log_steps,
            {"timestamp": timestamp_at(0), "log_id": 0, "loaded_at": timestamp_at(0)},
        ),
        (track_steps, {}),
        (track_steps, {"timestamp": timestamp_at(0)}),
        (track_steps, {"location": "POINT EMPTY"}),
    ],
)
def test_skewed_machine_id_is_split_across_slices(large_spark, steps, fault):
    hot_key_rows = [make_log_row(i, i) | fault for i in range(2_000)]
    other_rows = [make_log_row(i, i, id=i % 200 + 2) for i in range(2_000, 6_000)]
    slice_sizes_df = (
        steps(make_df(large_spark, "iot_log", hot_key_rows + other_rows))
        .groupBy("id", SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 400


def test_lookup_join_handles_hot_keys_when_too_large_to_broadcast(large_spark, rows):
    entries = [(key, f"entry {key}") for key in (7, 100, 101, 999)]
    lookup_df = make_df(large_spark, "id bigint, entry string", entries)
    assert not fits_broadcast(lookup_df)
    joined_df = lookup_join(
        make_df(large_spark, SCHEMA, [*rows, (None, 9_999, 0)]), lookup_df, ["id"]
    )
    assert collect_sorted_tuples(joined_df) == [
        (None, 9_999, 0, None),
        *((*row, dict(entries).get(row[0])) for row in rows),
    ]


def test_as_of_join_matches_latest_change_at_or_before_each_probe(large_spark):
    rng = random.Random(3)
    changes = [
        (rng.choice([1, 1, 1, 2]), timestamp_at(rng.randrange(100)), change_id)
        for change_id in range(300)
    ]
    probes = [
        (rng.choice([1, 1, 2, 3]), timestamp_at(rng.randrange(-5, 105)), probe_id)
        for probe_id in range(600)
    ]
    joined_df = as_of_join(
        make_df(large_spark, "id bigint, time timestamp, probe bigint", probes),
        make_df(large_spark, "id bigint, time timestamp, change bigint", changes),
        "id",
        "time",
        "change",
    )
    actual = {
        row["probe"]: row["change"]
        for row in records(joined_df.select("probe", "entry.change"))
    }
    for key, time, probe_id in probes:
        assert (
            actual[probe_id]
            == max(
                (c for c in changes if c[0] == key and c[1] <= time), default=(None,)
            )[-1]
        )
