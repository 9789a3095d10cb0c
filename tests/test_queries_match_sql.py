"""Test that every query expressible in SQL matches its reference SQL statement."""

import pytest

from haulsight.queries.catalog import QUERIES
from tests.building import write_tables
from tests.comparing import STATEMENTS, assert_matches_sql

NEIGHBOUR_SEARCHES = (
    "close_encounters",
    "theft_witnesses",
    "theft_nearest_fuel_bay",
    "theft_hotspot_clusters",
)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


def test_every_sql_statement_has_registered_query():
    assert set(STATEMENTS) <= set(QUERIES)


@pytest.mark.parametrize("name", NEIGHBOUR_SEARCHES)
def test_dense_neighbour_search_matches_sql_on_dirty_data(
    crowded_spark, rough_dir, side_by_side, name
):
    side_by_side(
        lambda name: assert_matches_sql(
            QUERIES[name](crowded_spark, rough_dir), name, rough_dir
        )
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_no_findings(spark, empty_dir, side_by_side, name):
    def assert_no_findings(name: str) -> None:
        rows = QUERIES[name](spark, empty_dir).collect()
        if name == "theft_threshold_backtest":
            assert [row.alerts for row in rows] == [0] * 8
        else:
            assert rows == []

    side_by_side(assert_no_findings)
