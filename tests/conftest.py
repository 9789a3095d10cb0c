import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from haulsight import session
from tests import rough_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        # Use a half-hour offset with daylight saving to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # Few test queries run long enough to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    spark_session = session.get_session("haulsight-tests", "local[*]", conf)
    spark_session.sparkContext.setLogLevel("OFF")
    return spark_session


def _create_configured_session(spark, settings: dict):
    new_session = spark.newSession()
    for setting, value in settings.items():
        new_session.conf.set(setting.key, value)
    return new_session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that treats small tables as large: sliced keys, no broadcast hints, chunked backlogs."""
    settings = {
        session.SMALL_INPUT_BYTES: 0,
        session.MIN_SLICE_ROWS: 5,
        session.BROADCAST_BYTES: 0,
    }
    return _create_configured_session(
        spark, settings | {session.BACKLOG_BATCH_BYTES: 40_000}
    )


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Return a session that treats grid cells with only a few points as dense."""
    return _create_configured_session(spark, {session.CELL_POINTS: 6})


@pytest.fixture
def plans_run_by(spark):
    """``plans_run_by(action)`` calls ``action`` and returns the physical plan of each query that it ran."""

    def get_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            query.executionId(): query
            for query in map(executions.apply, range(executions.size()))
        }

    def capture_plans(action) -> list[str]:
        before = get_executions()
        action()
        return [
            query.physicalPlanDescription()
            for exec_id, query in get_executions().items()
            if exec_id not in before
        ]

    return capture_plans


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("rough-fleet")
    rough_fleet.write(folder)
    return str(folder)


@pytest.fixture(scope="session")
def case_pool(spark):
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, case_pool):
    """``side_by_side(check)`` runs ``check(name)`` concurrently for the cases of a test parametrized by ``name``.

    Small queries are dominated by single-threaded planning, so the first case submits all selected cases to a
    thread pool, and each case waits for its own result. ``check`` may use only session-scoped fixtures.
    """
    pool, futures = case_pool

    def run(check) -> None:
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, item.callspec.params["name"])
        futures[request.node.nodeid].result()

    return run
