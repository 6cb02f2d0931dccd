"""Shared fixtures for the local Spark session and sample data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tastekin.session import build_session
from tastekin.sources.scratch import clear_scratch


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The test tables are tiny, so tune only for start-up time and task overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    clear_scratch(session)
    session.stop()


@pytest.fixture(scope="session")
def tiny_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def computed_cases():
    return {}


@pytest.fixture
def concurrently(request, computed_cases):
    """Provide a helper that returns ``compute(**params)`` for the current parametrised case.

    Scheduling overhead dominates small Spark jobs, so the first case computes all selected cases
    concurrently. Each case still gets its own result or exception.
    """

    def get_result(compute):
        if request.node not in computed_cases:
            with ThreadPoolExecutor(5) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        computed_cases[case] = pool.submit(
                            compute, **case.callspec.params
                        )
        return computed_cases.pop(request.node).result()

    return get_result
