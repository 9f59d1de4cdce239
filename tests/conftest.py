"""Shared fixtures, including the local Spark session and sample data directories."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from leafstack.operators.series import MIN_BLOCK_ROWS_SETTING
from leafstack.session import build_session, configure_session
from leafstack.sinks.output import Output


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to this process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_session(min(os.cpu_count(), 8), settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def data(tmp_path) -> Path:
    """Create an empty directory for input tables."""
    (tmp_path / "data").mkdir()
    return tmp_path / "data"


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the end of the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Create a session that forces large-table code paths on small data: keys split into blocks and shuffle joins."""
    session = spark.newSession()
    configure_session(session)
    session.conf.set(MIN_BLOCK_ROWS_SETTING, 3)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def background():
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, background):
    """Provide a function that returns ``func(**params)`` for the current parametrized test case.

    The first case submits all selected cases to a thread pool, because one job on small tables leaves most cores idle.
    """
    pool, futures = background

    def get_result(func):
        if request.node not in futures:
            cases = [
                case
                for case in request.session.items
                if case.function is request.function
            ]
            futures.update(
                {case: pool.submit(func, **case.callspec.params) for case in cases}
            )
        return futures.pop(request.node).result()

    return get_result
