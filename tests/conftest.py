"""Shared fixtures and hooks for running Spark tests concurrently.

Jobs on small tables mostly wait for Spark's scheduler, so they parallelize well. A test that needs
only ``spark``, ``tmp_path``, the data folders and its parameters runs in a thread pool. It gets its
own session, so it can safely change session settings. ``--workers 1`` disables the pool.
"""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tastemill.session import build_session
from tastemill.sources.tables import SCHEMAS
from tests.helpers import write_rows
from tests.odd_tables import write_edge_case_tables

DATA_DIR_FIXTURES = {"small_dir", "medium_dir", "odd_dir", "empty_dir"}


def pytest_addoption(parser):
    parser.addoption(
        "--workers", type=int, default=6, help="how many Spark tests run at once"
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Wait for the result of a test submitted to the thread pool instead of running it again."""
    future = pyfuncitem.funcargs.get("pooled_tests", {}).get(pyfuncitem)
    if future is None:
        return None
    future.result()
    return True


@pytest.fixture(scope="session")
def pooled_tests(request, root_session, tmp_path_factory):
    workers = request.config.getoption("--workers")
    futures = {}
    with ThreadPoolExecutor(workers) as pool:
        for test in request.session.items if workers > 1 else []:
            kwargs = dict(test.callspec.params) if hasattr(test, "callspec") else {}
            fixture_names = (
                inspect.signature(test.function).parameters.keys() - kwargs.keys()
            )
            if "spark" in fixture_names and fixture_names <= {
                "spark",
                "tmp_path",
                *DATA_DIR_FIXTURES,
            }:
                kwargs |= {
                    name: request.getfixturevalue(name)
                    for name in fixture_names & DATA_DIR_FIXTURES
                }
                if "tmp_path" in fixture_names:
                    kwargs["tmp_path"] = tmp_path_factory.mktemp("test")
                futures[test] = pool.submit(
                    test.function, root_session.newSession(), **kwargs
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def root_session(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        # Small memory pages and fast compilation speed up the thousands of tiny stages.
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Retain enough history for concurrent tests to find their own jobs in the status tracker.
        "spark.ui.retainedJobs": "5000",
        "spark.ui.retainedStages": "10000",
        # Use a non-UTC time zone to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def spark(root_session, pooled_tests):
    return root_session.newSession()


def get_sample_data_dir(scale_factor):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(root_session, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(root_session, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_rows(folder, name, [])
    return str(folder)
