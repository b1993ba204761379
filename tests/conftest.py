import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from kithgate import Store, Tables, build_session
from kithgate.plans.staging import SMALL_ROWS_SETTING
from tests.odd_tables import EdgeCaseTables
from tests.support import write_source

CONCURRENT_CASES = 6

_future_key = pytest.StashKey[Future]()


def pytest_pyfunc_call(pyfuncitem):
    """Run the parametrized cases of a `concurrent` test in a thread pool, since small Spark jobs mostly wait.

    These tests may use only their own parameters and session-scoped fixtures. Each case is reported separately.
    """
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if _future_key not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        kwargs = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(CONCURRENT_CASES) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_func:
                    item.stash[_future_key] = pool.submit(
                        test_func, **kwargs | item.callspec.params
                    )
    pyfuncitem.stash[_future_key].result()
    return True


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Small tables need little memory, and a JVM that reuses it starts up much faster.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=600m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def session_with(spark):
    """Return a factory for isolated Spark sessions with config overrides."""

    def create_session(settings: dict):
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def large_spark(session_with):
    """Return a session with small-table optimizations disabled, so test data exercises the large-table plans."""
    return session_with(
        {
            SMALL_ROWS_SETTING: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 3,
        }
    )


@pytest.fixture(scope="session")
def sessions(spark, large_spark):
    """Return both Spark sessions keyed by name, for parametrized tests."""
    return {"small": spark, "large": large_spark}


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_folder():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_source(spark, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("odd"), EdgeCaseTables(seed=1).rows())


@pytest.fixture(scope="session")
def sources(data_folder, odd_source, tmp_path_factory):
    """Return source directories keyed by name, for parametrized tests."""
    empty_source = write_source(tmp_path_factory.mktemp("empty"), {})
    return {
        "odd": odd_source,
        "empty": empty_source,
        **{name: str(data_folder / name) for name in ("sf0.01", "sf0.1")},
    }


@pytest.fixture
def make_source(spark, tmp_path_factory):
    """Return a factory that writes a source directory from row lists keyed by table name."""
    return lambda **rows: write_source(tmp_path_factory.mktemp("source"), rows)


@pytest.fixture
def make_tables(spark, make_source):
    return lambda **rows: Tables.from_folder(spark, make_source(**rows))


@pytest.fixture
def make_store(spark, make_source, tmp_path_factory):
    return lambda **rows: Store(
        spark, str(tmp_path_factory.mktemp("store")), make_source(**rows)
    )
