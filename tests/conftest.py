import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from campaign_engine.queries.catalog import QUERIES
from campaign_engine.session import (
    BROADCAST_BYTES,
    MODELS_PER_BATCH,
    ROWS_PER_KEY,
    build_session,
)
from campaign_engine.sources.warehouse import Warehouse
from tests.support.warehouses import (
    make_edge_case_tables,
    make_no_buyer_tables,
    write_warehouse,
)

# Disable deadlines and shrinking: every example runs a Spark job, which is too slow for either.
settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")

# Maps each value of a test's `scenario` parameter to its (session, warehouse) fixture names.
SCENARIOS = {
    "sample": ("spark", "sample_dir"),
    "large_sample": ("spark", "large_sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "strained": ("strained_spark", "awkward_dir"),
    "no_buyers": ("spark", "no_buyers_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.buffer.pageSize": "2m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A session with broadcasts disabled and low thresholds, to exercise large-input code paths."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "-1")
    session.conf.set(ROWS_PER_KEY.key, "5")
    session.conf.set(MODELS_PER_BATCH.key, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def no_buyers_dir(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("no_buyers"), **make_no_buyer_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return Warehouse(spark, awkward_dir)


@pytest.fixture
def data_dir(request, scenario):
    return request.getfixturevalue(SCENARIOS[scenario][1])


@pytest.fixture
def result(request, scenario, running_queries):
    """The Arrow result of the query named by the test's `query` marker, run in its `scenario`."""
    return running_queries[_get_marked_query(request.node), scenario].result()


@pytest.fixture(scope="session", autouse=True)
def running_queries(request):
    """Run the selected queries in background threads, since small serial jobs leave cores idle."""

    def run_query(name, session, folder):
        return QUERIES[name](session, folder).toArrow()

    cases = dict.fromkeys(
        (_get_marked_query(item), item.callspec.params["scenario"])
        for item in filter(_uses_query_result, request.session.items)
    )
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, scenario): pool.submit(
            run_query, name, *map(request.getfixturevalue, SCENARIOS[scenario])
        )
        for name, scenario in cases
    }
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    items.sort(key=_uses_query_result)


def _uses_query_result(item):
    return "result" in item.fixturenames


def _get_marked_query(item):
    return item.get_closest_marker("query").args[0]
