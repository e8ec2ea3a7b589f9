"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cohortlens.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST, so that results cannot depend on running in UTC."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return the directory of the realistic sample dataset (about 2,000 accounts)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    """Write small tables made up mostly of edge-case rows and return their directory."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(output_dir)
    return output_dir


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request) -> Path:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def scattered(spark):
    """Create a session that simulates a cluster: no automatic broadcasts, many partitions and Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="session")
def start_cases(spark, request):
    """Yield a function that submits ``run_case(name)`` for each selected test case and returns the futures by name.

    Queries on small tables leave most cores idle, so running them concurrently saves minutes.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:

        def submit_cases(test_func, run_case):
            names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_func
            ]
            return {name: pool.submit(run_case, name) for name in names}

        yield submit_cases
        pool.shutdown(cancel_futures=True)
