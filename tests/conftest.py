import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallydesk.session import (
    CHECKPOINT_SETTING,
    ROWS_PER_FILE,
    ROWS_PER_SLICE,
    WAREHOUSE_SETTING,
    build_session,
)
from tests.building import LandingZone

# Low thresholds make small inputs exercise the code paths for very large groups. The time zone is far from UTC.
STRESS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_SLICE.setting: "16",
    ROWS_PER_FILE.setting: "200",
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny plans, where large pages and the optimizing JIT compiler only add overhead.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g -Xmn512m"
        ),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        WAREHOUSE_SETTING: str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for name, value in STRESS_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def landing(tmp_path: Path) -> LandingZone:
    return LandingZone(tmp_path / "data")


@pytest.fixture
def out(tmp_path: Path) -> Path:
    return tmp_path / "out"


@pytest.fixture(scope="module")
def concurrently(request: pytest.FixtureRequest) -> Iterator[Callable]:
    """Run the selected cases of a parametrized test concurrently, since each uses only a few cores.

    The test calls `concurrently(request, check)`, where `check` takes the test's parameters.
    """
    futures: dict[str, Future] = {}

    def run_case(case_request: pytest.FixtureRequest, check: Callable) -> None:
        if case_request.node.nodeid not in futures:
            for item in request.session.items:
                if item.function is case_request.function:
                    futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        futures[case_request.node.nodeid].result()

    with ThreadPoolExecutor(6) as pool:
        yield run_case
        pool.shutdown(cancel_futures=True)
