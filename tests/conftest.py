from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_shop import generate_edge_case_tables
from tests.support import sample_data_path, write_data_dir
from tillhouse.plans.skew import HOT_KEY_ROWS_SETTING
from tillhouse.session import build_session, changed_settings


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--shops",
        default="hot-1",
        help="the data on which every job is compared with its SQL: a comma-separated list of odd-<seed>,"
        " hot-<seed>, empty and folders in TEST_DATA_DIR",
    )


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "tillhouse tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Thousands of tiny plans run once each, so the optimizing JIT compiler would only add overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def everything_hot(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths: lower the hot-key threshold, disable auto-broadcast and partition coalescing."""
    large_table_settings = {
        HOT_KEY_ROWS_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, large_table_settings):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(0)
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
