from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from sightline.session import build_session
from sightline.sources.tables import SCHEMAS
from tests.rough_tables import make_dirty_tables
from tests.support import LARGE_INPUT_SETTINGS, sample_dir, settings, write_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder of sample tables within TEST_DATA_DIR",
    )


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "sightline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # The suite runs hundreds of tiny queries, so favour fast JIT compilation and low memory over peak speed.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn256m"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # Use a time zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    return sample_dir(request.config.getoption("--tables", "sf0.01"))


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("rough"), **make_dirty_tables(seed=0))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(params=["small_input_plans", "large_input_plans"])
def any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test once with the query plans for small inputs and once with those for large inputs."""
    with settings(
        spark, LARGE_INPUT_SETTINGS if request.param == "large_input_plans" else {}
    ):
        yield
