import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from haulbook.session import build_session
from haulbook.sources.database import Database
from tests import fleet
from tests.support import LARGE_DATA_CONF, settings, write_table


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a non-UTC zone to expose any dependence on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths by disabling broadcasts and shuffle partition coalescing."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_scale(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("at_scale")


@pytest.fixture
def database(spark: SparkSession, tmp_path: Path) -> Database:
    """Create a database of the sample fleet's tables. Its path contains a space to exercise path handling."""
    for spec, rows in fleet.TABLES.items():
        write_table(tmp_path / "source", spec, rows)
    return Database(spark, str(tmp_path / "the books")).create(
        Database(spark, str(tmp_path / "source"))
    )
