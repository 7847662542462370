import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_tables import generate_edge_case_tables, write_tables
from tillbook.operators.skew import HOT_KEY_ROWS_SETTING
from tillbook.runtime import session_builder
from tillbook.sources.snapshots import Store
from tillbook.sources.stored_table import PARTITION_ROWS_SETTING


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with DST to expose any dependence on the session time zone."""
    session = (
        session_builder("tillbook-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths: disable auto-broadcast and lower the hot-key threshold and partition size."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_KEY_ROWS_SETTING: "6",
        PARTITION_ROWS_SETTING: "20",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def small_partitions(spark: SparkSession) -> Iterator[None]:
    """Store keyed tables in partitions of about a thousand rows."""
    spark.conf.set(PARTITION_ROWS_SETTING, "1000")
    yield
    spark.conf.unset(PARTITION_ROWS_SETTING)


@pytest.fixture
def unmerged_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE so the eight shuffle partitions are never coalesced, however small they are."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture(scope="session")
def shop_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["shop_data", "odd_data"])
def any_data(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
