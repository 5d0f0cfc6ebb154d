import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.building import generate_edge_case_tables, write_extract
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Extract, Warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        # Retry a failed task once, as a cluster would on another executor.
        "local[*,2]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset so tests catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the shared sample dataset for a small retailer."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case extract with many nulls, blanks, ties and duplicates."""
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: Mapping[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def broadcast_up_to(
    configure: Callable[[Mapping[str, str]], None],
) -> Callable[[str], None]:
    """Return a function that sets the broadcast join threshold for the test."""
    return lambda threshold: configure(
        {"spark.sql.autoBroadcastJoinThreshold": threshold}
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stocked(warehouse: Warehouse, tmp_path: Path) -> Callable[..., Warehouse]:
    """Return a function that seeds the warehouse with rows keyed by table name."""

    def seed_warehouse(**tables: list[dict]) -> Warehouse:
        warehouse.adopt(
            Extract(warehouse.spark, write_extract(tmp_path / "extract", **tables))
        )
        return warehouse

    return seed_warehouse
