import os
from pathlib import Path

import pytest

from liftledger import Warehouse, build_session
from tests.invented import write_edge_case_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            # Use a time zone with daylight saving time to verify that results do not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of a small edge-case warehouse with nulls, duplicates, ties and boundary timestamps."""
    warehouse_dir = tmp_path_factory.mktemp("odd-warehouse")
    write_edge_case_warehouse(warehouse_dir)
    return str(warehouse_dir)


@pytest.fixture
def odd_warehouse(spark, odd_dir) -> Warehouse:
    return Warehouse.in_folder(spark, odd_dir)


def _get_test_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
