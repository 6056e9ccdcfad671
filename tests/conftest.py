import os
from pathlib import Path

import pytest

from plybank.session import build_session
from plybank.sources.warehouse import Warehouse
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to expose time-zone-dependent expressions.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            # Disable the optimising JIT compiler: it does not pay off for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(sample_data, tmp_path_factory):
    """Create a data directory containing the sf0.01 sample and all edge-case rows."""
    return write_data_folder(
        tmp_path_factory.mktemp("data"), EDGE_CASE_ROWS, sample_data / "sf0.01"
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "game bank"))
