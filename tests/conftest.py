import os
from functools import partial
from pathlib import Path

import pytest

from tenantlens.session import build_session
from tenantlens.sinks.lakehouse import Lakehouse
from tests.awkward import EdgeCaseTables
from tests.support import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler: it costs more than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample datasets at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTables(seed=1).tables()
    )


@pytest.fixture
def source(spark, tmp_path):
    """Provide a function that writes tables to the test's source directory and returns its path."""
    return partial(write_source, tmp_path / "source")


@pytest.fixture
def lake(spark) -> Lakehouse:
    return Lakehouse.temporary(spark)
