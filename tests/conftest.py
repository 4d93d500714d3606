import os
from pathlib import Path

import pytest

from tests.support import LARGE_DATA_SETTINGS, SourceFolder, settings
from wattloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Shared Spark session. Its time zone is neither UTC nor Sydney, since results must not depend on it.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def source(tmp_path) -> SourceFolder:
    return SourceFolder(tmp_path / "source")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
