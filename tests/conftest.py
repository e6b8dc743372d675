import os
from pathlib import Path

import pytest

from rollbook.session import build_session
from tests.support.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the exported tables at each scale factor. If unset, only built-in tables are tested."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configured(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def configure(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield configure
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session", params=["exported", "odd"])
def data_dir(request) -> Path:
    """Return a data directory, parametrized over the exported tables and the small edge-case tables."""
    if request.param == "odd":
        return request.getfixturevalue("odd_dir")
    return request.getfixturevalue("data_root") / "sf0.01"
