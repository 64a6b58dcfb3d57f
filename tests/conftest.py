import os
from pathlib import Path

import pytest

from bricktape.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Realistic source tables of about 30,000 sales and 80 tickers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small synthetic source tables with many nulls, duplicates, hot keys and malformed strings."""
    return made_up.write_sources(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_sources()
    )


@pytest.fixture(scope="session")
def sound_dir(tmp_path_factory) -> str:
    return made_up.write_sources(
        tmp_path_factory.mktemp("sound"), **made_up.make_valid_sources()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
