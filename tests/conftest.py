import os
from itertools import count

import pytest

from barwright.session import CHECKPOINT_SETTING, build_session
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC to expose time-zone-dependent behavior."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes input tables to a new directory and returns its path."""
    counter = count()
    return lambda **rows_by_table: write_tables(
        tmp_path / f"input-{next(counter)}", **rows_by_table
    )


@pytest.fixture
def out(tmp_path):
    """Return a job output directory path that contains a space."""
    return tmp_path / "job output"


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values, restoring the originals after the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
