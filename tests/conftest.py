import os
from pathlib import Path

import pytest

from chartloom.schemas import INPUT_TABLES
from chartloom.session import build_session
from chartloom.sources.warehouse import Warehouse
from tests.odd_tables import EdgeCaseGenerator
from tests.support import write_input_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "3",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables in three sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables():
    return EdgeCaseGenerator(1).tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables):
    input_dir = tmp_path_factory.mktemp("odd")
    for table in INPUT_TABLES:
        write_input_file(input_dir, table, getattr(odd_tables, table.name))
    return str(input_dir)


@pytest.fixture
def warehouse(spark, odd_dir, tmp_path):
    """Return a warehouse backed by the edge-case tables, with a fresh output directory."""
    return Warehouse(spark, odd_dir, str(tmp_path / "out"))


@pytest.fixture
def blank(spark, tmp_path):
    """Return a warehouse with an empty input directory."""
    (tmp_path / "in").mkdir()
    return Warehouse(spark, str(tmp_path / "in"), str(tmp_path / "changes"))
