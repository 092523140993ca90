import os

import pytest

from clickrank.session import local_session_builder
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession whose time zone has a half-hour offset and daylight saving time, to expose time zone dependencies."""
    session = (
        local_session_builder(8)
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def shop_data(data_root):
    """Path to a dataset with four days of e-commerce traffic."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Path to small edge-case tables covering boundaries, ties, nulls, duplicates and extreme values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return str(input_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def own_shared_folder(spark, tmp_path):
    """A new SparkSession and the isolated checkpoint directory where it stores intermediate tables."""
    session = spark.newSession()
    checkpoint_dir = tmp_path / "shared"
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(checkpoint_dir))
    return session, checkpoint_dir
