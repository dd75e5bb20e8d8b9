import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import write_landing
from tests.tied_rows import generate_tied_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large, fractional-hour UTC offset to expose any dependence on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, small_tables, tmp_path_factory) -> str:
    """Combine the small tables with handwritten edge-case rows, storing each table as a folder of two files."""
    folder = tmp_path_factory.mktemp("odd")
    write_landing(folder, **EDGE_CASE_ROWS)
    for table in EDGE_CASE_ROWS:
        (folder / f"{table}.parquet" / "plain.parquet").write_bytes(
            Path(small_tables, f"{table}.parquet").read_bytes()
        )
    return str(folder)


@pytest.fixture(scope="session")
def tied_tables(spark, tmp_path_factory) -> str:
    return write_landing(tmp_path_factory.mktemp("tied"), **generate_tied_rows(seed=1))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_landing(
        tmp_path_factory.mktemp("empty"), **{table: [] for table in EDGE_CASE_ROWS}
    )
