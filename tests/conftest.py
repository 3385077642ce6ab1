import os

import pytest
from pyspark.sql import SparkSession

from shelfmark.schemas import TABLES
from shelfmark.session import build_session
from shelfmark.sources.scratch import CHECKPOINT_DIR_CONF
from tests.awkward_data import write_edge_case_data
from tests.support import append_parquet_file

# The suite runs thousands of tiny jobs, which don't benefit from the optimising JIT compiler.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a non-UTC time zone, so every test also checks for time zone independence."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(SHORT_JOB_JVM_OPTIONS),
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_data(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLES:
        append_parquet_file(data_dir, table_name, [])
    return str(data_dir)
