import os
import uuid

import pytest
from pyspark.sql import SparkSession

from lootline.operators.balance import MIN_HOT_ROWS
from lootline.sinks.warehouse import Warehouse
from lootline.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.building import IncrementalDataSource, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a non-UTC SparkSession in which even tiny inputs have hot keys and span many tasks."""
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "4g",
        MIN_HOT_ROWS: "4",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Provide a function that overrides a Spark config value for the duration of the test."""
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


@pytest.fixture
def open_warehouse(spark, tmp_path):
    """Provide a factory that opens the test's warehouse with an empty catalog, simulating a new process."""
    return lambda: Warehouse(
        spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}"
    )


@pytest.fixture
def warehouse(open_warehouse):
    return open_warehouse()


@pytest.fixture
def table_of(spark, tmp_path):
    """Provide a factory that writes rows to the named input table and reads it back as a DataFrame."""
    return lambda name, rows: read_table(
        spark, write_tables(tmp_path / uuid.uuid4().hex, **{name: rows}), name
    )


@pytest.fixture
def feed(spark, tmp_path):
    return IncrementalDataSource(spark, tmp_path / "feed")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


def _get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_data():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return _get_data_dir("sf0.1")
