import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from builders import SEED_CUSTOMERS, SEED_ITEMS, SEED_ORDERS, SEED_PRODUCTS, make_tables


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="orderlens-test-warehouse-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("orderlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", warehouse)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="orderlens-test-")


@pytest.fixture
def seed(spark):
    return make_tables(spark, SEED_CUSTOMERS, SEED_PRODUCTS, SEED_ORDERS, SEED_ITEMS)
