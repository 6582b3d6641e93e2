import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("dunwell-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    from dunwell.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="dunwell-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return DATA_ROOT
