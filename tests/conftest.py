import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="roamledger-tests-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("roamledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The smallest scale of the shared test tables (the folder comes from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
