import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="outletflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("outletflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="outletflow-run-")


@pytest.fixture()
def odd_dir(data_dir):
    """The small tables with nulls, repeated rows and repeated keys, next to the scale folders."""
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("odd tables not present")
    return path
