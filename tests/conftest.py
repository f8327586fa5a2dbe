"""Shared Spark session and test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 copies
of the shop tables (and the small 'odd' copy with NULLs and repeated keys).
"""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cartwise.sources import load_shop_tables
from helpers import data_dir


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("cartwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cartwise.output.dir", os.path.join(scratch, "out"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(spark):
    return load_shop_tables(spark, os.path.join(data_dir(), "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark):
    return load_shop_tables(spark, os.path.join(data_dir(), "odd"))
