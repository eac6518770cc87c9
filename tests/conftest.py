"""Shared Spark session for the tests: local, small shuffles, a private checkpoint folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .appName("tidemark-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", checkpoint)
               .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
               .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
               .config("spark.hadoop.fs.file.impl.disable.cache", "true")
               .config("spark.sql.session.timeZone", "America/Sao_Paulo")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from compare import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    from compare import data_dir
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    from compare import data_dir
    return data_dir("odd") if os.path.isdir(data_dir("odd")) else data_dir("sf0.001")
