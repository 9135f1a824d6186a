from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from marquee.session import DEFAULT_CONF, ensure_checkpoint_dir

    builder = (SparkSession.builder.master("local[*]").appName("marquee-tests")
               .config("spark.sql.shuffle.partitions", "8"))
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ensure_checkpoint_dir(session)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    from tests.oracle import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    from tests.oracle import data_dir
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    from tests.oracle import data_dir
    return data_dir("odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
