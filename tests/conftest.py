"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import uuid

import pytest

from reelfit.operators.lookup import BROADCAST_LIMIT_SETTING
from reelfit.session import build_session
from tests.made_up import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xmn1g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcast(spark):
    """Treat every lookup table as too large to broadcast."""
    spark.conf.set(BROADCAST_LIMIT_SETTING, "0")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Mount ``tmp_path`` at a ViewFs URI that only Hadoop can open."""
    mount_table = f"store{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark.sparkContext._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"
