import os

import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.support import write_tables
from tillhouse.session import build_local_session
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import open_target


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.shuffle.partitions": "3",
        # DST transitions skip midnight in this zone. Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_local_session(8, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def scratch(spark):
    return Scratch(spark)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, target):
    return open_target(spark, None, target)


@pytest.fixture(scope="session")
def small_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {name: [] for name in generate_edge_case_tables()},
    )
