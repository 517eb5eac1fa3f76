import os

import pytest

from reelmill.session import build_session
from reelmill.sources.corpus import Corpus
from tests import awkward
from tests.building import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_rows(spark, tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="module", params=["awkward_rows", "large"])
def folder(request) -> str:
    """Return the snapshot path: first the hand-built edge-case snapshot, then the large one."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def corpus(spark, tmp_path) -> Corpus:
    return Corpus(spark, str(tmp_path / "corpus"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def fragmented(configure):
    """Use many partitions and tiny Arrow batches so small inputs also cross their boundaries."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
