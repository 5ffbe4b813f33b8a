import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rentloom.operators import joins
from rentloom.session import create_session
from tests.datasets import write_edge_case_tables, write_tables

# Disable broadcast joins and partition coalescing so that every operator takes the same code path
# as on a large cluster.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = create_session("rentloom tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_on_cluster(spark, monkeypatch) -> Iterator[None]:
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    for key, value in CLUSTER_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in CLUSTER_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "cluster"])
def either_path(request) -> None:
    if request.param == "cluster":
        request.getfixturevalue("as_on_cluster")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
