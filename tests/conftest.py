"""Shared fixtures: a session-scoped SparkSession and the input data directories for query tests."""

import os
import random
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedloom.schemas import TABLE_SCHEMAS
from feedloom.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, DATA_SETS, settings, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with a large UTC offset.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write each edge-case table to three Parquet files in random row order and return the directory."""
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables().items():
        random.Random(name).shuffle(rows)
        for part in range(3):
            write_rows(
                folder / f"{name}.parquet" / f"part-{part}.parquet", name, rows[part::3]
            )
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, [])
    return str(folder)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=DATA_SETS)
def data_dir(request, spark) -> Iterator[str]:
    """Yield each dataset's directory with its Spark configuration applied."""
    with settings(spark, DATA_SETS[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")
