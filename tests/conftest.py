"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import write_dataset
from timepoint.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Use a DST time zone and tiny Arrow batches to expose time zone or batch size assumptions.
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    session = build_session("timepoint tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def plan_of(capsys):
    """Provide a function that returns a DataFrame's physical plan as a string."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset, which has enough days and routes to evaluate the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small dataset with ties, boundary values, nulls and hot keys, and return its path."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
