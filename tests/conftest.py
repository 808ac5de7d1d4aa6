"""Shared fixtures: the Spark session, source tables and a trained model."""

import os
from pathlib import Path

import pytest

from holdfast.plans import modelling
from holdfast.session import build_session
from holdfast.sources.tables import table_path
from tests.awkward_tables import generate_edge_case_tables
from tests.planted_tables import generate_synthetic_tables
from tests.support import connect_duckdb, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # AQE would coalesce small inputs into one partition and hide partition boundary bugs.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Results must not depend on the session time zone, so test in one with daylight saving.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def source() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def sql(source):
    return connect_duckdb(source)


@pytest.fixture(scope="session")
def extract(source) -> str:
    return table_path(source, "customer_records")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def planted_source(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("planted"), **generate_synthetic_tables()
    )


@pytest.fixture(scope="session", params=["source", "planted_source"])
def any_source(request) -> str:
    """Parametrize over the warehouses that have enough customers to fit models."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def training_run(spark, extract, tmp_path_factory):
    """Train both models on the extract and return the model path and the comparison rows."""
    path = str(tmp_path_factory.mktemp("models"))
    return path, modelling.train_and_compare(spark, extract, path).collect()


@pytest.fixture(scope="session")
def model_path(training_run) -> str:
    return training_run[0]
