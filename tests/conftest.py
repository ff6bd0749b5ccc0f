import os
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from caseflow.session import build_session
from caseflow.storage.warehouse import Warehouse
from tests.builders import append_input_tables
from tests.odd_tables import generate_edge_case_tables

TEST_SETTINGS = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = TEST_SETTINGS | {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a sample large enough to evaluate model or sketch accuracy."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return append_input_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return append_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stopping_at():
    """Return a context manager that patches an attribute to fail when called and asserts that the failure occurs."""

    @contextmanager
    def inject_failure(target, attribute: str):
        with patch.object(
            target, attribute, side_effect=SimulatedJobFailure("the job was stopped")
        ):
            with pytest.raises(
                (SimulatedJobFailure, StreamingQueryException),
                match="the job was stopped",
            ):
                yield

    return inject_failure
