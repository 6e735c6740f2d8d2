"""Fixtures for the Spark session and the input datasets used in end-to-end query tests."""

import os
from pathlib import Path

import pytest

from barmill.session import build_session
from barmill.warehouse.layers import Warehouse
from tests.awkward import awkward_tables
from tests.helpers import connect_duckdb, write_tables

TABLE_BUILDERS = {"awkward": awkward_tables, "empty": dict}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward,empty",
        help="comma-separated table sets: folders in TEST_DATA_DIR, 'awkward' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST; results must not depend on the time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.open(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    if request.param in TABLE_BUILDERS:
        return write_tables(
            tmp_path_factory.mktemp(request.param), **TABLE_BUILDERS[request.param]()
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection
