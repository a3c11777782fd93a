"""Shared fixtures: a local Spark session and the data directories that every query is tested on.

`TEST_DATA_DIR` points to the generated datasets, which are used to compare queries with their reference SQL and to
check that models learn. Those tests are skipped if it is unset. The brute-force comparisons run on "awkward", a set of
small edge-case tables built by the tests. To run them on a generated dataset too, list it in `TEST_DATA_SETS`, for
example "awkward,sf0.01".
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from slideloom.runtime import build_session
from tests.awkward import write_edge_case_tables

DATA_SETS = os.environ.get("TEST_DATA_SETS", "awkward").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    project_root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [project_root, os.environ.get("PYTHONPATH")])
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(directory)
    return str(directory)


def _generated_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the generated data")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def generated_dir() -> str:
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_generated_dir() -> str:
    return _generated_data_dir("sf0.1")


@pytest.fixture(scope="session", params=DATA_SETS)
def data_dir(request) -> str:
    return (
        request.getfixturevalue("awkward_dir")
        if request.param == "awkward"
        else _generated_data_dir(request.param)
    )
