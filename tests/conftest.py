"""Shared fixtures for the Spark session, test datasets and forced group slicing."""

import os
from pathlib import Path

import pytest

from tests.helpers import configured
from tests.schemes import edge_case_scheme, small_scheme, write_tables
from tillsweep.operators.ordered import MIN_SLICE_SETTING
from tillsweep.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tillsweep-tests",
        master="local[*]",
        config={
            "spark.driver.memory": "6g",
            # One JVM runs tens of thousands of jobs: enlarge the code cache and limit UI history.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Australia/Sydney",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["whole", "sliced"])
def slicing(request, spark):
    """Run a test twice: with small groups left unsliced, and with slicing forced on them."""
    settings = {MIN_SLICE_SETTING: "1"} if request.param == "sliced" else {}
    with configured(spark, settings):
        yield request.param


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> Path:
    """Write small tables of edge-case values and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), edge_case_scheme())


@pytest.fixture
def scheme(tmp_path):
    """Return a factory that writes the small scheme with table overrides and returns its path."""
    return lambda **tables: str(
        write_tables(tmp_path / "input", {**small_scheme(), **tables})
    )


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")
