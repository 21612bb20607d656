"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from islario.runtime.scratch import materialize
from islario.runtime.session import TASK_ROWS_SETTING, build_session
from tests import awkward

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with a large UTC offset and DST to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def tiny_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    """Create a small data directory in which nearly every row is an edge case."""
    return awkward.write_data_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    """Create a data directory with empty tables."""
    return awkward.write_data_folder(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def small_tasks(spark):
    """Lower the per-task row limit so that even small groups are split across tasks."""
    spark.conf.set(TASK_ROWS_SETTING, "7")
    yield
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.fixture
def watch_writes(monkeypatch):
    """Provide a function that spies on a module's ``materialize`` calls and returns a live list of their results."""

    def install_spy(module):
        def materialize_spy(*args, **kwargs):
            materialized_dfs.append(materialize(*args, **kwargs))
            return materialized_dfs[-1]

        materialized_dfs = []
        monkeypatch.setattr(module, "materialize", materialize_spy)
        return materialized_dfs

    return install_spy


@pytest.fixture(params=["whole", "split"])
def either_task_size(request):
    """Run a test twice: with the default per-task row limit and with groups split across tasks."""
    if request.param == "split":
        request.getfixturevalue("small_tasks")
