"""Shared pytest fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import replace

import pytest
from pyspark.sql import SparkSession

from lectern.learning.registry import MODELS, create_learners
from lectern.session import build_session
from lectern.sources.tables import SCHEMAS
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[8]",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("lectern-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folders sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def data() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(folder, list(SCHEMAS))
    return folder


@pytest.fixture
def few_trees(monkeypatch: pytest.MonkeyPatch) -> None:
    """Use smaller tree ensembles for end-to-end tests of the model search."""
    default_learners = create_learners()
    forest = replace(default_learners["random_forest_cls"], trees=3)
    stacking = default_learners["stacking_lsvc_logreg_rf"]
    small_learners = {
        name: replace(default_learners[name], iterations=3)
        for name in ("hist_gradient_boosting", "xgboost_cls")
    }
    small_learners |= {
        "random_forest_cls": forest,
        "stacking_lsvc_logreg_rf": replace(stacking, bases=(forest,)),
    }
    for name, learner in small_learners.items():
        monkeypatch.setitem(MODELS, name, lambda seed, learner=learner: learner)
