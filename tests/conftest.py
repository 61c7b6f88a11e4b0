import os
from pathlib import Path

import pytest

from tabspark.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Fail on a missing join condition instead of running an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to a dataset large enough for the models to reach their typical quality."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write the edge-case dataset and return its path.

    Extends the smallest dataset with hand-written edge-case rows and one large group of
    duplicates that skews the data.
    """
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower all size thresholds so a few hundred rows exercise the billion-row code paths."""
    thresholds = {
        "plans.prefix_scan.MAX_ROWS_PER_RANGE": 40,
        "plans.joins.MAX_BROADCAST_ROWS": 2,
        "plans.joins.ROWS_PER_SALT": 10,
        "plans.batches.FAN_IN": 3,
        "plans.blocks.MAX_ROWS_PER_TASK": 100,
        "plans.components.MAX_EDGES_PER_TASK": 60,
        "operators.matrices.ENTRIES_PER_PIECE": 8,
        "operators.ordering.COPIES_PER_RUN": 7,
        "neighbors.tiling.MAX_POINTS_PER_TILE": 40,
        "clustering.silhouette.MAX_ROWS_PER_BLOCK": 120,
        "ml.trees.leaf_table.MAX_LEAVES_PER_TASK": 8,
        "ml.trees.leaf_table.MAX_ROWS_PER_TASK": 100,
    }
    for name, value in thresholds.items():
        monkeypatch.setattr(f"tabspark.{name}", value)


@pytest.fixture(params=["usual_tasks", "tiny_tasks"])
def any_task_size(request):
    if request.param == "tiny_tasks":
        request.getfixturevalue("tiny_tasks")
