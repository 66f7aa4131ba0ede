"""Shared fixtures: one local Spark session and the folder of test tables (TEST_DATA_DIR)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from twinseek.session import build_session

    scratch = tempfile.mkdtemp(prefix="twinseek-tests-")
    session = build_session("local[4]", shuffle_partitions=4, extra_conf={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(autouse=True)
def own_tables(spark):
    """Tables that a test publishes are dropped after it, so that no test sees those of another."""
    before = {t.name for t in spark.catalog.listTables()}
    yield
    for table in spark.catalog.listTables():
        if table.name not in before and not table.isTemporary:
            spark.sql(f"DROP TABLE `{table.name}`")
