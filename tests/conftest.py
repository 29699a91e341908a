"""Shared fixtures: one local Spark session and the staged test tables."""

from __future__ import annotations

import pytest

from staffwise.session import build_session

@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        app_name="staffwise-tests",
        shuffle_partitions=8,
        extra={
            "spark.sql.warehouse.dir": str(base / "warehouse"),
            "spark.checkpoint.dir": str(base / "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
