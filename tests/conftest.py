from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ledgerhound import build_session
from ledgerhound.operators.broadcasts import MAX_BROADCAST_BYTES
from ledgerhound.operators.skew import MAX_TASK_ROWS, MIN_TASK_ROWS
from tests import awkward
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Lower size limits so small inputs use the large-table code paths: sliced windows, salted joins, split outputs."""
    limits = {MIN_TASK_ROWS: 8, MAX_TASK_ROWS: 24, MAX_BROADCAST_BYTES: 0}
    with settings(spark, {name: value for (name, _), value in limits.items()}):
        yield


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of small, skewed tables with dirty data."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))
