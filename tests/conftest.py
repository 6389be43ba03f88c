"""Shared fixtures: a local SparkSession and the sample tables under ``TEST_DATA_DIR``."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterwash.operators import joins
from meterwash.session import get_session
from meterwash.sources.batched import BatchedTable
from meterwash.sources.scratch import SHARED_FOLDER_CONF_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        # Use a zone far from UTC with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run many small plans once each, so the optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = get_session("local[4]", spark_conf)
    if session.conf.get(SHARED_FOLDER_CONF_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_root) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force the large-data code paths: no broadcast joins, salted hot keys and no partition coalescing."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Parametrize a test over the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that makes the first attempt to write a given batch to a given table fail."""

    def inject_failure(table_name: str, failing_batch_id: int) -> None:
        original_write = BatchedTable.write

        def failing_write(table: BatchedTable, batch_id: int, batch_df) -> None:
            if table.path.endswith(table_name) and batch_id == failing_batch_id:
                monkeypatch.setattr(BatchedTable, "write", original_write)
                raise InterruptedError("stopped by the test")
            original_write(table, batch_id, batch_df)

        monkeypatch.setattr(BatchedTable, "write", failing_write)

    return inject_failure
