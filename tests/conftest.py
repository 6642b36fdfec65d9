"""Shared fixtures for the Spark session, fault injection and test datasets."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest

from hazecast.session import build_session
from hazecast.storage.files import Files
from tests.tables import write_csv_folder, write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs do not benefit from the optimising JIT compiler or parallel partition discovery.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # Hadoop spawns a process for every local file it creates, so checksum files would double that cost.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings, and restore them after the test."""
    original_settings = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a job runner that injects a failure after a table's data is written but before it is committed."""

    def run_until_failure(job: Callable[[], object], path_suffix: str) -> None:
        original_publish = Files.publish

        def publish_or_fail(files: Files, path: str, line: str) -> None:
            if path.endswith(path_suffix):
                raise RuntimeError("simulated stop")
            original_publish(files, path, line)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(Files, "publish", publish_or_fail)
            job()

    return run_until_failure


@pytest.fixture
def lose_executor_data(spark):
    spark_env = spark._jsc.sc().env()

    def simulate_executor_loss() -> None:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    return simulate_executor_loss


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def network(data_dir) -> str:
    """Return the path to a dataset large enough to measure model accuracy."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def rough(data_dir, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows added."""
    return write_edge_case_tables(
        data_dir / "sf0.001", tmp_path_factory.mktemp("rough")
    )


@pytest.fixture(scope="session")
def rough_csv(rough, tmp_path_factory) -> str:
    """Return the path to a CSV copy of the edge-case readings and grids."""
    return write_csv_folder(Path(rough), tmp_path_factory.mktemp("rough_csv"))
