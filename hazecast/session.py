"""SparkSession configuration and parallelism helpers."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Daily readings compress well and are expensive to parse, so even small files benefit from multiple splits.
    "spark.sql.files.openCostInBytes": "512k",
    # A table partitioned by month has thousands of directories, each too cheap to list to justify its own task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Stages and micro-batches repeat the same plans; these two settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression multiplies the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_TASK = 1_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Resource settings, and `master` if omitted, come from `spark-submit`."""
    builder = SparkSession.builder.appName("hazecast").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for expensive stages.

    The shuffle partition setting is a lower bound, since dynamic allocation may leave few cores currently active.
    """
    conf_key = "spark.sql.shuffle.partitions"
    shuffle_partitions = (
        spark.conf.get(conf_key, None) if is_local(spark) else spark.conf.get(conf_key)
    )
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 1))


def get_task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed to sort or hash `row_count` rows with bounded memory per task."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )
