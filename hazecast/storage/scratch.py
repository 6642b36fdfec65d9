"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from hazecast.catalog import Keys
from hazecast.session import is_local
from hazecast.storage.files import Files


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hazecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return Files(spark).new_scratch_folder(_get_checkpoint_dir(spark), label)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint so that it can be reused without recomputation."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, label: str, partition_by: Keys = ()
) -> DataFrame:
    """Materialize a large DataFrame as Parquet so that downstream reads can prune columns and partitions."""
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
