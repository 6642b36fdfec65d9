"""Read file streams and apply each micro-batch to keyed tables.

Source offsets and aggregation state are checkpointed alongside the tables. On restart, Spark replays the
uncommitted micro-batch with the same rows. Every upsert here is idempotent, which gives exactly-once
semantics.

Readings can arrive years late and must still be included, so streams set no watermark and state never expires.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazecast.session import get_task_count
from hazecast.storage.files import Files, escape_glob
from hazecast.storage.keyed import KeyedStore

FILES_PER_BATCH = 1000

# By default, Spark skips files over a week older than the newest it has seen, such as files restored from an archive.
_MAX_FILE_AGE = "36500d"

# State never expires, so use RocksDB to keep it on disk instead of on the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder. A path to a single file is read as one micro-batch."""
    if Files(spark).is_file(path):
        # The file source requires a folder or a glob, so wrap the file name in a single-alternative glob.
        folder, _, name = escape_glob(path).rpartition("/")
        path = f"{folder}/{{{name}}}"
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(path)


def run_update_stream(
    updates_df: DataFrame,
    store: KeyedStore,
    name: str,
    batch_fn: Callable[[DataFrame], None],
    interval: str | None = None,
) -> None:
    """Run a streaming query in update mode, calling `batch_fn` on each non-empty micro-batch.

    Without `interval`, process the files available at startup and return. With a trigger interval such as
    `10 minutes`, poll for new files until the query is stopped.
    """

    def cache_and_process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.persist()
        try:
            if batch_df.count():
                batch_fn(batch_df)
        finally:
            batch_df.unpersist()

    writer = updates_df.writeStream.outputMode("update").foreachBatch(
        cache_and_process_batch
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _apply_state_defaults(store.spark):
        query = writer.start(checkpointLocation=f"{store.root}/_checkpoints/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings so that a query picks them up at startup.

    The number of state partitions is fixed for a stream's lifetime, so it should cover all cores from the start.
    """
    defaults = {**_STATE_SETTINGS, _PARTITIONS_SETTING: str(get_task_count(spark))}
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
