"""Broadcast and salted joins between a large, possibly skewed table and a much smaller one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.catalog import Keys
from hazecast.storage.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.hazecast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
ROWS_PER_SALT_BUCKET = 2_000_000
MAX_SKEWED_KEYS = 100_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Keys,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a lookup table that has only a few rows per key. `how` is inner, left, semi or anti.

    The lookup is materialized and its size estimated. If it fits in `spark.hazecast.broadcastLimitBytes`, it is
    broadcast and `rows` is not shuffled. Otherwise, each key is salted into buckets of about
    `rows_per_slice` rows, which are joined in separate tasks so that a hot key cannot cause a straggler.
    """
    lookup = materialize(lookup)
    size_bytes = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    if size_bytes <= broadcast_limit(rows.sparkSession):
        return rows.join(F.broadcast(lookup), list(on), how)
    return sliced_join(rows, lookup, on, rows_per_slice, how)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def find_skewed_keys(rows: DataFrame, keys: Keys, max_rows: int) -> DataFrame:
    """Return the keys with more than `max_rows` rows, along with their `row_count`.

    Only the largest `MAX_SKEWED_KEYS` are returned, so the result can always be broadcast. Any key beyond that cap
    has under 1/100,000 of the rows and follows the caller's non-skewed path, which is equally exact.
    """
    counts_df = rows.groupBy(*keys).agg(F.expr("count(*) AS row_count"))
    return materialize(
        counts_df.filter(f"row_count > {max_rows:d}")
        .orderBy(F.desc("row_count"))
        .limit(MAX_SKEWED_KEYS)
    )


def sliced_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Keys,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    how: str = "inner",
) -> DataFrame:
    """Run the salted shuffle join used by `lookup_join`; call directly if the lookup is known to grow with `rows`."""
    on = list(on)
    skewed_keys_df = find_skewed_keys(rows, on, rows_per_slice)
    salt_counts_df = F.broadcast(
        skewed_keys_df.selectExpr(
            *on, f"int(ceil(row_count / {rows_per_slice:d})) AS _slices"
        )
    )
    # Salt by input partition ID: this splits even exact duplicates and is stable across task retries.
    salted_df = (
        rows.withColumn("_slice", F.spark_partition_id())
        .join(salt_counts_df, on, "left")
        .withColumn("_slice", F.expr("_slice % coalesce(_slices, 1)"))
    )
    replicated_df = lookup.join(salt_counts_df, on, "left").withColumn(
        "_slice", F.expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
    )
    return (
        salted_df.drop("_slices")
        .join(replicated_df.drop("_slices"), [*on, "_slice"], how)
        .drop("_slice")
    )
