"""Split a corpus into shards of roughly equal byte size, in a deterministic pseudo-random order.

A record's key is its text hash followed by its id hash. Boundaries at the quantiles of a size-weighted sample split
the keys into many small ranges. Exact sizes are computed for each, and oversized ranges are resampled and split again.
Each shard is then a run of consecutive ranges. Only the samples and one row per range are collected to the driver.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hazecast.llm.columns import nest_columns, column, unique_column_name
from hazecast.llm.ranges import (
    MAX_RANGES,
    SAMPLES_PER_RANGE,
    RangeBoundaries,
    number_at,
    hash_to_unit_interval,
)
from hazecast.storage.scratch import materialize_as_parquet

RANGES_PER_SHARD = 128
ROWS_PER_RANGE = 1_000_000
SKEW_FACTOR = 2

_GROUP_START = -1


def assign_shards(
    docs: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Add each record's `size` (UTF-8 bytes plus 1), `shard` and `slot` (contiguous zero-based index in the shard).

    Shard sizes deviate from the mean by about one range, or by one record if records are larger. Identical texts
    are co-located in one shard unless together they would overflow it, in which case they are split by id.

    Null text is treated as empty, and a null id is treated like any other id. Rows with the same id and text each
    get a slot, and heavily duplicated rows are salted so they split as if their ids differed. Some shards are empty
    if there are fewer records than shards, and empty input produces empty output. Existing `size`, `shard` and
    `slot` columns are replaced, and all other columns are preserved.
    """
    if not 0 < shards <= MAX_RANGES:
        raise ValueError(f"there can be 1 to {MAX_RANGES} shards")
    text = F.coalesce(column(text_column).cast("string"), F.lit(""))
    key = F.struct(
        _hash_key_part(text).alias("group"),
        _hash_key_part(column(id_column)).alias("member"),
    )
    key_column = unique_column_name(docs, "key")
    range_column = unique_column_name(docs, "range")
    keyed = docs.withColumns(
        {key_column: key, "size": F.octet_length(text).cast("long") + 1}
    )
    key_stats, target_weight = _compute_key_weights(
        keyed, key_column, shards * ranges_per_shard
    )
    # Each skewed key exceeds the target range weight, so there are fewer than `MAX_RANGES` to broadcast.
    skewed_keys = key_stats.filter(
        (F.col("rows") > 1) & (F.col("weight") > target_weight)
    ).select(F.col("key").alias(key_column))
    if not skewed_keys.isEmpty():
        unskewed, skewed = (
            keyed.join(F.broadcast(skewed_keys), key_column, how)
            for how in ("anti", "semi")
        )
        keyed = unskewed.union(_salt_duplicate_keys(skewed, key_column))
        key_stats, target_weight = _compute_key_weights(
            keyed, key_column, shards * ranges_per_shard
        )
    boundaries, range_stats = _compute_balanced_ranges(key_stats, target_weight)

    shard_ids, slot_offsets = np.zeros((2, len(boundaries.keys) + 1), np.int64)
    shard_row_counts = [0] * shards
    for stats, shard in zip(
        range_stats, _assign_ranges_to_shards(range_stats, shards, ranges_per_shard)
    ):
        shard_ids[stats.range], slot_offsets[stats.range] = (
            shard,
            shard_row_counts[shard],
        )
        shard_row_counts[shard] += stats.rows

    with_ranges = boundaries.with_range(keyed, key_column, range_column)
    index_in_range = (
        F.row_number().over(Window.partitionBy(range_column).orderBy(key_column)) - 1
    )
    assignments = {
        "shard": number_at(shard_ids, F.col(range_column)).cast("int"),
        "slot": number_at(slot_offsets, F.col(range_column)) + index_in_range,
    }
    return with_ranges.withColumns(assignments).drop(key_column, range_column)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one Parquet partition `shard=<n>` per shard. Reading its files in name order yields rows in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _hash_key_part(*values: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*values), 2)


def _compute_key_weights(
    keyed: DataFrame, key_column: str, num_ranges: int
) -> tuple[DataFrame, float]:
    """Return the `rows`, `bytes` and `weight` of each distinct key, and the target weight per range.

    A record's weight is its size plus the mean size, which bounds both the row count and byte size of a range.
    Rows sharing a key are sampled as a unit, so their sampling probability must be based on their total weight.
    """
    key_stats = keyed.groupBy(F.col(key_column).alias("key")).agg(
        F.expr("count(*) AS rows"), F.expr("sum(size) AS bytes")
    )
    key_stats = materialize_as_parquet(key_stats, "shard-keys")
    num_rows, num_bytes = key_stats.selectExpr(
        "coalesce(sum(rows), 0)", "coalesce(sum(bytes), 0)"
    ).first()
    mean_size = num_bytes // max(num_rows, 1)
    target_weight = (num_bytes + num_rows * mean_size) / min(
        max(num_ranges, num_rows // ROWS_PER_RANGE), MAX_RANGES
    )
    return (
        key_stats.withColumn("weight", F.col("bytes") + F.col("rows") * mean_size),
        target_weight,
    )


def _salt_duplicate_keys(duplicates: DataFrame, key_column: str) -> DataFrame:
    """Salt each key with its per-key row number, limiting each window partition to one materialized file."""
    materialized = materialize_as_parquet(duplicates, "repeats")
    rows = nest_columns(
        materialized,
        key=F.col(key_column),
        place=materialized.metadataColumn("_metadata"),
    )
    rows = rows.select("row", "key", "place.file_name", "place.row_index")
    partition_keys = ["key", "file_name"]
    preceding_rows = F.sum("count").over(
        Window.partitionBy("key").orderBy("file_name")
    ) - F.col("count")
    offsets = (
        rows.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, preceding_rows.alias("earlier"))
    )
    salt = F.col("earlier") + F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy("row_index")
    )
    salted = rows.join(offsets, partition_keys).select(
        "row", _hash_key_part(F.col("key.member"), salt).alias("member")
    )
    return salted.select(
        F.col("row").withField(f"{key_column}.member", F.col("member")).alias("row")
    ).select("row.*")


def _compute_balanced_ranges(
    keys: DataFrame, target_weight: float
) -> tuple[RangeBoundaries, list[Row]]:
    """Return boundaries that leave no splittable range oversized, and statistics for each non-empty range."""
    sample_interval = target_weight / SAMPLES_PER_RANGE
    split_points, boundaries, range_stats = (
        set(),
        RangeBoundaries([], keys.schema["key"].dataType),
        [],
    )
    oversized = [0] if target_weight else []
    attempt = 0
    while oversized:
        attempt += 1
        sampled_keys = keys.filter(
            hash_to_unit_interval(F.col("key"), F.lit(attempt)) * sample_interval
            < F.col("weight")
        )
        sample = (
            boundaries.with_range(sampled_keys, "key")
            .filter(F.col("range").isin(oversized))
            .groupBy("range", "key.group", "key.member")
            .agg(F.sum(F.greatest("weight", F.lit(sample_interval))).alias("weight"))
        )
        for _, range_sample in groupby(sorted(sample.collect()), attrgetter("range")):
            split_points.update(_quantile_boundaries(range_sample, target_weight))
        json_keys = [
            json.dumps({"group": group, "member": member})
            for group, member in sorted(split_points)
        ]
        boundaries = RangeBoundaries(json_keys, boundaries.key_type)
        sums = (F.sum(name).alias(name) for name in ("rows", "bytes", "weight"))
        by_range = boundaries.with_range(keys, "key").groupBy("range")
        range_stats = sorted(
            by_range.agg(
                *sums, F.min("key").alias("lowest"), F.max("key").alias("highest")
            ).collect()
        )
        splittable = (stats for stats in range_stats if stats.lowest != stats.highest)
        oversized = [
            stats.range
            for stats in splittable
            if stats.weight > SKEW_FACTOR * target_weight
        ]
    return boundaries, range_stats


def _quantile_boundaries(
    sample: Iterator[Row], target_weight: float
) -> Iterator[tuple[int, int]]:
    """Yield a boundary each time the cumulative weight would exceed `target_weight`.

    Boundaries fall between groups, except that a group above the target is split into dedicated ranges.
    """
    range_weight = 0.0
    for group, members in groupby(sample, attrgetter("group")):
        members = list(members)
        group_weight = sum(row.weight for row in members)
        if range_weight + group_weight > target_weight:
            yield group, _GROUP_START
            range_weight = 0.0
        for row in members:
            if (
                range_weight
                and range_weight + row.weight > target_weight < group_weight
            ):
                yield group, row.member
                range_weight = 0.0
            range_weight += row.weight
        if group_weight > target_weight:
            yield group + 1, _GROUP_START
            range_weight = 0.0


def _assign_ranges_to_shards(
    range_stats: Sequence[Row], shards: int, ranges_per_shard: int
) -> np.ndarray:
    """Return the shard id of each range.

    A large group at a shard boundary would either be split or unbalance two shards. Such groups are assigned first,
    each to the least-loaded shard. Consecutive runs of the remaining ranges then even out the shard sizes.
    """
    sizes = np.array([stats.bytes for stats in range_stats], np.int64)
    target_bytes = sizes.sum() / shards
    loads = np.zeros(shards)
    shard_ids = np.full(len(range_stats), -1)
    single_group_indices = (
        i
        for i, stats in enumerate(range_stats)
        if stats.lowest.group == stats.highest.group
    )
    groups = [
        list(indices)
        for _, indices in groupby(
            single_group_indices, lambda i: range_stats[i].lowest.group
        )
    ]
    tolerance = SKEW_FACTOR * target_bytes / ranges_per_shard
    for indices in sorted(groups, key=lambda indices: -sizes[indices].sum()):
        if len(indices) > 1 or sizes[indices].sum() > tolerance:
            for selection in (
                [indices]
                if loads.min() + sizes[indices].sum() <= target_bytes + tolerance
                else indices
            ):
                shard_ids[selection] = least_loaded = loads.argmin()
                loads[least_loaded] += sizes[selection].sum()

    unassigned = np.flatnonzero(shard_ids < 0)
    target_load = (
        (sizes[unassigned].sum() + np.sort(loads).cumsum()) / np.arange(1, shards + 1)
    ).min()
    quantiles = np.maximum(target_load - loads, 0).cumsum()
    shard_ids[unassigned] = np.searchsorted(
        quantiles[:-1], sizes[unassigned].cumsum() - sizes[unassigned] / 2
    )
    return shard_ids
