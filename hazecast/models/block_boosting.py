"""Gradient-boosted trees for large datasets, trained on histograms aggregated over packed blocks of rows.

Training scans the data once per tree level. MLlib keeps several JVM objects per row, which is slow and
exceeds the cache. This implementation stores a row as one byte per feature plus two doubles. Thresholds and
split rules match MLlib's, and the tests compare the two implementations.
"""

import sys
from collections.abc import Iterator
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hazecast.catalog import Keys
from hazecast.models.panels import MAX_BINS
from hazecast.models.regressors import BoostingRegressor

_BLOCK_ROWS = 100_000

# Sampling is only used for split thresholds. This size and seed reproduce MLlib's sample for seed 0.
_SAMPLE_ROWS = 10_000
_SAMPLE_SEED = 520798028

# A block of training rows: bin indices with shape (features, rows), labels and current predictions.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Level(NamedTuple):
    """The split of each node at one depth. The children of node n are 2n and 2n + 1; a leaf routes all rows left."""

    feature: np.ndarray
    last_left_bin: np.ndarray


class _Tree(NamedTuple):
    """A tree's splits by level, and each leaf's contribution to the prediction."""

    levels: list[_Level]
    values: np.ndarray


class BoostedTrees(Transformer):
    """A fitted model that appends a `prediction` column computed from its feature columns."""

    def __init__(
        self, features: Keys, thresholds: list[np.ndarray], trees: list[_Tree]
    ):
        super().__init__()
        self._features = features
        self._thresholds = thresholds
        self._trees = trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        thresholds, trees = self._thresholds, self._trees

        @F.pandas_udf("double")
        def predict(*columns: pd.Series) -> pd.Series:
            bins = _bin_features(
                thresholds, [column.to_numpy(float) for column in columns]
            )
            return pd.Series(
                sum(tree.values[_route_to_nodes(tree.levels, bins)] for tree in trees)
            )

        return dataset.withColumn("prediction", predict(*self._features))


def fit_boosting(
    training_df: DataFrame,
    num_rows: int,
    features: Keys,
    model: BoostingRegressor,
    num_tasks: int,
) -> BoostedTrees:
    """Fit boosted trees to `label` on all rows. Each tree level runs as one job of at most `num_tasks` tasks."""
    numeric_df = training_df.select(
        *(F.col(name).cast("double") for name in (*features, "label"))
    )
    thresholds = _sampled_thresholds(numeric_df.select(*features), num_rows)
    packed_df = numeric_df.mapInArrow(
        partial(_serialize_blocks, thresholds), "bins binary, labels binary"
    )
    blocks_rdd = (
        packed_df.rdd.coalesce(num_tasks)
        .map(_deserialize_block)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    cached_rdds = [blocks_rdd]
    trees = []
    num_bins = max(map(len, thresholds)) + 1
    try:
        trees.append(
            _grow_tree(blocks_rdd, model.depth, num_bins, gradient=1.0, weight=1.0)
        )
        while len(trees) < model.trees:
            blocks_rdd = blocks_rdd.map(partial(_add_tree, trees[-1])).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            cached_rdds.append(blocks_rdd)
            trees.append(
                _grow_tree(
                    blocks_rdd, model.depth, num_bins, gradient=2.0, weight=model.step
                )
            )
            cached_rdds.pop(0).unpersist()
    finally:
        for blocks_rdd in cached_rdds:
            blocks_rdd.unpersist()
    return BoostedTrees(features, thresholds, trees)


def _sampled_thresholds(df: DataFrame, num_rows: int) -> list[np.ndarray]:
    fraction = min(1.0, _SAMPLE_ROWS / num_rows)
    if fraction < 1:
        # Sample the RDD to match MLlib; `DataFrame.sample` would select different rows.
        spark = df.sparkSession
        sampled_rdd = df._jdf.javaRDD().sample(False, fraction, _SAMPLE_SEED)
        df = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
        )
    return [
        _thresholds(column.to_numpy(), fraction * num_rows, min(MAX_BINS, num_rows))
        for column in df.toArrow().columns
    ]


def _thresholds(sample: np.ndarray, expected_size: float, num_bins: int) -> np.ndarray:
    """Return midpoints that give roughly equal-frequency bins. Any shortfall from `expected_size` counts as zeros."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > 1e-6:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    ranks = counts.cumsum().tolist()
    if len(midpoints) < num_bins:
        return midpoints
    thresholds = []
    target_rank = expected_size / num_bins
    for midpoint, rank, next_rank in zip(midpoints, ranks, ranks[1:]):
        if abs(rank - target_rank) < abs(next_rank - target_rank):
            thresholds.append(midpoint)
            target_rank += expected_size / num_bins
    return np.array(thresholds)


def _bin_features(
    thresholds: list[np.ndarray], columns: list[np.ndarray]
) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(thresholds, columns)
        ],
        np.uint8,
    )


def _serialize_blocks(
    thresholds: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def serialize_block(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        *columns, labels = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(
            {
                "bins": [_bin_features(thresholds, columns).tobytes()],
                "labels": [labels.tobytes()],
            }
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BLOCK_ROWS:
            yield serialize_block(buffer)
            buffer = []
    if buffer:
        yield serialize_block(buffer)


def _deserialize_block(packed: Row) -> _Block:
    labels = np.frombuffer(packed.labels)
    return (
        np.frombuffer(packed.bins, np.uint8).reshape(-1, len(labels)),
        labels,
        np.zeros(len(labels)),
    )


def _route_to_nodes(levels: list[_Level], bins: np.ndarray) -> np.ndarray:
    """Return the index of the node that each row reaches after traversing `levels`."""
    num_rows = bins.shape[1]
    node = np.zeros(num_rows, np.intp)
    row_indices = np.arange(num_rows)
    for feature, last_left_bin in levels:
        goes_right = bins.take(
            (feature * num_rows).take(node) + row_indices
        ) > last_left_bin.take(node)
        node *= 2
        node += goes_right
    return node


def _add_tree(tree: _Tree, block: _Block) -> _Block:
    bins, labels, predictions = block
    return bins, labels, predictions + tree.values[_route_to_nodes(tree.levels, bins)]


def _histogram(
    levels: list[_Level], width: int, gradient: float, block: _Block
) -> np.ndarray:
    """Compute the targets' count, sum and sum of squares by node, feature and bin. `width` is the number of bins."""
    bins, labels, predictions = block
    targets = gradient * (labels - predictions)
    num_nodes = 2 ** len(levels)
    target_powers = (None, targets, targets * targets)
    node_offsets = _route_to_nodes(levels, bins) * width
    histogram = np.empty((len(target_powers), num_nodes, len(bins), width))
    for feature, feature_bins in enumerate(bins):
        flat_indices = node_offsets + feature_bins
        for stat, weights in zip(histogram, target_powers):
            stat[:, feature] = np.bincount(
                flat_indices, weights, num_nodes * width
            ).reshape(num_nodes, width)
    return histogram


def _variance(stats: np.ndarray) -> np.ndarray:
    count, total, sum_squares = stats
    return (sum_squares - total * total / count) / count


def _grow_tree(
    blocks_rdd: RDD, depth: int, width: int, gradient: float, weight: float
) -> _Tree:
    """Fit a tree to `gradient` times the residuals. Ties in gain go to the first feature and lowest threshold."""
    levels = []
    histogram = blocks_rdd.map(partial(_histogram, [], width, gradient)).reduce(add)
    stats = histogram[:, :, 0].cumsum(axis=-1)[..., -1]
    while len(levels) < depth:
        if levels:
            histogram = blocks_rdd.map(
                partial(_histogram, levels, width, gradient)
            ).reduce(add)
        level, stats = _find_best_splits(histogram, stats, is_root=not levels)
        levels.append(level)
    return _Tree(levels, stats[1] / np.maximum(stats[0], 1) * weight)


def _find_best_splits(
    histogram: np.ndarray, stats: np.ndarray, is_root: bool
) -> tuple[_Level, np.ndarray]:
    """Return the split with the largest variance reduction for each node, and the child nodes' `stats`."""
    nodes = np.arange(stats.shape[1])
    num_bins = histogram.shape[-1]
    cumulative = histogram.cumsum(axis=-1)
    left, right = (
        side.reshape(*stats.shape, -1)
        for side in (cumulative, cumulative[..., -1:] - cumulative)
    )
    with np.errstate(all="ignore"):
        variance = _variance(stats)
        count = stats[0, :, None]
        gains = (
            variance[:, None]
            - left[0] / count * _variance(left)
            - right[0] / count * _variance(right)
        )
    gains[(left[0] == 0) | (right[0] == 0) | np.isnan(gains)] = -np.inf
    best_idx = gains.argmax(axis=1)
    is_split = (gains[nodes, best_idx] > 0) & (
        is_root | (abs(variance) >= np.finfo(float).eps)
    )
    feature, last_left_bin = np.divmod(best_idx, num_bins)
    child_stats = np.where(is_split, left[:, nodes, best_idx], stats), np.where(
        is_split, right[:, nodes, best_idx], 0
    )
    level = _Level(
        feature, np.where(is_split, last_left_bin, num_bins).astype(np.uint8)
    )
    return level, np.stack(child_stats, axis=-1).reshape(len(stats), -1)
