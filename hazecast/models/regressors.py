"""NumPy implementations of the four regression models, for fitting a block of short series within one task.

MLlib fits one model per call, and a boosted model takes about a hundred Spark jobs, which is far too slow
for ten series in each of thousands of regions. Instead, Spark distributes the series across tasks (see
`grouped`), and these regressors fit a block at a time with vectorised operations. Default hyperparameters
and split rules match MLlib's, and the tests compare the two implementations.

Values are never summed across series, so a forecast is bitwise identical regardless of the other series in its block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np

from hazecast.models.panels import Panel

MAX_DEPTH = 10
_NOISE_TOLERANCE = 1e-9
_ROUNDING_TOLERANCE = 1e-11


class Regressor(Protocol):
    """A regression algorithm and its hyperparameters."""

    def predict(self, panel: Panel) -> np.ndarray:
        """Fit each series on its training rows and return a prediction for every row."""


@dataclass(frozen=True)
class MeanRegressor:
    """Baseline model that predicts each series' mean training label."""

    def predict(self, panel: Panel) -> np.ndarray:
        return panel.within_label_range(
            panel.training_mean(panel.targets)[panel.series]
        )


@dataclass(frozen=True)
class LinearRegressor:
    """Ordinary least squares with an intercept.

    Constant features get a coefficient of 0. Rank-deficient fits use the minimum-norm solution on standardised features.
    """

    def predict(self, panel: Panel) -> np.ndarray:
        predictions = MeanRegressor().predict(panel)
        for row_slice, training_indices in panel.each_series():
            x_train = panel.features[training_indices]
            # Also exclude features whose standard deviation overflows, so one extreme series cannot fail the task.
            feature_mask = (np.ptp(x_train, axis=0) >= _NOISE_TOLERANCE) & np.isfinite(
                x_train.std(axis=0)
            )
            x_train = x_train[:, feature_mask]
            mean = x_train.mean(axis=0)
            std = x_train.std(axis=0)
            pseudoinverse = np.linalg.pinv(
                (x_train - mean) / std, rcond=_NOISE_TOLERANCE
            )
            coefficients = (
                pseudoinverse
                * (panel.targets[training_indices] - predictions[training_indices])
            ).sum(axis=1)
            predictions[row_slice] += (
                (panel.features[row_slice][:, feature_mask] - mean) / std * coefficients
            ).sum(axis=1)
        return predictions


@dataclass(frozen=True)
class TreeRegressor:
    """A single regression tree."""

    depth: int = 5

    def predict(self, panel: Panel) -> np.ndarray:
        return panel.within_label_range(
            _grow_trees(panel, panel.targets, panel.is_training, self.depth)[0]
        )


@dataclass(frozen=True)
class ForestRegressor:
    """Random forest that averages trees fitted on bootstrap samples. Each node considers a random third of the features."""

    trees: int = 20
    depth: int = 5
    seed: int = 0

    def predict(self, panel: Panel) -> np.ndarray:
        num_features = panel.features.shape[1]
        sample_weights = np.zeros((self.trees, len(panel.series)))
        feature_masks = np.empty(
            (self.trees, len(panel.seeds), 2**self.depth, num_features), dtype=bool
        )
        for series_id, (_, training_indices) in enumerate(panel.each_series()):
            rng = np.random.default_rng([self.seed, panel.seeds[series_id]])
            num_rows = len(training_indices)
            sample_weights[:, training_indices] = rng.multinomial(
                num_rows, np.full(num_rows, 1 / num_rows), self.trees
            )
            feature_masks[:, series_id] = (
                rng.random(feature_masks[:, series_id].shape).argsort(axis=-1)
                < num_features / 3
            )
        total = sum(
            _grow_trees(panel, panel.targets, weights, self.depth, mask)[0]
            for weights, mask in zip(sample_weights, feature_masks)
        )
        return panel.within_label_range(total / self.trees)


@dataclass(frozen=True)
class BoostingRegressor:
    """Gradient-boosted trees with squared loss.

    The first tree fits the labels and has weight 1. Each subsequent tree fits the negative gradient, which is
    twice the residuals, and is scaled by the learning rate `step`.
    """

    trees: int = 20
    depth: int = 5
    step: float = 0.1

    def grown(self, panel: Panel) -> Iterator[tuple[np.ndarray, "Grown", float]]:
        """Yield the current predictions, the new tree and its weight after each boosting iteration."""
        tree = _grow_trees(panel, panel.targets, panel.is_training, self.depth)
        predictions = panel.within_label_range(tree.fitted)
        yield predictions, tree, 1.0
        for _ in range(self.trees - 1):
            tree = _grow_trees(
                panel, panel.targets - predictions, panel.is_training, self.depth
            )
            predictions = predictions + 2 * self.step * tree.fitted
            yield predictions, tree, 2 * self.step

    def stages(self, panel: Panel) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each boosting iteration's predictions and its squared error reduction per series and feature."""
        return (
            (predictions, tree.gains * weight * (2 - weight))
            for predictions, tree, weight in self.grown(panel)
        )

    def predict(self, panel: Panel) -> np.ndarray:
        *_, (predictions, _) = self.stages(panel)
        return predictions


@dataclass(frozen=True)
class PerSeriesRegressor:
    """Fits each series with its selected model, using the panel's `choices` as indices into `candidates`."""

    candidates: tuple[Regressor, ...]

    def predict(self, panel: Panel) -> np.ndarray:
        predictions = np.empty(len(panel.series))
        for choice in np.unique(panel.choices):
            series_mask = panel.choices == choice
            predictions[series_mask[panel.series]] = self.candidates[choice].predict(
                panel.subset(series_mask)
            )
        return predictions


# Candidates for model selection. Ties in error go to the model listed first.
MODELS: dict[str, Regressor] = {
    "linear": LinearRegressor(),
    "forest": ForestRegressor(),
    "tree": TreeRegressor(),
    "gbt": BoostingRegressor(),
}
DEFAULT_MODEL = "gbt"


class Grown(NamedTuple):
    """One fitted tree per series. `splits` holds each split's series, position, feature and last left bin, by level."""

    fitted: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray
    splits: list[np.ndarray]


def _grow_trees(
    panel: Panel,
    targets: np.ndarray,
    weights: np.ndarray,
    depth: int,
    feature_masks: np.ndarray | None = None,
) -> Grown:
    """Grow one tree per series, level by level, splitting the nodes of all series at once.

    Returns each row's leaf mean and position, and the squared error reduction per series and feature. Rows with
    weight 0 do not affect the fit but are still assigned a leaf. `feature_masks[series, position]` limits the
    features that a node may split on; the root has position 1 and the children of position p have 2p and 2p + 1.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
    row_indices = np.arange(len(targets))
    weights = weights.astype(float)
    gains = np.zeros((len(panel.seeds), panel.bins.shape[1]))
    splits = []
    node = panel.series
    series_ids = np.arange(len(gains))
    position = np.ones(len(gains), dtype=int)
    means = np.bincount(node, weights * targets) / np.bincount(node, weights)
    for _ in range(depth):
        feature_mask = (
            True if feature_masks is None else feature_masks[series_ids, position]
        )
        feature, last_left_bin, gain = _find_best_splits(
            panel.bins, node, weights, targets - means[node], feature_mask
        )
        gain[gain <= (_ROUNDING_TOLERANCE * means) ** 2] = 0
        np.add.at(gains, (series_ids, feature), gain)
        splits.append(
            np.array([series_ids, position, feature, last_left_bin])[:, gain > 0]
        )
        child = 2 * node + (
            (gain > 0)[node]
            & (panel.bins[row_indices, feature[node]] > last_left_bin[node])
        )
        has_rows = np.bincount(child) > 0
        parent, side = np.divmod(np.flatnonzero(has_rows), 2)
        node = has_rows.cumsum()[child] - 1
        series_ids = series_ids[parent]
        position = 2 * position[parent] + side
        means = np.bincount(node, weights * targets) / np.bincount(node, weights)
    return Grown(means[node], gains, position[node], splits)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    weights: np.ndarray,
    residuals: np.ndarray,
    feature_mask: np.ndarray | bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature, last left bin and gain (squared error reduction) of each node's best split.

    Gains that differ only by rounding error are ties, which go to the first feature and the lowest threshold.
    """
    nodes = np.arange(node.max() + 1)
    num_features = bins.shape[1]
    shape = (bins.max() + 1, len(nodes), num_features)
    flat_indices = (
        (bins * len(nodes) + node[:, None]) * num_features + np.arange(num_features)
    ).ravel()

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_indices, values.repeat(num_features), math.prod(shape)
        ).reshape(shape)
        for previous_bin, current_bin in pairwise(histogram):
            current_bin += previous_bin
        return histogram

    # These are the largest arrays of a fit, so they are updated in place.
    denominator = build_cumulative_histogram(weights)
    gains = build_cumulative_histogram(weights * residuals)
    node_weight = denominator[-1].copy()
    denominator *= node_weight - denominator
    gains *= gains
    gains *= denominator > 0
    gains /= np.maximum(denominator, 1, out=denominator)

    feature_gains = gains.max(axis=0) * feature_mask
    best_gain = feature_gains.max(axis=1)
    feature = (feature_gains >= best_gain[:, None] * (1 - _NOISE_TOLERANCE)).argmax(
        axis=1
    )
    last_left_bin = (
        gains[:, nodes, feature] >= best_gain * (1 - _NOISE_TOLERANCE)
    ).argmax(axis=0)
    return feature, last_left_bin, best_gain * node_weight[:, 0]
