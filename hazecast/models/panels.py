"""Unpack Arrow batches of packed series into NumPy arrays and fit them one block at a time."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

MAX_BINS = 32

# Enough series to amortise NumPy's per-call overhead, but few enough for their histograms to fit in the CPU cache.
_BLOCK_SIZE = 48


@dataclass(frozen=True)
class Panel:
    """The rows of several series, stored contiguously by series. Fitting requires at least one training row each.

    `seeds` and `choices` have one entry per series; the other arrays have one per row.
    """

    series: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    is_training: np.ndarray
    seeds: np.ndarray
    choices: np.ndarray

    def subset(self, series_mask: np.ndarray) -> "Panel":
        """Return a panel containing only the series selected by `series_mask`."""
        row_mask = series_mask[self.series]
        series_ids = series_mask.cumsum()[self.series[row_mask]] - 1
        row_arrays = (
            self.features[row_mask],
            self.labels[row_mask],
            self.is_training[row_mask],
        )
        return Panel(
            series_ids, *row_arrays, self.seeds[series_mask], self.choices[series_mask]
        )

    def each_series(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and training row indices of each series."""
        for start, stop in pairwise(
            np.searchsorted(self.series, np.arange(len(self.seeds) + 1))
        ):
            yield slice(start, stop), start + np.flatnonzero(
                self.is_training[start:stop]
            )

    def training_mean(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of `values` over each series' training rows."""
        series_ids = self.series[self.is_training]
        return np.bincount(series_ids, values[self.is_training]) / np.bincount(
            series_ids
        )

    def test_error(self, predictions: np.ndarray) -> np.ndarray:
        """Return the sum of squared errors over each series' non-training rows."""
        return np.bincount(
            self.series,
            np.where(self.is_training, 0.0, (predictions - self.labels) ** 2),
        )

    @cached_property
    def targets(self) -> np.ndarray:
        """The labels, with non-training rows set to zero to prevent leakage."""
        return np.where(self.is_training, self.labels, 0.0)

    @cached_property
    def thresholds(self) -> np.ndarray:
        """Candidate split thresholds per series and feature, in ascending order and padded with infinity."""
        thresholds = np.full(
            (len(self.seeds), self.features.shape[1], MAX_BINS), np.inf
        )
        for series_thresholds, (_, training_indices) in zip(
            thresholds, self.each_series()
        ):
            for padded, candidates in zip(
                series_thresholds, map(_thresholds, self.features[training_indices].T)
            ):
                padded[: len(candidates)] = candidates
        return thresholds

    @cached_property
    def bins(self) -> np.ndarray:
        """The bin index of each row and feature, based on the split thresholds of its series."""
        bins = np.empty(self.features.shape, dtype=np.intp)
        for series_thresholds, (row_slice, _) in zip(
            self.thresholds, self.each_series()
        ):
            for feature, thresholds in enumerate(series_thresholds):
                bins[row_slice, feature] = np.searchsorted(
                    thresholds, self.features[row_slice, feature]
                )
        return bins

    def within_label_range(self, predictions: np.ndarray) -> np.ndarray:
        """Clip predictions in place to each series' training label range, as rounding can push a mean just outside it."""
        for row_slice, training_indices in self.each_series():
            predictions[row_slice] = predictions[row_slice].clip(
                self.labels[training_indices].min(), self.labels[training_indices].max()
            )
        return predictions


Fit = Callable[[Panel], np.ndarray]
"""A function that fits a panel and returns one value per non-training row, or a matrix with one row per series."""


def fit_batches(
    batches: Iterator[pa.RecordBatch], features: Sequence[str], fit: Fit
) -> Iterator[pa.RecordBatch]:
    """Apply `fit` to Arrow batches block by block. See `grouped.fit_series` for the input and output schemas."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_SIZE):
            yield _fit_block(batch.slice(start, _BLOCK_SIZE), features, fit)


def _fit_block(
    block: pa.RecordBatch, features: Sequence[str], fit: Fit
) -> pa.RecordBatch:
    row_counts = block["months"].value_lengths().to_numpy()
    series_ids = np.arange(len(row_counts)).repeat(row_counts)
    months = block["months"].flatten()
    months = months.take(
        np.lexsort(
            (
                _field_to_numpy(months, "month"),
                _field_to_numpy(months, "year"),
                series_ids,
            )
        )
    )
    panel = Panel(
        series=series_ids,
        features=np.column_stack(
            [_field_to_numpy(months, name) for name in features]
        ).astype(float),
        labels=_field_to_numpy(months, "label"),
        is_training=_field_to_numpy(months, "is_training"),
        seeds=block["seed"].to_numpy().view(np.uint64),
        choices=block["choice"].to_numpy(),
    )
    training_counts = np.bincount(
        series_ids[panel.is_training], minlength=len(row_counts)
    )
    can_fit = training_counts > 0
    results = fit(panel.subset(can_fit)) if can_fit.any() else np.empty(0)
    result_lengths = (
        row_counts - training_counts if results.ndim == 1 else results.shape[1]
    ) * can_fit
    return (
        block.drop_columns(["months", "seed", "choice"])
        .append_column("training_months", pa.array(training_counts))
        .append_column(
            "other_months",
            _to_list_array(
                months.filter(~panel.is_training), row_counts - training_counts
            ),
        )
        .append_column(
            "results",
            _to_list_array(
                pa.array(results.ravel()), result_lengths, is_null=pa.array(~can_fit)
            ),
        )
    )


def _field_to_numpy(months: pa.StructArray, name: str) -> np.ndarray:
    return months.field(name).to_numpy(zero_copy_only=False)


def _to_list_array(
    values: pa.Array, lengths: np.ndarray, is_null: pa.Array | None = None
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, lengths.cumsum()), pa.int32()), values, mask=is_null
    )


def _thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values: all, or above `MAX_BINS` those nearest evenly spaced quantiles."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= MAX_BINS:
        return midpoints
    midranks = (counts.cumsum() - counts / 2)[1:-1]
    target_ranks = np.arange(1, MAX_BINS) * len(values) / MAX_BINS
    return midpoints[np.unique(np.searchsorted(midranks, target_ranks, side="right"))]
