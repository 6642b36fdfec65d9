"""A k-nearest-neighbour text classifier based on the cosine similarity of TF-IDF vectors."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from hazecast.llm.arrays import flatten_list_array, offsets_to_row_indices
from hazecast.llm.block_max import BlockMaxIndex
from hazecast.llm.terms import Vocabulary

PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "matched_terms": pa.list_(pa.string()),
        "evidence": pa.list_(
            pa.struct(
                {
                    "example_id": pa.int64(),
                    "cosine": pa.float64(),
                    "label": pa.float64(),
                }
            )
        ),
    }
)
EVIDENCE_EXAMPLES = 3

_MIN_DISTANCE = 0.01
_MAX_VOTE_PROBABILITY = 0.999
_CALIBRATION_STEPS = 500


class KnnClassifier:
    """Scores texts against an `examples` table with columns `example_id`, `terms`, `counts`, `texts` and `positives`.

    Examples with identical vectors count as one neighbour, labelled with their fraction of positives. Votes are
    weighted by inverse squared cosine distance. Platt scaling on leave-one-out votes yields a calibrated probability.
    """

    def __init__(
        self, vocabulary: Vocabulary, idf: np.ndarray, examples: pa.Table, k: int
    ):
        self.vocabulary = vocabulary
        self._idf = idf
        self._neighbours = k
        self._ids, self._texts, self._positives = (
            examples[name].to_numpy() for name in ("example_id", "texts", "positives")
        )
        vectors = self._unit_vectors(
            examples["terms"].combine_chunks(), examples["counts"].combine_chunks()
        )
        self._index = BlockMaxIndex(*vectors, len(idf))
        self._slope, self._intercept = self._calibrate(*vectors)

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return one `PREDICTION_TYPE` struct per text, searching only once per distinct vector."""
        offsets, terms, weights = self._unit_vectors(
            *self.vocabulary.count(texts).flatten()
        )
        predictions, index_by_vector, indices = [], {}, []
        for start, stop in pairwise(offsets.tolist()):
            vector = terms[start:stop], weights[start:stop]
            indices.append(
                index_by_vector.setdefault(
                    tuple(part.tobytes() for part in vector), len(predictions)
                )
            )
            if indices[-1] == len(predictions):
                predictions.append(self._verdict(*vector))
        return pa.array(predictions, PREDICTION_TYPE).take(indices)

    def _unit_vectors(
        self, terms: pa.Array, counts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms, offsets = flatten_list_array(terms)
        terms = terms.to_numpy()
        rows = offsets_to_row_indices(offsets)
        weights = (1 + np.log(counts.flatten().to_numpy())) * self._idf[terms]
        return offsets, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]

    def _verdict(self, terms: np.ndarray, weights: np.ndarray) -> tuple:
        rows, cosines = self._index.search(terms, weights, self._neighbours)
        labels = self._positives[rows] / self._texts[rows]
        score = (
            _sigmoid(self._slope * _log_odds(cosines, labels) + self._intercept)
            if len(rows)
            else 0.0
        )
        evidence = list(
            zip(self._ids[rows].tolist(), cosines.tolist(), labels.tolist())
        )
        return (
            score,
            self.vocabulary.names.take(terms[1:]).to_pylist(),
            evidence[:EVIDENCE_EXAMPLES],
        )

    def _calibrate(
        self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        samples = []
        for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
            rows, cosines = self._index.search(
                terms[start:stop], weights[start:stop], self._neighbours + 1
            )
            is_self = rows == row
            neighbours = np.flatnonzero(self._texts[rows] > is_self)[: self._neighbours]
            for label, count in enumerate(
                (self._texts[row] - self._positives[row], self._positives[row])
            ):
                if count and len(neighbours):
                    labels = (self._positives[rows] - label * is_self)[neighbours] / (
                        self._texts[rows] - is_self
                    )[neighbours]
                    samples.append(
                        (_log_odds(cosines[neighbours], labels), label, count)
                    )
        return fit_platt(*np.array(samples).reshape(-1, 3).T)


def fit_platt(
    log_odds: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the Platt scaling slope and intercept, regularized towards 1 and 0 to avoid overfitting small samples."""
    prior = np.array([1.0, 0.0])
    features = np.column_stack((log_odds, np.ones_like(log_odds)))
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )

    def loss(coef: np.ndarray) -> float:
        margins = features @ coef
        return (
            counts @ (np.logaddexp(0, margins) - targets * margins)
            + ((coef - prior) ** 2).sum() / 2
        )

    coef, step_size = prior, 1.0
    for _ in range(_CALIBRATION_STEPS):
        probs = _sigmoid(features @ coef)
        hessian = (features.T * counts * probs * (1 - probs)) @ features + np.eye(2)
        step = step_size * np.linalg.solve(
            hessian, features.T @ (counts * (probs - targets)) + coef - prior
        )
        if np.abs(step).max() < 1e-9:
            break
        accept_step = (coef - step)[0] > 0 and loss(coef - step) < loss(coef)
        coef, step_size = (coef - step, 1.0) if accept_step else (coef, step_size / 2)
    return coef


def _log_odds(cosines: np.ndarray, labels: np.ndarray) -> float:
    weights = (1 + _MIN_DISTANCE - cosines) ** -2
    prob = min(
        max(weights @ labels / weights.sum(), 1 - _MAX_VOTE_PROBABILITY),
        _MAX_VOTE_PROBABILITY,
    )
    return np.log(prob / (1 - prob))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
