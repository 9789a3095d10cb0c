"""A calibrated logistic regression on one view's features, fitted on a bounded sample."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from haulsight.llm.arrays import byte_lengths, slice_by_weight, find_run_boundaries
from haulsight.llm.quality_views import FEATURE_SPACE, unpack_features

# Number of features added per selection pass. The second pass selects on the residuals of the first, so that
# words from one large near-duplicate cluster can't crowd out all other features.
_FEATURES_PER_PASS = (200, 50)
_L1_PENALTY = 0.1
_L2_PENALTY = 0.1
_NUM_SWEEPS = 30
_CALIBRATION_STEPS = 30
_CALIBRATION_PENALTY = 4.0

View = pa.Array | pa.ChunkedArray


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed prior log odds, which are finite even if a class is missing and 0 if there are no labels."""
    return math.log((np.sum(labels == 1) + 0.5) / (np.sum(labels == 0) + 0.5))


@dataclass(frozen=True)
class SparseLogistic:
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, view: View, labels: np.ndarray) -> "SparseLogistic":
        """Fit by coordinate descent on the most informative features. ``labels`` are 0, 1, or NaN to skip a row."""
        features = np.zeros(0, np.int64)
        weights = np.zeros(0)
        rows_by_feature = []
        intercept = prior_log_odds(labels)
        labelled = np.flatnonzero(~np.isnan(labels))
        margins = np.full(len(labels), intercept)
        for n_features in _FEATURES_PER_PASS if 0 in labels and 1 in labels else ():
            new_features = _select_top_features(
                view, labels - sigmoid(margins), features, n_features
            )
            features = np.append(features, new_features)
            weights = np.append(weights, np.zeros(len(new_features)))
            rows_by_feature += _get_rows_by_feature(
                view, new_features, ~np.isnan(labels)
            )
            for _ in range(_NUM_SWEEPS):
                for index, rows in enumerate(rows_by_feature):
                    step = _newton_step(
                        margins[rows],
                        labels[rows],
                        weights[index],
                        _L1_PENALTY,
                        _L2_PENALTY,
                    )
                    weights[index] += step
                    margins[rows] += step
                step = _newton_step(
                    margins[labelled], labels[labelled], intercept, 0, 0
                )
                intercept += step
                margins += step
        return cls(features[weights != 0], weights[weights != 0], float(intercept))

    def log_odds(self, view: View) -> np.ndarray:
        feature_index = _build_feature_index(self.features)
        margins = np.full(len(view), self.intercept)
        for features, rows in _entries(view):
            matched = np.flatnonzero(feature_index[features])
            np.add.at(
                margins,
                rows[matched],
                self.weights[feature_index[features[matched]] - 1],
            )
        return margins

    def calibrated(
        self, log_odds: np.ndarray, labels: np.ndarray, prior: float
    ) -> "SparseLogistic":
        """Apply Platt scaling, fitting a scale around ``prior`` and a shift to held-out ``log_odds`` and ``labels``.

        Regularization towards the identity transform prevents overfitting to a small calibration set.
        """
        inputs = np.column_stack([log_odds - prior, np.ones(len(labels))])
        identity_params = np.array([1.0, 0.0])
        params = identity_params.copy()
        for _ in range(_CALIBRATION_STEPS):
            probs = sigmoid(prior + inputs @ params)
            gradient = inputs.T @ (probs - labels) + _CALIBRATION_PENALTY * (
                params - identity_params
            )
            hessian = (
                inputs.T * (probs * (1 - probs))
            ) @ inputs + _CALIBRATION_PENALTY * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            params -= step / max(1, 4 * np.abs(step).max())
        scale, shift = params
        intercept = float(prior + scale * (self.intercept - prior) + shift)
        return replace(self, weights=scale * self.weights, intercept=intercept)


def _newton_step(
    margins: np.ndarray, labels: np.ndarray, weight: float, l1: float, l2: float
) -> float:
    """Compute one weight's elastic net Newton update from the rows containing its feature, clipped to [-1, 1]."""
    probs = sigmoid(margins)
    hessian = float(probs @ (1 - probs)) + 0.01
    numerator = weight * hessian - float((probs - labels).sum())
    new_weight = math.copysign(max(abs(numerator) - l1, 0), numerator) / (hessian + l2)
    return min(1.0, max(-1.0, new_weight - weight))


def _entries(view: View) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the view's feature IDs and their row indices in batches."""
    row_offset = 0
    for chunk in getattr(view, "chunks", [view]):
        for row_slice in slice_by_weight(byte_lengths(chunk), 2**20):
            features, rows = unpack_features(chunk[row_slice])
            yield features, rows + (row_offset + row_slice.start)
        row_offset += len(chunk)


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    """Build a lookup table from feature ID to its 1-based position in ``features``, or 0 if absent."""
    feature_index = np.zeros(FEATURE_SPACE, np.min_scalar_type(len(features)))
    feature_index[features] = np.arange(1, len(features) + 1)
    return feature_index


def _select_top_features(
    view: View, residuals: np.ndarray, excluded: np.ndarray, n_features: int
) -> np.ndarray:
    """Return the top features not in ``excluded``, ranked by descending chi-square score against ``residuals``."""
    is_labelled = ~np.isnan(residuals)
    residuals = np.nan_to_num(residuals).astype(np.float32)
    doc_freqs, residual_sums = np.zeros((2, FEATURE_SPACE), np.float32)
    for features, rows in _entries(view):
        np.add.at(doc_freqs, features, is_labelled[rows].astype(np.float32))
        np.add.at(residual_sums, features, residuals[rows])
    doc_freqs[excluded] = 0
    candidates = np.flatnonzero((doc_freqs > 1) & (doc_freqs < is_labelled.sum()))
    scores = residual_sums[candidates] ** 2 / (
        doc_freqs[candidates] * (is_labelled.sum() - doc_freqs[candidates])
    )
    return candidates[np.argsort(-scores, kind="stable")[:n_features]]


def _get_rows_by_feature(
    view: View, selected_features: np.ndarray, is_labelled: np.ndarray
) -> list[np.ndarray]:
    """Return the indices of the labelled rows containing each selected feature."""
    feature_index = _build_feature_index(selected_features)
    key_chunks = []
    for features, rows in _entries(view):
        matched = np.flatnonzero(feature_index[features] * is_labelled[rows])
        key_chunks.append(
            feature_index[features[matched]] * np.int64(len(view)) + rows[matched]
        )
    sorted_keys = np.sort(np.concatenate(key_chunks))
    return np.split(
        sorted_keys % len(view), find_run_boundaries(sorted_keys // len(view))
    )[1:-1]
