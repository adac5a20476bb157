"""Naive Bayes SVM (Wang and Manning, 2012) on sets of feature indices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from probewatch.llm.kernels.fitting import platt_scaling

_CALIBRATION_FOLDS = 3
_MAX_EPOCHS = 50
_TOLERANCE = 0.1


@dataclass(frozen=True)
class NbSvm:
    """A linear model over binary features, scaled by their ``ratios`` and then L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(
        self, row_ids: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Return the margin of each row, which equals the bias for rows with no features."""
        values = self.ratios[features]
        dot_products = np.bincount(row_ids, values * self.weights[features], n_rows)
        norms = np.sqrt(np.bincount(row_ids, values * values, n_rows))
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def fit_calibrated(
    rows: Sequence[np.ndarray], labels: np.ndarray, n_features: int, cost: float
) -> NbSvm:
    """Fit on all rows and calibrate margins to log-odds using out-of-fold predictions."""
    out_of_fold_margins = np.zeros(len(rows))
    folds = np.arange(len(rows)) % _CALIBRATION_FOLDS
    for fold in range(_CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        model = fit_nbsvm(
            [rows[i] for i in train_indices], labels[train_indices], n_features, cost
        )
        for i in np.flatnonzero(folds == fold):
            out_of_fold_margins[i] = model.margins(np.zeros_like(rows[i]), rows[i], 1)[
                0
            ]
    slope, intercept = platt_scaling(out_of_fold_margins, labels)
    model = fit_nbsvm(rows, labels, n_features, cost)
    return NbSvm(model.ratios, slope * model.weights, slope * model.bias + intercept)


def fit_nbsvm(
    rows: Sequence[np.ndarray], labels: np.ndarray, n_features: int, cost: float
) -> NbSvm:
    """Minimise ``|w|^2 / 2 + cost * hinge loss`` by dual coordinate descent (Hsieh et al., 2008).

    Each step solves exactly for one row's dual variable (alpha). The bias is the weight of a
    constant feature.
    """
    ratios = log_count_ratios(rows, labels, n_features)
    norms = [float(np.linalg.norm(ratios[row])) for row in rows]
    signs = np.where(labels, 1.0, -1.0).tolist()
    weights = np.zeros(n_features)
    bias = 0.0
    alphas = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            row = rows[i].astype(np.intp)
            values = ratios[row] / (norms[i] or 1.0)
            gradient = signs[i] * (values @ weights[row] + bias) - 1
            curvature = 2.0 if norms[i] else 1.0
            new_alpha = min(max(alphas[i] - gradient / curvature, 0.0), cost)
            if new_alpha != alphas[i]:
                delta = signs[i] * (new_alpha - alphas[i])
                weights[row] += delta * values
                bias += delta
                alphas[i] = new_alpha
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return NbSvm(ratios, weights, bias)


def log_count_ratios(
    rows: Sequence[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return each feature's positive-to-negative log-count ratio, with add-one smoothing."""
    counts = np.ones((2, n_features))
    for row, label in zip(rows, labels, strict=True):
        counts[int(label), row] += 1
    negative, positive = counts / counts.sum(1, keepdims=True)
    return np.log(positive / negative)
