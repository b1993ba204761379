"""Fit a chain of sparse logistic regressions (Read, Pfahringer, Holmes and Frank, 2011) to a bounded sample."""

from dataclasses import dataclass

import numpy as np

from kithgate.llm.batches import sizes_to_offsets

MAX_SWEEPS = 60
CONVERGENCE_TOLERANCE = 0.01

# Number of sweeps over the active set (features with non-zero weight) between full sweeps.
ACTIVE_SWEEPS = 9

# Keeps weights finite when a feature perfectly separates the classes.
L2_PENALTY = 0.02


@dataclass(frozen=True)
class IncidenceMatrix:
    """A sparse binary matrix of shape (`texts`, `features`) in coordinate (COO) format, sorted by feature."""

    rows: np.ndarray
    columns: np.ndarray
    texts: int
    features: int


@dataclass(frozen=True)
class CategoryModel:
    """A linear model for one category, over text features and the probabilities of the preceding categories."""

    weights: np.ndarray
    chain_weights: np.ndarray
    intercept: float

    def probabilities(
        self, incidence: IncidenceMatrix, chain_probs: np.ndarray
    ) -> np.ndarray:
        """Predict the probability of the category for each text."""
        feature_scores = np.bincount(
            incidence.rows, self.weights[incidence.columns], incidence.texts
        )
        return _sigmoid(
            self.intercept + feature_scores + chain_probs @ self.chain_weights
        )


def predict_chain_probabilities(
    models: list[CategoryModel], incidence: IncidenceMatrix
) -> np.ndarray:
    """Predict one probability column per category, passing the preceding columns to each model as features."""
    chain_probs = np.empty((incidence.texts, 0))
    for model in models:
        chain_probs = np.column_stack(
            [chain_probs, model.probabilities(incidence, chain_probs)]
        )
    return chain_probs


def fit_chain(
    incidence: IncidenceMatrix,
    labels: np.ndarray,
    folds: np.ndarray,
    penalty: float,
    sample_weights: np.ndarray | None = None,
) -> list[CategoryModel]:
    """Fit one model per column of `labels` (1, 0, or NaN for unknown), weighting texts by `sample_weights`.

    Each model trains on the out-of-fold predictions of the preceding models, so the weight it gives them
    reflects their accuracy on unseen texts.
    """
    models = []
    chain_probs = np.empty((incidence.texts, 0))
    sample_weights = (
        np.ones(incidence.texts) if sample_weights is None else sample_weights
    )
    for position, targets in enumerate(labels.T, 1):
        models.append(
            fit_category_model(incidence, chain_probs, targets, sample_weights, penalty)
        )
        if position < labels.shape[1]:
            out_of_fold_probs = np.zeros(incidence.texts)
            for fold in np.unique(folds):
                fold_model = fit_category_model(
                    incidence,
                    chain_probs,
                    np.where(folds == fold, np.nan, targets),
                    sample_weights,
                    penalty,
                )
                out_of_fold_probs[folds == fold] = fold_model.probabilities(
                    incidence, chain_probs
                )[folds == fold]
            chain_probs = np.column_stack([chain_probs, out_of_fold_probs])
    return models


def fit_category_model(
    incidence: IncidenceMatrix,
    chain_probs: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> CategoryModel:
    """Fit a logistic regression with an L1 `penalty`, using coordinate descent with Newton steps.

    Feature weights are non-negative, so padding a text with harmless words cannot lower its score. A category
    without a positive example is never predicted.
    """
    if not np.any(targets == 1):
        return CategoryModel(
            np.zeros(incidence.features), np.zeros(chain_probs.shape[1]), -np.inf
        )
    labelled_rows = np.flatnonzero(~np.isnan(targets))
    is_labelled = ~np.isnan(targets[incidence.rows])
    row_indices = incidence.rows[is_labelled]
    feature_indices = incidence.columns[is_labelled]
    offsets = sizes_to_offsets(
        np.bincount(feature_indices, minlength=incidence.features)
    )
    means = chain_probs[labelled_rows].mean(axis=0)
    dense = np.column_stack(
        [np.ones(len(labelled_rows)), chain_probs[labelled_rows] - means]
    )
    weights = np.zeros(incidence.features)
    dense_weights = np.zeros(dense.shape[1])
    margins = np.zeros(len(targets))
    num_positives = targets[labelled_rows].sum()
    margins[:] = dense_weights[0] = np.log(
        num_positives / (len(labelled_rows) - num_positives + 0.5)
    )

    def newton_step(
        rows: np.ndarray, values: np.ndarray | float, weight: float, l1_penalty: float
    ) -> float:
        predicted = _sigmoid(margins[rows])
        gradient = (
            (sample_weights[rows] * (predicted - targets[rows]) * values).sum()
            + L2_PENALTY * weight
            + l1_penalty
        )
        curvature = (
            sample_weights[rows] * predicted * (1 - predicted) * values * values
        ).sum() + L2_PENALTY
        return min(max(-gradient / curvature, -2.0), 2.0)

    def exceeds_l1_threshold() -> np.ndarray:
        residuals = sample_weights * (targets - _sigmoid(margins))
        return (
            np.bincount(feature_indices, residuals[row_indices], incidence.features)
            > penalty
        )

    for sweep in range(MAX_SWEEPS):
        is_full_sweep = sweep % (ACTIVE_SWEEPS + 1) == 0
        max_step = 0.0
        for feature in np.flatnonzero(
            (weights > 0) | (is_full_sweep and exceeds_l1_threshold())
        ):
            rows = row_indices[offsets[feature] : offsets[feature + 1]]
            if step := max(
                newton_step(rows, 1.0, weights[feature], penalty), -weights[feature]
            ):
                weights[feature] += step
                margins[rows] += step
                max_step = max(max_step, abs(step))
        for column, values in enumerate(dense.T):
            step = newton_step(labelled_rows, values, dense_weights[column], 0.0)
            dense_weights[column] += step
            margins[labelled_rows] += step * values
            max_step = max(max_step, abs(step))
        if is_full_sweep and max_step < CONVERGENCE_TOLERANCE:
            break
    return CategoryModel(
        weights, dense_weights[1:], dense_weights[0] - means @ dense_weights[1:]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
